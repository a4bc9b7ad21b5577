"""Analyses of who buys what: retention of buyers, products bought together, and demand in the next day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.timecols import floor_div, timestamp_literal, utc_date
from orderlake.plans.cleansing import stage_table
from orderlake.plans.metrics import paid_wide
from orderlake.plans.metrics_sql import PAID_WIDE_SQL
from orderlake.plans.sales import FIRST_PAID_LINES_SQL, first_paid_lines
from orderlake.plans.snapshot import SNAPSHOT_AS_OF
from orderlake.schemas import MONEY
from orderlake.sources.archive import read_table

# Demand is the mean of up to so many days, so that every weekday counts alike.
DEMAND_DAYS = 7
_DAY_MICROS = 86_400_000_000

BUYER_RETENTION_SQL = f"""
WITH lines AS (SELECT user_id, detail_amount, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM ({FIRST_PAID_LINES_SQL}) WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, MIN(day) AS first_day FROM lines GROUP BY user_id),
sizes AS (SELECT first_day, COUNT(*) AS group_size FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, group_size, COUNT(DISTINCT user_id) AS buyers,
  CAST(SUM(detail_amount) AS DECIMAL(18,2)) AS amount
FROM lines JOIN firsts USING (user_id) JOIN sizes USING (first_day) GROUP BY ALL
"""


def buyer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the buyers who first bought on a UTC day, how many bought on each later day, and for how much."""
    lines = first_paid_lines(spark, base_dir, ["user_id", "detail_amount"]).where("user_id IS NOT NULL")
    # One row per buyer and day, so that a busy buyer is small before their days meet.
    days = lines.groupBy("user_id", utc_date(F.col("event_ts")).alias("day")).agg(F.sum("detail_amount").alias("amount"))
    days = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    groups = days.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("amount").cast(MONEY).alias("amount"))
    size = F.max(F.when(F.col("days_later") == 0, F.col("buyers"))).over(Window.partitionBy("first_day"))
    return groups.select("first_day", "days_later", size.alias("group_size"), "buyers", "amount")


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM ({PAID_WIDE_SQL}) WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
counts AS (SELECT product_id, COUNT(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
  orders_together::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM baskets) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b
"""


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every two products of one paid order, the orders with both and with each, and the lift over chance.

    A product counts once per order.  An order gives all pairs of its products, a
    number that the size of a basket bounds.
    """
    lines = paid_wide(spark, base_dir).where("order_id IS NOT NULL AND product_id IS NOT NULL")
    baskets = stage_table(lines.select("order_id", "product_id").distinct(), "baskets")
    n_orders = baskets.select("order_id").distinct().count()
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    side = lambda rows, name: rows.withColumnRenamed("product_id", f"product_{name}").withColumnRenamed("orders", f"orders_{name}")
    pairs = side(baskets, "a").join(side(baskets, "b"), "order_id").where("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return together.join(side(counts, "a"), "product_a").join(side(counts, "b"), "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * n_orders / chance).alias("lift"))


PRODUCT_DEMAND_SQL = f"""
WITH lines AS (
  SELECT product_id, COALESCE(product_num, 0) AS units, (epoch_us(TIMESTAMPTZ '{SNAPSHOT_AS_OF}+00') - epoch_us(event_ts) - 1) // {_DAY_MICROS} AS ago
  FROM ({FIRST_PAID_LINES_SQL}) WHERE event_ts < TIMESTAMPTZ '{SNAPSHOT_AS_OF}+00'
), span AS (SELECT COALESCE(MAX(ago), 0) AS full_days FROM lines WHERE product_id IN (SELECT product_id FROM product_info)),
days AS (SELECT LEAST(GREATEST(full_days, 1), {DEMAND_DAYS}) AS next_days, LEAST(GREATEST(full_days - 1, 1), {DEMAND_DAYS}) AS last_days FROM span)
SELECT p.product_id, CAST(COALESCE(SUM(units) FILTER (ago = 0), 0) AS BIGINT) AS last_day_units,
  COALESCE(SUM(units) FILTER (ago BETWEEN 1 AND last_days), 0)::DOUBLE / last_days AS last_day_forecast,
  COALESCE(SUM(units) FILTER (ago < next_days), 0)::DOUBLE / next_days AS next_day_forecast
FROM product_info p CROSS JOIN days LEFT JOIN lines l ON l.product_id = p.product_id GROUP BY p.product_id, last_days, next_days
"""


def product_demand_forecast(spark: SparkSession, base_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Expected units of every product in the 24 hours from ``as_of``, and how the same method did for the last 24.

    A forecast is the mean of the up to ``DEMAND_DAYS`` spans of 24 hours before it
    that lie wholly within the history; one span is used however short the history is.
    """
    lines = first_paid_lines(spark, base_dir, ["product_id", "product_num"])
    # Whole spans of 24 hours between a line and as_of; a span includes its start.
    ago = floor_div(F.unix_micros(timestamp_literal(as_of)) - F.unix_micros("event_ts") - 1, _DAY_MICROS)
    lines = lines.select("product_id", F.coalesce("product_num", F.lit(0)).alias("units"), ago.alias("ago")).where("ago >= 0")
    by_day = lines.groupBy("product_id", F.least("ago", F.lit(DEMAND_DAYS + 1)).alias("ago")).agg(F.sum("units").alias("units"))
    products = read_table(spark, base_dir, "product_info").select("product_id")
    sold = stage_table(products.join(by_day, "product_id", "left"), "product-days")
    # The oldest span is cut by the beginning of the history.
    full_days = sold.agg(F.max("ago")).first()[0] or 0
    mean = lambda first, days: F.coalesce(F.sum(F.when(F.col("ago").between(first, first + days - 1), F.col("units"))), F.lit(0)).cast("double") / days
    return sold.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(F.col("ago") == 0, F.col("units"))), F.lit(0)).alias("last_day_units"),
        mean(1, min(max(full_days - 1, 1), DEMAND_DAYS)).alias("last_day_forecast"),
        mean(0, min(max(full_days, 1), DEMAND_DAYS)).alias("next_day_forecast"))
