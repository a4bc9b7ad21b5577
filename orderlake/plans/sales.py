"""Sales and order reports over whole topics, free of repeated messages.

Messages may be sent again hours or days later, so each report counts a line or
an order once, by its first (or latest) message.  That choice and every distinct
count combine map-side, and hot users or products are aggregated before they are
shuffled whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.messages import decode_messages
from orderlake.functions.timecols import floor_to, is_strict_datetime_text, seconds_between, utc_date
from orderlake.operators.validate import paid_lines
from orderlake.plans.cleansing import checked_lines, checked_orders
from orderlake.plans.cleansing_sql import STRICT_TIME_RULE, VALID_LINES_SQL, VALID_ORDERS_SQL, decode_sql
from orderlake.schemas import MONEY, STATUS_CANCELLED, STATUS_PAID, STATUS_PENDING, WIDE_FIELDS
from orderlake.session import use_utc
from orderlake.sources.archive import WIDE_TOPIC, read_table, read_topic


def _sent() -> Column:
    """The order in which messages count: record time, then position in the topic."""
    return F.struct("event_ts", "partition", "offset")


FIRST_PAID_LINES_SQL = f"""
SELECT * FROM ({decode_sql("wide_msgs", WIDE_FIELDS)})
WHERE order_status = 2 AND detail_id IS NOT NULL AND detail_amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY detail_id ORDER BY event_ts, "partition", "offset") = 1
"""


def first_paid_lines(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """The first message of each paid line (``detail_id``), with the given columns and ``event_ts``."""
    use_utc(spark)
    lines = paid_lines(decode_messages(read_topic(spark, base_dir, WIDE_TOPIC), WIDE_FIELDS))
    lines = lines.where(F.col("detail_id").isNotNull() & F.col("detail_amount").isNotNull())
    return lines.groupBy("detail_id").agg(F.min_by(F.struct(*columns, "event_ts"), _sent()).alias("line")).select("line.*")


def _or_zero(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast(MONEY)


DAILY_SALES_SUMMARY_SQL = f"""
WITH lines AS (SELECT *, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM ({FIRST_PAID_LINES_SQL})),
named AS (
  SELECT *, 'all' AS dimension, 'all' AS value FROM lines
  UNION ALL SELECT *, 'category', category FROM lines
  UNION ALL SELECT *, 'brand', brand FROM lines
  UNION ALL SELECT *, 'user_level', CAST(user_level AS VARCHAR) FROM lines
  UNION ALL SELECT *, 'city', user_city FROM lines
)
SELECT day, dimension, value, COUNT(*) AS line_count, COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT user_id) AS buyers,
  CAST(COALESCE(SUM(product_num), 0) AS BIGINT) AS units, CAST(SUM(detail_amount) AS DECIMAL(18,2)) AS amount
FROM named WHERE value IS NOT NULL GROUP BY day, dimension, value
"""


def daily_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, orders, buyers, units and amount per UTC day for every category, brand, user level and city.

    Dimension 'all' covers every line of the day.  Lines without a value are left
    out of that dimension only.
    """
    lines = first_paid_lines(
        spark, base_dir,
        ["order_id", "user_id", "product_num", "detail_amount", "category", "brand", "user_level", "user_city"])
    values = {"category": F.col("category"), "brand": F.col("brand"), "user_level": F.col("user_level").cast("string"), "city": F.col("user_city")}
    lines = lines.select(utc_date(F.col("event_ts")).alias("day"), "order_id", "user_id", "product_num", "detail_amount",
                         *[value.alias(name) for name, value in values.items()])

    def by_dimension(all_lines: Column) -> Column:
        columns = {"all": all_lines} | {name: F.col(name) for name in values}
        return F.explode(F.create_map(*[part for name, column in columns.items() for part in (F.lit(name), column)]))

    # An order or a buyer moves once a day with the values it has, not once for each line and dimension.
    ids = F.explode(F.create_map(F.lit("order"), "order_id", F.lit("buyer"), "user_id"))
    seen = (
        lines.select("day", ids.alias("kind", "id"), *values).where("id IS NOT NULL")
        .groupBy("day", "kind", "id").agg(*[F.collect_set(name).alias(name) for name in values])
        .select("day", "kind", by_dimension(F.array(F.lit("all"))).alias("dimension", "having"))
        .select("day", "kind", "dimension", F.explode("having").alias("value"))
    )
    sold = lines.select("day", F.lit("line").alias("kind"), by_dimension(F.lit("all")).alias("dimension", "value"), "product_num", "detail_amount")
    return (
        sold.where("value IS NOT NULL").unionByName(seen, allowMissingColumns=True)
        .groupBy("day", "dimension", "value")
        .agg(
            F.count_if(F.col("kind") == "line").alias("line_count"),
            F.count_if(F.col("kind") == "order").alias("orders"),
            F.count_if(F.col("kind") == "buyer").alias("buyers"),
            F.coalesce(F.sum("product_num"), F.lit(0)).alias("units"),
            F.sum("detail_amount").cast(MONEY).alias("amount"),
        )
    )


ORDER_AMOUNT_MISMATCHES_SQL = f"""
WITH headers AS (
  SELECT order_id, total_amount AS header_total FROM ({VALID_ORDERS_SQL})
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts, "partition", "offset") = 1
), first_lines AS (
  SELECT * FROM ({VALID_LINES_SQL})
  QUALIFY row_number() OVER (PARTITION BY detail_id ORDER BY event_ts, "partition", "offset") = 1
), totals AS (
  SELECT order_id, CAST(SUM(detail_amount) AS DECIMAL(18,2)) AS lines_total, COUNT(*) AS line_count FROM first_lines GROUP BY order_id
)
SELECT order_id,
  CASE WHEN header_total IS NULL THEN 'no_header' WHEN lines_total IS NULL THEN 'no_lines' ELSE 'different' END AS problem,
  header_total, lines_total, COALESCE(line_count, 0) AS line_count
FROM headers FULL JOIN totals USING (order_id)
WHERE header_total IS DISTINCT FROM lines_total
"""


def order_amount_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose header amount is not the sum of their line amounts, or that lack one side.

    The first valid message of an order or a line counts, which is also the first
    that deduplication keeps.  Both sides match however far apart in time.
    """
    headers = checked_orders(spark, base_dir).groupBy("order_id").agg(F.min_by("total_amount", _sent()).alias("header_total"))
    lines = checked_lines(spark, base_dir).groupBy("detail_id").agg(
        F.min_by(F.struct("order_id", "detail_amount"), _sent()).alias("line"))
    totals = lines.groupBy(F.col("line.order_id").alias("order_id")).agg(
        F.sum("line.detail_amount").cast(MONEY).alias("lines_total"), F.count(F.lit(1)).alias("line_count"))
    problem = F.when(F.col("header_total").isNull(), "no_header").when(F.col("lines_total").isNull(), "no_lines").otherwise("different")
    return (
        headers.join(totals, "order_id", "full")
        .where(~F.col("header_total").eqNullSafe(F.col("lines_total")))
        .select("order_id", problem.alias("problem"), "header_total", "lines_total",
                F.coalesce("line_count", F.lit(0)).alias("line_count"))
    )


_PAY_TIMES_REAL = f"{STRICT_TIME_RULE} AND {STRICT_TIME_RULE.replace('create_time', 'pay_time')}"
ORDER_PAYMENT_FUNNEL_SQL = f"""
WITH latest AS (
  SELECT *, date_trunc('hour', MIN(event_ts) OVER (PARTITION BY order_id)) AS hour FROM ({VALID_ORDERS_SQL})
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT hour, COUNT(*) AS orders, COUNT(*) FILTER (order_status = 1) AS pending, COUNT(*) FILTER (order_status = 2) AS paid,
  COUNT(*) FILTER (order_status = 3) AS cancelled,
  CAST(COALESCE(SUM(total_amount) FILTER (order_status = 2), 0) AS DECIMAL(18,2)) AS paid_amount,
  AVG(CASE WHEN order_status = 2 AND {_PAY_TIMES_REAL}
    THEN epoch(try_strptime(pay_time, '%Y-%m-%d %H:%M:%S')) - epoch(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) END) AS mean_pay_seconds
FROM latest GROUP BY hour
"""


def order_payment_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders placed per UTC hour, how many of them are pending, paid or cancelled now, and the mean time to pay.

    An order belongs to the hour of its first message and has the state of its
    latest one.  Only payments whose two times are real count towards the mean.
    """
    orders = checked_orders(spark, base_dir).groupBy("order_id").agg(
        F.min("event_ts").alias("placed"),
        F.max_by(F.struct("order_status", "total_amount", "create_time", "pay_time"), _sent()).alias("last"))
    status = F.col("last.order_status")
    created, payment = F.col("last.create_time"), F.col("last.pay_time")
    real = is_strict_datetime_text(created) & is_strict_datetime_text(payment)
    as_time = lambda text: F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    return orders.groupBy(floor_to(F.col("placed"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(status == STATUS_PENDING).alias("pending"),
        F.count_if(status == STATUS_PAID).alias("paid"),
        F.count_if(status == STATUS_CANCELLED).alias("cancelled"),
        _or_zero(F.sum(F.when(status == STATUS_PAID, F.col("last.total_amount")))).alias("paid_amount"),
        F.avg(F.when((status == STATUS_PAID) & real, seconds_between(as_time(created), as_time(payment)))).alias("mean_pay_seconds"),
    )


USER_SPENDING_PROFILE_SQL = f"""
WITH lines AS ({FIRST_PAID_LINES_SQL}),
spent AS (
  SELECT user_id, MIN(event_ts) AS first_purchase, MAX(event_ts) AS last_purchase, COUNT(DISTINCT order_id) AS orders,
    SUM(product_num) AS units, SUM(detail_amount) AS amount
  FROM lines GROUP BY user_id
), favourite AS (
  SELECT user_id, category AS top_category FROM lines WHERE category IS NOT NULL GROUP BY user_id, category
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY SUM(detail_amount) DESC, category) = 1
)
SELECT u.user_id, u.user_level, u.city, first_purchase, last_purchase, COALESCE(orders, 0) AS orders,
  CAST(COALESCE(units, 0) AS BIGINT) AS units, CAST(COALESCE(amount, 0) AS DECIMAL(18,2)) AS amount, top_category
FROM user_info u LEFT JOIN spent USING (user_id) LEFT JOIN favourite USING (user_id)
"""


def user_spending_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each registered user has bought, how often, and the category they spent most on.

    Users without purchases have zeros and NULL times.  Equal categories are
    ordered by name.
    """
    lines = first_paid_lines(spark, base_dir, ["user_id", "order_id", "category", "product_num", "detail_amount"])
    parts = lines.groupBy("user_id", "order_id", "category").agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"),
        F.sum("product_num").alias("units"), F.sum("detail_amount").alias("amount"))
    # An order over several categories counts in its first one only.
    counted = (F.row_number().over(Window.partitionBy("user_id", "order_id").orderBy("category")) == 1) & F.col("order_id").isNotNull()
    by_category = parts.withColumn("counted", counted).groupBy("user_id", "category").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.count_if("counted").alias("orders"),
        F.sum("units").alias("units"), F.sum("amount").alias("amount"))
    best = F.when(F.col("category").isNotNull(), F.struct(-F.col("amount"), "category"))
    spent = by_category.groupBy("user_id").agg(
        F.min("first").alias("first_purchase"), F.max("last").alias("last_purchase"), F.sum("orders").alias("orders"),
        F.sum("units").alias("units"), F.sum("amount").alias("amount"), F.min(best)["category"].alias("top_category"))
    users = read_table(spark, base_dir, "user_info").select("user_id", "user_level", "city")
    return users.join(spent, "user_id", "left").select(
        "user_id", "user_level", "city", "first_purchase", "last_purchase", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("units", F.lit(0)).alias("units"), _or_zero(F.col("amount")).alias("amount"), "top_category")
