"""Loads into the warehouse's own stores: dimensions and the metric store."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.timecols import utc_date, utc_day_key
from orderlake.operators.metrics import time_window_metrics
from orderlake.plans import dashboard, metrics_sql
from orderlake.plans.metrics import paid_wide
from orderlake.plans.snapshot import SNAPSHOT_AS_OF
from orderlake.schemas import METRIC_TABLES, MONEY, TIME_WINDOW_COLUMNS
from orderlake.session import scratch_path, use_utc
from orderlake.sources.archive import WIDE_TOPIC, read_table, table_path
from orderlake.sources.dimensions import load_product_info, load_user_info
from orderlake.sources.metric_store import metric_table_path, read_metric_table, write_metric_table
from orderlake.streaming.metrics_job import run_order_metrics


def reload_user_info(spark: SparkSession, base_dir: str, target_path: str | None = None) -> DataFrame:
    """Validate the stored user rows and load them as a fresh user dimension."""
    use_utc(spark)
    target = target_path or scratch_path(spark, "user_info")
    return load_user_info(read_table(spark, base_dir, "user_info"), target)


def reload_product_info(spark: SparkSession, base_dir: str, target_path: str | None = None) -> DataFrame:
    """Validate the stored product rows and load them as a fresh product dimension."""
    use_utc(spark)
    target = target_path or scratch_path(spark, "product_info")
    return load_product_info(read_table(spark, base_dir, "product_info"), target)


def store_time_windows(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Compute the time-window table from the wide topic, upsert it into a metric
    store and read the stored rows back (without create_time)."""
    store = store_root or scratch_path(spark, "metric-store")
    write_metric_table(time_window_metrics(paid_wide(spark, base_dir)), store, "metrics_time_window")
    return read_metric_table(spark, store, "metrics_time_window").select(*TIME_WINDOW_COLUMNS)


# What names a stored window in each metric table, beside its start, and the amount it holds.
WINDOW_IDENTITY = {
    "metrics_time_window": ("window_type", "total_amount"),
    "metrics_category_top": ("category", "sales_amount"),
    "metrics_user_level": ("user_level", "total_amount"),
    "metrics_city": ("city", "total_amount"),
    "metrics_brand_top": ("brand", "sales_amount"),
}

METRIC_STORE_CLEANUP_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table.removeprefix("metrics_")}' AS table_name, CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day,
  COUNT(*) AS stored_rows, COUNT(*) FILTER (place = 1) AS kept_rows,
  CAST(SUM({amount}) FILTER (place = 1) AS DECIMAL(18,2)) AS kept_amount
FROM (SELECT *, row_number() OVER (PARTITION BY window_start, {name} ORDER BY create_time DESC, {amount} DESC) AS place FROM {table})
GROUP BY day"""
    for table, (name, amount) in WINDOW_IDENTITY.items()
)


def clean_metric_store(spark: SparkSession, base_dir: str, target_root: str | None = None) -> DataFrame:
    """Write the five metric tables to a new store with one row per window, and count what was stored and kept.

    Of windows stored repeatedly, the one written last stays (then the one with the
    larger amount), unchanged.  The new tables are partitioned by day and take the
    place of the old ones only when the caller points its reports at them, so a
    failed run harms nothing.  Returns table_name, day, stored_rows, kept_rows and
    kept_amount.
    """
    use_utc(spark)
    target = target_root or scratch_path(spark, "clean-metric-store")
    day = utc_date(F.col("window_start")).alias("day")
    counts = []
    for table, (name, amount) in WINDOW_IDENTITY.items():
        stored = read_table(spark, base_dir, table).drop("day")
        row = F.struct(*stored.columns)
        kept = stored.groupBy("window_start", name).agg(F.max_by(row, F.struct("create_time", amount, row)).alias("row")).select("row.*")
        sort_key = METRIC_TABLES[table][1]
        (
            kept.withColumn("day", utc_day_key(F.col("window_start"))).repartitionByRange("day", *sort_key)
            .sortWithinPartitions("day", *sort_key).write.partitionBy("day").parquet(metric_table_path(target, table))
        )
        clean = read_metric_table(spark, target, table).drop("day").groupBy(day).agg(
            F.count(F.lit(1)).alias("kept_rows"), F.sum(amount).cast(MONEY).alias("kept_amount"))
        counts.append(
            stored.groupBy(day).agg(F.count(F.lit(1)).alias("stored_rows")).join(clean, "day")
            .select(F.lit(table.removeprefix("metrics_")).alias("table_name"), "day", "stored_rows", "kept_rows", "kept_amount"))
    return reduce(DataFrame.unionByName, counts)


# Reports shown as panels: label, quantity and amount column of each.
PANELS = {
    "latest_category_ranking": ("category", "sales_count", "sales_amount"),
    "latest_brand_ranking": ("brand", "sales_count", "sales_amount"),
    "latest_user_level_spend": ("level_name", "order_count", "total_amount"),
    "top_cities_last_6h": ("city", "order_count", "total_amount"),
}

_COMPUTED_TABLES_SQL = ", ".join(
    f"{table} AS (SELECT *, NULL AS create_time FROM ({sql}))"
    for table, sql in {
        "metrics_time_window": metrics_sql.TIME_WINDOWS_SQL,
        "metrics_category_top": metrics_sql.CATEGORY_TOP_SQL,
        "metrics_user_level": metrics_sql.USER_LEVEL_SQL,
        "metrics_city": metrics_sql.CITY_SQL,
        "metrics_brand_top": metrics_sql.BRAND_TOP_SQL,
    }.items()
)
DASHBOARD_PANELS_SQL = f"""WITH {_COMPUTED_TABLES_SQL}
SELECT 'today_sales' AS panel, 1 AS position, NULL AS label, total_orders AS quantity, total_sales AS amount
FROM ({dashboard.TODAY_ORDER_COUNT_SQL}), ({dashboard.TODAY_SALES_SQL})
""" + "".join(
    f"UNION ALL SELECT '{panel}', row_number() OVER (), {', '.join(PANELS[panel])} FROM ({sql})\n"
    for panel, sql in {
        "latest_category_ranking": dashboard.LATEST_CATEGORY_RANKING_SQL,
        "latest_brand_ranking": dashboard.LATEST_BRAND_RANKING_SQL,
        "latest_user_level_spend": dashboard.LATEST_USER_LEVEL_SPEND_SQL,
        "top_cities_last_6h": dashboard.TOP_CITIES_LAST_6H_SQL,
    }.items()
)


def dashboard_panels(spark: SparkSession, store_root: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """The dashboard's panels over one metric store: panel, position, label, quantity, amount."""
    orders, sales = dashboard.today_order_count(spark, store_root, as_of), dashboard.today_sales(spark, store_root, as_of)
    panels = [orders.crossJoin(sales).select(
        F.lit("today_sales").alias("panel"), F.lit(1).alias("position"), F.lit(None).cast("string").alias("label"),
        F.col("total_orders").alias("quantity"), F.col("total_sales").cast(MONEY).alias("amount"))]
    reports = {
        "latest_category_ranking": dashboard.latest_category_ranking(spark, store_root),
        "latest_brand_ranking": dashboard.latest_brand_ranking(spark, store_root),
        "latest_user_level_spend": dashboard.latest_user_level_spend(spark, store_root),
        "top_cities_last_6h": dashboard.top_cities_last_6h(spark, store_root, as_of),
    }
    for panel, rows in reports.items():
        label, quantity, amount = PANELS[panel]
        # Each report has a few rows, already in order.
        placed = rows.withColumn("at", F.monotonically_increasing_id())
        panels.append(placed.select(
            F.lit(panel).alias("panel"), F.row_number().over(Window.orderBy("at")).alias("position"), F.col(label).alias("label"),
            F.col(quantity).cast("long").alias("quantity"), F.col(amount).cast(MONEY).alias("amount")))
    return reduce(DataFrame.unionByName, panels)


def dashboard_from_metrics_job(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Fill an empty metric store with the metrics job, then answer the dashboard's panels from that store."""
    run_dir = scratch_path(spark, "dashboard")
    store = store_root or os.path.join(run_dir, "store")
    run_order_metrics(
        spark, table_path(base_dir, WIDE_TOPIC), store, os.path.join(run_dir, "checkpoints"), drain=True,
        state_partitions=spark.sparkContext.defaultParallelism)
    return dashboard_panels(spark, store)
