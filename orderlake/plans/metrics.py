"""The five metric tables in batch, over decoded wide messages or rebuilt wide lines."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.money import growth_percent
from orderlake.operators.decode import decode_wide
from orderlake.operators.metrics import (
    brand_top,
    category_top,
    category_trend,
    city_metrics,
    finish_category_top,
    product_top,
    sales_partials,
    time_window_metrics,
    user_level_metrics,
    window_totals,
)
from orderlake.functions.timecols import timestamp_literal
from orderlake.operators.validate import paid_lines
from orderlake.plans.cleansing import archived_flow
from orderlake.plans.snapshot import SNAPSHOT_AS_OF
from orderlake.session import checkpoint_root, use_utc
from orderlake.sources.archive import WIDE_TOPIC, read_topic


def metric_tables(paid: DataFrame, time_col: str = "event_ts") -> dict[str, DataFrame]:
    """All five metric tables over paid lines, keyed by stored table name."""
    return {
        "metrics_time_window": time_window_metrics(paid, time_col),
        "metrics_category_top": category_top(paid, time_col=time_col),
        "metrics_user_level": user_level_metrics(paid, time_col=time_col),
        "metrics_city": city_metrics(paid, time_col=time_col),
        "metrics_brand_top": brand_top(paid, time_col=time_col),
    }


def paid_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded wide messages of paid orders (repeats and replays included)."""
    use_utc(spark)
    return paid_lines(decode_wide(read_topic(spark, base_dir, WIDE_TOPIC)))


def time_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales totals of paid wide lines at 1 minute, 5 minutes and 1 hour."""
    return time_window_metrics(paid_wide(spark, base_dir))


def category_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 5 minutes, the ten categories with the largest paid amount."""
    return category_top(paid_wide(spark, base_dir))


def brand_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 5 minutes, the twenty brands with the largest paid amount."""
    return brand_top(paid_wide(spark, base_dir))


def user_level_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 5 minutes and user level: buyers, lines, amount and amount per buyer."""
    return user_level_metrics(paid_wide(spark, base_dir))


def city_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 5 minutes and buyer city: lines and amount."""
    return city_metrics(paid_wide(spark, base_dir))


def latest_window_category_top(wide: DataFrame, n: int = 10) -> DataFrame:
    """The category ranking of the newest 5-minute window with paid lines.

    Columns: window_start, rank, category, sales_amount, sales_count.
    """
    # The per-window category totals are small; pin them once so the wide
    # lines are computed once for both the ranking and the newest window.
    checkpoint_root(wide.sparkSession)
    ranked = finish_category_top(sales_partials(paid_lines(wide), "category").checkpoint(), n)
    newest = ranked.agg(F.max("window_end").alias("newest_end"))
    return (
        ranked.join(newest, F.col("window_end") == F.col("newest_end"), "left_semi")
        .select("window_start", "rank", "category", "sales_amount", "sales_count")
        .orderBy("rank")
    )


def wide_kpis(paid: DataFrame, as_of) -> DataFrame:
    """Today's headline figures from paid wide lines, via their 1-minute totals.

    total_orders and total_sales sum today's minutes (0 when none),
    avg_order_price is the plain mean of today's minute averages (NULL when
    none), growth_rate compares today's line count with all of yesterday's,
    rounded half-up to 2 decimals (NULL when yesterday's is 0).  Only lines of
    yesterday and today are read.
    """
    now = as_of if isinstance(as_of, datetime) else datetime.fromisoformat(str(as_of))
    now = now if now.tzinfo else now.replace(tzinfo=timezone.utc)
    today = now.replace(hour=0, minute=0, second=0, microsecond=0)
    lo, mid, hi = (timestamp_literal(t) for t in (today - timedelta(days=1), today, today + timedelta(days=1)))
    recent = paid.where((F.col("event_ts") >= lo) & (F.col("event_ts") < hi))
    minutes = window_totals(recent, "1min", 1)
    is_today = F.col("window_start") >= mid
    sums = minutes.agg(
        F.coalesce(F.sum(F.when(is_today, F.col("order_count"))), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.sum(F.when(is_today, F.col("total_amount"))), F.lit(0)).cast("decimal(18,2)").alias("total_sales"),
        F.avg(F.when(is_today, F.col("avg_amount"))).cast("double").alias("avg_order_price"),
        F.sum(F.when(~is_today, F.col("order_count"))).alias("yesterday"),
    )
    return sums.select(
        "total_orders",
        "total_sales",
        "avg_order_price",
        growth_percent(F.col("total_orders"), F.col("yesterday")).alias("growth_rate"),
    )


def dashboard_kpis_from_wide(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Headline figures computed straight from the wide topic, for ``as_of``'s day."""
    return wide_kpis(paid_wide(spark, base_dir), as_of or SNAPSHOT_AS_OF)


def latest_category_top_from_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """From raw topics: the ten categories that sold most in the newest 5-minute window."""
    return latest_window_category_top(archived_flow(spark, base_dir).wide)


def hot_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 5 minutes, the ten products with the largest paid amount (the hot-products panel)."""
    return product_top(paid_wide(spark, base_dir))


def category_hourly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid lines, units and amount per category and hour (the category-trend panel)."""
    return category_trend(paid_wide(spark, base_dir))
