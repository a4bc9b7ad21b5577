"""Windowed sales metrics over paid order lines.

Windows are tumbling on ``event_ts`` (or on a processing-time column), aligned
to the epoch in UTC, start included and end excluded; a window without rows has
no row.  Money sums are exact decimals.  ``order_count`` counts lines, not
distinct orders, and averages are truncated to cents.

Every aggregate here is decomposable (count, sum, max, per-key partials), so
Spark combines rows map-side before any shuffle and a hot key (a promoted
product's brand, a busy city) never piles up in one task.  Rankings run on the
aggregated rows only: at most one row per window and category or brand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import money_sum, truncated_ratio
from orderlake.functions.timecols import floor_to
from orderlake.schemas import BRAND_TOP_COLUMNS, CATEGORY_TOP_COLUMNS, MONEY

# (window_type label, window length in minutes) of the time-window table.
TIME_WINDOW_GRAINS = [("1min", 1), ("5min", 5), ("1hour", 60)]


def _window(time_col: str, minutes: int) -> Column:
    return F.window(F.col(time_col), f"{minutes} minutes")


def window_totals(paid: DataFrame, label: str, minutes: int, time_col: str = "event_ts") -> DataFrame:
    """Per window: order_count (lines), total_amount, avg_amount, max_amount."""
    rows = paid.where(F.col("detail_amount").isNotNull())
    agg = rows.groupBy(_window(time_col, minutes).alias("w")).agg(
        F.count(F.lit(1)).alias("order_count"),
        money_sum(F.col("detail_amount")).alias("total_amount"),
        F.max("detail_amount").cast(MONEY).alias("max_amount"),
    )
    return agg.select(
        F.lit(label).alias("window_type"),
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "order_count",
        "total_amount",
        truncated_ratio(F.col("total_amount"), F.col("order_count")).alias("avg_amount"),
        "max_amount",
    )


def time_window_metrics(paid: DataFrame, time_col: str = "event_ts", grains=TIME_WINDOW_GRAINS) -> DataFrame:
    """The time-window table: totals at 1 minute, 5 minutes and 1 hour.

    Paid lines are aggregated once to the finest grain; each of those partial
    rows (count, sum and max re-aggregate exactly) is then fanned out to the
    window it belongs to at every grain and reduced in one more aggregation.
    The line data is scanned and shuffled once for all grains.
    """
    grains = sorted(grains, key=lambda g: g[1])
    finest = grains[0][1]
    if any(minutes % finest for _, minutes in grains):
        raise ValueError("every grain must be a multiple of the finest grain")
    base = (
        paid.where(F.col("detail_amount").isNotNull())
        .groupBy(_window(time_col, finest).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("detail_amount").alias("total"),
            F.max("detail_amount").alias("top"),
        )
        .select("w.start", "n", "total", "top")
    )
    return roll_up_windows(base, grains)


def roll_up_windows(base: DataFrame, grains=TIME_WINDOW_GRAINS) -> DataFrame:
    """The time-window table from partial rows: start of a finest window, n (lines), total and top (largest amount)."""
    fanned = base.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(label).alias("window_type"),
                        floor_to(F.col("start"), minutes * 60).alias("window_start"),
                        F.lit(minutes).alias("minutes"),
                    )
                    for label, minutes in grains
                ]
            )
        ).alias("g"),
        "n",
        "total",
        "top",
    )
    rolled = fanned.groupBy("g.window_type", "g.window_start", "g.minutes").agg(
        F.sum("n").alias("order_count"),
        F.sum("total").cast(MONEY).alias("total_amount"),
        F.max("top").cast(MONEY).alias("max_amount"),
    )
    return rolled.select(
        "window_type",
        "window_start",
        (F.col("window_start") + F.make_dt_interval(mins=F.col("minutes"))).alias("window_end"),
        "order_count",
        "total_amount",
        truncated_ratio(F.col("total_amount"), F.col("order_count")).alias("avg_amount"),
        "max_amount",
    )


def rank_top(partials: DataFrame, name: str, n: int) -> DataFrame:
    """Keep the ``n`` rows with the largest sales_amount per window, ranked 1..n.

    Ties at equal amount go to the smaller ``name`` (code-point order); ranks
    are never shared.  ``partials`` holds one row per window and ``name``, so
    each window's ranking sorts only that window's aggregated rows.
    """
    by_window = Window.partitionBy("window_start").orderBy(F.col("sales_amount").desc(), F.col(name).asc())
    return partials.withColumn("rank", F.row_number().over(by_window).cast("int")).where(F.col("rank") <= n)


def sales_partials(paid: DataFrame, name: str, minutes: int = 5, time_col: str = "event_ts") -> DataFrame:
    """Per window and ``name`` (category or brand): sales_count (units, NULL as 0),
    sales_amount and order_count (lines).  Rows with NULL ``name`` or amount are left out."""
    rows = paid.where(F.col(name).isNotNull() & F.col("detail_amount").isNotNull())
    agg = rows.groupBy(_window(time_col, minutes).alias("w"), name).agg(
        F.coalesce(F.sum("product_num"), F.lit(0)).cast("long").alias("sales_count"),
        money_sum(F.col("detail_amount")).alias("sales_amount"),
        F.count(F.lit(1)).alias("order_count"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), name, "sales_count",
        "sales_amount", "order_count",
    )


def finish_category_top(partials: DataFrame, n: int = 10) -> DataFrame:
    return rank_top(partials, "category", n).select(*CATEGORY_TOP_COLUMNS)


def finish_brand_top(partials: DataFrame, n: int = 20) -> DataFrame:
    return rank_top(partials, "brand", n).select(*BRAND_TOP_COLUMNS)


def category_top(paid: DataFrame, n: int = 10, minutes: int = 5, time_col: str = "event_ts") -> DataFrame:
    """Per window, the ``n`` categories with the largest sales amount, ranked 1..n.

    sales_count sums product_num (NULL counts 0), sales_amount sums
    detail_amount, order_count counts lines.
    """
    return finish_category_top(sales_partials(paid, "category", minutes, time_col), n)


def brand_top(paid: DataFrame, n: int = 20, minutes: int = 5, time_col: str = "event_ts") -> DataFrame:
    """Per window, the ``n`` brands with the largest sales amount, ranked 1..n (no order_count)."""
    return finish_brand_top(sales_partials(paid, "brand", minutes, time_col), n)


def buyer_partials(paid: DataFrame, minutes: int = 5, time_col: str = "event_ts") -> DataFrame:
    """Per window, user level and user: lines (n) and amount.  The partial step of
    :func:`user_level_metrics`; it keeps distinct-buyer counting exact and
    decomposable."""
    rows = paid.where(F.col("user_level").isNotNull() & F.col("detail_amount").isNotNull())
    agg = rows.groupBy(_window(time_col, minutes).alias("w"), "user_level", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("detail_amount").cast("decimal(28,2)").alias("amount"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "user_level", "user_id", "n",
        "amount",
    )


def finish_user_level(partials: DataFrame) -> DataFrame:
    """Per window and level: distinct non-NULL buyers, lines, amount, amount per buyer."""
    agg = partials.groupBy("window_start", "window_end", "user_level").agg(
        F.count("user_id").alias("user_count"),
        F.sum("n").alias("order_count"),
        F.sum("amount").cast(MONEY).alias("total_amount"),
    )
    return agg.select(
        "window_start",
        "window_end",
        F.col("user_level").cast("int").alias("user_level"),
        "user_count",
        "order_count",
        "total_amount",
        truncated_ratio(F.col("total_amount"), F.col("user_count")).alias("avg_amount_per_user"),
    )


def user_level_metrics(paid: DataFrame, minutes: int = 5, time_col: str = "event_ts") -> DataFrame:
    """Per window and user level: distinct buyers, lines, amount, amount per buyer.

    Buyers are counted exactly: rows are first reduced per (window, level,
    user), a partial aggregate, and then counted per (window, level).
    """
    return finish_user_level(buyer_partials(paid, minutes, time_col))


def city_metrics(paid: DataFrame, minutes: int = 5, time_col: str = "event_ts") -> DataFrame:
    """Per window and buyer city (exactly as given): lines and their amount."""
    rows = paid.where(F.col("user_city").isNotNull() & F.col("detail_amount").isNotNull())
    agg = rows.groupBy(_window(time_col, minutes).alias("w"), F.col("user_city").alias("city")).agg(
        F.count(F.lit(1)).alias("order_count"),
        money_sum(F.col("detail_amount")).alias("total_amount"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "city", "order_count",
        "total_amount",
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order_id: total_amount (exact sum of line amounts) and line_count."""
    return lines.groupBy("order_id").agg(
        money_sum(F.col("detail_amount")).alias("total_amount"),
        F.count(F.lit(1)).alias("line_count"),
    )


def product_top(paid: DataFrame, n: int = 10, minutes: int = 5, time_col: str = "event_ts") -> DataFrame:
    """Per window, the ``n`` products with the largest paid amount, ranked 1..n.

    Products are keyed by product_id (ties go to the smaller id); the name,
    category and brand shown are the smallest seen in the window.
    """
    rows = paid.where(F.col("product_id").isNotNull() & F.col("detail_amount").isNotNull())
    agg = rows.groupBy(_window(time_col, minutes).alias("w"), "product_id").agg(
        F.min("product_name").alias("product_name"),
        F.min("category").alias("category"),
        F.min("brand").alias("brand"),
        F.coalesce(F.sum("product_num"), F.lit(0)).cast("long").alias("sales_count"),
        money_sum(F.col("detail_amount")).alias("sales_amount"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "product_id",
             "product_name", "category", "brand", "sales_count", "sales_amount")
    return rank_top(agg, "product_id", n).select(
        "window_start", "window_end", "rank", "product_id", "product_name", "category", "brand", "sales_count",
        "sales_amount",
    )


def category_trend(paid: DataFrame, minutes: int = 60, time_col: str = "event_ts") -> DataFrame:
    """Paid lines, units and amount per category and window, for trend charts."""
    rows = paid.where(F.col("category").isNotNull() & F.col("detail_amount").isNotNull())
    agg = rows.groupBy(_window(time_col, minutes).alias("w"), "category").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("product_num"), F.lit(0)).cast("long").alias("sales_count"),
        money_sum(F.col("detail_amount")).alias("sales_amount"),
    )
    return agg.select(F.col("w.start").alias("window_start"), "category", "order_count", "sales_count",
                      "sales_amount")
