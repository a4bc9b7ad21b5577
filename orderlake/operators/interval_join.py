"""Interval join of order lines to their headers on record time.

A line pairs with a header of the same order_id when the line's event_ts lies
within ``[header - lower, header + upper]`` (bounds included, microsecond
precision).  Both sides are also keyed by a coarse time bucket: each line
falls in exactly one bucket, and each header is copied into the at most two
buckets its interval touches.  The equi-join key (order_id, bucket) splits
even a very hot order_id by time, and the exact interval test runs after the
hash match, so every qualifying pair is produced exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.timecols import floor_div
from orderlake.schemas import JOINED_COLUMNS
from orderlake.streaming.interval_join import pair_within_stream

_MICROS = 1_000_000
# Streams keep every copy of a header in their state; wider buckets need fewer copies.
STREAM_WIDTHS = 6


def _bucketed_sides(headers: DataFrame, lines: DataFrame, lower_seconds: int, upper_seconds: int, widths: int = 1):
    """Both sides with their time bucket, which is ``widths`` intervals wide, and the condition that pairs them."""
    width = max(lower_seconds + upper_seconds, 1) * widths * _MICROS
    h_us = F.unix_micros(F.col("event_ts"))
    h = headers.select(
        F.col("order_id").alias("h_order_id"),
        "user_id",
        "order_status",
        "create_time",
        F.col("event_ts").alias("h_ts"),
        F.explode(
            F.array_distinct(
                F.array(
                    floor_div(h_us - lower_seconds * _MICROS, width),
                    floor_div(h_us + upper_seconds * _MICROS, width),
                )
            )
        ).alias("h_bucket"),
    )
    ln = lines.withColumn("l_bucket", floor_div(F.unix_micros(F.col("event_ts")), width)).withColumnRenamed(
        "event_ts", "l_ts"
    )
    cond = (
        (F.col("h_order_id") == F.col("order_id"))
        & (F.col("h_bucket") == F.col("l_bucket"))
        & (F.col("l_ts") >= F.col("h_ts") - F.expr(f"INTERVAL {lower_seconds} SECONDS"))
        & (F.col("l_ts") <= F.col("h_ts") + F.expr(f"INTERVAL {upper_seconds} SECONDS"))
    )
    return h, ln, cond


def order_line_interval_join(
    headers: DataFrame,
    lines: DataFrame,
    lower_seconds: int = 5,
    upper_seconds: int = 5,
) -> DataFrame:
    """Pair each line with every header of its order within the interval.

    Output: order_id, user_id, order_status, create_time (header), detail_id,
    product_id, product_num, product_price, detail_amount (line), and event_ts,
    the later of the two record times.  Streams are paired by
    :func:`orderlake.streaming.interval_join.pair_within_stream`.
    """
    if headers.isStreaming and lines.isStreaming:
        h, ln, _ = _bucketed_sides(headers, lines, lower_seconds, upper_seconds, STREAM_WIDTHS)
        h = h.withColumnsRenamed({"h_order_id": "order_id", "h_ts": "event_ts", "h_bucket": "slice"})
        ln = ln.withColumnsRenamed({"l_ts": "event_ts", "l_bucket": "slice"})
        return pair_within_stream(h, ln, lower_seconds, upper_seconds).select(*JOINED_COLUMNS, "event_ts")
    h, ln, cond = _bucketed_sides(headers, lines, lower_seconds, upper_seconds)
    return ln.join(h, cond, "inner").select(*JOINED_COLUMNS, F.greatest("h_ts", "l_ts").alias("event_ts"))


def header_line_pairs(headers: DataFrame, lines: DataFrame, lower_seconds: int = 5, upper_seconds: int = 5) -> DataFrame:
    """The same pairs by their keys: order_id, user_id, detail_id, product_id, and the record times header_ts and line_ts."""
    h, ln, cond = _bucketed_sides(headers, lines, lower_seconds, upper_seconds)
    return ln.join(h, cond, "inner").select(
        "order_id", "user_id", "detail_id", "product_id", F.col("h_ts").alias("header_ts"), F.col("l_ts").alias("line_ts"))


def lines_with_header(
    headers: DataFrame,
    lines: DataFrame,
    lower_seconds: int = 5,
    upper_seconds: int = 5,
) -> DataFrame:
    """The lines that pair with at least one header, each once, with their own event_ts."""
    h, ln, cond = _bucketed_sides(headers, lines, lower_seconds, upper_seconds)
    return ln.join(h, cond, "left_semi").drop("l_bucket").withColumnRenamed("l_ts", "event_ts")
