"""The order metrics job as Structured Streaming queries: wide topic -> metric store.

One streaming query per metric table, each with its own checkpoint, all
reading the wide topic, decoding it (undecodable messages and rows without a
status are dropped) and keeping paid lines.  Every decoded message counts:
there is no deduplication, as in the stored metrics.

Two clocks:

* ``clock="event"`` (default): tumbling windows on the record time with an
  event-time watermark.  Aggregates run in append mode, so a window is
  written once, when the watermark passes its end.  Rows later than the
  watermark are dropped (Spark reports them as ``numRowsDroppedByWatermark``).
  Windows within the watermark delay of the newest record stay open until
  newer records arrive.
* ``clock="processing"``: windows on the processing time of the micro-batch
  that reads a row, as dashboards fed by wall-clock windows expect.  Running
  aggregates are emitted in update mode after every micro-batch and upserted,
  so a window's row is visible at once and final when the clock has passed it.
  Rankings and buyer counts are recomputed for the touched windows from
  stored per-key partial aggregates, since update mode only carries the keys
  that changed.

Writes go through :func:`orderlake.sources.metric_store.write_metric_table`,
an upsert by key within day partitions, so a replayed micro-batch adds no
rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.timecols import timestamp_literal, utc_day_key
from orderlake.operators.decode import decode_wide
from orderlake.operators.metrics import (
    TIME_WINDOW_GRAINS,
    brand_top,
    buyer_partials,
    category_top,
    city_metrics,
    finish_brand_top,
    finish_category_top,
    finish_user_level,
    sales_partials,
    time_window_metrics,
    user_level_metrics,
    window_totals,
)
from orderlake.operators.validate import paid_lines
from orderlake.schemas import ENVELOPE, TIME_WINDOW_COLUMNS
from orderlake.session import SessionConf, scratch_path, use_utc
from orderlake.sources.archive import WIDE_TOPIC, table_path
from orderlake.sources.metric_store import (
    metric_table_path,
    read_metric_table,
    upsert_day_partitioned,
    path_exists,
    write_metric_table,
)
from orderlake.sources.topics import stream_topic_files

# Key of each partial aggregate kept for re-ranking in processing-clock mode.
PARTIAL_KEYS = {
    "metrics_category_top": ["window_start", "category"],
    "metrics_brand_top": ["window_start", "brand"],
    "metrics_user_level": ["window_start", "user_level", "user_id"],
}


def paid_wide_stream(raw_wide: DataFrame) -> DataFrame:
    """Decoded paid wide lines; messages without a status never reach a metric."""
    return paid_lines(decode_wide(raw_wide).where(F.col("order_status").isNotNull()))


# Stored tables in the order their queries are built and started.
TABLE_ORDER = ["metrics_time_window", "metrics_category_top", "metrics_user_level", "metrics_city", "metrics_brand_top"]


def metric_plans(paid: DataFrame, time_col: str) -> dict[str, tuple[DataFrame, Callable[[DataFrame], DataFrame]]]:
    """Per stored table: the streaming aggregate and the step that finishes a batch of it."""
    windows = [window_totals(paid, label, minutes, time_col) for label, minutes in TIME_WINDOW_GRAINS]
    totals = windows[0]
    for w in windows[1:]:
        totals = totals.unionByName(w)
    plans = {
        "metrics_time_window": (totals, lambda df: df),
        "metrics_category_top": (sales_partials(paid, "category", 5, time_col), finish_category_top),
        "metrics_user_level": (buyer_partials(paid, 5, time_col), finish_user_level),
        "metrics_city": (city_metrics(paid, 5, time_col), lambda df: df),
        "metrics_brand_top": (
            sales_partials(paid, "brand", 5, time_col).drop("order_count"),
            finish_brand_top,
        ),
    }
    return {table: plans[table] for table in TABLE_ORDER}


def store_writer(store_root: str) -> Callable[[DataFrame, str], None]:
    """Write finished metric rows into the day-partitioned metric store (upsert by key)."""

    def write(rows: DataFrame, table: str) -> None:
        write_metric_table(rows, store_root, table)

    return write


def _closed_window_writer(store_root: str, table: str, finish, write_table) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(finish(batch), table)

    return write


def _running_window_writer(store_root: str, table: str, finish, write_table) -> Callable[[DataFrame, int], None]:
    """Update-mode writer: keep partials per key, re-finish the touched windows."""
    key = PARTIAL_KEYS.get(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        if key is None:
            write_table(batch, table)
            return
        partial_path = os.path.join(store_root, "_partials", table)
        if not upsert_day_partitioned(batch, partial_path, key, key):
            return
        spark = batch.sparkSession
        # Joining on the partition column lets Spark prune to the touched days.
        touched = batch.select(utc_day_key(F.col("window_start")).alias("day"), "window_start").distinct()
        partials = spark.read.parquet(partial_path).join(touched, ["day", "window_start"], "left_semi").drop("day")
        write_table(finish(partials), table)

    return write


def start_order_metrics(
    spark: SparkSession,
    raw_wide: DataFrame,
    store_root: str,
    checkpoint_root: str,
    clock: str = "event",
    watermark: str = "5 minutes",
    available_now: bool = False,
    trigger_seconds: int = 5,
    write_table: Callable[[DataFrame, str], None] | None = None,
) -> list:
    """Start one streaming query per metric table; returns the StreamingQuery list.

    ``write_table(rows, table)`` stores finished rows; by default the metric
    store under ``store_root`` (which also keeps the processing-clock
    partials).  ``sinks.jdbc_metric_writer`` appends to a database instead.
    """
    write_table = write_table or store_writer(store_root)
    paid = paid_wide_stream(raw_wide)
    if clock == "event":
        time_col, mode, writer_for = "event_ts", "append", _closed_window_writer
        paid = paid.withWatermark("event_ts", watermark)
    elif clock == "processing":
        time_col, mode, writer_for = "processing_ts", "update", _running_window_writer
        paid = paid.withColumn("processing_ts", F.current_timestamp()).withWatermark("processing_ts", "0 seconds")
    else:
        raise ValueError(f"unknown clock {clock!r}")
    queries = []
    for table, (stream, finish) in metric_plans(paid, time_col).items():
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(writer_for(store_root, table, finish, write_table))
            .option("checkpointLocation", os.path.join(checkpoint_root, table))
            .queryName(f"{table}_{clock}_{os.path.basename(checkpoint_root.rstrip('/'))}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=f"{trigger_seconds} seconds"
        )
        queries.append(writer.start())
    return queries


def _final_watermark(query) -> datetime:
    """The event-time watermark a finished query reached (the epoch if it set none)."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark:
        return datetime(1970, 1, 1, tzinfo=timezone.utc)
    return datetime.fromisoformat(mark.replace("Z", "+00:00"))


# Longest window of each table, in minutes: rows of windows ending after a
# watermark W have event times after W minus this.
_LONGEST_WINDOW = {
    "metrics_time_window": max(m for _, m in TIME_WINDOW_GRAINS),
    "metrics_category_top": 5,
    "metrics_user_level": 5,
    "metrics_city": 5,
    "metrics_brand_top": 5,
}


def batch_metric_tables(paid: DataFrame) -> dict[str, DataFrame]:
    """The five tables over a batch of paid lines, by stored table name."""
    return {
        "metrics_time_window": time_window_metrics(paid),
        "metrics_category_top": category_top(paid),
        "metrics_user_level": user_level_metrics(paid),
        "metrics_city": city_metrics(paid),
        "metrics_brand_top": brand_top(paid),
    }


def drain_open_windows(
    spark: SparkSession, raw_wide: DataFrame, watermarks: dict, write_table: Callable[[DataFrame, str], None]
) -> None:
    """Write the windows a bounded input leaves open once it is exhausted.

    For each table, the windows ending after the query's final watermark are
    computed from the input rows that can fall in them and written with the
    same key upserts; if the stream later continues from its checkpoint, its
    own rows for those windows replace these.
    """
    paid = paid_wide_stream(raw_wide)
    for table, mark in watermarks.items():
        since = mark - timedelta(minutes=_LONGEST_WINDOW[table])
        recent = paid.where(F.col("event_ts") >= timestamp_literal(since))
        rows = batch_metric_tables(recent)[table].where(F.col("window_end") > timestamp_literal(mark))
        write_table(rows, table)


def run_order_metrics(
    spark: SparkSession,
    wide_path: str,
    store_root: str,
    checkpoint_root: str,
    clock: str = "event",
    watermark: str = "5 minutes",
    drain: bool = False,
    state_partitions: int | None = None,
) -> None:
    """Process everything currently in the wide topic folder, then stop.

    With ``drain`` (event clock), the topic is treated as a finished, bounded
    input: windows still open at the end are written too (see
    :func:`drain_open_windows`).  ``state_partitions`` sets the state
    partitions of new checkpoints (default: the session's shuffle partitions).
    """
    use_utc(spark)
    with SessionConf(spark, {"spark.sql.shuffle.partitions": state_partitions}):
        queries = start_order_metrics(
            spark, stream_topic_files(spark, wide_path), store_root, checkpoint_root, clock, watermark,
            available_now=True,
        )
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
    if drain and clock == "event":
        marks = {table: _final_watermark(q) for table, q in zip(TABLE_ORDER, queries)}
        raw = spark.read.schema(ENVELOPE).parquet(wide_path)
        drain_open_windows(spark, raw, marks, store_writer(store_root))


def _stored_time_windows(spark: SparkSession, store_root: str) -> DataFrame:
    if not path_exists(spark, metric_table_path(store_root, "metrics_time_window")):
        schema = T.StructType(
            [
                T.StructField("window_type", T.StringType()),
                T.StructField("window_start", T.TimestampType()),
                T.StructField("window_end", T.TimestampType()),
                T.StructField("order_count", T.LongType()),
                T.StructField("total_amount", T.DecimalType(18, 2)),
                T.StructField("avg_amount", T.DecimalType(18, 2)),
                T.StructField("max_amount", T.DecimalType(18, 2)),
            ]
        )
        return spark.createDataFrame([], schema)
    return read_metric_table(spark, store_root, "metrics_time_window").select(*TIME_WINDOW_COLUMNS)


def replay_order_metrics(spark: SparkSession, base_dir: str, clock: str = "event") -> DataFrame:
    """Replay the archived wide topic through the metrics job into a fresh store.

    The archive is a finished input, so with the event clock the replay drains
    it: windows closed by the watermark are written by the stream, and those
    still open when the archive runs out are written at the end.  The fresh
    checkpoints get one state partition per core.  Returns the stored
    time-window rows.
    """
    run_dir = scratch_path(spark, f"order-metrics-{clock}")
    store = os.path.join(run_dir, "store")
    run_order_metrics(
        spark, table_path(base_dir, WIDE_TOPIC), store, os.path.join(run_dir, "checkpoints"), clock, drain=True,
        state_partitions=spark.sparkContext.defaultParallelism,
    )
    return _stored_time_windows(spark, store)


def replay_order_metrics_processing_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the wide topic with processing-time windows; returns the time-window rows."""
    return replay_order_metrics(spark, base_dir, clock="processing")
