"""Sales metrics that are current after every micro-batch: one stream stores sums, and readers add them up.

The wide topic is decoded once.  Each micro-batch is reduced to sums per window and
category, brand, city or buyer, which are written to a folder of the batch's own.
The five metric tables are those sums added up over all batches.  So a batch
writes its own rows only, the stream keeps no state, late lines count in their
window, and a batch that runs again replaces its own folder.

Each batch adds a folder, and reading lists them all.  :func:`store_days` moves
finished days to the metric store; a new folder for the sums can then be started.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.money import money_sum
from orderlake.functions.timecols import floor_to, utc_day_key
from orderlake.operators.metrics import finish_brand_top, finish_category_top, finish_user_level, roll_up_windows
from orderlake.schemas import TIME_WINDOW_COLUMNS
from orderlake.session import scratch_path, use_utc
from orderlake.sources.archive import WIDE_TOPIC, table_path
from orderlake.sources.metric_store import replace_metric_days
from orderlake.sources.topics import stream_topic_files
from orderlake.streaming.metrics_job import paid_wide_stream

SUMS_SCHEMA = (
    "kind string, window_start timestamp, name string, user_id string, lines long, units long, amount decimal(28,2), largest decimal(18,2)")
WINDOW_MINUTES = 5


def sales_sums(paid: DataFrame, time_col: str = "event_ts") -> DataFrame:
    """Lines, units, amount and largest amount of paid lines per minute, and per five minutes and name.

    ``kind`` tells what ``name`` is: a category, brand, city or user level, the last
    with its buyers; it is NULL for ``all``.  Lines without an amount or a name do not count.
    """
    def group(kind: str, minutes: int, name, user=F.lit(None)):
        return F.struct(F.lit(kind).alias("kind"), floor_to(F.col(time_col), minutes * 60).alias("window_start"),
                        name.cast("string").alias("name"), user.cast("string").alias("user_id"))

    groups = F.array(
        group("all", 1, F.lit(None)), group("category", WINDOW_MINUTES, F.col("category")), group("brand", WINDOW_MINUTES, F.col("brand")),
        group("city", WINDOW_MINUTES, F.col("user_city")), group("user_level", WINDOW_MINUTES, F.col("user_level"), F.col("user_id")))
    lines = paid.where(F.col("detail_amount").isNotNull()).select(F.explode(groups).alias("g"), "product_num", "detail_amount")
    return (
        lines.where("g.kind = 'all' OR g.name IS NOT NULL").groupBy("g.kind", "g.window_start", "g.name", "g.user_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("product_num"), F.lit(0)).cast("long").alias("units"),
             F.sum("detail_amount").cast("decimal(28,2)").alias("amount"), F.max("detail_amount").alias("largest"))
    )


def added_up(sums: DataFrame) -> dict[str, DataFrame]:
    """The five metric tables, by stored table name, from the sums of any number of batches."""
    def windows(kind: str, name: str, *more: str) -> DataFrame:
        return (
            sums.where(F.col("kind") == kind).groupBy("window_start", F.col("name").alias(name), *more)
            .agg(F.sum("units").alias("sales_count"), money_sum(F.col("amount")).alias("sales_amount"), F.sum("lines").alias("order_count"))
            .withColumn("window_end", F.col("window_start") + F.make_dt_interval(mins=F.lit(WINDOW_MINUTES)))
        )

    minutes = sums.where("kind = 'all'").select(
        F.col("window_start").alias("start"), F.col("lines").alias("n"), F.col("amount").alias("total"), F.col("largest").alias("top"))
    buyers = windows("user_level", "user_level", "user_id").withColumnsRenamed({"order_count": "n", "sales_amount": "amount"})
    return {
        "metrics_time_window": roll_up_windows(minutes),
        "metrics_category_top": finish_category_top(windows("category", "category")),
        "metrics_user_level": finish_user_level(buyers),
        "metrics_city": windows("city", "city").select(
            "window_start", "window_end", "city", "order_count", F.col("sales_amount").alias("total_amount")),
        "metrics_brand_top": finish_brand_top(windows("brand", "brand")),
    }


def start_running_metrics(
    raw_wide: DataFrame, sums_path: str, checkpoint_path: str, clock: str = "event", trigger_seconds: int | None = 5,
):
    """Start the stream; with ``trigger_seconds`` None it takes what the topic holds now and ends.

    ``clock`` "event" puts a line in the window of its record time, "processing" in
    that of the micro-batch that reads it, also when the batch runs again.
    """
    if clock not in ("event", "processing"):
        raise ValueError(f"unknown clock {clock!r}")
    paid = paid_wide_stream(raw_wide).withColumn("counted_at", F.col("event_ts") if clock == "event" else F.current_timestamp())

    def write(batch: DataFrame, batch_id: int) -> None:
        sums = sales_sums(batch, "counted_at").withColumn("day", utc_day_key(F.col("window_start")))
        sums.write.mode("overwrite").partitionBy("day").parquet(os.path.join(sums_path, f"batch={batch_id}"))

    use_utc(raw_wide.sparkSession)
    trigger = {"availableNow": True} if trigger_seconds is None else {"processingTime": f"{trigger_seconds} seconds"}
    return paid.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path).trigger(**trigger).start()


def running_tables(spark: SparkSession, sums_path: str, first_day: int | None = None, last_day: int | None = None) -> dict[str, DataFrame]:
    """The five metric tables as of the last micro-batch, for the given UTC days (``yyyyMMdd``; None: open)."""
    use_utc(spark)
    sums = spark.read.schema(SUMS_SCHEMA + ", batch long, day int").parquet(sums_path)
    if first_day is not None:
        sums = sums.where(F.col("day") >= first_day)
    if last_day is not None:
        sums = sums.where(F.col("day") <= last_day)
    return added_up(sums)


def store_days(spark: SparkSession, sums_path: str, store_root: str, first_day: int, last_day: int) -> None:
    """Make the sums of finished days the content of the metric store for these days."""
    for table, rows in running_tables(spark, sums_path, first_day, last_day).items():
        replace_metric_days(rows, store_root, table, first_day, last_day)


def replay_running_metrics(spark: SparkSession, base_dir: str, clock: str = "event") -> DataFrame:
    """Run the archived wide topic through the stream and return the time windows that its sums give."""
    run_dir = scratch_path(spark, "running-metrics")
    sums = os.path.join(run_dir, "sums")
    start_running_metrics(
        stream_topic_files(spark, table_path(base_dir, WIDE_TOPIC)), sums, os.path.join(run_dir, "checkpoint"), clock, trigger_seconds=None,
    ).awaitTermination()
    return running_tables(spark, sums)["metrics_time_window"].select(*TIME_WINDOW_COLUMNS)


def replay_processing_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same with windows on the processing clock."""
    return replay_running_metrics(spark, base_dir, clock="processing")
