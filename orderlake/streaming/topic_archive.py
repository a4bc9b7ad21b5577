"""A lasting archive of topics, filled by a stream: every message once, by topic and day.

Brokers forget old messages and may deliver some of them twice.  The archive keeps
each (topic, partition, offset) once and unchanged, bad messages included, so that
backfills and repairs can run over any period.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.timecols import utc_date
from orderlake.session import scratch_path, use_utc
from orderlake.sources.archive import LINE_TOPIC, ORDER_TOPIC, WIDE_TOPIC, table_path
from orderlake.sources.metric_store import path_exists
from orderlake.sources.topics import stream_topic_files

MESSAGE = ["topic", "partition", "offset"]
ARCHIVE = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("event_ts", T.TimestampType()),
    T.StructField("value", T.StringType()), T.StructField("topic", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("batch", T.LongType())])


def _stored(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.schema(ARCHIVE).parquet(archive) if path_exists(spark, archive) else spark.createDataFrame([], ARCHIVE)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All archived messages: topic, day, partition, offset, event_ts and value."""
    return _stored(spark, archive).select("topic", "day", "partition", "offset", "event_ts", "value")


def read_archived_topic(spark: SparkSession, archive: str, topic: str) -> DataFrame:
    """One archived topic with the topic envelope, as the cleansing flow takes it."""
    return read_archive(spark, archive).where(F.col("topic") == topic).select(
        "value", "partition", "offset", F.col("event_ts").alias("timestamp"))


def store_new_messages(archive: str) -> Callable[[DataFrame, int], None]:
    """A batch writer that adds the messages which the archive does not hold yet.

    Copies of a message share its record time, so only the days of the batch are
    searched.  A repeated batch replaces the files of its first attempt.
    """

    def write(messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        messages = messages.select(*MESSAGE, F.col("timestamp").alias("event_ts"), "value", utc_date(F.col("timestamp")).alias("day"))
        days = [row.day for row in messages.select("day").distinct().collect()]
        known = _stored(spark, archive).where(F.col("day").isin(days) & (F.col("batch") != batch_id))
        new = messages.dropDuplicates(MESSAGE).join(known.select(*MESSAGE, "day"), [*MESSAGE, "day"], "left_anti")
        (
            new.withColumn("batch", F.lit(batch_id)).repartition("topic", "day", F.pmod("offset", F.lit(spark.sparkContext.defaultParallelism)))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("topic", "day", "batch").parquet(archive)
        )

    return write


def start_topic_archive(
    topics: dict[str, DataFrame], archive: str, checkpoint: str, available_now: bool = False, trigger_seconds: int = 600,
):
    """Archive raw topic streams, given by name; returns the StreamingQuery.

    Each batch adds at least one file per topic and day, so live runs collect ten
    minutes of messages by default.
    """
    named = [raw.withColumn("topic", F.lit(name)) for name, raw in topics.items()]
    stream = named[0]
    for other in named[1:]:
        stream = stream.unionByName(other)
    writer = stream.writeStream.foreachBatch(store_new_messages(archive)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")).start()


TOPICS = {"orders": ORDER_TOPIC, "lines": LINE_TOPIC, "wide": WIDE_TOPIC}
TOPIC_ARCHIVE_SQL = "\nUNION ALL\n".join(
    f"""SELECT DISTINCT '{name}' AS topic, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, "partition", "offset", "timestamp" AS event_ts, value
FROM {table}""" for name, table in TOPICS.items())


def archive_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream all three topics from their beginning into a fresh archive and read it back."""
    use_utc(spark)
    run_dir = scratch_path(spark, "topic-archive")
    archive = os.path.join(run_dir, "archive")
    streams = {name: stream_topic_files(spark, table_path(base_dir, table)) for name, table in TOPICS.items()}
    start_topic_archive(streams, archive, os.path.join(run_dir, "checkpoint"), available_now=True).awaitTermination()
    return read_archive(spark, archive)
