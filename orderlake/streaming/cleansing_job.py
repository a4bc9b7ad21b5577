"""The order cleansing job as a Structured Streaming query.

header topic ─ decode ─ validate ─ deduplicate ─┐
                                                ├─ ±5 s interval join ─ foreachBatch: users, products, encode, write
line topic ─── decode ─ validate ─ deduplicate ─┘

* Both topics are read from their earliest position.
* Deduplication and the interval join keep state in the state store, bounded
  by event-time watermarks on the record time.  Replays of an archive give
  their fresh checkpoint one state partition per core.
* Each micro-batch of joined lines is enriched with the dimensions as they
  are at that moment (read again per batch); if a dimension cannot be read,
  the batch fails and is retried from the checkpoint.
* Wide lines are published as camelCase JSON messages.  The file sink writes
  each micro-batch to its own folder, replacing it on replay, so a restart
  from the checkpoint neither loses nor repeats rows.  A Kafka sink is
  at-least-once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.decode import decode_order_lines, decode_orders, decode_wide, encode_wide
from orderlake.operators.enrich import enrich_product, enrich_user
from orderlake.operators.interval_join import order_line_interval_join
from orderlake.operators.validate import valid_order_lines, valid_orders
from orderlake.schemas import ENVELOPE, WIDE_COLUMNS
from orderlake.session import SessionConf, scratch_path, use_utc
from orderlake.sources.archive import LINE_TOPIC, ORDER_TOPIC, WIDE_TOPIC, table_path
from orderlake.sources.dimensions import read_dimension
from orderlake.sources.topics import publish_to_kafka, publish_to_stored_topic, stream_topic_files
from orderlake.streaming.dedup import STATE_STORE_CONF, keep_first_within_stream


def joined_stream(
    raw_orders: DataFrame,
    raw_lines: DataFrame,
    watermark: str = "1 hour",
    ttl_seconds: int = 3600,
    lower_seconds: int = 5,
    upper_seconds: int = 5,
) -> DataFrame:
    """Decoded, valid, deduplicated headers and lines, paired within the interval."""
    headers = valid_orders(decode_orders(raw_orders)).drop("total_amount", "pay_time").withWatermark("event_ts", watermark)
    lines = valid_order_lines(decode_order_lines(raw_lines)).withWatermark("event_ts", watermark)
    headers = keep_first_within_stream(headers, "order_id", ttl_seconds)
    lines = keep_first_within_stream(lines, "detail_id", ttl_seconds)
    return order_line_interval_join(headers, lines, lower_seconds, upper_seconds)


def publish_to_files(sink_path: str) -> Callable[[DataFrame, int], None]:
    """A batch writer that stores (value, timestamp) messages, one folder per batch."""

    def write(messages: DataFrame, batch_id: int) -> None:
        messages.select("value", F.col("event_ts").alias("timestamp")).write.mode("overwrite").parquet(
            os.path.join(sink_path, f"batch={batch_id}")
        )

    return write


def publish_to_topic(broker: str, topic: str) -> Callable[[DataFrame, int], None]:
    """A batch writer that publishes the messages to a topic.

    ``broker`` is the address of Kafka servers (``host:port``, several with commas),
    where a repeated batch is published again, or the folder of topics kept as files.
    """
    if "/" in broker:
        return lambda messages, batch_id: publish_to_stored_topic(messages, os.path.join(broker, topic), batch_id)
    return lambda messages, batch_id: publish_to_kafka(messages, broker, topic)


def enrich_and_publish(
    read_users: Callable[[], DataFrame],
    read_products: Callable[[], DataFrame],
    publish: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """The per-batch step: look up users and products, encode, publish.

    Spark turns adaptive execution off inside the batches of a stateful query.
    The joined lines are therefore written out and looked up in the session of the
    dimensions, where the partitions of a hot user or product are split.  Each
    batch replaces the file of the one before.
    """
    held = []

    def step(joined: DataFrame, batch_id: int) -> None:
        users = read_users()
        if not held:
            held.append(scratch_path(users.sparkSession, "joined-lines"))
        joined.write.mode("overwrite").parquet(held[0])
        lines = users.sparkSession.read.schema(joined.schema).parquet(held[0])
        wide = enrich_product(enrich_user(lines, users), read_products())
        publish(encode_wide(wide), batch_id)

    return step


def start_order_cleansing(
    spark: SparkSession,
    raw_orders: DataFrame,
    raw_lines: DataFrame,
    read_users: Callable[[], DataFrame],
    read_products: Callable[[], DataFrame],
    publish: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = False,
    trigger_seconds: int | None = None,
    watermark: str = "1 hour",
):
    """Start the cleansing query; returns the StreamingQuery."""
    for key, value in STATE_STORE_CONF.items():
        spark.conf.set(key, value)
    joined = joined_stream(raw_orders, raw_lines, watermark=watermark)
    writer = joined.writeStream.foreachBatch(enrich_and_publish(read_users, read_products, publish)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.queryName(f"order_cleansing_{os.path.basename(checkpoint.rstrip('/'))}").start()


def run_order_cleansing(
    spark: SparkSession,
    orders_path: str,
    lines_path: str,
    users_path: str,
    products_path: str,
    sink_path: str | None,
    checkpoint: str,
    watermark: str = "1 hour",
    state_partitions: int | None = None,
    publish: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Process everything currently in the topic folders, then stop.

    ``orders_path`` and ``lines_path`` hold Parquet files of topic envelopes;
    dimensions are Parquet tables read again for every micro-batch.  The inner
    join emits each pair as soon as it matches, so the run skips the trailing
    batch that would only evict state; the next run evicts it instead.
    ``state_partitions`` sets the state partitions of a new checkpoint
    (default: the session's shuffle partitions).  Messages go to files under
    ``sink_path``, or to ``publish`` (see :func:`publish_to_topic`).
    """
    use_utc(spark)
    options = {"spark.sql.streaming.noDataMicroBatches.enabled": "false", "spark.sql.shuffle.partitions": state_partitions}
    with SessionConf(spark, options):
        query = start_order_cleansing(
            spark,
            stream_topic_files(spark, orders_path),
            stream_topic_files(spark, lines_path),
            lambda: read_dimension(spark, users_path),
            lambda: read_dimension(spark, products_path),
            publish or publish_to_files(sink_path),
            checkpoint,
            available_now=True,
            watermark=watermark,
        )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_published_wide(spark: SparkSession, sink_path: str) -> DataFrame:
    """Decode the wide messages a file sink has published."""
    raw = spark.read.parquet(sink_path).select(
        "value", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), "timestamp"
    )
    return decode_wide(raw).select(*WIDE_COLUMNS, "event_ts")


def replay_order_cleansing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the archived header and line topics through the streaming job.

    The run gets fresh sink and checkpoint folders under the session's
    checkpoint root; the published wide lines are returned decoded.
    """
    run_dir = scratch_path(spark, "order-cleansing")
    sink = os.path.join(run_dir, "wide_msgs")
    run_order_cleansing(
        spark,
        table_path(base_dir, ORDER_TOPIC),
        table_path(base_dir, LINE_TOPIC),
        table_path(base_dir, "user_info"),
        table_path(base_dir, "product_info"),
        sink,
        os.path.join(run_dir, "checkpoint"),
        state_partitions=spark.sparkContext.defaultParallelism,
    )
    return read_published_wide(spark, sink)


def publish_wide_topic(spark: SparkSession, base_dir: str, broker: str | None = None, topic: str = WIDE_TOPIC) -> DataFrame:
    """Run the cleansing job over the archived topics, publishing to ``topic`` as it goes, and decode what arrived there.

    ``broker`` is a folder of topics, by default a fresh one under the checkpoint root.
    """
    run_dir = scratch_path(spark, "wide-topic")
    broker = broker or os.path.join(run_dir, "topics")
    run_order_cleansing(
        spark, table_path(base_dir, ORDER_TOPIC), table_path(base_dir, LINE_TOPIC), table_path(base_dir, "user_info"),
        table_path(base_dir, "product_info"), None, os.path.join(run_dir, "checkpoint"),
        state_partitions=spark.sparkContext.defaultParallelism, publish=publish_to_topic(broker, topic))
    return decode_wide(spark.read.schema(ENVELOPE).parquet(os.path.join(broker, topic))).select(*WIDE_COLUMNS)
