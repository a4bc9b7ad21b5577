"""Monitoring of the raw topic feeds: how far messages arrive out of time order.

A message is behind when an earlier message of its topic partition (a lower
offset) carries a later record time.  The largest such gap is the watermark
delay a streaming job needs to keep every row.

Running maxima over offsets are computed without sending a whole topic
partition to one task: offsets are cut into fixed chunks, each chunk's
running maximum comes from a window over that chunk only, and the maximum
of all earlier chunks comes from a window over the per-chunk summaries
(one row per chunk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.timecols import floor_div
from orderlake.session import use_utc
from orderlake.sources.archive import LINE_TOPIC, ORDER_TOPIC, WIDE_TOPIC, read_topic

# Offsets per chunk; bounds the rows a chunk window sees (plus whole-row copies).
OFFSET_CHUNK = 1_000_000


def behind_seconds(envelopes: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Each message with ``behind``: seconds its record time lies before the
    latest record time at a lower offset of its partition (0 when none)."""
    ts_us = F.unix_micros(F.col("timestamp"))
    rows = envelopes.select("partition", "offset", ts_us.alias("t"), floor_div(F.col("offset"), chunk).alias("chunk"))
    chunk_max = rows.groupBy("partition", "chunk").agg(F.max("t").alias("chunk_t"))
    earlier = chunk_max.select(
        "partition",
        "chunk",
        F.max("chunk_t")
        .over(Window.partitionBy("partition").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("before_chunk"),
    )
    within = Window.partitionBy("partition", "chunk").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    ahead = rows.withColumn("before_row", F.max("t").over(within)).join(earlier, ["partition", "chunk"])
    latest = F.greatest(F.col("before_row"), F.col("before_chunk"))
    return ahead.select(
        "partition",
        "offset",
        F.coalesce(F.greatest(latest - F.col("t"), F.lit(0)), F.lit(0)).alias("behind_us"),
    ).withColumn("behind", F.col("behind_us") / 1_000_000)


def topic_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and partition: messages, messages behind an earlier offset, and
    the largest gap in seconds."""
    use_utc(spark)
    parts = []
    for topic in (ORDER_TOPIC, LINE_TOPIC, WIDE_TOPIC):
        behind = behind_seconds(read_topic(spark, base_dir, topic))
        parts.append(
            behind.groupBy("partition").agg(
                F.count(F.lit(1)).alias("messages"),
                F.count_if(F.col("behind_us") > 0).alias("late_messages"),
                F.max("behind").alias("max_behind_seconds"),
            ).select(F.lit(topic).alias("topic"), "partition", "messages", "late_messages", "max_behind_seconds")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


TOPIC_LATENESS_SQL = " UNION ALL ".join(
    f"""SELECT '{topic}' AS topic, "partition", COUNT(*) AS messages,
  COUNT(*) FILTER (WHERE behind > 0) AS late_messages, MAX(behind) / 1000000.0 AS max_behind_seconds
FROM (
  SELECT "partition",
    GREATEST(COALESCE(MAX(epoch_us("timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset"
      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us("timestamp"), 0), 0) AS behind
  FROM {topic})
GROUP BY "partition\""""
    for topic in (ORDER_TOPIC, LINE_TOPIC, WIDE_TOPIC)
)
