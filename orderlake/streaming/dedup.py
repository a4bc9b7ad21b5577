"""Exact streaming deduplication with a one-hour memory per key.

The rule is the batch one (``orderlake.operators.dedup``): per key, rows in
(event_ts, partition, offset) order; a row is kept when nothing was kept for
the key yet or when it is at least ``ttl`` after the last kept one.

Keys are dealt into a fixed number of buckets by their hash.  State is one value
per bucket, the time of the last kept row of each of its keys, so that a
micro-batch reads and writes state once per bucket and not once per key.  A
bucket forgets a key once the watermark has passed the end of its memory, and a
timer clears buckets that get no more rows, so state stays bounded by event time.
A call sees the rows of one bucket in one micro-batch only.  Rows older than the
watermark are late and dropped, as Spark's built-in stateful operators do.  The
output keeps ``event_ts`` as its event-time column, so a downstream interval join
bounds its own state too.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# State-store settings for the stateful jobs: RocksDB (required by the stateful
# processor) with changelog checkpointing, so a commit uploads the batch's
# changes rather than a full snapshot.  Rows are not counted, which would cost a
# read before each write.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Buckets of a new checkpoint.  More of them make the state smaller that a message rewrites, fewer make large batches faster.
BUCKETS = 1024

_LAST_KEPT = T.StructType([T.StructField("last_kept_us", T.StringType())])


class KeepFirstWithin(StatefulProcessor):
    """Per key of a bucket: keeps the first row and each row at least ``ttl`` after the last kept one."""

    def __init__(self, key: str, columns: list[str], ttl_seconds: int = 3600):
        self.key, self.columns, self.ttl_us = key, columns, ttl_seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last_kept = handle.getValueState("last_kept", _LAST_KEPT)

    def _end_of_memory(self, last: dict) -> int:
        """The first millisecond at which no key of ``last`` is remembered."""
        return -(-(max(last.values()) + self.ttl_us) // 1000)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        watermark_us = timerValues.getCurrentWatermarkInMs() * 1000
        rows = pd.concat(rows, ignore_index=True)
        rows = rows[rows["at_us"] >= watermark_us].sort_values(["at_us", "partition", "offset"])
        if rows.empty:
            return
        stored = self.last_kept.get()
        previous = {} if stored is None else dict(json.loads(stored[0]))
        last = {name: at for name, at in previous.items() if at + self.ttl_us > watermark_us}
        kept = []
        for place, (name, at) in enumerate(zip(rows[self.key].tolist(), rows["at_us"].tolist())):
            if name not in last or at - last[name] >= self.ttl_us:
                last[name] = at
                kept.append(place)
        if kept:
            self.last_kept.update((json.dumps(list(last.items())),))
            end = self._end_of_memory(last)
            if not previous or end != self._end_of_memory(previous):
                if previous:
                    self.handle.deleteTimer(self._end_of_memory(previous))
                self.handle.registerTimer(end)
            rows = rows.iloc[kept]
            yield rows.assign(event_ts=pd.to_datetime(rows["at_us"], unit="us", utc=True))[self.columns]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.last_kept.clear()
        return iter([])

    def close(self) -> None:
        pass


# Executors run the processor without needing this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def keep_first_within_stream(rows: DataFrame, key: str, ttl_seconds: int = 3600, buckets: int = BUCKETS) -> DataFrame:
    """Streaming form of :func:`orderlake.operators.dedup.keep_first_within`.

    ``rows`` must carry an event-time watermark on ``event_ts`` and the
    partition and offset columns; the others hold text, money or 32-bit integers.
    The session must use the RocksDB state store (see :data:`STATE_STORE_CONF`).
    ``buckets`` cannot change for the life of a checkpoint.
    """
    dealt = rows.withColumns({
        "bucket": F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"), "at_us": F.unix_micros("event_ts")})
    return dealt.groupBy("bucket").transformWithStateInPandas(
        statefulProcessor=KeepFirstWithin(key, rows.columns, ttl_seconds),
        outputStructType=rows.schema,
        outputMode="Append",
        timeMode="EventTime",
        eventTimeColumnName="event_ts",
    )
