"""Streaming form of the interval join of order lines to their headers.

Both sides are cut into slices of time, as in the batch form, and dealt into a
fixed number of buckets by order and slice.  State holds the rows that a bucket
got in one micro-batch as one value under the times that they span, so that the
state store is called once per bucket and micro-batch and not once per row, and
a later micro-batch reads only values near its own times.  A timer removes each
value once the watermark has passed all partners that its rows can have.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

# Buckets of a new checkpoint, as in ``orderlake.streaming.dedup``.
BUCKETS = 1024

_HEADER_FIELDS = {"user_id": "string", "order_status": "int", "create_time": "string"}
_LINE_FIELDS = {"detail_id": "string", "product_id": "string", "product_num": "int", "product_price": "long", "detail_amount": "long"}
_KEY = ["order_id", "slice"]
_PAIRS = ", ".join(f"{name} {kind}" for name, kind in {"order_id": "string", **_HEADER_FIELDS, **_LINE_FIELDS, "at_us": "long"}.items())


class PairWithin(StatefulProcessor):
    """Pairs each line with every header of its order and slice that is within the interval, in whichever order they come."""

    def __init__(self, lower_us: int, upper_us: int):
        self.lower_us, self.upper_us = lower_us, upper_us
        self.reach_us = max(lower_us, upper_us)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.earlier = handle.getMapState("earlier", "oldest_us long, newest_us long, number long", "rows binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        rows = pd.concat(rows, ignore_index=True).drop(columns="bucket", errors="ignore")
        oldest, newest = int(rows["at_us"].min()), int(rows["at_us"].max())
        spans = [tuple(span) for span in self.earlier.keys()]
        near = [
            pa.ipc.open_stream(bytes(self.earlier.getValue(span)[0])).read_pandas()
            for span in spans if span[1] >= oldest - self.reach_us and span[0] <= newest + self.reach_us]
        number = 1 + max((span[2] for span in spans), default=0)
        self.earlier.updateValue((oldest, newest, number), (self._packed(rows),))
        self.handle.registerTimer(self._end(newest))
        pairs = self._pairs(pd.concat([rows.assign(fresh=True), *[part.assign(fresh=False) for part in near]], ignore_index=True))
        if len(pairs):
            yield pairs

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        for span in [tuple(span) for span in self.earlier.keys()]:
            if self._end(span[1]) <= expiredTimerInfo.getExpiryTimeInMs():
                self.earlier.removeKey(span)
        return iter([])

    def close(self) -> None:
        pass

    def _end(self, newest_us: int) -> int:
        """The first millisecond at which rows up to this time can get no more partners."""
        return (newest_us + self.reach_us) // 1000 + 1

    @staticmethod
    def _packed(rows: pd.DataFrame) -> bytes:
        table, sink = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as writer:
            writer.write_table(table)
        return sink.getvalue().to_pybytes()

    def _pairs(self, rows: pd.DataFrame) -> pd.DataFrame:
        """All pairs with a fresh row; their time is the later of the two."""
        headers = rows.loc[rows["is_header"], [*_KEY, "at_us", "fresh", *_HEADER_FIELDS]]
        lines = rows.loc[~rows["is_header"], [*_KEY, "at_us", "fresh", *_LINE_FIELDS]]
        pairs = lines.merge(headers, on=_KEY, suffixes=("", "_header"))
        after = pairs["at_us"] - pairs["at_us_header"]
        pairs = pairs[(after >= -self.lower_us) & (after <= self.upper_us) & (pairs["fresh"] | pairs["fresh_header"])]
        return pairs.assign(at_us=pairs[["at_us", "at_us_header"]].max(axis=1))[["order_id", *_HEADER_FIELDS, *_LINE_FIELDS, "at_us"]]


# Executors run the processor without needing this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pair_within_stream(headers: DataFrame, lines: DataFrame, lower_seconds: int, upper_seconds: int, buckets: int = BUCKETS) -> DataFrame:
    """Pair streams of headers and lines, each with its ``slice`` of time.

    Both must carry an event-time watermark on ``event_ts``, and the session must
    use the RocksDB state store.  ``buckets`` cannot change for the life of a
    checkpoint.
    """
    cents = lambda name: (F.col(name) * 100).cast("long").alias(name)
    money = lambda name: (F.col(name).cast("decimal(18,0)") / 100).cast("decimal(18,2)").alias(name)
    # Numbers that a side lacks are 0, because pandas would turn columns with gaps into floats.
    absent = lambda fields: [F.lit(None if kind == "string" else 0).cast(kind).alias(name) for name, kind in fields.items()]
    own = lambda is_header: [*_KEY, "event_ts", F.unix_micros("event_ts").alias("at_us"), F.lit(is_header).alias("is_header")]
    both = headers.select(*own(True), *_HEADER_FIELDS, *absent(_LINE_FIELDS)).union(lines.select(
        *own(False), *absent(_HEADER_FIELDS), "detail_id", "product_id", "product_num", cents("product_price"), cents("detail_amount")))
    dealt = both.withColumn("bucket", F.pmod(F.xxhash64(*_KEY), F.lit(buckets)).cast("int"))
    pairs = dealt.groupBy("bucket").transformWithStateInPandas(
        statefulProcessor=PairWithin(lower_seconds * 1_000_000, upper_seconds * 1_000_000),
        outputStructType=_PAIRS, outputMode="Append", timeMode="EventTime")
    return pairs.select(
        "order_id", *_HEADER_FIELDS, "detail_id", "product_id", "product_num", money("product_price"), money("detail_amount"),
        F.timestamp_micros("at_us").alias("event_ts"))
