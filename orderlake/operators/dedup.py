"""Deduplication of repeated messages with a one-hour memory.

Rule: per key, rows are taken in (event_ts, partition, offset) order; the first
row is kept, and a later row is kept when its event_ts is at least ``ttl``
after the last kept row's.  Dropped rows do not extend the memory, so repeats
at 0, 1800, 3599, 3600, 4000 and 7200 s keep 0, 3600 and 7200.

Batch plan, built so that no hot key ever meets in one task unbounded.  All steps
handle keys, times and positions only; the records themselves are fetched once,
by position, for the rows that stay.

1. One partially aggregated ``groupBy(key)`` finds each key's first row, its
   row count and the span between its first and last record time.  Keys whose
   repeats all lie within ``ttl`` of the first (nearly all: producer retries,
   whole-row copies) are finished here: their output is the first row.
2. Keys spanning ``ttl`` or more collapse copies at one instant (only the
   first by partition and offset can be kept; another partial aggregate).
   Keys with at most ``fold_limit`` rows are then folded whole: their sorted
   rows are walked with ``aggregate``, appending a row when it is at least
   ``ttl`` after the last one appended.
3. Larger keys are resolved without gathering them: each row gets a pointer
   to the first row at least ``ttl`` later (found with windows over one key
   and one minute at a time, plus per-minute summaries), and the
   kept rows are the pointer chain from the key's first row, enumerated by
   pointer doubling with joins on unique (key, time) ids.  This path runs only
   when such keys exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.timecols import floor_div
from orderlake.session import checkpoint_root

_MICROS = 1_000_000
# Keys with more rows than this (counted before copies collapse, so an upper bound) are never gathered into one row.
FOLD_LIMIT = 100_000


def keep_first_within(
    rows: DataFrame, key: str, ttl_seconds: int = 3600, fold_limit: int = FOLD_LIMIT
) -> DataFrame:
    """Keep the first row per ``key`` and each row at least ``ttl_seconds`` after
    the last kept one.  ``rows`` needs event_ts, partition and offset; rows equal in
    all three and the key are copies, of which one stays.  Rows without a key are
    left out."""
    place = [key, "event_ts", "partition", "offset"]
    kept = _kept_places(rows.select(*place).where(F.col(key).isNotNull()), key, ttl_seconds * _MICROS, fold_limit)
    return rows.join(kept, place, "left_semi").dropDuplicates(place).select(*rows.columns)


def _kept_places(rows: DataFrame, key: str, ttl: int, fold_limit: int) -> DataFrame:
    """The key, event_ts, partition and offset of every row that stays."""
    cols = rows.columns
    ts_us = F.unix_micros(F.col("event_ts"))
    checkpoint_root(rows.sparkSession)
    # One row per key; pinned once so every branch below (and the check for
    # large keys) reads it instead of aggregating the input again.
    per_key = rows.groupBy(key).agg(
        F.min(F.struct("event_ts", "partition", "offset")).alias("first"),
        (F.max(ts_us) - F.min(ts_us)).alias("span_us"),
        F.count(F.lit(1)).alias("n"),
    ).checkpoint()
    short = per_key.where(F.col("span_us") < ttl).select(key, "first.*")
    long_keys = per_key.where(F.col("span_us") >= ttl).select(key, "n")
    long_rows = rows.join(long_keys.select(key), key, "left_semi")
    instants = long_rows.groupBy(key, "event_ts").agg(F.min(F.struct("partition", "offset")).alias("at")).select(
        key, F.unix_micros("event_ts").alias("t"), F.struct(key, "event_ts", "at.partition", "at.offset").alias("r"))
    small = instants.join(long_keys.where(F.col("n") <= fold_limit).select(key), key, "left_semi")
    out = short.unionByName(_fold_whole_keys(small, key, ttl, cols))
    large_keys = long_keys.where(F.col("n") > fold_limit).select(key)
    if not large_keys.isEmpty():
        large = instants.join(large_keys, key, "left_semi")
        out = out.unionByName(_chain_large_keys(large, key, ttl, cols))
    return out


def _fold_whole_keys(instants: DataFrame, key: str, ttl: int, cols: list[str]) -> DataFrame:
    """Fold each key's time-ordered instants (at most the fold limit per key)."""
    gathered = instants.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("t", "r"))).alias("rows"))
    kept = F.aggregate(
        F.slice("rows", 2, F.size("rows")),
        F.array(F.col("rows")[0]),
        lambda acc, x: F.when(x["t"] >= F.element_at(acc, -1)["t"] + ttl, F.concat(acc, F.array(x))).otherwise(acc),
    )
    return gathered.select(F.explode(kept).alias("k")).select("k.r.*").select(*cols)


# Width of the slices in which next-row lookups sort a key's rows.
PROBE_SLICE_SECONDS = 60


def _next_pointers(instants: DataFrame, key: str, ttl: int, slice_us: int = PROBE_SLICE_SECONDS * _MICROS) -> DataFrame:
    """For every instant t of a key, ``nxt``: the first instant at or after t + ttl (or NULL).

    The probe t + ttl falls in some slice (``slice_us`` long) of the key's
    time line.  The first instant at or after it within that slice is found
    by sorting the slice's instants together with the probes that land in
    it, one window per key and slice.  Otherwise the answer is the first
    instant of a later slice: per-slice first instants (one row per key and
    non-empty slice) and the probed slices (one row per key and probed slice)
    are sorted per key, newest first, and a running minimum gives each probed
    slice the first instant of any later slice.  Those windows see slices,
    whose number is bounded by the key's time span, not by its rows.
    """
    reals = instants.select(key, "t", floor_div(F.col("t"), slice_us).alias("s"))
    probes = reals.select(key, F.col("t").alias("src"), (F.col("t") + ttl).alias("at")).withColumn(
        "s", floor_div(F.col("at"), slice_us)
    )
    # Within the probe's slice.
    in_slice = Window.partitionBy(key, "s").orderBy("at", "kind").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    hits = (
        probes.select(key, "s", "at", F.lit(0).alias("kind"), "src")
        .unionByName(reals.select(key, "s", F.col("t").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("long").alias("src")))
        .withColumn("hit", F.min(F.when(F.col("kind") == 1, F.col("at"))).over(in_slice))
        .where(F.col("kind") == 0)
        .select(key, "s", F.col("src").alias("t"), "hit")
    )
    # First instant of any slice after the probed one.
    firsts = reals.groupBy(key, "s").agg(F.min("t").alias("first_t")).withColumn("kind", F.lit(1))
    probed = probes.select(key, "s").distinct().withColumn("first_t", F.lit(None).cast("long")).withColumn("kind", F.lit(0))
    newest_first = Window.partitionBy(key).orderBy(F.col("s").desc(), F.col("kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    later = (
        firsts.unionByName(probed)
        .withColumn("fallback", F.min("first_t").over(newest_first))
        .where(F.col("kind") == 0)
        .select(key, "s", "fallback")
    )
    return hits.join(later, [key, "s"], "left").select(key, "t", F.coalesce("hit", "fallback").alias("nxt"))


def _chain_large_keys(instants: DataFrame, key: str, ttl: int, cols: list[str]) -> DataFrame:
    """Kept instants of large keys: the ``nxt`` chain from each key's first instant.

    Jump tables J_k (2^k steps ahead) are built by self-joins on (key, t); the
    chain's positions 0 .. 2^K - 1 are then enumerated from the first instant,
    adding J_k of every known position for k = K-1 .. 0.  Each table is
    checkpointed so plans stay small.  K covers the longest possible chain: a
    key spanning s microseconds keeps at most s / ttl + 1 rows.
    """
    span = instants.groupBy(key).agg((F.max("t") - F.min("t")).alias("s")).agg(F.max("s")).first()[0]
    rounds = max(1, int(span // ttl + 1).bit_length())
    jump = _next_pointers(instants, key, ttl).select(key, "t", F.col("nxt").alias("to")).checkpoint()
    tables = [jump]
    for _ in range(rounds - 1):
        prev = tables[-1]
        step = prev.alias("a").join(
            prev.alias("b"), (F.col(f"a.{key}") == F.col(f"b.{key}")) & (F.col("a.to") == F.col("b.t")), "left"
        ).select(F.col(f"a.{key}").alias(key), F.col("a.t").alias("t"), F.col("b.to").alias("to"))
        tables.append(step.checkpoint())
    positions = instants.groupBy(key).agg(F.min("t").alias("t"))
    for table in reversed(tables):
        reached = positions.join(table, [key, "t"]).where(F.col("to").isNotNull()).select(key, F.col("to").alias("t"))
        positions = positions.unionByName(reached).distinct().checkpoint()
    return instants.join(positions, [key, "t"], "left_semi").select("r.*").select(*cols)


def dedup_orders(valid_headers: DataFrame, ttl_seconds: int = 3600) -> DataFrame:
    """Drop repeated headers: first valid record per order_id, remembered for ``ttl``."""
    return keep_first_within(valid_headers, "order_id", ttl_seconds)


def dedup_order_lines(valid_lines: DataFrame, ttl_seconds: int = 3600) -> DataFrame:
    """Drop repeated lines: first valid record per detail_id, remembered for ``ttl``."""
    return keep_first_within(valid_lines, "detail_id", ttl_seconds)
