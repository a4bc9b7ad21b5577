"""Mix sources to target weights: Sainte-Lague apportionment of equal blocks of words.

Each source's documents form one stream of words, laid out over as many shards
as its size calls for, in a seeded order, and cut into equal blocks.  A source's target becomes a whole
number of blocks, and so does the part of every shard; each shard then gives
its first blocks in the seeded order, starting again from the top when it must
repeat them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.staging import staged

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 16
# Shards are that large at least, thousands of blocks, unless the source itself is smaller.
WORDS_PER_SHARD = 100_000
MAX_SOURCE_SHARDS = 10_000
SEED = 17


def word_count(text) -> F.Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def apportion(weights: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Lague: hand out ``seats`` one by one to the highest ``weight / (2 * own seats + 1)``.

    Ties go to the earlier entry.  Starting from rounded shares leaves only a
    few seats to hand out or take back.
    """
    weights = np.asarray(weights, float)
    if not len(weights) or weights.sum() <= 0:
        return np.zeros(len(weights), np.int64)
    own = np.floor(weights * (seats / weights.sum()) + 0.5).astype(np.int64)
    while (missing := seats - own.sum()) > 0:
        best = np.argsort(-weights / (2 * own + 1), kind="stable")[: max(1, missing // 2)]
        own[best] += 1
    while (surplus := own.sum() - seats) > 0:
        last = np.where(own > 0, weights / np.maximum(2 * own - 1, 1), np.inf)
        worst = np.argsort(last[::-1], kind="stable")[: max(1, surplus // 2)]
        own[len(own) - 1 - worst] -= 1
    return own


def capped_targets(weights: np.ndarray, limits: np.ndarray, total: float) -> np.ndarray:
    """Share ``total`` by weight, with no target above its limit; the excess goes to the others by weight."""
    targets, open_ = np.zeros(len(weights)), np.ones(len(weights), bool)
    while open_.any():
        share = weights * (total - targets[~open_].sum()) / weights[open_].sum()
        full = open_ & (share >= limits)
        if not full.any():
            targets[open_] = share[open_]
            break
        targets[full] = limits[full]
        open_ &= ~full
    return targets


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
    weights: tuple[float, ...] = SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE, max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """How many words of each document a mix takes: ``doc_id, size, source_size, target, taken``.

    Sources take the ``weights`` in turn by name, NULL (a source of its own) last.
    The mix holds ``total_share`` times all words, no source or document more than
    ``max_repeats`` times.  A source's ``taken`` words differ from its target by
    less than a block for each shard it lies in; a document at the end of a quota
    is taken in part.  The same documents give the same mix, in any row order.
    Documents without words are returned with 0 taken.

    Only the table of sources, one row each, passes through the driver.
    """
    spark = docs.sparkSession
    sizes = staged(
        docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).cast("string").alias("source"),
                    word_count(F.col(text_column)).alias("size")),
        "source-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    source_sizes = np.array([row["size"] for row in totals], float)
    turn = np.resize(np.array(weights, float), len(totals))
    targets = capped_targets(turn, max_repeats * source_sizes, total_share * source_sizes.sum())
    quotas = apportion(targets, int(round(targets.sum() / BLOCK_WORDS)))
    shards = np.clip(source_sizes // WORDS_PER_SHARD, 1, MAX_SOURCE_SHARDS)
    sources = spark.createDataFrame(
        [(row["source"], int(row["size"]), float(t), int(q), int(n)) for row, t, q, n in zip(totals, targets, quotas, shards)],
        "source string, source_size long, target double, source_blocks long, shards long")

    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    sharded = sizes.join(F.broadcast(sources), same_source(sizes, sources)).drop(sources["source"]).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("shards")))

    def share_out(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard")
        return shards.assign(blocks=apportion(shards["shard_size"].to_numpy(), int(shards["source_blocks"].iloc[0])))

    shard_quotas = (
        sharded.groupBy("source", "shard", "source_blocks").agg(F.sum("size").alias("shard_size"))
        .groupBy("source")
        .applyInPandas(share_out, "source string, shard long, source_blocks long, shard_size long, blocks long")
    )
    in_order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    placed = sharded.withColumn("end", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    quota = F.col("blocks") * BLOCK_WORDS
    taken = sum(
        F.greatest(F.lit(0), F.least(F.col("size"), quota - repeat * F.col("shard_size") - F.col("end") + F.col("size")))
        for repeat in range(max_repeats)
    )
    return (
        placed.join(shard_quotas, same_source(placed, shard_quotas) & (placed["shard"] == shard_quotas["shard"]))
        .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
    )


def repeat_documents(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, to the nearest whole number."""
    times = mix.select(
        F.col("doc_id").alias("_mix_id"),
        F.floor(F.col("taken") / F.greatest(F.col("size"), F.lit(1)) + 0.5).cast("int").alias("_times")).where("_times > 0")
    return (
        docs.join(times, docs[id_column] == F.col("_mix_id"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
        .select(*[docs[c] for c in docs.columns])
    )
