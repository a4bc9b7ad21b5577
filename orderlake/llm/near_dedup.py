"""Near-duplicate documents by MinHash and an LSH forest.

A document is the set of its word shingles.  Every tree of the forest sorts all
signatures by a different order of their positions, so that documents with a
long common prefix are neighbours.  Where few documents share a prefix, all of
them are compared; in a dense region only the nearest in the sort order, which
share the deepest prefix, and the documents that matched most others there.
What this leaves out is found by an exact join on each document's rarest
shingles.  Links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.components import connected_components
from orderlake.llm.staging import staged
from orderlake.llm.textbytes import NON_SPACE_BYTES, TO_LOWER, SliceHasher, find_words, mix, ragged_index, rolling_grams, text_chunks

SHINGLE_WORDS = 5
MIN_PERCENT = 80

HASHES = 64
TREES = 16
# Neighbours share at least this many of a tree's positions.
MIN_DEPTH = HASHES // TREES
# Rows of a region that are compared with each other at a time, and hubs kept from earlier ones.
WINDOW = 64
HUBS = 32
# Estimates from 64 one-byte positions may fall this far short of the true similarity.
MARGIN = 0.17
# Candidates that a document takes from a block, most similar first.
TRIES = 4
# Candidates over all trees that a document has confirmed in the second pass, most similar first.
SECOND_PASS_CANDIDATES = 32
# Shingles are counted by this many bits of their hash.  Counts only order them.
COUNT_BITS = 20

_MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, and each one's first index.

    A text of fewer than ``size`` words is one shingle; one without words has none.
    """
    data = TO_LOWER[data]
    starts, ends, first = find_words(data, offsets, NON_SPACE_BYTES)
    words, counts = SliceHasher(data)(starts, ends), np.diff(first)
    sets: list[np.ndarray] = [np.empty(0, np.uint64)] * len(counts)
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        grams, begins, _ = rolling_grams(words, first, length)
        for doc, gram in zip(short, grams[np.searchsorted(begins, first[short])]):
            sets[doc] = np.array([gram])
    grams, _, gram_first = rolling_grams(words, first, size)
    for doc in np.flatnonzero(counts >= size):
        sets[doc] = np.unique(grams[gram_first[doc] : gram_first[doc + 1]])
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def min_hashes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One byte of each of ``HASHES`` minimum hashes per document; zeros for an empty set."""
    signatures = np.zeros((len(first) - 1, HASHES), np.uint8)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        for i, multiplier in enumerate(_MULTIPLIERS):
            smallest = np.minimum.reduceat((values * multiplier) >> np.uint64(16), first[filled])
            signatures[filled, i] = mix(smallest) & np.uint64(0xFF)
    return signatures


def sign_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles, set_hash, signature`` of every whole text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_chunks(batch, "text"):
                values, first = shingle_sets(data, offsets, shingle_words)
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])
                signatures = min_hashes(values, first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first)),
                     pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)),
                     pa.array([row.tobytes() for row in signatures], pa.binary())],
                    names=["doc_id", "n_shingles", "set_hash", "signature"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_shingles", T.LongType()),
                           T.StructField("set_hash", T.LongType()), T.StructField("signature", T.BinaryType())])
    return docs.mapInArrow(rows, schema)


class _Region:
    """Documents of one tree that share a prefix, met in sort order."""

    def __init__(self):
        self.ids = self.groups = self.sizes = self.matches = np.empty(0, np.int64)
        self.signatures = np.empty((0, HASHES), np.uint8)

    def compare(self, ids: np.ndarray, groups: np.ndarray, sizes: np.ndarray, signatures: np.ndarray, least: float):
        """Candidate pairs (arrays of both ids and estimated similarity) of new rows with kept and earlier new ones.

        Pairs within a group are left out.  Of the others, the document of the
        smaller group takes the ``TRIES`` most similar ones.
        """
        kept = len(self.ids)
        ids, groups, sizes = (np.concatenate(p) for p in ((self.ids, ids), (self.groups, groups), (self.sizes, sizes)))
        everyone = np.concatenate([self.signatures, signatures])
        alike = np.mean(signatures[:, None, :] == everyone[None, :, :], axis=2, dtype=np.float32)
        alike[np.arange(kept, len(ids))[:, None] <= np.arange(len(ids))[None, :]] = 0
        near = alike >= least
        new, old = np.nonzero(near)
        alike, new = alike[new, old], new + kept
        matches = np.concatenate([self.matches, near.sum(axis=1)]) + np.bincount(old, minlength=len(ids))

        apart = (groups[new] != groups[old]) | (groups[new] < 0)
        new, old, alike = new[apart], old[apart], alike[apart]
        swap = sizes[new] > sizes[old]
        # Earlier documents ask once more, in the block after their own.
        asking = ~swap | (old >= kept - WINDOW // 2)
        new, old, alike, swap = new[asking], old[asking], alike[asking], swap[asking]
        asks, other = np.where(swap, old, new), np.where(swap, new, old)
        order = np.lexsort((-alike, asks))
        asks, other, alike = asks[order], other[order], alike[order]
        place = np.arange(len(asks))
        fresh = np.append(True, asks[1:] != asks[:-1])[: len(asks)]
        best = place - np.maximum.accumulate(np.where(fresh, place, 0)) < TRIES

        recent = np.arange(len(ids)) >= len(ids) - WINDOW // 2
        keep = np.sort(np.argsort(-(matches + recent * (1 << 40)), kind="stable")[: WINDOW // 2 + HUBS])
        self.ids, self.groups, self.sizes, self.matches = ids[keep], groups[keep], sizes[keep], matches[keep]
        self.signatures = everyone[keep]
        return ids[asks[best]], ids[other[best]], alike[best]


def candidate_pairs(classes: DataFrame, min_percent: int) -> DataFrame:
    """``a, b, alike``: documents that some tree of the forest puts near each other, with their estimated similarity.

    ``classes`` has ``doc_id, signature, component, component_size``.  Pairs within
    a component are left out; component -1 stands for a document without one.
    """
    least = min_percent / 100 - MARGIN

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, prefix = _Region(), None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, groups, sizes = (batch.column(name).to_numpy() for name in ("doc_id", "component", "component_size"))
            ordered = np.frombuffer(b"".join(batch.column("ordered").to_pylist()), np.uint8).reshape(-1, HASHES)
            prefixes = np.column_stack([batch.column("tree").to_numpy().astype(np.uint8), ordered[:, :MIN_DEPTH]])
            begins = np.flatnonzero(np.append(True, (prefixes[1:] != prefixes[:-1]).any(axis=1)))
            pairs = []
            for start, end in zip(begins, np.append(begins[1:], len(ids))):
                key = prefixes[start].tobytes()
                if key != prefix:
                    region, prefix = _Region(), key
                    if end - start == 1 and end < len(ids):
                        continue
                for at in range(start, end, WINDOW):
                    some = slice(at, min(at + WINDOW, end))
                    pairs.append(region.compare(ids[some], groups[some], sizes[some], ordered[some], least))
            if pairs:
                a, b, alike = map(np.concatenate, zip(*pairs))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(alike.astype(float))], names=["a", "b", "alike"])

    rotated = F.expr(f"concat(substring(signature, tree * {MIN_DEPTH} + 1), substring(signature, 1, tree * {MIN_DEPTH}))")
    order = ["tree", "ordered", "doc_id"]
    return (
        classes.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
        .select("tree", rotated.alias("ordered"), "doc_id", "component", "component_size")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(rows, "a long, b long, alike double")
    )


def _sets_of(docs: DataFrame, shingle_words: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_chunks(batch, "text"):
                values, first = shingle_sets(data, offsets, shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))],
                    names=["doc_id", "shingles"])

    return docs.mapInArrow(rows, "doc_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough, as links."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(100 * shared >= min_percent * (F.size("a_set") + F.size("b_set") - shared))
        .select(F.col("a").alias("node"), F.col("b").alias("other"))
    )


def crowded_documents(classes: DataFrame) -> DataFrame:
    """``doc_id`` of all documents in regions too large for the forest to compare everything there."""
    prefix = F.expr(f"substring(signature, tree * {MIN_DEPTH} + 1, {MIN_DEPTH})")
    placed = classes.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))).select("doc_id", "tree", prefix.alias("prefix"))
    regions = placed.groupBy("tree", "prefix").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > WINDOW)
    return placed.join(regions, ["tree", "prefix"], "left_semi").select("doc_id").distinct()


def _slots(values: np.ndarray) -> np.ndarray:
    return mix(values) >> np.uint64(64 - COUNT_BITS)


def _flat_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of all documents of a batch, and the row of each."""
    column = batch.column("shingles")
    return column.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()))


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How often the shingles of each slot occur in all ``sets``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            counts += np.bincount(_slots(_flat_sets(batch)[0]).astype(np.int64), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])

    table = sets.mapInArrow(rows, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[table.column("slot").to_numpy()] = table.column("n").to_numpy()
    return np.minimum(counts, (1 << 31) - 1)


def remaining_pairs(sets: DataFrame, components: DataFrame, min_percent: int) -> DataFrame:
    """``low, high``: every pair of similar documents that lie in two components, and few others.

    ``sets`` has ``doc_id, shingles``; ``components`` has ``doc_id, component, component_size``.

    All documents order their shingles in the same way, rarest first.  Two similar
    sets share so many that the first shared one stands near the beginning of both,
    nearest in the smaller set.  A passage common to many documents comes last, and
    so makes pairs only where it is nearly the whole text.
    """
    counts = sets.sparkSession.sparkContext.broadcast(_shingle_counts(sets))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, doc = _flat_sets(batch)
            sizes = np.bincount(doc, minlength=batch.num_rows)
            # Sets are sorted by hash, which orders equally common shingles.
            values = values[np.argsort((doc << 32) | counts.value[_slots(values)], kind="stable")]
            left = np.cumsum(sizes)[doc] - np.arange(len(doc))
            early = 100 * left >= min_percent * sizes[doc]
            first = np.concatenate([[0], np.cumsum(np.bincount(doc[early], minlength=batch.num_rows))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.ListArray.from_arrays(pa.array(first), pa.array(values[early].view(np.int64)))],
                names=["doc_id", "size", "shingles"])

    rare = staged(sets.mapInArrow(rows, "doc_id long, size long, shingles array<long>").join(components, "doc_id"), "rare-shingles")
    # Shingles of the set from this one on; no more than these can be shared.
    places = rare.select("doc_id", "size", "component", "component_size", F.posexplode("shingles").alias("at", "shingle")).withColumn(
        "left", F.col("size") - F.col("at"))
    in_smaller = F.col("left") * (100 + min_percent) >= 2 * min_percent * F.col("size")
    shared = (
        places.groupBy("shingle")
        .agg(F.max(F.struct("component_size", "component"))["component"].alias("main"),
             F.min("component").alias("least"), F.max("component").alias("most"), F.bool_or(in_smaller).alias("meets"))
        .where("least <> most AND meets").select("shingle", "main")
    )
    places = staged(
        places.join(shared, "shingle").select("shingle", "doc_id", "size", "left", "component", (F.col("component") == F.col("main")).alias("in_main")),
        "shared-shingles")
    larger = places.select("shingle", *[F.col(name).alias(f"a_{name}") for name in places.columns[1:]])
    smaller = places.where(in_smaller).select("shingle", *[F.col(name).alias(f"b_{name}") for name in places.columns[1:]])
    similar = (
        (F.col("a_component") != F.col("b_component")) & (F.col("a_size") >= F.col("b_size"))
        & (F.least("a_left", "b_left") * (100 + min_percent) >= min_percent * (F.col("a_size") + F.col("b_size")))
    )
    # Members of a shingle's largest component are never held against each other.
    return (
        larger.where("NOT a_in_main").join(smaller, "shingle").where(similar)
        .union(larger.where("a_in_main").join(smaller.where("NOT b_in_main"), "shingle").where(similar))
        .select(F.least("a_doc_id", "b_doc_id").alias("low"), F.greatest("a_doc_id", "b_doc_id").alias("high")).distinct()
    )


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Documents are linked when their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of ``min_percent`` or more; ``component_id`` is the smallest
    id that links lead to.  Ids are whole numbers.  NULL and empty texts have no
    shingles and no links.

    Documents with equal sets are one class, found by hash and compared once.  A
    first pass through the forest confirms the best candidate of each class.  The
    second looks for links between the components found so far, most similar
    documents first.  The third finds all links that are still missing between
    documents with a candidate or in a crowded region, by their rarest shingles.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signed = staged(sign_documents(docs, shingle_words), "signatures")
    classes = staged(
        signed.where("n_shingles > 0").groupBy("set_hash", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "shingle-classes")
    alone = classes.select("doc_id", "signature", F.lit(-1).cast("long").alias("component"), F.lit(1).cast("long").alias("component_size"))
    nearby = candidate_pairs(alone, min_percent)
    best = staged(
        nearby.union(nearby.select("b", "a", "alike")).groupBy("a").agg(F.max_by("b", F.struct("alike", -F.col("b"))).alias("b")),
        "best-candidates")

    # Texts are shuffled in the same way at every size.
    compared = best.select(F.col("a").alias("doc_id")).union(crowded_documents(classes))
    sets = staged(_sets_of(docs.join(compared.hint("merge"), "doc_id", "left_semi"), shingle_words), "shingle-sets")
    tried = best.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct()
    joined = connected_components(_confirmed(tried.toDF("a", "b"), sets, min_percent))
    most_alike = Window.partitionBy("a").orderBy(F.desc("alike"), "b")
    for by_forest in (True, False):
        placed = classes.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id"))
        sizes = placed.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
        grouped = placed.join(sizes, "component").select(alone.columns)
        if by_forest:
            # Only documents with a candidate can have another one.
            grouped = grouped.join(best.select(F.col("a").alias("doc_id")), "doc_id", "left_semi")
            apart = candidate_pairs(grouped, min_percent).groupBy("a", "b").agg(F.max("alike").alias("alike"))
            pairs = (
                apart.withColumn("place", F.row_number().over(most_alike)).where(F.col("place") <= SECOND_PASS_CANDIDATES)
                .select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct()
            )
        else:
            pairs = remaining_pairs(sets, grouped.drop("signature"), min_percent)
        untried = staged(pairs.join(tried, ["low", "high"], "left_anti"), "untried-candidates")
        links = staged(_confirmed(untried.toDF("a", "b"), sets, min_percent), "new-links")
        if not links.isEmpty():
            joined = connected_components(joined.toDF("node", "other").union(links))
        tried = tried.union(untried)

    representative = classes.select("set_hash", "n_shingles", F.col("doc_id").alias("node"))
    return (
        signed.select("doc_id", "n_shingles", "set_hash")
        .join(representative, ["set_hash", "n_shingles"], "left").join(joined, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
    )
