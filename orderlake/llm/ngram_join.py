"""Similar documents by an exact Jaccard join on word n-grams, partitioned by the n-grams' order.

All n-grams have one global order, rarest first.  Two similar sets share so many
that their first common one stands near the beginning of both, which gives the
pairs to compare.  Small sketches of both sets rule out most pairs that are not
similar before whole sets move.  The order is cut into fragments, and with it every set: the
overlap of a pair is counted in each fragment by itself and summed, so that no
task needs the whole set of a long document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.components import connected_components
from orderlake.llm.near_dedup import shingle_sets
from orderlake.llm.staging import staged
from orderlake.llm.textbytes import mix, text_chunks

GRAM_WORDS = 5
MIN_PERCENT = 80
FRAGMENTS = 8
# The order goes by how common the grams of a slot are; a slot is this many bits of a gram's hash.
SLOT_BITS = 18
# A gram with more times the rows of a usual slot than this is dealt to several tasks.
HOT_SLOTS = 4
# Before all remaining pairs are compared, sets meet a few others of every gram, chosen in so many ways and so many times.
HUB_ORDERS = 8
HUB_ROUNDS = 2


def _slots(grams: np.ndarray) -> np.ndarray:
    return (mix(grams) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def gram_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_grams, set_id, sketch`` of every text, and ``slot, n`` rows that count the grams of each slot."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        names = ["doc_id", "n_grams", "set_id", "sketch", "slot", "n"]
        for batch in batches:
            for part, data, offsets in text_chunks(batch, "text"):
                grams, first = shingle_sets(data, offsets, words)
                counts += np.bincount(_slots(grams), minlength=len(counts))
                none = pa.nulls(part.num_rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first)), pa.array(_set_ids(grams, first)), _sketches(grams, first), none, none], names=names)
        used = np.flatnonzero(counts)
        none = pa.nulls(len(used), pa.int64())
        no_sketch = pa.nulls(len(used), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([none, none, none, no_sketch, pa.array(used), pa.array(counts[used])], names=names)

    return docs.mapInArrow(rows, "doc_id long, n_grams long, set_id long, sketch array<long>, slot long, n long")


def _set_ids(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set of grams, the same for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _sketches(grams: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """Bits of each set in numbers of 64, every bit flipped once for each gram that falls on it.

    A gram that two sets share flips the same bit in both, so their sketches differ
    in no more bits than the sets do in grams.  There is a bit or more for each
    gram; the number of bits is a power of two, so that a longer sketch can be
    folded to the length of a shorter one.
    """
    sizes = np.diff(first)
    lengths = np.exp2(np.ceil(np.log2(np.maximum(sizes / 64, 1)))).astype(np.int64)
    begins = np.concatenate([[0], np.cumsum(lengths)])
    numbers = np.zeros(begins[-1], np.uint64)
    within = (grams >> np.uint64(6)).astype(np.int64) & np.repeat(lengths - 1, sizes)
    np.bitwise_xor.at(numbers, np.repeat(begins[:-1], sizes) + within, np.uint64(1) << (grams & np.uint64(63)))
    return pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(numbers.view(np.int64)))


def gram_order(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every slot its place in the global order, its fragment, and over how many tasks its grams are dealt."""
    rarest_first = np.argsort(counts, kind="stable")
    place = np.empty(len(counts), np.int64)
    place[rarest_first] = np.arange(len(counts))
    total = np.cumsum(counts[rarest_first])
    fragment = np.minimum(total * FRAGMENTS // max(int(total[-1]), 1), FRAGMENTS - 1)[place].astype(np.int32)
    return place, fragment, 1 + counts // (HOT_SLOTS * max(int(total[-1]) // len(counts), 1000))


def leading_grams(docs: DataFrame, words: int, min_percent: int, order) -> DataFrame:
    """``gram, share, set_id, size, left``: the first grams of each set, one of which every similar set has too.

    ``left`` counts the grams of the set from this one on.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, _, shares = order.value
        seen = np.empty(0, np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch, "text"):
                grams, first = shingle_sets(data, offsets, words)
                ids, sizes = _set_ids(grams, first), np.diff(first)
                # Copies within a task say nothing new.
                fresh = np.zeros(len(ids), bool)
                fresh[np.unique(ids, return_index=True)[1]] = True
                fresh &= ~np.isin(ids, seen) & (sizes > 0)
                seen = np.concatenate([seen, ids[fresh]])
                doc = np.repeat(np.arange(len(sizes)), sizes)
                slots = _slots(grams)
                ordered = np.lexsort((grams, place[slots], doc))
                left = first[1:][doc] - np.arange(len(doc))
                early = (100 * left >= min_percent * sizes[doc]) & fresh[doc]
                grams, slots, doc = grams[ordered][early], slots[ordered][early], doc[early]
                share = (ids[doc].view(np.uint64) % shares[slots].astype(np.uint64)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams.view(np.int64)), pa.array(np.where(shares[slots] > 1, share + 1, 0).astype(np.int32)), pa.array(ids[doc]),
                     pa.array(sizes[doc].astype(np.int32)), pa.array(left[early].astype(np.int32))],
                    names=["gram", "share", "set_id", "size", "left"])

    return docs.mapInArrow(rows, "gram long, share int, set_id long, size int, left int")


def set_fragments(docs: DataFrame, words: int, order) -> DataFrame:
    """``set_id, fragment, size, grams``: every text's set, cut where the order is."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, fragments, _ = order.value
        for batch in batches:
            for _, data, offsets in text_chunks(batch, "text"):
                grams, first = shingle_sets(data, offsets, words)
                sizes = np.diff(first)
                part = np.repeat(np.arange(len(sizes)), sizes) * FRAGMENTS + fragments[_slots(grams)]
                ordered = np.argsort(part, kind="stable")
                parts, begins = np.unique(part[ordered], return_index=True)
                doc = parts // FRAGMENTS
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_set_ids(grams, first)[doc]), pa.array((parts % FRAGMENTS).astype(np.int32)), pa.array(sizes[doc]),
                     pa.ListArray.from_arrays(pa.array(np.append(begins, len(grams)).astype(np.int32)), pa.array(grams[ordered].view(np.int64)))],
                    names=["set_id", "fragment", "size", "grams"])

    return docs.mapInArrow(rows, "set_id long, fragment int, size long, grams array<long>")


def matching_grams(leading: DataFrame, min_percent: int) -> DataFrame:
    """Those of ``leading_grams`` by which a set may be similar to another one, without ``share``.

    ``crowded`` is false where only two sets are left for the gram.
    """
    # Nearest in size are the sets beside it; copies of one set from several tasks lie side by side.
    by_size = Window.partitionBy("gram", "share").orderBy("size", "set_id")
    smaller, larger = (F.lag("size").over(by_size), F.col("size")), (F.col("size"), F.lead("size").over(by_size))
    fits = [(other("set_id").over(by_size) != F.col("set_id")) & (100 * low >= min_percent * high) for other, (low, high) in ((F.lag, smaller), (F.lead, larger))]
    dealt = F.col("share") > 0
    common = leading.withColumn("common", fits[0] | fits[1] | dealt).where("common")
    # The largest set that can be similar, given the grams from this one on.
    common = common.withColumn("reach", F.floor(F.col("left").cast("long") * (100 + min_percent) / min_percent) - F.col("size"))
    before = by_size.rowsBetween(Window.unboundedPreceding, -1)
    above = F.lead("size").over(by_size) <= F.col("reach")
    below = (F.min("size").over(before) <= F.col("reach")) & (F.max("reach").over(before) >= F.col("size"))
    met = common.withColumn("met", above | below | dealt).where("met")
    crowded = dealt | (F.count(F.lit(1)).over(Window.partitionBy("gram", "share")) > 2)
    return met.select("gram", "set_id", "size", "left", crowded.alias("crowded"))


def _may_be_similar(min_percent: int) -> Column:
    """Whether the grams from a common one on suffice; ``a`` is the larger set, or the one with the larger id."""
    after = (F.col("a_size") > F.col("b_size")) | ((F.col("a_size") == F.col("b_size")) & (F.col("a_set_id") > F.col("b_set_id")))
    return after & (F.least("a_left", "b_left") * (100 + min_percent) >= min_percent * (F.col("a_size") + F.col("b_size")))


def _side(rows: DataFrame, name: str) -> DataFrame:
    return rows.select(*[F.col(c).alias(c if c == "gram" else f"{name}_{c}") for c in rows.columns])


def _placed(leading: DataFrame, components: DataFrame | None) -> DataFrame:
    """Add the ``component`` of each set, itself at first, and its size."""
    if components is None:
        return leading.withColumn("component", F.col("set_id")).withColumn("members", F.lit(1).cast("long"))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    known = components.join(sizes, "component").withColumnRenamed("node", "set_id")
    return leading.join(known, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")).fillna(1, ["members"])


def pairs_with_hubs(placed: DataFrame, min_percent: int, seed: int) -> DataFrame:
    """``a, b``: every set with one of the largest component that shares a leading gram with it, the same for all sets of that gram.

    That is one with few rarer grams of its own, which is most like the others of a
    large group.  Grams choose between equal ones by one of ``HUB_ORDERS`` orders.
    """
    order = F.xxhash64("set_id", F.pmod("gram", F.lit(HUB_ORDERS)), F.lit(seed))
    hubs = placed.groupBy("gram").agg(F.max(F.struct("members", F.col("left") - F.col("size"), order, "component", "set_id", "size", "left")).alias("hub")).select(
        "gram", *[f"hub.{name}" for name in ("component", "set_id", "size", "left")])
    pairs = _side(placed, "a").join(_side(hubs, "b"), "gram").where("a_component <> b_component")
    enough = F.least("a_left", "b_left") * (100 + min_percent) >= min_percent * (F.col("a_size") + F.col("b_size"))
    return pairs.where(enough).select(F.greatest("a_set_id", "b_set_id").alias("a"), F.least("a_set_id", "b_set_id").alias("b")).distinct()


def pairs_between_components(placed: DataFrame, min_percent: int) -> DataFrame:
    """``a, b``: all pairs of sets that share a leading gram, can be similar and are not linked yet.

    Of each gram, the members of the largest component are only held against others.
    """
    per_gram = placed.groupBy("gram").agg(
        F.max(F.struct("members", "component"))["component"].alias("main"), F.min("component").alias("least"), F.max("component").alias("most")
    ).where("least <> most")
    placed = staged(placed.join(per_gram.select("gram", "main"), "gram").withColumn("in_main", F.col("component") == F.col("main")).drop("main"), "unlinked-grams")
    rest = placed.where("NOT in_main")
    found = _side(placed, "a").join(_side(rest, "b"), "gram").where(_may_be_similar(min_percent))
    found = found.union(_side(rest, "a").join(_side(placed.where("in_main"), "b"), "gram").where(_may_be_similar(min_percent)))
    return found.where("a_component <> b_component").select(
        F.greatest("a_set_id", "b_set_id").alias("a"), F.least("a_set_id", "b_set_id").alias("b")).distinct()


def possible_pairs(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Those of ``pairs`` whose sketches leave open that they are similar; ``sets`` has ``set_id, size, sketch``."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("size").alias(f"{name}_size"), F.col("sketch").alias(f"{name}_sketch"))
    different = lambda a, b: F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))

    def fitted(name: str, other: str) -> Column:
        sketch, half = F.col(name), F.shiftright(F.size(name), 1)
        return F.when(F.size(name) > F.size(other), different(F.slice(sketch, 1, half), F.slice(sketch, half + 1, half))).otherwise(sketch)

    bits = F.transform(different(fitted("a_sketch", "b_sketch"), fitted("b_sketch", "a_sketch")), F.bit_count)
    # Unknown, and so no reason to leave a pair out, where one sketch is still longer.
    apart = F.coalesce(F.aggregate(bits, F.lit(0), lambda total, n: total + n), F.lit(0))
    both = F.col("a_size") + F.col("b_size")
    # Two sets share half of the grams that are left without those that only one has.
    return pairs.join(side("a"), "a").join(side("b"), "b").where((100 + min_percent) * (both - apart) >= 2 * min_percent * both).select("a", "b")


def similar_pairs(pairs: DataFrame, fragments: dict[str, DataFrame], min_percent: int) -> DataFrame:
    """``node, other``: the pairs whose overlap, summed over all fragments, is large enough.

    ``fragments`` holds the sets that are ``a`` or ``b`` of a pair; a fragment may come repeatedly.
    """
    side = lambda name: fragments[name].select(
        F.col("set_id").alias(name), "fragment", F.col("size").alias(f"{name}_size"), F.col("grams").alias(f"{name}_grams")).join(pairs, name)
    partial = side("a").join(side("b"), ["a", "b", "fragment"]).select(
        "a", "b", "fragment", "a_size", "b_size", F.size(F.array_intersect("a_grams", "b_grams")).alias("shared")).distinct()
    shared = F.sum("shared")
    return partial.groupBy("a", "b", "a_size", "b_size").agg(shared.alias("shared")).where(
        (100 + min_percent) * F.col("shared") >= min_percent * (F.col("a_size") + F.col("b_size"))
    ).select(F.col("a").alias("node"), F.col("b").alias("other"))


def similar_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", gram_words: int = GRAM_WORDS, min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Documents are linked when ``min_percent`` or more of all their distinct word
    n-grams are common; ``component_id`` is the smallest id that links lead to.  A
    text of fewer words is one n-gram; NULL and empty texts have none and no links.
    Ids are whole numbers; rows of one id have one component.

    Texts with equal sets are one set.  Each set is first held against one other
    of every rare gram, which joins groups of many copies.  Then all pairs that
    are still apart follow.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    found = staged(gram_sets(docs, gram_words), "gram-sets")
    table = found.where("slot IS NOT NULL").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[table.column("slot").to_numpy()] = table.column("n").to_numpy()
    order = spark.sparkContext.broadcast(gram_order(counts))

    signed = found.where("slot IS NULL").select("doc_id", F.col("n_grams").alias("n_shingles"), "set_id")
    sets = staged(
        found.where("n_grams > 0").groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_grams").alias("size"), F.first("sketch").alias("sketch")), "distinct-sets")
    leading = staged(matching_grams(leading_grams(docs, gram_words, min_percent, order), min_percent), "leading-grams")

    def fragments_of(pairs: DataFrame, side: str) -> DataFrame:
        # Cut anew from the texts each time, which takes less room than keeping all sets.
        members = staged(pairs.select(F.col(side).alias("set_id")).distinct().join(sets, "set_id").select("doc_id"), "paired-documents")
        return set_fragments(docs.join(members, "doc_id", "left_semi"), gram_words, order)

    components = tried = None
    for step in range(HUB_ROUNDS + 1):
        # The first round compares the only pair of a gram that is not crowded.
        placed = _placed((leading if components is None else leading.where("crowded")).drop("crowded"), components)
        pairs = pairs_with_hubs(placed, min_percent, step) if step < HUB_ROUNDS else pairs_between_components(placed, min_percent)
        pairs = staged(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "gram-pairs")
        possible = staged(possible_pairs(pairs, sets, min_percent), "possible-pairs")
        links = staged(similar_pairs(possible, {side: fragments_of(possible, side) for side in ("a", "b")}, min_percent), "gram-links")
        if components is None:
            components = connected_components(links)
        elif not links.isEmpty():
            components = connected_components(components.toDF("node", "other").union(links))
        tried = pairs if tried is None else tried.union(pairs)

    named = sets.select("set_id", "doc_id").join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("set_id", "component_id")
    return signed.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
