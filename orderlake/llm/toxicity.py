"""A toxicity classifier: class-conditional Kneser-Ney models of words spelled letter by letter.

Two models, one of toxic and one of ordinary texts, give the probability of
each next letter after the letters of a word so far.  Both discount their
counts and fall back on the same distribution, the number of distinct words
that continue each way, so that a rare expression is judged only as far as
either class has really seen it.  A toxic text is mostly ordinary words with
some toxic ones among them; its likelihood mixes both models in that
proportion.  The score compares the two log-likelihoods per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.staging import staged
from orderlake.llm.textbytes import TO_LOWER, WORD_BYTES, SliceHasher, find_words, mix, ragged_index, text_chunks

# Words seen less often in these documents count for the shared distribution, but for neither class.
MIN_COUNT = 2
DISCOUNT = 0.75
# The curve to probabilities is fitted to counts of documents whose evidence is equal to so many decimals.
CURVE_DECIMALS = 5
# Share of toxic words expected in a toxic text.
TOXIC_SHARE = 0.003
# Longer words are judged in pieces of this size that overlap by half.
MAX_WORD_BYTES = 32
# Scripts of three or more bytes a character are mostly written without spaces; words of this length may start anywhere.
WIDE_CHARACTERS = 4
# Documents look up their labels in a map of at most 2 to this power rows, each with 64 places.
LABEL_MAP_BITS = 20

_WORD_END = np.uint64(0x5851F42D4C957F2D)


def _fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the accented Latin-1 capitals (two bytes, the first 0xC3)."""
    data = TO_LOWER[data]
    accented = np.zeros(len(data), bool)
    accented[1:] = data[:-1] == 0xC3
    accented &= (data >= 0x80) & (data <= 0x9E) & (data != 0x97)
    return data + (accented * np.uint8(32))


def find_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word or piece of one, and each document's first; together they cover all letters."""
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    lead = np.repeat(data[leads], np.diff(np.append(leads, len(data)))) if len(leads) else data
    narrow = WORD_BYTES[data] & (lead < 0xE0)
    starts, ends, _ = find_words(narrow.view(np.uint8), offsets, np.arange(256) > 0)
    extra = np.maximum((ends - starts - 1) * 2 // MAX_WORD_BYTES - 1, 0)
    if extra.any():
        word = np.repeat(np.arange(len(starts)), extra)
        later = starts[word] + (ragged_index(np.ones(len(extra), np.int64), extra)) * (MAX_WORD_BYTES // 2)
        later += (data[later] & 0xC0) == 0x80
        starts, ends = np.concatenate([starts, later]), np.concatenate([ends, ends[word]])
    # Dashes, quotes and symbols, which begin with 0xE2, part words.
    wide = (lead >= 0xE0) & (lead != 0xE2)
    if wide.any():
        _, run_ends, _ = find_words(wide.view(np.uint8), offsets, np.arange(256) > 0)
        begins = leads[wide[leads]]
        after = np.append(leads, np.full(WIDE_CHARACTERS, len(data)))[np.searchsorted(leads, begins) + WIDE_CHARACTERS]
        starts = np.concatenate([starts, begins])
        ends = np.concatenate([ends, np.minimum(after, run_ends[np.searchsorted(run_ends, begins, "right")])])
    ends = np.minimum(ends, starts + MAX_WORD_BYTES)
    order = np.argsort(starts, kind="stable")
    return starts[order], ends[order], np.searchsorted(starts[order], offsets)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, label`` for every document and label (0 or 1) of one ``doc_id``.

    Texts stay where they are read.  Ids are hashed to the places of a map of
    bounded size, which tells the label where all documents of a place have the
    same one.  Only the other documents move to be joined by id.
    """
    placed = F.xxhash64("doc_id")
    row = F.shiftrightunsigned(placed, 64 - LABEL_MAP_BITS).alias("row")
    place = F.expr("shiftleft(1L, cast(xxhash64(doc_id) & 63 AS int))")
    # An id with several labels counts for both, so that it is joined.
    by_id = labels.groupBy("doc_id").agg(
        *[(F.bool_or(F.col("label") == label) | (F.count(F.lit(1)) > 1)).alias(name) for name, label in (("toxic", 1), ("ordinary", 0))])
    marks = lambda condition: F.bit_or(F.when(condition, F.col("place")).otherwise(0))
    places = (
        docs.select("doc_id").join(by_id, "doc_id", "left").select(row, place.alias("place"), "toxic", "ordinary").groupBy("row")
        .agg(marks(F.col("toxic")).alias("toxic"), marks(F.col("ordinary")).alias("ordinary"), marks(F.col("toxic").isNull()).alias("unlabelled"))
        .select("row", "toxic", "ordinary", F.expr("(toxic & ordinary) | ((toxic | ordinary) & unlabelled)").alias("mixed"))
        .where("toxic <> 0 OR ordinary <> 0"))
    found = docs.select("doc_id", "text", row, place.alias("place")).join(F.broadcast(staged(places, "label-map")), "row")
    told = found.where("(toxic | ordinary) & ~mixed & place <> 0").select("text", F.expr("int(toxic & place <> 0)").alias("label"))
    return told.union(found.where("mixed & place <> 0").select("doc_id", "text").join(labels, "doc_id").select("text", F.col("label").cast("int")))


def count_words(texts: DataFrame) -> DataFrame:
    """``word, toxic, ordinary``: occurrences of every word in rows of (``text``, ``label``)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_chunks(batch, "text"):
                data = _fold_case(data)
                starts, ends, first = find_pieces(data, offsets)
                hashes = SliceHasher(data)(starts, ends)
                _, at, word = np.unique(hashes, return_index=True, return_inverse=True)
                label = np.repeat(part.column("label").to_numpy(), np.diff(first))
                toxic = np.bincount(word, label == 1, minlength=len(at)).astype(np.int64)
                ordinary = np.bincount(word, minlength=len(at)) - toxic
                raw = data.tobytes()
                spelled = [raw[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(spelled, pa.binary()), pa.array(toxic), pa.array(ordinary)],
                    names=["word", "toxic", "ordinary"])

    counted = texts.select("text", "label").mapInArrow(rows, "word binary, toxic long, ordinary long")
    return counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def word_beginnings(words: DataFrame) -> DataFrame:
    """``key, parent, toxic, ordinary, types`` of every beginning of the counted words.

    ``types`` is the number of distinct words that begin so.  A whole word has an
    entry of its own beside the one of its letters as a beginning.  Key 0 stands for
    all words.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = batch.column("word").to_pylist()
            lengths = np.array([len(word) for word in spelled], np.int64)
            starts, hasher = np.cumsum(lengths) - lengths, SliceHasher(np.frombuffer(b"".join(spelled), np.uint8))
            parent, open_words = np.zeros(len(spelled), np.uint64), np.arange(len(spelled))
            keys, parents, members = [parent.copy()], [parent.copy()], [open_words]
            for size in range(1, MAX_WORD_BYTES + 2):
                ended = lengths[open_words] < size
                whole, open_words = open_words[ended], open_words[~ended]
                longer = hasher(starts[open_words], starts[open_words] + size)
                keys += [mix(parent[whole] ^ _WORD_END), longer]
                parents += [parent[whole], parent[open_words]]
                members += [whole, open_words]
                parent[open_words] = longer
            member = np.concatenate(members)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(column).view(np.int64)) for column in (keys, parents)]
                + [pa.array(batch.column(name).to_numpy()[member]) for name in ("toxic", "ordinary")], names=["key", "parent", "toxic", "ordinary"])

    entries = words.mapInArrow(rows, "key long, parent long, toxic long, ordinary long")
    return entries.groupBy("key", "parent").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"), F.count(F.lit(1)).alias("types"))


def letter_models(entries: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The two models as one table: sorted hashes of word beginnings, their log-likelihood ratio, and that of any other way to go on.

    ``entries`` are those beginnings that either class has counted.  Both models
    leave all others to the shared distribution, so that those of one parent have
    the same ratio.  It may speak against a toxic word, never for one: a text in an
    unknown language is no toxic text.
    """
    keys = entries.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, parents = keys[order], entries.column("parent").to_numpy().view(np.uint64)[order]
    types = entries.column("types").to_numpy()[order]
    above = np.searchsorted(keys, parents)
    below = keys != 0
    shared = types / types[above]

    def log_probability(name: str) -> tuple[np.ndarray, np.ndarray]:
        own = entries.column(name).to_numpy()[order].astype(float)
        kinds = np.bincount(above[below], own[below] > 0, minlength=len(keys))
        left = np.where(own > 0, DISCOUNT * kinds / np.maximum(own, 1), 1)
        seen = np.maximum(own - DISCOUNT, 0) / np.maximum(own[above], 1) + left[above] * shared
        # Nothing follows the end of a word.
        return np.log(np.where(own[above] > 0, seen, shared)), np.log(np.where(left > 0, left, 1))

    (toxic, toxic_left), (ordinary, ordinary_left) = log_probability("toxic"), log_probability("ordinary")
    step = np.where(below, toxic - ordinary, 0)
    ratio, up = step.copy(), above
    while (keys[up] != 0).any():
        ratio += step[up]
        up = above[up]
    return keys, ratio, ratio + np.minimum(toxic_left - ordinary_left, 0)


def _word_ratios(model: tuple[np.ndarray, ...], data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of every word, or of the way in which it leaves the known beginnings."""
    keys, ratio, otherwise = model
    hasher = SliceHasher(data)
    words, at, word = np.unique(hasher(starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[at], ends[at]

    def find(wanted):
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return place, keys[place] == wanted

    value = np.full(len(at), otherwise[0])
    place, known = find(mix(words ^ _WORD_END))
    value[known] = ratio[place[known]]
    rest = np.flatnonzero(~known)
    for size in range(1, MAX_WORD_BYTES + 1):
        rest = rest[ends[rest] - starts[rest] >= size]
        place, known = find(hasher(starts[rest], starts[rest] + size))
        rest = rest[known]
        value[rest] = otherwise[place[known]]
        if not len(rest):
            break
    return value[word]


def _fit_logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic curve through points that occur ``n`` times, both classes weighing the same."""
    design = np.column_stack([x, np.ones(len(x))])
    weight = n * np.where(y == 1, 0.5 / max((n * y).sum(), 1), 0.5 / max((n * (1 - y)).sum(), 1))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (p - y)) + 1e-3 * beta
        hessian = (design.T * (weight * p * (1 - p))) @ design + 1e-3 * np.eye(2)
        beta -= np.linalg.solve(hessian, gradient)
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document: ``doc_id`` and ``score``, the probability that it is toxic.

    ``labels`` has (id, ``label``: 1 toxic, 0 ordinary) for documents to learn
    from.  The models count the words of three quarters of them, dealt by a hash of
    the id; the other quarter sets the curve from log-likelihood difference to
    probability.  Empty and NULL texts count as
    ordinary.  Without documents of both classes every score is 0.5.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    known = labels.select(F.col(id_column).alias("doc_id"), "label")
    for_curve = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(4)) == 0
    known = known.where(F.col("label").isin(0, 1))
    learned = labelled_texts(docs, known.where(~for_curve))
    often = F.col("toxic") + F.col("ordinary") >= MIN_COUNT
    words = count_words(learned).select("word", *[F.when(often, F.col(name)).otherwise(0).alias(name) for name in ("toxic", "ordinary")])
    entries = word_beginnings(words).where("toxic + ordinary > 0").toArrow()
    if not all(pc.sum(entries.column(name)).as_py() for name in ("toxic", "ordinary")):
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    model = spark.sparkContext.broadcast(letter_models(entries))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_chunks(batch, "text"):
                data = _fold_case(data)
                starts, ends, first = find_pieces(data, offsets)
                value = np.clip(_word_ratios(model.value, data, starts, ends), -20, 20)
                total = np.concatenate([[0], np.cumsum(np.log1p(TOXIC_SHARE * np.expm1(value)))])
                per_word = (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(per_word)], names=["doc_id", "evidence"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("evidence", T.DoubleType())])
    evidence = staged(docs.mapInArrow(rows, schema), "toxicity-evidence")
    spread = F.asinh(F.col("evidence") / TOXIC_SHARE)
    points = (
        evidence.join(known.where(for_curve), "doc_id").groupBy(F.round(spread, CURVE_DECIMALS).alias("x"), "label")
        .agg(F.count(F.lit(1)).alias("n")).toArrow())
    slope, intercept = _fit_logistic(*[points.column(name).to_numpy() for name in ("x", "label", "n")])
    return evidence.select("doc_id", (1 / (1 + F.exp(-(spread * slope + intercept)))).alias("score"))
