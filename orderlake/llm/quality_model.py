"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is a Gaussian over transformed statistics of whole texts.  Its
covariance is shrunk towards the covariance that both classes share, and the
score comes from the difference of the two log-densities, whose Mahalanobis
distances use Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.staging import staged
from orderlake.llm.textbytes import (
    DIGIT_BYTES, LOWER_BYTES, NON_SPACE_BYTES, UPPER_BYTES, SliceHasher, find_words, rolling_grams, text_chunks,
)

STATISTICS = [
    "log_words", "word_length", "word_length_spread", "symbol_share", "upper_share", "digit_share",
    "short_word_share", "distinct_share", "repeat_share", "echo_share", "bare_symbol_share", "words_per_line",
]
# Weight of the shared covariance in each class's own one, and of its diagonal.
SHRINKAGE = 0.5
RIDGE = 1e-3


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _distinct(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of distinct values in each document's run of hashes."""
    if not len(hashes):
        return np.zeros(len(first) - 1)
    owner = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keys = np.sort((owner << np.uint64(40)) | (hashes >> np.uint64(24)))
    fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
    return np.bincount((keys[fresh] >> np.uint64(40)).astype(np.int64), minlength=len(first) - 1)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` per document; shares are square-rooted to spread small values."""
    starts, ends, first = find_words(data, offsets, NON_SPACE_BYTES)
    n_words, lengths = np.diff(first), ends - starts
    at_least = np.maximum(n_words, 1)
    letters = _sums(LOWER_BYTES[data] | UPPER_BYTES[data] | (data >= 0x80), offsets)
    n_bytes = np.maximum(_sums(lengths, first), 1)
    digits = _sums(DIGIT_BYTES[data], offsets)
    hashes = SliceHasher(data)(starts, ends)
    grams, _, gram_first = rolling_grams(hashes, first, 5)
    echo = np.zeros(len(hashes), bool)
    echo[1:] = hashes[1:] == hashes[:-1]
    plain = np.concatenate([[0], np.cumsum(LOWER_BYTES[data] | UPPER_BYTES[data] | (data >= 0x80) | DIGIT_BYTES[data])])
    mean = n_bytes / at_least
    spread = np.sqrt(np.maximum(_sums(lengths.astype(np.int64) ** 2, first) / at_least - mean**2, 0))
    share = lambda part, whole: np.sqrt(np.clip(part / np.maximum(whole, 1), 0, 1))
    return np.column_stack([
        np.log1p(n_words),
        np.log(mean),
        np.log1p(spread),
        share(n_bytes - letters - digits, n_bytes),
        share(_sums(UPPER_BYTES[data], offsets), letters),
        share(digits, n_bytes),
        share(_sums(lengths <= 3, first), n_words),
        share(_distinct(hashes, first), n_words),
        share(np.diff(gram_first) - _distinct(grams, gram_first), np.diff(gram_first)),
        share(_sums(echo, first), n_words),
        share(_sums(plain[ends] == plain[starts], first), n_words),
        np.log1p(n_words / (_sums(data == 0x0A, offsets) + 1)),
    ])


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and the array ``statistics`` of every whole text; NULL counts as empty."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_chunks(batch, "text"):
                values = text_statistics(data, offsets)
                starts = pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(starts, pa.array(values.ravel()))],
                    names=["doc_id", "statistics"])

    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = T.StructType([docs.schema["doc_id"], T.StructField("statistics", T.ArrayType(T.DoubleType()))])
    return docs.mapInArrow(rows, schema)


@dataclass
class QuadraticDiscriminant:
    """Per class 0 and 1: mean, inverse Cholesky factor of the covariance, and log-weight."""

    means: list[np.ndarray]
    whiteners: list[np.ndarray]
    log_weights: list[float]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        density = [
            weight - 0.5 * np.sum(((values - mean) @ whitener.T) ** 2, axis=1)
            for mean, whitener, weight in zip(self.means, self.whiteners, self.log_weights)
        ]
        return density[1] - density[0]


def fit_discriminant(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant | None:
    """Fit from rows of (``label`` 0 or 1, ``statistics``); None unless both classes occur.

    Only sums and sums of products per class are computed, in one aggregation
    over all rows, whatever their number.
    """
    width = len(STATISTICS)
    values = [F.col("statistics")[i] for i in range(width)]
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    sums = labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(v) for v in values]).alias("sums"),
        F.array(*[F.sum(values[i] * values[j]) for i, j in pairs]).alias("products"),
    ).orderBy("label").collect()
    if [row.label for row in sums] != [0, 1]:
        return None
    means, scatters = [], []
    for row in sums:
        mean, products = np.array(row.sums) / row.n, np.zeros((width, width))
        for (i, j), value in zip(pairs, row.products):
            products[i, j] = products[j, i] = value / row.n
        means.append(mean)
        scatters.append(products - np.outer(mean, mean))
    counts = np.array([row.n for row in sums], float)
    shared = sum(n * s for n, s in zip(counts, scatters)) / counts.sum()
    whiteners, weights = [], []
    for n, scatter in zip(counts, scatters):
        covariance = (1 - shrinkage) * scatter + shrinkage * shared + RIDGE * np.eye(width)
        factor = np.linalg.cholesky(covariance)
        whiteners.append(np.linalg.inv(factor))
        weights.append(float(np.log(n / counts.sum()) - np.log(np.diag(factor)).sum()))
    return QuadraticDiscriminant(means, whiteners, weights)


def score_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Score every document: ``doc_id`` and ``score``, the probability of label 1.

    ``labels`` has (id, ``label`` 0 or 1) for the documents to learn from; other
    labels and ids without a document are ignored.  Empty and NULL texts are
    scored like any other.  With only one class or none to learn from, every
    score is 0.5.
    """
    statistics = staged(document_statistics(docs, id_column, text_column), "document-statistics")
    known = labels.select(F.col(id_column).alias("doc_id"), "label").where("label IN (0, 1)")
    model = fit_discriminant(statistics.join(known, "doc_id"))
    if model is None:
        return statistics.select("doc_id", F.lit(0.5).alias("score"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            score = 1 / (1 + np.exp(-np.clip(model.log_odds(values), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], names=["doc_id", "score"])

    return statistics.mapInArrow(rows, T.StructType([statistics.schema["doc_id"], T.StructField("score", T.DoubleType())]))
