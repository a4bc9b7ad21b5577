"""Find licence names and notices in documents by voting on diagonals.

Every run of words in a document that also occurs in a template is one vote
for the diagonal (document position minus template position).  A copied
passage puts its votes on one diagonal; a word added or left out moves the
rest to a neighbouring one.  So a span is a cluster of neighbouring diagonals
that together hold most of the template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.license_texts import LICENSE_NOTICES, LICENSE_PHRASES
from orderlake.llm.textbytes import TO_LOWER, WORD_BYTES, SliceHasher, find_words, rolling_grams, text_chunks

PHRASE_GRAM = 2
NOTICE_GRAM = 5
# Diagonals at most this far apart belong to one copy of a notice.
MAX_SHIFT = 3
# A notice counts when this share of its word runs was found.
MIN_COVERAGE = 0.6

_INDEX_SCHEMA = "gram long, hits array<struct<template:int,place:int>>"


def _gram_arrays(data: np.ndarray, offsets: np.ndarray):
    """Hashes of all 2-word and 5-word runs, aligned by first word (0: no such run there)."""
    data = TO_LOWER[data]
    starts, ends, first = find_words(data, offsets, WORD_BYTES)
    words = SliceHasher(data)(starts, ends)
    aligned = []
    for size in (PHRASE_GRAM, NOTICE_GRAM):
        grams, begins, _ = rolling_grams(words, first, size)
        column = np.zeros(len(words), np.uint64)
        column[begins] = grams
        aligned.append(column.view(np.int64))
    return first, *aligned


def _template_grams(texts: list[str]):
    encoded = [text.encode() for text in texts]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in encoded])])
    return _gram_arrays(np.frombuffer(b"".join(encoded), np.uint8), offsets)


def _index(spark: SparkSession, grams: np.ndarray, first: np.ndarray, size: int, number_from: int) -> DataFrame:
    """Where each word run stands in the templates; a few hundred rows."""
    hits: dict[int, list] = {}
    for template in range(len(first) - 1):
        for place in range(first[template + 1] - first[template] - size + 1):
            hits.setdefault(int(grams[first[template] + place]), []).append((number_from + template, place))
    return spark.createDataFrame(list(hits.items()), _INDEX_SCHEMA)


def document_grams(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rolling 2-word and 5-word hashes of whole texts, plus one row a document with its word count."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_chunks(batch, "text"):
                first, pairs, runs = _gram_arrays(data, offsets)
                ids, counts = part.column("doc_id"), np.diff(first)
                none = pa.nulls(len(ids), pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array(counts), none, none, none], names=names)
                owner = np.repeat(np.arange(len(counts)), counts)
                place = np.arange(len(owner)) - first[:-1][owner]
                for at in range(0, len(owner), 100_000):
                    some = slice(at, at + 100_000)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(owner[some])), pa.nulls(len(owner[some]), pa.int64()), pa.array(place[some]),
                         pa.array(pairs[some]), pa.array(runs[some])], names=names)

    names = ["doc_id", "n_words", "position", "pair", "run"]
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kinds = [docs.schema["doc_id"].dataType] + [T.LongType()] * 4
    schema = T.StructType([T.StructField(n, k) for n, k in zip(names, kinds)])
    return docs.mapInArrow(rows, schema)


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    phrases: list[tuple[str, str]] = LICENSE_PHRASES,
    notices: list[tuple[str, str]] = LICENSE_NOTICES,
) -> DataFrame:
    """All licence spans of every document.

    ``phrases`` and ``notices`` are (label, text) pairs; a phrase has two words
    or more and must stand whole, a notice has five or more and may differ a little.
    Returns one row per span (``doc_id, n_words, label, is_phrase, start,
    n_words_matched, coverage``) and one row with NULL ``label`` for each document
    without any.  NULL and empty texts have no spans and 0 words.  Rows that
    share an id count as one document.
    """
    spark = docs.sparkSession
    first, pairs, _ = _template_grams([text for _, text in phrases])
    pair_index = _index(spark, pairs, first, PHRASE_GRAM, 0)
    sizes = [(i, label, True, int(n)) for i, ((label, _), n) in enumerate(zip(phrases, np.diff(first)))]
    first, _, runs = _template_grams([text for _, text in notices])
    run_index = _index(spark, runs, first, NOTICE_GRAM, len(phrases))
    sizes += [(len(phrases) + i, label, False, int(n)) for i, ((label, _), n) in enumerate(zip(notices, np.diff(first)))]
    templates = spark.createDataFrame(sizes, "template int, label string, is_phrase boolean, length int")

    votes = (
        document_grams(docs, id_column, text_column)
        .join(F.broadcast(pair_index.select(F.col("gram").alias("pair"), F.col("hits").alias("pair_hits"))), "pair", "left")
        .join(F.broadcast(run_index.select(F.col("gram").alias("run"), F.col("hits").alias("run_hits"))), "run", "left")
        .where("n_words IS NOT NULL OR pair_hits IS NOT NULL OR run_hits IS NOT NULL")
        .selectExpr("doc_id", "n_words", "position",
                    "explode_outer(concat(coalesce(pair_hits, array()), coalesce(run_hits, array()))) AS hit")
        .selectExpr("doc_id", "n_words", "hit.template", "position", "position - hit.place AS diagonal")
        .repartition("doc_id")
    )
    diagonals = votes.groupBy("doc_id", "template", "diagonal").agg(
        F.max("n_words").alias("n_words"), F.count("position").alias("votes"),
        F.min("position").alias("start"), F.max("position").alias("last"),
    ).join(F.broadcast(templates), "template", "left")

    in_order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    shift = F.col("diagonal") - F.lag("diagonal").over(in_order)
    grams = F.col("length") - F.when(F.col("is_phrase"), PHRASE_GRAM).otherwise(NOTICE_GRAM) + 1
    clusters = (
        diagonals.withColumn("opens", F.when(F.col("is_phrase") | shift.isNull() | (shift > MAX_SHIFT), 1).otherwise(0))
        .withColumn("cluster", F.sum("opens").over(in_order))
        .groupBy("doc_id", "template", "label", "is_phrase", "length", "cluster")
        .agg(F.max("n_words").alias("n_words"), F.sum("votes").alias("votes"),
             F.min("start").alias("start"), F.max("last").alias("last"))
        .withColumn("coverage", F.when(grams > 0, F.least(F.lit(1.0), F.col("votes") / grams)))
        # A copy is about as long as its template; votes spread wider are chance hits.
        .withColumn("verified", F.when(F.col("is_phrase"), F.col("coverage") == 1.0).otherwise(
            (F.col("coverage") >= MIN_COVERAGE) & (F.col("last") - F.col("start") <= F.col("length") + 2 * MAX_SHIFT)))
    )
    return clusters.where("template IS NULL OR verified").select(
        "doc_id", "n_words", "label", "is_phrase", "start", F.col("votes").alias("n_runs"), "coverage")


def license_labels(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its word count, licence names found and all labels.

    ``n_base``, ``first_word`` and ``last_word`` count and place the licence names
    alone; ``labels`` adds what the notices show.  ``score`` is the best coverage
    of any span, 0 without one.
    """
    named = F.col("is_phrase")
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return (
        scan_licenses(docs, id_column, text_column)
        .groupBy("doc_id")
        .agg(
            F.coalesce(F.max("n_words"), F.lit(0)).alias("n_words"),
            F.count_if(named).alias("n_base"),
            F.min(F.when(named, F.col("start"))).alias("first_word"),
            F.max(F.when(named, F.col("start"))).alias("last_word"),
            joined(F.collect_set(F.when(named, F.col("label")))).alias("base_labels"),
            joined(F.collect_set("label")).alias("labels"),
            F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score"),
        )
    )
