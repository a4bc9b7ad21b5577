"""Exact duplicates by progressive refinement: text length, then a hash of the beginning, then a full hash.

Texts count as equal when they differ in ASCII white space only.  The first two
levels rule out most documents from a few bytes each; only texts that still
share both with another one are compared by a full hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.staging import staged

PREFIX_CHARS = 256
# The surviving groups are sent to the scan as hash buckets, which bounds the
# broadcast to this many numbers.  A text that shares only its bucket is hashed
# for nothing, but never grouped wrongly.
SURVIVOR_BUCKETS = 1 << 20


def without_spaces(text: Column) -> Column:
    """The text without the characters space, tab, line feed, vertical tab, form feed and return; NULL is empty."""
    solid = F.coalesce(text, F.lit(""))
    for space in " \t\n\v\f\r":
        solid = F.replace(solid, F.lit(space), F.lit(""))
    return solid


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, in lower-case hexadecimal digits."""
    return F.sha2(without_spaces(text).cast("binary"), 256)


def level_keys(solid: Column) -> list[Column]:
    """The first two levels, ``solid_chars`` and ``prefix``, of a text without white space."""
    return [F.length(solid).alias("solid_chars"), F.xxhash64(F.substring(solid, 1, PREFIX_CHARS)).alias("prefix")]


def repeated_beginnings(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those of ``texts`` that share ``solid_chars`` and ``prefix`` with another one; ``sketches`` has both of every text."""
    repeated = lambda df, *keys: df.groupBy(*keys).count().where("count > 1").drop("count")
    by_length = sketches.join(repeated(sketches, "solid_chars"), "solid_chars", "left_semi")
    by_prefix = repeated(by_length, "solid_chars", "prefix")
    # Never NULL, so that Spark has no reason to test it on every text before the join.
    bucket = F.xxhash64("solid_chars", "prefix").bitwiseAND(F.lit(SURVIVOR_BUCKETS - 1)).alias("bucket")
    return texts.withColumn("bucket", bucket).join(F.broadcast(by_prefix.select(bucket).distinct()), "bucket", "left_semi").drop("bucket")


def duplicate_groups(hashed: DataFrame) -> DataFrame:
    """Texts that occur more than once: ``text_sha256, keep_id, group_size``; ``hashed`` has ``doc_id, n_chars, text_sha256``.

    The longest original text stays, then the smallest id.  NULL, empty and
    all-space texts equal each other.
    """
    return (
        hashed.groupBy("text_sha256")
        .agg(F.min(F.struct(-F.col("n_chars"), F.col("doc_id"))).getField("doc_id").alias("keep_id"),
             F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
    )


def _ids_and_lengths(id_column: str, text_column: str) -> list[Column]:
    return [F.col(id_column).alias("doc_id"), F.length(F.coalesce(F.col(text_column), F.lit(""))).alias("n_chars")]


def mark_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    The result has the full hash of every text, so each is read once for all levels.
    """
    text = F.col(text_column)
    texts = staged(docs.select(
        *_ids_and_lengths(id_column, text_column), *level_keys(without_spaces(text)), text_digest(text).alias("text_sha256")), "text-digests")
    groups = duplicate_groups(repeated_beginnings(texts, texts))
    return texts.select("doc_id", "text_sha256").join(groups, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those that equal another one which stays."""
    solid = docs.select(*_ids_and_lengths(id_column, text_column), without_spaces(F.col(text_column)).alias("solid"))
    sketches = staged(solid.select(*level_keys(F.col("solid"))), "text-sketches")
    repeated = repeated_beginnings(solid.select("*", *level_keys(F.col("solid"))), sketches)
    hashed = staged(repeated.select("doc_id", "n_chars", text_digest(F.col("solid")).alias("text_sha256")), "repeated-texts")
    groups = duplicate_groups(hashed).select("text_sha256", "keep_id")
    dropped = hashed.join(groups, "text_sha256").where("doc_id <> keep_id").select(F.col("doc_id").alias(id_column))
    return docs.join(dropped, id_column, "left_anti").select(docs.columns)
