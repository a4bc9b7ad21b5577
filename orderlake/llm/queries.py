"""Corpus preparation over the stored ``documents``, ``pages`` and ``labels`` tables.

Each function takes (spark, base_dir), reads whole tables and returns one row per
document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    exact_dedup, license_scan, merkle, near_dedup, ngram_join, page_text, quality_model, quality_rules, sentencepiece_codec,
    source_divergence, source_mixing, toxicity, warc,
)
from orderlake.session import scratch_path
from orderlake.sources.archive import read_table

PIECE_MODEL = "piece_bpe_32k.model"
# A document counts as label 1 from this score on.
DECISION_SCORE = 0.7


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """The SentencePiece model in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def id_remainder(divisor: int) -> F.Column:
    """Deals documents into folds that depend on their id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def _with_folds(scores: DataFrame, held_out: F.Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= DECISION_SCORE).cast("int").alias("predicted"))


def license_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return license_scan.license_labels(read_table(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    held_out = id_remainder(4) == 2
    labels = read_table(spark, base_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return _with_folds(quality_model.score_quality(read_table(spark, base_dir, "documents"), labels), held_out)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of the sources takes from every document."""
    return source_mixing.mix_sources(read_table(spark, base_dir, "documents"))


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to a WARC archive in the checkpoint folder and list its records as read back."""
    pages = read_table(spark, base_dir, "pages")
    archive = scratch_path(spark, "page-archive")
    warc.write_archive(warc.record_chunks(pages), archive)
    records = warc.archive_index(warc.check_payloads(warc.read_archive(spark, archive)))
    id_type = pages.schema["page_id"].dataType
    return records.select(
        F.col("page_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    held_out = id_remainder(3) == 1
    labels = read_table(spark, base_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return _with_folds(toxicity.score_toxicity(read_table(spark, base_dir, "documents"), labels), held_out)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the copy that stays of all texts equal but for white space."""
    return exact_dedup.mark_duplicates(read_table(spark, base_dir, "documents"))


def token_ids(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece tokens of every document, and whether they decode to its text."""
    docs = read_table(spark, base_dir, "documents")
    return sentencepiece_codec.encode_texts(docs, piece_model_path(tokenizer_dir)).select(
        "doc_id", "token_ids", "n_tokens", "decodes")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_text(read_table(spark, base_dir, "pages"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; the smallest id of each stays."""
    groups = near_dedup.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=3, min_percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.apply_rules(read_table(spark, base_dir, "documents"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word n-grams, by an exact join."""
    return ngram_join.similar_documents(read_table(spark, base_dir, "documents"))


def source_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms by which each stands out."""
    return source_divergence.source_divergence(read_table(spark, base_dir, "documents"))


def tamper_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Merkle manifest of all documents, and whether it notices that every seventh has another length."""
    docs = read_table(spark, base_dir, "documents")
    fields = {name: F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")}
    longer = fields | {"n_chars": F.col("n_chars").cast("decimal(20,0)") + 1}
    leaves = docs.select("doc_id", "lang", merkle.row_digest(*fields.values()).alias("leaf"),
                         F.when(id_remainder(7) == 0, merkle.row_digest(*longer.values())).alias("tampered"))
    proofs = merkle.merkle_manifest(leaves).withColumn("folded_root", merkle.folded(F.coalesce("tampered", "leaf"), F.col("path")))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.joined_siblings(F.col("path")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
