"""From raw documents to a deduplicated, mixed and tokenised training corpus.

``STAGES`` names the steps in order.  Each takes (spark, docs, base_dir) and
returns what it keeps of ``docs``, with the same columns; the last returns the
tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import exact_dedup, near_dedup, sentencepiece_codec, source_mixing, toxicity
from orderlake.llm.queries import DECISION_SCORE, piece_model_path
from orderlake.llm.staging import staged
from orderlake.sources.archive import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove documents that the toxicity model rejects."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    rejected = toxicity.score_toxicity(docs, labels).where(F.col("score") >= DECISION_SCORE)
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    copies = near_dedup.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their shares."""
    return source_mixing.repeat_documents(docs, source_mixing.mix_sources(docs))


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode every document with the SentencePiece model."""
    return sentencepiece_codec.encode_texts(docs, piece_model_path()).select("doc_id", "token_ids", "n_tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_to_targets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, writing each result before the next stage reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
