"""Heuristic quality rules: a threshold table compiled into one projection of built-in functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# Very common words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "as", "was", "on", "are", "be", "this", "by",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "dem", "ein", "eine",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "est", "que", "dans", "pour", "par", "qui", "sur",
    "el", "los", "las", "y", "del", "se", "con", "por", "para", "no", "una", "su", "al", "lo",
]

_STOP_WORD_FORMS = sorted({form for word in STOP_WORDS for form in (word, word.capitalize())})


@dataclass(frozen=True)
class Rule:
    """A document passes when the named ratio lies within the bounds."""

    name: str
    ratio: str
    low: float
    high: float


RULES = [
    Rule("word_length", "word_chars / greatest(n_words, 1)", 2.0, 15.0),
    Rule("symbols", "n_symbols / greatest(word_chars, 1)", 0.0, 0.04),
    # One more stop word is granted, so that short texts may lack any.
    Rule("stop_words", "(n_stop_words + 1) / greatest(n_words, 1)", 0.03, 2.0),
    Rule("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", 0.0, 0.4),
]


def _has_word(line: Column) -> Column:
    return F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))


def text_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Word, symbol and line counts of whole texts; NULL has no words.

    ``n_repeat_words`` counts the words in windows of five that occur twice or
    more.  Most texts have no such window and end at the comparison of distinct
    and all windows.  In the others equal windows are sorted side by side, the
    starts of those with an equal neighbour are sorted back, and each adds its
    words up to the next start.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    window_hash = lambda at: F.xxhash64(*[F.get("word_hashes", at + step) for step in range(REPEAT_WINDOW)])
    gram_at = lambda i: F.get("sorted_grams", i).getField("gram")
    equals_neighbour = lambda gram, i: F.coalesce(gram["gram"] == gram_at(i - 1), F.lit(False)) | F.coalesce(
        gram["gram"] == gram_at(i + 1), F.lit(False))
    covered = lambda at, i: F.least(F.lit(REPEAT_WINDOW), F.get("repeat_starts", i + 1) - at)
    return (
        docs.select(
            F.col(id_column).alias("doc_id"), text.alias("text"),
            F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
            F.filter(F.split(text, "\n"), _has_word).alias("lines"))
        .withColumn("word_hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("grams", F.when(F.size("words") >= REPEAT_WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("words") - REPEAT_WINDOW), window_hash)))
        .withColumn("sorted_grams", F.when(F.size(F.array_distinct("grams")) < F.size("grams"), F.sort_array(
            F.transform("grams", lambda gram, at: F.struct(gram.alias("gram"), at.alias("at"))))))
        .withColumn("repeat_starts", F.sort_array(F.transform(
            F.filter("sorted_grams", equals_neighbour), lambda gram: gram["at"])))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(F.aggregate(F.transform("repeat_starts", covered), F.lit(0), lambda total, n: total + n), F.lit(0))
            .cast("long").alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
            F.size(F.filter("words", lambda word: word.isin(_STOP_WORD_FORMS))).cast("long").alias("n_stop_words"),
        )
    )


def apply_rules(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: list[Rule] = RULES,
) -> DataFrame:
    """Counts, the reasons against each document and the verdict.

    ``base_failed`` marks texts with fewer than ten words or with over a fifth of
    their words in repeated passages.  ``failed_rules`` lists the table's rules
    that a text breaks; ``kept`` needs neither.  Texts without words fail.
    """
    broken = [
        F.when(~F.coalesce(F.expr(rule.ratio).between(rule.low, rule.high), F.lit(False)), F.lit(rule.name))
        for rule in rules
    ]
    return (
        text_counts(docs, id_column, text_column)
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
        .withColumn("failed_rules", F.array_compact(F.array(*broken)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )
