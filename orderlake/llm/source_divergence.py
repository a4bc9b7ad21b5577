"""How far the vocabularies of the sources of each language lie apart.

One pass over the texts lower-cases letters and blanks separators with a
translate table, splits and counts.  Only terms that occur are ever rows: what
the many absent terms of a pair of sources add follows from how often each
count occurs.  All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.staging import staged

MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Shares are whole parts of this.
SCALE = 1_000_000_000

# Letters stay, A-Z in lower case; every other ASCII character parts terms.
TERM_BYTES = bytes(code + 32 if 0x41 <= code <= 0x5A else code if code >= 0x80 or 0x61 <= code <= 0x7A else 0x20 for code in range(256))
# Longer texts are split and counted piece by piece, each ending at a separator.
PIECE_BYTES = 1 << 20
# Counts kept in a task before they are passed on.
MAX_COUNTS = 200_000

SOURCE_DIVERGENCE_SQL = r"""
WITH terms AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    unnest(regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z\x{80}-\x{10FFFF}]+')) AS term
  FROM documents),
kept AS (SELECT lang, term, count(*) AS n FROM terms GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10),
langs AS (SELECT lang, count(*) AS v, CAST(sum(n) AS HUGEINT) AS total FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents),
counts AS (SELECT lang, source, term, count(*) AS n FROM terms GROUP BY ALL),
grid AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n, k.n AS lang_n FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)),
totals AS (SELECT lang, source, CAST(sum(n) AS HUGEINT) AS total FROM grid GROUP BY ALL),
shares AS (
  SELECT lang, source, term, n, 1 + (1000000000::HUGEINT * (n + 2)) // (t.total + 2 * v) AS p, 1 + (1000000000::HUGEINT * (lang_n + 2)) // (l.total + 2 * v) AS q
  FROM grid JOIN totals t USING (lang, source) JOIN langs l USING (lang)),
sums AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
parts AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source LEFT JOIN sums s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
  UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
  CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""


def count_terms(text: bytes) -> Counter[bytes]:
    """Occurrences of every term of one text."""
    text, terms, start = text.translate(TERM_BYTES), Counter(), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        terms.update(text[start:end].split())
        start = end
    return terms


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, in_documents`` of every group; an empty term stands for the group itself."""

    def flushed(counts: dict) -> pa.RecordBatch:
        rows = [(lang, source, term.decode(), n, docs) for (lang, source), (terms, used) in counts.items()
                for term, n, docs in [(b"", 0, 0), *((term, n, used[term]) for term, n in terms.items())]]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=["lang", "source", "term", "n", "in_documents"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = {}, 0
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.large_binary())
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
                terms, used = counts.setdefault((lang, source), (Counter(), Counter()))
                found, before = count_terms(text.as_py()), len(terms)
                terms.update(found)
                used.update(found.keys())
                held += len(terms) - before
                if held > MAX_COUNTS:
                    yield flushed(counts)
                    counts, held = {}, 0
        if counts:
            yield flushed(counts)

    counted = docs.mapInArrow(rows, "lang string, source string, term string, n long, in_documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("in_documents").alias("in_documents"))


def smoothed_share(n: Column, total: Column, vocabulary: Column) -> Column:
    """``1 + floor(SCALE * (n + 2) / (total + 2 * vocabulary))``."""
    return F.call_function("div", (n + 2).cast("decimal(20,0)") * F.lit(SCALE), (total + 2 * vocabulary).cast("decimal(20,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    """``floor((p - q)**2 / (p + q))``."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, source, other, value``: summed divergence of every two sources of a language, the smaller name first.

    ``groups`` has ``lang, source, absent, vocabulary``, where ``absent`` is the share
    of a term that the source lacks; ``counts`` has ``lang, source, term, p, absent``.
    Each pair starts as if both sources lacked all terms.  Then every count of one
    source is corrected against the other's ``absent``, and terms that both have
    are corrected once more.
    """
    side = lambda rows, name: rows.select("lang", *[F.col(c).alias(f"{name}_{c}") for c in rows.columns if c not in ("lang", "term")], *(["term"] if "term" in rows.columns else []))
    none = divergence(F.col("a_absent"), F.col("b_absent"))
    names = [F.least("a_source", "b_source").alias("source"), F.greatest("a_source", "b_source").alias("other")]
    a, b = side(groups, "a"), side(groups, "b")
    start = a.join(b, "lang").where("a_source < b_source").select(
        "lang", *names, F.when(F.col("a_vocabulary") > 0, F.col("a_vocabulary") * none).otherwise(0).alias("value"))
    alike = counts.groupBy("lang", "source", "absent", "p").agg(F.count(F.lit(1)).alias("terms"))
    single = side(alike, "a").join(b, "lang").where("a_source <> b_source").select(
        "lang", *names, (F.col("a_terms") * (divergence(F.col("a_p"), F.col("b_absent")) - none)).alias("value"))
    both = side(counts, "a").join(side(counts, "b"), ["lang", "term"]).where("a_source < b_source").select(
        "lang", *names,
        (divergence(F.col("a_p"), F.col("b_p")) - divergence(F.col("a_p"), F.col("b_absent"))
         - divergence(F.col("a_absent"), F.col("b_p")) + none).alias("value"))
    return start.union(single).union(both).groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language: ``lang, source, part, item, value, rank``.

    ``docs`` has ``text, lang, source``; NULL counts as empty in each.  A term is a
    run of letters.  Each language keeps the terms of at least ``min_documents``
    documents; repeated rows count as further documents.  Part ``pair`` holds the
    distance to every other source, part ``term`` the ``top_terms`` terms by which a
    source stands out most from its language.  A source without terms has pairs
    only; an empty table gives no rows.
    """
    docs = docs.select("text", *[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")])
    counted = staged(term_counts(docs), "term-counts")
    kept = staged(
        counted.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("in_documents").alias("used"))
        .where(F.col("used") >= min_documents).drop("used"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"), F.sum("lang_n").alias("lang_total"))
    found = counted.join(kept, ["lang", "term"])
    groups = (
        counted.where("term = ''").select("lang", "source").join(langs, "lang", "left")
        .join(found.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .fillna(0, ["vocabulary", "lang_total", "total"]))
    groups = staged(groups.withColumn("absent", F.when(
        F.col("vocabulary") > 0, smoothed_share(F.lit(0), F.col("total"), F.col("vocabulary"))).otherwise(1)), "source-groups")
    shares = staged(found.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "absent", smoothed_share(F.col("n"), F.col("total"), F.col("vocabulary")).alias("p"),
        smoothed_share(F.col("lang_n"), F.col("lang_total"), F.col("vocabulary")).alias("q")), "term-shares")

    sums = _pair_sums(groups.select("lang", "source", "absent", "vocabulary"), shares.drop("q"))
    largest = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(largest).alias("rank")
    columns = ["lang", "source", "part", "item", "value"]
    pairs = sums.select("lang", F.explode(F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item")))).alias("of"), "value")
    pairs = pairs.select("lang", "of.source", F.lit("pair").alias("part"), "of.item", "value").select(*columns, rank)
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    return pairs.union(terms.select(*columns, rank).where(F.col("rank") <= top_terms))
