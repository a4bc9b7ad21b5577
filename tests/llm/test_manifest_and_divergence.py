"""The Merkle manifest and the source divergence against plain computations."""

import hashlib
import random
import zlib

import duckdb
import pytest

from orderlake.llm import merkle, queries, source_divergence
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root of a list of digests, and the siblings of every leaf from the bottom up."""
    paths, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, place in zip(paths, places):
            # A last single digest is hashed alone.
            path.append((place % 2, "".join(level[place ^ 1 : (place ^ 1) + 1])))
        level = [sha("".join(level[i : i + 2])) for i in range(0, len(level), 2)]
        places = [place // 2 for place in places]
    return level[0], paths


def fold(node, path):
    for on_left, sibling in path:
        node = sha(sibling + node if on_left else node + sibling)
    return node


def digest(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def store(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(folder / "documents.parquet"))
    return str(folder)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 700, None: 3, "": 1, "é": 256, "de": 257}])
def test_manifest_equals_a_plain_tree(spark, tmp_path, sizes):
    ids = random.Random(1).sample(range(10_000), sum(sizes.values()))
    rows = []
    for lang, size in sizes.items():
        for _ in range(size):
            i = ids.pop()
            rows.append((i, None if i % 9 == 0 else "é" * (i % 4), lang, None if i % 5 == 0 else "web", None if i % 7 == 3 else i % 4))
    got = {r.doc_id: r for r in queries.tamper_check(spark, store(spark, rows, tmp_path)).collect()}

    trees = {}
    for i, text, lang, source, n_chars in sorted(rows):
        trees.setdefault(lang, []).append((i, digest(i, source, lang, n_chars, text), (i, source, lang, n_chars, text)))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    below = {lang: plain_tree([leaf for _, leaf, _ in trees[lang]]) for lang in langs}
    root, upper = plain_tree([below[lang][0] for lang in langs])
    assert len(got) == len(rows)
    for lang, above in zip(langs, upper):
        subroot, paths = below[lang]
        for (i, leaf, fields), path in zip(trees[lang], paths):
            tampered = leaf
            if zlib.crc32(str(i).encode()) % 7 == 0 and fields[3] is not None:
                tampered = digest(*fields[:3], fields[3] + 1, fields[4])
            folded = fold(tampered, path + above)
            wanted = (i, leaf, subroot, root, sha("".join(s for _, s in path + above)), folded, folded == root)
            assert tuple(got[i]) == wanted


def test_manifest_of_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "en", digest(1), "x"), (1, "en", digest(1), "x"), (None, "en", digest(0), "y")]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, path string").withColumnRenamed("path", "node")
    found = merkle.merkle_manifest(leaves).withColumn("ok", merkle.folded(F.col("leaf"), F.col("path")) == F.col("root")).collect()
    assert [r.ok for r in found] == [True] * 3 and sorted(r.node for r in found) == ["x", "x", "y"]
    assert {r.root for r in found} == {plain_tree([digest(0), digest(1), digest(1)])[0]}
    assert merkle.merkle_manifest(leaves.limit(0)).collect() == []


def test_divergence_equals_sql(spark, tmp_path):
    chance = random.Random(2)
    words = ["Alpha", "beta", "gamma", "naïve", "ÉTÉ", "x"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(i, " ".join(chance.choices(words[: 6 + i % 20], k=i % 30)) + ("" if i % 3 else "-1_2"), chance.choice(["en", "de", None]),
             chance.choice(["a", "b", "é", None]), 1) for i in range(300)]
    rows += [(1000, None, "xx", "a", 1), (1001, "only here", "xx", "b", 1), (1002, "beta " * 300_000 + "Beta", "de", "a", 1)]
    got = queries.source_distances(spark, store(spark, rows, tmp_path)).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tmp_path}/documents.parquet/*.parquet')")
    wanted = con.execute(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    assert sorted(map(tuple, got)) == sorted(wanted) and len(wanted) > 50
    assert source_divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_terms_are_flushed_without_loss(spark, documents, monkeypatch):
    docs = documents([f"alpha beta t{chr(97 + i)}" for i in range(26)]).withColumn("lang", F.lit("en"))
    before = sorted(map(tuple, source_divergence.term_counts(docs.select("text", "lang", "source")).collect()))
    monkeypatch.setattr(source_divergence, "MAX_COUNTS", 3)
    monkeypatch.setattr(source_divergence, "PIECE_BYTES", 4)
    assert sorted(map(tuple, source_divergence.term_counts(docs.select("text", "lang", "source")).collect())) == before
