"""A Merkle manifest of a table: one digest that vouches for every row, and a proof for each.

Leaves are dealt into aligned blocks.  A block keeps every level of its part of
the tree as one string of hex digests: fixed-width substrings are hashed to the
next level, and the substring beside a digest is its sibling.  The roots of the
blocks are the leaves of the next round, until one is left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.staging import staged

DIGEST = 64
# Levels that a block holds, and with it the leaves of a full one.
LEVELS = 8
BLOCK = 1 << LEVELS


def row_digest(*values: Column) -> Column:
    """Lowercase hex SHA-256 of the values, each as its UTF-8 byte count, ``:`` and text, or ``-`` if NULL."""
    text = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def joined_siblings(path: Column) -> Column:
    """All siblings of a path in one string, from the leaf up."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, the place of each row in its ``tree`` from 0, and ``n``, the rows there.

    Rows are dealt by ranges, so that a tree of any size is counted by many tasks.
    """
    ranges = staged(rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), "ordered-leaves")
    sizes = ranges.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("tree", "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"), F.sum("rows").over(whole).alias("n"))
    place = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    return ranges.withColumn("place", place).join(starts, ["tree", "range"]).withColumn("at", F.col("start") + F.col("place")).drop("range", "start", "place")


def _parents(level: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.call_function("div", F.length(level) - 1, F.lit(2 * DIGEST)).cast("int"))
    return F.array_join(F.transform(pairs, lambda i: F.sha2(F.substring(level, i * 2 * DIGEST + 1, F.lit(2 * DIGEST)), 256)), "").cast("binary")


def _step(level: Column, place: Column) -> Column:
    """The sibling of the digest at ``place``, to its left or right; empty where there is none."""
    cut = lambda at: F.substring(level, at * DIGEST + 1, F.lit(DIGEST)).cast("string")
    right = place % 2 == 1
    return F.struct(F.when(right, cut(place - 1)).otherwise("").alias("left"), F.when(right, "").otherwise(cut(place + 1)).alias("right"))


def _with_paths(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace ``n`` and ``node`` by the ``path`` from each node up, keeping all other columns.

    ``nodes`` has ``tree, n, at, node`` and any others.  ``above`` takes the root of
    every tree (``tree, node``) and gives what lies above it: ``tree, path`` and columns
    that all nodes of the tree get.
    """
    carried = [name for name in nodes.columns if name not in ("tree", "n", "at", "node")]
    height = F.when(F.col("n") > BLOCK, LEVELS).when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)
    blocks = nodes.groupBy("tree", "n", F.shiftright("at", LEVELS).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("at", "node", *carried))).alias("nodes"))
    first = F.array_join(F.col("nodes.node"), "").cast("binary")
    levels = F.aggregate(F.slice(F.sequence(F.lit(1), F.lit(LEVELS)), F.lit(1), height), F.array(first),
                         lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))
    blocks = staged(blocks.withColumn("levels", levels), "merkle-blocks")
    roots = blocks.select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("at"), F.element_at("levels", -1).cast("string").alias("node"))
    if roots.where("n > 1").isEmpty():
        upper = above(roots.select("tree", "node")).withColumn("at", F.lit(0).cast("long"))
    else:
        upper = _with_paths(roots, above)
    upper = upper.withColumnsRenamed({"at": "block", "path": "upper_path"})
    given = [name for name in upper.columns if name not in ("tree", "block", "upper_path")]

    def path(place: Column) -> Column:
        inner = F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), lambda level, k: _step(level, F.call_function("div", place, F.pow(2, k).cast("int")).cast("int")))
        return F.concat(inner, F.col("upper_path"))

    rows = F.explode(F.transform("nodes", lambda node, place: F.struct(
        node["at"].alias("at"), *[node[name].alias(name) for name in carried], path(place).alias("path"))))
    return blocks.join(upper, ["tree", "block"]).select("tree", *given, rows.alias("row")).select("tree", *given, "row.*")


def merkle_manifest(leaves: DataFrame, id_column: str = "doc_id", tree_column: str = "lang") -> DataFrame:
    """Add ``subroot, root, path`` to a table of ``leaf`` digests.

    The rows of each value of ``tree_column`` form a tree in the order of
    ``id_column``, NULL first; rows of one id follow each other by digest.  Two
    consecutive digests are hashed to their parent, a last single one alone, until
    one is left, the ``subroot``.  Subroots in the order of their value (NULL first, by
    bytes) form a tree in the same way, with ``root`` on top.  ``path`` has the siblings
    (``left`` or ``right``, the other empty) from the leaf to the root.  Other columns
    stay as they are; an empty table gives no rows.
    """
    named = {name: f"kept_{i}" for i, name in enumerate(leaves.columns)}
    rows = leaves.withColumnsRenamed(named)
    value = F.col(named[tree_column]).cast("string")
    # NULL is a tree of its own, before the one of empty text.
    rows = rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), value), F.lit(""))).withColumn("node", F.col(named["leaf"]))

    def above_all(tops: DataFrame) -> DataFrame:
        return tops.select("tree", F.col("node").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))

    def above_each(tops: DataFrame) -> DataFrame:
        tops = tops.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "node", F.col("node").alias("subroot"))
        return _with_paths(_placed(tops, ["of"]), above_all).drop("tree", "at").withColumnRenamed("of", "tree")

    found = _with_paths(_placed(rows, [named[id_column], "node"]), above_each)
    return found.select(*[F.col(kept).alias(name) for name, kept in named.items()], "subroot", "root", "path")
