"""A hash tree over a corpus: one root that stands for all rows, and a proof for each of them.

Rows are the leaves, in order, of one tree per group (such as a source); the groups' roots are the
leaves of the tree on top. Every ``FANOUT`` consecutive nodes have their common hash as parent, so a
level has a sixteenth of the rows of the one below, and even a huge corpus has about ten levels.

Each level is one window over the runs of nodes with the same parent: ``lag`` and ``lead`` at fixed
offsets, masked by a node's slot in its run and by the run's length, give the siblings of every node,
and the first node of a run hashes the whole run into the parent. No run holds more than ``FANOUT``
rows, however large its group is. The way back down hands each node the siblings above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.numbering import numbered
from quotelake.llm.shared import written

FANOUT = 16
PATH = "array<struct<left:string,right:string>>"


def leaf_hash(*values: Column) -> Column:
    """The hash of a row: each value as its length in UTF-8 bytes, a colon and itself; null as a dash."""
    text = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Adds parent, slot, and the hashes on the left and on the right of each node in its run."""
    placed = nodes.withColumns(
        {"parent": F.floor(F.col("position") / FANOUT), "slot": (F.col("position") % FANOUT).cast("int")}
    ).withColumn("length", F.least(F.lit(FANOUT), F.col("n") - F.col("parent") * FANOUT))
    run = Window.partitionBy("tree", "parent").orderBy("position")
    none = F.lit("")
    left = [F.when(F.col("slot") >= k, F.lag("hash", k).over(run)).otherwise(none) for k in range(FANOUT - 1, 0, -1)]
    right = [F.when(F.col("slot") + k < F.col("length"), F.lead("hash", k).over(run)).otherwise(none) for k in range(1, FANOUT)]
    return placed.withColumns({"left": F.concat(*left), "right": F.concat(*right)}).drop("length")


def _levels(spark: SparkSession, leaves: DataFrame) -> list[DataFrame]:
    """The nodes (tree, position, n, hash) of every level, leaves first; a tree ends where n is 1."""
    levels, size = [leaves], leaves.agg(F.max("n")).first()[0] or 0
    while size > 1:
        parents = _with_siblings(levels[-1].where("n > 1").select("tree", "position", "n", "hash")).where("slot = 0").select(
            "tree", F.col("parent").alias("position"), F.ceil(F.col("n") / FANOUT).alias("n"),
            F.sha2(F.concat("hash", "right"), 256).alias("hash"),
        )
        levels.append(written(spark, parents, "level"))
        size = -(-size // FANOUT)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """Each tree's last node: tree, hash."""
    tops = levels[0].where("n = 1").select("tree", "hash")
    for nodes in levels[1:]:
        tops = tops.union(nodes.where("n = 1").select("tree", "hash"))
    return tops


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their siblings up to the top, ``path``, followed by what ``tops`` has for
    their tree: the further path and other columns."""
    more = [c for c in tops.columns if c not in ("tree", "path")]
    above = None
    for nodes in reversed(levels):
        found = nodes.where("n = 1").join(tops, "tree").select(*nodes.columns, "path", *more)
        if above is not None:
            own = F.array(F.struct("left", "right"))
            higher = above.select("tree", F.col("position").alias("parent"), F.col("path").alias("higher"), *more)
            inner = _with_siblings(nodes.where("n > 1")).join(higher, ["tree", "parent"])
            found = found.union(inner.select(*nodes.columns, F.concat(own, "higher").alias("path"), *more))
        above = found
    return above


def manifest(spark: SparkSession, rows: DataFrame, group: str, order: str, leaf: Column, keep: dict[str, Column]) -> DataFrame:
    """Per row of ``rows``: the columns ``keep``, leaf, subroot (of its group), root and path.

    Leaves stand in ``order`` within their group, and groups in the order of their UTF-8 bytes, nulls
    first in both. ``path`` lists the siblings on the left and on the right, level by level, from the
    leaf to the root. Repeated rows are leaves of their own. An empty table gives no rows.
    Texts of any length count whole. Other columns of ``rows`` have no effect.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # a dash sorts before "="
    own = {f"keep_{i}": c for i, c in enumerate(keep.values())}
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("order"), leaf.alias("hash"), *[c.alias(n) for n, c in own.items()])
    placed = written(spark, numbered(spark, leaves, "tree", ["order", "hash"]).drop("order"), "leaves")
    levels = _levels(spark, placed)
    groups = _tops(levels).select(F.lit("all").alias("tree"), F.col("tree").alias("group"), "hash")
    crown = _levels(spark, written(spark, numbered(spark, groups, "tree", ["group"]), "groups"))
    top = _tops(crown).select("tree", F.col("hash").alias("root"), F.array().cast(PATH).alias("path"))
    roots = _paths(crown, top).select(F.col("group").alias("tree"), F.col("hash").alias("subroot"), "root", "path")
    return _paths(levels, roots).select(
        *[F.col(n).alias(name) for n, name in zip(own, keep)], F.col("hash").alias("leaf"), "subroot", "root", "path"
    )


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` gives with the siblings of ``path``; another one if the row was changed."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_hash(path: Column) -> Column:
    """One hash of all siblings of a path, from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)
