"""Merkle manifest of a dataset: proves that single rows belong to a published version.

Every row is a leaf.  The leaves of a group form a tree, and the roots of all
groups form another one on top.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.tables import saved

DIGEST_BITS = 256


def row_digest(*values: Column) -> Column:
    """Digest of values that cannot be shifted into each other: ``-`` for null, else length in bytes, ``:`` and the value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), DIGEST_BITS)


def merkle_manifest(rows: DataFrame, leaf: Column, group: str, order: str, fanout: int = 3) -> DataFrame:
    """Every row with ``leaf``, ``subroot`` (of its group), ``root`` and ``proof``, next to its own columns in ``row``.

    In each group, rows ascend by ``order``, nulls first and equal ones by digest;
    groups ascend by ``group``, a string, null first.  Each run of ``fanout`` nodes gets
    the digest of their digests as its parent until one is left.  ``proof`` has a
    step per level with the digests to the ``left`` and ``right`` of the path.

    Conditional aggregates spread the children of each parent into one column per
    slot.  Joined, the columns give the parent's digest; without a child's own
    slot, they are its siblings.  Levels shrink by ``fanout``, and no task ever
    holds a whole group.  An empty table has an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))  # keeps the order, and null apart from empty
    leaves = _placed(rows.select(tree.alias("tree"), F.col(order).alias("key"), leaf.alias("digest"), F.struct("*").alias("row")))
    groups = _grown(leaves.select("tree", "at", "n", "digest"), fanout)
    tops = _placed(groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree", "height", "digest").alias("row")))
    whole = _grown(tops.select("tree", "at", "n", "digest"), fanout)
    start = whole.roots.select("tree", "height", F.struct(F.col("digest").alias("root")).alias("top"))
    above = _proofs(whole, start, fanout).join(tops, ["tree", "at"])
    subroots = above.select(
        "row.tree", "row.height", F.struct("top.root", F.col("row.digest").alias("subroot"), F.col("proof").alias("above")).alias("top")
    )
    proofs = _proofs(groups, saved(subroots, "subroot_proofs"), fanout)
    return leaves.join(proofs, ["tree", "at"]).select(
        "row", F.col("digest").alias("leaf"), "top.subroot", "top.root", F.concat("proof", "top.above").alias("proof")
    )


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to along a proof; it differs from the true one if the row was changed."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), DIGEST_BITS))


@dataclass
class Grown:
    levels: list[DataFrame]  # parents of level 1, 2 ...: tree, at, slots
    roots: DataFrame  # tree, height, digest


def _placed(rows: DataFrame) -> DataFrame:
    """Add each row's place ``at`` in its tree, by ``key`` and digest, and the tree's size ``n``.

    Rows are sorted over all tasks; only one row per task and tree is needed to
    know how many come before.
    """
    order = ["tree", "key", "digest"]
    rows = saved(rows, "leaves")  # digests are computed once, not again to sample ranges
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = saved(ranged.withColumn("number", F.monotonically_increasing_id()), "sorted_leaves").withColumn("part", F.shiftright("number", 33))
    parts = stored.groupBy("part", "tree").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("part", "tree", (before - F.col("first")).alias("offset"), F.sum("size").over(tree).alias("n"))
    return saved(stored.join(offsets, ["part", "tree"]).withColumn("at", F.col("number") + F.col("offset")).drop("part", "number", "offset", "key"), "placed_leaves")


def _grown(nodes: DataFrame, fanout: int) -> Grown:
    levels: list[DataFrame] = []
    roots = nodes.where("n = 1").select("tree", F.lit(0).alias("height"), "digest")
    left = nodes.agg(F.max("n")).first()[0] or 0
    while left > 1:
        slots = [F.max(F.when(F.col("at") % fanout == i, F.col("digest"))).alias(f"slot{i}") for i in range(fanout)]
        parents = (
            nodes.where("n > 1")
            .groupBy("tree", F.floor(F.col("at") / fanout).alias("at"), F.ceil(F.col("n") / fanout).alias("n"))
            .agg(*slots)
            .withColumn("digest", F.sha2(F.concat_ws("", *(f"slot{i}" for i in range(fanout))), DIGEST_BITS))
        )
        nodes = saved(parents, "merkle_level")
        levels.append(nodes)
        left = -(-left // fanout)
        roots = roots.unionByName(nodes.where("n = 1").select("tree", F.lit(len(levels)).alias("height"), "digest"))
    return Grown(levels, roots)


def _proofs(grown: Grown, tops: DataFrame, fanout: int) -> DataFrame:
    """``tree``, ``at``, ``proof`` and ``top`` of every leaf, from the roots down; ``tops`` has ``tree``, ``height`` and ``top``."""
    empty = F.array().cast("array<struct<left:string,right:string>>")

    def starting(height: int) -> DataFrame:
        return tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("at"), empty.alias("proof"), "top")

    nodes = starting(len(grown.levels))
    for height in range(len(grown.levels), 0, -1):
        slots = [f"slot{i}" for i in range(fanout)]
        children = [
            F.when(F.col(slots[i]).isNotNull(), F.struct(F.lit(i).alias("slot"), F.concat_ws("", *slots[:i]).alias("left"), F.concat_ws("", *slots[i + 1 :]).alias("right")))
            for i in range(fanout)
        ]
        down = nodes.join(grown.levels[height - 1], ["tree", "at"]).select("tree", "at", "proof", "top", F.explode(F.array_compact(F.array(*children))).alias("child"))
        step = F.array(F.struct("child.left", "child.right"))
        nodes = saved(
            down.select("tree", (F.col("at") * fanout + F.col("child.slot")).alias("at"), F.concat(step, "proof").alias("proof"), "top").unionByName(starting(height - 1)),
            "merkle_proofs",
        )
    return nodes
