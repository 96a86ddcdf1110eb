"""Connected components of an edge table, for groups of any size and chains of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import checkpoint_dir

#: A node with more than one in so many edge ends is a hub, so there are never more hubs than this.
HUB_SHARE = 1000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it can reach.

    ``edges`` has two columns of one ordered type; their names are free.  Null
    ends and self-loops are ignored.  Returns ``node``, ``component``, one row
    per node with at least one edge.

    Alternates two star operations until nothing changes: every node first
    hands its larger neighbours, then its smaller ones, to the smallest node it
    knows.  Both keep components whole and never add edges, and the number of
    rounds grows with the logarithm of the component size, whatever its shape.
    The smallest neighbours come out of a partial aggregate.  Those of hubs are
    few and go to all tasks, so the edges of a hub stay spread as they are; the
    other edges meet theirs in an equality join.  Each step is checkpointed to
    shared storage.
    """
    checkpoint_dir(edges.sparkSession)
    left, right = edges.columns
    current = (
        edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("to"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("to")))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _digest(current)) != before:
        before = now
        current = _small_star(_large_star(current, now[0]).checkpoint(), now[0]).checkpoint()
    roots = current.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return current.select("node", F.col("to").alias("component")).union(roots)


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame, count: int) -> DataFrame:
    both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    nearest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"), F.count("*").alias("ends"))
    return with_lowest(both.where("to > node"), nearest, 2 * count).select(F.col("to").alias("node"), F.col("low").alias("to"))


def _small_star(edges: DataFrame, count: int) -> DataFrame:
    nearest = edges.groupBy("node").agg(F.min("to").alias("low"), F.count("*").alias("ends"))
    moved = with_lowest(edges, nearest, count).where("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
    return moved.union(nearest.select("node", F.col("low").alias("to"))).distinct()


def with_lowest(edges: DataFrame, nearest: DataFrame, ends: int) -> DataFrame:
    """Add ``low`` of its node to every edge, without bringing the edges of a hub together."""
    is_hub = F.col("ends") > ends / HUB_SHARE
    hubs = F.broadcast(nearest.where(is_hub).select("node", "low"))
    others = nearest.where(~is_hub).select("node", "low")
    return edges.join(hubs, "node").union(edges.join(hubs, "node", "left_anti").join(others, "node"))
