"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with cosine c lie sqrt(2 - 2c) apart.  Vectors are sorted by the
grid cells, that wide, of their leading principal dimensions.  Two stretches of
the sequence whose cells differ by more than one, or whose bounding boxes lie too
far apart, hold no close pair and are skipped; the others are halved until small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tables import saved
from tillbook.operators.components import connected_components

LEADING = 2  # dimensions whose cells place a vector in a block
BLOCK = 4_000  # vectors per block
LEAF = 1_000  # stretches up to this long are compared outright


def link_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``, and group them.

    ``vectors`` has ``vec_id`` and ``embedding`` (numbers); other columns are ignored.  Returns ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable) and ``kept``
    (``vec_id = component_id``), one row per row.  Vectors that are null, zero, or
    hold null or non-finite numbers link with nothing; so do rows without id, and
    vectors of another length than most, as they come from another model.
    Repeated rows of one id are one vector.

    A block pair returns counts and at most one edge per vector, never all pairs.
    """
    some = F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
    length = F.size("embedding")
    usual = vectors.where(some).groupBy(length.alias("length")).count().orderBy(F.desc("count"), "length").first()
    doubles = vectors.where(some & (length == (usual["length"] if usual else 0))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    # divided by the largest number first, so that no square leaves the range of a double
    peak = F.array_max(F.transform("embedding", F.abs))
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    usable = (
        doubles.withColumn("peak", peak)
        .where((F.col("peak") > 0) & (F.col("peak") < float("inf")))
        .select("vec_id", F.transform("embedding", lambda x: x / F.col("peak")).alias("scaled"))
        .withColumn("norm", norm)
        .where(F.col("norm").isNotNull())
        .select("vec_id", F.transform("scaled", lambda x: x / F.col("norm")).alias("unit"))
        .dropDuplicates(["vec_id"])
    )
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-9
    turned = saved(usable.mapInPandas(partial(_turned, axes=principal_axes(usable), cell=reach), "vec_id long, unit array<double>, cell array<int>"), "vectors")
    found = saved(_block_pairs(turned).groupBy("left", "right").applyInPandas(lambda key, frame: _close(key, frame, cosine, reach), "vec_id long, n long, other long"), "vector_links")
    counts = found.where("n > 0").groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    groups = connected_components(found.where("other IS NOT NULL").select("vec_id", "other"))
    return (
        vectors.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").cast("long").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Directions of greatest spread, from sums over all vectors; partial sums of one matrix each are added in Spark."""
    parts = vectors.select("unit").mapInPandas(_moments, "place int, value double")
    sums = {row["place"]: row["value"] for row in parts.groupBy("place").agg(F.sum("value").alias("value")).collect()}
    width = round(len(sums) ** 0.5)
    _, axes = np.linalg.eigh(np.array([sums[i] for i in range(width * width)]).reshape(width, width))
    return axes[:, ::-1]


def _moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = None
    for frame in frames:
        if len(frame):
            x = np.stack(frame["unit"])
            total = x.T @ x if total is None else total + x.T @ x
    if total is not None:
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})


def _turned(frames: Iterator[pd.DataFrame], axes: np.ndarray, cell: float) -> Iterator[pd.DataFrame]:
    for frame in frames:
        if len(frame):
            x = np.stack(frame["unit"]) @ axes
            yield pd.DataFrame({"vec_id": frame["vec_id"], "unit": list(x), "cell": list(np.floor(x[:, :LEADING] / cell).astype(np.int32))})


def _block_pairs(turned: DataFrame) -> DataFrame:
    """Each vector once per pair of blocks that may hold a close one.

    A block is a leading cell, or a hashed share of it if it holds many vectors.
    Unit vectors have a bounded number of leading cells, so the list of cells is
    small at any scale; the number of shares grows with the data.
    """
    cells = sorted((tuple(row["cell"]), -(-row["count"] // BLOCK)) for row in turned.groupBy("cell").count().collect())
    first, blocks = {}, 0
    for cell, shares in cells:
        first[cell] = blocks
        blocks += shares
    rows = [
        (list(cell), first[cell], shares, [[first[other], first[other] + more - 1] for other, more in cells if max(abs(a - b) for a, b in zip(cell, other, strict=True)) <= 1])
        for cell, shares in cells
    ]
    places = turned.sparkSession.createDataFrame(rows, "cell array<int>, first int, shares int, near array<array<int>>")
    placed = turned.join(F.broadcast(places), "cell").withColumn("block", F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("shares")).cast("int"))
    near = F.flatten(F.transform("near", lambda span: F.sequence(span[0], span[1])))
    return placed.select("vec_id", "unit", "block", F.explode(near).alias("other")).select(
        F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "vec_id", "unit"
    )


def _close(key: tuple[int, int], frame: pd.DataFrame, cosine: float, reach: float) -> pd.DataFrame:
    """Links between two blocks, or inside one: a count per vector, and edges that connect what is linked."""
    x = np.stack(frame["unit"])
    ids, block = frame["vec_id"].to_numpy(), frame["block"].to_numpy()
    order = np.lexsort(np.floor(x[:, min(7, x.shape[1] - 1) :: -1] / reach).T)
    x, ids, block = x[order], ids[order], block[order]
    single = x.astype(np.float32)
    links, label = np.zeros(len(x), np.int64), np.arange(len(x))
    edges: list[tuple[int, int]] = []

    def join(a: np.ndarray, b: np.ndarray) -> None:
        """``a`` and ``b``: stretches of the sequence, as sorted positions."""
        if not len(a) or not len(b):
            return
        gap = np.maximum(0, np.maximum(x[a].min(0) - x[b].max(0), x[b].min(0) - x[a].max(0)))
        if gap @ gap > reach * reach:
            return
        if max(len(a), len(b)) > LEAF:
            for part in np.array_split(a, 2) if len(a) >= len(b) else [a]:
                for other in np.array_split(b, 2) if len(b) > len(a) else [b]:
                    join(part, other)
            return
        i, j = np.nonzero(single[a] @ single[b].T >= cosine - 1e-4)
        i, j = a[i], b[j]
        for at in np.array_split(np.arange(len(i)), len(i) // 100_000 + 1):  # then in double precision
            p, q = i[at], j[at]
            sure = (ids[p] != ids[q]) & (np.einsum("ij,ij->i", x[p], x[q]) >= cosine)
            p, q = p[sure], q[sure]
            np.add.at(links, p, 1)
            if key[0] != key[1]:
                np.add.at(links, q, 1)
            while len(apart := np.flatnonzero(label[p] != label[q])):
                one, two = p[apart[0]], q[apart[0]]
                edges.append((ids[one], ids[two]))
                label[label == label[two]] = label[one]

    if key[0] == key[1]:
        join(np.arange(len(x)), np.arange(len(x)))
    else:
        join(np.flatnonzero(block == key[0]), np.flatnonzero(block == key[1]))
    some = np.flatnonzero(links)
    counted = pd.DataFrame({"vec_id": ids[some], "n": links[some], "other": None})
    joined = pd.DataFrame(edges, columns=["vec_id", "other"]).assign(n=0)
    return pd.concat([counted, joined])[["vec_id", "n", "other"]].astype({"vec_id": "int64", "n": "int64", "other": "Int64"})
