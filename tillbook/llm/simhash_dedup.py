"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillbook.llm.symbols import row_chunks
from tillbook.operators.components import connected_components
from tillbook.session import work_path

SEED = 42
SHARD_ROWS = 20_000  # a shard with more fingerprints is split by distance to a vantage point
LEAF = 64


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    id of the group, for every row.  Texts that are null, empty or white space
    have fingerprint zero and link like any other.  Rows without id join groups
    but never name them, unless nothing in the group has an id.
    """
    spark = docs.sparkSession
    path = work_path(spark, "fingerprints")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        partial(_fingerprints, shingle=shingle), "doc_id long, print long"
    ).write.parquet(path)
    prints = spark.read.parquet(path)
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_pairs(distinct.select("print"), distance))
    grouped = distinct.join(groups, distinct["print"] == groups["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(names, "component").select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def close_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links that connect all distinct fingerprints (column ``print``) within ``distance`` bits of each other.

    Returns ``a``, ``b``: not every close pair, but enough to reach each from the
    other.  Cut into ``distance + 1`` parts, two close fingerprints have distance
    zero in one part, so each part with one value is a shard.  A large shard is
    cut into rings by distance to a vantage point; a fingerprint that lies within
    ``distance`` of the next ring also enters that one, which the triangle
    inequality proves enough.  Inside a shard a vantage-point tree does the rest.
    """
    parts, width = distance + 1, 64 // (distance + 1)
    values = [
        F.shiftrightunsigned("print", i * width).bitwiseAND((1 << (width if i < distance else 64 - i * width)) - 1 if parts > 1 else -1)
        for i in range(parts)
    ]
    entries = prints.select("print", F.posexplode(F.array(*values)).alias("part", "value"))
    large = (
        entries.groupBy("part", "value")
        .agg(F.count("*").alias("n"), F.min("print").alias("vantage"))
        .where(F.col("n") > SHARD_ROWS)
        .drop("n")
    )
    away = F.coalesce(F.bit_count(F.col("print").bitwiseXOR(F.col("vantage"))), F.lit(0))
    reach = F.when(F.col("vantage").isNull(), 0).otherwise(distance)
    rings = F.array_distinct(F.array(F.floor(away / parts), F.floor((away + reach) / parts)))
    return (
        entries.join(large, ["part", "value"], "left")
        .select("part", "value", F.explode(rings).alias("ring"), "print")
        .repartition("part", "value", "ring")
        .sortWithinPartitions("part", "value", "ring")
        .mapInArrow(partial(_close_in_shards, distance=distance), "a long, b long")
    )


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for rows in row_chunks(batches):
        prints = np.array([fingerprint(row["text"] or b"", shingle) for row in rows], np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([row["doc_id"] for row in rows], pa.int64()), pa.array(prints.view(np.int64))], ["doc_id", "print"]
        )


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Bits set in over half of the hashes of all shingles; only A-Z are lower-cased."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)])
    total = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", total)
    counts = np.zeros(64, np.int64)
    for start in range(0, total, 65536):
        part = hashes[start : start + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def _close_in_shards(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by shard; a shard is handled when its last row is there."""
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        shard = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
        prints = batch.column(3).to_numpy().view(np.uint64)
        if waiting and len(shard) and (shard[-1] == waiting[-1][0][-1]).all():
            waiting.append((shard, prints))
            continue
        waiting.append((shard, prints))
        shard, prints = (np.concatenate(x) for x in zip(*waiting, strict=True))
        last = int(np.flatnonzero((shard != shard[-1]).any(axis=1))[-1]) + 1 if len(shard) and (shard[0] != shard[-1]).any() else 0
        yield _links(shard[:last], prints[:last], distance)
        waiting = [(shard[last:], prints[last:])] if len(shard) else []
    if waiting:
        yield _links(*(np.concatenate(x) for x in zip(*waiting, strict=True)), distance)


def _links(shard: np.ndarray, prints: np.ndarray, distance: int) -> pa.RecordBatch:
    starts = np.flatnonzero(np.append(True, (shard[1:] != shard[:-1]).any(axis=1))) if len(shard) else np.zeros(0, int)
    sizes = np.diff(np.append(starts, len(prints)))
    edges = []
    small = np.repeat(sizes <= 8, sizes)
    group = np.repeat(np.arange(len(sizes)), sizes)
    for step in range(1, 8):  # all small shards at once
        if len(prints) > step:
            near = small[step:] & (group[step:] == group[:-step]) & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= distance)
            at = np.flatnonzero(near)
            edges.append(np.stack([prints[at], prints[at + step]]))
    for i in np.flatnonzero(sizes > 8):
        edges += vantage_point_links(prints[starts[i] : starts[i] + sizes[i]], distance)
    found = np.concatenate(edges, axis=1).view(np.int64) if edges else np.zeros((2, 0), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])


def vantage_point_links(prints: np.ndarray, distance: int) -> list[np.ndarray]:
    """Edges that connect whatever lies within ``distance``; at most one fewer than there are fingerprints."""
    label = np.arange(len(prints))
    edges: list[np.ndarray] = []

    def compare(left: np.ndarray, right: np.ndarray) -> None:
        for i in left:
            near = right[np.bitwise_count(prints[right] ^ prints[i]) <= distance]
            for other in np.unique(label[near]):
                if other != label[i]:
                    j = near[np.argmax(label[near] == other)]
                    edges.append(prints[[i, j]].reshape(2, 1))
                    label[label == other] = label[i]

    def split(members: np.ndarray) -> None:
        if len(members) <= LEAF:
            return compare(members, members)
        away = np.bitwise_count(prints[members] ^ prints[members[0]]).astype(int)
        middle = int(np.median(away))
        inner = away <= middle if (away > middle).any() else away < middle
        if not inner.any():
            return compare(members, members)  # all equally far: the vantage point tells nothing
        edge = away[inner].max()
        split(members[inner])
        split(members[~inner])
        # only members this near to the boundary can have a close one on its other side
        compare(members[inner & (away > edge - distance)], members[~inner & (away <= edge + distance)])

    split(label.copy())
    return edges
