"""Mixing of sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.tables import saved, sent_whole_if_small

SLOT_ROWS = 4_000


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2, keep: Sequence[str] = ()) -> DataFrame:
    """Decide how many words of each document a mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Sources in code point
    order, null last, get the ``weights`` in turn.  Each source is queued in
    shuffled order, up to ``repeats`` times over; a document starts at the virtual
    time (words queued before it) / weight.  The mix ends at the time when
    ``share`` times all words are taken.  A source that runs dry before leaves its
    share to the others, by weight.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken``
    and ``starts_at`` (virtual time), one row per row, sorted by virtual time.
    The document in which the mix ends is taken in part, so every source meets
    its target to the word.  Null and empty texts have size 0 and are never
    taken.  The order depends on ids and sizes alone, so reruns agree.  Columns
    named in ``keep`` are returned too, and order rows with equal id and size.

    Running sums are kept in two steps, over slots of about ``SLOT_ROWS`` documents
    and inside each slot, so no source has to fit in one task.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = saved(docs.select("doc_id", "source", size.alias("size"), *keep), "document_sizes")
    sources = source_targets(sized, weights, share, repeats).withColumn("slots", F.ceil(F.col("n_docs") / SLOT_ROWS))
    shuffled = F.xxhash64("doc_id", "size")
    placed = sized.join(sent_whole_if_small(sources.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source"))).withColumns(
        {"_order": shuffled, "_slot": F.pmod(F.xxhash64(shuffled), F.col("slots"))}
    )
    slots = placed.groupBy("source", "_slot").agg(F.sum("size").alias("_slot_size"))
    earlier = Window.partitionBy("source").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(
        F.col("source").alias("_slot_source"), F.col("_slot").alias("_slot_no"), F.coalesce(F.sum("_slot_size").over(earlier), F.lit(0)).alias("_before_slot")
    )
    in_slot = Window.partitionBy("source", "_slot").orderBy("_order", "doc_id", "size", *keep).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_before_slot") + F.coalesce(F.sum("size").over(in_slot), F.lit(0))
    rounds = [
        F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - F.col("source_size") * i - F.col("_before")))
        for i in range(repeats)
    ]
    return (
        placed.join(slots, F.col("source").eqNullSafe(F.col("_slot_source")) & (F.col("_slot") == F.col("_slot_no")))
        .withColumn("_before", before)
        .select("doc_id", "size", "source_size", "target", sum(rounds[1:], rounds[0]).cast("long").alias("taken"), (F.col("_before") / F.col("weight")).alias("starts_at"), *keep)
        .orderBy("starts_at", "doc_id")
    )


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Words to take of each source: its weight times the time at which the mix ends, at most ``repeats`` times its size.

    With sources in the order in which they run dry, the words taken by time t are
    the smallest of the lines (sizes of the first k) + t * (weights of the others);
    so the end is the latest time at which any line meets the budget.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        .withColumns({"weight": weight, "most": F.col("source_size") * float(repeats)})
    )
    every = Window.partitionBy()
    dry = Window.orderBy(F.col("most") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    budget = F.sum("source_size").over(every) * share
    others = F.sum("weight").over(every) - F.sum("weight").over(dry)
    line = F.when(others > 1e-9, (budget - F.sum("most").over(dry)) / others)
    return (
        sources.withColumns({"_line": line, "_all": budget / F.sum("weight").over(every)})
        .withColumn("target", F.least("most", F.col("weight") * F.greatest("_all", F.max("_line").over(every))))
        .drop("_line", "_all", "most")
    )
