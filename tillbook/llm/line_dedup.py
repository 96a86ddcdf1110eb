"""Removal of lines that were seen before, judged in overlapping windows of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_ID = -(2**63)


def remove_repeated_lines(docs: DataFrame, window: int = 3, row: str | None = None) -> DataFrame:
    """Remove the lines of each window of ``window`` consecutive lines that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id`` or higher up in the
    same one; rows without id come first.  ``row`` may name a column with a number
    of each row's own, which orders rows with one id.  Without it, rows with one id
    (or none) are told apart by their texts, so only exact repeats of a row stay.

    Returns the columns of ``docs`` with the new ``text``, and ``n_lines`` and
    ``n_removed``, which replace columns of these names.  Texts with fewer lines
    have no window and stay as they are, like null texts; windows of blank lines
    are ignored.  Texts of any length are judged whole.

    A partial aggregate finds the first place of each window, so a window that a
    third of all documents share costs one row per task.  Only the positions of
    first places return to their documents.
    """
    own = F.col(row).cast("long") if row else F.xxhash64("text")
    key = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), own.alias("row"))
    first = (
        docs.select(key.alias("key"), F.split("text", "\n").alias("lines"))
        .select("key", F.explode(_starts(F.col("lines"), window)).alias("start"), "lines")
        .select("key", "start", F.slice("lines", F.col("start") + 1, window).alias("part"))
        .groupBy(F.xxhash64("part").alias("name"), F.hash("part").alias("check"))
        .agg(F.min(F.struct("key", "start")).alias("place"))
        .groupBy(F.col("place.key").alias("key"))
        .agg(F.collect_list("place.start").alias("first"))
    )
    # the row travels as one column, so that its names never meet those used here
    whole = docs.drop("n_lines", "n_removed").select(F.struct("*").alias("doc"), key.alias("key"))
    lines = F.split("doc.text", "\n")
    repeated = F.array_except(_starts(lines, window), F.coalesce("first", F.array().cast("array<int>")))
    covered = F.flatten(F.transform(repeated, lambda start: F.sequence(start, start + (window - 1))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("covered"))
    text = F.when(F.size("covered") > 0, F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")).otherwise(F.col("doc.text"))
    return (
        whole.join(first, "key", "left")
        .select("doc", lines.alias("lines"), covered.alias("covered"))
        .select(
            F.col("doc").withField("text", text).alias("doc"),
            F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.size(F.array_distinct("covered")), F.lit(0)).cast("long").alias("n_removed"),
        )
        .select("doc.*", "n_lines", "n_removed")
    )


def _starts(lines: Column, window: int) -> Column:
    """Positions at which a window starts that is not all blank."""
    every = F.when(F.size(lines) >= window, F.sequence(F.lit(0), F.size(lines) - window)).otherwise(F.array().cast("array<int>"))
    return F.filter(every, lambda i: F.exists(F.slice(lines, i + 1, window), lambda line: F.trim(line) != ""))
