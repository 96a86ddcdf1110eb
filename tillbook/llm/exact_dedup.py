"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tables import saved
from tillbook.session import work_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
HOT_SHARE = 1000  # a digest that holds more than this part of all rows is joined by broadcast


def deduplicate(docs: DataFrame, index: str, buckets: int = 64) -> DataFrame:
    """Find texts that are equal but for white space, among ``docs`` and everything indexed before.

    ``docs`` needs ``doc_id`` and ``text``.  ``index`` names a table, made on the first
    call, with one row per text ever kept, bucketed and sorted by digest.  Digests
    that a sort-merge anti-join does not find there are appended, so a delivery
    costs its own size in shuffles, however large the index is.  ``buckets`` is
    fixed when the table is made; a few gigabytes a bucket suit most clusters.

    Returns one row per row: ``doc_id``, ``text_sha256`` (of the text without white
    space), ``keep_id``, ``group_size`` and ``kept``.  A text indexed by an earlier
    delivery stays the one that is kept.  Of equal new ones the row with the longest
    text stays, then the smallest id; rows without id come last, and exactly one
    of repeated rows stays.  ``group_size`` counts the equal rows of this delivery
    and the earlier one, if any.  Null texts count as empty, and empty ones are equal.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = saved(
        docs.select(
            "doc_id",
            F.sha2(F.translate(text, WHITE_SPACE, ""), 256).alias("digest"),
            F.struct((-F.length(text)).alias("size"), F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("row")).alias("rank"),
        ),
        "digests",
    )
    groups = saved(
        rows.groupBy("digest").agg(F.min("rank").alias("first"), F.count("*").alias("copies")).repartition(buckets, "digest"), "digest_groups"
    )
    try:
        known = spark.table(index)
    except AnalysisException as exc:
        if exc.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        known = spark.createDataFrame([], "digest string, keep_id long")
    earlier = saved(groups.select("digest").join(known.hint("merge"), "digest"), "known_digests")
    fresh = groups.join(earlier.hint("merge"), "digest", "left_anti")
    writer = fresh.select("digest", F.col("first.doc_id").alias("keep_id")).repartition(buckets, "digest").write.mode("append")
    if not spark.catalog.tableExists(index):
        writer = writer.option("path", work_path(spark, "digest_index"))
    writer.bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index)

    decided = groups.join(earlier.withColumn("old", F.lit(True)), "digest", "left").select(
        "digest",
        F.when(F.col("old"), F.col("keep_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.when(F.col("old").isNull(), F.col("first.row")).alias("keep_row"),
        (F.col("copies") + F.when(F.col("old"), 1).otherwise(0)).alias("group_size"),
        "copies",
    )
    # a thousand digests at most hold over a thousandth of the rows each, so these can be sent everywhere
    hot = decided.where(F.col("copies") > rows.count() / HOT_SHARE)
    common = rows.join(F.broadcast(hot), "digest")
    others = rows.join(F.broadcast(hot.select("digest")), "digest", "left_anti").join(decided, "digest")
    return common.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("rank.row") == F.col("keep_row"), F.lit(False)).alias("kept"), F.col("digest").alias("text_sha256")
    )
