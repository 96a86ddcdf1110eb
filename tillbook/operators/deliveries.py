"""Facts about delivered files: latency, late rows, redeliveries, copies and overlaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start, parse_day_text
from tillbook.operators.components import connected_components
from tillbook.operators.ingest import is_workbook

# Columns that make two typed rows "the same row" (nulls equal).
ROW_IDENTITY = ("store", "ts", "sales", "refunds", "gift_card", "shopper", "grand_total", "extras")
# Columns that make two raw sheet rows "the same row" when versions of a file are compared.
RAW_IDENTITY = ("day_text", "store_code", "sales", "refunds", "gift_card", "shopper", "grand_total", "extras")


def delivery_latency(takings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per delivery with a dated row: first and last business day, rows, and days from last day to arrival."""
    per_file = takings.select("delivery_id", F.to_date(parse_day_text("day_text")).alias("day")).groupBy(
        "delivery_id"
    ).agg(F.count(F.lit(1)).alias("rows"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    joined = per_file.where(F.col("last_day").isNotNull()).join(
        deliveries.select("delivery_id", "source_file", "version", "delivered_at"), "delivery_id"
    )
    return joined.select(
        "delivery_id", "source_file", "version", "rows", "first_day", "last_day",
        F.datediff(F.to_date("delivered_at"), F.col("last_day")).cast("int").alias("lag_days"),
    )


def late_rows_by_month(rows: DataFrame, deliveries: DataFrame, threshold: int = 45) -> DataFrame:
    """Per business month: accepted rows, rows later than ``threshold`` days, and the largest lateness.

    ``rows`` are the accepted rows before equal rows merge (with delivery_id and ts).
    """
    arrived = rows.where(F.col("ts").isNotNull()).select("delivery_id", F.to_date("ts").alias("day")).join(
        deliveries.select("delivery_id", "delivered_at"), "delivery_id"
    )
    late = F.datediff(F.to_date("delivered_at"), F.col("day"))
    return arrived.groupBy(month_start("day").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late > threshold, F.lit(1))).alias("late_rows"),
        F.max(late).cast("int").alias("max_lateness"),
    )


def _version_ranks(deliveries: DataFrame) -> DataFrame:
    w = Window.partitionBy("source_file").orderBy(F.col("version").desc(), F.col("delivery_id").desc())
    return deliveries.where(is_workbook()).withColumn("_vrank", F.row_number().over(w))


def redelivery_changes(takings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """For every redelivered workbook: rows added and removed by the latest version against the one before.

    Rows are compared as multisets of raw cells; the count per distinct row is
    a partial aggregate, so repeated rows never gather in one task.
    """
    ranked = _version_ranks(deliveries)
    multi = ranked.groupBy("source_file").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    pair = ranked.where(F.col("_vrank") <= 2).join(multi.select("source_file"), "source_file").select(
        "delivery_id", "source_file", "version", "_vrank"
    )
    rows = takings.select("delivery_id", *RAW_IDENTITY).join(pair.select("delivery_id", "source_file", "_vrank"), "delivery_id")
    per_row = rows.groupBy("source_file", *RAW_IDENTITY).agg(
        F.count(F.when(F.col("_vrank") == 1, F.lit(1))).alias("_new"),
        F.count(F.when(F.col("_vrank") == 2, F.lit(1))).alias("_old"),
    )
    diff = per_row.groupBy("source_file").agg(
        F.sum(F.greatest(F.col("_new") - F.col("_old"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("_old") - F.col("_new"), F.lit(0))).alias("removed"),
        F.sum("_new").alias("rows"),
        F.sum("_old").alias("prev_rows"),
    )
    versions = pair.groupBy("source_file").agg(
        F.max(F.when(F.col("_vrank") == 1, F.col("version"))).alias("version"),
        F.max(F.when(F.col("_vrank") == 2, F.col("version"))).alias("prev_version"),
    )
    out = versions.join(diff, "source_file", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "source_file", "prev_version", "version",
        F.coalesce(F.col("prev_rows").cast("bigint"), zero).alias("prev_rows"),
        F.coalesce(F.col("rows").cast("bigint"), zero).alias("rows"),
        F.coalesce(F.col("added").cast("bigint"), zero).alias("added"),
        F.coalesce(F.col("removed").cast("bigint"), zero).alias("removed"),
    )


def superseded_rows(takings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per redelivered workbook name: versions, current version and rows hidden in older versions."""
    per_delivery = takings.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_rows"))
    ranked = _version_ranks(deliveries).join(per_delivery, "delivery_id", "left")
    return ranked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("version").alias("current_version"),
        F.coalesce(F.sum(F.when(F.col("_vrank") > 1, F.col("_rows"))), F.lit(0)).cast("bigint").alias("superseded_rows"),
    ).where(F.col("versions") >= 2)


def duplicate_row_report(rows: DataFrame) -> DataFrame:
    """Typed rows occurring more than once among current accepted files: copies and distinct files."""
    return (
        rows.groupBy(*ROW_IDENTITY)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("source_file").alias("files"))
        .where(F.col("copies") >= 2)
        .select("store", "ts", "sales", "copies", "files")
    )


def _row_digest() -> Column:
    """128 bits that stand for all columns of a row, nulls told apart from empty values."""
    cells = F.struct(F.col("ts").cast("string").alias("ts"), *[c for c in ROW_IDENTITY if c != "ts"])
    return F.unhex(F.md5(F.to_json(cells, {"ignoreNullFields": "false"})))


def shared_row_links(rows: DataFrame) -> DataFrame:
    """Edges (delivery_id, anchor) between deliveries sharing an identical row.

    Each row value links every delivery holding it to the smallest such
    delivery (a star, not all pairs), which keeps the edge count linear in the
    number of (row value, delivery) pairs.  Digests stand for the rows, so a task
    holds a few bytes per row however wide it is, and one exchange by digest
    serves all steps.
    """
    pairs = rows.select("delivery_id", _row_digest().alias("_row")).distinct().repartition("_row")
    shared = pairs.groupBy("_row").agg(F.min("delivery_id").alias("anchor"), F.max("delivery_id").alias("_last")).where("anchor != _last")
    links = pairs.join(shared.select("_row", "anchor"), "_row")
    return links.where(F.col("delivery_id") != F.col("anchor")).select("delivery_id", "anchor").distinct()


def overlapping_file_groups(rows: DataFrame) -> DataFrame:
    """Deliveries linked (transitively) by identical rows: delivery_id, source_file, group_id, files."""
    groups = connected_components(shared_row_links(rows)).select(F.col("node").alias("delivery_id"), F.col("component").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("files"))
    names = rows.select("delivery_id", "source_file").distinct()
    return groups.join(sizes, "group_id").join(names, "delivery_id").select("delivery_id", "source_file", "group_id", "files")
