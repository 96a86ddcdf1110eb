"""Where the takings of missing days may still lie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.change import zero_if_null
from tillbook.functions.dates import parse_day_text, to_day
from tillbook.operators.audit import gaps
from tillbook.operators.ingest import bad_date_summary, build_ledger, is_workbook, label_stores, rejection_verdicts
from tillbook.schema import LEDGER_COLUMNS, RAW_ROW_COLUMNS


def trace_missing_days(takings: DataFrame, deliveries: DataFrame, stores: DataFrame) -> DataFrame:
    """Every missing day with the latest delivery that holds rows of it, and why they do not count.

    ``reason`` is 'ignored_name' (not a workbook by its name), 'rejected',
    'superseded' or 'no_data'; ``sales`` are those of the delivery's distinct rows.
    """
    missing = gaps(build_ledger(takings, deliveries, stores), stores)
    rows = label_stores(takings.select(*RAW_ROW_COLUMNS).withColumn("ts", parse_day_text("day_text")), stores)
    held = (
        rows.select("delivery_id", *LEDGER_COLUMNS, to_day("ts").alias("day"))
        .join(missing, ["store", "day"], "left_semi")
        .distinct()
        .groupBy("store", "day", "delivery_id")
        .agg(zero_if_null(F.sum("sales")).alias("sales"))
    )
    verdicts = rejection_verdicts(deliveries, bad_date_summary(takings)).select("delivery_id", "reason")
    reason = (
        F.when(~is_workbook(), "ignored_name").when(F.col("reason").isNotNull(), "rejected").otherwise("superseded")
    )
    known = deliveries.join(verdicts, "delivery_id").select("delivery_id", "delivered_at", reason.alias("reason"))
    latest = (
        held.join(known, "delivery_id")
        .groupBy("store", "day")
        .agg(F.max_by(F.struct("reason", "delivery_id", "sales"), F.struct("delivered_at", "delivery_id")).alias("found"))
    )
    return missing.join(latest, ["store", "day"], "left").select(
        "store", "day", F.coalesce("found.reason", F.lit("no_data")).alias("reason"), "found.delivery_id", "found.sales"
    )
