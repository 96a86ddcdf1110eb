"""The ledger as it stood at earlier times, from the deliveries known then.

A delivery counts from its arrival until a higher version of its file name
arrives.  These spans come from the manifest alone, so any number of past
ledgers is read in one pass over the rows instead of one build per moment.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.change import zero_if_null
from tillbook.functions.dates import month_start, parse_day_text
from tillbook.operators.ingest import bad_date_summary, beside_rows, is_workbook, label_stores, rejection_verdicts
from tillbook.operators.ledger_views import dated_rows
from tillbook.schema import DIFF, LEDGER_COLUMNS, RAW_ROW_COLUMNS


def delivery_spans(deliveries: DataFrame) -> DataFrame:
    """delivery_id, arrived and superseded of every workbook delivery that was ever the latest version of its name.

    Both moments are (delivered_at, delivery_id), the order in which deliveries
    are taken; ``superseded`` is null for the current version.
    """
    moment = F.struct("delivered_at", "delivery_id")
    newer = Window.partitionBy("source_file").orderBy(F.desc("version"), F.desc("delivery_id")).rowsBetween(Window.unboundedPreceding, -1)
    spans = deliveries.where(is_workbook()).select("delivery_id", moment.alias("arrived"), F.min(moment).over(newer).alias("superseded"))
    return spans.where(F.col("superseded").isNull() | (F.col("superseded") > F.col("arrived")))


def rows_with_spans(takings: DataFrame, deliveries: DataFrame, stores: DataFrame) -> DataFrame:
    """Typed, labelled rows of all accepted versions, with the span in which their delivery counted."""
    verdicts = rejection_verdicts(deliveries.where(is_workbook()), bad_date_summary(takings))
    accepted = delivery_spans(deliveries).join(verdicts.where(F.col("reason").isNull()), "delivery_id", "left_semi")
    rows = takings.select(*RAW_ROW_COLUMNS).join(beside_rows(accepted, deliveries), "delivery_id").withColumn("ts", parse_day_text("day_text"))
    return label_stores(rows, stores).select(*LEDGER_COLUMNS, "arrived", "superseded")


def change_feed(rows: DataFrame) -> DataFrame:
    """Rows that each delivery added to the ledger ('insert') or took from it ('delete').

    ``rows`` are ``rows_with_spans``.  A row is in the ledger while any file
    holds it, so the copies held are summed over time.  Copies that leave and
    return with one delivery cancel out before the window, which sees a row
    once per delivery that changed its number of copies.
    """
    moments = F.array(
        F.struct(F.col("arrived").alias("moment"), F.lit(1).alias("copies")),
        F.struct(F.col("superseded").alias("moment"), F.lit(-1).alias("copies")),
    )
    changes = (
        rows.select(*LEDGER_COLUMNS, F.inline(moments))
        .where(F.col("moment").isNotNull())
        .groupBy(*LEDGER_COLUMNS, "moment")
        .agg(F.sum("copies").alias("copies"))
        .where(F.col("copies") != 0)
    )
    so_far = Window.partitionBy(*LEDGER_COLUMNS).orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = changes.withColumn("held", F.sum("copies").over(so_far))
    change = F.when(F.col("held") == F.col("copies"), "insert").when(F.col("held") == 0, "delete")
    return held.select(F.col("moment.delivery_id").alias("delivery_id"), change.alias("change"), *LEDGER_COLUMNS).where(F.col("change").isNotNull())


def counted_at(moment: Column) -> Column:
    """Whether a row of ``rows_with_spans`` was in the ledger just before ``moment``."""
    superseded = F.col("superseded.delivered_at")
    return (F.col("arrived.delivered_at") < moment) & (F.col("superseded").isNull() | (superseded >= moment))


def reported_days_at(rows: DataFrame, moments: Sequence[dt.datetime | str]) -> DataFrame:
    """store, day and ``known``: for each of ``moments``, whether the ledger had a row of that day by then.

    ``rows`` are ``rows_with_spans``.  One partial aggregate serves all moments.
    Days that no moment knows are left out.
    """
    known = [F.bool_or(counted_at(F.lit(moment).cast("timestamp_ntz"))) for moment in moments]
    return dated_rows(rows).groupBy("store", "day").agg(F.array(*known).alias("known")).where(F.array_contains("known", True))


def month_close_restatement(rows: DataFrame, close_day: int = 15) -> DataFrame:
    """Monthly sales per store as known at the month's close and as known now.

    ``rows`` are ``rows_with_spans``.  A month closes at 00:00 on ``close_day``
    of the next month.  Rows equal in every ledger column count once in each.
    """
    dated = rows.where(F.col("store").isNotNull() & F.col("ts").isNotNull()).withColumn("month", month_start("ts"))
    closes = F.date_add(F.add_months("month", 1), close_day - 1).cast("timestamp_ntz")
    still = F.col("superseded").isNull()
    distinct = dated.groupBy(*LEDGER_COLUMNS, "month").agg(F.bool_or(counted_at(closes)).alias("closed"), F.bool_or(still).alias("current"))
    totals = distinct.where("closed OR current").groupBy("store", "month").agg(
        F.count_if("closed").alias("closed_rows"),
        F.count_if("current").alias("current_rows"),
        zero_if_null(F.sum(F.when(F.col("closed"), F.col("sales")))).alias("closed_sales"),
        zero_if_null(F.sum(F.when(F.col("current"), F.col("sales")))).alias("current_sales"),
    )
    return totals.withColumn("restatement", (F.col("current_sales") - F.col("closed_sales")).cast(DIFF))
