"""Data-quality views of the ledger: mismatched totals, unknown or idle stores, undated rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.change import zero_if_null
from tillbook.functions.dates import to_day
from tillbook.operators.ledger_views import dated_rows, last_reported_day


def grand_total_reconciliation(ledger: DataFrame) -> DataFrame:
    """Rows whose grand total differs from sales + refunds + gift cards (bags are inside sales)."""
    checked = ledger.where(
        F.col("sales").isNotNull() & F.col("refunds").isNotNull()
        & F.col("gift_card").isNotNull() & F.col("grand_total").isNotNull()
    )
    expected = F.col("sales") + F.col("refunds") + F.col("gift_card")
    return checked.select("store", "ts", "grand_total", expected.alias("expected")).where(
        F.col("grand_total") != F.col("expected")
    ).withColumn("difference", F.col("grand_total") - F.col("expected"))


def unknown_store_codes(ledger: DataFrame, stores: DataFrame) -> DataFrame:
    """Non-null ledger store values matching no store label, with rows, day span and sales."""
    labels = stores.select(F.col("store").alias("_label"))
    unknown = ledger.where(F.col("store").isNotNull()).join(labels, F.col("store") == F.col("_label"), "left_anti")
    return unknown.groupBy("store").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(to_day("ts")).alias("first_day"),
        F.max(to_day("ts")).alias("last_day"),
        zero_if_null(F.sum("sales")).alias("sales"),
    )


def stores_without_rows(stores: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stores of the store list whose label has no ledger row."""
    present = ledger.select(F.col("store").alias("_s")).where(F.col("_s").isNotNull()).distinct()
    return stores.join(present, stores["store"] == present["_s"], "left_anti").select("store_code", "store", "opened_on")


def _with_opening(ledger: DataFrame, stores: DataFrame) -> DataFrame:
    dim = stores.where(F.col("opened_on").isNotNull()).select("store", "opened_on")
    return ledger.join(dim, "store")


def rows_before_opening(ledger: DataFrame, stores: DataFrame) -> DataFrame:
    """Rows dated before their store's opening: rows, first day and sales per store."""
    early = _with_opening(ledger, stores).where(to_day("ts") < F.col("opened_on"))
    return early.groupBy("store", "opened_on").agg(
        F.count(F.lit(1)).alias("rows"), F.min(to_day("ts")).alias("first_day"), zero_if_null(F.sum("sales")).alias("sales")
    )


def blank_date_rows(ledger: DataFrame) -> DataFrame:
    """Undated rows per store value (null is one value): rows and sales."""
    return ledger.where(F.col("ts").isNull()).groupBy("store").agg(
        F.count(F.lit(1)).alias("rows"), zero_if_null(F.sum("sales")).alias("sales")
    )


def first_row_lag(ledger: DataFrame, stores: DataFrame) -> DataFrame:
    """Days from each store's opening to its first reported day (negative when rows come first)."""
    first = ledger.where(F.col("ts").isNotNull()).groupBy("store").agg(F.min(to_day("ts")).alias("first_day"))
    return _with_opening(first, stores).select("store", "opened_on", "first_day").withColumn("lag_days", F.datediff("first_day", "opened_on").cast("int"))


def silent_stores(stores: DataFrame, ledger: DataFrame, as_of="2026-12-31", days: int = 30) -> DataFrame:
    """Listed stores whose last report is more than ``days`` days before ``as_of``."""
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    last = last_reported_day(ledger)
    listed = last.join(stores.select("store"), "store", "left_semi")
    cutoff = F.date_sub(F.lit(as_of), days)
    return listed.where(F.col("last_day") < cutoff).select(
        "store", "last_day", F.datediff(F.lit(as_of), F.col("last_day")).cast("int").alias("silent_days")
    )


def same_day_multi_rows(ledger: DataFrame) -> DataFrame:
    """Store days reported by two or more ledger rows: rows and sales."""
    return dated_rows(ledger).groupBy("store", "day").agg(
        F.count(F.lit(1)).alias("rows"), zero_if_null(F.sum("sales")).alias("sales")
    ).where(F.col("rows") >= 2)
