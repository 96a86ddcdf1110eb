"""Slices and small summaries of the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import in_closed_range, month_start, to_day
from tillbook.schema import PERIOD_METRICS


def _date(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def filter_store(ledger: DataFrame, store: str | None) -> DataFrame:
    """Rows of one store, matched exactly; ``None`` keeps every row."""
    if store is None:
        return ledger
    return ledger.where(F.col("store") == F.lit(store))


def filter_dates(ledger: DataFrame, start, end) -> DataFrame:
    """Rows with start 00:00 <= ts <= end 00:00; a null ts never matches."""
    return ledger.where(in_closed_range("ts", _date(start), _date(end)))


def slice_store_period(ledger: DataFrame, store: str | None, start, end) -> DataFrame:
    """One store inside one closed date range; Catalyst merges both filters into the scan."""
    return filter_dates(filter_store(ledger, store), start, end)


def select_metrics(ledger: DataFrame, metrics=PERIOD_METRICS) -> DataFrame:
    """Long form: one row per ledger row and metric, with the metric's position (1-based)."""
    entries = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(i).cast("int").alias("position"), F.col(m).alias("amount"))
        for i, m in enumerate(metrics, start=1)
    ])
    return ledger.select("store", "ts", F.inline(entries))


def dated_rows(ledger: DataFrame) -> DataFrame:
    """Rows that have both a store and a time, with their calendar ``day``."""
    return ledger.where(F.col("store").isNotNull() & F.col("ts").isNotNull()).withColumn("day", to_day("ts"))


def reported_months(ledger: DataFrame) -> DataFrame:
    """One row per store and month with a dated ledger row; ``days`` has the bit of each reported day set, the lowest for the first."""
    rows = ledger.where(F.col("store").isNotNull() & F.col("ts").isNotNull())
    return rows.groupBy("store", month_start("ts").alias("month")).agg(F.expr("bit_or(shiftleft(1, day(ts) - 1))").alias("days"))


def days_of_months(months: DataFrame) -> DataFrame:
    """The (store, day) pairs behind ``reported_months``."""
    days = months.select("store", "days", F.explode(F.sequence("month", F.last_day("month"))).alias("day"))
    return days.where("getbit(days, day(day) - 1) = 1").select("store", "day")


def reported_days(ledger: DataFrame) -> DataFrame:
    """Distinct (store, day) pairs with at least one ledger row.

    The days of a month are gathered as the bits of one number, so tasks that
    read the ledger hold one row per store and month instead of one per day.
    """
    # the exchange shows Spark the true size of the days: by that of the months, it would broadcast them to joins
    return days_of_months(reported_months(ledger)).repartition("store", "day")


def last_reported_day(ledger: DataFrame) -> DataFrame:
    """Latest reported day of each store (partial aggregate, one row per store)."""
    return dated_rows(ledger).groupBy("store").agg(to_day(F.max("ts")).alias("last_day"))


def date_bounds(ledger: DataFrame) -> DataFrame:
    """One row: smallest and largest ts, times of day included; nulls when no row has one."""
    return ledger.agg(F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))


def list_stores(rows: DataFrame) -> DataFrame:
    """Distinct stores in order of first appearance by (file name, row number).

    ``rows`` are the accepted rows with ``source_file`` and ``row_no``.  The
    first row of each store and file is a partial aggregate over numbers, which
    needs no sort; only the short list of stores is ranked.
    """
    unnumbered = F.count("row_no") < F.count(F.lit(1))  # a row without number comes before all others
    in_file = rows.groupBy("store", "source_file").agg(F.when(~unnumbered, F.min("row_no")).alias("row_no"))
    first = in_file.groupBy("store").agg(F.min(F.struct("source_file", "row_no")).alias("first"))
    w = Window.orderBy(F.col("first.source_file"), F.col("first.row_no"))
    return first.select(
        "store",
        F.col("first.source_file").alias("first_file"),
        F.col("first.row_no").alias("first_row_no"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def default_stores(store_list: DataFrame, n: int = 3) -> DataFrame:
    """Slots 1..n hold the first n stores seen; spare slots repeat the first store.

    Only the first n stores are gathered, so the gathered list is bounded by n.
    """
    ranked = store_list.where(F.col("store").isNotNull())
    w = Window.orderBy("position")
    top = ranked.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= n)
    picked = top.agg(F.map_from_entries(F.collect_list(F.struct("_k", "store"))).alias("_m"))
    return (
        picked.where(F.size("_m") > 0)
        .select(F.explode(F.sequence(F.lit(1), F.lit(n))).alias("slot"), "_m")
        .select(
            F.col("slot").cast("int").alias("slot"),
            F.coalesce(F.element_at("_m", F.col("slot")), F.element_at("_m", F.lit(1))).alias("store"),
        )
    )
