"""Totals per store and day, month, weekday or year, and measures built on them.

Everything here starts from ``daily_totals``: a partial aggregate that folds
the ledger to at most one row per store and calendar day.  Windows (rolling
sums, year-to-date, month-over-month) then run over these daily rows, so a
store's window partition is bounded by the number of days in its history,
never by its number of ledger rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.change import percent_change, period_delta, trend_flag, zero_if_null
from tillbook.functions.dates import iso_weekday, month_start
from tillbook.operators.ledger_views import dated_rows
from tillbook.schema import PERIOD_METRICS, TOTAL


def _metric_sums(metrics=PERIOD_METRICS):
    return [zero_if_null(F.sum(m)).alias(m) for m in metrics]


def daily_totals(ledger: DataFrame) -> DataFrame:
    """One row per (store, day): ledger rows and the sum of every metric (nulls skipped, 0 when none)."""
    return dated_rows(ledger).groupBy("store", "day").agg(
        F.count(F.lit(1)).alias("rows"), *_metric_sums()
    )


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """One row per (store, month): rows, distinct days and metric sums, folded from the daily totals."""
    daily = daily_totals(ledger).withColumn("month", month_start("day"))
    return daily.groupBy("store", "month").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("days"),
        *[F.sum(m).cast(TOTAL).alias(m) for m in PERIOD_METRICS],
    )


def rolling_sales(ledger: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day sales and reported days of each store on each reported day (calendar window)."""
    daily = daily_totals(ledger).withColumn("_n", F.unix_date("day"))
    w = Window.partitionBy("store").orderBy("_n").rangeBetween(-(days - 1), 0)
    return daily.select(
        "store", "day",
        F.sum("sales").over(w).cast(TOTAL).alias(f"sales_{days}d"),
        F.count(F.lit(1)).over(w).cast("int").alias(f"days_{days}d"),
    )


def year_to_date_sales(ledger: DataFrame) -> DataFrame:
    """Sales from 1 January of the day's year through the day, per store and reported day."""
    daily = daily_totals(ledger).withColumn("_y", F.year("day"))
    w = Window.partitionBy("store", "_y").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("store", "day", F.sum("sales").over(w).cast(TOTAL).alias("ytd_sales"))


def weekday_profile(ledger: DataFrame) -> DataFrame:
    """Average daily sales per store and ISO weekday (1 = Monday)."""
    daily = daily_totals(ledger).withColumn("weekday", iso_weekday("day"))
    return daily.groupBy("store", "weekday").agg(
        F.count(F.lit(1)).alias("days"), F.sum("sales").cast(TOTAL).alias("sales")
    ).withColumn("avg_sales", F.col("sales").cast("double") / F.col("days"))


def holiday_takings(ledger: DataFrame, calendar: DataFrame) -> DataFrame:
    """Reported days, sales and average sales per store on holidays versus other days.

    The calendar has one row per holiday date and is bounded by rules x years,
    so it is broadcast.
    """
    daily = daily_totals(ledger)
    hol = F.broadcast(calendar.select("day", F.lit(True).alias("_hol")))
    tagged = daily.join(hol, "day", "left").withColumn(
        "kind", F.when(F.col("_hol"), F.lit("holiday")).otherwise(F.lit("other"))
    )
    return tagged.groupBy("store", "kind").agg(
        F.count(F.lit(1)).alias("days"), F.sum("sales").cast(TOTAL).alias("sales")
    ).withColumn("avg_sales", F.col("sales").cast("double") / F.col("days"))


def refund_rate(ledger: DataFrame) -> DataFrame:
    """Returns as a percentage of sales per store: -refunds / sales * 100, 0 when sales is 0."""
    agg = dated_rows(ledger).groupBy("store").agg(*_metric_sums(("sales", "refunds")))
    return agg.withColumn(
        "refund_rate",
        F.when(F.col("sales") == 0, F.lit(0.0)).otherwise(
            -F.col("refunds").cast("double") / F.col("sales").cast("double") * 100.0
        ),
    )


def _year_sales(ledger: DataFrame, year: int) -> DataFrame:
    rows = dated_rows(ledger).where(F.year("day") == year)
    return rows.groupBy("store").agg(zero_if_null(F.sum("sales")).alias("sales"))


def share_of_sales(ledger: DataFrame, year: int = 2025) -> DataFrame:
    """Each store's percentage of all stores' sales in one year (0 when the total is 0).

    The per-store sums are one row per store, so the grand total is a window
    over that short list.
    """
    per_store = _year_sales(ledger, year)
    total = F.sum("sales").over(Window.partitionBy())
    return per_store.withColumn(
        "share",
        F.when(total == 0, F.lit(0.0)).otherwise(F.col("sales").cast("double") / total.cast("double") * 100.0),
    )


def top_stores_by_sales(ledger: DataFrame, year: int = 2025, k: int = 10) -> DataFrame:
    """The k stores with the largest sales in one year; ties by store name (binary order)."""
    top = _year_sales(ledger, year).orderBy(F.col("sales").desc(), F.col("store").asc()).limit(k)
    w = Window.orderBy(F.col("sales").desc(), F.col("store").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "store", "sales")


def month_over_month(ledger: DataFrame) -> DataFrame:
    """Monthly sales per store against the previous calendar month, gaps filled with 0.

    Months run from each store's first to its last month with a row; the
    window per store is bounded by its number of months.
    """
    monthly = dated_rows(ledger).withColumn("month", month_start("day")).groupBy("store", "month").agg(
        zero_if_null(F.sum("sales")).alias("sales")
    )
    spans = monthly.groupBy("store").agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    months = spans.select("store", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = months.join(monthly, ["store", "month"], "left").withColumn("sales", zero_if_null(F.col("sales")))
    w = Window.partitionBy("store").orderBy("month")
    prev = F.lag("sales").over(w)
    out = filled.withColumn("prev_sales", prev.cast(TOTAL))
    diff = period_delta(F.col("prev_sales"), F.col("sales"))
    return out.select(
        "store", "month", "sales", "prev_sales",
        diff.alias("diff"),
        F.when(F.col("prev_sales").isNull(), F.lit(None).cast("double"))
        .otherwise(percent_change(F.col("prev_sales"), F.col("sales"))).alias("pct"),
        F.when(F.col("prev_sales").isNull(), F.lit(None).cast("string")).otherwise(trend_flag(diff)).alias("trend"),
    )



def like_for_like(daily: DataFrame) -> DataFrame:
    """Monthly growth over store days that also have a row 364 days earlier, the same weekday a year before.

    ``daily``: one row per store and day, as ``daily_totals`` returns them.
    """
    none = F.lit(None).cast(TOTAL)
    # each day counts for itself and for the day a year later, so the daily totals are computed once and not joined with themselves
    sides = F.array(
        F.struct(F.col("day"), F.col("sales"), none.alias("_prior")),
        F.struct(F.date_add("day", 364).alias("day"), none.alias("sales"), F.col("sales").alias("_prior")),
    )
    months = (
        daily.select("store", F.inline(sides))
        .groupBy("store", "day")
        .agg(F.max("sales").alias("sales"), F.max("_prior").alias("_prior"))
        .where("sales IS NOT NULL AND _prior IS NOT NULL")
        .groupBy(month_start("day").alias("month"))
        .agg(
            F.countDistinct("store").alias("stores"), F.count(F.lit(1)).alias("store_days"),
            F.sum("sales").cast(TOTAL).alias("sales"), F.sum("_prior").cast(TOTAL).alias("prior_sales"),
        )
    )
    return months.withColumn("growth", percent_change(F.col("prior_sales"), F.col("sales")))
