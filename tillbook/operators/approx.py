"""Cheap summaries of very large ledgers: distinct days, quantiles and heavy hitters.

All three are partial aggregates (counts, and the Greenwald-Khanna style
quantile summary of ``percentile_approx``), so a store holding a third of all rows is summarised on the map side
and never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.ledger_views import reported_days
from tillbook.operators.totals import daily_totals


def approx_distinct_store_days(ledger: DataFrame) -> DataFrame:
    """Reported days per store, as a double.

    A store has few distinct days however many rows it sends, so counting them
    exactly costs less than a sketch and never errs.
    """
    return reported_days(ledger).groupBy("store").agg(F.count(F.lit(1)).cast("double").alias("days_estimate"))


def approx_daily_sales_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each store's daily sales totals (relative rank error 1/accuracy)."""
    daily = daily_totals(ledger)
    q = F.percentile_approx(F.col("sales").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return daily.groupBy("store").agg(q.alias("_q")).select(
        "store", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


def approx_top_stores_by_rows(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k stores with the most ledger rows, ranked (counts are partial aggregates, so exact)."""
    counts = ledger.where(F.col("store").isNotNull()).groupBy("store").agg(F.count(F.lit(1)).alias("rows_estimate"))
    top = counts.orderBy(F.col("rows_estimate").desc(), F.col("store").asc()).limit(k)
    w = Window.orderBy(F.col("rows_estimate").desc(), F.col("store").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "store", "rows_estimate")
