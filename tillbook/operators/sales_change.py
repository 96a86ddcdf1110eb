"""What changed a chain's sales: the difference between two periods by store, month and weekday."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.change import zero_if_null
from tillbook.functions.dates import in_closed_range, iso_weekday
from tillbook.operators.ledger_views import dated_rows
from tillbook.schema import DIFF

Period = tuple[dt.date, dt.date]


def explain_sales_change(ledger: DataFrame, first: Period, second: Period) -> DataFrame:
    """Sales and reported store days of both periods for every combination of store, month and weekday.

    Columns left out of a combination are null, so the row of three nulls is the
    total.  ``share`` is the part of the total difference, in percent; within each
    combination the differences add up to it.  The ledger is folded to store days
    before it is spread over the eight combinations.
    """
    inside = {name: in_closed_range("ts", *map(F.lit, period)) for name, period in (("p1", first), ("p2", second))}
    days = (
        dated_rows(ledger)
        .where(inside["p1"] | inside["p2"])
        .groupBy("store", "day")
        .agg(*(F.sum(F.when(rows, F.col("sales"))).alias(f"{p}_sales") for p, rows in inside.items()), *(F.bool_or(rows).alias(p) for p, rows in inside.items()))
        .withColumns({"month": F.month("day"), "weekday": iso_weekday("day")})
    )
    sums = [zero_if_null(F.sum(f"{p}_sales")).alias(f"{p}_sales") for p in inside]
    total = days.agg(*sums).select((F.col("p2_sales") - F.col("p1_sales")).alias("total"))
    parts = days.cube("store", "month", "weekday").agg(*sums, F.count_if("p1").alias("p1_days"), F.count_if("p2").alias("p2_days"))
    diff = (F.col("p2_sales") - F.col("p1_sales")).cast(DIFF)
    share = F.when(F.col("total") == 0, 0.0).otherwise(diff.cast("double") / F.col("total").cast("double") * 100)
    return parts.crossJoin(F.broadcast(total)).select(*parts.columns, diff.alias("diff"), share.alias("share"))
