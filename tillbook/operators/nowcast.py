"""A month's final sales, estimated from the files that have arrived so far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.change import zero_if_null
from tillbook.functions.dates import to_day
from tillbook.schema import LEDGER_COLUMNS

PAST_DAYS = 182  # of history
SETTLING_DAYS = 28  # before the month, in which most files are still out


def nowcast_month_sales(rows: DataFrame, year: int = 2026, close_day: int = 5) -> DataFrame:
    """Sales of each month as known early in the next one, as known now, and as estimated then.

    ``rows`` are ``history.rows_with_spans``.  A store reports on a usual share of
    days and takes a usual amount on each, both measured over half a year of
    history.  The estimate adds to the arrived sales what each store's days are
    short of that share.  It sees only what had arrived by 00:00 on ``close_day``.
    A store without older history is taken as it has arrived.
    """
    months = [dt.date(year, m, 1) for m in range(1, 13)]
    after = [*months[1:], dt.date(year + 1, 1, 1)]
    still = F.col("superseded").isNull()

    def known(month: dt.date, end: dt.date):
        close = F.lit(dt.datetime.combine(end, dt.time()) + dt.timedelta(days=close_day - 1)).cast("timestamp_ntz")
        arrived = (F.col("arrived.delivered_at") < close) & (still | (F.col("superseded.delivered_at") >= close))
        return arrived & to_day("ts").between(F.lit(month - dt.timedelta(days=PAST_DAYS)), F.lit(end - dt.timedelta(days=1)))

    recent = rows.where("store IS NOT NULL").where(to_day("ts").between(F.lit(months[0] - dt.timedelta(days=PAST_DAYS)), F.lit(dt.date(year, 12, 31))))
    distinct = recent.groupBy(*LEDGER_COLUMNS).agg(
        F.bool_or(still).alias("final"), F.array(*(F.bool_or(known(m, end)) for m, end in zip(months, after, strict=True))).alias("known")
    )
    seen = F.filter(
        F.transform(F.array(*map(F.lit, months)), lambda m, i: F.struct(m.alias("month"), F.get("known", i).alias("arrived"), (F.col("final") & (F.trunc("day", "month") == m)).alias("final"))),
        lambda s: s["arrived"] | s["final"],
    )
    days = (
        distinct.withColumn("day", to_day("ts")).select("store", "day", "sales", F.inline(seen))
        .groupBy("month", "store", "day")
        .agg(F.sum(F.when(F.col("arrived"), F.col("sales"))).alias("sales"), F.bool_or("arrived").alias("arrived"), F.sum(F.when(F.col("final"), F.col("sales"))).alias("final"))
    )
    inside = F.col("day") >= F.col("month")
    settled = F.col("arrived") & (F.col("day") < F.date_sub("month", SETTLING_DAYS))
    stores = days.groupBy("month", "store").agg(
        F.sum(F.when(inside, F.col("sales"))).alias("arrived_sales"),
        F.sum(F.when(inside, F.col("final"))).alias("final_sales"),
        F.count_if(inside & F.col("arrived")).alias("arrived_days"),
        F.sum(F.when(settled, F.col("sales"))).cast("double").alias("past_sales"),
        F.count_if(settled).alias("past_days"),
        F.min(F.when(settled, F.col("day"))).alias("first_day"),
    )
    usual_days = F.col("past_days") / F.datediff(F.date_sub("month", SETTLING_DAYS), "first_day") * F.day(F.last_day("month"))
    missing = F.greatest(usual_days - F.col("arrived_days"), F.lit(0.0)) * F.col("past_sales") / F.col("past_days")
    totals = stores.withColumn("missing", F.when(F.col("past_days") > 0, missing)).groupBy("month").agg(
        zero_if_null(F.sum("arrived_sales")).alias("arrived_sales"),
        F.sum("missing").alias("missing"),
        zero_if_null(F.sum("final_sales")).alias("final_sales"),
    )
    every = rows.sparkSession.createDataFrame([(m,) for m in months], "month date")
    return every.join(totals, "month", "left").select(
        "month",
        zero_if_null(F.col("arrived_sales")).alias("arrived_sales"),
        (zero_if_null(F.col("arrived_sales")).cast("double") + F.coalesce("missing", F.lit(0.0))).alias("estimate"),
        zero_if_null(F.col("final_sales")).alias("final_sales"),
    )
