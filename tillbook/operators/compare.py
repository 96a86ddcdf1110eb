"""Store and period comparisons.

Every requested range is a total over [start 00:00, end 00:00] of one store
(a row at 10:00 on the end date is outside).  ``running_totals`` folds the
ledger to running sums per store on the days that are asked for, and
``range_totals`` looks up the two ends of each range there:

    total = through 00:00 of the end date - before the start date

so the work is linear in days plus requests, never requests x days.  Only days
pass through a window; requests meet them in an equality join, which Spark can
split when one store has a large share of all requests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.change import percent_change, period_delta, trend_flag, zero_if_null
from tillbook.functions.dates import in_closed_range, to_day
from tillbook.schema import PERIOD_METRICS, STORE_METRICS, TOTAL


def range_totals(ledger: DataFrame, ranges: DataFrame, metrics=PERIOD_METRICS) -> DataFrame:
    """Totals of every metric over each range [start 00:00, end 00:00] of its store.

    ``ranges``: key, store, start, end (one row per key).  Returns key and
    ``<metric>`` totals; reversed ranges and unknown stores give 0.

    Both ends of a range are looked up in ``running_totals`` by store and day.
    Rows outside the dates that are asked of their store cancel out, so they are
    left out from the start.
    """
    valid = ranges.where(F.col("start") <= F.col("end"))
    asked = valid.groupBy(F.col("store").alias("_store")).agg(F.min("start").alias("_from"), F.max("end").alias("_to"))
    within = (F.col("store") == F.col("_store")) & in_closed_range("ts", F.col("_from"), F.col("_to"))
    ledger = ledger.join(F.broadcast(asked), within, "left_semi")  # one row per store
    lookups = valid.select("key", "store", F.inline(F.array(
        F.struct(F.lit(False).alias("_closes"), F.col("start").alias("day")),
        F.struct(F.lit(True).alias("_closes"), F.col("end").alias("day")),
    )))
    running = running_totals(ledger, lookups.select("store", "day"), metrics)
    sums = lookups.join(running, ["store", "day"]).groupBy("key").agg(*[
        F.sum(F.when(F.col("_closes"), F.col(f"_through_{m}")).otherwise(-F.col(f"_before_{m}"))).alias(m) for m in metrics
    ])
    out = ranges.select("key").join(sums, "key", "left")
    return out.select("key", *[zero_if_null(F.col(m)).alias(m) for m in metrics])


def running_totals(ledger: DataFrame, days: DataFrame, metrics=PERIOD_METRICS) -> DataFrame:
    """Running totals of each store on the days asked for, one row per distinct (store, day) of ``days``.

    ``_before_<metric>`` is the total of all earlier days, ``_through_<metric>``
    adds the day's rows at 00:00.  The days join the rows before these are summed
    by day, so the ledger is read once, and a store's window holds its reported
    and asked days.
    """
    day = to_day("ts")
    rows = ledger.where(F.col("store").isNotNull() & F.col("ts").isNotNull()).select(
        "store", day.alias("day"), (F.col("ts") == day.cast("timestamp_ntz")).alias("_midnight"), F.lit(False).alias("_asked"), *metrics
    )
    asked = days.where(F.col("store").isNotNull()).select("store", "day", F.lit(True).alias("_asked"))
    daily = rows.unionByName(asked, allowMissingColumns=True).groupBy("store", "day").agg(
        F.bool_or("_asked").alias("_asked"),
        *[F.coalesce(F.sum(m), F.lit(0)).cast(TOTAL).alias(f"_all_{m}") for m in metrics],
        *[F.coalesce(F.sum(F.when(F.col("_midnight"), F.col(m))), F.lit(0)).cast(TOTAL).alias(f"_midnight_{m}") for m in metrics],
    )
    so_far = Window.partitionBy("store").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = {m: F.sum(f"_all_{m}").over(so_far) - F.col(f"_all_{m}") for m in metrics}
    return daily.select(
        "store", "day", "_asked",
        *[before[m].cast(TOTAL).alias(f"_before_{m}") for m in metrics],
        *[(before[m] + F.col(f"_midnight_{m}")).cast(TOTAL).alias(f"_through_{m}") for m in metrics],
    ).where("_asked").drop("_asked")


def _long(df: DataFrame, keys, metrics, value_cols) -> DataFrame:
    """Unpivot per-metric columns ``<metric>__<suffix>`` to one row per metric with its position."""
    entries = F.array(*[
        F.struct(
            F.lit(m).alias("metric"), F.lit(i).cast("int").alias("position"),
            *[F.col(f"{m}__{v}").alias(v) for v in value_cols],
        )
        for i, m in enumerate(metrics, start=1)
    ])
    return df.select(*keys, F.inline(entries))


def compare_periods(ledger: DataFrame, requests: DataFrame, metrics=PERIOD_METRICS) -> DataFrame:
    """Totals of each metric for a store over two date ranges, with difference, percent and trend.

    ``requests``: request_id, store, p1_start, p1_end, p2_start, p2_end.  A
    request with any null date gives no rows; an unknown store gives zeros.
    """
    req = requests.where(
        F.col("p1_start").isNotNull() & F.col("p1_end").isNotNull()
        & F.col("p2_start").isNotNull() & F.col("p2_end").isNotNull()
    ).select("request_id", "store", "p1_start", "p1_end", "p2_start", "p2_end")
    ranges = req.select(
        "store", F.inline(F.array(
            F.struct(F.struct("request_id", F.lit(1).alias("period")).alias("key"),
                     F.col("p1_start").alias("start"), F.col("p1_end").alias("end")),
            F.struct(F.struct("request_id", F.lit(2).alias("period")).alias("key"),
                     F.col("p2_start").alias("start"), F.col("p2_end").alias("end")),
        )),
    )
    sums = range_totals(ledger, ranges, metrics)
    totals = req.select("request_id", "store").join(
        sums.select(F.col("key.request_id").alias("request_id"), F.col("key.period").alias("_p"), *metrics)
        .groupBy("request_id").agg(*[
            agg for m in metrics for agg in (
                F.max(F.when(F.col("_p") == 1, F.col(m))).alias(f"{m}__p1_total"),
                F.max(F.when(F.col("_p") == 2, F.col(m))).alias(f"{m}__p2_total"),
            )
        ]),
        "request_id",
        "left",
    )
    long = _long(totals, ["request_id", "store"], metrics, ["p1_total", "p2_total"])
    diff = period_delta(F.col("p1_total"), F.col("p2_total"))
    return long.select(
        "request_id", "store", "metric", "position", "p1_total", "p2_total",
        diff.alias("diff"),
        percent_change(F.col("p1_total"), F.col("p2_total")).alias("pct"),
        trend_flag(diff).alias("trend"),
    )


def compare_stores(ledger: DataFrame, selections: DataFrame, metrics=STORE_METRICS) -> DataFrame:
    """Total of each metric per selected store slot over the selection's date range.

    ``selections``: selection_id, slot, store, range_start, range_end.  Every
    slot appears, with zeros when its store has no rows in the range; a store
    filling several slots gets the same totals in each.
    """
    sel = selections.select("selection_id", "slot", "store", "range_start", "range_end").distinct()
    ranges = sel.select(
        F.struct("selection_id", "slot").alias("key"), "store",
        F.col("range_start").alias("start"), F.col("range_end").alias("end"),
    )
    sums = range_totals(ledger, ranges, metrics).select(
        F.col("key.selection_id").alias("selection_id"), F.col("key.slot").alias("slot"),
        *[F.col(m).alias(f"{m}__total") for m in metrics],
    )
    totals = sel.select("selection_id", "slot", "store").join(sums, ["selection_id", "slot"], "left")
    return _long(totals, ["selection_id", "slot", "store"], metrics, ["total"])


def _as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def compare_years_all_stores(
    ledger: DataFrame, p1=("2024-01-01", "2024-12-31"), p2=("2025-01-01", "2025-12-31"), metrics=PERIOD_METRICS
) -> DataFrame:
    """Every non-null ledger store, two fixed periods, per metric; one partial aggregate pass."""
    s1, e1 = (F.lit(_as_date(v)) for v in p1)
    s2, e2 = (F.lit(_as_date(v)) for v in p2)
    rows = ledger.where(F.col("store").isNotNull())
    in1 = in_closed_range("ts", s1, e1)
    in2 = in_closed_range("ts", s2, e2)
    aggs = []
    for m in metrics:
        aggs.append(zero_if_null(F.sum(F.when(in1, F.col(m)))).alias(f"{m}__p1_total"))
        aggs.append(zero_if_null(F.sum(F.when(in2, F.col(m)))).alias(f"{m}__p2_total"))
    totals = rows.groupBy("store").agg(*aggs)
    long = _long(totals, ["store"], metrics, ["p1_total", "p2_total"])
    diff = period_delta(F.col("p1_total"), F.col("p2_total"))
    return long.select(
        "store", "metric", "position", "p1_total", "p2_total", diff.alias("diff"),
        percent_change(F.col("p1_total"), F.col("p2_total")).alias("pct"),
        trend_flag(diff).alias("trend"),
    )


__all__ = ["range_totals", "compare_periods", "compare_stores", "compare_years_all_stores"]
