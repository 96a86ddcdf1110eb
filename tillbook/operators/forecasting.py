"""Forecasts, gap estimates and anomaly flags from each store's daily history.

All work on daily totals (one row per store and day), so what they gather or
join per store is bounded by its days of history, never by its rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import iso_weekday
from tillbook.operators.holidays import tag_holidays
from tillbook.operators.totals import daily_totals
from tillbook.schema import PERIOD_METRICS

# Factors that make the median absolute deviation (1.4826) and the mean
# absolute deviation (1.2533) consistent with a normal standard deviation, and
# the usual cut-off for the modified z-score.
MAD_SCALE = 1.4826
MEAN_AD_SCALE = 1.2533
ANOMALY_THRESHOLD = 3.5
LEAST_SPREAD = 0.01
HISTORIES_AT_ONCE = 64  # of one store and weekday each, judged together in a few megabytes


def forecast_sales(ledger: DataFrame, horizon_days: int = 28, history_weeks: int = 8) -> DataFrame:
    """Daily sales forecast of every store for the ``horizon_days`` after the ledger's last day.

    The forecast of a day is the mean of that weekday over the last
    ``history_weeks`` weeks of the ledger.  ``method`` says how it came about:
    ``weekday_mean``; ``closed_weekday`` (0), a weekday on which the store never
    reported in that time; ``silent_store`` (0), a store without any row in it.
    """
    daily = daily_totals(ledger).select("store", "day", F.col("sales").cast("double").alias("sales"))
    latest = daily.agg(F.max("day")).first()[0]
    recent = daily.where(F.col("day") > F.date_sub(F.lit(latest), 7 * history_weeks))
    by_weekday = _weekday_means(recent)
    stores = daily.groupBy("store").agg(F.max("day").alias("last_day"))
    horizon = stores.select("store", "last_day", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("days_ahead"))
    horizon = horizon.withColumn("day", F.date_add(F.lit(latest), F.col("days_ahead"))).withColumn("weekday", iso_weekday("day"))
    silent = F.col("last_day") <= F.date_sub(F.lit(latest), 7 * history_weeks)
    return horizon.join(by_weekday, ["store", "weekday"], "left").select(
        "store", "day", "weekday", "days_ahead",
        F.round(F.coalesce("_mean", F.lit(0.0)), 2).alias("forecast_sales"),
        F.coalesce("_days", F.lit(0)).cast("bigint").alias("basis_days"),
        F.when(silent, "silent_store").when(F.col("_mean").isNull(), "closed_weekday").otherwise("weekday_mean").alias("method"),
    )


def _weekday_means(daily: DataFrame) -> DataFrame:
    return daily.groupBy("store", iso_weekday("day").alias("weekday")).agg(F.avg("sales").alias("_mean"), F.count(F.lit(1)).alias("_days"))


def backtest_forecast(daily: DataFrame, cutoff: dt.date, last_day: dt.date, history_weeks: int = 8) -> DataFrame:
    """The weekday forecast on reported days from ``cutoff`` to ``last_day``, made from earlier days only.

    Columns: store, day, actual, baseline (the store's mean over all earlier
    days), forecast.  A weekday without a report in the ``history_weeks`` before
    the cut-off takes the baseline, as the store is known to be open on these days.
    """
    earlier = daily.where(F.col("day") < F.lit(cutoff)).select("store", "day", F.col("sales").cast("double").alias("sales"))
    baseline = earlier.groupBy("store").agg(F.avg("sales").alias("baseline"))
    recent = _weekday_means(earlier.where(F.col("day") >= F.lit(cutoff - dt.timedelta(weeks=history_weeks))))
    held_back = daily.where(F.col("day").between(F.lit(cutoff), F.lit(last_day))).select("store", "day", iso_weekday("day").alias("weekday"), F.col("sales").alias("actual"))
    return held_back.join(baseline, "store").join(recent, ["store", "weekday"], "left").select(
        "store", "day", "actual", "baseline", F.coalesce("_mean", "baseline").alias("forecast")
    )


def impute_gap_takings(
    gaps: DataFrame, ledger: DataFrame, rules: DataFrame, weeks: int = 4, calendar: DataFrame | None = None
) -> DataFrame:
    """Estimated takings of each missing day: the mean of the same weekday up to ``weeks`` weeks either side.

    The gaps are put among the daily totals of their store and weekday, where a
    window sees both the neighbours and the whole history, so the totals are
    computed and exchanged once and not joined.  ``method`` says how an
    estimate came about: ``near_weeks``; ``weekday_mean``, the weekday's mean over
    the store's whole history, where no neighbour reported; ``closed_weekday``
    (0), a weekday on which it never did.  The holiday name is kept, since a closure
    on a holiday is usually expected; pass ``calendar`` (holidays covering the
    gap days) to avoid looking the days up from the estimates.
    """
    daily = daily_totals(ledger).select("store", "day", F.lit(False).alias("_gap"), *PERIOD_METRICS)
    missing = gaps.select("store", "day", F.lit(True).alias("_gap"))
    days = daily.unionByName(missing, allowMissingColumns=True).withColumn("_weekday", iso_weekday("day"))
    weekday = Window.partitionBy("store", "_weekday")
    by_day = weekday.orderBy(F.unix_date("day"))
    around, same_day = by_day.rangeBetween(-7 * weeks, 7 * weeks), by_day.rangeBetween(0, 0)
    reports = F.count(PERIOD_METRICS[0])

    def near(metric: str) -> Column:
        """The mean of the neighbours; a report of the day itself, which a missing day has not, does not count."""
        others = F.sum(metric).over(around) - F.coalesce(F.sum(metric).over(same_day), F.lit(0))
        return F.try_divide(others.cast("double"), F.col("neighbours"))

    def usual(metric: str) -> Column:
        return F.try_divide(F.sum(metric).over(weekday).cast("double"), reports.over(weekday))

    est = (
        days.withColumn("neighbours", reports.over(around) - reports.over(same_day))
        .select(
            "store", "day", "_weekday", "_gap", "neighbours", reports.over(weekday).alias("_reports"),
            *[near(m).alias(f"_near_{m}") for m in PERIOD_METRICS], *[usual(m).alias(f"_usual_{m}") for m in PERIOD_METRICS],
        )
        .where("_gap")
        .dropDuplicates(["store", "_weekday", "day"])
    )
    method = F.when(F.col("neighbours") > 0, "near_weeks").when(F.col("_reports") > 0, "weekday_mean").otherwise("closed_weekday")
    return tag_holidays(est, rules, calendar=calendar).select(
        "store", "day", "holiday", "neighbours", method.alias("method"),
        *[F.round(F.coalesce(f"_near_{m}", f"_usual_{m}", F.lit(0.0)), 2).alias(f"est_{m}") for m in PERIOD_METRICS],
    )


def _median(ordered: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Median of the first ``size`` values of each sorted row (mean of the two middle values when even)."""
    middle = np.stack([(size - 1) // 2, size // 2], axis=1)
    return np.take_along_axis(ordered, middle, axis=1).sum(axis=1) / 2


def _judge_days(batches: Iterator[pa.RecordBatch], weeks: int, min_neighbours: int) -> Iterator[pa.RecordBatch]:
    """Each day of the gathered histories with the median of its neighbours, and their median and mean distance from it."""
    apart = np.array(sorted({sign * 7 * n for n in (*range(1, weeks + 1), *range(52 - weeks, 53 + weeks)) for sign in (-1, 1)}))
    for batch in batches:
        for start in range(0, batch.num_rows, HISTORIES_AT_ONCE):
            part = batch.slice(start, HISTORIES_AT_ONCE)
            days, history = part.column("_days").flatten(), pc.list_parent_indices(part.column("_days")).to_numpy()
            sales = days.field("sales").to_numpy()
            key = history.astype(np.int64) * 2**32 + days.field("day").cast(pa.int32()).to_numpy()  # ascending, as days are sorted
            wanted = key[:, None] + apart
            found = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
            values = np.sort(np.where(key[found] == wanted, sales[found], np.nan), axis=1)  # missing ones last
            size = np.count_nonzero(~np.isnan(values), axis=1)
            judged = np.flatnonzero(size >= max(min_neighbours, 1))
            values, size = values[judged], size[judged]
            expected = _median(values, size)
            distances = np.sort(np.abs(values - expected[:, None]), axis=1)
            total = np.nancumsum(distances, axis=1)[:, -1]
            yield pa.RecordBatch.from_arrays(
                [part.column("store").take(pa.array(history[judged])), days.field("day").take(pa.array(judged)), pa.array(sales[judged]),
                 pa.array(expected), pa.array(_median(distances, size)), pa.array(total / size), pa.array(size.astype(np.int32))],
                ["store", "day", "sales", "expected", "mad", "_meanad", "neighbours"],
            )


def anomalous_days(ledger: DataFrame, weeks: int = 6, min_neighbours: int = 3) -> DataFrame:
    """Store days whose sales are unusual for that store, weekday and season.

    The baseline of a day is its seasonal neighbourhood: the same store and
    weekday within ``weeks`` weeks either side, in the same year and one year
    (52 weeks) before and after.  The days of a store and weekday, some 52 a
    year, are gathered once and sorted, and each day looks its neighbours up
    there by date, so there is one shuffle and no join, and the median and the
    median absolute deviation are exact.  A day is flagged when
    |sales - median| / scale exceeds 3.5, where scale is the larger of
    1.4826 * MAD and 1.2533 * mean absolute deviation from the median: the
    first resists outlying neighbours, the second keeps a dozen neighbours
    from producing a freak small spread.  It is at least 1 % of the median, so
    a store that always takes the same is judged too.  With fewer than
    ``min_neighbours`` neighbours there is nothing to compare a day with.
    """
    daily = daily_totals(ledger).select("store", "day", F.col("sales").cast("double").alias("sales"))
    history = daily.groupBy("store", iso_weekday("day").alias("weekday")).agg(F.sort_array(F.collect_list(F.struct("day", "sales"))).alias("_days"))
    scored = history.select("store", "_days").mapInArrow(
        partial(_judge_days, weeks=weeks, min_neighbours=min_neighbours),
        "store string, day date, sales double, expected double, mad double, _meanad double, neighbours int",
    )
    least = F.greatest(F.abs("expected") * LEAST_SPREAD, F.lit(0.01))
    scale = F.greatest(F.lit(MAD_SCALE) * F.col("mad"), F.lit(MEAN_AD_SCALE) * F.col("_meanad"), least)
    z = F.try_divide(F.col("sales") - F.col("expected"), scale)
    flagged = scored.withColumn("robust_z", z).where(F.abs("robust_z") > ANOMALY_THRESHOLD)
    return flagged.select(
        "store", "day", iso_weekday("day").alias("weekday"), "sales",
        F.round("expected", 2).alias("expected"), F.round("mad", 2).alias("mad"), "neighbours",
        F.round("robust_z", 3).alias("robust_z"),
        F.when(F.col("robust_z") > 0, F.lit("high")).otherwise(F.lit("low")).alias("direction"),
    )
