"""Difference, percent change and trend between two totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schema import DIFF, TOTAL


def zero_if_null(total: Column) -> Column:
    """A sum over no rows (or only null amounts) counts as zero."""
    return F.coalesce(total, F.lit(0)).cast(TOTAL)


def period_delta(first: Column, second: Column) -> Column:
    """Second total minus the first."""
    return (second - first).cast(DIFF)


def percent_change(first: Column, second: Column) -> Column:
    """(second - first) / first * 100 as a double; 0 when first is 0.

    The divisor keeps its sign, so -20 -> -10 is -50 %.
    """
    diff = (second - first).cast("double")
    base = first.cast("double")
    return F.when(first == 0, F.lit(0.0)).otherwise(diff / base * 100.0)


def trend_flag(diff: Column) -> Column:
    """'green' when the change is zero or positive, else 'red'."""
    return F.when(diff >= 0, F.lit("green")).otherwise(F.lit("red"))
