"""Lasting shifts in the sales of a store, apart from weekly noise."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPELLS = "store string, first_week date, last_week date, weeks long, level double, previous_level double"


def sales_level_shifts(daily: DataFrame, least: int = 8) -> DataFrame:
    """Split each store's weeks into spells of at least ``least`` weeks with a level of their own.

    ``daily`` are daily totals.  A week counts with the mean of its reported days.
    The best split has the smallest squared deviations from the spells' means plus
    a charge per spell that grows with the store's week-to-week noise, so constant
    sales are one spell.  A store comes as one row per week, which bounds its group.
    """
    weeks = daily.groupBy("store", F.trunc("day", "week").alias("week")).agg(
        (F.sum("sales").cast("double") / F.count("*")).alias("level")
    )
    return weeks.groupBy("store").applyInPandas(lambda rows: _spells(rows, least), SPELLS)


def _spells(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    rows = rows.sort_values("week", ignore_index=True)
    levels = rows["level"].to_numpy()
    starts = split_levels(levels, least)
    ends = [*starts[1:], len(levels)]
    means = [float(levels[a:b].mean()) for a, b in zip(starts, ends, strict=True)]
    return pd.DataFrame({
        "store": rows["store"].iloc[0],
        "first_week": rows["week"].iloc[starts].to_numpy(),
        "last_week": rows["week"].iloc[[end - 1 for end in ends]].to_numpy(),
        "weeks": [b - a for a, b in zip(starts, ends, strict=True)],
        "level": means,
        "previous_level": [None, *means[:-1]],
    })


def split_levels(levels: np.ndarray, least: int) -> list[int]:
    """Starts of the cheapest split; of equal ones, the one with fewer, then with earlier starts."""
    n = len(levels)
    if n < 2 * least:
        return [0]
    charge = 3 * np.log(n) * (np.diff(levels) ** 2).mean() / 2
    x = levels - levels[0]  # exact zeros for constant sales
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x**2))
    even = 1e-9 * max(squares[-1], 1e-9)  # costs closer than this are equal
    best: list[tuple[float, list[int]] | None] = [None] * (n + 1)
    best[0] = (0.0, [])
    for end in range(least, n + 1):
        first = np.array([start for start in range(end - least + 1) if best[start] is not None])
        spread = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        costs = np.array([best[start][0] for start in first]) + np.maximum(spread, 0) + charge
        cheapest = costs.min()
        equal = [(len(best[s][1]), [*best[s][1], int(s)], float(c)) for s, c in zip(first, costs, strict=True) if c <= cheapest + even]
        _, starts, cost = min(equal)
        best[end] = cost, starts
    return best[n][1]
