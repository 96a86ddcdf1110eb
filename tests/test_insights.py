"""Retyped rows, misspelt codes, level shifts and the month's estimate against brute force. All rows are made up for the tests."""

import datetime as dt
import itertools
import os
import random
from decimal import Decimal as D

import numpy as np
import pytest

from tests.oracle import assert_same, duck
from tillbook.operators.ledger_views import list_stores
from tillbook.operators.level_shifts import sales_level_shifts, split_levels
from tillbook.operators.nowcast import nowcast_month_sales
from tillbook.operators.retyped import retyped_rows
from tillbook.operators.totals import daily_totals, like_for_like
from tillbook.plans import analytics_jobs
from tillbook.schema import LEDGER_SCHEMA, STORE_METRICS

DAY = dt.datetime(2024, 5, 6)


def _ledger(spark, rows):
    """Ledger rows of (store, time, sales, refunds, gift card, bags, total, extras)."""
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_retyped_rows_against_every_pair(spark):
    rng = random.Random(3)
    amounts = [None, *map(D, ("0.50", "3.50", "-0.50", "1234.50", "1284.50", "1284.00", "999.00", "1000.00", "12.34", "12.44"))]
    rows = {
        ("busy", DAY + dt.timedelta(hours=rng.randrange(3)), *rng.choices(amounts, k=2), D("0.00"), rng.choice(amounts[:3]), D(rng.randrange(2)), ex)
        for _ in range(400) for ex in (None, (("Cassa", "1"),), (("Cassa", None),))
    }
    rows |= {(None, DAY, D(1), None, None, None, None, None), ("x", None, D(2), None, None, None, None, None), ("x", None, D(3), None, None, None, None, None)}

    def one_digit(a, b):
        s, t = f"{a:.2f}", f"{b:.2f}"
        return len(s) == len(t) and (a < 0) == (b < 0) and sum(x != y for x, y in zip(s, t)) == 1

    want = []
    for a, b in itertools.combinations([r for r in rows if r[0] and r[1]], 2):
        changed = [i for i in range(2, 6) if a[i] != b[i]]
        if a[0] == b[0] and a[7] == b[7] and len(changed) == 1 and None not in (a[changed[0]], b[changed[0]]):
            x, y = a[changed[0]], b[changed[0]]
            if one_digit(x, y):
                want.append(("busy", DAY.date(), STORE_METRICS[changed[0] - 2], min(x, y), max(x, y)))
    assert len(want) > 1000
    assert sorted(map(tuple, retyped_rows(_ledger(spark, [list(r) for r in rows])).collect())) == sorted(want)


def _one_error(a, b):
    letters = set(a + b)
    forms = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    forms |= {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters} | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return a != b and b in forms


def test_split_is_the_cheapest_of_all():
    rng = np.random.default_rng(5)
    for n in (5, 6, 9, 12):
        levels = rng.normal(size=n) + np.repeat(rng.integers(0, 4, n), 3)[:n]
        charge = 3 * np.log(n) * (np.diff(levels) ** 2).mean() / 2
        splits = [[0, *cut] for k in range(n) for cut in itertools.combinations(range(1, n), k)]
        whole = [s for s in splits if min(np.diff([*s, n])) >= 3]
        cost = {tuple(s): sum(((levels[a:b] - levels[a:b].mean()) ** 2).sum() + charge for a, b in zip(s, [*s[1:], n])) for s in whole}
        assert tuple(split_levels(levels, 3)) == min(cost, key=cost.get)
    assert split_levels(np.full(60, 0.1), 8) == [0]


def test_planted_shift_is_dated(spark):
    rng = random.Random(8)
    start = dt.date(2024, 1, 1)
    rows = [("flat", start + dt.timedelta(days=d), D("100.10")) for d in range(300)]
    rows += [("shifted", start + dt.timedelta(days=d), D(rng.randrange(900, 1100) + 400 * (d >= 140))) for d in range(300)]
    spells = sales_level_shifts(spark.createDataFrame(rows, "store string, day date, sales decimal(22,2)")).collect()
    flat, shifted = ([r for r in spells if r["store"] == s] for s in ("flat", "shifted"))
    assert len(flat) == 1 and flat[0]["previous_level"] is None and flat[0]["weeks"] == 43
    assert sorted(r["first_week"] for r in shifted) == [start, start + dt.timedelta(days=140)]


def test_estimate_sees_only_what_had_arrived(spark):
    """Two stores with steady sales; from July on the second one's files come a month late."""
    rows = []
    for day in range(610):
        date = dt.datetime(2025, 5, 1) + dt.timedelta(days=day)
        for store in ("prompt", "late"):
            lag = 40 if store == "late" and date.month >= 7 and date.year == 2026 else 1
            arrived = (date + dt.timedelta(days=lag), day)
            rows.append([store, date, D(100 + day % 7), None, None, None, None, None, arrived, None])
    schema = "store string, ts timestamp_ntz, sales decimal(12,2), refunds decimal(12,2), gift_card decimal(12,2), shopper decimal(12,2), grand_total decimal(12,2), extras array<struct<key:string,value:string>>, arrived struct<delivered_at:timestamp_ntz,delivery_id:long>, superseded struct<delivered_at:timestamp_ntz,delivery_id:long>"
    found = nowcast_month_sales(spark.createDataFrame(rows, schema)).orderBy("month").collect()
    assert len(found) == 12
    short = sum(abs(r["final_sales"] - r["arrived_sales"]) for r in found)
    assert short > 10_000 and sum(abs(float(r["final_sales"]) - r["estimate"]) for r in found) < float(short) / 10
    known = [r for r in rows if r[8][0] < dt.datetime(2026, 9, 5)]
    august = nowcast_month_sales(spark.createDataFrame(known, schema)).where("month = '2026-08-01'").first()
    assert august["estimate"] == found[7]["estimate"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_arrived_and_final_sales_match_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    found = analytics_jobs.nowcast_month_sales(spark, tables)
    assert_same(found, duck(tables), analytics_jobs.NOWCAST_MEASURED_SQL, ["month", "arrived_sales", "final_sales"])


def _scans(frame, capsys):
    frame.explain()
    return capsys.readouterr().out.count("Scan ExistingRDD")


def test_retyped_rows_compute_the_ledger_once(spark, capsys):
    assert _scans(retyped_rows(_ledger(spark, [["a", DAY, D(1), None, None, None, None, None]])), capsys) == 1


def test_like_for_like_computes_the_daily_totals_once(spark, capsys):
    rows = [["a", DAY, D(1), None, None, None, None, None], ["a", DAY + dt.timedelta(days=364), D(3), None, None, None, None, None]]
    growth = like_for_like(daily_totals(_ledger(spark, rows)))
    assert _scans(growth, capsys) == 1
    assert [(r["stores"], r["store_days"], r["sales"], r["prior_sales"]) for r in growth.collect()] == [(1, 1, D("3.00"), D("1.00"))]


def test_first_places_need_no_sort_of_all_rows(spark, capsys):
    rows = [("a", "f2", 1), ("a", "f1", 9), ("a", "f1", 7), ("b", "f1", 8), ("b", "f1", None), ("c", None, 3), (None, "f3", 2)]
    listed = list_stores(spark.createDataFrame(rows, "store string, source_file string, row_no long"))
    want = [("c", None, 3, 1), ("b", "f1", None, 2), ("a", "f1", 7, 3), (None, "f3", 2, 4)]
    assert [tuple(r) for r in listed.orderBy("position").collect()] == want
    listed.explain()
    aggregates = [line for line in capsys.readouterr().out.splitlines() if "Aggregate(" in line]
    assert " HashAggregate(" in aggregates[-1].replace("-", " ")  # the one that reads the rows
