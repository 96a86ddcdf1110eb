"""Jobs without an exact SQL form, checked against brute force on small built rows."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillbook.operators import approx, forecasting
from tillbook.operators.compare import range_totals
from tillbook.operators.components import connected_components, with_lowest
from tillbook.operators.deliveries import overlapping_file_groups
from tillbook.operators.totals import daily_totals
from tillbook.schema import LEDGER_SCHEMA

DAY0 = dt.date(2024, 1, 1)


def _ledger(spark, rows):
    return spark.createDataFrame(
        [(s, ts, D(str(v)) if v is not None else None, None, None, None, None, []) for s, ts, v in rows],
        LEDGER_SCHEMA,
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """One hot store with most rows, several small ones, odd rows with null store, time or sales."""
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        d = DAY0 + dt.timedelta(days=rng.randrange(400))
        rows.append(("hot", dt.datetime.combine(d, dt.time(rng.randrange(24))), round(rng.uniform(0, 900), 2)))
    for s in range(12):
        for i in range(40 + 13 * s):
            d = DAY0 + dt.timedelta(days=rng.randrange(200))
            rows.append((f"s{s:02d}", dt.datetime.combine(d, dt.time()), round(rng.uniform(-50, 500), 2)))
    rows += [(None, dt.datetime(2024, 3, 1), 5.0), ("s00", None, 7.0), ("s01", dt.datetime(2024, 3, 2), None)]
    return rows


def test_distinct_days_are_exact(spark, skewed):
    exact = defaultdict(set)
    for s, ts, _ in skewed:
        if s is not None and ts is not None:
            exact[s].add(ts.date())
    got = {r["store"]: r["days_estimate"] for r in approx.approx_distinct_store_days(_ledger(spark, skewed)).collect()}
    assert set(got) == set(exact)
    assert got == {s: len(days) for s, days in exact.items()}


def test_quantiles_rank_bounds(spark, skewed):
    daily = defaultdict(lambda: defaultdict(lambda: D(0)))
    for s, ts, v in skewed:
        if s is not None and ts is not None:
            daily[s][ts.date()] += D(str(v)) if v is not None else D(0)
    got = {r["store"]: r for r in approx.approx_daily_sales_quantiles(_ledger(spark, skewed)).collect()}
    for s, per_day in daily.items():
        values = [float(v) for v in per_day.values()]
        n = len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[s][col]
            assert v in values
            assert sum(x <= v for x in values) >= q * n - 0.01 * n
            assert sum(x < v for x in values) <= q * n + 0.01 * n


def test_heavy_hitters(spark, skewed):
    counts = Counter(s for s, _, _ in skewed if s is not None)
    got = approx.approx_top_stores_by_rows(_ledger(spark, skewed), 5).collect()
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
    assert got[0]["store"] == "hot"
    kth = sorted(counts.values(), reverse=True)[4]
    n = sum(counts.values())
    must = {s for s, c in counts.items() if c > kth + 0.01 * n}
    assert must <= {r["store"] for r in got}
    for r in got:
        assert abs(r["rows_estimate"] - counts[r["store"]]) <= 0.01 * n


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(300, 340)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    want = _components(edges)
    assert got == {v: min(c for u, c in want.items() if want[u] == want[v]) for v in want}


def test_long_chain_in_bad_order_is_one_component(spark):
    order = [1, *range(400, 1, -1)]
    df = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    got = connected_components(df).collect()
    assert len(got) == 400 and {r["component"] for r in got} == {1}


def test_edges_of_a_hub_stay_spread(spark):
    """All but 3,000 of 43,000 edges share one end; the others are pairs."""
    star = spark.range(1, 40_001, numPartitions=8).select(F.lit(0).cast("long").alias("to"), F.col("id").alias("node"))
    pairs = spark.range(100_000, 106_000, 2, 8).select(F.col("id").alias("to"), (F.col("id") + 1).alias("node"))
    edges = star.union(pairs)
    sizes = connected_components(edges).groupBy("component").count().groupBy("count").agg(F.count("*").alias("groups")).collect()
    assert {r["count"]: r["groups"] for r in sizes} == {40_001: 1, 2: 3_000}
    turned = edges.select(F.col("to").alias("node"), F.col("node").alias("to"))
    nearest = turned.groupBy("node").agg(F.min("to").alias("low"), F.count("*").alias("ends"))
    tasks = with_lowest(turned, nearest, 43_000).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 43_000 and max(r["count"] for r in tasks) < 10_000


def test_overlapping_files(spark):
    # Three files share rows pairwise (a-b, b-c), d shares nothing; e repeats a row of its own.
    def row(delivery, name, day, sales, store="S"):
        return (delivery, name, 2, store, store, dt.datetime(2024, 1, day), D(str(sales)), None, None, None, None, [])

    rows = [row(1, "a", 1, 1), row(2, "b", 1, 1), row(2, "b", 2, 2), row(3, "c", 2, 2), row(4, "d", 3, 3),
            row(5, "e", 4, 4), row(5, "e", 4, 4), row(6, "f", 5, 5, store=None), row(7, "g", 5, 5, store=None)]
    schema = ("delivery_id long, source_file string, row_no long, store_code string, store string, ts timestamp_ntz, "
              "sales decimal(12,2), refunds decimal(12,2), gift_card decimal(12,2), shopper decimal(12,2), "
              "grand_total decimal(12,2), extras array<struct<key:string,value:string>>")
    got = {r["delivery_id"]: (r["group_id"], r["files"]) for r in overlapping_file_groups(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 6: (6, 2), 7: (6, 2)}


def _daily_ledger(spark, series):
    return _ledger(spark, [(s, dt.datetime.combine(d, dt.time(12)), v) for s, d, v in series])


def test_forecast_is_weekday_mean_of_recent_weeks(spark):
    series = []
    for i in range(120):
        d = DAY0 + dt.timedelta(days=i)
        if d.isoweekday() == 7:
            continue  # closed on Sundays
        series.append(("A", d, 100 + 10 * d.isoweekday() + (i % 3)))
    got = forecasting.forecast_sales(_daily_ledger(spark, series), horizon_days=14, history_weeks=8).collect()
    last = max(d for _, d, _ in series)
    recent = [(d, v) for _, d, v in series if d > last - dt.timedelta(days=56)]
    assert len(got) == 14
    for r in got:
        same = [v for d, v in recent if d.isoweekday() == r["day"].isoweekday()]
        want = sum(same) / len(same) if same else 0
        assert r["forecast_sales"] == pytest.approx(want, abs=0.0051)
        assert (r["day"] - last).days == r["days_ahead"]


def test_imputation_uses_same_weekday_neighbours(spark):
    rules = spark.createDataFrame([(1, "Natale", 12, 25, None, None, None)],
                                  "rule_id int, holiday string, month int, day_of_month int, easter_offset int, "
                                  "first_year int, last_year int")
    series = [("A", DAY0 + dt.timedelta(days=i), i) for i in range(60) if i not in (30, 31)]
    gaps = spark.createDataFrame([("A", DAY0 + dt.timedelta(days=30)), ("A", DAY0 + dt.timedelta(days=31))],
                                 "store string, day date")
    got = {r["day"]: r for r in forecasting.impute_gap_takings(gaps, _daily_ledger(spark, series), rules).collect()}
    for gap in (30, 31):
        neighbours = [v for _, d, v in series if abs((d - DAY0).days - gap) in (7, 14, 21, 28)]
        r = got[DAY0 + dt.timedelta(days=gap)]
        assert r["neighbours"] == len(neighbours)
        assert r["est_sales"] == pytest.approx(sum(neighbours) / len(neighbours))
        assert r["holiday"] == ""


def test_anomalies_flag_the_outlier_only(spark):
    rng = random.Random(5)
    series = []
    for i in range(400):
        d = DAY0 + dt.timedelta(days=i)
        series.append(("A", d, round(500 + rng.uniform(-40, 40), 2)))
    outlier = DAY0 + dt.timedelta(days=100)
    series = [(s, d, 5000 if d == outlier else v) for s, d, v in series]
    got = forecasting.anomalous_days(_daily_ledger(spark, series)).collect()
    assert [(r["day"], r["direction"]) for r in got] == [(outlier, "high")]


def test_anomalies_judge_a_store_that_always_takes_the_same(spark):
    outlier = DAY0 + dt.timedelta(days=100)
    series = [("A", d, 99999 if d == outlier else 100) for d in (DAY0 + dt.timedelta(days=i) for i in range(400))]
    got = forecasting.anomalous_days(_daily_ledger(spark, series)).collect()
    assert [(r["day"], r["direction"]) for r in got] == [(outlier, "high")]


def test_forecast_marks_silent_stores_and_starts_after_the_last_day_of_all(spark):
    series = [("open", DAY0 + dt.timedelta(days=i), 100) for i in range(100)] + [("gone", DAY0, 50)]
    got = forecasting.forecast_sales(_daily_ledger(spark, series), horizon_days=7).collect()
    assert {r["day"] for r in got} == {DAY0 + dt.timedelta(days=100 + i) for i in range(7)}
    assert {(r["store"], r["forecast_sales"], r["method"]) for r in got} == {("open", 100.0, "weekday_mean"), ("gone", 0.0, "silent_store")}


def test_every_gap_gets_an_estimate(spark):
    rules = spark.createDataFrame([], "rule_id int, holiday string, month int, day_of_month int, easter_offset int, first_year int, last_year int")
    days = [DAY0 + dt.timedelta(days=i) for i in range(200) if not 50 <= i < 150]
    series = [("A", d, 100 * d.isoweekday()) for d in days if d.isoweekday() != 7]
    gaps = [DAY0 + dt.timedelta(days=i) for i in (50, 98, 97)]  # a day after reports, then a Monday and a Sunday far from any
    got = forecasting.impute_gap_takings(spark.createDataFrame([("A", d) for d in gaps], "store string, day date"), _daily_ledger(spark, series), rules)
    assert {r["day"]: (r["method"], r["est_sales"]) for r in got.collect()} == {
        gaps[0]: ("near_weeks", 200.0), gaps[1]: ("weekday_mean", 100.0), gaps[2]: ("closed_weekday", 0.0)
    }


def test_backtest_beats_the_plain_mean_and_sees_no_later_day(spark):
    cutoff, last = DAY0 + dt.timedelta(days=150), DAY0 + dt.timedelta(days=180)
    series = [("A", d, 100 * d.isoweekday() + i % 5) for i, d in enumerate(DAY0 + dt.timedelta(days=i) for i in range(200))]

    def forecasts(factor):
        ledger = _daily_ledger(spark, [(s, d, v * factor if d >= cutoff else v) for s, d, v in series] + [("new", cutoff, 5)])
        return {r["day"]: r for r in forecasting.backtest_forecast(daily_totals(ledger), cutoff, last).collect()}

    got, other = forecasts(1), forecasts(3)
    assert len(got) == 31
    assert sum(abs(r["forecast"] - float(r["actual"])) for r in got.values()) < 0.1 * sum(abs(r["baseline"] - float(r["actual"])) for r in got.values())
    assert {d: r["forecast"] for d, r in got.items()} == {d: r["forecast"] for d, r in other.items()}


def test_range_totals_of_one_store_with_thousands_of_requests(spark):
    rng = random.Random(2)
    rows = [("A", dt.datetime.combine(DAY0 + dt.timedelta(days=rng.randrange(60)), dt.time(rng.choice((0, 10)))), rng.randrange(100)) for _ in range(150)]
    spans = [(i, "A", DAY0 + dt.timedelta(days=rng.randrange(-20, 80)), DAY0 + dt.timedelta(days=rng.randrange(-20, 80))) for i in range(3000)]
    ranges = spark.createDataFrame([*spans, (3000, "none", DAY0, DAY0)], "key int, store string, start date, end date")
    got = {r["key"]: r["sales"] for r in range_totals(_ledger(spark, rows), ranges, ("sales",)).collect()}
    midnight = dt.time()
    want = {i: sum(v for _, ts, v in rows if dt.datetime.combine(a, midnight) <= ts <= dt.datetime.combine(b, midnight)) for i, _, a, b in spans}
    assert got == {**want, 3000: 0}
