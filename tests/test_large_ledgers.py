"""What tasks hold and exchange grows slower than the ledger."""

import datetime as dt
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from tests.golden import _row, write_tables
from tillbook.functions.dates import is_bad_day_text, parse_day_text
from tillbook.operators import ingest
from tillbook.operators.compare import compare_stores
from tillbook.operators.deliveries import shared_row_links
from tillbook.operators.forecasting import anomalous_days, impute_gap_takings
from tillbook.operators.history import rows_with_spans
from tillbook.operators.ledger_views import reported_days
from tillbook.plans.common import ledger
from tillbook.sources.tables import tables


def _plan(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString()


def _days(spark, *days):
    return spark.createDataFrame([("A", dt.datetime.fromisoformat(day), 1) for day in days], "store string, ts timestamp_ntz, sales int")


def test_reported_days_are_gathered_by_month(spark):
    rows = _days(spark, "2024-02-29", "2024-02-29T10:00:00", "2024-01-31", "2024-03-01", "1999-12-31")
    days = reported_days(rows.distinct())
    assert sorted(str(r["day"]) for r in days.collect()) == ["1999-12-31", "2024-01-31", "2024-02-29", "2024-03-01"]
    assert "bit_or" in _plan(days) and _plan(days).count("Aggregate") == 1


def test_rows_outside_the_dates_asked_are_left_out_before_rows_merge(spark):
    t = tables(spark, write_tables(spark, rows=[_row(1, "a.xlsx", 2, "2024-01-10", "2254", 10, 0, 0, 0, 10)]))
    plan = _plan(compare_stores(ledger(spark, t.folder), t.store_selections))
    merge = next(line for line in plan.splitlines() if "Aggregate [" in line and "grand_total" in line and "extras" in line)
    assert "_from" in plan.split(merge)[1]


def test_range_totals_read_the_ledger_once(spark):
    t = tables(spark, write_tables(spark, rows=[_row(1, "a.xlsx", 2, "2024-01-10", "2254", 10, 0, 0, 0, 10)]))
    plan = _plan(compare_stores(ledger(spark, t.folder), t.store_selections))
    assert sum("Aggregate [" in line and "grand_total" in line and "extras" in line for line in plan.splitlines()) == 1


def test_files_are_linked_by_digests_that_tell_nulls_apart(spark):
    cells = "store string, ts timestamp_ntz, sales decimal(12,2), refunds decimal(12,2), gift_card decimal(12,2), shopper decimal(12,2), grand_total decimal(12,2), extras array<struct<key:string,value:string>>"
    at = dt.datetime(2024, 1, 1, 0, 0, 0, 1)
    rows = [
        (1, "A", at, 1, None, None, None, None, []), (2, "A", at, None, 1, None, None, None, []),
        (3, "A", at, 1, None, None, None, None, []), (4, "A", at.replace(microsecond=2), 1, None, None, None, None, []),
        (5, None, at, 1, None, None, None, None, [("k", None)]), (6, None, at, 1, None, None, None, None, [("k", "")]),
    ]
    frame = spark.createDataFrame([r[:3] + tuple(None if v is None else Decimal(v) for v in r[3:8]) + r[8:] for r in rows], "delivery_id long, " + cells)
    links = shared_row_links(frame)
    assert [tuple(r) for r in links.collect()] == [(3, 1)]
    assert "extras" not in _plan(links).split("Join Inner")[0]


def test_gap_estimates_compute_the_daily_totals_once(spark):
    t = tables(spark, write_tables(spark, rows=[_row(1, "a.xlsx", 2, "2024-01-10", "2254", 10, 0, 0, 0, 10)]))
    gaps = spark.createDataFrame([("A", dt.date(2024, 1, 3))], "store string, day date")
    calendar = spark.createDataFrame([], "day date, holiday string")
    plan = _plan(impute_gap_takings(gaps, ledger(spark, t.folder), t.holiday_rules, calendar=calendar))
    assert sum("Aggregate [" in line and "extras" in line for line in plan.splitlines()) == 1


def test_neighbours_of_a_day_are_looked_up_by_date(spark):
    """Not by comparing it with all days around it; with gaps, and for two stores judged together."""
    weeks = [w for w in range(120) if w not in (3, 57, 58)]
    at = {w: dt.datetime(2022, 1, 3) + dt.timedelta(weeks=w) for w in weeks}
    rows = [(store, at[w], Decimal(1000 if w == 60 else base + w % 3)) for store, base in (("A", 10), ("B", 20)) for w in weeks]
    days = spark.createDataFrame(rows, "store string, ts timestamp_ntz, sales decimal(12,2)")
    found = anomalous_days(days.select("*", *(F.lit(0).cast("decimal(12,2)").alias(m) for m in ("refunds", "gift_card", "shopper", "grand_total"))))
    near = [w for w in weeks if 0 < abs(w - 60) <= 6 or abs(abs(w - 60) - 52) <= 6]
    got = {(r["store"], r["day"], r["neighbours"], r["expected"]) for r in found.collect()}
    assert got == {(s, at[60].date(), len(near), float(statistics.median(base + w % 3 for w in near))) for s, base in (("A", 10), ("B", 20))}
    assert "lambda" not in _plan(found)


def test_dates_with_and_without_white_space(spark):
    texts = ["2024-01-31", " 2024-01-31\n", "2024-01-31\n", "2024-01-31 ", "2024-13-01", "01/31/2024 10:00:00", " ", None, "x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_day_text("t").alias("ts"), F.coalesce(is_bad_day_text("t"), F.lit(False)).alias("bad"))
    day = dt.datetime(2024, 1, 31)
    assert [tuple(r) for r in rows.collect()] == [(day, False)] * 4 + [(None, True), (day.replace(hour=10), False), (None, False), (None, False), (None, True)]


def test_rows_stay_in_place_when_the_accepted_files_are_picked(spark, monkeypatch):
    rows = [_row(1, "a.xlsx", 2, "2024-01-10", "2254", 10, 0, 0, 0, 10), _row(2, "b.xlsx", 2, "ieri", "2254", 1, 0, 0, 0, 1)]
    t = tables(spark, write_tables(spark, rows=rows))
    accepted = ingest.accepted_rows(t.takings, t.deliveries, t.stores)
    assert any("Join LeftSemi" in line and "strategy=broadcast" in line for line in _plan(accepted).splitlines())
    monkeypatch.setattr(ingest, "BROADCAST_FILES", 0)
    exchanged = ingest.accepted_rows(t.takings, t.deliveries, t.stores)
    assert "strategy=broadcast" not in _plan(exchanged)
    assert sorted(map(str, exchanged.collect())) == sorted(map(str, accepted.collect()))


def test_rows_stay_in_place_when_they_get_the_span_of_their_file(spark):
    t = tables(spark, write_tables(spark, rows=[_row(1, "a.xlsx", 2, "2024-01-10", "2254", 10, 0, 0, 0, 10)]))
    plan = _plan(rows_with_spans(t.takings, t.deliveries, t.stores))
    assert any("Join Inner" in line and "strategy=broadcast" in line for line in plan.splitlines())
