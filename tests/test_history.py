"""Past ledgers against one plain ledger build per moment, on made-up deliveries."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from tillbook.operators import history, ingest
from tillbook.operators.ledger_views import reported_days
from tillbook.plans.audit_jobs import quarterly_audit_cycle
from tillbook.schema import LEDGER_COLUMNS

TAKINGS = (
    "delivery_id long, source_file string, row_no long, day_text string, store_code string, sales decimal(12,2), refunds decimal(12,2), "
    "gift_card decimal(12,2), shopper decimal(12,2), grand_total decimal(12,2), extras array<struct<key:string,value:string>>"
)
DELIVERIES = (
    "delivery_id long, source_file string, version int, delivered_at timestamp_ntz, size_bytes long, sheet_names array<string>, "
    "headers array<string>, decode_error string"
)


@pytest.fixture(scope="module")
def delivered(spark):
    """Versions out of order, equal arrival times, an empty and a rejected version, rows shared by files, a blank row."""
    names = [("a.xlsx", 1), ("b.xlsx", 1), ("a.xlsx", 3), ("a.xlsx", 2), ("c.csv", 1), ("b.xlsx", 2), ("b.xlsx", 3), ("d.xlsx", 1), ("d.xlsx", 2)]
    rng = random.Random(11)
    deliveries, takings = [], []
    for i, (name, version) in enumerate(names, 1):
        at = dt.datetime(2024, 2, 13) + dt.timedelta(days=i // 2)
        deliveries.append((i, name, version, at, 1, ["Dettaglio Giornaliero"], ["Data", "Negozio"], None))
        cells = [(f"2024-01-0{rng.randint(1, 4)}", "S", Decimal(rng.randint(1, 2))) for _ in range(6)] + [(None, None, None)]
        if i == 6:
            cells = []
        if i == 9:
            cells.append(("n.d.", "S", Decimal(1)))
        takings += [(i, name, row, day, store, sales, None, None, None, None, []) for row, (day, store, sales) in enumerate(cells, 2)]
    stores = spark.createDataFrame([("S", "Shop (S)", None)], "store_code string, store string, opened_on date")
    return spark.createDataFrame(takings, TAKINGS), spark.createDataFrame(deliveries, DELIVERIES), stores


def _plain(row):
    return tuple(tuple(x) if isinstance(x, list) else x for x in row)


def test_change_feed_equals_the_difference_of_successive_ledgers(delivered):
    takings, deliveries, stores = delivered
    want, before = Counter(), set()
    for one in sorted(deliveries.collect(), key=lambda d: (d["delivered_at"], d["delivery_id"])):
        known = deliveries.where((deliveries.delivered_at < one["delivered_at"]) | ((deliveries.delivered_at == one["delivered_at"]) & (deliveries.delivery_id <= one["delivery_id"])))
        after = {_plain(r) for r in ingest.build_ledger(takings, known, stores).collect()}
        want.update((one["delivery_id"], "insert", *row) for row in after - before)
        want.update((one["delivery_id"], "delete", *row) for row in before - after)
        before = after
    feed = history.change_feed(history.rows_with_spans(takings, deliveries, stores))
    assert feed.columns == ["delivery_id", "change", *LEDGER_COLUMNS]
    assert Counter(_plain(r) for r in feed.collect()) == want


def test_restatement_compares_the_ledger_at_the_close_with_todays(delivered):
    takings, deliveries, stores = delivered
    close = dt.datetime(2024, 2, 15)
    sums = []
    for known in (deliveries.where(deliveries.delivered_at < close), deliveries):
        rows = [r for r in ingest.build_ledger(takings, known, stores).collect() if r["store"] and r["ts"]]
        sums.append((len(rows), sum(r["sales"] for r in rows)))
    (closed_rows, closed_sales), (current_rows, current_sales) = sums
    got = history.month_close_restatement(history.rows_with_spans(takings, deliveries, stores)).collect()
    assert [tuple(r) for r in got] == [
        ("Shop (S)", dt.date(2024, 1, 1), closed_rows, current_rows, closed_sales, current_sales, current_sales - closed_sales)
    ]


def test_days_known_at_each_moment_are_those_of_a_ledger_built_then(delivered):
    takings, deliveries, stores = delivered
    moments = [dt.datetime(2024, 2, 12), *(dt.datetime(2024, 2, 13) + dt.timedelta(days=i) for i in range(7))]
    got = history.reported_days_at(history.rows_with_spans(takings, deliveries, stores), moments).collect()
    want = [{(r["store"], r["day"]) for r in reported_days(ingest.build_ledger(takings, deliveries.where(deliveries.delivered_at < m), stores)).collect()} for m in moments]
    assert [{(r["store"], r["day"]) for r in got if r["known"][i]} for i in range(len(moments))] == want
    assert len({frozenset(days) for days in want}) > 2


def test_a_note_is_lost_once_its_day_was_reported(spark, tmp_path):
    """The second delivery fills the gap of 3 January, the third withdraws the day again."""
    header = (1, ["Dettaglio Giornaliero"], ["Data", "Negozio"], None)
    deliveries = [(i, name, version, dt.datetime(2024, i + 1, 10), *header) for i, name, version in [(1, "a.xlsx", 1), (2, "b.xlsx", 1), (3, "b.xlsx", 2)]]
    cells = [(1, "a.xlsx", 1), (1, "a.xlsx", 2), (1, "a.xlsx", 5), (2, "b.xlsx", 3), (3, "b.xlsx", 5)]
    takings = [(i, name, row, f"2024-01-0{d}", "S", Decimal(1), None, None, None, None, []) for row, (i, name, d) in enumerate(cells, 2)]
    made = {
        "takings": (takings, TAKINGS),
        "deliveries": (deliveries, DELIVERIES),
        "stores": ([("S", "Shop (S)", dt.date(2024, 1, 1))], "store_code string, store string, opened_on date"),
        "gap_notes": ([("Shop (S)", dt.date(2024, 1, 3), "flood")], "store string, day date, note string"),
        "note_edits": ([(1, "Shop (S)", dt.date(2024, 1, 4), "strike", dt.datetime(2024, 3, 1))], "edit_id long, store string, day date, note string, edited_at timestamp_ntz"),
    }
    for name, (rows, schema) in made.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    saved = quarterly_audit_cycle(spark, str(tmp_path), ("2024-02-20", "2024-03-20", "2024-04-20")).collect()
    assert sorted((r["cycle"], r["day"].day, r["note"]) for r in saved) == [(1, 3, "flood"), (1, 4, ""), (2, 4, "strike"), (3, 3, ""), (3, 4, "strike")]
