"""Edge cases of loading, labelling, formats and redeliveries."""

import datetime as dt
from tillbook.functions.dates import is_bad_day_text, is_blank, parse_day_text
from tillbook.operators.receipts import average_ticket
from tillbook.schema import LEDGER_SCHEMA
from decimal import Decimal as D

from pyspark.sql import functions as F

from tests.golden import HEADERS, SHEET, _row, write_tables
from tillbook.functions.formatting import italian_amount, italian_percent
from tillbook.plans import audit_jobs, ingest_jobs, ledger_jobs

AT = dt.datetime(2024, 2, 1, 9, 0)


def _delivery(i, name, version=1, sheets=SHEET, headers=HEADERS, error=None, hours=0):
    return (i, name, version, AT + dt.timedelta(hours=hours), 100, sheets, headers, error)


def test_amount_and_percent_formats(spark):
    df = spark.createDataFrame([(0.125,), (-0.001,), (12345.678,), (-0.0,)], "x double")
    got = df.select(italian_amount("x").alias("a"), italian_percent("x").alias("p")).collect()
    assert [r["a"] for r in got] == ["0,12", "-0,00", "12.345,68", "-0,00"]
    assert got[2]["p"] == "12345,68"
    dec = spark.createDataFrame([(D("-1234.50"),), (D("0.00"),)], "x decimal(22,2)")
    assert [r[0] for r in dec.select(italian_amount("x")).collect()] == ["-1.234,50", "0,00"]


def test_other_names_and_broken_files(spark):
    rows = [
        _row(1, "ok.xlsx", 2, "2024-01-10", "2254", 10, 0, 0, 0, 10),
        _row(2, "x.csv", 2, "2024-01-11", "2254", 20, 0, 0, 0, 20),
        _row(3, "X.XLSX", 2, "2024-01-12", "2254", 30, 0, 0, 0, 30),
        _row(4, "noshop.xlsx", 2, "2024-01-13", "2254", 40, 0, 0, None, 40),
        _row(6, "nostore.xlsx", 2, "2024-01-14", None, 50, 0, 0, 0, 50),
    ]
    deliveries = [
        _delivery(1, "ok.xlsx"), _delivery(2, "x.csv", sheets=None, headers=None), _delivery(3, "X.XLSX"),
        _delivery(4, "noshop.xlsx", headers=[h for h in HEADERS if h != "Shopper"]),
        _delivery(5, "corrupt.xlsx", sheets=None, headers=None, error="truncated archive"),
        _delivery(6, "nostore.xlsx", headers=[h for h in HEADERS if h != "Negozio"]),
        _delivery(7, "wrongsheet.xlsx", sheets=["Riepilogo"], headers=None),
    ]
    folder = write_tables(spark, rows=rows, deliveries=deliveries, notes=[], requests=[], selections=[])
    sales = sorted(r["sales"] for r in ingest_jobs.build_ledger(spark, folder).collect())
    assert sales == [D("10.00"), D("40.00")]
    reasons = {r["source_file"]: r["reason"] for r in ingest_jobs.quarantine_files(spark, folder).collect()}
    assert reasons == {"corrupt.xlsx": "decode_error", "nostore.xlsx": "missing_column", "wrongsheet.xlsx": "missing_sheet"}


def test_redelivery_retracts_older_rows(spark):
    rows = [
        _row(1, "m.xlsx", 2, "2024-01-10", "2254", 10, 0, 0, 0, 10),
        _row(1, "m.xlsx", 3, "2024-01-11", "2254", 11, 0, 0, 0, 11),
        _row(2, "m.xlsx", 2, "2024-01-10", "2254", 12, 0, 0, 0, 12),
        _row(3, "h.xlsx", 2, "2024-01-12", "2254", 13, 0, 0, 0, 13),
        _row(5, "r.xlsx", 2, "2024-01-13", "2254", 14, 0, 0, 0, 14),
        _row(6, "r.xlsx", 2, "31/02/2024", "2254", 15, 0, 0, 0, 15),
    ]
    deliveries = [
        _delivery(1, "m.xlsx", 1), _delivery(2, "m.xlsx", 2, hours=1),
        _delivery(3, "h.xlsx", 1), _delivery(4, "h.xlsx", 2, hours=1),
        _delivery(5, "r.xlsx", 1), _delivery(6, "r.xlsx", 2, hours=1),
    ]
    folder = write_tables(spark, rows=rows, deliveries=deliveries, notes=[], requests=[], selections=[])
    sales = sorted(r["sales"] for r in ingest_jobs.build_ledger(spark, folder).collect())
    assert sales == [D("12.00")]
    changes = {r["source_file"]: (r["rows"], r["prev_rows"], r["added"], r["removed"])
               for r in __import__("tillbook.plans.quality_jobs", fromlist=["x"]).redelivery_changes(spark, folder).collect()}
    assert changes["m.xlsx"] == (1, 2, 1, 2)
    assert changes["h.xlsx"] == (0, 1, 0, 1)


def test_labels_are_exact_and_rows_differing_in_extras_both_stay(spark):
    rows = [
        _row(1, "a.xlsx", 2, "2024-01-10", " 2254", 10, 0, 0, 0, 10),
        _row(1, "a.xlsx", 3, "2024-01-10", "2254", 10, 0, 0, 0, 10, [("Cassa", "1")]),
        _row(1, "a.xlsx", 4, "2024-01-10", "2254", 10, 0, 0, 0, 10, [("Cassa", "2")]),
        _row(1, "a.xlsx", 5, "2024-01-10", "2254", 10, 0, 0, 0, 10, [("Cassa", "2")]),
    ]
    folder = write_tables(spark, rows=rows, deliveries=[_delivery(1, "a.xlsx")], notes=[], requests=[], selections=[])
    ledger = ingest_jobs.build_ledger(spark, folder)
    assert ledger.count() == 3
    assert ledger.where(F.col("store") == " 2254").count() == 1
    labelled = {r["store_code"]: (r["store"], r["known"]) for r in ingest_jobs.label_stores(spark, folder).collect()}
    assert labelled[" 2254"] == (" 2254", False)
    assert labelled["2254"] == ("Ariccia (2254)", True)


def test_no_gaps_or_opening_after_last_row_gives_no_audit_rows(spark):
    rows = [
        _row(1, "a.xlsx", 2, "2023-12-23", "2254", 10, 0, 0, 0, 10),
        _row(1, "a.xlsx", 3, "2023-12-24", "2254", 10, 0, 0, 0, 10),
        _row(1, "a.xlsx", 4, "2025-01-01", "2339", 10, 0, 0, 0, 10),
    ]
    folder = write_tables(spark, rows=rows, deliveries=[_delivery(1, "a.xlsx")], notes=[], requests=[], selections=[])
    assert audit_jobs.missing_day_audit(spark, folder).count() == 0
    spans = {r["store"]: r["expected"] for r in audit_jobs.audit_spans(spark, folder).collect()}
    assert spans == {"Ariccia (2254)": 2, "Terracina (2339)": 0}


def test_two_notes_on_one_gap_and_edits(spark):
    rows = [
        _row(1, "a.xlsx", 2, "2023-12-23", "2254", 10, 0, 0, 0, 10),
        _row(1, "a.xlsx", 3, "2023-12-26", "2254", 10, 0, 0, 0, 10),
    ]
    ar = "Ariccia (2254)"
    notes = [(ar, dt.date(2023, 12, 24), "one"), (ar, dt.date(2023, 12, 24), "two"), (ar, dt.date(2023, 12, 25), None)]
    edits = [
        (1, ar, dt.date(2023, 12, 25), "late", dt.datetime(2024, 1, 2, 10, 0)),
        (2, ar, dt.date(2023, 12, 25), "later", dt.datetime(2024, 1, 2, 11, 0)),
        (3, ar, dt.date(2023, 12, 24), None, dt.datetime(2024, 1, 2, 11, 0)),
        (4, ar, dt.date(2023, 12, 26), "not a gap", dt.datetime(2024, 1, 2, 11, 0)),
    ]
    folder = write_tables(spark, rows=rows, deliveries=[_delivery(1, "a.xlsx")], notes=notes, edits=edits,
                          requests=[], selections=[])
    audit = sorted((r["day"], r["note"]) for r in audit_jobs.missing_day_audit(spark, folder).collect())
    assert audit == [(dt.date(2023, 12, 24), "one"), (dt.date(2023, 12, 24), "two"), (dt.date(2023, 12, 25), "")]
    assert audit_jobs.count_missing_days(spark, folder).first()["missing"] == 3
    saved = sorted((r["day"], r["note"]) for r in audit_jobs.save_gap_notes(spark, folder).collect())
    assert saved == [(dt.date(2023, 12, 24), ""), (dt.date(2023, 12, 24), ""), (dt.date(2023, 12, 25), "later")]
    dup = audit_jobs.duplicate_note_keys(spark, folder).collect()
    assert [(r["notes"], r["distinct_notes"]) for r in dup] == [(2, 2)]


def test_periods_overlap_reverse_and_unknown_store(spark):
    rows = [_row(1, "a.xlsx", 2, "2024-01-10", "2254", 10, -2, 0, 0, 8)]
    ar = "Ariccia (2254)"
    d = dt.date
    requests = [
        (1, ar, d(2024, 1, 1), d(2024, 1, 31), d(2024, 1, 10), d(2024, 1, 10), dt.datetime(2024, 2, 1)),
        (2, ar, d(2024, 1, 31), d(2024, 1, 1), d(2024, 1, 1), d(2024, 1, 31), dt.datetime(2024, 2, 1)),
        (3, "nowhere", d(2024, 1, 1), d(2024, 1, 31), d(2024, 1, 1), d(2024, 1, 31), dt.datetime(2024, 2, 1)),
        (4, ar, d(2024, 1, 1), d(2024, 1, 31), d(2024, 1, 1), None, dt.datetime(2024, 2, 1)),
    ]
    folder = write_tables(spark, rows=rows, deliveries=[_delivery(1, "a.xlsx")], notes=[], requests=requests,
                          selections=[])
    got = {(r["request_id"], r["metric"]): (r["p1_total"], r["p2_total"], r["pct"], r["trend"])
           for r in ledger_jobs.compare_periods(spark, folder).collect()}
    assert got[(1, "sales")] == (D("10.00"), D("10.00"), 0.0, "green")
    assert got[(2, "sales")] == (D("0.00"), D("10.00"), 0.0, "green")
    assert got[(3, "sales")] == (D("0.00"), D("0.00"), 0.0, "green")
    assert not any(k[0] == 4 for k in got)
    assert len(got) == 15


def test_day_first_parsing_and_batch_union(spark):
    from tillbook.functions.dates import parse_day_text
    from tillbook.operators.audit import gap_records
    from tillbook.operators.ingest import union_batches

    df = spark.createDataFrame([("03/04/2024",), ("31/02/2024",), ("13/04/2024 08:00:00",)], "t string")
    got = df.select(parse_day_text("t").alias("m"), parse_day_text("t", day_first=True).alias("d")).collect()
    assert got[0]["m"] == dt.datetime(2024, 3, 4) and got[0]["d"] == dt.datetime(2024, 4, 3)
    assert got[1]["m"] is None and got[1]["d"] is None
    assert got[2]["m"] is None and got[2]["d"] == dt.datetime(2024, 4, 13, 8, 0)
    a = spark.createDataFrame([("x", 1)], "store string, n int")
    b = spark.createDataFrame([(2, "y", "z")], "n int, store string, extra string")
    rows = sorted(tuple(r) for r in union_batches(a, b).collect())
    assert rows == [("x", 1, None), ("y", 2, "z")]
    gaps = spark.createDataFrame([("S", dt.date(2024, 1, 1))], "store string, day date")
    assert [tuple(r) for r in gap_records(gaps).collect()] == [("S", dt.date(2024, 1, 1), "")]


def test_default_stores_repeat_the_first_when_too_few(spark):
    from tillbook.operators.ledger_views import default_stores, list_stores

    rows = spark.createDataFrame(
        [("b.xlsx", 2, "B"), ("a.xlsx", 5, "A"), ("a.xlsx", 9, None), ("b.xlsx", 3, "A")],
        "source_file string, row_no long, store string",
    )
    order = [r["store"] for r in list_stores(rows).orderBy("position").collect()]
    assert order == ["A", None, "B"]
    slots = [tuple(r) for r in default_stores(list_stores(rows), 3).orderBy("slot").collect()]
    assert slots == [(1, "A"), (2, "B"), (3, "A")]
    empty = spark.createDataFrame([], "source_file string, row_no long, store string")
    assert default_stores(list_stores(empty), 3).count() == 0


def test_any_white_space_around_dates(spark):
    cells = ["\t", "\u00a0", "2024-01-01\t", "\u2003 01/02/2024\n", "2024-01-01 x"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = [tuple(r) for r in df.orderBy("i").select(is_blank("c"), is_bad_day_text("c"), parse_day_text("c")).collect()]
    assert got == [
        (True, False, None), (True, False, None),
        (False, False, dt.datetime(2024, 1, 1)), (False, False, dt.datetime(2024, 1, 2)), (False, True, None),
    ]


def test_receipt_count_that_fits_no_number_is_ignored(spark):
    row = ("A", dt.datetime(2024, 1, 1), D("10.00"), None, None, None, None)
    rows = [(*row, [("Scontrini", "12345678901234567890")]), (*row, [("Scontrini", "4")])]
    got = average_ticket(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()
    assert [(r["receipts"], r["avg_ticket"]) for r in got] == [(4, 2.5)]
    rows = [(*row, [("Scontrini", "3000000000")]), (*row, [("Scontrini", "4")])]
    assert [r["receipts"] for r in average_ticket(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()] == [3_000_000_004]
