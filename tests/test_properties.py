"""Properties that must hold for any input, on small generated rows (made up for the test)."""

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.oracle import spark_rows
from tillbook.operators import audit, compare, ingest
from tillbook.operators.ledger_views import reported_days

DAY0 = dt.date(2024, 1, 1)
STORES = ["2063", "2254", " 2254", "9999", None]

TAKINGS = ("delivery_id long, source_file string, row_no long, day_text string, store_code string, "
           "sales decimal(12,2), refunds decimal(12,2), gift_card decimal(12,2), shopper decimal(12,2), "
           "grand_total decimal(12,2), extras array<struct<key:string,value:string>>")
DELIVERIES = ("delivery_id long, source_file string, version int, delivered_at timestamp_ntz, size_bytes long, "
              "sheet_names array<string>, headers array<string>, decode_error string")
HEADERS = ["Data", "Negozio"]

day_text = st.one_of(
    st.integers(0, 40).map(lambda k: (DAY0 + dt.timedelta(days=k)).isoformat()),
    st.integers(0, 40).map(lambda k: (DAY0 + dt.timedelta(days=k)).strftime("%m/%d/%Y 10:00:00")),
    st.sampled_from([None, "", "  "]),
)
amount = st.one_of(st.none(), st.integers(-5000, 50000).map(lambda c: D(c) / 100))
row = st.tuples(day_text, st.sampled_from(STORES), amount, amount)
files = st.lists(st.lists(row, min_size=0, max_size=6), min_size=1, max_size=4)

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def _tables(spark, file_rows, copy_first=False):
    takings, deliveries = [], []
    all_files = list(file_rows) + ([file_rows[0]] if copy_first else [])
    for i, rows in enumerate(all_files, 1):
        name = f"f{i}.xlsx"
        deliveries.append((i, name, 1, dt.datetime(2024, 3, 1), 10, ["Dettaglio Giornaliero"], HEADERS, None))
        for n, (text, code, sales, refunds) in enumerate(rows, 2):
            takings.append((i, name, n, text, code, sales, refunds, None, None, sales, []))
    stores = spark.createDataFrame([("2063", "Velletri (2063)", DAY0), ("2254", "Ariccia (2254)", DAY0)],
                                   "store_code string, store string, opened_on date")
    return spark.createDataFrame(takings, TAKINGS), spark.createDataFrame(deliveries, DELIVERIES), stores


@SETTINGS
@given(files)
def test_loading_a_copy_of_a_file_changes_nothing(spark, file_rows):
    t, d, s = _tables(spark, file_rows)
    t2, d2, s2 = _tables(spark, file_rows, copy_first=True)
    assert spark_rows(ingest.build_ledger(t, d, s)) == spark_rows(ingest.build_ledger(t2, d2, s2))


@SETTINGS
@given(files)
def test_gaps_and_reported_days_partition_each_span(spark, file_rows):
    t, d, s = _tables(spark, file_rows)
    ledger = ingest.build_ledger(t, d, s)
    spans = audit.audit_spans(ledger, s)
    expected = audit.expected_days(spans)
    gaps = audit.missing_days(expected, reported_days(ledger))
    covered = expected.join(reported_days(ledger), ["store", "day"], "left_semi")
    assert gaps.count() + covered.count() == expected.count()
    assert gaps.join(covered, ["store", "day"]).count() == 0
    total = spans.agg(F.sum("expected")).first()[0] or 0
    assert total == expected.count()


@SETTINGS
@given(files, st.integers(0, 40), st.integers(0, 40), st.integers(0, 40), st.integers(0, 40))
def test_swapping_periods_negates_the_difference(spark, file_rows, a, b, c, e):
    t, d, s = _tables(spark, file_rows)
    ledger = ingest.build_ledger(t, d, s)
    p = [DAY0 + dt.timedelta(days=k) for k in (a, b, c, e)]
    req = spark.createDataFrame([(1, "Ariccia (2254)", p[0], p[1], p[2], p[3]), (2, "Ariccia (2254)", p[2], p[3], p[0], p[1])],
                                "request_id long, store string, p1_start date, p1_end date, p2_start date, p2_end date")
    got = {(r["request_id"], r["metric"]): r["diff"] for r in compare.compare_periods(ledger, req).collect()}
    for m in ("sales", "refunds", "gift_card", "shopper", "grand_total"):
        assert got[(1, m)] == -got[(2, m)]


@SETTINGS
@given(files)
def test_repartitioning_changes_no_result(spark, file_rows):
    t, d, s = _tables(spark, file_rows)
    base = spark_rows(ingest.build_ledger(t, d, s))
    assert spark_rows(ingest.build_ledger(t.repartition(7), d.repartition(3), s)) == base


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=50, max_size=200))
def test_italian_formats_match_python_formatting(spark, values):
    from tillbook.functions.formatting import italian_amount, italian_percent

    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", italian_amount("x").alias("a"), italian_percent("x").alias("p")).collect()
    for r in got:
        plain = format(r["x"], ",.2f")
        assert r["a"] == plain.replace(",", "_").replace(".", ",").replace("_", ".")
        assert r["p"] == format(r["x"], ".2f").replace(".", ",")
