"""The incremental ingest equals the batch jobs, across restarts and a failed micro-batch."""

import datetime as dt
import os
import tempfile

import pytest

from tests.golden import ARICCIA, HEADERS, SHEET, _row, write_tables
from tests.oracle import spark_rows
from tillbook.operators import audit as audit_ops
from tillbook.operators import ingest
from tillbook.operators.totals import daily_totals
from tillbook.sources.tables import tables

AT = dt.datetime(2024, 2, 1, 9, 0)


def _delivery(i, name, version=1, hours=0, sheets=SHEET, headers=HEADERS, error=None):
    return (i, name, version, AT + dt.timedelta(hours=hours), 100, sheets, headers, error)


@pytest.fixture(scope="module")
def scattered(spark):
    """Every other day of two months, besides rows without date or store; two codes share one store."""
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(0, 60, 2)]
    rows = [_row(1, "a.xlsx", i, str(day), "2254", 1, 0, 0, 0, 1) for i, day in enumerate(days)]
    rows += [_row(1, "a.xlsx", 90, None, "2254", 1, 0, 0, 0, 1), _row(1, "a.xlsx", 91, "2024-01-02", None, 1, 0, 0, 0, 1), rows[0]]
    stores = [("2254", ARICCIA, dt.date(2023, 12, 30)), ("2255", ARICCIA, dt.date(2024, 2, 1))]
    notes = [(ARICCIA, dt.date(2024, 1, 2), note) for note in ("closed", None)]
    folder = write_tables(spark, rows=rows, deliveries=[_delivery(1, "a.xlsx")], stores=stores, notes=notes)
    t = tables(spark, folder)
    audit = audit_ops.missing_day_audit(ingest.build_ledger(t.takings, t.deliveries, t.stores), t.stores, t.gap_notes, t.holiday_rules)
    return t, spark_rows(audit)


def test_unordered_audit_has_the_same_rows_without_a_sort(spark, scattered):
    t, audit = scattered
    ledger = ingest.build_ledger(t.takings, t.deliveries, t.stores)
    unordered = audit_ops.missing_day_audit(ledger, t.stores, t.gap_notes, t.holiday_rules, ordered=False)
    assert "rangepartitioning" not in unordered._jdf.queryExecution().executedPlan().toString()
    assert spark_rows(unordered) == audit
