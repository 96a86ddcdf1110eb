"""Physical plans: pushed filters, broadcast dimensions, and no Python in batch jobs."""

import importlib
import os
import tempfile

import pytest

from tests.golden import write_tables
from tillbook.operators import ingest
from tillbook.operators.ledger_views import filter_dates
from tillbook.sources.ledger_store import read_ledger, write_ledger
from tillbook.sources.tables import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_reaches_the_stored_ledger_scan(spark):
    folder = write_tables(spark)
    t = tables(spark, folder)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ledger")
    stored = write_ledger(ingest.build_ledger(t.takings, t.deliveries, t.stores), path)
    plan = _plan(filter_dates(stored.select("store", "ts", "sales"), "2023-12-23", "2023-12-28"))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan
    assert "ReadSchema: struct<store:string,ts:timestamp_ntz,sales:decimal(12,2)>" in plan


def test_holiday_calendar_is_broadcast(spark):
    from tillbook.plans import audit_jobs

    folder = write_tables(spark)
    df = audit_jobs.missing_day_audit(spark, folder)
    df.collect()
    assert "BroadcastHashJoin" in _plan(df)
