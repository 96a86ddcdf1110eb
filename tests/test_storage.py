"""Exact round trips of the stored tables: ledger, notes snapshots and the export."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.golden import write_tables
from tests.oracle import spark_rows
from tillbook.operators import ingest, reports
from tillbook.schema import NOTES_SCHEMA
from tillbook.sources.ledger_store import read_ledger, write_ledger
from tillbook.sources.notes_store import latest_version, read_notes, save_notes
from tillbook.sources.tables import tables


def test_ledger_round_trip(spark):
    folder = write_tables(spark)
    t = tables(spark, folder)
    ledger = ingest.build_ledger(t.takings, t.deliveries, t.stores)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ledger")
    stored = write_ledger(ledger, path)
    assert spark_rows(stored) == spark_rows(ledger)
    assert stored.schema == ledger.schema
    months = {d for d in os.listdir(path) if d.startswith("ts_month=")}
    assert "ts_month=2023-12" in months and "ts_month=__HIVE_DEFAULT_PARTITION__" in months


def test_notes_snapshots_round_trip(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "notes")
    assert latest_version(spark, root) is None
    assert read_notes(spark, root).count() == 0
    # Notes are made up for the test; one has an emoji and surrounding spaces, one is null.
    first = spark.createDataFrame(
        [("A (1)", dt.date(2024, 1, 2), " chiuso 🔧 "), ("A (1)", dt.date(2024, 1, 2), None)], NOTES_SCHEMA
    )
    assert save_notes(first, root) == 1
    assert spark_rows(read_notes(spark, root)) == spark_rows(first)
    second = read_notes(spark, root).withColumn("note", F.coalesce("note", F.lit("")))
    assert save_notes(second, root) == 2
    assert sorted(r["note"] for r in read_notes(spark, root).collect()) == ["", " chiuso 🔧 "]
    # A snapshot folder without a commit row is never read.
    first.write.parquet(os.path.join(root, "data", "v=3"))
    assert latest_version(spark, root) == 2


def test_export_keeps_empty_cells_and_spaces(spark):
    ledger = spark.createDataFrame(
        [(" 2254", None, None, None, None, None, None, []), ('Via "Po"\n\\', None, None, None, None, None, None, [])],
        "store string, ts timestamp_ntz, sales decimal(12,2), refunds decimal(12,2), gift_card decimal(12,2), "
        "shopper decimal(12,2), grand_total decimal(12,2), extras array<struct<key:string,value:string>>",
    )
    export = reports.ledger_export_italian(ledger)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "export")
    reports.write_export(export, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert '"data","negozio","vendite","resi","gift_card","shopper","totali_generali"' in text
    assert '"",""2254""' not in text and '""," 2254","","","","",""' in text
    assert '"Via ""Po""' in text
    assert sorted(reports.read_export(spark, path, export.columns).collect()) == sorted(export.collect())


def test_notes_are_saved_after_an_interrupted_save(spark, tmp_path):
    root = str(tmp_path / "notes")
    saved = spark.createDataFrame([("A", dt.date(2024, 1, 1), "first")], "store string, day date, note string")
    saved.write.parquet(f"{root}/data/1-interrupted")  # written, but never committed
    assert read_notes(spark, root, first=saved.limit(0)).count() == 0
    assert save_notes(saved, root) == 1
    assert [r["note"] for r in read_notes(spark, root).collect()] == ["first"]
