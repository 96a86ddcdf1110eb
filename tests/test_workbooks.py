"""Reading delivered spreadsheet files: decoding, rejection and the ledger built from them.

Amounts and file contents are made up for the test; the sheet, its headers and the store label are real.
"""

import datetime as dt
import os
import re
import tempfile
import zipfile
from decimal import Decimal as D

import pytest

from tests.xlsx_writer import write_xlsx
from tillbook.plans.ingest_jobs import load_workbook_files

SHEET = "Dettaglio Giornaliero"
HEAD = ["Data", "Negozio", "Vendite (incl. shopper senza gift)", "Resi", "Gift Card", "Shopper",
        "Totali Generali (incl. resi, shopper, gift)", "Cassa"]


@pytest.fixture(scope="module")
def folder():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_xlsx(os.path.join(root, "a.xlsx"), {"Riepilogo": [["x"]], SHEET: [
        HEAD,
        [dt.datetime(2023, 12, 23), 2254, 1000.5, -20, 0, 2, 980.5, 1],
        [dt.datetime(2023, 12, 24), "2254", 234.06, None, 0, 1, 234.06],
        [],
        ["2023-12-29 10:00:00", 2254, 7, 0, 0, 0, 7, 2],
    ]})
    write_xlsx(os.path.join(root, "b.xlsx"), {SHEET: [
        HEAD,
        ["12/24/2023", 2254, 234.06, None, 0, 1, 234.06],
        [dt.datetime(2023, 12, 28, 9, 30), 9999, 1, 0, 0, 0, 1],
    ]}, date1904=True)
    write_xlsx(os.path.join(root, "c.xlsx"), {SHEET: [HEAD, ["31/02/2024", 2254, 1, 0, 0, 0, 1]]})
    write_xlsx(os.path.join(root, "d.xlsx"), {"Riepilogo": [["only a summary"]]})
    with open(os.path.join(root, "broken.xlsx"), "wb") as fh:
        fh.write(b"PK\x03\x04 not really a zip")  # deliberately corrupted file, made up for the test
    with open(os.path.join(root, "e.csv"), "w") as fh:
        fh.write("Data,Negozio\n2023-12-23,2254\n")
    os.makedirs(os.path.join(root, "v=2"))
    write_xlsx(os.path.join(root, "v=2", "a.xlsx"), {SHEET: [HEAD, [dt.datetime(2023, 12, 23), 2254, 5, 0, 0, 0, 5]]})
    return root


def _repacked(path: str, change) -> None:
    """Write a workbook again with one part of its archive changed."""
    with zipfile.ZipFile(path) as old:
        parts = {name: old.read(name) for name in old.namelist()}
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as new:
        for name, data in parts.items():
            new.writestr(name, change(data) if "worksheets" in name else data)


class Exponent(float):
    """A number that the workbook stores in exponent form."""

    def __repr__(self):
        return f"{float(self):.3E}"


STORES = "store_code string, store string, opened_on date"


def _table_of_files(spark, folder, files):
    """Tables of raw workbooks and stores, from sheet rows by file name."""
    rows = []
    for i, (name, sheet) in enumerate(files.items()):
        path = os.path.join(folder, name)
        write_xlsx(path, {SHEET: [HEAD, *sheet]})
        with open(path, "rb") as fh:
            rows.append((i, name, fh.read()))
    tables = os.path.join(folder, "tables")
    spark.createDataFrame(rows, "file_id long, file_name string, content binary").write.parquet(f"{tables}/workbook_files.parquet")
    spark.createDataFrame([("2063", "Roma (2063)", None)], STORES).write.parquet(f"{tables}/stores.parquet")
    return tables


def test_amounts_typed_as_text_reject_their_file(spark, tmp_path):
    row = ["2024-01-05", 2063, 12.5, 0, 0, 0, 12.5]
    tables = _table_of_files(spark, str(tmp_path), {"number.xlsx": [row], "text.xlsx": [row[:2] + ["12.50"] + row[3:], ["2024-01-06", *row[1:]]]})
    assert [(r["ts"], r["sales"]) for r in load_workbook_files(spark, tables).collect()] == [(dt.datetime(2024, 1, 5), D("12.50"))]


def test_whole_numbers_are_plain_digits(spark, tmp_path):
    row = ["2024-01-05", Exponent(2063), Exponent(3e9), 0, 0, 0, 1, Exponent(1e15)]
    ledger = load_workbook_files(spark, _table_of_files(spark, str(tmp_path), {"a.xlsx": [row]})).collect()
    assert [(r["store"], r["sales"], r["extras"][0]["value"]) for r in ledger] == [("Roma (2063)", D("3000000000.00"), "1" + 15 * "0")]


def test_day_first_dates(spark, tmp_path):
    tables = _table_of_files(spark, str(tmp_path), {"a.xlsx": [["05/01/2024", 2063, 1, 0, 0, 0, 1]], "b.xlsx": [["25/01/2024", 2063, 1, 0, 0, 0, 1]]})
    month_first, day_first = ([r["ts"] for r in load_workbook_files(spark, tables, day_first=d).orderBy("ts").collect()] for d in (False, True))
    assert month_first == [dt.datetime(2024, 5, 1)]
    assert day_first == [dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 25)]
