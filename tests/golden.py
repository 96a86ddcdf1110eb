"""A small hand-worked set of delivered tables, written as Parquet to a scratch folder.

Amounts and notes are made up for the tests; store names, codes and opening dates come from `FIXTURES.md`.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tillbook.schema import AMOUNT, EXTRAS

TAKINGS = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("day_text", T.StringType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("sales", AMOUNT),
    T.StructField("refunds", AMOUNT),
    T.StructField("gift_card", AMOUNT),
    T.StructField("shopper", AMOUNT),
    T.StructField("grand_total", AMOUNT),
    T.StructField("extras", EXTRAS),
])
DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("sheet_names", T.ArrayType(T.StringType())),
    T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("decode_error", T.StringType()),
])
STORES = "store_code string, store string, opened_on date"
RULES = ("rule_id int, holiday string, month int, day_of_month int, easter_offset int, "
         "first_year int, last_year int")
NOTES = "store string, day date, note string"
EDITS = "edit_id long, store string, day date, note string, edited_at timestamp_ntz"
REQUESTS = ("request_id long, store string, p1_start date, p1_end date, p2_start date, p2_end date, "
            "requested_at timestamp_ntz")
SELECTIONS = "selection_id long, slot int, store string, range_start date, range_end date"

SHEET = ["Dettaglio Giornaliero"]
HEADERS = ["Data", "Negozio", "Vendite (incl. shopper senza gift)", "Resi", "Gift Card", "Shopper",
           "Totali Generali (incl. resi, shopper, gift)"]

# Italian national holidays: fixed days, and Easter Sunday / Monday as offsets from Easter.
HOLIDAY_RULES = [
    (1, "Capodanno", 1, 1, None, None, None),
    (2, "Epifania", 1, 6, None, None, None),
    (3, "Pasqua", None, None, 0, None, None),
    (4, "Lunedì dell'Angelo", None, None, 1, None, None),
    (5, "Festa della Liberazione", 4, 25, None, None, None),
    (6, "Festa dei Lavoratori", 5, 1, None, None, None),
    (7, "Festa della Repubblica", 6, 2, None, None, None),
    (8, "Ferragosto", 8, 15, None, None, None),
    (9, "Ognissanti", 11, 1, None, None, None),
    (10, "Immacolata Concezione", 12, 8, None, None, None),
    (11, "Natale", 12, 25, None, None, None),
    (12, "Santo Stefano", 12, 26, None, None, None),
]

ARICCIA = "Ariccia (2254)"
VELLETRI = "Velletri (2063)"


def _row(delivery, name, row_no, day, code, s, r, g, b, t, extras=()):
    amt = [None if v is None else D(str(v)).quantize(D("0.01")) for v in (s, r, g, b, t)]
    return (delivery, name, row_no, day, code, *amt, [{"key": k, "value": v} for k, v in extras])


def golden_rows():
    return [
        _row(1, "a.xlsx", 2, "2023-12-23", "2254", 1000.50, -20, 0, 2, 980.50),
        _row(1, "a.xlsx", 3, "2023-12-24", "2254", 234.06, None, 0, 1, 234.06),
        _row(1, "a.xlsx", 4, "2022-06-21", "2063", 10, 0, 0, 0, 10),
        _row(1, "a.xlsx", 5, "2022-06-23", "2063", 90, 0, 5, 1, 95),
        _row(2, "b.xlsx", 2, "12/24/2023", "2254", 234.06, None, 0, 1, 234.06),
        _row(2, "b.xlsx", 3, "2023-12-28", "2254", 500, -10, 50, 1, 540),
        _row(2, "b.xlsx", 4, "2023-12-28", "2254", 100, 0, 0, 2, 100),
        _row(2, "b.xlsx", 5, "2023-12-29 10:00:00", "2254", 7, 0, 0, 0, 7),
        _row(2, "b.xlsx", 6, "2023-12-23", "9999", 1, 0, 0, 0, 1),
        _row(2, "b.xlsx", 7, None, "2254", 3, 0, 0, 0, 3),
        _row(3, "c.xlsx", 2, "2023-12-27", "2254", 40, 0, 0, 0, 40),
        _row(3, "c.xlsx", 3, "not a date", "2254", 1, 0, 0, 0, 1),
    ]


def golden_deliveries():
    at = dt.datetime(2024, 1, 2, 9, 0)
    return [
        (1, "a.xlsx", 1, at, 1000, SHEET, HEADERS, None),
        (2, "b.xlsx", 1, at + dt.timedelta(hours=1), 1000, SHEET, HEADERS, None),
        (3, "c.xlsx", 1, at + dt.timedelta(hours=2), 1000, SHEET, HEADERS, None),
    ]


def write_tables(spark: SparkSession, rows=None, deliveries=None, stores=None, notes=None, edits=None,
                 requests=None, selections=None) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stores = stores if stores is not None else [
        ("2063", VELLETRI, dt.date(2022, 6, 22)),
        ("2254", ARICCIA, dt.date(2023, 12, 23)),
        ("2339", "Terracina (2339)", dt.date(2025, 5, 18)),
    ]
    notes = notes if notes is not None else [
        (ARICCIA, dt.date(2023, 12, 27), "stocktake"),
        (ARICCIA, dt.date(2023, 12, 24), "stale"),
    ]
    edits = edits if edits is not None else []
    requests = requests if requests is not None else [
        (1, ARICCIA, dt.date(2023, 12, 23), dt.date(2023, 12, 24), dt.date(2023, 12, 28), dt.date(2023, 12, 29),
         dt.datetime(2024, 1, 5, 8, 0)),
    ]
    selections = selections if selections is not None else [
        (1, 1, ARICCIA, dt.date(2022, 6, 21), dt.date(2023, 12, 29)),
        (1, 2, VELLETRI, dt.date(2022, 6, 21), dt.date(2023, 12, 29)),
        (1, 3, "9999", dt.date(2022, 6, 21), dt.date(2023, 12, 29)),
    ]
    frames = {
        "takings": spark.createDataFrame(rows if rows is not None else golden_rows(), TAKINGS),
        "deliveries": spark.createDataFrame(deliveries if deliveries is not None else golden_deliveries(), DELIVERIES),
        "stores": spark.createDataFrame(stores, STORES),
        "holiday_rules": spark.createDataFrame(HOLIDAY_RULES, RULES),
        "gap_notes": spark.createDataFrame(notes, NOTES),
        "note_edits": spark.createDataFrame(edits, EDITS),
        "period_requests": spark.createDataFrame(requests, REQUESTS),
        "store_selections": spark.createDataFrame(selections, SELECTIONS),
    }
    for name, df in frames.items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
