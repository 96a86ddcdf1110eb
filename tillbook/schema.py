"""Names and types shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Sheet that holds the daily detail rows in every delivered workbook.
DETAIL_SHEET = "Dettaglio Giornaliero"
# File names that count as workbooks (the test is case-sensitive).
WORKBOOK_SUFFIX = ".xlsx"
# Header cells a workbook must carry: the business date and the store code.
REQUIRED_HEADERS = ("Data", "Negozio")

# Metrics compared between stores, in display order.
STORE_METRICS = ("sales", "refunds", "gift_card", "shopper")
# Metrics compared between periods, in display order.
PERIOD_METRICS = ("sales", "refunds", "gift_card", "shopper", "grand_total")

# Sheet headers of the metrics, as printed in the exported reports.
METRIC_HEADERS = {
    "sales": "Vendite (incl. shopper senza gift)",
    "refunds": "Resi",
    "gift_card": "Gift Card",
    "shopper": "Shopper",
    "grand_total": "Totali Generali (incl. resi, shopper, gift)",
}

AMOUNT = T.DecimalType(12, 2)
TOTAL = T.DecimalType(22, 2)
DIFF = T.DecimalType(23, 2)

EXTRAS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
)

LEDGER_COLUMNS = ("store", "ts", "sales", "refunds", "gift_card", "shopper", "grand_total", "extras")
RAW_ROW_COLUMNS = (
    "delivery_id", "source_file", "row_no", "day_text", "store_code",
    "sales", "refunds", "gift_card", "shopper", "grand_total", "extras",
)

LEDGER_SCHEMA = T.StructType([
    T.StructField("store", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("sales", AMOUNT),
    T.StructField("refunds", AMOUNT),
    T.StructField("gift_card", AMOUNT),
    T.StructField("shopper", AMOUNT),
    T.StructField("grand_total", AMOUNT),
    T.StructField("extras", EXTRAS),
])

NOTES_SCHEMA = T.StructType([
    T.StructField("store", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("note", T.StringType()),
])
