"""Jobs that load delivered files: scan, quarantine, replace, type, label and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import ingest
from tillbook.plans.oracle_sql import (
    CURRENT_FILES_CTE, FILE_VERDICTS_CTE, LEDGER_CTES, PARSED_ROWS_CTE,
)
from tillbook.session import work_path
from tillbook.sources.ledger_store import write_ledger, write_quarantine
from tillbook.sources.tables import tables
from tillbook.sources.workbooks import workbook_tables


def scan_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every openable ``.xlsx`` delivery with its detail sheet, every version."""
    t = tables(spark, tables_dir)
    return ingest.scan_workbooks(t.takings, t.deliveries)


SCAN_WORKBOOKS_SQL = """
SELECT t.delivery_id, t.source_file, t.row_no, t.day_text, t.store_code, t.sales, t.refunds,
       t.gift_card, t.shopper, t.grand_total, t.extras, d.version
FROM takings t JOIN deliveries d USING (delivery_id)
WHERE ends_with(d.source_file, '.xlsx') AND d.decode_error IS NULL
  AND coalesce(list_contains(d.sheet_names, 'Dettaglio Giornaliero'), false)
"""


def quarantine_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks rejected as a whole, with the first reason that applies."""
    t = tables(spark, tables_dir)
    return ingest.quarantine_files(t.takings, t.deliveries)


QUARANTINE_FILES_SQL = (
    "WITH " + ",".join([PARSED_ROWS_CTE, FILE_VERDICTS_CTE])
    + "\nSELECT delivery_id, source_file, version, reason FROM file_verdicts WHERE reason IS NOT NULL"
)


def replace_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the latest delivered version of each workbook name."""
    t = tables(spark, tables_dir)
    return ingest.replace_by_file(t.takings, t.deliveries)


REPLACE_BY_FILE_SQL = (
    "WITH " + CURRENT_FILES_CTE
    + """
SELECT t.delivery_id, t.source_file, t.row_no, t.day_text, t.store_code, t.sales, t.refunds,
       t.gift_card, t.shopper, t.grand_total, t.extras
FROM takings t JOIN current_files c USING (delivery_id)"""
)


def type_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed takings rows with the error that would reject their file."""
    t = tables(spark, tables_dir)
    return ingest.type_rows(t.takings, t.deliveries)


TYPE_ROWS_SQL = (
    "WITH " + PARSED_ROWS_CTE
    + """
SELECT p.delivery_id, p.row_no, p.ts, p.store_code, p.sales, p.refunds, p.gift_card, p.shopper, p.grand_total,
       CASE WHEN NOT (coalesce(list_contains(d.headers, 'Data'), false) AND coalesce(list_contains(d.headers, 'Negozio'), false))
            THEN 'missing_column'
            WHEN p.bad_date THEN 'bad_date' END AS error
FROM parsed_rows p LEFT JOIN deliveries d USING (delivery_id)"""
)


def label_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store labels for raw rows; unknown codes kept as they are."""
    t = tables(spark, tables_dir)
    return ingest.label_stores(t.takings, t.stores).select("delivery_id", "row_no", "store_code", "store", "known")


LABEL_STORES_SQL = """
SELECT t.delivery_id, t.row_no, t.store_code, coalesce(s.store, t.store_code) AS store, s.store_code IS NOT NULL AS known
FROM takings t LEFT JOIN stores s ON t.store_code = s.store_code
"""


def build_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the ledger, write it and the quarantine report as tables, return the stored ledger."""
    t = tables(spark, tables_dir)
    return _store_ledger(t.takings, t.deliveries, t.stores)


def _store_ledger(takings: DataFrame, deliveries: DataFrame, stores: DataFrame, day_first: bool = False) -> DataFrame:
    ledger = ingest.build_ledger(takings, deliveries, stores, day_first)
    rejects = ingest.quarantine_files(takings, deliveries, day_first)
    out = work_path(takings.sparkSession, "ledger")
    write_quarantine(rejects, out + "/quarantine")
    return write_ledger(ledger, out + "/ledger")


BUILD_LEDGER_SQL = (
    "WITH " + LEDGER_CTES
    + "\nSELECT store, ts, sales, refunds, gift_card, shopper, grand_total, extras FROM ledger"
)


def load_workbook_files(spark: SparkSession, tables_dir: str, day_first: bool = False) -> DataFrame:
    """Decode raw workbook files into a stored ledger; bad files are reported in the quarantine table beside it.

    Every file counts, also where names repeat, so its id becomes part of its name.
    ``day_first`` reads text dates with slashes as dd/MM/yyyy.
    """
    raw = spark.read.parquet(f"{tables_dir}/workbook_files.parquet")
    files = raw.select(
        F.col("file_id").alias("delivery_id"),
        F.concat_ws("/", "file_id", "file_name").alias("source_file"),
        F.lit(1).cast("long").alias("version"),
        F.lit(None).cast("timestamp").alias("delivered_at"),
        F.octet_length("content").cast("long").alias("size_bytes"),
        "content",
    )
    takings, deliveries = workbook_tables(files)
    return _store_ledger(takings, deliveries, tables(spark, tables_dir).stores, day_first)
