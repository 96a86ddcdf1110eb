"""Jobs that render reports and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import compare, reports
from tillbook.plans.common import ledger
from tillbook.plans import ledger_jobs as _ledger_jobs
from tillbook.plans.oracle_sql import with_ledger
from tillbook.session import work_path
from tillbook.sources.tables import tables


def store_report(spark: SparkSession, tables_dir: str, as_of=reports.DEFAULT_AS_OF) -> DataFrame:
    """Lines of the exported store comparison report of every selection."""
    t = tables(spark, tables_dir)
    comparison = compare.compare_stores(ledger(spark, tables_dir), t.store_selections)
    return reports.store_report(comparison, t.store_selections, as_of)


def period_report(spark: SparkSession, tables_dir: str, as_of=reports.DEFAULT_AS_OF) -> DataFrame:
    """Lines of the exported period comparison report of every complete request."""
    t = tables(spark, tables_dir)
    comparison = compare.compare_periods(ledger(spark, tables_dir), t.period_requests)
    return reports.period_report(comparison, t.period_requests, as_of)


def ledger_export_italian(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ledger as an Italian-formatted CSV export to a fresh folder; return the written rows."""
    export, path = reports.ledger_export_italian(ledger(spark, tables_dir)), work_path(spark, "export")
    reports.write_export(export, path)
    return reports.read_export(spark, path, export.columns)


# Italian amount and percent in DuckDB: Python-style formatting, then swap separators.
_AMT = "translate(format('{{:,.2f}}', CAST({0} AS DOUBLE)), ',.', '.,')"
_PCT = "replace(format('{{:.2f}}', {0}), '.', ',')"

STORE_REPORT_SQL = _ledger_jobs.COMPARE_STORES_SQL.replace("\nSELECT s.selection_id", "\n, cmp AS (SELECT s.selection_id", 1) + f""")
, slots AS (SELECT DISTINCT selection_id, slot, range_start, range_end FROM store_selections),
rk AS (SELECT *, row_number() OVER (PARTITION BY selection_id ORDER BY slot) AS r,
              count(*) OVER (PARTITION BY selection_id) AS n FROM slots),
hd AS (SELECT * FROM rk WHERE r = 1),
hdr(metric, position, header) AS (VALUES ('sales', 1, 'Vendite (incl. shopper senza gift)'), ('refunds', 2, 'Resi'),
                                         ('gift_card', 3, 'Gift Card'), ('shopper', 4, 'Shopper'))
SELECT selection_id, CAST(line_no AS INTEGER) AS line_no, text FROM (
  SELECT selection_id, 1 AS line_no, 'Confronto tra Negozi' AS text FROM hd
  UNION ALL SELECT selection_id, 2, 'Periodo: ' || strftime(range_start, '%d/%m/%Y') || ' - ' || strftime(range_end, '%d/%m/%Y') FROM hd
  UNION ALL SELECT selection_id, 3, 'Data esportazione: 09/01/2027 08:00' FROM hd
  UNION ALL SELECT hd.selection_id, 3 + (hdr.position - 1) * (1 + hd.n) + 1, hdr.header FROM hd, hdr
  UNION ALL SELECT c.selection_id, 3 + (c.position - 1) * (1 + rk.n) + 1 + rk.r,
                   c.store || ': ' || {_AMT.format('c.total')} || ' EUR'
            FROM cmp c JOIN rk USING (selection_id, slot))"""

PERIOD_REPORT_SQL = _ledger_jobs.COMPARE_PERIODS_SQL.replace("\nSELECT request_id, store, metric", "\n, cmp AS (SELECT request_id, store, metric", 1) + f""")
, hdr(metric, header) AS (VALUES ('sales', 'Vendite (incl. shopper senza gift)'), ('refunds', 'Resi'), ('gift_card', 'Gift Card'),
                                 ('shopper', 'Shopper'), ('grand_total', 'Totali Generali (incl. resi, shopper, gift)'))
SELECT request_id, CAST(line_no AS INTEGER) AS line_no, text FROM (
  SELECT request_id, 1 AS line_no, 'Confronto tra Periodi - ' || store AS text FROM req
  UNION ALL SELECT request_id, 2, 'Periodo 1: ' || strftime(p1_start, '%d/%m/%Y') || ' - ' || strftime(p1_end, '%d/%m/%Y') FROM req
  UNION ALL SELECT request_id, 3, 'Periodo 2: ' || strftime(p2_start, '%d/%m/%Y') || ' - ' || strftime(p2_end, '%d/%m/%Y') FROM req
  UNION ALL SELECT request_id, 4, 'Data esportazione: 09/01/2027 08:00' FROM req
  UNION ALL SELECT request_id, 4 + (position - 1) * 4 + 1, header FROM cmp JOIN hdr USING (metric)
  UNION ALL SELECT request_id, 4 + (position - 1) * 4 + 2, 'Periodo 1: ' || {_AMT.format('p1_total')} || ' EUR' FROM cmp
  UNION ALL SELECT request_id, 4 + (position - 1) * 4 + 3, 'Periodo 2: ' || {_AMT.format('p2_total')} || ' EUR' FROM cmp
  UNION ALL SELECT request_id, 4 + (position - 1) * 4 + 4,
                   'Differenza: ' || {_AMT.format('diff')} || ' EUR (' || {_PCT.format('pct')} || '%)' FROM cmp)"""

LEDGER_EXPORT_ITALIAN_SQL = with_ledger(f"""
SELECT coalesce(strftime(ts, '%d/%m/%Y'), '') AS data, coalesce(store, '') AS negozio,
       coalesce({_AMT.format('sales')}, '') AS vendite, coalesce({_AMT.format('refunds')}, '') AS resi,
       coalesce({_AMT.format('gift_card')}, '') AS gift_card, coalesce({_AMT.format('shopper')}, '') AS shopper,
       coalesce({_AMT.format('grand_total')}, '') AS totali_generali
FROM ledger""")
