"""Jobs about delivered files and the quality of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import deliveries as dl
from tillbook.operators import history, quality, recovery, store_codes
from tillbook.plans.audit_jobs import AUDIT_CTES
from tillbook.plans.common import accepted_rows, ledger
from tillbook.plans.oracle_sql import PARSED_ROWS_CTE, with_ledger
from tillbook.session import work_path
from tillbook.sources.tables import tables


def delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between the last business day in each delivered file and its arrival."""
    t = tables(spark, tables_dir)
    return dl.delivery_latency(t.takings, t.deliveries)


DELIVERY_LATENCY_SQL = "WITH " + PARSED_ROWS_CTE + """
SELECT p.delivery_id, d.source_file, d.version, count(*) AS rows,
       CAST(min(p.ts) AS DATE) AS first_day, CAST(max(p.ts) AS DATE) AS last_day,
       CAST(CAST(d.delivered_at AS DATE) - CAST(max(p.ts) AS DATE) AS INTEGER) AS lag_days
FROM parsed_rows p JOIN deliveries d USING (delivery_id)
GROUP BY p.delivery_id, d.source_file, d.version, d.delivered_at HAVING max(p.ts) IS NOT NULL"""


def late_rows_by_month(spark: SparkSession, tables_dir: str, threshold: int = 45) -> DataFrame:
    """Accepted rows per business month, how many arrived late and the latest arrival."""
    t = tables(spark, tables_dir)
    return dl.late_rows_by_month(accepted_rows(spark, tables_dir), t.deliveries, threshold)


LATE_ROWS_BY_MONTH_SQL = with_ledger("""
, a AS (SELECT CAST(r.ts AS DATE) AS day, CAST(d.delivered_at AS DATE) - CAST(r.ts AS DATE) AS late
        FROM accepted_rows r JOIN deliveries d USING (delivery_id) WHERE r.ts IS NOT NULL)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS rows, count(*) FILTER (WHERE late > 45) AS late_rows,
       CAST(max(late) AS INTEGER) AS max_lateness FROM a GROUP BY ALL""")


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows added and removed by the latest version of every redelivered workbook."""
    t = tables(spark, tables_dir)
    return dl.redelivery_changes(t.takings, t.deliveries)


REDELIVERY_CHANGES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY version DESC, delivery_id DESC) AS vr,
         count(*) OVER (PARTITION BY source_file) AS n
  FROM deliveries WHERE ends_with(source_file, '.xlsx')),
pair AS (SELECT * FROM ranked WHERE n >= 2 AND vr <= 2),
cnt AS (
  SELECT p.source_file, t.day_text, t.store_code, t.sales, t.refunds, t.gift_card, t.shopper, t.grand_total, t.extras,
         count(*) FILTER (WHERE p.vr = 1) AS new_n, count(*) FILTER (WHERE p.vr = 2) AS old_n
  FROM takings t JOIN pair p USING (delivery_id) GROUP BY ALL),
diff AS (
  SELECT source_file, sum(greatest(new_n - old_n, 0)) AS added, sum(greatest(old_n - new_n, 0)) AS removed,
         sum(new_n) AS rows, sum(old_n) AS prev_rows FROM cnt GROUP BY source_file)
SELECT v.source_file, v.prev_version, v.version, CAST(coalesce(d.prev_rows, 0) AS BIGINT) AS prev_rows,
       CAST(coalesce(d.rows, 0) AS BIGINT) AS rows, CAST(coalesce(d.added, 0) AS BIGINT) AS added,
       CAST(coalesce(d.removed, 0) AS BIGINT) AS removed
FROM (SELECT source_file, max(version) FILTER (WHERE vr = 1) AS version, max(version) FILTER (WHERE vr = 2) AS prev_version
      FROM pair GROUP BY source_file) v LEFT JOIN diff d USING (source_file)"""


def ledger_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row that each delivery added to or took from the ledger, written as a table for other systems to follow."""
    t = tables(spark, tables_dir)
    path = work_path(spark, "ledger_changes")
    history.change_feed(history.rows_with_spans(t.takings, t.deliveries, t.stores)).write.parquet(path)
    return spark.read.parquet(path)


def month_close_restatement(spark: SparkSession, tables_dir: str, close_day: int = 15) -> DataFrame:
    """Monthly sales per store as known when the month closed, and what later deliveries made of them."""
    t = tables(spark, tables_dir)
    return history.month_close_restatement(history.rows_with_spans(t.takings, t.deliveries, t.stores), close_day)


MONTH_CLOSE_RESTATEMENT_SQL = with_ledger("""
, months AS (SELECT DISTINCT date_trunc('month', ts) AS month FROM parsed_rows WHERE ts IS NOT NULL),
known AS (
  SELECT month, delivery_id FROM months JOIN deliveries ON delivered_at < month + INTERVAL 1 MONTH + INTERVAL 14 DAY
  WHERE ends_with(source_file, '.xlsx')
  QUALIFY row_number() OVER (PARTITION BY month, source_file ORDER BY version DESC, delivery_id DESC) = 1),
closed AS (
  SELECT DISTINCT coalesce(s.store, p.store_code) AS store, p.ts, p.sales, p.refunds, p.gift_card, p.shopper, p.grand_total, p.extras
  FROM parsed_rows p JOIN known k ON p.delivery_id = k.delivery_id AND date_trunc('month', p.ts) = k.month
  JOIN file_verdicts v ON p.delivery_id = v.delivery_id AND v.reason IS NULL LEFT JOIN stores s ON p.store_code = s.store_code),
both_ledgers AS (SELECT store, ts, sales, true AS closed FROM closed UNION ALL SELECT store, ts, sales, false FROM ledger)
SELECT store, CAST(date_trunc('month', ts) AS DATE) AS month,
       count(*) FILTER (WHERE closed) AS closed_rows, count(*) FILTER (WHERE NOT closed) AS current_rows,
       CAST(coalesce(sum(sales) FILTER (WHERE closed), 0) AS DECIMAL(22,2)) AS closed_sales,
       CAST(coalesce(sum(sales) FILTER (WHERE NOT closed), 0) AS DECIMAL(22,2)) AS current_sales,
       CAST(coalesce(sum(sales) FILTER (WHERE NOT closed), 0) - coalesce(sum(sales) FILTER (WHERE closed), 0) AS DECIMAL(23,2)) AS restatement
FROM both_ledgers WHERE store IS NOT NULL AND ts IS NOT NULL GROUP BY ALL""")


def superseded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows hidden because a newer version of their file was delivered."""
    t = tables(spark, tables_dir)
    return dl.superseded_rows(t.takings, t.deliveries)


SUPERSEDED_ROWS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY version DESC, delivery_id DESC) AS vr
  FROM deliveries WHERE ends_with(source_file, '.xlsx')),
per AS (SELECT delivery_id, count(*) AS n FROM takings GROUP BY delivery_id)
SELECT source_file, count(*) AS versions, max(version) AS current_version,
       CAST(coalesce(sum(n) FILTER (WHERE vr > 1), 0) AS BIGINT) AS superseded_rows
FROM ranked LEFT JOIN per USING (delivery_id) GROUP BY source_file HAVING count(*) >= 2"""


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that occur more than once among the accepted current files."""
    return dl.duplicate_row_report(accepted_rows(spark, tables_dir))


DUPLICATE_ROW_REPORT_SQL = with_ledger("""
SELECT store, ts, sales, count(*) AS copies, count(DISTINCT source_file) AS files
FROM accepted_rows GROUP BY store, ts, sales, refunds, gift_card, shopper, grand_total, extras HAVING count(*) >= 2""")


def overlapping_file_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted workbooks grouped by shared identical rows (connected components)."""
    return dl.overlapping_file_groups(accepted_rows(spark, tables_dir))


OVERLAPPING_FILE_GROUPS_SQL = with_ledger("""
, pairs AS (SELECT DISTINCT delivery_id, store, ts, sales, refunds, gift_card, shopper, grand_total, extras FROM accepted_rows),
links AS (
  SELECT DISTINCT a.delivery_id AS a, b.delivery_id AS b FROM pairs a JOIN pairs b
    ON a.store IS NOT DISTINCT FROM b.store AND a.ts IS NOT DISTINCT FROM b.ts
   AND a.sales IS NOT DISTINCT FROM b.sales AND a.refunds IS NOT DISTINCT FROM b.refunds
   AND a.gift_card IS NOT DISTINCT FROM b.gift_card AND a.shopper IS NOT DISTINCT FROM b.shopper
   AND a.grand_total IS NOT DISTINCT FROM b.grand_total AND a.extras IS NOT DISTINCT FROM b.extras
  WHERE a.delivery_id <> b.delivery_id),
reach AS (
  SELECT * FROM (WITH RECURSIVE r(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM r JOIN links l ON r.b = l.a)
                 SELECT * FROM r)),
grp AS (SELECT a AS delivery_id, least(a, min(b)) AS group_id FROM reach GROUP BY a),
names AS (SELECT DISTINCT delivery_id, source_file FROM accepted_rows)
SELECT g.delivery_id, n.source_file, g.group_id, count(*) OVER (PARTITION BY g.group_id) AS files
FROM grp g JOIN names n USING (delivery_id)""")


def grand_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose grand total is not sales + refunds + gift cards."""
    return quality.grand_total_reconciliation(ledger(spark, tables_dir))


GRAND_TOTAL_RECONCILIATION_SQL = with_ledger("""
SELECT store, ts, grand_total, sales + refunds + gift_card AS expected, grand_total - (sales + refunds + gift_card) AS difference
FROM ledger WHERE sales IS NOT NULL AND refunds IS NOT NULL AND gift_card IS NOT NULL AND grand_total IS NOT NULL
  AND grand_total <> sales + refunds + gift_card""")


def unknown_store_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger store values that match no known store."""
    return quality.unknown_store_codes(ledger(spark, tables_dir), tables(spark, tables_dir).stores)


UNKNOWN_STORE_CODES_SQL = with_ledger("""
SELECT store, count(*) AS rows, CAST(min(ts) AS DATE) AS first_day, CAST(max(ts) AS DATE) AS last_day,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(22,2)) AS sales
FROM ledger WHERE store IS NOT NULL AND store NOT IN (SELECT store FROM stores) GROUP BY store""")


def stores_without_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed stores without any ledger row."""
    return quality.stores_without_rows(tables(spark, tables_dir).stores, ledger(spark, tables_dir))


STORES_WITHOUT_ROWS_SQL = with_ledger("""
SELECT store_code, store, opened_on FROM stores s
WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.store = s.store)""")


def rows_before_opening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows dated before their store opened."""
    return quality.rows_before_opening(ledger(spark, tables_dir), tables(spark, tables_dir).stores)


ROWS_BEFORE_OPENING_SQL = with_ledger("""
SELECT l.store, s.opened_on, count(*) AS rows, CAST(min(l.ts) AS DATE) AS first_day,
       CAST(coalesce(sum(l.sales), 0) AS DECIMAL(22,2)) AS sales
FROM ledger l JOIN stores s ON l.store = s.store
WHERE s.opened_on IS NOT NULL AND CAST(l.ts AS DATE) < s.opened_on GROUP BY l.store, s.opened_on""")


def blank_date_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undated ledger rows per store."""
    return quality.blank_date_rows(ledger(spark, tables_dir))


BLANK_DATE_ROWS_SQL = with_ledger("""
SELECT store, count(*) AS rows, CAST(coalesce(sum(sales), 0) AS DECIMAL(22,2)) AS sales FROM ledger WHERE ts IS NULL GROUP BY store""")


def first_row_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each store's opening to its first reported day."""
    return quality.first_row_lag(ledger(spark, tables_dir), tables(spark, tables_dir).stores)


FIRST_ROW_LAG_SQL = with_ledger("""
SELECT l.store, s.opened_on, CAST(min(l.ts) AS DATE) AS first_day, CAST(CAST(min(l.ts) AS DATE) - s.opened_on AS INTEGER) AS lag_days
FROM ledger l JOIN stores s ON l.store = s.store
WHERE s.opened_on IS NOT NULL AND l.ts IS NOT NULL GROUP BY l.store, s.opened_on""")


def silent_stores(spark: SparkSession, tables_dir: str, as_of: str = "2026-12-31", days: int = 30) -> DataFrame:
    """Stores that stopped reporting before the cut-off."""
    return quality.silent_stores(tables(spark, tables_dir).stores, ledger(spark, tables_dir), as_of, days)


SILENT_STORES_SQL = with_ledger("""
, last AS (SELECT store, CAST(max(ts) AS DATE) AS last_day FROM ledger WHERE store IS NOT NULL AND ts IS NOT NULL GROUP BY store)
SELECT store, last_day, CAST(DATE '2026-12-31' - last_day AS INTEGER) AS silent_days FROM last
WHERE store IN (SELECT store FROM stores) AND last_day < DATE '2026-12-31' - 30""")


def same_day_multi_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store days reported by more than one ledger row."""
    return quality.same_day_multi_rows(ledger(spark, tables_dir))


SAME_DAY_MULTI_ROWS_SQL = with_ledger("""
SELECT store, CAST(ts AS DATE) AS day, count(*) AS rows, CAST(coalesce(sum(sales), 0) AS DECIMAL(22,2)) AS sales
FROM ledger WHERE store IS NOT NULL AND ts IS NOT NULL GROUP BY ALL HAVING count(*) >= 2""")


def trace_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every missing day with the delivery that still holds its takings, if any does."""
    t = tables(spark, tables_dir)
    return recovery.trace_missing_days(t.takings, t.deliveries, t.stores)


TRACE_MISSING_DAYS_SQL = with_ledger(AUDIT_CTES + """
, held AS (
  SELECT DISTINCT p.delivery_id, coalesce(s.store, p.store_code) AS store, CAST(p.ts AS DATE) AS day, p.ts, p.sales, p.refunds, p.gift_card, p.shopper, p.grand_total, p.extras
  FROM parsed_rows p LEFT JOIN stores s ON p.store_code = s.store_code),
found AS (
  SELECT h.store, h.day, delivery_id, d.source_file, v.reason AS verdict, CAST(coalesce(sum(h.sales), 0) AS DECIMAL(22,2)) AS sales
  FROM held h JOIN gaps USING (store, day) JOIN deliveries d USING (delivery_id) LEFT JOIN file_verdicts v USING (delivery_id)
  GROUP BY h.store, h.day, delivery_id, d.source_file, v.reason, d.delivered_at
  QUALIFY row_number() OVER (PARTITION BY h.store, h.day ORDER BY d.delivered_at DESC, delivery_id DESC) = 1)
SELECT g.store, g.day,
       CASE WHEN delivery_id IS NULL THEN 'no_data' WHEN NOT ends_with(source_file, '.xlsx') THEN 'ignored_name'
            WHEN verdict IS NOT NULL THEN 'rejected' ELSE 'superseded' END AS reason, delivery_id, sales
FROM gaps g LEFT JOIN found f ON g.store = f.store AND g.day = f.day""")


def suggest_store_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores whose code is one typing error away from an unknown code of the ledger."""
    return store_codes.suggest_store_codes(ledger(spark, tables_dir), tables(spark, tables_dir).stores)


SUGGEST_STORE_CODES_SQL = with_ledger(AUDIT_CTES + """
, unknown AS (SELECT DISTINCT store AS code FROM ledger WHERE store IS NOT NULL AND store NOT IN (SELECT store FROM stores)),
pairs AS (SELECT code, s.store_code, s.store FROM unknown JOIN stores s ON damerau_levenshtein(code, s.store_code) = 1)
SELECT code AS unknown_code, store_code, p.store, count(u.day) AS days, count(g.day) AS gap_days, count(r.day) AS shared_days
FROM pairs p LEFT JOIN reported u ON u.store = code
LEFT JOIN gaps g ON g.store = p.store AND g.day = u.day LEFT JOIN reported r ON r.store = p.store AND r.day = u.day
GROUP BY ALL""")
