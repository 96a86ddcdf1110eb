"""Shared DuckDB SQL fragments: the ledger and its building blocks.

Each fragment is a list of common table expressions; a query's SQL is
``WITH <fragments> SELECT ...`` over views named after the delivered tables.
"""

# Date cell parsed with the four accepted layouts; blank or unparsable gives NULL.
PARSED_ROWS_CTE = """
parsed_rows AS (
  SELECT t.*,
         try_strptime(trim(t.day_text), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y']) AS ts,
         (t.day_text IS NOT NULL AND trim(t.day_text) <> ''
          AND try_strptime(trim(t.day_text), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y']) IS NULL) AS bad_date
  FROM takings t
)"""

# Highest version of each .xlsx name.
CURRENT_FILES_CTE = """
current_files AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT d.*, row_number() OVER (PARTITION BY source_file ORDER BY version DESC, delivery_id DESC) AS rn
    FROM deliveries d WHERE ends_with(source_file, '.xlsx')
  ) WHERE rn = 1
)"""

# Rejection reason of every .xlsx delivery (NULL when the file is accepted).
FILE_VERDICTS_CTE = """
bad_files AS (
  SELECT delivery_id, count(*) AS bad_rows FROM parsed_rows WHERE bad_date GROUP BY delivery_id
),
file_verdicts AS (
  SELECT d.delivery_id, d.source_file, d.version,
    CASE WHEN d.decode_error IS NOT NULL THEN 'decode_error'
         WHEN NOT coalesce(list_contains(d.sheet_names, 'Dettaglio Giornaliero'), false) THEN 'missing_sheet'
         WHEN NOT (coalesce(list_contains(d.headers, 'Data'), false) AND coalesce(list_contains(d.headers, 'Negozio'), false)) THEN 'missing_column'
         WHEN b.bad_rows IS NOT NULL THEN 'bad_date' END AS reason
  FROM deliveries d LEFT JOIN bad_files b USING (delivery_id)
  WHERE ends_with(d.source_file, '.xlsx')
)"""

# Typed, labelled rows of current accepted files, before equal rows merge.
ACCEPTED_ROWS_CTE = """
accepted_rows AS (
  SELECT p.delivery_id, p.source_file, p.row_no, p.store_code,
         coalesce(s.store, p.store_code) AS store, p.ts,
         p.sales, p.refunds, p.gift_card, p.shopper, p.grand_total, p.extras
  FROM parsed_rows p
  JOIN current_files c USING (delivery_id)
  JOIN file_verdicts v USING (delivery_id)
  LEFT JOIN stores s ON p.store_code = s.store_code
  WHERE v.reason IS NULL
)"""

LEDGER_CTE = """
ledger AS (
  SELECT DISTINCT store, ts, sales, refunds, gift_card, shopper, grand_total, extras FROM accepted_rows
)"""

LEDGER_CTES = ",".join([PARSED_ROWS_CTE, CURRENT_FILES_CTE, FILE_VERDICTS_CTE, ACCEPTED_ROWS_CTE, LEDGER_CTE])


def with_ledger(select_sql: str) -> str:
    """``WITH <ledger ctes> <select_sql>``; extra CTEs may follow as ``, name AS (...)``."""
    return "WITH " + LEDGER_CTES + "\n" + select_sql
