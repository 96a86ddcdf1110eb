"""Jobs over the ledger: slices, summaries, totals and comparisons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import compare, ledger_views, retyped, sales_change, totals
from tillbook.operators.holidays import holiday_calendar as build_calendar
from tillbook.plans.common import accepted_rows, ledger
from tillbook.plans.oracle_sql import with_ledger
from tillbook.schema import LEDGER_COLUMNS
from tillbook.sources.tables import tables

# ---------------------------------------------------------------- slices

DEFAULT_STORE = "Emporio Rete Online (3001)"


def filter_store(spark: SparkSession, tables_dir: str, store: str | None = DEFAULT_STORE) -> DataFrame:
    """Ledger rows of one store (``None`` keeps all)."""
    return ledger_views.filter_store(ledger(spark, tables_dir), store)


FILTER_STORE_SQL = with_ledger(
    "SELECT * FROM ledger WHERE store = 'Emporio Rete Online (3001)'"
)


def filter_dates(spark: SparkSession, tables_dir: str, start: str = "2024-01-01", end: str = "2024-03-31") -> DataFrame:
    """Ledger rows inside a closed range of midnights."""
    return ledger_views.filter_dates(ledger(spark, tables_dir), start, end)


FILTER_DATES_SQL = with_ledger(
    "SELECT * FROM ledger WHERE ts >= TIMESTAMP '2024-01-01 00:00:00' AND ts <= TIMESTAMP '2024-03-31 00:00:00'"
)


def slice_store_period(
    spark: SparkSession, tables_dir: str, store: str = DEFAULT_STORE, start: str = "2025-06-01", end: str = "2025-06-30"
) -> DataFrame:
    """Ledger rows of one store inside one closed range of midnights."""
    return ledger_views.slice_store_period(ledger(spark, tables_dir), store, start, end)


SLICE_STORE_PERIOD_SQL = with_ledger(
    "SELECT * FROM ledger WHERE store = 'Emporio Rete Online (3001)'"
    " AND ts >= TIMESTAMP '2025-06-01 00:00:00' AND ts <= TIMESTAMP '2025-06-30 00:00:00'"
)


def select_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger in long form, one row per row and metric."""
    return ledger_views.select_metrics(ledger(spark, tables_dir))


SELECT_METRICS_SQL = with_ledger("""
SELECT store, ts, 'sales' AS metric, 1 AS position, sales AS amount FROM ledger
UNION ALL SELECT store, ts, 'refunds', 2, refunds FROM ledger
UNION ALL SELECT store, ts, 'gift_card', 3, gift_card FROM ledger
UNION ALL SELECT store, ts, 'shopper', 4, shopper FROM ledger
UNION ALL SELECT store, ts, 'grand_total', 5, grand_total FROM ledger""")


def reported_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (store, day) with at least one ledger row."""
    return ledger_views.reported_days(ledger(spark, tables_dir))


REPORTED_DAYS_SQL = with_ledger(
    "SELECT DISTINCT store, CAST(ts AS DATE) AS day FROM ledger WHERE store IS NOT NULL AND ts IS NOT NULL"
)


def last_reported_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest reported day of each store."""
    return ledger_views.last_reported_day(ledger(spark, tables_dir))


LAST_REPORTED_DAY_SQL = with_ledger(
    "SELECT store, CAST(max(ts) AS DATE) AS last_day FROM ledger WHERE store IS NOT NULL AND ts IS NOT NULL GROUP BY store"
)


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest ts in the ledger: the default comparison range."""
    return ledger_views.date_bounds(ledger(spark, tables_dir))


DATE_BOUNDS_SQL = with_ledger("SELECT min(ts) AS min_ts, max(ts) AS max_ts FROM ledger")


def list_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ledger stores in order of first appearance by file name and row number."""
    return ledger_views.list_stores(accepted_rows(spark, tables_dir))


LIST_STORES_SQL = with_ledger("""
SELECT store, first_file, first_row_no,
       CAST(row_number() OVER (ORDER BY first_file, first_row_no) AS INTEGER) AS position
FROM (SELECT store, min((source_file, row_no)) AS f, f[1] AS first_file, f[2] AS first_row_no
      FROM accepted_rows GROUP BY store)""")


def default_stores(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Default stores of a three-slot comparison; spare slots repeat the first store."""
    return ledger_views.default_stores(ledger_views.list_stores(accepted_rows(spark, tables_dir)), n)


DEFAULT_STORES_SQL = with_ledger("""
, firsts AS (SELECT store, min((source_file, row_no)) AS f FROM accepted_rows WHERE store IS NOT NULL GROUP BY store),
ranked AS (SELECT store, row_number() OVER (ORDER BY f) AS k FROM firsts)
SELECT CAST(s.slot AS INTEGER) AS slot, coalesce(r.store, (SELECT store FROM ranked WHERE k = 1)) AS store
FROM range(1, 4) s(slot) LEFT JOIN ranked r ON r.k = s.slot
WHERE EXISTS (SELECT 1 FROM ranked)""")

# ---------------------------------------------------------------- totals

_SUMS = ", ".join(
    f"CAST(coalesce(sum({m}), 0) AS DECIMAL(22,2)) AS {m}"
    for m in ("sales", "refunds", "gift_card", "shopper", "grand_total")
)
_DATED = "(SELECT *, CAST(ts AS DATE) AS day FROM ledger WHERE store IS NOT NULL AND ts IS NOT NULL)"


def daily_store_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metric totalled per store and business day."""
    return totals.daily_totals(ledger(spark, tables_dir))


DAILY_STORE_TOTALS_SQL = with_ledger(
    f"SELECT store, day, count(*) AS rows, {_SUMS} FROM {_DATED} GROUP BY store, day"
)


def monthly_store_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metric totalled per store and calendar month, with rows and distinct days."""
    return totals.monthly_totals(ledger(spark, tables_dir))


MONTHLY_STORE_TOTALS_SQL = with_ledger(
    f"SELECT store, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS rows, count(DISTINCT day) AS days, {_SUMS}"
    f" FROM {_DATED} GROUP BY ALL"
)


def rolling_7day_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day sales of each store on each reported day."""
    return totals.rolling_sales(ledger(spark, tables_dir), 7)


ROLLING_7DAY_SALES_SQL = with_ledger(f"""
, daily AS (SELECT store, day, coalesce(sum(sales), 0) AS sales FROM {_DATED} GROUP BY store, day)
SELECT a.store, a.day, CAST(sum(b.sales) AS DECIMAL(22,2)) AS sales_7d, CAST(count(*) AS INTEGER) AS days_7d
FROM daily a JOIN daily b ON a.store = b.store AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.store, a.day""")


def cumulative_sales_ytd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date sales of each store on each reported day."""
    return totals.year_to_date_sales(ledger(spark, tables_dir))


CUMULATIVE_SALES_YTD_SQL = with_ledger(f"""
, daily AS (SELECT store, day, coalesce(sum(sales), 0) AS sales FROM {_DATED} GROUP BY store, day)
SELECT a.store, a.day, CAST(sum(b.sales) AS DECIMAL(22,2)) AS ytd_sales
FROM daily a JOIN daily b ON a.store = b.store AND year(b.day) = year(a.day) AND b.day <= a.day
GROUP BY a.store, a.day""")


def weekday_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily sales of each store by ISO day of the week."""
    return totals.weekday_profile(ledger(spark, tables_dir))


WEEKDAY_SALES_PROFILE_SQL = with_ledger(f"""
, daily AS (SELECT store, day, coalesce(sum(sales), 0) AS sales FROM {_DATED} GROUP BY store, day)
SELECT store, CAST(isodow(day) AS INTEGER) AS weekday, count(*) AS days, CAST(sum(sales) AS DECIMAL(22,2)) AS sales,
       CAST(sum(sales) AS DOUBLE) / count(*) AS avg_sales
FROM daily GROUP BY ALL""")


def holiday_takings(spark: SparkSession, tables_dir: str, first_year: int = 2019, last_year: int = 2026) -> DataFrame:
    """Takings on public holidays against other days, per store."""
    t = tables(spark, tables_dir)
    calendar = build_calendar(t.holiday_rules, first_year, last_year)
    return totals.holiday_takings(ledger(spark, tables_dir), calendar)


def refund_rate_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns as a percentage of sales, per store, over the whole ledger."""
    return totals.refund_rate(ledger(spark, tables_dir))


REFUND_RATE_BY_STORE_SQL = with_ledger(f"""
SELECT store, CAST(coalesce(sum(sales), 0) AS DECIMAL(22,2)) AS sales, CAST(coalesce(sum(refunds), 0) AS DECIMAL(22,2)) AS refunds,
       CASE WHEN coalesce(sum(sales), 0) = 0 THEN 0.0
            ELSE -CAST(coalesce(sum(refunds), 0) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) * 100 END AS refund_rate
FROM {_DATED} GROUP BY store""")


def store_share_of_sales(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """Each store's share of all stores' sales in one year."""
    return totals.share_of_sales(ledger(spark, tables_dir), year)


STORE_SHARE_OF_SALES_SQL = with_ledger(f"""
, s AS (SELECT store, CAST(coalesce(sum(sales), 0) AS DECIMAL(22,2)) AS sales FROM {_DATED} WHERE year(day) = 2025 GROUP BY store)
SELECT store, sales, CASE WHEN (SELECT sum(sales) FROM s) = 0 THEN 0.0
                          ELSE CAST(sales AS DOUBLE) / CAST((SELECT sum(sales) FROM s) AS DOUBLE) * 100 END AS share
FROM s""")


def top_stores_by_sales(spark: SparkSession, tables_dir: str, year: int = 2025, k: int = 10) -> DataFrame:
    """The k stores with the highest sales in one year, ranked."""
    return totals.top_stores_by_sales(ledger(spark, tables_dir), year, k)


TOP_STORES_BY_SALES_SQL = with_ledger(f"""
, s AS (SELECT store, CAST(coalesce(sum(sales), 0) AS DECIMAL(22,2)) AS sales FROM {_DATED} WHERE year(day) = 2025 GROUP BY store)
SELECT CAST(rank AS INTEGER) AS rank, store, sales FROM (
  SELECT row_number() OVER (ORDER BY sales DESC, store ASC) AS rank, store, sales FROM s) WHERE rank <= 10""")


def month_over_month_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's monthly sales against the previous calendar month."""
    return totals.month_over_month(ledger(spark, tables_dir))


MONTH_OVER_MONTH_CHANGES_SQL = with_ledger(f"""
, m AS (SELECT store, CAST(date_trunc('month', day) AS DATE) AS month, coalesce(sum(sales), 0) AS sales FROM {_DATED} GROUP BY ALL),
spans AS (SELECT store, min(month) AS lo, max(month) AS hi FROM m GROUP BY store),
months AS (SELECT store, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans),
f AS (SELECT x.store, x.month, CAST(coalesce(m.sales, 0) AS DECIMAL(22,2)) AS sales FROM months x LEFT JOIN m USING (store, month)),
l AS (SELECT *, lag(sales) OVER (PARTITION BY store ORDER BY month) AS prev_sales FROM f)
SELECT store, month, sales, prev_sales, CAST(sales - prev_sales AS DECIMAL(23,2)) AS diff,
       CASE WHEN prev_sales IS NULL THEN NULL WHEN prev_sales = 0 THEN 0.0
            ELSE CAST(sales - prev_sales AS DOUBLE) / CAST(prev_sales AS DOUBLE) * 100 END AS pct,
       CASE WHEN prev_sales IS NULL THEN NULL WHEN sales - prev_sales >= 0 THEN 'green' ELSE 'red' END AS trend
FROM l""")

# ---------------------------------------------------------------- comparisons


def compare_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested store and pair of date ranges, totalled per metric with change and trend."""
    t = tables(spark, tables_dir)
    return compare.compare_periods(ledger(spark, tables_dir), t.period_requests)


_PERIOD_METRIC_ROWS = """(VALUES ('sales', 1), ('refunds', 2), ('gift_card', 3), ('shopper', 4), ('grand_total', 5)) AS mm(metric, position)"""

COMPARE_PERIODS_SQL = with_ledger(f"""
, req AS (SELECT * FROM period_requests WHERE p1_start IS NOT NULL AND p1_end IS NOT NULL AND p2_start IS NOT NULL AND p2_end IS NOT NULL),
lg AS (SELECT store, ts, unnest([sales, refunds, gift_card, shopper, grand_total]) AS amount,
              unnest(['sales', 'refunds', 'gift_card', 'shopper', 'grand_total']) AS metric FROM ledger),
t AS (
  SELECT r.request_id, r.store, mm.metric, mm.position,
    CAST(coalesce((SELECT sum(amount) FROM lg WHERE lg.store = r.store AND lg.metric = mm.metric
                   AND lg.ts >= CAST(r.p1_start AS TIMESTAMP) AND lg.ts <= CAST(r.p1_end AS TIMESTAMP)), 0) AS DECIMAL(22,2)) AS p1_total,
    CAST(coalesce((SELECT sum(amount) FROM lg WHERE lg.store = r.store AND lg.metric = mm.metric
                   AND lg.ts >= CAST(r.p2_start AS TIMESTAMP) AND lg.ts <= CAST(r.p2_end AS TIMESTAMP)), 0) AS DECIMAL(22,2)) AS p2_total
  FROM req r, {_PERIOD_METRIC_ROWS})
SELECT request_id, store, metric, CAST(position AS INTEGER) AS position, p1_total, p2_total,
       CAST(p2_total - p1_total AS DECIMAL(23,2)) AS diff,
       CASE WHEN p1_total = 0 THEN 0.0 ELSE CAST(p2_total - p1_total AS DOUBLE) / CAST(p1_total AS DOUBLE) * 100 END AS pct,
       CASE WHEN p2_total - p1_total >= 0 THEN 'green' ELSE 'red' END AS trend
FROM t""")


def compare_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store selection, totalled per slot and metric over the selection's range."""
    t = tables(spark, tables_dir)
    return compare.compare_stores(ledger(spark, tables_dir), t.store_selections)


COMPARE_STORES_SQL = with_ledger("""
, sel AS (SELECT DISTINCT selection_id, slot, store, range_start, range_end FROM store_selections),
lg AS (SELECT store, ts, unnest([sales, refunds, gift_card, shopper]) AS amount,
              unnest(['sales', 'refunds', 'gift_card', 'shopper']) AS metric FROM ledger)
SELECT s.selection_id, s.slot, s.store, mm.metric, CAST(mm.position AS INTEGER) AS position,
  CAST(coalesce((SELECT sum(amount) FROM lg WHERE lg.store = s.store AND lg.metric = mm.metric
                 AND lg.ts >= CAST(s.range_start AS TIMESTAMP) AND lg.ts <= CAST(s.range_end AS TIMESTAMP)), 0) AS DECIMAL(22,2)) AS total
FROM sel s, (VALUES ('sales', 1), ('refunds', 2), ('gift_card', 3), ('shopper', 4)) AS mm(metric, position)""")


def year_over_year_all_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store's 2025 takings against 2024, per metric."""
    return compare.compare_years_all_stores(ledger(spark, tables_dir))


YEAR_OVER_YEAR_ALL_STORES_SQL = with_ledger(f"""
, lg AS (SELECT store, ts, unnest([sales, refunds, gift_card, shopper, grand_total]) AS amount,
              unnest(['sales', 'refunds', 'gift_card', 'shopper', 'grand_total']) AS metric FROM ledger WHERE store IS NOT NULL),
t AS (SELECT s.store, mm.metric, mm.position,
    CAST(coalesce(sum(amount) FILTER (WHERE ts >= TIMESTAMP '2024-01-01' AND ts <= TIMESTAMP '2024-12-31'), 0) AS DECIMAL(22,2)) AS p1_total,
    CAST(coalesce(sum(amount) FILTER (WHERE ts >= TIMESTAMP '2025-01-01' AND ts <= TIMESTAMP '2025-12-31'), 0) AS DECIMAL(22,2)) AS p2_total
  FROM (SELECT DISTINCT store FROM ledger WHERE store IS NOT NULL) s CROSS JOIN {_PERIOD_METRIC_ROWS}
  LEFT JOIN lg ON lg.store = s.store AND lg.metric = mm.metric GROUP BY s.store, mm.metric, mm.position)
SELECT store, metric, CAST(position AS INTEGER) AS position, p1_total, p2_total,
       CAST(p2_total - p1_total AS DECIMAL(23,2)) AS diff,
       CASE WHEN p1_total = 0 THEN 0.0 ELSE CAST(p2_total - p1_total AS DOUBLE) / CAST(p1_total AS DOUBLE) * 100 END AS pct,
       CASE WHEN p2_total - p1_total >= 0 THEN 'green' ELSE 'red' END AS trend
FROM t""")



HOLIDAY_TAKINGS_SQL = with_ledger(f"""
, daily AS (SELECT store, day, coalesce(sum(sales), 0) AS sales FROM {_DATED} GROUP BY store, day),
e1 AS (SELECT DISTINCT year(day) AS y FROM daily),
e2 AS (SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM e1),
e3 AS (SELECT *, b // 4 AS d, b % 4 AS e, (b + 8) // 25 AS f FROM e2),
e4 AS (SELECT *, (b - f + 1) // 3 AS g FROM e3),
e5 AS (SELECT *, (19 * a + b - d - g + 15) % 30 AS h, c // 4 AS i, c % 4 AS k FROM e4),
e6 AS (SELECT *, (32 + 2 * e + 2 * i - h - k) % 7 AS l FROM e5),
e7 AS (SELECT *, (a + 11 * h + 22 * l) // 451 AS m FROM e6),
easter AS (SELECT y, make_date(y, (h + l - 7 * m + 114) // 31, (h + l - 7 * m + 114) % 31 + 1) AS easter_day FROM e7),
hol AS (
  SELECT DISTINCT x.day FROM (SELECT DISTINCT day FROM daily WHERE year(day) BETWEEN 2019 AND 2026) x
  JOIN easter ON easter.y = year(x.day)
  JOIN holiday_rules r ON (
       (r.month IS NOT NULL AND r.day_of_month IS NOT NULL AND month(x.day) = r.month AND day(x.day) = r.day_of_month)
    OR ((r.month IS NULL OR r.day_of_month IS NULL) AND r.easter_offset IS NOT NULL AND x.day = easter.easter_day + r.easter_offset))
   AND (r.first_year IS NULL OR year(x.day) >= r.first_year) AND (r.last_year IS NULL OR year(x.day) <= r.last_year))
SELECT store, CASE WHEN h.day IS NOT NULL THEN 'holiday' ELSE 'other' END AS kind, count(*) AS days,
       CAST(sum(sales) AS DECIMAL(22,2)) AS sales, CAST(sum(sales) AS DOUBLE) / count(*) AS avg_sales
FROM daily d LEFT JOIN hol h USING (day) GROUP BY ALL""")


def like_for_like_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales growth on store days that also reported 364 days earlier."""
    return totals.like_for_like(totals.daily_totals(ledger(spark, tables_dir)))


LIKE_FOR_LIKE_SALES_SQL = with_ledger("""
, daily AS (SELECT store, CAST(ts AS DATE) AS day, coalesce(sum(sales), 0) AS sales FROM ledger
            WHERE store IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
months AS (
  SELECT CAST(date_trunc('month', d.day) AS DATE) AS month, count(DISTINCT store) AS stores, count(*) AS store_days,
         CAST(sum(d.sales) AS DECIMAL(22,2)) AS sales, CAST(sum(p.sales) AS DECIMAL(22,2)) AS prior_sales
  FROM daily d JOIN daily p USING (store) WHERE p.day = d.day - 364 GROUP BY ALL)
SELECT *, CASE WHEN prior_sales = 0 THEN 0 ELSE CAST(sales - prior_sales AS DOUBLE) / CAST(prior_sales AS DOUBLE) * 100 END AS growth FROM months""")


def explain_sales_change(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """The change of the chain's sales against the year before, by store, month and weekday."""
    before, now = ((dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in (year - 1, year))
    return sales_change.explain_sales_change(ledger(spark, tables_dir), before, now)


EXPLAIN_SALES_CHANGE_SQL = with_ledger("""
, marked AS (
  SELECT store, CAST(ts AS DATE) AS day, month(ts) AS month, isodow(ts) AS weekday, sales,
         ts BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-12-31' AS p1, ts BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-12-31' AS p2
  FROM ledger WHERE store IS NOT NULL AND ts IS NOT NULL),
total AS (SELECT coalesce(sum(sales) FILTER (WHERE p2), 0) - coalesce(sum(sales) FILTER (WHERE p1), 0) AS total FROM marked),
parts AS (
  SELECT store, month, weekday,
         CAST(coalesce(sum(sales) FILTER (WHERE p1), 0) AS DECIMAL(22,2)) AS p1_sales, CAST(coalesce(sum(sales) FILTER (WHERE p2), 0) AS DECIMAL(22,2)) AS p2_sales,
         count(DISTINCT (store, day)) FILTER (WHERE p1) AS p1_days, count(DISTINCT (store, day)) FILTER (WHERE p2) AS p2_days
  FROM marked WHERE p1 OR p2 GROUP BY CUBE (store, month, weekday))
SELECT parts.*, p2_sales - p1_sales AS diff,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST(p2_sales - p1_sales AS DOUBLE) / CAST(total AS DOUBLE) * 100 END AS share
FROM parts, total""")


def retyped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows of one store and day that differ in a single digit of one amount."""
    return retyped.retyped_rows(ledger(spark, tables_dir))


# Amounts are compared character by character, each row with each other one of its store and day.
RETYPED_ROWS_SQL = with_ledger("""
, r AS (SELECT row_number() OVER () AS id, store, CAST(ts AS DATE) AS day, extras, sales, refunds, gift_card, shopper
        FROM ledger WHERE store IS NOT NULL AND ts IS NOT NULL),
pairs AS (
  SELECT a.store, a.day, [a.sales, a.refunds, a.gift_card, a.shopper] AS x, [b.sales, b.refunds, b.gift_card, b.shopper] AS y
  FROM r a JOIN r b ON a.store = b.store AND a.day = b.day AND a.extras IS NOT DISTINCT FROM b.extras AND a.id < b.id),
changed AS (
  SELECT *, list_filter([1, 2, 3, 4], lambda i: x[i] IS DISTINCT FROM y[i]) AS spots FROM pairs),
one AS (SELECT store, day, spots[1] AS m, x[spots[1]] AS p, y[spots[1]] AS q, CAST(x[spots[1]] AS VARCHAR) AS s, CAST(y[spots[1]] AS VARCHAR) AS t FROM changed WHERE len(spots) = 1)
SELECT store, day, ['sales', 'refunds', 'gift_card', 'shopper'][m] AS metric, least(p, q) AS low, greatest(p, q) AS high
FROM one WHERE p IS NOT NULL AND q IS NOT NULL AND (p < 0) = (q < 0) AND length(s) = length(t) AND hamming(s, t) = 1""")
