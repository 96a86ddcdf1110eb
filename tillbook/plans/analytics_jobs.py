"""Jobs for estimates, receipts, forecasts, gap imputation and anomalies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import approx, audit, forecasting, history, level_shifts, nowcast, receipts
from tillbook.operators.holidays import calendar_between
from tillbook.operators.ledger_views import reported_days
from tillbook.operators.totals import daily_totals
from tillbook.plans.common import ledger
from tillbook.plans.oracle_sql import with_ledger
from tillbook.sources.tables import tables


def approx_distinct_store_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reported days per store."""
    return approx.approx_distinct_store_days(ledger(spark, tables_dir))


def approx_daily_sales_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each store's daily sales."""
    return approx.approx_daily_sales_quantiles(ledger(spark, tables_dir))


def approx_top_stores_by_rows(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Stores with the most ledger rows (the heavy hitters)."""
    return approx.approx_top_stores_by_rows(ledger(spark, tables_dir), k)


def average_ticket_by_store_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average sale per receipt per store and month."""
    return receipts.average_ticket(ledger(spark, tables_dir))


AVERAGE_TICKET_BY_STORE_MONTH_SQL = with_ledger("""
, r AS (SELECT store, CAST(date_trunc('month', ts) AS DATE) AS month, sales,
               list_filter(extras, lambda e: e.key = 'Scontrini')[1].value AS rt
        FROM ledger WHERE store IS NOT NULL AND ts IS NOT NULL AND sales IS NOT NULL)
SELECT store, month, CAST(sum(sales) AS DECIMAL(22,2)) AS sales, CAST(sum(CAST(rt AS BIGINT)) AS BIGINT) AS receipts,
       CASE WHEN sum(CAST(rt AS BIGINT)) = 0 THEN NULL ELSE CAST(sum(sales) AS DOUBLE) / sum(CAST(rt AS BIGINT)) END AS avg_ticket
FROM r WHERE regexp_full_match(rt, '[0-9]+') GROUP BY ALL""")


def forecast_store_sales(spark: SparkSession, tables_dir: str, horizon_days: int = 28) -> DataFrame:
    """Daily sales forecast of every store for the weeks after its last report."""
    return forecasting.forecast_sales(ledger(spark, tables_dir), horizon_days)


def forecast_backtest(spark: SparkSession, tables_dir: str, cutoff: str = "2026-12-01", last_day: str = "2026-12-31") -> DataFrame:
    """Forecast and plain mean next to the actual sales of a month that neither has seen."""
    daily = daily_totals(ledger(spark, tables_dir))
    return forecasting.backtest_forecast(daily, dt.date.fromisoformat(cutoff), dt.date.fromisoformat(last_day))


def impute_gap_takings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated takings of every missing store day."""
    t = tables(spark, tables_dir)
    lg = ledger(spark, tables_dir)
    reported = reported_days(lg)
    spans = audit.audit_spans(lg, t.stores, reported)
    gaps = audit.missing_days(audit.expected_days(spans), reported)
    bounds = spans.agg(F.min("opened_on").alias("lo"), F.max("last_day").alias("hi"))
    calendar = calendar_between(t.holiday_rules, bounds)
    return forecasting.impute_gap_takings(gaps, lg, t.holiday_rules, calendar=calendar)


def anomalous_takings_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store days with unusual sales for their store, weekday and month."""
    return forecasting.anomalous_days(ledger(spark, tables_dir))


def sales_level_shifts(spark: SparkSession, tables_dir: str, least_weeks: int = 8) -> DataFrame:
    """Spells of steady weekly sales of every store, with the level before each."""
    return level_shifts.sales_level_shifts(daily_totals(ledger(spark, tables_dir)), least_weeks)


def nowcast_month_sales(spark: SparkSession, tables_dir: str, year: int = 2026, close_day: int = 5) -> DataFrame:
    """Each month's sales as arrived by early next month, as estimated then and as known now."""
    t = tables(spark, tables_dir)
    return nowcast.nowcast_month_sales(history.rows_with_spans(t.takings, t.deliveries, t.stores), year, close_day)


# Only the two measured columns; the estimate between them is the library's own.
NOWCAST_MEASURED_SQL = with_ledger("""
, months AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
known AS (
  SELECT month, delivery_id FROM months JOIN deliveries ON delivered_at < month + INTERVAL 1 MONTH + INTERVAL 4 DAY
  WHERE ends_with(source_file, '.xlsx')
  QUALIFY row_number() OVER (PARTITION BY month, source_file ORDER BY version DESC, delivery_id DESC) = 1),
arrived AS (
  SELECT DISTINCT month, coalesce(s.store, p.store_code) AS store, p.ts, p.sales, p.refunds, p.gift_card, p.shopper, p.grand_total, p.extras
  FROM parsed_rows p JOIN known k ON p.delivery_id = k.delivery_id AND date_trunc('month', p.ts) = k.month
  JOIN file_verdicts v ON p.delivery_id = v.delivery_id AND v.reason IS NULL LEFT JOIN stores s ON p.store_code = s.store_code)
SELECT month, CAST(coalesce((SELECT sum(sales) FROM arrived a WHERE a.month = m.month AND store IS NOT NULL), 0) AS DECIMAL(22,2)) AS arrived_sales,
       CAST(coalesce((SELECT sum(sales) FROM ledger l WHERE date_trunc('month', l.ts) = m.month AND store IS NOT NULL), 0) AS DECIMAL(22,2)) AS final_sales
FROM months m""")
