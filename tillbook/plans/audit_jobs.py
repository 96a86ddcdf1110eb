"""Jobs of the missing-day audit and the notes kept on its gaps."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import audit, history
from tillbook.operators.holidays import holiday_calendar as build_calendar
from tillbook.operators.ledger_views import reported_days as reported
from tillbook.plans.common import ledger
from tillbook.plans.oracle_sql import with_ledger
from tillbook.session import work_path
from tillbook.sources.notes_store import read_notes, save_notes
from tillbook.sources.tables import tables

# Gregorian Easter (anonymous algorithm, as in Meeus) and the rules falling on a day, in DuckDB SQL.
AUDIT_CTES = """
, spans AS (
  SELECT l.store, s.opened_on, CAST(max(l.ts) AS DATE) AS last_day
  FROM ledger l JOIN stores s ON l.store = s.store
  WHERE s.opened_on IS NOT NULL AND l.ts IS NOT NULL GROUP BY l.store, s.opened_on),
expected AS (
  SELECT store, CAST(unnest(generate_series(opened_on, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans WHERE opened_on <= last_day),
reported AS (SELECT DISTINCT store, CAST(ts AS DATE) AS day FROM ledger WHERE store IS NOT NULL AND ts IS NOT NULL),
gaps AS (SELECT * FROM expected EXCEPT SELECT * FROM reported),
e1 AS (SELECT DISTINCT year(day) AS y FROM expected),
e2 AS (SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM e1),
e3 AS (SELECT *, b // 4 AS d, b % 4 AS e, (b + 8) // 25 AS f FROM e2),
e4 AS (SELECT *, (b - f + 1) // 3 AS g FROM e3),
e5 AS (SELECT *, (19 * a + b - d - g + 15) % 30 AS h, c // 4 AS i, c % 4 AS k FROM e4),
e6 AS (SELECT *, (32 + 2 * e + 2 * i - h - k) % 7 AS l FROM e5),
e7 AS (SELECT *, (a + 11 * h + 22 * l) // 451 AS m FROM e6),
easter AS (SELECT y, make_date(y, (h + l - 7 * m + 114) // 31, (h + l - 7 * m + 114) % 31 + 1) AS easter_day FROM e7),
hol AS (
  SELECT x.day, array_to_string(list_sort(list(r.holiday)), '; ') AS holiday
  FROM (SELECT DISTINCT day FROM gaps) x JOIN easter ON easter.y = year(x.day)
  JOIN holiday_rules r ON (
       (r.month IS NOT NULL AND r.day_of_month IS NOT NULL AND month(x.day) = r.month AND day(x.day) = r.day_of_month)
    OR ((r.month IS NULL OR r.day_of_month IS NULL) AND r.easter_offset IS NOT NULL
        AND x.day = easter.easter_day + r.easter_offset))
   AND (r.first_year IS NULL OR year(x.day) >= r.first_year) AND (r.last_year IS NULL OR year(x.day) <= r.last_year)
  GROUP BY x.day),
noted AS (
  SELECT g.store, g.day, coalesce(n.note, '') AS note
  FROM gaps g LEFT JOIN gap_notes n ON g.store = n.store AND g.day = n.day),
audit AS (
  SELECT n.store, n.day, coalesce(h.holiday, '') AS holiday, n.note FROM noted n LEFT JOIN hol h USING (day))
"""


def _gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return audit.gaps(ledger(spark, tables_dir), t.stores)


def _audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return audit.missing_day_audit(ledger(spark, tables_dir), t.stores, t.gap_notes, t.holiday_rules)


def audit_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening date, last report and expected days of every audited store."""
    t = tables(spark, tables_dir)
    return audit.audit_spans(ledger(spark, tables_dir), t.stores)


AUDIT_SPANS_SQL = with_ledger(AUDIT_CTES + """
SELECT store, opened_on, last_day, CAST(greatest(last_day - opened_on + 1, 0) AS INTEGER) AS expected FROM spans""")


def expected_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day on which an audited store was expected to report."""
    t = tables(spark, tables_dir)
    return audit.expected_days(audit.audit_spans(ledger(spark, tables_dir), t.stores))


EXPECTED_DAYS_SQL = with_ledger(AUDIT_CTES + "SELECT store, day FROM expected")


def missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected store days without any ledger row."""
    return _gaps(spark, tables_dir)


MISSING_DAYS_SQL = with_ledger(AUDIT_CTES + "SELECT store, day FROM gaps")


def attach_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps with their saved notes ('' when none)."""
    t = tables(spark, tables_dir)
    return audit.attach_notes(_gaps(spark, tables_dir), t.gap_notes)


ATTACH_NOTES_SQL = with_ledger(AUDIT_CTES + "SELECT store, day, note FROM noted")


def holiday_calendar(spark: SparkSession, tables_dir: str, first_year: int = 2019, last_year: int = 2026) -> DataFrame:
    """Public holidays of the given years, one row per date."""
    return build_calendar(tables(spark, tables_dir).holiday_rules, first_year, last_year)


HOLIDAY_CALENDAR_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
e1 AS (SELECT DISTINCT year(day) AS y FROM days),
e2 AS (SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM e1),
e3 AS (SELECT *, b // 4 AS d, b % 4 AS e, (b + 8) // 25 AS f FROM e2),
e4 AS (SELECT *, (b - f + 1) // 3 AS g FROM e3),
e5 AS (SELECT *, (19 * a + b - d - g + 15) % 30 AS h, c // 4 AS i, c % 4 AS k FROM e4),
e6 AS (SELECT *, (32 + 2 * e + 2 * i - h - k) % 7 AS l FROM e5),
e7 AS (SELECT *, (a + 11 * h + 22 * l) // 451 AS m FROM e6),
easter AS (SELECT y, make_date(y, (h + l - 7 * m + 114) // 31, (h + l - 7 * m + 114) % 31 + 1) AS easter_day FROM e7)
SELECT x.day, array_to_string(list_sort(list(r.holiday)), '; ') AS holiday
FROM days x JOIN easter ON easter.y = year(x.day)
JOIN holiday_rules r ON (
     (r.month IS NOT NULL AND r.day_of_month IS NOT NULL AND month(x.day) = r.month AND day(x.day) = r.day_of_month)
  OR ((r.month IS NULL OR r.day_of_month IS NULL) AND r.easter_offset IS NOT NULL AND x.day = easter.easter_day + r.easter_offset))
 AND (r.first_year IS NULL OR year(x.day) >= r.first_year) AND (r.last_year IS NULL OR year(x.day) <= r.last_year)
GROUP BY x.day"""


def missing_day_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's unreported days since opening, with holiday names and saved notes."""
    return _audit(spark, tables_dir)


MISSING_DAY_AUDIT_SQL = with_ledger(AUDIT_CTES + "SELECT store, day, holiday, note FROM audit")


def count_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows per store, after notes are joined."""
    return audit.count_missing_days(_audit(spark, tables_dir))


COUNT_MISSING_DAYS_SQL = with_ledger(AUDIT_CTES + "SELECT store, count(*) AS missing FROM audit GROUP BY store")


def gap_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive missing days per store."""
    return audit.gap_runs(_gaps(spark, tables_dir))


GAP_RUNS_SQL = with_ledger(AUDIT_CTES + """
SELECT store, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days FROM (
  SELECT store, day, day - CAST(row_number() OVER (PARTITION BY store ORDER BY day) AS INTEGER) AS grp FROM gaps)
GROUP BY store, grp""")


def gaps_by_holiday(spark: SparkSession, tables_dir: str, first_year: int = 2019, last_year: int = 2026) -> DataFrame:
    """Missing store days per public holiday."""
    calendar = build_calendar(tables(spark, tables_dir).holiday_rules, first_year, last_year)
    return audit.gaps_by_holiday(_gaps(spark, tables_dir), calendar)


GAPS_BY_HOLIDAY_SQL = with_ledger(AUDIT_CTES + """
SELECT h.holiday, count(*) AS gaps, count(DISTINCT g.store) AS stores
FROM gaps g JOIN hol h USING (day) WHERE year(g.day) BETWEEN 2019 AND 2026 GROUP BY h.holiday""")


def gaps_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing days per store and ISO weekday."""
    return audit.gaps_by_weekday(_gaps(spark, tables_dir))


GAPS_BY_WEEKDAY_SQL = with_ledger(AUDIT_CTES + """
SELECT store, CAST(isodow(day) AS INTEGER) AS weekday, count(*) AS gaps FROM gaps GROUP BY ALL""")


def monthly_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of expected days each audited store reported, per month."""
    t = tables(spark, tables_dir)
    lg = ledger(spark, tables_dir)
    return audit.monthly_coverage(audit.expected_days(audit.audit_spans(lg, t.stores)), reported(lg))


MONTHLY_COVERAGE_SQL = with_ledger(AUDIT_CTES + """
SELECT e.store, CAST(date_trunc('month', e.day) AS DATE) AS month, count(*) AS expected, count(r.day) AS reported,
       CAST(count(r.day) AS DOUBLE) / count(*) AS coverage
FROM expected e LEFT JOIN reported r USING (store, day) GROUP BY ALL""")


def stale_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved notes that no longer sit on a missing day."""
    t = tables(spark, tables_dir)
    return audit.stale_notes(t.gap_notes, _gaps(spark, tables_dir))


STALE_NOTES_SQL = with_ledger(AUDIT_CTES + """
SELECT n.store, n.day, n.note FROM gap_notes n
WHERE NOT EXISTS (SELECT 1 FROM gaps g WHERE g.store = n.store AND g.day = n.day)""")


def duplicate_note_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps with more than one saved note."""
    return audit.duplicate_note_keys(tables(spark, tables_dir).gap_notes)


DUPLICATE_NOTE_KEYS_SQL = """
SELECT store, day, count(*) AS notes, count(DISTINCT note) AS distinct_notes
FROM gap_notes GROUP BY store, day HAVING count(*) >= 2"""


def save_gap_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply note edits to the audit and save the result as a new notes snapshot.

    The saved notes table is the starting snapshot; the new one is written as
    a new version under the shared checkpoint folder and read back from there.
    """
    t = tables(spark, tables_dir)
    root = work_path(spark, "notes")
    current = audit.missing_day_audit(ledger(spark, tables_dir), t.stores, t.gap_notes, t.holiday_rules)
    save_notes(audit.apply_note_edits(current, t.note_edits), root)
    return read_notes(spark, root)


SAVE_GAP_NOTES_SQL = with_ledger(AUDIT_CTES + """
, win AS (SELECT store, day, note, true AS hit FROM (
  SELECT *, row_number() OVER (PARTITION BY store, day ORDER BY edited_at DESC, edit_id DESC) AS rn FROM note_edits) WHERE rn = 1)
SELECT a.store, a.day, CASE WHEN w.hit THEN coalesce(w.note, '') ELSE a.note END AS note
FROM audit a LEFT JOIN win w ON a.store = w.store AND a.day = w.day""")


def store_weekday_gap_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each weekday that every audited store missed, to tell closing days from outages."""
    t = tables(spark, tables_dir)
    lg = ledger(spark, tables_dir)
    days = reported(lg)
    return audit.weekday_gap_rate(audit.expected_days(audit.audit_spans(lg, t.stores, days)), days)


STORE_WEEKDAY_GAP_RATE_SQL = with_ledger(AUDIT_CTES + """
SELECT e.store, CAST(isodow(e.day) AS INTEGER) AS weekday, count(*) AS expected, count(*) - count(r.day) AS missing,
       CAST(count(*) - count(r.day) AS DOUBLE) / count(*) AS gap_rate
FROM expected e LEFT JOIN reported r USING (store, day) GROUP BY ALL""")


def silence_while_open(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Spells in which a store was open by its history but reported nothing."""
    t = tables(spark, tables_dir)
    return audit.silence_while_open(ledger(spark, tables_dir), t.stores, t.store_history, as_of)


SILENCE_WHILE_OPEN_SQL = with_ledger(AUDIT_CTES + """
, open_days AS (
  SELECT DISTINCT s.store, CAST(unnest(generate_series(h.opened_on, least(coalesce(h.closed_on, DATE '2026-12-31'), DATE '2026-12-31'), INTERVAL 1 DAY)) AS DATE) AS day
  FROM store_history h JOIN stores s USING (store_code)),
silent AS (SELECT * FROM open_days EXCEPT SELECT * FROM reported)
SELECT store, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days, max(day) = DATE '2026-12-31' AS ongoing
FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY store ORDER BY day) AS INTEGER) AS grp FROM silent) GROUP BY store, grp""")

CUT_OFFS = ("2026-04-01", "2026-07-01", "2026-10-01", "2027-01-09")


def quarterly_audit_cycle(spark: SparkSession, tables_dir: str, cut_offs: tuple[str, ...] = CUT_OFFS) -> DataFrame:
    """Audit at each cut-off with what had arrived by then, starting from the notes that the audit before saved.

    The takings are read once: the days known at each cut-off are stored, and every audit starts from them.
    """
    t = tables(spark, tables_dir)
    root = work_path(spark, "notes")  # names the shared folder for checkpoints too
    days = history.reported_days_at(history.rows_with_spans(t.takings, t.deliveries, t.stores), cut_offs).checkpoint()
    saved, since = [], F.lit(True)
    for cycle, cut_off in enumerate(cut_offs, 1):
        known = days.where(F.col("known")[cycle - 1]).select("store", "day")
        current = audit.attach_notes(audit.gaps_between(known, t.stores), read_notes(spark, root, first=t.gap_notes))
        edits = t.note_edits.where(since & (F.col("edited_at") < F.lit(cut_off).cast("timestamp_ntz")))
        since = F.col("edited_at") >= F.lit(cut_off).cast("timestamp_ntz")
        save_notes(audit.apply_note_edits(current, edits), root)
        saved.append(read_notes(spark, root).select(F.lit(cycle).alias("cycle"), "store", "day", "note"))
    return reduce(DataFrame.union, saved)
