"""The missing-day audit: days since opening on which a store reported nothing.

For every store with an opening date and at least one dated ledger row, the
expected days run from opening through that store's own last reported day
(trailing silence is not a gap).  A gap is an expected day with no ledger
row.  Gaps carry public-holiday names and saved notes; several notes on one
gap give several audit rows, exactly like an ordinary left join.

Sizes: the audit works on (store, day) pairs, never on ledger rows, so every
step is bounded by stores x days of history.  The per-store windows used for
runs of consecutive gaps are bounded by the store's span in days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import iso_weekday, month_start
from tillbook.operators.holidays import calendar_between, tag_holidays
from tillbook.operators.ledger_views import last_reported_day, reported_days


def audit_spans(ledger: DataFrame | None, stores: DataFrame, reported: DataFrame | None = None) -> DataFrame:
    """store, opened_on, last_day, expected (days from opening to last report, 0 when reversed).

    With ``reported`` (the distinct reported days), the last day is taken
    from it, so the ledger is scanned and shuffled once for both.
    """
    if reported is None:
        last = last_reported_day(ledger)
    else:
        last = reported.groupBy("store").agg(F.max("day").alias("last_day"))
    dim = stores.where(F.col("opened_on").isNotNull()).select("store", "opened_on")
    spans = last.join(dim, "store")
    expected = F.greatest(F.datediff("last_day", "opened_on") + 1, F.lit(0))
    return spans.select("store", "opened_on", "last_day", expected.cast("int").alias("expected"))


def expected_days(spans: DataFrame) -> DataFrame:
    """One row per store and calendar day from opening through the last report (never backwards)."""
    return spans.where(F.col("opened_on") <= F.col("last_day")).select(
        "store", F.explode(F.sequence("opened_on", "last_day")).alias("day")
    )


def missing_days(expected: DataFrame, reported: DataFrame) -> DataFrame:
    """Expected (store, day) pairs with no ledger row."""
    return expected.join(reported, ["store", "day"], "left_anti")


def gaps(ledger: DataFrame, stores: DataFrame) -> DataFrame:
    """The gaps of the audit, before notes and holidays."""
    return gaps_between(reported_days(ledger), stores)


def gaps_between(reported: DataFrame, stores: DataFrame) -> DataFrame:
    """The same from the distinct reported days."""
    return missing_days(expected_days(audit_spans(None, stores, reported)), reported)


def gap_records(gap_days: DataFrame) -> DataFrame:
    """Gaps shaped as (store, day, note) with an empty note, ready to save or edit."""
    return gap_days.select("store", "day", F.lit("").alias("note"))


def attach_notes(gap_days: DataFrame, notes: DataFrame) -> DataFrame:
    """Every gap with its matching saved notes; '' when none is saved or the note is null."""
    n = notes.select(F.col("store").alias("_ns"), F.col("day").alias("_nd"), F.col("note").alias("_saved"))
    joined = gap_records(gap_days).join(n, (F.col("store") == F.col("_ns")) & (F.col("day") == F.col("_nd")), "left")
    return joined.select("store", "day", F.coalesce("_saved", "note").alias("note"))


def missing_day_audit(ledger: DataFrame, stores: DataFrame, notes: DataFrame, rules: DataFrame, ordered: bool = True) -> DataFrame:
    """store, day, holiday, note for every gap (and every saved note on it), ordered by store then day.

    Without ``ordered`` the rows come in any order: to sort them, Spark computes the gaps twice.

    Holiday names come from a calendar over the audited range (earliest
    opening to latest report), derived from the one-row-per-store spans, so
    the gaps are computed once.
    """
    reported = reported_days(ledger)
    spans = audit_spans(ledger, stores, reported)
    # a ledger stored by month is small beside its days, so Spark would broadcast them
    gap_days = missing_days(expected_days(spans), reported.hint("merge"))
    bounds = spans.agg(F.min("opened_on").alias("lo"), F.max("last_day").alias("hi"))
    noted = attach_notes(gap_days, notes)
    tagged = tag_holidays(noted, rules, calendar=calendar_between(rules, bounds))
    audit = tagged.select("store", "day", "holiday", "note")
    return audit.orderBy("store", "day") if ordered else audit


def count_missing_days(audit: DataFrame) -> DataFrame:
    """Audit rows per store (a gap with two notes counts twice)."""
    return audit.groupBy("store").agg(F.count(F.lit(1)).alias("missing"))


def gap_runs(gap_days: DataFrame) -> DataFrame:
    """Maximal runs of calendar-consecutive gaps per store: first_day, last_day, days."""
    w = Window.partitionBy("store").orderBy("day")
    keyed = gap_days.withColumn("_grp", F.date_sub("day", F.row_number().over(w)))
    return keyed.groupBy("store", "_grp").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days")
    ).drop("_grp")


def gaps_by_holiday(gap_days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Gaps and distinct stores per holiday text; gaps on other days are not counted."""
    tagged = gap_days.join(F.broadcast(calendar.select("day", "holiday")), "day")
    return tagged.groupBy("holiday").agg(
        F.count(F.lit(1)).alias("gaps"), F.countDistinct("store").alias("stores")
    )


def gaps_by_weekday(gap_days: DataFrame) -> DataFrame:
    """Gaps per store and ISO weekday (1 = Monday)."""
    return gap_days.groupBy("store", iso_weekday("day").alias("weekday")).agg(F.count(F.lit(1)).alias("gaps"))


def monthly_coverage(expected: DataFrame, reported: DataFrame) -> DataFrame:
    """Expected days, reported days among them and their ratio, per store and month."""
    r = reported.select("store", "day", F.lit(1).alias("_r"))
    joined = expected.join(r, ["store", "day"], "left")
    agg = joined.groupBy("store", month_start("day").alias("month")).agg(
        F.count(F.lit(1)).alias("expected"), F.count("_r").alias("reported")
    )
    return agg.withColumn("coverage", F.col("reported").cast("double") / F.col("expected"))


def stale_notes(notes: DataFrame, gap_days: DataFrame) -> DataFrame:
    """Saved notes that no longer sit on a gap (repeats stay repeated, nulls kept)."""
    g = gap_days.select(F.col("store").alias("_gs"), F.col("day").alias("_gd"))
    return notes.join(g, (F.col("store") == F.col("_gs")) & (F.col("day") == F.col("_gd")), "left_anti").select(
        "store", "day", "note"
    )


def duplicate_note_keys(notes: DataFrame) -> DataFrame:
    """(store, day) keys with two or more saved notes, and how many distinct non-null notes."""
    return (
        notes.groupBy("store", "day")
        .agg(F.count(F.lit(1)).alias("notes"), F.countDistinct("note").alias("distinct_notes"))
        .where(F.col("notes") >= 2)
    )


def winning_edits(edits: DataFrame) -> DataFrame:
    """Per (store, day) the edit with the latest edited_at, ties to the larger edit_id.

    A partial aggregate (max_by), so a key with many edits never lands whole in
    one task.
    """
    return edits.groupBy("store", "day").agg(
        F.max_by(F.struct(F.col("note").alias("note")), F.struct("edited_at", "edit_id")).alias("_win")
    ).select("store", "day", F.col("_win.note").alias("edit_note"))


def apply_note_edits(audit: DataFrame, edits: DataFrame) -> DataFrame:
    """The new notes snapshot: one row per audit row; a matching edit replaces the note ('' when null)."""
    win = winning_edits(edits).withColumnRenamed("store", "_es").withColumnRenamed("day", "_ed").withColumn(
        "_hit", F.lit(True)
    )
    joined = audit.join(win, (F.col("store") == F.col("_es")) & (F.col("day") == F.col("_ed")), "left")
    note = F.when(F.col("_hit"), F.coalesce(F.col("edit_note"), F.lit(""))).otherwise(F.col("note"))
    return joined.select("store", "day", note.alias("note"))


def weekday_gap_rate(expected: DataFrame, reported: DataFrame) -> DataFrame:
    """Per store and ISO weekday: expected days, missed days and the share missed.

    A weekday a store misses almost always is a closing day; scattered misses
    are outages or lost files.
    """
    r = reported.select("store", "day", F.lit(1).alias("_r"))
    joined = expected.join(r, ["store", "day"], "left")
    agg = joined.groupBy("store", iso_weekday("day").alias("weekday")).agg(
        F.count(F.lit(1)).alias("expected"), (F.count(F.lit(1)) - F.count("_r")).alias("missing")
    )
    return agg.withColumn("gap_rate", F.col("missing").cast("double") / F.col("expected"))


def silence_while_open(ledger: DataFrame, stores: DataFrame, history: DataFrame, as_of: dt.date) -> DataFrame:
    """Runs of days up to ``as_of`` on which a store was open by its history but reported nothing.

    Columns: store, first_day, last_day, days, ongoing (the run reaches ``as_of``).
    Overlapping periods count once; a null closing date has no end.
    """
    until = F.least(F.coalesce("closed_on", F.lit(as_of)), F.lit(as_of))
    periods = history.join(stores.select("store_code", "store"), "store_code").select("store", F.col("opened_on").alias("start"), until.alias("until"))
    days = periods.where("start <= until").select("store", F.explode(F.sequence("start", "until")).alias("day")).distinct()
    return gap_runs(missing_days(days, reported_days(ledger))).withColumn("ongoing", F.col("last_day") == F.lit(as_of))
