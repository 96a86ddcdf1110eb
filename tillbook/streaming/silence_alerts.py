"""Alert when a store has gone silent, and withdraw the alert once newer takings arrive.

The time of the stream is the arrival time of deliveries.  Each store keeps its
latest reported day as state and sets a timer for the end of its patience, so a
store that sends nothing more is noticed when the other stores' deliveries have
moved time past that point.  Raised and withdrawn alerts are appended to a table
through Spark's file sink, which writes every micro-batch once, also across
restarts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillbook.functions.dates import is_bad_day_text, parse_day_text, to_day
from tillbook.operators.ingest import has_detail_sheet, has_required_headers, is_workbook
from tillbook.streaming.landing import read_landing

EVENTS = "store string, last_day date, raised_at timestamp_ntz, withdrawn_at timestamp_ntz"
# Latest day, when it first arrived, and whether its alert has been raised.
STATE = "last_day date, arrived timestamp_ntz, raised boolean"
# Spark drops what is not newer than its watermark; with this lag, deliveries of one instant may come in two batches.
LAG = dt.timedelta(seconds=1)


def run_silence_alerts(spark: SparkSession, landing: str, root: str, stores: DataFrame, patience: int = 45) -> None:
    """Process every record that has landed, then stop; safe to run again.

    A store is silent from midnight ``patience`` days after its latest reported
    day.  Records must land in the order of their arrival.  Rejected files and
    unknown stores report nothing, but their arrival still moves time.
    """
    events = silence_events(read_landing(spark, landing), stores, patience)
    sink = events.writeStream.format("parquet").option("path", f"{root}/silence").option("checkpointLocation", f"{root}/_silence_checkpoint")
    sink.trigger(availableNow=True).start().awaitTermination()


def read_silence_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One row per alert: store, last_day, raised_at, and withdrawn_at (null while the store is silent)."""
    alerts = spark.read.schema(EVENTS).parquet(f"{root}/silence").groupBy("store", "last_day")
    latest = alerts.agg(F.min("raised_at").alias("raised_at"), F.max("withdrawn_at").alias("withdrawn_at"))
    # two deliveries of one instant may come in two batches: then the store was not silent at any time
    return latest.where("withdrawn_at IS NULL OR withdrawn_at > raised_at")


def silence_events(records: DataFrame, stores: DataFrame, patience: int) -> DataFrame:
    """Alerts as they are raised (``withdrawn_at`` null) and again as they are withdrawn."""
    accepted = (
        is_workbook() & F.col("decode_error").isNull() & has_detail_sheet() & has_required_headers()
        & ~F.exists("rows", lambda row: is_bad_day_text(row["day_text"]))
    )
    reports = F.transform("rows", lambda row: F.struct(row["store_code"].alias("code"), to_day(parse_day_text(row["day_text"])).alias("day")))
    nothing = F.array(F.struct(F.lit(None).cast("string").alias("code"), F.lit(None).cast("date").alias("day")))
    # every delivery keeps a row, if only without a store: a filter would move below the watermark and hold time back
    seen = F.when(accepted & (F.size("rows") > 0), F.array_distinct(reports)).otherwise(nothing)
    known = stores.select(F.col("store_code").alias("code"), "store")
    days = (
        records.withColumn("at", F.col("delivered_at").cast("timestamp"))
        .withWatermark("at", f"{LAG.seconds} seconds")
        .select("at", "delivered_at", F.inline(seen))
        .join(known, "code", "left")
        .select("store", "day", "delivered_at", "at")
    )

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        yield _store_events(key[0], batches, state, patience)

    return days.groupBy("store").applyInPandasWithState(follow, EVENTS, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def _store_events(store: str | None, batches: Iterator[pd.DataFrame], state: GroupState, patience: int) -> pd.DataFrame:
    events: list[tuple[Any, ...]] = []
    last_day, arrived, raised = state.get if state.exists else (None, None, False)

    def silent_from() -> dt.datetime:
        return max(dt.datetime.combine(last_day, dt.time()) + dt.timedelta(days=patience), arrived)

    if store is not None:
        latest: dict[dt.datetime, dt.date] = {}  # per moment of arrival
        for rows in batches:
            dated = rows.dropna(subset=["day"])
            for at, day in dated.groupby("delivered_at")["day"].max().items():
                latest[at.to_pydatetime()] = max(day, latest.get(at.to_pydatetime(), day))
        for at, day in sorted(latest.items()):
            if last_day is not None and day <= last_day:
                continue
            if last_day is not None and (raised or silent_from() < at):
                events.append((store, last_day, silent_from(), at))
            last_day, arrived, raised = day, at, False
    if last_day is not None:
        now = dt.datetime.fromtimestamp(state.getCurrentWatermarkMs() / 1000, dt.timezone.utc).replace(tzinfo=None) + LAG
        if not raised and silent_from() <= max(now, arrived):
            events.append((store, last_day, silent_from(), None))
            raised = True
        state.update((last_day, arrived, raised))
        if not raised:  # a timer fires once time is past it, so one millisecond early makes its own instant count
            state.setTimeoutTimestamp(int((silent_from() - LAG).replace(tzinfo=dt.timezone.utc).timestamp() * 1000) - 1)
    return pd.DataFrame(events, columns=["store", "last_day", "raised_at", "withdrawn_at"])
