"""Small helpers on tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import work_path


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so lost executors cost no recomputation."""
    path = work_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def sent_whole_if_small(frame: DataFrame, rows: int = 50_000) -> DataFrame:
    """Mark a table for broadcast if it has at most ``rows`` rows; else leave the join to Spark."""
    return F.broadcast(frame) if len(frame.select(F.lit(1)).take(rows + 1)) <= rows else frame
