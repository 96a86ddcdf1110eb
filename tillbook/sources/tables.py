"""Read the delivered tables from a folder of Parquet files.

Each table lives in ``<folder>/<name>.parquet``.  Readers return lazy
DataFrames, so Catalyst pushes filters and column pruning into the scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "takings", "deliveries", "stores", "holiday_rules",
    "gap_notes", "note_edits", "period_requests", "store_selections", "store_history",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the tables of one folder."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)
