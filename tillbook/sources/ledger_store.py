"""Persisting the ledger and the quarantine report as Parquet tables.

The ledger is partitioned by business month, so date-range queries on the
stored table prune whole folders; rows without a date land in the null
partition.  Before writing, rows are range-partitioned by time with a row
hash as tie-breaker: each task then holds a contiguous span of time and
writes to few month folders (few, large, time-sorted files with tight
min/max statistics), while the hash keeps a single busy timestamp, or a mass
of undated rows, from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.schema import LEDGER_COLUMNS

PARTITION_COLUMN = "ts_month"


def write_ledger(ledger: DataFrame, path: str) -> DataFrame:
    """Write the ledger partitioned by month of ``ts`` and return the stored table."""
    row_hash = F.xxhash64(*[F.col(c) for c in LEDGER_COLUMNS])
    (
        ledger.withColumn(PARTITION_COLUMN, F.date_format("ts", "yyyy-MM"))
        .repartitionByRange(F.col("ts"), row_hash)
        .write.mode("errorifexists")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )
    return read_ledger(ledger.sparkSession, path)


def read_ledger(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*LEDGER_COLUMNS)


def write_quarantine(rejects: DataFrame, path: str) -> None:
    rejects.write.mode("errorifexists").parquet(path)
