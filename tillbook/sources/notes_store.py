"""Versioned snapshots of the notes saved on missing days.

A save never overwrites the snapshot it was computed from (the new snapshot
is derived lazily from the old one).  Each save writes a folder of its own and
only then appends one commit row ``(version, folder, saved_at)`` to
``_commits``; readers take the highest committed version, so a save that died
half way is never read and never in the way of the next one.  Everything goes through the DataFrame reader and writer, so the same
code works on any storage Spark can write to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.schema import NOTES_SCHEMA

COMMITS_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("saved_at", T.TimestampNTZType()),
])


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMITS_SCHEMA).parquet(f"{root}/_commits")
    except Exception as exc:  # no snapshot saved yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed snapshot version, or None when nothing was saved."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    return commits.agg(F.max("version")).first()[0]


def read_notes(spark: SparkSession, root: str, first: DataFrame | None = None) -> DataFrame:
    """The latest complete snapshot; before the first save ``first``, or an empty (store, day, note) table."""
    version = latest_version(spark, root)
    if version is None:
        return spark.createDataFrame([], NOTES_SCHEMA) if first is None else first.select("store", "day", "note")
    folder = _commits(spark, root).where(F.col("version") == version).agg(F.max("folder")).first()[0]
    return spark.read.schema(NOTES_SCHEMA).parquet(f"{root}/data/{folder}")


def save_notes(snapshot: DataFrame, root: str) -> int:
    """Write ``snapshot`` as the next version and commit it; returns the new version number."""
    spark = snapshot.sparkSession
    version = (latest_version(spark, root) or 0) + 1
    folder = f"{version}-{uuid.uuid4().hex}"
    snapshot.select("store", "day", "note").write.mode("errorifexists").parquet(f"{root}/data/{folder}")
    commit = spark.createDataFrame([(version, folder)], "version long, folder string").select(
        "version", "folder", F.localtimestamp().cast("timestamp_ntz").alias("saved_at")
    )
    commit.coalesce(1).write.mode("append").parquet(f"{root}/_commits")
    return version
