"""Inputs shared by the jobs: the ledger and the accepted rows, built lazily from the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import ingest
from tillbook.sources.tables import tables


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return ingest.build_ledger(t.takings, t.deliveries, t.stores)


def accepted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return ingest.accepted_rows(t.takings, t.deliveries, t.stores)
