"""Measures that use the extra sheet columns (receipt counts)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start, to_day
from tillbook.schema import TOTAL

# Extra column holding the number of receipts of the row.
RECEIPTS_KEY = "Scontrini"


def extra_value(key: str) -> Column:
    """Value of the first ``extras`` entry with this key, or null."""
    hits = F.filter("extras", lambda e: e["key"] == F.lit(key))
    return F.try_element_at(hits, F.lit(1))["value"]


def average_ticket(ledger: DataFrame) -> DataFrame:
    """Average sale per receipt per store and month; rows without a whole receipt count are ignored.

    A number too large for a bigint is a typing error, not a count; counts are added
    as decimals, so their sum cannot overflow.
    """
    receipts_text = extra_value(RECEIPTS_KEY)
    rows = ledger.where(
        F.col("store").isNotNull() & F.col("ts").isNotNull() & F.col("sales").isNotNull()
    ).withColumn("_rt", receipts_text).where(F.col("_rt").rlike("^[0-9]+$"))
    rows = rows.withColumn("_receipts", F.col("_rt").try_cast("bigint")).where(F.col("_receipts").isNotNull())
    agg = rows.groupBy("store", month_start(to_day("ts")).alias("month")).agg(
        F.sum("sales").cast(TOTAL).alias("sales"), F.sum(F.col("_receipts").cast("decimal(28,0)")).alias("receipts")
    )
    return agg.withColumn(
        "avg_ticket",
        F.when(F.col("receipts") == 0, F.lit(None).cast("double")).otherwise(
            F.col("sales").cast("double") / F.col("receipts").cast("double")
        ),
    ).withColumn("receipts", F.col("receipts").try_cast("bigint"))
