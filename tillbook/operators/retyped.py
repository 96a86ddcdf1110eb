"""Takings that were entered twice with one digit wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.ledger_views import dated_rows
from tillbook.schema import STORE_METRICS


def retyped_rows(ledger: DataFrame) -> DataFrame:
    """Pairs of ledger rows of one store and day that differ in one digit of one amount: store, day, metric, low, high.

    Each amount is written once with every digit masked.  Rows that agree in all
    else share such a form, and one form has at most ten different amounts, so
    rows are counted per amount and never compared with each other, however many
    a store has in a day.  Extra columns take part as a 256-bit digest.
    """
    others = {m: F.struct(*[F.lit(None).cast("decimal(12,2)").alias(o) if o == m else F.col(o) for o in STORE_METRICS]) for m in STORE_METRICS}
    written = [
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("amount"), F.col(m).cast("string").alias("text"), others[m].alias("others"))
        for m in STORE_METRICS
    ]
    digest = F.coalesce(F.unhex(F.sha2(F.to_json("extras", {"ignoreNullFields": "false"}), 256)), F.lit(b""))
    # dealt out once, by what the count and the window below have in common
    dealt = dated_rows(ledger).select("store", "day", digest.alias("extras"), *STORE_METRICS).repartition("store", "day", "extras")
    distinct = dealt.groupBy("store", "day", "extras", *STORE_METRICS).agg(F.count("*").alias("n"))
    rows = (
        distinct.withColumn("rows", F.count("*").over(Window.partitionBy("store", "day", "extras")))
        .where("rows > 1")  # a row alone needs no masks
        .select("store", "day", "extras", "n", F.inline(F.array(*written)))
        .where("amount IS NOT NULL")
    )
    masked = F.transform(
        F.filter(F.sequence(F.lit(1), F.length("text")), lambda i: F.substring(F.col("text"), i, F.lit(1)).between("0", "9")),
        lambda i: F.overlay(F.col("text"), F.lit("#"), i),
    )
    alike = (
        rows.select("store", "day", "extras", "metric", "others", F.explode(masked).alias("form"), "amount", "n")
        .groupBy("store", "day", "extras", "metric", "others", "form")
        .agg(F.sort_array(F.collect_list(F.struct("amount", "n"))).alias("found"))
        .where(F.size("found") > 1)
    )
    lows = alike.select("store", "day", "metric", "found", F.posexplode("found").alias("at", "a"))
    pairs = lows.select("store", "day", "metric", "a", F.explode(F.slice("found", F.col("at") + 2, F.size("found"))).alias("b"))
    copies = pairs.withColumn("_", F.explode(F.sequence(F.lit(1), F.col("a.n")))).withColumn("_", F.explode(F.sequence(F.lit(1), F.col("b.n"))))
    return copies.select("store", "day", "metric", F.col("a.amount").alias("low"), F.col("b.amount").alias("high"))
