"""Report tables: the lines of the exported store and period reports, and the Italian ledger export.

A report is a table ``(report id, line_no, text)`` rather than a rendered
document, so every report of every request is produced by one distributed
job; line numbers are computed from metric positions and slot ranks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.formatting import (
    italian_amount, italian_date, italian_datetime, italian_percent, italian_period,
)
from tillbook.schema import METRIC_HEADERS, PERIOD_METRICS, STORE_METRICS

DEFAULT_AS_OF = dt.datetime(2027, 1, 9, 8, 0)

# Fixed texts of the exported reports.
STORE_REPORT_TITLE = "Confronto tra Negozi"
PERIOD_REPORT_TITLE = "Confronto tra Periodi - "
EXPORT_TIME_LABEL = "Data esportazione: "


def _header_map(metrics) -> Column:
    return F.create_map(*[x for m in metrics for x in (F.lit(m), F.lit(METRIC_HEADERS[m]))])


def _line(line_no: Column, text: Column) -> Column:
    return F.struct(line_no.cast("int").alias("line_no"), text.alias("text"))


def _as_of(as_of) -> Column:
    """The export time as a naive timestamp, built from text so no time zone applies."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def store_report(comparison: DataFrame, selections: DataFrame, as_of=DEFAULT_AS_OF, metrics=STORE_METRICS) -> DataFrame:
    """Lines of the store comparison report of every selection: (selection_id, line_no, text)."""
    slots = selections.select("selection_id", "slot", "range_start", "range_end").distinct()
    w = Window.partitionBy("selection_id").orderBy("slot")
    slots = slots.withColumn("_rank", F.row_number().over(w)).withColumn(
        "_nslots", F.count(F.lit(1)).over(Window.partitionBy("selection_id"))
    )
    heads = slots.where(F.col("_rank") == 1)
    title = heads.select("selection_id", F.lit(1).alias("line_no"), F.lit(STORE_REPORT_TITLE).alias("text"))
    period = heads.select(
        "selection_id", F.lit(2).alias("line_no"),
        F.concat(F.lit("Periodo: "), italian_period("range_start", "range_end")).alias("text"),
    )
    stamp = heads.select(
        "selection_id", F.lit(3).alias("line_no"), F.concat(F.lit(EXPORT_TIME_LABEL), italian_datetime(_as_of(as_of))).alias("text")
    )
    metric_rows = heads.select(
        "selection_id", "_nslots",
        F.inline(F.array(*[F.struct(F.lit(i).alias("position"), F.lit(m).alias("metric")) for i, m in enumerate(metrics, 1)])),
    )
    block = 1 + F.col("_nslots")
    header_lines = metric_rows.select(
        "selection_id", (F.lit(3) + (F.col("position") - 1) * block + 1).alias("line_no"),
        _header_map(metrics)[F.col("metric")].alias("text"),
    )
    body = comparison.join(slots.select("selection_id", "slot", "_rank", "_nslots"), ["selection_id", "slot"]).select(
        "selection_id",
        (F.lit(3) + (F.col("position") - 1) * (1 + F.col("_nslots")) + 1 + F.col("_rank")).alias("line_no"),
        F.concat(F.col("store"), F.lit(": "), italian_amount("total"), F.lit(" EUR")).alias("text"),
    )
    out = title.unionByName(period).unionByName(stamp).unionByName(header_lines).unionByName(body)
    return out.select("selection_id", F.col("line_no").cast("int"), "text")


def period_report(comparison: DataFrame, requests: DataFrame, as_of=DEFAULT_AS_OF, metrics=PERIOD_METRICS) -> DataFrame:
    """Lines of the period comparison report of every complete request: (request_id, line_no, text)."""
    req = requests.where(
        F.col("p1_start").isNotNull() & F.col("p1_end").isNotNull()
        & F.col("p2_start").isNotNull() & F.col("p2_end").isNotNull()
    )
    head = req.select(
        "request_id",
        F.inline(F.array(
            _line(F.lit(1), F.concat(F.lit(PERIOD_REPORT_TITLE), F.col("store"))),
            _line(F.lit(2), F.concat(F.lit("Periodo 1: "), italian_period("p1_start", "p1_end"))),
            _line(F.lit(3), F.concat(F.lit("Periodo 2: "), italian_period("p2_start", "p2_end"))),
            _line(F.lit(4), F.concat(F.lit(EXPORT_TIME_LABEL), italian_datetime(_as_of(as_of)))),
        )),
    )
    base = F.lit(4) + (F.col("position") - 1) * 4
    body = comparison.select(
        "request_id",
        F.inline(F.array(
            _line(base + 1, _header_map(metrics)[F.col("metric")]),
            _line(base + 2, F.concat(F.lit("Periodo 1: "), italian_amount("p1_total"), F.lit(" EUR"))),
            _line(base + 3, F.concat(F.lit("Periodo 2: "), italian_amount("p2_total"), F.lit(" EUR"))),
            _line(base + 4, F.concat(
                F.lit("Differenza: "), italian_amount("diff"), F.lit(" EUR ("), italian_percent("pct"), F.lit("%)")
            )),
        )),
    )
    return head.unionByName(body).select("request_id", F.col("line_no").cast("int"), "text")


def ledger_export_italian(ledger: DataFrame) -> DataFrame:
    """The ledger with Italian headers, dd/MM/yyyy dates and 1.234,56 amounts; '' for nulls."""
    def amount(c):
        return F.coalesce(italian_amount(c), F.lit(""))

    return ledger.select(
        F.coalesce(italian_date("ts"), F.lit("")).alias("data"),
        F.coalesce(F.col("store"), F.lit("")).alias("negozio"),
        amount("sales").alias("vendite"),
        amount("refunds").alias("resi"),
        amount("gift_card").alias("gift_card"),
        amount("shopper").alias("shopper"),
        amount("grand_total").alias("totali_generali"),
    )


#: Every value is quoted, so '' stays '' and spaces stay; quotes are doubled, as spreadsheets expect.
CSV_FORMAT = {"header": True, "quoteAll": True, "emptyValue": "", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_export(export: DataFrame, path: str) -> None:
    """Write an export as UTF-8 CSV with a header row."""
    export.write.mode("errorifexists").options(**CSV_FORMAT).csv(path)


def read_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The rows of a written export, all text, with empty cells as ''."""
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.read.schema(schema).options(**CSV_FORMAT, nullValue="\0", multiLine=True).csv(path)
