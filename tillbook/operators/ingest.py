"""From delivered files to one validated, de-duplicated ledger.

Inputs are the decoded rows of every delivered file (``takings``) and one
manifest row per delivered file version (``deliveries``).  The steps are:

1. ``scan_workbooks``: keep rows of files named ``*.xlsx`` that opened and hold
   the detail sheet.
2. ``quarantine_files``: decide, per delivery, whether the whole file must be
   rejected and why.
3. ``replace_by_file``: the highest version of each file name supersedes all
   earlier rows of that name.
4. ``type_rows`` / ``label_stores``: parse the date cell, map store codes to
   labels.
5. ``build_ledger``: rows of current, accepted files, with rows equal in every
   column kept once.

Rejection needs one fact per delivery (any bad date?), so it is computed as a
partial aggregate over two columns and joined back, instead of a window over
all rows of a file: the big table is shuffled only once, for the final
de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import is_bad_day_text, parse_day_text
from tillbook.schema import DETAIL_SHEET, LEDGER_COLUMNS, RAW_ROW_COLUMNS, REQUIRED_HEADERS, WORKBOOK_SUFFIX

# Reasons for rejecting a whole delivered workbook, in order of precedence.
REJECT_REASONS = ("decode_error", "missing_sheet", "missing_column", "bad_date")
# Up to so many delivered files, their ids are sent to every task (see ``beside_rows``).
BROADCAST_FILES = 2_000_000


def is_workbook(source_file: str = "source_file"):
    return F.col(source_file).endswith(WORKBOOK_SUFFIX)


def has_detail_sheet():
    return F.coalesce(F.array_contains("sheet_names", DETAIL_SHEET), F.lit(False))


def has_required_headers():
    checks = [F.coalesce(F.array_contains("headers", h), F.lit(False)) for h in REQUIRED_HEADERS]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def union_batches(*frames: DataFrame) -> DataFrame:
    """Union of row batches by column name; a column absent from a batch is null there."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def scan_workbooks(takings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rows of every delivered ``.xlsx`` file that opened and has the detail sheet.

    Every version is kept, with the delivery's ``version`` added.  Repeated rows
    all stay.
    """
    scanned = deliveries.where(
        is_workbook() & F.col("decode_error").isNull() & has_detail_sheet()
    ).select("delivery_id", "version")
    return takings.select(*RAW_ROW_COLUMNS).join(scanned, "delivery_id").select(*RAW_ROW_COLUMNS, "version")


def beside_rows(facts: DataFrame, files: DataFrame) -> DataFrame:
    """``facts``, a few numbers per file of ``files``, made ready for a join with the rows of the files.

    A file has hundreds of rows, so its facts go to the rows: neither exchanging
    nor sorting the rows is needed.  Spark expects far more facts than there are
    and would exchange the rows instead, which is left to it only beyond
    ``BROADCAST_FILES``.
    """
    return F.broadcast(facts) if files.count() <= BROADCAST_FILES else facts


def bad_date_summary(takings: DataFrame, day_first: bool = False) -> DataFrame:
    """Per delivery with at least one unparsable date cell: how many and the first one.

    A partial aggregate over two columns, so the shuffle is one row per file.
    """
    bad = takings.select("delivery_id", "row_no", "day_text").where(is_bad_day_text("day_text", day_first))
    return bad.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("bad_rows"),
        F.min(F.struct("row_no", "day_text")).alias("first_bad"),
    )


def rejection_verdicts(deliveries: DataFrame, bad: DataFrame) -> DataFrame:
    """Every delivery with its rejection reason and detail (both null when it is accepted).

    ``bad`` is ``bad_date_summary`` of the delivery's rows.
    """
    d = deliveries.join(bad, "delivery_id", "left")
    missing = [F.when(~F.coalesce(F.array_contains("headers", h), F.lit(False)), F.lit(h)) for h in REQUIRED_HEADERS]
    reason = (
        F.when(F.col("decode_error").isNotNull(), F.lit("decode_error"))
        .when(~has_detail_sheet(), F.lit("missing_sheet"))
        .when(~has_required_headers(), F.lit("missing_column"))
        .when(F.col("bad_rows").isNotNull(), F.lit("bad_date"))
    )
    detail = (
        F.when(F.col("decode_error").isNotNull(), F.concat(F.lit("file could not be opened: "), F.col("decode_error")))
        .when(~has_detail_sheet(), F.concat(
            F.lit(f"no sheet '{DETAIL_SHEET}'; sheets: "),
            F.coalesce(F.array_join("sheet_names", ", "), F.lit("none")),
        ))
        .when(~has_required_headers(), F.concat(F.lit("missing column(s): "), F.concat_ws(", ", *missing)))
        .when(F.col("bad_rows").isNotNull(), F.format_string(
            "row %d: '%s' is not a date (%d bad row(s))",
            F.col("first_bad.row_no"), F.col("first_bad.day_text"), F.col("bad_rows"),
        ))
    )
    return d.select(
        "delivery_id", "source_file", "version", reason.alias("reason"), detail.alias("detail")
    )


def quarantine_files(takings: DataFrame, deliveries: DataFrame, day_first: bool = False) -> DataFrame:
    """Every ``.xlsx`` delivery, of any version, that must be rejected as a whole.

    Columns: delivery_id, source_file, version, reason, detail.  The first
    reason that applies wins: decode_error, missing_sheet, missing_column,
    bad_date.  Blank date cells reject nothing.
    """
    workbooks = deliveries.where(is_workbook())
    return rejection_verdicts(workbooks, bad_date_summary(takings, day_first)).where(F.col("reason").isNotNull())


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """The highest version of each ``.xlsx`` file name (one row per name)."""
    w = Window.partitionBy("source_file").orderBy(F.col("version").desc(), F.col("delivery_id").desc())
    return (
        deliveries.where(is_workbook())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def replace_by_file(takings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rows of the current delivery of every ``.xlsx`` name, unchanged.

    A current delivery without rows (header only, corrupt, no sheet) removes
    every row of that name: older versions never show through.
    """
    current = current_deliveries(deliveries).select("delivery_id")
    return takings.select(*RAW_ROW_COLUMNS).join(current, "delivery_id", "left_semi")


def accepted_deliveries(takings: DataFrame, deliveries: DataFrame, day_first: bool = False) -> DataFrame:
    """Current deliveries that pass every whole-file check."""
    current = current_deliveries(deliveries)
    verdicts = rejection_verdicts(current, bad_date_summary(takings, day_first))
    return verdicts.where(F.col("reason").isNull()).select("delivery_id", "source_file", "version")


def type_rows(takings: DataFrame, deliveries: DataFrame, day_first: bool = False) -> DataFrame:
    """Typed rows: ``ts`` parsed from the date cell, and the error that would reject the file.

    error is 'missing_column' when the delivery lacks a required header, else
    'bad_date' when the date cell is non-blank and unparsable, else null.
    """
    headers = deliveries.select("delivery_id", "headers")
    error = (
        F.when(~has_required_headers(), F.lit("missing_column"))
        .when(is_bad_day_text("day_text", day_first), F.lit("bad_date"))
    )
    return takings.join(headers, "delivery_id", "left").select(
        "delivery_id", "row_no", parse_day_text("day_text", day_first).alias("ts"), "store_code",
        "sales", "refunds", "gift_card", "shopper", "grand_total", error.alias("error"),
    )


def label_stores(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Adds ``store`` (the label of an exactly matching code, else the code) and ``known``.

    The store dimension has one row per code; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    dim = stores.select(F.col("store_code").alias("_code"), F.col("store").alias("_label"))
    joined = rows.join(dim, rows["store_code"] == dim["_code"], "left")
    return joined.withColumn("store", F.coalesce(F.col("_label"), F.col("store_code"))).withColumn(
        "known", F.col("_code").isNotNull()
    ).drop("_code", "_label")


def accepted_rows(takings: DataFrame, deliveries: DataFrame, stores: DataFrame, day_first: bool = False) -> DataFrame:
    """Typed, labelled rows of current accepted deliveries, before equal rows merge.

    Keeps ``delivery_id``, ``source_file`` and ``row_no`` for lineage.
    """
    accepted = beside_rows(accepted_deliveries(takings, deliveries, day_first).select("delivery_id"), deliveries)
    rows = takings.select(*RAW_ROW_COLUMNS).join(accepted, "delivery_id", "left_semi")
    typed = rows.withColumn("ts", parse_day_text("day_text", day_first))
    return label_stores(typed, stores).select(
        "delivery_id", "source_file", "row_no", "store_code", *LEDGER_COLUMNS
    )


def dedup_rows(rows: DataFrame) -> DataFrame:
    """Rows equal in every ledger column (nulls equal) kept once.

    The aggregate runs partially before the shuffle, so a row copied many
    times collapses on the map side instead of landing in one task.
    """
    return rows.select(*LEDGER_COLUMNS).distinct()


def build_ledger(takings: DataFrame, deliveries: DataFrame, stores: DataFrame, day_first: bool = False) -> DataFrame:
    """The ledger: one row per distinct takings row of current, accepted workbooks.

    Columns: store, ts, sales, refunds, gift_card, shopper, grand_total, extras.
    Slash dates are read month first, or day first with ``day_first``.
    """
    return dedup_rows(accepted_rows(takings, deliveries, stores, day_first))
