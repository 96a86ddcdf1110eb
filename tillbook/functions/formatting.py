"""Italian number and date formats for exports and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def italian_amount(x: Column | str) -> Column:
    """Two decimals, '.' between thousands and ',' before decimals: 1.234,56.

    Decimal amounts are formatted exactly; doubles round half-even on their
    exact binary value, so 0.125 prints 0,12 and -0.001 prints -0,00.
    """
    return F.translate(F.format_number(_col(x), 2), ",.", ".,")


def italian_percent(x: Column | str) -> Column:
    """Two decimals with a decimal comma and no grouping: 12345,68."""
    return F.translate(F.format_number(_col(x).cast("double"), 2), ".,", ",")


def italian_date(d: Column | str) -> Column:
    """dd/MM/yyyy."""
    return F.date_format(_col(d), "dd/MM/yyyy")


def italian_datetime(ts: Column | str) -> Column:
    """dd/MM/yyyy HH:mm."""
    return F.date_format(_col(ts), "dd/MM/yyyy HH:mm")


def italian_period(start: Column | str, end: Column | str) -> Column:
    """'dd/MM/yyyy - dd/MM/yyyy'."""
    return F.concat_ws(" - ", italian_date(start), italian_date(end))
