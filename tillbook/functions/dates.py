"""Parsing the business date cell and calendar helpers.

The date cell arrives as text in one of four layouts.  Parsing is strict:
``31/02/2024``, ``2024-13-01`` or a bare number are not dates, and a value that
fails every layout is flagged so that its whole file can be rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of the date cell: ISO yyyy-MM-dd, or month-first MM/dd/yyyy,
# each optionally followed by a time of day HH:mm:ss.
ISO_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
BARE_ISO_LAYOUT = ISO_LAYOUT.removesuffix("$") + r"\z"
# The slash layout; which of its first two fields is the month is a parameter.
MONTH_FIRST_LAYOUT = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


# White space that people and spreadsheets leave around a value: ASCII, no-break and typographic spaces.
WHITE_SPACE = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


def _trimmed(text: Column | str) -> Column:
    return F.trim(_col(text), F.lit(WHITE_SPACE))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_text(text: Column | str, day_first: bool = False) -> Column:
    """Naive timestamp of a date cell, or null when blank or unparsable.

    The layout is recognised by its shape first, so a value is parsed at most
    once; slash dates are rewritten to ISO order (month first by default,
    dd/MM/yyyy with ``day_first``), and the string-to-timestamp cast then
    validates the calendar (31/02/2024, 2024-13-01 or 24:00:00 give null).
    Most cells are ISO dates without white space, which need no trimming.
    Everything stays in generated code: no date formatter is tried and
    rejected per value.
    """
    trimmed = _trimmed(text)
    order = "$3-$2-$1$4" if day_first else "$3-$1-$2$4"
    iso = (
        F.when(_col(text).rlike(BARE_ISO_LAYOUT), _col(text))
        .when(trimmed.rlike(ISO_LAYOUT), trimmed)
        .when(trimmed.rlike(MONTH_FIRST_LAYOUT), F.regexp_replace(trimmed, MONTH_FIRST_LAYOUT, order))
    )
    return iso.try_cast("timestamp_ntz")


def is_blank(text: Column | str) -> Column:
    """True when the cell is null or only white space."""
    return _col(text).isNull() | (_trimmed(text) == "")


def is_bad_day_text(text: Column | str, day_first: bool = False) -> Column:
    """True when the cell holds text that is not a date in any accepted layout."""
    return parse_day_text(text, day_first).isNull() & ~is_blank(text)


def to_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp (drops the time of day)."""
    return F.to_date(_col(ts))


def month_start(day: Column | str) -> Column:
    return F.trunc(_col(day), "month").cast("date")


def iso_weekday(day: Column | str) -> Column:
    """ISO day of the week, 1 = Monday to 7 = Sunday."""
    return ((F.dayofweek(_col(day)) + 5) % 7 + 1).cast("int")


def at_midnight(day: Column | str) -> Column:
    """Midnight of a date as a naive timestamp."""
    return _col(day).cast("date").cast("timestamp_ntz")


def in_closed_range(ts: Column | str, start: Column, end: Column) -> Column:
    """start 00:00 <= ts <= end 00:00: both ends inclusive, both at midnight.

    A row timed after midnight on the end date is outside the range, and a
    reversed range matches nothing.
    """
    t = _col(ts)
    return (t >= at_midnight(start)) & (t <= at_midnight(end))


def easter_sunday(year: Column | str) -> Column:
    """Gregorian Easter Sunday of a year (anonymous Gregorian algorithm, as in Meeus)."""
    y = _col(year).cast("int")
    a = y % 19
    b = F.floor(y / 100).cast("int")
    c = y % 100
    d = F.floor(b / 4).cast("int")
    e = b % 4
    f = F.floor((b + 8) / 25).cast("int")
    g = F.floor((b - f + 1) / 3).cast("int")
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4).cast("int")
    k = c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * l_) / 451).cast("int")
    n = h + l_ - 7 * m + 114
    month = F.floor(n / 31).cast("int")
    day = n % 31 + 1
    return F.make_date(y, month, day)
