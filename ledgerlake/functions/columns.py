"""Column expressions shared by the parsers and queries.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written exactly as yyyy-MM-dd.
ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"

# A plain decimal number: optional sign, digits with an optional fraction, no
# thousands separators, no exponent.
PLAIN_NUMBER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else, or an impossible day, is NULL."""
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def plain_number(text: Column) -> Column:
    """Decimal text to double; blanks, words, '-', '.', and numbers with commas are NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_NUMBER_TEXT), trimmed.try_cast("double"))


def json_number(text: Column) -> Column:
    """A number as a JSON parser reads it (exponent allowed), else NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"), trimmed.try_cast("double"))


def nan_to_null(c: Column) -> Column:
    """NaN is missing data, not a number greater than all others."""
    return F.when(~F.isnan(c), c)


def to_whole(c: Column) -> Column:
    """Truncate toward zero to a bigint; out-of-range values are NULL."""
    return F.when(c.between(-9.2e18, 9.2e18), c.cast("bigint"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL on a zero or NULL base."""
    return F.when(den != 0, num / den)


def intraday_change(open_: Column, close: Column) -> tuple[Column, Column]:
    """close - open and its percent of open, rounded to 4 places; NULL when open is NULL or 0."""
    change = F.when(open_.isNotNull() & (open_ != 0), close - open_)
    return change, F.round(change / open_ * 100, 4)


def utc_date_from_millis(ms: Column) -> Column:
    """Calendar date (UTC) of epoch milliseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def lit_date(value) -> Column:
    return F.to_date(F.lit(str(value)))
