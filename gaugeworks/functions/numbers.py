"""Strict parsing of numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with '.' as separator: optional sign, digits with an
# optional fraction, optional exponent, optional blanks around it.
DECIMAL_TEXT_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_decimal_text(text: Column | str) -> Column:
    return _c(text).rlike(DECIMAL_TEXT_PATTERN)


def parse_decimal_text(text: Column | str) -> Column:
    """Double value of a plain decimal text, else NULL ('1,5', 'NaN', 'Infinity', '')."""
    t = _c(text)
    trimmed = F.regexp_replace(t, r"^\s+|\s+$", "")
    return F.when(is_decimal_text(t), trimmed.try_cast("double"))


def decimal_code_text(text: Column | str) -> Column:
    """A code written as a decimal ('70000.0') back to its text form ('70000')."""
    t = _c(text)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(F.regexp_replace(t, r"\.0$", ""))


def truncate_to_int(x: Column) -> Column:
    """Truncate a double toward zero to INT; NaN, infinities and overflow give NULL."""
    safe = F.when(~F.isnan(x) & (F.abs(x) < F.lit(2147483648.0)), x)
    return safe.cast("int")
