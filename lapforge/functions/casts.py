"""Lenient and strict casts from feed text.

The feed stores every value as text. Silver tables read numbers leniently:
anything that is not a plain decimal or exponent number becomes NULL rather
than failing the job. Integers are read as exact decimals and rounded half away
from zero, so half points ('12.5') become 13 rather than NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapforge.functions.text import clean_text, strip_blanks

# A decimal number with optional sign, fraction and exponent.
NUMERIC_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed whole number.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Calendar dates as the feed writes them: ISO with '-' or with '/'.
DATE_PATTERN = r"^[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _numeric(s: Column) -> Column:
    return s.rlike(NUMERIC_PATTERN)


def lenient_int(c: str | Column) -> Column:
    """Cleaned text read as a number, rounded half away from zero to INT.
    NULL when not numeric or out of the INT range. Text that is the very way an
    INT is written, as most is, needs no cleaning, pattern or decimal."""
    plain = _col(c).try_cast("int")
    s = clean_text(c)
    exact = s.try_cast("decimal(38,18)")
    return F.when(plain.cast("string") == _col(c), plain).when(_numeric(s), F.round(exact, 0).try_cast("int"))


def lenient_bigint(c: str | Column) -> Column:
    """Cleaned text that is a whole number, as BIGINT; otherwise NULL."""
    s = clean_text(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))


def lenient_double(c: str | Column) -> Column:
    """Cleaned text read as DOUBLE; NULL when not numeric."""
    s = clean_text(c)
    return F.when(_numeric(s), s.try_cast("double"))


def text_int(c: str | Column) -> Column:
    """Text without surrounding blanks that is a whole number, as INT.
    Used for keys such as season, round and lap number in reports."""
    s = strip_blanks(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def text_number(c: str | Column) -> Column:
    """Text without surrounding blanks read as DOUBLE; NULL if not numeric."""
    s = strip_blanks(c)
    return F.when(_numeric(s), s.try_cast("double"))


def text_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Text without surrounding blanks read as an exact decimal; NULL if not numeric."""
    s = strip_blanks(c)
    return F.when(_numeric(s), s.try_cast(f"decimal({precision},{scale})"))


def strict_int(c: str | Column) -> Column:
    """Text to INT, failing the query on bad input (ANSI cast). Decimal text
    is rounded half away from zero by way of an exact decimal."""
    return F.round(_col(c).cast("decimal(38,18)"), 0).cast("int")


def strict_date(c: str | Column) -> Column:
    """Text to DATE, failing the query on bad input."""
    return F.to_date(_col(c), "yyyy-MM-dd")


def flexible_date(c: str | Column) -> Column:
    """Cleaned text as a DATE when it is yyyy-mm-dd or yyyy/mm/dd; else NULL."""
    s = clean_text(c)
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(F.translate(s, "/", "-"), "yyyy-MM-dd"))


def iso_date(c: str | Column) -> Column:
    """Text as a DATE only when it is exactly yyyy-mm-dd; else NULL."""
    s = _col(c)
    return F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))
