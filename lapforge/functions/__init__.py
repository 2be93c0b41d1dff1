"""Column expressions used across the library. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from lapforge.functions.text import clean_text, full_name, status_in_list, DNF_STATUSES
from lapforge.functions.casts import (
    NUMERIC_PATTERN,
    INTEGER_PATTERN,
    lenient_int,
    lenient_double,
    lenient_bigint,
    strict_int,
    strict_date,
    text_int,
    text_number,
    flexible_date,
    iso_date,
)

__all__ = [
    "clean_text",
    "full_name",
    "status_in_list",
    "DNF_STATUSES",
    "NUMERIC_PATTERN",
    "INTEGER_PATTERN",
    "lenient_int",
    "lenient_double",
    "lenient_bigint",
    "strict_int",
    "strict_date",
    "text_int",
    "text_number",
    "flexible_date",
    "iso_date",
]
