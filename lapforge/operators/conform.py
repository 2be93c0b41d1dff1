"""Typed cleaning of flat text tables.

A conform rule maps one output column to one source column and a kind:

* ``id``     - passed through untouched
* ``text``   - blanks stripped, empty text NULL ('N/A' survives)
* ``int``    - lenient integer (rounded half away from zero)
* ``bigint`` - whole number as BIGINT
* ``double`` - lenient double
* ``date``   - yyyy-mm-dd or yyyy/mm/dd as DATE
* ``strict_int`` / ``strict_date`` - ANSI casts that fail the query on bad input

The operator is a single projection: no filter, no shuffle, one output row per
input row.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapforge.functions.casts import (
    flexible_date,
    lenient_bigint,
    lenient_double,
    lenient_int,
    strict_date,
    strict_int,
)
from lapforge.functions.text import clean_text

KINDS = {
    "id": lambda c: F.col(c),
    "text": clean_text,
    "int": lenient_int,
    "bigint": lenient_bigint,
    "double": lenient_double,
    "date": flexible_date,
    "strict_int": strict_int,
    "strict_date": strict_date,
    "strict_text": lambda c: F.col(c).cast("string"),
}

Rule = tuple[str, str, str]


def conform_column(kind: str, source: str) -> Column:
    if kind not in KINDS:
        raise ValueError(f"unknown conform kind {kind!r}")
    return KINDS[kind](source)


def conform(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Project ``df`` through ``rules`` of (output name, kind, source column)."""
    return df.select(*[conform_column(kind, src).alias(out) for out, kind, src in rules])
