"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of feed text: the plain space and the
# no-break space. Tabs are deliberately kept.
BLANKS = " \u00a0"

# Status values (compared lower-cased and stripped) that mark a result as
# "did not finish".
DNF_STATUSES = ("dnf", "dsq", "did not finish", "disqualified")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: str | Column) -> Column:
    """Remove leading and trailing spaces and no-break spaces."""
    return F.btrim(_col(c), F.lit(BLANKS))


def clean_text(c: str | Column) -> Column:
    """Strip blanks; empty text becomes NULL. The literal text 'N/A' survives."""
    s = strip_blanks(c)
    return F.when(s != F.lit(""), s)


def full_name(given: str | Column, family: str | Column) -> Column:
    """Given name, one space, family name; NULL if either part is NULL."""
    return F.concat(_col(given), F.lit(" "), _col(family))


def status_in_list(status: str | Column, statuses=DNF_STATUSES) -> Column:
    """True when the stripped, lower-cased status is one of ``statuses``.
    NULL status gives NULL, so callers combine it with ``coalesce``."""
    return F.lower(strip_blanks(status)).isin(list(statuses))
