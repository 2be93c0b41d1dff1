"""The cleaning rules spelled as portable SQL text (DuckDB dialect).

Used to write reference SQL for jobs, which tests run on DuckDB over the same
Parquet tables and compare with the Spark result. The SQL deliberately avoids
dialect defaults that differ from Spark (trim of no-break spaces, decimal
rounding, NULL ordering), stating each rule explicitly instead.
"""

from __future__ import annotations

NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
INT = r"[+-]?[0-9]+"
LAP = r"(([0-9]+):)?([0-9]+)\.([0-9]{3})"


def strip(x: str) -> str:
    """Remove leading/trailing spaces and no-break spaces."""
    return f"regexp_replace({x}, '^[ \\x{{00a0}}]+|[ \\x{{00a0}}]+$', '', 'g')"


def c(x: str) -> str:
    """Stripped text, NULL when empty."""
    return f"NULLIF({strip(x)}, '')"


def i(x: str) -> str:
    """Lenient integer: numeric text rounded half away from zero."""
    return f"(CASE WHEN regexp_full_match({c(x)}, '{NUM}') THEN TRY_CAST(round(TRY_CAST({c(x)} AS DOUBLE)) AS INTEGER) END)"


def f(x: str) -> str:
    """Lenient double."""
    return f"(CASE WHEN regexp_full_match({c(x)}, '{NUM}') THEN TRY_CAST({c(x)} AS DOUBLE) END)"


def bigint(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({c(x)}, '{INT}') THEN TRY_CAST({c(x)} AS BIGINT) END)"


def date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c(x)}, '[0-9]{{4}}[-/][0-9]{{2}}[-/][0-9]{{2}}') "
        f"THEN TRY_CAST(replace({c(x)}, '/', '-') AS DATE) END)"
    )


def tint(x: str) -> str:
    """Trimmed whole-number text as INTEGER (keys such as season and round)."""
    return f"(CASE WHEN regexp_full_match({strip(x)}, '{INT}') THEN TRY_CAST({strip(x)} AS INTEGER) END)"


def tnum(x: str) -> str:
    """Trimmed numeric text as DOUBLE."""
    return f"(CASE WHEN regexp_full_match({strip(x)}, '{NUM}') THEN TRY_CAST({strip(x)} AS DOUBLE) END)"


def lap_ms(x: str) -> str:
    """Trimmed 'm:ss.fff' or 'ss.fff' as milliseconds."""
    s = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '{LAP}') THEN "
        f"COALESCE(TRY_CAST(NULLIF(regexp_extract({s}, '{LAP}', 2), '') AS BIGINT), 0) * 60000 "
        f"+ TRY_CAST(regexp_extract({s}, '{LAP}', 3) AS BIGINT) * 1000 "
        f"+ TRY_CAST(regexp_extract({s}, '{LAP}', 4) AS BIGINT) END)"
    )


KIND_SQL = {"id": lambda x: x, "text": c, "int": i, "double": f, "bigint": bigint, "date": date}


def conform_sql(rules, table: str) -> str:
    """SELECT statement applying conform rules to ``table``."""
    cols = ",\n  ".join(f"{KIND_SQL[kind](q(src))} AS {out}" for out, kind, src in rules)
    return f"SELECT\n  {cols}\nFROM {table}"


def q(name: str) -> str:
    return '"' + name + '"'
