"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["payloads", "circuits", "races", "results", "laps", "pitstops", "qualifying", "sprint",
          "driverstandings", "constructorstandings", "drivers"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def duck_rows(base: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        p = f"{base}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(norm(x) for x in r) for r in cur.fetchall()]


def close(x, y) -> bool:
    """Equal values, floats equal up to rounding of the last digits (sums
    taken in a different order can differ there)."""
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-5)
    return x == y


def unmatched(a: list, b: list) -> tuple[list, list]:
    """Rows of ``a`` and of ``b`` left over after pairing equal rows, then
    rows that are equal up to float rounding."""
    ca, cb = Counter(a), Counter(b)
    left, right = list((ca - cb).elements()), list((cb - ca).elements())
    rest = []
    for r in left:
        k = next((i for i, s in enumerate(right) if len(s) == len(r) and all(close(x, y) for x, y in zip(r, s))), None)
        if k is None:
            rest.append(r)
        else:
            right.pop(k)
    return rest, right


def assert_same(df, base: str, sql: str, ordered: bool = False) -> None:
    rows = [tuple(norm(x) for x in r) for r in df.collect()]
    cols, expected = duck_rows(base, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    if ordered:
        assert len(rows) == len(expected) and all(
            len(r) == len(s) and all(close(x, y) for x, y in zip(r, s)) for r, s in zip(rows, expected)
        ), f"first rows spark: {rows[:3]} sql: {expected[:3]}"
    else:
        a, b = unmatched(rows, expected)
        assert not a and not b, f"only spark: {a[:3]} only sql: {b[:3]}"
