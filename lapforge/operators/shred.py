"""Spec-driven JSON shredding.

A :class:`ShredSpec` names a *row path* - a dotted path from the document root
with any number of ``[*]`` steps - and, per output column, a *value path*, a
type, a nullable flag and a default. :func:`shred` turns a DataFrame with one
JSON document per row into one output row per match of the row path.

The document is parsed once into Spark's binary ``VARIANT`` form with
``try_parse_json`` (malformed text and objects with a repeated key give NULL
and therefore no rows). Each ``[*]`` step is one ``explode`` of the list at
that point. Values needed from enclosing objects are extracted *before* the
next explode, so a child row never carries a copy of its parent document.
Everything is a built-in expression: no Python runs on the executors and the
operator adds no shuffle.

Value paths:

* ``@.a.b`` or ``a.b`` - relative to the matched row.
* ``^N.a.b``           - relative to the Nth enclosing object, counting only
  objects from which a key step was taken (lists never count); ``^1`` is the
  nearest. ``^0`` or an ``N`` beyond the root give NULL.
* ``a[0].b``           - the first element of a list.
* a path containing ``[*]`` returns the whole list as JSON text for ``String``
  columns and NULL for other types.
* an empty path gives a constant column that always takes the default.

Numbers: the binary variant form normalises numbers (68.0 becomes 68). A
column with ``raw_number`` set recovers a number's text from one extra
``from_json`` pass over the document, which keeps plain decimal forms such as
68.0 or 12.5 as written; exponent forms come back in plain decimal form.

Missing values: ``absent`` (text written when the key does not exist) lets the
same operator produce the feed's flat tables, which write ``'N/A'`` for an
absent key and keep an explicit JSON null as NULL. ``default`` replaces both a
missing and a null value before the cast; when the column is not nullable it
also replaces a value that fails to cast.
"""

from __future__ import annotations

import csv
import re
from dataclasses import dataclass, field
from pathlib import Path
from typing import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapforge.functions.documents import whole_json_sql
from lapforge.functions.casts import INTEGER_PATTERN, NUMERIC_PATTERN

# Spec type name -> (Spark type, lower bound, upper bound) for integer types.
# Unsigned types are widened to the next signed type and range-checked.
INTEGER_TYPES = {
    "Int8": (T.ByteType(), -(2**7), 2**7 - 1),
    "Int16": (T.ShortType(), -(2**15), 2**15 - 1),
    "Int32": (T.IntegerType(), -(2**31), 2**31 - 1),
    "Int64": (T.LongType(), -(2**63), 2**63 - 1),
    "UInt8": (T.ShortType(), 0, 2**8 - 1),
    "UInt16": (T.IntegerType(), 0, 2**16 - 1),
    "UInt32": (T.LongType(), 0, 2**32 - 1),
    "UInt64": (T.DecimalType(20, 0), 0, 2**64 - 1),
}
OTHER_TYPES = {
    "Float32": T.FloatType(),
    "Float64": T.DoubleType(),
    "String": T.StringType(),
    "Boolean": T.BooleanType(),
    "Date": T.DateType(),
    "Datetime": T.TimestampNTZType(),
}
SPEC_TYPES = tuple(INTEGER_TYPES) + tuple(OTHER_TYPES)

# Text read as true / false by the Boolean type.
TRUE_WORDS = ("true", "1", "yes", "y")
FALSE_WORDS = ("false", "0", "no", "n")


class SpecError(ValueError):
    """A shred spec that cannot be applied."""


def spark_type(dtype: str) -> T.DataType:
    if dtype in INTEGER_TYPES:
        return INTEGER_TYPES[dtype][0]
    if dtype in OTHER_TYPES:
        return OTHER_TYPES[dtype]
    raise SpecError(f"unknown type {dtype!r}; expected one of {', '.join(SPEC_TYPES)}")


@dataclass(frozen=True)
class Field:
    """One output column of a shred spec."""

    name: str
    path: str
    dtype: str = "String"
    nullable: bool = True
    default: str | None = None
    absent: str | None = None
    raw_number: bool = False
    date_format: str = "yyyy-MM-dd"

    def __post_init__(self):
        spark_type(self.dtype)


@dataclass(frozen=True)
class ShredSpec:
    """A row path plus the output columns, in order."""

    table: str
    row_path: str
    fields: tuple[Field, ...] = field(default_factory=tuple)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, spark_type(f.dtype), True) for f in self.fields])

    @classmethod
    def from_csv(cls, path: str | Path, table: str | None = None) -> "ShredSpec":
        """Read a spec file with the columns table_name, row_path, target_name,
        value_path, dtype, nullable and default. The row path comes from the
        first line. A default that is empty or 'none' (any case) means none."""
        p = Path(path)
        if not p.exists():
            raise SpecError(f"no spec file {p}")
        with p.open(newline="", encoding="utf-8") as fh:
            rows = list(csv.DictReader(fh))
        if not rows:
            raise SpecError(f"spec {p} has no rows")
        if "row_path" not in rows[0]:
            raise SpecError(f"spec {p} has no row_path column")
        fields = []
        for r in rows:
            default = (r.get("default") or "").strip()
            if default.lower() in ("", "none"):
                default = None
            nullable = (r.get("nullable") or "true").strip().lower() not in ("false", "0", "no")
            fields.append(
                Field(
                    name=r["target_name"],
                    path=(r.get("value_path") or "").strip(),
                    dtype=(r.get("dtype") or "String").strip(),
                    nullable=nullable,
                    default=default,
                )
            )
        return cls(table=table or p.stem, row_path=rows[0]["row_path"].strip(), fields=tuple(fields))


# ---------------------------------------------------------------------------
# Path handling


_STEP = re.compile(r"([^.\[\]]+)|\[(\*|[0-9]+)\]")


def _steps(path: str) -> list[str | int]:
    """'a.b[*].c[0]' -> ['a', 'b', '*', 'c', 0]."""
    out: list[str | int] = []
    for key, idx in _STEP.findall(path):
        if key:
            out.append(key)
        elif idx == "*":
            out.append("*")
        else:
            out.append(int(idx))
    return out


def _json_path(steps: Sequence[str | int]) -> str:
    parts = ["$"]
    for s in steps:
        if isinstance(s, int):
            parts.append(f"[{s}]")
        else:
            parts.append("['" + s.replace("'", "\\'") + "']")
    return "".join(parts)


@dataclass
class _Level:
    """A list level of the row path: values are read relative to its element."""

    # steps from this level's root to the next list (None at the last level)
    to_next: list[str | int] | None
    # objects from which key steps are taken at this level: steps from the root
    key_objects: list[list[str | int]]
    # the row path ends in a key step, so the "list" is that single value
    single: bool = False


def _levels(row_path: str) -> list[_Level]:
    steps = _steps(row_path)
    if not steps:
        raise SpecError("empty row path")
    levels: list[_Level] = []
    cur: list[str | int] = []
    objs: list[list[str | int]] = []
    for s in steps:
        if s == "*":
            levels.append(_Level(to_next=list(cur), key_objects=objs))
            cur, objs = [], []
        elif isinstance(s, int):
            cur.append(s)
        else:
            objs.append(list(cur))
            cur.append(s)
    if cur:
        # The row path ends in a key step: the matched row is that value.
        levels.append(_Level(to_next=list(cur), key_objects=objs, single=True))
        levels.append(_Level(to_next=None, key_objects=[]))
    else:
        levels.append(_Level(to_next=None, key_objects=[]))
    return levels


def _resolve(f: Field, levels: list[_Level]) -> tuple[int, list[str | int]] | None:
    """Map a value path to (level index, steps from that level's root).
    None means the value is always missing."""
    path = f.path
    last = len(levels) - 1
    if path == "":
        return None
    m = re.match(r"^\^([0-9]*)(?:\.(.*))?$", path)
    if m:
        if m.group(1) == "":
            raise SpecError(f"column {f.name}: '^' needs a level number")
        n = int(m.group(1))
        rest = _steps(m.group(2) or "")
        # ancestors, nearest first
        ancestors: list[tuple[int, list[str | int]]] = []
        for li, lv in enumerate(levels):
            for obj in lv.key_objects:
                ancestors.append((li, obj))
        ancestors.reverse()
        if n < 1 or n > len(ancestors):
            return None
        li, obj = ancestors[n - 1]
        return li, obj + rest
    if path.startswith("@"):
        path = path[1:].lstrip(".")
    return last, _steps(path)


# ---------------------------------------------------------------------------
# Value expressions
#
# Expressions are written as Spark SQL text and handed to ``selectExpr``: a
# spec of a few dozen columns then costs one parse per projection instead of
# thousands of client-side Column calls, and the plan is the same.


def _lit(s: str) -> str:
    """A Spark SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _q(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def _ddl(dtype: str) -> str:
    return spark_type(dtype).simpleString()


def variant_text(v: str) -> str:
    """Text of a variant value: strings as they are, anything else as JSON."""
    return f"coalesce(try_variant_get({v}, '$', 'string'), to_json({v}))"


def _raw_value(v: str, steps: list[str | int]) -> str:
    """The variant at ``steps`` below variant ``v`` (SQL NULL when absent).
    A ``[*]`` step returns the list itself, or NULL when it is not a list."""
    if "*" in steps:
        x = f"try_variant_get({v}, {_lit(_json_path(steps[: steps.index('*')]))}, 'variant')"
        return f"CASE WHEN try_variant_get({x}, '$', 'array<variant>') IS NOT NULL THEN {x} END"
    return f"try_variant_get({v}, {_lit(_json_path(steps))}, 'variant')"


def _typed(text: str, f: Field) -> str:
    """Cast text to the column type; NULL when it does not parse."""
    dtype = f.dtype
    if dtype == "String":
        return text
    if dtype in INTEGER_TYPES:
        _, lo, hi = INTEGER_TYPES[dtype]
        d = f"CASE WHEN {text} RLIKE {_lit(INTEGER_PATTERN)} THEN try_cast({text} AS decimal(38,0)) END"
        ok = f"{d} BETWEEN CAST('{lo}' AS decimal(38,0)) AND CAST('{hi}' AS decimal(38,0))"
        return f"CASE WHEN {ok} THEN try_cast({d} AS {_ddl(dtype)}) END"
    if dtype in ("Float32", "Float64"):
        return f"CASE WHEN {text} RLIKE {_lit(NUMERIC_PATTERN)} THEN try_cast({text} AS {_ddl(dtype)}) END"
    if dtype == "Boolean":
        true_words = ", ".join(_lit(w) for w in TRUE_WORDS)
        false_words = ", ".join(_lit(w) for w in FALSE_WORDS)
        return (
            f"CASE WHEN lower({text}) IN ({true_words}) THEN true "
            f"WHEN lower({text}) IN ({false_words}) THEN false END"
        )
    if dtype == "Date":
        parsed = f"try_to_date({text}, {_lit(f.date_format)})"
        if f.date_format == "yyyy-MM-dd":
            return f"CASE WHEN {text} RLIKE {_lit(r'^[0-9]{4}-[0-9]{2}-[0-9]{2}$')} THEN {parsed} END"
        return parsed
    if dtype == "Datetime":
        has_zone = f"{text} RLIKE {_lit(r'(Z|[+-][0-9]{2}:?[0-9]{2})$')}"
        as_utc = f"convert_timezone(current_timezone(), 'UTC', try_cast(try_cast({text} AS timestamp) AS timestamp_ntz))"
        return f"CASE WHEN {has_zone} THEN {as_utc} ELSE try_cast({text} AS timestamp_ntz) END"
    raise SpecError(f"unknown type {dtype!r}")


def _finish(f: Field, value: str | None, raw_text: str | None) -> str:
    """Apply missing-value rules, defaults and the cast for one column whose
    variant value is in column ``value`` (None: always missing)."""
    null_text = "CAST(NULL AS STRING)"
    if value is None:
        text, absent, is_null = null_text, "true", "false"
    else:
        absent = f"({value} IS NULL)"
        is_null = f"coalesce(is_variant_null({value}), false)"
        if f.dtype != "String" and f.path and "[*]" in f.path:
            text = null_text
        else:
            shown = variant_text(value) if raw_text is None else f"coalesce({raw_text}, {variant_text(value)})"
            text = f"CASE WHEN NOT {is_null} THEN {shown} END"
    target = _ddl(f.dtype)
    if f.default is not None:
        pre = f"CASE WHEN {absent} OR {is_null} THEN {_lit(f.default)} ELSE {text} END"
        out = _typed(pre, f)
        if not f.nullable:
            out = f"coalesce({out}, {_typed(_lit(f.default), f)})"
        return f"CAST({out} AS {target})"
    out = _typed(text, f)
    if f.absent is not None:
        out = f"CASE WHEN {absent} THEN {_typed(_lit(f.absent), f)} ELSE {out} END"
    return f"CAST({out} AS {target})"


# ---------------------------------------------------------------------------
# Raw number text


def _raw_schema(levels: list[_Level], leaves: list[list[str]]) -> T.DataType:
    """A from_json schema that mirrors the row path down to the given text
    leaves, so the exact JSON text of numbers can be recovered (the binary
    variant form normalises numbers, e.g. 68.0 to 68). Leaf paths hold keys
    only and are merged into one struct, so each document is parsed once."""
    tree: dict = {}
    for steps in leaves:
        node = tree
        for k in steps[:-1]:
            node = node.setdefault(k, {})
        node.setdefault(steps[-1], None)

    def build(node: dict) -> T.DataType:
        return T.StructType([T.StructField(k, T.StringType() if v is None else build(v)) for k, v in node.items()])

    def nest(steps: list[str | int], inner: T.DataType) -> T.DataType:
        for s in reversed(steps):
            inner = T.ArrayType(inner) if isinstance(s, int) else T.StructType([T.StructField(s, inner)])
        return inner

    t: T.DataType = build(tree)
    for lv in reversed(levels[:-1]):
        t = nest(lv.to_next, T.ArrayType(t))
    return t


def _navigate(c: str, steps: list[str | int]) -> str:
    for s in steps:
        c = f"try_element_at({c}, {s + 1})" if isinstance(s, int) else f"{c}.{_q(s)}"
    return c


# ---------------------------------------------------------------------------


def shred(
    df: DataFrame,
    spec: ShredSpec,
    column: str = "body",
    keep: Iterable[str] = (),
    parsed: str | None = None,
    positions: str | None = None,
) -> DataFrame:
    """One output row per match of ``spec.row_path`` in each document.

    ``column`` holds JSON text; ``parsed`` may instead name a VARIANT column
    that was already parsed. ``keep`` lists input columns copied to every
    output row, after the spec columns. Documents that are NULL, malformed or
    have a repeated key give no rows. A shred with no matches still has the
    full, typed schema.
    """
    keep = [_q(k) for k in keep]
    levels = _levels(spec.row_path)
    last = len(levels) - 1
    resolved = {f.name: _resolve(f, levels) for f in spec.fields}

    doc = _q(parsed) if parsed else whole_json_sql(_q(column))
    raw_fields = [
        f.name
        for f in spec.fields
        if f.raw_number
        and resolved[f.name] is not None
        and resolved[f.name][0] == last
        and resolved[f.name][1]
        and all(isinstance(x, str) and x != "*" for x in resolved[f.name][1])
    ]
    if raw_fields and not parsed and not any(lv.single for lv in levels):
        sch = _raw_schema(levels, [resolved[n][1] for n in raw_fields])
        cur = df.select(*[F.expr(k) for k in keep], F.expr(doc).alias("__el"), F.from_json(F.col(column), sch).alias("__raw"))
        raws = ["__raw"]
    else:
        cur = df.selectExpr(*keep, f"{doc} AS __el")
        raw_fields, raws = [], []
    carried: list[str] = []

    for li, lv in enumerate(levels):
        exprs = [
            f"{_raw_value('__el', resolved[f.name][1])} AS {_q('__v_' + f.name)}"
            for f in spec.fields
            if resolved[f.name] is not None and resolved[f.name][0] == li
        ]
        prev = [_q(c) for c in carried]
        carried += [
            "__v_" + f.name for f in spec.fields if resolved[f.name] is not None and resolved[f.name][0] == li
        ]
        if lv.to_next is None:
            cur = cur.selectExpr(*keep, *prev, *exprs, *raws)
            break
        path = _lit(_json_path(lv.to_next))
        if lv.single:
            one = f"try_variant_get(__el, {path}, 'variant')"
            nxt = f"CASE WHEN {one} IS NOT NULL THEN array({one}) END"
        else:
            nxt = f"try_variant_get(__el, {path}, 'array<variant>')"
        cur = cur.selectExpr(*keep, *prev, *exprs, *raws, f"posexplode({nxt}) AS (__pos, __el)")
        # follow the raw text structure down to the exploded element
        nav = [f"try_element_at({_navigate(c, lv.to_next)}, __pos + 1) AS {c}" for c in raws]
        pos = [f"__pos AS __pos{li}"] if positions and not lv.single else []
        cur = cur.selectExpr(*keep, *[_q(c) for c in carried], *pos, "__el", *nav)
        if pos:
            carried.append(f"__pos{li}")

    out = []
    for f in spec.fields:
        r = resolved[f.name]
        value = None if r is None else _q("__v_" + f.name)
        raw = _navigate("__raw", r[1]) if f.name in raw_fields else None
        out.append(f"{_finish(f, value, raw)} AS {_q(f.name)}")
    if positions:
        pos_cols = sorted(c for c in carried if c.startswith("__pos"))
        out.append(f"array({', '.join(pos_cols)}) AS {_q(positions)}")
    return cur.selectExpr(*out, *keep)


def empty_like(spark, spec: ShredSpec, extra: T.StructType | None = None) -> DataFrame:
    """A zero-row DataFrame with the spec's schema (plus ``extra`` columns)."""
    fields = list(spec.schema.fields) + (list(extra.fields) if extra else [])
    return spark.createDataFrame([], T.StructType(fields))
