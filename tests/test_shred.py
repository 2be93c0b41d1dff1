import json

import pytest
from pyspark.sql import functions as F

from lapforge.operators.shred import Field, ShredSpec, SpecError, shred


def docs(spark, *bodies):
    return spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "id int, body string")


def test_missing_key_empty_list_and_object_give_no_rows_with_full_schema(spark):
    spec = ShredSpec("t", "a.items[*]", (Field("x", "@.x", "Int32"), Field("y", "@.y")))
    out = shred(docs(spark, '{"b": 1}', '{"a": {"items": []}}', '{"a": {"items": {"x": 1}}}'), spec)
    assert out.count() == 0
    assert out.schema.simpleString() == "struct<x:int,y:string>"


def test_scalar_and_null_elements_still_make_rows(spark):
    spec = ShredSpec("t", "items[*]", (Field("a", "@.a", "Int32"),))
    out = shred(docs(spark, '{"items": [{"a": 1}, 3, null]}'), spec)
    assert sorted([r.a for r in out.collect()], key=lambda v: (v is None, v)) == [1, None, None]


def test_ancestor_levels(spark):
    body = json.dumps({"MRData": {"T": {"L": [{"season": "2024", "S": [{"p": "1"}, {"p": "2"}]}]}}})
    spec = ShredSpec(
        "t",
        "MRData.T.L[*].S[*]",
        (
            Field("p", "@.p"),
            Field("season", "^1.season"),
            Field("t_has", "^2.L", "String"),
            Field("zero", "^0.x"),
            Field("far", "^99.x"),
        ),
    )
    rows = shred(docs(spark, body), spec).collect()
    assert [(r.p, r.season, r.zero, r.far) for r in rows] == [("1", "2024", None, None), ("2", "2024", None, None)]
    assert json.loads(rows[0].t_has)[0]["season"] == "2024"
    with pytest.raises(SpecError):
        shred(docs(spark, body), ShredSpec("t", "MRData.T.L[*]", (Field("bad", "^.x"),)))


def test_integer_types_are_range_checked(spark):
    spec = ShredSpec("t", "r", (Field("a", "@.a", "Int8"), Field("b", "@.b", "UInt8"), Field("c", "@.c", "UInt8")))
    row = shred(docs(spark, '{"r": {"a": "300", "b": "-1", "c": "255"}}'), spec).first()
    assert (row.a, row.b, row.c) == (None, None, 255)


def test_defaults_for_nullable_and_non_nullable_columns(spark):
    spec = ShredSpec(
        "t",
        "items[*]",
        (Field("n", "@.v", "Int32", nullable=True, default="0"), Field("nn", "@.v", "Int32", nullable=False, default="0")),
    )
    out = shred(docs(spark, '{"items": [{}, {"v": null}, {"v": "abc"}]}'), spec).collect()
    assert [(r.n, r.nn) for r in out] == [(0, 0), (0, 0), (None, 0)]


def test_absent_and_null_are_told_apart(spark):
    spec = ShredSpec("t", "items[*]", (Field("q3", "@.Q3", absent="N/A"),))
    out = shred(docs(spark, '{"items": [{"Q3": "1:20.000"}, {}, {"Q3": null}]}'), spec).collect()
    assert [r.q3 for r in out] == ["1:20.000", "N/A", None]


def test_invalid_json_and_repeated_keys_give_no_rows(spark):
    spec = ShredSpec("t", "items[*]", (Field("a", "@.a"),))
    # made-up broken documents: truncated text and an object with a repeated key
    out = shred(docs(spark, '{"items": [{"a": "1"}', '{"items": [{"a": "1", "a": "2"}]}', None), spec)
    assert out.count() == 0


def test_number_text_is_kept(spark):
    spec = ShredSpec(
        "t", "L[*].S[*]", (Field("points", "@.points", absent="N/A", raw_number=True), Field("w", "@.w", raw_number=True))
    )
    body = '{"L": [{"S": [{"points": 68.0, "w": 2}, {"points": "12.5"}, {"points": 12.5}, {"points": 1.5e2}]}]}'
    out = shred(docs(spark, body), spec)
    # plain decimal numbers keep their text; exponent forms come back in plain decimal form
    assert [(r.points, r.w) for r in out.collect()] == [("68.0", "2"), ("12.5", None), ("12.5", None), ("150.0", None)]


def test_number_text_without_raw_recovery_is_normalised(spark):
    spec = ShredSpec("t", "S[*]", (Field("points", "@.points"),))
    assert [r.points for r in shred(docs(spark, '{"S": [{"points": 68.0}]}'), spec).collect()] == ["68"]


def test_list_value_path_returns_json_text_for_strings_only(spark):
    spec = ShredSpec("t", "r", (Field("s", "@.xs[*]"), Field("i", "@.xs[*]", "Int32")))
    row = shred(docs(spark, '{"r": {"xs": [1, 2]}}'), spec).first()
    assert (json.loads(row.s), row.i) == ([1, 2], None)


def test_constant_column_takes_default(spark):
    spec = ShredSpec("t", "items[*]", (Field("a", "@.a"), Field("schema_version", "", nullable=False, default="v1")))
    assert [r.schema_version for r in shred(docs(spark, '{"items": [{"a": 1}, {}]}'), spec).collect()] == ["v1", "v1"]


def test_shred_adds_no_shuffle_and_no_python(spark):
    spec = ShredSpec("t", "items[*]", (Field("a", "@.a", "Int32"),))
    plan = shred(docs(spark, '{"items": [{"a": 1}]}'), spec)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_csv_specs_load(tmp_path):
    p = tmp_path / "s.csv"
    p.write_text(
        "table_name,row_path,target_name,value_path,dtype,nullable,default\n"
        "x,a[*],n,@.n,Int32,true,None\n"
        "x,a[*],m,@.m,Float64,false,0\n"
    )
    spec = ShredSpec.from_csv(p)
    assert spec.row_path == "a[*]" and spec.fields[0].default is None and spec.fields[1].default == "0"
    with pytest.raises(SpecError):
        ShredSpec.from_csv(tmp_path / "missing.csv")
    bad = tmp_path / "bad.csv"
    bad.write_text("table_name,row_path,target_name,value_path,dtype,nullable,default\nx,a[*],n,@.n,Int99,true,\n")
    with pytest.raises(SpecError):
        ShredSpec.from_csv(bad)


def test_positions_follow_document_order(spark):
    spec = ShredSpec("t", "L[*].S[*]", (Field("a", "@.a"),))
    rows = shred(docs(spark, '{"L": [{"S": [{"a": "x"}, {"a": "y"}]}, {"S": [{"a": "z"}]}]}'), spec, positions="pos")
    assert [(r.a, list(r.pos)) for r in rows.orderBy(F.col("pos")).collect()] == [
        ("x", [0, 0]), ("y", [0, 1]), ("z", [1, 0]),
    ]
