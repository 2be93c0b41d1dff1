from pyspark.sql import functions as F

from lapforge.functions import clean_text, lenient_double, lenient_int, status_in_list, strict_int
from lapforge.functions.casts import flexible_date, text_int


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_text_strips_spaces_and_nbsp_but_keeps_tabs_and_na(spark):
    assert one_col(spark, [" a ", "   ", "N/A", " b ", "\tc ", None, ""], clean_text) == [
        "a", None, "N/A", "b", "\tc", None, None,
    ]


def test_lenient_int_rounds_half_away_from_zero(spark):
    vals = ["12.5", "-2.5", "1e2", " 7 ", "N/A", "abc", "3000000000", "1.5d", "0.5", None]
    assert one_col(spark, vals, lenient_int) == [13, -3, 100, 7, None, None, None, None, 1, None]


def test_lenient_int_reads_unusual_spellings_as_numbers(spark):
    vals = ["12", "-7", "0", "007", "+5", "-0", "5.", "2147483647", "2147483648", "\u00a012 ", "1 2", "", "\t3"]
    assert one_col(spark, vals, lenient_int) == [12, -7, 0, 7, 5, 0, 5, 2147483647, None, 12, None, None, None]


def test_plain_whole_numbers_are_told_before_any_pattern(spark):
    plan = spark.createDataFrame([("12",)], "x string").select(lenient_int("x"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("THEN") < plan.index("RLIKE")


def test_lenient_double_rejects_suffixes(spark):
    assert one_col(spark, ["12.5", "1.5d", "1.5e2", "", "N/A"], lenient_double) == [12.5, None, 150.0, None, None]


def test_strict_int_fails_on_bad_text(spark):
    import pytest

    assert one_col(spark, ["12.5", "3"], strict_int) == [13, 3]
    with pytest.raises(Exception):
        one_col(spark, ["N/A"], strict_int)


def test_status_in_list_is_case_and_padding_insensitive(spark):
    vals = [" DSQ ", "dnf", "Did not finish", "Retired", None]
    out = one_col(spark, vals, lambda c: F.coalesce(status_in_list(c), F.lit(False)))
    assert out == [True, True, True, False, False]


def test_dates_and_integer_keys(spark):
    assert [str(d) if d else None for d in one_col(spark, ["2021-03-04", "2021/03/04", "2021", "x"], flexible_date)] == [
        "2021-03-04", "2021-03-04", None, None,
    ]
    assert one_col(spark, [" 2021", "2021.0", "-3", " 7 "], text_int) == [2021, None, -3, 7]
