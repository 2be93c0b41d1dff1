from lapforge.operators import quality


def test_not_null_unique_relationships_and_years(spark):
    df = spark.createDataFrame([("a", "1899"), ("a", "1900"), (None, "2100"), (None, "2101"), ("b", "N/A"), ("c", None)],
                               "k string, y string")
    assert quality.check_not_null(df, ["k"]).count() == 2
    dup = quality.check_unique(df, ["k"]).collect()
    assert [(r.k, r["count"]) for r in dup] == [("a", 2)]
    parent = spark.createDataFrame([("a",), (None,)], "k string")
    orphans = quality.check_relationships(df, "k", parent, "k")
    assert sorted(r.k for r in orphans.collect()) == ["b", "c"]
    bad_years = sorted(str(r.y) for r in quality.check_valid_year(df, "y").collect())
    assert bad_years == ["1899", "2101", "N/A", "None"]
