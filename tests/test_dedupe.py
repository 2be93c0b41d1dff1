from lapforge.operators.dedupe import newest_smallest

BIG, SMALL = 2**63 - 1, -(2**63)


def test_newest_smallest_is_exact_over_the_whole_bigint_range(spark):
    rows = [
        ("a", 1, 5), ("a", 2, None), ("a", 2, 7), ("a", 2, BIG),
        ("b", 3, SMALL), ("b", 3, BIG),
        ("c", 4, None),
        ("d", -5, 3), ("d", -6, 1),
        ("e", 4 * 10**18, BIG), ("e", 4 * 10**18, SMALL),
        (None, 1, 2), (None, 1, 1),
    ]
    df = spark.createDataFrame(rows, "k string, l bigint, v bigint")
    got = {r.k: r.out for r in newest_smallest(df, ["k"], "l", "v", "out").collect()}
    assert got == {"a": 7, "b": SMALL, "c": None, "d": 3, "e": SMALL, None: 1}
