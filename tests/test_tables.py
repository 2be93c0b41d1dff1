from lapforge.sources.landing import append_load, read_as_of
from lapforge.sources.tables import TableStore, create_table_if_absent


def test_store_versions_and_never_overwrites(spark, scratch):
    store = TableStore(spark, scratch)
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    assert not store.exists("silver", "t")
    assert store.write(a, "silver", "t") == 1 and store.write(b, "silver", "t") == 2
    assert [r.x for r in store.read("silver", "t").collect()] == [2]
    assert [r.x for r in store.read("silver", "t", 1).collect()] == [1]
    assert [r.x for r in create_table_if_absent(store, "bronze", "c", a).collect()] == [1]
    assert [r.x for r in create_table_if_absent(store, "bronze", "c", b).collect()] == [1]
    assert [r.x for r in spark.table("c").collect()] == [2]


def test_read_as_of_uses_the_columns_of_that_load(spark, scratch):
    path = f"{scratch}/results"
    append_load(spark.createDataFrame([("a", 0)], "k string, load_id bigint"), path)
    append_load(spark.createDataFrame([("b", "new", 1)], "k string, extra string, load_id bigint"), path)
    v0 = read_as_of(spark, path, 0)
    assert v0.columns == ["k"] and [r.k for r in v0.collect()] == ["a"]
    v1 = read_as_of(spark, path, 1)
    assert sorted((r.k, r.extra) for r in v1.collect()) == [("a", None), ("b", "new")]
