"""Jobs that keep their tables from run to run, also when responses come late or a run stops."""

import os

import pytest
from pyspark.sql import functions as F

from lapforge.plans import jobs, season_pages, warehouse
from lapforge.plans.landing import SOURCE_ENTITY, flatten
from lapforge.session import STORE_CONF
from lapforge.sources.season_store import GroupedStore
from lapforge.sources.tables import TableStore
from tests.test_landing import RACE, envelope, payloads


def texts(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("table", [t for t in SOURCE_ENTITY if t != "constructorstandings_text"])
def test_late_responses_of_a_landed_load_land_too(spark, data_dir, scratch, table):
    whole = spark.read.parquet(f"{data_dir}/odd/payloads.parquet").where(F.col("entity") == SOURCE_ENTITY[table])
    for name, part in (("half", whole.where("response_id % 2 = 0")), ("all", whole)):
        part.write.parquet(f"{scratch}/{name}/payloads.parquet")
    store = TableStore(spark, f"{scratch}/store")
    for name in ("half", "all", "all"):
        landed = jobs.land_table(spark, f"{scratch}/{name}", table, store)
    expected = flatten(whole, table)
    assert texts(landed) == texts(expected.select(*landed.columns))
    if table.endswith("standings"):
        archive = spark.read.parquet(f"{scratch}/store/raw/{table}")
        assert archive.count() == archive.select("response_id").distinct().count() == whole.where("http_status = 200").count()


def test_landed_rows_of_less_common_tables(spark):
    race = dict(RACE, PitStops=[{"driverId": "d1", "lap": "9", "stop": "1", "time": "14:20:01", "duration": "22.5"}, {"driverId": "d2"}])
    sprint = dict(RACE, SprintResults=[{"Driver": {"driverId": "d1", "code": "AAA"}, "Constructor": {"constructorId": "k"}, "position": "2", "points": "7", "Time": {"time": "30:00.1", "millis": "1800100"}}])
    circuits = {"Circuits": [{"circuitId": "c1", "circuitName": "C", "Location": {"lat": "1.5", "long": "2", "locality": "L", "country": None}}, {"circuitId": "c2"}]}
    rows = payloads(spark, [("pitstops", 200, envelope("RaceTable", {"Races": [race]})), ("sprint", 200, envelope("RaceTable", {"Races": [sprint]})), ("circuits", 200, envelope("CircuitTable", circuits))])
    stops = {r["driverId"]: (r["lap"], r["stop"], r["pitTime"], r["duration"], r["time"]) for r in flatten(rows, "pitstops").collect()}
    assert stops == {"d1": ("9", "1", "14:20:01", "22.5", "14:00:00Z"), "d2": ("N/A", "N/A", "N/A", "N/A", "14:00:00Z")}
    r = flatten(rows, "sprint").first()
    assert (r["code"], r["position"], r["points"], r["sprintTime"], r["sprintTimeMillis"], r["familyName"]) == ("AAA", "2", "7", "30:00.1", "1800100", "N/A")
    found = {r["circuitId"]: (r["latitude"], r["country"], r["circuitName"]) for r in flatten(rows, "circuits").collect()}
    assert found == {"c1": ("1.5", None, "C"), "c2": ("N/A", "N/A", "N/A")}


ROWS = [("s", "2020", str(i % 7), None if i % 5 else " N/A ") for i in range(25)] + [("s", "2021", "1", "")] * 3 + [("t", "2020", "1", "x")]
FEED = "series string, season string, round string, position string"


def made_up_feed(spark, size, asked):
    """Answers requests from ROWS, and notes the pages that were asked for."""
    answers = []
    for series, season in {r[:2] for r in ROWS}:
        own = [r for r in ROWS if r[:2] == (series, season)]
        answers += [(series, season, k, len(own), own[k : k + size]) for k in range(0, len(own), size)]
    pages = spark.createDataFrame(answers, f"series string, season string, offset bigint, total bigint, rows array<struct<{FEED.replace(' string', ': string')}>>")

    def fetch(requests):
        asked.extend(tuple(r) for r in requests.select("series", "season", "offset").collect())
        return requests.join(pages, ["series", "season", "offset"])

    return fetch


@pytest.mark.parametrize("size, stop", [(100, None), (4, None), (4, 0), (4, 1)])
def test_each_row_of_a_season_lands_once_even_after_a_stop(spark, scratch, size, stop):
    feed = spark.createDataFrame(ROWS, FEED)
    asked = []
    fetch = made_up_feed(spark, size, asked)
    run = lambda f: season_pages.ingest_season_pages(spark, scratch, feed.select("series", "season"), f, feed.schema, size)
    if stop is not None:
        waves = iter(range(9))

        def stopping(requests):  # half of a wave is stored when the run stops
            if next(waves) == stop:
                fetch(requests.where("season = '2020' and offset % 8 = 0")).write.mode("append").parquet(f"{scratch}/season-pages")
                raise InterruptedError
            return fetch(requests)

        with pytest.raises(InterruptedError):
            run(stopping)
    for _ in range(2):
        assert texts(run(fetch)) == texts(feed)
    assert len(asked) == len(set(asked))
    assert not season_pages.incomplete_seasons(spark, scratch, feed.schema).count()


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_a_load_rewrites_only_the_seasons_it_touches(spark, scratch):
    rows = [("a", "2020", "1", "x", "5", 1), ("a", "2020", "1", None, "4", 1), ("a", "2021", "1", "x", "3", 1), ("a", "2021", "1", "x", "3", 1), ("b", "2020", "1", "x", "2", 1),
            ("a", "2021", "1", "x", "9", 2), ("a", "2021", "2", "y", "1", 2), ("a", "2020", "1", None, "8", 3)]
    loads = spark.createDataFrame(rows, "series string, season string, round string, driverId string, points string, load_id bigint")
    stored = GroupedStore(TableStore(spark, scratch), "silver", "results", ["series", "season"], ["series", "season", "round", "driverId"])
    stored.catch_up(loads.where("load_id = 1"))
    before = files(scratch)
    stored.catch_up(loads.where("load_id <= 2"))
    new = files(scratch)
    assert before.items() <= new.items() and all("in_series=a/in_season=2021" in f for f in new.keys() - before.keys())
    stored.apply(loads.where("load_id = 2"), 2)  # once more changes nothing
    stored.catch_up(loads)
    kept = {(r["series"], r["season"], r["round"], r["driverId"], r["points"], r["load_id"]) for r in stored.current().collect()}
    assert kept == {rows[0], rows[4], *rows[5:]} and stored.current().count() == 5
    assert {tuple(r) for r in stored.writes().collect()} == {("a", "2020", 2, 3), ("a", "2021", 2, 2), ("b", "2020", 1, 1)}


def test_waiting_loads_are_written_together_as_if_one_by_one(spark, scratch):
    rows = [("a", "2020", "1", None, "1", 1), ("a", "2020", "1", "x", "1", 1), ("a", "2020", "1", None, "2", 3), ("a", "2020", "1", None, "2", 3), ("a", "2020", "1", None, "3", 3), ("b", None, "1", "x", "1", 3), ("a", "2020", "1", "x", "4", 7)]
    loads = spark.createDataFrame(rows, "series string, season string, round string, driverId string, points string, load_id bigint")
    together, apart = (GroupedStore(TableStore(spark, f"{scratch}/{name}"), "silver", "results", ["series", "season"], ["series", "season", "round", "driverId"]) for name in "ab")
    together.catch_up(loads)
    for load in (1, 3, 7):
        apart.catch_up(loads.where(f"load_id <= {load}"))
    assert together.store.versions("silver", "results") == [1] and apart.store.versions("silver", "results") == [1, 2, 3]
    assert texts(together.current()) == texts(apart.current()) and texts(together.writes()) == texts(apart.writes())
    states = [texts(s._versions().drop("version")) for s in (together, apart)]
    assert states[0] == states[1] and len(states[0]) == 2 + 4 + 3


def test_season_store_holds_the_latest_results(spark, data_dir, scratch):
    base = f"{data_dir}/odd"
    spark.conf.set(STORE_CONF, scratch)
    try:
        first = texts(jobs.results_season_store(spark, base))
        assert texts(jobs.results_season_store(spark, base)) == first
        keys = ["series", "season", "round", "driverId"]
        stored = GroupedStore(TableStore(spark, scratch), "silver", "results_by_season", keys[:2], keys).current()
    finally:
        spark.conf.unset(STORE_CONF)
    latest = jobs.latest_results(spark, base)
    assert texts(stored.select(*latest.columns)) == texts(latest)


def test_tables_of_all_layers_have_lasting_names(spark, data_dir):
    base = f"{data_dir}/odd"
    listed = {(r["schema_name"], r["table_name"]): r["row_count"] for r in jobs.warehouse_catalog(spark, base).collect()}
    assert {*warehouse.LASTING_NAMES} - {*listed} == {("silver", "silver_results")}  # some results cannot be read
    assert all(spark.table(f"{layer}.{name}").count() == count for (layer, name), count in listed.items())
    assert listed["bronze", "bronze_circuits"] == jobs.bronze_circuits_incremental(spark, base).count()
    assert listed["bronze", "bronze_seasons"] == jobs.land_seasons(spark, base).count()
    query = "SELECT count(*) n FROM gold.driver_season_race_results g JOIN silver.dim_races r USING (round) JOIN bronze.bronze_circuits c ON c.circuitId = r.circuit_id"
    assert jobs.sql_query(spark, base, query, {}).first()["n"] > 0
    stacked = {(r["schema_name"], r["table_name"]): r["count"] for r in jobs.union_tagged_tables(spark, base).groupBy("schema_name", "table_name").count().collect()}
    assert stacked == {name: count for name, count in listed.items() if count}
