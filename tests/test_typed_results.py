"""Strictly typed results, all-text standings and SQL over every layer."""

import json

from pyspark.sql import functions as F

from lapforge.plans import jobs, landing, silver
from lapforge.sources.landing import read_table


def test_strict_results_read_every_form(spark, data_dir):
    row = read_table(spark, f"{data_dir}/sf0.001", "results").limit(1)
    values = {"round": " \t3", "grid": "0", "position": None, "points": "12.5", "laps": "1e2", "date": "2020/02/29", "averageSpeed": "218.3456"}
    row = row.withColumns({c: F.lit(v).cast("string") for c, v in values.items()})
    assert silver.refused_results(row).isEmpty()
    got = silver.strict_results(row).first()
    assert [got[c] for c in ("round", "grid", "position", "points", "laps")] == [3, 0, None, 13, 100]
    assert str(got["date"]) == "2020-02-29" and str(got["averageSpeed"]) == "218.346"
    bad = row.withColumns({"grid": F.lit("N/A"), "laps": F.lit("9999999999"), "date": F.lit("2021-02-29"), "averageSpeed": F.lit("N/A")})
    found = {tuple(r) for r in silver.refused_results(bad.union(bad)).collect()}
    assert found == {("grid", "N/A", 2), ("laps", "9999999999", 2), ("date", "2021-02-29", 2)}


def test_constructor_standings_as_text(spark):
    rows = [{"position": "1", "points": 1.5, "wins": None, "Constructor": {"constructorId": "a"}}, {"Constructor": None}]
    body = json.dumps({"MRData": {"StandingsTable": {"StandingsLists": [{"season": "2020", "round": "1", "ConstructorStandings": rows}]}}})
    payloads = spark.createDataFrame(
        [("s", 7, "constructorstandings", 200, body.replace("1.5", "1.50"))], "series string, load_id bigint, entity string, http_status int, body string"
    )
    got = {tuple(r) for r in landing.flatten(payloads, "constructorstandings_text").collect()}
    assert got == {
        ("2020", "1", "1", "N/A", "1.50", None, "a", "N/A", "N/A", "N/A", "s", 7),
        ("2020", "1", *["N/A"] * 8, "s", 7),
    }


def test_sql_joins_a_silver_and_a_gold_table(spark, data_dir):
    query = "SELECT count(*) AS n FROM driver_season_race_results g JOIN (SELECT DISTINCT series FROM dim_races) r USING (series)"
    base = f"{data_dir}/sf0.001"
    assert jobs.sql_query(spark, base, query, {}).first().n == jobs.driver_season_race_results(spark, base).count() > 0
