import json

from lapforge.plans.landing import flatten, landing_schema

PAYLOAD_COLS = "response_id bigint, load_id bigint, series string, entity string, url string, http_status int, attempts int, fetched_at timestamp_ntz, body string"


def payloads(spark, rows):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(i, 1, "s1", e, f"u{i}", st, 1, t, b) for i, (e, st, b) in enumerate(rows)], PAYLOAD_COLS
    )


def envelope(table: str, content: dict) -> str:
    return json.dumps({"MRData": {"xmlns": "", "series": "s1", "url": "http://x/y", "limit": "1", "offset": "0",
                                  "total": "1", table: content}})


RACE = {"season": "2024", "round": "3", "raceName": "R", "date": "2024-05-01", "time": "14:00:00Z",
        "Circuit": {"circuitId": "c1", "circuitName": "C", "Location": {"lat": "1.5", "long": "2", "locality": "L", "country": "K"}}}


def test_results_time_is_the_result_time_and_missing_parts_are_na(spark):
    r1 = {"Driver": {"driverId": "d1", "givenName": "A", "familyName": "B"}, "Constructor": {"constructorId": "k", "name": "K"},
          "grid": "2", "position": "1", "points": "25", "laps": "50", "status": "Finished", "Time": {"time": "1:30:00.000"},
          "FastestLap": {"lap": "9", "Time": {"time": "1:20.000"}, "AverageSpeed": {"speed": "200.1"}}}
    r2 = {"Driver": {"driverId": "d2", "familyName": "Z"}, "Constructor": None, "grid": "0", "position": None, "points": "0",
          "laps": "3", "status": "Accident"}
    body = envelope("RaceTable", {"Races": [dict(RACE, Results=[r1, r2])]})
    out = flatten(payloads(spark, [("results", 200, body), ("results", 500, None)]), "results")
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in landing_schema("results")]
    rows = sorted(out.collect(), key=lambda r: r.driverId)
    a, b = rows
    assert (a.date, a.time, a.driverName, a.fastestLapTime, a.averageSpeed) == ("2024-05-01", "1:30:00.000", "A B", "1:20.000", "200.1")
    assert (b.time, b.driverName, b.constructorId, b.constructorName, b.position) == ("N/A", "N/A Z", "N/A", "N/A", None)
    assert (a.series, a.load_id) == ("s1", 1)


def test_qualifying_q3_absent_vs_null(spark):
    q = [{"Driver": {"driverId": "d1"}, "position": "1", "Q1": "1:20.000", "Q2": "1:19.000", "Q3": "1:18.000"},
         {"Driver": {"driverId": "d2"}, "position": "12", "Q1": "1:21.000", "Q2": "1:20.500"},
         {"Driver": {"driverId": "d3"}, "position": "9", "Q1": "1:21.000", "Q2": "1:20.500", "Q3": None}]
    body = envelope("RaceTable", {"Races": [dict(RACE, QualifyingResults=q)]})
    rows = {r.driverId: r.Q3 for r in flatten(payloads(spark, [("qualifying", 200, body)]), "qualifying").collect()}
    assert rows == {"d1": "1:18.000", "d2": "N/A", "d3": None}


def test_driver_standings_first_constructor_and_drivers_one_row_per_constructor(spark):
    s1 = {"position": "1", "positionText": "1", "points": 68.0, "wins": "2",
          "Driver": {"driverId": "d1", "givenName": "A", "familyName": "B", "dateOfBirth": "1990-01-02"},
          "Constructors": [{"constructorId": "k1", "name": "K1"}, {"constructorId": "k2", "name": "K2"}]}
    s2 = {"position": "2", "positionText": "2", "points": "10", "wins": "0",
          "Driver": {"driverId": "d2", "givenName": "C", "familyName": "D"}, "Constructors": []}
    body = envelope("StandingsTable", {"StandingsLists": [{"season": "2024", "round": "3", "DriverStandings": [s1, s2]}]})
    p = payloads(spark, [("driverstandings", 200, body)])
    ds = {r.driverId: r for r in flatten(p, "driverstandings").collect()}
    assert (ds["d1"].points, ds["d1"].constructorId, ds["d1"].driverName) == ("68.0", "k1", "A B")
    assert (ds["d2"].constructorId, ds["d2"].constructorName, ds["d2"].constructorUrl) == ("N/A", "N/A", "N/A")
    drivers = flatten(p, "drivers").collect()
    assert sorted((r.driverId, r.constructorId, r.season, r.points) for r in drivers) == [
        ("d1", "k1", 2024, 68.0), ("d1", "k2", 2024, 68.0),
    ]
    assert str(drivers[0].dateOfBirth) == "1990-01-02"


def test_constructor_standings_defaults_and_types(spark):
    cs = [{"position": "1", "positionText": "1", "Constructor": {"constructorId": "k1", "name": "K1"}},
          {"position": "x", "positionText": "2", "points": None, "wins": "3", "Constructor": {"constructorId": "k2"}}]
    body = envelope("StandingsTable", {"StandingsLists": [{"season": "2024", "round": "3", "ConstructorStandings": cs}]})
    rows = {r.constructorId: r for r in flatten(payloads(spark, [("constructorstandings", 200, body)]), "constructorstandings").collect()}
    assert (rows["k1"].points, rows["k1"].wins, rows["k1"].schema_version) == (0.0, 0, "v1")
    assert (rows["k2"].position, rows["k2"].points, rows["k2"].wins, rows["k2"].constructorName) == (None, 0.0, 3, None)


def test_races_sessions_and_laps(spark):
    race = dict(RACE, FirstPractice={"date": "2024-04-29", "time": "10:00:00Z"}, Laps=[
        {"number": "1", "Timings": [{"driverId": "d1", "position": "1", "time": "1:30.000"}]},
        {"number": "2", "Timings": [{"driverId": "d1", "position": "2", "time": "1:29.000"}, {"driverId": "d2", "position": "1"}]},
    ])
    p = payloads(spark, [("races", 200, envelope("RaceTable", {"Races": [race]})), ("laps", 200, envelope("RaceTable", {"Races": [race]}))])
    r = flatten(p, "races").first()
    assert (r.fp1Date, r.fp2Date, r.fp2Time, r.lat, r.raceTime) == ("2024-04-29", "N/A", "N/A", "1.5", "14:00:00Z")
    laps = sorted((x.lapNumber, x.driverId, x.lapTime, x.raceDate) for x in flatten(p, "laps").collect())
    assert laps == [("1", "d1", "1:30.000", "2024-05-01"), ("2", "d1", "1:29.000", "2024-05-01"), ("2", "d2", "N/A", "2024-05-01")]


def test_each_response_counts_even_for_repeated_urls(spark):
    body = envelope("SeasonTable", {"Seasons": [{"season": "2024", "url": "http://w/2024"}]})
    out = flatten(payloads(spark, [("seasons", 200, body), ("seasons", 200, body), ("seasons", 429, None)]), "seasons")
    assert out.count() == 2


def test_responses_are_parsed_once_to_be_checked_and_once_to_be_read(spark):
    plan = flatten(payloads(spark, []), "laps")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 2
