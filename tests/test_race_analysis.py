"""Ratings and calendar checks against plain versions of the same rules."""

import json
from lapforge.plans import jobs

RESULTS = "series string, season string, round string, driverId string, position string, load_id bigint"


def rated_by_definition(rows):
    newest = {}
    for series, season, round_, driver, position, load in rows:
        entry = newest.setdefault((series, season, round_), {}).setdefault(driver, (load, []))
        if load > entry[0]:
            entry = newest[series, season, round_][driver] = (load, [])
        if load == entry[0] and position is not None:
            entry[1].append(position)
    ratings = {}
    for (series, _, _), field in sorted(newest.items()):
        placed = {driver: min(p) for driver, (_, p) in field.items() if p}
        if len(placed) < 2:
            continue
        now = {driver: ratings.get((series, driver), (0, 1500.0)) for driver in placed}
        for driver, (races, own) in now.items():
            gain = sum(
                (1 if placed[driver] < placed[o] else 0.5 if placed[driver] == placed[o] else 0) - 1 / (1 + 10 ** ((r - own) / 400))
                for o, (_, r) in now.items() if o != driver
            )
            ratings[series, driver] = races + 1, own + 32 / (len(placed) - 1) * gain
    return ratings


def test_json_records_keep_every_column(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    report = jobs.driver_season_race_results(spark, base)
    records = [json.loads(r["record"]) for r in jobs.json_records(spark, base).collect()]
    rows = [r.asDict() for r in report.collect()]
    assert records and all(list(r) == report.columns for r in records)
    assert sorted(str(r["round"]) for r in records) == sorted(str(r["round"]) for r in rows)
    assert {c for r in records for c, v in r.items() if v is None} == {c for r in rows for c, v in r.items() if v is None}
