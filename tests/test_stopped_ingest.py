"""Ingest that stops half way and starts again."""

import json

import pytest

from lapforge.functions.documents import whole_json_sql
from lapforge.plans import ingest
from lapforge.sources.fetch import RetryPolicy
from lapforge.sources.landing import append_load, read_landing
from lapforge.plans.landing import landing_schema

NO_PAUSE = RetryPolicy(max_attempts=1, retry_pause_s=0.0, pause_s=0.0)


class Feed:
    """A made-up feed: one race with 250 results in pages of 100, and nothing else."""

    def open(self, urls):
        pass

    def get(self, url):
        if "/results" not in url:
            return 404, None
        offset = int(url.split("offset=")[1]) if "offset=" in url else 0
        rows = [{"number": str(i), "position": str(i), "Driver": {"driverId": f"d{i}"}} for i in range(offset, min(offset + 100, 250))]
        race = {"season": "2026", "round": "1", "raceName": "R", "Results": rows}
        return 200, json.dumps({"MRData": {"total": "250", "RaceTable": {"Races": [race]}}})


def planned(spark, monkeypatch):
    url = "http://feed.example/2026/1/results.json?limit=100"
    plan = spark.createDataFrame([(url, "a", "results", 2026)], "url string, series string, entity string, season int")
    monkeypatch.setattr(ingest.planning, "request_urls", lambda *a: plan)


def results(spark, root):
    rows = read_landing(spark, f"{root}/landing/results", landing_schema("results")).collect()
    return sorted(r["driverId"] for r in rows)


@pytest.mark.parametrize("fails", ["payloads", "raw", "landing/results"])
def test_restart_lands_every_page_once(spark, scratch, monkeypatch, fails):
    planned(spark, monkeypatch)

    def stopping(df, path):
        if fails == "payloads" or f"/{fails}" not in path:
            append_load(df, path)
        if f"/{fails}" in path:
            raise InterruptedError(path)

    run = lambda: ingest.ingest_driver_season(spark, scratch, None, None, "d", 2026, Feed(), 1, NO_PAUSE)
    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(ingest, "append_load", stopping)
        run()
    run()
    assert results(spark, scratch) == sorted(f"d{i}" for i in range(250))
    run()
    assert len(results(spark, scratch)) == 250


def test_text_after_a_document_is_invalid(spark):
    texts = {'{"a":1}': True, ' [1, 2] ': True, "null": True, '{"a":1} x': False, '{"a":1}}': False, '{"a":1}] x': False, '{"a":1} {"a":2}': False, '{"a":1},{}': False, "": False, '{"a":1,"a":2}': False}
    rows = spark.createDataFrame([(t,) for t in texts], "body string").selectExpr("body", f"{whole_json_sql('body')} is not null ok").collect()
    assert {r["body"]: r["ok"] for r in rows} == texts
