import datetime as dt
import json

from lapforge.plans import payloads as P
from lapforge.operators.drift import compare_kinds, field_kinds

COLS = "response_id bigint, load_id bigint, series string, entity string, url string, http_status int, attempts int, fetched_at timestamp_ntz, body string"


def frame(spark, rows):
    t0 = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(i, r.get("load", 1), "s", r.get("entity", "results"), r.get("url", f"http://f/x{i}?limit=1"), r.get("status", 200),
          r.get("attempts", 1), t0 + dt.timedelta(minutes=r.get("minute", i)), r.get("body")) for i, r in enumerate(rows)],
        COLS,
    )


def env(**over):
    m = {"xmlns": "", "series": "s", "url": "http://f/x", "limit": "1", "offset": "0", "total": "5",
         "RaceTable": {"Races": []}}
    m.update(over)
    return json.dumps({"MRData": {k: v for k, v in m.items() if v is not ...}})


def test_contract_rules(spark):
    # made-up responses, each broken in one way
    rows = [
        {"body": env()},
        {"body": None, "status": 500},
        {"body": '{"MRData": {"a": 1, "a": 2}}'},
        {"body": env(total=None)},
        {"body": env(limit=...)},
        {"body": env(url="ftp://f/x")},
        {"body": env(RaceTable=..., CircuitTable={}, SeasonTable={})},
        {"body": env(RaceTable=..., SeasonTable={"Seasons": [{"season": "2024", "url": "not a url"}]}), "entity": "seasons"},
    ]
    got = sorted((r.response_id, r.rule) for r in P.contract_violations(frame(spark, rows)).collect())
    assert got == [
        (1, "body_missing"), (2, "json_invalid"), (3, "envelope_field:total"), (4, "envelope_field:limit"),
        (5, "url_invalid"), (6, "table_missing"), (7, "season_invalid"),
    ]


def test_probe_total_and_pages(spark):
    rows = [
        {"body": env(total="0"), "url": "http://f/r?limit=100&offset=0"},
        {"body": env(total="100"), "url": "http://f/a?limit=100&offset=0"},
        {"body": env(total="101"), "url": "http://f/b?limit=100&offset=0"},
        {"body": env(total=None), "url": "http://f/c?limit=100&offset=0"},
    ]
    pl = frame(spark, rows)
    totals = {r.url: (r.total, r.full_url) for r in P.probe_total(pl).collect()}
    assert totals["http://f/b?limit=100&offset=0"] == (101, "http://f/b?limit=101&offset=0")
    assert totals["http://f/a?limit=100&offset=0"] == (100, "http://f/a?limit=100&offset=0")
    assert totals["http://f/c?limit=100&offset=0"] == (None, None)
    assert totals["http://f/r?limit=100&offset=0"] == (0, None)
    pages = sorted((r.base_url, r.offset) for r in P.paginate_offsets(pl).collect())
    assert pages == [("http://f/a?limit=100", 0), ("http://f/b?limit=100", 0), ("http://f/b?limit=100", 100),
                     ("http://f/c?limit=100", 0), ("http://f/r?limit=100", 0)]


def test_resume_pending(spark):
    rows = [
        {"url": "u1", "status": 500, "minute": 1}, {"url": "u1", "status": 200, "body": env(), "minute": 2},
        {"url": "u2", "status": 500, "minute": 1}, {"url": "u2", "status": 429, "minute": 3},
        {"url": "u3", "status": 200, "body": '{"MRData": ', "minute": 1},
    ]
    got = sorted((r.url, r.tries, r.last_status) for r in P.resume_pending(frame(spark, rows)).collect())
    assert got == [("u2", 2, 429), ("u3", 1, 200)]


def test_drift_added_removed_retyped_and_no_change(spark):
    old = [{"a": "1", "b": {"c": "x"}, "l": [{"p": "1"}]}]
    new = [{"a": 1, "b": {"c": "x"}, "l": [{"p": "1", "q": "2"}], "n": None}]
    docs = spark.createDataFrame([(1, json.dumps(d)) for d in old] + [(2, json.dumps(d)) for d in new], "g int, body string")
    docs = docs.selectExpr("g", "parse_json(body) AS v")
    kinds = field_kinds(spark, docs, "v", ["g"])
    diff = compare_kinds(kinds.where("g = 1"), kinds.where("g = 2"))
    assert sorted((r.path, r.change, r.old_type, r.new_type) for r in diff.collect()) == [
        ("a", "retyped", "string", "number"), ("l[*].q", "added", None, "string"), ("n", "added", None, "null"),
    ]
    same = compare_kinds(kinds.where("g = 1"), kinds.where("g = 1")).collect()
    assert [(r.path, r.change) for r in same] == [(None, "no_change")]


def test_kinds_of_documents_sharing_a_merged_signature_are_all_seen(spark):
    # the first two documents share the signature OBJECT<a: ARRAY<VARIANT>>
    # but hold different kinds; repeats of one shape count once
    bodies = ['{"a": [1, "x"]}', '{"a": [1, true]}', '{"a": [1, true]}', '{"b": {"c": null}}', '{"b": {"c": 2}}']
    docs = spark.createDataFrame([(1, b) for b in bodies], "g int, body string").selectExpr("g", "parse_json(body) AS v")
    kinds = {(r.path, r.type) for r in field_kinds(spark, docs, "v", ["g"]).collect()}
    assert kinds == {("a", "array"), ("a[*]", "boolean|number|string"), ("b", "object"), ("b.c", "number")}
