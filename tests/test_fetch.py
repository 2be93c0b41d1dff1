from lapforge.sources.fetch import RetryPolicy, fetch_one, fetch_requests


class Scripted:
    """Answers each URL with a scripted sequence of statuses (made-up responses)."""

    def __init__(self, script):
        self.script = {u: list(s) for u, s in script.items()}

    def open(self, urls):
        return None

    def get(self, url):
        status = self.script[url].pop(0)
        return status, ('{"MRData": {}}' if status == 200 else None)


def test_retries_only_server_errors():
    t = Scripted({"a": [500, 500, 200], "b": [500] * 5, "c": [429, 200]})
    p = RetryPolicy(retry_pause_s=0, pause_s=0)
    a, b, c = (fetch_one(t, u, p, sleep=lambda s: None) for u in "abc")
    assert (a["http_status"], a["attempts"], a["body"] is not None) == (200, 3, True)
    assert (b["http_status"], b["attempts"], b["body"]) == (500, 5, None)
    assert (c["http_status"], c["attempts"], c["body"]) == (429, 1, None)


def test_fetch_requests_gives_one_row_per_url(spark):
    t = Scripted({"a": [200], "b": [500, 200], "c": [404]})
    reqs = spark.createDataFrame([("a",), ("b",), ("c",), ("a",)], "url string")
    out = fetch_requests(reqs, t, partitions=1, policy=RetryPolicy(retry_pause_s=0, pause_s=0)).collect()
    assert sorted((r.url, r.http_status, r.attempts) for r in out) == [("a", 200, 1), ("b", 200, 2), ("c", 404, 1)]
