"""Fetching request URLs from the remote feed.

Fetching is the one step that must run Python per request: it is an HTTP call.
The request table is spread over ``partitions`` tasks with ``mapInPandas``;
the partition count bounds the number of concurrent requests and each task
pauses between its requests, so the request rate is ``partitions / pause_s``.
Only the retryable statuses (HTTP 500 by default) are retried, up to
``max_attempts`` attempts with ``retry_pause_s`` between them; any other
failure gives no body. Every URL yields exactly one row with its status,
attempt count, body and error.

Responses should be stored (see :func:`lapforge.sources.landing.append_load`)
before they are used twice, since Spark may recompute a stage and fetch again.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Iterable, Iterator, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


class Transport(Protocol):
    """Answers one URL with (HTTP status, body text)."""

    def open(self, urls: list[str]) -> None: ...

    def get(self, url: str) -> tuple[int, str | None]: ...


@dataclass
class HttpTransport:
    """Plain HTTP GET with a timeout."""

    timeout_s: float = 30.0

    def open(self, urls: list[str]) -> None:
        return None

    def get(self, url: str) -> tuple[int, str | None]:
        req = urllib.request.Request(url, headers={"Accept": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, None


@dataclass(frozen=True)
class RetryPolicy:
    max_attempts: int = 5
    retry_pause_s: float = 3.0
    pause_s: float = 2.0
    retry_statuses: tuple[int, ...] = (500,)


def fetch_one(transport: Transport, url: str, policy: RetryPolicy, sleep=time.sleep) -> dict:
    """Fetch one URL with retries; the row written for it."""
    status, body, error, attempts = None, None, None, 0
    while attempts < policy.max_attempts:
        attempts += 1
        try:
            status, body = transport.get(url)
            error = None
        except Exception as e:  # any transport failure ends this URL's attempts
            status, body, error = None, None, f"{type(e).__name__}: {e}"
            break
        if status in policy.retry_statuses and attempts < policy.max_attempts:
            sleep(policy.retry_pause_s)
            continue
        break
    if status != 200:
        body = None
        if error is None:
            error = f"http {status}"
    return {
        "url": url,
        "http_status": status,
        "attempts": attempts,
        "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None),
        "body": body,
        "error": error,
    }


def _fetch_batches(transport: Transport, policy: RetryPolicy):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            urls = [u for u in pdf["url"].tolist()]
            transport.open(urls)
            rows = []
            for i, u in enumerate(urls):
                rows.append(fetch_one(transport, u, policy))
                if policy.pause_s and i < len(urls) - 1:
                    time.sleep(policy.pause_s)
            yield pd.DataFrame(rows, columns=[f.name for f in FETCH_SCHEMA.fields])

    return run


def fetch_requests(
    requests: DataFrame,
    transport: Transport | None = None,
    partitions: int = 8,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """One row per request URL with status, attempts, fetch time, body and error."""
    transport = transport or HttpTransport()
    urls = requests.select("url").dropDuplicates(["url"]).repartition(partitions, "url")
    return urls.mapInPandas(_fetch_batches(transport, policy), FETCH_SCHEMA)
