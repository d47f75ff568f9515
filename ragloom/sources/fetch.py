"""Fetching pages: the caller's fetcher behind one small interface.

A fetcher turns a DataFrame of urls into ``(url, attempts, http_status,
html)``: the answer after retries, the body only on HTTP 200. Two are
provided:

* ``RecordedResponses`` answers from a table of recorded attempts (one row
  per HTTP try, the highest ``attempt`` being the answer after retries). It
  is a join and an aggregation, so it runs entirely in Spark; crawls that
  were fetched before, and tests, use it.
* ``HttpFetcher`` performs real GET requests inside ``mapInPandas``: one
  session and one bounded thread pool per task, a request timeout, and
  retries of HTTP 429 with exponential backoff.

``fetch_pages`` writes the fetched rows once, so the emptiness check, the
write and any display never fetch again.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.sources.store import materialize, ship_package

FETCH_SCHEMA = "url string, attempts bigint, http_status int, html string"


class RecordedResponses:
    """Answers from recorded attempts ``(url, attempt, http_status, html)``."""

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def last_attempts(self) -> DataFrame:
        last = F.max_by(F.struct("http_status", "html"), "attempt")
        return (
            self.responses.groupBy("url")
            .agg(F.count(F.lit(1)).alias("attempts"), last.alias("_l"))
            .select(
                "url",
                "attempts",
                F.col("_l.http_status").alias("http_status"),
                F.when(F.col("_l.http_status") == 200, F.col("_l.html")).alias("html"),
            )
        )

    def fetch(self, urls: DataFrame) -> DataFrame:
        return urls.select("url").join(self.last_attempts(), "url", "left").select(
            "url",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
            F.col("http_status").cast("int").alias("http_status"),
            "html",
        )


class HostGate:
    """At most ``limit`` requests in flight per host within one task."""

    def __init__(self, limit: int):
        self.limit = limit
        self._lock = threading.Lock()
        self._gates: dict[str, threading.Semaphore] = {}

    def __call__(self, url: str):
        host = urlsplit(url).netloc.lower()
        with self._lock:
            gate = self._gates.setdefault(host, threading.BoundedSemaphore(self.limit))
        return gate


class HttpFetcher:
    """Real HTTP GETs, bounded per task.

    ``partitions`` tasks fetch concurrently, each with at most ``threads``
    requests in flight (and at most ``per_host`` to any one host), so total
    concurrency is ``partitions * threads``.
    ``get`` may be injected (a callable ``(url, timeout) -> (status, body)``);
    by default it uses ``requests`` with one session per task.
    """

    def __init__(
        self,
        partitions: int = 10,
        threads: int = 200,
        timeout: float = 30.0,
        retries: int = 3,
        backoff: float = 3.0,
        retry_statuses: tuple[int, ...] = (429,),
        get: Callable[[str, float], tuple[int, str | None]] | None = None,
        per_host: int | None = 8,
    ):
        if timeout is None or timeout <= 0:
            raise ValueError("a positive request timeout is required")
        self.per_host = per_host
        self.partitions = partitions
        self.threads = threads
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff
        self.retry_statuses = retry_statuses
        self.get = get

    def _getter(self) -> Callable[[str, float], tuple[int, str | None]]:
        if self.get is not None:
            return self.get
        import requests

        session = requests.Session()

        def get(url: str, timeout: float) -> tuple[int, str | None]:
            r = session.get(url, timeout=timeout)
            return r.status_code, r.text

        return get

    def fetch_one(self, get, url: str, gate=None) -> tuple[int, int | None, str | None]:
        if gate is not None:
            with gate(url):
                return self.fetch_one(get, url)
        attempts = 0
        status: int | None = None
        body: str | None = None
        while True:
            attempts += 1
            try:
                status, body = get(url, self.timeout)
            except Exception:
                status, body = None, None
            if status not in self.retry_statuses or attempts > self.retries:
                break
            time.sleep(self.backoff * (2 ** (attempts - 1)))
        return attempts, status, body if status == 200 else None

    def fetch(self, urls: DataFrame) -> DataFrame:
        fetcher = self
        ship_package(urls.sparkSession)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            get = fetcher._getter()
            gate = HostGate(fetcher.per_host) if fetcher.per_host else None
            with ThreadPoolExecutor(max_workers=fetcher.threads) as pool:
                for pdf in batches:
                    res = list(pool.map(lambda u: fetcher.fetch_one(get, u, gate), pdf["url"].tolist()))
                    yield pd.DataFrame(
                        {
                            "url": pdf["url"].tolist(),
                            "attempts": [r[0] for r in res],
                            "http_status": pd.array([r[1] for r in res], dtype="Int32"),
                            "html": [r[2] for r in res],
                        }
                    )

        return urls.select("url").repartition(self.partitions, "url").mapInPandas(run, FETCH_SCHEMA)


def fetch_pages(urls: DataFrame, fetcher) -> DataFrame:
    """Fetch each distinct url once and write the answers before any reuse."""
    return materialize(fetcher.fetch(urls.select("url").distinct()), "fetched-pages")
