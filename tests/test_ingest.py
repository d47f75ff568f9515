"""Ingestion: last attempts, failure reasons, page changes and the corpus load."""

import datetime as dt
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ragloom.operators import ingest as ing
from ragloom.plans import chunking
from ragloom.plans import ingest as plan
from ragloom.sources.fetch import HttpFetcher, RecordedResponses, fetch_pages
from ragloom.sources.store import VersionedTable

T0 = dt.datetime(2026, 4, 1, 12, 0)
NS = "http://www.sitemaps.org/schemas/sitemap/0.9"
FETCH_COLS = (
    "fetch_id long, crawl_id int, sitemap_id long, url string, fetched_at timestamp, attempt int, "
    "http_status int, content_type string, html string"
)


def _page(body):
    return f'<html><body><div class="theme-doc-markdown markdown">{body}</div></body></html>'


def _fetches(spark):
    rows = [
        (1, 3, 1, "u/same", T0, 1, 200, "text/html", _page("<h1>S</h1>same")),
        (2, 4, 1, "u/same", T0, 1, 200, "text/html", _page("<h1>S</h1>same")),
        (3, 3, 1, "u/edit", T0, 1, 200, "text/html", _page("old")),
        (4, 4, 1, "u/edit", T0, 1, 429, None, None),
        (5, 4, 1, "u/edit", T0, 2, 200, "text/html", _page("new")),
        (6, 3, 1, "u/gone", T0, 1, 200, "text/html", _page("bye")),
        (7, 4, 1, "u/gone", T0, 1, 404, None, None),
        (8, 4, 1, "u/added", T0, 1, 200, "text/html", _page("hi")),
        (9, 4, 1, "u/empty", T0, 1, 200, "text/html", ""),
        (10, 4, 1, "u/noart", T0, 1, 200, "text/html", "<html><p>no article</p></html>"),
        (11, 4, 1, "u/429", T0, 1, 429, None, None),
        (12, 4, 1, "u/429", T0, 2, 429, None, None),
    ]
    return spark.createDataFrame(rows, FETCH_COLS)


def test_failure_report_reasons(spark):
    got = {(r.crawl_id, r.url): (r.attempts, r.http_status, r.reason) for r in ing.fetch_failure_report(_fetches(spark)).collect()}
    assert got == {
        (4, "u/gone"): (1, 404, "http_error"),
        (4, "u/empty"): (1, 200, "empty_body"),
        (4, "u/noart"): (1, 200, "no_article"),
        (4, "u/429"): (2, 429, "http_error"),
    }


def test_page_changes(spark):
    got = {r.url: (r.change_type, r.old_text is None, r.new_text is None) for r in ing.page_changes(_fetches(spark), 3, 4).collect()}
    assert got == {"u/edit": ("update", False, False), "u/gone": ("delete", False, True), "u/added": ("insert", True, False)}


def test_recorded_fetcher_last_attempt(spark):
    f = _fetches(spark)
    urls = spark.createDataFrame([("u/edit",), ("u/429",), ("u/missing",), ("u/edit",)], "url string")
    got = {r.url: (r.attempts, r.http_status, r.html is not None) for r in fetch_pages(urls, ing.crawl_fetcher(f, 4)).collect()}
    assert got == {"u/edit": (2, 200, True), "u/429": (2, 429, False), "u/missing": (0, None, False)}


def test_http_fetcher_retries_429_with_injected_get(spark):
    calls = {}

    def get(url, timeout):
        n = calls.get(url, 0) + 1
        calls[url] = n
        if url.endswith("busy") and n < 3:
            return 429, None
        if url.endswith("down"):
            raise OSError("connection refused")
        return 200, f"<p>{url}</p>"

    f = HttpFetcher(partitions=2, threads=4, timeout=1.0, retries=3, backoff=0.0, get=get)
    assert f.fetch_one(get, "x/busy") == (3, 200, "<p>x/busy</p>")
    assert f.fetch_one(get, "x/down")[1:] == (None, None)
    urls = spark.createDataFrame([("a/ok",), ("b/ok",)], "url string")
    got = {r.url: (r.attempts, r.http_status) for r in f.fetch(urls).collect()}
    assert got == {"a/ok": (1, 200), "b/ok": (1, 200)}
    with pytest.raises(ValueError):
        HttpFetcher(timeout=0)


def test_ingest_corpus_job(spark):
    sitemap = f'<urlset xmlns="{NS}"><url><loc>\n u/edit \n</loc></url><url><loc>u/added</loc></url><url><loc>u/edit</loc></url><url><loc>u/429</loc></url></urlset>'
    sitemaps = spark.createDataFrame(
        [(1, 4, "s", "sm", T0, sitemap), (2, 4, "s", "bad", T0, "<urlset>")],
        "sitemap_id long, crawl_id int, site string, sitemap_url string, fetched_at timestamp, xml string",
    )
    target = VersionedTable(spark, tempfile.mkdtemp(prefix="raw-") + "/docs")
    res = plan.ingest_corpus_job(sitemaps, ing.crawl_fetcher(_fetches(spark), 4), target, 4)
    assert res.written
    assert sorted(r.url for r in res.documents.collect()) == ["u/added", "u/edit", "u/edit"]
    assert [r.sitemap_id for r in res.rejected_sitemaps.collect()] == [2]
    again = plan.ingest_corpus_job(sitemaps, ing.crawl_fetcher(_fetches(spark), 3), target, 4)
    assert not again.written and again.documents.count() == 3
    empty_target = VersionedTable(spark, tempfile.mkdtemp(prefix="raw-") + "/docs")
    with pytest.raises(plan.NoDocuments):
        plan.ingest_corpus_job(sitemaps.filter("sitemap_id = 2"), ing.crawl_fetcher(_fetches(spark), 4), empty_target, 4)
    assert not empty_target.exists()


def test_host_gate_caps_requests_per_host():
    import threading
    import time as _time

    from ragloom.sources.fetch import HostGate

    live, peak, lock = {}, {}, threading.Lock()

    def get(url, timeout):
        host = url.split("/")[2]
        with lock:
            live[host] = live.get(host, 0) + 1
            peak[host] = max(peak.get(host, 0), live[host])
        _time.sleep(0.01)
        with lock:
            live[host] -= 1
        return 200, "ok"

    f = HttpFetcher(threads=16, timeout=1.0, get=get, per_host=2)
    gate = HostGate(2)
    from concurrent.futures import ThreadPoolExecutor

    urls = [f"http://h{i % 2}.example/p{i}" for i in range(40)]
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(lambda u: f.fetch_one(get, u, gate), urls))
    assert max(peak.values()) <= 2


def _crawl(n, **outcomes):
    """Made-up attempts of one crawl: an article text, or a status without one."""
    rows = []
    for i, (url, out) in enumerate(outcomes.items()):
        status, html = (200, _page(out)) if isinstance(out, str) else (out, None)
        rows.append((n * 100 + 2 * i, n, 1, url, T0, 1, 429, None, None))
        rows.append((n * 100 + 2 * i + 1, n, 1, url, T0, 2, status, "text/html", html))
    return rows


def test_refresh_follows_every_crawl(spark):
    rows = [
        *_crawl(1, kept="k1", edited="e1", gone="g1", unlisted="u1", back="b1", never=500),
        *_crawl(2, kept=500, edited="e2", gone=404, back=404, never=301),
        *_crawl(3, kept=429, edited=500, gone=500, unlisted=500, back="b3", never=500),
    ]
    fetches = spark.createDataFrame(rows, FETCH_COLS)
    table = lambda: VersionedTable(spark, f"{tempfile.mkdtemp(prefix='refresh-')}/docs")
    rows_of = lambda df: sorted((r.url, r.text.split(">")[1].split("<")[0], r.crawl_id) for r in df.collect())
    want = [("back", "b3", 3), ("edited", "e2", 2), ("kept", "k1", 1)]

    whole = table()
    assert rows_of(plan.refresh_corpus_job(fetches, whole)) == want
    assert whole.versions() == [0]
    # one run equals one run per crawl, and the last crawl applied again changes nothing
    steps = table()
    states = [rows_of(plan.refresh_corpus_job(fetches, steps, [c])) for c in (1, 2, 3, 3)]
    assert states[2:] == [want, want]
    assert states[1] == [("edited", "e2", 2), ("kept", "k1", 1)]
    with pytest.raises(plan.NoDocuments):
        plan.refresh_corpus_job(fetches, steps, [4])
    with pytest.raises(plan.NoDocuments):
        plan.refresh_corpus_job(fetches.limit(0), table())
    assert steps.versions() == [0, 1, 2, 3]


def test_each_page_is_parsed_once(spark, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)
    make = ing.article_udf

    def counting(*args):
        made = make(*args)
        cut = made.func

        def counted(page: pd.Series) -> pd.Series:
            parsed.add(len(page))
            return cut(page)

        udf = F.pandas_udf(counted, "string")
        return udf if made.deterministic else udf.asNondeterministic()

    monkeypatch.setattr(ing, "article_udf", counting)
    fetches = _fetches(spark)
    urls = {c: fetches.filter(f"crawl_id = {c}").select("url").distinct().count() for c in (3, 4)}
    ing.page_changes(fetches, 3, 4).collect()
    assert parsed.value == urls[3] + urls[4]
    base = tempfile.mkdtemp(prefix="chunks-")
    chunking.preprocess_chunks_job(chunking.crawl_documents(fetches, 4), VersionedTable(spark, f"{base}/chunks"), f"{base}/rejects")
    assert parsed.value == urls[3] + 2 * urls[4]
