"""Ingestion jobs: the monthly corpus load and its diagnostics.

The recorded attempts in ``crawl_fetches`` stand in for the web: fetching a
url of crawl c returns what the last recorded attempt of that url in crawl c
answered.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.operators import ingest as ing
from ragloom.sources.fetch import fetch_pages as fetch_once
from ragloom.sources.store import VersionedTable, materialize, new_dir
from ragloom.sources.tables import read_table


def sitemap_urls(spark: SparkSession, data_dir: str, max_documents: int | None = None) -> DataFrame:
    urls, _ = ing.sitemap_urls(read_table(spark, data_dir, "site_sitemaps"), max_documents)
    return urls


def fetch_pages(spark: SparkSession, data_dir: str, crawl: int = 4) -> DataFrame:
    """Every distinct url of a crawl through the recorded-response fetcher."""
    fetches = read_table(spark, data_dir, "crawl_fetches")
    urls = fetches.filter(F.col("crawl_id") == F.lit(crawl)).select("url")
    fetched = fetch_once(urls, ing.crawl_fetcher(fetches, crawl))
    return fetched.select(F.lit(crawl).cast("int").alias("crawl_id"), "url", "attempts", "http_status", "html")


def extract_article(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.extract_article(read_table(spark, data_dir, "crawl_fetches"))


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.fetch_failure_report(read_table(spark, data_dir, "crawl_fetches"))


def page_changes(spark: SparkSession, data_dir: str, old: int = 3, new: int = 4) -> DataFrame:
    return ing.page_changes(read_table(spark, data_dir, "crawl_fetches"), old, new)


class NoDocuments(RuntimeError):
    pass


@dataclass
class IngestResult:
    documents: DataFrame
    rejected_sitemaps: DataFrame
    written: bool


def ingest_corpus_job(
    sitemaps: DataFrame,
    fetcher,
    target: VersionedTable,
    crawl: int | None = None,
    tag: str = ing.DEFAULT_TAG,
    css_class: str = ing.DEFAULT_CLASS,
) -> IngestResult:
    """Monthly corpus load into ``target``.

    Lists the urls of the crawl's sitemaps (malformed sitemaps are set
    written to a table beside it), fetches each distinct url once, keeps the article of each page,
    and writes the raw documents only when the target is missing or empty;
    otherwise the target is left as it is and its rows are returned. Fails,
    writing nothing, when no document is left.
    """
    if crawl is not None:
        sitemaps = sitemaps.filter(F.col("crawl_id") == F.lit(crawl))
    if not target.is_empty():
        return IngestResult(target.read(), sitemaps.limit(0), False)
    urls, rejects = ing.sitemap_urls(sitemaps)
    listed = materialize(ing.listed_urls(urls), "listed-urls")
    fetched = fetch_once(listed, fetcher)
    docs = materialize(ing.ingest_documents(listed, fetched, tag, css_class), "raw-documents")
    if docs.isEmpty():
        raise NoDocuments("no document has an article; nothing written")
    rejected = VersionedTable(target.spark, f"{target.path}_rejected_sitemaps")
    version = rejected.write_version(rejects)
    target.write_version(docs)
    return IngestResult(target.read(), rejected.read(version), True)


def ingest_corpus(spark: SparkSession, data_dir: str, crawl: int = 4) -> DataFrame:
    """Load crawl ``crawl`` into a new raw document table and return its rows."""
    fetches = read_table(spark, data_dir, "crawl_fetches")
    target = VersionedTable(spark, new_dir(spark, "raw-documents"))
    res = ingest_corpus_job(
        read_table(spark, data_dir, "site_sitemaps"), ing.crawl_fetcher(fetches, crawl), target, crawl
    )
    return res.documents


def refresh_corpus_job(fetches: DataFrame, target: VersionedTable, crawls: Sequence[int] | None = None) -> DataFrame:
    """Bring the document table up to date with ``crawls`` (default: all), oldest first.

    Pages that merely failed to load keep their article, and pages that are gone
    leave the table. Writes one new version, or fails and writes nothing when no
    document would be left. Applying the latest crawl again changes nothing.
    """
    if crawls is None:  # a handful: one crawl a month
        crawls = [r[0] for r in fetches.select("crawl_id").distinct().collect()]
    stored = target.read() if target.exists() else target.spark.createDataFrame([], "url string, text string, crawl_id int")
    outcomes = materialize(ing.crawl_outcomes(fetches.filter(F.col("crawl_id").isin(*crawls))), "crawl-outcomes")
    docs = ing.refreshed_documents(stored, outcomes, crawls)
    if docs.isEmpty():
        raise NoDocuments("no document would be left; nothing written")
    return target.read(target.write_version(docs))


def refresh_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table after applying every crawl to an empty one."""
    target = VersionedTable(spark, new_dir(spark, "documents"))
    return refresh_corpus_job(read_table(spark, data_dir, "crawl_fetches"), target)


# SQL twin (DuckDB) of fetch_pages for crawl 4, over the tables as views.
FETCH_PAGES_SQL = """
SELECT crawl_id, url, count(*) AS attempts,
       arg_max(http_status, attempt) AS http_status,
       CASE WHEN arg_max(http_status, attempt) = 200 THEN arg_max_null(html, attempt) END AS html
FROM crawl_fetches WHERE crawl_id = 4 GROUP BY crawl_id, url
"""
