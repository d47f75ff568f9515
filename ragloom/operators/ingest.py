"""Ingestion: sitemap urls, fetched pages, article text, crawl diagnostics.

A monthly crawl lists the urls of every sitemap, fetches each page and keeps
the documentation article of the page as the raw document. The per-row
parsing runs in Arrow pandas UDFs over the helpers in
``ragloom.functions.html``; everything around it (choosing the last attempt,
comparing crawls, reporting failures) is native Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragloom.functions import html as H
from ragloom.functions.text import strip
from ragloom.sources.fetch import RecordedResponses
from ragloom.sources.store import ship_package

DEFAULT_TAG = "div"
DEFAULT_CLASS = "theme-doc-markdown markdown"

_LOCS = T.StructType(
    [T.StructField("locs", T.ArrayType(T.StringType())), T.StructField("error", T.StringType())]
)


def spread(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Deal rows out by ``key`` before a heavy per-row stage, so that a table
    stored as one file does not run as one task. Uses the session's number of
    shuffle partitions unless ``partitions`` is given."""
    spark = df.sparkSession
    ship_package(spark)
    return df.repartition(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")), key)


@F.pandas_udf(_LOCS)
def _sitemap_locs(xml: pd.Series) -> pd.DataFrame:
    res = [H.sitemap_locs(x) for x in xml]
    return pd.DataFrame({"locs": [r[0] for r in res], "error": [r[1] for r in res]})


def parse_sitemaps(sitemaps: DataFrame) -> DataFrame:
    return spread(sitemaps, "sitemap_id").withColumn("_p", _sitemap_locs("xml"))


def sitemap_urls(sitemaps: DataFrame, max_documents: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Every sitemap-namespace ``loc`` of every well-formed sitemap, in order.

    Returns ``(urls, rejects)``: urls as ``(sitemap_id, crawl_id, pos, url)``
    with the loc text as written (entities decoded, white space kept), and
    the sitemaps that are not well-formed XML with the parse error. With
    ``max_documents`` n (0 or None means all) only ``pos < n`` is kept.
    Sitemap index files count like any other; there is no recursion.
    """
    parsed = parse_sitemaps(sitemaps)
    urls = parsed.filter(F.col("_p.error").isNull()).select(
        "sitemap_id", "crawl_id", F.posexplode("_p.locs").alias("pos", "url")
    ).withColumn("pos", F.col("pos").cast("int"))
    if max_documents:
        urls = urls.filter(F.col("pos") < F.lit(max_documents))
    rejects = parsed.filter(F.col("_p.error").isNotNull()).select(
        "sitemap_id", "crawl_id", "sitemap_url", F.col("_p.error").alias("error")
    )
    return urls, rejects


def article_udf(tag: str = DEFAULT_TAG, css_class: str = DEFAULT_CLASS):
    @F.pandas_udf(T.StringType())
    def article(page: pd.Series) -> pd.Series:
        return pd.Series([H.extract_article(p, tag, css_class) for p in page], dtype=object)

    # Spark may run a deterministic function again wherever its column is used.
    return article.asNondeterministic()


def with_article(pages: DataFrame, html_col: str = "html", tag: str = DEFAULT_TAG, css_class: str = DEFAULT_CLASS, key: str | None = None) -> DataFrame:
    """Adds ``text``: the article cut out of ``html_col`` (null when none)."""
    df = spread(pages, key) if key else pages
    return df.withColumn("text", article_udf(tag, css_class)(F.col(html_col)))


def extract_article(fetches: DataFrame, tag: str = DEFAULT_TAG, css_class: str = DEFAULT_CLASS) -> DataFrame:
    """The article of every successful fetch: ``(fetch_id, url, text)``."""
    ok = fetches.filter(F.col("http_status") == 200).select("fetch_id", "url", "html")
    return with_article(ok, "html", tag, css_class, key="fetch_id").select("fetch_id", "url", "text")


def last_attempts(fetches: DataFrame) -> DataFrame:
    """Per (crawl_id, url): the number of attempts and the last attempt's
    status and body (the body only on HTTP 200)."""
    last = F.max_by(F.struct("http_status", "html"), "attempt")
    return (
        fetches.groupBy("crawl_id", "url")
        .agg(F.count(F.lit(1)).alias("attempts"), last.alias("_l"))
        .select(
            "crawl_id",
            "url",
            "attempts",
            F.col("_l.http_status").alias("http_status"),
            F.when(F.col("_l.http_status") == 200, F.col("_l.html")).alias("html"),
        )
    )


def crawl_fetcher(fetches: DataFrame, crawl: int) -> RecordedResponses:
    """A fetcher answering from the recorded attempts of one crawl."""
    return RecordedResponses(fetches.filter(F.col("crawl_id") == F.lit(crawl)))


def fetch_failure_report(fetches: DataFrame, tag: str = DEFAULT_TAG, css_class: str = DEFAULT_CLASS) -> DataFrame:
    """Urls of each crawl whose last attempt gave no article, with the reason."""
    last = with_article(last_attempts(fetches), "html", tag, css_class, key="url")
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("html").isNull() | (F.col("html") == ""), F.lit("empty_body"))
        .when(F.col("text").isNull(), F.lit("no_article"))
    )
    return last.select(
        "crawl_id", "url", "attempts", F.col("http_status").cast("int").alias("http_status"), reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def page_versions(fetches: DataFrame, crawl: int, tag: str = DEFAULT_TAG, css_class: str = DEFAULT_CLASS) -> DataFrame:
    """``(url, text)`` of every url of ``crawl`` whose last attempt has an article."""
    last = last_attempts(fetches.filter(F.col("crawl_id") == F.lit(crawl)))
    return with_article(last, "html", tag, css_class, key="url").filter(F.col("text").isNotNull()).select("url", "text")


def page_changes(fetches: DataFrame, old: int = 3, new: int = 4, tag: str = DEFAULT_TAG, css_class: str = DEFAULT_CLASS) -> DataFrame:
    """Pages added, edited or removed between two crawls (exact text compare)."""
    a = page_versions(fetches, old, tag, css_class).withColumnRenamed("text", "old_text")
    b = page_versions(fetches, new, tag, css_class).withColumnRenamed("text", "new_text")
    j = a.join(b, "url", "full_outer")
    change = (
        F.when(F.col("old_text").isNull(), F.lit("insert"))
        .when(F.col("new_text").isNull(), F.lit("delete"))
        .when(F.col("old_text") != F.col("new_text"), F.lit("update"))
    )
    return j.select("url", change.alias("change_type"), "old_text", "new_text").filter(F.col("change_type").isNotNull())


def crawl_outcomes(fetches: DataFrame, tag: str = DEFAULT_TAG, css_class: str = DEFAULT_CLASS) -> DataFrame:
    """``crawl_id, url, gone, text``: what the last attempt for each url says.

    ``text`` is its article, if any. ``gone`` tells that the page does not exist
    any more; without article or ``gone`` the page merely failed to load.
    """
    last = F.max_by(F.struct("http_status", "html"), F.struct("attempt", "fetch_id")).alias("last")
    attempts = fetches.groupBy("crawl_id", "url").agg(last).select(
        "crawl_id",
        "url",
        (F.col("last.http_status") == 404).alias("gone"),
        F.when(F.col("last.http_status") == 200, F.col("last.html")).alias("html"),
    )
    return with_article(attempts, "html", tag, css_class, key="url").select("crawl_id", "url", "gone", "text")


def refreshed_documents(stored: DataFrame, outcomes: DataFrame, crawls: Sequence[int]) -> DataFrame:
    """The document table ``url, text, crawl_id`` after ``crawls``, in ascending order.

    A url takes the article of the latest crawl that has one, or else keeps the
    stored one. It stays only if every crawl after that one tried it and merely
    failed to load it.
    """
    if not crawls:
        return stored
    places = F.create_map(*(F.lit(x) for i, c in enumerate(sorted(set(crawls)), 1) for x in (c, i)))
    steps = outcomes.filter(F.col("crawl_id").isin(*set(crawls))).select("url", "text", "crawl_id", "gone", places[F.col("crawl_id")].alias("step"))
    rows = steps.unionByName(stored.select("url", "text", "crawl_id", F.lit(False).alias("gone"), F.lit(0).alias("step")))
    has_text = F.col("text").isNotNull()
    return (
        rows.groupBy("url")
        .agg(
            F.max_by(F.when(has_text, F.struct("step", "text", "crawl_id")), F.when(has_text, F.col("step"))).alias("last"),
            F.collect_list(F.when(~has_text & ~F.col("gone"), F.col("step"))).alias("failed"),  # one per crawl at most
        )
        .filter(F.size(F.filter("failed", lambda step: step > F.col("last.step"))) == len(set(crawls)) - F.col("last.step"))
        .select("url", "last.text", "last.crawl_id")
    )


def listed_urls(sitemap_rows: DataFrame) -> DataFrame:
    """Listed urls with surrounding white space removed, one row per listing."""
    return sitemap_rows.select("sitemap_id", "pos", strip("url").alias("url"))


def ingest_documents(listed: DataFrame, fetched: DataFrame, tag: str = DEFAULT_TAG, css_class: str = DEFAULT_CLASS) -> DataFrame:
    """Raw documents ``(url, text)``: one per listing whose page has an article.

    ``fetched`` holds one answer per distinct url (see ``fetch_pages``); the
    article is extracted once per url and joined back to every listing, so a
    url listed twice gives two rows without being fetched or parsed twice.
    """
    articles = with_article(fetched.filter(F.col("html").isNotNull()), "html", tag, css_class, key="url").filter(
        F.col("text").isNotNull()
    )
    return listed.join(articles.select("url", "text"), "url").select("url", "text")
