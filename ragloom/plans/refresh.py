"""Monthly refresh: carry new crawls through documents and chunks into the index."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.operators.index import CHUNK_COLUMNS, embed_column
from ragloom.plans.chunking import preprocess_chunks_job
from ragloom.plans.ingest import refresh_corpus_job
from ragloom.plans.retrieval import default_embedder
from ragloom.sources.store import VersionedTable, new_dir
from ragloom.sources.tables import read_table


@dataclass
class Corpus:
    """The stored tables of one documentation corpus, each with its versions."""

    documents: VersionedTable
    chunks: VersionedTable
    index: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Corpus:
        return cls(*(VersionedTable(spark, f"{path.rstrip('/')}/{name}") for name in ("documents", "chunks", "index")))


def refresh_index_job(fetches: DataFrame, corpus: Corpus, embedder, crawls: Sequence[int] | None = None) -> DataFrame:
    """Apply ``crawls`` (default: all) to the stored corpus, oldest first.

    Each crawl updates the documents, cuts them into chunks and writes the next
    index. Only chunks that the index lacks or holds with other content are
    embedded, and ``embedded_crawl`` tells when. Pages that merely failed to load
    keep their chunks, those of pages that are gone leave. When no document would
    be left the job fails before it writes anything for that crawl.
    """
    if crawls is None:  # a handful: one crawl a month
        crawls = [r[0] for r in fetches.select("crawl_id").distinct().collect()]
    for crawl in sorted(set(crawls)):
        documents = refresh_corpus_job(fetches, corpus.documents, [crawl])
        chunks = preprocess_chunks_job(documents, corpus.chunks, f"{corpus.chunks.path}_rejects").chunks.select(*CHUNK_COLUMNS)
        if corpus.index.exists():
            known = corpus.index.read().select("id", "content", "embedded_crawl", "embedding")
            kept = chunks.join(known, ["id", "content"]).select(*CHUNK_COLUMNS, "embedded_crawl", "embedding")
            fresh = chunks.join(known, ["id", "content"], "left_anti")
        else:
            kept, fresh = None, chunks
        embedded = embed_column(fresh, "content", embedder).select(
            *CHUNK_COLUMNS, F.lit(crawl).cast("int").alias("embedded_crawl"), "embedding"
        )
        corpus.index.write_version(embedded if kept is None else kept.unionByName(embedded))
    return corpus.index.read()


def refresh_index(spark: SparkSession, data_dir: str, embedder=None) -> DataFrame:
    """The index after applying every crawl to an empty corpus."""
    corpus = Corpus.at(spark, new_dir(spark, "corpus"))
    return refresh_index_job(read_table(spark, data_dir, "crawl_fetches"), corpus, embedder or default_embedder())
