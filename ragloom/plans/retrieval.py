"""Index and search jobs over a folder of tables.

The chunk index is built from a crawl's chunk table with the caller's
embedder (the lexical ``HashingEmbedder`` by default). Vector search jobs
read the ``embeddings`` table, whose rows serve both as queries and index.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.functions.embedders import HashingEmbedder
from ragloom.operators import index as ix
from ragloom.operators import ingest as ing
from ragloom.operators import keywords as kw
from ragloom.operators import vectors as vx
from ragloom.operators.traces import retrieved_documents
from ragloom.plans.chunking import crawl_chunks, crawl_documents
from ragloom.plans.curation import load_traces
from ragloom.sources.store import VersionedTable, materialize, new_dir
from ragloom.sources.tables import read_table


def default_embedder() -> HashingEmbedder:
    return HashingEmbedder(dim=256)


def embed_text(spark: SparkSession, data_dir: str, embedder=None) -> DataFrame:
    """One vector per document text from the embedder, written once."""
    embedder = embedder or default_embedder()
    docs = ing.spread(read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id")
    out = ix.embed_column(docs, "text", embedder).select("doc_id", "model_id", "embedding")
    return materialize(out, "doc-embeddings")


@dataclass
class IndexResult:
    index: DataFrame
    created: bool
    report: ix.SyncReport | None
    status: DataFrame


def build_vector_index_job(chunks: DataFrame, table: VersionedTable, embedder) -> IndexResult:
    """Create the index when it does not exist, otherwise sync it; each state
    is written as one new version of ``table``. Reports the index status."""
    if not table.exists():
        version = table.write_version(ix.index_rows(chunks, embedder))
        created, report = True, None
    else:
        idx, report = ix.sync_index(table.read(), chunks, embedder)
        version = table.write_version(idx)
        created = False
    current = table.read(version)
    return IndexResult(current, created, report, ix.index_status(current, chunks, embedder.model_id))


def build_vector_index(spark: SparkSession, data_dir: str, crawl: int = 4, embedder=None) -> DataFrame:
    embedder = embedder or default_embedder()
    table = VersionedTable(spark, new_dir(spark, "chunk-index"))
    return build_vector_index_job(crawl_chunks(spark, data_dir, crawl), table, embedder).index


def sync_vector_index(spark: SparkSession, data_dir: str, old: int = 3, new: int = 4, embedder=None) -> DataFrame:
    """Index crawl ``old``, then bring it up to date with crawl ``new``."""
    embedder = embedder or default_embedder()
    table = VersionedTable(spark, new_dir(spark, "chunk-index"))
    build_vector_index_job(crawl_chunks(spark, data_dir, old), table, embedder)
    return build_vector_index_job(crawl_chunks(spark, data_dir, new), table, embedder).index


def table_changes(spark: SparkSession, data_dir: str, old: int = 3, new: int = 4) -> DataFrame:
    return ix.table_changes(crawl_chunks(spark, data_dir, old), crawl_chunks(spark, data_dir, new), "id")


def index_status(spark: SparkSession, data_dir: str, old: int = 3, new: int = 4, embedder=None) -> DataFrame:
    embedder = embedder or default_embedder()
    index = ix.build_index(crawl_chunks(spark, data_dir, old), embedder)
    return ix.index_status(index, crawl_chunks(spark, data_dir, new), embedder.model_id)


def index_coverage(spark: SparkSession, data_dir: str, old: int = 3, new: int = 4, embedder=None) -> DataFrame:
    """Per page: how much of the crawl ``new`` chunk table an index of crawl ``old`` covers."""
    embedder = embedder or default_embedder()
    index = ix.build_index(crawl_chunks(spark, data_dir, old), embedder)
    return ix.index_coverage(index, crawl_chunks(spark, data_dir, new), embedder.model_id)


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings")


def similarity_search(spark: SparkSession, data_dir: str, num_results: int = 5, columns: str = "vec_id,label") -> DataFrame:
    e = _embeddings(spark, data_dir)
    return vx.similarity_search(e, e, num_results, columns)


def _centroids(spark: SparkSession, data_dir: str, n_lists: int, max_iterations: int, seed: int):
    e = _embeddings(spark, data_dir)
    return vx.kmeans_centroids(e, "embedding", n_lists, max_iterations, seed)


def ivf_centroids(spark: SparkSession, data_dir: str, n_lists: int = 16, max_iterations: int = 20, seed: int = 0) -> DataFrame:
    """Centroids of the inverted file; the table and each vector's list are written."""
    C, counts, _ = _centroids(spark, data_dir, n_lists, max_iterations, seed)
    table = materialize(vx.centroid_table(spark, C, counts), "ivf-centroids")
    e = vx.usable(_embeddings(spark, data_dir), "embedding")
    materialize(vx.assign_lists(e, "embedding", C), "ivf-lists")
    return table


def similarity_search_ivf(
    spark: SparkSession, data_dir: str, n_lists: int = 16, n_probe: int = 12, num_results: int = 5, seed: int = 0
) -> DataFrame:
    C, _, _ = _centroids(spark, data_dir, n_lists, 20, seed)
    e = _embeddings(spark, data_dir)
    lists = materialize(vx.assign_lists(vx.usable(e, "embedding"), "embedding", C), "ivf-lists")
    return vx.ivf_search(e, e, C, num_results, n_probe, "vec_id,label", index_lists=lists)


def similarity_search_clustered(spark: SparkSession, data_dir: str, n_lists: int = 16, num_results: int = 5, seed: int = 0) -> DataFrame:
    """The exact search over clustered vectors, skipping clusters out of reach."""
    C, _, _ = _centroids(spark, data_dir, n_lists, 5, seed)
    e = _embeddings(spark, data_dir)
    return vx.clustered_search(e, e, C, num_results, "vec_id,label")


@dataclass
class RetrieverSpec:
    name: str
    index: DataFrame
    num_results: int = 5
    columns: str = "vec_id"


def search_retrievers_over(queries: DataFrame, specs: Sequence[RetrieverSpec]) -> DataFrame:
    """Each retriever searches its own index; results are stacked, not fused."""
    tiles = vx.pack_queries(queries)
    out = None
    for s in specs:
        hits = vx.similarity_search(queries, s.index, s.num_results, s.columns, query_tiles=tiles).withColumn("retriever", F.lit(s.name))
        out = hits if out is None else out.unionByName(hits, allowMissingColumns=True)
    return out


def search_retrievers(spark: SparkSession, data_dir: str) -> DataFrame:
    """'even' and 'odd' retrievers over the embeddings split by label parity."""
    e = _embeddings(spark, data_dir)
    specs = [
        RetrieverSpec("even", e.filter(F.col("label") % 2 == 0), 5, "vec_id,label"),
        RetrieverSpec("odd", e.filter(F.col("label") % 2 == 1), 3, "vec_id"),
    ]
    res = search_retrievers_over(e, specs)
    return res.select("query_id", "retriever", "rank", "score", "vec_id", F.col("label").cast("int").alias("label"))


def search_recall(spark: SparkSession, data_dir: str, n_lists: int = 16, n_probe: int = 12, k: int = 5) -> DataFrame:
    """Recall at k of the inverted-file search against exact search, per query;
    the overall mean is in ``mean_recall`` on every row."""
    exact = materialize(similarity_search(spark, data_dir, k), "exact-hits")
    approx = materialize(similarity_search_ivf(spark, data_dir, n_lists, n_probe, k), "ivf-hits")
    per_query, overall = vx.recall_at_k(approx, exact, k)
    mean = overall.collect()[0]["mean_recall"]
    return per_query.withColumn("mean_recall", F.lit(mean).cast("double"))


def closest_chunks(questions: DataFrame, index: DataFrame, embedder, k: int) -> DataFrame:
    """``question, rank, score, id``: the ``k`` closest chunks of each distinct question."""
    distinct = questions.select("question").filter(F.col("question").isNotNull()).distinct()
    qv = ix.embed_column(ing.spread(distinct, "question"), "question", embedder).withColumn("_qid", F.xxhash64("question"))
    qv = materialize(qv, "question-vectors")
    hits = vx.similarity_search(qv, index, k, "id", "_qid", "embedding", "id", "embedding", exclude_self=False)
    return hits.join(qv.select(F.col("_qid").alias("query_id"), "question"), "query_id").drop("query_id")


def retrieve_for_questions(spark: SparkSession, data_dir: str, crawl: int = 4, k: int = 5, embedder=None) -> DataFrame:
    """The ``k`` closest chunks of the crawl's index for every trace question.

    A question asked in many traces is searched once. The chunks' texts come last,
    as they are far larger than the rest and each is found for many questions.
    """
    embedder = embedder or default_embedder()
    index = ix.build_index(crawl_chunks(spark, data_dir, crawl), embedder)
    traces = materialize(load_traces(spark, data_dir).select("trace_id", "question"), "trace-questions")
    hits = traces.join(closest_chunks(traces, index, embedder, k), "question")
    return hits.join(index.select("id", "url", "content"), "id").select("trace_id", "question", "rank", "score", "id", "url", "content")


def keyword_search(spark: SparkSession, data_dir: str, crawl: int = 4, k: int = 5) -> DataFrame:
    """The ``k`` chunks of a crawl that share the most telling words with each trace question."""
    chunks = crawl_chunks(spark, data_dir, crawl)
    hits = kw.keyword_search(load_traces(spark, data_dir), chunks, k)
    return hits.join(chunks.select("id", "url"), "id").select("question", "rank", "id", "url", "score")


def retrieved_url_counts(spark: SparkSession, data_dir: str, crawl: int = 4) -> DataFrame:
    """Per url: how often the retriever returned it, in how many traces, and
    whether it is a page of the crawl; pages never returned count 0."""
    hits = retrieved_documents(read_table(spark, data_dir, "trace_spans")).filter(F.col("url").isNotNull())
    counts = hits.groupBy("url").agg(F.count(F.lit(1)).alias("n_hits"), F.count_distinct("trace_id").alias("n_traces"))
    pages = (
        crawl_documents(read_table(spark, data_dir, "crawl_fetches"), crawl)
        .filter(F.col("text").isNotNull())
        .select("url", F.lit(True).alias("is_page"))
    )
    return counts.join(pages, "url", "full_outer").select(
        "url",
        F.coalesce("n_hits", F.lit(0)).cast("bigint").alias("n_hits"),
        F.coalesce("n_traces", F.lit(0)).cast("bigint").alias("n_traces"),
        F.coalesce("is_page", F.lit(False)).alias("is_page"),
    )


# SQL twins (DuckDB) of the exact searches, over the tables as views.

_USABLE_EMBEDDINGS = """
SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
WHERE embedding IS NOT NULL AND len(embedding) > 0 AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
"""

SIMILARITY_SEARCH_SQL = f"""
WITH e AS ({_USABLE_EMBEDDINGS}),
p AS (SELECT q.vec_id AS query_id, x.vec_id, x.label, list_cosine_similarity(q.v, x.v) AS score
      FROM e q JOIN e x ON q.vec_id <> x.vec_id),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 10) DESC, vec_id) AS rank FROM p)
SELECT query_id, CAST(rank AS INTEGER) AS rank, score, vec_id, label FROM r WHERE rank <= 5
"""

SEARCH_RETRIEVERS_SQL = f"""
WITH e AS ({_USABLE_EMBEDDINGS}),
even AS (SELECT q.vec_id AS query_id, x.vec_id, x.label, list_cosine_similarity(q.v, x.v) AS score
         FROM e q JOIN e x ON q.vec_id <> x.vec_id AND x.label % 2 = 0),
odd AS (SELECT q.vec_id AS query_id, x.vec_id, list_cosine_similarity(q.v, x.v) AS score
        FROM e q JOIN e x ON q.vec_id <> x.vec_id AND x.label % 2 = 1),
re AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 10) DESC, vec_id) AS rank FROM even),
ro AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 10) DESC, vec_id) AS rank FROM odd)
SELECT query_id, 'even' AS retriever, CAST(rank AS INTEGER) AS rank, score, vec_id, label FROM re WHERE rank <= 5
UNION ALL
SELECT query_id, 'odd' AS retriever, CAST(rank AS INTEGER) AS rank, score, vec_id, CAST(NULL AS INTEGER) AS label FROM ro WHERE rank <= 3
"""
