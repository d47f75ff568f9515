"""Chunking jobs: the chunk table of a crawl, and chunks of a plain-text corpus."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.functions.text import count_tokens as token_count
from ragloom.operators import chunking as ch
from ragloom.operators import ingest as ing
from ragloom.sources.store import VersionedTable, materialize, new_dir
from ragloom.sources.tables import read_table


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.extract_article(read_table(spark, data_dir, "crawl_fetches")).filter(F.col("text").isNotNull())


def html_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.html_sections(_articles(spark, data_dir), ["fetch_id", "url"])


def pack_sections(spark: SparkSession, data_dir: str, max_chunk_size: int = ch.MAX_CHUNK) -> DataFrame:
    return ch.pack_sections(_articles(spark, data_dir), ["fetch_id", "url"], max_chunk_size=max_chunk_size)


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", token_count("text").alias("n_tokens"))


def split_text(
    spark: SparkSession, data_dir: str, max_chunk_size: int = ch.MAX_CHUNK, chunk_overlap: int = ch.OVERLAP
) -> DataFrame:
    return ch.split_text(read_table(spark, data_dir, "documents"), ["doc_id"], "text", max_chunk_size, chunk_overlap)


def chunk_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk the ``documents`` corpus and write the chunk table."""
    chunks = ch.chunk_plain_text(read_table(spark, data_dir, "documents"))
    return materialize(chunks, "plain-chunks")


def crawl_documents(fetches: DataFrame, crawl: int, tag: str = ing.DEFAULT_TAG, css_class: str = ing.DEFAULT_CLASS) -> DataFrame:
    """One document per distinct url of a crawl: the article of its last attempt."""
    last = ing.last_attempts(fetches.filter(F.col("crawl_id") == F.lit(crawl)))
    return ing.with_article(last, "html", tag, css_class, key="url").select("url", "text")


class ChunkIdCollision(RuntimeError):
    pass


@dataclass
class ChunkResult:
    chunks: DataFrame
    rejects: DataFrame
    version: int


def preprocess_chunks_job(
    docs: DataFrame,
    table: VersionedTable,
    rejects_path: str,
    max_chunk_size: int = ch.MAX_CHUNK,
    min_chunk_size: int = ch.MIN_CHUNK,
    chunk_overlap: int = ch.OVERLAP,
) -> ChunkResult:
    """Chunk raw documents and write the chunk table as one new version.

    Urls are deduplicated first (the greatest text wins, so reruns agree),
    ids are checked for collisions before anything is written, documents
    whose chunking fails go to the rejects table, and every earlier version
    stays readable for index sync.
    """
    unique = docs.groupBy("url").agg(F.max("text").alias("text"))
    chunks, rejects = ch.chunk_documents(unique, "url", "text", max_chunk_size, min_chunk_size, chunk_overlap)
    staged = materialize(chunks, "chunks")
    if not ch.id_collisions(staged, ["url", "chunk_pos"]).isEmpty():
        raise ChunkIdCollision("two chunks share an id; nothing written")
    rejects.write.mode("append").parquet(rejects_path)
    version = table.write_version(staged)
    return ChunkResult(table.read(version), staged.sparkSession.read.parquet(rejects_path), version)


def crawl_chunks(spark: SparkSession, data_dir: str, crawl: int = 4) -> DataFrame:
    """The chunks of one crawl, written once to the shared folder."""
    fetches = read_table(spark, data_dir, "crawl_fetches")
    chunks, _ = ch.chunk_documents(crawl_documents(fetches, crawl))
    return materialize(chunks, f"chunks-crawl{crawl}")


def preprocess_chunks(spark: SparkSession, data_dir: str, crawl: int = 4) -> DataFrame:
    """Run the chunk job for one crawl into a new chunk table; returns its rows."""
    fetches = read_table(spark, data_dir, "crawl_fetches")
    base = new_dir(spark, "chunks")
    res = preprocess_chunks_job(crawl_documents(fetches, crawl), VersionedTable(spark, base), base + "_rejects")
    return res.chunks


# SQL twins (DuckDB) of the token queries, over the tables as views. The
# white-space set is Python's (str.isspace), spelled as an RE2 class and as
# the characters ltrim removes.
WHITESPACE_RE2 = r"\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_WS_CHARS = " || ".join(
    f"chr({c})" for c in (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)
)

COUNT_TOKENS_SQL = f"""
SELECT doc_id, CAST(len(regexp_extract_all(text, '[^{WHITESPACE_RE2}]+')) AS INTEGER) AS n_tokens FROM documents
"""

SPLIT_TEXT_SQL = f"""
WITH p AS (SELECT doc_id, regexp_extract_all(text, '[{WHITESPACE_RE2}]*[^{WHITESPACE_RE2}]+') AS pieces FROM documents),
w AS (SELECT doc_id, pieces, len(pieces) AS n FROM p WHERE len(pieces) > 0),
k AS (SELECT doc_id, pieces, n,
             unnest(range(0, CASE WHEN n <= 500 THEN 1 ELSE CAST(ceil((n - 500) / 450.0) AS BIGINT) + 1 END)) AS k
      FROM w)
SELECT doc_id, CAST(k AS INTEGER) AS chunk_pos,
       ltrim(array_to_string(pieces[k * 450 + 1 : k * 450 + 500], ''), {_WS_CHARS}) AS content,
       CAST(least(500, n - k * 450) AS INTEGER) AS n_tokens
FROM k
"""

CHUNK_PLAIN_TEXT_SQL = f"""
WITH s AS ({SPLIT_TEXT_SQL})
SELECT CAST(('0x' || substr(md5(CAST(doc_id AS VARCHAR) || '#' || CAST(chunk_pos AS VARCHAR)), 1, 15)) AS BIGINT) AS id,
       doc_id, chunk_pos, content, n_tokens
FROM s WHERE n_tokens > 20
"""
