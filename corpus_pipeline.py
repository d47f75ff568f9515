"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run``
writes what a stage returns and hands it to the next one. All stages but the
last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ragloom.llm.decontamination import benchmark_matches
from ragloom.llm.near_duplicates import near_duplicate_groups
from ragloom.llm.packing import pack, tokenized_pieces
from ragloom.llm.quality_classifier import quality_score
from ragloom.llm.queries import SEQUENCE_TOKENS, quality_model, tokenizer_file
from ragloom.llm.repeated_text import remove_repeated_text
from ragloom.sources.store import materialize
from ragloom.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are likelier bad than good by how they compress."""
    model = quality_model(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(quality_score(docs, model) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, that with the smallest id.

    Different texts that share an id are told apart by a checksum, and of rows
    with the same id and text one stays. Rows without an id stay.
    """
    key = ["doc_id", "text_version"]
    texts = docs.withColumn("text_version", F.xxhash64("text"))
    named = F.when(F.col("doc_id").isNotNull(), F.struct(*key))
    groups = near_duplicate_groups(texts.select(named.alias("doc_id"), "text"))
    others = groups.filter("doc_id <> component_id").select("doc_id.*")
    place = F.row_number().over(Window.partitionBy(*key).orderBy(F.xxhash64(*docs.columns)))
    left = texts.join(others, key, "left_anti").withColumn("place", place)
    return left.filter("place = 1 or doc_id is null").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 100 bytes and more that an earlier document holds.

    A document of which nothing remains goes.
    """
    cut = remove_repeated_text(docs).filter("n_removed = 0 or n_removed < n_bytes")
    text = F.when(F.col("n_removed") == 0, F.col("doc.text")).otherwise(F.col("kept"))
    values = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*(values.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    A text is told by its checksum, so rows without an id or with one that they
    share are judged by their own text.
    """
    texts = docs.withColumn("text_version", F.xxhash64("text"))
    leaks = benchmark_matches(texts, read_table(spark, data_dir, "benchmark"), "text_version")
    found = leaks.select(F.col("doc_id").alias("text_version")).distinct()
    return texts.join(found, "text_version", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document and their place in the training sequences."""
    return pack(tokenized_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
