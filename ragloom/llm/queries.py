"""The operators of this package applied to whole tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.llm.decontamination import benchmark_matches
from ragloom.llm.embedding_duplicates import near_duplicate_vectors
from ragloom.llm.fill_in_middle import fill_in_middle, restore_text
from ragloom.llm.hard_negatives import mine_hard_negatives
from ragloom.llm.language_id import fit_language_model, language_spans
from ragloom.llm.license_scan import scan_licenses
from ragloom.llm.near_duplicates import near_duplicate_groups
from ragloom.llm.ngram_model import score_texts
from ragloom.llm.packing import pack, tokenized_pieces
from ragloom.llm.quality_classifier import QualityModel, fit_quality_model, quality_score
from ragloom.llm.quality_rules import judge_documents
from ragloom.llm.repeated_text import remove_repeated_text
from ragloom.llm.url_reputation import judge_urls
from ragloom.sources.tables import read_table

#: A text is predicted to be good from this probability on.
GOOD = 0.7
SEQUENCE_TOKENS = 2048
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def fold(doc_id: Column | str, folds: int) -> Column:
    """A document's fold, from its id's checksum."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Learned from labelled documents outside the held-out fold."""
    learn = labels.filter(fold("doc_id", 4) != 2).select("doc_id", "quality")
    return fit_quality_model(documents.select("doc_id", "text"), learn)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good text, from its compressibility."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model(docs, read_table(spark, data_dir, "labels"))
    return docs.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), quality_score(docs, model).alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each tokenized piece of a document lies in the training sequences."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenized_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the place of each."""
    return benchmark_matches(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without passages that occur earlier."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_text(docs).select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of each document, and whether it and its host pass."""
    return judge_documents(read_table(spark, data_dir, "documents"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by its host's reputation."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    learn = docs.filter(fold("doc_id", 4) != 2).select("doc_id", "lang")
    model = fit_language_model(docs.select("doc_id", "text"), learn)
    return docs.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), language_spans(docs, model).alias("found")
    ).select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, fold("doc_id", 7) != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), *scored.columns[2:])


def middle_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document arranged for filling in its middle, as checksums.

    The last one is that of the text restored from the arranged one.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    made = docs.select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("made")).select("doc_id", "made.*")
    restored = F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", restored)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close rows of other labels for every hundredth embedding.

    Every seventh row counts with the next label, as if it had been labelled wrongly.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), label.alias("label")
    )
    return mine_hard_negatives(rows.filter("id % 100 = 0"), rows)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's near-duplicates and whether it stays as the first of its group."""
    rows = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = near_duplicate_vectors(rows).withColumnRenamed("id", "vec_id")
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
