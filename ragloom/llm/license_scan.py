"""Finding licence texts and phrases in documents.

The hashes of all runs of two words in a document are joined to those of the
templates. A passage copied from a template gives hits on one diagonal: the
difference between their positions in both is the same. Hits are counted per
diagonal; diagonals a few words apart belong to one passage with words added or
lost and are merged; passages that cover enough of their template are reported.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ragloom.llm.native import lower_ascii, shingle_hashes, split_words

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases whose words must all stand in a row.
PHRASES = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]
#: Wordings of which most must be found, in order, with a few words changed.
NOTICES = [
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3.0"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl-2.0"),
]
#: Diagonals this many words apart are merged.
NEAR = 3
#: Share of a notice's word pairs that must be found.
COVERED = 0.7


def template_hits(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """``doc_id, version, template, exact, pairs, label, at, pos``: where two words
    in a row agree, ``at`` in the template and ``pos`` in the document.

    ``templates`` is a list kept in code, small enough to send everywhere.
    """
    pairs = docs.select("doc_id", "version", F.posexplode(shingle_hashes(F.col("words"), 2)).alias("pos", "pair"))
    known = templates.select(
        "template", "exact", "label", (F.size("words") - 1).alias("pairs"),
        F.posexplode(shingle_hashes(F.col("words"), 2)).alias("at", "pair"),
    )
    return pairs.join(F.broadcast(known), "pair").drop("pair")


def license_spans(docs: DataFrame, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """``doc_id, version, exact, label, first_word, covered`` for every place found.

    A phrase counts where all its pairs lie on one diagonal.
    """
    spark = docs.sparkSession
    rows = [(i, i < len(phrases), t.split(" "), label) for i, (t, label) in enumerate([*phrases, *notices])]
    templates = spark.createDataFrame(rows, "template int, exact boolean, words array<string>, label string")
    votes = (
        template_hits(docs, templates)
        .withColumn("diagonal", F.col("pos") - F.col("at"))
        .groupBy("doc_id", "version", "template", "exact", "label", "pairs", "diagonal")
        .agg(F.collect_set("at").alias("at"))
    )
    found = votes.filter(F.col("exact") & (F.size("at") == F.col("pairs"))).select(
        "doc_id", "version", "exact", "label", F.col("diagonal").alias("first_word"), F.lit(1.0).alias("covered")
    )
    template = Window.partitionBy("doc_id", "version", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(template) > NEAR, F.lit(True))
    merged = (
        votes.filter(~F.col("exact"))
        .withColumn("new", apart.cast("int"))
        .withColumn("passage", F.sum("new").over(template))
        .groupBy("doc_id", "version", "template", "label", "pairs", "passage")
        .agg(F.min("diagonal").alias("first_word"), F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("n"))
        .withColumn("covered", F.col("n") / F.col("pairs"))
        .filter(F.col("covered") >= COVERED)
    )
    return found.union(
        merged.select("doc_id", "version", F.lit(False), "label", F.greatest("first_word", F.lit(0)), "covered")
    )


def scan_licenses(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` per row.

    ``n_base`` counts the places of phrases; ``first_word`` and ``last_word``
    are the smallest and largest word they start at. ``score`` is the largest
    share of a template found. A null text is empty; equal rows get equal results.
    """
    words = split_words(lower_ascii(F.col(text)), NOT_WORD)
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("version"), words.alias("words")
    )
    spans = license_spans(texts, phrases, notices)

    def joined(only_base: bool):
        labels = F.collect_set(F.when(F.col("exact"), F.col("label"))) if only_base else F.collect_set("label")
        return F.array_join(F.array_sort(labels), ",")

    start = F.when(F.col("exact"), F.col("first_word")).cast("long")
    found = spans.groupBy("doc_id", "version").agg(
        F.count(start).alias("n_base"),
        F.min(start).alias("first_word"),
        F.max(start).alias("last_word"),
        joined(True).alias("base_labels"),
        joined(False).alias("labels"),
        F.max("covered").alias("score"),
    )
    found = found.select(F.col("doc_id").alias("of"), F.col("version").alias("of_version"), *found.columns[2:])
    sizes = texts.select("doc_id", "version", F.size("words").cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version"))
    return sizes.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
