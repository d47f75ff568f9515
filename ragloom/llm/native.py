"""Column expressions over whole texts and arrays of words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The optimizer may paste an expression wherever its column is used. Inside
    a lambda that would compute it again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is; null becomes empty."""
    return F.translate(
        F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def split_words(text: Column, separators: str = SPACES) -> Column:
    """The non-empty parts of a text between ``separators``; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), separators), lambda w: w != "")


def shingle_hashes(words: Column, k: int) -> Column:
    """One hash for every ``k`` consecutive words, by first word."""

    def hashes(ws: Column) -> Column:
        each = F.transform(ws, lambda w, i: F.xxhash64(w, *(F.get(ws, i + j) for j in range(1, k))))
        return F.slice(each, 1, F.greatest(F.size(ws) - (k - 1), F.lit(0)))

    return let(words, hashes)


def labelled_sample(texts: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``text, label`` of at most ``per_label`` ids of each label.

    ``texts`` has columns ``id, text`` and ``labels`` has ``id, label``, each in
    that order. Takes the ids with the smallest hash, so a rerun picks the same
    ones, and chooses them before any text is read.
    """
    ids = labels.toDF("id", "label").dropna().distinct()
    # A label may hold most ids, so only the range of hashes with about twice the
    # wanted number of them is brought together and put in order.
    sizes = ids.groupBy("label").agg(F.count("*").alias("size"))
    low = F.xxhash64("id") / 2.0**64 + 0.5 <= (2.0 * per_label + 100) / F.col("size")
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id"), "id"))
    near = ids.join(sizes, "label").filter(low).select("id", "label")
    chosen = near.withColumn("place", place).filter(F.col("place") <= per_label).drop("place")
    return (
        texts.toDF("id", "text")
        .filter(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "id")  # per_label rows of each label
        .orderBy("id", "text")
        .select("text", "label")
    )
