"""Documents that hold passages of a benchmark.

A window of words, as long as a benchmark item, slides over a document. It is
compared with the item by five-word shingles, repeats counted. A shingle that
both hold counts for a range of windows: those that cover it and don't have it
often enough before. So the number of ranges around a window's first word is
the number of shingles that it shares with the item, and no window has to be
ruled out by an estimate.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ragloom.llm.native import let, lower_ascii, shingle_hashes, split_words
from ragloom.sources.store import materialize

SHINGLE = 5
#: Shingles or windows that may be sent to every executor; more are joined by a shuffle.
SMALL_TABLE = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-cased (A-Z) words between white space; none for a null text."""
    return split_words(lower_ascii(text))


def simhash_of(words: Column) -> Column:
    """SimHash of an array of words: a bit is set if over half the words'
    hashes have it. Four counts of 16 bits share each of 16 sums, so arrays
    may hold up to 65,535 words."""
    lane = F.lit(0x0001000100010001)
    zero = F.lit(0).cast("long")

    def every_16th(hashes: Column, j: int) -> Column:
        return F.aggregate(hashes, zero, lambda s, h: s + F.shiftrightunsigned(h, j).bitwiseAND(lane))

    def sums(hashes: Column) -> Column:
        return F.array(*(every_16th(hashes, j) for j in range(16)))

    def bits(s: Column, j: Column, half: Column) -> Column:
        out = zero
        for k in range(4):
            one = F.call_function("shiftleft", F.lit(1).cast("long"), j + 16 * k)
            count = F.shiftrightunsigned(s, 16 * k).bitwiseAND(F.lit(65535))
            out = out.bitwiseOR(F.when(count > half, one).otherwise(zero))
        return out

    def fingerprint(hashes: Column) -> Column:
        half = F.size(hashes) / 2
        parts = F.transform(sums(hashes), lambda s, j: bits(s, j, half))
        return F.aggregate(parts, zero, lambda a, b: a.bitwiseOR(b))

    return let(F.transform(words, lambda w: F.xxhash64(w)), fingerprint)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    similarity: float = 0.8,
) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, distance, similarity``: the most
    similar window of each document and item, at ``similarity`` or above.

    ``similarity`` is the weighted Jaccard index of five-word shingles, and
    ``distance`` the differing bits of the SimHashes of window and item. A window
    that has a shared shingle at the item's own place may reach past the end of
    the text and then holds the words that are left. Of equally similar windows
    such aligned ones are preferred, then the first. Null texts match nothing, nor do items of fewer than five
    words, which have no shingle. Repeated rows give one match.
    """
    items = (
        benchmark.select(F.col(item_id).alias("item_id"), words_of(F.col(item_text)).alias("item_words"))
        .filter(F.size("item_words") >= SHINGLE)
        .distinct()
        .select(
            F.struct(
                "item_id",
                F.xxhash64("item_words").alias("version"),  # tells apart texts that share an id
                F.size("item_words").alias("n_words"),
                simhash_of(F.col("item_words")).alias("fp"),
            ).alias("item"),
            shingle_hashes(F.col("item_words"), SHINGLE).alias("item_shingles"),
        )
    )
    places = (
        items.select("item", F.posexplode("item_shingles").alias("at", "shingle"))
        .groupBy("item", "shingle")
        .agg(F.collect_list("at").alias("places"))
    )
    if places.count() <= SMALL_TABLE:
        places = F.broadcast(places)
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version"), F.col(text).alias("text")
    )
    shingles = (
        texts.select("doc_id", "version", shingle_hashes(words_of(F.col("text")), SHINGLE).alias("all"))
        .select("doc_id", "version", F.size("all").alias("n_shingles"), "all")
        .select("doc_id", "version", "n_shingles", F.posexplode("all").alias("pos", "shingle"))
    )
    pair = ["doc_id", "version", "n_shingles", "item"]

    def window_range(pos: Column, i: Column) -> Column:
        """The first and last window that count a shingle at ``pos``."""
        enough = F.get("positions", i - F.size("places")) + 1  # null if there are too few before
        begin = F.greatest(F.lit(0), pos - F.col("item.n_words") + SHINGLE, enough)
        return F.struct(begin.alias("begin"), pos.alias("pos"))

    def start(first_word: Column, step: int, aligned: bool) -> Column:
        return F.struct(
            first_word.alias("first_word"), F.lit(step).alias("step"), F.lit(aligned).alias("aligned")
        )

    aligned = F.transform("places", lambda at: start(F.greatest(F.lit(0), F.col("pos") - at), 0, True))
    starts = (
        shingles.join(places, "shingle")
        .groupBy(*pair, "shingle", "places")
        .agg(F.sort_array(F.collect_set("pos")).alias("positions"))
        .select(*pair, "places", F.inline(F.transform("positions", window_range)))
        .select(
            *pair,
            F.inline(F.concat(F.array(start(F.col("begin"), 1, False), start(F.col("pos") + 1, -1, False)), aligned)),
        )
    )
    n_item = F.col("item.n_words") - (SHINGLE - 1)
    n_window = F.least(n_item, F.col("n_shingles") - F.col("first_word"))
    within = (F.col("first_word") == 0) | (F.col("first_word") + n_item <= F.col("n_shingles"))
    up_to_here = Window.partitionBy(*pair).orderBy("first_word")  # with all rows of the same first word
    most_similar = F.max_by(
        F.struct("first_word", "similarity"), F.struct("similarity", "aligned", -F.col("first_word"))
    )
    spots = materialize(
        starts.withColumn("shared", F.sum("step").over(up_to_here))
        .withColumn("similarity", F.col("shared") / (n_window + n_item - F.col("shared")))
        .filter((F.col("similarity") >= similarity) & (F.col("aligned") | within))
        .groupBy("doc_id", "version", "item")
        .agg(most_similar.alias("best"))
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("item", "best.*")).alias("spots")),
        "benchmark-passages",
    )
    if (spots.agg(F.sum(F.size("spots"))).first()[0] or 0) <= SMALL_TABLE:
        spots = F.broadcast(spots)

    def windows_of(words: Column) -> Column:
        return F.transform(
            "spots",
            lambda s: F.struct(
                s["item"].alias("item"),
                s["first_word"].alias("first_word"),
                s["similarity"].alias("similarity"),
                F.slice(words, s["first_word"] + 1, s["item"]["n_words"]).alias("window"),
            ),
        )

    best = F.max_by(
        F.struct("first_word", "n_words", "distance", "similarity"),
        F.struct("similarity", -F.col("first_word")),
    )
    return (
        texts.join(spots, ["doc_id", "version"])
        .select("doc_id", F.explode(let(words_of(F.col("text")), windows_of)).alias("w"))
        .select("doc_id", "w.item.*", "w.first_word", "w.similarity", "w.window")
        .withColumn("distance", F.bit_count(simhash_of(F.col("window")).bitwiseXOR(F.col("fp"))))
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )
