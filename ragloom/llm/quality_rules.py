"""Text quality rules, judged per document and per host.

Every document is measured by simple counts and tested against rules. A host's
failures then tell how far to trust its other documents: its failure rate is
drawn towards that of all hosts by a beta prior fitted to them, so that a host
with few documents is not judged by those few. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.llm.native import SPACES, let, split_words
from ragloom.sources.store import materialize

#: A host is rejected when its rate of failing documents is surely above this.
HOST_LIMIT = 0.5
#: Standard deviations between a host's rate and its lower bound.
SURE = 3.0


def words_in_repeats(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more.

    Window hashes are sorted with their positions in the low bits, which
    brings equal windows together; the positions of those that repeat are
    sorted again to count each word once.
    """

    def count(ws: Column) -> Column:
        hashes = F.transform(
            F.slice(ws, 1, F.greatest(F.size(ws) - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)),
        )
        return let(hashes, repeated)

    def repeated(hashes: Column) -> Column:
        low = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(hashes).cast("long")))) - 1
        return let(low, lambda mask: let(F.sort_array(F.transform(hashes, lambda h, i: F.coalesce(h.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long")), F.lit(0).cast("long")))), lambda order: covered(hashes, order, mask)))

    def covered(hashes: Column, order: Column, mask: Column) -> Column:
        def at(k: Column) -> Column:
            return F.get(hashes, F.get(order, k).bitwiseAND(mask).cast("int"))

        def alike(x: Column, k: Column) -> Column:
            # Cheap test of the sorted high bits first, then the whole hashes.
            other = F.get(order, k)
            return (x.bitwiseXOR(other).bitwiseAND(F.bitwise_not(mask)) == 0) & (
                F.get(hashes, x.bitwiseAND(mask).cast("int")) == at(k)
            )

        twice = F.filter(order, lambda x, k: F.coalesce(alike(x, k + 1), F.lit(False)) | F.coalesce(alike(x, k - 1), F.lit(False)))
        starts = F.sort_array(F.transform(twice, lambda x: F.coalesce(x.bitwiseAND(mask), F.lit(0).cast("long"))))
        # A window adds the words that the one before it does not cover.
        new = F.aggregate(
            starts,
            F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n")),
            lambda s, x: F.struct(x.alias("last"), (s["n"] + F.least(F.lit(3).cast("long"), x - s["last"])).alias("n")),
        )
        return new["n"]

    return let(words, count)


def text_counts(text: Column) -> Column:
    """A struct of the counts that the rules use; all zero for a null text."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.regexp_replace(line, SPACES, "")) > 0)

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            words_in_repeats(words).alias("n_repeat_words"),
        )

    return let(split_words(text), counts)


#: Which documents break each rule, from their counts.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "n_symbols > 0.1 * n_words",
    "dup_lines": "n_dup_lines > 0.3 * n_words",
    "word_length": "word_chars not between 2 * n_words and 15 * n_words",
}
#: Rules that reject a document whatever its host.
BASE_RULES = ("too_short", "repetitive")


def host_verdicts(judged: DataFrame) -> DataFrame:
    """Per host: documents, failures of each rule, shrunk rate and verdict.

    The prior has the mean and spread of the hosts' own rates, weighted by
    their documents (method of moments). A rate's lower bound lies ``SURE``
    posterior deviations below its mean.
    """
    hosts = judged.groupBy("host").agg(
        F.count("*").alias("n"),
        F.sum(F.expr(" or ".join(RULES)).cast("long")).alias("failed"),
        *(F.sum(F.col(r).cast("long")).alias(r) for r in RULES),
    )
    rate = F.col("failed") / F.col("n")
    prior = (
        hosts.agg(
            (F.sum("failed") / F.sum("n")).alias("mean"),
            (F.sum(F.col("n") * rate * rate) / F.sum("n")).alias("square"),
            (F.count("*") / F.sum("n")).alias("noise"),  # mean of 1 / n, weighted by n
        )
        .withColumn("chance", F.greatest(F.expr("mean * (1 - mean)"), F.lit(1e-9)))
        .withColumn("spread", F.greatest(F.expr("square - mean * mean - chance * noise"), F.expr("chance * 1e-3")))
        .select("mean", F.greatest(F.expr("chance / spread - 1"), F.lit(1.0)).alias("weight"))
    ).first()
    return (
        hosts.withColumns({name: F.lit(prior[name]).cast("double") for name in ("mean", "weight")})
        .withColumn("rate", F.expr("(failed + mean * weight) / (n + weight)"))
        .withColumn("bound", F.expr(f"rate - {SURE} * sqrt(rate * (1 - rate) / (n + weight + 1))"))
        .select("host", "n", "failed", *RULES, "rate", (F.col("bound") <= HOST_LIMIT).alias("trusted"))
    )


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``kept`` and ``host_rate`` per row.

    Documents that break a base rule go; so do those of untrusted hosts that
    break any other rule. Rows without a host form one host. A null text
    has no words and fails.
    """
    counted = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), text_counts(F.col(text)).alias("c")
    ).select("doc_id", "host", "c.*")
    judged = materialize(counted.select("*", *(F.expr(e).alias(r) for r, e in RULES.items())), "rules")
    hosts = host_verdicts(judged).select(F.col("host").alias("of"), "rate", "trusted")
    base = F.expr(" or ".join(BASE_RULES))
    return judged.join(hosts, F.col("host").eqNullSafe(F.col("of")), "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base.alias("base_failed"),
        (~base & (F.col("trusted") | ~F.expr(" or ".join(RULES)))).alias("kept"),
        F.col("rate").alias("host_rate"),
    )
