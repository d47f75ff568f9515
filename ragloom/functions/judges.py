"""Judges and models: the caller's scoring and generation, behind column APIs.

A judge maps two text columns (what is asked, what is judged) to a struct
``(value, rationale)``; a model maps prompts to answers. Real ones call a
language model and are supplied by the caller; the stand-ins here are
deterministic lexical rules built from native expressions, so they run in
the JVM and make evaluation runs reproducible. They check the data flow and
say nothing about model quality.

Python judges and models run in Arrow UDFs that load once per task and survive
failed calls (``ragloom.functions.calls``).
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragloom.functions.calls import batch_call

VERDICT = T.StructType([T.StructField("value", T.BooleanType()), T.StructField("rationale", T.StringType())])


def words(c: Column) -> Column:
    """Distinct lower-cased words (runs of letters and digits) of a text."""
    return F.array_distinct(F.filter(F.split(F.lower(F.coalesce(c, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 2))


def overlap_share(probe: Column, target: Column) -> Column:
    """Share of the distinct words of ``probe`` that also occur in ``target``."""
    p = words(probe)
    n = F.size(p)
    return F.when(n > 0, F.size(F.array_intersect(p, words(target))) / n)


class OverlapJudge:
    """Stand-in judge: true when at least ``threshold`` of the distinct words
    of the first text occur in the second.

    Called on two columns it judges row by row. ``against_union`` judges each
    probe against all target rows sharing its key at once; the distinct words
    of texts joined together are the union of the words of each, so it gives
    the same verdict as judging against the joined text while never building
    that text: target words are deduplicated per (key, word) with a map-side
    partial step and matched by a join spread over words, so one key holding
    a large share of the targets is split across tasks.
    """

    def __init__(self, threshold: float = 0.3, what: str = "question words"):
        self.threshold = threshold
        self.what = what

    def _verdict(self, share: Column) -> Column:
        return F.struct(
            (share >= F.lit(self.threshold)).alias("value"),
            F.format_string(
                f"%.2f of the {self.what} found (threshold {self.threshold:.2f})", F.coalesce(share, F.lit(0.0))
            ).alias("rationale"),
        )

    def __call__(self, probe: Column, target: Column) -> Column:
        return self._verdict(overlap_share(probe, target))

    def against_union(self, probes: DataFrame, targets: DataFrame, key: str, probe: str, target: str) -> DataFrame:
        """``probes`` with ``_verdict`` (the judge's struct) and ``_has_target``
        (true when any target row shares the key; null otherwise)."""
        # All sides grow with the traces. Without the hints Spark may send one of them,
        # small when compressed, to every task by way of the driver.
        ph = F.xxhash64(F.col(probe))
        target_words = targets.select(key, F.explode(words(F.col(target))).alias("_w")).distinct()
        probe_words = probes.select(key, ph.alias("_ph"), F.explode(words(F.col(probe))).alias("_w")).distinct()
        found = (
            probe_words.join(target_words.hint("merge"), [key, "_w"], "left_semi")
            .groupBy(key, "_ph")
            .agg(F.count(F.lit(1)).alias("_found"))
        )
        present = targets.select(key).distinct().withColumn("_has_target", F.lit(True))
        n = F.size(words(F.col(probe)))
        share = F.when(n > 0, F.coalesce(F.col("_found"), F.lit(0)) / n)
        return (
            probes.withColumn("_ph", ph)
            .join(found.hint("merge"), [key, "_ph"], "left")
            .join(present.hint("merge"), key, "left")
            .withColumn("_verdict", self._verdict(share))
            .drop("_ph", "_found")
        )


def overlap_judge(threshold: float = 0.3, what: str = "question words") -> OverlapJudge:
    """The word-overlap stand-in judge (see ``OverlapJudge``)."""
    return OverlapJudge(threshold, what)


def batch_judge(fn: Callable[[pd.Series, pd.Series], tuple[pd.Series, pd.Series]]):
    """Wrap a Python batch judge ``fn(probes, targets) -> (values, rationales)``
    as a column judge running in an Arrow UDF.

    A row whose call fails gets a null value and the error as its rationale.
    """

    def verdicts(probes: pd.Series, targets: pd.Series) -> list:
        return [{"value": v, "rationale": r} for v, r in zip(*fn(probes, targets))]

    judge = batch_call(verdicts, VERDICT)

    def column(probe: Column, target: Column) -> Column:
        found = judge(probe, target)
        return F.struct(
            found["answer"]["value"].alias("value"), F.coalesce(found["answer"]["rationale"], found["error"]).alias("rationale")
        )

    return column


class DescriptionJudge:
    """Stand-in for a judge that is asked whether a question needs a tool.

    True when at least ``least`` distinct words of the question occur in the
    tool's name or description, leaving out words of up to three letters.
    """

    def __init__(self, least: int = 1):
        self.least = least

    def __call__(self, questions: pd.Series, names: pd.Series, descriptions: pd.Series) -> pd.Series:
        def known(text: str | None) -> set[str]:
            return {w for w in re.findall(r"[^\W_]+", (text or "").lower()) if len(w) > 3}

        rows = zip(questions, names, descriptions)
        return pd.Series([len(known(q) & (known(n) | known(d))) >= self.least for q, n, d in rows])


# A model answers a batch: ``model(prompts, inputs) -> answers`` where inputs
# are the raw texts the prompts were rendered from.
Model = Callable[[pd.Series, pd.Series], pd.Series]


class LeadModel:
    """Stand-in model: answers with the first ``max_words`` words of the
    input (an extractive summary); empty input gives an empty answer."""

    def __init__(self, max_words: int = 30):
        self.max_words = max_words

    def __call__(self, prompts: pd.Series, inputs: pd.Series) -> pd.Series:
        return inputs.map(lambda t: " ".join(str(t).split()[: self.max_words]) if t is not None else "")
