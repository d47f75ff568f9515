"""Reports that tell what to look at next: retrieval, agent versions, stale answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragloom.functions.text import TOKEN_PATTERN, count_tokens


def retrieval_reference_hits(pairs: DataFrame, traces: DataFrame, retrieved: DataFrame) -> DataFrame:
    """Per question, how often and how high its reference pages were retrieved.

    ``pairs`` names a page (``doc_url``) for a question (``request``), ``retrieved``
    has the ``url`` and ``rank`` of what each trace retrieved. A trace without any
    of the pages counts with a reciprocal rank of 0.
    """
    pages = pairs.filter("request is not null and doc_url is not null").select(
        F.col("request").alias("question"), F.col("doc_url").alias("url")
    ).distinct()
    asked = traces.select("trace_id", "question").join(pages.groupBy("question").agg(F.count("*").alias("n_pages")), "question")
    found = (
        retrieved.select("trace_id", "url", "rank")
        .join(asked.select("trace_id", "question"), "trace_id")
        .join(pages, ["question", "url"], "left_semi")
        .groupBy("trace_id")
        .agg(F.min("rank").alias("rank"))
    )
    return (
        asked.join(found, "trace_id", "left")
        .groupBy("question", "n_pages")
        .agg(
            F.count("*").alias("n_traces"),
            F.count("rank").alias("n_found"),
            F.avg(F.coalesce(1 / F.col("rank"), F.lit(0.0))).alias("mean_reciprocal_rank"),
        )
    )


def agent_version_report(exports: DataFrame, answered: DataFrame, spans: DataFrame, retrieved: DataFrame, scores: DataFrame) -> DataFrame:
    """Errors, unanswered questions, empty retrievals and tool use per agent version.

    ``exports`` holds the latest export of each trace; those in progress are left
    out. ``answered`` are its flattened traces and ``scores`` their tool-usage
    assessments. A version is the tag ``app_version``, null where it is missing.
    """
    mark = lambda df, name: df.select("trace_id").distinct().withColumn(name, F.lit(True))
    searched = mark(spans.filter(F.col("span_type") == "RETRIEVER"), "searched")
    return (
        exports.filter(F.col("status") != "IN_PROGRESS")
        .select(F.col("request_id").alias("trace_id"), F.try_element_at("tags", F.lit("app_version")).alias("app_version"), "status")
        .join(mark(answered, "answered"), "trace_id", "left")
        .join(searched, "trace_id", "left")
        .join(mark(retrieved, "retrieved"), "trace_id", "left")
        .join(scores.select("trace_id", F.col("value").alias("tools_ok")), "trace_id", "left")
        .groupBy("app_version")
        .agg(
            F.count("*").alias("n_traces"),
            F.count_if(F.col("status") == "ERROR").alias("n_error"),
            F.count_if(F.col("answered").isNull()).alias("n_unanswered"),
            F.count_if(F.col("searched") & F.col("retrieved").isNull()).alias("n_no_documents"),
            F.count("tools_ok").alias("n_tools_scored"),
            F.count_if("tools_ok").alias("n_tools_ok"),
        )
    )


def golden_page_changes(sources: DataFrame, retrieved: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Golden records whose supporting pages were edited or removed.

    ``old`` and ``new`` are two states of the document table (``url, text``), and a
    record is supported by the pages that its trace retrieved.
    """
    changed = (
        old.select("url", F.col("text").alias("before"))
        .join(new.select("url", F.col("text").alias("after")), "url", "left")
        .filter(~F.col("before").eqNullSafe(F.col("after")))
        .select("url", F.when(F.col("after").isNull(), "delete").otherwise("update").alias("change_type"))
    )
    support = retrieved.select("trace_id", "url").distinct()
    return (
        sources.join(support, "trace_id").join(changed, "url").select("record_id", "question", "trace_id", "url", "change_type")
    )


def _token_counts(df: DataFrame, text: str, *keys: str) -> DataFrame:
    tokens = F.explode(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0)))
    return df.select(*keys, tokens.alias("token")).groupBy(*keys, F.lower("token").alias("token")).agg(F.count("*").alias(f"n_{text}"))


def score_answers(sources: DataFrame, answers: DataFrame) -> DataFrame:
    """``run_at, record_id, response, score``: each record's last answer in each run.

    The score is the share of tokens that the answer and the expected one have
    in common, null where either is missing. Tokens are counted as rows, so
    answers of any length are compared.
    """
    last = F.max_by("response", F.when(F.col("response").isNotNull(), F.col("answer_id")))
    given = answers.groupBy("run_at", "record_id").agg(last.alias("response"))
    expected = sources.filter(F.col("expected_response").isNotNull()).select("record_id", "expected_response")
    shared = (
        _token_counts(given, "response", "run_at", "record_id")
        .join(_token_counts(expected, "expected_response", "record_id"), ["record_id", "token"])
        .groupBy("run_at", "record_id")
        .agg(F.sum(F.least("n_response", "n_expected_response")).alias("shared"))
    )
    tokens = count_tokens("response") + count_tokens("expected_response")
    score = F.when(tokens == 0, F.lit(0.0)).otherwise(2 * F.coalesce("shared", F.lit(0)) / tokens)
    return (
        given.join(expected, "record_id", "left")
        .join(shared, ["run_at", "record_id"], "left")
        .select("run_at", "record_id", "response", F.when(tokens.isNotNull(), score).alias("score"))
    )


def changed_scores(scores: DataFrame) -> DataFrame:
    """Records scored in a run and in the one before it, with both answers and scores."""
    runs = scores.select("run_at").distinct()  # one row per run
    runs = runs.withColumn("previous_run", F.lag("run_at").over(Window.orderBy("run_at")))
    scored = scores.filter(F.col("score").isNotNull())
    before = scored.select(
        "record_id", F.col("run_at").alias("previous_run"), F.col("response").alias("previous_response"), F.col("score").alias("previous_score")
    )
    return scored.join(runs, "run_at").join(before, ["record_id", "previous_run"]).filter(F.col("score") != F.col("previous_score"))


def compare_evaluation_runs(scores: DataFrame, changes: DataFrame) -> DataFrame:
    """Per run: records asked, failed and scored, their mean score, and how many
    were answered worse or better than in the run before."""
    moved = changes.groupBy("run_at").agg(
        F.count_if(F.col("score") < F.col("previous_score")).alias("n_worse"),
        F.count_if(F.col("score") > F.col("previous_score")).alias("n_better"),
    )
    runs = scores.groupBy("run_at").agg(
        F.count("*").alias("n_asked"),
        F.count_if(F.col("response").isNull()).alias("n_failed"),
        F.count("score").alias("n_scored"),
        F.avg("score").alias("mean_score"),
    )
    return runs.join(moved, "run_at", "left").na.fill(0, ["n_worse", "n_better"])
