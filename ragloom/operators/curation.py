"""Golden-set curation: browsing traces, collecting reviews, promoting answers.

Reviewers browse the trace table (search, count, page), submit expected
answers into a review queue, and a daily job turns the pending reviews into
new evaluation records. Every operator here is a native Spark plan: the
per-trace choices are single aggregations whose partial step runs before the
shuffle, so a trace with very many reviews is reduced map-side.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragloom.functions.text import is_blank, strip

PENDING = "pending"
MERGED = "merged"

# Rare characters tried, in order, as the LIKE escape of a search term, so
# that no character of the term is ever treated as an escape.
_ESCAPE_CANDIDATES = "\u0001\u0002\u0003\u0004\u0005\u0006\u0007\u000e\u000f"


def _like_escape(term: str) -> str:
    for c in _ESCAPE_CANDIDATES:
        if c not in term:
            return c
    raise ValueError("search term uses every reserved escape character")


def search_predicate(search: str | None) -> F.Column:
    """``question ILIKE '%term%' OR response ILIKE '%term%'``.

    ``%`` and ``_`` in the term are wildcards and nothing escapes them; case is
    compared after lower-casing both sides. An empty term matches everything.
    """
    if not search:
        return F.lit(True)
    pattern = F.lit(f"%{search}%")
    esc = F.lit(_like_escape(search))
    return F.ilike("question", pattern, esc) | F.ilike("response", pattern, esc)


def search_traces(traces: DataFrame, search: str | None = "index") -> DataFrame:
    return traces.filter(search_predicate(search)).select("trace_id", "question", "response", "timestamp")


def count_traces(traces: DataFrame, search: str | None = "index", page_size: int = 25) -> DataFrame:
    """Matching traces and the number of browser pages (at least one)."""
    n = F.count(F.lit(1))
    return traces.filter(search_predicate(search)).agg(
        n.alias("n"),
        F.greatest(F.lit(1), F.ceil(n / F.lit(page_size))).cast("bigint").alias("n_pages"),
    )


def pending_counts(reviews: DataFrame) -> DataFrame:
    """Pending reviews per trace, pre-aggregated before any join."""
    return (
        reviews.filter(F.col("status") == F.lit(PENDING))
        .groupBy("trace_id")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def review_counts(traces: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every trace with its number of pending reviews, 0 when none."""
    return traces.join(pending_counts(reviews), "trace_id", "left").select(
        "trace_id",
        "question",
        "response",
        "timestamp",
        F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
    )


def trace_page(
    traces: DataFrame,
    reviews: DataFrame,
    page: int = 0,
    search: str | None = "",
    page_size: int = 25,
) -> DataFrame:
    """One browser page: matching traces newest first, with pending counts.

    The page is cut first (a top-k with offset), and only its rows are
    joined to the review counts; the page is bounded by ``page_size``, so it
    is broadcast into the review aggregation.
    """
    if page < 0 or page_size < 1:
        raise ValueError("page must be >= 0 and page_size >= 1")
    order = [F.col("timestamp").desc(), F.col("trace_id")]
    cut = (
        traces.filter(search_predicate(search))
        .select("trace_id", "question", "response", "timestamp")
        .orderBy(*order)
        .offset(page * page_size)
        .limit(page_size)
    )
    counts = pending_counts(reviews.join(F.broadcast(cut.select("trace_id")), "trace_id", "left_semi"))
    return (
        cut.join(F.broadcast(counts), "trace_id", "left")
        .withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select(
            "pos",
            "trace_id",
            "question",
            "response",
            "timestamp",
            F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        )
        .orderBy("pos")
    )


def submit_reviews(
    submissions: DataFrame, now: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Validate form submissions in bulk.

    Returns ``(accepted, rejected)``. A submission is rejected when its answer
    is blank or it names no trace. Accepted rows are shaped as pending review-queue rows: answer
    and reviewer stripped, a blank reviewer becomes ``unknown``, and every
    row is stamped with ``now`` (the start of the run by default).
    """
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    blank = is_blank("answer")
    reviewer = strip("reviewer")
    nowhere = F.col("trace_id").isNull()
    accepted = submissions.filter(~blank & ~nowhere).select(
        "trace_id",
        F.when(is_blank("reviewer"), F.lit("unknown")).otherwise(reviewer).alias("reviewer"),
        strip("answer").alias("expected_response"),
        stamp.alias("submitted_at"),
        F.lit(PENDING).alias("status"),
    )
    reason = F.when(blank, F.lit("blank_answer")).otherwise(F.lit("no_trace"))
    rejected = submissions.filter(blank | nowhere).withColumn("reason", reason)
    return accepted, rejected


def review_consensus(reviews: DataFrame, min_approvals: int = 1) -> DataFrame:
    """Per reviewed trace, the latest pending answer and its submission count.

    Latest means greatest ``submitted_at``, ties broken by reviewer and then
    answer, both descending in byte order. Every pending row counts as an
    approval: repeated rows and repeat reviewers included, answers need not
    agree. Traces below ``min_approvals`` are left out.
    """
    if min_approvals < 1:
        raise ValueError("min_approvals must be at least 1")
    latest = F.max(F.struct("submitted_at", "reviewer", "expected_response"))
    return (
        reviews.filter(F.col("status") == F.lit(PENDING))
        .groupBy("trace_id")
        .agg(latest.alias("_l"), F.count(F.lit(1)).alias("approval_count"))
        .filter(F.col("approval_count") >= F.lit(min_approvals))
        .select("trace_id", F.col("_l.expected_response").alias("expected_response"), "approval_count")
    )


def eval_record(question: F.Column, answer: F.Column) -> list[F.Column]:
    return [
        F.struct(question.alias("question")).alias("inputs"),
        F.struct(answer.alias("expected_response")).alias("expectations"),
    ]


def promote_to_eval(candidates: DataFrame, traces: DataFrame, golden: DataFrame) -> DataFrame:
    """New evaluation records from candidates whose question is not yet golden.

    Questions are compared exactly. The golden questions are reduced to
    distinct values before the anti join, so a question repeated many times
    costs one row. Two candidates with the same new question are both kept.
    """
    known = golden.select(F.col("inputs.question").alias("question")).filter(F.col("question").isNotNull()).distinct()
    joined = candidates.join(traces.select("trace_id", "question"), "trace_id", "inner")
    return joined.join(known, "question", "left_anti").select(
        *eval_record(F.col("question"), F.col("expected_response"))
    )


def mark_merged(reviews: DataFrame, candidates: DataFrame) -> DataFrame:
    """The next review queue: pending reviews of candidate traces become merged."""
    flag = candidates.select("trace_id").distinct().withColumn("_cand", F.lit(True))
    status = F.when(
        (F.col("status") == F.lit(PENDING)) & F.col("_cand").isNotNull(), F.lit(MERGED)
    ).otherwise(F.col("status"))
    return reviews.join(flag, "trace_id", "left").select(
        "trace_id", "reviewer", "expected_response", "submitted_at", status.alias("status")
    )


def review_summary(reviews: DataFrame) -> DataFrame:
    return (
        reviews.groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_distinct("trace_id").alias("unique_traces"),
        )
        .orderBy("status")
    )


def golden_set_duplicates(golden: DataFrame) -> DataFrame:
    """Questions held by two or more golden rows, with their answer spread."""
    answer = F.col("expectations.expected_response")
    return (
        golden.select(F.col("inputs.question").alias("question"), answer.alias("a"))
        .filter(F.col("question").isNotNull())
        .groupBy("question")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("a").alias("n_answers"),
            F.max(F.col("a").isNull()).alias("has_null_answer"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: review rows, distinct traces, and rows pending or merged."""
    return reviews.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("trace_id").alias("n_traces"),
        F.count_if(F.col("status") == F.lit(PENDING)).alias("n_pending"),
        F.count_if(F.col("status") == F.lit(MERGED)).alias("n_merged"),
    )


def golden_answer_drift(sources: DataFrame, answers: DataFrame) -> DataFrame:
    """Per promoted question: the reviewed answer beside the agent's current one.

    ``sources`` are golden records with their origin; those with a ``trace_id``
    were promoted from reviews, and the one added last counts. The current
    answer is the latest non-null one to any record of that question. Texts
    are compared without white space at their ends.
    """
    record = F.struct("record_id", "trace_id", "expected_response")
    promoted = (
        sources.filter(F.col("trace_id").isNotNull())
        .groupBy("question")
        .agg(F.max_by(record, F.struct("added_at", "record_id")).alias("r"))
        .select("question", "r.*")
    )
    current = (
        answers.filter(F.col("response").isNotNull())
        .join(sources.select("record_id", F.col("question").alias("asked")), "record_id")
        .groupBy("asked")
        .agg(F.max_by(F.struct("response", "run_at"), F.struct("run_at", "answer_id")).alias("a"))
        .select("asked", "a.*")
    )
    return promoted.join(current, F.col("question").eqNullSafe(F.col("asked")), "left").select(
        *promoted.columns,
        "response",
        "run_at",
        (strip("expected_response") != strip("response")).alias("differs"),
    )


def review_worklist(traces: DataFrame, reviews: DataFrame, golden: DataFrame) -> DataFrame:
    """Questions that neither a golden record nor a pending review covers, with
    the number of traces that asked them and the latest of these; most asked
    first."""
    pending = reviews.filter(F.col("status") == F.lit(PENDING)).select("trace_id").distinct()
    known = golden.select(F.col("inputs.question").alias("question")).distinct()
    latest_first = F.struct(-F.unix_micros("timestamp"), "trace_id")
    return (
        traces.join(pending.withColumn("pending", F.lit(True)), "trace_id", "left")
        .groupBy("question")
        .agg(
            F.count(F.lit(1)).alias("n_traces"),
            F.min_by(F.struct("trace_id", "response", "timestamp"), latest_first).alias("t"),
            F.count("pending").alias("n_pending"),
        )
        .filter(F.col("n_pending") == 0)
        .join(known, "question", "left_anti")
        .select("question", "n_traces", "t.*")
        .orderBy(F.col("n_traces").desc(), "question")
    )


def correct_golden_answers(sources: DataFrame, traces: DataFrame, reviews: DataFrame) -> DataFrame:
    """Golden records with the answer of the latest merged review that came after them.

    A review counts for every record whose question its trace asked. Adds
    ``review_trace_id`` and ``reviewed_at`` to the records, null where the
    answer stays. Only the latest review of a question can be the one, so the
    reviews are reduced to one per question before the join.
    """
    review = F.struct("submitted_at", "reviewer", "expected_response", "trace_id")
    latest = (
        reviews.filter(F.col("status") == F.lit(MERGED))
        .join(traces.select("trace_id", "question"), "trace_id")
        .groupBy("question")
        .agg(F.max(review).alias("_r"))
    )
    later = F.col("_r.submitted_at") > F.col("added_at")
    answer = F.when(later, F.col("_r.expected_response")).otherwise(F.col("expected_response"))
    return sources.join(latest, "question", "left").select(
        *[answer.alias(c) if c == "expected_response" else F.col(c) for c in sources.columns],
        F.when(later, F.col("_r.trace_id")).alias("review_trace_id"),
        F.when(later, F.col("_r.submitted_at")).alias("reviewed_at"),
    )
