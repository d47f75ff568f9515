"""Golden-set curation jobs over a folder of tables.

Each function takes a session and the folder holding the input tables and
returns the job's result as a DataFrame. ``merge_reviewed_traces`` is the
daily job: it writes the evaluation set and the review queue as new versions
of their tables and returns the rows it added.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.operators import curation as cur
from ragloom.operators.traces import traces_table
from ragloom.sources.store import VersionedTable, materialize, new_dir
from ragloom.sources.tables import read_table


def load_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat trace table: the latest export of every trace, flattened."""
    return traces_table(read_table(spark, data_dir, "trace_exports"))


def review_consensus(spark: SparkSession, data_dir: str, min_approvals: int = 1) -> DataFrame:
    return cur.review_consensus(read_table(spark, data_dir, "review_queue"), min_approvals)


def promote_to_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_table(spark, data_dir, "review_queue")
    return cur.promote_to_eval(
        cur.review_consensus(reviews, 1),
        load_traces(spark, data_dir),
        read_table(spark, data_dir, "golden_set"),
    )


def mark_merged_job(queue: VersionedTable, min_approvals: int = 1) -> DataFrame:
    """Write the next version of the queue, in which the pending reviews of
    every candidate trace are merged, and return its rows."""
    reviews = queue.read()
    return queue.read(queue.write_version(cur.mark_merged(reviews, cur.review_consensus(reviews, min_approvals))))


def mark_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending reviews in a queue seeded from ``review_queue``."""
    queue = VersionedTable(spark, new_dir(spark, "review-queue"))
    queue.create_if_missing(read_table(spark, data_dir, "review_queue"))
    return mark_merged_job(queue)


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.review_summary(read_table(spark, data_dir, "review_queue"))


def search_traces(spark: SparkSession, data_dir: str, search: str = "index") -> DataFrame:
    return cur.search_traces(load_traces(spark, data_dir), search)


def count_traces(spark: SparkSession, data_dir: str, search: str = "index", page_size: int = 25) -> DataFrame:
    return cur.count_traces(load_traces(spark, data_dir), search, page_size)


def review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.review_counts(load_traces(spark, data_dir), read_table(spark, data_dir, "review_queue"))


def trace_page(
    spark: SparkSession, data_dir: str, page: int = 0, search: str = "", page_size: int = 25
) -> DataFrame:
    return cur.trace_page(
        load_traces(spark, data_dir), read_table(spark, data_dir, "review_queue"), page, search, page_size
    )


def golden_set_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.golden_set_duplicates(read_table(spark, data_dir, "golden_set"))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.reviewer_activity(read_table(spark, data_dir, "review_queue"))


def golden_answer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.golden_answer_drift(
        read_table(spark, data_dir, "golden_sources"), read_table(spark, data_dir, "golden_answers")
    )


def review_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.review_worklist(
        load_traces(spark, data_dir),
        read_table(spark, data_dir, "review_queue"),
        read_table(spark, data_dir, "golden_set"),
    )


def correct_golden_answers_job(golden: VersionedTable, replaced: VersionedTable, traces: DataFrame, reviews: DataFrame) -> DataFrame:
    """Write the golden records with later corrections as a new version.

    Every answer that is replaced goes to ``replaced`` first, with the review
    that replaced it. A rerun, also after a crash between the two writes, adds
    no answer twice. Returns the records with the review behind each answer.
    """
    old = golden.read()
    new = materialize(cur.correct_golden_answers(old, traces, reviews), "corrected-answers")
    differs = ~F.col("expected_response").eqNullSafe(F.col("new_response"))
    corrections = new.select("record_id", F.col("expected_response").alias("new_response"), "review_trace_id", "reviewed_at")
    gone = (
        old.select("record_id", "question", "expected_response")
        .join(corrections.filter("reviewed_at is not null"), "record_id")
        .filter(differs)
        .select("record_id", "question", "expected_response", "review_trace_id", "reviewed_at")
    )
    replaced.append(materialize(gone.subtract(replaced.read()) if replaced.exists() else gone, "replaced-answers"))
    golden.write_version(new.select(*old.columns))
    return new.select("record_id", "question", "expected_response", "review_trace_id", "reviewed_at")


def correct_golden_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct a copy of ``golden_sources`` by the merged reviews."""
    golden = VersionedTable(spark, new_dir(spark, "golden-sources"))
    golden.create_if_missing(read_table(spark, data_dir, "golden_sources"))
    replaced = VersionedTable(spark, new_dir(spark, "replaced-answers"))
    return correct_golden_answers_job(golden, replaced, load_traces(spark, data_dir), read_table(spark, data_dir, "review_queue"))


@dataclass
class SubmitResult:
    accepted: DataFrame
    rejected: DataFrame
    queue_version: int


def submit_reviews_job(
    submissions: DataFrame, queue: VersionedTable, now: datetime | None = None
) -> SubmitResult:
    """Validate submissions and append the accepted ones to the review queue.

    The queue is created if missing, and no column of the added rows is null.
    Its other rows are neither read nor written.
    """
    accepted, rejected = cur.submit_reviews(submissions, now)
    accepted = materialize(accepted, "accepted-reviews")
    return SubmitResult(accepted, rejected, queue.append(accepted))


def submit_reviews(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Accepted submissions, appended to a queue seeded from ``review_queue``."""
    queue = VersionedTable(spark, new_dir(spark, "review-queue"))
    queue.create_if_missing(read_table(spark, data_dir, "review_queue"))
    return submit_reviews_job(read_table(spark, data_dir, "review_submissions"), queue, now).accepted


@dataclass
class MergeResult:
    added: DataFrame
    candidates: int
    summary: DataFrame
    eval_version: int | None
    queue_version: int | None


def merge_reviewed_traces_job(
    traces: DataFrame,
    queue: VersionedTable,
    eval_set: VersionedTable,
    min_approvals: int = 1,
    show_summary: bool = True,
) -> MergeResult:
    """Promote consensus answers into the evaluation set, then mark them merged.

    One version of the review queue is pinned for the whole run and the
    candidates are written once, so the insert and the update see the same
    rows. The evaluation set is written first and the queue second; after a
    crash between the two, a rerun adds nothing twice because the anti join
    on questions skips what was already inserted.
    """
    if min_approvals < 1:
        raise ValueError("min_approvals must be at least 1")
    spark = traces.sparkSession
    queue_version = queue.latest_version()
    reviews = queue.read(queue_version)
    candidates = materialize(cur.review_consensus(reviews, min_approvals), "candidates")
    n = candidates.count()
    if n == 0:
        empty = spark.createDataFrame([], "inputs struct<question:string>, expectations struct<expected_response:string>")
        summary = cur.review_summary(reviews)
        if show_summary:
            summary.show()
        return MergeResult(empty, 0, summary, eval_set.latest_version(), queue_version)
    golden = eval_set.read()
    added = materialize(cur.promote_to_eval(candidates, traces, golden), "promoted")
    eval_version = eval_set.write_version(golden.unionByName(added))
    next_queue = cur.mark_merged(reviews, candidates)
    new_queue_version = queue.write_version(next_queue)
    summary = cur.review_summary(queue.read(new_queue_version))
    if show_summary:
        summary.show()
    return MergeResult(added, n, summary, eval_version, new_queue_version)


def merge_reviewed_traces(spark: SparkSession, data_dir: str, min_approvals: int = 1) -> DataFrame:
    """Run the merge job on copies of ``review_queue`` and ``golden_set``.

    Returns the evaluation records it added.
    """
    queue = VersionedTable(spark, new_dir(spark, "review-queue"))
    queue.create_if_missing(read_table(spark, data_dir, "review_queue"))
    eval_set = VersionedTable(spark, new_dir(spark, "golden-set"))
    eval_set.create_if_missing(read_table(spark, data_dir, "golden_set"))
    return merge_reviewed_traces_job(
        load_traces(spark, data_dir), queue, eval_set, min_approvals, show_summary=True
    ).added


# SQL twins (DuckDB) of the queries above, over the tables as views. Tests
# compare each query with its twin.

REVIEW_CONSENSUS_SQL = """
SELECT trace_id,
       last(expected_response ORDER BY submitted_at, reviewer, expected_response) AS expected_response,
       count(*) AS approval_count
FROM review_queue
WHERE status = 'pending'
GROUP BY trace_id
"""

GOLDEN_ANSWER_DRIFT_SQL = """
WITH current AS (
  SELECT DISTINCT ON (s.question) s.question, a.response, a.run_at
  FROM golden_answers a JOIN golden_sources s USING (record_id)
  WHERE a.response IS NOT NULL
  ORDER BY s.question, a.run_at DESC, a.answer_id DESC),
promoted AS (
  SELECT DISTINCT ON (question) question, record_id, trace_id, expected_response
  FROM golden_sources WHERE trace_id IS NOT NULL
  ORDER BY question, added_at DESC, record_id DESC)
SELECT p.*, c.response, c.run_at,
       trim(p.expected_response, chr(32) || chr(10)) <> trim(c.response, chr(32) || chr(10)) AS differs
FROM promoted p LEFT JOIN current c USING (question)
"""

MARK_MERGED_SQL = """
WITH cand AS (SELECT DISTINCT trace_id FROM review_queue WHERE status = 'pending')
SELECT q.trace_id, q.reviewer, q.expected_response, q.submitted_at,
       CASE WHEN q.status = 'pending' AND cand.trace_id IS NOT NULL THEN 'merged' ELSE q.status END AS status
FROM review_queue q LEFT JOIN cand ON q.trace_id = cand.trace_id
"""

REVIEW_SUMMARY_SQL = """
SELECT status, count(*) AS total_rows, count(DISTINCT trace_id) AS unique_traces
FROM review_queue GROUP BY status ORDER BY status
"""

GOLDEN_SET_DUPLICATES_SQL = """
SELECT inputs.question AS question, count(*) AS n_rows,
       count(DISTINCT expectations.expected_response) AS n_answers,
       bool_or(expectations.expected_response IS NULL) AS has_null_answer
FROM golden_set WHERE inputs.question IS NOT NULL
GROUP BY inputs.question HAVING count(*) >= 2
"""

REVIEWER_ACTIVITY_SQL = """
SELECT reviewer, count(*) AS n_reviews, count(DISTINCT trace_id) AS n_traces,
       count(*) FILTER (WHERE status = 'pending') AS n_pending,
       count(*) FILTER (WHERE status = 'merged') AS n_merged
FROM review_queue GROUP BY reviewer
"""
