"""Evaluation: seed records, agent predictions, scorers and metrics.

The evaluation set holds records ``(inputs.question, expectations.
expected_response)``. A run merges seed question and answer pairs into it, has the agent
answer every question once (the answers are written before any scorer reads
them, so the agent is never called twice for a question), scores answers and
retrieval with caller-supplied judges, and summarises the assessments per
scorer.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ragloom.functions.calls import batch_call
from ragloom.functions.text import md5_id
from ragloom.operators.curation import eval_record
from ragloom.sources.store import materialize, ship_package

ASSESSMENT_COLUMNS = ("trace_id", "scorer", "value", "rationale", "source_type", "source_id")


def to_eval_records(seed: DataFrame) -> DataFrame:
    """Seed question and answer pairs as evaluation records; other columns pass through."""
    extra = [c for c in seed.columns if c not in ("request", "expected_response")]
    return seed.select(*eval_record(F.col("request"), F.col("expected_response")), *extra)


def merge_eval_records(eval_set: DataFrame, records: DataFrame, limit: int = 100) -> DataFrame:
    """The next evaluation set after merging at most ``limit`` new records.

    Incoming records are reduced to one per exact question (the greatest
    answer, nulls lowest) and the first ``limit`` questions in byte order are
    taken. Golden rows with one of those questions are replaced; all other
    golden rows stay as they are, repeats included. The selection is bounded
    by ``limit``, so it is broadcast into the anti join.
    """
    if limit < 0:
        raise ValueError("limit must be >= 0")
    q = F.col("inputs.question")
    selected = (
        records.select(q.alias("question"), F.col("expectations.expected_response").alias("a"))
        .groupBy("question")
        .agg(F.max("a").alias("a"))
        .orderBy("question")
        .limit(limit)
    )
    kept = eval_set.join(
        F.broadcast(selected.select(F.col("question").alias("_q"))),
        q == F.col("_q"),
        "left_anti",
    ).select("inputs", "expectations")
    return kept.unionByName(selected.select(*eval_record(F.col("question"), F.col("a"))))


def write_assessments(assessments: DataFrame, path: str) -> DataFrame:
    """Write assessments keyed by (trace_id, scorer) and read them back."""
    assessments.select(*ASSESSMENT_COLUMNS).write.mode("overwrite").parquet(path)
    return assessments.sparkSession.read.parquet(path)


def evaluation_metrics(assessments: DataFrame) -> DataFrame:
    """Per scorer: rows, rows without a value, and the mean of the values
    (true as 1). No pass threshold is applied."""
    v = F.col("value").cast("double")
    return assessments.groupBy("scorer").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.avg(v).alias("mean"),
    )


# A model takes a batch of request payloads (JSON text holding one user
# message) and returns one answer per request.
Model = Callable[[pd.Series], pd.Series]


def chat_request(question: F.Column) -> F.Column:
    """The question as a single-user-message request payload."""
    return F.to_json(
        F.struct(F.array(F.struct(F.lit("user").alias("role"), question.alias("content"))).alias("messages"))
    )


def ask_agent(df: DataFrame, model: Model, question: str, context: str | None = None) -> DataFrame:
    """``df`` with ``response`` and ``error``, one of which is null.

    Each row's question goes to the model as a single user message. A failed
    call costs no other row its answer. The answers are written before they are
    returned, so that no later action calls the model again. ``context``, when
    given, names a column passed to the model beside the request (for
    retrieval-augmented models).
    """
    ship_package(df.sparkSession)
    call = batch_call(model if context else lambda requests, _: model(requests))
    asked = df.select("*", call(chat_request(F.col(question)), F.col(context) if context else F.lit(None).cast("string")).alias("_call"))
    answers = {"response": F.col("_call.answer"), "error": F.col("_call.error")}
    return materialize(asked.withColumns(answers).drop("_call"), "predictions")


def batch_predict(
    eval_set: DataFrame,
    model: Model,
    run_id: str | None = None,
    context: str | None = None,
) -> DataFrame:
    """Send every evaluation question to the model once and keep its answer.

    ``trace_id`` is derived from the run id, the record and its number among
    equal records, so every prediction has its own id and a retried task gives
    the same ids. See ``ask_agent`` for failed calls and ``context``.
    """
    run = run_id or uuid.uuid4().hex[:12]
    base = eval_set.select(
        F.col("inputs.question").alias("question"),
        F.col("expectations.expected_response").alias("expected_response"),
        (F.col(context) if context else F.lit(None).cast("string")).alias("context"),
    )
    equal = Window.partitionBy("question", "expected_response").orderBy("context")
    parts = F.concat_ws("#", F.lit(run), F.row_number().over(equal), chat_request(F.col("question")), "expected_response")
    base = base.withColumn("trace_id", F.concat(F.lit("tr-"), F.lpad(F.hex(md5_id(parts)), 16, "0")))
    answered = ask_agent(base, model, "question", "context" if context else None)
    return answered.select("trace_id", "question", "expected_response", "response", "error")


def unanswered(sources: DataFrame, answers: DataFrame, run_at: datetime.datetime) -> DataFrame:
    """``record_id, question, n_failed`` of the golden records that the run of
    ``run_at`` left without an answer: skipped ones and those whose calls failed."""
    tried = answers.filter(F.col("run_at") == F.lit(run_at)).groupBy("record_id").agg(
        F.count("*").alias("n_failed"), F.count("response").alias("n_answered")
    )
    return (
        sources.filter(F.col("added_at") < F.lit(run_at))
        .join(tried, "record_id", "left")
        .filter(F.coalesce("n_answered", F.lit(0)) == 0)
        .select("record_id", "question", F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed"))
    )


def _assessment(trace_id: F.Column, scorer: str, value: F.Column, rationale: F.Column, source_id: str) -> list[F.Column]:
    return [
        trace_id.alias("trace_id"),
        F.lit(scorer).alias("scorer"),
        value.alias("value"),
        rationale.alias("rationale"),
        F.lit("LLM_JUDGE").alias("source_type"),
        F.lit(source_id).alias("source_id"),
    ]


def retrieval_relevance(hits: DataFrame, judge, question: str = "query", text: str = "content") -> tuple[DataFrame, DataFrame]:
    """Judge each retrieved chunk against its question; score each trace.

    ``hits`` has one row per retrieved chunk with ``trace_id``, ``rank`` and
    the two text columns. Returns ``(judgments, scores)``: one verdict per
    chunk, and per trace the share of its chunks judged relevant.
    """
    judged = hits.select("trace_id", "rank", judge(F.col(question), F.col(text)).alias("_v")).select(
        "trace_id", "rank", F.col("_v.value").alias("relevant"), F.col("_v.rationale").alias("rationale")
    )
    scores = judged.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("n_chunks"),
        F.count_if(F.col("relevant")).alias("n_relevant"),
        F.avg(F.col("relevant").cast("double")).alias("relevance"),
    )
    return judged, scores


def retrieval_groundedness(responses: DataFrame, hits: DataFrame, judge, text: str = "content") -> DataFrame:
    """Whether each response is supported by the text its retriever returned.

    The response is judged against its trace's retrieved chunks joined in
    rank order. Judges that can score against a set of texts directly
    (``against_union``) never gather a trace's chunks into one row, so a
    trace with very many retrieved chunks stays spread over tasks; any other
    judge gets the joined text. Traces without retrieved text get a null
    verdict.
    """
    r = responses.select("trace_id", "response")
    if hasattr(judge, "against_union"):
        j = judge.against_union(r, hits.select("trace_id", F.col(text).alias("_t")), "trace_id", "response", "_t")
        has, v = F.col("_has_target").isNotNull(), F.col("_verdict")
    else:
        context = hits.groupBy("trace_id").agg(
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rank", text))), lambda s: s[text]), "\n").alias("_ctx")
        )
        j = r.join(context, "trace_id", "left")
        has, v = F.col("_ctx").isNotNull(), judge(F.col("response"), F.col("_ctx"))
    return j.select(
        "trace_id",
        F.when(has, v["value"]).alias("grounded"),
        F.when(has, v["rationale"]).otherwise(F.lit("no retrieved text")).alias("rationale"),
    )


def relevance_assessments(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    return scores.select(
        *_assessment(
            F.col("trace_id"),
            "retrieval_relevance",
            F.col("relevance") >= F.lit(threshold),
            F.format_string("%d of %d retrieved chunks relevant", F.col("n_relevant"), F.col("n_chunks")),
            "retrieval_relevance_judge",
        )
    )


def groundedness_assessments(grounded: DataFrame) -> DataFrame:
    return grounded.select(
        *_assessment(F.col("trace_id"), "retrieval_groundedness", F.col("grounded"), F.col("rationale"), "groundedness_judge")
    )


def correctness_assessments(predictions: DataFrame, judge) -> DataFrame:
    """Judge each response against its expected response (null when no
    expected response is known)."""
    v = judge(F.col("expected_response"), F.col("response"))
    return predictions.select(
        *_assessment(
            F.col("trace_id"),
            "correctness",
            F.when(F.col("expected_response").isNotNull(), v["value"]),
            F.when(F.col("expected_response").isNotNull(), v["rationale"]).otherwise(F.lit("no expected response")),
            "correctness_judge",
        )
    )


def evaluate(predictions: DataFrame, scorers, out_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Run every scorer over the predictions and summarise.

    Each scorer maps the predictions to assessment rows with the columns
    ``ASSESSMENT_COLUMNS``. Returns ``(assessments, metrics)``; assessments
    are written to ``out_path`` when given, so the metrics and any later
    reader see the same verdicts.
    """
    parts = [s(predictions).select(*ASSESSMENT_COLUMNS) for s in scorers]
    if not parts:
        raise ValueError("at least one scorer is needed")
    assessments = parts[0]
    for p in parts[1:]:
        assessments = assessments.unionByName(p)
    if out_path:
        assessments = write_assessments(assessments, out_path)
    return assessments, evaluation_metrics(assessments)
