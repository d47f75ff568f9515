"""Evaluation jobs over a folder of tables.

The agent is stood in for by a retrieval-augmented extractive model: each
question is embedded, the closest chunks of the crawl's index are retrieved
(a Spark search job), and the model answers with the lead of the retrieved
text. Judges are the lexical stand-ins of ``ragloom.functions.judges``.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.functions import registry as reg
from ragloom.functions.judges import LeadModel, overlap_judge
from ragloom.functions.text import md5_id
from ragloom.operators import chunking as ch
from ragloom.operators import evaluation as ev
from ragloom.operators import index as ix
from ragloom.operators import ingest as ing
from ragloom.operators.traces import retrieved_documents
from ragloom.plans.chunking import crawl_chunks, crawl_documents
from ragloom.plans.curation import load_traces
from ragloom.plans.retrieval import closest_chunks, default_embedder
from ragloom.sources.store import VersionedTable, materialize, new_dir
from ragloom.sources.tables import read_table

NO_ANSWER = "I could not find this in the documentation."


def to_eval_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.to_eval_records(read_table(spark, data_dir, "eval_seed"))


def merge_eval_records_job(records: DataFrame, eval_set: VersionedTable, limit: int = 100) -> DataFrame:
    """Merge up to ``limit`` records into the evaluation set (created when
    missing) and write the result as one new version."""
    if not eval_set.exists():
        empty = records.sparkSession.createDataFrame(
            [], "inputs struct<question:string>, expectations struct<expected_response:string>"
        )
        eval_set.write_version(empty)
    nxt = ev.merge_eval_records(eval_set.read(), records, limit)
    version = eval_set.write_version(materialize(nxt, "eval-set"))
    return eval_set.read(version)


def merge_eval_records(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    table = VersionedTable(spark, new_dir(spark, "eval-set"))
    table.create_if_missing(read_table(spark, data_dir, "golden_set"))
    return merge_eval_records_job(to_eval_records(spark, data_dir), table, limit)


class ContextLeadModel:
    """Stand-in agent: answers with the first ``max_words`` words of the
    retrieved context, or a fixed reply when nothing was retrieved."""

    def __init__(self, max_words: int = 40):
        self.max_words = max_words

    def __call__(self, requests: pd.Series, context: pd.Series) -> pd.Series:
        def answer(c):
            if c is None or not str(c).strip():
                return NO_ANSWER
            return " ".join(str(c).split()[: self.max_words])

        return context.map(answer)


def retrieve_context(questions: DataFrame, index: DataFrame, embedder, k: int = 3) -> DataFrame:
    """Top ``k`` chunks per distinct question: ``(question, rank, score, id, url, content)``."""
    hits = closest_chunks(questions, index, embedder, k)
    return hits.join(index.select("id", "url", "content"), "id").select("question", "rank", "score", "id", "url", "content")


def joined_context(hits: DataFrame) -> DataFrame:
    """``question, context``: the few chunks retrieved for a question, in rank order."""
    ranked = F.sort_array(F.collect_list(F.struct("rank", "content")))
    return hits.groupBy("question").agg(F.array_join(F.transform(ranked, lambda s: s["content"]), "\n").alias("context"))


@dataclass
class Prediction:
    predictions: DataFrame
    hits: DataFrame


def predict_with_retrieval(records: DataFrame, index: DataFrame, embedder, model=None, k: int = 3, run_id: str | None = None) -> Prediction:
    """Answer every evaluation record once, with retrieved context."""
    model = model or ContextLeadModel()
    hits = materialize(retrieve_context(records.select(F.col("inputs.question").alias("question")), index, embedder, k), "eval-hits")
    ctx = joined_context(hits)
    with_ctx = records.join(ctx, F.col("inputs.question") == ctx["question"], "left").drop("question")
    preds = ev.batch_predict(with_ctx, model, run_id=run_id, context="context")
    trace_hits = preds.select("trace_id", "question").join(hits, "question").select(
        "trace_id", "rank", F.col("question").alias("query"), "content", "url"
    )
    return Prediction(preds, trace_hits)


def _crawl_index(spark: SparkSession, data_dir: str, embedder, crawl: int = 4) -> DataFrame:
    return ix.build_index(crawl_chunks(spark, data_dir, crawl), embedder)


def compare_chunk_sizes_job(docs: DataFrame, pairs: DataFrame, embedder, settings: Sequence[tuple[int, int]]) -> DataFrame:
    """Per ``(max_chunk_size, chunk_overlap)``: chunks, their tokens, and for how many
    questions one of the five closest chunks is from a page that ``pairs`` names."""
    pages = pairs.filter("request is not null and doc_url is not null").select(
        F.col("request").alias("question"), F.col("doc_url").alias("url")
    )
    pages = materialize(pages.distinct(), "reference-pages")
    questions = pages.select("question").distinct()
    out = []
    for size, overlap in settings:
        chunks = materialize(ch.chunk_documents(docs, max_chunk_size=size, chunk_overlap=overlap)[0], f"chunks-{size}-{overlap}")
        hits = retrieve_context(questions, ix.build_index(chunks, embedder), embedder, 5)
        found = hits.join(pages, ["question", "url"], "left_semi").select("question").distinct()
        counted = chunks.select("n_tokens", F.lit("chunk").alias("kind"))
        for rows, kind in ((questions, "question"), (found, "found")):
            counted = counted.union(rows.select(F.lit(0), F.lit(kind)))
        number = {n: F.count_if(F.col("kind") == kind).alias(n) for n, kind in (("n_chunks", "chunk"), ("n_questions", "question"), ("n_found", "found"))}
        tokens = F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens")
        row = counted.agg(number["n_chunks"], tokens, number["n_questions"], number["n_found"])
        out.append(row.select(F.lit(size).alias("max_chunk_size"), F.lit(overlap).alias("chunk_overlap"), "*"))
    return reduce(DataFrame.union, out)


def compare_chunk_sizes(
    spark: SparkSession, data_dir: str, crawl: int = 4, settings: Sequence[tuple[int, int]] = ((250, 25), (500, 50), (1000, 100)), embedder=None
) -> DataFrame:
    """Which chunk size lets the search find the reference pages most often."""
    docs = materialize(crawl_documents(read_table(spark, data_dir, "crawl_fetches"), crawl), "articles")
    return compare_chunk_sizes_job(docs, read_table(spark, data_dir, "eval_seed"), embedder or default_embedder(), settings)


def _golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "golden_set").filter(F.col("inputs.question").isNotNull())


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-in agent's answer and trace id for every golden question."""
    embedder = default_embedder()
    return predict_with_retrieval(_golden_records(spark, data_dir), _crawl_index(spark, data_dir, embedder), embedder).predictions


def resume_evaluation_run_job(
    sources: DataFrame, answers_path: str, agent: ev.Model, run_at: datetime.datetime | None = None, context: str | None = None
) -> DataFrame:
    """Ask the questions that an evaluation run left without an answer.

    ``answers_path`` is the Parquet folder of stored answers. The run is that
    of ``run_at``, by default the latest one. New answers and failed calls (with
    a null response) are added to it, so a rerun asks only what failed again.
    Returns ``record_id, question, n_failed, response, error``.
    """
    spark = sources.sparkSession
    answers = spark.read.parquet(answers_path)
    run_at = run_at or answers.agg(F.max("run_at")).first()[0]
    if run_at is None:
        due = ev.unanswered(sources, answers, datetime.datetime(1970, 1, 1)).limit(0)
    else:
        due = ev.unanswered(sources, answers, run_at)
    if context:
        due = due.join(sources.select("record_id", context), "record_id")
    asked = ev.ask_agent(due, agent, "question", context)
    # A call's id depends on the record, the run and how often it had failed, so a retried write gives the same ids.
    call = F.concat_ws("#", "record_id", F.lit(str(run_at)), "n_failed")
    made = {"answer_id": md5_id(call), "record_id": F.col("record_id"), "run_at": F.lit(run_at), "response": F.col("response")}
    rows = asked.select(*(made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in answers.schema.fields))
    rows.write.mode("append").parquet(answers_path)
    return asked.select("record_id", "question", "n_failed", "response", "error")


def resume_evaluation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish the latest evaluation run over a copy of the stored answers.

    The stand-in agent answers from the chunks closest to each question.
    """
    answers = new_dir(spark, "golden-answers")
    read_table(spark, data_dir, "golden_answers").write.parquet(answers)
    sources = read_table(spark, data_dir, "golden_sources")
    embedder = default_embedder()
    hits = retrieve_context(sources, _crawl_index(spark, data_dir, embedder), embedder)
    with_context = sources.join(joined_context(hits), "question", "left")
    return resume_evaluation_run_job(with_context, answers, ContextLeadModel(), context="context")


def retrieval_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each trace's retrieved chunks judged relevant to its query."""
    hits = retrieved_documents(read_table(spark, data_dir, "trace_spans"))
    _, scores = ev.retrieval_relevance(hits, overlap_judge(0.3))
    return scores


def retrieval_groundedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each trace's answer is supported by its retrieved text."""
    hits = retrieved_documents(read_table(spark, data_dir, "trace_spans"))
    return ev.retrieval_groundedness(load_traces(spark, data_dir), hits, overlap_judge(0.5, "answer words"))


@dataclass
class EvaluationRun:
    eval_set: DataFrame
    predictions: DataFrame
    assessments: DataFrame
    metrics: DataFrame


def agent_evaluation_run_job(
    seed: DataFrame, eval_set: VersionedTable, index: DataFrame, embedder, model=None, limit: int = 100, out_dir: str | None = None
) -> EvaluationRun:
    """Seed the evaluation set, predict every record once, score, summarise."""
    spark = seed.sparkSession
    current = merge_eval_records_job(ev.to_eval_records(seed), eval_set, limit).filter(F.col("inputs.question").isNotNull())
    pred = predict_with_retrieval(current, index, embedder, model)
    _, rel = ev.retrieval_relevance(pred.hits, overlap_judge(0.3))
    grounded = ev.retrieval_groundedness(pred.predictions, pred.hits, overlap_judge(0.5, "answer words"))
    scorers = [
        lambda p: ev.correctness_assessments(p, overlap_judge(0.3, "expected words")),
        lambda p: ev.relevance_assessments(rel),
        lambda p: ev.groundedness_assessments(grounded),
    ]
    assessments, metrics = ev.evaluate(pred.predictions, scorers, out_dir or new_dir(spark, "assessments"))
    return EvaluationRun(current, pred.predictions, assessments, metrics)


def agent_evaluation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of one evaluation run of the stand-in agent."""
    embedder = default_embedder()
    table = VersionedTable(spark, new_dir(spark, "eval-set"))
    table.create_if_missing(read_table(spark, data_dir, "golden_set"))
    run = agent_evaluation_run_job(
        read_table(spark, data_dir, "eval_seed"), table, _crawl_index(spark, data_dir, embedder), embedder
    )
    return run.metrics


def apply_prompt(spark: SparkSession, data_dir: str, max_words: int = 30) -> DataFrame:
    """Summaries of every document text from the extractive stand-in model."""
    docs = ing.spread(read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id")
    return reg.summarize(docs, "text", LeadModel(max_words), max_words).select("doc_id", "summary", "summary_error")


STAND_IN_TOOLS = {
    "summarize": reg.ToolImpl(sql=reg.lead_words_sql(30)),
    "translate": reg.ToolImpl(python=reg.tagged_translation("es")),
}


def register_tool_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the deployable catalogue tools and call them from SQL over
    every trace answer: one row per (trace, registered tool)."""
    report = reg.register_tool_functions(spark, read_table(spark, data_dir, "tool_catalog"), STAND_IN_TOOLS)
    registered = [(r.tool_name, r.function_name) for r in report.filter("registered").collect()]
    traces = load_traces(spark, data_dir).select("trace_id", "response")
    view = f"traces_{new_dir(spark, 'v').rsplit('-', 1)[1]}"
    traces.createOrReplaceTempView(view)
    if not registered:
        return spark.createDataFrame([], "trace_id string, tool_name string, output string")
    parts = [f"SELECT trace_id, '{t}' AS tool_name, `{f}`(response) AS output FROM {view}" for t, f in registered]
    return spark.sql(" UNION ALL ".join(parts))


# SQL twins (DuckDB) of the record queries, over the tables as views.

TO_EVAL_RECORDS_SQL = """
SELECT {'question': request} AS inputs, {'expected_response': expected_response} AS expectations, doc_url, topic
FROM eval_seed
"""

MERGE_EVAL_RECORDS_SQL = """
WITH incoming AS (SELECT request AS question, max(expected_response) AS answer FROM eval_seed GROUP BY request),
selected AS (SELECT * FROM incoming ORDER BY question LIMIT 100)
SELECT inputs, expectations FROM golden_set g
WHERE NOT EXISTS (SELECT 1 FROM selected s WHERE s.question = g.inputs.question)
UNION ALL
SELECT {'question': question} AS inputs, {'expected_response': answer} AS expectations FROM selected
"""
