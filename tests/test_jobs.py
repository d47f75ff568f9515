"""Whole jobs over versioned tables: creating, adding and updating."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from ragloom.operators import chunking as ch
from ragloom.operators import curation as cur
from ragloom.operators import traces as tr
from ragloom.plans import chunking as cplan
from ragloom.plans import curation, evaluation, retrieval
from ragloom.sources.store import VersionedTable

NOW = dt.datetime(2026, 6, 1, 9)


@pytest.fixture
def table(spark):
    return VersionedTable(spark, f"{tempfile.mkdtemp(prefix='job-')}/table")


def test_reviews_are_added_without_rewriting_the_queue(spark, table):
    # made-up form submissions
    rows = [("t1", " ann ", " good\n"), ("t2", None, "fine"), ("t3", "bob", "  "), (None, "bob", "lost"), ("t4", "bob", None)]
    forms = spark.createDataFrame(rows, "trace_id string, reviewer string, answer string")
    first = curation.submit_reviews_job(forms, table, NOW)
    assert sorted(map(tuple, table.read().collect())) == [("t1", "ann", "good", NOW, "pending"), ("t2", "unknown", "fine", NOW, "pending")]
    assert {r.trace_id: r.reason for r in first.rejected.collect()} == {"t3": "blank_answer", None: "no_trace", "t4": "blank_answer"}
    before = set(table.read().inputFiles())
    curation.submit_reviews_job(forms.limit(1), table, NOW)
    assert before < set(table.read().inputFiles()) and table.read().count() == 3
    assert all(v is not None for r in table.read().collect() for v in r)


def test_evaluation_set_is_created_and_merged(spark, table):
    seed = spark.createDataFrame([("b", "2"), ("a", "1")], "inputs_q string, answer string")
    records = seed.selectExpr("struct(inputs_q AS question) AS inputs", "struct(answer AS expected_response) AS expectations")
    got = evaluation.merge_eval_records_job(records, table)
    assert sorted(r.inputs.question for r in got.collect()) == ["a", "b"]
    again = evaluation.merge_eval_records_job(records.limit(1), table)
    assert sorted(r.inputs.question for r in again.collect()) == ["a", "b"] and len(table.versions()) == 3


def test_repeated_questions_are_searched_once(spark, sf0001, monkeypatch):
    written, write = {}, retrieval.materialize
    monkeypatch.setattr(retrieval, "materialize", lambda df, name: written.setdefault(name, write(df, name)))
    traces = spark.createDataFrame([("t1", "how to"), ("t2", "how to"), ("t3", "why"), ("t4", None)], "trace_id string, question string")
    monkeypatch.setattr(retrieval, "load_traces", lambda *_: traces)
    hits = retrieval.retrieve_for_questions(spark, sf0001, k=1).collect()
    assert {r.trace_id for r in hits} == {"t1", "t2", "t3"}
    assert written["question-vectors"].count() == 2


def test_colliding_chunk_ids_stop_the_job(spark, table, monkeypatch):
    docs = spark.createDataFrame([("u", "<h1>a</h1>" + "word " * 30), ("v", "<h1>b</h1>" + "word " * 30)], "url string, text string")
    monkeypatch.setattr(ch, "chunk_id", lambda *parts: parts[-1].cast("long"))
    with pytest.raises(cplan.ChunkIdCollision):
        cplan.preprocess_chunks_job(docs, table, f"{table.path}_rejects")
    assert not table.exists()


def test_preview_and_summary(spark):
    rows = [(f"t{i}", "q" * 500, "r", NOW + dt.timedelta(minutes=i)) for i in range(5)]
    traces = spark.createDataFrame(rows, "trace_id string, question string, response string, timestamp timestamp")
    got = tr.preview_traces(traces, 2).collect()
    assert [r.trace_id for r in got] == ["t4", "t3"] and all(len(r.question) < 500 for r in got)
    reviews = spark.createDataFrame([("a", "pending"), ("a", "pending"), ("b", "pending"), ("a", "merged")], "trace_id string, status string")
    assert [tuple(r) for r in cur.review_summary(reviews).collect()] == [("merged", 1, 1), ("pending", 3, 2)]
