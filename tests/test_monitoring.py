"""Monitoring reports on small made-up traces, worked out by hand, and laws over whole tables."""

import datetime as dt

import pytest

from ragloom.operators import monitoring as mon
from ragloom.plans.evaluation import compare_chunk_sizes_job
from ragloom.plans.retrieval import default_embedder


@pytest.fixture(scope="module")
def retrieved(spark):
    rows = [("t1", "u/a", 3), ("t1", "u/b", 2), ("t1", "u/b", 4), ("t2", "u/x", 1), ("t3", "u/a", 1), ("t5", "u/a", 1), ("t1", None, 1)]
    return spark.createDataFrame(rows, "trace_id string, url string, rank int")


def test_reference_pages_found(spark, retrieved):
    pairs = spark.createDataFrame(
        [("q", "u/a"), ("q", "u/b"), ("q", "u/b"), ("q", None), ("Q", "u/a"), ("no page", None), ("never asked", "u/a"), (None, "u/a")],
        "request string, doc_url string",
    )
    traces = spark.createDataFrame([("t1", "q"), ("t2", "q"), ("t4", "q"), ("t3", "Q"), ("t5", "no page")], "trace_id string, question string")
    got = {r.question: tuple(r)[1:] for r in mon.retrieval_reference_hits(pairs, traces, retrieved).collect()}
    assert got == {"q": (2, 3, 1, pytest.approx(0.5 / 3)), "Q": (1, 1, 1, 1.0)}


def test_agent_versions(spark, retrieved):
    exports = spark.createDataFrame(
        [("t1", "OK", {"app_version": "1"}), ("t2", "ERROR", {"app_version": "1"}), ("t3", "OK", {}), ("t4", "OK", None), ("t9", "IN_PROGRESS", {"app_version": "2"})],
        "request_id string, status string, tags map<string,string>",
    )
    answered = spark.createDataFrame([("t1",), ("t3",), ("t9",)], "trace_id string")
    spans = spark.createDataFrame([("t1", "RETRIEVER"), ("t4", "RETRIEVER"), ("t4", "RETRIEVER"), ("t2", "TOOL")], "trace_id string, span_type string")
    scores = spark.createDataFrame([("t1", True), ("t3", False), ("t9", True)], "trace_id string, value boolean")
    got = {r.app_version: tuple(r)[1:] for r in mon.agent_version_report(exports, answered, spans, retrieved, scores).collect()}
    # traces, errors, unanswered, without documents, scored, good
    assert got == {"1": (2, 1, 1, 0, 1, 1), None: (2, 0, 1, 1, 1, 0)}


def test_golden_records_with_changed_pages(spark, retrieved):
    sources = spark.createDataFrame([(1, "q1", "t1"), (2, "q2", "t3"), (3, "q3", None), (4, "q4", "t2")], "record_id long, question string, trace_id string")
    old = spark.createDataFrame([("u/a", "old"), ("u/b", "bye"), ("u/x", "same")], "url string, text string")
    new = spark.createDataFrame([("u/a", "new"), ("u/x", "same"), ("u/new", "x")], "url string, text string")
    got = sorted((r.record_id, r.url, r.change_type) for r in mon.golden_page_changes(sources, retrieved, old, new).collect())
    assert got == [(1, "u/a", "update"), (1, "u/b", "delete"), (2, "u/a", "update")]


def test_chunk_sizes(spark):
    page = lambda word, n: f"<h1>{word}</h1><p>{' '.join([word, 'text'] * n)}</p>"
    docs = spark.createDataFrame([("u/a", page("apple", 100)), ("u/b", page("pear", 30)), ("u/c", None)], "url string, text string")
    pairs = [("apple", "u/a"), ("apple", "u/gone"), ("apple", "u/a"), ("pear", "u/gone"), ("fig", None), (None, "u/a")]
    got = compare_chunk_sizes_job(docs, spark.createDataFrame(pairs, "request string, doc_url string"), default_embedder(), [(50, 0), (1000, 100)])
    # 201 and 61 tokens; windows of 50 leave rests of 1 and 11, which are too short
    assert [tuple(r) for r in got.collect()] == [(50, 0, 5, 250, 2, 1), (1000, 100, 2, 262, 2, 1)]
    nothing = compare_chunk_sizes_job(docs.limit(0), spark.createDataFrame([], "request string, doc_url string"), default_embedder(), [(50, 0)])
    assert [tuple(r) for r in nothing.collect()] == [(50, 0, 0, 0, 0, 0)]
