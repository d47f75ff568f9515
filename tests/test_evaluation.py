"""Evaluation records, predictions, scorers, metrics and catalog functions."""

import datetime as dt

import pandas as pd

from ragloom.functions import registry as reg
from ragloom.functions.judges import LeadModel, overlap_judge
from ragloom.operators import evaluation as ev
from ragloom.operators import messages as ms
from ragloom.plans import evaluation as eplan
from ragloom.plans import retrieval as rplan

GOLDEN_COLS = "inputs struct<question:string>, expectations struct<expected_response:string>"


def test_merge_eval_records_rules(spark):
    golden = spark.createDataFrame(
        [({"question": "a"}, {"expected_response": "old"}), ({"question": "a"}, {"expected_response": "old2"}), ({"question": "z"}, {"expected_response": "keep"})],
        GOLDEN_COLS,
    )
    seed = spark.createDataFrame(
        [("a", "x", None, "t"), ("a", None, None, "t"), ("a", "y", None, "t"), ("b", None, None, "t"), ("A", "q", None, "t")],
        "request string, expected_response string, doc_url string, topic string",
    )
    recs = ev.to_eval_records(seed)
    assert recs.count() == 5
    got = sorted((r.inputs.question, r.expectations.expected_response) for r in ev.merge_eval_records(golden, recs, 100).collect())
    assert got == [("A", "q"), ("a", "y"), ("b", None), ("z", "keep")]
    two = sorted((r.inputs.question, r.expectations.expected_response) for r in ev.merge_eval_records(golden, recs, 2).collect())
    assert two == [("A", "q"), ("a", "y"), ("z", "keep")]


def test_overlap_judge_and_scorers(spark):
    hits = spark.createDataFrame(
        [("t1", 1, "how to create an index", "create the index with the api"), ("t1", 2, "how to create an index", "unrelated words here"), ("t2", 1, "sync tables", None)],
        "trace_id string, rank int, query string, content string",
    )
    judged, scores = ev.retrieval_relevance(hits, overlap_judge(0.3))
    got = {r.trace_id: (r.n_chunks, r.n_relevant, r.relevance) for r in scores.collect()}
    assert got == {"t1": (2, 1, 0.5), "t2": (1, 0, 0.0)}
    responses = spark.createDataFrame([("t1", "create the index"), ("t3", "no hits")], "trace_id string, response string")
    g = {r.trace_id: r.grounded for r in ev.retrieval_groundedness(responses, hits, overlap_judge(0.5)).collect()}
    assert g == {"t1": True, "t3": None}
    assessments = ev.relevance_assessments(scores).unionByName(ev.groundedness_assessments(ev.retrieval_groundedness(responses, hits, overlap_judge(0.5))))
    m = {r.scorer: (r.n, r.n_null, r.mean) for r in ev.evaluation_metrics(assessments).collect()}
    assert m == {"retrieval_relevance": (2, 0, 0.5), "retrieval_groundedness": (2, 1, 1.0)}


def test_groundedness_word_join_matches_joined_text(spark):
    # Made-up traces: one hot trace with many chunks, a duplicated trace with two
    # different answers, null and empty texts, a null key and a trace without hits.
    hot = [("hot", i, "q", f"chunk {i} mentions index number{i % 7}") for i in range(300)]
    hits = spark.createDataFrame(
        hot
        + [
            ("dup", 1, "q", "alpha beta gamma"),
            ("dup", 2, "q", None),
            ("nulltext", 1, "q", None),
            (None, 1, "q", "alpha beta"),
        ],
        "trace_id string, rank int, query string, content string",
    )
    responses = spark.createDataFrame(
        [
            ("hot", "the index number3 mentions chunk"),
            ("hot", "nothing here matches"),
            ("dup", "alpha beta delta"),
            ("dup", "alpha beta delta"),
            ("nulltext", "anything"),
            ("nohits", "alpha"),
            ("empty", ""),
            ("dup", None),
            (None, "alpha beta"),
        ],
        "trace_id string, response string",
    )
    judge = overlap_judge(0.5, "answer words")
    fast = ev.retrieval_groundedness(responses, hits, judge).collect()
    slow = ev.retrieval_groundedness(responses, hits, lambda a, b: judge(a, b)).collect()
    key = lambda r: (str(r.trace_id), str(r.grounded), r.rationale)
    assert sorted(map(key, fast)) == sorted(map(key, slow))
    assert len(fast) == responses.count()


def test_batch_predict_calls_model_once_per_record(spark):
    calls = spark.sparkContext.accumulator(0)

    def model(requests: pd.Series) -> pd.Series:
        calls.add(len(requests))
        return requests.map(lambda r: "answer to " + r[-10:])

    recs = spark.createDataFrame([({"question": f"q{i}"}, {"expected_response": "e"}) for i in range(7)], GOLDEN_COLS)
    preds = ev.batch_predict(recs, model, run_id="r1")
    assert preds.count() == 7 and preds.count() == 7
    assert calls.value == 7
    ids = [r.trace_id for r in preds.collect()]
    assert len(set(ids)) == 7 and all(i.startswith("tr-") for i in ids)


def test_apply_prompt_and_tool_functions(spark):
    df = spark.createDataFrame([(1, "one two three four"), (2, None)], "k int, text string")
    out = {r.k: r.summary for r in reg.summarize(df, "text", LeadModel(2), 2).collect()}
    assert out == {1: "one two", 2: ""}
    tools = spark.createDataFrame(
        [("summarize", "d", True), ("translate", "d", True), ("execute_python_code", "d", True), ("vector_search_retriever", "d", False)],
        "tool_name string, tool_description string, deploy boolean",
    )
    report = {r.tool_name: (r.registered, r.function_name, r.kind, r.reason) for r in reg.register_tool_functions(spark, tools, eplan.STAND_IN_TOOLS).collect()}
    assert report == {
        "execute_python_code": (False, None, None, "no implementation"),
        "summarize": (True, "summarize", "sql", None),
        "translate": (True, "tool_translate", "python", None),
        "vector_search_retriever": (False, None, None, "not deployable"),
    }
    row = spark.sql("SELECT summarize('a b c') AS s, tool_translate('hola') AS t, translate('abc', 'a', 'x') AS b").collect()[0]
    assert row.s == "a b c" and row.t == "[es] hola" and row.b == "xbc"
    again = {r.tool_name: r.function_name for r in reg.register_tool_functions(spark, tools, eplan.STAND_IN_TOOLS).collect()}
    assert again["summarize"] == "summarize" and again["translate"] == "tool_translate"


def test_assemble_responses(spark):
    T0 = dt.datetime(2026, 5, 1)
    requests = spark.createDataFrame(
        [("r1", T0, '{"input":[{"id":"m1","role":"user","content":"hi"}]}', {"conversation_id": "c1"}), ("r2", T0, '{"input":[]}', None)],
        "request_id string, received_at timestamp, input string, custom_inputs map<string,string>",
    )
    log = spark.createDataFrame(
        [
            (1, "r1", "c1", 0, T0, "response.output_item.done", "m1", "user", "agent", "hi"),
            (2, "r1", "c1", 2, T0, "response.output_item.done", "a2", "assistant", "agent", "second"),
            (3, "r1", "c1", 1, T0, "response.output_item.done", "a1", "assistant", "agent", "first"),
            (3, "r1", "c1", 1, T0, "response.output_item.done", "a1", "assistant", "agent", "first"),
            (4, "r1", "c1", 5, T0, "response.output_item.done", "a1", "assistant", "other", "again"),
            (5, "r1", "c1", 3, T0, "response.output_text.delta", "a3", "assistant", "agent", "x"),
        ],
        "event_id long, request_id string, conversation_id string, seq int, emitted_at timestamp, event_type string, item_id string, role string, node string, content string",
    )
    got = {r.request_id: ([(o.item_id, o.content) for o in r.output], r.custom_outputs, r.n_items) for r in ms.assemble_responses(ms.new_messages(log, requests), requests).collect()}
    assert got == {"r1": ([("a1", "first"), ("a2", "second")], {"conversation_id": "c1"}, 2), "r2": ([], None, 0)}


def test_retrieved_url_counts(spark, sf001):
    rows = rplan.retrieved_url_counts(spark, sf001).collect()
    assert len({r.url for r in rows}) == len(rows)
    assert all(r.n_hits >= r.n_traces for r in rows)
    assert all((r.n_hits == 0) <= r.is_page for r in rows)


def test_evaluate_runs_every_scorer(spark):
    preds = spark.createDataFrame(
        [("t1", "q", "create an index", "create the index"), ("t2", "q", None, "x")],
        "trace_id string, question string, expected_response string, response string",
    )
    judge = overlap_judge(0.3, "expected words")
    assessments, metrics = ev.evaluate(preds, [lambda p: ev.correctness_assessments(p, judge)])
    assert {r.trace_id: r.value for r in assessments.collect()} == {"t1": True, "t2": None}
    assert [tuple(r) for r in metrics.collect()] == [("correctness", 2, 1, 1.0)]


def test_groundedness_sends_no_words_through_the_driver(spark):
    from ragloom.functions.judges import overlap_judge
    from ragloom.operators.evaluation import retrieval_groundedness

    # answers and retrieved texts made up for the test
    answers = spark.createDataFrame([("a", "red green blue"), ("b", "red"), ("c", None)], "trace_id string, response string")
    hits = spark.createDataFrame([("a", 1, "red green"), ("a", 2, "grey"), ("c", 1, "red")], "trace_id string, rank int, content string")
    judged = retrieval_groundedness(answers, hits, overlap_judge(0.5))
    assert {r.trace_id: r.grounded for r in judged.collect()} == {"a": True, "b": None, "c": None}
    assert "BroadcastExchange" not in judged._jdf.queryExecution().executedPlan().toString()
