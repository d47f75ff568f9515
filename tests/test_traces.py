"""Trace extraction against a plain-Python reading of the same rules."""

import json
import random

import pyarrow.parquet as pq

from ragloom.operators import traces as tr


def _strip(s):
    return s.strip()


def _content(c):
    if isinstance(c, list):
        return _strip(" ".join((p.get("text") or "") for p in c if isinstance(p, dict)))
    return _scalar(c)


def _scalar(c):
    if c is None:
        return ""
    if isinstance(c, str):
        return _strip(c)
    return _strip(json.dumps(c, separators=(",", ":"), sort_keys=True))


def py_question(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return text
    if isinstance(v, list):
        cands = v
    elif isinstance(v, dict):
        cands = [*(v["input"] if isinstance(v.get("input"), list) else []),
                 *(v["messages"] if isinstance(v.get("messages"), list) else [])]
    else:
        cands = []
    for m in cands:
        if isinstance(m, dict) and m.get("role") == "user":
            return _content(m.get("content"))
    return text


def py_response(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return text
    if isinstance(v, dict) and isinstance(v.get("choices"), list) and v["choices"]:
        ch = v["choices"][0]
        msg = ch.get("message") if isinstance(ch, dict) else None
        return _scalar(msg.get("content") if isinstance(msg, dict) else None)
    items = v if isinstance(v, list) else (v.get("output") if isinstance(v, dict) else None)
    if isinstance(items, list):
        for m in items:
            if isinstance(m, dict) and m.get("type") == "message":
                return _content(m.get("content"))
    return text


EDGE_REQUESTS = [
    "not json",
    '[{"role":"system","content":"s"},{"role":"user","content":" a "},{"role":"user","content":"b"}]',
    '{"input":[{"role":"user","content":[{"text":"a"},{"type":"image"},"x",{"text":"b"}]}]}',
    '{"input":[],"messages":[{"role":"user","content":"m"}]}',
    '[{"role":"user"}]',
    '{"x":1}',
    "null",
    "42",
    '[{"role":"user","content":null}]',
    '[{"role":"user","content":[]}]',
    '{"input":"text","messages":[{"role":"user","content":"\\u00a0 nb \\u3000"}]}',
    None,
]

EDGE_RESPONSES = [
    '[{"type":"function_call"},{"type":"message","content":"a"},{"type":"message","content":"b"}]',
    '{"choices":[{"message":{"content":" a "}}]}',
    '{"choices":[{"message":{"content":[{"text":"x"}]}}]}',
    '{"choices":[]}',
    '{"output":[{"type":"message","content":"a"}]}',
    '{"output":[{"type":"function_call"}]}',
    "[]",
    "plain text",
    '[{"type":"message","role":"assistant","content":[{"type":"text","text":"A"}]}]',
    None,
]


def test_edge_payloads(spark):
    df = spark.createDataFrame([(r,) for r in EDGE_REQUESTS], "request string")
    got = [r[0] for r in df.select(tr.question_of("request")).collect()]
    assert got == [py_question(r) for r in EDGE_REQUESTS]
    df = spark.createDataFrame([(r,) for r in EDGE_RESPONSES], "response string")
    got = [r[0] for r in df.select(tr.response_of("response")).collect()]
    assert got == [py_response(r) for r in EDGE_RESPONSES]


def test_flatten_drops_unusable_rows(spark):
    rows = [
        ("t1", 1000, '[{"role":"user","content":"q"}]', '[{"type":"message","content":"a"}]'),
        ("t2", 1000, '[{"role":"user"}]', '[{"type":"message","content":"a"}]'),
        ("t3", None, '[{"role":"user","content":"q"}]', '[{"type":"message","content":"a"}]'),
        ("t4", 2000, '[{"role":"user","content":"q"}]', None),
        ("t5", 3000, '[{"role":"user","content":"q"}]', '"   "'),
    ]
    df = spark.createDataFrame(rows, "request_id string, timestamp_ms bigint, request string, response string")
    got = sorted(r.trace_id for r in tr.flatten(df).collect())
    assert got == ["t1", "t5"]


def test_latest_export_wins(spark):
    import datetime as dt

    d = dt.datetime(2026, 3, 1)
    rows = [
        ("t1", 1, d, "IN_PROGRESS", None),
        ("t1", 1, d + dt.timedelta(days=1), "OK", "done"),
        ("t1", 1, d + dt.timedelta(days=1), "OK", "done"),
        ("t2", 2, d, "OK", "x"),
    ]
    df = spark.createDataFrame(rows, "request_id string, timestamp_ms bigint, exported_at timestamp, status string, response string")
    got = {r.request_id: (r.status, r.response) for r in tr.latest_exports(df).collect()}
    assert got == {"t1": ("OK", "done"), "t2": ("OK", "x")}


def test_filter_traces_tags(spark):
    rows = [("a", 1, {"source": "create_test"}), ("b", 2, {"source": "x"}), ("c", 3, None), ("d", 4, {})]
    df = spark.createDataFrame(rows, "request_id string, timestamp_ms bigint, tags map<string,string>").selectExpr(
        "*", "'OK' status", "'' request", "'' response"
    )
    assert [r.request_id for r in tr.filter_traces(df).collect()] == ["a"]
    assert [r.request_id for r in tr.filter_traces(df, {}).collect()] == ["d", "c", "b", "a"]


def test_trace_table_equals_flatten_of_latest(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/trace_exports.parquet")
    a = sorted(tuple(r) for r in tr.traces_table(raw).collect())
    b = sorted(tuple(r) for r in tr.flatten(tr.latest_exports(raw)).collect())
    assert a == b and len({r[0] for r in a}) == len(a)


def test_own_time_is_what_no_started_step_covers(spark):
    rng = random.Random(4)
    # 0 to 100 with steps 10 to 40, 30 to 50 and 90 to 130 has 50 of its own
    rows = [("a", "p", None, 0, 100), ("a", "c1", "p", 10, 40), ("a", "c2", "p", 30, 50), ("a", "c3", "p", 90, 130)]
    rows += [("a", "c1", "p", 10, 40), ("a", "open", "p", 60, None), ("a", "back", "p", 70, 60), ("a", "self", "self", 0, 5), ("b", "c", "p", 0, 9)]
    rows += [("big", "p", None, 0, 3000)]
    for i in range(800):  # one span that started most of all steps
        start = rng.randrange(-50, 3000)
        rows.append(("big", f"c{i}", "p", start, start + rng.randrange(6)))
    spans = spark.createDataFrame(
        [(t, s, p, "AGENT" if s == "p" else "TOOL", t, a, b) for t, s, p, a, b in rows],
        "trace_id string, span_id string, parent_span_id string, span_type string, name string, start_time_ms long, end_time_ms long",
    )
    got = {(r.span_type, r.name): (r.n_spans, r.total_ms, r.own_ms) for r in tr.span_time_breakdown(spans).collect()}
    covered = {ms for t, _, p, a, b in rows if t == "big" and p for ms in range(max(a, 0), min(b, 3000))}
    assert got["AGENT", "a"] == (1, 100, 50)
    assert got["AGENT", "big"] == (1, 3000, 3000 - len(covered))
    assert got["TOOL", "a"] == (4, 95, 95) and got["TOOL", "b"] == (1, 9, 9)
