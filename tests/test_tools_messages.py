"""Tool scoring and message recovery against plain-Python versions of the rules."""

import json
from collections import defaultdict

import pyarrow.parquet as pq

from ragloom.operators import tools as tl
from ragloom.plans import messages as mplan
from ragloom.plans import tools as tplan
from ragloom.plans.curation import load_traces


def _rows(path):
    return pq.read_table(path).to_pylist()


def py_tool_calls(spans):
    seen = {}
    for s in spans:
        if s["span_type"] == "TOOL":
            seen[(s["trace_id"], s["span_id"])] = s
    by_trace = defaultdict(list)
    for s in seen.values():
        by_trace[s["trace_id"]].append(s)
    out = {}
    for t, ss in by_trace.items():
        ss.sort(key=lambda s: (s["span_seq"], s["span_id"]))
        for i, s in enumerate(ss, 1):
            try:
                o = json.loads(s["outputs"]) if s["outputs"] is not None else None
            except ValueError:
                o = None
            if not isinstance(o, dict):
                out[(t, i)] = (s["name"], None, None)
                continue
            resp = None
            c = o.get("content")
            try:
                cv = json.loads(c) if isinstance(c, str) else None
            except ValueError:
                cv = None
            if isinstance(cv, dict) and cv.get("value") is not None:
                v = cv["value"]
                resp = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
            out[(t, i)] = (o.get("name"), resp, o.get("status"))
    return out


def py_outcome(name, resp, status):
    if name is not None and "execute_python_code" in name:
        return "failed" if resp is not None and "Python code execution failed" in resp else "success"
    return status


def test_tool_calls_and_outcomes(spark, sf001):
    want = py_tool_calls(_rows(f"{sf001}/trace_spans.parquet"))
    got = {(r.trace_id, r.call_seq): (r.tool_name, r.tool_response, r.tool_status) for r in tplan.tool_calls(spark, sf001).collect()}
    assert got == want
    got_o = {(r.trace_id, r.call_seq): r.outcome for r in tplan.tool_call_outcome(spark, sf001).collect()}
    assert got_o == {k: py_outcome(*v) for k, v in want.items()}


def test_compare_tool_usage_walk(spark, sf001):
    tools = [r["tool_name"] for r in _rows(f"{sf001}/tool_catalog.parquet")]
    calls = py_tool_calls(_rows(f"{sf001}/trace_spans.parquet"))
    traces = {r.trace_id: r.question for r in load_traces(spark, sf001).collect()}
    by_trace = defaultdict(list)
    for (t, seq), v in sorted(calls.items()):
        by_trace[t].append(v)
    want = {}
    for t, q in traces.items():
        req = [n for n in tools if n.replace("_", " ") in q.lower()]
        left = set(req)
        correct = incorrect = failed = 0
        for name, resp, status in by_trace.get(t, []):
            if name in left:
                left.discard(name)
                correct += 1
                if py_outcome(name, resp, status) != "success":
                    failed += 1
            else:
                incorrect += 1
        want[t] = (len(req), correct, incorrect, failed, len(left))
    got = {r.trace_id: (r.n_required, r.correct, r.incorrect, r.failed, r.missing) for r in tplan.compare_tool_usage(spark, sf001).collect()}
    assert got == want


def test_scorer_cases(spark):
    # (required, calls in order as (name, response, status)) -> counts and verdict
    cases = {
        "t0": ("", []),
        "t1": ("summarize", [("summarize", "ok", "success")]),
        "t2": ("summarize", [("summarize", "", "error"), ("summarize", "ok", "success")]),
        "t3": ("summarize", [("translate", "ok", "success")]),
        "t4": ("execute python code", [("execute_python_code", "Python code execution failed", "success")]),
        "t5": ("execute python code", [("execute_python_code", "42", "error")]),
    }
    traces = spark.createDataFrame([(t, q) for t, (q, _) in cases.items()], "trace_id string, question string")
    tools = spark.createDataFrame([("summarize",), ("translate",), ("execute_python_code",)], "tool_name string")
    calls = spark.createDataFrame(
        [(t, i, n, r, s) for t, (_, cs) in cases.items() for i, (n, r, s) in enumerate(cs, 1)],
        "trace_id string, call_seq int, tool_name string, tool_response string, tool_status string",
    )
    cmp_ = tl.compare_tool_usage(traces, calls, tools)
    got = {r.trace_id: (r.correct, r.incorrect, r.failed, r.missing) for r in cmp_.collect()}
    assert got == {
        "t0": (0, 0, 0, 0),
        "t1": (1, 0, 0, 0),
        "t2": (1, 1, 1, 0),
        "t3": (0, 1, 0, 1),
        "t4": (1, 0, 1, 0),
        "t5": (1, 0, 0, 0),
    }
    verdict = {r.trace_id: r.value for r in tl.score_tool_usage(cmp_).collect()}
    assert verdict == {"t0": True, "t1": True, "t2": False, "t3": False, "t4": False, "t5": True}


def _py_new_messages(log, requests):
    inputs = {}
    for r in requests:
        ids = set()
        try:
            for m in json.loads(r["input"]).get("input") or []:
                ids.add(m.get("id"))
        except (ValueError, AttributeError):
            pass
        inputs[r["request_id"]] = ids
    best = {}
    for e in log:
        if e["event_type"] != "response.output_item.done":
            continue
        if e["item_id"] in inputs.get(e["request_id"], set()):
            continue
        k = (e["request_id"], e["item_id"])
        cand = (e["seq"], e["emitted_at"], e["event_id"])
        if k not in best or cand < best[k][0]:
            best[k] = (cand, e)
    return {k: (v[1]["seq"], v[1]["role"], v[1]["node"], v[1]["content"]) for k, v in best.items()}


def test_new_messages_and_threads(spark, sf001):
    log = _rows(f"{sf001}/message_log.parquet")
    requests = _rows(f"{sf001}/agent_requests.parquet")
    want = _py_new_messages(log, requests)
    got = {(r.request_id, r.item_id): (r.seq, r.role, r.node, r.content) for r in mplan.new_messages(spark, sf001).collect()}
    assert got == want

    # thread history by replaying the reducer request by request
    new_by_req = defaultdict(list)
    for (rid, iid), (seq, role, _, content) in want.items():
        new_by_req[rid].append((seq, iid, role, content))
    threads = defaultdict(list)
    for r in requests:
        ci = r["custom_inputs"]
        ci = dict(ci) if ci is not None else {}
        tid = ci["conversation_id"] if "conversation_id" in ci else r["request_id"]
        threads[tid].append(r)
    want_hist = {}
    for tid, reqs in threads.items():
        reqs.sort(key=lambda r: (r["received_at"], r["request_id"]))
        hist, where = [], {}
        for r in reqs:
            msgs = [(m.get("id"), m.get("role"), m.get("content")) for m in (json.loads(r["input"]).get("input") or [])]
            msgs += [(iid, role, content) for _, iid, role, content in sorted(new_by_req[r["request_id"]])]
            for mid, role, content in msgs:
                if mid in where:
                    hist[where[mid]] = (mid, role, content, r["request_id"])
                else:
                    where[mid] = len(hist)
                    hist.append((mid, role, content, r["request_id"]))
        for i, h in enumerate(hist, 1):
            want_hist[(tid, i)] = h
    got_hist = {(r.thread_id, r.pos): (r.message_id, r.role, r.content, r.request_id) for r in mplan.thread_history(spark, sf001).collect()}
    assert got_hist == want_hist


def test_route_requests(spark):
    rows = [
        ("r1", '{"input":[{"role":"user","content":"DOCS please"}]}'),
        ("r2", '{"input":[{"role":"user","content":"x"},{"role":"user","content":"docs about billing"}]}'),
        ("r3", '{"input":[{"role":"user","content":"hello"}]}'),
        ("r4", '{"input":[]}'),
        ("r5", "not json"),
        ("r6", '{"input":[{"role":"user","content":"Billing"},{"role":"user","content":null}]}'),
    ]
    df = spark.createDataFrame(rows, "request_id string, input string")
    from ragloom.operators.messages import route_requests

    got = {r.request_id: r.branch for r in route_requests(df).collect()}
    assert got == {"r1": "docs", "r2": "billing", "r3": "billing", "r4": "billing", "r5": "billing", "r6": "billing"}
    got = {r.request_id: r.branch for r in route_requests(df, ["Docs", "docs"]).collect()}
    assert got["r1"] == "docs" and got["r3"] == "Docs"
