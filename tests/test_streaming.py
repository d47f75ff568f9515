"""Streaming jobs equal their batch forms, across micro-batches and restarts."""

import datetime
import json
import os
import shutil
import tempfile

import pyarrow.parquet as pq

from ragloom.operators import messages as ms
from ragloom.streaming import messages as sm


def _split(table_path, parts, out_dir, sort_by=None):
    """Write the rows of a table as ``parts`` files in file order."""
    t = pq.read_table(table_path)
    if sort_by:
        t = t.sort_by(sort_by)
    n = t.num_rows
    step = -(-n // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(out_dir, f"part-{i:03d}.parquet"))


def _multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_new_messages_equals_batch(spark, sf001):
    src = tempfile.mkdtemp(prefix="stream-log-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _split(f"{sf001}/message_log.parquet", 4, src)
    log_schema = spark.read.parquet(f"{sf001}/message_log.parquet").schema
    requests = spark.read.parquet(f"{sf001}/agent_requests.parquet")
    got = sm.new_messages_from_stream(spark, src, log_schema, requests, f"{out}/sink", f"{out}/ckpt", 1, complete=True)
    want = ms.new_messages(spark.read.parquet(f"{sf001}/message_log.parquet"), requests)
    assert _multiset(got) == _multiset(want)


def test_stream_thread_history_equals_batch(spark, sf0001):
    req_dir = tempfile.mkdtemp(prefix="stream-req-")
    log_dir = tempfile.mkdtemp(prefix="stream-log-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _split(f"{sf0001}/agent_requests.parquet", 2, req_dir, sort_by=[("received_at", "ascending")])
    _split(f"{sf0001}/message_log.parquet", 2, log_dir, sort_by=[("emitted_at", "ascending")])
    rs = spark.read.parquet(f"{sf0001}/agent_requests.parquet").schema
    ls = spark.read.parquet(f"{sf0001}/message_log.parquet").schema
    got = sm.thread_history_from_streams(spark, req_dir, rs, log_dir, ls, out, 1)
    requests = spark.read.parquet(f"{sf0001}/agent_requests.parquet")
    log = spark.read.parquet(f"{sf0001}/message_log.parquet")
    want = ms.thread_history(requests, ms.new_messages(log, requests))
    assert _multiset(got) == _multiset(want)
    # events lie within a minute of their request, so the time-bounded join,
    # whose state expires behind the watermark, gives the same histories
    bounded = sm.thread_history_from_streams(spark, req_dir, rs, log_dir, ls, tempfile.mkdtemp(prefix="stream-out-"), 1, "1 minute")
    assert _multiset(bounded) == _multiset(want)


def test_message_streams_resume_from_checkpoint(spark, sf0001):
    req_dir = tempfile.mkdtemp(prefix="stream-req-")
    log_dir = tempfile.mkdtemp(prefix="stream-log-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    reqs = pq.read_table(f"{sf0001}/agent_requests.parquet").sort_by([("received_at", "ascending")])
    log = pq.read_table(f"{sf0001}/message_log.parquet")
    rs = spark.read.parquet(f"{sf0001}/agent_requests.parquet").schema
    ls = spark.read.parquet(f"{sf0001}/message_log.parquet").schema
    requests = spark.read.parquet(f"{sf0001}/agent_requests.parquet")
    half_r, half_l = reqs.num_rows // 2, log.num_rows // 2
    pq.write_table(reqs.slice(0, half_r), os.path.join(req_dir, "a.parquet"))
    pq.write_table(log.slice(0, half_l), os.path.join(log_dir, "a.parquet"))
    sm.thread_history_from_streams(spark, req_dir, rs, log_dir, ls, f"{out}/threads", 1)
    sm.new_messages_from_stream(spark, log_dir, ls, requests, f"{out}/new/sink", f"{out}/new/ckpt", 1)
    # the rest arrives after a stop; both jobs resume from their checkpoints
    pq.write_table(reqs.slice(half_r), os.path.join(req_dir, "b.parquet"))
    pq.write_table(log.slice(half_l), os.path.join(log_dir, "b.parquet"))
    threads = sm.thread_history_from_streams(spark, req_dir, rs, log_dir, ls, f"{out}/threads", 1)
    new = sm.new_messages_from_stream(spark, log_dir, ls, requests, f"{out}/new/sink", f"{out}/new/ckpt", 1, complete=True)
    full_log = spark.read.parquet(f"{sf0001}/message_log.parquet")
    want_new = ms.new_messages(full_log, requests)
    assert _multiset(new) == _multiset(want_new)
    assert _multiset(threads) == _multiset(ms.thread_history(requests, want_new))


LOG = "event_id long, request_id string, seq int, emitted_at timestamp, event_type string, item_id string, role string, node string, content string"
REQUESTS = "request_id string, received_at timestamp, input string, custom_inputs map<string,string>"


def _event(event_id, request, seq, minute, item, content="text", kind=ms.DONE):
    at = datetime.datetime(2026, 5, 1, 8) + datetime.timedelta(minutes=minute)
    return event_id, request, seq, at, kind, item, "assistant", "node", content


def _request(request, minute, thread, *messages):
    at = datetime.datetime(2026, 5, 1, 8) + datetime.timedelta(minutes=minute)
    turns = [{"id": i, "role": "user", "content": c} for i, c in messages]
    return request, at, json.dumps({"input": turns}), {"conversation_id": thread}


class _Log:
    """A folder that made-up rows arrive in, one file at a time."""

    def __init__(self, spark, schema):
        self.spark, self.dir, self.n = spark, tempfile.mkdtemp(prefix="stream-made-up-"), 0
        self.text = schema
        self.schema = spark.createDataFrame([], schema).schema

    def add(self, *rows):
        part = tempfile.mkdtemp(prefix="stream-part-")
        self.spark.createDataFrame(list(rows), self.schema).coalesce(1).write.mode("overwrite").parquet(part)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        shutil.copy(os.path.join(part, name), os.path.join(self.dir, f"{self.n:03d}.parquet"))
        self.n += 1


def test_lower_seq_in_a_later_batch_wins_and_state_goes(spark):
    out = tempfile.mkdtemp(prefix="stream-out-")
    log = _Log(spark, LOG)
    requests = spark.createDataFrame([_request("r1", 0, "t", ("in1", "hi"))], REQUESTS)
    run = lambda **end: {
        (r.request_id, r.item_id): (r.seq, r.content)
        for r in sm.new_messages_from_stream(spark, log.dir, log.schema, requests, f"{out}/sink", f"{out}/ckpt", **end).collect()
    }
    log.add(_event(1, "r1", 5, 0, "a", "second"), _event(2, "r1", 1, 0, "in1"), _event(3, "r1", 2, 0, "x", kind="response.output_text.delta"))
    assert run() == {}  # held back: a lower seq may still come
    log.add(_event(4, "r1", 3, 1, "a", "first"), _event(5, None, 1, 1, "b"))
    assert run() == {}
    log.add(_event(6, "r2", 1, 60, "c"))
    assert run() == {("r1", "a"): (3, "first"), (None, "b"): (1, "text")}
    # delivered again after it was emitted, too late to count
    log.add(_event(4, "r1", 3, 1, "a", "first"), _event(7, "r2", 0, 62, "c", "earlier"))
    done = {("r1", "a"): (3, "first"), (None, "b"): (1, "text"), ("r2", "c"): (0, "earlier")}
    assert run(complete=True) == done
    rows = spark.read.parquet(f"{out}/sink")
    assert rows.count() == len(done)  # each item was written once
    last = sm.run_new_messages(spark, log.dir, log.schema, requests, f"{out}/sink", f"{out}/ckpt")
    assert all(p["stateOperators"][0]["numRowsTotal"] <= 1 for p in last.recentProgress if p["stateOperators"])
    # the log goes on after all
    log.add(_event(8, "r3", 1, 200, "d"))
    assert run(complete=True) == done | {("r3", "d"): (1, "text")}


def test_history_emits_only_changed_messages(spark):
    out = tempfile.mkdtemp(prefix="stream-out-")
    requests, log = _Log(spark, REQUESTS), _Log(spark, LOG)

    def run():
        got = sm.thread_history_from_streams(spark, requests.dir, requests.schema, log.dir, log.schema, out)
        return sorted((r.thread_id, r.pos, r.message_id, r.content, r.request_id) for r in got.collect())

    # a first batch without any message
    requests.add(_request("r0", 0, "t"))
    log.add(_event(1, "r0", 1, 0, "x", kind="response.output_text.delta"))
    assert run() == []
    requests.add(_request("r1", 1, "t", ("u1", "hi")), _request("r2", 2, "other", ("u1", "hello")))
    log.add(_event(2, "r1", 7, 1, "a1", "late event"), _event(3, "r2", 1, 2, "b1", "yes"))
    first = run()
    assert first == [("other", 1, "u1", "hello", "r2"), ("other", 2, "b1", "yes", "r2"), ("t", 1, "u1", "hi", "r1"), ("t", 2, "a1", "late event", "r1")]
    written = lambda: spark.read.parquet(f"{out}/messages").count()
    before = written()
    # a lower seq of a known item, and a request that writes an old message again
    requests.add(_request("r3", 3, "t", ("u1", "hi again")))
    log.add(_event(4, "r1", 2, 1, "a1", "first event"), _event(5, "r3", 1, 3, "a2", "bye"))
    assert run() == first[:2] + [("t", 1, "u1", "hi again", "r3"), ("t", 2, "a1", "first event", "r1"), ("t", 3, "a2", "bye", "r3")]
    assert written() - before == 3  # the other thread was not written again


def _batches(sink):
    return [f for f in os.listdir(sink) if f.startswith("batch_id=")]


def _made_up_messages(spark, files=4):
    requests, log = _Log(spark, REQUESTS), _Log(spark, LOG)
    for i in range(files):
        requests.add(_request(f"r{i}", i, "t", (f"u{i}", "hi")))
        log.add(_event(i, f"r{i}", 1, i, f"a{i}"))
    return {"agent_requests": requests, "message_log": log}
