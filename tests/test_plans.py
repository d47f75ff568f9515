"""Physical plans: native stages where promised, pruned scans, few shuffles;
and properties of the token windows on random texts."""

from hypothesis import given, settings
from hypothesis import strategies as st

from ragloom.operators import chunking as ch
from ragloom.operators import curation as cur
from ragloom.operators import tools as tl
from ragloom.operators import traces as tr

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trace_curation_and_tool_plans_stay_in_the_jvm(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/trace_exports.parquet")
    reviews = spark.read.parquet(f"{sf001}/review_queue.parquet")
    golden = spark.read.parquet(f"{sf001}/golden_set.parquet")
    spans = spark.read.parquet(f"{sf001}/trace_spans.parquet")
    traces = tr.traces_table(raw)
    plans = [
        tr.flatten(raw),
        traces,
        tr.trace_rejects(raw),
        cur.review_counts(traces, reviews),
        cur.promote_to_eval(cur.review_consensus(reviews), traces, golden),
        cur.mark_merged(reviews, cur.review_consensus(reviews)),
        tl.tool_usage_report(tl.tool_call_outcome(tl.tool_calls(spans))),
    ]
    for df in plans:
        text = _plan(df)
        assert not any(n in text for n in PYTHON_NODES), text[:2000]


def test_trace_table_scan_is_pruned(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/trace_exports.parquet")
    text = _plan(tr.traces_table(raw))
    assert "request_id" in text and "timestamp_ms" in text
    assert "execution_time_ms" not in text and "tags" not in text


def test_chunking_adds_no_shuffle_after_the_sections(spark):
    docs = spark.createDataFrame([(f"u{i}", f"<h1>T{i}</h1><p>{'w ' * 50}</p>") for i in range(20)], "url string, text string")
    chunks, _ = ch.chunk_documents(docs.repartition(16), min_chunk_size=1)
    text = _plan(chunks)
    assert text.count("Exchange") <= 1
    assert chunks.count() == 20


words = st.text(alphabet=st.sampled_from("abcéZ"), min_size=1, max_size=4)
gaps = st.text(alphabet=st.sampled_from(" \t\n 　\x1c"), min_size=1, max_size=3)


@st.composite
def texts(draw):
    n = draw(st.integers(min_value=0, max_value=40))
    lead, trail = draw(st.sampled_from(["", " ", "\n\t"])), draw(st.sampled_from(["", " ", " "]))
    parts = [draw(words) for _ in range(n)]
    seps = [draw(gaps) for _ in range(max(0, n - 1))]
    body = "".join(p + (seps[i] if i < len(seps) else "") for i, p in enumerate(parts))
    return lead + body + trail


@settings(max_examples=5, deadline=None)
@given(st.lists(texts(), min_size=1, max_size=25), st.integers(min_value=2, max_value=9), st.data())
def test_windows_keep_every_token_and_respect_bounds(spark, batch, m, data):
    o = data.draw(st.integers(min_value=0, max_value=m - 1))
    df = spark.createDataFrame(list(enumerate(batch)), "k int, t string")
    got = {}
    for r in ch.split_text(df, ["k"], "t", m, o).collect():
        got.setdefault(r.k, []).append((r.chunk_pos, r.content, r.n_tokens))
    for k, text in enumerate(batch):
        tokens = text.split()
        wins = [c for _, c, _ in sorted(got.get(k, []))]
        if not tokens:
            assert k not in got
            continue
        assert all(len(w.split()) <= m for w in wins)
        assert all(w == w.strip() and w in text for w in wins)
        rebuilt = wins[0].split()
        for w in wins[1:]:
            rebuilt += w.split()[o:]
        assert rebuilt == tokens
