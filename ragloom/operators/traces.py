"""Exported agent traces: select, deduplicate, flatten and unnest.

The trace store exports one row per trace state, so a trace can appear more
than once (re-exports, identical duplicates, an in-progress state followed by
the finished one). ``latest_exports`` keeps the newest state per trace, and
``flatten`` turns a raw export row into the flat ``(trace_id, question,
response, timestamp)`` row that review and scoring read. ``flatten`` is a
per-row projection and filter, so it runs unchanged on a stream.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragloom.functions.payloads import parse, question_of, response_of
from ragloom.operators.groups import covered_length

TRACE_COLUMNS = ("trace_id", "question", "response", "timestamp")

TRACE_SCHEMA = T.StructType(
    [
        T.StructField("trace_id", T.StringType(), False),
        T.StructField("question", T.StringType(), False),
        T.StructField("response", T.StringType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
    ]
)

DEFAULT_TAGS = {"source": "create_test"}


def filter_traces(raw: DataFrame, tags: Mapping[str, str] | None = None) -> DataFrame:
    """Exports whose tags hold every required key with exactly that value.

    Null or empty tags match only an empty requirement. Newest first.
    """
    tags = DEFAULT_TAGS if tags is None else tags
    cond = F.lit(True)
    for k, v in tags.items():
        cond = cond & F.coalesce(F.try_element_at("tags", F.lit(k)) == F.lit(v), F.lit(False))
    return (
        raw.filter(cond)
        .select("request_id", "timestamp_ms", "status", "request", "response", "tags")
        .orderBy(F.col("timestamp_ms").desc(), F.col("request_id"))
    )


def distinct_exports(raw: DataFrame) -> DataFrame:
    """One row per (request_id, exported_at); such rows are identical copies."""
    return raw.dropDuplicates(["request_id", "exported_at"])


def latest_exports(raw: DataFrame) -> DataFrame:
    """The most recently exported state of every trace.

    A single aggregation keyed by ``request_id``: the partial aggregate runs
    before the shuffle, so duplicates and re-exports of a hot trace collapse
    map-side.
    """
    cols = [c for c in raw.columns if c != "request_id"]
    latest = F.max_by(F.struct(*cols), F.col("exported_at"))
    return raw.groupBy("request_id").agg(latest.alias("_s")).select("request_id", "_s.*").select(*raw.columns)


def extract_question(raw: DataFrame) -> DataFrame:
    """Question per distinct export; extracted before deduplication so only
    the extracted text is shuffled (copies give equal questions)."""
    return distinct_exports(raw.select("request_id", "exported_at", question_of("request").alias("question")))


def extract_response(raw: DataFrame) -> DataFrame:
    """Response per distinct export, extracted before deduplication."""
    return distinct_exports(raw.select("request_id", "exported_at", response_of("response").alias("response")))


def _usable(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def flatten(raw: DataFrame) -> DataFrame:
    """Raw export rows to flat trace rows, one per usable row.

    Rows without a question, a response or a start time are dropped; repeated
    export rows give repeated trace rows. Stateless, so it also runs on a
    stream.
    """
    return (
        raw.select(
            F.col("request_id").alias("trace_id"),
            question_of("request").alias("question"),
            response_of("response").alias("response"),
            F.timestamp_millis("timestamp_ms").alias("timestamp"),
        )
        .filter(_usable("question") & _usable("response") & F.col("timestamp").isNotNull())
    )


def traces_table(raw: DataFrame) -> DataFrame:
    """The trace table that review and scoring read: one row per trace.

    Equal to ``flatten(latest_exports(raw))``. Extraction is per row, so it
    runs before the per-trace aggregation: only the extracted texts cross
    the shuffle instead of the raw JSON payloads, and the scan reads just the
    five columns it needs.
    """
    rows = raw.select(
        "request_id",
        "exported_at",
        F.struct(
            question_of("request").alias("question"),
            response_of("response").alias("response"),
            F.timestamp_millis("timestamp_ms").alias("timestamp"),
        ).alias("t"),
    )
    latest = rows.groupBy("request_id").agg(F.max_by("t", "exported_at").alias("t"))
    return latest.select(
        F.col("request_id").alias("trace_id"), "t.question", "t.response", "t.timestamp"
    ).filter(_usable("question") & _usable("response") & F.col("timestamp").isNotNull())


def trace_rejects(raw: DataFrame) -> DataFrame:
    """Distinct exports that ``flatten`` drops, with the reason."""
    q = question_of("request")
    r = response_of("response")
    reason = (
        F.when(q.isNull() | (q == ""), F.lit("no_question"))
        .when(r.isNull() | (r == ""), F.lit("no_response"))
        .when(F.col("timestamp_ms").isNull(), F.lit("no_timestamp"))
    )
    dropped = raw.select(
        "request_id", "exported_at", "status", reason.alias("reason"), "request", "response"
    ).filter(F.col("reason").isNotNull())
    return distinct_exports(dropped)  # only the few rejects are shuffled


def preview_traces(traces: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` traces, question cut to 80 and response to 120
    characters, beside the total number of traces."""
    total = traces.count()
    return (
        traces.orderBy(F.col("timestamp").desc(), F.col("trace_id"))
        .limit(n)
        .select(
            "trace_id",
            F.substring("question", 1, 80).alias("question"),
            F.substring("response", 1, 120).alias("response"),
            "timestamp",
            F.lit(total).cast("bigint").alias("total"),
        )
    )


def distinct_spans(spans: DataFrame, span_type: str) -> DataFrame:
    """Spans of one type; rows logged twice (same trace and span id) count once."""
    return spans.filter(F.col("span_type") == F.lit(span_type)).dropDuplicates(["trace_id", "span_id"])


def retrieved_documents(spans: DataFrame, span_type: str = "RETRIEVER") -> DataFrame:
    """One row per result of every retriever span, 1-based rank in result order.

    An element that is no object, or lacks a field, gives nulls there."""
    s = distinct_spans(spans, span_type).select(
        "trace_id",
        "span_id",
        F.try_variant_get(parse("inputs"), "$.query", "string").alias("query"),
        F.try_variant_get(parse("outputs"), "$.results", "array<variant>").alias("results"),
    )
    return s.select(
        "trace_id", "span_id", "query", F.posexplode("results").alias("pos", "r")
    ).select(
        "trace_id",
        "span_id",
        "query",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.try_variant_get("r", "$.content", "string").alias("content"),
        F.try_variant_get("r", "$.url", "string").alias("url"),
    )


def span_time_breakdown(spans: DataFrame) -> DataFrame:
    """Per kind of step: how often it ran, its total time and its own time.

    A step's own time is what no step that it started covers. Time covered by
    several of them is taken off once, and time they run beyond it is not.
    Spans without an end, or with one before their start, are left out.
    """
    timed = (
        spans.filter(F.col("end_time_ms") >= F.col("start_time_ms"))
        .dropDuplicates(["trace_id", "span_id"])
        .select("trace_id", "span_id", "parent_span_id", "span_type", "name", F.col("start_time_ms").alias("start"), F.col("end_time_ms").alias("end"))
    )
    key = F.struct("trace_id", "span_id").alias("span")
    parents = timed.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("start").alias("from"), F.col("end").alias("to"))
    inside = (
        timed.filter(F.col("parent_span_id") != F.col("span_id"))
        .join(parents, ["trace_id", "parent_span_id"])
        .select(
            F.struct("trace_id", F.col("parent_span_id").alias("span_id")).alias("span"),
            F.greatest("start", "from").alias("start"),
            F.least("end", "to").alias("end"),
        )
        .filter(F.col("end") > F.col("start"))
    )
    covered = covered_length(inside, "span", "start", "end")
    length = F.col("end") - F.col("start")
    return (
        timed.select("span_type", "name", key, length.alias("length"))
        .join(covered, "span", "left")
        .groupBy("span_type", "name")
        .agg(
            F.count("*").alias("n_spans"),
            F.sum("length").alias("total_ms"),
            F.sum(F.col("length") - F.coalesce("covered", F.lit(0))).alias("own_ms"),
        )
    )


def trace_latency_report(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per trace start day and status: traces, timed traces, and approximate
    p50/p95 and the maximum of ``execution_time_ms``, over the latest export
    of each trace. Quantiles use ``percentile_approx`` (bounded memory per
    group, mergeable partial aggregates)."""
    latest = latest_exports(raw.select("request_id", "exported_at", "timestamp_ms", "status", "execution_time_ms"))
    ms_ = F.col("execution_time_ms")
    q = F.percentile_approx(ms_, [0.5, 0.95], accuracy)
    return (
        latest.withColumn("day", F.to_date(F.timestamp_millis("timestamp_ms")))
        .groupBy("day", "status")
        .agg(
            F.count(F.lit(1)).alias("n_traces"),
            F.count(ms_).alias("n_timed"),
            q.alias("_q"),
            F.max(ms_).alias("max_ms"),
        )
        .select("day", "status", "n_traces", "n_timed", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), "max_ms")
    )
