"""Tool-usage scoring: which tools a trace needed, which it called, and how.

Tool calls are read from ``TOOL`` spans. The scorer compares the tools a
judge says a question needs with the calls made: the first call of a needed
tool is correct (and failed when its outcome is not success), every repeat
and every other call is incorrect, and needed tools never called are
missing. A trace passes when nothing is incorrect, failed or missing.

The tool catalogue becomes a literal expression instead of a join, and the
counts are two aggregations keyed by trace.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragloom.functions.calls import batch_call
from ragloom.functions.payloads import is_object, json_field_text, parse
from ragloom.operators.groups import number_within_groups
from ragloom.sources.store import materialize, ship_package

PYTHON_TOOL = "execute_python_code"
PYTHON_FAILURE = "Python code execution failed"

# Rationales of the tool-usage assessment, by verdict.
PASS_RATIONALE = "Used required tools properly. No feedback needed."
FAIL_RATIONALE = "Incorrectly used tools. Check metadata for more information. "

SCORER = "tool_usage"
SOURCE_TYPE = "LLM_JUDGE"
SOURCE_ID = "tool_usage_scorer"

# Largest catalogue turned into a literal expression; a tool list is a
# configuration, never data that grows with the traces.
MAX_CATALOG = 10_000

# A judge takes questions, tool names and tool descriptions and tells for each
# row whether the question needs the tool.
ToolJudge = Callable[[pd.Series, pd.Series, pd.Series], pd.Series]


def tool_responses(spans: DataFrame, span_types: tuple[str, ...] = ("TOOL",)) -> DataFrame:
    """One row per tool span, with its place in the trace in ``_order``.

    ``outputs`` is a JSON object with ``tool_call_id``, ``name``, ``status``
    and ``content``; ``content`` is JSON text whose ``value`` is the tool's
    response. When ``outputs`` is not such an object, the span's own name
    is the tool name and the other fields are null.
    """
    s = spans.filter(F.col("span_type").isin(*span_types)).dropDuplicates(["trace_id", "span_id"])
    out = parse("outputs")
    obj = is_object(out)
    content = parse(F.try_variant_get(out, "$.content", "string"))
    response = F.when(is_object(content), json_field_text(content, "$.value"))
    return s.select(
        "trace_id",
        F.struct("span_seq", "span_id").alias("_order"),
        "span_id",
        F.when(obj, F.try_variant_get(out, "$.tool_call_id", "string")).alias("tool_call_id"),
        F.when(obj, F.try_variant_get(out, "$.name", "string")).otherwise(F.col("name")).alias("tool_name"),
        F.when(obj, response).alias("tool_response"),
        F.when(obj, F.try_variant_get(out, "$.status", "string")).alias("tool_status"),
    )


def tool_calls(spans: DataFrame, span_types: tuple[str, ...] = ("TOOL",)) -> DataFrame:
    """``tool_responses`` numbered within their trace by span order."""
    # Numbered without sorting a whole trace in one task: a trace may hold a
    # large share of all spans.
    numbered = number_within_groups(tool_responses(spans, span_types), "trace_id", "_order", "call_seq")
    return numbered.select(
        "trace_id",
        F.col("call_seq").cast("int").alias("call_seq"),
        "span_id",
        "tool_call_id",
        "tool_name",
        "tool_response",
        "tool_status",
    )


def outcome(tool_name: F.Column, tool_response: F.Column, tool_status: F.Column) -> F.Column:
    """Success or failure of one call.

    The python tool reports failure in its response text, so for any name
    containing ``execute_python_code`` the response decides and the status
    is ignored. Other tools keep their status.
    """
    failed = F.coalesce(tool_response.contains(PYTHON_FAILURE), F.lit(False))
    return F.when(
        F.coalesce(tool_name.contains(PYTHON_TOOL), F.lit(False)),
        F.when(failed, F.lit("failed")).otherwise(F.lit("success")),
    ).otherwise(tool_status)


def tool_call_outcome(calls: DataFrame) -> DataFrame:
    return calls.select(
        "trace_id",
        "call_seq",
        "tool_name",
        outcome(F.col("tool_name"), F.col("tool_response"), F.col("tool_status")).alias("outcome"),
    )


def keyword_required(question: F.Column, tools: DataFrame) -> F.Column:
    """Stand-in judge: the catalogue tools whose name, with ``_`` read as a
    space, occurs in the lower-cased question. Returns an array of names.

    The catalogue is collected once (its size is checked) and becomes a
    literal expression, so no join is needed.
    """
    names = [r[0] for r in tools.select("tool_name").distinct().limit(MAX_CATALOG + 1).collect()]
    if len(names) > MAX_CATALOG:
        raise ValueError(f"tool catalogue holds more than {MAX_CATALOG} tools")
    lowered = F.lower(question)
    picks = [F.when(lowered.contains(F.lit(n.replace("_", " "))), F.lit(n)) for n in sorted(names)]
    if not picks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*picks))


def required_tools(traces: DataFrame, tools: DataFrame, judge: ToolJudge) -> DataFrame:
    """One row per trace and catalogue tool: does its question need the tool?

    ``judge`` is asked once per distinct question and tool, and is given the
    tool's description. ``required`` is null where the call failed, with the
    reason in ``error``, and for traces without a question. The verdicts are
    written once, so no later action asks again.
    """
    ship_package(traces.sparkSession)
    catalog = tools.groupBy("tool_name").agg(F.max("tool_description")).limit(MAX_CATALOG + 1).collect()
    if len(catalog) > MAX_CATALOG:
        raise ValueError(f"tool catalogue holds more than {MAX_CATALOG} tools")
    every = F.array(*(F.struct(F.lit(n).alias("tool_name"), F.lit(d).cast("string").alias("description")) for n, d in sorted(catalog, key=str)))
    if not catalog:
        every = every.cast("array<struct<tool_name: string, description: string>>")
    # Dealt out anew, as a few long questions can take most of the time.
    pairs = traces.select("question").filter("question is not null").distinct().select("question", F.inline(every))
    asked = pairs.repartition("question", "tool_name").select(
        "question", "tool_name", batch_call(judge, T.BooleanType())("question", "tool_name", "description").alias("_call")
    )
    verdicts = materialize(asked.select("question", "tool_name", F.col("_call.answer").alias("required"), "_call.error"), "tool-verdicts")
    return (
        traces.select("trace_id", "question", F.inline(every))
        .join(verdicts, ["question", "tool_name"], "left")
        .select("trace_id", "tool_name", "required", "error")
    )


def compare_tool_usage(traces: DataFrame, calls: DataFrame, tools: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Correct, incorrect, failed and missing tool calls per trace.

    Calls of traces not in ``traces`` are ignored; traces without calls get
    zeros apart from their missing tools. The needed tools are those of
    ``verdicts`` (from ``required_tools``; a tool without a verdict is not
    needed), by default those that ``keyword_required`` finds.
    """
    if verdicts is None:
        req = traces.select("trace_id", keyword_required(F.col("question"), tools).alias("required"))
    else:  # at most one name per catalogue tool meets in a list
        needed = verdicts.filter("required").groupBy("trace_id").agg(F.collect_set("tool_name").alias("required"))
        none = F.array().cast("array<string>")
        req = traces.select("trace_id").join(needed, "trace_id", "left").select("trace_id", F.coalesce("required", none).alias("required"))
    per_name = (
        tool_call_outcome(calls)
        .groupBy("trace_id", "tool_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min_by("outcome", "call_seq").alias("first_outcome"),
        )
    )
    j = req.join(per_name, "trace_id", "left")
    is_req = F.coalesce(F.array_contains("required", F.col("tool_name")), F.lit(False))
    first_failed = is_req & ~F.coalesce(F.col("first_outcome") == F.lit("success"), F.lit(False))
    agg = j.groupBy("trace_id").agg(
        F.first(F.size("required")).cast("bigint").alias("n_required"),
        F.sum(F.when(is_req, 1).otherwise(0)).cast("bigint").alias("correct"),
        F.sum(F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("n_calls"),
        F.sum(F.when(first_failed, 1).otherwise(0)).cast("bigint").alias("failed"),
    )
    return agg.select(
        "trace_id",
        "n_required",
        "correct",
        (F.col("n_calls") - F.col("correct")).alias("incorrect"),
        "failed",
        (F.col("n_required") - F.col("correct")).alias("missing"),
    )


def score_tool_usage(comparison: DataFrame) -> DataFrame:
    """One pass or fail assessment per trace."""
    ok = (F.col("incorrect") + F.col("failed") + F.col("missing")) == 0
    return comparison.select(
        "trace_id",
        F.lit(SCORER).alias("scorer"),
        ok.alias("value"),
        F.when(ok, F.lit(PASS_RATIONALE)).otherwise(F.lit(FAIL_RATIONALE)).alias("rationale"),
        F.lit(SOURCE_TYPE).alias("source_type"),
        F.lit(SOURCE_ID).alias("source_id"),
    )


def tool_usage_report(outcomes: DataFrame) -> DataFrame:
    """Calls, traces, successes and failures per exact tool name."""
    o = F.col("outcome")
    return outcomes.groupBy("tool_name").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_distinct("trace_id").alias("n_traces"),
        F.count_if(o == F.lit("success")).alias("n_success"),
        F.count_if(o.isin("failed", "error")).alias("n_failed"),
        F.count_if(o.isNull() | ~o.isin("success", "failed", "error")).alias("n_unknown"),
    )
