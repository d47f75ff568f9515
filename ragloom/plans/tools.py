"""Tool-usage scoring jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.functions.judges import DescriptionJudge
from ragloom.operators import evaluation as ev
from ragloom.operators import tools as tl
from ragloom.plans.curation import load_traces
from ragloom.sources.store import new_dir
from ragloom.sources.tables import read_table


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.tool_calls(read_table(spark, data_dir, "trace_spans"))


def tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _calls(spark, data_dir)


def tool_call_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.tool_call_outcome(_calls(spark, data_dir))


def tool_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = tl.tool_responses(read_table(spark, data_dir, "trace_spans"))
    outcome = tl.outcome(F.col("tool_name"), F.col("tool_response"), F.col("tool_status")).alias("outcome")
    return tl.tool_usage_report(calls.select("trace_id", "tool_name", outcome))


def required_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-in judge's verdict for every trace question and catalogue tool."""
    return tl.required_tools(load_traces(spark, data_dir), read_table(spark, data_dir, "tool_catalog"), DescriptionJudge())


def compare_tool_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.compare_tool_usage(
        load_traces(spark, data_dir), _calls(spark, data_dir), read_table(spark, data_dir, "tool_catalog")
    )


def score_tool_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tool-usage assessments, written keyed by trace and scorer."""
    scores = tl.score_tool_usage(compare_tool_usage(spark, data_dir))
    return ev.write_assessments(scores, new_dir(spark, "assessments"))


def evaluation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.evaluation_metrics(tl.score_tool_usage(compare_tool_usage(spark, data_dir)))


# SQL twins (DuckDB) of the tool-call queries, over the tables as views.

TOOL_CALLS_SQL = """
WITH s AS (SELECT DISTINCT ON (trace_id, span_id) * FROM trace_spans WHERE span_type = 'TOOL'),
o AS (SELECT trace_id, span_id, span_seq, name,
             CASE WHEN json_valid(outputs) THEN CASE WHEN json_type(outputs) = 'OBJECT' THEN outputs END END AS obj
      FROM s),
c AS (SELECT *, json_extract_string(obj, '$.content') AS content FROM o),
v AS (SELECT *, CASE WHEN json_valid(content) THEN CASE WHEN json_type(content) = 'OBJECT' THEN content END END AS cobj FROM c)
SELECT trace_id,
       CAST(row_number() OVER (PARTITION BY trace_id ORDER BY span_seq, span_id) AS INTEGER) AS call_seq,
       span_id,
       json_extract_string(obj, '$.tool_call_id') AS tool_call_id,
       CASE WHEN obj IS NULL THEN name ELSE json_extract_string(obj, '$.name') END AS tool_name,
       CASE json_type(cobj, '$.value')
            WHEN 'VARCHAR' THEN json_extract_string(cobj, '$.value')
            WHEN 'NULL' THEN NULL
            ELSE CAST(json_extract(cobj, '$.value') AS VARCHAR) END AS tool_response,
       json_extract_string(obj, '$.status') AS tool_status
FROM v
"""

TOOL_CALL_OUTCOME_SQL = f"""
WITH calls AS ({TOOL_CALLS_SQL})
SELECT trace_id, call_seq, tool_name,
       CASE WHEN contains(tool_name, 'execute_python_code')
            THEN CASE WHEN contains(coalesce(tool_response, ''), 'Python code execution failed') THEN 'failed' ELSE 'success' END
            ELSE tool_status END AS outcome
FROM calls
"""

TOOL_USAGE_REPORT_SQL = f"""
WITH o AS ({TOOL_CALL_OUTCOME_SQL})
SELECT tool_name, count(*) AS n_calls, count(DISTINCT trace_id) AS n_traces,
       count(*) FILTER (WHERE outcome = 'success') AS n_success,
       count(*) FILTER (WHERE outcome IN ('failed', 'error')) AS n_failed,
       count(*) FILTER (WHERE outcome IS NULL OR outcome NOT IN ('success', 'failed', 'error')) AS n_unknown
FROM o GROUP BY tool_name
"""
