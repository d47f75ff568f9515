"""Agent message jobs over a folder of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ragloom.operators import messages as ms
from ragloom.sources.tables import read_table


def route_requests(spark: SparkSession, data_dir: str, branches: Sequence[str] = ("billing", "docs")) -> DataFrame:
    return ms.route_requests(read_table(spark, data_dir, "agent_requests"), branches)


def new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.new_messages(read_table(spark, data_dir, "message_log"), read_table(spark, data_dir, "agent_requests"))


def assemble_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "agent_requests")
    return ms.assemble_responses(ms.new_messages(read_table(spark, data_dir, "message_log"), requests), requests)


def thread_history(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "agent_requests")
    return ms.thread_history(requests, ms.new_messages(read_table(spark, data_dir, "message_log"), requests))


# SQL twin (DuckDB) of new_messages, over the tables as views.
NEW_MESSAGES_SQL = """
WITH ids AS (SELECT request_id, unnest(json_extract_string(input, '$.input[*].id')) AS item_id
             FROM agent_requests WHERE json_valid(input)),
e AS (SELECT DISTINCT * FROM message_log WHERE event_type = 'response.output_item.done'),
k AS (SELECT e.* FROM e WHERE NOT EXISTS (
        SELECT 1 FROM ids WHERE ids.request_id = e.request_id AND ids.item_id = e.item_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id, item_id ORDER BY seq, emitted_at, event_id) AS rn FROM k)
SELECT request_id, item_id, seq, role, node, content, emitted_at FROM r WHERE rn = 1
"""
