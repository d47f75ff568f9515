"""Agent requests and the message events streamed while answering them.

The serving agent logs every request (its input messages and custom inputs)
and the events its nodes emit. These operators recover what the agent really
did: the branch a routed agent takes, the messages each request produced
(without echoed input or re-emitted items), each request's final response,
and every conversation thread's accumulated history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.functions.payloads import as_array, is_json_null, is_string, parse
from ragloom.operators.groups import number_within_groups

DONE = "response.output_item.done"

_INPUT = "struct<input: array<struct<id: string, role: string, content: string>>>"


def input_messages(requests: DataFrame) -> DataFrame:
    """The request's input messages as an array of (id, role, content)."""
    return requests.withColumn("_input", F.from_json("input", _INPUT).getField("input"))


def route_requests(requests: DataFrame, branches: Sequence[str] = ("billing", "docs")) -> DataFrame:
    """The branch for each request, by keyword in its last message.

    The last message's content is lower-cased (JSON text when it is not a
    string; '' when missing). The first branch name, in declared order, that
    occurs in it wins; with no match, the first branch. Names are used as
    given, so a name with capitals never matches.
    """
    if not branches:
        raise ValueError("at least one branch is needed")
    msgs = as_array(parse("input"), "$.input")
    last = F.try_element_at(msgs, F.lit(-1))
    content = F.try_variant_get(last, "$.content", "variant")
    text = (
        F.when(is_json_null(content), F.lit(""))
        .when(is_string(content), F.lower(F.try_variant_get(content, "$", "string")))
        .otherwise(F.lower(F.to_json(content)))
    )
    branch = F.lit(branches[0])
    for name in reversed(branches):
        branch = F.when(text.contains(F.lit(name)), F.lit(name)).otherwise(branch)
    return requests.select("request_id", branch.alias("branch"))


def input_ids(requests: DataFrame) -> DataFrame:
    """(request_id, item_id) of every input message."""
    return (
        input_messages(requests)
        .select("request_id", F.explode("_input").alias("m"))
        .select("request_id", F.col("m.id").alias("item_id"))
        .filter(F.col("item_id").isNotNull())
    )


def new_messages(log: DataFrame, requests: DataFrame) -> DataFrame:
    """The messages each request really produced.

    Finished-item events only. Items echoing the request's input are
    dropped, and each remaining item keeps its event with the lowest
    ``seq``. Events delivered twice are identical rows, so the per-item
    minimum absorbs them without a separate dedup shuffle, and its partial
    step runs before the shuffle.
    """
    first = F.min(F.struct("seq", "emitted_at", "event_id", "role", "node", "content"))
    items = (
        log.filter(F.col("event_type") == F.lit(DONE))
        .groupBy("request_id", "item_id")
        .agg(first.alias("_e"))
    )
    return items.join(input_ids(requests), ["request_id", "item_id"], "left_anti").select(
        "request_id",
        "item_id",
        F.col("_e.seq").alias("seq"),
        F.col("_e.role").alias("role"),
        F.col("_e.node").alias("node"),
        F.col("_e.content").alias("content"),
        F.col("_e.emitted_at").alias("emitted_at"),
    )


def assemble_responses(new_msgs: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request's output items in order, with custom inputs echoed back."""
    items = new_msgs.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("seq", "item_id", "role", "content"))).alias("_items")
    )
    out = F.transform(
        F.coalesce(F.col("_items"), F.array().cast(items.schema["_items"].dataType)),
        lambda s: F.struct(s["item_id"].alias("item_id"), s["role"].alias("role"), s["content"].alias("content")),
    )
    return (
        requests.select("request_id", "custom_inputs")
        .join(items, "request_id", "left")
        .select(
            "request_id",
            out.alias("output"),
            F.col("custom_inputs").alias("custom_outputs"),
        )
        .withColumn("n_items", F.size("output").cast("int"))
    )


def thread_of(requests: DataFrame) -> F.Column:
    """Thread id: the conversation_id custom input when present, even if
    empty, else the request id."""
    has = F.coalesce(F.map_contains_key("custom_inputs", F.lit("conversation_id")), F.lit(False))
    return F.when(has, F.col("custom_inputs")["conversation_id"]).otherwise(F.col("request_id"))


def thread_contributions(requests: DataFrame, new_msgs: DataFrame) -> DataFrame:
    """Every message write of every request, with its place in thread order.

    A thread's requests are ordered by (received_at, request_id); within a
    request its input messages come first in array order, then its new
    messages by seq. ``k`` is that order as a comparable struct.
    """
    req = input_messages(requests).select(
        "request_id", "received_at", thread_of(requests).alias("thread_id"), "_input"
    )
    inputs = req.select(
        "thread_id", "request_id", "received_at", F.posexplode("_input").alias("idx", "m")
    ).select(
        "thread_id",
        "request_id",
        F.struct("received_at", "request_id", F.lit(0).alias("part"), F.col("idx").cast("bigint").alias("idx")).alias("k"),
        F.col("m.id").alias("message_id"),
        F.col("m.role").alias("role"),
        F.col("m.content").alias("content"),
    )
    produced = new_msgs.join(req.select("request_id", "received_at", "thread_id"), "request_id").select(
        "thread_id",
        "request_id",
        F.struct("received_at", "request_id", F.lit(1).alias("part"), F.col("seq").cast("bigint").alias("idx")).alias("k"),
        F.col("item_id").alias("message_id"),
        "role",
        "content",
    )
    return inputs.unionByName(produced)


def reduce_thread_messages(contrib: DataFrame) -> DataFrame:
    """One row per (thread, message): where it first appeared, and the role,
    content and request of its last write."""
    return contrib.groupBy("thread_id", "message_id").agg(
        F.min("k").alias("first_k"),
        F.max(F.struct("k", "role", "content", "request_id")).alias("_last"),
    ).select(
        "thread_id",
        "first_k",
        "message_id",
        F.col("_last.role").alias("role"),
        F.col("_last.content").alias("content"),
        F.col("_last.request_id").alias("request_id"),
    )


def thread_history(requests: DataFrame, new_msgs: DataFrame) -> DataFrame:
    """Every thread's message history: one row per (thread_id, pos).

    A message takes the position where its id first appeared; a later write
    with the same id replaces its role and content in place.
    """
    msgs = reduce_thread_messages(thread_contributions(requests, new_msgs))
    return number_within_groups(msgs, "thread_id", "first_k", "pos").select(
        "thread_id", "pos", "message_id", "role", "content", "request_id"
    )
