"""Streaming message jobs: continuous dedup and per-thread history.

Both keep their state in Spark's own streaming aggregations, so no Python runs
on the events.

``new_messages_stream`` groups the events of an item into a session that stays
open until the watermark shows that no further event of the item can come. Only
then is the item emitted, once, with its lowest-seq event. ``end_of_input``
moves the watermark past the last event when the log is complete.

``thread_history_from_streams`` runs two streams in turn. The first joins
message events to their request and writes every message write. The second
keeps one state entry per thread and message: where the message first appeared
and its last write. It emits only the messages that a batch changed, and as the
message is part of the key, a thread holding most messages is spread over all
tasks. Positions within a thread are counted when the history is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ragloom.operators import messages as ms
from ragloom.operators.groups import number_within_groups
from ragloom.sources.store import path_exists
from ragloom.streaming.common import BATCH, batch_writer, file_stream, read_sink, run_available

NEW_MESSAGES = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("role", T.StringType()),
        T.StructField("node", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("emitted_at", T.TimestampType()),
    ]
)

#: How long, by event time, further events of an item may follow its first one.
DELAY_MINUTES = 10
#: Event type of the row that marks the end of the log.
ENDED = "input.ended"


def new_messages_stream(events: DataFrame, requests: DataFrame, delay_minutes: int = DELAY_MINUTES) -> DataFrame:
    """Streaming form of ``new_messages`` over an event stream.

    Events without ``emitted_at`` or more than ``delay_minutes`` behind the
    newest one are left out. An item is emitted when the watermark passes its
    last event by ``delay_minutes``; its state goes with it.
    """
    echoes = ms.input_ids(requests)
    # The closing row passes the filter, as it would not move the watermark otherwise.
    live = events.withWatermark("emitted_at", f"{delay_minutes} minutes").filter(F.col("event_type").isin(ms.DONE, ENDED))
    first = F.min(F.struct("seq", "emitted_at", "event_id", "role", "node", "content")).alias("_e")
    # a second more, so that an event after exactly the delay still joins its session
    session = F.session_window("emitted_at", f"{delay_minutes * 60 + 1} seconds")
    items = (
        live.join(echoes, ["request_id", "item_id"], "left_anti")
        .groupBy(session, "request_id", "item_id")
        .agg(first, F.bool_or(F.col("event_type") == F.lit(ms.DONE)).alias("_done"))
    )
    return items.filter("_done").select("request_id", "item_id", "_e.seq", "_e.role", "_e.node", "_e.content", "_e.emitted_at")


def run_new_messages(
    spark: SparkSession,
    log_path: str,
    log_schema: T.StructType,
    requests: DataFrame,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process what has arrived in the log since the last run.

    Items whose further events may still come stay in the checkpoint's state.
    Returns the finished query, with its progress.
    """
    closing = _closing_rows(checkpoint)
    log_schema = T.StructType([T.StructField(f.name, f.dataType) for f in log_schema.fields])
    if not path_exists(spark, closing):
        spark.createDataFrame([], log_schema).write.parquet(closing)
    events = file_stream(spark, log_path, log_schema, max_files_per_trigger).unionByName(file_stream(spark, closing, log_schema))
    query = (
        new_messages_stream(events, requests)
        .writeStream.foreachBatch(batch_writer(sink))
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/query")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return query


def _closing_rows(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/closing"


def end_of_input(
    spark: SparkSession, log_path: str, log_schema: T.StructType, requests: DataFrame, sink: str, checkpoint: str
) -> StreamingQuery:
    """Emit the items still held back, once the log is complete.

    Adds a row to the stream that is late enough to close every open session.
    Events written to the log later count only if they are newer than that.
    """
    last = spark.read.schema(log_schema).parquet(log_path).agg(F.max("emitted_at").alias("emitted_at"))
    closing = last.filter("emitted_at is not null").select(
        *(
            (F.col("emitted_at") + F.expr(f"INTERVAL {2 * DELAY_MINUTES + 1} MINUTES")).alias(f.name)
            if f.name == "emitted_at"
            else F.lit(ENDED if f.name == "event_type" else None).cast(f.dataType).alias(f.name)
            for f in log_schema.fields
        )
    )
    closing.write.mode("append").parquet(_closing_rows(checkpoint))
    return run_new_messages(spark, log_path, log_schema, requests, sink, checkpoint)


def new_messages_from_stream(
    spark: SparkSession,
    log_path: str,
    log_schema: T.StructType,
    requests: DataFrame,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    complete: bool = False,
) -> DataFrame:
    """Everything emitted so far, after processing the log's new files.

    With ``complete`` the log has ended and nothing is held back.
    """
    run_new_messages(spark, log_path, log_schema, requests, sink, checkpoint, max_files_per_trigger)
    if complete:
        end_of_input(spark, log_path, log_schema, requests, sink, checkpoint)
    return read_sink(spark, sink, NEW_MESSAGES)


#: A message write: input messages (part 0, in array order) come before what the
#: request produced (part 1, by seq).
WRITES = T.StructType(
    [
        T.StructField("thread_id", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("idx", T.LongType()),
        T.StructField("emitted_at", T.TimestampType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("role", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)


def message_writes_stream(requests: DataFrame, events: DataFrame, max_request_time: str | None = None) -> DataFrame:
    """Every message write of two streams as a row of ``WRITES``.

    Without ``max_request_time`` the join keeps every request and event in
    state, so any event finds its request however late it comes. Given a
    bound such as ``"5 minutes"`` (how far an event's ``emitted_at`` may lie
    from its request's ``received_at``, either way, clock skew included),
    both streams get that watermark and the join a matching time range, so
    Spark drops join state once the watermark passes it; events outside the
    bound, or arriving behind the watermark, are not joined.
    """
    if max_request_time is not None:
        requests = requests.withWatermark("received_at", max_request_time)
        events = events.withWatermark("emitted_at", max_request_time)
    req = ms.input_messages(requests).select(
        "request_id", "received_at", ms.thread_of(requests).alias("thread_id"), "_input"
    )
    inputs = req.select("*", F.posexplode("_input").alias("pos", "m")).select(
        "thread_id",
        F.col("m.id").alias("message_id"),
        "received_at",
        "request_id",
        F.lit(0).alias("part"),
        F.col("pos").cast("bigint").alias("idx"),
        F.lit(None).cast("timestamp").alias("emitted_at"),
        F.lit(None).cast("bigint").alias("event_id"),
        F.col("m.role").alias("role"),
        F.col("m.content").alias("content"),
    )
    done = events.filter(F.col("event_type") == F.lit(ms.DONE)).alias("e")
    r = req.select(
        F.col("request_id").alias("_rid"), "received_at", "thread_id", F.transform("_input", lambda m: m["id"]).alias("_ids")
    )
    on = F.col("e.request_id") == F.col("_rid")
    if max_request_time is not None:
        bound = F.expr(f"INTERVAL {max_request_time}")
        on = on & F.col("e.emitted_at").between(F.col("received_at") - bound, F.col("received_at") + bound)
    echoed = F.coalesce(F.array_contains("_ids", F.col("e.item_id")), F.lit(False))
    produced = done.join(r, on).filter(~echoed).select(
        "thread_id",
        F.col("e.item_id").alias("message_id"),
        "received_at",
        F.col("e.request_id").alias("request_id"),
        F.lit(1).alias("part"),
        F.col("e.seq").cast("bigint").alias("idx"),
        F.col("e.emitted_at").alias("emitted_at"),
        F.col("e.event_id").cast("bigint").alias("event_id"),
        F.col("e.role").alias("role"),
        F.col("e.content").alias("content"),
    )
    return inputs.unionByName(produced)


def thread_messages_stream(writes: DataFrame) -> DataFrame:
    """One row per thread and message: where it first appeared, and its last write.

    A produced message counts with the lowest-seq event of its request, so
    among the events of one request the order of ``last`` runs backwards. Both
    are a minimum and a maximum: rows seen twice change nothing.
    """
    at = lambda c: F.unix_micros(c)
    backwards = F.when(F.col("part") == 0, F.struct("idx", F.lit(0).cast("bigint").alias("t"), F.lit(0).cast("bigint").alias("e"))).otherwise(
        F.struct((-F.col("idx")).alias("idx"), (-at(F.col("emitted_at"))).alias("t"), (-F.col("event_id")).alias("e"))
    )
    order = ["received_at", "request_id", "part"]
    return writes.groupBy("thread_id", "message_id").agg(
        F.min(F.struct(*order, "idx")).alias("first_k"),
        F.max(F.struct(*order, backwards.alias("place"), "role", "content")).alias("last"),
    )


def thread_history_from_streams(
    spark: SparkSession,
    requests_path: str,
    requests_schema: T.StructType,
    log_path: str,
    log_schema: T.StructType,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    max_request_time: str | None = None,
) -> DataFrame:
    """Process what has arrived since the last run; returns all histories."""
    writes, changes = f"{out_dir}/writes", f"{out_dir}/messages"
    requests = file_stream(spark, requests_path, requests_schema, max_files_per_trigger)
    events = file_stream(spark, log_path, log_schema, max_files_per_trigger)
    run_available(
        message_writes_stream(requests, events, max_request_time)
        .writeStream.foreachBatch(batch_writer(writes))
        .option("checkpointLocation", f"{out_dir}/writes-checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    # A batch that was written again after a failure shows up twice here, which the aggregation absorbs.
    run_available(
        thread_messages_stream(file_stream(spark, f"{writes}/{BATCH}=*", WRITES))
        .writeStream.foreachBatch(batch_writer(changes))
        .outputMode("update")
        .option("checkpointLocation", f"{out_dir}/messages-checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return latest_histories(spark, changes)


def latest_histories(spark: SparkSession, changes: str) -> DataFrame:
    """Every thread's history from the changed messages of all batches."""
    newest = F.max_by(F.struct("first_k", "last"), BATCH).alias("m")
    messages = spark.read.parquet(changes).groupBy("thread_id", "message_id").agg(newest).select(
        "thread_id",
        "message_id",
        "m.first_k",
        F.col("m.last.role").alias("role"),
        F.col("m.last.content").alias("content"),
        F.col("m.last.request_id").alias("request_id"),
    )
    return number_within_groups(messages, "thread_id", "first_k", "pos").select(
        "thread_id", "pos", "message_id", "role", "content", "request_id"
    )
