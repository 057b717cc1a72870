"""Alerts for users who post their first direct comment.

Partitions of the topic are read at different speeds, so the first message met
need not be the first one published. The stream keeps every user's earliest
message for good. An alert waits until all partitions have been read beyond
its publication time; no earlier message can then turn up, and the alert is
never withdrawn. Those still waiting are stored with each batch.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from threadscope.sources import feed, outputs
from threadscope.streaming.common import read_batches

ALERT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("topic_partition", T.LongType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("comment_id", T.LongType()),
    T.StructField("article_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])
_FIRST = "struct(published_at, topic_partition, msg_offset, comment_id, article_id, created_at)"


def first_comments(raw: DataFrame) -> DataFrame:
    """Streaming earliest usable direct comment of every user that a batch has one of."""
    usable = feed.accepted(raw, extra=["published_at"]).where("depth = 1 and user_id is not null and recommendations is not null")
    return usable.groupBy("user_id").agg(F.min(F.expr(_FIRST)).alias("first"))


def _state(spark: SparkSession, path: str, batch_id: int) -> dict:
    """Clocks (microseconds) and the time up to which alerts were sent, after a batch."""
    for name in (f"{batch_id:09d}-caught-up", f"{batch_id:09d}"):
        text = outputs.read_file(spark, f"{path}/batches/{name}.json")
        if text is not None:
            return json.loads(text)
    return {"clocks": {}, "sent": None}


def _send(waiting: DataFrame, sent: int | None, until: int | None, folder: str) -> None:
    """Write alerts for the messages published from ``sent`` on and before ``until``."""
    at = F.unix_micros("first.published_at")
    due = waiting.where((at < until) & (at >= sent if sent is not None else F.lit(True))) if until is not None else waiting.limit(0)
    outputs.write_once(waiting.sparkSession, due.select(
        "user_id", *[F.col(f"first.{f.name}").cast(f.dataType).alias(f.name) for f in ALERT_SCHEMA.fields[1:]]), folder)


def start_newcomer_alerts(raw: DataFrame, path: str, checkpoint_path: str, partitions: Sequence[int],
                          trigger: dict | None = None) -> StreamingQuery:
    """Append one alert per newcomer to ``path/alerts``.

    ``raw`` must deliver each partition in offset order. ``partitions`` are
    those to wait for. When the topic has been read to its end, ``caught_up``
    sends what is still waiting.
    """
    none = F.lit(None)
    firsts = first_comments(raw).select("user_id", "first", none.cast("int").alias("topic_partition"), none.cast("timestamp").alias("published_at"))
    clock = raw.select(none.cast("long").alias("user_id"), none.cast(firsts.schema["first"].dataType).alias("first"), "topic_partition", "published_at")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            before = _state(spark, path, batch_id - 1)
            clocks = dict(before["clocks"])
            for r in batch.where("first is null").groupBy("topic_partition").agg(F.unix_micros(F.max("published_at")).alias("at")).collect():
                clocks[str(r.topic_partition)] = max(r["at"], clocks.get(str(r.topic_partition), r["at"]))
            known = [clocks.get(str(p)) for p in partitions]
            until = before["sent"] if not known or None in known else max(min(known), before["sent"] or min(known))
            found = batch.where("first is not null").select("user_id", "first")
            if batch_id:
                found = found.unionByName(read_batches(spark, f"{path}/waiting/batch_id={batch_id - 1}", found.schema))
            waiting = found.groupBy("user_id").agg(F.min("first").alias("first"))
            _send(waiting, before["sent"], until, f"{path}/alerts/batch_id={batch_id}")
            later = F.unix_micros("first.published_at") >= until if until is not None else F.lit(True)
            outputs.write_once(spark, waiting.where(later), f"{path}/waiting/batch_id={batch_id}")
            outputs.put_file(spark, f"{path}/batches/{batch_id:09d}.json", json.dumps({"clocks": clocks, "sent": until}))
            batch.write.format("noop").mode("overwrite").save()     # a replayed batch must commit its state too
        finally:
            batch.unpersist()

    return (firsts.unionByName(clock).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
            .outputMode("update").trigger(**(trigger or {"availableNow": True})).start())


def caught_up(spark: SparkSession, path: str, batch_id: int, until: int) -> None:
    """Send the alerts still waiting after a batch, once all messages published before ``until`` (microseconds) were read.

    Call it while the job is stopped; the next batch goes on from there.
    """
    before = _state(spark, path, batch_id)
    schema = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("first", T.StructType(
        [T.StructField("published_at", T.TimestampType()), T.StructField("topic_partition", T.IntegerType()), *ALERT_SCHEMA.fields[2:]]))])
    _send(read_batches(spark, f"{path}/waiting/batch_id={batch_id}", schema), before["sent"], until, f"{path}/alerts/batch_id={batch_id}.5")
    outputs.put_file(spark, f"{path}/batches/{batch_id:09d}-caught-up.json", json.dumps({"clocks": before["clocks"], "sent": until}))


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts sent so far."""
    return read_batches(spark, f"{path}/alerts", ALERT_SCHEMA)
