"""Copying the comment topic without undecodable and redelivered messages.

A message counts as redelivered if an earlier one of its topic partition has
exactly the same payload, however long ago. The stream keeps, for good, the
digest of every payload with its smallest offset and the batch that met it
first. A batch copies only the messages that it was the first to meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from threadscope.sources import feed, outputs

KEYS = ["topic_partition", "msg_offset"]

COPY_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.LongType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])
REJECT_SCHEMA = T.StructType([*COPY_SCHEMA.fields[:2], T.StructField("reason", T.StringType()), COPY_SCHEMA.fields[3]])


def first_deliveries(raw: DataFrame) -> DataFrame:
    """Streaming keys of the messages whose payload is new to their partition.

    Spark's current timestamp is one value per micro-batch, which a replayed
    batch gets again, so it tells payloads that are new in this batch from
    those that an earlier one has met.
    """
    met = raw.select("topic_partition", F.sha2("payload", 256).alias("digest"), "msg_offset", F.current_timestamp().alias("batch"))
    seen = met.groupBy("topic_partition", "digest").agg(F.min(F.struct("msg_offset", "batch")).alias("first"))
    return seen.where(F.col("first.batch") == F.current_timestamp()).select("topic_partition", F.col("first.msg_offset").alias("msg_offset"))


def start_clean_copy(raw: DataFrame, copy_path: str, dead_letter_path: str, checkpoint_path: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Copy accepted messages, keyed by article, to one message folder and rejected ones to another.

    ``raw`` must deliver each partition in offset order. Every message of an
    article is in one file of a batch, in offset order. Both folders gain
    ``batch_id=<n>`` once per batch, also if the batch is replayed.
    """
    keys = [F.col(k).cast("long").alias(k) for k in KEYS]
    messages = feed.classify(raw).select(*keys, "reason", feed.text_field("articleId").alias("msg_key"), "payload", F.lit(False).alias("first"))
    firsts = first_deliveries(raw).select(*keys, F.lit(True).alias("first"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        decoded = batch.where(~F.col("first"))
        try:
            kept = decoded.where("reason is null").join(batch.where("first").select(*KEYS), KEYS, "left_semi").select(*COPY_SCHEMA.names)
            outputs.write_once(spark, kept.repartition("msg_key").sortWithinPartitions("msg_key", *KEYS), f"{copy_path}/batch_id={batch_id}")
            outputs.write_once(spark, decoded.where("reason is not null").select(*REJECT_SCHEMA.names), f"{dead_letter_path}/batch_id={batch_id}")
            batch.write.format("noop").mode("overwrite").save()
        finally:
            batch.unpersist()

    # With the first deliveries on the left, both sides plan the same read of `raw`, and Spark reads and shuffles a repartitioned topic once.
    return (firsts.unionByName(messages, allowMissingColumns=True).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
            .outputMode("update").trigger(**(trigger or {"availableNow": True})).start())
