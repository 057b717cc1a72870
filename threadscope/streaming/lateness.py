"""Which messages a live windowed job dropped as late, from what the job itself reports.

The audited job's input is passed through :func:`watched`, so that Spark reports with every
micro-batch how far each topic partition was read, next to the watermark. A message's batch
follows from its offset, and the message was dropped if its window had ended by the watermark
that this batch applied to late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadscope.functions.timeparts import window_start_ms

READ_TO = "read_to"


def watched(decoded: DataFrame, partitions: list[int]) -> DataFrame:
    """A decoded stream that reports the last offset read of each of the topic's ``partitions``."""
    return decoded.observe(READ_TO, *[F.max(F.when(F.col("topic_partition") == p, F.col("msg_offset"))).alias(str(p))
                                      for p in partitions])


def reported_batches(spark: SparkSession, query: StreamingQuery) -> DataFrame:
    """What a :func:`watched` job read in each batch, and the watermark it applied to late rows.

    That is the watermark of the batch before: a batch first adds its rows to all windows still
    open, then closes windows by its own watermark. A query remembers the last
    ``spark.sql.streaming.numRecentProgressUpdates`` batches (100 by default), so a job that
    keeps running has to append this table to a stored one at least that often.
    """
    rows, applied = [], None
    for progress in query.recentProgress:
        read = progress["observedMetrics"].get(READ_TO)
        for partition, offset in (read.asDict() if read else {}).items():
            if offset is not None:
                rows.append((progress["batchId"], int(partition), offset, applied))
        applied = progress["eventTime"].get("watermark", applied)
    batches = spark.createDataFrame(rows, "batch_id long, topic_partition int, last_offset long, watermark string")
    return batches.withColumn("watermark", F.col("watermark").cast("timestamp"))


def late_messages(messages: DataFrame, batches: DataFrame, window_ms: int) -> DataFrame:
    """Those of ``messages`` that a job with first windows of ``window_ms`` dropped, with the watermark they met.

    ``batches`` comes from :func:`reported_batches` and has a row per batch and topic partition;
    they are gathered per partition, so that messages are joined by partition only and find their
    batch in a short sorted list.
    """
    ends = batches.groupBy("topic_partition").agg(F.sort_array(F.collect_list(F.struct("last_offset", "watermark"))).alias("_ends"))
    met = F.get(F.filter("_ends", lambda end: end["last_offset"] >= F.col("msg_offset")), F.lit(0))["watermark"]
    return (messages.join(ends, "topic_partition").withColumn("watermark", met)
            .where(window_start_ms("created_at", window_ms) + window_ms <= F.unix_millis("watermark"))
            .select("topic_partition", "msg_offset", "comment_id", "created_at", "watermark"))
