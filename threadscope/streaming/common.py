"""Shared pieces of the continuous jobs: sources, exactly-once batch outputs, runs.

Sources. In production the comment topic is read with the Kafka source
(:func:`kafka_feed`); a folder of message files (or a table dump) is read with
the file source (:func:`file_feed`). Both give the raw message layout
``topic_partition, msg_offset, msg_key, published_at, payload``.

Outputs. Reports that need analytic functions (rankings) are produced in
``foreachBatch``: each micro-batch writes ``<table>/batch_id=<n>`` once, and a
batch replayed after a failure finds its folder committed and writes nothing,
so no row is lost or repeated. Readers read ``<table>`` as one table.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from threadscope.sources import outputs

FEED_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_key", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


# Bytes of a row group in files that hold a whole range of a topic partition; tasks share such a file by row groups.
ROW_GROUP_BYTES = 8 << 20


def file_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw messages from Parquet message files (a folder or a glob pattern)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_segments(messages: DataFrame, path: str, segments: int = 6) -> None:
    """Write a topic dump as message files for :func:`file_feed`, oldest offsets first.

    Every partition's offsets are cut into ``segments`` ranges. The files of a
    range are written after those of earlier ranges, and each holds all of
    a partition's messages in the range. A file stream takes the oldest files
    first, so it reads every partition in offset order however few files it
    takes per trigger. More segments make smaller batches. Small row groups let
    several tasks decode one file.
    """
    spark = messages.sparkSession
    spans = messages.groupBy("topic_partition").agg(F.min("msg_offset").alias("_low"), F.max("msg_offset").alias("_high"))
    segment = F.floor((F.col("msg_offset") - F.col("_low")) * segments / (F.col("_high") - F.col("_low") + 1))
    staged = f"{path}-by-range"
    (messages.join(spans, "topic_partition")
     .select(*[F.col(f.name).cast(f.dataType) for f in FEED_SCHEMA], segment.cast("int").alias("segment"))
     .repartition("segment", "topic_partition").write.partitionBy("segment").parquet(staged))
    for n in range(segments):
        part = spark.read.schema(FEED_SCHEMA).option("basePath", staged)
        if path_exists(spark, f"{staged}/segment={n}"):
            part.parquet(f"{staged}/segment={n}").repartition("topic_partition").write.option(
                "parquet.block.size", ROW_GROUP_BYTES).mode("append").parquet(path)


def kafka_messages(records: DataFrame) -> DataFrame:
    """Raw messages from records in the layout of Spark's Kafka source; keys that are no number give NULL."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("key").cast("string").try_cast("bigint").alias("msg_key"),
        F.col("timestamp").alias("published_at"),
        F.col("value").cast("string").alias("payload"))


def kafka_feed(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", min_partitions: int | None = None,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Raw messages from a Kafka topic (needs the Spark Kafka connector).

    ``min_partitions`` splits busy topic partitions into more Spark tasks, so
    decoding is not limited to one core per topic partition;
    ``max_offsets_per_trigger`` bounds the size of a micro-batch.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return kafka_messages(reader.load())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    return outputs.exists(spark, path)


def require_fresh_output(spark: SparkSession, out_path: str, checkpoint_path: str) -> None:
    """Refuse to start a job whose output exists but whose checkpoint does not.

    A job resuming from its own checkpoint may append to its output; a new job
    must not write into an output left by another one.
    """
    if path_exists(spark, out_path) and not path_exists(spark, checkpoint_path):
        raise FileExistsError(f"report output {out_path} already exists")


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                 reuse: bool = False) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch once to ``path/batch_id=<n>``.

    A batch replayed after a failure finds its folder already committed (the
    content is the same, being computed from the same offsets). It is run but
    not written again: its stateful operators must still commit their state,
    and downstream readers of ``path`` never see a batch twice. A batch's
    folder appears as a whole, so a downstream stream reads all of it in one
    trigger. ``reuse``
    persists the micro-batch while ``transform`` reads it more than once, so
    the batch's stateful operators run once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/batch_id={batch_id}"
        if outputs.committed(batch.sparkSession, folder):
            batch.write.format("noop").mode("overwrite").save()
            return
        if reuse:
            batch = batch.persist()
        try:
            out = transform(batch) if transform else batch
            outputs.write_once(batch.sparkSession, out, folder)
        finally:
            if reuse:
                batch.unpersist()
    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches written by :func:`batch_writer` (empty when none were written)."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except Exception as exc:  # the folder does not exist until a batch has rows
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[f.name for f in schema.fields])


def start_console(df: DataFrame, trigger: dict | None = None, mode: str = "append",
                  checkpoint_path: str | None = None) -> StreamingQuery:
    """Print every micro-batch of a streaming report to the driver's console."""
    writer = df.writeStream.format("console").outputMode(mode).option("truncate", False)
    if checkpoint_path:
        writer = writer.option("checkpointLocation", checkpoint_path)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


@contextlib.contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Start streaming queries with ``partitions`` shuffle and state partitions.

    A streaming query fixes its number of state partitions when it first
    starts (it is kept in the checkpoint) and adaptive execution does not
    merge them, so the session default meant for batch shuffles can leave
    hundreds of near-empty state stores per operator. Queries started inside
    this block use ``partitions`` (default: the cluster's cores); the session
    setting is restored afterwards.
    """
    n = partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_available(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with the ``availableNow`` trigger to finish."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
