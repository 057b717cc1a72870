"""Ingestion reports: typed archive, decoded feed, quarantines, publishing, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.operators import ordered
from threadscope.session import scratch_path
from threadscope.sources import archive, feed, outputs, tables
from threadscope.sources.archive import TYPED_COLUMNS


def publish_messages(typed: DataFrame) -> DataFrame:
    """Topic messages for typed archive rows, in file order.

    ``msg_key`` is the producer's running counter: 0 for the first two
    records of a file, then one more per record (0, 0, 1, 2, ...).
    """
    numbered = ordered.ordinal(typed, ["file_name"], "line_no", "_pos")
    return numbered.select(
        "file_name", "line_no",
        F.greatest(F.col("_pos") - 2, F.lit(0)).cast("bigint").alias("msg_key"),
        feed.encode(numbered).alias("payload"))


def write_messages(messages: DataFrame, path: str) -> None:
    """Write the messages of :func:`publish_messages` as JSON lines to a new message folder, in their order."""
    messages.write.mode("errorifexists").json(path)


def send_to_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish messages to a Kafka topic (needs the Spark Kafka connector).

    Keys are the running counter as text; messages of a file keep their order
    within a task because rows are sorted before the write.
    """
    (messages.repartitionByRange("file_name", "line_no")
     .sortWithinPartitions("file_name", "line_no")
     .select(F.col("msg_key").cast("string").alias("key"), F.col("payload").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
     .save())


def latest_versions(decoded: DataFrame) -> DataFrame:
    """One row per comment id: the version delivered last.

    Delivery order is (published_at, topic_partition, msg_offset). The choice
    is a ``max_by`` aggregate, partially aggregated before the shuffle, so a
    very common id (such as 0 from messages lacking it) costs no more than
    any other.
    """
    order = F.struct("published_at", "topic_partition", "msg_offset")
    value_cols = ["topic_partition", "msg_offset"] + [c for c in TYPED_COLUMNS if c != "comment_id"]
    latest = (decoded.groupBy("comment_id")
              .agg(F.max_by(F.struct("published_at", *value_cols), order).alias("v")))
    return latest.select("comment_id", *[F.col(f"v.{c}").alias(c) for c in value_cols])


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert decoded messages into a latest-state table.

    ``current`` is the previous state (with ``published_at``) or None. Merging
    the same messages again leaves the state unchanged.
    """
    cols = ["comment_id", "published_at", "topic_partition", "msg_offset"] + \
        [c for c in TYPED_COLUMNS if c != "comment_id"]
    both = updates.select(*cols) if current is None else \
        current.select(*cols).unionByName(updates.select(*cols))
    order = F.struct("published_at", "topic_partition", "msg_offset")
    rest = [c for c in cols if c != "comment_id"]
    latest = both.groupBy("comment_id").agg(F.max_by(F.struct(*rest), order).alias("v"))
    return latest.select("comment_id", *[F.col(f"v.{c}").alias(c) for c in rest])


def run_latest_state(spark: SparkSession, raw_messages: DataFrame, state_path: str) -> str:
    """Merge a batch of topic messages into the latest-state table at ``state_path``.

    The current state is the newest version below ``state_path`` (none on the
    first run); the merged state is written as a new version, so a merge that
    fails half-way leaves the current state untouched, and merging the same
    messages again yields the same rows. Returns the folder written.
    """
    decoded = feed.accepted(raw_messages, extra=["published_at"])
    current = None
    if outputs.exists(spark, state_path):
        try:
            current = outputs.read_latest(spark, state_path)
        except FileNotFoundError:
            current = None
    merged = merge_latest(current, decoded)
    folder = outputs.new_version(state_path)
    merged.write.mode("errorifexists").parquet(folder)
    return folder


def duplicates(typed: DataFrame) -> DataFrame:
    """Comment ids held by several archive records: copies, versions and files.

    Ids are counted first (a shuffle of ids only); only rows of repeated ids
    then travel with their full content to be compared.
    """
    repeated = (typed.groupBy("comment_id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= 2).select("comment_id"))
    candidates = typed.join(repeated, "comment_id", "left_semi")
    content = F.struct(*[F.col(c) for c in TYPED_COLUMNS])
    per_version = (candidates.groupBy("comment_id", content.alias("content"), "file_name")
                   .agg(F.count(F.lit(1)).alias("rows")))
    return (per_version.groupBy("comment_id")
            .agg(F.sum("rows").alias("copies"),
                 F.count_distinct("content").alias("versions"),
                 F.count_distinct("file_name").alias("files"))
            .where(F.col("copies") >= 2))


def run_feed_decode(raw: DataFrame, table_path: str) -> DataFrame:
    """Write a new version of the decoded topic and return it.

    The topic is read and decoded once: accepted messages (typed) and rejected ones (with the
    reason and the payload as sent) are two partitions, by ``outcome``, of one table.
    """
    folder, decoded = outputs.new_version(table_path), feed.messages(raw)
    decoded.write.mode("errorifexists").partitionBy("outcome").parquet(folder)
    return raw.sparkSession.read.schema(decoded.schema).parquet(folder)


# ---- entry points reading a data folder -------------------------------------------

def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed comments of the CSV archive; untypeable records are quarantined."""
    path = scratch_path(spark, "archive-ingest")
    archive.ingest(spark, tables.raw_archive(spark, data_dir), path)
    return archive.read_typed(spark, path).drop("created_date")


def archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive records that cannot be typed, with the reason."""
    return archive.rejects(tables.raw_archive(spark, data_dir))


def feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed comments decoded from the topic messages."""
    messages = run_feed_decode(tables.raw_feed(spark, data_dir), scratch_path(spark, "feed-decode"))
    return messages.where("outcome = 'accepted'").drop("reason", "payload", "outcome")


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages that cannot be decoded, with the reason."""
    return feed.rejects(tables.raw_feed(spark, data_dir))


def archive_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed archive rows encoded as topic messages keyed by the running counter."""
    messages = publish_messages(tables.typed_archive(spark, data_dir))
    folder = f"{scratch_path(spark, 'archive-publish')}/messages"
    write_messages(messages, folder)
    return spark.read.schema(messages.schema).json(folder)


def comment_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per comment id from the topic, the last delivery winning."""
    folder = run_latest_state(spark, tables.raw_feed(spark, data_dir), f"{scratch_path(spark, 'latest-state')}/state")
    return spark.read.parquet(folder).drop("published_at")


def duplicate_comment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment ids that occur in more than one archive record."""
    return duplicates(tables.typed_archive(spark, data_dir))
