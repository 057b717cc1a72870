"""The live jobs over a data folder, run to completion with the ``availableNow`` trigger.

Each function reads the topic dump ``comment_feed`` of a data folder as a
stream, runs the continuous job until every available message is processed,
and returns what the job wrote, read back as a table. Outputs and
checkpoints go to a fresh folder below ``spark.checkpoint.dir`` per run. A
production deployment calls the ``start_*`` functions of the other streaming
modules with a Kafka source (``common.kafka_feed``) and fixed folders instead,
and keeps them running with a processing-time trigger.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.functions.timeparts import DAY_MS, HOUR_MS
from threadscope.session import scratch_path
from threadscope.sources import feed, tables
from threadscope.streaming import activity, articles, clean_copy, common, influence, ingest, lateness, newcomers, report_lines


def _with_state_partitions(job):
    """Run a live job with one state partition per core (see ``common.state_partitions``)."""
    @functools.wraps(job)
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        with common.state_partitions(spark):
            return job(spark, data_dir)
    return run


def _feed_glob(data_dir: str) -> str:
    # A glob matches the dump whether it is one Parquet file or a folder.
    path = tables.table_path(data_dir, tables.FEED)
    return path[:-1] + "[" + path[-1] + "]"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.file_feed(spark, _feed_glob(data_dir))


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.accepted(_raw(spark, data_dir))


def _ingested(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """Decode the topic once into a typed table and return that table as a stream.

    Undecodable messages are skipped here; the ingest job proper
    (``feed_stream_ingest``) also keeps them in a quarantine table.
    """
    typed = f"{run}/typed"
    common.run_available(ingest.start_ingest(lambda: _raw(spark, data_dir), typed, None,
                                             f"{run}/checkpoints/ingest"))
    schema = spark.read.parquet(typed).schema
    return spark.readStream.schema(schema).parquet(typed)


@_with_state_partitions
def feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed comments appended continuously from the topic (read back after the run)."""
    run = scratch_path(spark, "feed-stream-ingest")
    common.run_available(ingest.start_ingest(lambda: _raw(spark, data_dir), f"{run}/typed",
                                             f"{run}/quarantine", f"{run}/checkpoints"))
    return ingest.read_typed(spark, f"{run}/typed")


@_with_state_partitions
def stream_article_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-hour comment counts per article from the topic."""
    run = scratch_path(spark, "stream-article-counts")
    q = articles.start_counts(_decoded(spark, data_dir), "1h", f"{run}/out", f"{run}/checkpoint")
    common.run_available([q])
    return common.read_batches(spark, f"{run}/out", articles.COUNT_SCHEMA)


def _top_articles(spark: SparkSession, data_dir: str, horizon: str) -> DataFrame:
    run = scratch_path(spark, f"stream-top-articles-{horizon}")
    q = articles.start_ranking(_decoded(spark, data_dir), horizon, f"{run}/out",
                               f"{run}/checkpoint")
    common.run_available([q])
    return common.read_batches(spark, f"{run}/out", articles.RANK_SCHEMA)


@_with_state_partitions
def stream_top_articles_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    return _top_articles(spark, data_dir, "1h")


@_with_state_partitions
def stream_top_articles_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    return _top_articles(spark, data_dir, "24h")


@_with_state_partitions
def stream_top_articles_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return _top_articles(spark, data_dir, "7d")


@_with_state_partitions
def article_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three article horizons from one read of the topic, tagged by horizon."""
    run = scratch_path(spark, "article-ranking-job")
    decoded = _ingested(spark, data_dir, run)
    qs = [articles.start_ranking(decoded, h, f"{run}/reports/{h}", f"{run}/checkpoints/{h}")
          for h in articles.HORIZONS]
    common.run_available(qs)
    parts = [common.read_batches(spark, f"{run}/reports/{h}", articles.RANK_SCHEMA)
             .select(F.lit(h).alias("horizon"), "*") for h in articles.HORIZONS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _slots(spark: SparkSession, data_dir: str, horizon: str) -> DataFrame:
    run = scratch_path(spark, f"stream-slots-{horizon}")
    q = activity.start_slots(_decoded(spark, data_dir), horizon, f"{run}/out", f"{run}/checkpoint")
    common.run_available([q])
    return common.read_batches(spark, f"{run}/out", activity.SLOT_SCHEMA)


@_with_state_partitions
def stream_slot_histogram_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slots(spark, data_dir, "1d")


@_with_state_partitions
def stream_slot_histogram_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slots(spark, data_dir, "7d")


@_with_state_partitions
def stream_slot_histogram_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slots(spark, data_dir, "30d")


@_with_state_partitions
def slot_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three activity horizons from one read of the topic, tagged by horizon."""
    run = scratch_path(spark, "slot-activity-job")
    decoded = _ingested(spark, data_dir, run)
    qs = [activity.start_slots(decoded, h, f"{run}/reports/{h}", f"{run}/checkpoints/{h}")
          for h in activity.HORIZONS]
    common.run_available(qs)
    parts = [common.read_batches(spark, f"{run}/reports/{h}", activity.SLOT_SCHEMA)
             .select(F.lit(h).alias("horizon"), "*") for h in activity.HORIZONS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


@_with_state_partitions
def stream_reply_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply credits computed continuously, one per credited reply.

    The crediting joins read the message stream several times, so they read
    the typed comment table the ingest job appends (each message decoded once)
    rather than decoding the topic once per join input.
    """
    run = scratch_path(spark, "stream-reply-credits")
    q = influence.start_credits(_ingested(spark, data_dir, run), f"{run}/out", f"{run}/checkpoint")
    common.run_available([q])
    return common.read_batches(spark, f"{run}/out", influence.CREDIT_SCHEMA)


def _user_rankings(spark: SparkSession, data_dir: str, periods: list[str]) -> DataFrame:
    run = scratch_path(spark, "stream-top-users")
    contrib = f"{run}/contributions"
    common.run_available([influence.start_contributions(
        _ingested(spark, data_dir, run), contrib, f"{run}/checkpoints/contributions")])
    stream = influence.contribution_stream(spark, contrib)
    qs = [influence.start_rankings(stream, p, f"{run}/reports/{p}", f"{run}/checkpoints/{p}")
          for p in periods]
    common.run_available(qs)
    parts = [common.read_batches(spark, f"{run}/reports/{p}", influence.RANK_SCHEMA)
             .select(F.lit(p).alias("horizon"), "*") for p in periods]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@_with_state_partitions
def stream_top_users_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_rankings(spark, data_dir, ["1d"]).drop("horizon")


@_with_state_partitions
def stream_top_users_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_rankings(spark, data_dir, ["7d"]).drop("horizon")


@_with_state_partitions
def stream_top_users_28d(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_rankings(spark, data_dir, ["28d"]).drop("horizon")


@_with_state_partitions
def user_influence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and 28-day top users from the topic, tagged by horizon."""
    return _user_rankings(spark, data_dir, ["1d", "7d", "28d"])


def _topic(spark: SparkSession, data_dir: str, run: str, table: str = tables.TOPIC_DUMP, batches: int = 6) -> DataFrame:
    """A topic dump (by default that of the partitioned topic) as a stream that takes a range of offsets per batch.

    A range is one file, of which few tasks read a part, so its messages are dealt over all cores to be decoded.
    """
    common.write_segments(tables.load(spark, data_dir, table), f"{run}/topic", batches)
    return common.file_feed(spark, f"{run}/topic", max_files_per_trigger=1).repartition(
        spark.sparkContext.defaultParallelism, "topic_partition", "msg_offset")


def _typed_topic(spark: SparkSession, data_dir: str, run: str, **topic) -> tuple[DataFrame, DataFrame]:
    """A topic dump decoded once by the ingest job: the typed table, and the same as a stream in offset order."""
    messages = _topic(spark, data_dir, run, **topic)
    common.run_available(ingest.start_ingest(lambda: messages, f"{run}/typed", None, f"{run}/checkpoints/ingest", in_order=True))
    typed = spark.read.parquet(f"{run}/typed")
    return typed, spark.readStream.schema(typed.schema).option("maxFilesPerTrigger", 1).parquet(f"{run}/typed")


@_with_state_partitions
def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that the live article and activity counts dropped as late, with the watermark they met.

    Both jobs run over the topic in 32 ranges of offsets, since a batch never drops what is late only within it
    or the batch before; what they dropped follows from the batches they report.
    """
    run = scratch_path(spark, "stream-late-rows")
    partitions = [r[0] for r in tables.raw_feed(spark, data_dir).select("topic_partition").distinct().collect()]
    messages, stream = _typed_topic(spark, data_dir, run, table=tables.FEED, batches=32)
    stream = lateness.watched(stream, partitions)
    jobs = {"article_counts": (articles.start_counts(stream, "1h", f"{run}/articles", f"{run}/checkpoints/articles"), HOUR_MS),
            "slot_histogram": (activity.start_slots(stream, "1d", f"{run}/slots", f"{run}/checkpoints/slots"), DAY_MS)}
    common.run_available([query for query, _ in jobs.values()])
    late = [lateness.late_messages(messages, lateness.reported_batches(spark, query), size).select(F.lit(job).alias("job"), "*")
            for job, (query, size) in jobs.items()]
    return late[0].unionByName(late[1])


@_with_state_partitions
def topic_clean_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic keyed by article, without undecodable and redelivered messages."""
    run = scratch_path(spark, "topic-clean-copy")
    common.run_available([clean_copy.start_clean_copy(_topic(spark, data_dir, run), f"{run}/copy", f"{run}/dead-letters",
                                                      f"{run}/checkpoint")])
    return common.read_batches(spark, f"{run}/copy", clean_copy.COPY_SCHEMA)


@_with_state_partitions
def live_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """A text line for every closed window of the article, activity and user reports."""
    run = scratch_path(spark, "live-report-lines")
    typed, stream = _typed_topic(spark, data_dir, run)
    partitions = [r[0] for r in typed.select("topic_partition").distinct().collect()]
    jobs = [(report_lines.article_report(), stream), (report_lines.slot_report(), stream),
            (report_lines.user_report(), influence.contribution_rows(stream))]
    common.run_available([report_lines.start_report_lines(rows, report, f"{run}/{report.name}", f"{run}/checkpoints/{report.name}", partitions)
                          for report, rows in jobs])
    return report_lines.read_lines(spark, *[f"{run}/{report.name}" for report, _ in jobs])


@_with_state_partitions
def newcomer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per user at the first direct comment, over all topic partitions."""
    run = scratch_path(spark, "newcomer-alerts")
    dump = tables.load(spark, data_dir, tables.TOPIC_DUMP)
    query = newcomers.start_newcomer_alerts(_topic(spark, data_dir, run), f"{run}/out", f"{run}/checkpoint",
                                            [r[0] for r in dump.select("topic_partition").distinct().collect()])
    common.run_available([query])
    end = dump.agg(F.unix_micros(F.max("published_at"))).first()[0]
    if end is not None:
        newcomers.caught_up(spark, f"{run}/out", query.lastProgress["batchId"], end + 1)
    return newcomers.read_alerts(spark, f"{run}/out")
