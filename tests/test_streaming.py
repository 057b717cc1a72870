"""Streaming jobs: restart without loss or duplicates, and lateness bounds.

The topic dump is split by offset into several files that a file stream
reads one per trigger, so micro-batches follow arrival order as a topic
consumer's would.
"""

import datetime as dt
import time

from pyspark.sql import functions as F

from threadscope.operators.lateness import late_flags
from threadscope.plans import articles
from threadscope.sources import feed, tables
from threadscope.streaming import articles as live_articles
from threadscope.streaming import common


def stop_after_first_batch(queries):
    """Stop running queries as soon as each has completed one micro-batch."""
    for q in queries:
        deadline = time.time() + 120
        while not q.recentProgress and q.isActive and time.time() < deadline:
            time.sleep(0.1)
        q.stop()


def split_feed(spark, data_dir, folder, parts=4):
    raw = tables.raw_feed(spark, data_dir)
    n = raw.count()
    step = n // parts + 1
    for i in range(parts):
        (raw.where((F.col("msg_offset") >= i * step) & (F.col("msg_offset") < (i + 1) * step))
         .coalesce(1).write.parquet(f"{folder}/part={i:03d}"))
    return raw


def test_hourly_counts_within_lateness_bounds(spark, small_dir, scratch_dir):
    raw = split_feed(spark, small_dir, f"{scratch_dir}/feed", parts=5)
    decoded = feed.accepted(common.file_feed(spark, f"{scratch_dir}/feed", max_files_per_trigger=1))
    q = live_articles.start_counts(decoded, "1h", f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    common.run_available([q])
    got = {(r["window_start"], r["article_id"]): r["n"]
           for r in spark.read.parquet(f"{scratch_dir}/out").collect()}
    batch = feed.accepted(raw)
    clock = batch.agg(F.max(F.unix_millis("created_at"))).first()[0]
    flagged = late_flags(batch, ["topic_partition"], "msg_offset", "created_at", 3600 * 1000)
    bounds = (articles.article_counts(flagged.withColumn("ok", ~F.col("late")), "1h"))
    hi = {(r["window_start"], r["article_id"]): r["n"] for r in bounds.collect()
          if r["window_start"] + 3600 * 1000 <= clock}
    lo_rows = articles.article_counts(flagged.where(~F.col("late")), "1h").collect()
    lo = {(r["window_start"], r["article_id"]): r["n"] for r in lo_rows}
    for key, n in got.items():
        assert lo.get(key, 0) <= n <= hi[key]
    for key, n in lo.items():
        if key in hi:
            assert key in got


def test_late_audit_accounts_for_every_dropped_message(spark, small_dir, scratch_dir):
    from threadscope.streaming import lateness
    raw = split_feed(spark, small_dir, f"{scratch_dir}/feed", parts=6)

    decoded = feed.accepted(common.file_feed(spark, f"{scratch_dir}/feed", max_files_per_trigger=1))
    counts = live_articles.start_counts(lateness.watched(decoded, [0]), "1h", f"{scratch_dir}/out", f"{scratch_dir}/c1")
    common.run_available([counts])
    batch = feed.accepted(raw)
    late = lateness.late_messages(batch, lateness.reported_batches(spark, counts), 3600 * 1000)
    clock = batch.agg(F.max(F.unix_millis("created_at"))).first()[0]
    closed = articles.article_counts(batch, "1h").where(F.col("window_start") + 3600 * 1000 <= clock)
    dropped = articles.article_counts(
        batch.join(late.select("topic_partition", "msg_offset"), ["topic_partition", "msg_offset"]), "1h")
    got = spark.read.parquet(f"{scratch_dir}/out")
    expected = (closed.join(dropped.withColumnRenamed("n", "d"), ["window_start", "article_id"], "left")
                .select("window_start", "article_id",
                        (F.col("n") - F.coalesce(F.col("d"), F.lit(0))).alias("n"))
                .where(F.col("n") > 0))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_only_messages_that_the_job_dropped_are_late(spark, scratch_dir):
    """Made-up messages, one per batch: a window that the batch before did not close still counts."""
    from threadscope.streaming import lateness
    schema = "topic_partition int, msg_offset long, comment_id long, article_id string, created_at timestamp"
    hours = [10, 1, 1, 12, 11, 11, 15]
    messages = [spark.createDataFrame([(i % 2, i, i, f"a{i}", dt.datetime(2018, 1, 1, hour, 5))], schema) for i, hour in enumerate(hours)]
    for one in messages:
        one.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        time.sleep(1.1)  # files are taken by their time of change, which may be in whole seconds
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in")
    query = live_articles.start_counts(lateness.watched(stream, [0, 1]), "1h", f"{scratch_dir}/out", f"{scratch_dir}/c")
    common.run_available([query])
    late = lateness.late_messages(spark.read.parquet(f"{scratch_dir}/in"), lateness.reported_batches(spark, query), 3600 * 1000)
    assert sorted(r.comment_id for r in late.collect()) == [2, 5]
    assert {r.article_id for r in spark.read.parquet(f"{scratch_dir}/out").collect()} == {"a0", "a1", "a3", "a4"}


def test_bounded_disorder_on_approval_time(spark, small_dir, scratch_dir):
    raw = tables.raw_feed(spark, small_dir)
    decoded = feed.accepted(common.file_feed(spark, small_dir + "/comment_feed.parque[t]"))
    q = live_articles.start_counts(decoded, "1h", f"{scratch_dir}/out", f"{scratch_dir}/ckpt",
                                   time_col="approved_at", delay="5 seconds")
    common.run_available([q])
    got = spark.read.parquet(f"{scratch_dir}/out")
    batch = feed.accepted(raw)
    clock = batch.agg(F.max(F.unix_millis("approved_at"))).first()[0] - 5000
    expected = (batch.groupBy((F.unix_millis("approved_at") - F.pmod(F.unix_millis("approved_at"),
                                                                      F.lit(3600 * 1000))).alias("window_start"),
                              "article_id").count().withColumnRenamed("count", "n")
                .where(F.col("window_start") + 3600 * 1000 <= clock))
    assert got.count() > 0
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_activity_output_is_never_shared(spark, small_dir, scratch_dir):
    import pytest
    from threadscope.streaming import activity
    decoded = feed.accepted(common.file_feed(spark, small_dir + "/comment_feed.parque[t]"))
    common.run_available([activity.start_slots(decoded, "1d", f"{scratch_dir}/out", f"{scratch_dir}/c1")])
    common.run_available([activity.start_slots(decoded, "1d", f"{scratch_dir}/out", f"{scratch_dir}/c1")])
    with pytest.raises(FileExistsError):
        activity.start_slots(decoded, "1d", f"{scratch_dir}/out", f"{scratch_dir}/other")
