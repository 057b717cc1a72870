"""Jobs over a topic with several partitions: clean copy and text reports of closed windows."""

import json

import pytest
from pyspark.sql import functions as F

from threadscope.plans import activity, articles, influence, reports
from threadscope.sources import feed, outputs, tables
from threadscope.streaming import clean_copy, common, live, report_lines
from tests.test_streaming import stop_after_first_batch


def topic(spark, dump, folder, segments=4):
    common.write_segments(dump, folder, segments)
    return lambda: common.file_feed(spark, folder, max_files_per_trigger=1)


def test_several_tasks_share_a_file_of_a_large_range(spark, scratch_dir):
    # Made-up payloads that hardly compress.
    payload = F.concat(*[F.sha2(F.concat("id", F.lit(f"-{i}")), 512) for i in range(10)])
    dump = spark.range(30_000).select(F.col("id").alias("msg_offset"), F.lit(0).alias("topic_partition"), F.col("id").alias("msg_key"),
                                      F.timestamp_seconds("id").alias("published_at"), payload.cast("string").alias("payload"))
    common.write_segments(dump, f"{scratch_dir}/topic", 1)
    read = spark.read.schema(common.FEED_SCHEMA).parquet(f"{scratch_dir}/topic")
    counts = [r["count"] for r in read.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(counts) == 30_000 and len(counts) > 1


def test_all_cores_decode_a_small_range(spark, small_dir, scratch_dir):
    tasks = []
    common.run_available([live._topic(spark, small_dir, scratch_dir, batches=1).writeStream.foreachBatch(
        lambda batch, n: tasks.append(batch.select(F.spark_partition_id()).distinct().count()))
        .option("checkpointLocation", f"{scratch_dir}/c").trigger(availableNow=True).start()])
    assert tasks and min(tasks) == spark.sparkContext.defaultParallelism


def test_late_rows_decode_the_topic_once(spark, small_dir, monkeypatch):
    decoded, accepted = [], feed.accepted
    monkeypatch.setattr(feed, "accepted", lambda raw, *args, **more: decoded.append(raw) or accepted(raw, *args, **more))
    live.stream_late_rows(spark, small_dir).collect()
    assert len(decoded) == 1 and decoded[0].isStreaming


def test_segments_hold_every_message_in_offset_order(spark, medium_dir, scratch_dir):
    dump = tables.load(spark, medium_dir, tables.TOPIC_DUMP)
    stream = topic(spark, dump, f"{scratch_dir}/topic", 5)
    batches = []
    common.run_available([stream().writeStream.foreachBatch(
        lambda batch, n: batches.append([(r.topic_partition, r.msg_offset) for r in batch.collect()]))
        .option("checkpointLocation", f"{scratch_dir}/c").trigger(availableNow=True).start()])
    assert len(batches) >= 5 and sum(map(len, batches)) == dump.count()
    last = {}
    for batch in batches:
        for partition in {p for p, _ in batch}:
            offsets = [o for p, o in batch if p == partition]
            assert min(offsets) > last.get(partition, -1)
            last[partition] = max(offsets)


def made_up_messages(spark):
    """Made-up messages: redeliveries near and far, equal text in two partitions, changes and broken payloads."""
    a, b = '{"articleId":"x","commentID":1}', '{"articleId":"x","commentID":1} '
    texts = {0: [a, a, b, '{"commentID":5}', "junk", "junk", a, '{"articleId":"y"}', b, a], 1: ["", a, "{}", '{"articleId":"y"}', "{}", a]}
    rows = [(10 + i, p, i, text) for p, found in texts.items() for i, text in enumerate(found)]
    return spark.createDataFrame(rows, "msg_offset long, topic_partition long, msg_key long, payload string").withColumn(
        "published_at", F.timestamp_seconds(F.lit(0)))


def test_clean_copy_reads_every_message_once(spark, scratch_dir):
    dump = made_up_messages(spark)
    stream = topic(spark, dump, f"{scratch_dir}/topic")().repartition(4, "topic_partition", "msg_offset")
    query = clean_copy.start_clean_copy(stream, *[f"{scratch_dir}/{name}" for name in ("copy", "dead", "checkpoint")])
    common.run_available([query])
    assert sum(batch["numInputRows"] for batch in query.recentProgress) == dump.count()


@pytest.mark.parametrize("made_up", [True, False])
def test_clean_copy_keeps_first_deliveries_across_restarts(spark, small_dir, scratch_dir, made_up):
    dump = made_up_messages(spark) if made_up else tables.load(spark, small_dir, tables.TOPIC_DUMP)
    stream = topic(spark, dump, f"{scratch_dir}/topic")
    paths = [f"{scratch_dir}/{name}" for name in ("copy", "dead", "checkpoint")]
    stop_after_first_batch([clean_copy.start_clean_copy(stream(), *paths)])
    common.run_available([clean_copy.start_clean_copy(stream(), *paths)])
    got = common.read_batches(spark, paths[0], clean_copy.COPY_SCHEMA)
    accepted = feed.accepted(dump, extra=["payload"]).groupBy("topic_partition", "payload").agg(
        F.min("msg_offset").alias("msg_offset"), F.min("article_id").alias("msg_key"))
    key = lambda r: (r.topic_partition, r.msg_offset, r.msg_key, r.payload)
    assert sorted(map(key, got.collect()), key=str) == sorted(map(key, accepted.collect()), key=str)
    dead = common.read_batches(spark, paths[1], clean_copy.REJECT_SCHEMA)
    assert dead.count() == feed.rejects(dump).count()
    again = topic(spark, got.withColumn("msg_key", F.lit(0)).withColumn("published_at", F.current_timestamp()), f"{scratch_dir}/again", 2)
    second = [f"{scratch_dir}/second-{name}" for name in ("copy", "dead", "checkpoint")]
    common.run_available([clean_copy.start_clean_copy(again(), *second)])
    assert common.read_batches(spark, second[0], clean_copy.COPY_SCHEMA).count() == got.count()


def batch_lines(accepted):
    """Lines of all windows, by report and horizon, computed from all messages at once."""
    scope, seq = ["topic_partition"], "msg_offset"
    valid = influence.valid_rows(accepted, scope, seq)
    daily = influence.daily_totals(influence.contributions(valid, influence.reply_credits(valid, scope, seq)))
    users = [influence.rank_users(influence.period_totals(daily, h, "2018-01-01")).withColumn("horizon", F.lit(h)) for h in influence.PERIOD_DAYS]
    parts = {"articles": reports.all_article_lines(accepted), "slots": reports.all_slot_lines(accepted),
             "users": reports.user_lines(users[0].unionByName(users[1]).unionByName(users[2]))}
    return {(name, r.horizon, r.window_start): r.line for name, rows in parts.items() for r in rows.collect()}


def sizes():
    hours = {("articles", h): size for h, (size, _, _) in articles.HORIZONS.items()}
    days = {("slots", h): d for h, d in activity.HORIZON_DAYS.items()} | {("users", h): d for h, d in influence.PERIOD_DAYS.items()}
    return hours | {k: d * 24 * 3600 * 1000 for k, d in days.items()}


def test_totals_are_merged_and_a_silent_partition_holds_windows_open(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(report_lines, "MERGE_AFTER", 2)
    hour = 3600 * 1000
    deliveries = [[(0, 1, 0), (1, 1, 0)], [(0, 2, 3)], [(0, 3, 30)], [(1, 2, 5)], [(1, 3, 29), (0, 4, 31)]]
    schema = "topic_partition int, msg_offset long, created_at timestamp, article_id string"
    for i, found in enumerate(deliveries):
        spark.createDataFrame([(p, o, h * hour, "a") for p, o, h in found], "topic_partition int, msg_offset long, ms long, article_id string").select(
            "topic_partition", "msg_offset", F.timestamp_millis("ms").alias("created_at"), "article_id").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch_dir}/in")
        common.run_available([report_lines.start_report_lines(stream, report_lines.article_report(), f"{scratch_dir}/out", f"{scratch_dir}/c", [0, 1])])
        lines = {r.line for r in report_lines.read_lines(spark, f"{scratch_dir}/out").where("horizon = '1h'").collect()}
        assert len(lines) == [0, 0, 0, 2, 3][i]
    assert lines == {"0,[(a,2)]", f"{3 * hour},[(a,1)]", f"{5 * hour},[(a,1)]"}
    assert len(json.loads(outputs.read_file(spark, f"{scratch_dir}/out/batches/000000004.json"))["totals"]) <= 2
