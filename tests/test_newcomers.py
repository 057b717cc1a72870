"""Newcomer alerts: one per user, for the message published first, however partitions are read."""

import json

import pytest
from pyspark.sql import functions as F

from threadscope.sources import feed, tables
from threadscope.streaming import common, live, newcomers
from tests.test_streaming import stop_after_first_batch


def expected_alerts(dump):
    usable = feed.accepted(dump, extra=["published_at"]).where("depth = 1 and user_id is not null and recommendations is not null")
    first = {}
    for r in sorted(usable.collect(), key=lambda r: (r.published_at, r.topic_partition, r.msg_offset)):
        first.setdefault(r.user_id, (r.user_id, r.topic_partition, r.msg_offset, r.comment_id, r.article_id, r.created_at))
    return sorted(first.values())


def test_alerts_of_a_topic(spark, medium_dir):
    got = sorted(map(tuple, live.newcomer_alerts(spark, medium_dir).collect()))
    assert got == expected_alerts(tables.load(spark, medium_dir, tables.TOPIC_DUMP)) and len(got) > 100


@pytest.mark.parametrize("order", [(0, 1, 0, 1), (0, 0, 1, 1), (1, 1, 0, 0)])
def test_reading_speed_and_stops_do_not_matter(spark, scratch_dir, order):
    # made-up messages: partition, offset, second of publication, user
    messages = [(0, 1, 10, 7), (0, 2, 20, 8), (0, 3, 40, 9), (0, 4, 60, 7), (1, 1, 5, 9), (1, 2, 10, 7), (1, 3, 15, 8), (1, 4, 70, 6)]
    payload = lambda user, n: json.dumps({"userID": user, "commentID": n, "depth": 1, "recommendations": 1})
    rows = {p: [m for m in messages if m[0] == p] for p in (0, 1)}
    stream = lambda: common.file_feed(spark, f"{scratch_dir}/in", max_files_per_trigger=1)
    start = lambda: newcomers.start_newcomer_alerts(stream(), f"{scratch_dir}/out", f"{scratch_dir}/c", [0, 1])
    for step, p in enumerate(order):
        part = [(o, p, 0, s, payload(user, 10 * p + o)) for _, o, s, user in rows[p][:2]]
        rows[p] = rows[p][2:]
        spark.createDataFrame(part, "msg_offset long, topic_partition int, msg_key long, s long, payload string").select(
            "msg_offset", "topic_partition", "msg_key", F.timestamp_seconds("s").alias("published_at"), "payload").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        if step != 1:
            stop_after_first_batch([start()])
    query = start()
    common.run_available([query])
    sent = {r.user_id: r.comment_id for r in newcomers.read_alerts(spark, f"{scratch_dir}/out").collect()}
    assert sent == {9: 11, 7: 1, 8: 13}
    newcomers.caught_up(spark, f"{scratch_dir}/out", 3, 71_000_000)
    got = [(r.user_id, r.comment_id) for r in newcomers.read_alerts(spark, f"{scratch_dir}/out").collect()]
    assert sorted(got) == [(6, 14), (7, 1), (8, 13), (9, 11)]
