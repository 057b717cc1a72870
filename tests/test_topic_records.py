import datetime as dt

from threadscope.streaming import common


def test_topic_records_become_messages(spark):
    at = dt.datetime(2018, 1, 2, 3, 4, 5)
    records = spark.createDataFrame(
        [(b"7", b'{"commentID":1}', "comments", 3, 40, at, 0), (b"abc", "é".encode(), "comments", 0, 1, at, 0),
         (None, None, "comments", 0, 2, at, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    messages = common.kafka_messages(records)
    assert [(f.name, f.dataType) for f in messages.schema] == [(f.name, f.dataType) for f in common.FEED_SCHEMA]
    assert [tuple(r) for r in messages.collect()] == [
        (40, 3, 7, at, '{"commentID":1}'), (1, 0, None, at, "é"), (2, 0, None, at, None)]


def test_console_takes_every_row_once(spark, small_dir, scratch_dir):
    feed = common.file_feed(spark, f"{small_dir}/comment_feed*.parquet").where("msg_offset < 3").select("msg_offset", "msg_key")

    def printed():
        query = common.start_console(feed, checkpoint_path=f"{scratch_dir}/console")
        common.run_available([query])
        assert all("ConsoleTable" in p.sink.description for p in query.recentProgress)
        return sum(p.sink.numOutputRows for p in query.recentProgress if p.sink.numOutputRows > 0)

    assert printed() == 3
    assert printed() == 0
