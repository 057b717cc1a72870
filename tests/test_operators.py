"""Operators checked against brute-force versions on small built inputs."""

import random

from pyspark.sql import functions as F

from threadscope.functions.timeparts import DAY_MS, HOUR_MS
from threadscope.operators import credits, ordered, threads, windows


def test_prefix_max_and_ordinal_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for scope in ("a", "b"):
        seqs = rnd.sample(range(1, 400), 150)
        for s in seqs:
            rows.append((scope, s, rnd.choice([None, rnd.randint(0, 1000)])))
    df = spark.createDataFrame(rows, "scope string, seq bigint, v bigint")
    got = ordered.prefix_max_before(df, ["scope"], "seq", F.col("v"), "m", block_size=16)
    got = ordered.ordinal(got, ["scope"], "seq", "pos", block_size=16)
    result = {(r["scope"], r["seq"]): (r["m"], r["pos"]) for r in got.collect()}
    for scope in ("a", "b"):
        mine = sorted((s, v) for sc, s, v in rows if sc == scope)
        best = None
        for i, (s, v) in enumerate(mine, start=1):
            assert result[(scope, s)] == (best, i)
            if v is not None:
                best = v if best is None else max(best, v)


def test_ordinal_moves_rows_once_and_in_order(spark):
    # Made-up rows: a long group, many short ones, repeated rows, and rows that lack their group or their place.
    rows = [("b", n) for n in range(5, 300, 3)] + [(f"c{n:02}", 7) for n in range(60)] + [("a", 1), ("a", 9), ("a", 9), (None, 3), ("a", None), (None, None)]
    got = ordered.ordinal(spark.createDataFrame(rows, "scope string, seq bigint"), ["scope"], "seq", "pos", block_size=16)
    assert got._jdf.queryExecution().executedPlan().toString().count("- Exchange") == 1
    found = [tuple(r) for r in got.collect()]
    known = sorted(r for r in rows if None not in r)
    assert found[:len(known)] == [(*r, i - [s for s, _ in known].index(r[0]) + 1) for i, r in enumerate(known)]
    assert len(found) == len(rows) and {r[2] for r in found[len(known):]} == {None}
    empty = ordered.ordinal(spark.createDataFrame([], "scope string, seq bigint"), ["scope"], "seq", "pos")
    assert empty.collect() == []


def test_rollup_equals_direct_sliding_windows(spark):
    rnd = random.Random(11)
    base = 1514764800000
    rows = [(base + rnd.randint(-3 * DAY_MS, 20 * DAY_MS), rnd.choice("xyz")) for _ in range(600)]
    df = spark.createDataFrame(rows, "ms bigint, k string").withColumn("ts", F.timestamp_millis("ms"))
    for size, slide, base_ms in ((24 * HOUR_MS, HOUR_MS, HOUR_MS), (7 * DAY_MS, DAY_MS, DAY_MS),
                                 (30 * DAY_MS, DAY_MS, DAY_MS)):
        hourly = windows.tumbling(df, "ts", base_ms, ["k"])
        rolled = windows.sliding_from_base(hourly, base_ms, size, slide, ["k"], ["n"])
        direct = (df.groupBy(F.window("ts", f"{size // 1000} seconds", f"{slide // 1000} seconds"), "k")
                  .count().select(F.unix_millis("window.start").alias("window_start"), "k",
                                  F.col("count").alias("n")))
        assert rolled.exceptAll(direct).count() == 0
        assert direct.exceptAll(rolled).count() == 0


def test_thread_roots_on_chains_loops_and_gaps(spark):
    # comment_id, in_reply_to
    links = [(1, 0), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5), (7, 6), (8, 7), (9, 8),
             (20, 21), (21, 20),   # a loop
             (30, 99),             # a missing parent
             (31, 30),             # below a missing parent
             (40, 40),             # a self-loop
             (2, 1)]               # a repeated record
    rows = [("f", i + 1, cid, parent) for i, (cid, parent) in enumerate(links)]
    typed = spark.createDataFrame(rows, "file_name string, line_no bigint, comment_id bigint, "
                                        "in_reply_to bigint")
    got = {r["line_no"]: (r["root_id"], r["hops"])
           for r in threads.resolve_roots(typed, ["file_name"]).collect()}
    for i in range(9):
        assert got[i + 1] == (1, i)
    assert got[10] == (None, None) and got[11] == (None, None)
    assert got[12] == (None, None) and got[13] == (None, None)
    assert got[14] == (None, None)
    assert got[15] == (1, 1)


def test_copies_of_a_comment_share_the_parent_of_the_latest(spark):
    # line_no, comment_id, in_reply_to
    rows = [(1, 1, 0), (2, 2, 0), (3, 5, 1), (4, 5, 2), (5, 6, 2), (6, 6, 1), (7, 7, 5), (8, 8, 0), (9, 8, 1), (10, 9, 1), (11, 9, 0)]
    typed = spark.createDataFrame([("f", *r, f"article-{r[0]}") for r in rows],
                                  "file_name string, line_no long, comment_id long, in_reply_to long, article_id string")
    roots = threads.resolve_roots(typed, ["file_name"])
    got = {r.line_no: (r.root_id, r.hops) for r in roots.collect()}
    assert got == {1: (1, 0), 2: (2, 0), 3: (2, 1), 4: (2, 1), 5: (1, 1), 6: (1, 1), 7: (2, 2), 8: (1, 1), 9: (1, 1), 10: (9, 0), 11: (9, 0)}
    sizes = {r.root_id: (r.article_id, r.comments, r.max_hops) for r in threads.thread_sizes(roots, typed, ["file_name"]).collect()}
    assert sizes == {1: ("article-1", 3, 1), 2: ("article-2", 3, 2), 9: ("article-11", 1, 0)}


def test_scale_conf_bounds():
    from threadscope.session import scale_conf
    small = scale_conf(10 * 1024 ** 2, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    huge = scale_conf(100 * 1024 ** 4, 8000)
    assert int(huge["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2) + 1
    assert huge["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 ** 2)


def test_outputs_never_overwrite(spark, scratch_dir):
    import os

    import pytest

    from threadscope.sources import outputs

    df = spark.range(5)
    folder = f"{scratch_dir}/batch"
    assert outputs.write_once(spark, df, folder) is True
    assert outputs.write_once(spark, spark.range(9), folder) is False
    assert spark.read.parquet(folder).count() == 5
    # a made-up half-committed folder: a data file without a success marker
    partial = f"{scratch_dir}/partial"
    os.makedirs(partial)
    with open(f"{partial}/part-0.parquet", "w") as fh:
        fh.write("x")
    with pytest.raises(FileExistsError):
        outputs.write_once(spark, df, partial)
    assert os.path.exists(f"{partial}/part-0.parquet")
    first = outputs.new_version(f"{scratch_dir}/report")
    df.write.parquet(first)
    second = outputs.new_version(f"{scratch_dir}/report")
    spark.range(3).write.parquet(second)
    assert outputs.read_latest(spark, f"{scratch_dir}/report").count() == 3
    assert spark.read.parquet(first).count() == 5


def test_reply_loops_of_any_length_have_no_root(spark):
    from threadscope.operators.threads import resolve_roots

    # loops of 3, 5 and 6 comments, one comment leading into each, and a chain of 5 replies
    links, start = {}, 100
    for size in (3, 5, 6):
        for i in range(size):
            links[start + i] = start + (i + 1) % size
        links[start + 50] = start
        start += 100
    links |= {1: 0, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 999}
    typed = spark.createDataFrame([("f", k, k, v) for k, v in links.items()],
                                  "file_name string, line_no long, comment_id long, in_reply_to long")
    got = {r.comment_id: (r.root_id, r.hops) for r in resolve_roots(typed, ["file_name"]).collect()}
    assert got == {k: (1, k - 1) if k <= 6 else (None, None) for k in links}


def test_numbers_and_messages_are_read_to_their_end(spark):
    from threadscope.functions.parse import strict_int
    from threadscope.sources.feed import reject_reason

    texts = spark.createDataFrame([("5",), ("5\n",), ("5\r\n",), ("-7",)], "t string")
    assert [r[0] for r in texts.select(strict_int("t")).collect()] == [5, None, None, -7]
    # made-up payloads with text after the object
    payloads = spark.createDataFrame([('{"commentID":1}',), ('{"commentID":1}] junk',), ('{"commentID":1}} junk',)], "payload string")
    assert [r[0] for r in payloads.select(reject_reason()).collect()] == [None, "invalid", "invalid"]


def test_fields_of_an_accepted_message_are_read_together(spark):
    from threadscope.sources import feed

    # made-up payloads: a usual one, an empty one, a number sent as text and one beyond its range
    sent = ['{"articleId":"a","commentID":3,"createDate":1500,"depth":1,"editorsSelection":true,"userID":-1}', "{}", '{"depth":"1"}', '{"depth":2147483648}']
    raw = spark.createDataFrame([(n, 0, p) for n, p in enumerate(sent)], "msg_offset long, topic_partition int, payload string")
    got = feed.accepted(raw)
    assert [(r.msg_offset, r.article_id, r.comment_id, r.created_at.microsecond, r.depth, r.editors_selection, r.user_id)
            for r in got.orderBy("msg_offset").collect()] == [(0, "a", 3, 500_000, 1, True, None), (1, None, 0, 0, 0, False, 0)]
    reads = [line for line in got._jdf.queryExecution().analyzed().toString().splitlines() if "inline(" in line]
    assert len(reads) == 1 and "variant_get" not in reads[0]


def test_replayed_batch_runs_again_but_is_written_once(spark, scratch_dir):
    from threadscope.streaming.common import batch_writer

    ran = spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            ran.add(1)
            yield row

    batch = spark.range(4).rdd.mapPartitions(counted).toDF("id long")
    write = batch_writer(f"{scratch_dir}/out")
    write(batch, 0)
    write(batch, 0)
    assert ran.value == 8
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 4


def test_each_reply_meets_one_copy_of_its_parent(spark):
    """1,000 copies of a comment with 1,000 replies between them: each reply credits the copy before it."""
    even, n = F.col("id") % 2 == 0, 2_000
    valid = spark.range(n).select(
        F.lit("f").alias("file_name"), F.col("id").alias("line_no"), F.timestamp_seconds("id").alias("created_at"),
        F.when(even, 7).otherwise(F.col("id") + 100).alias("comment_id"), F.col("id").alias("user_id"),
        F.when(even, 1).otherwise(2).alias("depth"), F.when(even, 0).otherwise(7).alias("in_reply_to"))
    found = credits.direct_credits(valid, ["file_name"], "line_no").select("line_no", "root_seq", "credited_user_id").collect()
    assert sorted(map(tuple, found)) == [(i, i - 1, i - 1) for i in range(1, n, 2)]
