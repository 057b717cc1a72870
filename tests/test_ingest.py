"""Typing of archive records and decoding of topic messages, edge cases and round trips."""

import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from threadscope.plans import ingest
from threadscope.sources import archive, feed, tables

BASE = {"approveDate": "1514765460", "articleId": "A", "articleWordCount": "800",
        "commentID": "101", "commentType": "comment", "createDate": "1514765400", "depth": "1",
        "editorsSelection": "True", "inReplyTo": "0", "parentUserDispalyName": "",
        "recommendations": "19", "sectionName": "World", "userDisplayName": "reader1",
        "userID": "1", "userLocation": "Springfield, IL"}


def raw_rows(spark, variants):
    rows = []
    for i, changes in enumerate(variants, start=1):
        rec = {**BASE, **changes}
        rows.append(tuple(["t.csv", i] + [rec[f] for f in archive.RAW_FIELDS]))
    schema = "file_name string, line_no bigint, " + ", ".join(f"{f} string" for f in archive.RAW_FIELDS)
    return spark.createDataFrame(rows, schema)


def test_tolerant_likes_and_user_ids(spark):
    dirty = ["", "abc", "5.0", " 5", "2147483648", "-1"]
    variants = [{"recommendations": d} for d in dirty] + [{"userID": d} for d in dirty]
    typed = archive.accepted(raw_rows(spark, variants)).orderBy("line_no").collect()
    assert len(typed) == 12
    assert all(r["recommendations"] is None for r in typed[:6])
    assert all(r["user_id"] is None for r in typed[6:])


def test_flag_parsing(spark):
    values = ["true", "True", "TRUE", "1", "yes", "", "false"]
    typed = archive.accepted(raw_rows(spark, [{"editorsSelection": v} for v in values]))
    got = [r["editors_selection"] for r in typed.orderBy("line_no").collect()]
    assert got == [True, True, True, False, False, False, False]


def test_rejects_name_first_bad_field(spark):
    variants = [{"depth": " 1"}, {"commentID": "1,250", "depth": "x"}, {"userLocation": None},
                {"approveDate": "2018-01-01"}, {"inReplyTo": "+0"}, {"createDate": "99999999999"}]
    raw = raw_rows(spark, variants)
    rej = {r["line_no"]: r["reason"] for r in archive.rejects(raw).collect()}
    assert rej == {1: "depth", 2: "commentID", 3: "short", 4: "approveDate", 6: "createDate"}
    ok = archive.accepted(raw).collect()
    assert [r["line_no"] for r in ok] == [5] and ok[0]["in_reply_to"] == 0
    line = [r["raw_line"] for r in archive.rejects(raw).collect() if r["line_no"] == 3][0]
    assert line.endswith(",1,") and line.count(",") >= 14


def test_every_record_accepted_or_rejected_once(spark, odd_dir):
    raw = tables.raw_archive(spark, odd_dir)
    acc = archive.accepted(raw).select("file_name", "line_no")
    rej = archive.rejects(raw).select("file_name", "line_no")
    assert acc.count() + rej.count() == raw.count()
    assert acc.join(rej, ["file_name", "line_no"]).count() == 0


def message_frame(spark, payloads):
    rows = [(i, 0, i, None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "msg_offset bigint, topic_partition int, msg_key bigint, "
                                       "published_at timestamp, payload string")


def test_message_decoding_rules(spark):
    good = json.dumps({"approveDate": 1514765460000, "articleId": "A", "articleWordCount": 800,
                       "commentID": 101, "commentType": "comment", "createDate": 1514765400000,
                       "depth": 1, "editorsSelection": True, "inReplyTo": 0,
                       "parentUserDispalyName": "", "recommendations": -1, "sectionName": "World",
                       "userDisplayName": "réader", "userID": 1, "userLocation": None})
    payloads = [good, good[:40], "", "null", "{}", '{"replyCount": 3}', '{"depth": "1"}',
                '{"depth": 3000000000}', '{"articleId": 5}', '{"depth": 1.5}', "\x00\x01",
                '{"depth": 1} trailing']
    raw = message_frame(spark, payloads)
    reasons = {r["msg_offset"]: r["reason"] for r in feed.rejects(raw).collect()}
    assert reasons == {1: "invalid", 2: "invalid", 3: "invalid", 5: "unknown_field", 6: "invalid",
                       7: "invalid", 8: "invalid", 9: "invalid", 10: "invalid", 11: "invalid"}
    rows = {r["msg_offset"]: r for r in feed.accepted(raw).collect()}
    assert set(rows) == {0, 4}
    assert rows[0]["recommendations"] is None and rows[0]["user_name"] == "réader"
    assert rows[0]["user_location"] is None and rows[0]["editors_selection"] is True
    empty = rows[4]
    assert empty["comment_id"] == 0 and empty["depth"] == 0 and empty["article_id"] is None
    assert empty["editors_selection"] is False and empty["recommendations"] == 0


def test_publish_then_decode_round_trip(spark, odd_dir):
    typed = tables.typed_archive(spark, odd_dir)
    messages = ingest.publish_messages(typed)
    raw = messages.select(F.col("line_no").alias("msg_offset"), F.lit(0).alias("topic_partition"),
                          "msg_key", F.lit(None).cast("timestamp").alias("published_at"), "payload")
    decoded = feed.accepted(raw).drop("topic_partition").withColumnRenamed("msg_offset", "line_no")
    assert feed.rejects(raw).count() == 0
    cols = [c for c in typed.columns if c != "file_name"]
    assert decoded.select(*cols).exceptAll(typed.select(*cols)).count() == 0
    assert typed.select(*cols).exceptAll(decoded.select(*cols)).count() == 0


def test_publish_keys_follow_file_order(spark, small_dir):
    msgs = ingest.archive_publish(spark, small_dir).orderBy("file_name", "line_no").collect()
    keys = [r["msg_key"] for r in msgs]
    assert keys[:3] == [0, 0, 1] and keys == [max(i - 2, 0) for i in range(1, len(keys) + 1)]


def test_csv_files_read_back_equal(spark, odd_dir, scratch_dir):
    # a CSV record can only miss trailing fields, so rows with inner NULLs cannot round-trip
    complete = F.lit(True)
    for f in archive.RAW_FIELDS:
        complete = complete & F.col(f).isNotNull()
    raw = tables.raw_archive(spark, odd_dir).where(complete)
    path = f"{scratch_dir}/csv"
    archive.write_csv_files(raw.orderBy("line_no").coalesce(1), path)
    back = archive.read_csv_files(spark, path, header=False)
    position = F.row_number().over(Window.orderBy("line_no")).cast("bigint")
    a = raw.select(*archive.RAW_FIELDS, position.alias("line_no"))
    b = back.select(*archive.RAW_FIELDS, "line_no")
    assert back.count() == raw.count()
    assert a.exceptAll(b).count() == 0


def test_short_csv_records_stay_short(spark, scratch_dir):
    n = len(archive.RAW_FIELDS)
    rows = [tuple("a" * n), ("a", None, 'b "c",\n') + (None,) * (n - 3)]
    raw = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in archive.RAW_FIELDS))
    archive.write_csv_files(raw.coalesce(1), f"{scratch_dir}/csv")
    back = archive.read_csv_files(spark, f"{scratch_dir}/csv", header=False).orderBy("line_no")
    assert [tuple(r) for r in back.select(*archive.RAW_FIELDS).collect()] == [rows[0], ("a", "") + rows[1][2:]]


def test_latest_state_merge_is_idempotent(spark, small_dir):
    decoded = feed.accepted(tables.raw_feed(spark, small_dir), extra=["published_at"])
    once = ingest.merge_latest(None, decoded)
    twice = ingest.merge_latest(once, decoded)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == decoded.select("comment_id").distinct().count()


def test_csv_line_numbers_across_splits(spark, medium_dir, scratch_dir):
    complete = F.lit(True)
    for f in archive.RAW_FIELDS:
        complete = complete & F.col(f).isNotNull() & ~F.col(f).contains("\n") & ~F.col(f).contains("\r")
    raw = tables.raw_archive(spark, medium_dir).where(complete)
    path = f"{scratch_dir}/csv"
    archive.write_csv_files(raw.orderBy("line_no").coalesce(1), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        back = archive.read_csv_files(spark, path, multi_line=False, header=False)
        assert back.rdd.getNumPartitions() > 1
        position = F.row_number().over(Window.orderBy("line_no")).cast("bigint")
        a = raw.select(*archive.RAW_FIELDS, position.alias("line_no"))
        b = back.select(*archive.RAW_FIELDS, "line_no")
        assert back.count() == raw.count()
        assert a.exceptAll(b).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_latest_state_job_reruns_to_the_same_rows(spark, small_dir, scratch_dir):
    from threadscope.sources import outputs
    raw = tables.raw_feed(spark, small_dir)
    first_half = raw.where(F.col("msg_offset") < 200)
    ingest.run_latest_state(spark, first_half, f"{scratch_dir}/state")
    ingest.run_latest_state(spark, raw, f"{scratch_dir}/state")
    once = outputs.read_latest(spark, f"{scratch_dir}/state")
    ingest.run_latest_state(spark, raw, f"{scratch_dir}/state")
    again = outputs.read_latest(spark, f"{scratch_dir}/state")
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0
    expected = ingest.comment_latest_state(spark, small_dir)
    assert once.drop("published_at").exceptAll(expected).count() == 0
    assert once.count() == expected.count()


def test_strict_int_matches_a_plain_definition(spark):
    import random
    import re

    from threadscope.functions.parse import strict_int

    rnd = random.Random(5)
    alphabet = " +-0123456789.ae"
    texts = ["", "0", "-0", "+7", "2147483647", "-2147483648", "2147483648", "-2147483649",
             "00012", " 1", "1 ", "1.0", "1e3", "--1", "+-1", "٣", "１２"]
    texts += ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 12))) for _ in range(2000)]

    def expected(t):
        if not re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII):
            return None
        v = int(t)
        return v if -2 ** 31 <= v < 2 ** 31 else None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", strict_int("t").alias("v")).collect()}
    assert all(got[t] == expected(t) for t in texts)


def test_decoder_matches_a_plain_json_reading(spark, small_dir):
    import json
    import random

    from threadscope.sources.archive import RAW_FIELDS
    from threadscope.sources.feed import BOOL_FIELDS, INT_FIELDS, TEXT_FIELDS

    rnd = random.Random(9)
    base = [r["payload"] for r in tables.raw_feed(spark, small_dir).limit(150).collect()]
    payloads = []
    for p in base:
        payloads.append(p)
        try:
            obj = json.loads(p)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        field = rnd.choice(RAW_FIELDS)
        mutation = rnd.choice(["string", "float", "big", "null", "drop", "extra", "truncate",
                               "trail", "bool"])
        m = dict(obj)
        if mutation == "string":
            m[field] = str(m.get(field))
        elif mutation == "float":
            m[field] = 1.5
        elif mutation == "big":
            m[field] = 2 ** 40
        elif mutation == "null":
            m[field] = None
        elif mutation == "drop":
            m.pop(field, None)
        elif mutation == "extra":
            m["extra" + field] = 1
        elif mutation == "bool":
            m[field] = True
        text = json.dumps(m)
        if mutation == "truncate":
            text = text[:rnd.randint(1, len(text) - 1)]
        elif mutation == "trail":
            text = text + " x"
        payloads.append(text)

    def unique_keys(pairs):
        if len({k for k, _ in pairs}) != len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def reason(text):
        try:
            obj = json.loads(text, object_pairs_hook=unique_keys)
        except ValueError:
            return "invalid"
        if not isinstance(obj, dict):
            return "invalid"
        for k, v in obj.items():
            if k not in RAW_FIELDS or v is None:
                continue
            if k in TEXT_FIELDS and not isinstance(v, str):
                return "invalid"
            if k in BOOL_FIELDS and not isinstance(v, bool):
                return "invalid"
            if k not in TEXT_FIELDS and k not in BOOL_FIELDS:
                if isinstance(v, bool) or not isinstance(v, int):
                    return "invalid"
                if k in INT_FIELDS and not -2 ** 31 <= v < 2 ** 31:
                    return "invalid"
                if not -2 ** 63 <= v < 2 ** 63:
                    return "invalid"
        if any(k not in RAW_FIELDS for k in obj):
            return "unknown_field"
        return None

    # messages made up for the test from real payloads with one field changed
    raw = spark.createDataFrame([(i, 0, i, None, p) for i, p in enumerate(payloads)],
                                "msg_offset bigint, topic_partition int, msg_key bigint, "
                                "published_at timestamp, payload string")
    got = {r["msg_offset"]: r["reason"] for r in feed.rejects(raw).collect()}
    for i, p in enumerate(payloads):
        assert got.get(i) == reason(p), p
    accepted = {r["msg_offset"]: r for r in feed.accepted(raw).collect()}
    for i, p in enumerate(payloads):
        if reason(p) is None:
            obj = json.loads(p)
            row = accepted[i]
            assert row["article_id"] == obj.get("articleId")
            assert row["comment_id"] == (obj.get("commentID") or 0)
            likes = obj.get("recommendations") or 0
            assert row["recommendations"] == (None if likes == -1 else likes)
