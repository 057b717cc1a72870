"""A hand-built 15-row thread with known results for all three reports.

It covers the truncated pick bonus, likes on a reply, a repeat author, rows
with unusable likes or author, window edges, a nested self-reply, a reply to
a dropped parent, next-day replies, depth 4 and a reply that precedes its
parent. Only replies 3, 6, 11 and 12 are credited.
"""

import datetime as dt

import pytest

from threadscope.plans import activity, articles, influence
from threadscope.sources.archive import TYPED_SCHEMA

ROWS = [
    # seq, created_at, article, comment, depth, in_reply_to, user, likes, picked, type
    (1, "2018-01-01 00:10:00", "A", 101, 1, 0, 1, 19, True, "comment"),
    (2, "2018-01-01 00:20:00", "B", 102, 1, 0, 2, 50, False, "comment"),
    (3, "2018-01-01 00:30:00", "A", 103, 2, 101, 3, 99, True, "reply"),
    (4, "2018-01-01 00:40:00", "D", 104, 1, 0, 1, 10, False, "comment"),
    (5, "2018-01-01 00:59:59", "C", 105, 1, 0, None, 7, False, "comment"),
    (6, "2018-01-01 01:00:00", "A", 106, 3, 103, 1, 0, False, "reply"),
    (7, "2018-01-01 01:30:00", "C", 107, 2, 105, 3, 0, False, "reply"),
    (8, "2018-01-01 23:59:59", "B", 108, 1, 0, 4, None, True, "comment"),
    (9, "2018-01-02 00:00:00", "B", 109, 1, 0, 5, 9, True, "comment"),
    (10, "2018-01-02 02:00:00", "B", 110, 1, 0, 2, 40, False, "comment"),
    (11, "2018-01-02 02:10:00", "B", 111, 2, 102, 3, 0, False, "reply"),
    (12, "2018-01-02 02:20:00", "B", 112, 3, 111, 4, 0, False, "reply"),
    (13, "2018-01-02 02:30:00", "B", 113, 4, 112, 4, 0, False, "reply"),
    (14, "2018-01-02 02:40:00", "A", 114, 2, 115, 4, 0, False, "reply"),
    (15, "2018-01-03 00:05:00", "A", 115, 1, 0, 6, 3, False, "comment"),
]


def ms(text):
    return int(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


@pytest.fixture(scope="module")
def thread(spark):
    rows = []
    for seq, ts, art, cid, depth, parent, user, likes, picked, ctype in ROWS:
        t = dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc)
        rows.append(("thread.csv", seq, t, art, 500, cid, ctype, t, depth, picked, parent, "",
                     likes, "World", "reader", user, "Somewhere"))
    return spark.createDataFrame(rows, TYPED_SCHEMA)


def by_window(df, value_cols):
    out = {}
    for r in df.orderBy("window_start", *[c for c in ("rank", "slot") if c in df.columns]).collect():
        out.setdefault(r["window_start"], []).append(tuple(r[c] for c in value_cols))
    return out


def test_hourly_top_articles(thread):
    got = by_window(articles.top_articles(thread, "1h"), ["article_id", "n"])
    assert got[ms("2018-01-01 00:00:00")] == [("A", 2), ("B", 1), ("C", 1)]
    assert got[ms("2018-01-01 01:00:00")] == [("A", 1), ("C", 1)]
    assert got[ms("2018-01-01 23:00:00")] == [("B", 1)]
    assert got[ms("2018-01-02 00:00:00")] == [("B", 1)]
    assert got[ms("2018-01-02 02:00:00")] == [("B", 4), ("A", 1)]
    assert got[ms("2018-01-03 00:00:00")] == [("A", 1)]


def test_sliding_article_windows(thread):
    assert articles.top_articles(thread, "24h").select("window_start").distinct().count() == 72
    got = by_window(articles.top_articles(thread, "7d"), ["article_id", "n"])
    assert got[ms("2018-01-01 00:00:00")] == [("B", 7), ("A", 5), ("C", 2)]


def test_slot_histograms(thread):
    got = {r["window_start"]: dict(r["histogram"])
           for r in activity.as_histogram(activity.slot_counts(thread)).collect()}
    assert got[ms("2018-01-01 00:00:00")] == {0: 4, 22: 1}
    assert got[ms("2018-01-02 00:00:00")] == {0: 1, 2: 1}
    assert got[ms("2018-01-03 00:00:00")] == {0: 1}
    rome = by_window(activity.slot_counts(thread, zone="Europe/Rome"), ["slot", "n"])
    assert rome[ms("2018-01-01 00:00:00")] == [(0, 5)]
    assert activity.slot_windows(thread, "7d").select("window_start").distinct().count() == 9
    assert activity.slot_windows(thread, "30d").select("window_start").distinct().count() == 32


def test_documented_user_rankings(thread):
    cols = ["user_id", "score", "likes", "replies"]
    day = by_window(influence.top_users(thread, "1d"), cols)
    assert day[ms("2018-01-01 00:00:00")] == [(2, 15.0, 50, 0), (1, 10.4, 30, 2)]
    assert day[ms("2018-01-02 00:00:00")] == [(2, 13.4, 40, 2), (5, 2.7, 9, 0)]
    assert day[ms("2018-01-03 00:00:00")] == [(6, 0.9, 3, 0)]
    expected_long = [(2, 28.4, 90, 2), (1, 10.4, 30, 2), (5, 2.7, 9, 0), (6, 0.9, 3, 0)]
    for period in ("7d", "28d"):
        got = by_window(influence.top_users(thread, period), cols)
        assert got == {ms("2018-01-01 00:00:00"): expected_long}


def test_only_expected_replies_are_credited(thread):
    valid = influence.valid_rows(thread)
    credited = sorted(r["line_no"] for r in influence.reply_credits(valid).collect())
    assert credited == [3, 6, 11, 12]


def test_pick_bonus_truncates(thread):
    likes = {r["line_no"]: r["likes"] for r in influence.valid_rows(thread).collect()}
    assert likes[1] == 20 and likes[9] == 9 and likes[3] == 99


def test_as_coded_rankings(thread):
    from threadscope.plans import as_coded
    out = as_coded.rankings(thread)
    day = {}
    for r in out["1d"].orderBy("closed_at", "rank").collect():
        day.setdefault(r["closed_at"], []).append((r["user_id"], r["score"], r["likes"], r["replies"]))
    assert day == {
        1514851200000: [(1, 7.699999999999999, 21, 2), (2, 0.0, 50, 0), (5, 0.0, 9, 0)],
        1514937900000: [(2, 0.7, 0, 1), (6, 0.0, 3, 0)],
    }
    assert out["7d"].count() == 0 and out["28d"].count() == 0


def test_as_coded_report_lines(thread):
    from threadscope.plans import as_coded
    lines = {r["closed_at"]: r["line"] for r in as_coded.report_lines(as_coded.rankings(thread)).collect()}
    assert lines[1514851200000] == ("1514851200000[{1=Score: 7.699999999999999}, {2=Score: 0.0}, "
                                    "{5=Score: 0.0}]")
    assert lines[1514937900000] == "1514937900000[{2=Score: 0.7}, {6=Score: 0.0}]"
