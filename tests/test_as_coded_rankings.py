"""Rankings as the original scorer computes them, on small streams worked out by hand."""

import datetime as dt

from threadscope.plans import as_coded
from threadscope.sources.archive import TYPED_SCHEMA


def at(day, seconds=0):
    return dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day, seconds=seconds)


def rankings(spark, rows, horizon):
    """Per closing time, the ranked (user, score) pairs; rows: (time, user, depth, likes, parent, id)."""
    typed = spark.createDataFrame(
        [("s.csv", i, t, "A", 100, cid, "comment", t, depth, False, parent, "", likes, "World", "u", user, "x")
         for i, (t, user, depth, likes, parent, cid) in enumerate(rows, 1)], TYPED_SCHEMA)
    out = {}
    for r in as_coded.rankings(typed)[horizon].orderBy("closed_at", "rank").collect():
        out.setdefault(r["closed_at"], []).append((r["user_id"], round(r["score"], 6)))
    return list(out.values())


def test_first_comment_counts_its_likes_unscored_and_later_ones_count_one(spark):
    # user 7: 10 likes, then 1 (not 99); users 8 and 9 commented once and keep score 0;
    # user 9's row lies past midnight and still counts in the day that it closes
    rows = [(at(0, 10), 7, 1, 10, 0, 1), (at(0, 20), 7, 1, 99, 0, 2), (at(0, 30), 8, 1, 5, 0, 3),
            (at(1, 10), 9, 1, 4, 0, 4)]
    assert rankings(spark, rows, "1d") == [[(7, 3.3), (8, 0.0), (9, 0.0)]]


def test_reply_to_an_older_thread_resets_its_author(spark):
    # on the second day, two replies to user 7's comment of the first leave one reply, not two
    rows = [(at(0, 10), 7, 1, 10, 0, 1), (at(1, 10), 8, 1, 5, 0, 2), (at(1, 20), 9, 2, 0, 1, 3),
            (at(1, 30), 9, 2, 0, 1, 4), (at(2, 10), 8, 1, 5, 0, 5)]
    assert rankings(spark, rows, "1d")[1] == [(7, 0.7), (8, 0.3)]


def test_each_row_closes_at_most_one_day(spark):
    # after a gap of four days, two rows close two days, one each
    rows = [(at(0, 10), 7, 1, 10, 0, 1), (at(4, 10), 7, 1, 10, 0, 2), (at(4, 20), 7, 1, 10, 0, 3)]
    assert rankings(spark, rows, "1d") == [[(7, 3.3)], [(7, 0.3)]]


def test_early_days_of_a_week_weigh_more_in_the_month(spark):
    # one like a day: a week has 7, and a month 4 x (7 + 6 + ... + 1) = 112
    rows = [(at(day, 1), 5, 1, 1, 0, day) for day in range(1, 29)]
    assert rankings(spark, rows, "7d") == [[(5, 2.1)]] * 4
    assert rankings(spark, rows, "28d") == [[(5, 33.6)]]
