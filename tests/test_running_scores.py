"""Running influence sums do not depend on how the archive is cut into portions."""

from pyspark.sql import functions as F

from threadscope.plans import influence, running
from threadscope.sources import tables


def test_portions_repeats_and_late_records(spark, small_dir, scratch_dir):
    raw = tables.raw_archive(spark, small_dir)
    cuts = [0, 50, 51, 700, 10**9]
    for low, high in zip(cuts, cuts[1:]):
        running.take_in(raw.where(F.col("line_no").between(low, high - 1)), f"{scratch_dir}/many")
    before = running.read_running(spark, f"{scratch_dir}/many").collect()
    assert running.take_in(raw.where("line_no < 700"), f"{scratch_dir}/many") == 0
    running.take_in(raw, f"{scratch_dir}/one")
    once = running.read_running(spark, f"{scratch_dir}/one").collect()
    again = running.read_running(spark, f"{scratch_dir}/many").collect()
    assert sorted(before) == sorted(once) == sorted(again) and len(once) > 100
    # a user's last row in a period holds the whole period
    week = 7 * 24 * 3600 * 1000
    start = lambda r: r.window_start - (r.window_start - 1514764800000) % week
    last = {}
    for r in sorted(once):
        last[start(r), r.user_id] = (r.week_likes, r.week_replies, r.week_score)
    weekly = influence.weekly_user_scores(spark, small_dir).collect()
    assert last == {(r.window_start, r.user_id): (r.likes, r.replies, r.score) for r in weekly}
