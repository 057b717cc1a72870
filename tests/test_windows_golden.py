"""Sliding histograms rolled up from daily counts, on a published excerpt, and window options."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from threadscope.functions.timeparts import DAY_MS
from threadscope.operators import windows
from threadscope.plans import activity, articles
from threadscope.sources import archive, tables

JAN1 = 1514764800000
# Direct comments in slot 0 on 1-9 January 2018, and the recorded 7- and
# 30-day sums of the windows ending on each of those days.
DAILY = [43, 287, 512, 419, 388, 281, 72, 450, 517]
SEVEN = [43, 330, 842, 1261, 1649, 1930, 2002, 2409, 2639]
THIRTY = [43, 330, 842, 1261, 1649, 1930, 2002, 2452, 2969]


def test_rollup_reproduces_recorded_sums(spark):
    rows = [(JAN1 + i * DAY_MS, 0, n) for i, n in enumerate(DAILY)]
    daily = spark.createDataFrame(rows, "window_start bigint, slot int, n bigint")
    for days, expected in ((7, SEVEN), (30, THIRTY)):
        rolled = windows.sliding_from_base(daily, DAY_MS, days * DAY_MS, DAY_MS, ["slot"], ["n"])
        got = {r["window_start"]: r["n"] for r in rolled.collect()}
        for i, value in enumerate(expected):
            start = JAN1 + (i - days + 1) * DAY_MS
            assert got[start] == value


def test_closed_only_windows(spark, small_dir):
    typed = tables.typed_archive(spark, small_dir)
    latest = typed.agg(F.max(F.unix_millis("created_at"))).first()[0]
    for horizon, size in (("1h", 3_600_000), ("24h", 86_400_000), ("7d", 7 * DAY_MS)):
        every = articles.article_counts(typed, horizon)
        closed = articles.article_counts(typed, horizon, closed_only=True)
        assert closed.where(F.col("window_start") + size > latest).count() == 0
        assert every.where(F.col("window_start") + size <= latest).exceptAll(closed).count() == 0
    closed = activity.slot_windows(typed, "30d", closed_only=True)
    assert closed.where(F.col("window_start") + 30 * DAY_MS > latest).count() == 0


def test_strict_load_fails_on_untypeable_records(spark, odd_dir, scratch_dir):
    raw = tables.raw_archive(spark, odd_dir)
    with pytest.raises(archive.ArchiveRejected):
        archive.ingest(spark, raw, f"{scratch_dir}/comments", on_error="fail")
    archive.ingest(spark, raw, f"{scratch_dir}/comments")
    archive.ingest(spark, raw, f"{scratch_dir}/comments")
    typed = archive.read_typed(spark, f"{scratch_dir}/comments")
    assert typed.count() == archive.accepted(raw).count()
    assert archive.read_quarantine(spark, f"{scratch_dir}/comments").exceptAll(archive.rejects(raw)).count() == 0
    assert archive.read_quarantine(spark, f"{scratch_dir}/comments").count() == archive.rejects(raw).count() > 0
    assert "created_date" in typed.columns
    first = typed.select(F.min("created_date")).first()[0]
    assert isinstance(first, dt.date)
