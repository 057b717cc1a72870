"""Time-of-day activity: direct comments per two-hour slot of the day.

Only direct comments (depth 1) count, whatever their comment type, likes or
author. Days are UTC; the slot is taken on the wall clock of a configurable
zone (UTC by default). Seven- and thirty-day windows slide by one day and are
rolled up from the daily slot counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.functions.timeparts import DAY_MS, slot_of_day
from threadscope.operators import windows
from threadscope.sources import tables

SLOT_HOURS = 2
# horizon -> window size in days (all slide by one day)
HORIZON_DAYS = {"1d": 1, "7d": 7, "30d": 30}


def slot_counts(comments: DataFrame, zone: str = "UTC", slot_hours: int = SLOT_HOURS) -> DataFrame:
    """Direct comments per UTC day and slot: ``window_start, slot, n``."""
    direct = comments.where(F.col("depth") == 1).select(
        "created_at", slot_of_day("created_at", zone, slot_hours).alias("slot"))
    return windows.tumbling(direct, "created_at", DAY_MS, ["slot"]).select(
        "window_start", "slot", "n")


def slot_windows(comments: DataFrame, horizon: str = "1d", zone: str = "UTC",
                 closed_only: bool = False) -> DataFrame:
    """Slot counts over windows of ``horizon`` days sliding by one day.

    ``closed_only`` keeps windows ending at or before the latest comment time
    (of any depth).
    """
    days = HORIZON_DAYS[horizon]
    out = slot_counts(comments, zone)
    if days > 1:
        out = windows.sliding_from_base(out, DAY_MS, days * DAY_MS, DAY_MS, ["slot"], ["n"]) \
            .select("window_start", "slot", "n")
    return windows.closed_windows(out, comments, days * DAY_MS) if closed_only else out


def as_histogram(counts: DataFrame) -> DataFrame:
    """One row per window with a slot -> count map (ascending slots, no zeros)."""
    return (counts.groupBy("window_start")
            .agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("slot", "n"))))
                 .alias("histogram")))


# ---- entry points reading a data folder -------------------------------------------

def direct_comments_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct comments per UTC day and two-hour UTC slot."""
    return slot_counts(tables.typed_archive(spark, data_dir))


def slot_histogram_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily slot histogram as one map per UTC day."""
    return as_histogram(slot_counts(tables.typed_archive(spark, data_dir)))


def slot_histogram_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot counts over seven-day windows sliding by one day."""
    return slot_windows(tables.typed_archive(spark, data_dir), "7d")


def slot_histogram_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot counts over thirty-day windows sliding by one day."""
    return slot_windows(tables.typed_archive(spark, data_dir), "30d")


def slot_histogram_1d_rome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily slot counts with slots on Rome's wall clock; days stay UTC."""
    return slot_counts(tables.typed_archive(spark, data_dir), zone="Europe/Rome")
