"""Which rows an event-time replay with a per-row watermark would drop as late.

The replay's watermark after a row is the greatest event time seen so far in
that row's stream (an archive file or a topic partition), minus the tolerated
delay. A row is late for a window when the watermark before it has already
reached the window's last millisecond. The running maximum is computed with
``operators.ordered.prefix_max_before``, block by block, never as one
single-task window over a whole stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.functions.timeparts import DAY_MS, HOUR_MS, window_start_ms
from threadscope.operators.ordered import prefix_max_before


def late_rows(df: DataFrame, scope: Sequence[str], seq: str, event_col: str,
              delay_ms: int = 0, base_ms: int = HOUR_MS, long_ms: int = DAY_MS) -> DataFrame:
    """Rows late for their ``base_ms`` window, with the watermark they met.

    Adds ``watermark`` (timestamp) and ``late_for_day`` (late for the
    ``long_ms`` window too) and keeps only rows late for the base window.
    """
    with_wm = prefix_max_before(df, scope, seq, F.unix_millis(F.col(event_col)), "_wm_ms")
    wm = F.col("_wm_ms") - F.lit(delay_ms)
    base_end = window_start_ms(event_col, base_ms) + F.lit(base_ms - 1)
    long_end = window_start_ms(event_col, long_ms) + F.lit(long_ms - 1)
    return (with_wm.where(wm >= base_end)
            .withColumn("watermark", F.timestamp_millis(wm))
            .withColumn("late_for_day", wm >= long_end)
            .drop("_wm_ms"))


def late_flags(df: DataFrame, scope: Sequence[str], seq: str, event_col: str,
               window_ms: int, delay_ms: int = 0) -> DataFrame:
    """Every row with ``late`` (bool): late for its ``window_ms`` window."""
    with_wm = prefix_max_before(df, scope, seq, F.unix_millis(F.col(event_col)), "_wm_ms")
    end = window_start_ms(event_col, window_ms) + F.lit(window_ms - 1)
    late = F.coalesce(F.col("_wm_ms") - F.lit(delay_ms) >= end, F.lit(False))
    return with_wm.withColumn("late", late).drop("_wm_ms")
