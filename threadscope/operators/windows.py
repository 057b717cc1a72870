"""Event-time windows computed from pre-aggregated base windows.

A sliding window of size S and slide D over raw rows would copy every row S/D
times (Spark's ``Expand``). Instead the rows are first counted per base window
(one hour or one day) and key, with map-side partial aggregation, and only
those much smaller base totals are fanned out to the sliding windows that
contain them. The result equals direct windowing whenever the base window
divides both the slide and the size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.functions.timeparts import floor_to, window_start_ms


def tumbling(df: DataFrame, ts: str | Column, size_ms: int, keys: Sequence[str],
             aggs: Sequence[Column] | None = None, offset_ms: int = 0) -> DataFrame:
    """Aggregate rows per tumbling window and key.

    Windows are half-open ``[start, start + size)`` aligned to ``offset_ms``.
    Without ``aggs`` the rows are counted into ``n``. Output columns:
    ``window_start`` (epoch ms), the keys, then the aggregates.
    """
    aggs = list(aggs) if aggs else [F.count(F.lit(1)).alias("n")]
    return (df.withColumn("window_start", window_start_ms(ts, size_ms, offset_ms))
            .groupBy("window_start", *keys).agg(*aggs))


def sliding_from_base(base: DataFrame, base_ms: int, size_ms: int, slide_ms: int,
                      keys: Sequence[str], sums: Sequence[str], offset_ms: int = 0) -> DataFrame:
    """Roll base-window totals up into sliding windows by summing.

    ``base`` has ``window_start`` (epoch ms, multiples of ``base_ms``), the
    keys and additive columns ``sums``. Every sliding window
    ``[s, s + size_ms)``, ``s`` aligned to ``offset_ms`` modulo ``slide_ms``,
    that contains at least one base row is produced, leading and trailing
    partial windows included, exactly as direct sliding windows would be.
    """
    if slide_ms % base_ms or size_ms % base_ms:
        raise ValueError("the base window must divide both the size and the slide")
    fanned = fan_out_to_sliding(base.select("window_start", *keys, *sums), "window_start",
                                base_ms, size_ms, slide_ms, offset_ms)
    return fanned.groupBy("window_start", *keys).agg(*[F.sum(c).alias(c) for c in sums])


def fan_out_to_sliding(df: DataFrame, start_col: str, base_ms: int, size_ms: int,
                       slide_ms: int, offset_ms: int = 0) -> DataFrame:
    """Replace ``start_col`` (a base window start) by each sliding window start
    whose window contains that base window; other columns are kept."""
    copies = -(-size_ms // slide_ms)
    last = floor_to(F.col(start_col), slide_ms, offset_ms)
    starts = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(copies - 1)),
                    lambda k: last - k.cast("bigint") * F.lit(slide_ms).cast("bigint")),
        lambda s: s + F.lit(size_ms) >= F.col(start_col) + F.lit(base_ms))
    others = [c for c in df.columns if c != start_col]
    return df.select(F.explode(starts).alias(start_col), *others)


def closed_windows(windowed: DataFrame, events: DataFrame, size_ms: int,
                   ts: str = "created_at") -> DataFrame:
    """Windows of ``windowed`` that end at or before the latest event time.

    The latest time is one scalar, aggregated across the cluster and used as
    a literal in the filter.
    """
    latest = events.agg(F.max(F.unix_millis(ts))).first()[0]
    if latest is None:
        return windowed.limit(0)
    return windowed.where(F.col("window_start") + F.lit(size_ms) <= F.lit(latest))
