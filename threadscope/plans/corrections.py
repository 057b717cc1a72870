"""Corrections to published article rankings, which leave out comments that arrived late."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.functions.timeparts import HOUR_MS
from threadscope.operators import lateness, windows
from threadscope.plans.articles import HORIZONS, rank_articles
from threadscope.session import cut_lineage
from threadscope.sources import tables


def ranking_corrections(typed: DataFrame) -> DataFrame:
    """Places where the ranking without late comments differs from the one with all of them.

    Columns: horizon, window_start, rank, then article and count as published and as restated.
    Both counts are taken per hour in one pass over the comments and kept; the longer windows
    are rolled up from them.
    """
    flagged = lateness.late_flags(typed.select("file_name", "line_no", "created_at", "article_id"),
                                  ["file_name"], "line_no", "created_at", HOUR_MS)
    counts = [F.count(F.lit(1)).alias("restated"), F.count_if(~F.col("late")).alias("published")]
    hourly = cut_lineage(windows.tumbling(flagged, "created_at", HOUR_MS, ["article_id"], counts))

    def rolled(base: DataFrame, base_ms: int, size: int, slide: int) -> DataFrame:
        if base_ms == size:
            return base
        return windows.sliding_from_base(base, base_ms, size, slide, ["article_id"], ["restated", "published"])

    def differences(horizon: str) -> DataFrame:
        size, slide, base_ms = HORIZONS[horizon]
        totals = rolled(rolled(hourly, HOUR_MS, base_ms, base_ms), base_ms, size, slide)

        def ranked(kind: str) -> DataFrame:
            places = rank_articles(totals.where(F.col(kind) > 0).select("window_start", "article_id", F.col(kind).alias("n")))
            return places.withColumnsRenamed({"article_id": f"{kind}_article_id", "n": f"{kind}_n"})

        same = (F.col("published_article_id").eqNullSafe(F.col("restated_article_id"))
                & F.col("published_n").eqNullSafe(F.col("restated_n")))
        return ranked("restated").join(ranked("published"), ["window_start", "rank"], "left").where(~same).select(
            F.lit(horizon).alias("horizon"), "window_start", "rank", "published_article_id", "published_n",
            "restated_article_id", "restated_n")

    return reduce(DataFrame.unionByName, map(differences, HORIZONS))


def article_ranking_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-three entries that were published wrong because late comments had been dropped."""
    return ranking_corrections(tables.typed_archive(spark, data_dir))
