"""Dashboard aggregates at scale: approximate distinct commenters and heavy articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.functions.timeparts import utc_day
from threadscope.sources import tables

# Relative standard deviation of the HyperLogLog++ sketch per (day, article).
DISTINCT_RSD = 0.01
# An article is reported for a day once it holds this share of the day's rows.
HEAVY_SHARE = 0.01


def distinct_commenters(comments: DataFrame, method: str = "exact",
                        rsd: float = DISTINCT_RSD) -> DataFrame:
    """Distinct authors per UTC day and article, exact or estimated.

    ``exact`` (default) removes repeated (day, article, author) triples with a
    partially aggregated group-by and counts the rest: its shuffle is bounded
    by the distinct triples, and it suits the usual shape of this data, very
    many (day, article) groups with few authors each. ``sketch`` keeps a
    HyperLogLog++ sketch per group (about 1.5 to 12 KB each at the default
    precision) and merges sketches across tasks; it suits few groups with very
    many authors. Repeated records never add to either count.
    """
    rows = comments.where(F.col("user_id").isNotNull()).select(
        utc_day("created_at").alias("day"), "article_id", "user_id")
    if method == "sketch":
        return (rows.groupBy("day", "article_id")
                .agg(F.approx_count_distinct("user_id", rsd).alias("commenters")))
    if method != "exact":
        raise ValueError("method must be 'exact' or 'sketch'")
    return (rows.distinct()
            .groupBy("day", "article_id").agg(F.count(F.lit(1)).alias("commenters")))


def heavy_articles(comments: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Articles holding at least ``share`` of a UTC day's comments, with their counts.

    Counts per (day, article) are partially aggregated before the shuffle, so
    the exchanged data is one row per article and day, far below the row
    count; the day totals are a second aggregate over those rows. The counts
    are exact, which satisfies any error bound.
    """
    per_article = (comments.groupBy(utc_day("created_at").alias("day"), "article_id")
                   .agg(F.count(F.lit(1)).alias("n")))
    totals = per_article.groupBy("day").agg(F.sum("n").alias("_total"))
    return (per_article.join(totals, "day")
            .where(F.col("n") >= F.col("_total") * F.lit(share))
            .select("day", "article_id", "n"))


def approx_distinct_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_commenters(tables.typed_archive(spark, data_dir))


def approx_top_articles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_articles(tables.typed_archive(spark, data_dir))
