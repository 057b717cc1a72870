"""Most-discussed articles: comment counts and top-3 rankings per window.

Every typed comment counts, at any depth and whatever its likes or author.
Three horizons are reported: UTC hours, 24-hour windows sliding by one hour
and seven-day windows sliding by one day. Sliding counts are rolled up from
hourly or daily base counts (see ``operators.windows``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.functions.timeparts import DAY_MS, HOUR_MS, utc_day
from threadscope.operators import topk, windows
from threadscope.sources import tables

# horizon -> (window size, slide, base window) in milliseconds
HORIZONS = {
    "1h": (HOUR_MS, HOUR_MS, HOUR_MS),
    "24h": (24 * HOUR_MS, HOUR_MS, HOUR_MS),
    "7d": (7 * DAY_MS, DAY_MS, DAY_MS),
}
TOP_K = 3


def article_counts(comments: DataFrame, horizon: str = "1h", closed_only: bool = False) -> DataFrame:
    """Comments per article and window: ``window_start, article_id, n``.

    All windows are returned; ``closed_only`` keeps those ending at or before
    the latest comment time, as a live job would have emitted them.
    """
    size, slide, base_ms = HORIZONS[horizon]
    base = windows.tumbling(comments.select("created_at", "article_id"), "created_at",
                            base_ms, ["article_id"])
    if size == base_ms and slide == base_ms:
        out = base.select("window_start", "article_id", "n")
    else:
        out = windows.sliding_from_base(base, base_ms, size, slide, ["article_id"], ["n"]) \
            .select("window_start", "article_id", "n")
    return windows.closed_windows(out, comments, size) if closed_only else out


def rank_articles(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` articles per window: n descending, then article id (code points)."""
    ranked = topk.top_k(counts, ["window_start"], [F.desc("n"), F.asc("article_id")], k)
    return ranked.select("window_start", "rank", "article_id", "n")


def top_articles(comments: DataFrame, horizon: str = "1h", k: int = TOP_K,
                 closed_only: bool = False) -> DataFrame:
    """The ``k`` most-commented articles of every window of a horizon."""
    return rank_articles(article_counts(comments, horizon, closed_only), k)


def depth_profile(comments: DataFrame) -> DataFrame:
    """Per UTC day and article: direct comments, first-level and deeper replies."""
    d = F.col("depth")
    return (comments.groupBy(utc_day("created_at").alias("day"), "article_id")
            .agg(F.count_if(d == 1).alias("direct"),
                 F.count_if(d == 2).alias("replies"),
                 F.count_if(d >= 3).alias("deep"),
                 F.count(F.lit(1)).alias("total")))


def section_activity(comments: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Comments and distinct commented articles per catalogue section and UTC day.

    The catalogue is joined on the exact article id; articles missing from it
    (or with no section) fall in section NULL. Rows are first reduced to
    (day, article) counts so the join and the distinct count work on one row
    per article and day instead of one per comment.
    """
    per_article = (comments.groupBy(utc_day("created_at").alias("day"), "article_id")
                   .agg(F.count(F.lit(1)).alias("comments")))
    sections = catalogue.select("article_id", F.col("section_name").alias("section"))
    joined = per_article.join(sections, "article_id", "left")
    return (joined.groupBy("day", "section")
            .agg(F.sum("comments").alias("comments"),
                 F.count(F.lit(1)).alias("articles")))


def catalogue_mismatches(comments: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Commented articles missing from the catalogue or disagreeing with it.

    Counts of rows whose section or word count differs from the catalogue's
    (exact comparison; a NULL catalogue section differs from everything).
    Articles in the catalogue with no disagreement are left out.
    """
    per_value = (comments.groupBy("article_id", "section_name", "article_word_count")
                 .agg(F.count(F.lit(1)).alias("rows")))
    cat = catalogue.select("article_id", F.col("section_name").alias("cat_section"),
                           F.col("article_word_count").alias("cat_words"),
                           F.lit(True).alias("in_catalog"))
    j = per_value.join(cat, "article_id", "left")
    in_cat = F.coalesce(F.col("in_catalog"), F.lit(False))
    section_diff = in_cat & ~F.coalesce(F.col("section_name") == F.col("cat_section"), F.lit(False))
    words_diff = in_cat & ~F.coalesce(F.col("article_word_count") == F.col("cat_words"),
                                      F.lit(False))
    out = (j.groupBy("article_id")
           .agg(F.bool_or(in_cat).alias("in_catalog"),
                F.sum(F.when(section_diff, F.col("rows")).otherwise(0)).alias("section_mismatches"),
                F.sum(F.when(words_diff, F.col("rows")).otherwise(0)).alias("word_count_mismatches")))
    return out.where(~F.col("in_catalog") | (F.col("section_mismatches") > 0)
                     | (F.col("word_count_mismatches") > 0))


def response_times(comments: DataFrame, catalogue: DataFrame) -> DataFrame:
    """How fast each catalogued article drew comments after publication.

    Per article with a publication time and at least one comment: the first
    comment's delay in seconds (negative when a comment predates the recorded
    publication), the comments in the first 24 hours after publication, and
    all comments. The catalogue holds one row per article, so the join is
    either broadcast by Spark's size check or a shuffle join whose hot-article
    partitions adaptive execution splits; the counts are partial aggregates.
    """
    published = catalogue.where(F.col("published_at").isNotNull()).select(
        "article_id", F.unix_millis("published_at").alias("_pub"))
    rows = comments.select("article_id", F.unix_millis("created_at").alias("_t"))
    joined = rows.join(published, "article_id")
    first_day = (F.col("_t") >= F.col("_pub")) & (F.col("_t") < F.col("_pub") + F.lit(DAY_MS))
    return (joined.groupBy("article_id")
            .agg(F.min("_t").alias("_first"), F.first("_pub").alias("_pub"),
                 F.count_if(first_day).alias("first_day_comments"),
                 F.count(F.lit(1)).alias("comments"))
            .select("article_id",
                    F.floor((F.col("_first") - F.col("_pub")) / F.lit(1000)).cast("bigint")
                    .alias("first_comment_delay_s"),
                    "first_day_comments", "comments"))


# ---- entry points reading a data folder -------------------------------------------

def article_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per article and UTC hour."""
    return article_counts(tables.typed_archive(spark, data_dir), "1h")


def article_counts_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per article over 24-hour windows sliding by one hour."""
    return article_counts(tables.typed_archive(spark, data_dir), "24h")


def article_counts_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per article over seven-day windows sliding by one day."""
    return article_counts(tables.typed_archive(spark, data_dir), "7d")


def top_articles_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most-commented articles of every UTC hour."""
    return top_articles(tables.typed_archive(spark, data_dir), "1h")


def top_articles_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most-commented articles of every 24-hour window, hourly."""
    return top_articles(tables.typed_archive(spark, data_dir), "24h")


def top_articles_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most-commented articles of every seven-day window, daily."""
    return top_articles(tables.typed_archive(spark, data_dir), "7d")


def article_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct comments, replies and deeper replies per article and UTC day."""
    return depth_profile(tables.typed_archive(spark, data_dir))


def section_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments and commented articles per catalogue section and UTC day."""
    return section_activity(tables.typed_archive(spark, data_dir),
                            tables.articles(spark, data_dir))


def article_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay to the first comment and first-day comments of every catalogued article."""
    return response_times(tables.typed_archive(spark, data_dir), tables.articles(spark, data_dir))


def article_catalog_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commented articles absent from, or disagreeing with, the catalogue."""
    return catalogue_mismatches(tables.typed_archive(spark, data_dir),
                                tables.articles(spark, data_dir))
