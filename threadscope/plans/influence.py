"""User influence: likes and replies received, scored and ranked per period.

Documented scoring: a user's score in a period is ``0.3 * likes + 0.7 *
replies``, where likes are those of the user's valid direct comments (after
the editor's-pick bonus) and replies are the credits the user's threads
received (see ``operators.credits``). Days are UTC; weeks and 28-day periods
are tumbling and anchored at an origin midnight (2018-01-01 UTC by default).

Likes and credits are first reduced to one *contribution* row each, then
summed per day and user; longer periods roll the daily sums up. Scores are
ranked as exact decimals so equal scores tie exactly, and returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.functions.scoring import exact_score
from threadscope.functions.timeparts import DAY_MS, floor_to, origin_ms, utc_day, window_start_ms
from threadscope.operators import credits, topk
from threadscope.session import cut_lineage
from threadscope.sources import tables

ARCHIVE_SCOPE = ["file_name"]
ARCHIVE_SEQ = "line_no"
TOP_K = 10
PERIOD_DAYS = {"1d": 1, "7d": 7, "28d": 28}


def valid_rows(typed: DataFrame, scope=ARCHIVE_SCOPE, seq=ARCHIVE_SEQ) -> DataFrame:
    """Influence rows of typed comments; rows that already are influence rows pass through."""
    if "likes" in typed.columns and "recommendations" not in typed.columns:
        return typed
    return credits.influence_rows(typed, [*scope, seq])


def stable_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence rows of a data folder, typed once and kept in the checkpoint folder.

    The crediting joins read the valid rows three times; materialising the
    narrow valid rows once replaces three scans and typings of the raw archive
    by one, and cuts the lineage so a lost executor re-reads the checkpoint.
    """
    return cut_lineage(valid_rows(tables.typed_archive(spark, data_dir)))


def reply_credits(valid: DataFrame, scope=ARCHIVE_SCOPE, seq=ARCHIVE_SEQ) -> DataFrame:
    """Direct and nested credits together: scope, seq, created_at, credited_user_id, depth."""
    direct = credits.direct_credits(valid, scope, seq)
    nested = credits.nested_credits(valid, direct, scope, seq)
    cols = [*scope, seq, "comment_id", "root_id", "credited_user_id", "created_at"]
    return (direct.select(*cols, F.lit(2).alias("depth"))
            .unionByName(nested.select(*cols, F.lit(3).alias("depth"))))


def contributions(valid: DataFrame, all_credits: DataFrame) -> DataFrame:
    """One row per like-bearing direct comment or per credit: created_at, user_id, likes, replies."""
    likes = (valid.where(F.col("depth") == 1)
             .select("created_at", "user_id", F.col("likes").cast("bigint").alias("likes"),
                     F.lit(0).cast("bigint").alias("replies")))
    replies = all_credits.select("created_at", F.col("credited_user_id").alias("user_id"),
                                 F.lit(0).cast("bigint").alias("likes"),
                                 F.lit(1).cast("bigint").alias("replies"))
    return likes.unionByName(replies)


def daily_totals(contrib: DataFrame) -> DataFrame:
    """Likes and replies per UTC day and user: window_start, user_id, likes, replies."""
    return (contrib.groupBy(window_start_ms("created_at", DAY_MS).alias("window_start"), "user_id")
            .agg(F.sum("likes").alias("likes"), F.sum("replies").alias("replies")))


def with_score(df: DataFrame) -> DataFrame:
    exact = exact_score(F.col("likes"), F.col("replies"))
    return df.withColumn("_exact", exact).withColumn("score", F.col("_exact").cast("double"))


def period_totals(daily: DataFrame, period: str, origin: str) -> DataFrame:
    """Daily totals summed into anchored tumbling periods of 1, 7 or 28 days."""
    days = PERIOD_DAYS[period]
    if days == 1:
        return daily
    size = days * DAY_MS
    start = floor_to(F.col("window_start"), size, origin_ms(origin) % size)
    return (daily.groupBy(start.alias("window_start"), "user_id")
            .agg(F.sum("likes").alias("likes"), F.sum("replies").alias("replies")))


def scores(typed: DataFrame, period: str = "1d", origin: str = "2018-01-01") -> DataFrame:
    """window_start, user_id, likes, replies, score per period and user."""
    valid = valid_rows(typed)
    daily = daily_totals(contributions(valid, reply_credits(valid)))
    return with_score(period_totals(daily, period, origin)).select(
        "window_start", "user_id", "likes", "replies", "score")


def rank_users(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` users per period by exact score, then user id."""
    scored = with_score(totals.select("window_start", "user_id", "likes", "replies"))
    ranked = topk.top_k(scored, ["window_start"], [F.desc("_exact"), F.asc("user_id")], k)
    return ranked.select("window_start", "rank", "user_id", "likes", "replies", "score")


def top_users(typed: DataFrame, period: str = "1d", origin: str = "2018-01-01",
              k: int = TOP_K) -> DataFrame:
    valid = valid_rows(typed)
    daily = daily_totals(contributions(valid, reply_credits(valid)))
    return rank_users(period_totals(daily, period, origin), k)


def combined_rankings(typed: DataFrame, origin: str = "2018-01-01", k: int = TOP_K) -> DataFrame:
    """All three horizons in one feed, tagged by horizon; daily totals computed once."""
    valid = valid_rows(typed)
    daily = daily_totals(contributions(valid, reply_credits(valid)))
    parts = [rank_users(period_totals(daily, p, origin), k).select(F.lit(p).alias("horizon"), "*")
             for p in PERIOD_DAYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def best_daily_entries(typed: DataFrame, origin: str = "2018-01-01", k: int = TOP_K) -> DataFrame:
    """Per anchored week, the ``k`` best (day, user) score entries, days not merged."""
    valid = valid_rows(typed)
    daily = with_score(daily_totals(contributions(valid, reply_credits(valid))))
    size = 7 * DAY_MS
    entries = daily.select(
        floor_to(F.col("window_start"), size, origin_ms(origin) % size).alias("week_start"),
        F.col("window_start").alias("day_start"), "user_id", "_exact", "score")
    ranked = topk.top_k(entries, ["week_start"],
                        [F.desc("_exact"), F.asc("user_id"), F.asc("day_start")], k)
    return ranked.select(F.col("week_start").alias("window_start"), "rank", "day_start",
                         "user_id", "score")


def delay_quantiles(typed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of the reply: credits and approximate delay percentiles (seconds).

    ``percentile_approx`` keeps a bounded sketch per day and merges partial
    sketches across tasks; with the default accuracy the rank error is at
    most 1/10000 of the day's replies.
    """
    valid = valid_rows(typed)
    direct = credits.direct_credits(valid, ARCHIVE_SCOPE, ARCHIVE_SEQ)
    delay = (F.unix_seconds("created_at") - F.unix_seconds("root_created_at"))
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (direct.groupBy(utc_day("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("replies"), q.alias("_q"))
            .select("day", "replies", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99")))


def reply_network(valid: DataFrame, scope=ARCHIVE_SCOPE, seq=ARCHIVE_SEQ) -> DataFrame:
    """Who answers whom, per UTC day: replier, credited thread author, credited replies.

    One edge per (day, replier, author) from the credited replies (direct and
    nested); self-replies are kept as loops. Edges are counted with a partial
    aggregate, so a thread author answered by many users adds one row per
    replier and day, never a pairing of all participants.
    """
    valid = valid_rows(valid, scope, seq)
    authors = valid.select(*scope, seq, F.col("user_id").alias("from_user_id"))
    edges = reply_credits(valid, scope, seq).join(authors, [*scope, seq])
    return (edges.groupBy(utc_day("created_at").alias("day"), "from_user_id",
                          F.col("credited_user_id").alias("to_user_id"))
            .agg(F.count(F.lit(1)).alias("replies")))


# ---- entry points reading a data folder -------------------------------------------

def editors_pick_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes after the editor's-pick bonus for every typed archive row."""
    from threadscope.functions.scoring import bonus_likes
    typed = tables.typed_archive(spark, data_dir)
    return typed.select("file_name", "line_no", "recommendations",
                        bonus_likes(F.col("recommendations"), F.col("editors_selection"),
                                    F.col("comment_type")).alias("likes"))


def influence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the influence scoring works on."""
    return valid_rows(tables.typed_archive(spark, data_dir)).select(
        "file_name", "line_no", "created_at", "comment_id", "user_id", "depth", "in_reply_to",
        "likes")


def direct_reply_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-level replies credited to the direct comment's author."""
    valid = stable_valid_rows(spark, data_dir)
    return credits.direct_credits(valid, ARCHIVE_SCOPE, ARCHIVE_SEQ).drop("root_created_at",
                                                                          "root_seq")


def nested_reply_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-level replies credited to the thread root's author."""
    valid = stable_valid_rows(spark, data_dir)
    direct = credits.direct_credits(valid, ARCHIVE_SCOPE, ARCHIVE_SEQ)
    return credits.nested_credits(valid, direct, ARCHIVE_SCOPE, ARCHIVE_SEQ).drop("root_seq")


def returning_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid direct comments flagged as their author's first or a returning one."""
    valid = valid_rows(tables.typed_archive(spark, data_dir))
    return credits.first_comment_flags(valid, ARCHIVE_SCOPE, ARCHIVE_SEQ)


def daily_user_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes on each user's direct comments per UTC day."""
    valid = valid_rows(tables.typed_archive(spark, data_dir))
    return (valid.where(F.col("depth") == 1)
            .groupBy(window_start_ms("created_at", DAY_MS).alias("window_start"), "user_id")
            .agg(F.sum("likes").cast("bigint").alias("likes")))


def daily_user_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited replies per user and UTC day of the reply."""
    valid = stable_valid_rows(spark, data_dir)
    return (reply_credits(valid)
            .groupBy(window_start_ms("created_at", DAY_MS).alias("window_start"),
                     F.col("credited_user_id").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("replies")))


def daily_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores(stable_valid_rows(spark, data_dir), "1d")


def weekly_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores(stable_valid_rows(spark, data_dir), "7d")


def monthly_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores(stable_valid_rows(spark, data_dir), "28d")


def top_users_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_users(stable_valid_rows(spark, data_dir), "1d")


def top_users_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_users(stable_valid_rows(spark, data_dir), "7d")


def top_users_28d(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_users(stable_valid_rows(spark, data_dir), "28d")


def combined_user_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined_rankings(stable_valid_rows(spark, data_dir))


def best_daily_score_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_daily_entries(stable_valid_rows(spark, data_dir))


def reply_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_quantiles(stable_valid_rows(spark, data_dir))


def orphan_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies that cannot be credited, with why."""
    return credits.orphans(tables.typed_archive(spark, data_dir), ARCHIVE_SCOPE, ARCHIVE_SEQ)


def reply_network_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reply edges between users: who answered whose threads, and how often."""
    return reply_network(stable_valid_rows(spark, data_dir))
