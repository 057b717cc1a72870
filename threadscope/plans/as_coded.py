"""User-influence rankings as the original scoring code computes them.

The documented scoring (``plans.influence``) sums likes and replies per
calendar period. The original single-threaded scorer behaves differently,
and this module reproduces that behaviour as set-based Spark work:

* Periods are closed by rows, not clocks: a row is counted in the open day,
  then closes it if its own day lies beyond it (``operators.rollover``). The
  closing row's time labels the emitted day, and one row closes at most one
  day. Weeks close with their seventh day, 28-day months with their fourth
  week; the periods still open at the end are never emitted.
* A user's first-ever valid direct comment adds its likes; every later direct
  comment adds exactly one like.
* A day's score is left at 0.0 when its only remaining contribution is that
  first comment (it is never recomputed).
* A credited reply whose thread root was counted on an earlier day resets the
  root author's day to zero before adding the reply.
* Each day the running week is added to the month, so the days of a week
  weigh 7, 6, ..., 1 in the month; a month entry stays at 0.0 when its only
  day has weight 1 and was left at 0.0.

Scores are doubles computed as ``0.3 * likes + 0.7 * replies``. Rankings keep
the ten best per emitted period, ties by user id. Each archive file is scored
as its own stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.functions.timeparts import DAY_MS, origin_ms
from threadscope.operators import credits, rollover, topk
from threadscope.session import cut_lineage
from threadscope.sources import tables

SCOPE = ["file_name"]
SEQ = "line_no"
TOP_K = 10
# Weights of likes and replies, applied in double arithmetic as coded.
LIKE_WEIGHT = 0.3
REPLY_WEIGHT = 0.7


def _score(likes, replies, unscored):
    raw = F.lit(LIKE_WEIGHT) * likes.cast("double") + F.lit(REPLY_WEIGHT) * replies.cast("double")
    return F.when(unscored, F.lit(0.0)).otherwise(raw)


def day_state(typed: DataFrame, origin: str = "2018-01-01") -> tuple[DataFrame, DataFrame]:
    """Per (file, user, day): likes, replies and the unscored flag; and the day labels.

    Returns ``(days, labels)``: ``days`` has file_name, user_id, day, likes,
    replies, unscored; ``labels`` has file_name, day, closed_at (epoch ms) for
    every closed day.
    """
    o = origin_ms(origin)
    # the valid rows are read by the period assignment and by four joins:
    # materialise them once
    valid = cut_lineage(credits.influence_rows(typed, [*SCOPE, SEQ]).withColumn(
        "_c", F.floor((F.unix_millis("created_at") - F.lit(o)) / F.lit(DAY_MS)).cast("int")))
    placed = cut_lineage(rollover.assign_open_period(
        valid.select(*SCOPE, SEQ, "_c"), SCOPE, SEQ, "_c").drop("_c"))
    rows = valid.join(placed, [*SCOPE, SEQ])

    labels = (rows.where("closes")
              .select(*SCOPE, F.col("open_period").alias("day"),
                      F.unix_millis("created_at").alias("closed_at")))

    period = placed.select(*SCOPE, F.col(SEQ).alias("_s"), F.col("open_period").alias("_p"))
    firsts = credits.first_comment_flags(valid, SCOPE, SEQ)
    likes = (rows.where(F.col("depth") == 1).join(firsts.drop("user_id"), [*SCOPE, SEQ])
             .select(*SCOPE, SEQ, "user_id", F.col("open_period").alias("day"),
                     F.when(F.col("first_comment"), F.col("likes")).otherwise(F.lit(1))
                     .cast("bigint").alias("likes"),
                     F.lit(0).cast("bigint").alias("replies"),
                     F.col("first_comment").alias("first"), F.lit(False).alias("reset")))

    direct = credits.direct_credits(valid, SCOPE, SEQ)
    nested = credits.nested_credits(valid, direct, SCOPE, SEQ)
    cols = [*SCOPE, SEQ, "credited_user_id", "root_seq"]
    replies = direct.select(*cols).unionByName(nested.select(*cols))
    replies = (replies
               .join(period.withColumnRenamed("_s", SEQ).withColumnRenamed("_p", "day"), [*SCOPE, SEQ])
               .join(period.withColumnRenamed("_s", "root_seq").withColumnRenamed("_p", "root_day"),
                     [*SCOPE, "root_seq"])
               .select(*SCOPE, SEQ, F.col("credited_user_id").alias("user_id"), "day",
                       F.lit(0).cast("bigint").alias("likes"), F.lit(1).cast("bigint").alias("replies"),
                       F.lit(False).alias("first"), (F.col("root_day") < F.col("day")).alias("reset")))

    contrib = likes.unionByName(replies)
    resets = (contrib.where("reset").groupBy(*SCOPE, "user_id", "day")
              .agg(F.max(SEQ).alias("_last_reset")))
    kept = (contrib.join(resets, [*SCOPE, "user_id", "day"], "left")
            .where(F.col("_last_reset").isNull() | (F.col(SEQ) >= F.col("_last_reset"))))
    days = (kept.groupBy(*SCOPE, "user_id", "day")
            .agg(F.sum("likes").alias("likes"), F.sum("replies").alias("replies"),
                 F.count(F.lit(1)).alias("_n"), F.bool_or("first").alias("_first"))
            .select(*SCOPE, "user_id", "day", "likes", "replies",
                    ((F.col("_n") == 1) & F.col("_first")).alias("unscored")))
    return days, labels


def period_rankings(days: DataFrame, labels: DataFrame, horizon: str, origin: str = "2018-01-01",
                    k: int = TOP_K) -> DataFrame:
    """Emitted rankings of one horizon ('1d', '7d' or '28d')."""
    o = origin_ms(origin)
    span = {"1d": 1, "7d": 7, "28d": 28}[horizon]
    if span == 1:
        totals = days.select(*SCOPE, "user_id", F.col("day").alias("period"), "likes", "replies",
                             "unscored")
    elif span == 7:
        totals = (days.groupBy(*SCOPE, "user_id", F.floor(F.col("day") / 7).alias("period"))
                  .agg(F.sum("likes").alias("likes"), F.sum("replies").alias("replies"),
                       F.count(F.lit(1)).alias("_n"), F.bool_and("unscored").alias("_u"))
                  .select(*SCOPE, "user_id", "period", "likes", "replies",
                          ((F.col("_n") == 1) & F.col("_u")).alias("unscored")))
    else:
        weight = F.lit(7) - F.pmod(F.col("day"), F.lit(7))
        totals = (days.groupBy(*SCOPE, "user_id", F.floor(F.col("day") / 28).alias("period"))
                  .agg(F.sum(F.col("likes") * weight).alias("likes"),
                       F.sum(F.col("replies") * weight).alias("replies"),
                       F.sum(weight).alias("_w"), F.bool_and("unscored").alias("_u"))
                  .select(*SCOPE, "user_id", "period", "likes", "replies",
                          ((F.col("_w") == 1) & F.col("_u")).alias("unscored")))
    # a period is emitted when its last day closes; that day's label stamps it
    closing = labels.select(*SCOPE, F.floor((F.col("day") + 1 - span) / span).alias("period"),
                            "closed_at", ((F.col("day") + 1) % span == 0).alias("_last"))
    closing = closing.where("_last").drop("_last")
    scored = (totals.join(closing, [*SCOPE, "period"])
              .withColumn("score", _score(F.col("likes"), F.col("replies"), F.col("unscored"))))
    ranked = topk.top_k(scored, [*SCOPE, "period"], [F.desc("score"), F.asc("user_id")], k)
    return ranked.select(
        *SCOPE, (F.lit(o) + F.col("period").cast("bigint") * F.lit(span * DAY_MS).cast("bigint")).cast("bigint").alias("window_start"),
        F.col("closed_at").cast("bigint").alias("closed_at"), "rank", "user_id",
        F.col("likes").cast("bigint").alias("likes"), F.col("replies").cast("bigint").alias("replies"),
        "score")


def rankings(typed: DataFrame, horizons=("1d", "7d", "28d"), origin: str = "2018-01-01",
             k: int = TOP_K) -> dict[str, DataFrame]:
    days, labels = day_state(typed, origin)
    return {h: period_rankings(days, labels, h, origin, k) for h in horizons}


def report_lines(ranked: dict[str, DataFrame]) -> DataFrame:
    """Rankings as text lines stamped by the closing row: ``closed_at[{user=Score: x}, ...]``.

    One row per horizon and emitted period (file_name, horizon, window_start,
    closed_at, line); the scores are written as shortest round-trip doubles.
    """
    from threadscope.plans.reports import user_lines
    out = None
    for horizon, df in ranked.items():
        tagged = df.select(*SCOPE, F.lit(horizon).alias("horizon"), "window_start", "closed_at",
                           "rank", "user_id", "score")
        lines = user_lines(tagged.withColumn("_period", F.col("window_start"))
                           .withColumn("window_start", F.col("closed_at")).drop("closed_at"),
                           extra_keys=[*SCOPE, "_period"])
        lines = lines.select(*SCOPE, "horizon", F.col("_period").alias("window_start"),
                             F.col("window_start").alias("closed_at"), "line")
        out = lines if out is None else out.unionByName(lines)
    return out


def write_reports(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Write the as-coded rankings as one text output per horizon (a new version)."""
    from threadscope.plans.reports import write_lines
    lines = report_lines(rankings(tables.typed_archive(spark, data_dir)))
    return write_lines(lines.select("horizon", F.col("closed_at").alias("window_start"), "line"),
                       out_path, replace=True)


# ---- entry points reading a data folder -------------------------------------------

def top_users_as_coded_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings(tables.typed_archive(spark, data_dir), ("1d",))["1d"]


def top_users_as_coded_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings(tables.typed_archive(spark, data_dir), ("7d",))["7d"]


def top_users_as_coded_28d(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings(tables.typed_archive(spark, data_dir), ("28d",))["28d"]


def user_influence_as_coded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, week and 28-day rankings on one untagged feed, stamped by the closing row."""
    parts = rankings(tables.typed_archive(spark, data_dir))
    out = None
    for part in parts.values():
        part = part.select(*SCOPE, "closed_at", "rank", "user_id", "score")
        out = part if out is None else out.unionByName(part)
    return out
