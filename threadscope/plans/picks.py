"""Readers' picks: the best-liked direct comments of each article."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.operators import topk
from threadscope.sources import tables

SHOWN = ["article_id", "comment_id", "user_id", "user_name", "created_at", "editors_selection"]


def best_liked(typed: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` direct comments with the most likes per article, and the replies each drew.

    A comment that was sent again counts once, with its latest record. Likes
    come without the editor's-pick bonus. Comments are ranked before replies
    are looked up, so only replies to ranked comments are counted.
    """
    known = typed.where((F.col("depth") == 1) & F.col("recommendations").isNotNull())
    latest = known.groupBy("file_name", "comment_id").agg(
        F.max_by(F.struct(*[c for c in SHOWN if c != "comment_id"], F.col("recommendations").alias("likes")), "line_no").alias("c"))
    order = [F.desc("likes"), F.asc("created_at"), F.asc("comment_id"), F.asc("file_name")]
    ranked = topk.top_k(latest.select("file_name", "comment_id", "c.*"), ["article_id"], order, k)
    asked = ranked.select("file_name", F.col("comment_id").alias("in_reply_to"))
    replies = (typed.select("file_name", "in_reply_to", "comment_id").join(asked, ["file_name", "in_reply_to"])
               .groupBy("file_name", F.col("in_reply_to").alias("_answered")).agg(F.count_distinct("comment_id").alias("replies")))
    same = (ranked["file_name"] == replies["file_name"]) & (ranked["comment_id"] == replies["_answered"])
    return ranked.join(replies, same, "left").select(
        "article_id", "rank", ranked["file_name"], "comment_id", "user_id", "user_name", "created_at", "editors_selection",
        F.col("likes").cast("bigint").alias("likes"), F.coalesce("replies", F.lit(0).cast("bigint")).alias("replies"))


def readers_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-liked direct comments of each article."""
    return best_liked(tables.typed_archive(spark, data_dir))
