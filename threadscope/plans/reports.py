"""Text reports in the original line layouts, and their writers.

Layouts (window starts are epoch milliseconds):

* articles, 7 days: ``(start,[(article,n), (article,n)])``
* articles, 1 hour and 24 hours: ``start,[(article,n), (article,n)]``
* activity: ``(start,{slot=n, slot=n})``, slots ascending
* users: ``start[{user=Score: x}, {user=Score: x}]``, x the shortest decimal
  of the double score

Each line gathers one window's ranked rows (at most k of them, or at most 12
slots), so the per-window collection is bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.plans import activity, articles, influence
from threadscope.session import cut_lineage, scratch_path
from threadscope.sources import outputs, tables


def _joined(entries: Column) -> Column:
    return F.array_join(entries, ", ")


def article_lines(ranked: DataFrame, horizon: str) -> DataFrame:
    """horizon, window_start, line for one horizon's top-article rows."""
    entries = F.transform(
        F.sort_array(F.collect_list(F.struct("rank", "article_id", "n"))),
        lambda e: F.concat(F.lit("("), e["article_id"], F.lit(","), e["n"].cast("string"),
                           F.lit(")")))
    body = F.concat(F.col("window_start").cast("string"), F.lit(",["), _joined(F.col("_e")),
                    F.lit("]"))
    line = F.concat(F.lit("("), body, F.lit(")")) if horizon == "7d" else body
    return (ranked.groupBy("window_start").agg(entries.alias("_e"))
            .select(F.lit(horizon).alias("horizon"), "window_start", line.alias("line")))


def slot_lines(counts: DataFrame, horizon: str) -> DataFrame:
    """horizon, window_start, line for one horizon's slot counts."""
    entries = F.transform(
        F.sort_array(F.collect_list(F.struct("slot", "n"))),
        lambda e: F.concat(e["slot"].cast("string"), F.lit("="), e["n"].cast("string")))
    line = F.concat(F.lit("("), F.col("window_start").cast("string"), F.lit(",{"),
                    _joined(F.col("_e")), F.lit("})"))
    return (counts.groupBy("window_start").agg(entries.alias("_e"))
            .select(F.lit(horizon).alias("horizon"), "window_start", line.alias("line")))


def user_lines(rankings: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """horizon, window_start, line for tagged user rankings.

    ``extra_keys`` are further grouping columns kept in the output (the
    window start then only labels the line).
    """
    keys = [*(extra_keys or []), "horizon", "window_start"]
    entries = F.transform(
        F.sort_array(F.collect_list(F.struct("rank", "user_id", "score"))),
        lambda e: F.concat(F.lit("{"), e["user_id"].cast("string"), F.lit("=Score: "),
                           e["score"].cast("string"), F.lit("}")))
    line = F.concat(F.col("window_start").cast("string"), F.lit("["), _joined(F.col("_e")),
                    F.lit("]"))
    return (rankings.groupBy(*keys).agg(entries.alias("_e"))
            .select(*keys, line.alias("line")))


def write_lines(lines: DataFrame, path: str, replace: bool = True) -> str:
    """Write one text output per horizon (``horizon=<h>``), lines by window start.

    With ``replace`` each run writes a new version below ``path`` that
    supersedes the older ones (read with ``outputs.read_latest``); without it
    the write fails if ``path`` exists. Returns the folder written.
    """
    folder = outputs.new_version(path) if replace else path
    (lines.repartition("horizon").sortWithinPartitions("horizon", "window_start")
     .select("horizon", "line").write.mode("errorifexists").partitionBy("horizon").text(folder))
    return folder


def all_article_lines(comments: DataFrame) -> DataFrame:
    out = None
    for h in articles.HORIZONS:
        part = article_lines(articles.top_articles(comments, h), h)
        out = part if out is None else out.unionByName(part)
    return out


def all_slot_lines(comments: DataFrame) -> DataFrame:
    out = None
    for h in activity.HORIZON_DAYS:
        part = slot_lines(activity.slot_windows(comments, h), h)
        out = part if out is None else out.unionByName(part)
    return out


def _written(lines: DataFrame, purpose: str) -> DataFrame:
    """Write the text outputs to a fresh folder and return the lines with their windows."""
    lines = cut_lineage(lines)
    write_lines(lines, f"{scratch_path(lines.sparkSession, purpose)}/lines", replace=False)
    return lines


# ---- entry points reading a data folder -------------------------------------------

def article_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-article reports as text lines, per horizon and window."""
    return _written(all_article_lines(tables.typed_archive(spark, data_dir)), "article-reports")


def slot_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity histograms as text lines, per horizon and window."""
    return _written(all_slot_lines(tables.typed_archive(spark, data_dir)), "slot-reports")


def user_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """User rankings as text lines, per horizon and period."""
    return _written(user_lines(influence.combined_rankings(influence.stable_valid_rows(spark, data_dir))), "user-reports")


def write_article_reports(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Replace the three article report outputs below ``out_path``."""
    write_lines(article_report_lines(spark, data_dir), out_path, replace=True)


def write_slot_reports(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the three activity report outputs; fails if ``out_path`` exists."""
    write_lines(slot_report_lines(spark, data_dir), out_path, replace=False)


def write_user_reports(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the three user-ranking outputs below ``out_path``."""
    write_lines(user_report_lines(spark, data_dir), out_path, replace=True)
