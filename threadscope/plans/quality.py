"""Data-quality reports: thread structure and late-arrival audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadscope.operators import lateness, threads
from threadscope.sources import feed, tables

BOUNDED_DELAY_MS = 5_000


def thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct comment that starts each comment's thread, and the hops to it."""
    typed = tables.typed_archive(spark, data_dir)
    return threads.resolve_roots(typed, ["file_name"])


def thread_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct comments and deepest reply of every thread."""
    typed = tables.typed_archive(spark, data_dir)
    roots = threads.resolve_roots(typed, ["file_name"])
    return threads.thread_sizes(roots, typed, ["file_name"])


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows a zero-tolerance event-time replay would drop as late."""
    typed = tables.typed_archive(spark, data_dir).select(
        "file_name", "line_no", "comment_id", "created_at")
    return lateness.late_rows(typed, ["file_name"], "line_no", "created_at").select(
        "file_name", "line_no", "comment_id", "created_at", "watermark", "late_for_day")


def late_row_audit_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows late under an approval-time watermark with 5 s of tolerance."""
    typed = tables.typed_archive(spark, data_dir).select(
        "file_name", "line_no", "comment_id", "approved_at")
    return lateness.late_rows(typed, ["file_name"], "line_no", "approved_at",
                              delay_ms=BOUNDED_DELAY_MS).select(
        "file_name", "line_no", "comment_id", "approved_at", "watermark", "late_for_day")


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted topic messages that the per-message watermark rule treats as late."""
    decoded = feed.accepted(tables.raw_feed(spark, data_dir)).select(
        "topic_partition", "msg_offset", "comment_id", "created_at")
    return lateness.late_rows(decoded, ["topic_partition"], "msg_offset", "created_at").select(
        "topic_partition", "msg_offset", "comment_id", "created_at", "watermark", "late_for_day")
