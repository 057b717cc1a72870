"""Loading the raw tables from a data folder.

A data folder holds one Parquet table per name: ``comment_archive`` (raw CSV
records), ``comment_feed`` (raw topic messages), ``topic_dump`` (the same from a
topic with several partitions) and ``articles`` (the
catalogue). Paths are always passed in by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ARCHIVE = "comment_archive"
FEED = "comment_feed"
TOPIC_DUMP = "topic_dump"
ARTICLES = "articles"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw archive records: 15 text fields as written, with file name and line number."""
    return load(spark, data_dir, ARCHIVE)


def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw topic messages: partition, offset, key, publication time and payload."""
    return load(spark, data_dir, FEED)


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, ARTICLES)


def typed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, typed archive comments of a data folder."""
    from threadscope.sources import archive
    return archive.accepted(raw_archive(spark, data_dir))


def typed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, decoded topic messages of a data folder."""
    from threadscope.sources import feed
    return feed.accepted(raw_feed(spark, data_dir))
