"""Live most-discussed-article rankings from the comment topic.

Event time is ``created_at`` with a zero-delay watermark. Comments are first
counted per UTC hour and article; the 24-hour and seven-day horizons re-window
those hourly counts (``window_time`` of the hour) instead of copying raw rows
into every sliding window. Windows are emitted once, in append mode, when the
watermark passes their end. Each micro-batch of closed windows is ranked in
``foreachBatch`` (analytic functions are not available on streams) and
written to a per-batch folder, which makes the output exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from threadscope.plans.articles import rank_articles
from threadscope.streaming.common import batch_writer

# horizon -> (size, slide) as Spark interval strings
HORIZONS = {"1h": None, "24h": ("24 hours", "1 hour"), "7d": ("7 days", "1 day")}

COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.LongType()),
    T.StructField("article_id", T.StringType()),
    T.StructField("n", T.LongType()),
])
RANK_SCHEMA = T.StructType([
    T.StructField("window_start", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("article_id", T.StringType()),
    T.StructField("n", T.LongType()),
])


def windowed_counts(decoded: DataFrame, horizon: str, time_col: str = "created_at",
                    delay: str = "0 seconds") -> DataFrame:
    """Streaming counts per closed window and article: window_start, article_id, n.

    Event time is ``time_col`` with ``delay`` of tolerated disorder: by
    default the creation time with none; ``approved_at`` with "5 seconds" is
    the alternative bounded-disorder setting.
    """
    hourly = (decoded.withWatermark(time_col, delay)
              .groupBy(F.window(time_col, "1 hour").alias("w"), "article_id")
              .agg(F.count(F.lit(1)).alias("n")))
    spec = HORIZONS[horizon]
    if spec is not None:
        size, slide = spec
        hourly = (hourly.groupBy(F.window(F.window_time("w"), size, slide).alias("w"), "article_id")
                  .agg(F.sum("n").alias("n")))
    return hourly.select(F.unix_millis("w.start").alias("window_start"), "article_id", "n")


def start_counts(decoded: DataFrame, horizon: str, out_path: str, checkpoint_path: str,
                 trigger: dict | None = None, time_col: str = "created_at",
                 delay: str = "0 seconds") -> StreamingQuery:
    """Append closed-window counts of one horizon to a Parquet table."""
    return (windowed_counts(decoded, horizon, time_col, delay).writeStream.format("parquet")
            .option("path", out_path).option("checkpointLocation", checkpoint_path)
            .outputMode("append").trigger(**(trigger or {"availableNow": True})).start())


def start_ranking(decoded: DataFrame, horizon: str, out_path: str, checkpoint_path: str,
                  trigger: dict | None = None, k: int = 3, time_col: str = "created_at",
                  delay: str = "0 seconds") -> StreamingQuery:
    """Rank each closed window's articles and append the top ``k`` per batch."""
    rank: Callable[[DataFrame], DataFrame] = lambda batch: rank_articles(batch, k)
    return (windowed_counts(decoded, horizon, time_col, delay).writeStream
            .foreachBatch(batch_writer(out_path, rank))
            .option("checkpointLocation", checkpoint_path)
            .outputMode("append").trigger(**(trigger or {"availableNow": True})).start())
