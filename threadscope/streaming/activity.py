"""Live time-of-day activity histograms from the comment topic.

Every decoded message advances event time, whatever its depth: instead of
filtering direct comments before the watermark (which would let filtered rows
stop advancing it), all messages are grouped by (day, slot) and only direct
comments are counted with ``count_if``; zero counts are dropped after the
windows close. Seven- and thirty-day windows re-window the daily counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from threadscope.functions.timeparts import slot_of_day
from threadscope.streaming.common import require_fresh_output

# horizon -> (size, slide) as Spark interval strings
HORIZONS = {"1d": None, "7d": ("7 days", "1 day"), "30d": ("30 days", "1 day")}

SLOT_SCHEMA = T.StructType([
    T.StructField("window_start", T.LongType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("n", T.LongType()),
])


def windowed_slots(decoded: DataFrame, horizon: str, zone: str = "UTC",
                   time_col: str = "created_at", delay: str = "0 seconds") -> DataFrame:
    """Streaming direct-comment counts per closed window and slot.

    ``time_col`` and ``delay`` choose the event time and its tolerated
    disorder, as for the article windows.
    """
    daily = (decoded.withWatermark(time_col, delay)
             .groupBy(F.window(time_col, "1 day").alias("w"),
                      slot_of_day(time_col, zone).alias("slot"))
             .agg(F.count_if(F.col("depth") == 1).alias("n")))
    spec = HORIZONS[horizon]
    if spec is not None:
        size, slide = spec
        daily = (daily.groupBy(F.window(F.window_time("w"), size, slide).alias("w"), "slot")
                 .agg(F.sum("n").alias("n")))
    return (daily.where(F.col("n") > 0)
            .select(F.unix_millis("w.start").alias("window_start"), "slot", "n"))


def start_slots(decoded: DataFrame, horizon: str, out_path: str, checkpoint_path: str,
                trigger: dict | None = None, zone: str = "UTC", time_col: str = "created_at",
                delay: str = "0 seconds") -> StreamingQuery:
    """Append closed-window slot counts of one horizon to a Parquet table.

    A new job fails if the output already exists; a job resuming from its
    checkpoint continues appending.
    """
    require_fresh_output(decoded.sparkSession, out_path, checkpoint_path)
    return (windowed_slots(decoded, horizon, zone, time_col, delay).writeStream.format("parquet")
            .option("path", out_path).option("checkpointLocation", checkpoint_path)
            .outputMode("append").trigger(**(trigger or {"availableNow": True})).start())
