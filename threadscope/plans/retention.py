"""Author retention: weekly cohorts of new commenters and who of them comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.functions.timeparts import DAY_MS, DEFAULT_ORIGIN, origin_ms, window_start_ms
from threadscope.sources import tables

WEEK_MS = 7 * DAY_MS


def cohorts(typed: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """cohort_start, weeks_later, authors, cohort_size.

    An author's cohort is the week of the first comment by creation time. Comments are reduced
    to one row per author and week before anything else, so a busy author weighs no more than
    the number of weeks.
    """
    week = window_start_ms("created_at", WEEK_MS, origin_ms(origin) % WEEK_MS)
    active = typed.where(F.col("user_id").isNotNull()).select("user_id", week.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    counts = (active.withColumn("cohort_start", first)
              .groupBy("cohort_start", ((F.col("week") - F.col("cohort_start")) / WEEK_MS).cast("int").alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("authors")))
    # every author of a cohort is active in its first week
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("authors"))).over(Window.partitionBy("cohort_start"))
    return counts.withColumn("cohort_size", size)


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekly cohort of new commenters, how many still comment in each later week."""
    return cohorts(tables.typed_archive(spark, data_dir))
