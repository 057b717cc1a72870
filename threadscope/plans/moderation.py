"""Moderation workload: comments that wait for approval at each full hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.functions.timeparts import HOUR_MS
from threadscope.sources import tables

# Waits are cut into aligned blocks of 1, 2, 4, ... hours, up to 2 to this power.
LARGEST_BLOCK = 12


def waiting_hours(typed: DataFrame) -> DataFrame:
    """Hours ``[first, until)`` since the epoch at which a comment waits, each hour once per comment.

    Records of one comment may overlap (repeats and re-sent versions). In order of creation,
    each keeps only the hours after all earlier ones have ended, so an hour stays with the
    record that was created first.
    """
    created, approved = F.unix_millis("created_at"), F.unix_millis("approved_at")
    waits = (typed.groupBy("comment_id", created.alias("created"))
             .agg(F.ceil(F.max(approved) / HOUR_MS).alias("until"))
             .withColumn("first", F.ceil(F.col("created") / HOUR_MS))
             .where(F.col("first") < F.col("until")))
    earlier = Window.partitionBy("comment_id").orderBy("created").rowsBetween(Window.unboundedPreceding, -1)
    return (waits.withColumn("first", F.greatest("first", F.max("until").over(earlier)))
            .where(F.col("first") < F.col("until")).select("created", "first", "until"))


def backlog(typed: DataFrame) -> DataFrame:
    """as_of, waiting, oldest_created_at for every full hour with a waiting comment.

    A long wait is not copied to each of its hours: it is cut into a few aligned blocks, the
    blocks of all comments are added up, and only these totals are spread over their hours.
    """
    blocks = F.expr(f"""flatten(transform(sequence(0, {LARGEST_BLOCK}), k -> transform(
        filter(array(
            struct(k, cast(ceil(first / power(2, k)) as bigint) as block, true as odd_start),
            struct(k, cast(floor(until / power(2, k)) as bigint) - 1 as block, false as odd_start)),
          b -> k < {LARGEST_BLOCK} and pmod(b.block, 2) = if(b.odd_start, 1, 0)
               and ceil(first / power(2, k)) < floor(until / power(2, k))),
        b -> struct(b.k as k, b.block as block))))""")
    size = 2 ** LARGEST_BLOCK
    whole = F.expr(f"""transform(filter(sequence(cast(ceil(first / {size}) as bigint),
        greatest(cast(ceil(first / {size}) as bigint), cast(floor(until / {size}) as bigint))),
        b -> b < floor(until / {size})), b -> struct({LARGEST_BLOCK} as k, b as block))""")
    totals = (waiting_hours(typed).select("created", F.explode(F.concat(blocks, whole)).alias("b"))
              .groupBy("b.k", "b.block").agg(F.count(F.lit(1)).alias("n"), F.min("created").alias("oldest")))
    hours = totals.select("n", "oldest", F.explode(F.expr(
        "sequence(block * cast(power(2, k) as bigint), (block + 1) * cast(power(2, k) as bigint) - 1)")).alias("hour"))
    return (hours.groupBy("hour").agg(F.sum("n").alias("waiting"), F.min("oldest").alias("oldest"))
            .select(F.timestamp_millis(F.col("hour") * HOUR_MS).alias("as_of"), "waiting",
                    F.timestamp_millis("oldest").alias("oldest_created_at")))


def moderation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments awaiting approval at each full UTC hour, and since when the oldest has waited."""
    return backlog(tables.typed_archive(spark, data_dir))
