"""Running computations along an arrival order, without a single-task window.

A window function partitioned only by the file (or topic partition) would put
a whole file into one task. Instead the order is cut into fixed-size blocks:
each block is summarised (count or maximum), a small per-file table of block
summaries yields the prefix over earlier blocks, and rows combine that prefix
with what precedes them in their own block or partition, which holds few
blocks of ``block_size`` order positions. Work and memory per task stay bounded
however large one file grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadscope.session import scratch_path

DEFAULT_BLOCK = 50_000


def _with_block(df: DataFrame, order_col: str, block_size: int) -> DataFrame:
    return df.withColumn("_block", F.floor(F.col(order_col) / F.lit(block_size)))


def prefix_max_before(df: DataFrame, group_cols: Sequence[str], order_col: str,
                      value: Column, out_col: str,
                      block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out_col``: the maximum of ``value`` over rows of the same group
    with a smaller ``order_col`` (NULL for the first row of a group).

    Rows sharing an order value do not see each other.
    """
    g = list(group_cols)
    rows = _with_block(df.withColumn("_v", value), order_col, block_size)
    blocks = rows.groupBy(*g, "_block").agg(F.max("_v").alias("_block_max"))
    earlier = Window.partitionBy(*g).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*g, "_block", F.max("_block_max").over(earlier).alias("_before_block"))
    within = (Window.partitionBy(*g, "_block").orderBy(order_col)
              .rangeBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_within", F.max("_v").over(within))
    out = rows.join(blocks, [*g, "_block"], "left")
    return (out.withColumn(out_col, F.greatest("_before_block", "_within"))
            .drop("_v", "_block", "_block_max", "_before_block", "_within"))


def ordinal(df: DataFrame, group_cols: Sequence[str], order_col: str, out_col: str,
            block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out_col``: 1-based position of each row within its group by ``order_col``.

    ``order_col`` must be unique within a group. The rows come back in order of group and
    ``order_col``, within and across partitions; those that lack one of these have no position
    and come last. The blocks are counted when this is called. The counts tell to which
    partition a block goes and how many rows of its group are in earlier ones, so that the rows
    themselves are shuffled and sorted once.
    """
    g = list(group_cols)
    rows = _with_block(df, order_col, block_size)
    blocks = (rows.dropna(subset=[*g, "_block"]).groupBy(*g, "_block").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_end", F.sum("_n").over(Window.orderBy(*g, "_block")))
              .select(*g, "_block", (F.col("_end") - F.col("_n")).alias("_start"),
                      F.floor((F.col("_end") - 1) / block_size).cast("int").alias("_part")))
    before = F.min("_start").over(Window.partitionBy("_part")) - F.min("_start").over(Window.partitionBy(*g))
    folder = scratch_path(df.sparkSession, "blocks")
    blocks.select(*g, "_block", "_part", before.alias("_before")).write.parquet(folder)
    blocks = df.sparkSession.read.parquet(folder)
    parts = (blocks.agg(F.max("_part")).first()[0] or 0) + 1
    placed = (rows.join(blocks, [*g, "_block"], "left")
              .repartitionById(parts + 1, F.coalesce("_part", F.lit(parts))).sortWithinPartitions(*g, order_col))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # the lower 33 bits count the rows of a partition
    return placed.withColumn(out_col, F.col("_before") + place + 1).drop("_block", "_part", "_before")
