"""Top-k rows per group.

``row_number() <= k`` lets Spark plan a partial ``WindowGroupLimit`` before
the shuffle, so each task forwards at most k rows per group and a group with
millions of candidates never lands whole in one task. Streams, which have no
analytic functions, rank each micro-batch of closed windows with the same
function inside ``foreachBatch``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    The cut is strict: rows tied with the k-th are left out unless ``order``
    places them earlier, so ``order`` should end with a unique key.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))

