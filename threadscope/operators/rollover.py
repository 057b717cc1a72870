"""Which open period each row lands in when rows, not clocks, close periods.

A consumer keeps one open period (day) index ``d``, starting at 0. Each row is
counted in the open period, and afterwards, if the row's own period index
``c`` lies beyond the open one (``c > d``), the open period closes and ``d``
advances by exactly one. Late rows (``c <= d``) never close anything and a row
far ahead closes only one period, so after a gap the index catches up one row
at a time.

The recurrence ``d' = d + [c > d]`` is sequential, but for a fixed block of
rows the map from the index on entry to the index on exit is a function on
the small range of period indexes (0..K, K = one past the largest ``c``).
Such functions compose, so:

1. each block of at most ``block_size`` consecutive rows computes its table
   (Arrow batches, numpy) in parallel;
2. tables are composed in a tree of fan-in ``fan_in`` per stream, giving each
   block its entry index without ever gathering a whole stream in one task;
3. each block replays its rows from its entry index.

Work per task is bounded by ``block_size`` rows or ``fan_in`` tables of K+1
integers, whatever the stream length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadscope.session import cut_lineage

DEFAULT_BLOCK = 50_000
DEFAULT_FAN_IN = 1024


def _field_types(df: DataFrame, cols: Sequence[str]) -> list[T.StructField]:
    return [df.schema[c] for c in cols]


def assign_open_period(df: DataFrame, scope: Sequence[str], seq: str, period_col: str,
                       block_size: int = DEFAULT_BLOCK, fan_in: int = DEFAULT_FAN_IN
                       ) -> DataFrame:
    """Add ``open_period`` (int) and ``closes`` (bool) to every row.

    ``period_col`` is the row's own period index (integer, may be negative);
    rows are taken in ``seq`` order within each ``scope`` stream.
    """
    scope = list(scope)
    top = df.agg(F.max(period_col)).first()[0]
    k = max(int(top) if top is not None else 0, 0) + 1
    rows = df.withColumn("_blk", F.floor(F.col(seq) / F.lit(block_size)).cast("bigint"))
    keys = _field_types(rows, scope)
    table_schema = T.StructType(keys + [T.StructField("node", T.LongType()),
                                        T.StructField("table", T.ArrayType(T.IntegerType()))])

    def leaf_table(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(seq)
        states = np.arange(k + 1, dtype=np.int64)
        for c in pdf[period_col].to_numpy(dtype=np.int64):
            states += c > states
        out = {c: [pdf[c].iloc[0]] for c in scope}
        out["node"] = [int(pdf["_blk"].iloc[0])]
        out["table"] = [np.minimum(states, k).astype(np.int32).tolist()]
        return pd.DataFrame(out)

    def compose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("node")
        acc = np.arange(k + 1, dtype=np.int64)
        for table in pdf["table"]:
            acc = np.asarray(table, dtype=np.int64)[acc]
        out = {c: [pdf[c].iloc[0]] for c in scope}
        out["node"] = [int(pdf["_parent"].iloc[0])]
        out["table"] = [acc.astype(np.int32).tolist()]
        return pd.DataFrame(out)

    # each level is materialised in the checkpoint folder: it is read again
    # by the next level, by the size check and by the prefix pass
    level = cut_lineage(rows.select(*scope, "_blk", seq, period_col)
                        .groupBy(*scope, "_blk").applyInPandas(leaf_table, table_schema))
    levels = [level]
    while level.groupBy(*scope).count().agg(F.max("count")).first()[0] > 1:
        level = cut_lineage(
            level.withColumn("_parent", F.floor(F.col("node") / F.lit(fan_in)).cast("bigint"))
            .groupBy(*scope, "_parent").applyInPandas(compose, table_schema))
        levels.append(level)

    start_schema = T.StructType(keys + [T.StructField("node", T.LongType()),
                                        T.StructField("start", T.IntegerType())])

    def prefix(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("node")
        d = int(pdf["_parent_start"].iloc[0])
        starts = []
        for table in pdf["table"]:
            starts.append(d)
            d = int(table[d])
        out = {c: pdf[c].tolist() for c in scope}
        out["node"] = pdf["node"].tolist()
        out["start"] = starts
        return pd.DataFrame(out)

    # the single top node of each stream starts at period 0
    starts = levels[-1].select(*scope, "node", F.lit(0).cast("int").alias("start"))
    for lower in reversed(levels[:-1]):
        parent = F.floor(F.col("node") / F.lit(fan_in)).cast("bigint")
        children = lower.withColumn("_parent", parent).join(
            starts.select(*scope, F.col("node").alias("_parent"),
                          F.col("start").alias("_parent_start")), [*scope, "_parent"])
        starts = children.groupBy(*scope, "_parent").applyInPandas(prefix, start_schema)

    out_schema = T.StructType(_field_types(rows, scope) + [
        rows.schema[seq], T.StructField("open_period", T.IntegerType()),
        T.StructField("closes", T.BooleanType())])

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(seq)
        d = int(pdf["start"].iloc[0])
        opened, closes = [], []
        for c in pdf[period_col].to_numpy(dtype=np.int64):
            opened.append(d)
            step = bool(c > d)
            closes.append(step)
            d += step
        out = {c: pdf[c].tolist() for c in scope}
        out[seq] = pdf[seq].tolist()
        out["open_period"] = opened
        out["closes"] = closes
        return pd.DataFrame(out)

    placed = (rows.select(*scope, "_blk", seq, period_col)
              .join(starts.withColumnRenamed("node", "_blk"), [*scope, "_blk"])
              .groupBy(*scope, "_blk").applyInPandas(replay, out_schema))
    return df.join(placed, [*scope, seq])
