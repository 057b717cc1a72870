"""Thread roots by pointer jumping.

Each comment points at its parent (``in_reply_to``, 0 for a direct comment).
Following parents one hop per join would need as many rounds as the deepest
thread. Pointer jumping replaces every pointer by its pointer's pointer each
round, so a chain of length L resolves in about log2(L) shuffled self-joins,
whatever the thread sizes. A comment leaves the rounds once its chain has
reached a direct comment or a missing one; when a round settles no further
comment, those that are left reply in a loop or lead into one.

Each round is materialised in the shared checkpoint folder, so a lost
executor never replays earlier rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.session import cut_lineage


def resolve_roots(typed: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Root comment id and hop count of every row.

    Output: the input rows' ``scope`` columns, ``line_no``, ``comment_id``,
    ``root_id`` and ``hops`` (NULL when a link is missing or the chain loops).
    A comment id has one parent: that of its row with the largest ``line_no``.
    Rows sharing a comment id share its root and hop count.
    """
    scope = list(scope)
    nodes = typed.groupBy(*scope, F.col("comment_id").alias("id")).agg(F.max_by("in_reply_to", "line_no").alias("ptr"))
    state = [*scope, "id", "ptr", "dist"]
    replies = nodes.where(F.coalesce(F.col("ptr") != 0, F.lit(True))).withColumn("dist", F.lit(1).cast("bigint"))
    pending = cut_lineage(replies.select(*state))
    direct = nodes.where(F.col("ptr") == 0).select(*scope, "id", F.lit(0).cast("bigint").alias("dist"), F.col("id").alias("root"))
    missing = pending.select(*scope, F.col("ptr").alias("id")).distinct().join(nodes, [*scope, "id"], "left_anti").select(
        *scope, "id", F.lit(0).cast("bigint").alias("dist"), F.lit(None).cast("bigint").alias("root"))
    settled, latest = [direct], direct.unionByName(missing)
    while True:
        # a pending comment points at another one, or at one that was settled just before
        ends = latest.select(*scope, F.col("id").alias("ptr"), F.col("dist").alias("_more"), "root", F.lit(True).alias("_done"))
        seen = cut_lineage(pending.join(ends, [*scope, "ptr"], "left"))
        latest = seen.where("_done").select(*scope, "id", (F.col("dist") + F.col("_more")).alias("dist"), "root")
        if latest.isEmpty():
            break
        settled.append(latest)
        pending = seen.where("_done is null").select(*state)
        jumps = pending.select(*scope, F.col("id").alias("ptr"), F.col("ptr").alias("_next"), F.col("dist").alias("_more"))
        pending = cut_lineage(pending.join(jumps, [*scope, "ptr"], "left").select(
            *scope, "id", F.coalesce("_next", "ptr").alias("ptr"),
            (F.col("dist") + F.coalesce("_more", F.lit(0))).alias("dist")))
    roots = settled[0]
    for done in settled[1:]:
        roots = roots.unionByName(done.where(F.col("root").isNotNull()))
    roots = roots.select(*scope, F.col("id").alias("comment_id"), F.col("root").alias("root_id"), F.col("dist").cast("int").alias("hops"))
    return typed.select(*scope, "line_no", "comment_id").join(roots, [*scope, "comment_id"], "left").select(
        *scope, "line_no", "comment_id", F.col("root_id").cast(typed.schema["comment_id"].dataType).alias("root_id"), "hops")


def thread_sizes(roots: DataFrame, typed: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Per thread: distinct comments (root included), deepest hop, root's article."""
    scope = list(scope)
    sizes = (roots.where(F.col("root_id").isNotNull())
             .groupBy(*scope, "root_id")
             .agg(F.count_distinct("comment_id").alias("comments"),
                  F.max("hops").alias("max_hops")))
    root_rows = (typed.where(F.col("in_reply_to") == 0)
                 .groupBy(*scope, F.col("comment_id").alias("root_id"))
                 .agg(F.max_by("article_id", "line_no").alias("article_id")))
    return (sizes.join(root_rows, [*scope, "root_id"], "left")
            .select(*scope, "root_id", "article_id", "comments", "max_hops"))
