"""Reply crediting: who receives a reply, resolved with equi-joins.

Rows are ordered within a *scope* (an archive file, or a topic partition) by
a *sequence* column (``line_no`` or ``msg_offset``); "earlier" means a smaller
sequence in the same scope. A first-level reply credits the author of the
latest earlier direct comment it answers; a second-level reply credits the
thread's root author through the latest earlier credited first-level reply.

The joins are plain shuffled equi-joins on (scope, comment id). A thread with
very many replies makes one join key hot on the reply side only; the other
side holds one row per comment copy, so adaptive skew-join splitting applies.
Each copy covers the positions up to the next copy of the same comment, so a
reply meets exactly one of them and nothing has to be grouped afterwards.
Roots are never broadcast: their number grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions.scoring import bonus_likes


def _with_next_copy(comments: DataFrame, scope: Sequence[str], seq: str) -> DataFrame:
    """Comments with `_next`, the position of the next copy of the same comment (NULL for the last)."""
    copies = Window.partitionBy(*scope, "comment_id").orderBy(seq)
    return comments.withColumn("_next", F.lead(seq).over(copies))


def _answers(seq: str, parent_seq: str) -> Column:
    """Whether the copy at `parent_seq` is the latest one before the reply at `seq`."""
    return (F.col(parent_seq) < F.col(seq)) & (F.col("_next").isNull() | (F.col(seq) <= F.col("_next")))


def influence_rows(typed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows usable for scoring: likes after the pick bonus, known likes and author.

    Rows with NULL likes or author are dropped before any reply is matched,
    so their replies find no parent.
    """
    likes = bonus_likes(F.col("recommendations"), F.col("editors_selection"),
                        F.col("comment_type"))
    return (typed.where(F.col("recommendations").isNotNull() & F.col("user_id").isNotNull())
            .select(*keys, "created_at", "comment_id", "user_id", "depth", "in_reply_to",
                    likes.alias("likes")))


def direct_credits(valid: DataFrame, scope: Sequence[str], seq: str) -> DataFrame:
    """Credits of first-level replies to the author of the direct comment answered.

    Output: scope, seq, comment_id, root_id, credited_user_id, created_at,
    root_created_at and root_seq (the credited direct comment's time and position).
    """
    scope = list(scope)
    roots = _with_next_copy(valid.where(F.col("depth") == 1), scope, seq).select(
        *[F.col(c).alias(f"_r_{c}") for c in scope], "_next",
        F.col("comment_id").alias("root_id"), F.col(seq).alias("root_seq"),
        F.col("user_id").alias("credited_user_id"), F.col("created_at").alias("root_created_at"))
    replies = valid.where(F.col("depth") == 2).select(*scope, seq, "comment_id", "in_reply_to",
                                                      "created_at")
    cond = [F.col(c) == F.col(f"_r_{c}") for c in scope]
    cond += [F.col("in_reply_to") == F.col("root_id"), _answers(seq, "root_seq")]
    return replies.join(roots, cond).select(*scope, seq, "comment_id", "root_id", "credited_user_id",
                                            "created_at", "root_created_at", "root_seq")


def nested_credits(valid: DataFrame, direct: DataFrame, scope: Sequence[str], seq: str) -> DataFrame:
    """Credits of second-level replies to the root author, via a credited parent.

    The latest earlier credited first-level reply answered supplies root and
    credited user; depth 4 and deeper never score.
    """
    scope = list(scope)
    parents = _with_next_copy(direct, scope, seq).select(
        *[F.col(c).alias(f"_p_{c}") for c in scope], "_next",
        F.col("comment_id").alias("_parent_id"), F.col(seq).alias("_parent_seq"),
        "root_id", "credited_user_id", "root_seq")
    replies = valid.where(F.col("depth") == 3).select(*scope, seq, "comment_id", "in_reply_to",
                                                      "created_at")
    cond = [F.col(c) == F.col(f"_p_{c}") for c in scope]
    cond += [F.col("in_reply_to") == F.col("_parent_id"), _answers(seq, "_parent_seq")]
    return replies.join(parents, cond).select(*scope, seq, "comment_id", "root_id", "credited_user_id",
                                              "created_at", "root_seq")


def first_comment_flags(valid: DataFrame, scope: Sequence[str], seq: str) -> DataFrame:
    """Valid direct comments flagged as their author's first in the scope.

    The first sequence per (scope, user) is found by a partially aggregated
    ``min``, so a power user's many comments never meet in one task.
    """
    scope = list(scope)
    direct = valid.where(F.col("depth") == 1).select(*scope, seq, "user_id")
    firsts = direct.groupBy(*scope, "user_id").agg(F.min(seq).alias("_first"))
    return (direct.join(firsts, [*scope, "user_id"])
            .select(*scope, seq, "user_id", (F.col(seq) == F.col("_first")).alias("first_comment")))


def orphans(typed: DataFrame, scope: Sequence[str], seq: str) -> DataFrame:
    """Replies (depth 2 or 3) without an earlier valid parent of depth one less.

    reason: 'parent_later' when parents exist only later in the scope,
    'parent_invalid' when only earlier parents with unusable likes or author
    exist, 'missing' otherwise. Parent facts are pre-aggregated per
    (scope, comment id, depth), so every reply joins at most one row.
    """
    scope = list(scope)
    valid = F.col("recommendations").isNotNull() & F.col("user_id").isNotNull()
    parents = (typed.where(F.col("depth").isin(1, 2))
               .groupBy(*scope, F.col("comment_id").alias("_pid"), F.col("depth").alias("_pdepth"))
               .agg(F.min(seq).alias("_first_any"), F.max(seq).alias("_last_any"),
                    F.min(F.when(valid, F.col(seq))).alias("_first_valid")))
    replies = typed.where(F.col("depth").isin(2, 3)).select(*scope, seq, "comment_id",
                                                             "in_reply_to", "depth")
    j = replies.join(parents.withColumnRenamed("_pid", "in_reply_to")
                     .withColumn("_pdepth", F.col("_pdepth") + 1)
                     .withColumnRenamed("_pdepth", "depth"),
                     [*scope, "in_reply_to", "depth"], "left")
    s = F.col(seq)
    earlier_valid = F.coalesce(F.col("_first_valid") < s, F.lit(False))
    earlier_any = F.coalesce(F.col("_first_any") < s, F.lit(False))
    later_any = F.coalesce(F.col("_last_any") > s, F.lit(False))
    reason = (F.when(earlier_any, F.lit("parent_invalid"))
              .when(later_any, F.lit("parent_later"))
              .otherwise(F.lit("missing")))
    return (j.where(~earlier_valid)
            .select(*scope, seq, "comment_id", "in_reply_to", "depth", reason.alias("reason")))
