"""Influence scoring expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of likes and of replies received in the influence score.
LIKE_WEIGHT = Decimal("0.3")
REPLY_WEIGHT = Decimal("0.7")
# Editor's picks earn this many percent more likes (integer, truncated).
PICK_BONUS_PERCENT = 10
# Only this exact comment type earns the bonus.
DIRECT_COMMENT_TYPE = "comment"


def bonus_likes(recommendations: Column, editors_selection: Column, comment_type: Column,
                percent: int = PICK_BONUS_PERCENT) -> Column:
    """Likes after the editor's-pick bonus.

    ``r + (r * percent) div 100`` with truncating integer division, for a
    picked row whose comment type is exactly 'comment'; else ``r``.
    """
    picked = F.coalesce(editors_selection & (comment_type == F.lit(DIRECT_COMMENT_TYPE)),
                        F.lit(False))
    gain = truncating_div(recommendations * F.lit(percent), 100)
    return F.when(picked, recommendations + gain).otherwise(recommendations)


def truncating_div(num: Column, den: int) -> Column:
    """Integer division truncating toward zero, as SQL ``div`` does."""
    q = (F.abs(num) - F.pmod(F.abs(num), F.lit(den))) / F.lit(den)
    return (F.signum(num) * q).cast("bigint")


def exact_score(likes: Column, replies: Column, like_weight: Decimal = LIKE_WEIGHT,
                reply_weight: Decimal = REPLY_WEIGHT) -> Column:
    """Weighted score as an exact decimal, so that equal scores tie exactly."""
    return (likes.cast("decimal(20,0)") * F.lit(like_weight).cast("decimal(2,1)")
            + replies.cast("decimal(20,0)") * F.lit(reply_weight).cast("decimal(2,1)"))
