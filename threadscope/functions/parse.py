"""Column expressions that type raw comment fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by digits only: no spaces, no decimal point, no
# thousands separator. A plain cast would also accept " 5" or "5.0".
STRICT_INT_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: Column | str) -> Column:
    """Strict 32-bit integer parse; NULL when the text is not one.

    Accepts only an optional sign and digits, within -2^31 .. 2^31 - 1.
    """
    c = _col(c)
    return F.when(c.rlike(STRICT_INT_PATTERN), c.try_cast("int"))


def is_strict_int(c: Column | str) -> Column:
    """True when the text is a strict 32-bit integer (never NULL)."""
    return F.coalesce(strict_int(c).isNotNull(), F.lit(False))


def tolerant_count(c: Column | str) -> Column:
    """Likes or a user id: strict parse, with failures and -1 as NULL.

    The sentinel -1 marks an unusable value on the wire; in tables it is NULL.
    """
    return F.nullif(strict_int(c), F.lit(-1)).cast("bigint")


def flag(c: Column | str) -> Column:
    """Boolean flag that is true only for the text 'true' in any case."""
    return F.coalesce(F.lower(_col(c)) == F.lit("true"), F.lit(False))


def epoch_seconds_to_ts(c: Column) -> Column:
    """Epoch seconds (integral) to a UTC timestamp."""
    return F.timestamp_seconds(c.cast("bigint"))


def epoch_millis_to_ts(c: Column) -> Column:
    """Epoch milliseconds (integral) to a UTC timestamp."""
    return F.timestamp_millis(c.cast("bigint"))
