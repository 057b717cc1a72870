"""Event-time arithmetic on epoch milliseconds.

Everything here is independent of the session time zone: windows are
epoch-aligned UTC windows computed with integer arithmetic, and local-time
slots convert the instant explicitly to the requested zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Periods of the influence rankings count from this UTC midnight.
DEFAULT_ORIGIN = "2018-01-01"


def origin_ms(origin: str = DEFAULT_ORIGIN) -> int:
    """A UTC date (YYYY-MM-DD) as epoch milliseconds."""
    d = _dt.datetime.strptime(origin, "%Y-%m-%d").replace(tzinfo=_dt.timezone.utc)
    return int(d.timestamp() * 1000)


def to_millis(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(ts)


def window_start_ms(ts: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start (epoch ms) of the tumbling window of ``size_ms`` holding ``ts``.

    Windows are half-open [start, start + size) and aligned to
    ``offset_ms`` modulo ``size_ms`` (0: aligned to the epoch).
    """
    ms = to_millis(ts)
    return ms - F.pmod(ms - F.lit(offset_ms), F.lit(size_ms))


def floor_to(ms: Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Round epoch milliseconds down to a multiple of ``size_ms`` (shifted by offset)."""
    return ms - F.pmod(ms - F.lit(offset_ms), F.lit(size_ms))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(
        F.floor(to_millis(ts) / F.lit(DAY_MS)).cast("int"))


def hour_of_day(ts: Column | str, zone: str = "UTC") -> Column:
    """Hour (0-23) of an instant on the wall clock of ``zone``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    local = ts if zone == "UTC" else F.from_utc_timestamp(ts, zone)
    return F.pmod(F.floor(F.unix_seconds(local) / F.lit(3600)), F.lit(24)).cast("int")


def slot_of_day(ts: Column | str, zone: str = "UTC", width_hours: int = 2) -> Column:
    """First hour of the ``width_hours`` slot of the day holding ``ts``."""
    h = hour_of_day(ts, zone)
    return (F.floor(h / F.lit(width_hours)) * F.lit(width_hours)).cast("int")

