"""Epoch-millisecond event times as text, dates and months, independent of the session zone.

Event times stay ``bigint`` epoch milliseconds throughout. For display they are floored to
whole seconds and turned into a zone-free ``TIMESTAMP_NTZ`` by adding seconds to the epoch,
then shifted into a named zone with ``convert_timezone``; nothing here reads
``spark.sql.session.timeZone``, so results do not change with the session's setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
# Before every event time.
FIRST_MS = -(2**62)

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_or_first(ms) -> Column:
    """An event time to compare by: a missing one comes before all others, as it does in sorting."""
    return F.coalesce(_col(ms), F.lit(FIRST_MS))


def floor_seconds(ms) -> Column:
    """Whole seconds since the epoch, floored (also for times before 1970)."""
    m = _col(ms)
    return F.floor(m / F.lit(1000)).cast("long")


def local_time(ms, zone: str = "UTC") -> Column:
    """Epoch milliseconds floored to the second, as wall-clock time in ``zone`` (TIMESTAMP_NTZ)."""
    utc_ntz = F.timestamp_add("SECOND", floor_seconds(ms), F.expr(_EPOCH_NTZ))
    if zone.upper() == "UTC":
        return utc_ntz
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ntz)


def friendly_date(ms, zone: str = "UTC") -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of an epoch-millisecond time in ``zone``."""
    return local_time(ms, zone).cast("string")


def utc_day(ms) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return local_time(ms).cast("date")


def utc_month(ms) -> Column:
    """'yyyy-MM' of an epoch-millisecond time in UTC."""
    return F.substring(utc_day(ms).cast("string"), 1, 7)


def day_start_ms(day) -> Column:
    """Epoch milliseconds of UTC midnight at the start of a date column."""
    d = _col(day)
    return F.datediff(d, F.lit("1970-01-01").cast("date")).cast("long") * F.lit(DAY_MS)


def received_ms(col="received_at") -> Column:
    """An arrival timestamp as epoch milliseconds, floored."""
    return F.unix_millis(_col(col))
