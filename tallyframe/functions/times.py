"""Time helpers that do not depend on the session time zone.

Search-log times are ``timestamp_ntz`` wall-clock values, and traffic records carry epoch
milliseconds meant as UTC. Both are handled with NTZ arithmetic, so the same result comes out
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.fields import _col

# The milliseconds from 0001-01-01 00:00 to the end of 9999-12-31.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """``ts`` truncated to the hour, as ``timestamp_ntz``."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Whole microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    return micros_between(_epoch(), ts)


def utc_from_millis(ms: Column | str) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", _col(ms), _epoch())


def utc_hour_from_millis(ms: Column | str) -> Column:
    """Epoch milliseconds truncated to the hour, as a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("HOUR", F.floor(_col(ms) / F.lit(3_600_000)), _epoch())


def as_instant(ts: Column | str) -> Column:
    """A wall-clock ``timestamp_ntz`` read as UTC, as a ``timestamp`` instant (for watermarks)."""
    return F.timestamp_micros(epoch_micros(ts))


def as_wall_clock(ts: Column | str) -> Column:
    """A ``timestamp`` instant as its UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch())
