"""Event-time helpers that do not depend on the session time zone.

Readings carry ``datetime`` as epoch seconds.  Hours and dates are computed
with epoch arithmetic, so results are UTC whatever ``spark.sql.session.timeZone``
says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(seconds="datetime") -> Column:
    """Epoch seconds to a timestamp instant."""
    return F.timestamp_seconds(col_of(seconds))


def floor_seconds(seconds, step: int) -> Column:
    """Largest multiple of ``step`` at or below ``seconds`` (floor, also for negatives)."""
    s = col_of(seconds).cast("bigint")
    return s - F.pmod(s, F.lit(step))


def utc_hour_start(seconds="datetime") -> Column:
    return F.timestamp_seconds(floor_seconds(seconds, SECONDS_PER_HOUR))


def utc_date(seconds="datetime") -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(col_of(seconds).cast("bigint") / SECONDS_PER_DAY).cast("int"))


def epoch_micros(ts) -> Column:
    return F.unix_micros(col_of(ts))


def ts_hour_start(ts) -> Column:
    """UTC hour of a timestamp."""
    m = epoch_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(3_600_000_000)))


def ts_utc_date(ts) -> Column:
    m = epoch_micros(ts)
    return F.date_from_unix_date(((m - F.pmod(m, F.lit(86_400_000_000))) / 86_400_000_000).cast("int"))


def whole_seconds_between(later_ts, earlier_seconds) -> Column:
    """``later_ts`` minus epoch seconds ``earlier_seconds``, in whole seconds rounded down."""
    diff = epoch_micros(later_ts) - col_of(earlier_seconds).cast("bigint") * 1_000_000
    return ((diff - F.pmod(diff, F.lit(1_000_000))) / 1_000_000).cast("bigint")


def utc_date_parts(ts) -> tuple[Column, Column, Column]:
    """Year, month and day of a timestamp in UTC."""
    d = ts_utc_date(ts)
    return F.year(d), F.month(d), F.dayofmonth(d)
