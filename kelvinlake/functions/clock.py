"""Time arithmetic in epoch microseconds.

Hours and dates are always in UTC regardless of the session time zone, which ``to_date`` and
``date_trunc`` do not guarantee.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for ``window`` and ``withWatermark``."""
    return f"{to_micros(duration)} microseconds"


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers without floating-point error, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_to(value: Column, step: int | Column) -> Column:
    """Round ``value`` towards negative infinity to a multiple of ``step``."""
    return value - F.pmod(value, step)


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Return the start of the epoch-aligned period that contains ``timestamp``."""
    return F.timestamp_micros(floor_to(F.unix_micros(timestamp), to_micros(period)))


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the period that contains ``timestamp``, counted from the epoch."""
    period_micros = to_micros(period)
    return integer_divide(
        floor_to(F.unix_micros(timestamp), period_micros), period_micros
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(period_number(timestamp, HOUR), 24).cast("int")


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to ``timestamp``, ignoring daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of ``unit``."""
    return micros_between(start, end) / to_micros(unit)


def latest_time(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum timestamp in ``column``, or ``None`` if there is none. Runs one job."""
    max_micros = df.agg(F.unix_micros(F.max(column))).first()[0]
    return None if max_micros is None else EPOCH + max_micros * MICROSECOND
