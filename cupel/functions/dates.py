"""UTC date and timestamp helpers, independent of the session and system time zones."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    floor,
    inline,
    lit,
    pmod,
    struct,
    timestamp_millis,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# Epoch milliseconds of 1900-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MILLIS = -2_208_988_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

GRAINS = ("day", "week", "month")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(floor(unix_seconds(instant) / 3_600), lit(24)).cast("int")


def instant_of_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1900 to 9999."""
    return when(
        millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), timestamp_millis(millis)
    )


def explode_periods(start: Column | str, end: Column | str) -> Column:
    """Return the exact, signed duration from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def period_start(day: Column, grain: str) -> Column:
    """Truncate a date to the start of its day, week, month, quarter or year. Weeks start on Monday."""
    return day if grain == "day" else trunc(day, grain)


def each_period(day: Column, grains: Sequence[str] = GRAINS) -> Column:
    """Explode a date into one row of ``grain`` and ``period_start`` per grain."""
    periods = [
        struct(
            lit(grain).alias("grain"), period_start(day, grain).alias("period_start")
        )
        for grain in grains
    ]
    return inline(array(*periods))


def as_date(day: date | str) -> date:
    """Coerce a date or ISO date string to a date. Any other string raises ``ValueError``."""
    return date.fromisoformat(day) if isinstance(day, str) else day


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def midnight(day: date | str) -> datetime:
    """Return midnight UTC at the start of a date."""
    return datetime.combine(as_date(day), time(), UTC)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def is_in_date_range(instant: Column, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp is in an inclusive UTC date range, in a form that allows predicate pushdown."""
    return (instant >= midnight(start_date)) & (
        instant < midnight(end_date + timedelta(days=1))
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"
