"""Time arithmetic in epoch milliseconds. All results are independent of the host and session time zones."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = date(1970, 1, 1)
_MIN_DATE_MS = (date.min - _EPOCH).days * DAY_MS
_MAX_DATE_MS = (date.max - _EPOCH).days * DAY_MS


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_to(time: Column | str, width: int) -> Column:
    """Round ``time`` down to the start of its epoch-aligned interval. ``width`` must be in the same unit."""
    return _to_column(time) - F.pmod(time, F.lit(width))


def intervals_between(start: Column | str, end: Column | str, width: int) -> Column:
    """Return an array of the start times of all epoch-aligned intervals that overlap ``[start, end]``."""
    return F.sequence(floor_to(start, width), floor_to(end, width), F.lit(width))


def utc_date(time_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(_to_column(time_ms) / DAY_MS).cast("int"))


def hour_of_day(time_ms: Column | str) -> Column:
    """Return the fractional hours since UTC midnight."""
    return F.pmod(time_ms, F.lit(DAY_MS)) / HOUR_MS


def wall_clock_ms(timestamp_ntz: Column | str) -> Column:
    """Convert a timestamp without time zone, interpreted as UTC, to epoch milliseconds, rounding down."""
    elapsed = _to_column(timestamp_ntz) - F.lit(_EPOCH).cast("timestamp_ntz")
    return F.floor(elapsed.cast("decimal(18,6)") * SECOND_MS).cast("long")


def midnight_ms(day: date) -> int:
    """Return the start of a UTC date in epoch milliseconds."""
    return (day - _EPOCH).days * DAY_MS


def date_partition(time_ms: Column | str) -> Column:
    """Return the date partition key as an ISO string, clamped to the years 1 to 9999 so that keys sort correctly."""
    return utc_date(
        F.least(
            F.greatest(_to_column(time_ms), F.lit(_MIN_DATE_MS)), F.lit(_MAX_DATE_MS)
        )
    ).cast("string")


def hour_partition(time_ms: Column | str) -> Column:
    """Return the hour partition key: `date_partition` followed by the UTC hour, e.g. 2024-03-01T09."""
    return F.concat(
        date_partition(time_ms),
        F.lit("T"),
        F.lpad(F.floor(hour_of_day(time_ms)).cast("string"), 2, "0"),
    )


def iso_date(time_ms: int) -> str:
    """Return the `date_partition` key for a single epoch-millisecond value."""
    return (
        _EPOCH + timedelta(milliseconds=min(max(time_ms, _MIN_DATE_MS), _MAX_DATE_MS))
    ).isoformat()


def instant(time_ms: int) -> Column:
    """Return a timestamp literal. Filters comparing a stored timestamp with it are pushed down to the Parquet scan."""
    return F.timestamp_millis(F.lit(time_ms))
