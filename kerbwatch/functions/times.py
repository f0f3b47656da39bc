"""Time helpers based on UTC epoch seconds. All are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    greatest,
    lit,
    pmod,
    replace,
    try_subtract,
    unix_seconds,
    when,
)

from kerbwatch.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 3600
DAY = 86400

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_LOCAL = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"
_ISO_ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"
_DIGEST_TIME = r"\A[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def period_number(ts: ColumnOrName, seconds: int) -> Column:
    """Floor-divide ``ts`` by ``seconds``. The result is exact, including for times before 1970."""
    ts = as_column(ts)
    return call_function("div", ts, lit(seconds)) - (ts % seconds < 0).cast("bigint")


def period_start(ts: ColumnOrName, seconds: int) -> Column:
    """Round ``ts`` down to a multiple of ``seconds``.

    Values below the smallest 64-bit multiple are clamped to it to avoid overflow.
    """
    return greatest(period_number(ts, seconds), lit(-(2**63 // seconds))) * seconds


def hour_start(ts: ColumnOrName = "ts") -> Column:
    return period_start(ts, HOUR).alias("hour_ts")


def day_start(ts: ColumnOrName = "ts") -> Column:
    return period_start(ts, DAY).alias("day_ts")


def hour_of_day(ts: ColumnOrName = "ts") -> Column:
    return pmod(period_number(ts, HOUR), 24).cast("int").alias("hour_of_day")


def week_number(ts: ColumnOrName = "ts") -> Column:
    """Return the week index since the epoch, with weeks starting on Monday."""
    return period_number(period_number(ts, DAY) + _EPOCH.weekday(), 7)


def is_weekend(ts: ColumnOrName = "ts") -> Column:
    days_since_monday = pmod(period_number(ts, DAY) + _EPOCH.weekday(), 7)
    return days_since_monday >= 5


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start``, clamped to the 64-bit range so that an extreme timestamp cannot fail the job."""
    start, end = as_column(start), as_column(end)
    limit = when(end > start, 2**63 - 1).when(end < start, -(2**63))
    return coalesce(try_subtract(end, start), limit)


def utc_date(instant: ColumnOrName) -> Column:
    return date_from_unix_date(period_number(unix_seconds(instant), DAY).cast("int"))


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` timestamp with optional fraction and zone (default UTC); null if invalid."""
    text = as_column(text)
    zoned_text = when(text.rlike(_ISO_LOCAL + r"\z"), concat(text, lit("Z"))).when(
        text.rlike(_ISO_LOCAL + _ISO_ZONE + r"\z"), text
    )
    return zoned_text.try_cast("timestamp_ltz")


def parse_digest_time(text: ColumnOrName) -> Column:
    """Parse UTC ``yyyy/MM/dd HH:mm:ss`` as epoch seconds. Return null for other formats or invalid dates."""
    text = as_column(text)
    timestamp_ntz = replace(text, lit("/"), lit("-")).try_cast("timestamp_ntz")
    since_epoch = timestamp_ntz - lit("1970-01-01").cast("timestamp_ntz")
    return when(text.rlike(_DIGEST_TIME), since_epoch.cast("bigint"))


def parse_instant(text: str) -> datetime:
    """Parse an ISO 8601 string as a timezone-aware datetime, assuming UTC if it has no zone."""
    instant = datetime.fromisoformat(text)
    return instant.astimezone(UTC) if instant.tzinfo else instant.replace(tzinfo=UTC)


def format_instant(instant: datetime) -> str:
    """Format a timezone-aware datetime as ISO 8601 in UTC, omitting fractional seconds if zero."""
    return instant.astimezone(UTC).replace(tzinfo=None).isoformat()


def instant_from_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)


def epoch_micros(instant: datetime) -> int:
    return (instant - _EPOCH) // timedelta(microseconds=1)


def epoch_seconds(instant: datetime | str) -> int:
    """Convert a datetime or ISO 8601 string to epoch seconds, rounding down."""
    return (
        epoch_micros(parse_instant(instant) if isinstance(instant, str) else instant)
        // 1_000_000
    )
