"""Timestamp, date and RFC 3339 helpers that use UTC regardless of the session time zone.

String arguments are column names or SQL expressions.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first and last epoch second of the years 1 to 9999.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_RFC3339_PATTERN = rf"^\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,9}})?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})\z"


def micros(dt: datetime) -> int:
    """Return microseconds since the epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal_sql(dt: datetime) -> str:
    """Build SQL for a timestamp literal. Naive datetimes are treated as UTC."""
    return f"timestamp_micros({micros(dt)})"


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal column. Naive datetimes are treated as UTC."""
    return F.expr(timestamp_literal_sql(dt))


def block_timestamp(seconds: str) -> Column:
    """Convert epoch seconds to a timestamp; null if the input is null or outside the years 1 to 9999."""
    return F.expr(
        f"timestamp_seconds(if({seconds} BETWEEN {FIRST_SECOND} AND {LAST_SECOND}, {seconds}, NULL))"
    )


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(cast(floor(unix_seconds({timestamp}) / 86400) AS int))"
    )


def period_start(timestamp: str, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its period, with periods aligned to the Unix epoch in UTC."""
    seconds = int(duration.total_seconds())
    return F.expr(
        f"timestamp_seconds(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), {seconds}))"
    )


def to_rfc3339(timestamp: str) -> Column:
    """Format a timestamp as RFC 3339, such as ``2025-03-27T08:05:09.120+00:00``.

    Uses the fewest fractional digits (0, 3 or 6) that preserve full precision.
    """
    wall_clock = f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    micros = f"pmod(unix_micros({timestamp}), 1000000)"
    width = f"CASE WHEN {micros} = 0 THEN 0 WHEN {micros} % 1000 = 0 THEN 4 ELSE 7 END"
    fraction = f"left(concat('.', lpad(cast({micros} AS string), 6, '0')), {width})"
    return F.expr(
        f"concat(replace(cast({wall_clock} AS string), ' ', 'T'), {fraction}, '+00:00')"
    )


def parse_rfc3339(text: str) -> Column:
    """Parse RFC 3339 text into a timestamp truncated to microseconds; null for malformed text or an invalid date.

    The UTC offset is applied arithmetically because Spark's parser is limited to 18 hours and RFC 3339 allows 23:59.
    """
    utc_text = f"if(endswith({text}, 'Z'), {text}, concat(left({text}, length({text}) - 6), 'Z'))"
    wall_clock = f"try_cast({utc_text} AS timestamp)"
    sign = f"if(substring({text}, -6, 1) = '-', -1, 1)"
    offset_minutes = f"try_cast(substring({text}, -5, 2) AS bigint) * 60 + try_cast(right({text}, 2) AS bigint)"
    epoch_micros = f"unix_micros({wall_clock}) - if(endswith({text}, 'Z'), 0, {sign} * ({offset_minutes})) * 60000000"
    in_range = f"{epoch_micros} BETWEEN {FIRST_SECOND * 10**6} AND {(LAST_SECOND + 1) * 10**6 - 1}"
    return F.expr(
        f"timestamp_micros(if({text} RLIKE r'{_RFC3339_PATTERN}' AND {in_range}, {epoch_micros}, NULL))"
    )
