"""Duration and event-time helpers.

Event times are integer epoch seconds throughout the library and are converted to timestamps only
in results. Nothing here depends on the session time zone.
"""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EVENT_TIME = "event_time"

_UNITS = {"second": 1, "minute": MINUTE, "hour": HOUR, "day": DAY}
_DURATION = re.compile(r"(\d+)\s*([a-z]*)")


def parse_duration(text: str) -> int:
    """Parse a duration such as `90`, `5m` or `2 hours` into seconds."""
    match = _DURATION.fullmatch(text.strip().lower())
    if match:
        for unit, unit_seconds in _UNITS.items():
            if f"{unit}s".startswith(match[2]):
                return int(match[1]) * unit_seconds
    raise ValueError(f"not a duration: {text!r}")


def utc_midnight_epoch(day: date) -> int:
    """Return midnight UTC at the start of `day`, in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


# Valid event times fall in the years 1970 to 2099.
MAX_EVENT_TIME = utc_midnight_epoch(date(2100, 1, 1)) - 1


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def floor_to_interval(time: Column | str, interval: int) -> Column:
    """Round `time` down to the start of its epoch-aligned bucket of `interval` seconds."""
    return as_column(time) - pmod(time, lit(interval))


def to_utc_date(time: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(as_column(time) / DAY).cast("int"))


def to_local_time(time: Column | str, zone: str) -> Column:
    """Shift epoch seconds to local time, using the UTC offset of `zone` at that instant."""
    return unix_seconds(from_utc_timestamp(timestamp_seconds(time), zone))


def format_time(time: Column | str) -> Column:
    """Format epoch seconds as `yyyy-MM-dd HH:mm:ss`."""
    return timestamp_add("SECOND", time, lit("1970-01-01").cast("timestamp_ntz")).cast(
        "string"
    )


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add an exact number of seconds to a timestamp."""
    return timestamp_seconds(unix_seconds(timestamp) + seconds)
