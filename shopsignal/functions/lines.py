"""Parsing and validation of raw behavior and access log lines, for batch and streaming.

`parse_*` keeps every input row and records why a line is malformed in `reason` (null for valid
lines); the parsed columns of a malformed line are undefined. `behavior_events` and
`access_events` return only the valid rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    make_date,
    raise_error,
    split,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_seconds,
    when,
)

from shopsignal.functions.fences import filter_with_barrier, with_columns_once
from shopsignal.functions.times import DAY, EVENT_TIME, HOUR, MAX_EVENT_TIME, MINUTE

LINE = "line"
REASON = "reason"

TOO_FEW_FIELDS = "too_few_fields"
BAD_ID = "bad_id"
BAD_TIME = "bad_time"

# ASCII digits with an optional sign; a cast alone would also accept surrounding whitespace.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Access log timestamp, dd/MM/yyyy:HH:mm:ss, limited to the years 1970 to 2099.
LOG_TIME_PATTERN = (
    r"\A[0-3][0-9]/(?:0[1-9]|1[0-2])/(?:19[7-9][0-9]|20[0-9][0-9])"
    r":(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)

_FIELDS = "_fields"


def parse_behavior_lines(lines: DataFrame) -> DataFrame:
    """Type lines of `user_id,item_id,category_id,behavior,event_time`.

    Fields are neither unquoted nor trimmed, and further fields are ignored.
    """
    parsed_df = with_columns_once(
        lines.withColumn(_FIELDS, split(LINE, ",", 6)),
        user_id=_parse_integer(_get_field(0), "bigint"),
        item_id=_parse_integer(_get_field(1), "bigint"),
        category_id=_parse_integer(_get_field(2), "int"),
        behavior=_get_field(3),
        event_time=_parse_integer(_get_field(4), "bigint"),
    )
    bad_id = isnull("user_id") | isnull("item_id") | isnull("category_id")
    bad_time = isnull(EVENT_TIME) | ~col(EVENT_TIME).between(0, MAX_EVENT_TIME)
    reason = (
        when(_get_field(4).isNull(), TOO_FEW_FIELDS)
        .when(bad_id, BAD_ID)
        .when(bad_time, BAD_TIME)
    )
    return parsed_df.withColumn(REASON, reason).drop(_FIELDS)


def parse_access_lines(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse `ip user - time offset method url` lines, delimited by single spaces.

    The time is interpreted as local time in `zone`; the offset field is not trusted.
    """
    parsed_df = with_columns_once(
        lines.withColumn(_FIELDS, split(LINE, " ", 8)),
        ip=_get_field(0),
        user_id=_get_field(1),
        event_time=_parse_log_time(_get_field(3), zone),
        method=_get_field(5),
        url=_get_field(6),
    )
    missing_url = isnull("url") | (col("url") == "")
    reason = when(missing_url, TOO_FEW_FIELDS).when(isnull(EVENT_TIME), BAD_TIME)
    return parsed_df.withColumn(REASON, reason).drop(_FIELDS)


def get_valid_rows(parsed_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid parsed rows. Malformed lines are dropped, or fail the job if `strict`."""
    is_valid = isnull(REASON)
    if not strict:
        return parsed_df.filter(is_valid).drop(LINE, REASON)
    error = raise_error(format_string("malformed line (%s): %s", REASON, LINE))
    return filter_with_barrier(parsed_df, when(is_valid, True).otherwise(error)).drop(
        LINE, REASON
    )


def get_malformed_rows(parsed_df: DataFrame, *source_cols: str) -> DataFrame:
    """Return the raw malformed lines with their rejection reason and `source_cols`."""
    return parsed_df.filter(isnotnull(REASON)).select(*source_cols, LINE, REASON)


def behavior_events(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse raw behavior lines and return the valid events."""
    return get_valid_rows(parse_behavior_lines(lines), strict)


def access_events(
    lines: DataFrame, zone: str = "UTC", strict: bool = False
) -> DataFrame:
    """Parse raw access log lines and return the valid requests."""
    return get_valid_rows(parse_access_lines(lines, zone), strict)


def _get_field(index: int) -> Column:
    return get(_FIELDS, index)


def _parse_integer(field: Column, data_type: str) -> Column:
    return when(field.rlike(INTEGER_PATTERN), field.try_cast(data_type))


def _parse_log_time(field: Column, zone: str) -> Column:
    """Parse a log time to epoch seconds, or null. Fixed positions avoid a per-row formatter."""

    def parse_int(position: int, length: int = 2) -> Column:
        return field.substr(position, length).try_cast("int")

    day = parse_int(1)
    date = date_add(make_date(parse_int(7, 4), parse_int(4), lit(1)), day - 1)
    time_of_day = parse_int(12) * HOUR + parse_int(15) * MINUTE + parse_int(18)
    epoch_seconds = unix_date(date).cast("bigint") * DAY + time_of_day
    if zone != "UTC":
        epoch_seconds = unix_seconds(
            to_utc_timestamp(timestamp_seconds(epoch_seconds), zone)
        )
    is_valid_date = day.between(1, 28) | (dayofmonth(date) == day)
    return when(field.rlike(LOG_TIME_PATTERN), when(is_valid_date, epoch_seconds))
