"""Tests for duration parsing, date conversion and window arithmetic."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from shopsignal.functions.times import (
    to_local_time,
    utc_midnight_epoch,
    parse_duration,
    format_time,
    to_utc_date,
)
from shopsignal.functions.windows import SlidingWindow
from tests.support.brute_force import window_ends
from tests.support.compare import collect_sorted_rows


@pytest.mark.parametrize(
    "text, seconds",
    [("90", 90), ("2s", 2), ("5m", 300), ("1 hour", 3600), (" 2 Days ", 172800)],
)
def test_parses_valid_durations(text, seconds):
    assert parse_duration(text) == seconds


@pytest.mark.parametrize("text", ["", "m", "-5", "1.5h", "3 weeks", "10ms"])
def test_rejects_invalid_durations(text):
    with pytest.raises(ValueError):
        parse_duration(text)


@pytest.mark.parametrize("size, slide", [(0, 0), (5, 0), (5, 6)])
def test_rejects_invalid_windows(size, slide):
    with pytest.raises(ValueError):
        SlidingWindow(size, slide)


@pytest.mark.parametrize("size, slide", [(12, 3), (5, 5), (7, 3)])
def test_first_and_last_window_ends_match_brute_force(spark, size, slide):
    window = SlidingWindow(size, slide)
    ends_df = spark.range(-20, 20).select(
        "id", window.first_end("id"), window.last_end("id")
    )
    for time, first_end, last_end in collect_sorted_rows(ends_df):
        assert list(range(first_end, last_end + 1, slide)) == window_ends(
            time, size, slide
        )


def test_formats_time_as_utc_in_session_timezone_dst_gap(spark):
    time = lit(utc_midnight_epoch(date(2025, 3, 9)) + 9000)
    row = spark.range(1).select(format_time(time), to_utc_date(time)).first()
    assert tuple(row) == ("2025-03-09 02:30:00", date(2025, 3, 9))


def test_local_time_follows_daylight_saving(spark):
    days = date(2025, 1, 1), date(2025, 7, 1)
    time_cols = [
        format_time(to_local_time(lit(utc_midnight_epoch(day)), "Europe/Berlin"))
        for day in days
    ]
    row = spark.range(1).select(*time_cols).first()
    assert tuple(row) == ("2025-01-01 01:00:00", "2025-07-01 02:00:00")
