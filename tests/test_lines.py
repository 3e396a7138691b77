"""Test behavior and access log parsing. All lines, including malformed ones, are synthetic."""

import pytest
from pyspark.errors import PySparkException

from shopsignal.functions.lines import (
    access_events,
    behavior_events,
    parse_access_lines,
    parse_behavior_lines,
)
from shopsignal.sources.feeds import BEHAVIOR_LINES
from tests.support.compare import collect_sorted_rows

BEHAVIOR_REJECTION_REASONS = {
    "1,2,3,pv,0": None,
    "1,2,3,,4102444799,": None,
    "-9223372036854775808,+9223372036854775807,-2147483648,pv,-0": None,
    f"{'0' * 40}1,2,3,pv,5": None,
    None: "too_few_fields",
    "": "too_few_fields",
    "x,2,3,pv": "too_few_fields",
    ",,,,": "bad_id",
    "user_id,item_id,category_id,behavior,event_time": "bad_id",
    " 1,2,3,pv,5": "bad_id",
    "1,2\t,3,pv,5": "bad_id",
    '"1",2,3,pv,5': "bad_id",
    "1,٢,3,pv,5": "bad_id",
    "1,+,3,pv,5": "bad_id",
    "9223372036854775808,2,3,pv,5": "bad_id",
    "1,2,2147483648,pv,5": "bad_id",
    "1,2,3,pv,": "bad_time",
    "1,2,3,pv,5.0": "bad_time",
    "1,2,3,pv,5 ": "bad_time",
    "1,2,3,pv,-1": "bad_time",
    "1,2,3,pv,4102444800": "bad_time",
}

LOG_TIMES = {
    "01/01/1970:00:00:00": 0,
    "29/02/2000:12:00:01": 951825601,
    "31/12/2099:23:59:59": 4102444799,
    "31/12/1969:23:59:59": None,
    "01/01/2100:00:00:00": None,
    "00/01/2025:00:00:00": None,
    "32/05/2015:10:05:03": None,
    "29/02/2025:10:05:03": None,
    "31/04/2025:10:05:03": None,
    "01/13/2025:10:05:03": None,
    "01/01/2025:24:00:00": None,
    "01/01/2025:23:59:60": None,
    "1/01/2025:10:05:03": None,
    "01/Jan/2025:10:05:03": None,
    "01/01/2025:10:05:03]": None,
    "０1/01/2025:10:05:03": None,
    "": None,
}


def create_lines_df(spark, lines):
    return BEHAVIOR_LINES.from_rows(spark, [(line,) for line in lines])


def test_behavior_parser_reports_rejection_reasons(spark):
    parsed_df = parse_behavior_lines(create_lines_df(spark, BEHAVIOR_REJECTION_REASONS))
    assert (
        dict(collect_sorted_rows(parsed_df.select("line", "reason")))
        == BEHAVIOR_REJECTION_REASONS
    )


def test_behavior_parser_normalizes_numbers_and_preserves_text(spark):
    events_df = behavior_events(
        create_lines_df(spark, ['+7,007,-3, "PV",12,extra,fields', "broken"])
    )
    assert collect_sorted_rows(events_df) == [(0, 7, 7, -3, ' "PV"', 12)]


def test_access_parser_validates_timestamp_value_and_format(spark):
    parsed_df = parse_access_lines(
        create_lines_df(
            spark, [f"a - - {timestamp} z GET /" for timestamp in LOG_TIMES]
        )
    )
    assert collect_sorted_rows(parsed_df.select("seq", "event_time")) == list(
        enumerate(LOG_TIMES.values())
    )


def test_access_parser_splits_on_single_spaces_only(spark):
    line = "a b c 01/01/1970:00:00:09 +0530 get /É?q=%41"
    variants = [
        f"{line} 200",
        line[1:],
        line.replace(" ", "  ", 1),
        line.replace(" /", "  /"),
    ]
    parsed_df = parse_access_lines(
        create_lines_df(spark, [*variants, line.replace(" ", "\t")])
    )
    reasons = [
        reason for _, reason in collect_sorted_rows(parsed_df.select("seq", "reason"))
    ]
    assert reasons == [None, None, "bad_time", "too_few_fields", "too_few_fields"]
    assert collect_sorted_rows(access_events(create_lines_df(spark, variants))) == [
        (0, "a", "b", 9, "get", "/É?q=%41"),
        (1, "", "b", 9, "get", "/É?q=%41"),
    ]


def test_access_parser_uses_configured_time_zone(spark):
    lines_df = create_lines_df(spark, ["a - - 01/01/1970:09:00:00 +0000 GET /"])
    assert access_events(lines_df, "Asia/Shanghai").first().event_time == 3600


@pytest.mark.parametrize("events", [behavior_events, access_events])
def test_strict_mode_raises_error_containing_malformed_line(spark, events):
    with pytest.raises(
        PySparkException, match=r"malformed line \(too_few_fields\): oops"
    ):
        events(create_lines_df(spark, ["oops"]), strict=True).filter(
            "event_time > 0"
        ).count()


def test_strict_mode_accepts_well_formed_lines(spark):
    events_df = behavior_events(create_lines_df(spark, ["1,2,3,pv,4"]), strict=True)
    assert collect_sorted_rows(events_df) == [(0, 1, 2, 3, "pv", 4)]
