"""The two alert rules for failed logins.

The burst rule considers only failures, so an intervening success does not reset a burst. The pair
rule requires two consecutive failures, so any intervening event prevents a match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shopsignal.operators.bursts import detect_bursts
from shopsignal.operators.sequences import match_consecutive
from shopsignal.operators.timeline import Timeline
from shopsignal.sources.feeds import LOGIN_EVENTS

BY_USER = Timeline(["user_id"])

FAIL, SUCCESS = "fail", "success"

BURST_GAP = 2
BURST_MIN_FAILURES = 2
PAIR_MAX_GAP = 2


def is_failure() -> Column:
    """True for events whose type is exactly `fail`."""
    return col("event_type") == FAIL


def is_success() -> Column:
    """True for events whose type is exactly `success`."""
    return col("event_type") == SUCCESS


def has_ip() -> Column:
    """True where `ip` is neither null nor empty."""
    return col("ip") != ""


def build_pair_stages() -> dict[str, Column]:
    """Build the pattern stages for the pair rule."""
    return {"first": is_failure(), "next": is_failure()}


def load_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stored login attempts with a non-null user ID and event time."""
    return LOGIN_EVENTS.load(spark, data_dir).filter(BY_USER.placed())


def detect_failure_bursts(
    logins: DataFrame, gap: int = BURST_GAP, min_failures: int = BURST_MIN_FAILURES
) -> DataFrame:
    """Return burst alerts with `user_id`, the `first` failure and the burst `size`."""
    return detect_bursts(logins.filter(is_failure()), BY_USER, gap, min_failures)


def detect_failure_pairs(logins: DataFrame, max_gap: int = PAIR_MAX_GAP) -> DataFrame:
    """Return pair alerts with `user_id` and the `first` and `next` failures."""
    return match_consecutive(logins, BY_USER, build_pair_stages(), max_gap)
