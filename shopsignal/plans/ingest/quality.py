"""Data quality checks and lateness profiling for the feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from shopsignal.functions.lines import access_events
from shopsignal.functions.times import EVENT_TIME
from shopsignal.operators.arrival import TIME_SEEN, with_time_seen
from shopsignal.sources.feeds import (
    ACCESS_LINES,
    BEHAVIOR_EVENTS,
    LOGIN_EVENTS,
    ORDER_EVENTS,
)
from shopsignal.workspace import materialized

# Per typed feed: the grouping key, the event type column, and the types its jobs recognize.
FEED_EXPECTATIONS = (
    (BEHAVIOR_EVENTS, "item_id", "behavior", ["pv", "cart", "fav", "buy"]),
    (LOGIN_EVENTS, "user_id", "event_type", ["success", "fail", "challenge"]),
    (ORDER_EVENTS, "order_id", "event_type", ["create", "pay", "modify", "cancel"]),
)

# Candidate watermark delays, in seconds, that the lateness profile compares.
LATENESS_THRESHOLDS = (0, 2, 10, 60, 900, 3600)


def count_quality_issues(
    events: DataFrame, key: str, type_col: str, known_types: list[str]
) -> DataFrame:
    """Return one row counting total rows, null keys, null times, unknown types and duplicates."""
    grouped = events.groupBy(events.drop("seq").columns).agg(count("*").alias("copies"))
    copies = col("copies")
    metrics = {
        "total_rows": copies,
        "null_keys": when(isnull(key), copies),
        "null_times": when(isnull(EVENT_TIME), copies),
        "unknown_types": when(col(type_col).isin(known_types), 0).otherwise(copies),
        "repeats": copies - 1,
    }
    return grouped.agg(
        *[zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items()]
    )


def profile_lateness(events: DataFrame) -> DataFrame:
    """Count the events that lag the maximum event time seen so far by more than each threshold."""
    event_times = events.select("seq", EVENT_TIME).filter(isnotnull(EVENT_TIME))
    lag = greatest(col(TIME_SEEN) - col(EVENT_TIME), lit(0))
    per_threshold = [
        struct(
            lit(threshold).alias("allowed_seconds"),
            count("*").alias("event_count"),
            count_if(lag > threshold).alias("late_count"),
            F.max(lag).alias("max_lag_seconds"),
        )
        for threshold in LATENESS_THRESHOLDS
    ]
    profile = with_time_seen(event_times).agg(array(*per_threshold).alias("profile"))
    return profile.select(inline("profile")).filter(col("event_count") > 0)


def event_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, null times, unknown types and duplicates in each typed feed."""
    return _union_feed_results(
        {
            feed.name: count_quality_issues(feed.load(spark, data_dir), *expectations)
            for feed, *expectations in FEED_EXPECTATIONS
        }
    )


def feed_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late events per feed and lateness threshold, to help choose a watermark delay."""
    feeds = {
        feed.name: feed.load(spark, data_dir)
        for feed in (BEHAVIOR_EVENTS, LOGIN_EVENTS, ORDER_EVENTS)
    }
    requests = access_events(ACCESS_LINES.load(spark, data_dir))
    feeds[ACCESS_LINES.name] = materialized(requests.select("seq", EVENT_TIME))
    return _union_feed_results(
        {name: profile_lateness(events) for name, events in feeds.items()}
    )


def _union_feed_results(results: dict[str, DataFrame]) -> DataFrame:
    labeled = [df.select(lit(name).alias("feed"), "*") for name, df in results.items()]
    return reduce(DataFrame.unionByName, labeled)
