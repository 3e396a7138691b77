"""Batch queries that measure how the watermark delay affects the URL ranking.

These queries advance the watermark after every log line, which is the worst case. A streaming job
advances it only between micro-batches, so the results are an upper bound on the data it drops.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, least, lit, timestamp_seconds

from shopsignal.functions.times import EVENT_TIME
from shopsignal.operators.arrival import TIME_SEEN, with_time_seen
from shopsignal.operators.contenders import RankingSpec
from shopsignal.operators.ranking import top_n
from shopsignal.operators.windows import window_totals
from shopsignal.plans.traffic.log import (
    LOG_WATERMARK_DELAY,
    TOP_URLS,
    URL_WINDOW,
    is_get,
    load_requests,
)
from shopsignal.workspace import materialized


def with_watermark(
    requests: DataFrame, max_disorder: int = LOG_WATERMARK_DELAY
) -> DataFrame:
    """Return GET requests with the `watermark` set by earlier requests of any HTTP method."""
    parsed = materialized(requests.select("seq", "method", "url", EVENT_TIME))
    watermarked = with_time_seen(parsed).withColumn(
        "watermark", col(TIME_SEEN) - max_disorder
    )
    return watermarked.filter(is_get()).select("seq", "url", EVENT_TIME, "watermark")


def late_access_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GET requests that arrive behind the watermark, with the number of windows missed."""
    closed_span = URL_WINDOW.first_end("watermark") - URL_WINDOW.first_end(EVENT_TIME)
    missed_windows = least(closed_span, lit(URL_WINDOW.size)) / URL_WINDOW.slide
    return (
        with_watermark(load_requests(spark, data_dir))
        .filter(col(EVENT_TIME) < col("watermark"))
        .select(
            "seq",
            "url",
            timestamp_seconds(EVENT_TIME).alias("ts"),
            (col("watermark") - col(EVENT_TIME)).alias("seconds_late"),
            missed_windows.cast("int").alias("missed_windows"),
        )
    )


def hot_urls_in_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hot URLs, counting each late request only in windows still open when it arrived."""
    requests = materialized(with_watermark(load_requests(spark, data_dir)).drop("seq"))
    spec = RankingSpec(URL_WINDOW, "url")
    # Requests that miss no window give the lower bound; counting all gives each URL's upper bound.
    late_count = count_if(URL_WINDOW.first_end(EVENT_TIME) <= col("watermark"))
    lower_bounds = spec.floors(spec.scores(requests, count("*") - late_count), TOP_URLS)
    candidates = spec.contenders(spec.scores(requests, count("*")), lower_bounds)
    candidate_requests = spec.events_of(requests, candidates)
    counts = window_totals(
        candidate_requests, URL_WINDOW, ["url"], ends_after=col("watermark")
    )
    return top_n(counts, "url", TOP_URLS)
