"""Unsupervised crawler detection.

Most IPs belong to humans, so each feature's mean and standard deviation across IPs give a baseline
for human browsing. A client is flagged as automated if it is an outlier on both timing and path
features. Neither is sufficient alone: a shared gateway has crawler-like timing but human-like
paths, and a user who visits unpopular pages still has human-like timing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    log,
    stddev_pop,
    when,
    xxhash64,
    zeroifnull,
)

from shopsignal.functions.times import EVENT_TIME, MINUTE, floor_to_interval
from shopsignal.operators.scans import OrderedScan
from shopsignal.operators.timeline import Timeline
from shopsignal.plans.traffic.log import (
    rank_hot_urls,
    is_static,
    load_requests,
    page_path,
)
from shopsignal.workspace import broadcast_if_small, materialized

# Minimum plausible dwell time for a human reading a page.
MIN_READING_SECONDS = 3
ACTIVITY_BUCKET_SECONDS = 10 * MINUTE
# Shrink each client's deviations toward zero as if it had also made this many average requests,
# so that a small sample cannot make it an outlier.
PRIOR_REQUESTS = 10
# Minimum z-score, on both timing and path features, for a client to be flagged.
OUTLIER_THRESHOLD = 3.0
# Crawlers inflate the standard deviation used to score them, so refit the baseline without them.
FIT_ITERATIONS = 3

TIMING_FEATURES = ("haste", "stamina")
PATH_FEATURES = ("obscurity", "repetition")


def classify_clients(requests: DataFrame) -> DataFrame:
    """Return `requests`, `timing_score`, `path_score` and an `automated` flag for each `ip`."""
    humans = clients = materialized(_build_client_features(requests))
    for _ in range(FIT_ITERATIONS):
        z_scores = _compute_z_scores(humans)
        timing_score = greatest(*[z_scores[name] for name in TIMING_FEATURES])
        path_score = greatest(*[z_scores[name] for name in PATH_FEATURES])
        is_automated = least(timing_score, path_score) >= OUTLIER_THRESHOLD
        humans = clients.filter(~is_automated)
    return clients.select(
        "ip",
        "requests",
        timing_score.alias("timing_score"),
        path_score.alias("path_score"),
        is_automated.alias("automated"),
    )


def crawler_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every client IP in the access log and flag the automated ones."""
    return classify_clients(load_requests(spark, data_dir))


def hot_urls_without_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most requested URLs per sliding minute, excluding crawler traffic."""
    requests = materialized(load_requests(spark, data_dir).drop("user_id"))
    crawlers = broadcast_if_small(
        classify_clients(requests).filter("automated").select("ip")
    )
    return rank_hot_urls(requests.join(crawlers, "ip", "left_anti"))


def _build_client_features(requests: DataFrame) -> DataFrame:
    """Compute per-IP features that are higher for crawlers than for humans.

    `haste` is the fraction of requests that fetch a page less than `MIN_READING_SECONDS` after the
    previous page. `stamina` is the log of the number of ten-minute buckets with a request.
    `obscurity` is the mean inverse request count of the requested pages. `repetition` is the
    fraction of requests that fetch the previous page again.
    """
    event_time = col(EVENT_TIME)
    page = col("page")
    page_id = when(~is_static(), xxhash64(page_path()))
    hits = materialized(requests.select("seq", "ip", event_time, page_id.alias("page")))
    lagged_hits = OrderedScan.fit(hits, Timeline(["ip"])).before(
        hits,
        latest={
            "last_page": page,
            "paged": when(page.isNotNull(), event_time),
            "active": event_time,
        },
    )
    is_short_dwell = page.isNotNull() & (
        event_time - col("paged") < MIN_READING_SECONDS
    )
    is_same_bucket = floor_to_interval(
        "active", ACTIVITY_BUCKET_SECONDS
    ) == floor_to_interval(event_time, ACTIVITY_BUCKET_SECONDS)
    request_count = count("*")
    return (
        lagged_hits.join(
            broadcast_if_small(hits.groupBy("page").count()), "page", "left"
        )
        .groupBy("ip")
        .agg(
            request_count.alias("requests"),
            (count_if(is_short_dwell) / request_count).alias("haste"),
            log(request_count - count_if(is_same_bucket)).alias("stamina"),
            avg(zeroifnull(1 / col("count"))).alias("obscurity"),
            (count_if(page == col("last_page")) / request_count).alias("repetition"),
        )
    )


def _compute_z_scores(baseline: DataFrame) -> dict[str, Column]:
    """Return each feature's z-score expression against `baseline`, with small-sample shrinkage."""
    features = TIMING_FEATURES + PATH_FEATURES
    shrinkage_factor = col("requests") / (col("requests") + PRIOR_REQUESTS)
    means = baseline.agg(*map(avg, features)).first()
    deviations = [
        (col(name) - mean) * shrinkage_factor for name, mean in zip(features, means)
    ]
    stddevs = baseline.agg(*map(stddev_pop, deviations)).first()
    return {
        name: deviation / (stddev or 1.0)
        for name, deviation, stddev in zip(features, deviations, stddevs)
    }
