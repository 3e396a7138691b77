"""Streaming jobs on the access log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    concat,
    count,
    inline,
    lit,
    pmod,
    struct,
    transform,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from shopsignal.functions.lines import access_events
from shopsignal.functions.reports import URL_LABELS
from shopsignal.functions.sketches import approx_top_k
from shopsignal.functions.times import HOUR, MINUTE
from shopsignal.functions.windows import WINDOW_END, SlidingWindow
from shopsignal.operators.ranking import REPORT_SCHEMA, top_n
from shopsignal.operators.windows import window_aggregates
from shopsignal.plans.traffic.log import (
    LOG_WATERMARK_DELAY,
    TOP_URLS,
    URL_WINDOW,
    is_get,
)
from shopsignal.sources.changes import ChangeTable
from shopsignal.sources.feeds import ACCESS_LINES
from shopsignal.streaming.replay import Replay, replay_job
from shopsignal.streaming.runs import (
    UNBOUNDED_WATERMARK_DELAY,
    CLOCK_COLUMN,
    StreamRun,
    Until,
)
from shopsignal.streaming.sinks import open_sink, make_ranking_sink
from shopsignal.streaming.windows import compute_updated_counts, start_ranking_query

# How long late data can still update a published count. The slowest log shippers lag 20 minutes.
ALLOWED_LATENESS = 30 * MINUTE

# Each hour's URLs are hash-partitioned across sketches with a fixed number of counters. Even if
# one sketch receives every request, its error is within 0.1% of the total request count.
NUM_URL_SKETCHES = 16
URL_SKETCH_CAPACITY = 3000
HOURLY_TOP_URLS = 10
# A full sketch evicts rare URLs. In case it finds too few heavy hitters, also keep one fallback URL
# per hash bucket. Filling a sketch takes thousands of URLs, so no bucket is empty by then.
RESERVE_SLOTS = 12

URL_COUNTS_SCHEMA = "window_end timestamp, url string, cnt bigint"
HOURLY_URLS_SCHEMA = (
    "window_end timestamp, rank int, url string, est_cnt bigint, requests bigint"
)


def run_hot_urls(
    spark: SparkSession,
    source: str,
    sink: str,
    run: StreamRun,
    *,
    window: SlidingWindow = URL_WINDOW,
    top: int = TOP_URLS,
    max_disorder: int = LOG_WATERMARK_DELAY,
    strict: bool = False,
    as_rows: bool = False,
    zone: str = "UTC",
) -> StreamingQuery:
    """Emit the most requested URLs of each window once, when the window closes.

    Requests of any HTTP method advance the watermark. `zone` is the log and report time zone.
    """
    requests = _stream_get_requests(spark, source, run, max_disorder, zone, strict)
    ranking_sink = make_ranking_sink(sink, "url", None if as_rows else URL_LABELS, zone)
    return start_ranking_query(run, requests, window, "url", top, ranking_sink)


def open_url_counts_table(path: str) -> ChangeTable:
    """Open the table maintained by `run_url_counts`.

    Keys are unique within a batch. Counts only increase, so the maximum is the latest value.
    """
    return ChangeTable(path, URL_COUNTS_SCHEMA, {"cnt": F.max}, unique_in_batch=True)


def run_url_counts(
    spark: SparkSession,
    source: str,
    table: str,
    run: StreamRun,
    *,
    window: SlidingWindow = URL_WINDOW,
    max_disorder: int = ALLOWED_LATENESS,
    zone: str = "UTC",
) -> StreamingQuery:
    """Maintain a table of request counts per URL and window, updating it as late data arrives.

    Each batch upserts the counts that changed in windows that are still open.
    """
    requests = _stream_get_requests(spark, source, run, max_disorder, zone, waits=False)
    counts_table = open_url_counts_table(table)

    def upsert_batch(updates: DataFrame, batch_id: str) -> None:
        watermark, _ = run.watermarks(spark, batch_id)
        counts_table.add(updates.filter(unix_seconds(WINDOW_END) > watermark), batch_id)

    return run.start(
        compute_updated_counts(requests, window, "url", run),
        upsert_batch,
        mode="update",
    )


def run_hourly_urls(
    spark: SparkSession,
    source: str,
    sink: str,
    run: StreamRun,
    *,
    max_disorder: int = LOG_WATERMARK_DELAY,
    zone: str = "UTC",
) -> StreamingQuery:
    """Estimate the top ten URLs per clock hour, with bounded state at any URL cardinality."""
    bucket = pmod(F.hash("url"), lit(RESERVE_SLOTS))
    fallback_urls = [F.min(when(bucket == i, col("url"))) for i in range(RESERVE_SLOTS)]
    sketches = window_aggregates(
        _stream_get_requests(spark, source, run, max_disorder, zone),
        SlidingWindow(HOUR, HOUR),
        [pmod(xxhash64("url"), lit(NUM_URL_SKETCHES)).alias("sketch")],
        {
            "frequent": approx_top_k("url", HOURLY_TOP_URLS, URL_SKETCH_CAPACITY),
            "reserve": array_compact(array(*fallback_urls)),
            "requests": count("*"),
        },
        CLOCK_COLUMN,
    )
    return run.start(
        sketches, lambda df, batch_id: open_sink(sink)(_rank_hourly_urls(df), batch_id)
    )


def hot_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full access log as a stream and return the hot URL reports."""
    return replay_job(spark, run_hot_urls, ACCESS_LINES.path(data_dir), REPORT_SCHEMA)


def url_window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the access log as a stream and return request counts per URL and sliding minute."""
    source = ACCESS_LINES.path(data_dir)
    replay = Replay.of(spark, source, until=Until.CAUGHT_UP)
    run_url_counts(
        spark, source, replay.output, replay.run, max_disorder=UNBOUNDED_WATERMARK_DELAY
    )
    return open_url_counts_table(replay.output).read(spark)


def approx_hot_urls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full access log as a stream and return the approximate top ten URLs per hour."""
    return replay_job(
        spark, run_hourly_urls, ACCESS_LINES.path(data_dir), HOURLY_URLS_SCHEMA
    )


def _stream_get_requests(
    spark: SparkSession,
    source: str,
    run: StreamRun,
    max_disorder: int,
    zone: str,
    strict: bool = False,
    waits: bool = True,
) -> DataFrame:
    requests = access_events(
        ACCESS_LINES.stream(spark, source, run.batch_limit), zone, strict
    )
    return run.watermarked(requests, max_disorder, keep=is_get(), waits=waits)


def _rank_hourly_urls(sketches: DataFrame) -> DataFrame:
    """Merge and rank each hour's sketches. Fallback URLs that are not heavy hitters count as 1."""

    def with_unit_count(url: Column) -> Column:
        return struct(url.alias("item"), lit(1).cast("bigint").alias("count"))

    fallback_urls = array_except("reserve", "frequent.item")
    candidates = concat("frequent", transform(fallback_urls, with_unit_count))
    url_counts = sketches.withColumn(
        "requests", F.sum("requests").over(Window.partitionBy(WINDOW_END))
    ).select(WINDOW_END, inline(candidates).alias("url", "est_cnt"), "requests")
    return top_n(url_counts, "url", HOURLY_TOP_URLS, "est_cnt")
