"""Batch URL rankings and spike detection over the stored access log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_seconds, zeroifnull

from shopsignal.functions.lines import access_events
from shopsignal.functions.times import DAY, EVENT_TIME, MINUTE, floor_to_interval
from shopsignal.functions.windows import SlidingWindow
from shopsignal.operators.timeline import SLICE, TimeSlices
from shopsignal.plans.traffic.log import (
    TOP_URLS,
    URL_RANKING_SCHEMA,
    URL_WINDOW,
    rank_hot_urls,
    is_get,
    load_requests,
)
from shopsignal.sources.feeds import ACCESS_LINES
from shopsignal.sources.tables import read_table, upsert_windows
from shopsignal.workspace import new_scratch_path

SPIKE_BASELINE_MINUTES = 30
SPIKE_FACTOR = 5
SPIKE_MIN_REQUESTS = 5


def backfill_hot_urls(
    spark: SparkSession,
    source: str,
    table: str,
    *,
    window: SlidingWindow = URL_WINDOW,
    top: int = TOP_URLS,
    zone: str = "UTC",
) -> None:
    """Upsert URL rankings from a stored access log, replacing the windows it covers."""
    requests = access_events(ACCESS_LINES.lines(spark, source), zone)
    upsert_windows(rank_hot_urls(requests, window, top), table)


def hot_urls_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return a table of the three most requested URLs per sliding minute."""
    table_path = new_scratch_path(spark, "hot-urls")
    backfill_hot_urls(spark, ACCESS_LINES.path(data_dir), table_path)
    return read_table(spark, table_path, URL_RANKING_SCHEMA)


def url_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes in which a URL gets at least 5 requests and 5x its trailing 30-minute mean.

    The first 30 minutes of the log have no baseline and produce no rows.
    """
    lookback = SPIKE_BASELINE_MINUTES * MINUTE
    minute_counts = (
        load_requests(spark, data_dir)
        .filter(is_get())
        .groupBy("url", floor_to_interval(EVENT_TIME, MINUTE).alias("minute"))
        .agg(count("*").alias("cnt"))
    )
    # Referencing `cnt` keeps both subplans identical, so that they share one scan and shuffle.
    first_minute = minute_counts.filter(col("cnt") > 0).agg(F.min("minute")).scalar()

    day_slices = TimeSlices(DAY, before=lookback)
    baseline_window = (
        Window.partitionBy("url", SLICE).orderBy("minute").rangeBetween(-lookback, -1)
    )
    cnt = col("cnt")
    previous_cnt = col("previous_cnt")
    return (
        day_slices.assign(minute_counts, "minute")
        .withColumn("previous_cnt", zeroifnull(F.sum(cnt).over(baseline_window)))
        .filter(day_slices.owns("minute") & (col("minute") >= first_minute + lookback))
        .filter(cnt >= SPIKE_MIN_REQUESTS)
        .filter(cnt * SPIKE_BASELINE_MINUTES >= previous_cnt * SPIKE_FACTOR)
        .select(
            timestamp_seconds("minute").alias("minute_start"), "url", cnt, previous_cnt
        )
    )
