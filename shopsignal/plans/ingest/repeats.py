"""Deduplicate behavior events that clients sent more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopsignal.functions.times import DAY
from shopsignal.sources.feeds import BEHAVIOR_EVENTS
from shopsignal.streaming.replay import Replay
from shopsignal.streaming.runs import (
    UNBOUNDED_WATERMARK_DELAY,
    CLOCK_COLUMN,
    StreamRun,
    Until,
)
from shopsignal.streaming.sinks import open_sink

# Devices that were offline send their events up to two days late.
DEDUP_HORIZON = 2 * DAY

CLEAN_SCHEMA = "user_id bigint, item_id bigint, category_id int, behavior string, event_time bigint"


def run_behavior_dedupe(
    spark: SparkSession,
    source: str,
    sink: str,
    run: StreamRun,
    *,
    max_disorder: int = DEDUP_HORIZON,
) -> StreamingQuery:
    """Deduplicate behavior events, appending each to the sink as soon as it first arrives.

    An event stays in state until it is `max_disorder` seconds behind the maximum event time;
    anything older than that is dropped as late.
    """
    events = BEHAVIOR_EVENTS.stream(spark, source, run.batch_limit).drop("seq")
    deduplicated = (
        run.watermarked(events, max_disorder).dropDuplicates().drop(CLOCK_COLUMN)
    )
    return run.start(deduplicated, open_sink(sink))


def dedupe_behavior_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the behavior archive through the deduplication job and return its output."""
    source = BEHAVIOR_EVENTS.path(data_dir)
    replay = Replay.of(spark, source, until=Until.CAUGHT_UP)
    run_behavior_dedupe(
        spark, source, replay.output, replay.run, max_disorder=UNBOUNDED_WATERMARK_DELAY
    )
    return replay.result(CLEAN_SCHEMA)
