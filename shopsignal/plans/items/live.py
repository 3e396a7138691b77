"""Streaming hot item rankings from the behavior topic, emitted as each window closes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopsignal.functions.lines import behavior_events
from shopsignal.functions.reports import ITEM_LABELS
from shopsignal.functions.windows import SlidingWindow
from shopsignal.operators.ranking import REPORT_SCHEMA
from shopsignal.plans.items.views import (
    ITEM_RANKING_SCHEMA,
    ITEM_WINDOW,
    TOP_ITEMS,
    VIEW,
    has_behavior,
)
from shopsignal.sources.feeds import BEHAVIOR_LINES, BEHAVIOR_TOPIC
from shopsignal.sources.topics import KafkaTopic, Topic, open_topic
from shopsignal.streaming.replay import Replay
from shopsignal.streaming.runs import UNBOUNDED_WATERMARK_DELAY, StreamRun
from shopsignal.streaming.sinks import make_ranking_sink
from shopsignal.streaming.windows import start_ranking_query
from shopsignal.workspace import new_scratch_path


def run_hot_items(
    spark: SparkSession,
    topic: Topic,
    sink: str,
    run: StreamRun,
    *,
    window: SlidingWindow = ITEM_WINDOW,
    top: int = TOP_ITEMS,
    max_disorder: int = 0,
    latest: bool | None = None,
    strict: bool = False,
    as_rows: bool = False,
    zone: str = "UTC",
) -> StreamingQuery:
    """Emit each window's most viewed items once, when the window closes.

    Any well-formed line can advance the watermark, so windows close even when no views arrive.
    A view more than `max_disorder` seconds late is dropped from windows that have already closed.
    By default, Kafka topics start at the `latest` offsets and file-based topics at the earliest.
    """
    latest = isinstance(topic, KafkaTopic) if latest is None else latest
    events = behavior_events(run.subscribe(spark, topic, latest), strict)
    views = run.watermarked(events, max_disorder, keep=has_behavior(VIEW))
    ranking_sink = make_ranking_sink(
        sink, "item_id", None if as_rows else ITEM_LABELS, zone
    )
    return start_ranking_query(run, views, window, "item_id", top, ranking_sink)


def run_publish_and_rank(
    spark: SparkSession,
    source: str,
    topic: Topic,
    sink: str,
    run: StreamRun,
    *,
    window: SlidingWindow = ITEM_WINDOW,
    top: int = TOP_ITEMS,
    max_disorder: int = UNBOUNDED_WATERMARK_DELAY,
) -> StreamingQuery:
    """Publish a behavior file to a topic and stream that topic into a hot items table.

    A resumed run does not republish. Parallel publishing does not preserve line order, so the
    default watermark delay is unbounded: no line is late and rankings are emitted at end of input.
    """
    run.refuse_endless_wait(max_disorder)
    stream_id = run.stream_id(spark)
    run.once(
        spark,
        "published",
        lambda: topic.publish(BEHAVIOR_LINES.lines(spark, source), stream_id),
    )
    options = {"window": window, "top": top, "max_disorder": max_disorder}
    return run_hot_items(spark, topic, sink, run, latest=False, as_rows=True, **options)


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the entire stored topic and return the hot item reports."""
    source = BEHAVIOR_TOPIC.path(data_dir)
    replay = Replay.of(spark, source)
    run_hot_items(
        spark,
        open_topic(source),
        replay.output,
        replay.run,
        max_disorder=UNBOUNDED_WATERMARK_DELAY,
    )
    return replay.result(REPORT_SCHEMA)


def publish_and_rank_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behavior file through a new topic and return the hot items table."""
    source = BEHAVIOR_LINES.path(data_dir)
    replay = Replay.of(spark, source)
    topic = open_topic(new_scratch_path(spark, "topics"))
    run_publish_and_rank(spark, source, topic, replay.output, replay.run)
    return replay.result(ITEM_RANKING_SCHEMA)
