"""Streaming jobs on typed behavior events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shopsignal.functions.sketches import hll_sketch
from shopsignal.functions.times import EVENT_TIME
from shopsignal.functions.windows import SlidingWindow
from shopsignal.operators.windows import window_aggregates
from shopsignal.plans.items.views import BUY, CART, ITEM_WINDOW, VIEW, has_behavior
from shopsignal.plans.shoppers.activity import (
    BY_SHOPPER,
    BY_SHOPPER_AND_ITEM,
    CART_DEADLINE,
    SESSION_GAP,
)
from shopsignal.session import read_with_split_limit
from shopsignal.sources.feeds import BEHAVIOR_EVENTS
from shopsignal.streaming import patterns
from shopsignal.streaming.ordering import start_ordered_query
from shopsignal.streaming.replay import Replay, replay_job
from shopsignal.streaming.runs import UNBOUNDED_WATERMARK_DELAY, CLOCK_COLUMN, StreamRun
from shopsignal.streaming.sinks import open_sink, make_routing_sink
from shopsignal.streaming.steps import MicroBatch
from shopsignal.streaming.windows import SESSION_SPLIT_BYTES, aggregate_sessions

BOUGHT, ABANDONED = "bought", "abandoned"

CART_SCHEMA = (
    "cart_seq bigint, user_id bigint, item_id bigint, cart_time bigint, outcome string, "
    "buy_time bigint"
)
VISIT_SCHEMA = (
    "user_id bigint, start_time bigint, end_time bigint, event_count bigint, views bigint, "
    "buys bigint"
)
AUDIENCE_SCHEMA = "window_end timestamp, views bigint, viewers bigint"


def run_cart_outcomes(
    spark: SparkSession,
    source: str,
    sink: str,
    abandoned_sink: str,
    run: StreamRun,
    *,
    deadline: int = CART_DEADLINE,
    max_disorder: int = 0,
) -> StreamingQuery:
    """Route carts purchased before the deadline to `sink` and the rest to `abandoned_sink`.

    A cart is marked abandoned once its deadline passes, even if the shopper has no later events.
    """

    def compute_cart_outcomes(ready_events: DataFrame, batch: MicroBatch) -> DataFrame:
        conditions = has_behavior(CART), has_behavior(BUY)
        return patterns.followed_by(
            ready_events, BY_SHOPPER_AND_ITEM, *conditions, deadline, batch
        ).select(
            col("opening.seq").alias("cart_seq"),
            "user_id",
            "item_id",
            col("opening.event_time").alias("cart_time"),
            when(col("in_time"), BOUGHT).otherwise(ABANDONED).alias("outcome"),
            col("closing.event_time").alias("buy_time"),
        )

    run.keep_fixed(spark, rule={"deadline": deadline})
    events = BEHAVIOR_EVENTS.stream(spark, source, run.batch_limit).drop("category_id")
    cart_and_buy_events = run.watermarked(
        events, max_disorder, keep=has_behavior(CART, BUY)
    )
    routing_sink = make_routing_sink(
        "outcome", {BOUGHT: sink, ABANDONED: abandoned_sink}
    )
    return start_ordered_query(
        run,
        cart_and_buy_events,
        BY_SHOPPER_AND_ITEM,
        compute_cart_outcomes,
        routing_sink,
    )


def run_shopper_visits(
    spark: SparkSession,
    source: str,
    sink: str,
    run: StreamRun,
    *,
    gap: int = SESSION_GAP,
    max_disorder: int = 0,
) -> StreamingQuery:
    """Sessionize shopper events and write each session once, after inactivity exceeds `gap`."""
    read_stream = partial(
        BEHAVIOR_EVENTS.stream, path=source, batch_limit=run.batch_limit
    )
    events = read_with_split_limit(spark, read_stream, SESSION_SPLIT_BYTES)
    aggregations = {
        "start_time": F.min(EVENT_TIME),
        "end_time": F.max(EVENT_TIME),
        "event_count": count("*"),
        "views": count_if(has_behavior(VIEW)),
        "buys": count_if(has_behavior(BUY)),
    }
    valid_events = run.watermarked(events, max_disorder, keep=BY_SHOPPER.placed())
    return run.start(
        aggregate_sessions(valid_events, "user_id", gap, aggregations, run),
        open_sink(sink),
    )


def run_audience(
    spark: SparkSession,
    source: str,
    sink: str,
    run: StreamRun,
    *,
    window: SlidingWindow = ITEM_WINDOW,
    max_disorder: int = 0,
) -> StreamingQuery:
    """Count views and estimate distinct viewers per window using bounded-size HLL sketches.

    Views are pre-aggregated into one sketch per pane, and closed panes are merged into windows.
    """
    run.keep_fixed(spark, window=window)
    events = BEHAVIOR_EVENTS.stream(spark, source, run.batch_limit)
    views = run.watermarked(
        events, max_disorder, keep=has_behavior(VIEW) & BY_SHOPPER.placed()
    )
    panes = views.groupBy(window.panes.of(CLOCK_COLUMN).alias("pane")).agg(
        count("*").alias("views"), hll_sketch("user_id").alias("audience")
    )
    aggregations = {
        "views": F.sum("views"),
        "viewers": hll_sketch_estimate(hll_union_agg("audience")),
    }
    return run.start(
        window_aggregates(panes, window, [], aggregations, "pane"), open_sink(sink)
    )


def cart_abandonment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full archive and label each cart as bought within an hour or abandoned."""
    source = BEHAVIOR_EVENTS.path(data_dir)
    replay = Replay.of(spark, source)
    sinks = f"{replay.output}/{BOUGHT}", f"{replay.output}/{ABANDONED}"
    run_cart_outcomes(
        spark, source, *sinks, replay.run, max_disorder=UNBOUNDED_WATERMARK_DELAY
    )
    return replay.result(CART_SCHEMA, BOUGHT, ABANDONED)


def shopper_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full archive and return shopper sessions, using a 30-minute inactivity gap."""
    return replay_job(
        spark, run_shopper_visits, BEHAVIOR_EVENTS.path(data_dir), VISIT_SCHEMA
    )


def approx_window_viewers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full archive and return views and estimated viewers per sliding 1-hour window."""
    return replay_job(
        spark, run_audience, BEHAVIOR_EVENTS.path(data_dir), AUDIENCE_SCHEMA
    )
