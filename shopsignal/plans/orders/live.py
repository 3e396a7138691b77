"""Streaming jobs on order events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.streaming import StreamingQuery

from shopsignal.functions.times import EVENT_TIME
from shopsignal.plans.orders.deadline import (
    BY_ORDER,
    PAYMENT_DEADLINE,
    SUCCESS,
    TIMEOUT,
    is_create,
    outcome,
    is_payment,
)
from shopsignal.sources.changes import ChangeTable
from shopsignal.sources.feeds import ORDER_EVENTS
from shopsignal.streaming import patterns
from shopsignal.streaming.ordering import start_ordered_query
from shopsignal.streaming.replay import Replay
from shopsignal.streaming.runs import UNBOUNDED_WATERMARK_DELAY, StreamRun
from shopsignal.streaming.sinks import make_routing_sink
from shopsignal.streaming.steps import MicroBatch

OUTCOME_SCHEMA = "order_id bigint, outcome string"
STORED_STATUS_SCHEMA = (
    "order_id bigint, event_count bigint, first_create_time bigint, first_pay_time bigint, "
    "last struct<event_time: bigint, seq: bigint, event_type: string>"
)


def run_order_timeouts(
    spark: SparkSession,
    source: str,
    sink: str,
    timeout_sink: str,
    run: StreamRun,
    *,
    deadline: int = PAYMENT_DEADLINE,
    max_disorder: int = 0,
) -> StreamingQuery:
    """Route orders paid on time to `sink` and timed-out orders to `timeout_sink`.

    A timeout is emitted once the deadline passes, even if the order has no further events.
    """

    def compute_outcomes(ready_events: DataFrame, batch: MicroBatch) -> DataFrame:
        settled_orders = patterns.followed_by(
            ready_events, BY_ORDER, is_create(), is_payment(), deadline, batch
        )
        return settled_orders.select(
            "order_id", outcome(col("in_time")).alias("outcome")
        )

    run.keep_fixed(spark, rule={"deadline": deadline})
    order_stream = ORDER_EVENTS.stream(spark, source, run.batch_limit)
    filtered_stream = run.watermarked(
        order_stream, max_disorder, keep=is_create() | is_payment()
    )
    routing_sink = make_routing_sink("outcome", {SUCCESS: sink, TIMEOUT: timeout_sink})
    return start_ordered_query(
        run, filtered_stream, BY_ORDER, compute_outcomes, routing_sink
    )


def run_order_status(
    spark: SparkSession, source: str, table: str, run: StreamRun
) -> StreamingQuery:
    """Maintain a table of each order's current status, regardless of how late events arrive.

    Each micro-batch writes only its own partial aggregates. Read the table with `order_status`.
    """
    status_table = _open_status_table(table)
    event_time = col(EVENT_TIME)

    def upsert(events: DataFrame, batch_id: str) -> None:
        updates = events.groupBy("order_id").agg(
            count("*").alias("event_count"),
            F.min(when(is_create(), event_time)).alias("first_create_time"),
            F.min(when(is_payment(), event_time)).alias("first_pay_time"),
            F.max(struct(event_time, "seq", "event_type")).alias("last"),
        )
        status_table.add(updates, batch_id)

    order_stream = ORDER_EVENTS.stream(spark, source, run.batch_limit)
    return run.start(order_stream.filter(BY_ORDER.placed()), upsert)


def order_status(spark: SparkSession, table: str) -> DataFrame:
    """Read one row per order from the table maintained by `run_order_status`."""
    last_event_cols = {
        f"last_{name}": col("last")[name] for name in ("event_type", EVENT_TIME)
    }
    return (
        _open_status_table(table).read(spark).withColumns(last_event_cols).drop("last")
    )


def order_timeout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full order history and return both the successful and the timed-out orders."""
    source = ORDER_EVENTS.path(data_dir)
    replay = Replay.of(spark, source)
    sinks = f"{replay.output}/{SUCCESS}", f"{replay.output}/{TIMEOUT}"
    run_order_timeouts(
        spark, source, *sinks, replay.run, max_disorder=UNBOUNDED_WATERMARK_DELAY
    )
    return replay.result(OUTCOME_SCHEMA, SUCCESS, TIMEOUT)


def order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order history into the status table and return its contents."""
    source = ORDER_EVENTS.path(data_dir)
    replay = Replay.of(spark, source)
    run_order_status(spark, source, replay.output, replay.run)
    return order_status(spark, replay.output)


def _open_status_table(path: str) -> ChangeTable:
    first_time_aggs = dict.fromkeys(["first_create_time", "first_pay_time"], F.min)
    return ChangeTable(
        path,
        STORED_STATUS_SCHEMA,
        {"event_count": F.sum, **first_time_aggs, "last": F.max},
    )
