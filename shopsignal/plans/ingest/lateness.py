"""Hourly report of how late events affect a streaming item ranking with zero allowed lateness.

A delivery is all records the broker received in one clock hour. Its watermark is the maximum event
time of all earlier deliveries, so the report does not depend on micro-batch boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shopsignal.functions.lines import REASON, parse_behavior_lines
from shopsignal.functions.times import EVENT_TIME, HOUR, floor_to_interval
from shopsignal.plans.items.views import ITEM_WINDOW, VIEW, has_behavior
from shopsignal.sources.changes import ChangeTable
from shopsignal.sources.feeds import BEHAVIOR_TOPIC
from shopsignal.sources.topics import Topic, open_topic
from shopsignal.streaming.lateness import LOG
from shopsignal.streaming.replay import Replay
from shopsignal.streaming.runs import StreamRun
from shopsignal.workspace import cached

COUNT_COLUMNS = (
    "records",
    "views",
    "late_events",
    "dropped_views",
    "partly_counted_views",
)
METRIC_COLUMNS = ("newest", "watermark", *COUNT_COLUMNS)
ARRIVALS_SCHEMA = "delivery bigint, event_time bigint, records bigint, views bigint"


def run_late_report(
    spark: SparkSession, topic: Topic, store: str, run: StreamRun
) -> StreamingQuery:
    """Maintain a report of late events and dropped views per delivery, and warn on new late events.

    Records are aggregated to counts per delivery and second. Each batch recomputes only its
    earliest delivery and later ones, which on a live topic means the current hour.
    """
    sums = {"records": F.sum, "views": F.sum}
    arrivals = ChangeTable(f"{store}/arrivals", ARRIVALS_SCHEMA, sums)
    report = _report_table(store)
    delivery = col("delivery")

    def process_batch(records: DataFrame, batch_id: str) -> None:
        with cached(_count_per_second(records)) as counts:
            arrivals.add(counts, batch_id)
            (min_delivery,) = counts.agg(F.min(delivery)).first()
        if min_delivery is None:
            return
        max_time = F.max(when(delivery < min_delivery, col("latest.newest")))
        late_sum = F.sum(when(delivery >= min_delivery, col("latest.late_events")))
        watermark, reported = (
            report.read(spark, before=batch_id).agg(max_time, late_sum).first()
        )
        with cached(
            _compute_lateness_metrics(
                arrivals.read(spark).filter(delivery >= min_delivery), watermark
            )
        ) as metrics:
            latest = struct(lit(batch_id).alias("batch"), *METRIC_COLUMNS).alias(
                "latest"
            )
            report.add(metrics.select(delivery, latest), batch_id)
            if new_late_count := metrics.agg(F.sum("late_events")).first()[0] - (
                reported or 0
            ):
                LOG.warning(
                    "%d more events came late for the item ranking", new_late_count
                )

    return run.start(run.subscribe(spark, topic), process_batch)


def late_report(spark: SparkSession, store: str) -> DataFrame:
    """Return the current lateness report, with one row per delivery."""
    df = _report_table(store).read(spark).select("delivery", "latest.*")
    start = timestamp_seconds("delivery").alias("delivery_start")
    return df.select(
        start, timestamp_seconds("watermark").alias("watermark"), *COUNT_COLUMNS
    )


def late_drop_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored topic from the earliest offset and return the lateness report."""
    source = BEHAVIOR_TOPIC.path(data_dir)
    replay = Replay.of(spark, source)
    run_late_report(spark, open_topic(source), replay.output, replay.run)
    return late_report(spark, replay.output)


def _report_table(store: str) -> ChangeTable:
    metric_fields = ", ".join(f"{name}: bigint" for name in METRIC_COLUMNS)
    schema = f"delivery bigint, latest struct<batch: string, {metric_fields}>"
    return ChangeTable(f"{store}/report", schema, {"latest": F.max})


def _count_per_second(records: DataFrame) -> DataFrame:
    """Records and views per delivery and event time, which is null for malformed lines."""
    is_valid = isnull(REASON)
    delivery = floor_to_interval(unix_seconds("appended_at"), HOUR).alias("delivery")
    return (
        parse_behavior_lines(records)
        .groupBy(delivery, when(is_valid, col(EVENT_TIME)).alias(EVENT_TIME))
        .agg(
            count("*").alias("records"),
            count_if(is_valid & has_behavior(VIEW)).alias("views"),
        )
    )


def _compute_lateness_metrics(
    per_second: DataFrame, prior_max_time: int | None
) -> DataFrame:
    """Compute metrics for consecutive deliveries, given the maximum event time before the first."""

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    # The unpartitioned window sees only one row per hour, regardless of topic volume.
    prior = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
    per_hour = per_second.groupBy("delivery").agg(F.max(EVENT_TIME).alias("newest"))
    per_hour = per_hour.withColumn(
        "watermark",
        greatest(lit(prior_max_time).cast("bigint"), F.max("newest").over(prior)),
    )
    first_window_closed = ITEM_WINDOW.first_end(EVENT_TIME) <= col("watermark")
    last_window_closed = ITEM_WINDOW.last_end(EVENT_TIME) <= col("watermark")
    return (
        per_second.join(per_hour, "delivery")
        .groupBy(*per_hour.columns)
        .agg(
            F.sum("records").alias("records"),
            F.sum("views").alias("views"),
            sum_if("records", col(EVENT_TIME) < col("watermark")).alias("late_events"),
            sum_if("views", last_window_closed).alias("dropped_views"),
            sum_if("views", first_window_closed & ~last_window_closed).alias(
                "partly_counted_views"
            ),
        )
    )
