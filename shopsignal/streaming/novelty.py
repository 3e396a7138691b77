"""Detect the first occurrence of each value per key in a stream, such as a user's addresses.

All permanent state is held in Spark's state store as small, fixed-size rows: the first event for
each key-value pair and the distinct value count for each key. A micro-batch looks up only the rows
it affects. Duplicates are combined before the shuffle, so a hot key cannot overload a task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from shopsignal.operators.scans import OrderedScan
from shopsignal.operators.timeline import Timeline
from shopsignal.streaming.runs import StreamRun
from shopsignal.streaming.sinks import Sink
from shopsignal.streaming.steps import MicroBatch, make_batch_handler

BEFORE_ALL_EVENTS = -1


def start_first_seen_query(
    run: StreamRun,
    events: DataFrame,
    timeline: Timeline,
    value_column: str,
    count_column: str,
    sink: Sink,
) -> StreamingQuery:
    """Emit the first event for each key and non-null value once the watermark has passed it.

    `count_column` holds the number of distinct values previously seen for the key. Late events are
    not dropped: one with a new value is emitted at the next watermark advance, after those
    already emitted.
    """

    def process_updates(updates: DataFrame, batch: MicroBatch) -> DataFrame:
        merged_df = (
            batch.with_carried("sightings", updates)
            .groupBy(*timeline.keys, value_column)
            .agg(
                F.min("first").alias("first"),
                bool_or("waiting").alias("waiting"),
                F.max("values").alias("values"),
            )
        )
        pending_df = batch.divided(
            _with_known_count(
                batch.cached(merged_df), timeline, value_column, count_column
            )
        )
        is_ready = (col(timeline.time) < batch.end) & lit(batch.start < batch.end)
        update_columns = {"waiting": lit(True), "values": col(count_column) + 1}
        batch.carry(
            "sightings",
            pending_df.filter(~is_ready)
            .withColumns(update_columns)
            .select(updates.columns),
        )
        return pending_df.filter(is_ready).select(
            timeline.seq, *timeline.keys, value_column, timeline.time, count_column
        )

    events = events.filter(timeline.placed() & isnotnull(value_column))
    return run.start(
        _compute_first_seen_updates(events, timeline, value_column),
        make_batch_handler(run, process_updates, sink),
        "update",
    )


def _compute_first_seen_updates(
    events: DataFrame, timeline: Timeline, value_column: str
) -> DataFrame:
    """Return the `first` event of each key-value pair in a batch, with `waiting` set if it is new.

    A key with new pairs also gets a row with a null value, whose `values` column holds the key's
    running distinct count.
    """
    group_columns = [*timeline.keys, value_column]
    event = struct(timeline.time, timeline.seq).alias("event")
    occurrences_df = events.select(
        *group_columns, event, current_timestamp().alias("batch")
    )
    new_pairs_df = (
        _deduplicate_locally(events.select(*group_columns))
        .dropDuplicates()
        .drop(value_column)
    )
    is_new_pair = coalesce(F.min("batch") == F.max("batch"), lit(False))
    return (
        occurrences_df.unionByName(new_pairs_df, allowMissingColumns=True)
        .groupBy(*group_columns)
        .agg(
            F.min("event").alias("first"),
            is_new_pair.alias("waiting"),
            count_if(isnull("event")).alias("values"),
        )
    )


def _deduplicate_locally(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch, as streaming `dropDuplicates` shuffles every row."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def _with_known_count(
    updates: DataFrame, timeline: Timeline, value_column: str, count_column: str
) -> DataFrame:
    """Return the pending first events, each with its key's count of previously seen values."""
    emitted_counts = (
        updates.groupBy(*timeline.keys)
        .agg(F.max("values").alias("values"), count_if("waiting").alias("waiting"))
        .filter(col("waiting") > 0)
        .select(*timeline.keys, (col("values") - col("waiting")).alias(count_column))
        .withColumn(timeline.time, lit(BEFORE_ALL_EVENTS))
    )
    pending_df = updates.filter("waiting").select(
        *timeline.keys, value_column, "first", "first.*"
    )
    combined_df = pending_df.withColumn(count_column, lit(1)).unionByName(
        emitted_counts, allowMissingColumns=True
    )
    running_counts = OrderedScan.fit(pending_df, timeline).before(
        combined_df, totals={count_column: col(count_column)}
    )
    return running_counts.filter(isnotnull(value_column))
