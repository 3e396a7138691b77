"""Burst detection: multiple events for the same key in quick succession.

An event's anchor is the earliest event time for its key within the preceding `gap` seconds,
including its own time. Events are grouped by key and anchor, and a group of at least `min_events`
is a burst. This differs from both sessionization and a sliding count: with a gap of 2, events at
seconds 0, 1, 3 and 4 have anchors 0, 0, 1 and 3, which yields one burst.

Events are pre-aggregated to one row per key and second, then processed in time slices (an hour,
or longer for large gaps), so group size stays bounded even for hot keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from shopsignal.functions.times import HOUR
from shopsignal.operators.timeline import SLICE, TimeSlices, Timeline
from shopsignal.session import get_parallelism

ANCHOR_TIME = "anchor_time"


def detect_bursts(
    events: DataFrame, timeline: Timeline, gap: int, min_events: int
) -> DataFrame:
    """Return one row per burst with its keys, `first` event, `anchor_time` and `size`."""
    return (
        _assign_burst_anchors(events, timeline, gap)
        .groupBy(*timeline.keys, SLICE, ANCHOR_TIME)
        .agg(min_by("first", timeline.time).alias("first"), F.sum("size").alias("size"))
        .filter(col("size") >= min_events)
        .select(*timeline.keys, "first", ANCHOR_TIME, "size")
    )


def get_burst_events(
    events: DataFrame, timeline: Timeline, gap: int, min_events: int
) -> DataFrame:
    """Return the events that belong to a burst, with its `anchor_time`, `size` and `first_seq`."""
    event_keys = events.select(*timeline.keys, timeline.time, timeline.seq)
    anchor_window = Window.partitionBy(*timeline.keys, SLICE, ANCHOR_TIME)
    per_second = _assign_burst_anchors(event_keys, timeline, gap).select(
        *timeline.keys,
        timeline.time,
        ANCHOR_TIME,
        F.sum("size").over(anchor_window).alias("size"),
        min_by("first_seq", timeline.time).over(anchor_window).alias("first_seq"),
    )
    burst_seconds = per_second.filter(col("size") >= min_events)
    return events.join(burst_seconds, [*timeline.keys, timeline.time])


def _assign_burst_anchors(events: DataFrame, timeline: Timeline, gap: int) -> DataFrame:
    """Aggregate to one row per key and second, assigned to the slice that contains its anchor.

    These rows compress to a few bytes each but need hundreds to sort and group. Spark would coalesce
    millions of them into one task based on shuffle size, so the partition count is set explicitly.
    """
    per_second = (
        events.filter(timeline.placed())
        .groupBy(*timeline.keys, timeline.time)
        .agg(
            count("*").alias("size"),
            F.min(timeline.seq).alias("first_seq"),
            min_by(struct(*timeline.fields(events)), timeline.seq).alias("first"),
        )
    )
    slices = TimeSlices(max(HOUR, 4 * gap), before=gap, after=gap)
    lookback_window = (
        Window.partitionBy(*timeline.keys, SLICE)
        .orderBy(timeline.time)
        .rangeBetween(-gap, 0)
    )
    return (
        slices.assign(per_second, timeline.time)
        .repartition(get_parallelism(events.sparkSession), *timeline.keys, SLICE)
        .withColumn(ANCHOR_TIME, F.min(timeline.time).over(lookback_window))
        .filter(slices.owns(ANCHOR_TIME))
    )
