"""Compute the event-time high-water mark at the arrival of each row in a feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, greatest, lit

from shopsignal.functions.times import EVENT_TIME
from shopsignal.operators import pieces
from shopsignal.operators.pieces import PIECE

TIME_SEEN = "time_seen"


def with_time_seen(
    events: DataFrame, time_col: str = EVENT_TIME, seq_col: str = "seq"
) -> DataFrame:
    """Add `time_seen`, the maximum event time of all earlier arrivals (null for the first row).

    A global running maximum would sort the whole feed in one task. Instead, rows are split into
    range buckets by `seq_col`, and each bucket is seeded with the maximum of the preceding buckets.
    Only the bucket maxima, a few values per task, are collected to the driver.
    """
    split_points = pieces.compute_split_points(
        pieces.size_sample(events, seq_col), col(seq_col)
    )
    bucketed = pieces.with_piece(events, col(seq_col), split_points)
    bucket_maxima = dict(bucketed.groupBy(PIECE).max(time_col).collect())

    prefix_maxima, running_max = [], None
    for bucket in range(len(split_points) + 1):
        prefix_maxima.append(running_max)
        running_max = max(
            (
                value
                for value in (running_max, bucket_maxima.get(bucket))
                if value is not None
            ),
            default=None,
        )

    preceding_window = (
        Window.partitionBy(PIECE)
        .orderBy(seq_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_before_bucket = get(lit(prefix_maxima).cast("array<bigint>"), col(PIECE))
    time_seen = greatest(max_before_bucket, F.max(time_col).over(preceding_window))
    return bucketed.withColumn(TIME_SEEN, time_seen).drop(PIECE)
