"""Sliding window aggregations per key. Empty windows produce no rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from shopsignal.functions.times import EVENT_TIME, floor_to_interval
from shopsignal.functions.windows import WINDOW_END, SlidingWindow
from shopsignal.operators.timeline import SLICE

# Number of consecutive windows of a key that are aggregated in one task.
WINDOWS_PER_SLICE = 1024

_FIRST, _LAST, _OPEN = "_first", "_last", "_open"


def count_rows() -> dict[str, Column]:
    """Return the default measure: the row count, as `cnt`."""
    return {"cnt": count("*")}


def window_aggregates(
    events: DataFrame,
    window: SlidingWindow,
    keys: Sequence[Column | str],
    measures: Mapping[str, Column],
    timestamp: Column | str,
) -> DataFrame:
    """Compute arbitrary aggregates per key and window, on a table or a watermarked stream.

    Each row is aggregated once for every window that contains it. For counts and sums over a
    table, `window_totals` is much cheaper.
    """
    grouped = events.groupBy(window.of(timestamp), *keys).agg(
        *_alias_measures(measures)
    )
    return grouped.select(col("window.end").alias(WINDOW_END), "*").drop("window")


def pane_totals(
    events: DataFrame,
    window: SlidingWindow,
    keys: Sequence[str],
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Pre-aggregate events to one row per key and pane, with the pane start as `event_time`.

    Summing these rows per window gives the same totals as summing the raw events.
    """
    pane = floor_to_interval(EVENT_TIME, window.panes.size).alias(EVENT_TIME)
    return events.groupBy(*keys, pane).agg(*_alias_measures(measures or count_rows()))


def window_totals(
    events: DataFrame,
    window: SlidingWindow,
    keys: Sequence[str],
    measures: Mapping[str, Column] | None = None,
    ends_after: Column | None = None,
) -> DataFrame:
    """Return counts or integer sums per key and window as `window_end`, the keys and the measures.

    Where `ends_after` is given and not null, a row counts only in windows that end after it.

    Rows are not exploded into each of their windows. They are added to a running total at their
    first window and subtracted after their last, so the cost is the same for 12 overlapping
    windows as for 288.
    """
    measures = measures or count_rows()
    effective_time = (
        col(EVENT_TIME) if ends_after is None else greatest(EVENT_TIME, ends_after)
    )
    spans = (
        events.groupBy(
            *keys,
            (window.first_end(effective_time) - window.size).alias(_FIRST),
            (window.last_end(EVENT_TIME) - window.size).alias(_LAST),
        )
        .agg(*_alias_measures(measures))
        .filter(col(_FIRST) <= col(_LAST))
    )
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(WINDOW_END)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = _spans_to_deltas(spans, window, keys, list(measures)).select(
        *keys,
        WINDOW_END,
        (lead(WINDOW_END).over(slice_window) - window.slide).alias(_LAST),
        *[F.sum(name).over(running_window).alias(name) for name in (_OPEN, *measures)],
    )
    window_ends = explode(sequence(WINDOW_END, _LAST, lit(window.slide)))
    return (
        running_totals.filter((col(_OPEN) > 0) & (col(WINDOW_END) <= col(_LAST)))
        .withColumn(WINDOW_END, window_ends)
        .select(timestamp_seconds(WINDOW_END).alias(WINDOW_END), *keys, *measures)
    )


def window_distinct(
    events: DataFrame,
    window: SlidingWindow,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Count distinct `value_col` values as `output_col` and rows as `cnt`, per key and window.

    The count is exact. Each occurrence of a value counts only in the windows that do not also
    contain its previous occurrence, so no set of values is ever collected.
    """
    panes = pane_totals(events, window, [*keys, value_col])
    prev_time = lag(EVENT_TIME).over(
        Window.partitionBy(*keys, value_col).orderBy(EVENT_TIME)
    )
    for_distinct = col("_as_member")
    tagged = panes.withColumn("_seen_until", window.last_end(prev_time)).withColumn(
        "_as_member", explode(lit([True, False]))
    )
    measures = {
        output_col: count_if(for_distinct),
        "cnt": F.sum(when(for_distinct, 0).otherwise(col("cnt"))),
    }
    return window_totals(
        tagged, window, keys, measures, when(for_distinct, col("_seen_until"))
    )


def _spans_to_deltas(
    spans: DataFrame,
    window: SlidingWindow,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Convert each span of window starts to a positive and a negative delta per slice it covers."""
    length = WINDOWS_PER_SLICE * window.slide
    slices = sequence(
        floor_to_interval(_FIRST, length), floor_to_interval(_LAST, length), lit(length)
    )

    def build_delta(start: Column, sign: int) -> Column:
        return struct(
            (start + window.size).alias(WINDOW_END),
            lit(sign).alias(_OPEN),
            *[(col(name) * sign).alias(name) for name in measures],
        )

    increment = build_delta(greatest(_FIRST, SLICE), 1)
    decrement = build_delta(least(col(_LAST) + window.slide, col(SLICE) + length), -1)
    sliced = spans.withColumn(SLICE, explode(slices))
    return sliced.select(*keys, SLICE, inline(array(increment, decrement)))


def _alias_measures(measures: Mapping[str, Column]) -> list[Column]:
    return [measure.alias(name) for name, measure in measures.items()]
