"""Sliding-window counts, rankings and sessions on watermarked streams."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    posexplode,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from shopsignal.functions.times import EVENT_TIME
from shopsignal.functions.windows import WINDOW_END, SlidingWindow
from shopsignal.operators.ranking import RANK, top_n
from shopsignal.operators.windows import pane_totals, window_totals
from shopsignal.streaming.runs import CLOCK_COLUMN, StreamRun
from shopsignal.streaming.sinks import Sink
from shopsignal.streaming.steps import MicroBatch, make_batch_handler

MAX_WINDOWS_PER_STATE_ROW = 24
# Sorting a split's events into sessions takes roughly 30 times their size in Parquet.
SESSION_SPLIT_BYTES = 8 * 1024 * 1024


def compute_updated_counts(
    events: DataFrame, window: SlidingWindow, key: str, run: StreamRun
) -> DataFrame:
    """Return `window_end`, the key and `cnt` for each count a batch may change, in update mode.

    A key's overlapping windows share a state row, so an event updates one or two rows rather
    than one per window. A row is evicted once the watermark has passed its last window.
    """
    windows_per_row = min(
        MAX_WINDOWS_PER_STATE_ROW, 2 * (window.size // window.slide) - 1
    )
    run.keep_fixed(events.sparkSession, window=window)
    state_window = SlidingWindow(
        window.size + (windows_per_row - 1) * window.slide,
        windows_per_row * window.slide,
    )
    state_window_start = unix_seconds("bundle.start")
    count_exprs = [
        F.expr(
            f"count(*) FILTER (WHERE _age >= {offset} AND _age < {offset + window.size})"
        )
        for offset in range(0, state_window.slide, window.slide)
    ]
    window_end = state_window_start + window.size + col("_index") * window.slide
    return (
        events.select(state_window.of(CLOCK_COLUMN).alias("bundle"), key, EVENT_TIME)
        .withColumn("_age", col(EVENT_TIME) - state_window_start)
        .groupBy("bundle", key)
        .agg(array(*count_exprs).alias("_counts"))
        .select("bundle", key, posexplode("_counts").alias("_index", "cnt"))
        .filter(col("cnt") > 0)
        .select(timestamp_seconds(window_end).alias(WINDOW_END), key, "cnt")
    )


def start_ranking_query(
    run: StreamRun,
    events: DataFrame,
    window: SlidingWindow,
    key: str,
    limit: int,
    sink: Sink,
) -> StreamingQuery:
    """Start a query that emits each window's top N keys once, when the watermark reaches its end.

    Counts only increase, so a window's top N always comes from its previous top N and the keys
    that just changed. Only the top N is therefore saved between batches. A late event counts only
    toward windows that are still open.
    """

    def update_rankings(updated_counts: DataFrame, batch: MicroBatch) -> DataFrame:
        window_end = unix_seconds(WINDOW_END)
        new_candidates = top_n(
            updated_counts.filter(window_end > batch.start), key, limit
        ).drop(RANK)
        candidates = batch.with_carried("leaders", new_candidates).repartition(
            WINDOW_END
        )
        totals = candidates.groupBy(WINDOW_END, key).agg(F.max("cnt").alias("cnt"))
        ranked_df = batch.divided(top_n(totals, key, limit))
        batch.carry("leaders", ranked_df.filter(window_end > batch.end).drop(RANK))
        return ranked_df.filter(window_end <= batch.end)

    run.keep_fixed(events.sparkSession, top=limit)
    counts = compute_updated_counts(events, window, key, run)
    return run.start(
        counts, make_batch_handler(run, update_rankings, sink), mode="update"
    )


def compute_closed_window_counts(
    events: DataFrame, window: SlidingWindow, key: str, batch: MicroBatch
) -> DataFrame:
    """Incrementally count the events a rule produces and return the windows this batch closes."""
    panes = batch.cached(
        batch.with_carried("panes", pane_totals(events, window, [key]))
    )
    aggregations = {"cnt": F.sum("cnt")}
    open_panes = panes.filter(window.last_end(EVENT_TIME) > batch.end)
    batch.carry("panes", pane_totals(open_panes, window, [key], aggregations))
    counts = window_totals(
        panes, window, [key], aggregations, ends_after=lit(batch.start)
    )
    return counts.filter(unix_seconds(WINDOW_END) <= batch.end)


def aggregate_sessions(
    events: DataFrame,
    key: str,
    gap: int,
    aggregations: Mapping[str, Column],
    run: StreamRun,
) -> DataFrame:
    """Aggregate each key's events into sessions, split by inactivity longer than `gap` seconds.

    A session is emitted once, when the watermark shows it can no longer be extended. Each task
    merges its events locally first, so read files in splits of `SESSION_SPLIT_BYTES`.
    """
    run.keep_fixed(events.sparkSession, gap=gap)
    # Add half a second so that a whole-second gap never falls exactly on the session boundary.
    session_window = F.session_window(CLOCK_COLUMN, f"{gap * 1000 + 500} milliseconds")
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    return (
        events.groupBy(session_window, key).agg(*agg_exprs).select(key, *aggregations)
    )
