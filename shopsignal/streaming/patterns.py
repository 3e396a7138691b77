"""Streaming event pattern matching, implemented as rules for `ordering.start_ordered_query`.

Each rule combines the events finalized by a micro-batch with a small amount of state from the
previous one, then applies the same operator used for batch tables. It returns only the results
that have just become final, so each is emitted once and as early as possible.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shopsignal.operators import sequences
from shopsignal.operators.bursts import ANCHOR_TIME
from shopsignal.operators.bursts import detect_bursts as all_bursts
from shopsignal.operators.scans import OrderedScan
from shopsignal.operators.timeline import Timeline
from shopsignal.streaming.steps import MicroBatch

_CONSECUTIVE_STATE_NAME = "consecutive"


def build_ordered_scans(
    events: DataFrame,
    timeline: Timeline,
    event_filters: Sequence[Column],
    batch: MicroBatch,
) -> list[OrderedScan]:
    """Build one `OrderedScan` per filter, for rules that match a pattern per event type.

    Events saved in state by `consecutive` are included, since they may contain a hot key.
    """
    events = batch.with_carried(_CONSECUTIVE_STATE_NAME, events).filter(
        timeline.placed()
    )
    return OrderedScan.fit_each(events, timeline, event_filters)


def consecutive(
    events: DataFrame,
    timeline: Timeline,
    stages: Mapping[str, Column],
    within: int,
    batch: MicroBatch,
    scan: OrderedScan | None = None,
) -> DataFrame:
    """Match consecutive events to `stages` in order; see `sequences.match_consecutive`."""
    recent_df = _with_recent_events(
        events, timeline, within - 1, batch, _CONSECUTIVE_STATE_NAME
    )
    *_, last_stage = stages
    matches = sequences.match_consecutive(recent_df, timeline, stages, within, scan)
    return matches.filter(batch.passes(col(last_stage)[timeline.time]))


def bursts(
    events: DataFrame, timeline: Timeline, gap: int, min_events: int, batch: MicroBatch
) -> DataFrame:
    """Return one row per burst once its gap has elapsed; see `operators.bursts`."""
    recent_df = _with_recent_events(events, timeline, 2 * gap, batch, "bursts")
    bursts_df = all_bursts(recent_df, timeline, gap, min_events)
    return bursts_df.filter(batch.passes(col(ANCHOR_TIME) + gap))


def followed_by(
    events: DataFrame,
    timeline: Timeline,
    is_opening: Column,
    is_closing: Column,
    within: int,
    batch: MicroBatch,
) -> DataFrame:
    """Return each opening event once it is closed or times out; see `sequences.followed_by`.

    Only open events are kept in state. A stream does not wait beyond the deadline, so `closing` is
    null unless `in_time` is true.
    """
    flags = is_opening.alias("_opens"), is_closing.alias("_closes")
    events = events.select(*timeline.keys, *timeline.fields(events), *flags)
    events = batch.with_carried("open", events)
    matches = sequences.followed_by(
        events, timeline, col("_opens"), col("_closes"), within
    )
    closing_event = when(col("in_time"), col("closing"))
    matches = batch.divided(matches.withColumn("closing", closing_event))

    is_final = col("in_time") | (col("opening")[timeline.time] + within <= batch.end)
    pending_df = matches.filter(~is_final).select(*timeline.keys, "opening.*")
    batch.carry(
        "open", pending_df.withColumns({"_opens": lit(True), "_closes": lit(False)})
    )
    return matches.filter(is_final)


def preceded_by(
    events: DataFrame,
    predecessors: DataFrame,
    timeline: Timeline,
    within: int,
    batch: MicroBatch,
    scan: OrderedScan | None = None,
) -> DataFrame:
    """Return events that follow a predecessor within the time limit; see `sequences.preceded_by`.

    Only each key's latest predecessor is kept in state, for as long as an event could match it.
    """
    scan = scan or OrderedScan.fit(events.filter(timeline.placed()), timeline)
    predecessors = batch.with_carried(
        "causes", predecessors.select(*timeline.keys, timeline.time)
    )
    # A scan that splits hot keys reads the predecessors twice, even if this batch saves no state.
    predecessors = (
        batch.cached(predecessors) if scan.busy_hashes else batch.divided(predecessors)
    )
    latest_df = predecessors.groupBy(*timeline.keys).agg(
        F.max(timeline.time).alias(timeline.time)
    )
    batch.carry("causes", latest_df.filter(col(timeline.time) + within > batch.end))
    return sequences.preceded_by(events, predecessors, timeline, within, scan)


def cooldowns(
    events: DataFrame, timeline: Timeline, period: int, batch: MicroBatch
) -> DataFrame:
    """Return each cooldown period once it has expired; see `sequences.apply_cooldown`."""
    events = events.select(*timeline.keys, timeline.time, timeline.seq)
    events = batch.with_carried(
        "cooldowns", events.withColumn("size", lit(1).cast("bigint"))
    )
    periods = batch.divided(sequences.apply_cooldown(events, timeline, period))
    is_expired = col(timeline.time) + period <= batch.end
    batch.carry("cooldowns", periods.filter(~is_expired))
    return periods.filter(is_expired)


def _with_recent_events(
    events: DataFrame,
    timeline: Timeline,
    lookback_seconds: int,
    batch: MicroBatch,
    state_name: str,
) -> DataFrame:
    """Return the batch's events plus those in the lookback period, and update the saved state."""
    recent_df = batch.with_carried(state_name, events)
    batch.carry(
        state_name, recent_df.filter(col(timeline.time) + lookback_seconds >= batch.end)
    )
    return recent_df
