"""Event pattern matching over each key's timeline.

Each match is one row: the key columns, plus one struct per pattern stage with the non-key columns
of the event that matched it. `shopsignal.streaming.patterns` is the streaming equivalent.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from shopsignal.operators.scans import OrderedScan
from shopsignal.operators.timeline import Timeline, all_not_null

# Offset between keys in a combined (key, time) sort key. Exceeds any event time plus a time bound.
KEY_SPACING = 1 << 36


def match_consecutive(
    events: DataFrame,
    timeline: Timeline,
    stages: Mapping[str, Column],
    within: int,
    scan: OrderedScan | None = None,
) -> DataFrame:
    """Find consecutive events of a key that match the stage conditions in order.

    The last must occur less than `within` seconds after the first. Any other event of the key in
    between breaks a match, so pass all events, not only those of interest. Matches may overlap.
    Passing a `scan` already fitted to the events saves a pass over them.
    """
    if len(stages) < 2:
        raise ValueError("a pattern needs at least two stages")
    events = events.where(timeline.placed())
    *prior_stages, last_stage = stages
    flags = [
        coalesce(condition, lit(False)).alias(name)
        for name, condition in stages.items()
    ]
    candidate = struct(struct(*timeline.fields(events)).alias("_event"), *flags)

    scan = scan or OrderedScan.fit(events, timeline)
    lagged = scan.previous(
        events, candidate, [f"_{name}" for name in reversed(prior_stages)]
    )
    stage_events = [
        when(col(f"_{name}.{name}"), col(f"_{name}._event")) for name in stages
    ]
    matches = lagged.withColumn(f"_{last_stage}", candidate).select(
        *timeline.keys, *stage_events
    )
    matches = matches.toDF(*timeline.keys, *stages)
    duration = col(last_stage)[timeline.time] - col(prior_stages[0])[timeline.time]
    return matches.where(all_not_null(*stages) & (duration < within))


def find_transitions(
    events: DataFrame, timeline: Timeline, column: str, within: int
) -> DataFrame:
    """Find changes in `column` between a key's consecutive events less than `within` seconds apart.

    Returns the keys, the old and new values as `source` and `target`, and the elapsed `seconds`.
    """
    stages = {"earlier": lit(True), "later": lit(True)}
    pairs = match_consecutive(events, timeline.carrying(column), stages, within)
    earlier, later = col("earlier"), col("later")
    return pairs.where(earlier[column] != later[column]).select(
        *timeline.keys,
        earlier[column].alias("source"),
        later[column].alias("target"),
        (later[timeline.time] - earlier[timeline.time]).alias("seconds"),
    )


def followed_by(
    events: DataFrame,
    timeline: Timeline,
    is_opening: Column,
    is_closing: Column,
    within: int,
) -> DataFrame:
    """Pair each opening event with the next closing event of the same key.

    Other events may occur in between, and one closing event matches all pending openings. Returns
    the keys, `opening`, `closing` (regardless of delay; null if there is none) and `in_time`:
    whether it occurred less than `within` seconds after the opening.
    """
    events = events.where(timeline.placed() & (is_opening | is_closing))
    event = struct(*timeline.fields(events))
    paired = OrderedScan.fit(events, timeline).after(
        events, {"closing": when(is_closing, event)}
    )
    delay = col("closing")[timeline.time] - col(timeline.time)
    return paired.where(is_opening).select(
        *timeline.keys,
        event.alias("opening"),
        "closing",
        coalesce(delay < within, lit(False)).alias("in_time"),
    )


def preceded_by(
    effects: DataFrame,
    causes: DataFrame,
    timeline: Timeline,
    within: int,
    scan: OrderedScan | None = None,
) -> DataFrame:
    """As-of join each effect to its key's latest cause, keeping delays in [0, `within`) seconds.

    `causes` needs only the key and time columns. The matched time is added as `cause_time`.
    Passing a `scan` already fitted to the effects saves a pass over them.
    """
    time = col(timeline.time)
    cause_times = causes.select(
        *timeline.keys, time, time.alias("cause_time")
    ).distinct()
    combined = effects.unionByName(cause_times, allowMissingColumns=True).where(
        timeline.placed()
    )
    scan = scan or OrderedScan.fit(effects.where(timeline.placed()), timeline)
    with_cause = scan.before(combined, latest={"cause_time": col("cause_time")})
    is_match = isnotnull(timeline.seq) & (time - col("cause_time") < within)
    return with_cause.where(is_match).select(combined.columns)


def apply_cooldown(events: DataFrame, timeline: Timeline, period: int) -> DataFrame:
    """Throttle events per key: each emitted event suppresses the others for `period` seconds.

    Returns the keys, time and `seq` of each emitted event, and the total `size` of the events in
    its period. Each period depends on the previous one, so events are aggregated to one row per key
    and second, then processed in order with only the open period kept in memory.
    """
    if period < 1:
        raise ValueError("a cooldown must be positive")
    keys, time = list(timeline.keys), timeline.time

    def throttle_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = []
        for batch in batches:
            pdf = pd.concat([*pending, batch], ignore_index=True)
            group_ids = pdf.groupby(keys, sort=False).ngroup().to_numpy()
            sort_keys = group_ids * KEY_SPACING + pdf[time].to_numpy()
            next_start = np.searchsorted(sort_keys, sort_keys + period).tolist()
            starts = [0]
            while next_start[starts[-1]] < len(next_start):
                starts.append(next_start[starts[-1]])
            sizes = np.add.reduceat(pdf["size"].to_numpy(), starts)
            periods = pdf.iloc[starts].assign(size=sizes)
            pending = [periods.iloc[-1:]]
            yield periods.iloc[:-1]
        yield from pending

    per_second = (
        events.where(timeline.placed())
        .groupBy(*keys, time)
        .agg(F.min(timeline.seq).alias(timeline.seq), F.sum("size").alias("size"))
    )
    ordered = per_second.repartition(*keys).sortWithinPartitions(*keys, time)
    return ordered.mapInPandas(throttle_partition, per_second.schema)
