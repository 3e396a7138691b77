"""Prune long-tail keys that provably cannot reach the top n of a sliding window.

Time is split into blocks of half a window. Every window fully covers one block, its core, and
lies within that block and its two neighbors. So, for counts and distinct counts:

- the core's n-th highest score is a lower bound on the window's n-th highest score;
- a key that reaches this bound scores at least a third of it in one of the three blocks.

Only these candidate keys need to be aggregated per window. The ranking is exact: if scores are
evenly distributed, all keys remain candidates.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    row_number,
    unix_seconds,
    xxhash64,
)

from shopsignal.functions.times import EVENT_TIME, floor_to_interval
from shopsignal.functions.windows import SlidingWindow
from shopsignal.workspace import broadcast_if_small, materialized

BLOCK = "_block"
FLOOR = "_floor"
BLOCKS_PER_WINDOW = 3

_SCORE = "_score"


@dataclass(frozen=True)
class RankingSpec:
    """A per-window ranking of `key`, partitioned by the `groups` columns."""

    window: SlidingWindow
    key: str
    groups: Sequence[str] = ()

    @property
    def block_length(self) -> int:
        return (self.window.size + 1) // 2

    def core(self, window_end: Column | str) -> Column:
        """Return the block fully covered by the window ending at `window_end`."""
        start = unix_seconds(window_end) - self.window.size
        return floor_to_interval(start + (self.block_length - 1), self.block_length)

    def scores(self, events: DataFrame, score: Column) -> DataFrame:
        """Aggregate `score` per group, block and key."""
        grouped = self._in_blocks(events).groupBy(*self.groups, BLOCK, self.key)
        return materialized(grouped.agg(score.alias(_SCORE)))

    def floors(self, scores: DataFrame, n: int) -> DataFrame:
        """Return each block's n-th highest score as `FLOOR`, omitting blocks with fewer keys."""
        rank_window = Window.partitionBy(*self.groups, BLOCK).orderBy(desc(_SCORE))
        return (
            scores.withColumn("_place", row_number().over(rank_window))
            .filter(col("_place") == n)
            .select(*self.groups, BLOCK, col(_SCORE).alias(FLOOR))
        )

    def contenders(self, scores: DataFrame, lower_bounds: DataFrame) -> DataFrame:
        """Return, for each core block, the candidate keys that may reach its lower bound."""
        lower_bound = col(FLOOR)
        qualifying_scores = (
            self._spread(scores, 1, 1)
            .join(broadcast_if_small(lower_bounds), [*self.groups, BLOCK], "left")
            .withColumn(FLOOR, greatest(lower_bound, lit(1)))
            .filter(col(_SCORE) * BLOCKS_PER_WINDOW >= lower_bound)
        )
        num_pruned_blocks = BLOCKS_PER_WINDOW - count("*")
        upper_bound = F.sum(_SCORE) + num_pruned_blocks * floor(
            (lower_bound - 1) / BLOCKS_PER_WINDOW
        )
        key_bounds = qualifying_scores.groupBy(
            *self.groups, BLOCK, self.key, FLOOR
        ).agg(upper_bound.alias(_SCORE))
        return key_bounds.filter(col(_SCORE) >= lower_bound).drop(_SCORE, FLOOR)

    def top_contenders(self, events: DataFrame, score: Column, n: int) -> DataFrame:
        """Return the candidate keys for the top `n` by `score`."""
        scores = self.scores(events, score)
        return self.contenders(scores, self.floors(scores, n))

    def events_of(
        self, events: DataFrame, candidates: DataFrame, lookback: int = 0
    ) -> DataFrame:
        """Return the candidates' events in their windows and the preceding `lookback` seconds.

        The join key is hashed to reduce the broadcast size; a collision only keeps extra events.
        """
        blocks_before = 1 + math.ceil(lookback / self.block_length)
        join_key = xxhash64(*self.groups, BLOCK, self.key).alias("_ticket")
        candidate_hashes = (
            self._spread(candidates, blocks_before, 1).select(join_key).distinct()
        )
        keyed_events = self._in_blocks(events).select(*events.columns, join_key)
        return keyed_events.join(
            broadcast_if_small(candidate_hashes), "_ticket", "left_semi"
        ).drop("_ticket")

    def shortlist(self, events: DataFrame, score: Column, n: int) -> DataFrame:
        """Prune events that cannot affect the top `n` by `score`."""
        return self.events_of(events, self.top_contenders(events, score, n))

    def _in_blocks(self, events: DataFrame) -> DataFrame:
        return events.withColumn(
            BLOCK, floor_to_interval(EVENT_TIME, self.block_length)
        )

    def _spread(
        self, df: DataFrame, blocks_before: int, blocks_after: int
    ) -> DataFrame:
        offsets = lit(
            [i * self.block_length for i in range(-blocks_before, blocks_after + 1)]
        )
        exploded = df.withColumn("_step", explode(offsets))
        return exploded.withColumn(BLOCK, col(BLOCK) + col("_step")).drop("_step")
