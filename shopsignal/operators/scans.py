"""Skew-aware window functions over each key's timeline.

`Window.partitionBy(key)` sorts all rows of a key in one task. Here a hot key's timeline is split
into range buckets, and each bucket gets a few carry-over rows with the state of the preceding ones.
Other keys are not split, so the bulk of the data is still shuffled only once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_first,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shopsignal.operators import pieces
from shopsignal.operators.pieces import PIECE
from shopsignal.operators.timeline import Timeline
from shopsignal.session import get_parallelism

_CARRY_OVER = "_handed_on"
_VALUE = "_value"


@dataclass(frozen=True)
class OrderedScan:
    """Computes values from each key's preceding or following rows. Keys and times must be non-null.

    Results do not depend on the choice of hot keys or split points, so a fitted scan can be reused
    on rows derived from the same events. A null `seq` sorts first within its second.
    """

    timeline: Timeline
    busy_hashes: Sequence[int] = ()
    seq_range: tuple[int, int] = (0, 0)
    cuts: Sequence[float] = ()

    @classmethod
    def fit(
        cls,
        events: DataFrame,
        timeline: Timeline,
        key_sizes: Sequence[Row] | None = None,
    ) -> "OrderedScan":
        """Detect hot keys, which would fill at least half a task, and compute their split points.

        There can be at most twice as many hot keys as tasks. `key_sizes` is sampled here unless
        `fit_each` has already provided it.
        """
        if key_sizes is None:
            (key_sizes,) = _sample_key_sizes(events, timeline, [lit(True)])
        if not key_sizes:
            return cls(timeline)
        total, *largest_keys = key_sizes
        max_hot_keys = _max_hot_keys(events)
        hot_hashes = [
            key.hash for key in largest_keys if key.size * max_hot_keys >= total.size
        ]
        if not hot_hashes:
            return cls(timeline)
        scan = cls(timeline, hot_hashes, (total.first_seq, total.last_seq))
        sample = pieces.size_sample(events, timeline.seq)
        split_points = pieces.compute_split_points(
            sample.filter(scan._is_busy()), scan._position()
        )
        return replace(scan, cuts=split_points)

    @classmethod
    def fit_each(
        cls, events: DataFrame, timeline: Timeline, filters: Sequence[Column]
    ) -> list["OrderedScan"]:
        """Fit one scan per filter, sampling key sizes in one pass. Filters must be disjoint."""
        stats = _sample_key_sizes(events, timeline, filters)
        return [
            cls.fit(events.filter(cond), timeline, sizes)
            for cond, sizes in zip(filters, stats)
        ]

    def previous(self, df: DataFrame, value: Column, names: Sequence[str]) -> DataFrame:
        """Add one column per name with `value` lagged by 1, 2, ... rows within each key."""
        df = self._with_piece(df.withColumn(_VALUE, value))
        if self.busy_hashes:
            df = self._handing_on(df, self._last_rows(df, len(names)))
        window = self._window()
        lags = {
            name: lag(_VALUE, offset).over(window)
            for offset, name in enumerate(names, 1)
        }
        return self._own_rows(df.withColumns(lags)).drop(_VALUE)

    def before(
        self,
        df: DataFrame,
        latest: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running aggregates over the key's preceding rows, excluding the current row.

        Columns in `latest` get the last non-null value, and columns in `totals` get the sum.
        """
        return self._running(df, latest or {}, totals or {}, backwards=False)

    def after(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Add the first non-null value of each column among the key's following rows."""
        return self._running(df, columns, {}, backwards=True)

    def _running(
        self,
        df: DataFrame,
        fill_cols: Mapping[str, Column],
        totals: Mapping[str, Column],
        backwards: bool,
    ) -> DataFrame:
        df = self._with_piece(df.withColumns({**fill_cols, **totals}), backwards)
        if self.busy_hashes:
            df = self._handing_on(
                df, self._summaries(df, [*fill_cols], [*totals], backwards)
            )
        preceding = self._window(backwards).rowsBetween(Window.unboundedPreceding, -1)
        return self._own_rows(_accumulate(df, [*fill_cols], [*totals], preceding))

    def _summaries(
        self,
        df: DataFrame,
        fill_cols: Sequence[str],
        totals: Sequence[str],
        backwards: bool,
    ) -> DataFrame:
        """For each bucket of a hot key, aggregate all earlier buckets into one row with no time."""
        keys = self.timeline.keys
        order = struct(self.timeline.time, self.timeline.seq)
        agg_fn = min_by if backwards else max_by
        per_bucket = (
            df.filter(self._is_busy())
            .dropna(how="all", subset=[*fill_cols, *totals])
            .groupBy(*keys, PIECE)
            .agg(
                *[
                    agg_fn(name, when(isnotnull(name), order)).alias(name)
                    for name in fill_cols
                ],
                *[F.sum(name).alias(name) for name in totals],
            )
        )
        bucket_window = Window.partitionBy(*keys).orderBy(PIECE)
        return (
            _accumulate(per_bucket, fill_cols, totals, bucket_window)
            .withColumn("_until", lead(PIECE, 1, len(self.cuts)).over(bucket_window))
            .filter(col(PIECE) < col("_until"))
            .withColumn(PIECE, explode(sequence(col(PIECE) + 1, "_until")))
            .drop("_until")
        )

    def _last_rows(self, df: DataFrame, max_lag: int) -> DataFrame:
        """For each bucket of a hot key, return copies of the `max_lag` rows that precede it."""
        keys = self.timeline.keys
        time = self.timeline.time
        seq = self.timeline.seq
        latest_first = Window.partitionBy(*keys, PIECE).orderBy(desc(time), desc(seq))
        prior_buckets = (
            Window.partitionBy(*keys).orderBy(PIECE).rowsBetween(-max_lag, -1)
        )
        prior_rows = sort_array(
            flatten(collect_list("_tail").over(prior_buckets)), asc=False
        )
        return (
            df.filter(self._is_busy())
            .withColumn("_from_end", row_number().over(latest_first))
            .filter(col("_from_end") <= max_lag)
            .groupBy(*keys, PIECE)
            .agg(collect_list(struct(time, seq, _VALUE)).alias("_tail"))
            .withColumn("_tail", F.slice(prior_rows, 1, max_lag))
            .select(*keys, PIECE, inline("_tail"))
        )

    def _is_busy(self) -> Column:
        return xxhash64(*self.timeline.keys).isin(list(self.busy_hashes))

    def _position(self) -> Column:
        """Return the time with `seq` as its fraction, so that even a single second can be split."""
        min_seq, max_seq = map(float, self.seq_range)
        fraction = (col(self.timeline.seq) - min_seq) / (max_seq - min_seq + 1)
        return col(self.timeline.time) + least(greatest(fraction, lit(0.0)), lit(1.0))

    def _with_piece(self, df: DataFrame, backwards: bool = False) -> DataFrame:
        """Assign bucket IDs to the rows of hot keys, ascending in the direction of the scan."""
        if not self.busy_hashes:
            return df
        bucket_id = len(self.cuts) - col(PIECE) if backwards else col(PIECE)
        bucketed = pieces.with_piece(df, self._position(), self.cuts)
        return bucketed.withColumn(PIECE, when(self._is_busy(), bucket_id).otherwise(0))

    def _window(self, backwards: bool = False) -> WindowSpec:
        keys = self.timeline.keys
        time = self.timeline.time
        seq = self.timeline.seq
        window = Window.partitionBy(*keys, *([PIECE] if self.busy_hashes else []))
        if backwards:
            return window.orderBy(desc_nulls_first(time), desc(seq))
        return window.orderBy(time, seq)

    @staticmethod
    def _handing_on(df: DataFrame, carry_over: DataFrame) -> DataFrame:
        return df.unionByName(
            carry_over.withColumn(_CARRY_OVER, lit(True)), allowMissingColumns=True
        )

    def _own_rows(self, df: DataFrame) -> DataFrame:
        if not self.busy_hashes:
            return df
        return df.filter(isnull(_CARRY_OVER)).drop(_CARRY_OVER, PIECE)


def _max_hot_keys(events: DataFrame) -> int:
    return 2 * get_parallelism(events.sparkSession)


def _sample_key_sizes(
    events: DataFrame, timeline: Timeline, filters: Sequence[Column]
) -> list[list[Row]]:
    """Return sampled row counts per filter: its total, then its keys among the largest overall.

    Groups too small to split are omitted.
    """
    filter_index = coalesce(*[when(cond, index) for index, cond in enumerate(filters)])
    seq_range = F.min(timeline.seq).alias("first_seq"), F.max(timeline.seq).alias(
        "last_seq"
    )
    sizes = (
        pieces.size_sample(events, timeline.seq)
        .select(
            filter_index.alias("kind"),
            xxhash64(*timeline.keys).alias("hash"),
            timeline.seq,
        )
        .groupingSets([["kind"], ["kind", "hash"]], "kind", "hash")
        .agg(count("*").alias("size"), *seq_range)
        .filter(col("size") >= pieces.min_split_samples(events.sparkSession))
        .orderBy(desc("size"), asc_nulls_first("hash"))
        .take(len(filters) * (_max_hot_keys(events) + 1))
    )
    return [
        [row for row in sizes if row.kind == index] for index in range(len(filters))
    ]


def _accumulate(
    df: DataFrame, fill_cols: Sequence[str], totals: Sequence[str], window: WindowSpec
) -> DataFrame:
    return df.withColumns(
        {name: last(name, ignorenulls=True).over(window) for name in fill_cols}
        | {name: zeroifnull(F.sum(name).over(window)) for name in totals}
    )
