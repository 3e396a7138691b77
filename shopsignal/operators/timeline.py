"""Partition keys, ordering and time slicing for event data."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnotnull, lit, sequence

from shopsignal.functions.times import EVENT_TIME, as_column, floor_to_interval

SLICE = "_slice"


def all_not_null(*columns: str) -> Column:
    """True where no column is null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return reduce(and_, map(isnotnull, columns))


@dataclass(frozen=True)
class Timeline:
    """Events partitioned by `keys` and ordered by `time`, then by the unique sequence number `seq`.

    `payload` lists the additional columns to keep in a matched event; by default all are kept.
    """

    keys: Sequence[str]
    time: str = EVENT_TIME
    seq: str = "seq"
    payload: Sequence[str] | None = None

    def carrying(self, *payload: str) -> "Timeline":
        """Return a copy with only the given payload columns, to reduce shuffle and state size."""
        return replace(self, payload=payload)

    def placed(self) -> Column:
        """True where the keys and time are non-null. Operators skip all other rows."""
        return all_not_null(*self.keys, self.time)

    def fields(self, events: DataFrame) -> list[str]:
        """Return the names of the non-key columns to keep for an event."""
        if self.payload is not None:
            return [self.seq, self.time, *self.payload]
        return [name for name in events.columns if name not in self.keys]


@dataclass(frozen=True)
class TimeSlices:
    """Time slices of `length` seconds, padded with overlapping margins `before` and `after`.

    A rule whose lookback and lookahead fit within the margins can evaluate each slice of a key
    independently, so a hot key is spread over as many tasks as it has slices.
    """

    length: int
    before: int = 0
    after: int = 0

    def assign(self, df: DataFrame, time: str) -> DataFrame:
        """Explode each row into every slice whose padded range contains it, setting `SLICE`."""
        first = floor_to_interval(col(time) - self.after, self.length)
        last = floor_to_interval(col(time) + self.before, self.length)
        return df.withColumn(SLICE, explode(sequence(first, last, lit(self.length))))

    def owns(self, time: Column | str) -> Column:
        """True where `time` falls within the row's slice, excluding the margins."""
        return floor_to_interval(as_column(time), self.length) == col(SLICE)
