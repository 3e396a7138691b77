"""Apply batch DataFrame operators to a stream, one watermark advance at a time.

Unlike code in a stateful callback, batch operators can pre-aggregate before a shuffle, split hot
keys and spill to disk. Pending rows are carried over to the next micro-batch in a small state
table in the checkpoint directory.
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from shopsignal.sources.changes import ChangeTable
from shopsignal.streaming.runs import (
    UNBOUNDED_WATERMARK_DELAY,
    END_OF_STREAM_TIME,
    StreamRun,
)
from shopsignal.streaming.sinks import Sink
from shopsignal.workspace import cached


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch in which the watermark advances from `start` to `end`, in epoch seconds."""

    start: int
    end: int
    batch: str
    folder: str
    tables: dict[str, ChangeTable]
    cleanup: ExitStack

    @property
    def is_last(self) -> bool:
        """Whether the input has ended, in which case no state needs to be saved."""
        return self.end >= END_OF_STREAM_TIME - UNBOUNDED_WATERMARK_DELAY

    def passes(self, event_time: Column) -> Column:
        """Return a predicate for the event times this batch finalizes: `[start, end)`."""
        return (event_time >= self.start) & (event_time < self.end)

    def with_carried(self, state_name: str, df: DataFrame) -> DataFrame:
        """Union `df` with the rows last saved under `state_name`, which share its schema."""
        table = ChangeTable(f"{self.folder}/{state_name}", df.schema, grace=0)
        state_df = self.tables.setdefault(state_name, table).read(
            df.sparkSession, before=self.batch
        )
        return df.unionByName(state_df)

    def carry(self, state_name: str, df: DataFrame) -> None:
        """Save `df` as state for the next batch to read through `with_carried`."""
        if not self.is_last:
            self.tables[state_name].replace(df, self.batch)

    def cached(self, df: DataFrame) -> DataFrame:
        """Cache `df` until this batch completes."""
        return self.cleanup.enter_context(cached(df))

    def divided(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame that feeds both state and output, if this batch writes both."""
        return self.cached(df) if self.start < self.end and not self.is_last else df


BatchRule = Callable[[DataFrame, MicroBatch], DataFrame]


def make_batch_handler(run: StreamRun, rule: BatchRule, sink: Sink) -> Sink:
    """Create a handler that applies `rule` to each batch and emits when the watermark advances."""
    state_dir = f"{run.checkpoint}/carried"
    state_tables = {}

    def process_batch(df: DataFrame, batch_label: str) -> None:
        start, end = run.watermarks(df.sparkSession, batch_label)
        with ExitStack() as cleanup:
            result_df = rule(
                df,
                MicroBatch(start, end, batch_label, state_dir, state_tables, cleanup),
            )
            if start < end:
                sink(result_df, batch_label)

    return process_batch
