"""Buffer events in keyed state until the watermark has passed them.

State is not keyed by user or order. The events of each input split in a micro-batch are hashed
evenly into groups that receive no further events. This limits a group to a fixed fraction of a
split, even if one key produces all events in one second. A group is processed again only when its
event-time timeout signals that some events are ready, and its state is removed once it is empty.
"""

import io
import sys
from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    current_timestamp,
    inline,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegralType

from shopsignal.operators.timeline import Timeline
from shopsignal.streaming.runs import CLOCK_COLUMN, StreamRun
from shopsignal.streaming.sinks import Sink
from shopsignal.streaming.steps import BatchRule, MicroBatch, make_batch_handler

# Pickle this module's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def start_ordered_query(
    run: StreamRun, events: DataFrame, timeline: Timeline, rule: BatchRule, sink: Sink
) -> StreamingQuery:
    """Start a query that applies `rule` to all events finalized by each watermark advance."""

    def apply_rule(ready_df: DataFrame, batch: MicroBatch) -> DataFrame:
        if batch.start < batch.end:
            return rule(batch.cached(ready_df), batch)
        ready_df.write.format("noop").mode("append").save()
        return ready_df

    buffered_df = _buffer_until_watermark(
        events.where(timeline.placed()), timeline, run.groups_per_split
    )
    return run.start(buffered_df, make_batch_handler(run, apply_rule, sink))


def release(
    time: str, _group: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit a group's events that are older than the watermark, and keep the rest in state.

    Events are emitted as a single row of arrays, which is much cheaper than one row per event.
    """
    watermark = state.getCurrentWatermarkMs() // 1000
    frames = [
        frame.drop(columns=[CLOCK_COLUMN, "_group"]) for frame in arrivals if len(frame)
    ]
    if state.exists:
        frames.append(pa.ipc.open_stream(state.get[0]).read_pandas(use_threads=False))
    events = pd.concat(frames, ignore_index=True)
    is_ready = (events[time] < watermark).to_numpy()
    if is_ready.any():
        yield pd.DataFrame(
            [{name: events[name].to_numpy()[is_ready] for name in events}]
        )
    if is_ready.all():
        state.remove()
    else:
        state.update((_to_bytes(events[~is_ready]),))
        # A timeout fires once the watermark is strictly past it.
        state.setTimeoutTimestamp(int(events[time][~is_ready].min()) * 1000 + 999)


def _buffer_until_watermark(
    events: DataFrame, timeline: Timeline, groups_per_split: int
) -> DataFrame:
    schema = events.drop(CLOCK_COLUMN).schema
    # Pandas converts integer columns containing nulls to floats, which would corrupt large IDs.
    non_null_columns = {*timeline.keys, timeline.time, timeline.seq}
    integer_columns = {
        field.name for field in schema if isinstance(field.dataType, IntegralType)
    }
    encoded_df = events.withColumns(
        {name: col(name).cast("string") for name in integer_columns - non_null_columns}
    )
    output_schema = ", ".join(
        f"`{name}` array<{data_type}>"
        for name, data_type in encoded_df.drop(CLOCK_COLUMN).dtypes
    )
    bucket = pmod(xxhash64(timeline.seq), lit(groups_per_split))
    return (
        encoded_df.withColumn(
            "_group", xxhash64(current_timestamp(), spark_partition_id(), bucket)
        )
        .groupBy("_group")
        .applyInPandasWithState(
            partial(release, timeline.time),
            output_schema,
            "events binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select(inline(arrays_zip(*schema.names)))
        .select(*[col(field.name).cast(field.dataType) for field in schema])
    )


def _to_bytes(events: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(events, preserve_index=False, nthreads=1)
    buffer = io.BytesIO()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(buffer, table.schema, options=options) as writer:
        writer.write_table(table)
    return buffer.getvalue()
