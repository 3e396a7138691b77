"""Helpers for running NumPy and Arrow code over a text column in bounded-size slices."""

import pickle
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from shopsignal.llm.arrays import lengths_to_offsets, mark_run_starts

SLICE_BYTES = 4 << 20
# Minimum size counted per text, so the number of rows in a slice is also bounded.
MIN_ROW_BYTES = 1 << 10
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def compute_slices(texts: pa.Array) -> list[slice]:
    """Return row slices of similar byte size, each under `SLICE_BYTES` excluding its last text."""
    offsets = lengths_to_offsets(
        np.maximum(pc.binary_length(texts).to_numpy(), MIN_ROW_BYTES)
    )
    n_slices = offsets[-1] // SLICE_BYTES + 1
    starts = np.flatnonzero(
        mark_run_starts(offsets[:-1] * n_slices // max(offsets[-1], 1))
    ).tolist()
    return list(map(slice, starts, [*starts[1:], len(texts)]))


def slice_batches(
    batches: Iterator[pa.RecordBatch], text_col: str
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into slices sized by `text_col`, which must have no nulls."""
    for batch in batches:
        for row_slice in compute_slices(batch[text_col]):
            yield batch[row_slice]
    release_memory()


def map_texts(
    text_col: Column | str, func: Callable[[pa.Array], Mapping], schema: str
) -> Column:
    """Apply `func` to slices of texts and return its named output columns as one struct per row.

    `schema` lists the struct's fields. Null texts are passed to `func` as empty strings.

    Both the JVM and the Python worker retain buffers as large as the largest batch exchanged, so
    the session's Arrow batch size is capped at `SLICE_BYTES` unless it is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(ARROW_BATCH_BYTES, None) is None:
        conf.set(ARROW_BATCH_BYTES, SLICE_BYTES)

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.fill_null("") if batch.null_count else batch
            for row_slice in compute_slices(texts):
                yield pa.record_batch(func(texts[row_slice])).to_struct_array()
        release_memory()

    return arrow_udf(map_slices, f"struct<{schema}>")(text_col)


def release_memory() -> None:
    """Release unused Arrow memory to the OS, so idle workers do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model once per executor, together with its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of `texts`, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
