"""Helpers for persisting intermediate results so that they survive executor loss.

All data is stored under the shared directory configured in `spark.checkpoint.dir`.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, concat_ws, lit, octet_length

from shopsignal.session import default_settings, is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Session config key for the maximum measured size of a DataFrame that may be broadcast.
MAX_BROADCAST_BYTES_KEY = "spark.shopsignal.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Estimated size of one field in a hash table, excluding string contents.
ESTIMATED_FIELD_BYTES = 16

# Cached data is read only a few times, so compression is not worth its cost.
UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, a local session uses a temporary directory and any other session raises.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="shopsignal-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory for one run's tables and checkpoints."""
    return f"{get_shared_dir(spark)}/shopsignal/{name}-{uuid.uuid4().hex}"


def materialized(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    Use this instead of `materialized` for iterative self-joins. A checkpoint keeps the optimizer's
    size estimate, which each iteration squares until planning takes minutes. A Parquet table
    reports its actual size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    with default_settings(rows.sparkSession, UNCOMPRESSED_CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def measured(
    rows: DataFrame,
    store: Callable[[DataFrame], DataFrame] = materialized,
    **aggregates: Column,
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame with `store` and return it with metrics observed in the same pass.

    The metrics hold the given aggregates and the estimated size under the `bytes` key.
    """
    string_cols = [name for name, data_type in rows.dtypes if data_type == "string"]
    row_bytes = octet_length(concat_ws("", *string_cols)) + ESTIMATED_FIELD_BYTES * len(
        rows.columns
    )
    aggregates["bytes"] = coalesce(F.sum(row_bytes), lit(0))
    observation = Observation()
    observed_df = rows.observe(
        observation, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return store(observed_df), observation.get


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a measured size is within the broadcast threshold."""
    return size_bytes <= int(
        spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES))
    )


def broadcast_if_fits(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if `size_bytes`, an upper bound on the size, is within the threshold.

    A larger DataFrame is returned without the hint, and the join shuffles instead.
    """
    return broadcast(rows) if fits_broadcast(rows.sparkSession, size_bytes) else rows


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize and measure a join input with a flat schema, and broadcast it only if it fits.

    Either way, a hot key on the other side is harmless: Spark splits the skewed partitions of a
    shuffle join, which it cannot do while this side is still the output of an aggregation.
    """
    rows, metrics = measured(rows)
    return broadcast_if_fits(rows, metrics["bytes"])
