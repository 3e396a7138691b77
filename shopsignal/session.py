"""SparkSession creation and configuration helpers for sizing jobs."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def build_session(app_name: str = "shopsignal") -> SparkSession:
    """Build a session for command-line jobs. Master and resources come from `spark-submit`.

    DataFrame debugging is disabled because capturing call sites slows every micro-batch.
    Checkpoint cleanup is enabled so that Spark deletes unreferenced intermediate results.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or a default based on available cores."""
    configured = spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
    if configured is not None:
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark settings without overriding any the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def read_with_split_limit(
    spark: SparkSession,
    read_stream: Callable[[SparkSession], DataFrame],
    max_bytes: int,
) -> DataFrame:
    """Open a stream with `read_stream`, limiting each task to about `max_bytes` of input.

    Micro-batches take their split size from the session that opened the stream. To avoid affecting
    other readers, the stream is opened in a cloned session and shared through a global temp view.
    """
    reader_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - reader_session.conf.getAll.items():
        reader_session.conf.set(key, value)
    reader_session.conf.set(
        MAX_PARTITION_BYTES_KEY,
        min(max_bytes, _parse_bytes(spark.conf.get(MAX_PARTITION_BYTES_KEY))),
    )
    view = f"shopsignal_{uuid.uuid4().hex}"
    read_stream(reader_session).createGlobalTempView(view)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def _parse_bytes(size: str) -> int:
    """Parse a size string such as `4096`, `4096b`, `16m` or `1GB` into a byte count."""
    size = size.strip().lower().removesuffix("b")
    return int(size.rstrip("kmgtp")) * 1024 ** ("kmgtp".find(size[-1]) + 1)
