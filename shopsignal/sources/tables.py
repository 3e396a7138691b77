"""Idempotent writes to partitioned Parquet tables.

Writes only overwrite individual partitions, never the table directory, and read only the
partitions they affect. Each table supports one writer at a time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, unix_seconds
from pyspark.sql.types import StructType

from shopsignal.functions.times import DAY, floor_to_interval
from shopsignal.functions.windows import WINDOW_END
from shopsignal.sources import files
from shopsignal.workspace import cached

PERIOD_START = "period_start"


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table with the given schema, or return an empty DataFrame if it does not exist."""
    empty_df = spark.createDataFrame([], schema).limit(0)
    if not files.exists(spark, path):
        return empty_df
    return spark.read.schema(schema).parquet(path).select(*empty_df.columns)


def collect_partition_values(df: DataFrame, partition_by: str) -> set:
    """Collect the distinct values of the partition column, for use in partition pruning."""
    return {value for (value,) in df.select(partition_by).distinct().collect()}


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the partitions present in `df`, leaving all others unchanged."""
    writer = df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)


def overwrite_dates(
    df: DataFrame, path: str, date_column: str, date_filter: Column | None = None
) -> None:
    """Overwrite the date partitions matching `date_filter`, or all dates if it is omitted.

    Unlike `overwrite_partitions`, this also truncates matching dates that have no rows in `df`.
    """
    existing_df = read_table(df.sparkSession, path, df.schema)
    stale_dates = collect_partition_values(
        existing_df if date_filter is None else existing_df.filter(date_filter),
        date_column,
    )
    if stale_dates:
        stale_dates -= collect_partition_values(df, date_column)
    overwrite_partitions(df.hint("rebalance", date_column), path, date_column)
    for day in stale_dates:
        truncate_partition(df.drop(date_column), f"{path}/{date_column}={day}")


def truncate_partition(template_df: DataFrame, partition_path: str) -> None:
    """Overwrite one partition with an empty dataset that has the schema of `template_df`."""
    template_df.limit(0).write.mode("overwrite").parquet(partition_path)


def upsert_windows(df: DataFrame, path: str) -> None:
    """Upsert into a table partitioned by day, replacing all existing rows of each window in `df`.

    This rewrites every affected day, so it suits results that a rerun can rebuild. Use
    `changes.ChangeTable` for tables that a stream updates continuously.
    """
    df = df.withColumn(PERIOD_START, floor_to_interval(unix_seconds(WINDOW_END), DAY))
    if not files.exists(df.sparkSession, path):
        overwrite_partitions(df, path, PERIOD_START)
        return
    with cached(df):
        unchanged_df = read_matching_partitions(df, path, PERIOD_START).join(
            df, WINDOW_END, "left_anti"
        )
        overwrite_partitions(df.unionByName(unchanged_df), path, PERIOD_START)


def insert_missing(
    df: DataFrame, path: str, keys: Sequence[str], partition_by: str
) -> None:
    """Append rows whose keys are not yet in the table. Rows sharing a key must be identical.

    Only existing keys within the key range of `df` are read, so most files are skipped when keys
    increase monotonically.
    """
    new_df = df.distinct()
    if files.exists(df.sparkSession, path):
        existing_df = read_matching_partitions(df, path, partition_by)
        key_ranges = df.agg(*[array(F.min(key), F.max(key)) for key in keys]).first()
        for key, (min_value, max_value) in zip(keys, key_ranges):
            existing_df = existing_df.filter(col(key).between(min_value, max_value))
        new_df = new_df.join(existing_df, list(keys), "left_anti")
    new_df.write.partitionBy(partition_by).mode("append").parquet(path)


def read_matching_partitions(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Read the table's existing rows for the partitions present in `df`."""
    existing_df = read_table(df.sparkSession, path, df.schema)
    return existing_df.filter(
        col(partition_by).isin(collect_partition_values(df, partition_by))
    )
