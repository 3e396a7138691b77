"""Split a large ordered range of rows into buckets of similar size.

Sampling only affects how work is distributed across tasks, never the results.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from shopsignal.session import get_parallelism

PIECE = "_piece"

# Session config key for the minimum row count at which a range is worth splitting.
MIN_SPLIT_ROWS = "spark.shopsignal.minSplitRows"
DEFAULT_MIN_SPLIT_ROWS = 100_000
SAMPLES_PER_SPLIT = 64
PIECES_PER_TASK = 8


def min_split_samples(spark: SparkSession) -> int:
    """Return the number of sampled rows that indicates a range is large enough to split."""
    return min(_get_min_split_rows(spark), SAMPLES_PER_SPLIT)


def size_sample(rows: DataFrame, unique: str) -> DataFrame:
    """Return a small uniform sample, hashing `unique` so the filter runs before any parsing."""
    spark = rows.sparkSession
    fraction = min_split_samples(spark) / _get_min_split_rows(spark)
    return rows.filter(xxhash64(unique) / 2.0**64 + 0.5 <= fraction)


def compute_split_points(sample: DataFrame, sort_key: Column) -> list[float]:
    """Return sorted quantiles of `sort_key` as split points: a few per task, and at least one."""
    num_buckets = PIECES_PER_TASK * get_parallelism(sample.sparkSession)
    probabilities = [bucket / num_buckets for bucket in range(1, num_buckets)]
    sampled_keys = sample.select(sort_key.cast("double").alias("position"))
    return sorted(
        set(sampled_keys.approxQuantile("position", probabilities, 0.25 / num_buckets))
    ) or [0.0]


def with_piece(rows: DataFrame, sort_key: Column, cuts: Sequence[float]) -> DataFrame:
    """Add the bucket index `PIECE`: the number of split points at or below the row's `sort_key`."""
    splits = [-math.inf, *cuts, math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_position", outputCol=PIECE)
    bucketed = bucketizer.transform(
        rows.withColumn("_position", sort_key.cast("double"))
    )
    return bucketed.withColumn(PIECE, col(PIECE).cast("int")).drop("_position")


def _get_min_split_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SPLIT_ROWS, str(DEFAULT_MIN_SPLIT_ROWS)))
