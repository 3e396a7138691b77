"""Replay stored input through a streaming job from start to finish."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shopsignal.session import get_parallelism
from shopsignal.sources import files
from shopsignal.sources.tables import read_table
from shopsignal.streaming.runs import UNBOUNDED_WATERMARK_DELAY, StreamRun, Until
from shopsignal.workspace import new_scratch_path

# A replay may buffer all of its input in state, so the partition count scales with input size.
INPUT_BYTES_PER_PARTITION = 4 * 1024 * 1024


@dataclass(frozen=True)
class Replay:
    """A run with fresh checkpoint and output directories in the cluster's shared storage."""

    spark: SparkSession
    run: StreamRun
    output: str

    @classmethod
    def of(
        cls, spark: SparkSession, *sources: str, until: Until = Until.END_OF_INPUT
    ) -> "Replay":
        """Create a replay of the given paths. `CAUGHT_UP` is enough if the job buffers nothing."""
        scratch_dir = new_scratch_path(spark, "replay")
        input_bytes = sum(files.get_total_bytes(spark, source) for source in sources)
        target_partitions = max(
            spark.sparkContext.defaultParallelism,
            input_bytes // INPUT_BYTES_PER_PARTITION,
        )
        num_partitions = min(get_parallelism(spark), target_partitions)
        run = StreamRun(f"{scratch_dir}/checkpoint", until, partitions=num_partitions)
        return cls(spark, run, f"{scratch_dir}/output")

    def result(self, schema: str, *tables: str) -> DataFrame:
        """Read the job's `output`, or the union of the named tables under it."""
        paths = [f"{self.output}/{table}" for table in tables] or [self.output]
        output_dfs = [read_table(self.spark, path, schema) for path in paths]
        return reduce(DataFrame.unionByName, output_dfs)


def replay_job(
    spark: SparkSession, job: Callable, source: str, schema: str
) -> DataFrame:
    """Replay a single-source, single-sink job, treating no row as late, and return its output."""
    replay = Replay.of(spark, source)
    job(
        spark, source, replay.output, replay.run, max_disorder=UNBOUNDED_WATERMARK_DELAY
    )
    return replay.result(schema)
