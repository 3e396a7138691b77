"""Keyed merge-on-read tables for streaming upserts.

Changes are appended, so write cost scales with the batch rather than the table. Nothing is
overwritten: parts are written to new directories and then committed through a small manifest, so
a writer crash at any point leaves the previous version intact. Concurrent writers are unsupported.
"""

import json
import time
import uuid
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopsignal.sources import files

# Size-tiered compaction: merge the newest parts once this many are of similar size. A part
# qualifies if it is at most `COMPACTION_SIZE_RATIO` times the total size of all newer parts, so
# each row is rewritten only a logarithmic number of times.
COMPACTION_MIN_PARTS = 8
COMPACTION_SIZE_RATIO = 2
READER_GRACE_SECONDS = 600


class TableVersion(NamedTuple):
    """A table snapshot after `batch`, listing its `parts` as (name, byte size), oldest first."""

    number: int = 0
    batch: str | None = None
    parts: Sequence[tuple[str, int]] = ()


class ChangeTable:
    """A merge-on-read table. `merges` maps value columns to aggregates; other columns are keys.

    Set `unique_in_batch` only if no batch contains duplicate keys. Keys are then unique within
    each part too, so a single-part table can be read directly, without a shuffle.

    A writer deletes only the parts and manifests it wrote itself. It retains them for `grace`
    seconds after they are superseded, so that in-flight reads can finish.
    """

    def __init__(
        self,
        path: str,
        schema: StructType | str,
        merges: Mapping[str, Callable[[str], Column]] | None = None,
        grace: float = READER_GRACE_SECONDS,
        unique_in_batch: bool = False,
    ) -> None:
        self.path = path
        self.schema = schema
        self.merges = merges or {}
        self.grace = grace
        self.unique_in_batch = unique_in_batch
        self._own: set[str] = set()
        self._retired: deque[tuple[float, str]] = deque()

    def read(self, spark: SparkSession, before: str | None = None) -> DataFrame:
        """Read the latest version, or the previous one if `before` is the latest batch ID."""
        version = self.version(spark)
        if before is not None and version.batch == before:
            version = self.version(spark, version.number - 1)
        return self._merged(spark, version.parts)

    def add(self, changes: DataFrame, batch_id: str) -> None:
        """Upsert a batch of changes. Retrying the latest batch is idempotent."""
        self._commit(changes, batch_id, keep=True)

    def replace(self, df: DataFrame, batch_id: str) -> None:
        """Replace the table contents with `df`. Retrying the latest batch is idempotent."""
        self._commit(df, batch_id, keep=False)

    def version(self, spark: SparkSession, number: int | None = None) -> TableVersion:
        """Load the version with the given number, defaulting to the latest."""
        if number is None:
            number = int(files.get_max_name(spark, f"{self.path}/versions/[0-9]*") or 0)
        if not number:
            return TableVersion()
        return TableVersion(
            *json.loads(
                files.read_text_file(spark, f"{self.path}/{_manifest_path(number)}")
            )
        )

    def _commit(self, df: DataFrame, batch_id: str, keep: bool) -> None:
        spark = df.sparkSession
        version = self.version(spark)
        if version.batch == batch_id:
            # The batch is already committed, but a stateful stream still needs it to be evaluated.
            df.write.format("noop").mode("append").save()
            return
        parts = [*(version.parts if keep else ()), self._write(df)]
        num_to_compact = _count_similar_size_parts([size for _, size in parts])
        if num_to_compact >= COMPACTION_MIN_PARTS:
            parts[-num_to_compact:] = [
                self._write(self._merged(spark, parts[-num_to_compact:]))
            ]
        self._publish(spark, TableVersion(version.number + 1, batch_id, parts))

    def _merged(
        self, spark: SparkSession, parts: Sequence[tuple[str, int]]
    ) -> DataFrame:
        df = spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{name}" for name, _ in parts]
        )
        if not self.merges or (self.unique_in_batch and len(parts) == 1):
            return df
        key_cols = [name for name in df.columns if name not in self.merges]
        agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in self.merges.items()]
        return df.groupBy(*key_cols).agg(*agg_exprs).select(df.columns)

    def _write(self, df: DataFrame) -> tuple[str, int]:
        part_name = f"parts/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{part_name}")
        self._own.add(part_name)
        return part_name, files.get_total_bytes(
            df.sparkSession, f"{self.path}/{part_name}"
        )

    def _publish(self, spark: SparkSession, version: TableVersion) -> None:
        manifest = _manifest_path(version.number)
        temp_path = f"{self.path}/versions/_{uuid.uuid4().hex}"
        files.write_text_file(spark, temp_path, json.dumps(version))
        files.rename(spark, temp_path, f"{self.path}/{manifest}")

        now = time.monotonic()
        while self._retired and self._retired[0][0] + self.grace <= now:
            files.remove(spark, f"{self.path}/{self._retired.popleft()[1]}")
        active_parts = {name for name, _ in version.parts}
        self._retired.extend((now, name) for name in self._own - active_parts)
        self._own = self._own & active_parts | {manifest}


def _manifest_path(version_number: int) -> str:
    return f"versions/{version_number:012d}"


def _count_similar_size_parts(sizes: Sequence[int]) -> int:
    """Count the newest parts that are similar enough in size to compact together."""
    count = 1
    while count < len(sizes) and sizes[-count - 1] <= COMPACTION_SIZE_RATIO * sum(
        sizes[-count:]
    ):
        count += 1
    return count
