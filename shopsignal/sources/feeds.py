"""The shop's input feeds and their declared schemas.

In every feed, `seq` is a unique sequence number in arrival order, used to break ties between
equal timestamps, and `event_time` is in epoch seconds.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_name,
    monotonically_increasing_id,
    shiftleft,
)

from shopsignal.functions.lines import LINE
from shopsignal.sources import files
from shopsignal.workspace import broadcast_if_small

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
TASK_ROW_BITS = 33
# The low bits of a text line's `seq` store its position in the file, supporting files up to 4 TB.
FILE_POSITION_BITS = 42


@dataclass(frozen=True)
class Feed:
    """A Parquet input dataset: a single file or a directory, read recursively if `nested`."""

    name: str
    schema: str
    nested: bool = False

    def path(self, data_dir: str) -> str:
        """Return the feed's path under `data_dir`, the root directory of the shop's tables."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load the feed from `data_dir`, the root directory of the shop's tables."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read `path` as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(
            path, recursiveFileLookup=self.nested
        )

    def stream(
        self, spark: SparkSession, path: str, batch_limit: int | None = None
    ) -> DataFrame:
        """Read `path` as a stream of at most `batch_limit` files per micro-batch."""
        return _stream_files(
            spark, "parquet", self.schema, path, batch_limit, self.nested
        )

    def from_rows(self, spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
        """Create a DataFrame from rows that omit `seq`, assigning it in input order."""
        return spark.createDataFrame(
            [(seq, *row) for seq, row in enumerate(rows)], self.schema
        )


BEHAVIOR_EVENTS = Feed(
    "behavior_events",
    "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, "
    "event_time bigint",
)
LOGIN_EVENTS = Feed(
    "login_events",
    "seq bigint, user_id bigint, ip string, event_type string, event_time bigint",
)
ORDER_EVENTS = Feed(
    "order_events", "seq bigint, order_id bigint, event_type string, event_time bigint"
)
BEHAVIOR_TOPIC = Feed(
    "behavior_topic",
    "msg_offset bigint, msg_partition int, appended_at timestamp, msg_key string, line string",
    nested=True,
)
ACCOUNT_REVIEWS = Feed(
    "account_reviews", "review_id bigint, user_id bigint, compromised int"
)


class LineFeed(Feed):
    """A feed of raw lines, read as Parquet if the path ends in `.parquet`, otherwise as text."""

    def read(self, spark: SparkSession, path: str, **of_file: Column) -> DataFrame:
        """Read lines with `seq`, adding the `of_file` columns derived from file `_metadata`."""
        if _is_parquet(path):
            return super().read(spark, path).withColumns(of_file)
        return _read_text_with_seq(spark, path, of_file)

    def lines(self, spark: SparkSession, path: str, **of_file: Column) -> DataFrame:
        """Like `read` but without `seq`, for jobs that do not depend on line order."""
        if _is_parquet(path):
            return self.read(spark, path, **of_file).drop("seq")
        return (
            spark.read.text(path).withColumns(of_file).withColumnRenamed("value", LINE)
        )

    def stream(
        self, spark: SparkSession, path: str, batch_limit: int | None = None
    ) -> DataFrame:
        """Read `path` as a stream containing only the line column."""
        if _is_parquet(path):
            return super().stream(spark, path, batch_limit).select(LINE)
        return _stream_files(spark, "text", f"{LINE} string", path, batch_limit)


BEHAVIOR_LINES = LineFeed("behavior_lines", "seq bigint, line string")
ACCESS_LINES = LineFeed("access_lines", "seq bigint, line string")


def row_index_in_task() -> Column:
    """Return each row's zero-based index within its task's partition."""
    return monotonically_increasing_id().bitwiseAND((1 << TASK_ROW_BITS) - 1)


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_text_with_seq(
    spark: SparkSession, path: str, of_file: dict[str, Column]
) -> DataFrame:
    """Read text lines and assign a `seq` ordered by file name, then position in the file."""
    text_df = spark.read.text(path)
    indexed_files = list(enumerate(sorted(text_df.inputFiles())))
    file_numbers = spark.createDataFrame(
        indexed_files, "file_number bigint, file string"
    )
    lines = text_df.select(
        input_file_name().alias("file"),
        (col("_metadata.file_block_start") + row_index_in_task()).alias("position"),
        col("value").alias(LINE),
        *[column.alias(name) for name, column in of_file.items()],
    )
    seq = shiftleft("file_number", FILE_POSITION_BITS) + col("position")
    joined_df = lines.join(broadcast_if_small(file_numbers), "file")
    return joined_df.select(seq.alias("seq"), LINE, *of_file)


def _stream_files(
    spark: SparkSession,
    file_format: str,
    schema: str,
    path: str,
    batch_limit: int | None,
    nested: bool = False,
) -> DataFrame:
    if files.is_file(spark, path):
        # File stream sources accept only directories and globs, so convert the path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.format(file_format).schema(schema)
    if batch_limit:
        reader = reader.option("maxFilesPerTrigger", batch_limit)
    return reader.load(path, recursiveFileLookup=nested)
