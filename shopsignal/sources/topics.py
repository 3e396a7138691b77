"""Message topics of text lines, backed by Kafka or, when there is no broker, by Parquet files.

Both implementations return records with the `feeds.BEHAVIOR_TOPIC` schema.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    map_from_arrays,
    spark_partition_id,
    try_element_at,
)

from shopsignal.functions.lines import LINE
from shopsignal.sources import files
from shopsignal.sources.feeds import BEHAVIOR_TOPIC, row_index_in_task

DEFAULT_TOPIC = "hotitems"
KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's `spark-sql-kafka-0-10` package.

    `options`, such as `kafka.group.id`, are passed through to the connector.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(
        self, latest: bool = False, batch_limit: int | None = None
    ) -> dict:
        """Return the connector options for reading from the earliest or `latest` offsets."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest" if latest else "earliest",
            **({"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {}),
            **self.options,
        }

    def writer_options(self) -> dict:
        """Return the connector options for writing, with `acks=all` by default."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
            **self.options,
        }

    def publish(self, lines: DataFrame, idempotency_key: str | None = None) -> None:
        """Publish each line as a keyless record, at least once. `idempotency_key` is ignored."""
        values_df = lines.select(col(LINE).alias("value"))
        values_df.write.format("kafka").options(**self.writer_options()).mode(
            "append"
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""
        return from_kafka(
            spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def stream(
        self, spark: SparkSession, batch_limit: int | None = None, latest: bool = False
    ) -> DataFrame:
        """Read the topic as a stream, with at most `batch_limit` records per micro-batch."""
        options = self.reader_options(latest, batch_limit)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())


@dataclass(frozen=True)
class ParquetTopic:
    """A topic stored as Parquet files. Supports one publisher at a time."""

    path: str

    def publish(self, lines: DataFrame, idempotency_key: str | None = None) -> None:
        """Append each line as a keyless record. Each task writes one topic partition.

        The write is atomic, and is skipped if `idempotency_key` has already been published.
        """
        spark = lines.sparkSession
        staging_id = uuid.uuid4().hex
        target_dir = f"{self.path}/{idempotency_key or staging_id}"
        if files.exists(spark, target_dir):
            return
        next_offset = max(self.last_offsets(spark).values(), default=-1) + 1
        records = lines.select(
            (row_index_in_task() + next_offset).alias("msg_offset"),
            spark_partition_id().alias("msg_partition"),
            current_timestamp().alias("appended_at"),
            lit(None).cast("string").alias("msg_key"),
            LINE,
        )
        records.write.parquet(f"{self.path}/_{staging_id}")
        files.rename(spark, f"{self.path}/_{staging_id}", target_dir)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""
        if not files.exists(spark, self.path):
            return BEHAVIOR_TOPIC.from_rows(spark, [])
        return BEHAVIOR_TOPIC.read(spark, self.path)

    def last_offsets(self, spark: SparkSession) -> dict[int, int]:
        """Return the highest offset in each partition."""
        if not files.exists(spark, self.path):
            return {}
        return dict(
            self.read(spark).groupBy("msg_partition").max("msg_offset").collect()
        )

    def stream(
        self,
        spark: SparkSession,
        batch_limit: int | None = None,
        after_offsets: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Stream the topic from the beginning, or after the given per-partition offsets."""
        if not files.exists(spark, self.path):
            files.make_dirs(spark, self.path)
        records = BEHAVIOR_TOPIC.stream(spark, self.path, batch_limit)
        if not after_offsets:
            return records
        offset_map = map_from_arrays(
            lit(list(after_offsets)), lit(list(after_offsets.values()))
        )
        last_offset = try_element_at(offset_map, "msg_partition")
        return records.filter(last_offset.isNull() | (col("msg_offset") > last_offset))


Topic = KafkaTopic | ParquetTopic


def open_topic(
    location: str, name: str = DEFAULT_TOPIC, options: Mapping[str, str] | None = None
) -> Topic:
    """Open the topic `name` at `kafka://host:port[,host:port]` or in a directory of topics.

    A location ending in `.parquet` is treated as the path of the topic itself.
    """
    location = location.rstrip("/")
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopic(location.removeprefix(KAFKA_SCHEME), name, options or {})
    return ParquetTopic(
        location if location.endswith(".parquet") else f"{location}/{name}"
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the topic schema, decoding keys and values as UTF-8."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        col("timestamp").alias("appended_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias(LINE),
    )
