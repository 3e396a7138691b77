"""Streaming job execution: checkpointing, watermarks and stop conditions."""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopsignal.functions.fences import filter_with_barrier
from shopsignal.functions.times import EVENT_TIME, MAX_EVENT_TIME
from shopsignal.session import SHUFFLE_PARTITIONS_KEY, default_settings, get_parallelism
from shopsignal.sources import files
from shopsignal.sources.topics import KafkaTopic, Topic
from shopsignal.streaming.lateness import LateEventLogger, observe_event_times
from shopsignal.streaming.sinks import Sink

# The watermarked timestamp column of a stream.
CLOCK_COLUMN = "_clock"

# A watermark delay large enough that no event is ever late.
UNBOUNDED_WATERMARK_DELAY = MAX_EVENT_TIME
# Sentinel event time for the end of input: past every deadline, regardless of watermark delay.
END_OF_STREAM_TIME = 4 * MAX_EVENT_TIME

GROUPS_PER_SPLIT = 32
LOG_WAIT_SECONDS = 30

# Defaults that the Spark session can override. State is stored on disk instead of the heap, session
# windows are merged before the shuffle, and sketches use hash instead of sort-based aggregation.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


class Until(Enum):
    """Determines when a streaming job stops.

    `STOPPED` runs in the background until explicitly stopped. `CAUGHT_UP` returns after processing
    the input available at startup, leaving open windows for the next run. `END_OF_INPUT` does the
    same and then flushes all pending results, after which the checkpoint cannot be reused.
    """

    STOPPED = "stopped"
    CAUGHT_UP = "caught-up"
    END_OF_INPUT = "end-of-input"


@dataclass(frozen=True)
class StreamRun:
    """A single run of a streaming job. Restarting with the same `checkpoint` resumes the job.

    `batch_limit` caps the number of files or Kafka records per micro-batch. `partitions` is the
    number of state store partitions; it defaults to the session's parallelism and is fixed by the
    first run. Pattern queries buffer each input split's events in `groups_per_split` groups.
    """

    checkpoint: str
    until: Until = Until.STOPPED
    batch_limit: int | None = None
    groups_per_split: int = GROUPS_PER_SPLIT
    partitions: int | None = None

    def once(
        self, spark: SparkSession, name: str, initializer: Callable[[], Any]
    ) -> Any:
        """Call `initializer` once per checkpoint; later calls return its persisted result."""
        path = f"{self.checkpoint}/once/{name}.json"
        result_json = files.read_text_file(spark, path)
        if not result_json:
            result_json = json.dumps(initializer())
            files.write_text_file(spark, path, result_json)
        return json.loads(result_json)

    def keep_fixed(self, spark: SparkSession, **settings: object) -> None:
        """Raise if any setting differs from the value the checkpoint was created with."""
        for name, value in settings.items():
            initial_value = self.once(spark, name, value.__repr__)
            if initial_value != repr(value):
                raise ValueError(
                    f"{self.checkpoint} was started with the {name} {initial_value}"
                )

    def refuse_endless_wait(self, watermark_delay: int) -> None:
        """Raise if the job would wait forever for a watermark that never advances."""
        if watermark_delay >= UNBOUNDED_WATERMARK_DELAY and self.until is Until.STOPPED:
            raise ValueError(
                "with unlimited disorder, results come only at the end of input"
            )

    def stream_id(self, spark: SparkSession) -> str:
        """Return an ID shared by all runs that use this checkpoint."""
        return self.once(spark, "stream_id", lambda: uuid.uuid4().hex[:12])

    def watermarks(self, spark: SparkSession, batch_label: str) -> tuple[int, int]:
        """Return the watermarks of the previous batch and the given batch, in epoch seconds.

        Rows older than the first are late, and all data before the second is complete.
        """
        batch_id = int(batch_label.rpartition("-")[2])
        return self._watermark(spark, batch_id - 1), self._watermark(spark, batch_id)

    def subscribe(
        self, spark: SparkSession, topic: Topic, latest: bool = False
    ) -> DataFrame:
        """Stream a topic from the beginning, or from the `latest` offsets as of the first run."""
        if isinstance(topic, KafkaTopic):
            return topic.stream(spark, self.batch_limit, latest)
        initial_offsets = self.once(
            spark,
            "joined_at",
            lambda: list(topic.last_offsets(spark).items()) if latest else [],
        )
        return topic.stream(spark, self.batch_limit, dict(initial_offsets))

    def watermarked(
        self,
        events: DataFrame,
        watermark_delay: int,
        keep: Column | None = None,
        waits: bool = True,
    ) -> DataFrame:
        """Apply a watermark based on all timestamped events, then filter them by `keep`.

        Events more than `watermark_delay` seconds behind the newest one are late and trigger a
        warning. `waits` indicates that results are emitted only as the watermark advances.
        """
        if waits:
            self.refuse_endless_wait(watermark_delay)
        timestamped_df = observe_event_times(
            events.filter(isnotnull(EVENT_TIME))
        ).unionByName(self._end_signal(events.sparkSession), allowMissingColumns=True)
        # Spark treats a row exactly on the watermark as late. Adding one millisecond to both the
        # timestamp and the delay retains such rows and keeps the watermark on whole seconds.
        watermarked_df = timestamped_df.withColumn(
            CLOCK_COLUMN, timestamp_millis(col(EVENT_TIME) * 1000 + 1)
        )
        watermarked_df = watermarked_df.withWatermark(
            CLOCK_COLUMN, f"{watermark_delay * 1000 + 1} milliseconds"
        )
        # Block predicate pushdown so that filtered-out rows still advance the watermark.
        is_real_event = col(EVENT_TIME) <= MAX_EVENT_TIME
        return filter_with_barrier(
            watermarked_df, is_real_event if keep is None else is_real_event & keep
        )

    def start(self, df: DataFrame, sink: Sink, mode: str = "append") -> StreamingQuery:
        """Write a stream to a sink, blocking until it finishes unless `until` is `STOPPED`."""
        spark = df.sparkSession
        stream_id = self.stream_id(spark)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            sink(batch_df, f"{stream_id}-{batch_id:010d}")

        return self._run(
            spark, df.writeStream.outputMode(mode).foreachBatch(write_batch)
        )

    def _run(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Run the query according to its stop condition.

        After the end of input all new rows would be late, so only the final run may be resumed.
        """
        writer = writer.option("checkpointLocation", f"{self.checkpoint}/query")
        signal_path = f"{self._signal_folder}/reached"
        finished_path = f"{self.checkpoint}/finished"
        is_final_run = self.until is Until.END_OF_INPUT
        if files.exists(spark, finished_path if is_final_run else signal_path):
            raise ValueError(
                f"{self.checkpoint} has seen the end of its input; use a new one"
            )
        if not is_final_run:
            return self._start_query(spark, writer)
        if self.batch_limit:
            # Drain rate-limited input first so the end-of-input signal is not processed before it.
            self._start_query(spark, writer)
        files.write_text_file(spark, signal_path, "end of input")
        query = self._start_query(spark, writer)
        files.write_text_file(spark, finished_path, "all results are delivered")
        return query

    def _start_query(
        self, spark: SparkSession, writer: DataStreamWriter
    ) -> StreamingQuery:
        is_bounded = self.until is not Until.STOPPED
        num_partitions = str(self.partitions or get_parallelism(spark))
        listener = LateEventLogger(
            spark, lambda batch_id: self._watermark(spark, batch_id - 1)
        )
        spark.streams.addListener(listener)
        writer = writer.queryName(listener.name)
        with default_settings(
            spark, {**STREAM_SETTINGS, SHUFFLE_PARTITIONS_KEY: num_partitions}
        ):
            query = (
                writer.trigger(availableNow=True) if is_bounded else writer
            ).start()
        if is_bounded:
            query.awaitTermination()
            listener.ended.wait(LOG_WAIT_SECONDS)
        return query

    def _watermark(self, spark: SparkSession, batch_id: int) -> int:
        """Read the watermark from the offset log, written before a batch and reused on retry."""
        if batch_id < 0:
            return 0
        entry = files.read_text_file(
            spark, f"{self.checkpoint}/query/offsets/{batch_id}"
        )
        return json.loads(entry.splitlines()[1])["batchWatermarkMs"] // 1000

    @property
    def _signal_folder(self) -> str:
        return f"{self.checkpoint}/end_of_input"

    def _end_signal(self, spark: SparkSession) -> DataFrame:
        """Return a stream that is empty until the input ends, then emits `END_OF_STREAM_TIME`."""
        files.make_dirs(spark, self._signal_folder)
        signals = spark.readStream.text(self._signal_folder)
        return signals.select(lit(END_OF_STREAM_TIME).alias(EVENT_TIME))
