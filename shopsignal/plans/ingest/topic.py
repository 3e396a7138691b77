"""Publish to the behavior topic, ingest it into a table and audit its delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shopsignal.functions.lines import (
    LINE,
    REASON,
    get_malformed_rows,
    parse_behavior_lines,
    get_valid_rows,
)
from shopsignal.functions.times import EVENT_TIME, MINUTE, to_utc_date
from shopsignal.plans.ingest.deliveries import EVENT_DATE, with_timestamp_and_date
from shopsignal.sources.feeds import BEHAVIOR_LINES, BEHAVIOR_TOPIC
from shopsignal.sources.tables import insert_missing
from shopsignal.sources.topics import DEFAULT_TOPIC, Topic, open_topic
from shopsignal.streaming.replay import Replay
from shopsignal.streaming.runs import StreamRun
from shopsignal.workspace import cached, new_scratch_path

RECORD_KEY_COLUMNS = ("msg_partition", "msg_offset")
LATE_DELIVERY_THRESHOLD = 5 * MINUTE

LANDED_SCHEMA = (
    "msg_partition int, msg_offset bigint, user_id bigint, item_id bigint, category_id int, "
    "behavior string, ts timestamp"
)


def publish_file(spark: SparkSession, source: str, topic: Topic) -> None:
    """Publish each line of a file to a topic unchanged, blocking until all are written."""
    topic.publish(BEHAVIOR_LINES.lines(spark, source))


def run_topic_landing(
    spark: SparkSession, topic: Topic, table: str, quarantine: str, run: StreamRun
) -> StreamingQuery:
    """Ingest each topic record into a typed table exactly once.

    Records can be redelivered at any time, so they are deduplicated against the target table
    rather than streaming state, which would have to expire. This also makes retries idempotent.
    """

    def write_batch(batch_df: DataFrame, _batch_id: str) -> None:
        with cached(parse_behavior_lines(batch_df)) as parsed:
            events = with_timestamp_and_date(get_valid_rows(parsed)).drop("appended_at")
            insert_missing(events, table, RECORD_KEY_COLUMNS, EVENT_DATE)
            with_date = parsed.withColumn(
                "appended_date", to_utc_date(unix_seconds("appended_at"))
            )
            malformed = get_malformed_rows(
                with_date, *RECORD_KEY_COLUMNS, "appended_date"
            )
            insert_missing(malformed, quarantine, RECORD_KEY_COLUMNS, "appended_date")

    return run.start(run.subscribe(spark, topic).drop("msg_key"), write_batch)


def publish_behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the behavior file to a new topic and return the topic's records."""
    topic = open_topic(new_scratch_path(spark, "topics"), DEFAULT_TOPIC)
    publish_file(spark, BEHAVIOR_LINES.path(data_dir), topic)
    return topic.read(spark).select(lit(DEFAULT_TOPIC).alias("topic"), "msg_key", LINE)


def ingest_behavior_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored topic from its earliest offsets and return the typed table."""
    source = BEHAVIOR_TOPIC.path(data_dir)
    replay = Replay.of(spark, source)
    table_paths = f"{replay.output}/events", f"{replay.output}/bad"
    run_topic_landing(spark, open_topic(source), *table_paths, replay.run)
    return replay.result(LANDED_SCHEMA, "events")


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries, missing offsets and late deliveries per topic partition."""
    parsed = parse_behavior_lines(BEHAVIOR_TOPIC.load(spark, data_dir))
    deadline = when(
        isnull(REASON), timestamp_seconds(col(EVENT_TIME) + LATE_DELIVERY_THRESHOLD)
    )
    records = parsed.groupBy(*RECORD_KEY_COLUMNS).agg(
        count("*").alias("deliveries"),
        F.max(col("appended_at") > deadline).alias("slow"),
    )
    min_offset = F.min("msg_offset")
    max_offset = F.max("msg_offset")
    return records.groupBy("msg_partition").agg(
        count("*").alias("records"),
        F.sum(col("deliveries") - 1).alias("redeliveries"),
        min_offset.alias("first_offset"),
        max_offset.alias("last_offset"),
        (max_offset - min_offset + 1 - count("*")).alias("missing_offsets"),
        count_if("slow").alias("slow_records"),
    )
