"""Tests for text file and topic sources, using synthetic data."""

from datetime import datetime, timezone

from shopsignal.session import default_settings
from shopsignal.sources.feeds import BEHAVIOR_LINES
from shopsignal.sources.topics import ParquetTopic, KafkaTopic, from_kafka, open_topic
from tests.support.compare import collect_sorted_rows


def test_text_lines_are_numbered_in_file_order_across_input_splits(spark, tmp_path):
    files = {"a 1.log": range(50), "b.log": range(50, 900), "c%.log": range(900, 910)}
    for name, numbers in files.items():
        (tmp_path / name).write_text("".join(f"{number}\n" for number in numbers))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 500,
        "spark.sql.files.openCostInBytes": 0,
    }
    with default_settings(spark, small_split_conf):
        lines = collect_sorted_rows(BEHAVIOR_LINES.read(spark, str(tmp_path)))
    assert [int(line) for _, line in lines] == list(range(910))
    assert len({seq for seq, _ in lines}) == 910


def test_parquet_topic_preserves_lines_and_assigns_unique_offsets(spark, tmp_path):
    topic = open_topic(str(tmp_path), "clicks")
    lines = ["", ' a,\t"b" ', "商品", "商品"]
    for _ in range(2):
        topic.publish(BEHAVIOR_LINES.from_rows(spark, zip(lines)))
    records = topic.read(spark).collect()
    assert sorted(record.line for record in records) == sorted(lines * 2)
    assert len({(record.msg_partition, record.msg_offset) for record in records}) == 8
    assert {record.msg_key for record in records} == {None}


def test_open_topic_resolves_kafka_and_parquet_locations():
    assert open_topic("kafka://a:9092,b:9092", "clicks") == KafkaTopic(
        "a:9092,b:9092", "clicks"
    )
    assert open_topic("/topics/") == ParquetTopic("/topics/hotitems")
    assert open_topic("/data/topic.parquet") == ParquetTopic("/data/topic.parquet")


def test_kafka_options():
    topic = KafkaTopic("broker:9092", options={"kafka.group.id": "rankers"})
    assert topic.reader_options(latest=True, batch_limit=500) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "hotitems",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
        "kafka.group.id": "rankers",
    }
    assert topic.reader_options()["startingOffsets"] == "earliest"
    assert topic.writer_options()["topic"] == "hotitems"


def test_from_kafka_matches_parquet_topic_schema(spark, tmp_path):
    append_time = datetime.fromtimestamp(60, timezone.utc)
    kafka_df = spark.createDataFrame(
        [(None, "商品".encode(), "hotitems", 2, 41, append_time, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int",
    )
    assert collect_sorted_rows(from_kafka(kafka_df)) == [(41, 2, 60, None, "商品")]
    assert from_kafka(kafka_df).dtypes == open_topic(str(tmp_path)).read(spark).dtypes
