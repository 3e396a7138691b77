"""Test incremental writes to keyed tables: write cost, compaction and failed commits."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shopsignal.plans.traffic.live import run_url_counts, open_url_counts_table
from shopsignal.plans.traffic.sql import URL_WINDOW_COUNTS
from shopsignal.sources import files
from shopsignal.sources.changes import COMPACTION_MIN_PARTS, ChangeTable
from shopsignal.sources.feeds import ACCESS_LINES
from shopsignal.streaming.runs import UNBOUNDED_WATERMARK_DELAY, StreamRun, Until
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.tables import make_access_line, append_feed_file, write_tables


def create_totals_table(table_dir, grace_period: float = 0) -> ChangeTable:
    return ChangeTable(
        str(table_dir), "key bigint, total bigint", {"total": F.sum}, grace_period
    )


def create_unit_totals_df(spark, num_keys: int):
    return (
        spark.range(0, num_keys, 1, 1)
        .select("id", lit(1).cast("bigint"))
        .toDF("key", "total")
    )


def test_compacts_small_batches_without_reading_large_part(spark, tmp_path):
    table = create_totals_table(tmp_path)
    table.add(create_unit_totals_df(spark, 100_000), "history")
    ((large_part, _),) = table.version(spark).parts
    (data_file,) = (tmp_path / large_part).glob("*.parquet")
    original_bytes = data_file.read_bytes()

    # Deliberately corrupt the file so that any batch that reads this part fails.
    data_file.write_bytes(b"unreadable")
    for batch_id in range(COMPACTION_MIN_PARTS + 2):
        table.add(create_unit_totals_df(spark, 1), f"batch-{batch_id}")
    data_file.write_bytes(original_bytes)

    assert collect_sorted_rows(table.read(spark).filter("key < 2")) == [
        (0, COMPACTION_MIN_PARTS + 3),
        (1, 1),
    ]
    assert (
        len(table.version(spark).parts)
        == len(list((tmp_path / "parts").iterdir()))
        == 4
    )


def test_single_batch_merges_duplicate_and_null_keys_by_default(spark, tmp_path):
    table = create_totals_table(tmp_path)
    table.add(
        spark.createDataFrame([(1, 2), (1, 3), (None, 4), (None, 5)], table.schema),
        "only",
    )
    assert collect_sorted_rows(table.read(spark)) == [(1, 5), (None, 9)]


def test_url_counts_shuffle_only_when_merging_multiple_batches(spark, tmp_path):
    # Synthetic data: duplicate rows, requests in overlapping windows and malformed lines.
    lines = [
        make_access_line(time, url)
        for time in range(1000, 1300, 7)
        for url in ("/a", "/A")
    ]
    rows = 2 * list(enumerate([*lines, make_access_line(1000, ""), "broken", "", None]))
    data_dir = write_tables(tmp_path / "data")
    table_dir = str(tmp_path / "counts")
    run = StreamRun(str(tmp_path / "checkpoint"), Until.CAUGHT_UP)
    for batch_rows, expect_shuffle in ((rows, False), (rows[10:30], True)):
        source_dir = append_feed_file(
            ACCESS_LINES.path(data_dir), ACCESS_LINES, batch_rows
        )
        run_url_counts(
            spark, source_dir, table_dir, run, max_disorder=UNBOUNDED_WATERMARK_DELAY
        )
        counts_df = open_url_counts_table(table_dir).read(spark)
        assert assert_matches_sql(counts_df, data_dir, URL_WINDOW_COUNTS) > 0
        assert (
            "Exchange" in counts_df._jdf.queryExecution().toString()
        ) == expect_shuffle


def test_failed_commit_preserves_data_and_retry_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise RuntimeError("simulated kill")

    assert collect_sorted_rows(create_totals_table(tmp_path).read(spark)) == []
    create_totals_table(tmp_path).add(create_unit_totals_df(spark, 2), "first")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated kill"
    ):
        patch.setattr(files, "rename", simulate_crash)
        create_totals_table(tmp_path).add(create_unit_totals_df(spark, 1), "second")
    assert collect_sorted_rows(create_totals_table(tmp_path).read(spark)) == [
        (0, 1),
        (1, 1),
    ]

    for _ in range(2):
        create_totals_table(tmp_path).add(create_unit_totals_df(spark, 1), "second")
    assert collect_sorted_rows(create_totals_table(tmp_path).read(spark)) == [
        (0, 2),
        (1, 1),
    ]
    assert collect_sorted_rows(
        create_totals_table(tmp_path).read(spark, before="second")
    ) == [(0, 1), (1, 1)]


def test_cleanup_retains_parts_from_other_writers_or_within_grace_period(
    spark, tmp_path
):
    create_totals_table(tmp_path).replace(
        create_unit_totals_df(spark, 1), "earlier run"
    )
    snapshot_dfs = [create_totals_table(tmp_path).read(spark)]
    for grace_period in (0, 600):
        writer = create_totals_table(tmp_path, grace_period)
        for batch_id in range(3):
            writer.replace(
                create_unit_totals_df(spark, 2), f"{grace_period}-{batch_id}"
            )
            snapshot_dfs += [writer.read(spark)] * bool(grace_period)
    assert [df.count() for df in snapshot_dfs] == [1, 2, 2, 2]
