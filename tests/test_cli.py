"""Test the CLI from argument parsing through to output. All input data is synthetic."""

from pathlib import Path

import pytest

from shopsignal.cli import COMMANDS, build_parser, get_job_arguments, main
from shopsignal.functions.windows import SlidingWindow
from shopsignal.plans.catalog import QUERIES
from shopsignal.sources.topics import KafkaTopic
from shopsignal.streaming.runs import UNBOUNDED_WATERMARK_DELAY, StreamRun
from tests.support.tables import add_sequence_numbers, write_tables


def parse_job_arguments(command_line: str) -> dict:
    return get_job_arguments(build_parser().parse_args(command_line.split()))


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert f"shopsignal {command}" in capsys.readouterr().out


def test_every_job_and_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in (*COMMANDS, *QUERIES) if f"`{name}`" not in docs_text] == [
        "query"
    ]


def test_cli_defaults_match_job_defaults():
    arguments = parse_job_arguments("hot-urls --source logs --checkpoint state")
    assert arguments["run"] == StreamRun("state")
    assert arguments["window"] == SlidingWindow(60, 5)
    assert (arguments["top"], arguments["max_disorder"], arguments["sink"]) == (
        3,
        10,
        "console",
    )


def test_options_are_converted_to_job_arguments():
    arguments = parse_job_arguments(
        "hot-items --broker kafka://host:9092 --kafka-option kafka.group.id=g --checkpoint state "
        "--window 2h --slide 10m --max-disorder any --latest"
    )
    assert arguments["topic"] == KafkaTopic(
        "host:9092", "hotitems", {"kafka.group.id": "g"}
    )
    assert arguments["window"] == SlidingWindow(7200, 600)
    assert (arguments["max_disorder"], arguments["latest"]) == (
        UNBOUNDED_WATERMARK_DELAY,
        True,
    )


@pytest.mark.parametrize(
    "options, complaint",
    [
        ("--window 5 --slide 1m", "no longer than the window"),
        ("--slide soon", "invalid duration"),
    ],
)
def test_invalid_options_exit_with_error_message(options, complaint, capsys):
    with pytest.raises(SystemExit):
        main(f"hot-urls --source logs --checkpoint state {options}".split())
    assert complaint in capsys.readouterr().err


def test_hot_items_prints_rankings_of_published_events_in_window_order(
    spark, tmp_path, capsys
):
    (tmp_path / "behavior.csv").write_text("1,8,1,pv,70\n1,7,1,pv,5\n")
    main(
        f"publish --source {tmp_path}/behavior.csv --broker {tmp_path}/topics".split(),
        spark,
    )
    main(
        f"hot-items --broker {tmp_path}/topics --checkpoint {tmp_path}/state "
        "--until end-of-input --window 1m --slide 1m".split(),
        spark,
    )
    output_lines = [
        line for line in capsys.readouterr().out.splitlines() if line.strip("=")
    ]
    assert output_lines == [
        "时间: 1970-01-01 00:01:00.0",
        "No1:  商品 ID=7  浏览量=1",
        "时间: 1970-01-01 00:02:00.0",
        "No1:  商品 ID=8  浏览量=1",
    ]


def test_named_query_prints_results_to_console(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, order_events=add_sequence_numbers([(4, "create", 0), (4, "pay", 30)])
    )
    main(
        f"query --name open_order_backlog --data-dir {data_dir} --output console".split(),
        spark,
    )
    assert (
        capsys.readouterr().out
        == "ts=1970-01-01 00:00:00 open_orders=1 oldest_age_seconds=0\n"
    )


def test_publish_and_rank_writes_rankings_with_default_options(spark, tmp_path):
    (tmp_path / "behavior.csv").write_text("1,8,1,pv,864000\n1,7,1,pv,5\n")
    path_options = f"--source {tmp_path}/behavior.csv --broker {tmp_path}/topics --sink {tmp_path}/out"
    main(
        f"publish-and-rank {path_options} --checkpoint {tmp_path}/state".split(), spark
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 24
