"""Output sinks for streaming micro-batches.

A sink takes a batch's DataFrame and label. After a failure, Spark may retry the last batch with
the same rows and label, so sinks must be idempotent.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_seconds

from shopsignal.functions.reports import ReportLabels
from shopsignal.functions.times import format_time
from shopsignal.operators.ranking import format_ranking_reports
from shopsignal.sources.tables import overwrite_partitions
from shopsignal.workspace import cached

Sink = Callable[[DataFrame, str], None]

CONSOLE = "console"
BATCH_COLUMN = "batch"


def open_sink(location: str) -> Sink:
    """Create a sink that writes to the console or a Parquet table with one partition per batch."""

    def write_batch(df: DataFrame, batch_label: str) -> None:
        if location == CONSOLE:
            print_rows(df)
        else:
            overwrite_partitions(
                df.withColumn(BATCH_COLUMN, lit(batch_label)), location, BATCH_COLUMN
            )

    return write_batch


def make_ranking_sink(
    location: str, key: str, labels: ReportLabels | None, time_zone: str
) -> Sink:
    """Create a sink that writes closed-window rankings as rows, or reports if `labels` is set."""

    def write_batch(ranking_df: DataFrame, batch_label: str) -> None:
        output_df = (
            format_ranking_reports(ranking_df, key, labels, time_zone)
            if labels
            else ranking_df
        )
        open_sink(location)(output_df, batch_label)

    return write_batch


def make_routing_sink(column: str, locations: Mapping[str, str]) -> Sink:
    """Create a sink that routes rows by the value of `column`, computing each batch only once."""
    table_paths = [location for location in locations.values() if location != CONSOLE]
    if len(set(table_paths)) < len(table_paths):
        raise ValueError("each output needs a table of its own")

    def write_batch(df: DataFrame, batch_label: str) -> None:
        with cached(df):
            for value, location in locations.items():
                open_sink(location)(df.filter(col(column) == value), batch_label)

    return write_batch


def print_rows(df: DataFrame) -> None:
    """Print sorted rows one partition at a time: reports verbatim, other rows as `name=value`."""
    timestamp_columns = [
        name for name, data_type in df.dtypes if data_type == "timestamp"
    ]
    utc_columns = {name: format_time(unix_seconds(name)) for name in timestamp_columns}
    with cached(df):
        for row in (
            df.orderBy(df.columns[:2]).withColumns(utc_columns).toLocalIterator()
        ):
            fields = row.asDict()
            if "report" in fields:
                print(fields["report"], end="", flush=True)
            else:
                print(
                    *(f"{name}={value}" for name, value in fields.items()), flush=True
                )
