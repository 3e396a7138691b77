"""Helpers for collecting results as Python values and comparing them against DuckDB."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support.tables import FEEDS


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps converted to epoch seconds."""
    table = _to_arrow_table(result)
    columns = [
        (
            column.cast(pa.timestamp("s")).cast(pa.int64())
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    rows = zip(*[column.to_pylist() for column in columns])
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the feed tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name, feed in FEEDS.items():
            connection.register(name, pq.read_table(feed.path(data_dir)))
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB query; return the row count."""
    actual = _to_arrow_table(result)
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert _to_row_counter(actual) == _to_row_counter(expected)
    return actual.num_rows


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _to_row_counter(table: pa.Table) -> Counter:
    return Counter(
        tuple(f"{value:.12g}" if isinstance(value, float) else value for value in row)
        for row in collect_sorted_rows(table)
    )
