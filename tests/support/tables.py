"""Helpers for writing small Parquet tables and building raw log lines without Spark."""

from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shopsignal.sources import feeds

FEEDS = {
    feed.name: feed for feed in vars(feeds).values() if isinstance(feed, feeds.Feed)
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def append_feed_file(table_dir: Path | str, feed: feeds.Feed, rows: list[tuple]) -> str:
    """Write `rows` to a new Parquet file in `table_dir` and return the directory path."""
    fields = [field.split() for field in feed.schema.split(",")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])
    table_dir = Path(table_dir)
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write to a hidden file, which running streams ignore, so they never read a partial file.
    pq.write_table(table, table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)
    return str(table_dir)


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    """Write a table for every feed, empty unless rows are given for it."""
    for name, feed in FEEDS.items():
        append_feed_file(feed.path(data_dir), feed, rows.get(name, []))
    return str(data_dir)


def add_sequence_numbers(rows, start: int = 0) -> list[tuple]:
    """Prepend a `seq` value to each row or raw line, counting from `start`."""
    return [
        (seq, row) if isinstance(row, str) else (seq, *row)
        for seq, row in enumerate(rows, start)
    ]


def make_access_line(
    event_time: int, url: str, ip: str = "192.0.2.1", method: str = "GET"
) -> str:
    """Build a well-formed access log line."""
    timestamp = datetime.fromtimestamp(event_time, timezone.utc).strftime(
        "%d/%m/%Y:%H:%M:%S"
    )
    return f"{ip} - - {timestamp} +0000 {method} {url}"
