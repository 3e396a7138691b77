"""Loading deliveries of raw lines into typed tables, with the malformed lines set aside.

A delivery is one file as it was when it was loaded: its path, its time and its size. A new file
at a known path, or in a known folder, is thus a new delivery and adds to the table.

Tables are partitioned by `event_date` and, within it, by delivery. Late lines reach back into
days that earlier deliveries filled, so loading a delivery again replaces all of its own
partitions and no others: a rerun adds no second copy and disturbs nothing else.
"""

from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    lit,
    timestamp_seconds,
    unix_millis,
    when,
    xxhash64,
)

from shopsignal.functions.lines import (
    LINE,
    REASON,
    get_malformed_rows,
    parse_access_lines,
    parse_behavior_lines,
    get_valid_rows,
)
from shopsignal.functions.times import EVENT_TIME, to_utc_date
from shopsignal.sources import files
from shopsignal.sources.feeds import ACCESS_LINES, BEHAVIOR_LINES, Feed
from shopsignal.sources.tables import (
    truncate_partition,
    read_table,
    overwrite_partitions,
)
from shopsignal.workspace import cached, new_scratch_path

EVENT_DATE = "event_date"
DELIVERY = "delivery"

BEHAVIOR_TABLE_SCHEMA = (
    "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, "
    "ts timestamp, event_date date"
)
REQUEST_TABLE_SCHEMA = (
    "seq bigint, ip string, user_id string, ts timestamp, method string, url string, "
    "event_date date"
)
QUARANTINE_SCHEMA = "feed string, seq bigint, line string, reason string"


def input_delivery_name() -> Column:
    """Derive each row's delivery name from its source file metadata."""
    path = col("_metadata.file_path")
    modified = col("_metadata.file_modification_time")
    return concat_ws(
        "_", F.hex(xxhash64(path)), unix_millis(modified), "_metadata.file_size"
    )


def list_deliveries(spark: SparkSession, source: str) -> set[str]:
    """Return the current delivery names for a file or directory, without reading file contents."""
    listing = spark.read.format("binaryFile").load(source).select(input_delivery_name())
    return {name for (name,) in listing.collect()}


def find_previous_deliveries(deliveries: set[str], loaded: set[str]) -> set[str]:
    """For each delivery not yet loaded, return the latest loaded delivery from the same path."""
    changed_prefixes = {_delivery_path_prefix(name) for name in deliveries - loaded}
    prior_versions = [
        name for name in loaded if _delivery_path_prefix(name) in changed_prefixes
    ]
    oldest_first = sorted(prior_versions, key=lambda name: int(name.split("_")[1]))
    return set({_delivery_path_prefix(name): name for name in oldest_first}.values())


def with_timestamp_and_date(events: DataFrame) -> DataFrame:
    """Replace the epoch-second event time with the output tables' `ts` and `event_date` columns."""
    time_cols = {
        "ts": timestamp_seconds(EVENT_TIME),
        EVENT_DATE: to_utc_date(EVENT_TIME),
    }
    return events.withColumns(time_cols).drop(EVENT_TIME)


def load_behavior_file(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    *,
    strict: bool = False,
    replace: bool = False,
) -> None:
    """Load a behavior file into a typed table. If `strict`, a malformed line stops the load.

    With `replace`, a changed file is a repair of what was last loaded from its path.
    """
    lines = BEHAVIOR_LINES.read(spark, source, delivery=input_delivery_name())
    _load_feed(
        parse_behavior_lines(lines),
        BEHAVIOR_LINES,
        source,
        table,
        quarantine,
        strict,
        replace,
    )


def load_access_log(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    *,
    zone: str = "UTC",
    strict: bool = False,
    replace: bool = False,
) -> None:
    """Load an access log written in `zone` into a typed table. If `strict`, fail on bad lines.

    With `replace`, a modified file replaces the data last loaded from the same path.
    """
    lines = ACCESS_LINES.read(spark, source, delivery=input_delivery_name())
    _load_feed(
        parse_access_lines(lines, zone),
        ACCESS_LINES,
        source,
        table,
        quarantine,
        strict,
        replace,
    )


def ingest_behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw behavior file and return the typed table."""
    out_dir = new_scratch_path(spark, "behavior")
    load_behavior_file(
        spark, BEHAVIOR_LINES.path(data_dir), f"{out_dir}/events", f"{out_dir}/bad"
    )
    return read_table(spark, f"{out_dir}/events", BEHAVIOR_TABLE_SCHEMA)


def ingest_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw access log and return the typed request table."""
    out_dir = new_scratch_path(spark, "requests")
    load_access_log(
        spark, ACCESS_LINES.path(data_dir), f"{out_dir}/requests", f"{out_dir}/bad"
    )
    return read_table(spark, f"{out_dir}/requests", REQUEST_TABLE_SCHEMA)


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines of both raw feeds, unchanged and with their rejection reason."""
    quarantine = new_scratch_path(spark, "quarantine")
    for feed, parse in (
        (BEHAVIOR_LINES, parse_behavior_lines),
        (ACCESS_LINES, parse_access_lines),
    ):
        lines = feed.read(spark, feed.path(data_dir), delivery=input_delivery_name())
        overwrite_partitions(
            _build_quarantine_rows(parse(lines), feed), quarantine, "feed", DELIVERY
        )
    return read_table(spark, quarantine, QUARANTINE_SCHEMA)


def _load_feed(
    parsed: DataFrame,
    feed: Feed,
    source: str,
    table: str,
    quarantine: str,
    strict: bool,
    replace: bool,
) -> None:
    """Truncate stale partitions that get no new rows, then write both tables from a single parse.

    This order ensures that a strict load fails before changing anything, and that an interrupted
    replacement can be completed by rerunning it.
    """
    stale = _find_stale_partitions(
        parsed.sparkSession, source, [table, quarantine], replace
    )
    with cached(parsed.withColumn(LINE, when(isnotnull(REASON), col(LINE)))) as typed:
        events = with_timestamp_and_date(get_valid_rows(typed, strict))
        outputs = (events, table, EVENT_DATE), (
            _build_quarantine_rows(typed, feed),
            quarantine,
            "feed",
        )
        for df, path, partition_col in outputs if any(stale.values()) else ():
            incoming = df.select(partition_col, DELIVERY).distinct().collect()
            to_overwrite = {
                f"{partition_col}={value}/{DELIVERY}={name}" for value, name in incoming
            }
            for partition in stale[path] - to_overwrite:
                truncate_partition(
                    df.drop(partition_col, DELIVERY), f"{path}/{partition}"
                )
        for df, path, partition_col in outputs:
            overwrite_partitions(df, path, partition_col, DELIVERY)


def _find_stale_partitions(
    spark: SparkSession, source: str, tables: list[str], replace: bool
) -> dict[str, set[str]]:
    """Return each table's existing partitions for the source's deliveries and any they replace."""
    if not any(files.exists(spark, table) for table in tables):
        return {table: set() for table in tables}
    affected = list_deliveries(spark, source)
    pattern = (
        f"*=*/{DELIVERY}={commonprefix(list(map(_delivery_path_prefix, affected)))}*"
    )
    stored = [
        (table, "/".join(path.split("/")[-2:]), path.rpartition("=")[2])
        for table in tables
        for path in files.glob_paths(spark, f"{table}/{pattern}")
    ]
    if replace:
        affected |= find_previous_deliveries(affected, {name for _, _, name in stored})
    return {
        table: {
            partition
            for path, partition, name in stored
            if path == table and name in affected
        }
        for table in tables
    }


def _delivery_path_prefix(delivery: str) -> str:
    return delivery.partition("_")[0]


def _build_quarantine_rows(parsed: DataFrame, feed: Feed) -> DataFrame:
    return get_malformed_rows(parsed, "seq", DELIVERY).withColumn(
        "feed", lit(feed.name)
    )
