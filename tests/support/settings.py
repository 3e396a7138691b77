"""Spark session configuration shared across tests."""

from shopsignal.operators.pieces import MIN_SPLIT_ROWS
from shopsignal.workspace import MAX_BROADCAST_BYTES_KEY

# Force the large-input code paths: split hot keys and disable size-based broadcast joins.
LARGE_DATA_CONF = {
    MIN_SPLIT_ROWS: "4",
    MAX_BROADCAST_BYTES_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
