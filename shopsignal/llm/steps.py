"""Shared helpers for multi-step operators: materialized intermediates and content-hash keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from shopsignal.session import default_settings
from shopsignal.workspace import written

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and let Spark clean up its shuffle files.

    The result survives executor loss. Joins read it as a plain table, so Spark can split skewed
    partitions on either side.
    """
    with default_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return written(df)


def digest(value: Column | str) -> Column:
    """Return the first 128 bits of the SHA-256 hash of a string or binary column."""
    return unhex(substring(sha2(value, 256), 1, 32))


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(text, lit(""))


def document_key() -> Column:
    """Return a non-null join key that matches only for rows with the same ID and text."""
    doc_id = text_or_empty(col("doc_id").cast("string"))
    return digest(concat(doc_id, lit("\n"), text_or_empty()))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Nest each document in a `doc` struct alongside its `key` to avoid column name collisions."""
    return docs.select(struct("*").alias("doc"), document_key().alias("key"))
