"""Optimization barriers that stop Catalyst from reordering steps in the query plan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, spark_partition_id, struct


def filter_with_barrier(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows while blocking predicate pushdown, so `condition` sees every input row.

    Catalyst neither moves a nondeterministic filter nor pushes later filters past it.
    """
    always_false = spark_partition_id() < 0
    return df.filter(condition | always_false)


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a regular column's expression into every filter that references it, but it
    does not inline through a single-row generator.
    """
    struct_col = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(struct_col)))
