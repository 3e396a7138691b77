"""Group rows into connected components, given links between distinct content values.

Rows are deduplicated by `content` into a single `node` before any comparison, so exact duplicates
add no comparison cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, monotonically_increasing_id

from shopsignal.llm.steps import materialize_to_storage
from shopsignal.operators.graphs import SOURCE, TARGET, connected_components


def distinct_nodes(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per non-null `content`, with a `node` id, `least_id` and the aggregates."""
    grouped = df.filter(isnotnull("content")).groupBy("content")
    nodes = grouped.agg(F.min("id").alias("least_id"), *aggregates)
    return materialize_to_storage(
        nodes.withColumn("node", monotonically_increasing_id())
    )


def assign_components(df: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add the node columns, `component_id` and `kept` to each row, given (`node`, `root`) links.

    `component_id` is the minimum `id` in a component, and is null only if all its ids are null.
    Ids may be duplicated, so `component` is the unique component key. A row with null content is
    a singleton with a null `component`.
    """
    edges = links.filter(col("node") != col("root")).select("node", "root")
    components = connected_components(edges.toDF(SOURCE, TARGET))
    members = materialize_to_storage(
        components.join(nodes.select("node", "least_id"), "node")
    )
    component_ids = materialize_to_storage(
        members.groupBy("component").agg(F.min("least_id").alias("component_id"))
    )
    assigned_nodes = nodes.join(
        members.drop("least_id").join(component_ids, "component"), "node", "left"
    )
    assigned_nodes = materialize_to_storage(
        assigned_nodes.withColumn("component", coalesce("component", "node"))
    )
    component_id = coalesce("component_id", "least_id", "id")
    return df.join(assigned_nodes, "content", "left").withColumns(
        {"component_id": component_id, "kept": col("id").eqNullSafe(component_id)}
    )
