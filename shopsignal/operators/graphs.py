"""Iterative graph algorithms on an edge table with `source` and `target` columns.

Each step is a join followed by a pre-aggregated shuffle, so a node's full adjacency list is never
collected. Lineage is truncated periodically by checkpointing to the cluster's shared storage.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from shopsignal.operators.timeline import all_not_null
from shopsignal.workspace import (
    broadcast_if_small,
    broadcast_if_fits,
    cached,
    materialized,
    measured,
    written,
)

SOURCE = "source"
TARGET = "target"
NODE = "node"
HOPS = "hops"

STEPS_PER_CHECKPOINT = 5

# Target number of links per PageRank partition. There is always at least one partition per core.
LINKS_PER_PART = 500_000
# A node whose outgoing links exceed this fraction of a partition is salted across several.
HUB_SHARE = 0.25
_PART = "_part"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph with the smallest node in its `component`.

    Alternates the small-star and large-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (SoCC 2014), so even a long chain converges in few iterations. Links always
    point from a larger node to a smaller one and, at convergence, directly to the smallest.
    """
    edges = materialized(edges.select(SOURCE, TARGET))
    nodes = edges.select(explode(array(SOURCE, TARGET)).alias(NODE)).distinct()
    links = edges.filter(col(SOURCE) != col(TARGET)).select(
        greatest(SOURCE, TARGET).alias(SOURCE), least(SOURCE, TARGET).alias(TARGET)
    )
    while True:
        links, small_star_metrics = measured(
            _small_star(links), moved=count_if("moved")
        )
        links, large_star_metrics = measured(
            _large_star(links), written, moved=count_if("moved")
        )
        if not small_star_metrics["moved"] + large_star_metrics["moved"]:
            break
    roots = links.select(col(SOURCE).alias(NODE), TARGET)
    return nodes.join(roots, NODE, "left").select(
        NODE, coalesce(TARGET, NODE).alias("component")
    )


def shortest_path_lengths(edges: DataFrame, start: object) -> DataFrame:
    """Return each `node` reachable from `start` along directed edges, with its minimum `hops`.

    A node with a single predecessor is exactly one hop further than that predecessor. Chains of such
    nodes are first collapsed by pointer doubling, so the search takes one iteration per junction on
    a path rather than one per hop.
    """
    edges = edges.filter((col(TARGET) != start) & (col(SOURCE) != col(TARGET)))
    edges = materialized(edges.select(SOURCE, TARGET, lit(1).alias(HOPS)))
    chains = _collapse_chains(edges)
    junction_edges = edges.join(chains, TARGET, "left_anti")
    shortcuts = materialized(
        _extend_through_chains(junction_edges, chains)
        .groupBy(SOURCE, TARGET)
        .agg(F.min(HOPS).alias(HOPS))
    )

    start_node = lit(start).cast(edges.schema[SOURCE].dataType).alias(NODE)
    visited = frontier = edges.sparkSession.range(1).select(
        start_node, lit(0).alias(HOPS)
    )
    while True:
        prev_distances = visited.select(NODE, HOPS, col(HOPS).alias("known"))
        distances = (
            prev_distances.unionByName(
                _expand_frontier(frontier, shortcuts), allowMissingColumns=True
            )
            .groupBy(NODE)
            .agg(
                F.min(HOPS).alias(HOPS),
                (~F.min(HOPS).eqNullSafe(F.min("known"))).alias("nearer"),
            )
        )
        visited, metrics = measured(distances, nearer=count_if("nearer"))
        if not metrics["nearer"]:
            return visited.select(NODE, HOPS).union(_expand_frontier(visited, chains))
        frontier = broadcast_if_fits(visited.filter("nearer"), metrics["bytes"])


def page_rank(
    edges: DataFrame, weight_col: str, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each `node` with its weighted PageRank `score`, normalized to sum to 1.

    The random walk follows an edge with probability `damping`. Otherwise, or at a dangling node, it
    teleports to a random node. Iterates until a step's L1 change in scores is within `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("scores converge only if the walker sometimes jumps")
    nodes, links, graph_stats = _index_graph(
        materialized(edges.select(SOURCE, TARGET, weight_col)), weight_col
    )
    num_partitions = graph_stats["parts"]

    score = col("score")
    scores = nodes.select("id", "spread", lit(1.0).alias("score"))
    metrics = {
        "total": graph_stats["size"],
        "linked": graph_stats["linked"],
        "change": graph_stats["size"],
    }
    with cached(links.repartitionById(num_partitions, _PART)) as links:
        # Joins reuse the links' partitioning only if the cache is populated before they are planned.
        links.count()
        regular_links = links.filter(isnull("linked"))
        while metrics["change"] > tolerance * metrics["total"]:
            teleport_mass = (
                metrics["total"] - damping * metrics["linked"]
            ) / graph_stats["size"]
            # Rescale the teleport term to 1 so all steps generate the same code, compiled only once.
            scores = _replicate_to_partitions(
                scores.withColumn("score", score / teleport_mass), num_partitions
            )
            for step_links in [regular_links] * (STEPS_PER_CHECKPOINT - 1) + [links]:
                scores = _page_rank_step(step_links, scores, num_partitions, damping)
            scores, metrics = measured(
                scores.filter(col(_PART) == col("id") % num_partitions).drop(_PART),
                total=F.sum(score),
                linked=F.sum(when(col("linked"), score)),
                change=F.sum(F.abs(score - col("before"))),
            )
    return nodes.join(scores, "id").select(
        NODE, (score / (metrics["total"] or 1)).alias("score")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbors to the smallest of them."""
    moved = col(TARGET) != col("least")
    source = when(moved, col(TARGET)).otherwise(col(SOURCE))
    return _rewire_edges(_with_min_neighbor(links, SOURCE), source, col("least"), moved)


def _large_star(links: DataFrame) -> DataFrame:
    """Link all larger neighbors of each node to its smallest neighbor."""
    target = coalesce("least", TARGET)
    moved = isnotnull("least")
    return _rewire_edges(_with_min_neighbor(links, TARGET), col(SOURCE), target, moved)


def _with_min_neighbor(links: DataFrame, node_col: str) -> DataFrame:
    min_neighbors = links.groupBy(col(SOURCE).alias(node_col)).agg(
        F.min(TARGET).alias("least")
    )
    return links.join(broadcast_if_small(min_neighbors), node_col, "left")


def _rewire_edges(
    rows: DataFrame, source: Column, target: Column, moved: Column
) -> DataFrame:
    links = rows.select(source, target, moved).toDF(SOURCE, TARGET, "moved")
    return links.groupBy(SOURCE, TARGET).agg(F.max("moved").alias("moved"))


def _collapse_chains(edges: DataFrame) -> DataFrame:
    """Return an edge to each single-predecessor node from its nearest upstream junction.

    A cycle of such nodes would be extended forever. Its nodes are unreachable, so pointer doubling
    stops once an iteration resolves no more nodes to a junction.
    """
    chain_edges = edges.groupBy(TARGET).agg(
        F.min(SOURCE).alias(SOURCE), F.max(SOURCE).alias("other")
    )
    chain_edges = chain_edges.filter(col(SOURCE) == col("other")).withColumn(
        HOPS, lit(1)
    )
    chains, metrics = measured(chain_edges.drop("other"), under_way=count("*"))
    prev_unresolved = None
    while metrics["under_way"] not in (0, prev_unresolved):
        prev_unresolved = metrics["under_way"]
        doubled = _extend_through_chains(chains, chains)
        chains, metrics = measured(doubled, written, under_way=count_if("extended"))
    return chains


def _extend_through_chains(edges: DataFrame, chains: DataFrame) -> DataFrame:
    """Extend edges that start inside a chain back to the chain's source, adding its hops."""
    chain_sources = chains.select(TARGET, SOURCE, HOPS).toDF(
        SOURCE, "entrance", "walked"
    )
    return edges.join(chain_sources, SOURCE, "left").select(
        coalesce("entrance", SOURCE).alias(SOURCE),
        TARGET,
        (col(HOPS) + zeroifnull("walked")).alias(HOPS),
        isnotnull("entrance").alias("extended"),
    )


def _expand_frontier(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    joined = edges.join(nodes.select(NODE, HOPS).toDF(SOURCE, "so_far"), SOURCE)
    return joined.select(
        col(TARGET).alias(NODE), (col("so_far") + col(HOPS)).alias(HOPS)
    )


def _index_graph(
    edges: DataFrame, weight_col: str
) -> tuple[DataFrame, DataFrame, dict]:
    """Return nodes with integer ids, links between ids with their weight `share`, and graph stats.

    A node's links are salted across `spread` consecutive partitions, starting from its id. Each node
    also gets a zero-weight self-loop that carries its previous score and `linked` flag through a
    step. Nodes with no incoming edges get a regular zero-weight self-loop too, so no step drops them.
    """
    sources = edges.select(SOURCE, weight_col, lit(1), lit(False))
    targets = edges.select(TARGET, lit(0), lit(0), all_not_null(SOURCE, TARGET))
    endpoints = sources.union(targets).toDF(NODE, "outgoing", "degree", "reached")
    node_stats = endpoints.groupBy(NODE).agg(
        F.sum("outgoing").alias("outgoing"),
        F.sum("degree").alias("degree"),
        F.max("reached").alias("reached"),
    )
    nodes, graph_stats = measured(
        node_stats.withColumns(
            {"id": monotonically_increasing_id(), "linked": col("outgoing") > 0}
        ),
        size=count("*"),
        linked=count_if("linked"),
        links=zeroifnull(F.sum(col("degree") + 1)),
    )
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_cores, math.ceil(graph_stats["links"] / LINKS_PER_PART))
    skew_threshold = max(1.0, HUB_SHARE * graph_stats["links"] / num_partitions)
    num_salts = least(floor(col("degree") / skew_threshold) + 1, lit(num_partitions))
    nodes = nodes.withColumn("spread", num_salts)

    node_lookup = broadcast_if_fits(
        nodes.select(NODE, "id", "spread", "outgoing"), graph_stats["bytes"]
    )
    salted_key = col("from_id") + pmod(F.hash("to_id"), "from_spread")
    self_loop_cols = ["id", "id", "id", "spread", lit(0.0)]
    normalized_weight = zeroifnull(col(weight_col) / col("outgoing"))
    links = (
        edges.join(
            node_lookup.toDF(SOURCE, "from_id", "from_spread", "outgoing"), SOURCE
        )
        .join(node_lookup.drop("outgoing").toDF(TARGET, "to_id", "to_spread"), TARGET)
        .select(
            salted_key, "from_id", "to_id", "to_spread", normalized_weight, lit(None)
        )
        .union(nodes.filter(~col("reached")).select(*self_loop_cols, lit(None)))
        .union(nodes.select(*self_loop_cols, "linked"))
        .toDF(_PART, SOURCE, TARGET, "spread", "share", "linked")
        .withColumn(_PART, (col(_PART) % num_partitions).cast("int"))
    )
    return nodes, materialized(links), graph_stats | {"parts": num_partitions}


def _replicate_to_partitions(rows: DataFrame, parts: int) -> DataFrame:
    """Replicate each row to every partition that holds outgoing links of its node `id`."""
    salted_keys = explode(sequence("id", col("id") + col("spread") - 1))
    replicated = rows.withColumn(_PART, salted_keys).withColumn(
        _PART, (col(_PART) % parts).cast("int")
    )
    return replicated.repartitionById(parts, _PART)


def _page_rank_step(
    links: DataFrame, scores: DataFrame, parts: int, damping: float
) -> DataFrame:
    """Run one PageRank step with a teleport term of 1, keeping the previous score in `before`.

    Input and output scores are co-partitioned with the links, so only partial sums are shuffled.
    """
    score = col("score")
    source_scores = scores.select(_PART, col("id").alias(SOURCE), score).hint(
        "shuffle_hash"
    )
    partial_sums = (
        links.join(source_scores, [_PART, SOURCE])
        .groupBy(_PART, col(TARGET).alias("id"), "spread")
        .agg(
            F.sum(score * col("share")).alias("score"),
            F.max(when(isnotnull("linked"), score)).alias("before"),
            F.max("linked").alias("linked"),
        )
    )
    return (
        _replicate_to_partitions(partial_sums, parts)
        .groupBy(_PART, "id", "spread")
        .agg(
            (1 + damping * F.sum(score)).alias("score"),
            F.max("before").alias("before"),
            F.max("linked").alias("linked"),
        )
    )
