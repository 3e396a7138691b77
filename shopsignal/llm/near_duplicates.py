"""Detect near-duplicate documents with fast similarity sketches, LSH and exact verification.

1. Sketch each text without a shuffle, and collapse identical shingle sets into one node.
2. Bucket nodes by LSH band, and pick the best-connected node of each bucket as its leader. Buckets
   with the same leader form a candidate group, so a text is shuffled once per group, not per band.
3. Split candidate groups into bounded blocks, replicate the leader to each, and verify on the full
   shingle sets. A task emits at most one edge per text, never all pairs.
4. In a multi-block group, nodes linked to the leader are already connected. Compare the rest with
   every block in further bounded tasks, unless their unique shingles rule out any match.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from shopsignal.llm.arrays import to_list_array
from shopsignal.llm.batches import map_texts, release_memory
from shopsignal.llm.components import distinct_nodes, assign_components
from shopsignal.llm.shingles import SimilarityConfig, compute_minhash
from shopsignal.llm.steps import document_key, pack_documents, materialize_to_storage

BLOCK_TEXTS = 512
# A text occupies one block slot per this many bytes, with a minimum of one slot.
BYTES_PER_SLOT = 4096
LARGE_TILE_BYTES = 1 << 18


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    yields one shingle of all its words; a null or blank text has no shingles and matches nothing.
    `component_id` is the minimum id in the connected component, and `kept` is true if that is the
    document's own id. Duplicate input rows produce duplicate output rows. A null id identifies a
    component only if it has no other id. `block_texts` limits task memory and does not affect the
    result.
    """
    groups = _build_duplicate_groups(docs, similarity, block_texts)
    return groups.select(
        col("id").alias("doc_id"), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per duplicate group, the one with the minimum id, with all its columns.

    Ties on the id are broken by a hash of the text.
    """
    min_id_rows = _build_duplicate_groups(docs, similarity, BLOCK_TEXTS).filter("kept")
    group_key = coalesce(col("component").cast("string"), F.hex("key"))
    keys_to_keep = materialize_to_storage(
        min_id_rows.groupBy(group_key).agg(F.min("key").alias("key")).select("key")
    )
    return (
        pack_documents(docs)
        .dropDuplicates(["key"])
        .join(keys_to_keep, "key", "semi")
        .select("doc.*")
    )


def _build_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    texts = docs.select(col("doc_id").alias("id"), document_key().alias("key"), "text")
    sketch_schema = "n_shingles: long, content: binary, buckets: array<long>"
    sketch_col = map_texts(
        "text", partial(_sketch_texts, similarity), sketch_schema
    ).alias("sketched")
    sketches = materialize_to_storage(
        texts.select("id", "key", sketch_col).select("id", "key", "sketched.*")
    )
    nodes = distinct_nodes(
        sketches, F.min("key").alias("key"), first("buckets").alias("buckets")
    )
    edges = _verify_candidates(_find_candidates(nodes, texts), similarity, block_texts)
    return assign_components(
        sketches.drop("buckets"), nodes.drop("key", "buckets"), edges
    )


def _sketch_texts(similarity: SimilarityConfig, texts: pa.Array) -> dict:
    shingles, offsets = similarity.sets(texts)
    buckets = similarity.buckets(compute_minhash(shingles, offsets))
    shingle_sets = np.split(shingles, offsets[1:-1])
    return {
        "n_shingles": np.diff(offsets),
        "content": pa.array(
            [
                xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in shingle_sets
            ],
            "binary",
        ),
        "buckets": to_list_array(
            buckets.ravel(), np.arange(len(offsets)) * buckets.shape[1]
        ),
    }


def _find_candidates(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return nodes that share `buckets`, with their text and total shared bucket size (`reach`)."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize_to_storage(
        node_buckets.groupBy("bucket").count().filter(col("count") > 1)
    )
    slots = greatest(lit(1), ceil(octet_length("text") / BYTES_PER_SLOT))
    return materialize_to_storage(
        node_buckets.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(collect_list("bucket").alias("buckets"), F.sum("count").alias("reach"))
        .join(nodes.select("node", "key"), "node")
        .join(texts.select("key", "text").dropDuplicates(["key"]), "key")
        .select("node", "buckets", "reach", slots.alias("places"), "text")
    )


def _verify_candidates(
    candidates: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return edges that connect the same nodes as all similar pairs within buckets would."""
    node_buckets = candidates.select(
        "node", "reach", "places", explode("buckets").alias("bucket")
    )
    leader = max_by("node", struct("reach", "node")).alias("leader")
    leaders = materialize_to_storage(node_buckets.groupBy("bucket").agg(leader))
    groups = materialize_to_storage(
        node_buckets.join(leaders, "bucket")
        .select("leader", "node", "places")
        .distinct()
    )
    members = _in_blocks(groups, block_texts)

    texts = candidates.select("node", "text")
    block_ids = when(_is_leader(), _block_indices("blocks")).otherwise(array("block"))
    block_members = members.join(texts, "node").withColumn("block", explode(block_ids))
    edges = _verify_tiles(block_members, similarity, "block")

    multi_block_members = materialize_to_storage(members.filter(col("blocks") > 1))
    if multi_block_members.isEmpty():
        return edges
    return edges.union(
        _find_cross_block_links(
            multi_block_members, edges, texts, similarity, block_texts
        )
    )


def _find_cross_block_links(
    members: DataFrame,
    edges: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_texts: int,
) -> DataFrame:
    """Find cross-block edges in large candidate groups for nodes not connected to their leader."""
    members = _filter_by_shingle_overlap(members, texts, similarity)
    leader_edges = edges.filter(col("root") == col("leader"))
    unmatched = members.filter(~_is_leader()).join(
        leader_edges, ["leader", "node"], "anti"
    )
    unmatched_blocks = materialize_to_storage(
        _in_blocks(unmatched.select("leader", "node", "places"), block_texts)
    )

    def replicate_to_tiles(
        side: DataFrame, other: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        block_counts = materialize_to_storage(
            other.select("leader", col("blocks").alias("faced")).distinct()
        )
        tile_cols = col("block").alias(block_col), explode(
            _block_indices("faced")
        ).alias(other_block_col)
        joined = side.join(block_counts, "leader").join(texts, "node")
        return joined.select("leader", "node", "text", *tile_cols)

    tiles = replicate_to_tiles(unmatched_blocks, members, "row", "column")
    tiles = tiles.unionByName(
        replicate_to_tiles(members, unmatched_blocks, "column", "row")
    )
    return _verify_tiles(tiles, similarity, "row", "column")


def _filter_by_shingle_overlap(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that share too few shingles with their candidate group to meet the threshold."""

    def extract_shingles(batch: pa.Array) -> dict:
        shingles, offsets = similarity.sets(batch)
        return {
            "size": np.diff(offsets),
            "shingles": to_list_array(shingles.view(np.int64), offsets),
        }

    shingle_sets = map_texts(
        "text", extract_shingles, "size: long, shingles: array<long>"
    )
    low_overlap_members = (
        members.join(texts, "node")
        .withColumn("set", shingle_sets)
        .select("leader", "node", "set.size", explode("set.shingles").alias("shingle"))
        .groupBy("leader", "shingle")
        .agg(
            count("*").alias("holders"),
            *[F.min(name).alias(name) for name in ("node", "size")]
        )
        .filter(col("holders") == 1)
        .groupBy("leader", "node", "size")
        .agg(count("*").alias("private"))
        .filter(
            col("size") - col("private") < floor(similarity.threshold * col("size"))
        )
    )
    return materialize_to_storage(
        members.join(low_overlap_members, ["leader", "node"], "anti")
    )


def _in_blocks(members: DataFrame, block_texts: int) -> DataFrame:
    """Assign each member a `block` by hash, and add its candidate group's number of `blocks`.

    A text cannot be split, so its slot count is capped at one full block.
    """
    total_slots = F.sum(least("places", lit(block_texts)))
    block_counts = members.groupBy("leader").agg(
        ceil(total_slots / block_texts).alias("blocks")
    )
    block_id = pmod(xxhash64("node"), "blocks")
    return members.join(materialize_to_storage(block_counts), "leader").withColumn(
        "block", block_id
    )


def _verify_tiles(
    tiles: DataFrame, similarity: SimilarityConfig, *tile_cols: str
) -> DataFrame:
    """Link each `node` to its component's `root` within a tile, preferring the `leader` as root."""

    def verify_tile(members: pa.Table) -> pa.Table:
        nodes = members["node"].to_numpy()
        leader = members["leader"].to_numpy()
        order = np.lexsort((nodes, nodes != leader))
        nodes = nodes[order]
        roots = nodes[similarity.roots(members["text"].combine_chunks().take(order))]
        if members.nbytes > LARGE_TILE_BYTES:
            release_memory()
        non_root = nodes != roots
        return pa.table(
            {
                "leader": leader[non_root],
                "node": nodes[non_root],
                "root": roots[non_root],
            }
        )

    grouped = tiles.select("leader", *tile_cols, "node", "text").groupBy(
        "leader", *tile_cols
    )
    return materialize_to_storage(
        grouped.applyInArrow(verify_tile, "leader long, node long, root long")
    )


def _is_leader() -> Column:
    return col("node") == col("leader")


def _block_indices(block_count_col: str) -> Column:
    return sequence(lit(0), col(block_count_col) - 1)
