"""Find near-duplicate embeddings with a tiled cosine search in principal component order.

Unit vectors are rotated so that their leading dimensions vary the most. Each tile accumulates dot
products over those dimensions first, bounding the remainder by the product of the residual norms.
Vectors that can no longer reach the threshold are pruned, so most tiles exit early.

The search is exact, so its cost is quadratic in the number of distinct vectors per label. To bound
memory, each label is split into blocks and each pair of blocks is compared in a separate task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from shopsignal.llm.arrays import from_list_array, concat_ranges, union_components
from shopsignal.llm.components import distinct_nodes, assign_components
from shopsignal.llm.steps import digest, materialize_to_storage

BLOCK_VECTORS = 4096
TILE_VECTORS = 512
PRUNING_STAGES = 4
# Caps the size of the basis. Dimensions beyond this limit are left unrotated.
MAX_ROTATED_DIMS = 1024
# Rounding tolerance, so that pruning never rejects a pair that the full cosine check accepts.
TOLERANCE = 1e-9


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float = 0.93, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Reads `vec_id`, `embedding` and `label`, ignoring other columns, and returns `vec_id`,
    `n_links`, `component_id` and `kept` for each input row.

    Vectors with the same label and length are linked if their double-precision cosine similarity
    is at least `threshold`. A row has no links if its label is null, or its vector is null, empty,
    zero or contains a null or non-finite value. Duplicate rows link to each other. `component_id`
    is the minimum non-null id in the component, and `kept` marks rows with that id.
    `block_vectors` limits memory per task and does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    vector = col("embedding").cast("array<double>")
    content_hash = digest(to_json(struct("label", "embedding")))
    keyed_df = vectors.select(
        col("vec_id").alias("id"),
        when(isnotnull("label") & _is_finite_nonzero(vector), content_hash).alias(
            "content"
        ),
        struct("label", size(vector).alias("length")).alias("group"),
        vector.alias("vector"),
    )
    first_aggs = [first(name).alias(name) for name in ("group", "vector")]
    nodes = distinct_nodes(keyed_df, count("*").alias("copies"), *first_aggs)
    links = _find_similarity_links(nodes, threshold, block_vectors)
    link_counts = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    nodes = nodes.drop("group", "vector").join(link_counts, "node", "left")
    n_links = zeroifnull("linked") + zeroifnull(col("copies") - 1)
    return assign_components(keyed_df.select("id", "content"), nodes, links).select(
        col("id").alias("vec_id"), n_links.alias("n_links"), "component_id", "kept"
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the unit `vector`s' principal axes as orthonormal columns, largest eigenvalue first."""

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((MAX_ROTATED_DIMS, MAX_ROTATED_DIMS))
        width = 0
        for batch in batches:
            values, offsets = from_list_array(batch["vector"])
            lengths = np.minimum(np.diff(offsets), MAX_ROTATED_DIMS)
            width = max(width, lengths.max(initial=1))
            matrix = np.zeros((len(batch), width))
            matrix[np.arange(width) < lengths[:, None]] = values[
                concat_ranges(offsets[:-1], lengths)
            ]
            matrix = _rescale_vectors(matrix[matrix.any(axis=1)])
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
            gram[:width, :width] += matrix.T @ matrix
        row, column = np.tril_indices(width)
        yield pa.record_batch(
            {"row": row, "column": column, "moment": gram[row, column]}
        )

    partial_moments = vectors.select("vector").mapInArrow(
        compute_second_moments, "row long, column long, moment double"
    )
    total_moments = partial_moments.groupBy("row", "column").sum("moment").toArrow()
    row, column, moment = (values.to_numpy() for values in total_moments.columns)
    lower_triangle = np.zeros((row.max(initial=0) + 1,) * 2)
    lower_triangle[row, column] = moment
    return np.linalg.eigh(lower_triangle)[1][:, ::-1].copy()


@dataclass(frozen=True)
class Rotated:
    """Vectors with their norms and their rotated unit coordinates, split into pruning stages.

    `rests[s]` holds each vector's residual norm over the dimensions after stage `s`.
    """

    vectors: np.ndarray
    norms: np.ndarray
    stages: list[np.ndarray]
    rests: list[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray, axes: np.ndarray) -> "Rotated":
        """Normalize the rows of a matrix and rotate them onto `axes`. Rows must be nonzero."""
        vectors = _rescale_vectors(vectors)
        norms = np.linalg.norm(vectors, axis=1)
        head, tail = np.hsplit(vectors / norms[:, None], [len(axes)])
        rotated = np.hstack([head @ axes[: head.shape[1]], tail])
        stages = np.array_split(rotated, PRUNING_STAGES, axis=1)
        stage_ends = np.cumsum([stage.shape[1] for stage in stages])
        residual_norms = [
            np.linalg.norm(rotated[:, end:], axis=1) for end in stage_ends
        ]
        return cls(vectors, norms, stages, residual_norms)

    def tiles(self, indices: np.ndarray) -> list[np.ndarray]:
        """Sort row indices along the first principal axis and split them into tiles."""
        indices = indices[np.argsort(self.stages[0][indices, 0], kind="stable")]
        return np.split(indices, range(TILE_VECTORS, len(indices), TILE_VECTORS))

    def pairs(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the (`left`, `right`) index pairs whose cosine similarity meets the threshold."""
        partial_dots = np.zeros((len(left), len(right)))
        for stage, residual in zip(self.stages, self.rests):
            partial_dots += stage[left] @ stage[right].T
            is_candidate = (
                partial_dots + np.outer(residual[left], residual[right])
                >= threshold - TOLERANCE
            )
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            left = left[rows]
            right = right[columns]
            partial_dots = partial_dots[rows][:, columns]
            if not len(left):
                break
        dot_products = self.vectors[left] @ self.vectors[right].T
        similarities = dot_products / np.outer(self.norms[left], self.norms[right])
        rows, columns = np.nonzero(similarities >= threshold)
        return np.stack([left[rows], right[columns]])


def _find_similarity_links(
    nodes: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Return each matched `node` per block pair, with its `linked` row count and local `root`."""
    broadcast_axes = nodes.sparkSession.sparkContext.broadcast(
        compute_principal_axes(nodes)
    )

    def compare_blocks(table: pa.Table) -> pa.Table:
        values, _ = from_list_array(table["vector"].combine_chunks())
        rotated = Rotated.of(values.reshape(len(table), -1), broadcast_axes.value)
        node, block, copies = (
            table[name].to_numpy() for name in ("node", "block", "copies")
        )
        low = table["low"][0].as_py()
        high = table["high"][0].as_py()
        left_tiles, right_tiles = (
            rotated.tiles(np.flatnonzero(block == block_id)) for block_id in (low, high)
        )
        roots = np.arange(len(node))
        link_counts = np.zeros(len(node), np.int64)
        for i, left in enumerate(left_tiles):
            for j, right in enumerate(right_tiles[i:] if low == high else right_tiles):
                pairs = rotated.pairs(left, right, threshold)
                if low == high and j == 0:
                    pairs = pairs[:, pairs[0] < pairs[1]]
                np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1]].ravel())
                roots = union_components(roots, *pairs)
        return pa.table(
            {"node": node, "root": node[roots], "linked": link_counts}
        ).filter(link_counts > 0)

    block_counts = nodes.groupBy("group").agg(
        ceil(count("*") / block_vectors).alias("blocks")
    )
    return materialize_to_storage(
        nodes.select("group", "node", "copies", "vector")
        .join(materialize_to_storage(block_counts), "group")
        .withColumn("block", pmod(xxhash64("node"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .groupBy("group", "low", "high")
        .applyInArrow(compare_blocks, "node long, root long, linked long")
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two, which is exact, to avoid overflow or underflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)
