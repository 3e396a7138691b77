"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from shopsignal.llm.embedding_duplicates import (
    Rotated,
    find_embedding_duplicates,
    compute_principal_axes,
)
from tests.llm.corpus import to_multiset, make_dataframe, get_component_min_ids


def vectors(spark, rows):
    df = make_dataframe(
        spark, rows, vec_id="int64", embedding=pa.list_(pa.float64()), label="int32"
    )
    return df.withColumns(
        {name: lit(name) for name in ("id", "node", "group", "vector")}
    )


def brute_force_duplicates(rows: list[tuple], threshold: float = 0.93) -> Counter:
    def normalize(vector, label):
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return (
            np.array(vector) / math.hypot(*vector)
            if is_valid and label is not None
            else None
        )

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(*row[1:]) for row in rows]
    valid_indices = [i for i in range(len(rows)) if unit_vectors[i] is not None]
    edges = [
        (i, j)
        for i, j in combinations(valid_indices, 2)
        if rows[i][2] == rows[j][2]
        and len(unit_vectors[i]) == len(unit_vectors[j])
        and unit_vectors[i] @ unit_vectors[j] >= threshold
    ]
    degrees = Counter(i for edge in edges for i in edge)
    results = enumerate(zip(ids, get_component_min_ids(ids, edges)))
    return Counter(
        (vec_id, degrees[i], min_id, vec_id == min_id)
        for i, (vec_id, min_id) in results
    )


def test_edge_case_vectors_match_brute_force(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    similar = [
        [3.0, 4.0],
        [3.0, 4.0],
        [3e200, 4e200],
        [3e-200, 4e-200],
        [4.0, 3.0],
        [1.0, 0.3],
    ]
    others = [[-3.0, -4.0], [3.0, 4.0, 0.0], [1.0] * 3000, [1.0] * 2999 + [2.0], [7.0]]
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(invalid * 2 + similar + others)
    ]
    rows += [(50, [3.0, 4.0], None), (51, [3.0, 4.0], None), (52, [3.0, 4.0], 2)]
    rows += [(None, [3.0, 4.0], 1), (None, [1.0, 1.0], 3), rows[12]]
    assert to_multiset(
        find_embedding_duplicates(vectors(spark, rows))
    ) == brute_force_duplicates(rows)


def test_label_exceeding_block_and_tile_size_matches_brute_force(spark, as_if_huge):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(40, 12))[rng.geometric(0.15, 1300) % 40]
    points = centers + rng.normal(scale=0.35, size=centers.shape)
    rows = [
        (vec_id, list(point), int(vec_id % 13 == 0))
        for vec_id, point in enumerate(points)
    ]
    assert to_multiset(
        find_embedding_duplicates(vectors(spark, rows), block_vectors=600)
    ) == brute_force_duplicates(rows)


def test_handles_empty_input(spark):
    assert find_embedding_duplicates(vectors(spark, [])).count() == 0


def test_rotation_leaves_small_residual_after_first_stage(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(300, 4)) @ rng.normal(size=(4, 16))
    points += rng.normal(scale=0.01, size=points.shape)
    df = make_dataframe(
        spark, [(list(point),) for point in points], vector=pa.list_(pa.float64())
    )
    assert Rotated.of(points, compute_principal_axes(df)).rests[0].max() < 0.1
