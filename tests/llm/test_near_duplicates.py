"""Tests for near-duplicate detection against brute-force pairwise Jaccard similarity."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shopsignal.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from shopsignal.llm.shingles import (
    NUM_BINS,
    EMPTY_BIN,
    SimilarityConfig,
    compute_minhash,
)
from tests.llm.corpus import (
    assert_preserves_columns,
    to_multiset,
    make_documents,
    replace_random_words,
    get_component_min_ids,
    generate_text,
)


def shingle_set(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_duplicates(rows: list[tuple], config: SimilarityConfig) -> Counter:
    ids = [row[0] for row in rows]
    shingle_sets = [shingle_set(row[1], config.words) for row in rows]
    threshold = Fraction(str(config.threshold))
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and len(left & right) >= threshold * len(left | right)
    ]
    results = zip(ids, shingle_sets, get_component_min_ids(ids, edges))
    return Counter(
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in results
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(200)]
    long_text = generate_text(9, 60_000)
    texts = [
        *[
            None,
            "",
            " \t\n",
            "one",
            "ONE",
            "one two",
            "two one",
            "É",
            "é",
            "a b",
            "a\x0bb\x0cc",
        ],
        *[" ".join(words[:length]) for length in (22, 19, 16)],
        *[" ".join(words[start : start + 100]) for start in range(50, 100, 7)],
        *[
            long_text,
            replace_random_words(long_text, 1, 400),
            replace_random_words(long_text, 2, 4000),
            "ha " * 500,
            "ha ha ha",
        ],
    ]
    rows = [
        *enumerate(texts, 10),
        (13, "one"),
        (None, "one"),
        (None, "alone"),
        (13, "other"),
    ]
    config = SimilarityConfig(3, 0.85)
    expected = brute_force_duplicates(rows, config)
    assert {(22, 17, 21, False), (23, 14, 23, True), (31, 98, 24, False)} <= set(
        expected
    )
    assert (
        to_multiset(find_near_duplicates(make_documents(spark, rows), config))
        == expected
    )


def test_groups_exceeding_block_size_match_brute_force(spark, as_if_huge):
    base_text = generate_text(1, 150)
    boilerplate = generate_text(2, 120)
    texts = [replace_random_words(base_text, seed, seed % 9) for seed in range(120)]
    texts += [
        replace_random_words(text, 1000 + seed, 2)
        for seed, text in enumerate(texts[:60])
    ]
    texts += [
        f"{boilerplate} {generate_text(seed, 1 + seed % 40)}"
        for seed in range(100, 180)
    ]
    rows = list(enumerate(texts))
    groups_df = find_near_duplicates(make_documents(spark, rows), block_texts=16)
    assert to_multiset(groups_df) == brute_force_duplicates(rows, SimilarityConfig())


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(3, 200)
    rows = [
        (5, text),
        (5, text),
        (6, replace_random_words(text, 1, 1)),
        (None, text),
        (7, None),
        (8, None),
    ]
    rows += [(None, generate_text(4, 50)), (5, generate_text(5, 50))]
    deduplicated_df = drop_near_duplicates(make_documents(spark, rows))
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [rows[0], *rows[4:]]
    )
    assert_preserves_columns(deduplicated_df)


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize("size", [1, 3, 30, 3000])
def test_minhash_has_no_empty_bins_and_estimates_jaccard_similarity(size):
    num_pairs, rng = 40, np.random.default_rng(size)
    elements = rng.integers(2**63, size=(num_pairs, 5 * size), dtype=np.uint64)
    sets = np.stack([elements[:, : 4 * size], elements[:, size:]], axis=1)
    signatures = compute_minhash(sets.ravel(), np.arange(2 * num_pairs + 1) * 4 * size)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert (signatures != EMPTY_BIN).all()
    assert estimates.mean() == pytest.approx(0.6, abs=0.02)
    assert estimates.std() < 1.3 * (0.6 * 0.4 / NUM_BINS) ** 0.5


def test_minhash_is_independent_of_other_rows_in_batch():
    texts = pa.array(["", "a", generate_text(1, 20), generate_text(2, 2000)])
    batch_signatures = compute_minhash(*SimilarityConfig().sets(texts))
    for i in range(len(texts)):
        assert (
            compute_minhash(*SimilarityConfig().sets(texts[i : i + 1]))
            == batch_signatures[i]
        ).all()
