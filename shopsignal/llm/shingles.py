"""Word shingling, MinHash sketches and exact Jaccard comparison.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (FOCS 2017).
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopsignal.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    hash_integers,
    parent_indices,
    concat_ranges,
    union_components,
)
from shopsignal.llm.words import split_words, hash_words

NUM_BINS = 256
EMPTY_BIN = np.iinfo(np.uint64).max
# High bits of a sketch value that store its round number, so earlier rounds always compare lower.
ROUND_BITS = 10
# Maximum probability that a pair exactly at the threshold shares no LSH band.
FALSE_NEGATIVE_RATE = 1e-5
SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: `words` per shingle and the Jaccard similarity `threshold`."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def band_bins(self) -> int:
        """The largest band width that meets `FALSE_NEGATIVE_RATE`, to minimize false positives."""
        widths = np.arange(1, NUM_BINS + 1)
        miss_rates = (1 - self.threshold**widths) ** (NUM_BINS // widths)
        return int(widths[miss_rates <= FALSE_NEGATIVE_RATE].max(initial=1))

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, and the set boundaries."""
        words = split_words(pc.ascii_lower(texts))
        lengths = np.diff(words.bounds)
        # Short texts are padded with zeros to the length of one shingle.
        starts = lengths_to_offsets(np.maximum(lengths, self.words))
        hashes = np.zeros(starts[-1] + self.words, np.uint64)
        hashes[concat_ranges(starts[:-1], lengths)] = hash_words(words.distinct)[:, 0][
            words.codes
        ]
        shingles = hashes[: starts[-1]]
        for shift in range(1, self.words):
            shingles = hash_integers(shingles) + hashes[shift : starts[-1] + shift]

        counts = np.maximum(lengths - self.words + 1, lengths > 0)
        shingles = shingles[concat_ranges(starts[:-1], counts)]
        bounds = lengths_to_offsets(counts)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            shingles[start:end].sort()
        is_first = mark_run_starts(shingles)
        is_first[bounds[:-1][counts > 0]] = True
        return shingles[is_first], lengths_to_offsets(is_first)[bounds]

    def buckets(self, sketches: np.ndarray) -> np.ndarray:
        """Return an LSH bucket hash for each band of each sketch."""
        width = self.band_bins
        bands = hash_integers(sketches[:, : NUM_BINS // width * width]).reshape(
            len(sketches), -1, width
        )
        return bands.sum(axis=2).view(np.int64)

    def roots(self, texts: pa.Array) -> np.ndarray:
        """Return the lowest index in each text's connected component, using exact Jaccard."""
        shingles, bounds = self.sets(texts)
        intersections = count_intersections(shingles, bounds)
        sizes = np.diff(bounds)
        threshold = Fraction(self.threshold).limit_denominator()
        is_similar = (
            intersections * threshold.denominator
            >= (sizes[:, None] + sizes - intersections) * threshold.numerator
        )
        return union_components(
            np.arange(len(texts)),
            *np.nonzero(np.triu(is_similar & (intersections > 0), 1))
        )


def compute_minhash(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute a sketch of `NUM_BINS` values for each shingle set.

    Two sets agree on a bin with probability equal to their Jaccard similarity. Each of the first
    `NUM_BINS` rounds hashes every shingle to a bin and a value, keeping the minimum per bin. Each
    later round assigns all shingles to one bin, so no bin stays empty. A set is skipped once all
    its bins are filled, which for a large set happens in the first round.
    """
    sketches = np.full((len(bounds) - 1, NUM_BINS), EMPTY_BIN)
    sizes = np.diff(bounds)
    active_sets = np.flatnonzero(sizes)
    row_offsets = parent_indices(bounds) * NUM_BINS
    for round_idx in range(2 * NUM_BINS):
        if not len(active_sets):
            break
        hashes = hash_integers(shingles, round_idx)
        bins = (
            hashes.view(np.int64) & (NUM_BINS - 1)
            if round_idx < NUM_BINS
            else round_idx - NUM_BINS
        )
        values = hashes >> np.uint64(ROUND_BITS) | np.uint64(
            round_idx << (64 - ROUND_BITS)
        )
        np.minimum.at(sketches.reshape(-1), row_offsets + bins, values)
        has_empty_bin = sketches[active_sets].max(axis=1) == EMPTY_BIN
        if not has_empty_bin.all():
            is_active = np.repeat(has_empty_bin, sizes[active_sets])
            shingles = shingles[is_active]
            row_offsets = row_offsets[is_active]
            active_sets = active_sets[has_empty_bin]
    return sketches


def count_intersections(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    num_sets = len(bounds) - 1
    order = np.argsort(shingles)
    is_first = mark_run_starts(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = parent_indices(bounds)[order][is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersections = np.zeros((num_sets, num_sets), np.int64)
    block_idx, columns = np.divmod(columns, SHINGLES_PER_PRODUCT)
    block_bounds = np.append(np.flatnonzero(mark_run_starts(block_idx)), len(rows))
    for start, end in zip(block_bounds, block_bounds[1:]):
        incidence = np.zeros((num_sets, columns[end - 1] + 1), np.float32)
        incidence[rows[start:end], columns[start:end]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
