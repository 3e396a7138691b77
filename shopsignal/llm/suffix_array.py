"""Find maximal repeats in a task's segments using an enhanced suffix array.

Follows Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays"
(2004): the intervals of the longest common prefix (LCP) array form a tree, which is traversed
bottom-up in one pass with a stack. An interval is a maximal repeat if it is left-diverse, meaning
that its suffixes are not all preceded by the same byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shopsignal.llm.anchors import hash_ngrams
from shopsignal.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    parent_indices,
    concat_ranges,
)

# Sentinel for the preceding byte at a segment start, or when suffixes' preceding bytes differ.
DIVERSE = -1


class Repeat(NamedTuple):
    """A prefix of `length` bytes shared by exactly the suffixes with ranks in `[first, end)`."""

    length: int
    first: int
    end: int


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffixes with their offsets (`starts`), preceding bytes (`before`) and LCP array.

    `common[i]` is the LCP length of suffixes `i` and `i + 1`, or 0 if below the minimum length.
    """

    starts: np.ndarray
    before: list[int]
    common: list[int]

    @classmethod
    def of(
        cls,
        data: np.ndarray,
        bounds: np.ndarray,
        has_duplicates: np.ndarray,
        min_bytes: int,
    ) -> "SuffixArray":
        """Build an array of the suffixes that can start a maximal repeat of at least `min_bytes`.

        Suffixes stop at segment boundaries and are first bucketed by their leading `min_bytes`
        bytes. A bucket with a single suffix, or whose suffixes all have the same preceding byte,
        contains no maximal repeat and need not be sorted. A segment flagged in `has_duplicates`
        represents several identical segments and is inserted twice.
        """
        counts = np.diff(bounds) - min_bytes + 1
        starts = np.concatenate(
            [concat_ranges(bounds[:-1], counts), bounds[:-1][has_duplicates]]
        )
        segment_idx = np.concatenate(
            [parent_indices(lengths_to_offsets(counts)), np.flatnonzero(has_duplicates)]
        )
        prev_bytes = np.where(
            starts > bounds[segment_idx], data[starts - 1].astype(np.int16), DIVERSE
        )

        buckets = hash_ngrams(data, min_bytes)[starts]
        order = np.argsort(buckets)
        bucket_starts = np.flatnonzero(mark_run_starts(buckets[order]))
        sizes = np.diff(bucket_starts, append=len(order))
        min_prev, max_prev = (
            ufunc.reduceat(prev_bytes[order], bucket_starts)
            for ufunc in (np.minimum, np.maximum)
        )
        order = order[
            np.repeat(
                (sizes > 1) & ((min_prev != max_prev) | (min_prev == DIVERSE)), sizes
            )
        ]

        text = data.tobytes()
        ends = bounds[segment_idx[order] + 1]
        suffixes = [
            text[start:end] for start, end in zip(starts[order].tolist(), ends.tolist())
        ]
        sorted_idx = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        suffixes, order = [suffixes[i] for i in sorted_idx], order[sorted_idx]
        lcp = map(_common_prefix_length, suffixes, [*suffixes[1:], b""])
        return cls(
            starts[order],
            prev_bytes[order].tolist(),
            [n if n >= min_bytes else 0 for n in lcp],
        )

    def maximal_repeats(self) -> Iterator[Repeat]:
        """Yield the left-diverse LCP intervals, children before parents."""
        # Each open interval is stored as [LCP length, first rank, shared preceding byte].
        stack = [[0, 0, DIVERSE]]
        for rank, (prev_byte, lcp) in enumerate(zip(self.before, self.common)):
            first_rank = rank
            while lcp < stack[-1][0]:
                interval_lcp, first_rank, interval_prev_byte = stack.pop()
                prev_byte = prev_byte if prev_byte == interval_prev_byte else DIVERSE
                if prev_byte == DIVERSE:
                    yield Repeat(interval_lcp, first_rank, rank + 1)
            if lcp > stack[-1][0]:
                stack.append([lcp, first_rank, prev_byte])
            elif prev_byte != stack[-1][2]:
                stack[-1][2] = DIVERSE

    def covered(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the spans covered by maximal repeats, merging overlaps."""
        max_lengths = np.zeros(len(self.starts), np.int64)
        for repeat in reversed(list(self.maximal_repeats())):
            max_lengths[repeat.first : repeat.end] = repeat.length
        order = np.flatnonzero(max_lengths)
        order = order[np.argsort(self.starts[order])]
        starts = self.starts[order]
        ends = np.maximum.accumulate(starts + max_lengths[order])
        is_span_start = starts >= np.append(0, ends)[:-1]
        return starts[is_span_start], ends[np.append(is_span_start, True)[1:]]


def _common_prefix_length(one: bytes, other: bytes) -> int:
    length = min(len(one), len(other))
    diff_bits = int.from_bytes(one[:length], "big") ^ int.from_bytes(
        other[:length], "big"
    )
    return length - (diff_bits.bit_length() + 7) // 8
