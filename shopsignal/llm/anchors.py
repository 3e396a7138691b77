"""Splitting texts into overlapping segments, so identical substrings can share a partition.

The anchor (minimizer) of a byte window is its minimum n-gram hash. It depends only on the window's
content, and adjacent windows usually share it. A segment is a run of windows with the same anchor,
so each window belongs to exactly one segment, and identical windows get the same segment anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from shopsignal.llm.arrays import GOLDEN_GAMMA, mark_run_starts

# Windows per chunk, small enough to fit in the CPU cache.
STRIDE = 1 << 15
POSITION_MASK = np.uint64((1 << 32) - 1)


class Segments(NamedTuple):
    """Segments of concatenated texts. A segment is `periodic` if its anchor repeats within it."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


@dataclass(frozen=True)
class Anchoring:
    """Minimizer scheme that selects an anchor of `gram` bytes per window of `window` bytes."""

    window: int
    gram: int

    def finer(self) -> "Anchoring":
        """Return a scheme with longer, more selective anchors, up to the full window size."""
        return replace(self, gram=self.window - (self.window - self.gram) // 4)

    def segments(self, data: np.ndarray, offsets: np.ndarray) -> Segments:
        """Split all texts into segments, each shorter than three times the window size."""
        change_points, anchors = self._moves(data)
        start = np.sort(
            np.concatenate(
                [change_points, offsets[:-1][np.diff(offsets) >= self.window]]
            )
        )
        text_idx = np.searchsorted(offsets, start, "right") - 1
        is_valid = mark_run_starts(start) & (
            start + self.window <= offsets[text_idx + 1]
        )
        start = start[is_valid]
        text_idx = text_idx[is_valid]
        anchor = anchors[np.searchsorted(change_points, start, "right") - 1]

        # In periodic text the anchor changes position but keeps the same hash; merge those runs.
        run_offset = start - np.maximum.accumulate(
            np.where(mark_run_starts(text_idx, anchor), start, 0)
        )
        first_idx = np.flatnonzero(
            mark_run_starts(text_idx, anchor, run_offset // self.window)
        )
        periodic = np.diff(first_idx, append=len(start)) > 1
        start = start[first_idx]
        text_idx = text_idx[first_idx]
        end = np.minimum(
            np.append(start, len(data))[1:] + self.window - 1, offsets[text_idx + 1]
        )
        return Segments(
            text_idx, start, end, anchor[first_idx].view(np.int64), periodic
        )

    def _moves(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window offsets where the anchor position changes, and the new anchors."""
        change_points = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        positions = np.arange(STRIDE + self.window, dtype=np.uint64)
        for start in range(0, len(data) - self.window + 1, STRIDE):
            overlap = min(start, 1)
            hashes = hash_ngrams(
                data[start - overlap : start + STRIDE + self.window - 1], self.gram
            )
            minimizers = hashes & ~POSITION_MASK | positions[: len(hashes)]
            for shift in _doubling_shifts(self.window - self.gram + 1):
                minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
            change_idx = np.flatnonzero(mark_run_starts(minimizers))[overlap:]
            change_points.append(change_idx + start - overlap)
            anchors.append(hashes[minimizers[change_idx] & POSITION_MASK])
        return np.concatenate(change_points), np.concatenate(anchors)


def hash_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of `length` bytes. Hashes may collide, so use only for partitioning."""
    hashes = data * np.uint64(GOLDEN_GAMMA)
    for level, shift in enumerate(_doubling_shifts(length)):
        combined = hashes[:-shift] * np.uint64(pow(GOLDEN_GAMMA, 1 << level, 1 << 64))
        combined += hashes[shift:]
        hashes = combined
    return hashes


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield shifts for combining an array with itself until each value covers `width` positions."""
    covered = 1
    while covered < width:
        yield (shift := min(covered, width - covered))
        covered += shift
