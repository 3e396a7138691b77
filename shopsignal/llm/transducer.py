"""A minimal acyclic finite-state transducer from words to token ids, with a memory-mappable layout.

Words share prefixes as in a trie. Ids are emitted on the earliest arc that determines them, and
equivalent states are merged, so words share suffixes too (Mihov and Maurel, "Direct Construction
of Minimal Acyclic Subsequential Transducers", 2001).
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from shopsignal.llm.arrays import lengths_to_offsets, group_into_lists, concat_ranges
from shopsignal.llm.batches import text_bytes

# An arc label is either a byte value or the end-of-word marker.
END, LABELS = 256, 257


@dataclass(frozen=True)
class Transducer:
    """An arc table sorted by `keys`, which encode (state, label). The start state is numbered last.

    Arc `i` transitions to `targets[i]` and emits `ids[bounds[i]:bounds[i + 1]]`.
    """

    keys: np.ndarray
    targets: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray

    @classmethod
    def compile(cls, entries: Iterable[tuple[bytes, Sequence[int]]]) -> "Transducer":
        """Build a transducer from distinct words and their token ids."""
        # A state is a tuple of (label, output, target) arcs. State 0 has no outgoing arcs.
        states = {(): 0}
        # Arcs collected so far for each state on the previous word's path.
        path, prev_word = [[]], b""

        def minimize_suffix(depth: int) -> None:
            while len(path) > depth + 1:
                arcs = path.pop()
                prefix = commonprefix([output for _, output, _ in arcs])
                state = tuple(
                    sorted(
                        (label, output[len(prefix) :], target)
                        for label, output, target in arcs
                    )
                )
                state_id = states.setdefault(state, len(states))
                path[-1].append((prev_word[len(path) - 1], prefix, state_id))

        for word, ids in sorted(entries):
            minimize_suffix(len(commonprefix([prev_word, word])))
            path.extend([] for _ in range(len(word) + 1 - len(path)))
            path[-1].append((END, tuple(ids), 0))
            prev_word = word
        minimize_suffix(0)

        indexed_states = enumerate([*states, sorted(path[0])])
        arcs = [
            (state * LABELS + arc[0], *arc[1:])
            for state, arcs in indexed_states
            for arc in arcs
        ]
        return cls(
            keys=np.array([key for key, _, _ in arcs], np.int64),
            targets=np.array([target for _, _, target in arcs], np.int64),
            bounds=lengths_to_offsets([len(output) for _, output, _ in arcs]),
            ids=np.array(
                [token for _, output, _ in arcs for token in output], np.int64
            ),
        )

    def to_bytes(self) -> bytes:
        """Serialize the arc count followed by the four arrays as little-endian int64 values."""
        parts = [[len(self.keys)], self.keys, self.targets, self.bounds, self.ids]
        return np.concatenate(parts).astype("<i8").tobytes()

    @classmethod
    def mapped(cls, path: str) -> "Transducer":
        """Memory-map a serialized transducer so that all workers on a machine share one copy."""
        data = np.asarray(np.memmap(path, "<i8", mode="r"))
        num_arcs = int(data[0])
        return cls(*np.split(data[1:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the known words and their token ids, using a vectorized traversal."""
        data, offsets = text_bytes(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], END)
        is_known = np.zeros(len(words), bool)
        word_idx = np.arange(len(words) if len(self.keys) else 0)
        pos = offsets[word_idx] + word_idx
        state = self.keys[-1:] // LABELS
        words_by_step = [word_idx[:0]]
        arcs_by_step = [word_idx[:0]]
        while len(word_idx):
            key = state * LABELS + labels[pos]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            matched = np.flatnonzero(self.keys[arc] == key)
            word_idx = word_idx[matched]
            pos = pos[matched]
            arc = arc[matched]
            words_by_step.append(word_idx)
            arcs_by_step.append(arc)
            at_end = labels[pos] == END
            is_known[word_idx[at_end]] = True
            word_idx = word_idx[~at_end]
            pos = pos[~at_end] + 1
            state = self.targets[arc[~at_end]]

        word_idx = np.concatenate(words_by_step)
        arc = np.concatenate(arcs_by_step)
        lengths = (self.bounds[arc + 1] - self.bounds[arc]) * is_known[word_idx]
        ids = self.ids[concat_ranges(self.bounds[arc], lengths)].astype(np.int32)
        return is_known, group_into_lists(
            np.repeat(word_idx, lengths), ids, len(words)
        ).filter(is_known)
