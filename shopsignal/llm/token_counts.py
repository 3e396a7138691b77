"""Count tokens under a unigram model using the Viterbi algorithm over a trie.

The best segmentation of a prefix does not depend on what follows it. The distinct pre-tokens in a
batch of texts are therefore inserted into a trie, the forward score is computed once per node, and
each pre-token's terminal node holds its token count. This needs no shuffle and emits no token IDs.
"""

import math
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when
from sentencepiece import SentencePieceProcessor

from shopsignal.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from shopsignal.llm.batches import broadcast_model, map_texts, text_bytes
from shopsignal.llm.words import split_before_spaces

# The symbol that represents a space in SentencePiece vocabularies.
SPACE_MARK = "▁"
# Costs are fixed-point (millionths of a nat), so ties are exact and sums are order-independent.
LOG_PROB_SCALE = 1_000_000
# Penalty in nats for an out-of-vocabulary character, relative to the rarest piece.
UNKNOWN_PENALTY = 10
CHARACTER_BITS = 21
# The low bits of a forward score store its token count, so ties resolve to fewer tokens.
COUNT_BITS = 16
NO_PIECE = 1 << 62
# Longer pre-tokens would form unshared paths in the trie, so they are scored individually.
TRIE_DEPTH = 128


class UnigramModel:
    """Vocabulary pieces with log-probabilities. Unknown characters use one token per byte."""

    def __init__(self, log_probabilities: Mapping[str, float]) -> None:
        self.costs = {
            piece.replace(SPACE_MARK, " "): round(-log_prob * LOG_PROB_SCALE)
            for piece, log_prob in log_probabilities.items()
        }
        if not self.costs or any(
            not piece or " " in piece.lstrip(" ") for piece in self.costs
        ):
            raise ValueError("a model needs pieces, and they must lie within words")
        self.unknown_cost = max(self.costs.values()) + UNKNOWN_PENALTY * LOG_PROB_SCALE

        # Assign one state per piece prefix. Edge n - 1 leads to state n.
        self._states = {"": 0}
        for piece in self.costs:
            for end in range(1, len(piece) + 1):
                self._states.setdefault(piece[:end], len(self._states))
        edges = [
            (self._states[prefix[:-1]], ord(prefix[-1]))
            for prefix in self._states
            if prefix
        ]
        self._edges = pd.Index(
            [state << CHARACTER_BITS | codepoint for state, codepoint in edges]
        )
        piece_scores = {
            piece: cost << COUNT_BITS | 1 for piece, cost in self.costs.items()
        }
        self._steps = np.array(
            [piece_scores.get(prefix, NO_PIECE) for prefix in self._states]
        )

    @classmethod
    def from_sentencepiece(cls, path: Path | str) -> "UnigramModel":
        """Load a SentencePiece model file, excluding special pieces.

        BPE models store integer ranks instead of log-probabilities. Their pieces are assigned
        probabilities by Zipf's law, so token counts only approximate those of the BPE merges.
        """
        processor = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            i
            for i in range(processor.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = [processor.get_score(i) for i in ids]
        if all(score.is_integer() for score in scores):
            ranks = range(1, len(ids) + 1)
            harmonic = sum(1 / rank for rank in ranks)
            scores = [-math.log(rank * harmonic) for rank in ranks]
        return cls(dict(zip(map(processor.id_to_piece, ids), scores)))

    def measure(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost and token count of each word's most likely segmentation."""
        lengths = pc.utf8_length(words).to_numpy()
        text = text_bytes(words)[0].tobytes().decode()
        codepoints = np.frombuffer(text.encode("utf-32-le"), "<u4")
        final_scores = self._along_trie(
            codepoints, lengths_to_offsets(lengths)[:-1], lengths
        )
        costs, counts = np.divmod(final_scores, 1 << COUNT_BITS)
        for i in np.flatnonzero(lengths > TRIE_DEPTH):
            costs[i], counts[i] = self._along_chain(words[i].as_py())
        return costs, counts

    def _along_trie(
        self, codepoints: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the forward score at each word's terminal node, building the trie level by level.

        Each node in a level has a list of partial piece matches, tracked as `states` and the
        forward scores where they began (`start_scores`). The last entry of each list is the
        piece that begins after the node.
        """
        final_scores = np.zeros(len(starts), np.int64)
        word_idx = np.flatnonzero((lengths > 0) & (lengths <= TRIE_DEPTH))
        nodes = np.zeros(len(word_idx), np.int64)
        depth = 0
        states = np.zeros(1, np.int64)
        start_scores = np.zeros(1, np.int64)
        bounds = np.arange(2)
        while len(word_idx):
            nodes, edges = pd.factorize(
                nodes << CHARACTER_BITS | codepoints[starts[word_idx] + depth]
            )
            parents = edges >> CHARACTER_BITS
            edge_chars = edges & (1 << CHARACTER_BITS) - 1
            sizes = bounds[parents + 1] - bounds[parents]
            entries = concat_ranges(bounds[parents], sizes)
            bounds = lengths_to_offsets(sizes)
            transitions = states[entries] << CHARACTER_BITS | np.repeat(
                edge_chars, sizes
            )
            states = self._edges.get_indexer(transitions) + 1
            start_scores = start_scores[entries]

            piece_scores = self._steps[states]
            single_char_idx = bounds[1:] - 1
            unknown_idx = np.flatnonzero(piece_scores[single_char_idx] == NO_PIECE)
            byte_counts = _utf8_size(edge_chars[unknown_idx])
            piece_scores[single_char_idx[unknown_idx]] = (
                self.unknown_cost << COUNT_BITS | byte_counts
            )
            forward_scores = np.minimum.reduceat(
                start_scores + piece_scores, bounds[:-1]
            )

            is_active = states > 0
            active_bounds = lengths_to_offsets(is_active)[bounds]
            states = np.insert(states[is_active], active_bounds[1:], 0)
            start_scores = np.insert(
                start_scores[is_active], active_bounds[1:], forward_scores
            )
            bounds = active_bounds + np.arange(len(active_bounds))
            depth = depth + 1
            is_terminal = lengths[word_idx] == depth
            final_scores[word_idx[is_terminal]] = forward_scores[nodes[is_terminal]]
            word_idx = word_idx[~is_terminal]
            nodes = nodes[~is_terminal]
        return final_scores

    def _along_chain(self, word: str) -> tuple[int, int]:
        """Return the cost and token count of one word of any length, using the same recurrence."""
        forward_score, partial_matches = (0, 0), []
        for char in word:
            candidates = []
            if char not in self.costs:
                cost, count = forward_score
                candidates.append(
                    (cost + self.unknown_cost, count + len(char.encode()))
                )
            extended = [
                (prefix + char, *start_score)
                for prefix, *start_score in [*partial_matches, ("", *forward_score)]
            ]
            partial_matches = [entry for entry in extended if entry[0] in self._states]
            for prefix, cost, count in partial_matches:
                if prefix in self.costs:
                    candidates.append((cost + self.costs[prefix], count + 1))
            forward_score = min(candidates)
        return forward_score


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add the `n_tokens` and `log_probability` of each document's most likely segmentation.

    Existing columns with these names are replaced. Each text is scored with a leading space, and
    ties resolve to the segmentation with the fewest tokens. A null or empty text has no tokens
    and a log-probability of 0. Rows are counted independently and without truncation.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def count_batch(texts: pa.Array) -> dict:
        words = split_before_spaces(texts)
        costs, counts = model_broadcast.value.measure(words.distinct)
        return {
            "n_tokens": segment_sums(counts[words.codes], words.bounds),
            "log_probability": -segment_sums(costs[words.codes], words.bounds)
            / LOG_PROB_SCALE,
        }

    prefixed_text = when(col("text") != "", concat(lit(" "), "text"))
    result = map_texts(
        prefixed_text, count_batch, "n_tokens: long, log_probability: double"
    )
    return docs.withColumns(
        {name: result[name] for name in ("n_tokens", "log_probability")}
    )


def _utf8_size(codepoints: np.ndarray) -> np.ndarray:
    return 1 + np.searchsorted([0x80, 0x800, 0x10000], codepoints, "right")
