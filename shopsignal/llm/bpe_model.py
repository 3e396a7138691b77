"""BPE tokenizer loaded from a `tokenizers` JSON file: pre-tokenization, exact merges, decoding.

Supports both common variants: byte-level BPE, which preserves whitespace, and BPE with an
end-of-word suffix, which drops it.
"""

import heapq
import json
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from shopsignal.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    group_into_lists,
)
from shopsignal.llm.batches import text_bytes

# Pre-tokenization patterns for the two tokenizer variants.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# Below U+0300 (combining marks), Unicode versions agree on categories and case, and NFC is a no-op.
NON_LATIN_PATTERN = r"[^\x00-\x{02FF}]"
# Prefix that distinguishes special tokens from words. This byte never occurs in valid UTF-8.
SPECIAL_MARKER = b"\xff"
# Maximum word length in bytes for the vectorized merge path.
SHORT_WORD = 48


class BpeModel:
    """Encoder and decoder that matches `tokenizers`, without adding or skipping special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config.pop("model")
        self._lowercase, self._split = _parse_pre_tokenizer(config, model)
        empty_model = model | {"vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(json.dumps(config | {"model": empty_model}))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._specials = {
            SPECIAL_MARKER + content.encode(): token_id
            for content, token_id in added_tokens.items()
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._unusual = "|".join([NON_LATIN_PATTERN, *map(regex.escape, added_tokens)])

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = bytes_to_unicode()
        self._to_bytes = {ord(char): byte for byte, char in enumerate(alphabet)}
        self._inner = np.array([vocab[char] for char in alphabet])
        self._final = np.array([vocab[char + suffix] for char in alphabet])
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )

        self._spaced = config["decoder"] is None
        id_to_bytes = {
            token_id: text.encode() if self._spaced else self._bytes(text)
            for text, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in added_tokens.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    @classmethod
    def from_file(cls, path: Path | str) -> "BpeModel":
        """Load a tokenizer from a JSON file, which only needs to exist on the driver."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        strings = texts.to_numpy(zero_copy_only=False)
        words = list(
            map(
                self._split.findall,
                map(str.lower, strings) if self._lowercase else strings,
            )
        )
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, self._unusual)
        ).tolist():
            words[i] = list(self._words_of_unusual(strings[i]))
        encoded = pa.array(
            list(chain.from_iterable(words)), pa.binary()
        ).dictionary_encode()
        ids, offsets = from_list_array(
            self._merge(encoded.dictionary).take(encoded.indices)
        )
        return to_list_array(ids, offsets[lengths_to_offsets(list(map(len, words)))])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids, skipping null and unknown ids. Null lists give empty strings."""
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            to_list_array(tokens.drop_null(), offsets), b" " * self._spaced
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _words_of_unusual(self, text: str) -> Iterator[bytes]:
        """Pre-tokenize with `tokenizers`, whose Unicode tables may differ from Python's."""
        for i, part in enumerate(self._special.split(text)):
            if i % 2:
                yield SPECIAL_MARKER + part.encode()
                continue
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                yield self._bytes(word)

    def _bytes(self, chars: str) -> bytes:
        return chars.translate(self._to_bytes).encode("latin-1")

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids by repeatedly merging its leftmost lowest-rank pair.

        Words are batched into matrices by symbol count. Each merge moves a word to the batch
        with one symbol fewer.
        """
        data, offsets = text_bytes(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        initial_ids = self._inner[data]
        initial_ids[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        is_unbatched = (lengths > SHORT_WORD) | (data[starts] == ord(SPECIAL_MARKER))

        word_indices, ids = [starts[:0]], [starts[:0]]
        for word_idx in np.flatnonzero(is_unbatched):
            special_id = self._specials.get(words[word_idx].as_py())
            symbols = initial_ids[offsets[word_idx] : offsets[word_idx + 1]].tolist()
            ids.append(
                self._merge_long(symbols) if special_id is None else [special_id]
            )
            word_indices.append(np.full(len(ids[-1]), word_idx))

        active_words, symbols = starts[:0], starts[:0]
        for length in range(lengths[~is_unbatched].max(initial=0), 0, -1):
            new_words = np.flatnonzero((lengths == length) & ~is_unbatched)
            active_words = np.append(active_words, new_words)
            new_symbols = initial_ids[starts[new_words, None] + np.arange(length)]
            symbols = np.append(symbols, new_symbols).reshape(-1, length)
            ranks, positions = self._best_pairs(symbols)
            word_indices.append(np.repeat(active_words[ranks < 0], length))
            ids.append(symbols[ranks < 0].ravel())
            mergeable = np.flatnonzero(ranks >= 0)
            symbols[mergeable, positions[mergeable]] = self._merged[ranks[mergeable]]
            active_words = active_words[mergeable]
            symbols = symbols[mergeable][
                np.arange(length) != positions[mergeable, None] + 1
            ]
        return group_into_lists(
            np.concatenate(word_indices),
            np.concatenate(ids).astype(np.int32),
            len(words),
        )

    def _best_pairs(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank and position of each row's best merge, with rank -1 if there is none."""
        pair_keys = symbols[:, :-1] << 32 | symbols[:, 1:]
        ranks = np.full(symbols.shape, -1)
        ranks[:, :-1] = self._pairs.get_indexer(pair_keys.ravel()).reshape(
            pair_keys.shape
        )
        positions = ranks.view(np.uint64).argmin(axis=1)
        return ranks[np.arange(len(ranks)), positions], positions

    def _merge_long(self, symbols: list[int | None]) -> list[int]:
        """Apply BPE merges to a single word of any length, using a heap and a linked list."""
        end, heap = len(symbols), []
        next_idx = list(range(1, end + 2))
        prev_idx = list(range(-1, end))

        def push_candidate(left: int) -> None:
            if left >= 0 and next_idx[left] < end:
                pair = symbols[left], symbols[next_idx[left]]
                if (key := pair[0] << 32 | pair[1]) in self._pairs:
                    heapq.heappush(heap, (self._pairs.get_loc(key), left, pair))

        for left in range(end):
            push_candidate(left)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            right = next_idx[left]
            if right < end and (symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = int(self._merged[rank]), None
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol is not None]


def bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _parse_pre_tokenizer(config: dict, model: dict) -> "tuple[bool, regex.Pattern]":
    """Return the lowercase flag and split pattern for Latin text. Reject unsupported tokenizers."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {"type": None}
    normalizer_steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    *splits, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    word_split_config = {
        "pattern": {"Regex": WORD_SPLIT},
        "behavior": "Removed",
        "invert": True,
    }
    allowed_normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        *[COLLAPSE_SPACE] * len(splits),
    ]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_token_flags = ("single_word", "lstrip", "rstrip", "normalized")
    is_supported = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and all(step in allowed_normalizers for step in normalizer_steps)
        and last_step["type"] == "ByteLevel"
        and not last_step["add_prefix_space"]
        and splits
        == ([] if last_step["use_regex"] else [{"type": "Split", **word_split_config}])
        and (config["decoder"] or last_step)["type"] == "ByteLevel"
        and not any(
            " " in token["content"] or any(map(token.get, unsupported_token_flags))
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError("only byte-level and word-end BPE tokenizers are supported")
    return {"type": "Lowercase"} in normalizer_steps, regex.compile(
        WORD_SPLIT if splits else BYTE_LEVEL_SPLIT
    )
