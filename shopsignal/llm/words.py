"""Word splitting and hashing, dictionary-encoded so each distinct word is processed once per batch."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopsignal.llm.arrays import lengths_to_offsets, hash_integers, concat_ranges
from shopsignal.llm.batches import text_bytes

SPACE = 0x20
# The second-to-last byte of every multi-byte UTF-8 whitespace character.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: `codes[bounds[i]:bounds[i + 1]]` index `distinct` for text `i`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return TokenizedTexts(
        encoded.dictionary,
        codes[non_empty],
        lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
    )


def split_before_spaces(texts: pa.Array) -> TokenizedTexts:
    """Split texts losslessly into words that keep their leading spaces.

    Splits only before a space that is guaranteed not to follow whitespace. No token of the supported
    tokenizers spans such a boundary, so the words can be tokenized independently.
    """
    data, text_offsets = text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] > SPACE)
    multibyte_ends = np.flatnonzero(is_boundary[1:-1] & (data[:-1] >= 0x80))
    is_boundary[
        multibyte_ends[np.isin(data[multibyte_ends - 1], WIDE_SPACE_BYTES)] + 1
    ] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_string(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )


def hash_words(words: pa.Array, prefix_lengths: Sequence[int] = ()) -> np.ndarray:
    """Return a row of 64-bit hashes per word: the full word, then one per prefix length in bytes.

    Prefixes hash differently from full words, and a prefix longer than its word hashes to 0.
    """
    data, offsets = text_bytes(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    hash_cumsum = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(hash_integers(concat_ranges(0, lengths) << 8 | data), out=hash_cumsum[1:])
    hashes = np.zeros((len(words), 1 + len(prefix_lengths)), np.uint64)
    hashes[:, 0] = hash_integers(np.diff(hash_cumsum[offsets]))
    for column, prefix_length in enumerate(prefix_lengths, 1):
        eligible = np.flatnonzero(lengths >= prefix_length)
        hashes[eligible, column] = (
            hash_cumsum[starts[eligible] + prefix_length]
            - hash_cumsum[starts[eligible]]
        )
    return hashes
