"""A small convolutional text classifier in NumPy (based on Kim, EMNLP 2014).

Each word vector is the sum of the hashed embeddings of the word and its stems. Convolution filters
of several widths are max-pooled over the text and fed into a logistic output layer.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shopsignal.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    parent_indices,
    concat_ranges,
)
from shopsignal.llm.words import TokenizedTexts, split_words, hash_words

STEM_BYTES = (3, 4, 5, 6, 7, 8)
SLOTS, DIMENSIONS = 1 << 18, 8
WIDTHS, FILTERS_PER_WIDTH = (1, 2, 3), 8
MAX_FILTER_WIDTH = max(WIDTHS)
# Embedding row fixed at zero, used for padding and out-of-vocabulary features.
PADDING_SLOT = SLOTS
BLOCK_WINDOWS = 1 << 13

STEPS, BATCH_TEXTS = 300, 32
DENSE_RATE = 0.02
EMBEDDING_RATE = 0.05
DECAY = 1e-4
EVIDENCE_ITERATIONS, EVIDENCE_PRIOR = 15, 1.0


@dataclass
class TextCnn:
    """Parameters and forward pass of the text CNN.

    Each feature hash maps to a row of `embeddings`. `tags` stores the full hash each row was
    trained on, so that an unseen word does not reuse another word's embedding after a collision.
    Filters are zero-padded to the maximum filter width.
    """

    tags: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncation."""
        words = split_words(texts)
        vectors = self.vectors(self.slots(features(words)))
        windows, bounds = build_word_windows(words)
        text_idx = parent_indices(bounds)
        pooled = np.full((len(texts), len(self.filters)), -np.inf, np.float32)
        for start in range(0, len(text_idx), BLOCK_WINDOWS):
            block = slice(start, start + BLOCK_WINDOWS)
            inputs = vectors.take(windows[block], axis=0).reshape(
                -1, MAX_FILTER_WIDTH * DIMENSIONS
            )
            text_starts = np.flatnonzero(mark_run_starts(text_idx[block]))
            block_max = np.maximum.reduceat(
                self.filters @ inputs.T, text_starts, axis=1
            ).T
            rows = text_idx[block][text_starts]
            pooled[rows] = np.maximum(pooled[rows], block_max)
        return self.output(pooled)[1]

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to its embedding row, or to `PADDING_SLOT` if it has none."""
        slots = hashes.view(np.int64) & (SLOTS - 1)
        return np.where(
            (self.tags[slots] == hashes) & (hashes != 0), slots, PADDING_SLOT
        ).astype(np.int32)

    def vectors(self, slots: np.ndarray) -> np.ndarray:
        """Compute word vectors by summing embeddings over the last axis of `slots`."""
        return sum(
            self.embeddings.take(slot, axis=0) for slot in np.moveaxis(slots, -1, 0)
        )

    def output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute ReLU activations and probabilities from the max-pooled filter outputs."""
        hidden = np.maximum(pooled + self.offsets, 0)
        return hidden, 0.5 + 0.5 * np.tanh(
            (hidden.astype(float) @ self.weights + self.bias) / 2
        )


def features(words: TokenizedTexts) -> np.ndarray:
    """Return the feature hashes of each distinct word, plus a final row of zeros for padding."""
    normalized = pc.utf8_trim(pc.utf8_lower(words.distinct), string.punctuation)
    return np.pad(hash_words(normalized, STEM_BYTES), ((0, 1), (0, 0)))


def build_word_windows(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows of word codes and the boundaries of each text's windows.

    Texts are padded at both ends, so even an empty text has a window.
    """
    lengths = np.diff(words.bounds)
    bounds = lengths_to_offsets(lengths + MAX_FILTER_WIDTH)
    codes = np.full(bounds[-1] + MAX_FILTER_WIDTH, len(words.distinct), np.int32)
    codes[concat_ranges(bounds[:-1] + MAX_FILTER_WIDTH, lengths)] = words.codes
    return sliding_window_view(codes, MAX_FILTER_WIDTH)[:-1], bounds


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> TextCnn:
    """Train on minibatches, using Adam for the dense layers and plain SGD for the embeddings."""
    rng = np.random.default_rng(seed)
    words = split_words(texts)
    hashes = features(words)
    network = _init_network(words, hashes, labels, rng)
    slots, (windows, bounds) = network.slots(hashes), build_word_windows(words)
    dense_params = [network.filters, network.offsets, network.weights, network.bias]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in dense_params]
    for step in range(1, STEPS + 1 if len(labels) else 0):
        batch = rng.integers(len(labels), size=BATCH_TEXTS)
        batch_windows = [windows[bounds[i] : bounds[i + 1]] for i in batch]
        argmax_slots = slots[
            np.stack([_argmax_windows(network, slots, w) for w in batch_windows])
        ]
        grads, grad_vectors = backpropagate(network, argmax_slots, labels[batch])
        np.subtract.at(
            network.embeddings,
            argmax_slots,
            EMBEDDING_RATE * grad_vectors[..., None, :],
        )
        network.embeddings[PADDING_SLOT] = 0
        lr = DENSE_RATE * min(1, 2 - 2 * step / STEPS)
        for param, grad, (exp_avg, exp_avg_sq) in zip(dense_params, grads, moments):
            grad = grad + DECAY * param
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
            )
    return network


def backpropagate(
    network: TextCnn, argmax_slots: np.ndarray, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Compute mean log loss gradients for the dense parameters and the selected word vectors.

    `argmax_slots` holds, per text and filter, the slots of the window selected by max pooling.
    No other window receives a gradient.
    """
    vectors = network.vectors(argmax_slots)
    inputs = vectors.reshape(*vectors.shape[:2], -1)
    hidden, probabilities = network.output(
        np.einsum("tfi,fi->tf", inputs, network.filters)
    )
    grad_logits = ((probabilities - labels) / len(labels)).astype(inputs.dtype)
    grad_pooled = grad_logits[:, None] * network.weights * (hidden > 0)
    grad_filters = np.einsum("tf,tfi->fi", grad_pooled, inputs) * _filter_width_mask()
    grads = [
        grad_filters,
        grad_pooled.sum(axis=0),
        grad_logits @ hidden,
        grad_logits.sum(keepdims=True),
    ]
    return grads, (grad_pooled[..., None] * network.filters).reshape(vectors.shape)


def _argmax_windows(
    network: TextCnn, slots: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return the window of a single text that maximizes each filter's output."""
    vectors = network.vectors(slots[np.append(windows[:, 0], windows[-1, 1:])])
    inputs = np.hstack(
        [vectors[shift : shift + len(windows)] for shift in range(MAX_FILTER_WIDTH)]
    )
    return windows[(network.filters @ inputs.T).argmax(axis=1)]


def _init_network(
    words: TokenizedTexts,
    hashes: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialize a network with each feature's evidence for label 1 in embedding dimension 0.

    With random initialization, max pooling would need many examples to find a few predictive words
    among thousands. The first filter of each width is initialized to detect this evidence.
    """
    feature_ids, unique_hashes = pd.factorize(hashes.ravel())
    evidence, doc_freq = _fit_noisy_or(
        words, feature_ids.reshape(hashes.shape).astype(np.int32), labels
    )
    candidates = np.flatnonzero((doc_freq > 1) & (unique_hashes != 0))
    candidates = candidates[
        np.lexsort((-doc_freq[candidates], -evidence[candidates].round(2)))
    ]
    slots, first_idx = np.unique(
        unique_hashes[candidates].view(np.int64) & (SLOTS - 1), return_index=True
    )

    tags = np.zeros(SLOTS, np.uint64)
    embeddings = np.zeros((SLOTS + 1, DIMENSIONS), np.float32)
    tags[slots] = unique_hashes[candidates[first_idx]]
    embeddings[slots] = rng.normal(0, 0.003, (len(slots), DIMENSIONS))
    embeddings[slots, 0] = evidence[candidates[first_idx]]
    filters = (
        rng.normal(0, 0.1, _filter_width_mask().shape) * _filter_width_mask()
    ).astype(np.float32)
    weights = rng.normal(0, 0.1, len(filters)).astype(np.float32)
    filters[::FILTERS_PER_WIDTH, 0], weights[::FILTERS_PER_WIDTH] = 1, 1
    filter_biases = np.zeros_like(weights)
    bias = np.zeros(1, np.float32)
    return TextCnn(tags, embeddings, filters, filter_biases, weights, bias)


def _fit_noisy_or(
    words: TokenizedTexts, feature_ids: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a noisy-OR model by expectation maximization.

    Return the probability that each feature alone makes a text positive, and its document
    frequency. A feature gets no credit for texts that other features explain better.
    """
    num_features = feature_ids.max() + 1
    text_ranges = zip(words.bounds, words.bounds[1:])
    text_features = [
        pd.unique(feature_ids[words.codes[start:end]].ravel())
        for start, end in text_ranges
    ]
    doc_freq = np.zeros(num_features)
    positive_freq = np.zeros(num_features)
    for ids, label in zip(text_features, labels):
        doc_freq[ids] += 1
        positive_freq[ids] += label
    is_candidate = (positive_freq > 1) & (
        positive_freq * len(labels) > doc_freq * labels.sum()
    )
    text_features = [
        ids[is_candidate[ids] & (label > 0)]
        for ids, label in zip(text_features, labels)
    ]
    text_idx = parent_indices(lengths_to_offsets(list(map(len, text_features))))
    feature_idx = np.concatenate([np.empty(0, np.int32), *text_features])

    probs = 0.01 * is_candidate * (positive_freq / (doc_freq + EVIDENCE_PRIOR)) ** 4
    for _ in range(EVIDENCE_ITERATIONS):
        log_prob_negative = np.bincount(
            text_idx, np.log1p(-probs)[feature_idx], len(labels)
        )
        text_weights = labels / np.maximum(-np.expm1(log_prob_negative), 1e-12)
        probs = (
            probs
            * np.bincount(feature_idx, text_weights[text_idx], num_features)
            / (doc_freq + EVIDENCE_PRIOR)
        )
    return probs, doc_freq


def _filter_width_mask() -> np.ndarray:
    """Return a mask of the inputs that fall within each filter's width."""
    widths = np.repeat(WIDTHS, FILTERS_PER_WIDTH)
    return np.arange(MAX_FILTER_WIDTH * DIMENSIONS) < widths[:, None] * DIMENSIONS
