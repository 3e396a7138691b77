"""Classify document quality with k-nearest neighbors in a latent semantic (LSA) space.

A text's terms are its words, word shapes and echoes (bigrams that repeat within a few words).
Hashed, IDF-weighted term counts are projected onto the top singular vectors of the labelled
sample. The sample's vectors are broadcast, and each block of documents is scored by exact
nearest-neighbor search against them. Texts are not shuffled.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from shopsignal.llm.arrays import hash_integers, parent_indices
from shopsignal.llm.batches import (
    broadcast_model,
    map_texts,
    compute_slices,
    text_bytes,
)
from shopsignal.llm.examples import (
    TrainingExamples,
    SampleLimits,
    average_labels_per_document,
    sample_examples,
)
from shopsignal.llm.words import split_words, hash_words

MIN_QUALITY_SCORE = 0.3
WORD_TERMS = 1024
SHAPE_TERMS = 1020
ECHO_TERMS = 4
TERMS = WORD_TERMS + SHAPE_TERMS + ECHO_TERMS
BLOCK_TEXTS = 256
POWER_ITERATIONS = 3
# Similarities within this tolerance are treated as tied.
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model with a term-to-latent-space `projection` and labelled unit `vectors`."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbors: int

    @classmethod
    def fit(
        cls, examples: TrainingExamples, dimensions: int, neighbors: int
    ) -> "QualityModel":
        """Fit the latent space by subspace iteration and project the training examples into it."""
        term_matrix = np.zeros((len(examples.labels), TERMS), np.float32)
        row_offset = 0
        for batch_slice in compute_slices(examples.texts):
            for block in iter_term_matrices(examples.texts[batch_slice]):
                term_matrix[row_offset : (row_offset := row_offset + len(block))] = (
                    block
                )
        idf = 1 + np.log(
            (1 + len(term_matrix)) / (1 + np.count_nonzero(term_matrix, axis=0))
        )
        term_matrix *= idf
        _normalize(term_matrix)

        basis = np.random.default_rng(0).standard_normal(
            (TERMS, dimensions), np.float32
        )
        basis = basis[:, : len(term_matrix)]
        for _ in range(POWER_ITERATIONS):
            basis = np.linalg.qr(term_matrix.T @ (term_matrix @ basis))[0]
        vectors = _normalize((term_matrix @ basis).astype(np.float64))
        return cls(idf[:, None] * basis, vectors, examples.labels, neighbors)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest neighbors."""
        return np.concatenate(
            [self._votes(block) for block in iter_term_matrices(texts)]
        )

    def _votes(self, term_matrix: np.ndarray) -> np.ndarray:
        scores = np.full(len(term_matrix), 0.5)
        if len(self.labels):
            similarities = _normalize(term_matrix @ self.projection) @ self.vectors.T
            kth = max(len(self.labels) - self.neighbors, 0)
            cutoff = np.maximum(
                np.partition(similarities, kth, axis=1)[:, [kth]] - TIE_TOLERANCE,
                TIE_TOLERANCE,
            )
            weights = similarities * (similarities >= cutoff)
            total_weight = weights.sum(axis=1)
            scores[:] = self.labels.mean()
            np.divide(
                weights @ self.labels, total_weight, out=scores, where=total_weight > 0
            )
        return np.where(term_matrix.any(axis=1), scores.round(9), 0.0)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_limits: SampleLimits = SampleLimits(),
    dimensions: int = 64,
    neighbors: int = 9,
) -> QualityModel:
    """Fit a model on a bounded sample of documents, joined to their 0/1 `labels` on `doc_id`.

    Null labels and labels without a matching document are ignored; conflicting labels are averaged.
    """
    examples = sample_examples(
        docs, average_labels_per_document(labels, label_col), sample_limits
    )
    return QualityModel.fit(examples, dimensions, neighbors)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` from 0 to 1, overwriting any existing `score` column.

    The score depends only on the full text. All examples tied for the k-th nearest neighbor are
    included. A null or blank text scores 0. A text with no similar examples gets the mean label,
    or 0.5 if the model has no examples.
    """
    return docs.withColumn("score", _score_column(docs, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the documents that score at least `min_score`, with their columns unchanged."""
    return docs.filter(_score_column(docs, model) >= min_score)


def iter_term_matrices(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a matrix of square-root-scaled term counts for each block of `BLOCK_TEXTS` texts."""
    words = split_words(texts)
    normalized_words = pc.utf8_trim(pc.utf8_lower(words.distinct), string.punctuation)
    word_terms = (hash_words(normalized_words)[:, 0] % WORD_TERMS).astype(np.int64)
    shape_terms = WORD_TERMS + (
        hash_integers(_word_shapes(words.distinct)) % SHAPE_TERMS
    ).astype(np.int64)
    for start in range(0, len(texts), BLOCK_TEXTS):
        offsets = words.bounds[start : start + BLOCK_TEXTS + 1]
        codes = words.codes[offsets[0] : offsets[-1]]
        row_offsets = parent_indices(offsets) * TERMS
        flat_indices = [
            row_offsets + word_terms[codes],
            row_offsets + shape_terms[codes],
        ]
        for lag in range(1, ECHO_TERMS + 1):
            is_repeat = (codes[lag:] == codes[:-lag]) & (
                row_offsets[lag:] == row_offsets[:-lag]
            )
            flat_indices.append(
                row_offsets[lag + 1 :][is_repeat[1:] & is_repeat[:-1]] + TERMS - lag
            )
        counts = np.bincount(
            np.concatenate(flat_indices), minlength=(len(offsets) - 1) * TERMS
        )
        yield np.sqrt(counts).reshape(-1, TERMS)


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Encode the character classes of each word's first two and last two bytes as an integer.

    Uppercase letters, lowercase letters and digits each form one class. Non-ASCII bytes count as
    lowercase.
    """
    byte_classes = np.arange(256)
    byte_classes[128:] = ord("a")
    for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        byte_classes[list(chars.encode())] = ord(chars[0])
    data, offsets = text_bytes(words)
    data, first, last = np.append(data, np.uint8(0)), offsets[:-1], offsets[1:] - 1
    positions = (first, np.minimum(first + 1, last), np.maximum(last - 1, first), last)
    return sum(byte_classes[data[pos]] << 8 * i for i, pos in enumerate(positions))


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    model_broadcast = broadcast_model(docs.sparkSession, model)
    scored = map_texts(
        "text",
        lambda texts: {"score": model_broadcast.value.scores(texts)},
        "score: double",
    )
    return scored["score"]


def _normalize(rows: np.ndarray) -> np.ndarray:
    """L2-normalize rows in place, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
    return np.divide(rows, norms, out=rows, where=norms > 0)
