"""Tests for the quality and toxicity classifiers on held-out rows. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from shopsignal.llm import text_cnn
from shopsignal.llm.examples import (
    SampleLimits,
    average_labels_per_document,
    sample_examples,
)
from shopsignal.llm.quality import (
    drop_low_quality,
    fit_quality,
    score_quality,
    iter_term_matrices,
)
from shopsignal.llm.toxicity import (
    fit_toxicity,
    flag_toxic,
    tune_language_thresholds,
    score_toxicity,
)
from tests.llm.corpus import (
    assert_preserves_columns,
    to_multiset,
    make_documents,
    make_dataframe,
    generate_text,
)

INSULTS = ["grumblewort", "Snarfle", "blatherskite,", "wazzock"]


def make_low_quality_text(seed: int) -> str:
    words = generate_text(seed, 60).split()
    return ["!! ".join(words).upper(), " | ".join(words), f"{words[0]} " * 60][seed % 3]


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def create_labels_df(spark, rows):
    return make_dataframe(spark, rows, doc_id="int64", mark="int32")


@pytest.fixture(scope="module")
def quality_model(spark):
    docs_df = make_documents(
        spark,
        [
            (n, make_low_quality_text(n) if n % 4 == 0 else generate_text(n, 5 + n))
            for n in range(240)
        ],
    )
    return fit_quality(
        docs_df,
        create_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(240)]),
        "mark",
    )


@pytest.fixture(scope="module")
def toxic_corpus(spark):
    docs_df = make_documents(
        spark,
        [
            (n, make_toxic_text(n) if n % 4 == 0 else generate_text(n, 82))
            for n in range(600)
        ],
    )
    labels_df = create_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    return (
        docs_df,
        labels_df,
        fit_toxicity(docs_df, labels_df, "mark", SampleLimits(rows=200)),
    )


def test_quality_filter_handles_unseen_and_edge_case_documents(spark, quality_model):
    high_quality = [
        *[(n, generate_text(n, n - 990)) for n in range(1000, 1060)],
        (None, generate_text(7, 90)),
    ] * 2
    low_quality = [
        *[(n, make_low_quality_text(n)) for n in range(2000, 2060)],
        (1, None),
        (2, ""),
        (3, " \n"),
    ]
    low_quality.append((4, f"{generate_text(8, 2000)} {'NOW!! BUY!! ' * 100_000}"))
    filtered_df = drop_low_quality(
        make_documents(spark, high_quality + low_quality), quality_model
    )
    assert to_multiset(filtered_df, "doc_id", "text") == to_multiset(
        make_documents(spark, high_quality), "doc_id", "text"
    )
    assert_preserves_columns(filtered_df)


def test_quality_scores_match_brute_force_knn(quality_model):
    texts = pa.array(
        [
            f"{generate_text(n, 40)} {make_low_quality_text(n)[: 2 * n]}"
            for n in range(300)
        ]
    )
    latent_vectors = (
        np.vstack(list(iter_term_matrices(texts))) @ quality_model.projection
    )
    expected = []
    for vector in latent_vectors:
        similarities = quality_model.vectors @ vector / np.linalg.norm(vector)
        is_neighbor = similarities >= np.sort(similarities)[-quality_model.neighbors]
        expected.append(
            np.average(
                quality_model.labels[is_neighbor], weights=similarities[is_neighbor]
            )
        )
    assert any(0.1 < score < 0.9 for score in expected)
    assert quality_model.scores(texts) == pytest.approx(expected, abs=1e-6)


def test_flags_unlabelled_toxic_documents_in_any_language(toxic_corpus):
    docs_df, labels_df, model = toxic_corpus
    docs_df = docs_df.withColumn("lang", when(col("doc_id") % 3 > 0, "xx"))
    results = (
        flag_toxic(docs_df, labels_df, model, "mark").filter("doc_id >= 400").collect()
    )
    assert len(results) == 200
    assert all(
        row.flagged == (row.score >= 0.5) == (row.doc_id % 4 == 0) for row in results
    )


def test_toxicity_scoring_handles_edge_case_documents(spark, toxic_corpus):
    long_text = generate_text(1, 82) + " " + "ka lo " * 100_000
    rows = [(1, None), (2, ""), (3, long_text), (4, f"{long_text} WAZZOCK snarfle")]
    rows += [(None, make_toxic_text(5))] * 2
    scored_df = score_toxicity(make_documents(spark, rows), toxic_corpus[2])
    assert [round(row.score) for row in scored_df.collect()] == [0, 0, 0, 1, 1, 1]
    assert_preserves_columns(scored_df.drop("score"))


def test_tunes_threshold_per_language(spark):
    rows = [("aa", 0.25, 1.0), ("aa", 0.1, 0.0), ("bb", 0.9, 1.0), ("bb", 0.7, 0.0)] * 5
    rows += [("cc", 1.0, 1.0), ("cc", 0.0, 0.0)] * 5 + [
        ("rare", 0.2, 1.0),
        ("rare", 0.1, 0.0),
    ]
    scored_df = make_dataframe(
        spark, rows, lang="string", score="double", label="double"
    )
    thresholds_df = tune_language_thresholds(scored_df)
    assert dict(thresholds_df.collect()) == {"aa": 0.25, "bb": 0.71, "cc": 0.5}


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    num_filters = len(text_cnn.WIDTHS) * text_cnn.FILTERS_PER_WIDTH
    input_dim = text_cnn.MAX_FILTER_WIDTH * text_cnn.DIMENSIONS
    shapes = [
        (50, text_cnn.DIMENSIONS),
        (num_filters, input_dim),
        num_filters,
        num_filters,
        1,
    ]
    network = text_cnn.TextCnn(None, *[rng.normal(0, 0.3, shape) for shape in shapes])
    argmax_windows = rng.integers(
        50, size=(6, num_filters, text_cnn.MAX_FILTER_WIDTH, 2)
    )
    labels = np.arange(6) % 2

    def estimate_gradient(param: np.ndarray, index: tuple) -> float:
        losses = []
        for delta in (1e-6, -2e-6, 1e-6):
            param[index] += delta
            vectors = network.vectors(argmax_windows).reshape(6, num_filters, -1)
            probabilities = network.output((vectors * network.filters).sum(axis=2))[1]
            losses.append(
                -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()
            )
        return (losses[0] - losses[1]) / 2e-6

    gradients, vector_gradients = text_cnn.backpropagate(
        network, argmax_windows, labels
    )
    dense_params = [network.filters, network.offsets, network.weights, network.bias]
    for param, gradient in zip(dense_params, gradients):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        assert gradient[index] == pytest.approx(
            estimate_gradient(param, index), rel=1e-4
        )
    embedding_gradient = (
        vector_gradients[..., 0] * (argmax_windows == 7).sum(axis=-1)
    ).sum()
    assert embedding_gradient == pytest.approx(
        estimate_gradient(network.embeddings, (7, 0)), rel=1e-4
    )


def test_sampling_respects_limits_and_handles_conflicting_or_null_labels(spark):
    docs_df = make_documents(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d" * 99), (None, "e")]
    )
    label_rows = [(1, 1), (1, 0), (2, 1), (2, 1), (3, None), (4, 0), (5, 1), (None, 1)]
    labels_df = average_labels_per_document(create_labels_df(spark, label_rows), "mark")
    sample = sample_examples(docs_df, labels_df, SampleLimits(rows=5, text_bytes=50))
    assert (sample.texts.to_pylist(), sample.labels.tolist()) == (["b", ""], [0.5, 1])
    assert len(sample_examples(docs_df, labels_df, SampleLimits(rows=1)).ids) == 1


def test_handles_empty_documents_or_labels(spark):
    empty_df = make_documents(spark, []).withColumn("lang", lit("xx"))
    labels_df = create_labels_df(spark, [])
    single_doc_df = make_documents(spark, [(1, "some text")])
    quality = fit_quality(empty_df, labels_df, "mark")
    toxicity = fit_toxicity(single_doc_df, labels_df, "mark")
    assert score_quality(single_doc_df, quality).first().score == 0.5
    assert score_toxicity(single_doc_df, toxicity).first().score == 0.5
    assert score_quality(empty_df, quality).collect() == []
    assert flag_toxic(empty_df, labels_df, toxicity, "mark").collect() == []
