"""Test token counts against a reference Viterbi pass over each full text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shopsignal.llm.token_counts import LOG_PROB_SCALE, UnigramModel, count_tokens
from tests.llm.corpus import (
    assert_preserves_columns,
    make_documents,
    generate_text,
    get_tokenizer_path,
)

TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def model() -> UnigramModel:
    return UnigramModel.from_sentencepiece(get_tokenizer_path(TOKENIZER_MODEL_FILE))


def compute_best_segmentation(model: UnigramModel, text: str) -> tuple[int, int]:
    best = [(0, 0)]
    max_piece_length = max(map(len, model.costs))
    for end, character in enumerate(text, 1):
        candidates = [
            (best[start][0] + model.costs[text[start:end]], best[start][1] + 1)
            for start in range(max(end - max_piece_length, 0), end)
            if text[start:end] in model.costs
        ]
        if character not in model.costs:
            cost, count = best[-1]
            candidates.append(
                (cost + model.unknown_cost, count + len(character.encode()))
            )
        best.append(min(candidates))
    return best[-1]


def test_token_counts_match_reference_on_edge_cases(spark, model):
    texts = [
        None,
        "",
        " ",
        "a  b\n\nc\t",
        "😀\U000e0041 语\xa0 x",
        generate_text(1, 8000),
        "ab語" * 4000,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    counts_df = count_tokens(make_documents(spark, rows), model)
    results = counts_df.collect()
    assert len(results) == len(rows)
    for row in results:
        cost, count = compute_best_segmentation(
            model, f" {row.text}" if row.text else ""
        )
        assert (row.n_tokens, row.log_probability) == (count, -cost / LOG_PROB_SCALE)
    assert_preserves_columns(counts_df.drop("n_tokens", "log_probability"))


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.lists(
        st.text("abé", max_size=12) | st.text("ab", min_size=125, max_size=135),
        max_size=8,
    ),
)
def test_segmentation_handles_shared_prefixes_and_ties(piece_scores, words):
    small_model = UnigramModel(piece_scores)
    actual = zip(*small_model.measure(pa.array(words, pa.string())))
    assert list(actual) == [
        compute_best_segmentation(small_model, word) for word in words
    ]


def test_token_counts_approximate_sentencepiece_bpe(spark, model):
    text = (
        "The committee met on Tuesday to discuss next year's budget, and approved it. "
        * 20
    )
    bpe_token_ids = SentencePieceProcessor(
        model_file=get_tokenizer_path(TOKENIZER_MODEL_FILE)
    ).encode(text)
    result = count_tokens(make_documents(spark, [(1, text)]), model).first()
    assert result.n_tokens == pytest.approx(len(bpe_token_ids), rel=0.1)


def test_empty_input_returns_no_rows(spark, model):
    assert count_tokens(make_documents(spark, []), model).collect() == []
