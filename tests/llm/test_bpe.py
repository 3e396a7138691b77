"""Tests for byte-pair encoding, using the `tokenizers` library as the reference."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopsignal.llm.bpe import decode_documents, encode_documents, encode_texts
from shopsignal.llm.bpe_model import BpeModel
from shopsignal.llm.transducer import LABELS, Transducer
from tests.llm.corpus import (
    assert_preserves_columns,
    make_documents,
    make_dataframe,
    generate_text,
    get_tokenizer_path,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x00\x1c\x85\xa0 　​'sSΣİ1½é́😀语<|>",
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'ll",
        "  ",
        "the",
        " the",
        "aaaa",
    ],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[BpeModel, Tokenizer]:
    path = get_tokenizer_path(request.param)
    return BpeModel.from_file(path), Tokenizer.from_file(path)


def reference_round_trip(
    tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return token_ids, tokenizer.decode(token_ids, skip_special_tokens=False)


def test_edge_case_documents_match_reference(spark, both):
    model, tokenizer = both
    texts = [
        None,
        "",
        " ",
        "".join(EDGE_CASE_FRAGMENTS),
        " ".join(EDGE_CASE_FRAGMENTS),
        generate_text(1, 30_000),
        "a" * 20_001,
    ]
    texts += [
        generate_text(2, 3000).replace(" ", ""),
        "x".join(map(chr, range(0x400))),
        "It's 42",
    ]
    rows = [*enumerate(texts), (9, texts[9]), (None, "no id")]
    encoded_df = encode_documents(
        make_documents(spark, rows), model, lexicon_words=200, decoded=True
    )
    results = encoded_df.collect()
    assert len(results) == len(rows)
    for row in results:
        assert (row.token_ids, row.decoded) == reference_round_trip(tokenizer, row.text)
    assert_preserves_columns(encoded_df.drop("token_ids", "decoded"))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=5,
    )
)
def test_arbitrary_text_matches_reference(both, texts):
    model, tokenizer = both
    words = pa.array(EDGE_CASE_FRAGMENTS)
    entries = zip(words.cast("binary").to_pylist(), model.encode(words).to_pylist())
    token_ids = encode_texts(
        pa.array(texts, pa.string()), Transducer.compile(entries), model
    )
    results = zip(token_ids.to_pylist(), model.decode(token_ids).to_pylist())
    assert list(results) == [reference_round_trip(tokenizer, text) for text in texts]


def test_decoding_handles_null_and_invalid_token_ids(spark, both):
    model, tokenizer = both
    rows = [(None,), ([],), ([500, None, -1, 10**6, 600],), ([127],)]
    decoded_df = decode_documents(
        make_dataframe(spark, rows, token_ids=pa.list_(pa.int32())), model
    )
    expected = ["", "", tokenizer.decode([500, 600]), tokenizer.decode([127])]
    assert [row.decoded for row in decoded_df.collect()] == expected


def test_handles_empty_input(spark, both):
    assert encode_documents(make_documents(spark, []), both[0]).collect() == []


def test_transducer_shares_suffixes_and_round_trips_through_file(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"jump": 3}
    suffixes = {b"": [], b"ed": [8], b"ing": [9]}
    entries = {
        stem + suffix: [stems[stem], *suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    (tmp_path / "lexicon").write_bytes(Transducer.compile(entries.items()).to_bytes())
    lexicon = Transducer.mapped(tmp_path / "lexicon")
    is_known, token_ids = lexicon.look_up(pa.array([b"", b"wal", b"walks", *entries]))
    assert is_known.tolist() == [False] * 3 + [True] * 9
    assert token_ids.to_pylist() == list(entries.values())
    # One start state, three each for "alk" and "ump", one after a stem and four within suffixes.
    assert len(set(lexicon.keys // LABELS)) == 12


def test_rejects_unsupported_tokenizer():
    definition = json.loads(
        Path(get_tokenizer_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="supported"):
        BpeModel(json.dumps(definition | {"normalizer": {"type": "NFKC"}}))
