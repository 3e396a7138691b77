"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from shopsignal.llm.queries import BPE_FILE
from tests.llm.corpus import (
    assert_preserves_columns,
    make_documents,
    replace_random_words,
    make_dataframe,
    generate_text,
    get_tokenizer_path,
)
from tests.llm.test_bpe import reference_round_trip
from tests.llm.test_classifiers import make_low_quality_text

QUESTION = generate_text(900, 25)
NOTICE = generate_text(901, 60)


def run_corpus_pipeline(
    spark, data_dir, doc_rows: list[tuple], label_rows: list[tuple]
):
    tables = {
        "documents": make_documents(spark, doc_rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": make_dataframe(spark, label_rows, doc_id="int64", quality="int32"),
        "benchmark": make_dataframe(
            spark, [(1, QUESTION), (None, None)], item_id="int64", text="string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return corpus_pipeline.run(spark, str(data_dir))


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 200) for doc_id in range(40)}
    clean |= {None: generate_text(40, 200), 41: generate_text(41, 30_000)}
    low_quality = [
        *[(doc_id, make_low_quality_text(doc_id)) for doc_id in range(100, 160)],
        (200, None),
        (201, ""),
    ]
    duplicates = [
        (0, clean[0]),
        (210, clean[1]),
        (211, replace_random_words(clean[2], 1, 2)),
    ]
    with_boilerplate = [
        (220, f"{generate_text(220, 200)}.{NOTICE}"),
        (221, f"{NOTICE}: {generate_text(221, 200)}"),
    ]
    contaminated = [(230, f"{generate_text(230, 100)} {QUESTION}")]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in [*range(40), *range(100, 160)]]
    corpus = [
        *clean.items(),
        *low_quality,
        *duplicates,
        *with_boilerplate,
        *contaminated,
    ]
    result_df = run_corpus_pipeline(spark, tmp_path, corpus, labels)

    rows = result_df.collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BPE_FILE))
    expected = clean | {
        220: f"{generate_text(220, 200)}.",
        221: f": {generate_text(221, 200)}",
    }
    assert len(rows) == len(expected)
    assert {row.doc_id: row.text for row in rows} == expected
    for row in rows:
        assert row.token_ids == reference_round_trip(tokenizer, row.text)[0]
        assert (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))
    assert_preserves_columns(
        result_df.drop("n_chars", "token_ids", "n_tokens", "decoded_sha256")
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert run_corpus_pipeline(spark, tmp_path, [], []).collect() == []
