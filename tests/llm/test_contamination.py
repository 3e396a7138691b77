"""Tests for benchmark contamination detection against a brute-force n-gram search."""

import re

import pytest
from pyspark.sql.functions import col

from shopsignal.llm.contamination import (
    detect_contamination,
    drop_contaminated,
    remove_contaminated_spans,
)
from tests.llm.corpus import (
    assert_preserves_columns,
    to_multiset,
    make_documents,
    make_dataframe,
    generate_text,
)

BENCHMARK_ITEMS = [
    (10, generate_text(1, 30)),
    (9, generate_text(1, 14)),
    (9, generate_text(1, 14)),
    (3, "Two, Words"),
    (4, "Solo"),
    (5, "École"),
    (6, " ?! "),
    (7, None),
    (None, "nameless item"),
]


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(doc_id: int | None, text: str | None) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = tokenize(item)
        ngram_size = min(len(item), 13)
        ngrams = {
            tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                item_ids.add(item_id)
    is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(item_ids - {None}),
        is_contaminated,
    )


@pytest.fixture
def benchmark(spark):
    return make_dataframe(spark, BENCHMARK_ITEMS, item_id="int64", text="string")


@pytest.mark.parametrize("broadcast_hashes", [10, 1000])
def test_edge_case_documents_match_brute_force(spark, benchmark, broadcast_hashes):
    texts = [
        *[
            None,
            "",
            "...",
            generate_text(1, 12),
            generate_text(1, 13),
            generate_text(1, 30).replace(" ", "_\n"),
        ],
        *["two\twords", "two", "SOLO solos", "école", "ÉCOLE", "a nameless item"],
        *[
            f"solo {generate_text(2, 19)}",
            f"solo {generate_text(2, 20)}",
            "solo " * 100_000,
        ],
    ]
    rows = [*enumerate(texts), (8, texts[8]), (8, "clean"), (None, "solo")]
    report_df = detect_contamination(
        make_documents(spark, rows), benchmark, broadcast_hashes=broadcast_hashes
    )
    assert "Python" not in report_df._jdf.queryExecution().toString()
    results = map(tuple, report_df.drop("spans").collect())
    assert sorted(results, key=str) == sorted(
        (brute_force_contamination(*row) for row in rows), key=str
    )


def test_word_splitting_and_lowercasing_are_ascii_only(spark):
    # Synthetic inputs covering the Kelvin sign, final sigmas and invalid UTF-8.
    texts = ["KÖLN", "KöLN", "\u212aöln", "ΟΔΟΣ.A", "οδος a", "οδοσ a"]
    texts += [f"Up{chr(code_point)}DOWN" for code_point in range(256)]
    rows = enumerate(
        [*map(str.encode, texts), b"\xffUP \xe2 down", b"\xe2 UP down \xc3"]
    )
    docs_df = make_dataframe(spark, rows, doc_id="int64", text="binary")
    benchmark_df = make_dataframe(
        spark, enumerate(["köln", "ΟΔΟΣ a", "up down"]), item_id="int64", text="string"
    )
    report_df = detect_contamination(
        docs_df.withColumn("text", col("text").cast("string")), benchmark_df
    )

    expected = [(1, []), (1, [0]), (1, []), (2, [1]), (2, []), (2, [])]
    expected += [
        (2, [2]) if len(tokenize(text)) == 2 else (1, []) for text in texts[6:]
    ]
    expected += [(3, []), (4, [2])]
    assert (
        report_df.orderBy("doc_id").select("n_words", "item_ids").collect() == expected
    )


@pytest.mark.parametrize("broadcast_hashes", [10, 1000])
def test_reports_every_row_without_rescanning_input(
    spark, benchmark, tmp_path, broadcast_hashes
):
    rows = 2 * [
        (1, "Solo words"),
        (1, "clean"),
        (2, ""),
        (2, None),
        (None, None),
        (None, "solo"),
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    report_df = detect_contamination(
        docs_df, benchmark, broadcast_hashes=broadcast_hashes
    )
    assert not set(report_df.inputFiles()) & set(docs_df.inputFiles())
    results = map(tuple, report_df.drop("spans").collect())
    assert sorted(results, key=str) == sorted(
        (brute_force_contamination(*row) for row in rows), key=str
    )


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    low_overlap_text = f"{generate_text(2, 30)}. Solo! End."
    docs_df = make_documents(
        spark, [(1, "- Keep two words, Solo: this."), (2, None), (3, low_overlap_text)]
    )
    filtered_df = drop_contaminated(docs_df, benchmark)
    cleaned_df = remove_contaminated_spans(docs_df, benchmark)
    assert set(to_multiset(filtered_df, "doc_id", "text")) == {
        (2, None),
        (3, low_overlap_text),
    }
    expected_cleaned = {
        (1, "- Keep this."),
        (2, None),
        (3, f"{generate_text(2, 30)}. End."),
    }
    assert set(to_multiset(cleaned_df, "doc_id", "text")) == expected_cleaned
    assert_preserves_columns(filtered_df)
    assert_preserves_columns(cleaned_df)


def test_handles_empty_documents_or_benchmark(spark, benchmark):
    assert detect_contamination(make_documents(spark, []), benchmark).count() == 0
    report_df = detect_contamination(
        make_documents(spark, [(1, "solo")]), benchmark.limit(0)
    )
    assert report_df.collect() == [(1, 1, 0, [], [], False)]
