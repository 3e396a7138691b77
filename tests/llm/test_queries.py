"""Tests for each report on the sample tables, against SQL, brute force or held-out labels."""

import html
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shopsignal.llm import queries, sql
from tests.llm.corpus import to_multiset, get_tokenizer_path
from tests.llm.test_bpe import reference_round_trip
from tests.llm.test_embedding_duplicates import brute_force_duplicates
from tests.llm.test_repeats import brute_force_repeated_spans


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*[table[column].to_pylist() for column in columns]))


def run_reference_sql(data_dir: str, statement: str) -> Counter:
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "conversations"):
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return Counter(connection.sql(statement).fetchall())


def sha256_hex(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir) -> list[tuple]:
    return read_stored_rows(sample_dir, "documents", "doc_id", "text")


def test_page_main_texts_match_article_content(spark, sample_dir):
    expected = Counter()
    for page_id, url, page_html in read_stored_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = page_html.partition("<article>")[2].partition("</article>")[0]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected[page_id, url, text, len(text)] += 1
    assert to_multiset(queries.page_main_texts(spark, sample_dir)) == expected


def test_near_duplicate_documents_match_reference_sql(spark, sample_dir):
    groups_df = queries.near_duplicate_documents(spark, sample_dir)
    assert to_multiset(groups_df) == run_reference_sql(sample_dir, sql.SHINGLE_GROUPS)


def test_near_duplicate_embeddings_match_brute_force(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    assert to_multiset(
        queries.near_duplicate_embeddings(spark, sample_dir)
    ) == brute_force_duplicates(rows)


def test_repeated_passages_match_brute_force(spark, sample_dir, texts):
    expected = Counter(
        (
            doc_id,
            num_bytes,
            num_bytes - len(deduplicated),
            len(spans),
            sha256_hex(deduplicated),
        )
        for doc_id, num_bytes, spans, deduplicated in brute_force_repeated_spans(
            texts, 200
        )
    )
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == expected


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    overlap_df = queries.benchmark_overlap(spark, sample_dir)
    assert to_multiset(overlap_df) == run_reference_sql(sample_dir, sql.BENCHMARK_HITS)


def test_conversation_digests_match_reference_sql(spark, sample_dir):
    digests_df = queries.conversation_digests(
        queries.table(spark, sample_dir, "conversations")
    )
    assert to_multiset(digests_df.drop("formatted_chars")) == run_reference_sql(
        sample_dir, sql.CONVERSATION_DIGESTS
    )


def test_bpe_round_trips_match_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BPE_FILE))
    expected = Counter()
    for doc_id, text in texts:
        token_ids, decoded = reference_round_trip(tokenizer, text)
        expected[
            doc_id,
            len(token_ids),
            sha256_hex(" ".join(map(str, token_ids))),
            sha256_hex(decoded),
        ] += 1
    assert to_multiset(queries.bpe_round_trips(spark, sample_dir)) == expected


def test_token_counts_are_between_word_and_byte_counts(spark, sample_dir, texts):
    token_counts = dict(
        queries.unigram_token_counts(spark, sample_dir)
        .drop("log_probability")
        .collect()
    )
    for doc_id, text in texts:
        assert len(text.split()) <= token_counts[doc_id] <= len(text.encode()) + 1


@pytest.mark.parametrize(
    "query, label, threshold",
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_held_out_accuracy(spark, sample_dir, texts, query, label, threshold):
    rows = query(spark, sample_dir).collect()
    ground_truth = read_stored_rows(sample_dir, "labels", "doc_id", label)
    assert sorted(row.doc_id for row in rows) == sorted(doc_id for doc_id, _ in texts)
    for row in rows:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    predictions = {row.doc_id: row.predicted for row in rows if row.held_out}
    is_correct = [
        predictions[doc_id] == true_label
        for doc_id, true_label in ground_truth
        if doc_id in predictions
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
    assert predictions.keys().isdisjoint(
        row.doc_id for row in queries.training_labels(spark, sample_dir).collect()
    )
