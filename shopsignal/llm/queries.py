"""Queries that run each operator on a full table and return a compact per-row report.

Large outputs such as token ids or cleaned texts are reported as SHA-256 digests, which makes
runs cheap to compare. The operators themselves return the full outputs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from shopsignal.llm.bpe import encode_documents
from shopsignal.llm.bpe_model import BpeModel
from shopsignal.llm.chat import Template, format_conversations
from shopsignal.llm.contamination import detect_contamination
from shopsignal.llm.embedding_duplicates import find_embedding_duplicates
from shopsignal.llm.main_text import extract_main_text
from shopsignal.llm.near_duplicates import find_near_duplicates
from shopsignal.llm.quality import MIN_QUALITY_SCORE, fit_quality, score_quality
from shopsignal.llm.repeats import find_repeated_spans
from shopsignal.llm.shingles import SimilarityConfig
from shopsignal.llm.spans import total_length
from shopsignal.llm.token_counts import UnigramModel, count_tokens
from shopsignal.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity, flag_toxic

BPE_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"
HELD_OUT_ONE_IN = 5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training, by hash of `doc_id`."""
    return (crc32(col("doc_id").cast("string")) % HELD_OUT_ONE_IN).eqNullSafe(0)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the documents that are not held out."""
    return table(spark, data_dir, "labels").filter(~held_out())


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a 0.85 similarity threshold."""
    return find_near_duplicates(
        table(spark, data_dir, "documents"), SimilarityConfig(3, 0.85)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches and group within its label, at a 0.93 cosine threshold."""
    return find_embedding_duplicates(table(spark, data_dir, "embeddings"), 0.93)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's repeated spans of at least 200 bytes, and hash the remaining text."""
    return find_repeated_spans(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matched items."""
    contamination = detect_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def conversation_digests(
    turns: DataFrame, template: Template = Template()
) -> DataFrame:
    """Format conversations, then hash the turns and the loss text parsed from the output."""
    formatted = col("formatted")
    parsed = format_conversations(turns, template=template).select(
        "conv_id",
        template.turns(formatted).alias("turns"),
        template.masked_text(formatted, col("loss_spans")).alias("loss"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def bpe_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    model = BpeModel.from_file(tokenizer_file(BPE_FILE, tokenizer_dir))
    token_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return encode_documents(
        table(spark, data_dir, "documents"), model, decoded=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the training labels and score every document."""
    docs = table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality(docs, training_labels(spark, data_dir)))
    return scored.select(*_prediction_columns(MIN_QUALITY_SCORE))


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and log-probability under a unigram subword model."""
    model = UnigramModel.from_sentencepiece(tokenizer_file(PIECE_FILE, tokenizer_dir))
    token_counts = count_tokens(table(spark, data_dir, "documents"), model)
    return token_counts.select("doc_id", "n_tokens", "log_probability")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply the default (0.5) and per-language thresholds."""
    docs = table(spark, data_dir, "documents")
    labels = training_labels(spark, data_dir)
    flagged = flag_toxic(docs, labels, fit_toxicity(docs, labels))
    return flagged.select(
        *_prediction_columns(DEFAULT_THRESHOLD), "threshold", "flagged"
    )


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [col("doc_id"), held_out().alias("held_out"), col("score"), predicted]
