"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage consumes the full output of the previous one. Its result is written to shared storage
as Parquet and read back, so losing an executor recomputes at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from shopsignal.llm.bpe import encode_documents
from shopsignal.llm.bpe_model import BpeModel
from shopsignal.llm.contamination import drop_contaminated
from shopsignal.llm.near_duplicates import drop_near_duplicates
from shopsignal.llm.quality import drop_low_quality, fit_quality
from shopsignal.llm.queries import BPE_FILE, table, tokenizer_file, training_labels
from shopsignal.llm.repeats import remove_repeated_spans
from shopsignal.llm.steps import materialize_to_storage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    return drop_low_quality(docs, fit_quality(docs, training_labels(spark, sf_dir)))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping one row per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte span that occurs more than once, and update `n_chars` if present.

    All rows are kept, even if their text becomes empty.
    """
    deduplicated_df = remove_repeated_spans(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and a SHA-256 digest of the decoded text."""
    encoded_df = encode_documents(
        docs, BpeModel.from_file(tokenizer_file(BPE_FILE)), decoded=True
    )
    return encoded_df.withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "decoded_sha256": sha2("decoded", 256),
        }
    ).drop("decoded")


STAGES = [
    ("quality_filter", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir))
    return docs
