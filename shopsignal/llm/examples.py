"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, isnotnull, octet_length, xxhash64

from shopsignal.llm.steps import materialize_to_storage, text_or_empty


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size of a training sample."""

    rows: int = 4096
    text_bytes: int = 32 << 20


@dataclass(frozen=True)
class TrainingExamples:
    """Untruncated texts with their ids and their labels between 0 and 1."""

    ids: pa.Array
    texts: pa.Array
    labels: np.ndarray


def average_labels_per_document(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the mean binary label per `doc_id` as `label`, ignoring values other than 0 and 1."""
    value = col(label_col).cast("double")
    valid_labels = labels.filter(isnotnull("doc_id") & value.isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(avg(value).alias("label"))


def sample_examples(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, balanced: bool = False
) -> TrainingExamples:
    """Sample labelled documents in ascending order of id hash, subject to `limits`.

    `labels` comes from `average_labels_per_document`. With `balanced`, sampling alternates between
    the two classes. If an id has multiple texts, the lexicographically greatest is used.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    doc_sizes = texts.groupBy("doc_id").agg(F.max(octet_length("text")).alias("bytes"))
    labelled = materialize_to_storage(doc_sizes.join(labels, "doc_id"))
    is_positive = col("label") >= 0.5
    strata = (
        [labelled.filter(is_positive), labelled.filter(~is_positive)]
        if balanced
        else [labelled]
    )
    candidates = [
        df.orderBy(xxhash64("doc_id"), "doc_id").take(limits.rows) for df in strata
    ]

    sampled_labels = {}
    remaining_bytes = limits.text_bytes
    for row in (row for group in zip_longest(*candidates) for row in group if row):
        if len(sampled_labels) < limits.rows and row["bytes"] <= remaining_bytes:
            sampled_labels[row["doc_id"]] = row["label"]
            remaining_bytes -= row["bytes"]

    sampled_ids = create_id_table(docs, list(sampled_labels))
    sample = (
        texts.join(broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text"))
    )
    ids, texts = (
        column.combine_chunks() for column in sample.toArrow().sort_by("doc_id")
    )
    return TrainingExamples(
        ids, texts, np.array([sampled_labels[doc_id] for doc_id in ids.to_pylist()])
    )


def create_id_table(docs: DataFrame, ids: list) -> DataFrame:
    """Create a DataFrame of the given ids with the same `doc_id` type as `docs`."""
    schema = docs.select("doc_id").schema
    return docs.sparkSession.createDataFrame(pa.table({"doc_id": ids}), schema)
