"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The network is trained on a bounded sample, with text as its only input. Spark scores documents
without a shuffle and calibrates the thresholds on all labelled documents outside that sample.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
)

from shopsignal.llm.batches import broadcast_model, map_texts
from shopsignal.llm.examples import (
    SampleLimits,
    create_id_table,
    average_labels_per_document,
    sample_examples,
)
from shopsignal.llm.steps import materialize_to_storage
from shopsignal.llm.text_cnn import TextCnn, train

DEFAULT_THRESHOLD = 0.5
# Hold out one in N labelled documents from training so that some remain for calibration.
RESERVED_ONE_IN = 10
THRESHOLD_STEPS = 100
# Minimum calibration documents per class for a language to get its own threshold.
MIN_EXAMPLES_PER_CLASS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and the ids of its training documents."""

    network: TextCnn
    fitted_ids: list


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train a model on a bounded, class-balanced sample of the documents labelled 0 or 1.

    Null labels and labels without a matching document are ignored; conflicting labels are averaged.
    With no training examples, the model predicts 0.5 for every text.
    """
    is_holdout = pmod(F.hash("doc_id"), lit(RESERVED_ONE_IN)) == 0
    train_labels = average_labels_per_document(labels, label_col).filter(~is_holdout)
    examples = sample_examples(docs, train_labels, limits, balanced=True)
    return ToxicityModel(
        train(examples.texts, examples.labels), examples.ids.to_pylist()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` between 0 and 1, replacing any existing column of that name.

    The score depends only on the full text. Null and blank texts get the same score as a text made
    up of words not seen in training.
    """
    broadcast_network = broadcast_model(docs.sparkSession, model.network)

    def score_batch(texts: pa.Array) -> dict:
        return {"score": broadcast_network.value.probabilities(texts).round(6)}

    return docs.withColumn(
        "score", map_texts("text", score_batch, "score: double")["score"]
    )


def flag_toxic(
    docs: DataFrame, labels: DataFrame, model: ToxicityModel, label_col: str = "toxic"
) -> DataFrame:
    """Return `doc_id`, `lang`, `score`, the language's `threshold` and `flagged` per document.

    Null languages and languages with too few labels use the default threshold. Duplicate input
    rows are preserved.
    """
    scores = materialize_to_storage(
        score_toxicity(docs, model).select("doc_id", "lang", "score")
    )
    train_ids = broadcast(create_id_table(docs, model.fitted_ids))
    calibration_labels = average_labels_per_document(labels, label_col).join(
        train_ids, "doc_id", "anti"
    )
    thresholds = materialize_to_storage(
        tune_language_thresholds(scores.join(calibration_labels, "doc_id"))
    )
    return (
        scores.join(thresholds, "lang", "left")
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .select("doc_id", "lang", "score", "threshold")
        .withColumn("flagged", col("score") >= col("threshold"))
    )


def tune_language_thresholds(labelled_scores: DataFrame) -> DataFrame:
    """Return the `threshold` that maximizes F1 per language, given `lang`, `score` and `label`.

    Candidates are multiples of 1 / `THRESHOLD_STEPS`, so each language is pre-aggregated into at
    most `THRESHOLD_STEPS` bins before the shuffle. Ties go to the threshold closest to the default.
    """
    score_bin = least(floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1))
    bin_counts = labelled_scores.groupBy("lang", score_bin.alias("step")).agg(
        F.sum("label").alias("toxic"), count("*").alias("all")
    )
    meets_threshold = col("step") >= col("cut")
    candidates = (
        bin_counts.withColumn(
            "cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum(col("all") - col("toxic")).alias("clean"),
            F.sum(when(meets_threshold, col("toxic")).otherwise(0)).alias("caught"),
            F.sum(when(meets_threshold, col("all")).otherwise(0)).alias("flagged"),
        )
        .filter(least("toxic", "clean") >= MIN_EXAMPLES_PER_CLASS)
        .withColumn("threshold", col("cut") / THRESHOLD_STEPS)
    )
    f1 = 2 * col("caught") / (col("flagged") + col("toxic"))
    distance = F.abs(col("threshold") - DEFAULT_THRESHOLD)
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(f1.desc(), distance, "cut")
    )
    return (
        candidates.withColumn("rank", rank)
        .filter(col("rank") == 1)
        .select("lang", "threshold")
    )
