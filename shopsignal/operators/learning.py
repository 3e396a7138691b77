"""Fit linear models on named feature columns."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    lit,
    log,
    zeroifnull,
)

from shopsignal.workspace import cached

Features = Mapping[str, Column]

# Strength of the equal-weights prior, roughly equivalent to this many single-view examples.
BLEND_PENALTY = 10.0


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature, evaluated as native column expressions."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    def predict(self, features: Features) -> Column:
        """Return the weighted sum of the features plus the intercept."""
        terms = (features[name] * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def probability(self, features: Features) -> Column:
        """Return the sigmoid of the linear prediction."""
        return 1 / (1 + exp(-self.predict(features)))


def feature_vector(features: Features) -> Column:
    """Assemble the features into an MLlib `features` vector column."""
    values = [feature.cast("double") for feature in features.values()]
    return array_to_vector(array(*values)).alias("features")


def log_odds(probability: Column) -> Column:
    """Return the log odds of a probability strictly between 0 and 1."""
    return log(probability / (1 - probability))


def fit_logistic(
    df: DataFrame, features: Features, label_col: str, reg_param: float
) -> LinearModel:
    """Fit an L2-regularized logistic regression on a 0/1 label.

    If either class is missing, return an intercept-only model of the smoothed positive rate.
    """
    with cached(
        df.select(feature_vector(features), col(label_col).alias("label"))
    ) as examples:
        smoothed_rate = (count_if(col("label") == 1) + 1) / (count("*") + 2)
        num_classes, base_log_odds = examples.agg(
            count_distinct("label"), log_odds(smoothed_rate)
        ).first()
        if num_classes < 2:
            return LinearModel({}, base_log_odds)
        model = LogisticRegression(regParam=reg_param).fit(examples)
    return LinearModel(
        dict(zip(features, map(float, model.coefficients))), model.intercept
    )


def fit_blend(
    df: DataFrame, estimates: Features, label_col: str, sample_weight: Column
) -> LinearModel:
    """Fit a weighted least-squares blend of several count estimates.

    A ridge penalty shrinks the blend towards the simple mean, so it is defined for any number of
    rows. Spark aggregates the normal equations, which have one row per estimate.
    """
    inputs = list(estimates.values())
    products = [
        [sample_weight * left * right for right in (*inputs, col(label_col))]
        for left in inputs
    ]
    sums = [array(*[zeroifnull(F.sum(product)) for product in row]) for row in products]
    moments = np.array(df.agg(*sums).first(), float)
    num_inputs = len(inputs)
    regularized_gram = moments[:, :num_inputs] + BLEND_PENALTY * np.eye(num_inputs)
    weights = np.linalg.solve(
        regularized_gram, moments[:, num_inputs] + BLEND_PENALTY / num_inputs
    )
    return LinearModel(dict(zip(estimates, weights.tolist())))
