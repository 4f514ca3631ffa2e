"""What the models share: scaling features, fitting a classifier and judging it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    lit,
    stddev_pop,
    struct,
)

# Distributed sums differ in their last bits from run to run; scores keep only stable digits.
SCORE_DIGITS = 6


def standardize_features(rows: DataFrame, features: Sequence[Column]) -> list[Column]:
    """The features with mean 0 and variance 1 over the rows; a constant one becomes 0."""
    moments = [
        struct(F.round(avg(feature), 9), F.round(stddev_pop(feature), 9))
        for feature in features
    ]
    return [
        (feature - mean) / deviation if deviation else lit(0.0)
        for feature, (mean, deviation) in zip(
            features, rows.agg(*moments).first(), strict=True
        )
    ]


def fit_logistic_scorer(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    penalty: float = 1e-3,
) -> Column:
    """Fit a logistic regression and return its probability as an expression over `features`.

    Scoring is then plain generated code. Without examples of both outcomes there is nothing to
    learn, and the expression is the smoothed share of positive examples.
    """
    training = examples.select(
        array_to_vector(array([f.cast("double") for f in features])).alias("features"),
        label.cast("double").alias("label"),
    )
    size, positives = training.agg(count("*"), count_if(col("label") == 1)).first()
    if positives in (0, size):
        return lit((positives + 1) / (size + 2))
    # A few examples get a stronger penalty, as under a fixed prior on the weights.
    model = LogisticRegression(
        regParam=max(penalty, 1 / size), maxIter=40, tol=1e-5
    ).fit(training)
    terms = [
        feature * float(w)
        for feature, w in zip(features, model.coefficients, strict=True)
    ]
    return F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), SCORE_DIGITS)


def area_under_roc(rows: DataFrame, score: str, label: str) -> float | None:
    """How well a score ranks the rows with label 1 above the others; None if either are missing."""
    judged = rows.select(col(score).cast("double"), col(label).cast("double"))
    if judged.select(label).distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label
    ).evaluate(judged)
