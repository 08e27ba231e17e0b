"""Shared utilities for the supervised models: the holdout date, feature encoding and MLlib training.

The models are deliberately linear. They train in a few passes at any scale, don't depend on how rows are
partitioned, and are applied as plain column expressions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import hour_of_day
from footfall.storage.scratch import materialize_and_measure

# The built-in queries train on requests before this date and predict on requests on or after it.
HOLDOUT_DATE = date(2024, 3, 6)


def fit_linear(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    penalty: float = 0.01,
    weight: Column | float = 1.0,
) -> Column:
    """Fit a weighted ridge regression and return its prediction as a column expression over ``features``."""
    examples, label_stats = _prepare_training_data(train_df, features, label, weight)
    if not label_stats["varies"]:
        return F.lit(label_stats["mean"] or 0.0)
    return _linear_predictor(
        LinearRegression(regParam=penalty, solver="normal", weightCol="weight").fit(
            examples
        ),
        features,
    )


def fit_logistic(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    penalty: float = 0.01,
) -> Column:
    """Fit a logistic regression and return its probability as a column expression over ``features``.

    Falls back to a constant 0.5 unless the training data contains both classes.
    """
    examples, label_stats = _prepare_training_data(train_df, features, label)
    if not label_stats["varies"]:
        return F.lit(0.5)
    model = LogisticRegression(regParam=penalty, tol=1e-4).fit(examples)
    return 1 / (1 + F.exp(-_linear_predictor(model, features)))


def one_hot(value: Column, categories: Sequence) -> list[Column]:
    return [value == category for category in categories]


def encode_time_of_day(time_ms: Column | str) -> list[Column]:
    """Encode the time of day as cyclical sine and cosine features, avoiding a discontinuity at midnight."""
    angle = F.radians(hour_of_day(time_ms) * 15)
    return [F.sin(angle), F.cos(angle)]


def from_log_scale(prediction: Column) -> Column:
    """Invert ``log1p``, clipping the prediction so that the result is finite and non-negative."""
    return F.expm1(F.least(F.greatest(prediction, F.lit(0.0)), F.lit(700.0)))


def _to_double(feature: Column) -> Column:
    return F.coalesce(feature.cast("double"), F.lit(0.0))


def _prepare_training_data(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | float = 1.0,
) -> tuple[DataFrame, dict]:
    examples = train_df.select(
        F.array(*map(_to_double, features)), label.cast("double"), F.lit(weight)
    )
    materialized, label_stats = materialize_and_measure(
        examples.toDF("features", "label", "weight"),
        mean=F.avg("label"),
        varies=F.min("label") < F.max("label"),
    )
    return (
        materialized.withColumn("features", array_to_vector(F.col("features"))),
        label_stats,
    )


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return sum(
        (_to_double(feature) * weight for feature, weight in terms),
        F.lit(model.intercept),
    )
