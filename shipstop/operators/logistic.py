"""Logistic regression trained with MLlib and scored with plain column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from shipstop.operators.joins import union_by_name
from shipstop.storage import materialize

INTERCEPT = "intercept"


def fit_logistic(
    examples: DataFrame,
    features: Sequence[str],
    label_col: str,
    reg_param: float = 1e-4,
) -> dict[str, float]:
    """Fit a model for the boolean ``label_col``; return its feature weights and ``INTERCEPT``.

    One all-zero example is added per class, so the weights stay finite even when the input is
    empty or contains only one class.
    """
    observed = examples.select(
        array(*features).cast("array<double>").alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    synthetic = examples.sparkSession.range(2, numPartitions=1).select(
        lit([0.0] * len(features)).alias("features"),
        col("id").cast("double").alias("label"),
    )
    training = materialize(union_by_name([observed, synthetic]))
    estimator = LogisticRegression(regParam=reg_param, tol=1e-5)
    model = estimator.fit(training.withColumn("features", array_to_vector("features")))
    weights = zip([INTERCEPT, *features], [model.intercept, *model.coefficients])
    # Round because the trailing digits vary with task completion order.
    return {name: round(float(weight), 4) for name, weight in weights}


def predict_log_odds(weights: Mapping[str, float]) -> Column:
    """Compute the predicted log-odds from a row's feature columns."""
    terms = (
        col(name) * weight for name, weight in weights.items() if name != INTERCEPT
    )
    return sum(terms, start=lit(weights[INTERCEPT]))


def predict_probability(weights: Mapping[str, float]) -> Column:
    """Compute the predicted probability from a row's feature columns."""
    return 1 / (1 + exp(-predict_log_odds(weights)))
