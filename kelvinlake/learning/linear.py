"""Linear models fitted with MLlib and scored with native column expressions."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"


def fit_ridge(examples: DataFrame, features: Sequence[str], target: str) -> Column:
    """Fit a ridge regression and return its prediction column, or 0 if no ``target`` is nonzero.

    The L2 penalty is applied by adding one synthetic example per feature, which keeps the fit
    solvable for constant columns. Inputs must not contain nulls. ``examples`` is read more than
    once, so it should be materialized.
    """
    if examples.filter(F.col(target) != 0).isEmpty():
        return F.lit(0.0)
    ridge = LinearRegression(labelCol=target, fitIntercept=False, solver="normal")
    penalty_df = examples.sparkSession.range(len(features), numPartitions=1).select(
        *(
            (F.col("id") == i).cast("double").alias(name)
            for i, name in enumerate(features)
        ),
        F.lit(0.0).alias(target),
    )
    train_df = _with_feature_vector(
        examples.select(*features, target).unionByName(penalty_df), features
    )
    return _weighted_sum(ridge.fit(train_df), features)


def fit_monotonic_logistic(
    examples: DataFrame, features: Sequence[str], label: str, weight: Column
) -> Column:
    """Fit a logistic model with non-negative coefficients and return P(``label``) as a column."""
    logistic = LogisticRegression(
        weightCol="weight",
        regParam=0.02,
        standardization=False,
        tol=1e-4,
        lowerBoundsOnCoefficients=DenseMatrix(1, len(features), [0.0] * len(features)),
    )
    train_df = _with_feature_vector(examples, features).select(
        "features", F.col(label).cast("double").alias("label"), weight.alias("weight")
    )
    return 1 / (1 + F.exp(-_weighted_sum(logistic.fit(train_df), features)))


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str
) -> dict[str, float]:
    """Fit a logistic model for a boolean ``label``; return weights by feature and ``INTERCEPT``.

    If either class is missing, fall back to an intercept-only model of the smoothed base rate.
    ``examples`` is read more than once, so it should be materialized.
    """
    n_positive, n_negative = examples.agg(
        F.count_if(label), F.count_if(~F.col(label))
    ).first()
    if not n_positive or not n_negative:
        return {INTERCEPT: math.log((n_positive + 1) / (n_negative + 1))}
    train_df = _with_feature_vector(examples, features).withColumn(
        "label", F.col(label).cast("double")
    )
    model = LogisticRegression(regParam=1e-3, standardization=False, tol=1e-4).fit(
        train_df
    )
    return {
        INTERCEPT: model.intercept,
        **dict(zip(features, map(float, model.coefficients))),
    }


def probability(weights: Mapping[str, float]) -> Column:
    """Return the predicted probability column for weights from ``fit_logistic``."""
    terms = (
        F.col(name) * weight for name, weight in weights.items() if name != INTERCEPT
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(weights[INTERCEPT]))))


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*features)))


def _weighted_sum(model, features: Sequence[str]) -> Column:
    """Build the linear predictor, rounding weights to 8 decimals to drop summation-order noise."""
    terms = (
        F.col(name) * round(float(w), 8)
        for name, w in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(round(model.intercept, 8)))
