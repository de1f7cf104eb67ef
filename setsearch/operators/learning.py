"""Small models, fitted on the cluster and applied as plain column expressions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    when,
)

from setsearch.runtime import broadcast_if_small

logger = logging.getLogger(__name__)

_MIN_REG_PARAM = 1e-4
_MAX_ITERATIONS = 1_000


def fit_linear(
    training_df: DataFrame, features: Sequence[Column], label: Column, fallback: Column
) -> Column:
    """Fit a ridge regression and return its prediction. If ``label`` is constant, warn and return ``fallback``."""
    model = _fit(LinearRegression(solver="normal"), training_df, features, label)
    return fallback if model is None else _margin(model, features)


def fit_logistic(
    training_df: DataFrame, features: Sequence[Column], label: Column, fallback: Column
) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is true.

    If ``label`` is constant, warn and return ``fallback``.
    """
    model = _fit(LogisticRegression(tol=1e-5), training_df, features, label)
    return fallback if model is None else 1 / (1 + exp(-_margin(model, features)))


def _fit(estimator, training_df: DataFrame, features: Sequence[Column], label: Column):
    """Fit the estimator, raising if it does not converge. Return None if ``label`` is constant.

    Regularization is equivalent to one extra example per feature, so it weakens as the training set grows.
    """
    label = label.cast("double")
    row_count, min_label, max_label = training_df.agg(
        count("*"), F.min(label), F.max(label)
    ).first()
    if min_label == max_label:
        logger.warning(
            "nothing to learn from %d examples that all have the label %s; using a fallback",
            row_count,
            min_label,
        )
        return None
    feature_vector = array_to_vector(
        array(*[feature.cast("double") for feature in features])
    )
    estimator = estimator.setRegParam(
        _MIN_REG_PARAM + len(features) / row_count
    ).setMaxIter(_MAX_ITERATIONS)
    model = estimator.fit(
        training_df.select(feature_vector.alias("features"), label.alias("label"))
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the fit did not converge in {_MAX_ITERATIONS} iterations"
        )
    return model


def _margin(model, features: Sequence[Column]) -> Column:
    terms = zip(model.coefficients, features, strict=True)
    return sum(
        (float(weight) * feature for weight, feature in terms), lit(model.intercept)
    )


def k_means(
    points: DataFrame,
    by: Sequence[str],
    feature_cols: Sequence[str],
    k: int,
    tolerance: float = 0.03,
) -> DataFrame:
    """Refine each point's initial ``cluster`` (0 to ``k - 1``) with Lloyd's algorithm, for all groups at once.

    Each iteration is one map-side aggregation and never increases the sum of squared distances. Stops once no centroid
    moves by more than ``tolerance`` along any axis. ``points`` is read in every iteration, so materialize it first.
    """
    centroid_names = [
        f"{feature}_{cluster}" for cluster in range(k) for feature in feature_cols
    ]
    means = [
        avg(when(col("cluster") == cluster, col(feature)))
        for cluster in range(k)
        for feature in feature_cols
    ]
    centroid_aggs = [
        mean.alias(name) for mean, name in zip(means, centroid_names, strict=True)
    ]
    max_shift = greatest(
        *[
            F.abs(mean - F.max(name))
            for mean, name in zip(means, centroid_names, strict=True)
        ]
    ).alias("shift")

    def squared_distance(cluster: int) -> Column:
        """Return the squared distance to the cluster's centroid, or null if the cluster is empty."""
        return sum(
            (col(feature) - col(f"{feature}_{cluster}")) ** 2
            for feature in feature_cols
        )

    distances = array(*map(squared_distance, range(k)))
    nearest_cluster = array_position(distances, array_min(distances)) - 1

    def assign_clusters(centroids: DataFrame) -> DataFrame:
        return points.join(centroids, list(by)).withColumn("cluster", nearest_cluster)

    centroids = broadcast_if_small(points.groupBy(*by).agg(*centroid_aggs))
    while True:
        centroids = broadcast_if_small(
            assign_clusters(centroids).groupBy(*by).agg(max_shift, *centroid_aggs)
        )
        if centroids.where(col("shift") > tolerance).isEmpty():
            return assign_clusters(centroids).select(*points.columns)
