"""Helpers for passing features to MLlib and converting fitted weights to SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from typing import Any

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcube.session import run_concurrently


def with_feature_vector(df: DataFrame, array_sql: str) -> DataFrame:
    """Add a `features` column by converting an array expression to an MLlib vector."""
    return df.withColumn("features", array_to_vector(F.expr(array_sql)))


def fit_best_kmeans(
    features_df: DataFrame, num_runs: int = 4, **params: Any
) -> KMeansModel:
    """Return the lowest-cost model of several k-means runs, since one run can reach a poor local optimum."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(seed=seed, maxIter=100, tol=1e-5, **params).fit(features_df)

    models = run_concurrently(
        features_df.sparkSession, *(partial(fit, seed) for seed in range(num_runs))
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def double_array(exprs: Iterable[str]) -> str:
    return f"array({', '.join(f'double({expr})' for expr in exprs)})"


def weighted_sum(
    weights: Iterable[float], exprs: Iterable[str], intercept: float = 0.0
) -> str:
    terms = [
        f"{float(weight)!r}D * {expr}"
        for weight, expr in zip(weights, exprs, strict=True)
    ]
    return f"({' + '.join([f'{float(intercept)!r}D', *terms])})"


def logistic(log_odds: str) -> str:
    return f"1 / (1 + exp(-{log_odds}))"


def clip_sql(expr: str, limit: float) -> str:
    return f"least(greatest({expr}, {-limit}), {limit})"
