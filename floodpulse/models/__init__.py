"""Spark MLlib models and an adapter for the LLM that generates advice."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

_SEED = 20


@dataclass(frozen=True)
class FitResult:
    """A fitted model with its predictions and evaluation metrics.

    Attributes:
        model: The fitted model, or ``None`` if there was no training data and a fallback was used.
        rows: The predictions.
        scores: A single row of evaluation metrics for the holdout set.
    """

    model: Model | None
    rows: DataFrame
    scores: DataFrame


def fit_if_possible(estimator: Estimator, train_df: DataFrame) -> Model | None:
    """Fit the estimator, or return ``None`` if the training set is empty."""
    return None if train_df.isEmpty() else estimator.fit(train_df)


def fit_kmeans(df: DataFrame, k: int, **options) -> KMeansModel | None:
    """Fit up to ``k`` clusters on ``features``; return ``None`` with under two distinct points.

    MLlib fails if initialization finds fewer than ``k`` centres, so ``k`` is capped at the number
    of distinct points and ``initSteps`` is set high enough to find them.
    """
    k = df.select("features").distinct().limit(k).count()
    if k < 2:
        return None
    return KMeans(k=k, initSteps=4, seed=_SEED, **options).fit(df)
