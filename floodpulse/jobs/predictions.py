"""Jobs that train a model, save it under ``models/`` and return its predictions."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.ml.util import MLReadable
from pyspark.sql import DataFrame, SparkSession

from floodpulse import storage
from floodpulse.models import FitResult, advice_text, outlook, profiles
from floodpulse.reporting import log, report
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.workspace import Workspace


def _save_and_report(work: Workspace, name: str, fit: FitResult) -> DataFrame:
    if fit.model is None:
        log.warning(
            "%s: nothing to learn from before %s", name, work.settings.holdout_from
        )
    else:
        fit.model.write().overwrite().save(work.path(f"models/{name}"))
    report(name, **fit.scores.first().asDict())
    return fit.rows


def forecast_production(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each facility's primary-care production one month ahead."""
    work = Workspace(spark, data_dir, settings)
    fit = outlook.forecast_production(work.monitoring_figures(), settings)
    return _save_and_report(work, "production_forecast", fit)


def predict_abrupt_drop(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict one month ahead which facilities will have an abrupt drop in production."""
    work = Workspace(spark, data_dir, settings)
    fit = outlook.predict_abrupt_drop(work.monitoring_figures(), settings)
    return _save_and_report(work, "abrupt_drop", fit)


def predict_pressure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict a month ahead which facilities with beds will be under high or critical pressure."""
    work = Workspace(spark, data_dir, settings)
    fit = outlook.predict_pressure(work.monitoring_figures(), settings)
    return _save_and_report(work, "pressure", fit)


def next_month_outlook(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each facility's production, abrupt drop and pressure for the next month.

    Loads the models saved by the three training jobs and trains any that are missing.
    """
    work = Workspace(spark, data_dir, settings)

    def load_model(model_cls: type[MLReadable], name: str) -> Model | None:
        path = work.path(f"models/{name}")
        return (
            model_cls.load(path) if storage.is_complete(spark, f"{path}/data") else None
        )

    saved_models = outlook.SavedModels(
        load_model(LinearRegressionModel, "production_forecast"),
        load_model(LogisticRegressionModel, "abrupt_drop"),
        load_model(LogisticRegressionModel, "pressure"),
    )
    return outlook.next_month_outlook(work.monitoring_figures(), saved_models, settings)


def seasonal_profile_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster facilities by seasonal profile to find river-dependent units of any type."""
    work = Workspace(spark, data_dir, settings)
    clustered = profiles.cluster_profiles(work.monitoring_figures())
    work.save(profiles.summarize_clusters(clustered), "models/seasonal_profiles")
    return clustered


def infer_alert_level(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a classifier on the analysis text to infer the alert level of replies missing one."""
    work = Workspace(spark, data_dir, settings)
    fit = advice_text.infer_alert_level(work.replies(), settings)
    return _save_and_report(work, "alert_level", fit)


def recommendation_themes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group recommended actions into themes to show recurring needs by location and season."""
    return advice_text.recommendation_themes(
        Workspace(spark, data_dir, settings).replies()
    )
