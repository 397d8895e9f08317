"""One-month-ahead predictions per facility: production, abrupt drops and bed pressure.

Features use only a facility's attributes, the calendar and its earlier rows. Models are trained on
the months before ``settings.holdout_from`` and predict the months from then on. Passing a
``model`` from an earlier run skips training.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    expm1,
    greatest,
    lag,
    least,
    lit,
    log1p,
    row_number,
    when,
)

from floodpulse import labels
from floodpulse.functions.dates import month_from_index, month_index
from floodpulse.functions.rules import is_pressured, season_of_month
from floodpulse.models import FitResult, fit_if_possible
from floodpulse.operators.panel import trailing_mean
from floodpulse.operators.shaping import union_extracts
from floodpulse.plans.history import facility_timeline_window, with_drops
from floodpulse.plans.rollups import FACILITY_MONTH_KEY
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.storage import materialize

# Light L2 regularization to stabilize the coefficients of highly correlated features.
_RIDGE = 1e-3

_RECENT_ROWS = 6

# Cap on the log volume, so that exponentiating it does not overflow a double.
_MAX_LOG_VOLUME = 700.0

_ATTRIBUTE_COLUMNS = ("cnes", "is_ubs_fluvial", "capacidade_real_sus")
_OBSERVATION_COLUMNS = (
    "competencia",
    "estacao_amazonica",
    "total_producao_ap",
    "taxa_ocupacao_estimada",
    "status_pressao",
)


@dataclass(frozen=True)
class SavedModels:
    """Models from earlier runs. Any model left as ``None`` is trained from scratch."""

    production_forecast: LinearRegressionModel | None = None
    abrupt_drop: LogisticRegressionModel | None = None
    pressure: LogisticRegressionModel | None = None


def _log_volume(volume: Column | str) -> Column:
    """Convert a volume to the log1p scale used for error metrics, clipping negatives to 0."""
    return log1p(greatest(volume, lit(0.0)))


def _history_window() -> WindowSpec:
    return facility_timeline_window().rowsBetween(Window.unboundedPreceding, -1)


def _history_features(value: Column) -> list[Column]:
    """Return the lagged value and the trailing, overall and same-season means of prior rows."""
    is_low_water = col("estacao_amazonica") == labels.LOW_WATER
    overall_mean = avg(value).over(_history_window())
    low_water_mean = avg(when(is_low_water, value)).over(_history_window())
    flood_mean = avg(when(~is_low_water, value)).over(_history_window())
    return [
        lag(value).over(facility_timeline_window()),
        trailing_mean(value, facility_timeline_window(), _RECENT_ROWS),
        overall_mean,
        coalesce(
            when(is_low_water, low_water_mean).otherwise(flood_mean), overall_mean
        ),
    ]


def _season_and_type_features() -> list[Column]:
    is_low_water = col("estacao_amazonica") == labels.LOW_WATER
    is_river_unit = col("is_ubs_fluvial")
    flags = (is_low_water, is_river_unit, is_low_water & is_river_unit)
    return [flag.cast("double") for flag in flags]


def _split_train_holdout(
    monthly_df: DataFrame,
    features: list[Column],
    settings: Settings,
    **extra_cols: Column,
) -> tuple[DataFrame, DataFrame]:
    """Materialize the rows with prior history and split them into training and holdout sets."""
    features_df = monthly_df.select(
        *FACILITY_MONTH_KEY,
        *(value.alias(name) for name, value in extra_cols.items()),
        array(*features, *_season_and_type_features()).alias("inputs"),
        row_number().over(facility_timeline_window()).alias("row_no"),
    )
    examples_df = materialize(features_df.where(col("row_no") > 1))
    is_holdout = col("competencia") >= settings.holdout_from
    train_df = examples_df.where(~is_holdout).withColumn(
        "features", array_to_vector(col("inputs"))
    )
    return train_df, examples_df.where(is_holdout)


def _linear_score(model: Model) -> Column:
    """Build the linear predictor as a column expression to avoid serializing the model to tasks."""
    terms = (
        col("inputs")[i] * float(weight) for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def _fit_classifier(train_df: DataFrame) -> Model | None:
    estimator = LogisticRegression(
        family="binomial", regParam=_RIDGE, maxIter=50, tol=1e-4
    )
    return fit_if_possible(estimator, train_df)


def _predict_probability(model: Model) -> Column:
    return 1 / (1 + exp(-_linear_score(model)))


def _brier_score(probability_col: str, label_col: str) -> Column:
    return avg(
        F.pow(col(probability_col).cast("double") - col(label_col).cast("double"), 2)
    )


def forecast_production(
    monitoring: DataFrame, settings: Settings = DEFAULTS, model: Model | None = None
) -> FitResult:
    """Forecast production using linear regression on the log scale.

    Reports the mean absolute log error of the forecast and of a previous-value baseline.
    """
    volume = col("total_producao_ap")
    train_df, holdout_df = _split_train_holdout(
        monitoring,
        _history_features(_log_volume(volume)),
        settings,
        actual=volume,
        previous=lag(volume).over(facility_timeline_window()),
        label=_log_volume(volume),
    )
    model = model or fit_if_possible(
        LinearRegression(solver="normal", regParam=_RIDGE), train_df
    )
    log_forecast = _linear_score(model) if model else _log_volume("previous")
    forecast = expm1(least(greatest(log_forecast, lit(0.0)), lit(_MAX_LOG_VOLUME)))
    predictions_df = holdout_df.select(
        *FACILITY_MONTH_KEY, "actual", "previous", forecast.alias("forecast")
    )
    error_exprs = (
        avg(F.abs(_log_volume(name) - _log_volume("actual"))).alias(f"{name}_error")
        for name in ("forecast", "previous")
    )
    return FitResult(model, predictions_df, predictions_df.agg(*error_exprs))


def predict_abrupt_drop(
    monitoring: DataFrame, settings: Settings = DEFAULTS, model: Model | None = None
) -> FitResult:
    """Predict the probability of an abrupt drop using logistic regression.

    Each month's drop cutoff is known in advance, so the features measure how far the facility's
    historical volumes lie above it. The probability is 0 unless mean production exceeds
    ``drop_floor``. Reports the Brier score of the model and of a constant baseline that predicts
    the training set's drop rate.
    """
    thresholds = settings.thresholds
    log_cutoff = _log_volume(col("mean_production") * thresholds.drop_ratio)
    margins = [
        level - log_cutoff
        for level in _history_features(_log_volume("total_producao_ap"))
    ]
    train_df, holdout_df = _split_train_holdout(
        with_drops(monitoring, settings),
        [*margins, log_cutoff],
        settings,
        abrupt_drop=col("abrupt_drop"),
        can_drop=col("mean_production") > thresholds.drop_floor,
        label=col("abrupt_drop").cast("double"),
    )
    model = model or _fit_classifier(train_df.where("can_drop"))
    prob = when(
        col("can_drop"), _predict_probability(model) if model else 0.0
    ).otherwise(0.0)
    predictions_df = holdout_df.select(
        *FACILITY_MONTH_KEY, "abrupt_drop", prob.alias("probability")
    )
    metrics_df = predictions_df.withColumn(
        "constant", train_df.agg(avg("label")).scalar()
    ).agg(
        _brier_score("probability", "abrupt_drop").alias("model_error"),
        _brier_score("constant", "abrupt_drop").alias("constant_error"),
    )
    return FitResult(model, predictions_df, metrics_df)


def predict_pressure(
    monitoring: DataFrame, settings: Settings = DEFAULTS, model: Model | None = None
) -> FitResult:
    """Predict the probability of high or critical pressure for facilities with beds.

    Reports the Brier score of the model and of a previous-status baseline.
    """
    pressured = is_pressured("status_pressao")
    occupancy_features = _history_features(log1p("taxa_ocupacao_estimada"))
    share_pressured = avg(pressured.cast("double")).over(_history_window())
    train_df, holdout_df = _split_train_holdout(
        monitoring.where(col("capacidade_real_sus") > 0),
        [*occupancy_features, share_pressured, log1p("capacidade_real_sus")],
        settings,
        pressured=pressured,
        was_pressured=lag(pressured).over(facility_timeline_window()),
        label=pressured.cast("double"),
    )
    model = model or _fit_classifier(train_df)
    prob = _predict_probability(model) if model else col("was_pressured").cast("double")
    predictions_df = holdout_df.select(
        *FACILITY_MONTH_KEY, "pressured", "was_pressured", prob.alias("probability")
    )
    metrics_df = predictions_df.agg(
        _brier_score("probability", "pressured").alias("model_error"),
        _brier_score("was_pressured", "pressured").alias("previous_status_error"),
    )
    return FitResult(model, predictions_df, metrics_df)


def next_month_outlook(
    monitoring: DataFrame, models: SavedModels, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all three predictions per facility for the month after the latest in ``monitoring``.

    ``pressure_probability`` is null for a facility without beds.
    """
    history_df = materialize(
        monitoring.select(*_ATTRIBUTE_COLUMNS, *_OBSERVATION_COLUMNS)
    )
    next_month = history_df.agg(
        month_from_index(F.max(month_index("competencia")) + 1)
    ).first()[0]
    future_df = (
        history_df.select(*_ATTRIBUTE_COLUMNS)
        .distinct()
        .withColumn("competencia", lit(next_month))
        .withColumn(
            "estacao_amazonica",
            season_of_month("competencia", settings.low_water_months),
        )
    )
    monthly_df = union_extracts([history_df, future_df])
    outlook_settings = replace(settings, holdout_from=next_month)
    forecast_df = forecast_production(
        monthly_df, outlook_settings, models.production_forecast
    ).rows
    drop_df = predict_abrupt_drop(monthly_df, outlook_settings, models.abrupt_drop).rows
    pressure_df = predict_pressure(monthly_df, outlook_settings, models.pressure).rows
    return (
        forecast_df.drop("actual")
        .join(drop_df.selectExpr("cnes", "probability AS drop_probability"), "cnes")
        .join(
            pressure_df.selectExpr("cnes", "probability AS pressure_probability"),
            "cnes",
            "left",
        )
    )
