"""Seasonality of primary care production and disease across the flood and low-water seasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    expm1,
    log1p,
    try_divide,
    when,
)

from floodpulse import labels
from floodpulse.functions import rules
from floodpulse.functions.aggregates import sum_where
from floodpulse.functions.dates import month_band_columns
from floodpulse.functions.text import missing_to_null
from floodpulse.operators import counting, statistics
from floodpulse.operators.bootstrap import bootstrap_mean_intervals
from floodpulse.operators.joins import attach
from floodpulse.operators.shaping import segment
from floodpulse.plans.rollups import FACILITY_MONTH_KEY
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.storage import materialize

SEASON_COLUMN = "estacao_amazonica"
PRODUCTION_COLUMN = "total_producao_ap"
SEGMENT_COLUMNS = (SEASON_COLUMN, "is_ubs_fluvial")

_STATISTIC_NAMES = {
    "count": "facility_months",
    "mean": "mean_production",
    "sd": "sd_production",
}


def _is_in_season(season: str) -> Column:
    return col(SEASON_COLUMN) == season


def monitoring_frequencies(monitoring: DataFrame) -> DataFrame:
    """Count facility-months by season, by pressure class and by weak signal."""
    counts = counting.count_values(
        monitoring, [SEASON_COLUMN, "status_pressao", "sinais_fracos"]
    )
    return counts.withColumnsRenamed(_STATISTIC_NAMES)


def production_box_stats(monitoring: DataFrame) -> DataFrame:
    """Compute exact box-plot statistics of monthly facility production by season."""
    return statistics.box_stats(
        monitoring, SEASON_COLUMN, PRODUCTION_COLUMN
    ).withColumnsRenamed(_STATISTIC_NAMES)


def production_outliers(monitoring: DataFrame) -> DataFrame:
    """Return the facility-months outside their season's box-plot fences, with the fence crossed."""
    facility_months = materialize(
        monitoring.select(*FACILITY_MONTH_KEY, SEASON_COLUMN, PRODUCTION_COLUMN)
    )
    fences = statistics.box_fences(
        facility_months.groupBy(SEASON_COLUMN, PRODUCTION_COLUMN).count(),
        SEASON_COLUMN,
        PRODUCTION_COLUMN,
    )
    is_high = col(PRODUCTION_COLUMN) > col("high_fence")
    is_low = col(PRODUCTION_COLUMN) < col("low_fence")
    outliers = attach(facility_months, fences, [SEASON_COLUMN]).where(is_high | is_low)
    return outliers.select(
        *facility_months.columns,
        is_high.alias("is_high"),
        when(is_high, col("high_fence")).otherwise(col("low_fence")).alias("fence"),
    )


def production_series(monitoring: DataFrame) -> DataFrame:
    """Sum statewide production by month and add band columns for shading seasons in charts."""
    totals = monitoring.groupBy("competencia", SEASON_COLUMN).agg(
        F.sum(PRODUCTION_COLUMN).alias(PRODUCTION_COLUMN)
    )
    return totals.withColumns(month_band_columns("competencia"))


def segment_means(monitoring: DataFrame) -> DataFrame:
    """Compute mean production by season and unit type, with a normal-approximation 95% CI."""
    means = statistics.mean_intervals(monitoring, SEGMENT_COLUMNS, PRODUCTION_COLUMN)
    return means.withColumnsRenamed(_STATISTIC_NAMES)


def bootstrap_segment_intervals(monitoring: DataFrame) -> DataFrame:
    """Compute mean production by season and unit type, with a bootstrap 95% CI."""
    means = bootstrap_mean_intervals(monitoring, SEGMENT_COLUMNS, PRODUCTION_COLUMN)
    return means.withColumnsRenamed(_STATISTIC_NAMES)


def _with_drop_percent(means: DataFrame) -> DataFrame:
    return means.withColumn(
        "drop_percent", rules.drop_percent("flood_mean", "low_water_mean")
    )


def river_seasonal_drop(monitoring: DataFrame) -> DataFrame:
    """Compute river units' mean production by season and the flood to low-water percentage drop."""
    means = segment(monitoring, is_ubs_fluvial=True).agg(
        avg(when(_is_in_season(labels.FLOOD), col(PRODUCTION_COLUMN))).alias(
            "flood_mean"
        ),
        avg(when(_is_in_season(labels.LOW_WATER), col(PRODUCTION_COLUMN))).alias(
            "low_water_mean"
        ),
    )
    return _with_drop_percent(means)


def low_water_leaders(monitoring: DataFrame) -> DataFrame:
    """Return the 5 waterborne diseases and 10 procedures most often predominant at low water."""
    placeholders = (labels.NO_DISEASE, labels.NOT_AVAILABLE)
    predominant_values = segment(monitoring, estacao_amazonica=labels.LOW_WATER).select(
        missing_to_null("doenca_hidrica_predominante", placeholders).alias(
            "waterborne_disease"
        ),
        missing_to_null("procedimento_ap_predominante", placeholders).alias(
            "procedure"
        ),
    )
    ranked = counting.top_values(
        predominant_values, {"waterborne_disease": 5, "procedure": 10}
    )
    return ranked.select("column_name", "place", "label", "count").toDF(
        "list_name", "place", "label", "facility_months"
    )


def marker_seasonality(monthly_markers: DataFrame, monitoring: DataFrame) -> DataFrame:
    """Compute each marker's mean quantity per facility-month by season and unit type.

    Means are over all facility-months of the unit type, so months without the service count as 0.
    """
    facility_months = materialize(
        monitoring.select(*FACILITY_MONTH_KEY, *SEGMENT_COLUMNS)
    )
    totals = (
        monthly_markers.join(facility_months, list(FACILITY_MONTH_KEY))
        .groupBy("proc_id", "is_ubs_fluvial")
        .agg(
            sum_where(_is_in_season(labels.FLOOD), "quantity").alias("flood_total"),
            sum_where(_is_in_season(labels.LOW_WATER), "quantity").alias(
                "low_water_total"
            ),
        )
    )
    month_counts = facility_months.groupBy("is_ubs_fluvial").agg(
        count_if(_is_in_season(labels.FLOOD)).alias("flood_months"),
        count_if(_is_in_season(labels.LOW_WATER)).alias("low_water_months"),
    )
    # Safe to broadcast: there is one row for river units and one for land units.
    means = totals.join(broadcast(month_counts), "is_ubs_fluvial").select(
        "proc_id",
        "is_ubs_fluvial",
        try_divide("flood_total", "flood_months").alias("flood_mean"),
        try_divide("low_water_total", "low_water_months").alias("low_water_mean"),
    )
    return _with_drop_percent(means)


def waterborne_seasonality(
    admissions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the waterborne share of admissions between seasons, by municipality of residence."""
    is_waterborne = rules.is_waterborne("diag_princ", settings.waterborne_prefix)
    counts = admissions.groupBy("munic_res").agg(
        count_if(_is_in_season(labels.LOW_WATER)).alias("low_water_records"),
        count_if(_is_in_season(labels.LOW_WATER) & is_waterborne).alias(
            "low_water_waterborne"
        ),
        count_if(_is_in_season(labels.FLOOD)).alias("flood_records"),
        count_if(_is_in_season(labels.FLOOD) & is_waterborne).alias("flood_waterborne"),
    )
    ratio = try_divide(
        try_divide("low_water_waterborne", "low_water_records"),
        try_divide("flood_waterborne", "flood_records"),
    )
    return counts.withColumn("share_ratio", ratio)


def season_effect(monitoring: DataFrame) -> DataFrame:
    """Estimate the within-facility effect of low water on log production, by unit type."""
    estimates = statistics.within_unit_effect(
        monitoring.where(col(PRODUCTION_COLUMN) >= 0),
        group="is_ubs_fluvial",
        unit="cnes",
        outcome=log1p(PRODUCTION_COLUMN),
        treated=_is_in_season(labels.LOW_WATER),
    )
    renames = _STATISTIC_NAMES | {"units": "facilities", "effect": "low_water_effect"}
    return estimates.withColumn(
        "change_percent", 100 * expm1("effect")
    ).withColumnsRenamed(renames)
