"""Detect facility-months with anomalous production for their municipality or facility size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from floodpulse.operators.margins import with_expected
from floodpulse.operators.statistics import (
    is_low_score,
    with_group_zscore,
    with_trimmed_zscore,
)
from floodpulse.plans.rollups import FACILITY_MONTH_KEY
from floodpulse.settings import DEFAULTS, Settings

SCORED_COLUMNS = (*FACILITY_MONTH_KEY, "no_municipio", "total_producao_ap")


def with_production_zscore(
    monitoring: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the per-municipality z-score ``z_prod`` and an ``is_low`` flag. Reads the input twice."""
    scored = with_group_zscore(
        monitoring, "no_municipio", "total_producao_ap", "z_prod"
    )
    return scored.withColumn(
        "is_low", is_low_score("z_prod", settings.thresholds.low_zscore)
    )


def production_zscores(
    monitoring: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return only ``SCORED_COLUMNS``, ``z_prod`` and ``is_low``. Reads the input twice."""
    return with_production_zscore(monitoring.select(*SCORED_COLUMNS), settings)


def compute_trimmed_zscores(
    monitoring: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute z-scores against a municipal baseline that excludes outliers.

    Typical outliers are campaigns and very large facilities. Reads the input multiple times.
    """
    scored = with_trimmed_zscore(
        monitoring.select(*SCORED_COLUMNS),
        "no_municipio",
        "total_producao_ap",
        "z_trimmed",
    )
    is_low = is_low_score("z_trimmed", settings.thresholds.low_zscore)
    return scored.drop("total_producao_ap").withColumn("is_low", is_low)


def compute_facility_month_effects(monitoring: DataFrame) -> DataFrame:
    """Compare positive monthly production with facility size times the state-wide month effect."""
    productive = monitoring.where(col("total_producao_ap") > 0).select(
        *FACILITY_MONTH_KEY, "total_producao_ap"
    )
    fitted = with_expected(productive, *FACILITY_MONTH_KEY, "total_producao_ap")
    return fitted.withColumn("ratio", try_divide("total_producao_ap", "expected"))
