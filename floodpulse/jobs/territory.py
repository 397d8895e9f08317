"""Jobs that analyze the geographic distribution of care across municipalities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodpulse.plans import estimates, territory
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.workspace import Workspace


def territory_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up the monitoring table by municipality and month, with subtotals up to state level."""
    return territory.territory_rollup(
        Workspace(spark, data_dir, settings).monitoring_figures()
    )


def patient_flows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show where each municipality's residents are admitted in each season."""
    workspace = Workspace(spark, data_dir, settings)
    return territory.patient_flows(
        workspace.admissions(), workspace.registered_facilities()
    )


def referral_regions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group facilities and municipalities into regions connected by substantial patient flows."""
    return territory.referral_regions(Workspace(spark, data_dir, settings).admissions())


def nearest_referral_facility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each river unit's nearest land facility with public beds, for patient transfers."""
    facilities = Workspace(spark, data_dir, settings).facilities(named=False)
    return territory.nearest_referral_facility(facilities)


def approx_patients_reached(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct primary-care patients per municipality and season."""
    production = Workspace(spark, data_dir, settings).production_with_patients()
    return estimates.estimate_distinct_patients(production)
