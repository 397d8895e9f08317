"""Surveillance jobs that detect care disruptions and disease outbreaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodpulse.plans import anomalies, continuity, estimates, hospitals, patients
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.storage import materialize
from floodpulse.workspace import Workspace


def _volumes_by_municipality(workspace: Workspace) -> DataFrame:
    return materialize(workspace.monitoring_figures().select(*anomalies.SCORED_COLUMNS))


def _get_patient_stays(workspace: Workspace) -> DataFrame:
    return patients.build_patient_stays(
        workspace.admissions(), workspace.raw("admission_patients")
    )


def production_zscores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute facility-month z-scores per municipality and flag unusually low production."""
    volumes = _volumes_by_municipality(Workspace(spark, data_dir, settings))
    return anomalies.production_zscores(volumes, settings)


def iterated_low_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find low outliers that campaigns and very large facilities mask in a standard z-score."""
    volumes = _volumes_by_municipality(Workspace(spark, data_dir, settings))
    return anomalies.compute_trimmed_zscores(volumes, settings)


def facility_month_effects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute expected monthly production as facility size times the state-wide month effect."""
    monitoring = Workspace(spark, data_dir, settings).monitoring_figures()
    return anomalies.compute_facility_month_effects(monitoring)


def pressure_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each facility's streaks of high or critical pressure and their length in months."""
    return continuity.find_pressure_streaks(
        Workspace(spark, data_dir, settings).monitoring_figures()
    )


def silent_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find reporting gaps: consecutive months with no data from a previously reporting facility."""
    monitoring = Workspace(spark, data_dir, settings).monitoring_figures()
    return continuity.find_reporting_gaps(monitoring, settings)


def marker_collapses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the months in which a primary-care service fell sharply or stopped in a municipality."""
    workspace = Workspace(spark, data_dir, settings)
    return continuity.marker_collapses(
        workspace.production(), workspace.registered_facilities(), settings
    )


def low_water_follow_up(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count chronic patients with no follow-up during the low-water season, by municipality."""
    production = Workspace(spark, data_dir, settings).raw("production")
    return continuity.count_low_water_care_gaps(production, settings)


def readmissions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count readmissions within 30 days of discharge, by season."""
    return patients.readmissions(
        _get_patient_stays(Workspace(spark, data_dir, settings)), settings
    )


def missed_care_admission_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare later admission risk for chronic patients with and without low-water follow-up."""
    workspace = Workspace(spark, data_dir, settings)
    coverage = patients.get_common_coverage(*workspace.open("admissions", "production"))
    production = workspace.production_with_patients()
    return patients.compute_missed_care_admission_risk(
        production, _get_patient_stays(workspace), coverage, settings
    )


def admissions_after_drops(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test whether a drop in primary care is followed by more admissions of local residents."""
    workspace = Workspace(spark, data_dir, settings)
    return continuity.compare_admissions_after_drops(
        workspace.monitoring_figures(), workspace.admissions(), settings
    )


def bed_day_occupancy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute occupancy from bed-days, since admissions per bed ignores length of stay."""
    workspace = Workspace(spark, data_dir, settings)
    return hospitals.bed_day_occupancy(
        workspace.admissions(), workspace.facilities(named=False)
    )


def watchlist_cases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count weekly cases of all watchlist diseases, not just the most urgent, by home municipality."""
    admissions = Workspace(spark, data_dir, settings).admissions()
    return hospitals.count_weekly_watchlist_cases(admissions, settings)


def waterborne_outbreaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the months whose waterborne admissions far exceed the same month of earlier years."""
    admissions = Workspace(spark, data_dir, settings).admissions()
    return hospitals.detect_waterborne_outbreaks(admissions, settings)


def approx_frequent_diagnoses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each month's most frequent outpatient diagnoses, including non-marker records."""
    return estimates.find_frequent_diagnoses(
        Workspace(spark, data_dir, settings).raw("production")
    )


def preventable_admissions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count admissions and bed-days preventable by timely primary care, by residence and month.

    The conditions are configured in ``settings.preventable_conditions``.
    """
    admissions = Workspace(spark, data_dir, settings).admissions()
    return patients.count_preventable_admissions(admissions, settings)
