"""Data quality jobs that audit the inputs for dropped, duplicate and late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodpulse.plans import dictionaries, quality
from floodpulse.plans.monitoring import join_rollups
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.storage import materialize
from floodpulse.workspace import Workspace


def _get_facility_standing(work: Workspace) -> DataFrame:
    registry, names = work.open("facility_registry", "facility_names")
    return quality.classify_facility_status(
        registry, names, work.municipalities(), work.settings
    )


def volume_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile raw fact rows with the monitoring table: rows kept, and rows dropped by reason.

    Rows missing a month, facility or name are quarantined unmodified in ``set_aside/fact_rows``.
    """
    work = Workspace(spark, data_dir, settings)
    admissions, production = work.open("admissions", "production")
    outcomes = quality.classify_row_outcomes(
        admissions, production, materialize(_get_facility_standing(work)), settings
    )
    work.set_aside(quality.filter_repairable_rows(outcomes), "fact_rows")
    return quality.summarize_row_outcomes(outcomes)


def unidentified_facilities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List reporting facilities excluded from the monitoring table, with their dropped volumes."""
    work = Workspace(spark, data_dir, settings)
    rollups = join_rollups(
        work.admission_months(worded=False), work.production_months(worded=False)
    )
    return quality.unidentified_facilities(rollups, _get_facility_standing(work))


def dimension_key_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate keys in the lookup inputs, which could mislabel fact rows."""
    work = Workspace(spark, data_dir, settings)
    dimensions = ("facility_registry", "facility_names", "municipalities")
    return quality.find_duplicate_keys(
        *work.open(*dimensions, "diagnosis_lines", "procedure_lines")
    )


def unmatched_diagnoses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List admission codes with no description in the diagnosis dictionary, so it can be fixed."""
    work = Workspace(spark, data_dir, settings)
    diagnoses = dictionaries.diagnosis_dictionary(work.raw("diagnosis_lines"))
    return quality.unmatched_diagnoses(work.admissions(), diagnoses, settings)


def repeated_admission_numbers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List repeated admission numbers, distinguishing duplicate records from separate bills."""
    return quality.repeated_admission_numbers(
        Workspace(spark, data_dir, settings).admissions()
    )


def reporting_delay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure reporting delay to determine when a month's data is complete enough to use."""
    work = Workspace(spark, data_dir, settings)
    return quality.compute_reporting_delay(work.admissions(), work.production())


def nowcast_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Adjust recent counts for typical reporting delay, so late data does not look like a drop."""
    return quality.nowcast_records(reporting_delay(spark, data_dir, settings))
