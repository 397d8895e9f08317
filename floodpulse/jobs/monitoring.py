"""Jobs that build, update and export the facility-by-month monitoring table."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from floodpulse import labels, schemas, storage, workspace
from floodpulse.errors import InputError
from floodpulse.functions.text import state_code
from floodpulse.operators.joins import attach
from floodpulse.operators.shaping import segment
from floodpulse.plans import dimensions, facts, monitoring, rollups
from floodpulse.plans.rollups import FACILITY_MONTH_KEY
from floodpulse.reporting import ObservedMetrics
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.sources.delimited import read_typed_csv, write_csv
from floodpulse.workspace import Workspace


def monthly_admissions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate admissions by facility and month: counts, mean length of stay and top diagnoses."""
    return Workspace(spark, data_dir, settings).admission_months().drop("sinais_fracos")


def weak_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag a watchlist disease per facility-month, falling back to the second-ranked diagnosis."""
    return (
        Workspace(spark, data_dir, settings)
        .admission_months()
        .select(*FACILITY_MONTH_KEY, "sinais_fracos")
    )


def monthly_production(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write primary-care production by facility and month: total and top procedure."""
    work = Workspace(spark, data_dir, settings)
    metrics = ObservedMetrics()
    saved = work.save(
        work.production_months(counters=metrics), "final/monthly_production"
    )
    metrics.report("monthly production")
    return saved


def build_monitoring(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the monitoring table: volumes, top diagnoses, weak signals and pressure class."""
    work = Workspace(spark, data_dir, settings)
    metrics = ObservedMetrics()
    pressure_counts = {
        status: count_if(col("status_pressao") == status)
        for status in (labels.CRITICAL, labels.HIGH, labels.NORMAL, labels.UNDETERMINED)
    }
    table = work.derive_monitoring(counters=metrics)
    observed = metrics.watch(table, rows=count("*"), **pressure_counts)
    saved = work.save(observed, workspace.MONITORING)
    metrics.report("monitoring")
    return saved


def all_states_monitoring(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    states: Sequence[str] = (),
) -> DataFrame:
    """Write the monitoring table for all states in one pass over the facts, partitioned by state.

    If ``states`` lists two-digit codes, only those partitions are computed and overwritten, even
    when a state no longer has any rows.
    """
    if not all(re.fullmatch("[0-9]{2}", state) for state in states):
        raise InputError(f"states are named by two digits, not as in {list(states)}")
    work = Workspace(spark, data_dir, settings)
    admissions, registry, facility_names, beds = work.open(
        "admissions", "facility_registry", "facility_names", "beds"
    )
    all_state_admissions = facts.build_admission_fact(
        admissions, work.diagnoses(), replace(settings, state_prefix="")
    ).withColumn("coduf", state_code("munic_res"))
    admission_facts = rollups.with_admission_measures(all_state_admissions)
    production_facts = rollups.with_production_measures(work.production())
    facilities = dimensions.registered_facilities_by_state(registry, settings)
    if states:
        in_states = col("coduf").isin(*states)
        admission_facts = admission_facts.where(in_states)
        facilities = facilities.where(in_states)
        production_facts = attach(
            production_facts, facilities.select("cnes"), ["cnes"], "semi"
        )
    table = monitoring.monitoring_by_state(
        rollups.aggregate_monthly_admissions(
            admission_facts, settings, ["coduf", *FACILITY_MONTH_KEY]
        ),
        work.production_months(measures=production_facts),
        dimensions.build_facility_dimension(facilities, facility_names, beds),
        work.municipalities(),
        settings,
    )
    path = work.path("final/monitoring_by_state")
    if not states:
        return storage.save_table(table, path, ["coduf"])
    materialized = storage.materialize(table)
    for state in states:
        storage.write_table(
            segment(materialized, coduf=state).drop("coduf"), f"{path}/coduf={state}"
        )
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def monitoring_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the latest monthly extracts, including late-arriving rows, into the monitoring table.

    Older extracts missing from the store are backfilled first, so ``change`` reflects only the
    latest extracts: ``inserted``, ``revised`` or ``untouched``. A redelivered extract is a no-op
    if its rows are identical, and otherwise replaces the previous version. Only files that are
    new or modified since the last merge are read.
    """
    store, _ = Workspace(spark, data_dir, settings).merge_deliveries()
    return store.table.read_with_changes()


def monitoring_csv_reload(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the monitoring table as CSV and read it back, parsing placeholders as null."""
    work = Workspace(spark, data_dir, settings)
    export_path = work.path("final/monitoring_csv")
    write_csv(work.monitoring(), export_path)
    return read_typed_csv(spark, export_path, schemas.MONITORING)
