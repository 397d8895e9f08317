"""Jobs for slowly changing dimensions: the facility registry and the code dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from floodpulse import workspace
from floodpulse.plans import monitoring, versions
from floodpulse.reporting import ObservedMetrics
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.sources.extracts import Snapshots
from floodpulse.storage import materialize
from floodpulse.streaming.monitoring import MonitoringStore
from floodpulse.workspace import Workspace


def facility_versions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    snapshots: Snapshots | None = None,
) -> DataFrame:
    """Write the SCD Type 2 facility dimension from all landed monthly snapshots.

    Snapshots may land in any order, or be passed as ``snapshots``. A month missing either its
    registry or its bed table is reported and skipped: it neither opens nor closes a version.
    """
    work = Workspace(spark, data_dir, settings)
    metrics = ObservedMetrics()
    snapshots = snapshots or work.snapshots()
    dimension = versions.facility_versions(
        snapshots, work.optional("facility_names"), settings
    )
    observed = metrics.watch(dimension, rows=count("*"), ended=count("valid_to"))
    saved = work.save(observed, workspace.FACILITY_VERSIONS)
    metrics.report(
        "facility versions",
        months_without_beds=sorted(snapshots.registry_months - snapshots.bed_months),
        months_without_registry=sorted(
            snapshots.bed_months - snapshots.registry_months
        ),
    )
    return saved


def historical_pressure(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    dimension: DataFrame | None = None,
) -> DataFrame:
    """Classify facility-month pressure by point-in-time bed count, alongside the current class.

    Facilities that were later deregistered are included. Months in which a facility was not
    registered are dropped and reported. ``dimension`` overrides the landed facility versions.
    """
    work = Workspace(spark, data_dir, settings)
    metrics = ObservedMetrics()
    dimension = dimension or work.facility_versions()
    joined = monitoring.join_rollups(
        work.admission_months(worded=False), work.production_months(worded=False)
    )
    facility_months = materialize(joined.drop(*monitoring.DESCRIPTION_COLUMNS))
    facilities = work.facilities()
    municipalities = work.municipalities()
    current = monitoring.enrich_and_classify(
        facility_months, facilities, municipalities, settings
    )
    table = versions.historical_pressure(
        facility_months, dimension, current, settings, metrics
    )
    observed = metrics.watch(
        table, rows=count("*"), reclassified=count_if("is_reclassified")
    )
    saved = work.save(observed, "final/historical_pressure")
    metrics.report("historical pressure")
    return saved


def dimension_change_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply registry or dictionary updates to the stored monitoring table without reading facts.

    Returns the ``old`` and ``new`` version of each changed row, with its ``cause``: ``registry``,
    ``dictionary`` or ``both``. The store also logs these changes. With ``use_stored``, the job runs
    downstream of ``registry_snapshot_refresh`` and ``dictionary_release_refresh``. If the table
    does not exist yet, it is built from the facts and no changes are reported.
    """
    work = Workspace(spark, data_dir, settings)
    store = MonitoringStore(spark, work.path(workspace.MONITORING_STORE), settings)
    lookups = work.lookups()
    if not store.table.exists():
        store.merge_extracts(work.delivered_extracts(), lookups)
    return store.apply_lookups(lookups)
