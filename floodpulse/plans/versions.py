"""Facility dimension history (SCD Type 2) and point-in-time pressure classification."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull

from floodpulse.functions.dates import month_start
from floodpulse.operators.intervals import join_point_in_time, build_validity_intervals
from floodpulse.operators.shaping import drop_null_rows
from floodpulse.plans import dimensions, monitoring
from floodpulse.plans.rollups import FACILITY_MONTH_KEY
from floodpulse.reporting import ObservedMetrics
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.sources.extracts import Snapshots

# Round bed totals so that floating-point differences from summation order do not count as changes.
_DECIMALS = 6


def facility_versions(
    snapshots: Snapshots,
    facility_names: DataFrame | None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build one row per facility for each run of consecutive complete snapshots with no change."""
    registered = dimensions.registered_facilities(
        snapshots.registry, settings, "snapshot"
    )
    facilities = dimensions.build_facility_dimension(
        registered, facility_names, snapshots.beds, "snapshot"
    )
    bed_columns = ("qt_exist", "qt_sus", "capacidade_real_sus")
    normalized = facilities.withColumns(
        {
            "snapshot": month_start("snapshot"),
            **{name: F.round(name, _DECIMALS) for name in bed_columns},
        }
    )
    snapshot_dates = [
        date.fromisoformat(f"{month}-01") for month in snapshots.complete_months
    ]
    return build_validity_intervals(normalized, "cnes", "snapshot", snapshot_dates)


def historical_pressure(
    facility_months: DataFrame,
    versions: DataFrame,
    current_monitoring: DataFrame,
    settings: Settings = DEFAULTS,
    metrics: ObservedMetrics | None = None,
) -> DataFrame:
    """Classify aligned facility-months using the facility version valid at the start of the month.

    Rows without a valid version are dropped. ``current_monitoring`` is the monitoring table built
    from the current registry; its pressure class is added as ``status_today`` for comparison.
    """
    versioned = join_point_in_time(
        facility_months, versions, "cnes", month_start("competencia")
    )
    if metrics:
        versioned = metrics.watch(
            versioned, without_a_version=count_if(isnull("valid_from"))
        )
    classified = monitoring.with_pressure(
        drop_null_rows(versioned, ["valid_from"]), settings
    )
    current_status = current_monitoring.select(
        *FACILITY_MONTH_KEY, col("status_pressao").alias("status_today")
    )
    return classified.join(current_status, list(FACILITY_MONTH_KEY), "left").select(
        *FACILITY_MONTH_KEY,
        "valid_from",
        "codufmun",
        "is_ubs_fluvial",
        "capacidade_real_sus",
        "total_internacoes",
        "total_producao_ap",
        "taxa_ocupacao_estimada",
        "status_pressao",
        "status_today",
        (col("status_pressao") != col("status_today")).alias("is_reclassified"),
    )
