"""Data lineage for the monitoring table, and revisions caused by late-arriving extracts.

Everything is derived from pre-aggregated tallies keyed by extract, so no fact records are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from floodpulse.plans.corrections import SOURCE_EXTRACT_KEY
from floodpulse.plans.rollups import FACILITY_MONTH_KEY

_RELEASE_COLUMNS = ("total_internacoes", "total_producao_ap", "status_pressao")


def build_lineage(tallies: DataFrame, monitoring: DataFrame) -> DataFrame:
    """Break down each facility-month's admission and production totals by extract and revision.

    The grouping key is nearly unique per tally. Aggregation runs only after the shuffle that the
    join already requires, so no task has to hold the groups of an entire input split.
    """
    volumes = (
        tallies.repartition(*FACILITY_MONTH_KEY)
        .groupBy(*FACILITY_MONTH_KEY, *SOURCE_EXTRACT_KEY, "revision")
        .agg(
            coalesce(F.sum("numbered"), lit(0)).alias("total_internacoes"),
            coalesce(F.sum("quantity"), lit(0.0)).alias("total_producao_ap"),
        )
    )
    return monitoring.select(*FACILITY_MONTH_KEY, "estacao_amazonica").join(
        volumes.hint("merge"), list(FACILITY_MONTH_KEY)
    )


def compute_delivery_spans(tallies: DataFrame) -> DataFrame:
    """Return the first and last extract month containing records for each facility-month."""
    return tallies.groupBy(*FACILITY_MONTH_KEY).agg(
        F.min("extract_month").alias("first_extract"),
        F.max("extract_month").alias("last_extract"),
    )


def filter_first_release_tallies(tallies: DataFrame, spans: DataFrame) -> DataFrame:
    """Filter tallies to the first extract month of each facility-month in ``spans``."""
    # No tally predates its first extract, so <= is equivalent to ==. An equality would become a
    # third join key and prevent the rollup from reusing the shuffle.
    joined = tallies.join(spans.hint("merge"), list(FACILITY_MONTH_KEY))
    return joined.where(col("extract_month") <= col("first_extract")).select(
        *tallies.columns
    )


def compare_with_first_release(
    spans: DataFrame, first_release: DataFrame, monitoring: DataFrame
) -> DataFrame:
    """Compare initial and current totals and pressure status per facility-month in ``spans``."""
    join_key = [*FACILITY_MONTH_KEY, "estacao_amazonica"]
    initial = first_release.select(
        *join_key, *(col(name).alias(f"first_{name}") for name in _RELEASE_COLUMNS)
    )
    return (
        spans.join(initial.hint("merge"), list(FACILITY_MONTH_KEY))
        .join(monitoring.select(*join_key, *_RELEASE_COLUMNS).hint("merge"), join_key)
        .withColumn(
            "reclassified", col("first_status_pressao") != col("status_pressao")
        )
    )
