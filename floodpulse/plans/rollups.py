"""Aggregate facts by facility and month.

Facts are first converted to additive measures, so a rollup gives the same result for row-level and
pre-aggregated input. This lets stored tables incorporate late-arriving records incrementally,
without rereading earlier records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from floodpulse import labels
from floodpulse.functions import rules
from floodpulse.functions.aggregates import (
    weighted_mode,
    weighted_mode_from_columns,
    sum_where,
)
from floodpulse.functions.dates import month_of_date
from floodpulse.functions.text import number_or_zero
from floodpulse.operators.counting import rank_by_count
from floodpulse.operators.shaping import drop_null_rows
from floodpulse.reporting import ObservedMetrics
from floodpulse.settings import DEFAULTS, Settings

FACILITY_MONTH_KEY = ("cnes", "competencia")


def with_admission_measures(admissions: DataFrame) -> DataFrame:
    """Add the month of admission and the measures ``records``, ``numbered`` and ``stay_days``."""
    return admissions.withColumns(
        {
            "competencia": month_of_date("dt_inter"),
            "records": lit(1),
            "numbered": isnotnull("n_aih").cast("int"),
            "stay_days": col("tempo_permanencia"),
        }
    )


def with_production_measures(production: DataFrame) -> DataFrame:
    """Add the measures ``records`` and ``quantity``."""
    return production.withColumns(
        {"records": lit(1), "quantity": number_or_zero("qt_aprov")}
    )


def aggregate_monthly_markers(production: DataFrame) -> DataFrame:
    """Sum the production measures per facility, month and marker procedure."""
    sums = (F.sum(name).alias(name) for name in ("records", "quantity"))
    return (
        with_production_measures(drop_null_rows(production, FACILITY_MONTH_KEY))
        .groupBy(*FACILITY_MONTH_KEY, "proc_id")
        .agg(*sums)
    )


def aggregate_monthly_admissions(
    measures: DataFrame,
    settings: Settings = DEFAULTS,
    key: Sequence[str] = FACILITY_MONTH_KEY,
) -> DataFrame:
    """Aggregate enriched admission measures into counts, mean stay, top diagnoses and weak signal.

    Rows are pre-aggregated by diagnosis description. This mitigates skew from high-volume hospitals
    and limits each facility-month to one row per description.
    """
    is_waterborne = rules.is_waterborne("diag_princ", settings.waterborne_prefix)
    watchlist_index = rules.watchlist_index(
        settings.watchlist_column, settings.watchlist
    )
    by_description = (
        drop_null_rows(measures, ["cnes"])
        .groupBy(*key, "desc_diag")
        .agg(
            *(F.sum(name).alias(name) for name in ("records", "numbered", "stay_days")),
            sum_where(is_waterborne, "records").alias("waterborne"),
            F.min(watchlist_index).alias("watched"),
        )
        .withColumn("place", rank_by_count(key, "desc_diag", "records"))
    )
    top_diag, second_diag = (
        F.min(when(col("place") == n, col("desc_diag"))) for n in (1, 2)
    )
    top_waterborne = coalesce(
        weighted_mode("desc_diag", "waterborne"), lit(labels.NO_DISEASE)
    )
    priority_disease = rules.watchlist_disease(F.min("watched"), settings.watchlist)
    return by_description.groupBy(*key).agg(
        rules.season_of_month("competencia", settings.low_water_months).alias(
            "estacao_amazonica"
        ),
        F.sum("numbered").alias("total_internacoes"),
        F.sum("waterborne").alias("internacoes_hidricas"),
        (F.sum("stay_days") / F.sum("records")).alias("permanencia_media"),
        top_diag.alias("diagnostico_predominante"),
        top_waterborne.alias("doenca_hidrica_predominante"),
        rules.format_weak_signal(priority_disease, second_diag).alias("sinais_fracos"),
    )


def _markers_by_name(
    procedures: DataFrame | None, markers: Sequence[str]
) -> dict[str, list[str]]:
    if procedures is None:
        return {labels.UNKNOWN_PROCEDURE: list(markers)}
    matched = procedures.where(
        col("proc_id").isin(*markers) & isnotnull("no_procedimento")
    )
    codes_by_name: dict[str, list[str]] = {}
    for code, name in sorted(matched.select("proc_id", "no_procedimento").collect()):
        codes_by_name.setdefault(name, []).append(code)
    return codes_by_name


def monthly_production(
    measures: DataFrame,
    procedures: DataFrame | None,
    settings: Settings = DEFAULTS,
    counters: ObservedMetrics | None = None,
) -> DataFrame:
    """Aggregate production measures into the total quantity and the most frequent procedure.

    Each marker has at most one name, so each name is counted with a conditional sum. The largest
    table then needs only one shuffle, with one narrow row per facility-month and task.
    """
    records_by_name = {
        name: sum_where(col("proc_id").isin(codes), "records")
        for name, codes in _markers_by_name(procedures, settings.markers).items()
    }
    top_procedure = coalesce(
        weighted_mode_from_columns(records_by_name), lit(labels.NOT_AVAILABLE)
    )
    # Drop records with a null facility or month after aggregating. An earlier filter would be
    # pushed down below the cleaning projection, so every ID and period would be cleaned twice.
    rollup = measures.groupBy(*FACILITY_MONTH_KEY).agg(
        rules.season_of_month("competencia", settings.low_water_months).alias(
            "estacao_amazonica"
        ),
        F.sum("quantity").alias("total_producao_ap"),
        top_procedure.alias("procedimento_ap_predominante"),
        sum_where(isnull("cnes") | isnull("competencia"), "records").alias("unplaced"),
    )
    if counters:
        dropped_count = coalesce(F.sum("unplaced"), lit(0))
        rollup = counters.watch(rollup, records_without_month_or_facility=dropped_count)
    return rollup.where(col("unplaced") == 0).drop("unplaced")
