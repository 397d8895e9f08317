"""The monitoring table: one row per facility and month in which it provided any care.

Facts are aggregated before joining, so a facility has one row per month regardless of its volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)

from floodpulse import labels
from floodpulse.functions import rules
from floodpulse.functions.dates import month_start
from floodpulse.operators.intervals import join_point_in_time
from floodpulse.operators.shaping import drop_null_rows, require_columns, union_extracts
from floodpulse.plans.dimensions import FACILITY_COLUMNS, attach_municipality
from floodpulse.plans.rollups import FACILITY_MONTH_KEY
from floodpulse.reporting import ObservedMetrics
from floodpulse.schemas import MONITORING
from floodpulse.settings import DEFAULTS, Settings

# Fill values for a facility-month that is missing from one of the two rollups.
_MISSING_ROLLUP_DEFAULTS = {
    "total_internacoes": 0,
    "internacoes_hidricas": 0,
    "diagnostico_predominante": labels.NOT_AVAILABLE,
    "doenca_hidrica_predominante": labels.NO_DISEASE,
    "sinais_fracos": labels.STABLE_SIGNAL,
    "total_producao_ap": 0.0,
    "procedimento_ap_predominante": labels.NOT_AVAILABLE,
}

# Columns that depend on the code dictionaries. They are also the most expensive to compute.
DESCRIPTION_COLUMNS = (
    "diagnostico_predominante",
    "doenca_hidrica_predominante",
    "sinais_fracos",
    "procedimento_ap_predominante",
)


@dataclass(frozen=True)
class Lookups:
    """Dimension tables and code dictionaries used to enrich the facts."""

    facilities: DataFrame
    municipalities: DataFrame
    diagnoses: DataFrame | None
    procedures: DataFrame | None

    @cached_property
    def digests(self) -> dict[str, str]:
        """Sums of row hashes, used to detect changes to the ``registry`` or a ``dictionary``."""
        hash_dfs = [
            lookup_df.select(
                lit("registry" if field.name == "facilities" else "dictionary").alias(
                    "cause"
                ),
                xxhash64(lit(field.name), to_json(struct("*"))).alias("hash"),
            )
            for field in fields(self)
            if (lookup_df := getattr(self, field.name)) is not None
        ]
        digest = F.sum(col("hash").cast("decimal(28)")).cast("string")
        return dict(union_extracts(hash_dfs).groupBy("cause").agg(digest).collect())


def join_rollups(
    admission_rollup: DataFrame,
    production_rollup: DataFrame,
    key: Sequence[str] = FACILITY_MONTH_KEY,
) -> DataFrame:
    """Full outer join the two rollups on ``key``, filling defaults where one side is missing."""
    admissions_df = admission_rollup.withColumnRenamed(
        "estacao_amazonica", "admission_season"
    )
    return (
        admissions_df.join(production_rollup, list(key), "full")
        .withColumn(
            "estacao_amazonica", coalesce("estacao_amazonica", "admission_season")
        )
        .drop("admission_season")
        .fillna(_MISSING_ROLLUP_DEFAULTS)
    )


def enrich_and_classify(
    months: DataFrame,
    facilities: DataFrame,
    municipalities: DataFrame,
    settings: Settings,
    counters: ObservedMetrics | None = None,
) -> DataFrame:
    """Add facility attributes and the pressure status to the joined rollups.

    Rows with a null facility or municipality name are dropped. If the facility dimension has
    validity intervals, each month is joined to the version valid on its first day.
    """
    require_columns(facilities, FACILITY_COLUMNS, "the facility dimension")
    facility_dim_df = attach_municipality(facilities, municipalities)
    if "valid_from" in facilities.columns:
        enriched_df = join_point_in_time(
            months, facility_dim_df, "cnes", month_start("competencia")
        )
    else:
        join_keys = [name for name in ("coduf", "cnes") if name in months.columns]
        enriched_df = months.join(facility_dim_df, join_keys, "left")
    if counters:
        is_missing_name = isnull("no_estabelecimento") | isnull("no_municipio")
        enriched_df = counters.watch(
            enriched_df, dropped_for_lack_of_names=count_if(is_missing_name)
        )
    valid_df = drop_null_rows(enriched_df, ["no_estabelecimento", "no_municipio"])
    return with_pressure(valid_df, settings)


def with_pressure(months: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the estimated occupancy rate (admissions per public bed) and the pressure status."""
    rate = rules.occupancy("total_internacoes", "capacidade_real_sus")
    status = rules.pressure_status(rate, "total_producao_ap", settings.thresholds)
    return months.withColumns(
        {"taxa_ocupacao_estimada": rate, "status_pressao": status}
    )


def build_monitoring_table(
    admission_rollup: DataFrame,
    production_rollup: DataFrame,
    facilities: DataFrame,
    municipalities: DataFrame,
    settings: Settings = DEFAULTS,
    counters: ObservedMetrics | None = None,
) -> DataFrame:
    """Join the rollups to the dimensions, drop rows with missing names, and classify pressure."""
    months = join_rollups(admission_rollup, production_rollup)
    monitoring_df = enrich_and_classify(
        months, facilities, municipalities, settings, counters
    )
    return monitoring_df.select(*MONITORING.names)


def monitoring_by_state(
    admission_rollup: DataFrame,
    production_rollup: DataFrame,
    facilities: DataFrame,
    municipalities: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the monitoring table for all states at once, with the state code in ``coduf``.

    ``coduf`` is part of the key: the patient's state of residence in ``admission_rollup``, and the
    facility's state in ``facilities``. A facility's admissions therefore include only in-state
    residents, while its production is counted in full.
    """
    state_production_df = production_rollup.join(
        facilities.select("coduf", "cnes"), "cnes"
    )
    months = join_rollups(
        admission_rollup, state_production_df, ["coduf", *FACILITY_MONTH_KEY]
    )
    monitoring_df = enrich_and_classify(months, facilities, municipalities, settings)
    return monitoring_df.select("coduf", *MONITORING.names)
