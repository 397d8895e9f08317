"""The municipality and facility dimensions.

Every lookup is reduced to one row per join key before it is joined, so duplicate keys in the
inputs never cause fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from floodpulse.functions.rules import effective_capacity, is_river_unit
from floodpulse.functions.text import number_or_zero, pad_id, state_code, strip
from floodpulse.operators.counting import dedupe_by_key
from floodpulse.operators.joins import attach
from floodpulse.operators.shaping import drop_null_rows, filter_region
from floodpulse.settings import DEFAULTS, Settings

FACILITY_COLUMNS = (
    "cnes",
    "codufmun",
    "tp_unid",
    "tpgestao",
    "cod_cep",
    "latitude",
    "longitude",
    "no_estabelecimento",
    "qt_exist",
    "qt_sus",
    "is_ubs_fluvial",
    "capacidade_real_sus",
)


def clean_municipalities(raw: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert territory rows with a code and a name to dimension rows, without deduplicating."""
    municipality_code = strip("co_municip")
    return drop_null_rows(raw, ["co_municip", "ds_nome"]).select(
        *passthrough_columns,
        municipality_code.alias("codufmun"),
        strip("ds_nome").alias("no_municipio"),
        state_code(municipality_code).alias("coduf"),
    )


def attach_municipality(facilities: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add ``no_municipio``: the municipality's lexicographically first non-empty name, or null."""
    names_df = (
        municipalities.where(col("no_municipio") != "")
        .groupBy("codufmun")
        .agg(F.min("no_municipio").alias("no_municipio"))
    )
    return attach(facilities, names_df, ["codufmun"])


def _dedupe_registry(
    registry: DataFrame, key: list[str], settings: Settings
) -> DataFrame:
    normalized_df = registry.select(
        *(name for name in key if name != "cnes"),
        col("cnes").alias("written_id"),
        pad_id("cnes").alias("cnes"),
        "codufmun",
        "tp_unid",
        strip("tpgestao").alias("tpgestao"),
        "cod_cep",
        "latitude",
        "longitude",
    )
    return (
        dedupe_by_key(drop_null_rows(normalized_df, ["cnes"]), key, ["written_id"])
        .drop("written_id")
        .withColumn(
            "is_ubs_fluvial", is_river_unit("tp_unid", settings.river_unit_types)
        )
    )


def registered_facilities(
    registry: DataFrame, settings: Settings = DEFAULTS, *snapshot_columns: str
) -> DataFrame:
    """Filter the registry to the monitored state, deduplicate by padded id and flag river units.

    Throughout this module, ``snapshot_columns`` distinguish multiple snapshots in one table.
    """
    in_state_df = filter_region(registry, "codufmun", settings.state_prefix)
    return _dedupe_registry(in_state_df, [*snapshot_columns, "cnes"], settings)


def registered_facilities_by_state(
    registry: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Like :func:`registered_facilities`, but for all states: one row per ``coduf`` and id."""
    municipality_code = strip("codufmun")
    with_state_df = registry.withColumns(
        {"codufmun": municipality_code, "coduf": state_code(municipality_code)}
    )
    return _dedupe_registry(
        with_state_df.where(length("coduf") == 2), ["coduf", "cnes"], settings
    )


def attach_names(facilities: DataFrame, names: DataFrame | None) -> DataFrame:
    """Add ``no_estabelecimento``: the lexicographically first non-empty trade name, or null."""
    if names is None:
        return facilities.withColumn("no_estabelecimento", lit(None).cast("string"))
    trade_names_df = (
        names.where(col("fantasia") != "")
        .groupBy(pad_id("cnes").alias("cnes"))
        .agg(F.min("fantasia").alias("no_estabelecimento"))
    )
    return facilities.join(trade_names_df, "cnes", "left")


def aggregate_beds(beds: DataFrame, *snapshot_columns: str) -> DataFrame:
    """Sum existing and public beds per facility across all bed types."""
    sum_exprs = [
        F.sum(number_or_zero(name)).alias(name) for name in ("qt_exist", "qt_sus")
    ]
    return beds.groupBy(*snapshot_columns, pad_id("cnes").alias("cnes")).agg(*sum_exprs)


def attach_beds(
    facilities: DataFrame, beds: DataFrame, *snapshot_columns: str
) -> DataFrame:
    """Add bed totals, defaulting to 0, and the capacity available to public patients."""
    return (
        facilities.join(
            aggregate_beds(beds, *snapshot_columns), [*snapshot_columns, "cnes"], "left"
        )
        .fillna(0.0, ["qt_exist", "qt_sus"])
        .withColumn(
            "capacidade_real_sus", effective_capacity("tpgestao", "qt_exist", "qt_sus")
        )
    )


def build_facility_dimension(
    facilities: DataFrame,
    names: DataFrame | None,
    beds: DataFrame,
    *snapshot_columns: str,
) -> DataFrame:
    """Enrich registered facilities with their names and bed counts."""
    extra_columns = [
        name for name in facilities.columns if name not in FACILITY_COLUMNS
    ]
    enriched_df = attach_beds(attach_names(facilities, names), beds, *snapshot_columns)
    return enriched_df.select(*extra_columns, *FACILITY_COLUMNS)
