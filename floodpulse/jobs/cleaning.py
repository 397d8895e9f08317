"""Jobs that clean raw tables and write dimension, dictionary and fact tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    count,
    count_if,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from floodpulse import labels, workspace
from floodpulse.operators.shaping import filter_markers
from floodpulse.plans import dictionaries, dimensions, facts
from floodpulse.reporting import ObservedMetrics, log, report
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.sources import monthly
from floodpulse.sources.extracts import SNAPSHOT_GROUP_BY_TABLE, load_or_materialize
from floodpulse.workspace import Workspace


def build_municipalities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the municipality dimension. The capital's row is logged as a spot check."""
    ws = Workspace(spark, data_dir, settings)
    metrics = ObservedMetrics()
    dimension = dimensions.clean_municipalities(ws.raw("municipalities"))
    capital = when(col("codufmun") == settings.capital_code, struct(*dimension.columns))
    observed_df = metrics.watch(dimension, rows=count("*"), capital=F.min(capital))
    saved_df = ws.save(observed_df, workspace.MUNICIPALITIES)
    metrics.report("municipalities")
    return saved_df


def build_facilities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the state's facility dimension, with names, river-unit flag and public capacity."""
    ws = Workspace(spark, data_dir, settings)
    metrics = ObservedMetrics()
    registry, beds = ws.open("facility_registry", "beds")
    dimension = dimensions.build_facility_dimension(
        dimensions.registered_facilities(registry, settings),
        ws.optional("facility_names"),
        beds,
    )
    observed_df = metrics.watch(
        dimension, rows=count("*"), named=count("no_estabelecimento")
    )
    saved_df = ws.save(observed_df, workspace.FACILITIES)
    metrics.report("facilities")
    return saved_df


def registry_snapshot_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the facility dimension from the state's latest snapshot with both registry and beds.

    Set ``settings.registry_snapshot`` to pin the month. A raw copy of each snapshot is cached once
    and reused. Returns the saved dimension with a ``snapshot`` column identifying its source.
    """
    ws = Workspace(spark, data_dir, replace(settings, use_landed=True))
    snapshot = ws.registry_snapshot()
    cache_dir = ws.path(f"raw/registry/{settings.state_prefix}/{snapshot}")
    loaders = {
        f"{name}.parquet": partial(ws.raw, name) for name in SNAPSHOT_GROUP_BY_TABLE
    }
    _, reused = load_or_materialize(spark, cache_dir, loaders)
    report("registry", snapshot=snapshot, reused_copies=reused)
    overlay_settings = replace(settings, use_landed=False, overlay_dir=cache_dir)
    saved_df = build_facilities(spark, data_dir, overlay_settings)
    return saved_df.select(lit(snapshot).alias("snapshot"), "*")


def diagnosis_dictionary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write one description per diagnosis code, parsed from the fixed-width code file."""
    ws = Workspace(spark, data_dir, settings)
    dictionary = dictionaries.diagnosis_dictionary(ws.raw("diagnosis_lines"))
    return ws.save(dictionary, workspace.DIAGNOSES)


def procedure_dictionary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write one name per marker procedure, parsed from the fixed-width code file."""
    ws = Workspace(spark, data_dir, settings)
    dictionary = dictionaries.procedure_dictionary(ws.raw("procedure_lines"), settings)
    return ws.save(dictionary, workspace.PROCEDURES)


def _get_most_frequent_codes(fact: DataFrame, column: str) -> dict[str, int]:
    """Return the top codes and their counts. Skips the column scan if INFO logging is disabled."""
    if not log.isEnabledFor(logging.INFO):
        return {}
    return {
        row.code: row.records
        for row in sorted(facts.commonest_codes(fact, column).collect())
    }


def _store_fact(
    ws: Workspace,
    name: str,
    location: str,
    dictionary: DataFrame | None,
    build: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write a fact table partitioned by extract month. Monthly extracts need no shuffle."""
    settings = ws.settings
    if not settings.incremental_facts:
        return ws.save(build(ws.raw(name)), location, [monthly.MONTH_COLUMN])
    files = ws.raw_files(name)
    row_hash = xxhash64(to_json(struct("*")))
    checksum = dictionary and dictionary.select(bit_xor(row_hash)).first()[0]
    build_key = repr(
        (checksum, settings.state_prefix, settings.low_water_months, settings.markers)
    )
    manifest = ws.manifest(files)
    path = ws.path(location)
    report(
        name,
        rewritten=monthly.rewrite_changed_months(
            files, manifest, build, build_key, path
        ),
    )
    return ws.stored(location)


def build_admissions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write admissions of the state's residents, with diagnosis name, season and length of stay."""
    ws = Workspace(spark, data_dir, settings)
    metrics = ObservedMetrics()
    diagnoses = ws.diagnoses()
    season_counts = {
        season: count_if(col("estacao_amazonica") == season)
        for season in (labels.FLOOD, labels.LOW_WATER)
    }

    def build_fact(raw_df: DataFrame) -> DataFrame:
        fact = facts.build_admission_fact(raw_df, diagnoses, settings, metrics)
        return metrics.watch(fact, **season_counts, mean_stay=avg("tempo_permanencia"))

    saved_df = _store_fact(
        ws, "admissions", workspace.ADMISSIONS, diagnoses, build_fact
    )
    metrics.report(
        "admissions", commonest_codes=_get_most_frequent_codes(saved_df, "diag_princ")
    )
    return saved_df


def build_production(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the outpatient records for marker procedures, with name, season and month.

    A delivery with no marker procedures is treated as invalid and leaves the fact table unchanged.
    With ``incremental_facts``, this check applies only to the initial load.
    """
    ws = Workspace(spark, data_dir, settings)
    metrics = ObservedMetrics()
    procedures = ws.procedures()
    transform = partial(facts.production_fact, procedures=procedures, settings=settings)
    fingerprints = monthly.read_fingerprints(spark, ws.path(workspace.PRODUCTION))
    if not (settings.incremental_facts and fingerprints):
        raw_df = ws.raw("production")
        if filter_markers(raw_df, "proc_id", settings.markers).isEmpty():
            log.warning("production has no marker procedure; nothing was written")
            return transform(raw_df).limit(0)

    def build_fact(raw_df: DataFrame) -> DataFrame:
        return metrics.watch(transform(raw_df), rows=count("*"))

    saved_df = _store_fact(
        ws, "production", workspace.PRODUCTION, procedures, build_fact
    )
    metrics.report(
        "production", commonest_codes=_get_most_frequent_codes(saved_df, "cidpri")
    )
    return saved_df


def admissions_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute admission counts and average length of stay, by season and overall."""
    return facts.summarize_stays(Workspace(spark, data_dir, settings).admissions())


def top_diagnosis_codes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the five most frequent diagnosis codes in admissions and in primary-care production."""
    ws = Workspace(spark, data_dir, settings)
    return facts.get_top_codes_by_source(ws.admissions(), ws.production())
