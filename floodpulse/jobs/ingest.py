"""Ingestion jobs for monthly extracts, outpatient CSV files and ZIP archives."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, count_if, lit, size

from floodpulse import storage, workspace
from floodpulse.operators.shaping import union_extracts
from floodpulse.plans import deliveries, dictionaries
from floodpulse.session import run_concurrently
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.sources import extracts
from floodpulse.sources.archives import explode_member_lines
from floodpulse.workspace import Workspace


def select_extracts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Land all monthly extracts, then load those in ``settings.extracts`` and count by month.

    With ``settings.use_landed``, other jobs read the same selection instead of the raw fact tables.
    """
    work = Workspace(spark, data_dir, replace(settings, use_landed=False))
    landing_dir = work.path(workspace.LANDED_EXTRACTS)
    table_names = list(extracts.GROUP_BY_TABLE)
    work.open(*table_names)
    run_concurrently(
        spark,
        lambda name: extracts.land_extracts(work.raw(name), landing_dir, name),
        table_names,
    )
    selected = extracts.read_extracts(spark, landing_dir, settings.extracts)
    facility_id = coalesce(
        *(name for name in ("cnes", "coduni") if name in selected.columns)
    )
    return selected.groupBy(
        "extract_group", F.month("extract_month").alias("month_no")
    ).agg(
        count("*").alias("records"),
        count_distinct(facility_id).alias("raw_facility_ids"),
    )


def land_registry(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    snapshot: str,
    groups: Sequence[str] = ("ST", "LT"),
) -> DataFrame:
    """Land the registry (ST) and beds (LT) as a monthly snapshot, and list complete snapshots."""
    work = Workspace(spark, data_dir, replace(settings, use_landed=False))
    landing_dir = work.path(workspace.LANDED_EXTRACTS)
    state = settings.state_prefix
    registry, beds = work.open("facility_registry", "beds")
    extracts.land_snapshot(registry, beds, landing_dir, snapshot, state, groups)
    complete_months = extracts.list_complete_snapshots(spark, landing_dir, state)
    return spark.createDataFrame(
        [(month,) for month in complete_months], "snapshot string"
    )


def cache_registry(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the raw registry and bed tables unless complete copies exist, and return counts."""
    work = Workspace(spark, data_dir, settings)
    loaders = {name: partial(work.raw, name) for name in ("facility_registry", "beds")}
    cached_tables, reused = extracts.load_or_materialize(
        spark, work.path("raw"), loaders
    )
    return union_extracts(
        [
            df.agg(
                lit(name).alias("table_name"),
                lit(reused).alias("reused"),
                count("*").alias("row_count"),
                count_distinct("cnes").alias("raw_facility_ids"),
            )
            for name, df in cached_tables.items()
        ]
    )


def union_production_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union outpatient CSV files with differing headers into one table of string columns.

    Files are read from the ``production_files`` table or a directory of that name. Files missing
    a required column are listed in ``set_aside/production_files``.
    """
    work = Workspace(spark, data_dir, settings)
    files = work.production_files()
    work.set_aside(deliveries.find_rejected_production_files(files), "production_files")
    return work.save(deliveries.production_records(files), "raw/production_records")


def production_file_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each outpatient CSV file for missing columns, unknown columns and ragged records."""
    files = Workspace(spark, data_dir, settings).production_files()
    return deliveries.validate_production_files(files)


def extract_code_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Unpack the diagnosis and procedure files of every archive into numbered lines.

    The output is partitioned by code file. Archives that are unreadable or missing a code file
    are listed in ``set_aside/code_archives``.
    """
    work = Workspace(spark, data_dir, settings)
    members = storage.materialize(
        deliveries.unpack_code_files(work.raw("lookup_archives"))
    )
    work.set_aside(
        deliveries.validate_code_archives(members),
        "code_archives",
        missing_targets=F.sum(size("missing_targets")),
        unreadable=count_if("is_unreadable"),
        failed=count_if("has_failed"),
    )
    return work.save(
        explode_member_lines(members.drop("release_month")),
        "raw/code_tables",
        ["target"],
    )


def code_name_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track changes to diagnosis and procedure code descriptions across releases."""
    archives = Workspace(spark, data_dir, settings).raw("lookup_archives")
    members = storage.materialize(deliveries.unpack_code_files(archives))
    return dictionaries.build_description_history(explode_member_lines(members))


def municipalities_from_archives(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build municipality rows directly from the territorial ZIP archives.

    Archives that are unreadable, or missing the required file or a column, are listed in
    ``set_aside/territory_archives``.
    """
    work = Workspace(spark, data_dir, settings)
    files = storage.materialize(
        deliveries.unpack_territory_files(work.raw("lookup_archives"))
    )
    work.set_aside(deliveries.validate_territory_archives(files), "territory_archives")
    return work.save(
        deliveries.archived_municipalities(files), "cleaned/archived_municipalities"
    )
