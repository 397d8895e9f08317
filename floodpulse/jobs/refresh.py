"""One entry point from raw tables to prompts, which carries on after a stop.

Each stage leaves a receipt in its output folder once it has finished. The receipt holds a
fingerprint of the settings, the raw files and the earlier stages that the output came from. A stage
is skipped only while its receipt still matches, so unfinished and outdated outputs are both redone.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from floodpulse import storage, workspace
from floodpulse.errors import InputError, MissingInputError
from floodpulse.jobs import briefing, cleaning, ingest, monitoring, registry
from floodpulse.operators.joins import attach
from floodpulse.plans import deliveries, dictionaries, prompts
from floodpulse.reporting import report
from floodpulse.session import run_concurrently
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.sources.extracts import SNAPSHOT_GROUP_BY_TABLE
from floodpulse.workspace import Workspace

_DELIVERED = "raw/delivered"


@dataclass(frozen=True)
class Stage:
    """A job, where it stores its output, and what that output depends on.

    Attributes:
        required: Raw tables that it cannot do without.
        optional: Raw tables that it reads if they are there.
        stored: Outputs of earlier stages.
        settings: Names of the settings that shape its rows.
        landed: Groups of the landing zone of which it reads every month.
    """

    job: Callable[[SparkSession, str, Settings], DataFrame]
    output: str
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    stored: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()
    landed: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The stage is named after its job."""
        return self.job.__name__


STAGES = (
    Stage(
        cleaning.build_municipalities,
        workspace.MUNICIPALITIES,
        required=("municipalities",),
    ),
    Stage(
        cleaning.build_facilities,
        workspace.FACILITIES,
        required=("facility_registry", "beds"),
        optional=("facility_names",),
        settings=("state_prefix", "river_unit_types"),
    ),
    Stage(
        cleaning.diagnosis_dictionary,
        workspace.DIAGNOSES,
        required=("diagnosis_lines",),
    ),
    Stage(
        cleaning.procedure_dictionary,
        workspace.PROCEDURES,
        required=("procedure_lines",),
        settings=("markers",),
    ),
    Stage(
        cleaning.build_admissions,
        workspace.ADMISSIONS,
        required=("admissions",),
        stored=(workspace.DIAGNOSES,),
        settings=("state_prefix", "low_water_months", "extracts"),
    ),
    Stage(
        cleaning.build_production,
        workspace.PRODUCTION,
        required=("production",),
        stored=(workspace.PROCEDURES,),
        settings=("markers", "low_water_months", "extracts"),
    ),
    Stage(
        monitoring.build_monitoring,
        workspace.MONITORING,
        required=("facility_names",),
        stored=(
            workspace.MUNICIPALITIES,
            workspace.FACILITIES,
            workspace.PROCEDURES,
            workspace.ADMISSIONS,
            workspace.PRODUCTION,
        ),
        settings=("waterborne_prefix", "watchlist", "watchlist_column", "thresholds"),
    ),
    Stage(
        briefing.build_prompts,
        workspace.PROMPTS,
        stored=(workspace.MONITORING,),
        settings=("thresholds", "generation"),
    ),
)

# With ``dated_facilities``, this stage comes first, and the monitoring table depends on it.
_VERSIONS_STAGE = Stage(
    registry.facility_versions,
    workspace.FACILITY_VERSIONS,
    required=("facility_names",),
    settings=("state_prefix", "river_unit_types"),
    landed=tuple(SNAPSHOT_GROUP_BY_TABLE.values()),
)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    stages: Sequence[str] = (),
) -> DataFrame:
    """Run all stages from raw tables to prompts, or the named ones, skipping those up to date.

    Returns each stage's stored row count and the number of the run that completed it.
    """
    output_dir = settings.output_dir or storage.scratch_path(spark, "output")
    work = Workspace(
        spark, data_dir, replace(settings, output_dir=output_dir, use_stored=True)
    )
    chosen = _choose(stages, settings)
    _check_inputs(work, chosen)
    run = _start_run(work)
    receipts = [(stage.name, _refresh_stage(work, stage, run)) for stage in chosen]
    return spark.createDataFrame(
        [(name, receipt["rows"], receipt["run"]) for name, receipt in receipts],
        "stage string, row_count bigint, completed_in_run int",
    )


def refresh_from_deliveries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the whole refresh on ZIP archives and outpatient CSV files as they are delivered.

    The archives update whatever dictionaries and municipalities the folder has, and the files take
    the place of ``production``. Both are stored under ``raw/delivered``, with copies of registry
    and beds, and the stages work from there. Deliveries that have not changed are not taken in
    again. Returns the monitoring table with each row's prompt.
    """
    work = _create_delivery_workspace(spark, data_dir, settings)
    work.open(
        "lookup_archives", "admissions", "facility_registry", "facility_names", "beds"
    )
    staged = _ingest_deliveries(
        work, _code_files, _territory, _outpatient_records, _registry
    )
    full_refresh(spark, data_dir, staged)
    table = work.stored(workspace.MONITORING)
    return prompts.all_prompts(table, settings).select(*table.columns, "prompt")


def dictionary_release_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the stored dictionaries and municipality names from the ZIP releases, and no more.

    ``dimension_change_refresh`` then carries the new wording into a stored monitoring table.
    """
    staged = _ingest_deliveries(
        _create_delivery_workspace(spark, data_dir, settings), _code_files, _territory
    )
    stages = ("build_municipalities", "diagnosis_dictionary", "procedure_dictionary")
    return full_refresh(spark, data_dir, staged, stages)


def _create_delivery_workspace(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Workspace:
    output_dir = settings.output_dir or storage.scratch_path(spark, "output")
    return Workspace(
        spark, data_dir, replace(settings, output_dir=output_dir, use_landed=False)
    )


def _ingest_deliveries(
    work: Workspace, *steps: Callable[[Workspace], dict[str, DataFrame]]
) -> Settings:
    """Store the tables of the steps whose deliveries changed. Returns settings that use them."""

    def run(step: Callable[[Workspace], dict[str, DataFrame]]) -> None:
        paths = [
            work.find(name) or f"{work.data_dir}/{name}"
            for name in _DELIVERY_STEPS[step]
        ]
        present = [path for path in paths if storage.exists(work.spark, path)]
        digest = str(storage.hash_file_metadata(work.spark, present))
        receipt = work.path(f"{_DELIVERED}/{step.__name__}.receipt")
        if storage.read_text_file(work.spark, receipt) != digest:
            storage.write_text_file(work.spark, receipt, "")
            for name, table in step(work).items():
                work.save(table, f"{_DELIVERED}/{name}.parquet")
            storage.write_text_file(work.spark, receipt, digest)

    run_concurrently(work.spark, run, steps)
    return replace(work.settings, overlay_dir=work.path(_DELIVERED))


def _code_files(work: Workspace) -> dict[str, DataFrame]:
    lines = ingest.extract_code_tables(work.spark, work.data_dir, work.settings)
    releases = work.raw("lookup_archives").select("archive_id", "release_month")
    dated = attach(lines, releases, ["archive_id"])
    wordings = storage.materialize(dictionaries.build_description_history(dated))
    return {
        name: dictionaries.rebuild_code_lines(wordings, work.optional(name), layout)
        for name, layout in zip(
            ("diagnosis_lines", "procedure_lines"), dictionaries.CODE_FILES
        )
    }


def _territory(work: Workspace) -> dict[str, DataFrame]:
    archived = ingest.municipalities_from_archives(
        work.spark, work.data_dir, work.settings
    )
    archives = work.raw("lookup_archives")
    earlier = work.optional("municipalities")
    return {
        "municipalities": deliveries.resolve_current_municipalities(
            archived, archives, earlier
        )
    }


def _outpatient_records(work: Workspace) -> dict[str, DataFrame]:
    files = work.production_files()
    work.set_aside(deliveries.find_rejected_production_files(files), "production_files")
    return {"production": deliveries.production_records(files)}


def _registry(work: Workspace) -> dict[str, DataFrame]:
    return {name: work.raw(name) for name in ("facility_registry", "beds")}


_DELIVERY_STEPS = {
    _code_files: ("lookup_archives", "diagnosis_lines", "procedure_lines"),
    _territory: ("lookup_archives", "municipalities"),
    _outpatient_records: ("production_files",),
    _registry: ("facility_registry", "beds"),
}


def _choose(names: Sequence[str], settings: Settings) -> list[Stage]:
    stages = list(STAGES)
    if settings.dated_facilities:
        place = [stage.output for stage in stages].index(workspace.MONITORING)
        stored = (*stages[place].stored, _VERSIONS_STAGE.output)
        stages[place] = replace(stages[place], stored=stored)
        stages.insert(0, _VERSIONS_STAGE)
    unknown = set(names) - {stage.name for stage in stages}
    if unknown:
        raise InputError(f"unknown stages: {', '.join(sorted(unknown))}")
    return [stage for stage in stages if not names or stage.name in names]


def _check_inputs(work: Workspace, stages: Sequence[Stage]) -> None:
    """Raise, before anything is written, if a stage would lack a table or a column."""
    work.open(*{name for stage in stages for name in _raw_inputs(work, stage)})
    needed = {location for stage in stages for location in stage.stored}
    for location in sorted(needed - {stage.output for stage in stages}):
        if _receipt(work, location) is None:
            raise MissingInputError(f"{work.path(location)} has not been built yet")


def _raw_inputs(work: Workspace, stage: Stage) -> list[str]:
    return [*stage.required, *filter(work.has, stage.optional)]


def _start_run(work: Workspace) -> int:
    run = len(storage.glob(work.spark, work.path("runs/*.txt"))) + 1
    storage.write_text_file(
        work.spark, work.path(f"runs/{run:06d}.txt"), repr(work.settings)
    )
    return run


def _manifest_path(work: Workspace, location: str) -> str:
    return work.path(f"{location}/_receipt.json")


def _receipt(work: Workspace, location: str) -> dict | None:
    return storage.read_json_file(work.spark, _manifest_path(work, location))


def _fingerprint(work: Workspace, stage: Stage) -> str:
    paths = [work.find(name) for name in _raw_inputs(work, stage)]
    for group in stage.landed:
        paths += storage.glob(
            work.spark, work.path(f"{workspace.LANDED_EXTRACTS}/{group}")
        )
    sources = (
        [getattr(work.settings, name) for name in stage.settings],
        storage.hash_file_metadata(work.spark, paths),
        [_receipt(work, location)["fingerprint"] for location in stage.stored],
    )
    return hashlib.sha256(repr(sources).encode()).hexdigest()


def _refresh_stage(work: Workspace, stage: Stage, run: int) -> dict:
    fingerprint = _fingerprint(work, stage)
    receipt = _receipt(work, stage.output)
    if receipt and receipt["fingerprint"] == fingerprint:
        report(stage.name, up_to_date_since_run=receipt["run"])
        return receipt
    rows = stage.job(work.spark, work.data_dir, work.settings).count()
    if stage.output == workspace.PRODUCTION and not rows:
        raise MissingInputError(
            f"{stage.name} stored nothing, so the production fact is missing"
        )
    receipt = {"fingerprint": fingerprint, "run": run, "rows": rows}
    storage.write_text_file(
        work.spark, _manifest_path(work, stage.output), json.dumps(receipt)
    )
    return receipt
