"""Input and output table access for a single job run."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, isnull

from floodpulse import storage
from floodpulse.errors import InputError, MissingInputError
from floodpulse.operators.shaping import quoted
from floodpulse.plans import (
    corrections,
    dictionaries,
    dimensions,
    facts,
    monitoring,
    replies,
    rollups,
    scoring,
    versions,
)
from floodpulse.reporting import ObservedMetrics, log
from floodpulse.schemas import EXTRACT_KEY
from floodpulse.session import run_concurrently
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.sources import extracts
from floodpulse.sources.delimited import split_csv_texts, read_csv_folder
from floodpulse.sources.extracts import GROUP_BY_TABLE, SNAPSHOT_GROUP_BY_TABLE
from floodpulse.sources.keyed import KeyedTable
from floodpulse.sources.lines import read_lines
from floodpulse.sources.manifest import RawFiles, refresh_manifest
from floodpulse.sources.schema_record import write_stored_schema, read_stored_schema
from floodpulse.sources.tables import (
    COLUMN_PREFIX,
    conform_raw_table,
    find_table,
    read_table,
    require_table,
    stream_table,
)
from floodpulse.streaming.monitoring import MonitoringStore

# Locations of the tables that downstream jobs read, relative to the output directory.
LANDED_EXTRACTS = "raw/extracts"
MUNICIPALITIES = "cleaned/municipalities"
FACILITIES = "cleaned/facilities"
FACILITY_VERSIONS = "cleaned/facility_versions"
DIAGNOSES = "cleaned/diagnoses"
PROCEDURES = "cleaned/procedures"
ADMISSIONS = "cleaned/admissions"
PRODUCTION = "cleaned/production"
MONITORING = "final/monitoring"
PROMPTS = "final/prompts"
REPLIES = "final/model_replies"
MONITORING_STORE = "final/monitoring_store"
ALERT_FEED = "final/alert_feed"
ALERT_DETAILS = "final/alert_details"
REFRESHED_ALERTS = "final/refreshed_alerts"


class Workspace:
    """Access to a data directory's raw tables, their derived tables and the output directory.

    Derived tables are lazy plans over the raw tables, so a job scans only the columns it needs.
    With ``settings.use_stored``, they are read from an upstream job's output instead.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        if (settings.use_stored or settings.use_landed) and not settings.output_dir:
            raise InputError(
                "use_stored and use_landed need an output_dir to read from"
            )
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self._opened: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """Return a raw table, or raise an :class:`InputError` describing what is missing."""
        if name not in self._opened:
            self._opened[name] = self._read_raw(name)
        return self._opened[name]

    def _read_raw(self, name: str) -> DataFrame:
        if self._is_landed(name) and name in GROUP_BY_TABLE:
            root = self.path(LANDED_EXTRACTS)
            return extracts.read_landed(self.spark, root, name, self.settings.extracts)
        if self._is_landed(name):
            root = self.path(LANDED_EXTRACTS)
            state = self.settings.state_prefix
            df = extracts.read_snapshot(
                self.spark, root, name, state, self.registry_snapshot()
            )
            return conform_raw_table(df, name)
        # Fall back to upstream job output for prompts and replies not delivered externally.
        if self.settings.use_stored and not self.has(name):
            if name == "prompt_lines":
                return read_lines(self.spark, self._complete_path(PROMPTS))
            if name == "model_replies":
                return self.stored(REPLIES)
        schema_dir = (
            self.path("raw/schemas") if self.settings.remember_schemas else None
        )
        return read_table(self.spark, self._folder_of(name), name, schema_dir)

    def _is_landed(self, name: str) -> bool:
        if self.settings.use_landed and name in SNAPSHOT_GROUP_BY_TABLE:
            return bool(self._snapshots)
        return self.settings.use_landed and name in GROUP_BY_TABLE

    def _folder_of(self, name: str) -> str:
        overlay = self.settings.overlay_dir
        return (
            overlay
            if overlay and find_table(self.spark, overlay, name)
            else self.data_dir
        )

    @cached_property
    def _snapshots(self) -> list[str]:
        root = self.path(LANDED_EXTRACTS)
        return extracts.list_complete_snapshots(
            self.spark, root, self.settings.state_prefix
        )

    def registry_snapshot(self) -> str:
        """Return the configured registry snapshot month, defaulting to the latest complete one."""
        requested_month = self.settings.registry_snapshot
        state = self.settings.state_prefix
        matching_months = [
            month for month in self._snapshots if requested_month in (None, month)
        ]
        if not matching_months:
            raise MissingInputError(
                f"no complete registry {requested_month or 'snapshot'} of state {state}"
            )
        return matching_months[-1]

    def snapshots(self) -> extracts.Snapshots:
        """Return all landed registry snapshots for the configured state."""
        root = self.path(LANDED_EXTRACTS)
        return extracts.read_snapshots(self.spark, root, self.settings.state_prefix)

    def raw_files(self, name: str) -> RawFiles:
        """List the files of a raw fact table without reading them."""
        if self._is_landed(name):
            root = self.path(LANDED_EXTRACTS)
            return extracts.find_landed_files(
                self.spark, root, name, self.settings.extracts
            )
        return RawFiles.at(
            self.spark, name, require_table(self.spark, self._folder_of(name), name)
        )

    def delivered_extracts(self) -> corrections.MergeCandidates:
        """Return the extracts of both raw fact tables as merge candidates."""
        files = {source: self.raw_files(source) for source in GROUP_BY_TABLE}
        manifest_df = corrections.union_source_manifests(
            self._manifests(files, EXTRACT_KEY)
        )
        return corrections.MergeCandidates(
            storage.materialize(manifest_df),
            lambda source, paths: files[source].read(paths),
        )

    def corrected_extracts(self) -> corrections.MergeCandidates:
        """Return the highest revision of each corrected extract as merge candidates."""
        files = {
            source: self.raw_files(f"corrected_{source}") for source in GROUP_BY_TABLE
        }
        correction_files_df = self.raw("correction_files")
        deliveries_df = storage.materialize(
            corrections.get_latest_deliveries(correction_files_df)
        )
        manifest_df = corrections.build_correction_manifest(
            self._manifests(files, ["correction_id"]), deliveries_df
        )

        def read_corrected_rows(source: str, paths: Collection[str]) -> DataFrame:
            return corrections.get_corrected_rows(
                files[source].read(paths), deliveries_df, source
            )

        return corrections.MergeCandidates(
            storage.materialize(manifest_df), read_corrected_rows
        )

    def monitoring_store(
        self, delivered: corrections.MergeCandidates, lookups: monitoring.Lookups
    ) -> MonitoringStore:
        """Return the monitoring store, recomputing it if the record filter settings changed."""
        store = MonitoringStore(self.spark, self.path(MONITORING_STORE), self.settings)
        if store.reselected_sources():
            corrected = (
                [self.corrected_extracts()] if self.has("correction_files") else []
            )
            store.recount([delivered, *corrected], lookups)
        return store

    def merge_deliveries(self) -> tuple[MonitoringStore, monitoring.Lookups]:
        """Merge new and changed extracts into the monitoring store, with the latest month last."""
        lookups = self.lookups()
        candidates = self.delivered_extracts()
        latest_month = candidates.parts.agg(F.max("extract_month")).first()[0]
        is_latest_month = col("extract_month").eqNullSafe(latest_month)
        store = self.monitoring_store(candidates, lookups)
        for batch_filter in (~is_latest_month, is_latest_month):
            store.merge_extracts(candidates.where(batch_filter), lookups)
        return store, lookups

    def manifest(self, files: RawFiles, key: Sequence[str] = EXTRACT_KEY) -> DataFrame:
        """Refresh and return a raw table's manifest, scanning only new or changed files."""
        manifest_dir = self.path(f"raw/manifests/{files.name}")
        return refresh_manifest(files, manifest_dir, key, self.settings.verify_files)

    def _manifests(
        self, files: Mapping[str, RawFiles], key: Sequence[str]
    ) -> dict[str, DataFrame]:
        refresh = partial(self.manifest, key=key)
        return dict(zip(files, run_concurrently(self.spark, refresh, files.values())))

    def open(self, *names: str) -> list[DataFrame]:
        """Return several raw tables, listing and inspecting their files concurrently."""
        return run_concurrently(self.spark, self.raw, names)

    def find(self, name: str) -> str | None:
        """Return the path of a raw table, or ``None`` if it was not delivered."""
        if not self._is_landed(name):
            return find_table(self.spark, self._folder_of(name), name)
        root = self.path(LANDED_EXTRACTS)
        state = self.settings.state_prefix
        if name in GROUP_BY_TABLE:
            return f"{root}/{GROUP_BY_TABLE[name]}"
        return extracts.snapshot_folder(root, name, state, self.registry_snapshot())

    def has(self, name: str) -> bool:
        """Return whether a raw table was delivered."""
        return self.find(name) is not None

    def optional(self, name: str) -> DataFrame | None:
        """Return an optional raw table, or log a warning and return ``None`` if it is missing."""
        if self.has(name):
            return self.raw(name)
        log.warning("no %s in %s; going on without", name, self.data_dir)
        return None

    def production_files(self) -> DataFrame:
        """Read the outpatient CSV files from the ``production_files`` table or directory."""
        csv_dir = f"{self.data_dir}/production_files"
        if not self.has("production_files") and storage.exists(self.spark, csv_dir):
            return read_csv_folder(self.spark, csv_dir, name_prefix=COLUMN_PREFIX)
        return split_csv_texts(
            self.raw("production_files"), "file_text", name_prefix=COLUMN_PREFIX
        )

    def arriving(self, name: str) -> DataFrame:
        """Return a streaming DataFrame over the files landing in a raw table's inbox directory."""
        inbox_dir = self.settings.inbox_dir or f"{self.data_dir}/inbox"
        source_dir = f"{inbox_dir}/{name}"
        if not storage.exists(self.spark, source_dir):
            raise MissingInputError(f"no inbox for {name} at {source_dir}")
        return stream_table(self.spark, source_dir, name, self.settings.files_per_batch)

    def path(self, location: str) -> str:
        """Resolve a location relative to the output directory."""
        return f"{self._output_dir}/{location}"

    def save(
        self, df: DataFrame, location: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a Parquet table in the output directory and return the stored table."""
        stored_df = storage.save_table(df, self.path(location), partition_by)
        write_stored_schema(self.spark, self.path(location), df.schema)
        return stored_df

    def set_aside(self, df: DataFrame, name: str, **metrics: Column) -> None:
        """Quarantine rows for manual review and report the row count and any extra metrics."""
        counters = ObservedMetrics()
        location = f"set_aside/{name}"
        storage.write_table(
            counters.watch(df, rows=count("*"), **metrics), self.path(location)
        )
        counters.report(location)

    def stored(self, location: str) -> DataFrame:
        """Read a table that an upstream job finished writing."""
        path = self._complete_path(location)
        if schema := read_stored_schema(self.spark, path):
            return (
                self.spark.read.schema(schema)
                .parquet(path)
                .select(*map(quoted, schema.names))
            )
        return self.spark.read.parquet(path)

    def alert_store(self, location: str) -> KeyedTable:
        """Return an alert table keyed by ``prompt_id`` for dashboard lookups."""
        return KeyedTable(
            self.spark, self.path(location), "prompt_id", self.settings.alert_buckets
        )

    def _complete_path(self, location: str) -> str:
        if not storage.is_complete(self.spark, self.path(location)):
            raise MissingInputError(
                f"no complete table at {self.path(location)}; build it first"
            )
        return self.path(location)

    @cached_property
    def _output_dir(self) -> str:
        return self.settings.output_dir or storage.scratch_path(self.spark, "output")

    def _stored_or(self, location: str, derive: Callable[[], DataFrame]) -> DataFrame:
        return self.stored(location) if self.settings.use_stored else derive()

    def _dictionary(
        self, location: str, name: str, parse: Callable[[DataFrame], DataFrame]
    ) -> DataFrame | None:
        if self.settings.use_stored and storage.is_complete(
            self.spark, self.path(location)
        ):
            return self.stored(location)
        lines_df = self.optional(name)
        return None if lines_df is None else parse(lines_df)

    def municipalities(self) -> DataFrame:
        """Return the municipality dimension."""
        return self._stored_or(
            MUNICIPALITIES,
            lambda: dimensions.clean_municipalities(self.raw("municipalities")),
        )

    def registered_facilities(self) -> DataFrame:
        """Return the state's facilities, for jobs that do not need names or bed counts."""
        return self._stored_or(
            FACILITIES,
            lambda: dimensions.registered_facilities(
                self.raw("facility_registry"), self.settings
            ),
        )

    def facilities(self, named: bool = True) -> DataFrame:
        """Return the facility dimension. Facility names are required only if ``named`` is set."""
        if not self.settings.use_stored:
            names_df = self.raw("facility_names") if named else None
            return dimensions.build_facility_dimension(
                self.registered_facilities(), names_df, self.raw("beds")
            )
        stored_df = self.stored(FACILITIES)
        if named and stored_df.agg(bool_and(isnull("no_estabelecimento"))).first()[0]:
            raise MissingInputError(
                "the stored facilities were built without facility_names"
            )
        return stored_df

    def facility_versions(self) -> DataFrame:
        """Return the facility dimension with validity intervals (SCD Type 2)."""

        def derive() -> DataFrame:
            names_df = self.raw("facility_names")
            return versions.facility_versions(self.snapshots(), names_df, self.settings)

        return self._stored_or(FACILITY_VERSIONS, derive)

    def monitored_facilities(self) -> DataFrame:
        """Return the facility dimension to join to the monitoring table."""
        return (
            self.facility_versions()
            if self.settings.dated_facilities
            else self.facilities()
        )

    def diagnoses(self) -> DataFrame | None:
        """Return the diagnosis lookup table, or ``None`` if it was not delivered."""
        return self._dictionary(
            DIAGNOSES, "diagnosis_lines", dictionaries.diagnosis_dictionary
        )

    def procedures(self) -> DataFrame | None:
        """Return the marker procedure lookup table, or ``None`` if it was not delivered."""
        return self._dictionary(
            PROCEDURES,
            "procedure_lines",
            lambda lines_df: dictionaries.procedure_dictionary(lines_df, self.settings),
        )

    def lookups(self) -> monitoring.Lookups:
        """Return the dimensions and lookup tables for reuse in joins across batches."""
        return monitoring.Lookups(
            storage.materialize(self.monitored_facilities()),
            self.municipalities(),
            self.diagnoses(),
            self.procedures(),
        )

    def admissions(self, described: bool = False) -> DataFrame:
        """Return the admission fact table, looking up ``desc_diag`` only if ``described``."""

        def derive() -> DataFrame:
            diagnoses_df = self.diagnoses() if described else None
            return facts.build_admission_fact(
                self.raw("admissions"), diagnoses_df, self.settings
            )

        return self._stored_or(ADMISSIONS, derive)

    def production(self) -> DataFrame:
        """Return the production fact table, for jobs that do not need procedure names."""
        return self._stored_or(PRODUCTION, self.production_with_patients)

    def production_with_patients(self) -> DataFrame:
        """Return cleaned raw records with patient pseudonyms, which the stored fact table omits."""
        return facts.clean_production(self.raw("production"), self.settings)

    def admission_months(self, worded: bool = True) -> DataFrame:
        """Aggregate admissions by facility and month; ``worded`` looks up descriptions."""
        measures = rollups.with_admission_measures(self.admissions(described=worded))
        return rollups.aggregate_monthly_admissions(measures, self.settings)

    def production_months(
        self,
        worded: bool = True,
        measures: DataFrame | None = None,
        counters: ObservedMetrics | None = None,
    ) -> DataFrame:
        """Aggregate production by facility and month; ``worded`` looks up descriptions.

        Pass pre-aggregated ``measures`` to avoid a second scan of the fact table.
        """
        measures = measures or rollups.with_production_measures(self.production())
        procedures_df = self.procedures() if worded else None
        return rollups.monthly_production(
            measures, procedures_df, self.settings, counters
        )

    def derive_monitoring(
        self,
        worded: bool = True,
        production_measures: DataFrame | None = None,
        counters: ObservedMetrics | None = None,
    ) -> DataFrame:
        """Build the monitoring table's query plan from stored or derived facts and dimensions."""
        input_loaders = (
            partial(self.admission_months, worded),
            partial(self.production_months, worded, production_measures),
            self.monitored_facilities,
            self.municipalities,
        )
        input_dfs = run_concurrently(self.spark, operator.call, input_loaders)
        return monitoring.build_monitoring_table(*input_dfs, self.settings, counters)

    def monitoring(self) -> DataFrame:
        """Return the monitoring table."""
        return self._stored_or(MONITORING, self.derive_monitoring)

    def stored_monitoring(self) -> DataFrame:
        """Return the materialized monitoring table, for jobs that read it more than once."""
        return self._stored_or(
            MONITORING, lambda: storage.materialize(self.derive_monitoring())
        )

    def monitoring_figures(
        self, production_measures: DataFrame | None = None
    ) -> DataFrame:
        """Return the monitoring table without the diagnosis and procedure description columns.

        Deriving it skips the description lookups and saves one shuffle.
        """
        derive = partial(
            self.derive_monitoring,
            worded=False,
            production_measures=production_measures,
        )
        return self._stored_or(MONITORING, derive).drop(*monitoring.DESCRIPTION_COLUMNS)

    def prompts(self) -> DataFrame:
        """Read and parse the queued prompt lines."""
        return scoring.parse_prompt_lines(self.raw("prompt_lines"))

    def replies(self) -> DataFrame:
        """Read and parse the stored model replies."""
        return replies.parse_replies(self.raw("model_replies"))
