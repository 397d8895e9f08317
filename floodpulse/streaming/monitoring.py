"""Incremental maintenance of the monitoring table for new, late-arriving and corrected records.

A late record can change a month's top diagnosis, which cannot be recomputed from the final row
alone. The store therefore also keeps partial aggregates: measures summed by facility, month, code
and origin (a batch, or an extract and file). New records add aggregates, a changed file replaces
its own, and only the affected facility-months are recomputed. When a dimension, dictionary or rule
changes, all aggregates are rolled up once and the rows that differ are replaced. A fact is only
reprocessed when a setting changes which of its records are selected.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from floodpulse import storage
from floodpulse.errors import InputError
from floodpulse.operators.joins import attach
from floodpulse.operators.shaping import (
    drop_null_rows,
    empty_table,
    segment,
    union_extracts,
)
from floodpulse.plans import corrections, facts, rollups
from floodpulse.plans.corrections import (
    COUNT,
    DROP,
    SOURCE_EXTRACT_KEY,
    KEEP,
    PART_KEY,
    MergeCandidates,
)
from floodpulse.plans.facts import ADMISSIONS, PRODUCTION
from floodpulse.plans.monitoring import Lookups, build_monitoring_table
from floodpulse.plans.rollups import FACILITY_MONTH_KEY
from floodpulse.reporting import report
from floodpulse.schemas import EXTRACT_KEY, MONITORING
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.sources.versioned import AppendTable, GroupedTable, UpsertTable
from floodpulse.streaming.base import StreamJob

_AGGREGATE_KEY = ("origin", "source", *FACILITY_MONTH_KEY, "diag_princ", "proc_id")
# Aggregates with the same values in these columns are always replaced together.
_AGGREGATE_GROUP = ("origin", "source", "competencia")
_MEASURES = ("records", "numbered", "stay_days", "quantity")


def _get_selection_settings(settings: Settings) -> dict[str, object]:
    """Return the settings that select which records of each fact are aggregated."""
    return {
        ADMISSIONS: settings.state_prefix,
        PRODUCTION: sorted(set(settings.markers)),
    }


def _get_rule_settings(settings: Settings) -> str:
    """Serialize the settings used to derive monitoring rows from the aggregates."""
    rates = [
        float(settings.thresholds.critical_rate),
        float(settings.thresholds.high_rate),
    ]
    low_water_months = sorted(settings.low_water_months)
    return json.dumps(
        [rates, low_water_months, settings.waterborne_prefix, settings.watchlist]
    )


def build_fact_measures(
    raw_admissions: DataFrame, raw_production: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean both facts, batch or streaming, and union their measures with a ``source`` column."""
    admissions = rollups.with_admission_measures(
        facts.clean_admissions(raw_admissions, settings)
    )
    production = rollups.with_production_measures(
        facts.clean_production(raw_production, settings)
    )
    output_columns = {*PART_KEY, *_AGGREGATE_KEY, *_MEASURES} - {"origin", "source"}
    return union_extracts(
        [
            df.select(
                lit(source).alias("source"),
                *(c for c in df.columns if c in output_columns),
            )
            for source, df in ((ADMISSIONS, admissions), (PRODUCTION, production))
        ]
    )


class MonitoringStore:
    """Stores the monitoring table and the state needed to update it incrementally.

    Each version commits the monitoring table last, so readers see the previous version until then.
    Retrying a version overwrites any partial output from an interrupted attempt.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.table = UpsertTable(
            spark, f"{folder}/table", FACILITY_MONTH_KEY, "competencia", unique=True
        )
        self._tallies = GroupedTable(
            spark, f"{folder}/tallies", _AGGREGATE_GROUP, "competencia"
        )
        self._extracts = UpsertTable(spark, f"{folder}/extracts", PART_KEY)
        self._changes = AppendTable(spark, f"{folder}/lookup_changes")
        self._digests = f"{folder}/lookups"
        self._settings = settings

    def add(self, measures: DataFrame, lookups: Lookups, version: int) -> None:
        """Aggregate rows from :func:`build_fact_measures` and commit them as one table version."""
        self._require_same_selection(version)
        new_aggregates = self._tally(
            measures.withColumn("origin", lit(f"batch {version}")), version
        )
        self._roll_up(new_aggregates, lookups, version)

    def merge_extracts(self, candidates: MergeCandidates, lookups: Lookups) -> None:
        """Merge new or changed extracts, reading only the files that differ.

        A corrected extract is superseded only by a higher revision. Lookup changes are applied
        first, in a separate version.
        """
        self._require_same_selection(self.table.next_version())
        if self._cause(lookups, self.table.next_version()):
            self.apply_lookups(lookups)
        version = self.table.next_version()
        with storage.scratch_scope(self.table.spark):
            merged_parts = self._extracts.read(version - 1) if version else None
            merge_plan, parts = _collect_pending_files(
                corrections.plan_merge_actions(candidates.parts, merged_parts)
            )
            if version and not parts:
                return
            stale_aggregates = self._stale_tallies(merge_plan, parts, version)
            new_aggregates = self._tally(
                self._measures(candidates, merge_plan, parts), version, stale_aggregates
            )
            self._note_parts(
                merge_plan, new_aggregates, segment(merge_plan, action=DROP), version
            )
            self._roll_up(new_aggregates, lookups, version, stale_aggregates)

    def reselected_sources(self) -> list[str]:
        """List the facts whose selection settings have changed since they were aggregated."""
        return self._reselected(self.table.next_version())

    def recount(
        self, candidate_sets: Sequence[MergeCandidates], lookups: Lookups
    ) -> None:
        """Reaggregate the :meth:`reselected_sources` in one version. Other facts are not read.

        Every merged extract must be among the candidates at its merged revision. If one has been
        archived, raise an :class:`InputError` naming it and leave the table unchanged.
        """
        version = self.table.next_version()
        if not (sources := self._reselected(version)):
            return
        selection_changed = col("source").isin(sources)
        with storage.scratch_scope(self.table.spark):
            merged_parts = storage.materialize(
                self._extracts.read(version - 1).where(selection_changed)
            )
            plans, measures = [], []
            for candidates in candidate_sets:
                matched_parts = corrections.filter_by_delivery(
                    candidates.parts, merged_parts
                )
                plan, parts = _collect_pending_files(
                    corrections.plan_merge_actions(matched_parts, None)
                )
                plans.append(plan)
                measures.append(self._measures(candidates, plan, parts))
            merge_plan = union_extracts(plans)
            if (
                missing := corrections.filter_by_delivery(
                    merged_parts, merge_plan, "anti"
                )
                .orderBy(*SOURCE_EXTRACT_KEY)
                .first()
            ):
                extract = " ".join(str(missing[name]) for name in SOURCE_EXTRACT_KEY)
                raise InputError(
                    f"the new settings need the extract {extract}, which is gone"
                )

            stale_aggregates = storage.materialize(
                self._tallies.read(version - 1).where(selection_changed)
            )
            new_aggregates = self._tally(
                union_extracts(measures), version, stale_aggregates
            )
            self._note_parts(merge_plan, new_aggregates, merged_parts, version)
            self._roll_up(new_aggregates, lookups, version, stale_aggregates)

    def apply_lookups(self, lookups: Lookups) -> DataFrame:
        """Update rows affected by lookup or rule changes and return their old and new values."""
        version = self.table.next_version()
        self._require_same_selection(version)
        if not (cause := self._cause(lookups, version)):
            empty_df = empty_table(self.table.spark, MONITORING)
            return corrections.both_sides(
                corrections.compare_monitoring(empty_df, empty_df), ""
            )
        self._tallies.skip(version)
        self._extracts.skip(version)
        self._note_digests(lookups, version)
        with storage.scratch_scope(self.table.spark):
            changes = self._changed_rows(lookups, version)
            change_log = self._changes.commit(
                corrections.both_sides(changes, cause), version
            )
            self._commit_changed(changes, version)
        return change_log

    def lookup_changes(self) -> DataFrame:
        """Return the old and new rows of every lookup update, with its ``version``."""
        return self._changes.log(self.table.last_version())

    def extracts(self) -> DataFrame:
        """Return the merged parts of all extracts, each with its ``revision``."""
        return self._extracts.read(self.table.last_version())

    def extract_tallies(self) -> DataFrame:
        """Return the aggregates of the merged extracts, with their extract key and ``revision``."""
        origins = self.extracts().select(
            _build_origin_column(), *EXTRACT_KEY, "revision"
        )
        aggregates = self._tallies.read(self.table.last_version())
        return attach(aggregates, storage.materialize(origins), ["origin"], "inner")

    def rows_of(self, aggregates: DataFrame, lookups: Lookups) -> DataFrame:
        """Roll up any subset of the partial aggregates into monitoring rows."""
        # The input is pre-aggregated, so one shuffle can serve every step of the admissions rollup.
        admission_aggregates = segment(aggregates, source=ADMISSIONS).repartition(
            *FACILITY_MONTH_KEY
        )
        admissions = facts.attach_diagnoses(admission_aggregates, lookups.diagnoses)
        production = segment(aggregates, source=PRODUCTION)
        return build_monitoring_table(
            rollups.aggregate_monthly_admissions(admissions, self._settings),
            rollups.monthly_production(production, lookups.procedures, self._settings),
            lookups.facilities,
            lookups.municipalities,
            self._settings,
        )

    def _measures(
        self, candidates: MergeCandidates, merge_plan: DataFrame, parts: list[Row]
    ) -> DataFrame:
        """Read measures from the parts marked ``COUNT``, tagged with each part's ``origin``."""
        parts_to_read = [part for part in parts if part.action == COUNT and part.rows]

        def read_source(source: str) -> DataFrame:
            source_parts = [part for part in parts_to_read if part.source == source]
            files = {part.file for part in source_parts}
            months = {part.extract_month for part in source_parts}
            report(f"merging {source}", files=len(files), extract_months=len(months))
            return candidates.read(source, files).where(
                col("extract_month").isin(list(months))
            )

        measures = build_fact_measures(
            read_source(ADMISSIONS), read_source(PRODUCTION), self._settings
        )
        return attach(
            measures,
            segment(merge_plan, action=COUNT).select(*PART_KEY, "origin"),
            PART_KEY,
            "inner",
        )

    def _note_parts(
        self,
        merge_plan: DataFrame,
        new_aggregates: DataFrame,
        removed_parts: DataFrame,
        version: int,
    ) -> None:
        """Record the merged parts and the months in which each has aggregates."""
        months = new_aggregates.select("origin", "competencia").distinct()
        months_by_origin = months.groupBy("origin").agg(
            collect_set("competencia").alias("months")
        )
        aggregated_parts = (
            segment(merge_plan, action=COUNT)
            .drop("months")
            .join(months_by_origin, "origin", "left")
        )
        merged_parts = (
            segment(merge_plan, action=KEEP)
            .unionByName(aggregated_parts)
            .drop("action", "origin")
        )
        self._extracts.commit(merged_parts, version, removed_parts)

    def _stale_tallies(
        self, merge_plan: DataFrame, parts: list[Row], version: int
    ) -> DataFrame | None:
        months = {
            month
            for part in parts
            if part.action != KEEP
            for month in part.months or ()
        }
        if not months:
            return None
        origins = merge_plan.where(col("action") != KEEP).select("origin")
        stale_aggregates = self._tallies.matching(origins, version - 1, months)
        return storage.materialize(stale_aggregates.select(*_AGGREGATE_GROUP, "cnes"))

    def _tally(
        self,
        measures: DataFrame,
        version: int,
        stale_aggregates: DataFrame | None = None,
    ) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in _MEASURES)
        # Filter on an aggregate to prevent predicate pushdown. A filter on the key would be pushed
        # below the cleaning step and duplicate it, generating a method too long for the JVM to compile.
        has_valid_key = bool_and(isnotnull("cnes") & isnotnull("competencia")).alias(
            "is_placed"
        )
        aggregates = (
            measures.groupBy(*_AGGREGATE_KEY)
            .agg(*sums, has_valid_key)
            .where("is_placed")
        )
        return self._tallies.commit(
            aggregates.drop("is_placed"), version, stale_aggregates
        )

    def _roll_up(
        self,
        new_aggregates: DataFrame,
        lookups: Lookups,
        version: int,
        stale_aggregates: DataFrame | None = None,
    ) -> None:
        """Recompute facility-months whose aggregates changed, deleting those with none left."""
        self._note_digests(lookups, version)
        if self._changes.exists():
            self._changes.skip(version)
        if self._cause(lookups, version):
            self._commit_changed(self._changed_rows(lookups, version), version)
            return
        stale_keys = (
            stale_aggregates and stale_aggregates.select(*FACILITY_MONTH_KEY).distinct()
        )
        keys = (
            new_aggregates.select(*FACILITY_MONTH_KEY).union(stale_keys)
            if stale_keys
            else new_aggregates.select(*FACILITY_MONTH_KEY)
        )
        affected_aggregates = (
            self._tallies.matching(keys, version) if version else new_aggregates
        )
        self.table.commit(
            self.rows_of(affected_aggregates, lookups), version, stale_keys
        )

    def _note_digests(self, lookups: Lookups, version: int) -> None:
        metadata = self._basis(lookups) | {
            "selection": _get_selection_settings(self._settings)
        }
        storage.write_text_file(
            self.table.spark, f"{self._digests}/{version}", json.dumps(metadata)
        )

    def _basis(self, lookups: Lookups) -> dict:
        return lookups.digests | {"rules": _get_rule_settings(self._settings)}

    def _noted_before(self, version: int) -> dict:
        path = f"{self._digests}/{version - 1}"
        return storage.read_json_file(self.table.spark, path) if version else {}

    def _cause(self, lookups: Lookups, version: int) -> str | None:
        """Return which lookups or rules changed since the previous version, if any."""
        causes = _find_changed_keys(self._basis(lookups), self._noted_before(version))
        return "both" if len(causes) > 1 else next(iter(causes), None)

    def _reselected(self, version: int) -> list[str]:
        previous_selection = self._noted_before(version).get("selection", {})
        return _find_changed_keys(
            _get_selection_settings(self._settings), previous_selection
        )

    def _require_same_selection(self, version: int) -> None:
        if sources := self._reselected(version):
            raise InputError(
                f"the stored tallies of {' and '.join(sources)} follow another state_prefix or "
                "other markers; merge the extracts first, or start a stream in a new folder"
            )

    def _changed_rows(self, lookups: Lookups, version: int) -> DataFrame:
        """Roll up all aggregates and return the diff against the stored table."""
        recomputed = self.rows_of(self._tallies.read(version), lookups)
        diff = corrections.compare_monitoring(self.table.read(version - 1), recomputed)
        return storage.materialize(diff.where(col("change") != corrections.UNCHANGED))

    def _commit_changed(self, changes: DataFrame, version: int) -> None:
        upserts = drop_null_rows(changes, ["new"]).select("new.*")
        self.table.commit(upserts, version, removed=changes.where(isnull("new")))


def _build_origin_column() -> Column:
    return concat_ws(" ", *SOURCE_EXTRACT_KEY, F.hex(xxhash64("file"))).alias("origin")


def _collect_pending_files(merge_plan: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Add ``origin`` to the merge plan and return it with its collected rows, one per file."""
    merge_plan = storage.materialize(merge_plan.select("*", _build_origin_column()))
    parts = merge_plan.collect()
    if any(part[name] is None for part in parts for name in EXTRACT_KEY):
        raise InputError(f"merging needs {' and '.join(EXTRACT_KEY)} on every row")
    return merge_plan, parts


def _find_changed_keys(current: dict, previous: dict) -> list[str]:
    """Return the keys present in both dicts whose values differ."""
    return [
        name for name, value in current.items() if previous.get(name, value) != value
    ]


class MonitoringStream(StreamJob):
    """Keeps a :class:`MonitoringStore` up to date from streams of admissions and production."""

    @cached_property
    def _store(self) -> MonitoringStore:
        return MonitoringStore(self.spark, self.folder, self.settings)

    def start(
        self, raw_admissions: DataFrame, raw_production: DataFrame, lookups: Lookups
    ) -> StreamingQuery:
        """Start a query that updates the table after each micro-batch of either stream."""
        measures = build_fact_measures(raw_admissions, raw_production, self.settings)
        return self._for_each_batch(
            measures,
            "measures",
            lambda batch, version: self._store.add(batch, lookups, version),
        )

    def read(self) -> DataFrame:
        """Return the monitoring table for all records processed so far."""
        return self._store.table.read()
