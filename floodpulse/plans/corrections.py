"""Revision selection, merge planning and change detection for redelivered extracts."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from floodpulse.operators.joins import attach
from floodpulse.operators.shaping import drop_null_rows, segment, union_extracts
from floodpulse.plans.rollups import FACILITY_MONTH_KEY
from floodpulse.schemas import EXTRACT_KEY, MONITORING, NUMBER, RAW_TABLES
from floodpulse.sources.extracts import GROUP_BY_TABLE
from floodpulse.sources.versioned import INSERTED, REVISED

REMOVED, UNCHANGED = "removed", "unchanged"

SOURCE_EXTRACT_KEY = ("source", *EXTRACT_KEY)
# A part is the subset of an extract's rows stored in a single file.
PART_KEY = (*SOURCE_EXTRACT_KEY, "file")
# Merge actions for a part.
COUNT, KEEP, DROP = "count", "keep", "drop"

# Tolerance for floating-point differences caused by summation order.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class MergeCandidates:
    """Complete extracts available to merge, described by their manifest and not yet read.

    Attributes:
        parts: Each part's ``rows`` and ``digest``, and the ``revision`` of a corrected extract.
        read: Reads a source's raw rows from the given files, including a ``file`` column.
    """

    parts: DataFrame
    read: Callable[[str, Collection[str]], DataFrame]

    def where(self, condition: Column) -> MergeCandidates:
        """Filter the extracts by a condition on their source, state or month."""
        return MergeCandidates(self.parts.where(condition), self.read)


def get_latest_deliveries(files: DataFrame) -> DataFrame:
    """Return the files of each fact extract's highest ``revision``, with the fact as ``source``."""
    matches_group = col("extract_group").eqNullSafe
    source = coalesce(
        *(when(matches_group(group), name) for name, group in GROUP_BY_TABLE.items())
    )
    fact_files_df = drop_null_rows(files.withColumn("source", source), ["source"])
    max_revisions_df = fact_files_df.groupBy(*SOURCE_EXTRACT_KEY).agg(
        F.max("revision").alias("revision")
    )
    latest_files_df = attach(
        fact_files_df, max_revisions_df, max_revisions_df.columns, "semi"
    )
    return latest_files_df.select("correction_id", *max_revisions_df.columns).distinct()


def get_corrected_rows(
    records: DataFrame, deliveries: DataFrame, source: str
) -> DataFrame:
    """Return a source's records from the selected deliveries, in its raw table schema."""
    files_df = segment(deliveries, source=source).select("correction_id", *EXTRACT_KEY)
    corrected_df = attach(
        records.drop(*EXTRACT_KEY), files_df, ["correction_id"], "inner"
    )
    return corrected_df.select(*RAW_TABLES[source].schema.names, "file")


def union_source_manifests(manifests: Mapping[str, DataFrame]) -> DataFrame:
    """Union the source manifests, adding ``source`` and a null ``revision``."""
    null_revision = lit(None).cast("long")
    return union_extracts(
        [
            manifest.withColumns({"source": lit(source), "revision": null_revision})
            for source, manifest in manifests.items()
        ]
    )


def build_correction_manifest(
    manifests: Mapping[str, DataFrame], deliveries: DataFrame
) -> DataFrame:
    """Build the parts of the selected deliveries from manifests keyed by ``correction_id``.

    An empty delivery gets a part with an empty file name, so it is still a merge candidate.
    """
    manifest_df = union_source_manifests(manifests).drop("revision")
    parts_df = deliveries.join(manifest_df, ["source", "correction_id"], "left").fillna(
        {"file": ""}
    )
    return _totals(parts_df, *PART_KEY)


def plan_merge_actions(
    candidate_parts: DataFrame, merged_parts: DataFrame | None
) -> DataFrame:
    """Assign a merge ``action`` to the old and new parts of each pending extract.

    An extract is pending if it is new, has a higher revision, or has no revision and has changed.
    Extracts absent from the candidates are left as is, so merged files can be archived. A part is
    counted only if both it and its extract differ from what was merged. ``months`` lists the
    months in which the part previously had rows.
    """
    if merged_parts is None:
        merged_parts = candidate_parts.limit(0).withColumn(
            "months", lit(None).cast("array<string>")
        )
    fingerprint = struct("rows", "digest")
    revision = col("revision")
    merged_extracts_df = _totals(merged_parts, *SOURCE_EXTRACT_KEY).select(
        *SOURCE_EXTRACT_KEY, fingerprint.alias("old"), revision.alias("held")
    )
    has_changed = ~fingerprint.eqNullSafe(col("old"))
    is_pending = when(isnull("held"), revision.isNotNull() | has_changed)
    pending_extracts_df = (
        _totals(candidate_parts, *SOURCE_EXTRACT_KEY)
        .join(merged_extracts_df, list(SOURCE_EXTRACT_KEY), "left")
        .where(is_pending.otherwise(revision > col("held")))
        .select(*SOURCE_EXTRACT_KEY, "revision", has_changed.alias("differs"))
    )

    new_fingerprint = col("new")
    old_fingerprint = col("old")
    is_unchanged = ~col("differs") | (new_fingerprint == old_fingerprint)
    action = (
        when(is_unchanged, KEEP).when(new_fingerprint.isNull(), DROP).otherwise(COUNT)
    )
    return (
        candidate_parts.select(*PART_KEY, fingerprint.alias("new"))
        .join(
            merged_parts.select(*PART_KEY, fingerprint.alias("old"), "months"),
            list(PART_KEY),
            "full",
        )
        .join(pending_extracts_df, list(SOURCE_EXTRACT_KEY), "right")
        .where(col("differs") | old_fingerprint.isNotNull())
        .withColumns(
            {
                "action": action,
                "content": when(action == KEEP, old_fingerprint).otherwise(
                    new_fingerprint
                ),
            }
        )
        .select(*PART_KEY, "revision", "content.*", "months", "action")
    )


def filter_by_delivery(
    parts: DataFrame, reference_parts: DataFrame, how: str = "semi"
) -> DataFrame:
    """Filter parts with a semi or anti join to ``reference_parts`` on extract and revision."""
    delivery_key = struct(*SOURCE_EXTRACT_KEY, "revision")
    reference_keys_df = reference_parts.select(delivery_key.alias("delivery"))
    return (
        parts.withColumn("delivery", delivery_key)
        .join(reference_keys_df, "delivery", how)
        .drop("delivery")
    )


def compare_monitoring(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join the ``old`` and ``new`` rows by key, adding ``change`` and ``changed_columns``."""
    old_df, new_df = (
        df.select(*FACILITY_MONTH_KEY, struct(*MONITORING.names).alias(side))
        for side, df in (("old", before), ("new", after))
    )
    is_matched = isnotnull("old") & isnotnull("new")
    changed_columns = (
        when(is_matched & _differs(name), name) for name in sorted(MONITORING.names)
    )
    change_type = (
        when(isnull("new"), REMOVED)
        .when(isnull("old"), INSERTED)
        .when(size("changed_columns") > 0, REVISED)
        .otherwise(UNCHANGED)
    )
    return (
        old_df.join(new_df, list(FACILITY_MONTH_KEY), "full")
        .withColumn("changed_columns", array_compact(array(*changed_columns)))
        .withColumn("change", change_type)
    )


def get_monitoring_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each row of either table with its ``change``. Removed rows keep their old values."""
    diff_df = compare_monitoring(before, after).withColumn(
        "shown", coalesce("new", "old")
    )
    return diff_df.select("shown.*", "change")


def both_sides(diff: DataFrame, cause: str) -> DataFrame:
    """Unpivot each compared pair into one row per non-null ``side``, ``old`` or ``new``."""
    unpivoted_df = diff.unpivot(
        ["change", "changed_columns"], ["old", "new"], "side", "row"
    )
    return drop_null_rows(unpivoted_df, ["row"]).select(
        lit(cause).alias("cause"), "change", "side", "changed_columns", "row.*"
    )


def _totals(parts: DataFrame, *key: str) -> DataFrame:
    dtypes = parts.select("rows", "digest").dtypes
    sum_exprs = (F.sum(name).cast(dtype).alias(name) for name, dtype in dtypes)
    return parts.groupBy(*key).agg(F.max("revision").alias("revision"), *sum_exprs)


def _differs(column: str) -> Column:
    old = col("old")[column]
    new = col("new")[column]
    if MONITORING[column].dataType != NUMBER:
        return ~old.eqNullSafe(new)
    return ~old.eqNullSafe(new) & coalesce(
        F.abs(new - old) > _ROUNDING_TOLERANCE, lit(True)
    )
