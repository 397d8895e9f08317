"""Incremental writes to a table partitioned by extract month, skipping unchanged partitions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, xxhash64

from floodpulse import storage
from floodpulse.reporting import ObservedMetrics
from floodpulse.sources.manifest import RawFiles
from floodpulse.sources.schema_record import write_stored_schema, evolve_stored_schema

MONTH_COLUMN = "extract_month"

_FINGERPRINTS_FILE = "_months.json"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_fingerprints(spark: SparkSession, path: str) -> dict[str, str] | None:
    """Return each month's input fingerprint, or ``None`` if the table has no fingerprint file."""
    return storage.read_json_file(spark, f"{path}/{_FINGERPRINTS_FILE}")


def rewrite_changed_months(
    files: RawFiles,
    manifest_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    transform_fingerprint: str,
    path: str,
) -> list[str]:
    """Sync the table with ``transform`` applied to all raw rows, and return the rewritten months.

    ``transform`` must operate row by row and preserve the month. ``transform_fingerprint`` covers
    everything else its output depends on. Only files for stale months are read. These months are
    marked as unknown until written, so the next run recovers from an interruption.
    """
    spark = files.spark
    month = coalesce(col(MONTH_COLUMN).cast("string"), lit(_NULL_PARTITION))
    entry_hash = xxhash64(lit(transform_fingerprint), "file", "stamp", "digest").cast(
        "decimal(28)"
    )
    month_inputs = (
        manifest_df.groupBy(month).agg(F.sum(entry_hash), collect_set("file")).collect()
    )
    current_fingerprints = {
        name: str(fingerprint) for name, fingerprint, _ in month_inputs
    }
    stored_fingerprints = read_fingerprints(spark, path)
    stale_months = sorted(
        {
            name
            for name, _ in current_fingerprints.items()
            ^ (stored_fingerprints or {}).items()
        }
    )

    files_to_read = {
        file
        for name, _, month_files in month_inputs
        if name in stale_months
        for file in month_files
    }
    df = transform(files.read_whole(files_to_read).where(month.isin(stale_months)))
    metrics = ObservedMetrics()
    if stored_fingerprints is None:
        storage.write_table(df, path, [MONTH_COLUMN])
        write_stored_schema(spark, path, df.schema)
    else:
        evolve_stored_schema(spark, path, df.schema)
        _write_fingerprints(
            spark, path, stored_fingerprints | dict.fromkeys(stale_months, "unknown")
        )
        observed_df = metrics.watch(df, months=collect_set(month))
        storage.write_table(
            observed_df, path, [MONTH_COLUMN], keep_other_partitions=True
        )
        for empty_month in set(stale_months) - set(metrics.values()["months"] or ()):
            storage.write_table(
                df.drop(MONTH_COLUMN).limit(0), f"{path}/{MONTH_COLUMN}={empty_month}"
            )
    _write_fingerprints(spark, path, current_fingerprints)
    return stale_months


def _write_fingerprints(
    spark: SparkSession, path: str, fingerprints: dict[str, str]
) -> None:
    storage.write_text_file(
        spark, f"{path}/{_FINGERPRINTS_FILE}", json.dumps(fingerprints)
    )
