"""A manifest of per-file summaries for raw tables, used to read only new or changed files.

Changes are detected by file name, size and modification time. The manifest stores file metadata
but no processing state, so it is always safe to refresh.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    equal_null,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from floodpulse.operators.shaping import empty_table
from floodpulse.reporting import report
from floodpulse.schemas import RAW_TABLES
from floodpulse.sources.delimited import read_raw_csv
from floodpulse.sources.schema_record import parquet_reader
from floodpulse.sources.tables import conform_raw_table
from floodpulse.sources.versioned import UpsertTable
from floodpulse.storage import is_folder, literal_path, materialize, scratch_scope

_LISTING_SCHEMA = (
    "file string, stamp struct<file_size: long, file_modification_time: timestamp>"
)


@dataclass(frozen=True)
class RawFiles:
    """The source paths of the raw table ``name`` and a reader for any subset of its files."""

    spark: SparkSession
    name: str
    paths: Sequence[str]
    reader: Callable[[list[str]], DataFrame]

    @classmethod
    def at(cls, spark: SparkSession, name: str, path: str) -> RawFiles:
        """Create a CSV or Parquet source, with discovery of ``column=value`` partitions."""

        def read_files(files: list[str]) -> DataFrame:
            if path.endswith(".csv"):
                return read_raw_csv(spark, files, **options)
            return parquet_reader(spark, path).options(**options).parquet(*files)

        options = {"basePath": path} if is_folder(spark, path) else {}
        return cls(spark, name, [path], read_files)

    def listing(self) -> DataFrame:
        """List each ``file`` URI and its ``stamp`` (size and mtime) without opening any files."""
        if not self.paths:
            return empty_table(self.spark, StructType.fromDDL(_LISTING_SCHEMA))
        files_df = self.spark.read.load(list(self.paths), format="binaryFile").select(
            "_metadata.*"
        )
        file_stats = struct("file_size", "file_modification_time")
        return files_df.select(
            col("file_path").alias("file"), file_stats.alias("stamp")
        )

    def read(self, files: Collection[str]) -> DataFrame:
        """Read the declared columns from the given files, adding each row's source ``file``."""
        declared_cols = RAW_TABLES[self.name].schema.names
        return self._marked(files).select(*declared_cols, col("_file").alias("file"))

    def read_whole(self, files: Collection[str]) -> DataFrame:
        """Read the given files as a raw table, keeping all columns."""
        return self._marked(files).drop("_file")

    def _marked(self, files: Collection[str]) -> DataFrame:
        if not files:
            empty_df = empty_table(self.spark, RAW_TABLES[self.name].schema)
            return empty_df.withColumn("_file", lit(""))
        df = self.reader([literal_path(file) for file in files])
        return conform_raw_table(
            df.withColumn("_file", col("_metadata.file_path")), self.name
        )


def refresh_manifest(
    files: RawFiles, manifest_path: str, key: Sequence[str], verify: bool = False
) -> DataFrame:
    """Refresh the manifest at ``manifest_path`` and return one row per ``file`` and ``key``.

    Each row has the file's ``stamp``, a row count (``rows``) and a ``digest`` of the non-key
    columns. Counts and digests are additive across files and independent of row order and file
    boundaries. With ``verify``, every file is reread regardless of its size and modification time.
    """
    table = UpsertTable(files.spark, manifest_path, ["file"])
    version = table.next_version()
    with scratch_scope(files.spark):
        listing_df = files.listing()
        existing_df = table.read() if version else listing_df.limit(0)
        joined_df = listing_df.join(
            existing_df.select("file", col("stamp").alias("noted")), "file", "full"
        )
        changed_df = materialize(
            joined_df.where(~equal_null("stamp", "noted") | verify).drop("noted")
        )
        # Safe to collect: this is only file metadata, which the driver holds for every scan anyway.
        changes = changed_df.collect()
        files_to_read = [change.file for change in changes if change.stamp]
        if changes or not version:
            is_deleted = isnull("stamp")
            contents_df = _summarize_file_contents(files.read(files_to_read), key)
            entries_df = changed_df.where(~is_deleted).join(contents_df, "file", "left")
            table.commit(entries_df, version, changed_df.where(is_deleted))
    report(
        f"files of {files.name}",
        new_or_changed=len(files_to_read),
        gone=len(changes) - len(files_to_read),
    )
    return table.read().select("file", "stamp", inline("contents"))


def _summarize_file_contents(df: DataFrame, key: Sequence[str]) -> DataFrame:
    digest = F.sum(_row_hash(df.drop("file", *key).columns))
    summary_df = df.groupBy("file", *key).agg(
        count("*").alias("rows"), digest.alias("digest")
    )
    entry = struct(*key, "rows", "digest")
    return summary_df.groupBy("file").agg(collect_list(entry).alias("contents"))


def _row_hash(columns: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return xxhash64(*columns, *map(isnull, columns)).cast("decimal(28, 0)")
