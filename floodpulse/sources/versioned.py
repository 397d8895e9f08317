"""Versioned Parquet tables for jobs that must recover from interruptions.

Each version has its own directory, with a subdirectory for each partition it changes. A version is
committed only once its manifest, which lists the directories that make up each partition, is
written. Interrupted writes are therefore invisible, and rewriting a version is idempotent. A
partition with too many directories is compacted the next time it changes, so readers and writers
incur no cost for partitions they do not touch. Directories not listed in the latest manifest may
be archived.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from floodpulse import storage
from floodpulse.errors import MissingInputError
from floodpulse.operators.counting import dedupe_by_key
from floodpulse.operators.joins import fits_broadcast

INSERTED = "inserted"
REVISED = "revised"
UNTOUCHED = "untouched"

_PARTITION_COLUMN = "table_part"
_DEFAULT_PARTITION = "all"


class AppendTable:
    """An append-only versioned table. Each row records the ``version`` that wrote it.

    ``partition`` names a non-null, low-cardinality column of months or integers.
    ``write_options`` are forwarded to :func:`storage.write_table`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str | None = None,
        merge_every: int = 32,
        **write_options,
    ) -> None:
        self.spark = spark
        self.path = path
        self._partition = partition
        self._merge_every = merge_every
        self._layout = write_options

    def exists(self, through: int | None = None) -> bool:
        """Return whether any version is committed, optionally only up to ``through``."""
        return self._manifest(through) is not None

    def last_version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        manifest = self._manifest(None)
        return manifest and manifest["version"]

    def next_version(self) -> int:
        """Return the next version number to write."""
        latest_version = self.last_version()
        return 0 if latest_version is None else latest_version + 1

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Commit ``df`` as the given version and return a scan of the written rows."""
        versioned_df = df.withColumn("version", lit(version).cast("long"))
        version_dir = f"{version:010d}"
        partition_dirs = (self._manifest(version - 1) or {}).get("folders", {})
        new_dirs = self._write(versioned_df, version_dir)
        for partition, directory in new_dirs.items():
            partition_dirs.setdefault(partition, []).append(directory)

        if partitions_to_compact := [
            partition
            for partition in new_dirs
            if len(partition_dirs[partition]) > self._merge_every
        ]:
            source_dirs = [
                directory
                for partition in partitions_to_compact
                for directory in partition_dirs.pop(partition)
            ]
            compacted_dirs = self._write(
                self._compact(self._scan(source_dirs, versioned_df.schema)),
                f"m{version_dir}",
            )
            partition_dirs |= {
                partition: [directory]
                for partition, directory in compacted_dirs.items()
            }

        manifest = {
            "version": version,
            "schema": versioned_df.schema.jsonValue(),
            "folders": partition_dirs,
        }
        storage.write_text_file(
            self.spark, self._manifest_path(version), json.dumps(manifest)
        )
        return self._scan(list(new_dirs.values()), df.schema)

    def skip(self, version: int) -> None:
        """Commit a no-op version, ignoring any data written by an interrupted attempt."""
        previous_manifest = self._manifest(version - 1)
        manifest = previous_manifest and previous_manifest | {"version": version}
        storage.write_text_file(
            self.spark, self._manifest_path(version), json.dumps(manifest)
        )

    def log(
        self, through: int | None = None, parts: Iterable | None = None
    ) -> DataFrame:
        """Return stored rows with their ``version``, optionally limited by version or partition."""
        manifest = self._manifest(through)
        if manifest is None:
            raise MissingInputError(f"nothing is stored at {self.path} yet")
        partition_dirs = manifest["folders"]
        selected_partitions = (
            partition_dirs if parts is None else partition_dirs.keys() & map(str, parts)
        )
        schema = StructType.fromJson(manifest["schema"])
        return self._scan(
            [
                directory
                for partition in selected_partitions
                for directory in partition_dirs[partition]
            ],
            schema,
        )

    def read(
        self, through: int | None = None, parts: Iterable | None = None
    ) -> DataFrame:
        """Read the table or selected partitions as of a version, defaulting to the latest."""
        return self._compact(self.log(through, parts)).drop("version", "is_live")

    def matching(
        self, keys_df: DataFrame, version: int, parts: Iterable | None = None
    ) -> DataFrame:
        """Return the rows as of ``version`` that match ``keys_df`` on all of its columns.

        Only the partitions in ``parts`` are scanned, defaulting to those present in ``keys_df``.
        """
        log_df = self.log(version, self._parts_of(keys_df) if parts is None else parts)
        return self._compact(_filter_by_keys(log_df, keys_df)).drop("is_live")

    def _compact(self, df: DataFrame) -> DataFrame:
        return df

    def _ordered(self, df: DataFrame) -> DataFrame:
        return df

    def _parts_of(self, df: DataFrame) -> list | None:
        return self._partition and df.agg(collect_set(self._partition)).first()[0]

    def _write(self, df: DataFrame, dir_name: str) -> dict[str, str]:
        """Write ``df`` to a directory and return the subdirectory of each non-empty partition."""
        if not self._partition:
            storage.write_table(df, f"{self.path}/{dir_name}", **self._layout)
            return {_DEFAULT_PARTITION: dir_name}
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, col(self._partition)).hint(
            "rebalance", _PARTITION_COLUMN
        )
        storage.write_table(
            self._ordered(rebalanced_df),
            f"{self.path}/{dir_name}",
            [_PARTITION_COLUMN],
            **self._layout,
        )
        partition_paths = storage.glob(
            self.spark, f"{self.path}/{dir_name}/{_PARTITION_COLUMN}=*"
        )
        partitions = (path.rpartition("=")[2] for path in partition_paths)
        return {
            partition: f"{dir_name}/{_PARTITION_COLUMN}={partition}"
            for partition in partitions
        }

    def _manifest(self, through: int | None) -> dict | None:
        """Return the latest complete manifest, at or before version ``through`` if given."""
        if through is None:
            version_dirs = storage.glob(self.spark, f"{self.path}/[0-9]*")
            through = int(version_dirs[-1].rpartition("/")[2]) if version_dirs else -1
        paths = map(self._manifest_path, range(through, -1, -1))
        return next(
            filter(None, (storage.read_json_file(self.spark, path) for path in paths)),
            None,
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/{version:010d}/_manifest.json"

    def _scan(self, directories: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{directory}" for directory in directories)
        )


class UpsertTable(AppendTable):
    """A versioned table that upserts or deletes rows by key.

    A key must always map to the same partition. If ``unique`` is set, keys must be unique within
    each version. No tie-breaking is then needed, so reads shuffle only the columns they use, and
    skip the shuffle entirely while every partition has a single directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition: str | None = None,
        merge_every: int = 32,
        unique: bool = False,
        **write_options,
    ) -> None:
        super().__init__(spark, path, partition, merge_every, **write_options)
        self.key = tuple(key)
        self._unique = unique

    def commit(
        self, df: DataFrame, version: int, removed: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df`` and return a scan of it. Delete keys in ``removed`` but not in ``df``."""
        changes_df = _with_tombstones(df, removed and removed.select(*self.key))
        return super().commit(changes_df, version).where("is_live").drop("is_live")

    def read(
        self, through: int | None = None, parts: Iterable | None = None
    ) -> DataFrame:
        """Read the table or selected partitions as of a version, defaulting to the latest."""
        manifest = self._unique and self._manifest(through)
        if manifest and all(
            len(directories) == 1 for directories in manifest["folders"].values()
        ):
            return (
                self.log(manifest["version"], parts)
                .where("is_live")
                .drop("version", "is_live")
            )
        return super().read(through, parts)

    def with_change(self, df: DataFrame, version: int) -> DataFrame:
        """Add a ``change`` column (``inserted`` or ``revised``) to rows written by ``version``."""
        return self._with_change(df, version, self._parts_of(df))

    def read_with_changes(self) -> DataFrame:
        """Read the table with each row's change type for the latest version in ``change``."""
        snapshot_df = self._compact(self.log())
        latest_version = self.last_version()
        change_type = when(col("version") == latest_version, col("change")).otherwise(
            UNTOUCHED
        )
        labeled_df = self._with_change(snapshot_df, latest_version, None).withColumn(
            "change", change_type
        )
        return labeled_df.drop("version", "is_live")

    def _with_change(
        self, df: DataFrame, version: int, parts: list | None
    ) -> DataFrame:
        if not self.exists(version - 1):
            return df.withColumn("change", lit(INSERTED))
        previous_df = self.log(version - 1, parts).select(
            *self.key, "version", "is_live"
        )
        existing_keys_df = self._compact(previous_df).select(
            *self.key, lit(REVISED).alias("change")
        )
        return df.join(existing_keys_df, list(self.key), "left").select(
            *df.columns, coalesce("change", lit(INSERTED)).alias("change")
        )

    def _compact(self, df: DataFrame) -> DataFrame:
        # Keys have few versions, so sorting whole splits for a map-side combine would save nothing.
        repartitioned_df = df.repartition(*self.key)
        order_by = ["version", "is_live"]
        if not self._unique:
            return dedupe_by_key(
                repartitioned_df, self.key, order_by, keep="last"
            ).where("is_live")
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(*map(desc, order_by))
        )
        return (
            repartitioned_df.withColumn("_age", row_number)
            .where("_age = 1 AND is_live")
            .drop("_age")
        )

    def _ordered(self, df: DataFrame) -> DataFrame:
        """Sort by key so that key lookups can skip most Parquet pages."""
        return df.sortWithinPartitions(_PARTITION_COLUMN, *self.key)


class GroupedTable(AppendTable):
    """A table in which each version deletes whole groups of existing rows, then appends new rows.

    Groups are few and large, such as all rows from one file. Each group belongs to one partition,
    and its key columns are never null. Reads neither sort nor shuffle the data rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group: Sequence[str],
        partition: str | None = None,
        merge_every: int = 32,
    ) -> None:
        super().__init__(spark, path, partition, merge_every)
        self.group = list(group)

    def commit(
        self, df: DataFrame, version: int, removed: DataFrame | None = None
    ) -> DataFrame:
        """Delete the groups in ``removed``, append ``df`` and return a scan of the new rows."""
        changes_df = _with_tombstones(
            df, removed and removed.select(*self.group).distinct()
        )
        return super().commit(changes_df, version).where("is_live").drop("is_live")

    def matching(
        self, keys_df: DataFrame, version: int, parts: Iterable | None = None
    ) -> DataFrame:
        """Return the rows as of ``version`` that match ``keys_df`` on all of its columns."""
        log_df = self.log(version, self._parts_of(keys_df) if parts is None else parts)
        return _filter_by_keys(self._compact(log_df), keys_df).drop("is_live")

    def _compact(self, df: DataFrame) -> DataFrame:
        grouped_tombstones = df.where(~col("is_live")).groupBy(*self.group)
        latest_deletes_df = broadcast(
            grouped_tombstones.agg(F.max("version").alias("_removed_in"))
        )
        live_df = df.where("is_live").join(latest_deletes_df, self.group, "left")
        return live_df.where(col("version") >= zeroifnull("_removed_in")).select(
            *df.columns
        )


def _with_tombstones(df: DataFrame, removed: DataFrame | None) -> DataFrame:
    live_df = df.withColumn("is_live", lit(True))
    if removed is None:
        return live_df
    return live_df.unionByName(
        removed.withColumn("is_live", lit(False)), allowMissingColumns=True
    )


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join on ``keys_df``. Large key sets use a sort-merge join regardless of file size."""
    distinct_keys_df = (
        broadcast(keys_df.distinct())
        if fits_broadcast(keys_df)
        else keys_df.distinct().hint("merge")
    )
    return df.join(distinct_keys_df, keys_df.columns, "semi").select(*df.columns)
