"""A hash-partitioned table whose point lookups read a single bucket."""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from floodpulse import storage
from floodpulse.errors import InputError
from floodpulse.sources.versioned import UpsertTable


class KeyedTable:
    """A table bucketed by the hash of a unique, non-null string ``key`` and sorted within files.

    The bucket count is fixed by the first write. Each change is committed atomically as an
    :class:`UpsertTable` version and adds files only to the affected buckets.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int) -> None:
        if buckets < 1:
            raise InputError("a keyed table needs at least one bucket")
        self._key = key
        self._table = UpsertTable(
            spark,
            path,
            [key, "bucket"],
            "bucket",
            merge_every=8,
            unique=True,
            bulky=True,
        )
        self._layout_path = f"{path}/_layout.json"
        self._layout = storage.read_json_file(spark, self._layout_path) or {
            "buckets": buckets
        }

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._table.read().drop("bucket")

    def find(self, value: str) -> DataFrame:
        """Return the row for a key, or an empty DataFrame if the key is not found."""
        bucket = zlib.crc32(value.encode()) % self._layout["buckets"]
        return (
            self._table.read(parts=[bucket])
            .where(col(self._key) == value)
            .drop("bucket")
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose keys are in ``keys_df``, reading only their buckets."""
        lookup_df = self._placed(keys_df.select(self._key))
        return self._table.matching(lookup_df, self._table.last_version()).drop(
            "bucket", "version"
        )

    def upsert(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        """Atomically upsert ``rows`` and delete any other keys listed in ``removed``."""
        version = self._table.next_version()
        if not version:
            storage.write_text_file(
                self._table.spark, self._layout_path, json.dumps(self._layout)
            )
        self._table.commit(
            self._placed(rows), version, removed and self._placed(removed)
        )

    def remove(self, keys_df: DataFrame) -> None:
        """Delete the rows whose keys are in ``keys_df``."""
        self.upsert(self.read().limit(0), keys_df)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table contents with ``rows``, writing only the differences."""
        if not self.exists():
            self.upsert(rows)
            return
        with storage.scratch_scope(self._table.spark):
            rows, existing_df = storage.materialize(rows), self.read()
            self.upsert(
                rows.subtract(existing_df), existing_df.join(rows, self._key, "anti")
            )

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", crc32(self._key) % self._layout["buckets"])
