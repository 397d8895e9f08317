"""Hash-bucketed Parquet tables that can be joined on their bucket keys without a shuffle.

Spark stores bucketing metadata in its catalog. The entry is only needed to write or open the table,
so each one gets a unique name and is dropped immediately afterwards. The data files are retained.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from floodpulse.storage import qualify_path


def get_max_buckets(spark: SparkSession) -> int:
    """Return the maximum number of buckets that the session allows."""
    return int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))


def get_default_buckets(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, capped at the maximum number of buckets."""
    return min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_max_buckets(spark)
    )


def save_bucketed(
    table: DataFrame, path: str, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Write a table to a new directory, bucketed and sorted by ``keys``, and read it back."""
    spark = table.sparkSession
    writer = table.write.bucketBy(buckets, *keys).sortBy(*keys)
    with _temporary_table(spark) as name:
        writer.saveAsTable(
            name, "parquet", path=qualify_path(spark, path), compression="zstd"
        )
        return spark.table(name).select("*")


def read_bucketed(
    spark: SparkSession, path: str, schema_ddl: str, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Read a table written by :func:`save_bucketed` in this session or an earlier one."""
    keys_sql = ", ".join(keys)
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet CLUSTERED BY ({keys_sql})"
            f" SORTED BY ({keys_sql}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name).select("*")


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"floodpulse_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
