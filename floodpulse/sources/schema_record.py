"""Store a directory's schema in a sidecar file so query planning opens no Parquet files."""

from __future__ import annotations

import json

from pyspark.sql import DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    lit,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructField, StructType

from floodpulse import storage
from floodpulse.errors import SchemaConflictError

_SCHEMA_FILE = "_schema.json"

# Type widening chains, narrowest first. The Parquet reader can losslessly upcast along each chain.
_WIDENINGS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


def read_stored_schema(spark: SparkSession, directory: str) -> StructType | None:
    """Read the sidecar schema; ``None`` for a single file or a missing or truncated sidecar."""
    schema_json = storage.is_folder(spark, directory) and storage.read_json_file(
        spark, f"{directory}/{_SCHEMA_FILE}"
    )
    return StructType.fromJson(schema_json) if schema_json else None


def write_stored_schema(
    spark: SparkSession, directory: str, schema: StructType
) -> None:
    """Write a directory's sidecar schema, overwriting any existing one."""
    storage.write_text_file(spark, f"{directory}/{_SCHEMA_FILE}", schema.json())


def evolve_stored_schema(
    spark: SparkSession, directory: str, incoming: StructType
) -> None:
    """Merge an incoming schema into a directory's stored schema, raising on a type conflict.

    Call this before writing the data: extra fields in the stored schema only add null columns. If
    the directory has files but no stored schema, it is inferred once from the Parquet footers.
    """
    existing = read_stored_schema(spark, directory)
    if (
        existing is None
        and storage.hash_file_metadata(spark, storage.glob(spark, directory))
        is not None
    ):
        existing = spark.read.parquet(
            directory, mergeSchema=True, recursiveFileLookup=True
        ).schema
    merged = merge_schemas(existing or StructType(), incoming, directory)
    if merged != existing:
        write_stored_schema(spark, directory, merged)


def merge_schemas(
    existing: StructType, incoming: StructType, table_name: str
) -> StructType:
    """Merge schemas case-insensitively, widening existing columns and appending new ones."""
    fields_by_name = {field.name.lower(): field for field in existing}
    conflicts = []
    for field in incoming:
        existing_field = fields_by_name.get(field.name.lower(), field)
        if common_type := _common_type(existing_field.dataType, field.dataType):
            fields_by_name[field.name.lower()] = StructField(
                existing_field.name, common_type
            )
        else:
            type_names = (f.dataType.simpleString() for f in (existing_field, field))
            conflicts.append("{} is {} there, not {}".format(field.name, *type_names))
    if conflicts:
        raise SchemaConflictError(
            f"cannot land in {table_name}: {'; '.join(conflicts)}"
        )
    return StructType(list(fields_by_name.values()))


def parquet_reader(spark: SparkSession, directory: str) -> DataFrameReader:
    """Return a reader that uses the directory's stored schema, falling back to ``mergeSchema``."""
    schema = read_stored_schema(spark, directory)
    return (
        spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
    )


def get_cached_schema(spark: SparkSession, path: str, cache_path: str) -> StructType:
    """Return the schema of an externally written Parquet table, caching it at ``cache_path``.

    The cache stores the latest modification time and a digest of the file listing. As long as the
    files up to that time match the digest, only the footers of newer files are read. These may
    widen the schema but must not conflict with it. If an older file is modified or deleted, or a
    backdated file arrives, all footers are merged again.
    """
    if stored_schema := read_stored_schema(spark, path):
        return stored_schema
    cache = storage.read_json_file(spark, cache_path) or {}
    mtime = unix_micros("_metadata.file_modification_time")
    file_hash = xxhash64("_metadata.file_path", "_metadata.file_size", mtime)
    is_new = mtime > lit(cache.get("newest"))
    file_stats_df = spark.read.load(path, format="binaryFile").agg(
        bit_xor(file_hash),
        F.max(mtime),
        bit_xor(when(~is_new, file_hash)),
        # Collect only the paths, which Spark's planner holds in memory for every scan anyway.
        collect_list(when(is_new, col("_metadata.file_path"))),
    )
    digest, latest_mtime, old_files_digest, new_files = file_stats_df.first()
    reader = spark.read.option("mergeSchema", True)
    if not cache or old_files_digest != cache["digest"]:
        schema = reader.parquet(path).schema
    elif new_files:
        incoming = (
            reader.option("basePath", path)
            .parquet(*map(storage.literal_path, new_files))
            .schema
        )
        schema = merge_schemas(StructType.fromJson(cache["schema"]), incoming, path)
    else:
        return StructType.fromJson(cache["schema"])
    updated_cache = {
        "digest": digest,
        "newest": latest_mtime,
        "schema": schema.jsonValue(),
    }
    storage.write_text_file(spark, cache_path, json.dumps(updated_cache))
    return schema


def _common_type(left: DataType, right: DataType) -> DataType | None:
    types_by_name = {data_type.simpleString(): data_type for data_type in (right, left)}
    if len(types_by_name) == 1:
        return left
    chain = next(
        (chain for chain in _WIDENINGS if types_by_name.keys() <= set(chain)), None
    )
    return chain and types_by_name[max(types_by_name, key=chain.index)]
