"""Read raw input tables by name, from Parquet or their original source format."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from floodpulse import storage
from floodpulse.errors import MissingInputError
from floodpulse.operators.shaping import conform_to_schema, normalize_columns
from floodpulse.schemas import RAW_TABLES
from floodpulse.sources.archives import read_archive_folder
from floodpulse.sources.delimited import read_raw_csv
from floodpulse.sources.lines import LATIN_1, read_lines
from floodpulse.sources.schema_record import parquet_reader, get_cached_schema

Reader = Callable[[SparkSession, str], DataFrame]

# Some outpatient source files add this prefix to every column name.
COLUMN_PREFIX = "PA_"

# Separates the file path from the list of missing columns in a streaming error message.
MISSING_COLUMNS_MESSAGE = " lacks required columns: "

# By default Spark skips files over a week older than the latest one, as moved files often are.
_UNLIMITED_FILE_AGE = "36500d"

_MISSING_COLUMN_SENTINELS = {
    "string": "'<no such column>'",
    "bigint": "-9223372036854775807L",
    "boolean": "false",
    "date": "DATE'9999-12-30'",
    "timestamp": "TIMESTAMP'9999-12-30 01:02:03Z'",
}

# File extension and reader for each table's source format.
_SOURCE_FORMATS: dict[str, tuple[str, Reader]] = {
    "admissions": (".csv", read_raw_csv),
    "production": (".csv", read_raw_csv),
    "facility_registry": (".csv", read_raw_csv),
    "facility_names": (".csv", partial(read_raw_csv, multiline=True)),
    "beds": (".csv", read_raw_csv),
    "municipalities": (".csv", partial(read_raw_csv, separator=";", encoding=LATIN_1)),
    "diagnosis_lines": (".txt", partial(read_lines, encoding=LATIN_1)),
    "procedure_lines": (".txt", partial(read_lines, encoding=LATIN_1)),
    "prompt_lines": (".jsonl", read_lines),
    "lookup_archives": ("", read_archive_folder),
}


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files, matching columns by name. Columns missing from a file read as null."""
    return parquet_reader(spark, path).parquet(path)


def _get_candidate_readers(input_dir: str, table_name: str) -> dict[str, Reader]:
    readers: dict[str, Reader] = {f"{input_dir}/{table_name}.parquet": read_parquet}
    if table_name in _SOURCE_FORMATS:
        extension, reader = _SOURCE_FORMATS[table_name]
        readers[f"{input_dir}/{table_name}{extension}"] = reader
    return readers


def find_table(spark: SparkSession, input_dir: str, table_name: str) -> str | None:
    """Return the path of a raw table, preferring Parquet, or ``None`` if it is not found."""
    return next(
        (
            path
            for path in _get_candidate_readers(input_dir, table_name)
            if storage.exists(spark, path)
        ),
        None,
    )


def conform_raw_table(df: DataFrame, table_name: str) -> DataFrame:
    """Conform a DataFrame to a raw table's schema, raising if required columns are missing."""
    return conform_to_schema(
        normalize_columns(df, COLUMN_PREFIX), RAW_TABLES[table_name], table_name
    )


def require_table(spark: SparkSession, input_dir: str, table_name: str) -> str:
    """Return the path of a raw table, or raise ``MissingInputError`` with the paths checked."""
    path = find_table(spark, input_dir, table_name)
    if path is None:
        raise MissingInputError(
            f"input {table_name} not found at {' or '.join(_get_candidate_readers(input_dir, table_name))}"
        )
    return path


def read_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    schema_cache_dir: str | None = None,
) -> DataFrame:
    """Read a raw table from a directory and validate its columns.

    If ``schema_cache_dir`` is set, Parquet schemas are cached there between runs.
    """
    path = require_table(spark, input_dir, table_name)
    reader = _get_candidate_readers(input_dir, table_name)[path]
    if schema_cache_dir and reader is read_parquet:
        schema = get_cached_schema(spark, path, f"{schema_cache_dir}/{table_name}.json")
        return conform_raw_table(spark.read.schema(schema).parquet(path), table_name)
    return conform_raw_table(reader(spark, path), table_name)


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using a raw table's declared schema.

    Files are read regardless of age, and column names may have the ``PA_`` prefix. A file missing
    a required column fails its batch with an error naming the file, and is reprocessed once fixed.
    """
    table_spec = RAW_TABLES[table_name]
    # Spark fills a missing column with its "existence default", which distinguishes it from null.
    sentinels = {
        field.name: _get_sentinel_sql(field.dataType) for field in table_spec.schema
    }
    read_schema = StructType(
        [
            StructField(
                prefix + field.name, field.dataType, True, {"EXISTS_DEFAULT": sentinel}
            )
            for field, sentinel in zip(table_spec.schema, sentinels.values())
            for prefix in ("", COLUMN_PREFIX)
        ]
    )
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def get_column_variants(column: str) -> list[tuple[Column, Column]]:
        variants = col(column), col(COLUMN_PREFIX + column)
        return [
            (~value.eqNullSafe(expr(sentinels[column])), value) for value in variants
        ]

    required_groups = [(column,) for column in table_spec.required] + (
        [table_spec.one_of] if table_spec.one_of else []
    )
    missing_columns = [
        when(
            ~reduce(
                or_,
                (
                    is_present
                    for column in group
                    for is_present, _ in get_column_variants(column)
                ),
            ),
            " or ".join(group),
        )
        for group in required_groups
    ]
    error_message = concat(
        "_metadata.file_path",
        lit(MISSING_COLUMNS_MESSAGE),
        concat_ws(", ", *missing_columns),
    )
    is_valid = when(coalesce(*missing_columns).isNull(), True).otherwise(
        raise_error(error_message)
    )
    output_columns = (
        coalesce(
            *(
                when(is_present, value)
                for is_present, value in get_column_variants(column)
            )
        ).alias(column)
        for column in table_spec.schema.names
    )
    return (
        reader.schema(read_schema)
        .parquet(input_dir)
        .where(is_valid)
        .select(*output_columns)
    )


def _get_sentinel_sql(data_type: DataType) -> str:
    """Return SQL for a sentinel value of the given type that never occurs in source data."""
    if isinstance(data_type, StructType):
        struct_args = ", ".join(
            f"'{field.name}', {_get_sentinel_sql(field.dataType)}"
            for field in data_type
        )
        return f"named_struct({struct_args})"
    return _MISSING_COLUMN_SENTINELS[data_type.simpleString()]
