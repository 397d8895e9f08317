"""CSV readers and writers for files with a shared header or per-file headers."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    explode,
    get,
    lit,
    regexp_replace,
    size,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from floodpulse.functions import ColumnOrName
from floodpulse.functions.csv_fields import split_fields, unquote
from floodpulse.functions.text import MISSING_TOKENS, empty_to_null, missing_to_null
from floodpulse.operators.counting import dedupe_by_key
from floodpulse.operators.joins import attach
from floodpulse.operators.shaping import (
    evaluate_once,
    normalize_columns,
    quoted,
    require_columns,
)
from floodpulse.sources.lines import UTF_8, scan_lines, split_lines
from floodpulse.storage import materialize

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Escape quotes by doubling them, and disable whitespace trimming to preserve values.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_raw_csv(
    spark: SparkSession,
    path: str | list[str],
    separator: str = ",",
    encoding: str = UTF_8,
    multiline: bool = False,
    **options: str,
) -> DataFrame:
    """Read CSV files that share a header, with all columns as strings.

    ``multiline`` allows line breaks in quoted fields but limits parallelism to one task per file.
    The read fails on mismatched headers; use :func:`read_csv_folder` for such files.
    """
    return spark.read.options(**_LOSSLESS_CSV_OPTIONS, **options).csv(
        path, sep=separator, encoding=encoding, multiLine=multiline, enforceSchema=False
    )


def write_csv(table: DataFrame, path: str) -> None:
    """Overwrite a directory with comma-separated UTF-8 files, each with a header."""
    table.write.mode("overwrite").options(**_LOSSLESS_CSV_OPTIONS).csv(
        path, lineSep="\n"
    )


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    missing_tokens: Iterable[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read a CSV export, casting to ``schema`` and converting missing-value tokens to null.

    Columns are matched by name, case-insensitively, and IDs declared as strings keep their leading
    zeros. Undeclared columns are appended with inferred types, which requires an extra scan.
    """
    reader = spark.read.options(**_LOSSLESS_CSV_OPTIONS, multiLine=True)
    raw_df = normalize_columns(reader.csv(path))
    require_columns(raw_df, schema.names, path)
    fields = list(schema)
    if len(raw_df.columns) > len(fields):
        inferred_schema = normalize_columns(reader.csv(path, inferSchema=True)).schema
        fields += [field for field in inferred_schema if field.name not in schema.names]

    def cast_field(field: StructField) -> Column:
        value = missing_to_null(quoted(field.name), missing_tokens)
        # Tools that store counts and flags as floats export them as 3.0 and 1.0.
        from_float = value.try_cast("double").try_cast(field.dataType)
        return coalesce(value.try_cast(field.dataType), from_float).alias(field.name)

    return raw_df.select(*map(cast_field, fields))


def _parse_header(line: Column, separator: str, name_prefix: str) -> Column:
    names = transform(
        split_fields(line, separator),
        lambda field: regexp_replace(
            unquote(field), rf"\A{re.escape(name_prefix)}", ""
        ),
    )
    return coalesce(names, array().cast("array<string>"))


def split_csv_texts(
    files_df: DataFrame, text_col: str, separator: str = ",", name_prefix: str = ""
) -> DataFrame:
    """Replace a column of CSV file contents with arrays of ``header`` names and data ``lines``.

    Ignores a byte-order mark and empty lines, and strips ``name_prefix`` from header names.
    """
    content = col(text_col)
    without_bom = when(content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2)))
    lines = array_remove(split_lines(without_bom.otherwise(content)), "")
    lines_df = evaluate_once(files_df, "lines", lines).drop(text_col)
    parsed_df = evaluate_once(
        lines_df, "header", _parse_header(get("lines", 0), separator, name_prefix)
    )
    return parsed_df.withColumn("lines", F.slice("lines", 2, size("lines")))


def read_csv_folder(
    spark: SparkSession, path: str, separator: str = ",", name_prefix: str = ""
) -> DataFrame:
    """Read a directory of CSV files with different headers into the :func:`split_csv_texts` format.

    Large files are split across tasks, so each file produces one row with empty ``lines`` plus one
    row per record. Every row has the ``file_name``, its hash as ``file_id``, and the ``header``.
    """
    scan_df = scan_lines(spark, path).where(col("raw_line") != "")
    lines_df = materialize(scan_df).withColumn("file_name", col("position.file"))
    headers_df = dedupe_by_key(lines_df, ["file_name"], ["position"])
    files_df = materialize(
        _list_scan_files(scan_df)
        .join(headers_df, "file_name", "left")
        .select(
            xxhash64("file_name").alias("file_id"),
            "file_name",
            _parse_header(col("raw_line"), separator, name_prefix).alias("header"),
            col("position").alias("header_position"),
        )
    )
    records_df = attach(lines_df, files_df, ["file_name"]).where(
        "position != header_position"
    )
    metadata_cols = ("file_id", "file_name", "header")
    return records_df.select(*metadata_cols, array("raw_line").alias("lines")).union(
        files_df.select(*metadata_cols, array())
    )


def _list_scan_files(df: DataFrame) -> DataFrame:
    """Return Spark's input file listing for a scan as a DataFrame, including empty files."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    files_jdf = spark._jsparkSession.createDataset(paths, string_encoder).toDF()
    return DataFrame(files_jdf, spark).toDF("file_name")


def parse_csv_records(
    files_df: DataFrame,
    keep_cols: Sequence[str],
    columns: Sequence[str],
    separator: str = ",",
) -> DataFrame:
    """Parse CSV ``lines`` into one row per record, looking up ``columns`` in each file's header.

    Requested names are uppercased for the lookup, and duplicate header names resolve to the first
    occurrence. Empty and missing fields are null.
    """
    indices = array(*(_index_of("header", name.upper()) for name in columns))
    lines_df = files_df.select(*keep_cols, indices.alias("places"), "lines")
    records_df = lines_df.select(*keep_cols, "places", explode("lines").alias("line"))
    fields_df = evaluate_once(records_df, "fields", split_fields("line", separator))
    return fields_df.select(
        *keep_cols,
        *(
            empty_to_null(unquote(get("fields", col("places")[i]))).alias(name)
            for i, name in enumerate(columns)
        ),
    )


def _index_of(names: ColumnOrName, name: str) -> Column:
    return array_position(names, name).cast("int") - 1
