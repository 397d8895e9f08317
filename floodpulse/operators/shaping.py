"""Projections, filters and unions. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from floodpulse.errors import MissingColumnError
from floodpulse.functions.text import strip
from floodpulse.schemas import RawTableSpec


def quoted(name: str) -> str:
    """Backtick-quote a source column name, which may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows to be empty."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise :class:`MissingColumnError` if any of the columns is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )


def normalize_columns(
    df: DataFrame, prefix: str = "", renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Lower-case column names, remove a leading prefix and apply renames.

    Columns that normalize to the same name are coalesced. This happens when extracts with and
    without the prefix have been unioned.
    """
    source_cols: dict[str, list[str]] = {}
    for name in df.columns:
        normalized = name.lower().removeprefix(prefix.lower())
        source_cols.setdefault((renames or {}).get(normalized, normalized), []).append(
            name
        )
    if list(source_cols) == df.columns:
        return df
    return df.select(
        *(
            coalesce(*map(quoted, names)).alias(name)
            for name, names in source_cols.items()
        )
    )


def conform_to_schema(df: DataFrame, spec: RawTableSpec, table_name: str) -> DataFrame:
    """Validate required columns, then reorder and cast columns to match the declared schema.

    Missing optional columns are filled with null. Extra columns are kept unchanged at the end.
    """
    require_columns(df, spec.required, table_name)
    actual_types = {field.name: field.dataType for field in df.schema}
    if spec.one_of and actual_types.keys().isdisjoint(spec.one_of):
        raise MissingColumnError(f"{table_name} needs one of: {', '.join(spec.one_of)}")
    expected_types = {field.name: field.dataType for field in spec.schema}
    if list(actual_types.items())[: len(expected_types)] == list(
        expected_types.items()
    ):
        return df
    cast_cols = [
        (col(name) if name in actual_types else lit(None)).cast(dtype).alias(name)
        for name, dtype in expected_types.items()
    ]
    return df.select(
        *cast_cols,
        *(quoted(name) for name in actual_types if name not in expected_types),
    )


def union_extracts(extracts: Sequence[DataFrame]) -> DataFrame:
    """Union extracts by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), extracts
    )


def filter_region(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Strip a municipality code and keep the rows where it starts with a state's prefix."""
    return df.withColumn(column, strip(column)).where(col(column).startswith(prefix))


def filter_markers(df: DataFrame, column: str, codes: Sequence[str]) -> DataFrame:
    """Strip a procedure code and keep the rows where it is one of ``codes``."""
    code = col(column)
    is_marker = code.isin(*codes)
    return df.withColumn(column, when(is_marker, code).otherwise(strip(code))).where(
        is_marker
    )


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, allows predicate pushdown."""
    return df.where(reduce(and_, map(isnotnull, columns)))


def segment(df: DataFrame, **filters) -> DataFrame:
    """Filter to the rows whose columns equal the given values."""
    for name, value in filters.items():
        df = df.where(col(name) == value)
    return df


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace a column that is too expensive to compute twice, such as parsed JSON.

    The optimizer inlines a projected expression into every filter that references it. It cannot
    inline generator output, so the expression is wrapped in a one-element array and exploded.
    """
    return df.withColumn(name, explode_outer(array(expr)))
