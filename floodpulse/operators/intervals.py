"""Slowly changing dimensions (SCD Type 2) and point-in-time joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    get,
    isnull,
    lag,
    lit,
    struct,
)

INTERVAL_COLUMNS = ("version_no", "valid_from", "valid_to")


def build_validity_intervals(
    snapshots_df: DataFrame, key: str, date_col: str, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Collapse each key's consecutive unchanged snapshots into one SCD Type 2 version.

    ``snapshot_dates`` must list all snapshots, including empty ones, so that a key's absence from
    any of them closes its version. ``valid_to`` is exclusive, and null for a current version. Rows
    with other dates are ignored. Expects at most one row per key and date, which bounds the window
    partition size.
    """
    value_cols = snapshots_df.drop(key, date_col).columns
    dates = array(*map(lit, sorted(snapshot_dates))).cast("array<date>")
    window = Window.partitionBy(key).orderBy("_step")
    row, expected_next = (
        struct((col("_step") + offset).alias("_step"), *value_cols) for offset in (0, 1)
    )
    is_new_version = ~row.eqNullSafe(lag(expected_next).over(window))
    return (
        snapshots_df.withColumn(
            "_step", array_position(dates, col(date_col)).cast("int")
        )
        .where(col("_step") > 0)
        .withColumn("_begins", is_new_version)
        .withColumn("version_no", count_if("_begins").over(window).cast("int"))
        .groupBy(key, "version_no", *value_cols)
        .agg(
            F.min(date_col).alias("valid_from"),
            get(dates, F.max("_step")).alias("valid_to"),
        )
        .select(key, *INTERVAL_COLUMNS, *value_cols)
    )


def join_point_in_time(
    fact_df: DataFrame, dim_df: DataFrame, key: str, as_of: Column
) -> DataFrame:
    """Left join each fact to the dimension version valid on ``as_of``, with nulls if there is none.

    Each fact is compared with every version of its key, so pass pre-aggregated facts.
    """
    dim_df = dim_df.withColumnRenamed(key, "_versioned")
    not_expired = isnull("valid_to") | (as_of < col("valid_to"))
    join_cond = (
        (col(key) == col("_versioned")) & (col("valid_from") <= as_of) & not_expired
    )
    return fact_df.join(dim_df, join_cond, "left").drop("_versioned")
