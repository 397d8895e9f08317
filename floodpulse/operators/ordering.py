"""Running totals and row numbers for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from floodpulse.functions import ColumnOrName
from floodpulse.storage import materialize

# Maximum number of rows that ``take_first_n`` collects in a single task.
_SINGLE_TASK_ROWS = 1000


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add each group's running sum of ``weight`` in the given order, and its ``group_total``.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned about
    evenly. Each partition computes a local running sum, offset by the preceding partitions' totals.
    """
    # Range boundaries are sampled, so materialize the partitions to keep both reads consistent.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", struct(*group_cols, spark_partition_id().alias("_number"))
        )
    )
    group_window = Window.partitionBy(*(f"_slice.{column}" for column in group_cols))
    offsets = (
        partitioned.groupBy("_slice")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            "_slice",
            (
                F.sum("_weight").over(group_window.orderBy("_slice")) - col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn(output_col, F.sum(weight).over(running_window))
        .join(offsets, "_slice")
        .withColumn(output_col, col(output_col) + col("_offset"))
        .drop("_slice", "_offset")
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group in the given order, for groups of any size."""
    return with_running_total(df, group_cols, order_by, lit(1), output_col).drop(
        "group_total"
    )


def take_first_n(
    df: DataFrame, order_by: str, limit: int | None, output_col: str
) -> DataFrame:
    """Return the first ``limit`` rows ordered by a unique column, with a 1-based row number.

    A limit of ``None`` or 0 keeps all rows.
    """
    if limit and limit <= _SINGLE_TASK_ROWS:
        row = struct(order_by, *(column for column in df.columns if column != order_by))
        top_rows = df.orderBy(order_by).limit(limit)
        collected = top_rows.agg(sort_array(collect_list(row)).alias("rows"))
        return collected.select(posexplode("rows")).select(
            *(f"col.{column}" for column in df.columns),
            (col("pos") + 1).cast("long").alias(output_col),
        )
    numbered = with_row_number(df, [], [order_by], output_col)
    return numbered.where(col(output_col) <= limit) if limit else numbered
