"""Counts, top-N rankings and deduplication. All use partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    desc,
    lit,
    row_number,
    struct,
    try_divide,
)

from floodpulse.functions import ColumnOrName
from floodpulse.functions.text import missing_to_null


def dedupe_by_key(
    table: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Keep the first or last row per key by ``order_cols``. The remaining columns break ties."""
    other_cols = [
        name for name in table.columns if name not in (*key_cols, *order_cols)
    ]
    agg_fn = F.min if keep == "first" else F.max
    deduped_df = table.groupBy(*key_cols).agg(
        agg_fn(struct(*order_cols, *other_cols)).alias("row")
    )
    return deduped_df.select(
        *(name if name in key_cols else f"row.{name}" for name in table.columns)
    )


def count_values(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each non-null value in several string columns in one pass.

    Returns ``column_name``, ``label`` and ``count``.
    """
    unpivoted_df = table.unpivot([], list(columns), "column_name", "label")
    return (
        unpivoted_df.where(col("label").isNotNull())
        .groupBy("column_name", "label")
        .count()
    )


def rank_by_count(group_cols: Sequence[str], label_col: str, count_col: str) -> Column:
    """Rank each group's labels from 1 by descending count, breaking ties by ascending label."""
    return row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc(count_col), label_col)
    )


def top_values(table: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return the most frequent values of each column, up to that column's limit.

    The result has the columns of :func:`count_values` plus the rank in ``place``.
    """
    ranked_df = count_values(table, list(limits)).withColumn(
        "place", rank_by_count(["column_name"], "label", "count")
    )
    limit_by_column = create_map(
        *(lit(item) for pair in limits.items() for item in pair)
    )
    # Filtering on a literal limit lets each task keep only its local top N before the shuffle.
    top_df = ranked_df.where(col("place") <= max(limits.values()))
    return top_df.where(col("place") <= limit_by_column[col("column_name")])


def share_of_group(value: ColumnOrName, group_cols: Sequence[str]) -> Column:
    """Divide a value by its group's total. Intended for aggregated data with small groups."""
    return try_divide(value, F.sum(value).over(Window.partitionBy(*group_cols)))


def summarize_table(
    table: DataFrame, group_col: str, value_col: str, total_label: str
) -> DataFrame:
    """Return the row count (``records``) and ``mean`` value per group, plus a grand total row.

    The grand total row is included even if the table is empty.
    """
    subtotals_df = table.groupBy(group_col).agg(
        count("*").alias("records"),
        count(value_col).alias("known"),
        F.sum(value_col).alias("total"),
    )
    grand_total_df = subtotals_df.agg(
        lit(total_label).alias(group_col),
        coalesce(F.sum("records"), lit(0)).alias("records"),
        F.sum("known").alias("known"),
        F.sum("total").alias("total"),
    )
    return subtotals_df.unionByName(grand_total_df).select(
        group_col, "records", try_divide("total", "known").alias("mean")
    )


def null_profile(table: DataFrame) -> DataFrame:
    """Count missing values per column: nulls and placeholder strings such as ``N/A``."""
    present_counts = [
        count(missing_to_null(name) if dtype == "string" else name).alias(name)
        for name, dtype in table.dtypes
    ]
    counts_df = table.agg(count("*").alias("total_rows"), *present_counts)
    missing_count = col("total_rows") - col("present")
    return counts_df.unpivot(
        "total_rows", table.columns, "column_name", "present"
    ).select(
        "column_name",
        missing_count.alias("missing_rows"),
        "total_rows",
        try_divide(missing_count, "total_rows").alias("missing_share"),
    )
