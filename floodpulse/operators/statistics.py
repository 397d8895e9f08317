"""Exact statistics for groups of any size. Groups are aggregated, never collected in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    floor,
    greatest,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from floodpulse.functions import ColumnOrName, as_column
from floodpulse.functions.aggregates import sum_where
from floodpulse.operators.joins import attach
from floodpulse.operators.ordering import with_running_total
from floodpulse.storage import materialize_iteration, materialize

Z_CRITICAL_95 = 1.96

# Scores are rounded to this many decimals before comparison. Floating-point sums depend on row
# order in their last bits, which would make results exactly on a threshold nondeterministic.
SCORE_DECIMALS = 9


def exact_quantiles(
    histogram: DataFrame, group: str, value: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Interpolate exact quantiles per group from distinct values and their ``count``."""
    cumulative = with_running_total(
        histogram, [group], [value], "count", "rows_through"
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("rows_through") > position, col(value)))

    def quantile(probability: float) -> Column:
        position = (col("group_total") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (position - floor(position)) * (upper - lower)

    quantiles = [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
    return cumulative.groupBy(group, "group_total").agg(*quantiles).drop("group_total")


def box_fences(
    histogram: DataFrame, group: str, value: str, iqr_factor: float = 1.5
) -> DataFrame:
    """Return each group's quartiles and Tukey fences, ``iqr_factor`` IQRs beyond Q1 and Q3."""
    quartiles = exact_quantiles(
        histogram, group, value, {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    )
    margin = iqr_factor * (col("q3") - col("q1"))
    return quartiles.withColumns(
        {"low_fence": col("q1") - margin, "high_fence": col("q3") + margin}
    )


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Return box plot statistics per group: count, quartiles, whiskers and outlier counts."""
    histogram = materialize(df.groupBy(group, value).count())
    observed = col(value)
    inlier = when(observed.between(col("low_fence"), col("high_fence")), observed)
    return (
        attach(histogram, box_fences(histogram, group, value), [group])
        .groupBy(group)
        .agg(
            F.sum("count").alias("count"),
            *(F.min(name).alias(name) for name in ("q1", "q2", "q3")),
            F.min(inlier).alias("whisker_low"),
            F.max(inlier).alias("whisker_high"),
            sum_where(observed < col("low_fence"), "count").alias("low_outliers"),
            sum_where(observed > col("high_fence"), "count").alias("high_outliers"),
        )
    )


def mean_intervals(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Return each group's ``count``, ``mean``, ``sd`` and the mean's normal 95% confidence interval."""
    moments = df.groupBy(*group_cols).agg(
        count("*").alias("count"),
        avg(value).alias("mean"),
        stddev_samp(value).alias("sd"),
    )
    margin = Z_CRITICAL_95 * col("sd") / sqrt("count")
    return moments.withColumns(
        {"ci_low": col("mean") - margin, "ci_high": col("mean") + margin}
    )


def _compute_baselines(df: DataFrame, group: str, value: str) -> DataFrame:
    baseline = struct(
        avg(value).alias("mean"),
        stddev_samp(value).alias("sd"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )
    return df.groupBy(group).agg(baseline.alias("baseline"))


def _zscore(value: ColumnOrName) -> Column:
    # Rounding error can give constant values a nonzero standard deviation, so check the range.
    has_variance = col("baseline.lowest") < col("baseline.highest")
    score = try_divide(as_column(value) - col("baseline.mean"), "baseline.sd")
    return when(has_variance, score).otherwise(0.0)


def is_low_score(score: ColumnOrName, threshold: float) -> Column:
    """Return whether a z-score is below a threshold, rounding so that row order has no effect."""
    return F.round(score, SCORE_DECIMALS) < threshold


def with_group_zscore(
    df: DataFrame, group: str, value: str, output_col: str
) -> DataFrame:
    """Add each row's z-score within its group, or 0 if the group's values are constant.

    The input is read twice, so materialize it if it is expensive to compute.
    """
    joined = attach(df, _compute_baselines(df, group, value), [group])
    return joined.select(*df.columns, _zscore(value).alias(output_col))


def with_trimmed_zscore(
    df: DataFrame,
    group: str,
    value: str,
    output_col: str,
    cutoff: float = 3.0,
    max_passes: int = 10,
) -> DataFrame:
    """Add z-scores against a baseline with outliers iteratively removed (sigma clipping).

    Each pass permanently excludes the rows beyond ``cutoff``. The remaining values always form a
    range, so only one row per group is carried between passes. Also adds ``in_baseline``. The input
    is read once per pass, so materialize it if it is expensive to compute.
    """

    def is_outlier(column: str) -> Column:
        return F.abs(F.round(_zscore(column), SCORE_DECIMALS)) > cutoff

    in_baseline = col(value).between(col("baseline.lowest"), col("baseline.highest"))
    is_inlier = in_baseline & ~is_outlier(value)
    has_outliers = is_outlier("baseline.lowest") | is_outlier("baseline.highest")

    def trim_baselines(baselines: DataFrame) -> DataFrame:
        inliers = attach(df.select(group, value), baselines, [group], "inner").where(
            is_inlier
        )
        return _compute_baselines(inliers, group, value)

    baselines = materialize(_compute_baselines(df, group, value))
    for _ in range(max_passes):
        if baselines.where(has_outliers).isEmpty():
            break
        baselines = materialize_iteration(baselines, trim_baselines)
    return attach(df, baselines, [group]).select(
        *df.columns, in_baseline.alias("in_baseline"), _zscore(value).alias(output_col)
    )


def within_unit_effect(
    df: DataFrame, group: str, unit: str, outcome: Column, treated: Column
) -> DataFrame:
    """Regress an outcome on a binary treatment with unit fixed effects, per group.

    Demeaning within each unit eliminates the fixed effects, so the fit needs only three sums per
    unit. Returns ``count``, ``units``, ``effect`` and its classical ``std_error``.
    """
    indicator = treated.cast("double")
    per_unit = df.groupBy(group, unit).agg(
        count("*").alias("count"),
        regr_sxx(outcome, indicator).alias("sxx"),
        regr_sxy(outcome, indicator).alias("sxy"),
        regr_syy(outcome, indicator).alias("syy"),
    )
    pooled = per_unit.groupBy(group).agg(
        count("*").alias("units"),
        *(F.sum(name).alias(name) for name in ("count", "sxx", "sxy", "syy")),
    )
    effect = try_divide("sxy", "sxx")
    dof = col("count") - col("units") - 1
    residual_ss = greatest(col("syy") - effect * col("sxy"), lit(0.0))
    std_error = when(dof > 0, sqrt(try_divide(residual_ss, dof * col("sxx"))))
    return pooled.select(
        group, "count", "units", effect.alias("effect"), std_error.alias("std_error")
    )
