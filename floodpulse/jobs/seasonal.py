"""Jobs that measure the effect of river seasons on healthcare delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from floodpulse.operators.counting import null_profile
from floodpulse.operators.shaping import union_extracts
from floodpulse.plans import anomalies, estimates, rollups, seasonal
from floodpulse.session import run_concurrently
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.storage import materialize, save_table
from floodpulse.workspace import Workspace


def seasonal_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write all seasonal analyses from one monitoring snapshot and return their row counts."""
    workspace = Workspace(spark, data_dir, settings)
    output_dir = workspace.path("final/seasonal_report")
    monitoring = workspace.stored_monitoring()
    analyses = {
        "monitoring_null_profile": null_profile,
        "production_box_stats": seasonal.production_box_stats,
        "production_series": seasonal.production_series,
        "segment_means": seasonal.segment_means,
        "river_seasonal_drop": seasonal.river_seasonal_drop,
        "monitoring_frequencies": seasonal.monitoring_frequencies,
        "low_water_leaders": seasonal.low_water_leaders,
        "production_zscores": lambda df: anomalies.production_zscores(df, settings),
    }

    def save_analysis(name: str) -> DataFrame:
        saved_df = save_table(analyses[name](monitoring), f"{output_dir}/{name}")
        return saved_df.agg(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )

    row_counts = union_extracts(run_concurrently(spark, save_analysis, analyses))
    return row_counts.withColumn("monitoring_rows", monitoring.agg(count("*")).scalar())


def monitoring_null_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of missing values in each column of the monitoring table."""
    return null_profile(Workspace(spark, data_dir, settings).monitoring())


def monitoring_frequencies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count facility-months by season, by pressure class and by weak signal."""
    return seasonal.monitoring_frequencies(
        Workspace(spark, data_dir, settings).monitoring()
    )


def production_box_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact box-plot statistics of monthly facility production for each season."""
    return seasonal.production_box_stats(
        Workspace(spark, data_dir, settings).monitoring_figures()
    )


def production_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the facility-months that are outliers in the seasonal box plot."""
    return seasonal.production_outliers(
        Workspace(spark, data_dir, settings).monitoring_figures()
    )


def approx_production_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate quartiles and tail quantiles of production in each season, in a single pass."""
    return estimates.estimate_production_quantiles(
        Workspace(spark, data_dir, settings).monitoring_figures()
    )


def production_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum state-wide primary-care production by month, with each month's season band."""
    return seasonal.production_series(
        Workspace(spark, data_dir, settings).monitoring_figures()
    )


def segment_means(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare mean production of river and land units by season, with 95% confidence intervals."""
    return seasonal.segment_means(
        Workspace(spark, data_dir, settings).monitoring_figures()
    )


def bootstrap_segment_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bootstrap 95% confidence intervals for the segment means to handle skewed volumes."""
    monitoring = Workspace(spark, data_dir, settings).monitoring_figures()
    return seasonal.bootstrap_segment_intervals(monitoring)


def river_seasonal_drop(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the percentage drop in river units' production from flood to low-water season."""
    return seasonal.river_seasonal_drop(
        Workspace(spark, data_dir, settings).monitoring_figures()
    )


def season_effect_regression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the within-facility effect of low water, which controls for facility size."""
    return seasonal.season_effect(
        Workspace(spark, data_dir, settings).monitoring_figures()
    )


def low_water_leaders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the waterborne diseases and procedures that most often rank first during low water."""
    return seasonal.low_water_leaders(Workspace(spark, data_dir, settings).monitoring())


def marker_seasonality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show which primary-care procedures drop most during low water, for river and land units."""
    workspace = Workspace(spark, data_dir, settings)
    by_marker = materialize(rollups.aggregate_monthly_markers(workspace.production()))
    return seasonal.marker_seasonality(
        by_marker, workspace.monitoring_figures(by_marker)
    )


def waterborne_seasonality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the waterborne share of admissions between seasons, by municipality of residence."""
    admissions = Workspace(spark, data_dir, settings).admissions()
    return seasonal.waterborne_seasonality(admissions, settings)
