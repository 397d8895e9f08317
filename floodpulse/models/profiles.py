"""Clustering of facilities by their seasonal production profile."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    lit,
    substring,
    transform,
    when,
)

from floodpulse.models import fit_kmeans
from floodpulse.storage import materialize

_MONTHS = 12


def seasonal_profiles(monitoring: DataFrame) -> DataFrame:
    """Return monthly means, normalized to a mean of 1, for facilities with all twelve months."""
    month = substring("competencia", 6, 2)
    monthly_means = (
        avg(when(month == f"{month_num:02d}", col("total_producao_ap")))
        for month_num in range(1, _MONTHS + 1)
    )
    # A missing month makes the sum null, which filters out the facility.
    overall_mean = aggregate("means", lit(0.0), lambda acc, mean: acc + mean) / _MONTHS
    return (
        monitoring.groupBy("cnes")
        .agg(array(*monthly_means).alias("means"))
        .withColumn("level", overall_mean)
        .where(col("level") > 0)
        .select(
            "cnes",
            transform("means", lambda mean: mean / col("level")).alias("profile"),
        )
    )


def cluster_profiles(monitoring: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each seasonal profile a ``cluster_no`` using k-means."""
    profiles_df = materialize(seasonal_profiles(monitoring))
    features_df = profiles_df.withColumn("features", array_to_vector(col("profile")))
    model = fit_kmeans(features_df, num_clusters, predictionCol="cluster_no")
    if model is None:
        return profiles_df.withColumn("cluster_no", lit(0))
    return model.transform(features_df).drop("features")


def summarize_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return the facility count and mean profile of each cluster."""
    mean_profile = array(*(avg(col("profile")[i]) for i in range(_MONTHS)))
    return clustered_df.groupBy("cluster_no").agg(
        count("*").alias("facilities"), mean_profile.alias("mean_profile")
    )
