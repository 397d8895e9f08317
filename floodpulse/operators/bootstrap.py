"""Bootstrap confidence intervals for group means, without collecting a group on one executor.

The Poisson bootstrap gives each row a Poisson(1) weight per resample, so ``c`` rows with the same
value have a combined Poisson(``c``) weight. Values can then be sampled independently on any
executor, and the cost scales with the number of distinct values rather than rows.

Two variance reduction steps stabilize the bounds when a few outliers dominate a group. First, a
value's weights are a random permutation of the exact quantiles of its distribution, so only their
assignment to resamples is random. Second, each resample is adjusted to the group's size by adding
or removing weight at the group mean.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, xxhash64
from pyspark.sql.types import StructType

from floodpulse.operators.hashing import splitmix64
from floodpulse.storage import materialize

# Round the bounds to mask floating-point differences caused by the order of partial sums.
_DECIMALS = 9

_DRAWS_PER_BATCH = 1 << 20


def _poisson_quantiles(rate: int, num_quantiles: int) -> np.ndarray:
    """Return ``num_quantiles`` evenly spaced quantiles of a Poisson distribution."""
    half_width = int(10 * np.sqrt(rate)) + 10
    support = np.arange(max(rate - half_width, 0), rate + half_width)
    log_mass = np.cumsum(np.log(rate / np.maximum(support, 1)))
    cumulative_mass = np.cumsum(np.exp(log_mass - log_mass.max()))
    probabilities = (np.arange(num_quantiles) + 0.5) / num_quantiles
    return support[
        np.searchsorted(cumulative_mass, probabilities * cumulative_mass[-1])
    ]


def _resample_sums(
    histogram_pdf: pd.DataFrame, num_resamples: int
) -> dict[str, np.ndarray]:
    """Return each resample's partial row count and sum for a batch of distinct values."""
    sizes = np.zeros(num_resamples)
    totals = np.zeros(num_resamples)
    salts = splitmix64(np.arange(num_resamples))
    step = max(1, _DRAWS_PER_BATCH // num_resamples)
    for start in range(0, len(histogram_pdf), step):
        block = histogram_pdf[start : start + step]
        counts, inverse_idx = np.unique(block["count"], return_inverse=True)
        quantiles = np.stack(
            [_poisson_quantiles(count, num_resamples) for count in counts]
        )
        permutations = splitmix64(
            block["seed"].to_numpy().view(np.uint64)[:, None] ^ salts
        ).argsort()
        weights = quantiles[inverse_idx[:, None], permutations]
        sizes += weights.sum(axis=0)
        totals += block["value"].to_numpy() @ weights
    return {"resample": np.arange(num_resamples), "size": sizes, "total": totals}


def bootstrap_mean_intervals(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    num_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each group's ``count``, ``mean`` and percentile interval (``ci_low``, ``ci_high``).

    Sampling is seeded by the value itself, so it is deterministic across partitionings and retries.
    """
    group_cols = list(group_cols)
    histogram_df = materialize(
        df.groupBy(*group_cols, col(value_col).alias("value")).count()
    )
    observed_df = histogram_df.groupBy(*group_cols).agg(
        F.sum("count").alias("count"),
        (F.sum(col("value") * col("count")) / F.sum("count")).alias("mean"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )

    def resample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, pdf in batch.groupby(group_cols):
                yield pd.DataFrame(
                    dict(zip(group_cols, key)) | _resample_sums(pdf, num_resamples)
                )

    partial_sums_schema = StructType([histogram_df.schema[name] for name in group_cols])
    partial_sums_schema.add("resample", "long").add("size", "double").add(
        "total", "double"
    )
    resamples_df = (
        histogram_df.withColumn("seed", xxhash64(lit(seed), *group_cols, "value"))
        .mapInPandas(resample_partition, partial_sums_schema)
        .groupBy(*group_cols, "resample")
        .agg(F.sum("size").alias("size"), F.sum("total").alias("total"))
    )
    size_diff = col("count") - col("size")
    resample_mean = (col("total") + size_diff * col("mean")) / col("count")

    def compute_bound(quantile: float) -> Column:
        percentile = F.round(F.percentile(resample_mean, quantile), _DECIMALS)
        return least(greatest(percentile, "lowest"), "highest")

    tail_prob = (1 - confidence) / 2
    return (
        resamples_df.join(observed_df, group_cols)
        .groupBy(*observed_df.columns)
        .agg(
            compute_bound(tail_prob).alias("ci_low"),
            compute_bound(1 - tail_prob).alias("ci_high"),
        )
        .drop("lowest", "highest")
    )
