"""Single-pass approximate aggregations using mergeable sketches with fixed-size state per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from floodpulse import labels
from floodpulse.functions.text import clean_code
from floodpulse.operators.shaping import drop_null_rows

PERCENTILES = (25, 50, 75, 95, 99)

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# 2**13 HyperLogLog registers give distinct counts with a standard error of about 1.2%.
_REGISTER_BITS = 13

# Tracking this many codes keeps the count error within about 0.1% of the month's records.
_TRACKED_CODES = 3000


def estimate_production_quantiles(
    monitoring: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of monthly facility production in each season."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles_df = monitoring.groupBy("estacao_amazonica").agg(
        count("*").alias("facility_months"),
        percentile_approx("total_producao_ap", fractions, _QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    percentile_estimates = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    return quantiles_df.select(
        "*", percentile_estimates.alias("percentile", "estimate")
    ).select("estacao_amazonica", "percentile", "facility_months", "estimate")


def estimate_distinct_patients(production: DataFrame) -> DataFrame:
    """Estimate distinct patients per municipality, by season and across ``ALL`` seasons.

    The overall estimate merges the seasonal sketches, so a patient seen in both counts once.
    """
    cleaned_df = production.withColumn("ufmun", clean_code("ufmun"))
    # Hash the pseudonyms first because the sketch would skip empty strings.
    sketches_df = (
        drop_null_rows(cleaned_df, ["cns_pac", "competencia", "ufmun"])
        .groupBy("ufmun", "estacao_amazonica")
        .agg(
            count("*").alias("records"),
            hll_sketch_agg(xxhash64("cns_pac"), _REGISTER_BITS).alias("sketch"),
        )
    )
    # An unmerged sketch's estimate depends on insertion order. Unioning it with itself leaves
    # only the registers, which makes the estimate deterministic for a given set of patients.
    merged_sketch = hll_union_agg("sketch")
    distinct_patients = hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))
    season_labels = explode(array("estacao_amazonica", lit(labels.ALL)))
    return (
        sketches_df.withColumn("estacao_amazonica", season_labels)
        .groupBy("ufmun", "estacao_amazonica")
        .agg(
            F.sum("records").alias("records"),
            distinct_patients.alias("patients"),
        )
    )


def find_frequent_diagnoses(
    raw_production: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find diagnosis codes present in at least ``min_share`` of an extract month's coded records.

    The threshold is set 25% below ``min_share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    diagnoses_df = raw_production.select(
        "extract_month", clean_code("cidpri", upper=True).alias("cidpri")
    )
    max_candidates = int(1 / threshold) + 1
    top_codes = call_function(
        "approx_top_k",
        col("cidpri"),
        lit(max_candidates),
        lit(max(_TRACKED_CODES, 20 * max_candidates)),
    )
    monthly_df = (
        drop_null_rows(diagnoses_df, ["cidpri"])
        .groupBy("extract_month")
        .agg(count("*").alias("coded_records"), top_codes.alias("leaders"))
    )
    code_counts_df = monthly_df.select(
        "extract_month", inline("leaders").alias("cidpri", "records"), "coded_records"
    )
    return code_counts_df.where(col("records") >= threshold * col("coded_records"))
