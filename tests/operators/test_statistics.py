from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col

from floodpulse.operators import statistics
from floodpulse.operators.bootstrap import bootstrap_mean_intervals
from tests.brute_force import trimmed_scores
from tests.support import assert_same_rows, make_df, rows_of


def make_grouped_values(spark, **groups):
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    return make_df(spark, "kind string, value double", rows)


def test_box_stats_of_small_groups(spark):
    df = make_grouped_values(
        spark, squares=[1, 4, 9, 16], single=[5], spiked=[-50, 1, 2, 2, 3, 99]
    )
    assert rows_of(statistics.box_stats(df, "kind", "value")) == [
        ("single", 1, 5, 5, 5, 5, 5, 0, 0),
        ("spiked", 6, 1.25, 2, 2.75, 1, 3, 1, 1),
        ("squares", 4, 3.25, 6.5, 10.75, 1, 16, 0, 0),
    ]


def test_quartiles_across_partitions_match_numpy(spark, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    values = np.random.default_rng(1).lognormal(4, 1, 5002).round(1)
    stats = statistics.box_stats(
        make_grouped_values(spark, all=values), "kind", "value"
    ).first()
    assert [stats.q1, stats.q2, stats.q3] == pytest.approx(
        np.percentile(values, [25, 50, 75])
    )


def test_zscore_at_threshold_is_not_low_regardless_of_row_order(spark):
    permuted_groups = {
        f"on{n}": values
        for n, values in enumerate(set(permutations([100, 100, 100, 0])))
    }
    df = make_grouped_values(
        spark, below=[100] * 4 + [0], single=[3], equal=[0.1] * 7, **permuted_groups
    )
    scored_df = statistics.with_group_zscore(df, "kind", "value", "z")
    assert rows_of(scored_df.where(statistics.is_low_score("z", -1.5)), "kind") == [
        ("below",)
    ]
    assert set(rows_of(scored_df.where("kind IN ('single', 'equal')"), "z")) == {(0,)}


@pytest.mark.parametrize("max_passes", [1, 10])
def test_trimmed_zscores_match_brute_force(spark, max_passes):
    groups = {
        "never_settles": [*range(40), *(10.0**power for power in range(3, 16))],
        "both_sides": [-900, *range(30), 950, 5000],
        "ends_equal": [5] * 20 + [400],
        "single": [1],
    }
    scored_df = statistics.with_trimmed_zscore(
        make_grouped_values(spark, **groups),
        "kind",
        "value",
        "z",
        max_passes=max_passes,
    )
    expected = [
        (name, float(value), *result)
        for name, values in groups.items()
        for value, result in zip(values, trimmed_scores(values, max_passes))
    ]
    assert_same_rows(scored_df.collect(), expected)


def test_within_unit_effect_matches_least_squares_with_dummies(spark):
    rng = np.random.default_rng(2)
    units = rng.integers(0, 8, 90)
    treated = rng.random(90) < 0.4
    outcomes = units - 0.7 * treated + rng.normal(size=90)
    rows = [
        ("mixed", *row)
        for row in zip(units.tolist(), treated.tolist(), outcomes.tolist())
    ]
    rows += [
        ("one_season", 1, True, 1.0),
        ("one_season", 1, True, 2.0),
        ("one_season", 2, False, 0),
    ]
    rows += [("exact", 1, True, 1.0), ("exact", 1, False, 3.0)]
    df = make_df(spark, "kind string, unit int, treated boolean, outcome double", rows)
    fit_df = statistics.within_unit_effect(
        df, "kind", "unit", col("outcome"), col("treated")
    )

    design = np.column_stack([treated, np.eye(8)[units]])
    coefficients, rss = np.linalg.lstsq(design, outcomes)[:2]
    std_error = np.sqrt(rss[0] / (90 - 9) * np.linalg.inv(design.T @ design)[0, 0])
    expected = [
        ("mixed", 90, 8, coefficients[0], std_error),
        ("one_season", 3, 2, None, None),
        ("exact", 2, 1, -2.0, None),
    ]
    assert_same_rows(fit_df.collect(), expected)


def test_bootstrap_approximates_reference_intervals_and_is_deterministic(spark):
    rng = np.random.default_rng(4)
    samples = {
        "skewed": rng.lognormal(3, 1.2, 400).round(),
        "small": rng.exponential(9, 30),
        "one_giant": np.append(rng.integers(0, 50, 199), 90_000),
    }
    df = make_grouped_values(spark, equal=[0.1] * 3, single=[7], pair=[1, 2], **samples)
    intervals = rows_of(
        bootstrap_mean_intervals(df, ["kind"], "value"), "kind", "ci_low", "ci_high"
    )
    bounds = {name: (low, high) for name, low, high in intervals}

    assert (bounds["equal"], bounds["single"], bounds["pair"]) == (
        (0.1, 0.1),
        (7, 7),
        (1, 2),
    )
    for name, values in samples.items():
        means = rng.choice(values, (40_000, len(values))).mean(axis=1)
        expected = np.percentile(means, [2.5, 97.5])
        assert bounds[name] == pytest.approx(expected, abs=0.15 * np.ptp(expected))
    rerun_df = bootstrap_mean_intervals(df.repartition(5), ["kind"], "value")
    assert rows_of(rerun_df, "kind", "ci_low", "ci_high") == intervals
