"""Check analyses that have no reference SQL against brute-force results or error bounds."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from floodpulse.jobs import seasonal, surveillance, territory
from floodpulse.jobs.sql import render_sql, statement
from floodpulse.plans import estimates
from floodpulse.workspace import Workspace
from tests.brute_force import assert_is_margin_fit, nearest_site, trimmed_scores
from tests.support import (
    make_admission,
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    rows_of,
    run_sql,
    run_named_sql,
)


def group_monitoring_rows(folder: str, *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in run_named_sql(folder, "build_monitoring"):
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def get_production_volumes(rows: list[dict]) -> list[float]:
    return [row["total_producao_ap"] for row in rows]


def fetch_sql_tuples(folder: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(folder, render_sql(sql)).to_pylist()]


def test_seasonal_report_tables_match_reference_sql(tables):
    report_index = tables.run(seasonal.seasonal_report).collect()
    assert len(report_index) == 8
    assert {row.monitoring_rows for row in report_index} == {
        len(group_monitoring_rows(tables.folder)[()])
    }
    for name, row_count, _ in report_index:
        path = f"{tables.settings.output_dir}/final/seasonal_report/{name}"
        stored_df = tables.spark.read.parquet(path)
        assert stored_df.count() == row_count
        assert_matches_sql(stored_df, tables.folder, statement(name))


def test_outbreak_baseline_uses_same_calendar_month(spark, raw_folder):
    cases_by_day = {
        "20230801": 6,
        "20240801": 8,
        "20250801": 9,
        "20230301": 1,
        "20250301": 5,
    }
    rows = [
        make_admission(
            diag_princ="A09", dt_inter=day, extract_month=date.fromisoformat(day)
        )
        for day, count in cases_by_day.items()
        for _ in range(count)
    ]
    outbreaks_df = surveillance.waterborne_outbreaks(spark, raw_folder(admissions=rows))
    assert rows_of(outbreaks_df) == [("130260", "2025-03", 5, 2, 0.5)]


def test_iterated_low_outliers(tables):
    expected = [
        (
            row["cnes"],
            row["competencia"],
            municipality,
            retained,
            score,
            round(score, 9) < -1.5,
        )
        for (municipality,), rows in group_monitoring_rows(
            tables.folder, "no_municipio"
        ).items()
        for row, (retained, score) in zip(
            rows, trimmed_scores(get_production_volumes(rows))
        )
    ]
    assert_same_rows(tables.run(surveillance.iterated_low_outliers).collect(), expected)


def test_facility_month_effects(tables):
    fitted = rows_of(tables.run(surveillance.facility_month_effects))
    positive_production_sql = """SELECT cnes, competencia, total_producao_ap
        FROM $build_monitoring WHERE total_producao_ap > 0"""
    assert_same_rows(
        [row[:3] for row in fitted],
        fetch_sql_tuples(tables.folder, positive_production_sql),
    )
    assert_is_margin_fit([row[:4] for row in fitted])
    assert [row[4] for row in fitted] == pytest.approx(
        [row[2] / row[3] for row in fitted]
    )


def test_nearest_referral_facility(tables):
    facilities = fetch_sql_tuples(
        tables.folder,
        """SELECT cnes, is_ubs_fluvial, capacidade_real_sus,
            if(abs($number(latitude)) <= 90, $number(latitude), NULL) AS north,
            if(abs($number(longitude)) <= 180, $number(longitude), NULL) AS east
        FROM $build_facilities""",
    )
    beds = {
        cnes: capacity
        for cnes, is_river_unit, capacity, *_ in facilities
        if not is_river_unit
    }
    sites = [
        (cnes, *coords) for cnes, _, _, *coords in facilities if beds.get(cnes, 0) > 0
    ]
    expected = []
    for cnes, is_river_unit, _, *coords in facilities:
        if is_river_unit:
            site, distance = nearest_site(coords, sites)
            expected.append((cnes, site, beds.get(site), distance))
    assert_same_rows(
        tables.run(territory.nearest_referral_facility).collect(), expected
    )


def test_approx_quantiles_are_within_rank_error_bound(tables):
    rows_by_season = group_monitoring_rows(tables.folder, "estacao_amazonica")
    quantiles = rows_of(tables.run(seasonal.approx_production_quantiles))
    assert len(quantiles) == 5 * len(rows_by_season)
    for season, percentile, count, estimate in quantiles:
        values = np.sort(get_production_volumes(rows_by_season[season,]))
        ranks = np.flatnonzero(values == estimate) + 1
        assert count == len(values)
        assert np.abs(ranks - count * percentile / 100).min() <= 0.001 * count + 1


def test_bootstrap_intervals_are_close_to_numpy_reference(tables):
    rows_by_segment = group_monitoring_rows(
        tables.folder, "estacao_amazonica", "is_ubs_fluvial"
    )
    intervals = rows_of(tables.run(seasonal.bootstrap_segment_intervals))
    assert len(intervals) == len(rows_by_segment)
    for *segment, count, mean, lower, upper in intervals:
        values = get_production_volumes(rows_by_segment[tuple(segment)])
        means = np.random.default_rng(1).choice(values, (8000, count)).mean(axis=1)
        expected_ci = np.percentile(means, [2.5, 97.5])
        assert (count, mean) == (len(values), pytest.approx(np.mean(values)))
        assert [lower, upper] == pytest.approx(
            list(expected_ci), abs=0.15 * np.ptp(expected_ci)
        )


@pytest.fixture(params=["large", "awkward"])
def folder(request, awkward_folder) -> str:
    """Raw tables with high enough cardinality to make sketches approximate, or with edge cases."""
    return data_dir("sf0.1") if request.param == "large" else awkward_folder


def test_approx_patients_reached_is_within_five_percent(spark, folder):
    exact = fetch_sql_tuples(
        folder,
        """WITH dated AS (
            SELECT $code(ufmun) AS town, $stripped(proc_id) AS marker, cns_pac,
                coalesce(dt_atend, cmp) AS period, $period_month(period) AS competencia,
                if(dt_atend IS NULL, right($stripped(cmp), 2), competencia[6:7]) AS digits,
                if(digits BETWEEN '07' AND '11', 'Vazante', 'Cheia') AS season
            FROM production
        )
        SELECT town, coalesce(season, 'ALL') AS scope, count(*), count(DISTINCT cns_pac)
        FROM dated
        WHERE $is_marker(marker) AND town || competencia || cns_pac IS NOT NULL
        GROUP BY town, ROLLUP (season)""",
    )
    estimated = rows_of(territory.approx_patients_reached(spark, folder))
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in sorted(exact)
    ]
    assert estimated == expected


def test_distinct_patient_estimate_is_invariant_to_duplicates_and_partitioning(spark):
    production_df = Workspace(spark, data_dir("sf0.1")).production_with_patients()
    baseline, with_duplicates = (
        rows_of(estimates.estimate_distinct_patients(df).drop("records"))
        for df in (
            production_df.coalesce(1),
            production_df.union(production_df).repartition(7),
        )
    )
    assert baseline == with_duplicates


def test_frequent_diagnoses_include_all_above_one_percent(spark, folder):
    exact = fetch_sql_tuples(
        folder,
        """SELECT extract_month, upper($code(cidpri)) AS code, count(*),
            (sum(count(*)) OVER (PARTITION BY extract_month))::BIGINT
        FROM production WHERE code IS NOT NULL GROUP BY extract_month, code""",
    )
    estimated = rows_of(surveillance.approx_frequent_diagnoses(spark, folder))
    reported = {row[:2]: row[2:] for row in estimated}
    assert reported.keys() <= {row[:2] for row in exact}
    for month, code, count, total in exact:
        if (month, code) in reported:
            assert count >= 0.005 * total
            assert reported[month, code] == (
                pytest.approx(count, abs=0.005 * total),
                total,
            )
        else:
            assert count < 0.01 * total
