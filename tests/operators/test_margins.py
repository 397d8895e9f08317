import tracemalloc
from random import Random

import pandas as pd
import pytest

from floodpulse.operators.margins import with_expected
from tests.brute_force import assert_is_margin_fit
from tests.support import make_df, rows_of


def fitted(spark, rows: list[tuple]) -> list[tuple]:
    panel_df = make_df(spark, "unit int, period int, value double", rows)
    return rows_of(with_expected(panel_df, "unit", "period", "value"))


def test_balanced_panel_fit_is_normalized_product_of_margins(spark):
    rows = fitted(spark, [(1, 1, 10), (1, 2, 30), (2, 1, 40), (2, 2, 20)])
    assert [row[-1] for row in rows] == pytest.approx([20, 20, 30, 30])


def test_fit_handles_missing_cells_outlier_unit_and_disconnected_groups(spark):
    rng = Random(8)
    rows = [
        (unit, period, rng.lognormvariate(3, 1) * (1e6 if unit == 0 else 1))
        for unit in range(60)
        for period in rng.sample(range(24), rng.randint(1, 12))
    ]
    rows += [(100, 50, 3), (100, 51, 0.5), (101, 51, 8), (102, 60, 2)]
    assert_is_margin_fit(fitted(spark, rows))


def test_long_chain_of_minimally_overlapping_units_is_fitted_exactly(spark):
    rng = Random(9)
    rows = [
        (unit, unit + step, rng.uniform(1, 200))
        for unit in range(40)
        for step in (0, 1)
    ]
    assert [row[-1] for row in fitted(spark, rows)] == pytest.approx(
        [row[-1] for row in rows]
    )


def test_empty_panel_returns_no_rows(spark):
    assert fitted(spark, []) == []


def test_fits_many_periods_without_quadratic_memory(spark):
    rng, num_months = Random(3), 7008
    rows = [
        (unit, period, rng.uniform(1, 200))
        for unit in range(num_months // 4)
        for period in {
            *range(4 * unit, 4 * unit + 4),
            *rng.sample(range(num_months), 8),
        }
    ]
    tracemalloc.start()
    try:
        result = fitted(spark, rows)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < num_months * num_months

    result_pdf = pd.DataFrame(result, columns=["unit", "period", "value", "expected"])
    for margin in ("unit", "period"):
        totals = result_pdf.groupby(margin).sum()
        assert totals["expected"].tolist() == pytest.approx(totals["value"].tolist())
