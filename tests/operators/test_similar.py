import math
from random import Random

import pytest

from floodpulse.operators.similar import join_nearest_earlier
from tests.support import assert_same_rows, make_df

SCHEMA = "id long, kind string, x double, y double, month int"


def nearest(spark, rows: list[tuple], candidates: list[tuple], k: int) -> list:
    dfs = (make_df(spark, SCHEMA, data) for data in (rows, candidates))
    joined_df = join_nearest_earlier(*dfs, "id", ["kind"], ["x", "y"], "month", k)
    return joined_df.select("id", "nearest").collect()


@pytest.mark.parametrize("k", [1, 4])
def test_matches_brute_force_with_dense_clusters_ties_and_outliers(spark, request, k):
    rng = Random(k)
    points = [(0.0, 0.0)] * 300 + [(9, 9), (None, 1)]
    points += [(rng.gauss(2, 0.02), rng.gauss(-3, 0.02)) for _ in range(300)]
    points += [(rng.randint(-5, 5), rng.randint(0, 6)) for _ in range(300)]
    rows = [
        (row_id, rng.choice(["a", "a", "a", None]), *point, rng.randint(1, 6))
        for row_id, point in enumerate(rng.sample(points, len(points)))
    ]
    candidates = rows[::2]

    def find_expected_neighbors(_, kind, x, y, month) -> list[tuple]:
        return sorted(
            (round(math.dist((x, y), candidate[2:4]), 9), candidate[0])
            for candidate in candidates
            if None not in (x, candidate[2])
            and candidate[1] == kind
            and candidate[4] < month
        )[:k]

    if k == 1:
        request.getfixturevalue("no_broadcasts")
    actual = nearest(spark, rows, candidates, k)
    assert_same_rows(actual, [(row[0], find_expected_neighbors(*row)) for row in rows])


def test_no_candidates_returns_empty_neighbor_list(spark):
    assert nearest(spark, [(1, "a", 0.0, 0.0, 1)], [], 3) == [(1, [])]
