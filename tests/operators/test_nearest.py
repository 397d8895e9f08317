from random import Random

import pytest

from floodpulse.operators.nearest import join_nearest_site
from tests.brute_force import nearest_site
from tests.support import make_df, rows_of

LOCATION_SCHEMA = "id int, latitude double, longitude double"


def assert_matches_brute_force(spark, origins: list[tuple], sites: list[tuple]) -> None:
    origins, sites = (
        [(n, *coords) for n, coords in enumerate(rows)] for rows in (origins, sites)
    )
    joined_df = join_nearest_site(
        make_df(spark, LOCATION_SCHEMA, origins),
        make_df(spark, LOCATION_SCHEMA, sites),
        "id",
    )
    rows = rows_of(joined_df, "id", "site.id", "distance_km")
    expected = [nearest_site(origin[1:], sites) for origin in origins]
    assert [site for _, site, _ in rows] == [site for site, _ in expected]
    assert [km for _, _, km in rows] == pytest.approx(
        [km for _, km in expected], abs=1e-6
    )


def test_handles_dense_cluster_among_sparse_locations(spark):
    rng = Random(7)

    def make_locations(count: int) -> list[tuple]:
        clustered = [
            (rng.gauss(-3.1, 0.002), rng.gauss(-60, 0.002)) for _ in range(count)
        ]
        scattered = [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)
        ]
        return clustered + scattered + [(-3.1, -60.0)] * count

    assert_matches_brute_force(spark, make_locations(100), make_locations(300))


def test_handles_poles_antimeridian_ties_and_null_coordinates(spark):
    sites = [(0, 11), (0, 9), (0, -179.9), (0, 178), (89.9, 170), (88, -10), (None, 10)]
    origins = [(0, 10), (0, 179.9), (89.8, -10), (-90, 0), (0, 9), (None, 3), (3, None)]
    assert_matches_brute_force(spark, origins, sites)


def test_handles_sites_closer_than_finest_grid_resolution(spark):
    assert_matches_brute_force(spark, [(1, 1)], [(0, 0), (1e-200, 0), (50, 50)])


@pytest.mark.parametrize("sites", [[], [(5, 5)]])
def test_handles_zero_or_one_site(spark, sites):
    assert_matches_brute_force(spark, [(1, 1), (5, 5)], sites)
