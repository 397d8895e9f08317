"""Exact geospatial nearest neighbour search without a cross join of origins and sites.

Sites are indexed by a grid that is refined on each pass. For each origin, cells that cannot contain
its nearest site are pruned, and the search ends when every remaining cell holds a single site.
Dense areas therefore cost a few more passes rather than more comparisons. Distances to cells are
computed in three dimensions, so the poles and the antimeridian need no special handling.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    count,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

from floodpulse.operators.counting import dedupe_by_key
from floodpulse.operators.joins import attach, materialize_if_large
from floodpulse.operators.shaping import drop_null_rows
from floodpulse.storage import materialize

EARTH_RADIUS_KM = 6371.0
COORDINATE_COLUMNS = ("latitude", "longitude")

_AXES = ("x", "y", "z")
# Each pass splits a cell into 16 x 16 children. Thirteen passes exhaust double precision.
_SPLITS_PER_AXIS = 16
_FINEST_LEVEL = 13
# Distances equal to this many decimals of a kilometre are ties, so pruning allows that tolerance.
_KM_DECIMALS = 6
_TIE_TOLERANCE = 2 * 10**-_KM_DECIMALS / EARTH_RADIUS_KM


def join_nearest_site(origins: DataFrame, sites: DataFrame, site_id: str) -> DataFrame:
    """Add each origin's nearest ``site`` and the great-circle ``distance_km`` to it.

    Both inputs need ``latitude`` and ``longitude`` in degrees. ``site`` is a struct of the site's
    other columns, and ties go to the smallest ``site_id``. Origins without coordinates get nulls.
    """
    site_cols = [
        site_id,
        *(name for name in sites.columns if name not in (site_id, *COORDINATE_COLUMNS)),
    ]
    valid_sites = drop_null_rows(sites, COORDINATE_COLUMNS).select(
        *COORDINATE_COLUMNS, struct(*site_cols).alias("site")
    )
    unique_sites = dedupe_by_key(valid_sites, COORDINATE_COLUMNS, ["site"])
    points = materialize(unique_sites.withColumn("point", _unit_vector()))
    extent = points.agg(
        *(F.min(name).alias(f"min_{name}") for name in COORDINATE_COLUMNS),
        *(F.max(name).alias(f"max_{name}") for name in COORDINATE_COLUMNS),
    )
    bounds = extent.fillna(0).first().asDict()
    frontier = (
        drop_null_rows(origins, COORDINATE_COLUMNS)
        .select(*COORDINATE_COLUMNS)
        .distinct()
        .withColumns({"origin": _unit_vector(), "parent": _cell_id(0, bounds)})
    )
    leaf_cells = []
    needs_refinement = col("sites") > 1
    for level in range(1, _FINEST_LEVEL + 2):
        candidates = materialize(
            _refine_frontier(
                frontier, materialize_if_large(_summarize_cells(points, level, bounds))
            )
        )
        leaf_cells.append(candidates.where(~needs_refinement))
        if candidates.where(needs_refinement).isEmpty():
            break
        frontier = candidates.where(needs_refinement).select(
            *COORDINATE_COLUMNS, "origin", col("cell").alias("parent")
        )
    return attach(
        origins,
        _select_nearest(reduce(DataFrame.union, leaf_cells)),
        COORDINATE_COLUMNS,
    )


def _unit_vector() -> Column:
    latitude, longitude = (radians(name) for name in COORDINATE_COLUMNS)
    return struct(
        (cos(latitude) * cos(longitude)).alias("x"),
        (cos(latitude) * sin(longitude)).alias("y"),
        sin(latitude).alias("z"),
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return sqrt(reduce(add, (F.pow(component, 2) for component in components)))


def _chord_distance(start: Column, end: Column) -> Column:
    return _euclidean_norm([start[axis] - end[axis] for axis in _AXES])


def _chord_distance_to_box(point: Column, low: Column, high: Column) -> Column:
    deltas = [
        greatest(low[axis] - point[axis], point[axis] - high[axis]) for axis in _AXES
    ]
    return _euclidean_norm([greatest(delta, lit(0)) for delta in deltas])


def _cell_id(level: int, bounds: dict) -> Column:
    """Return the grid cell ID of a position.

    Level 0 is a single cell. Beyond the finest level, each position has its own cell.
    """

    def axis_index(name: str) -> Column:
        if level > _FINEST_LEVEL:
            return col(name)
        low = bounds[f"min_{name}"]
        high = bounds[f"max_{name}"]
        if level == 0 or low == high:
            return lit(0.0)
        num_bins = _SPLITS_PER_AXIS**level
        bin_index = floor((col(name) - low) / (high - low) * num_bins)
        return least(bin_index, lit(num_bins - 1)).cast("double")

    return struct(*(axis_index(name).alias(name) for name in COORDINATE_COLUMNS))


def _summarize_cells(points: DataFrame, level: int, bounds: dict) -> DataFrame:
    """Return the site count, bounding box and a representative site per non-empty cell at a level."""

    def box_corner(agg_fn: Callable[[str], Column]) -> Column:
        return struct(*(agg_fn(f"point.{axis}").alias(axis) for axis in _AXES))

    return points.groupBy(
        _cell_id(level - 1, bounds).alias("parent"),
        _cell_id(level, bounds).alias("cell"),
    ).agg(
        count("*").alias("sites"),
        box_corner(F.min).alias("low"),
        box_corner(F.max).alias("high"),
        F.min(struct("site", "point")).alias("member"),
    )


def _refine_frontier(frontier: DataFrame, cells: DataFrame) -> DataFrame:
    """Replace each frontier cell with the child cells that could contain the nearest site.

    A cell has at most 16 x 16 children. They are joined twice to avoid shuffling them: first to
    compute an upper bound on the nearest distance, then to keep the children within that bound.
    """
    # Repartition explicitly: Spark sizes tasks by bytes, and the frontier is small but CPU-heavy.
    parallelism = frontier.sparkSession.sparkContext.defaultParallelism
    frontier = frontier.repartition(parallelism, *COORDINATE_COLUMNS)
    origin = col("origin")
    upper_bounds = (
        attach(frontier, cells, ["parent"], "inner")
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            (
                F.min(_chord_distance(origin, col("member.point"))) + _TIE_TOLERANCE
            ).alias("reach")
        )
    )
    return (
        attach(
            frontier.join(upper_bounds, list(COORDINATE_COLUMNS)),
            cells,
            ["parent"],
            "inner",
        )
        .where(_chord_distance_to_box(origin, col("low"), col("high")) <= col("reach"))
        .select(*COORDINATE_COLUMNS, "origin", "cell", "sites", "member")
    )


def _select_nearest(candidates: DataFrame) -> DataFrame:
    origin = col("origin")
    point = col("member.point")
    antipodal_chord = _euclidean_norm([origin[axis] + point[axis] for axis in _AXES])
    distance = (
        2 * EARTH_RADIUS_KM * atan2(_chord_distance(origin, point), antipodal_chord)
    )
    site_distances = candidates.select(
        *COORDINATE_COLUMNS,
        F.round(distance, _KM_DECIMALS).alias("rounded"),
        "member.site",
        distance.alias("distance_km"),
    )
    return dedupe_by_key(site_distances, COORDINATE_COLUMNS, ["rounded", "site"]).drop(
        "rounded"
    )
