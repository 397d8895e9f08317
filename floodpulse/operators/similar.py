"""Exact k-nearest neighbour search over earlier rows, without a cross join.

Candidates are indexed by a grid that is refined on each pass. Each cell stores its bounding box and
its earliest point. Those points give an upper bound on the distance to a query's ``k``-th
neighbour, and cells beyond that bound or without an earlier candidate are pruned. Once all its
remaining cells are small, the query is compared with their candidates. Dense regions cost a few
more passes, and rows with the same point and time are deduplicated into one query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nth_value,
    sort_array,
    sqrt,
    struct,
    transform,
)

from floodpulse.errors import InputError
from floodpulse.operators.joins import attach
from floodpulse.operators.shaping import drop_null_rows
from floodpulse.storage import materialize

# Each pass splits a cell in four along every axis. The finest level exhausts double precision.
_SPLITS_PER_AXIS = 4
_FINEST_LEVEL = 26
_POINTS_PER_SMALL_CELL = 24

# Distances equal to this many decimals are ties, so pruning allows that tolerance.
_DECIMALS = 9
_TIE_TOLERANCE = 2 * 10**-_DECIMALS


def join_nearest_earlier(
    df: DataFrame,
    candidates: DataFrame,
    candidate_id: str,
    group_cols: Sequence[str],
    feature_cols: Sequence[str],
    time: str,
    k: int,
) -> DataFrame:
    """Add each row's ``nearest`` candidates from the same group with a strictly earlier time.

    ``nearest`` is an array of up to ``k`` structs, sorted by Euclidean ``distance`` and then ``id``.
    It is empty for a row with a null feature or time. ``time`` should have low cardinality, such as
    months: the cost per point grows with the number of distinct times at which it has candidates.
    """
    if k < 1:
        raise InputError("k must be at least 1")
    search_key = struct(
        struct(*group_cols).alias("group"),
        array(*(col(column).cast("double") for column in feature_cols)).alias("point"),
        col(time).alias("time"),
    )

    def with_search_key(table: DataFrame) -> DataFrame:
        return drop_null_rows(table, [*feature_cols, time]).withColumn(
            "_spot", search_key
        )

    # Among candidates with the same group, point and time, only the first k can be selected.
    pruned_candidates = materialize(
        with_search_key(candidates)
        .select("_spot.*", col(candidate_id).alias("id"))
        .transform(_top_k_per_key, ["group", "point", "time"], ["id"], k)
    )
    extent = array_max(transform("point", lambda value: F.abs(value)))
    grid = _Grid(
        len(feature_cols), pruned_candidates.agg(F.max(extent)).first()[0] or 1.0
    )
    # Materialize a numeric surrogate key per query, since it sorts much faster than the struct.
    distinct_keys = with_search_key(df).select("_spot").distinct()
    queries = materialize(
        distinct_keys.withColumn("query", monotonically_increasing_id())
    )
    leaf_cells = _search_grid(queries, pruned_candidates, grid, k)

    cell_ids = array(*map(grid.cell, range(1, len(leaf_cells) + 1)))
    candidates_by_cell = pruned_candidates.select(
        explode(cell_ids).alias("cell"), "point", "time", "id"
    )
    nearest = (
        attach(
            _repartition_by_query(reduce(DataFrame.union, leaf_cells)),
            candidates_by_cell,
            ["cell"],
            "inner",
        )
        .withColumn("distance", grid.distance("point", "point"))
        .where((col("time") < col("_spot.time")) & (col("distance") <= col("reach")))
        .withColumn("distance", F.round("distance", _DECIMALS))
        .transform(_top_k_per_key, ["query"], ["distance", "id"], k)
        .groupBy("query", "_spot")
        .agg(sort_array(collect_list(struct("distance", "id"))).alias("nearest"))
        .drop("query")
    )
    joined = attach(df.withColumn("_spot", search_key), nearest, ["_spot"]).drop(
        "_spot"
    )
    return joined.withColumn("nearest", coalesce("nearest", array()))


@dataclass(frozen=True)
class _Grid:
    dimensions: int
    extent: float

    def cell(self, level: int) -> Column:
        """Return the cell ID for ``group`` and ``point``. At level 0, each group is one cell."""
        width = self.extent / _SPLITS_PER_AXIS**level
        indices = (
            [floor(value / width) for value in self.coordinates("point")]
            if level
            else []
        )
        return struct("group", array(lit(level).cast("long"), *indices).alias("steps"))

    def coordinates(self, point: str) -> Iterable[Column]:
        return (col(point)[axis] for axis in range(self.dimensions))

    def distance(self, low: str, high: str) -> Column:
        """Return the distance from the query to a bounding box, which may be a single point."""
        axis_values = zip(*map(self.coordinates, ("_spot.point", low, high)))
        deltas = (
            greatest(start - coord, coord - end, lit(0))
            for coord, start, end in axis_values
        )
        return sqrt(reduce(add, (delta * delta for delta in deltas)))

    def cells(self, points: DataFrame, level: int) -> DataFrame:
        """Return the parent, point count, bounding box and earliest point per non-empty cell."""

        def box_corner(agg_fn: Callable[[Column], Column]) -> Column:
            return array(*map(agg_fn, self.coordinates("point")))

        parent = self.cell(level - 1)
        cell = self.cell(level)
        return points.groupBy(parent.alias("parent"), cell.alias("cell")).agg(
            count("*").alias("points"),
            box_corner(F.min).alias("low"),
            box_corner(F.max).alias("high"),
            F.min(struct("time", "point")).alias("earliest"),
        )


def _search_grid(
    queries: DataFrame, candidates: DataFrame, grid: _Grid, k: int
) -> list[DataFrame]:
    """Return, per level, the cells and search radius (``reach``) of queries that finish there."""
    points = candidates.groupBy("group", "point").agg(F.min("time").alias("time"))
    frontier = queries.select("*", "_spot.group").select(
        "query", "_spot", grid.cell(0).alias("parent"), lit(float("inf")).alias("reach")
    )
    query_window = (
        Window.partitionBy("query")
        .orderBy("sure")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    has_large_cell = F.max("points").over(query_window) > _POINTS_PER_SMALL_CELL
    leaf_cells = []
    is_within_radius = col("gap") <= col("reach")
    for level in range(1, _FINEST_LEVEL + 1):
        needs_refinement = has_large_cell & (level < _FINEST_LEVEL)
        cells = grid.cells(points, level)
        candidate_cells = materialize(
            attach(_repartition_by_query(frontier), cells, ["parent"], "inner")
            .withColumn("gap", grid.distance("low", "high"))
            .where((col("earliest.time") < col("_spot.time")) & is_within_radius)
            .withColumn(
                "sure",
                grid.distance("earliest.point", "earliest.point") + _TIE_TOLERANCE,
            )
            .withColumn(
                "reach", least("reach", nth_value("sure", k).over(query_window))
            )
            .where(is_within_radius)
            .select(
                "query", "_spot", "cell", "reach", needs_refinement.alias("is_open")
            )
        )
        leaf_cells.append(candidate_cells.where(~col("is_open")))
        frontier = (
            candidate_cells.where("is_open")
            .drop("is_open")
            .withColumnRenamed("cell", "parent")
        )
        if frontier.isEmpty():
            break
    return leaf_cells


def _repartition_by_query(cells: DataFrame) -> DataFrame:
    """Repartition across all cores: Spark sizes tasks by bytes, and rows are small but CPU-heavy."""
    return cells.repartition(
        cells.sparkSession.sparkContext.defaultParallelism, "query"
    )


def _top_k_per_key(
    table: DataFrame, keys: Sequence[str], order: Sequence[str], k: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return table.withColumn("place", row_number).where(col("place") <= k).drop("place")
