"""Grid-based k-nearest-neighbour search over item damage, rof and cpu.

Points are hashed into a grid, and a query probes only the cells within its search radius (``reach``). If ``k``
neighbours lie within that radius, they are the true nearest ones; otherwise the query is retried with a larger radius,
and finally against its whole group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    cbrt,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    lit,
    percentile_approx,
    rint,
    struct,
    when,
)

from setsearch.functions.numeric import round6
from setsearch.operators.ranking import top_per
from setsearch.runtime import materialize, spread

# Per-axis distance weights: 0.01 of damage or rof counts as much as 5 of cpu.
AXIS_SCALES = {"damage": 100.0, "rof": 100.0, "cpu": 0.2}

MAX_POINTS_PER_CELL = 256
_GRID_SCALE_FACTOR = 4
_MAX_REFINEMENTS = 12
_CELL_COLUMNS = [f"_cell_{axis}" for axis in AXIS_SCALES]


def squared_distance(left: Column, right: Column) -> Column:
    """Return the scaled squared Euclidean distance between two structs of damage, rof and cpu."""
    deltas = [(left[axis] - right[axis]) * scale for axis, scale in AXIS_SCALES.items()]
    return sum(delta * delta for delta in deltas)


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    by: Sequence[str],
    differ: Sequence[str],
    k: int = 1,
    slack: float = 0.0,
    cell_points: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Pair each query with the ``k`` nearest points in its group that differ from it in every column of ``differ``.

    Both inputs must have a unique ``row_id``, and points must be unique on ``differ`` within a group. The result has
    the structs ``query`` and ``point`` and a ``rank``, ordered by squared distance to six decimals, then by ``row_id``.

    A positive ``slack`` makes the search approximate: a neighbour may be that fraction farther away than the true one.
    In return, a query far from a dense cluster is compared with only a few of its points.
    """
    points = materialize(points.select(*by, struct(*points.columns).alias("point")))
    pending_queries = queries.select(
        *by, "row_id", struct(*queries.columns).alias("query")
    )
    grid = _build_initial_grid(points, by, k, cell_points)
    query = col("query")
    point = col("point")
    radius = col("reach")
    is_eligible = reduce(
        lambda acc, name: acc & (query[name] != point[name]), differ, lit(True)
    )
    is_exhaustive = radius == math.inf
    is_within_radius = is_exhaustive | (col("squared") + 1e-6 < radius * radius)
    is_resolved = is_exhaustive | (count("*").over(Window.partitionBy("row_id")) == k)

    results = []
    while True:
        probes = pending_queries.join(grid, list(by))
        for axis, cell_col in zip(AXIS_SCALES, _CELL_COLUMNS, strict=True):
            cell_bounds = array(
                _cell_index(query, axis, -0.5), _cell_index(query, axis, 0.5)
            )
            probes = probes.withColumn(cell_col, explode(array_distinct(cell_bounds)))
        candidates = _prune_colocated_points(
            _assign_grid_cells(points, grid, by), by, differ, k, slack
        )
        pairs = (
            spread(probes, "row_id")
            .join(candidates, [*by, *_CELL_COLUMNS])
            .where(is_eligible)
        )
        distances = pairs.select(
            "row_id",
            query,
            point,
            radius,
            round6(squared_distance(query, point)).alias("squared"),
        )
        nearest = top_per(
            distances.where(is_within_radius),
            ["row_id"],
            ["squared", point["row_id"]],
            k,
        )
        results.append(
            materialize(
                nearest.withColumn("settled", is_resolved)
                .where("settled")
                .select(query, point, "rank")
            )
        )

        next_radius = when(
            radius * _GRID_SCALE_FACTOR < col("extent"), radius * _GRID_SCALE_FACTOR
        ).otherwise(math.inf)
        grid = materialize(
            grid.where(radius < math.inf).withColumns(
                {"cleared": radius, "reach": next_radius}
            )
        )
        if grid.isEmpty():
            break
        unresolved = pending_queries.join(
            results[-1].select("query.row_id"), "row_id", "left_anti"
        )
        pending_queries = materialize(unresolved.join(grid, list(by), "left_semi"))
        if pending_queries.isEmpty():
            break
    return reduce(DataFrame.unionByName, results)


def _cell_index(item: Column, axis: str, offset: float = 0.0) -> Column:
    """Return the cell index along ``axis``. Cells are twice the radius wide, so a query probes at most two per axis."""
    radius = col("reach")
    return when(
        radius < math.inf, floor(item[axis] * AXIS_SCALES[axis] / (2 * radius) + offset)
    ).otherwise(0)


def _assign_grid_cells(
    points: DataFrame, grid: DataFrame, by: Sequence[str]
) -> DataFrame:
    cell_indices = {
        cell_col: _cell_index(col("point"), axis)
        for axis, cell_col in zip(AXIS_SCALES, _CELL_COLUMNS, strict=True)
    }
    return points.join(grid, list(by)).withColumns(cell_indices)


def _build_initial_grid(
    points: DataFrame, by: Sequence[str], k: int, cell_points: int
) -> DataFrame:
    """Choose each group's initial radius so that no cell has more than ``cell_points`` distinct positions."""
    axis_ranges = [
        percentile_approx(col("point")[axis] * scale, [0.01, 0.99], 200)
        for axis, scale in AXIS_SCALES.items()
    ]
    extent = greatest(*[bounds[1] - bounds[0] for bounds in axis_ranges], lit(1.0))
    uniform_radius = col("extent") * cbrt(k / col("count")) / 2
    grid = materialize(
        points.groupBy(*by)
        .agg(count("*").alias("count"), extent.alias("extent"))
        .withColumn(
            "reach",
            when(col("count") > cell_points, uniform_radius).otherwise(math.inf),
        )
        .select(*by, "extent", "reach", lit(0.0).alias("cleared"))
    )
    for _ in range(_MAX_REFINEMENTS):
        gridded_points = _assign_grid_cells(
            points, grid.where(col("reach") < math.inf), by
        )
        cell_counts = gridded_points.groupBy(*by, *_CELL_COLUMNS).agg(
            count_distinct(*[f"point.{axis}" for axis in AXIS_SCALES]).alias("count")
        )
        dense_groups = (
            cell_counts.where(col("count") > cell_points)
            .select(*by, lit(_GRID_SCALE_FACTOR).alias("shrink"))
            .distinct()
        )
        if dense_groups.isEmpty():
            break
        refined_radius = coalesce(col("reach") / col("shrink"), "reach")
        grid = materialize(
            grid.join(dense_groups, list(by), "left")
            .withColumn("reach", refined_radius)
            .drop("shrink")
        )
    return grid


def _prune_colocated_points(
    gridded_points: DataFrame,
    by: Sequence[str],
    differ: Sequence[str],
    k: int,
    slack: float,
) -> DataFrame:
    """Keep only enough points per bucket (``spot``) for any query to find ``k`` eligible neighbours.

    A bucket is one position or, with slack, a cube that is small relative to the radius already searched (``cleared``).
    """
    bucket_width = col("cleared") * slack / (1 + slack) / math.sqrt(len(AXIS_SCALES))
    point = col("point")
    bucket_coords = [
        when(bucket_width > 0, rint(point[axis] * scale / bucket_width)).otherwise(
            point[axis]
        )
        for axis, scale in AXIS_SCALES.items()
    ]
    bucketed = gridded_points.select(
        *by, *_CELL_COLUMNS, array(*bucket_coords).alias("spot"), "point"
    )
    bucket_key = [*by, *_CELL_COLUMNS, "spot"]
    max_per_value = k + len(differ) - 1
    if len(differ) > 1:
        for name in differ:
            bucketed = top_per(
                bucketed,
                [*bucket_key, f"point.{name}"],
                [point["row_id"]],
                max_per_value,
            )
    return top_per(
        bucketed, bucket_key, [point["row_id"]], k + max_per_value * len(differ)
    ).select(*by, *_CELL_COLUMNS, "point")
