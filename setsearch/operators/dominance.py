"""Pareto dominance operators over damage, rof and price.

An offer *dominates* another if its damage is no lower, its rof and price are no higher, and at least one value differs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from setsearch.functions.ranges import nodes_holding, nodes_up_to
from setsearch.operators.ranking import with_row_number, top_per
from setsearch.runtime import carry_over, materialize, spread

POINT_COLUMNS = ["damage", "rof", "price"]

PREFILTER_THRESHOLD = 20_000
LAYER_BLOCK_SIZE = 1_024
_GROWTH_FACTOR = 8
_GRID_SIZE = 64


def dominates(one: Column, other: Column) -> Column:
    """Return whether ``one`` dominates ``other``, where both are structs of damage, rof and price."""
    no_worse = (
        (one["damage"] >= other["damage"])
        & (one["rof"] <= other["rof"])
        & (one["price"] <= other["price"])
    )
    any_better = (
        (one["damage"] > other["damage"])
        | (one["rof"] < other["rof"])
        | (one["price"] < other["price"])
    )
    return no_worse & any_better


def k_skyband(
    rows: DataFrame, by: Sequence[str], k: int, sieve_above: int = PREFILTER_THRESHOLD
) -> DataFrame:
    """Return the rows dominated by fewer than ``k`` others in their group, with the exact count in ``beaten_by``.

    Every dominator of a skyband row is itself in the skyband, so rows known to be outside it can be dropped before
    counting. Large inputs are prefiltered in linear passes. Dominators are then counted with equi-joins, which avoids
    an all-pairs comparison.
    """
    points_df = materialize(
        rows.groupBy(*by, *POINT_COLUMNS).agg(count("*").alias("copies"))
    )
    point_count = points_df.count()
    while point_count > sieve_above:
        points_df = carry_over(_prefilter_by_grid(points_df, by, k))
        previous_count = point_count
        point_count = points_df.count()
        if 2 * point_count > previous_count:
            break
    counts_df = _count_dominators(points_df, by, k, point_count.bit_length())
    return rows.join(counts_df.where(col("beaten_by") < k), [*by, *POINT_COLUMNS])


def _prefilter_by_grid(points_df: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Drop points dominated by ``k`` others from strictly better cells of a quantile grid over damage and rof.

    Points are hashed into ``k`` buckets, so finding ``k`` distinct dominators only takes the minimum price per bucket.
    """
    axes = {"x": -col("damage"), "y": col("rof")}
    quantiles = [step / _GRID_SIZE for step in range(1, _GRID_SIZE)]
    sketches = [
        percentile_approx(value, quantiles).alias(axis) for axis, value in axes.items()
    ]
    # Materialize because approximate percentiles can change on recomputation, and both uses of the grid must agree.
    bin_edges_df = materialize(points_df.groupBy(*by).agg(*sketches))

    def bin_index(axis: str) -> Column:
        return F.size(F.filter(axis, lambda edge: edge < axes[axis]))

    binned_df = points_df.join(bin_edges_df, list(by)).withColumns(
        {axis: bin_index(axis) for axis in axes}
    )
    bucket = pmod(xxhash64(*POINT_COLUMNS), lit(k))
    bucket_cols = [f"team_{i}" for i in range(k)]
    min_prices_df = binned_df.groupBy(*by, *axes).agg(
        *[
            F.min(when(bucket == i, col("price"))).alias(name)
            for i, name in enumerate(bucket_cols)
        ]
    )
    for axis in axes:
        worse_cells_df = min_prices_df.withColumn(
            axis, explode(sequence(col(axis) + 1, lit(_GRID_SIZE)))
        )
        min_prices_df = worse_cells_df.groupBy(*by, *axes).agg(
            *[F.min(name).alias(name) for name in bucket_cols]
        )
    is_pruned = reduce(
        lambda acc, name: acc & (col(name) <= col("price")), bucket_cols, lit(True)
    )
    return (
        binned_df.join(min_prices_df, [*by, *axes], "left")
        .where(~is_pruned.eqNullSafe(True))
        .select(*points_df.columns)
    )


def _count_dominators(
    points_df: DataFrame, by: Sequence[str], k: int, levels: int
) -> DataFrame:
    """Count each point's dominators as ``beaten_by``. Counts below ``k`` are exact.

    The points with no worse damage and rof decompose into a few rectangles in rank space, and only the ``k + 1``
    cheapest points of each rectangle are needed.
    """
    for name, axis, value in (
        ("damage", "x", -col("damage")),
        ("rof", "y", col("rof")),
    ):
        ranks_df = with_row_number(
            points_df.select(*by, name).distinct(), by, [value], axis
        )
        points_df = materialize(spread(points_df.join(ranks_df, [*by, name])))

    def explode_rectangles(get_nodes: Callable[[Column, int], Column]) -> DataFrame:
        nodes_df = points_df.withColumns(
            {axis: get_nodes(col(axis), levels) for axis in "xy"}
        )
        exploded_df = nodes_df.withColumn("x", explode("x"))
        return exploded_df.select(
            *by,
            "x",
            explode("y").alias("y"),
            struct(*POINT_COLUMNS, "copies").alias("point"),
        )

    rectangle_key = [*by, "x", "y"]
    cheapest_df = top_per(
        explode_rectangles(nodes_holding), rectangle_key, ["point.price"], k + 1
    ).withColumnRenamed("point", "rival")
    dominator_count = F.sum(
        when(dominates(col("rival"), col("point")), col("rival.copies")).otherwise(0)
    )
    pairs_df = explode_rectangles(nodes_up_to).join(
        cheapest_df.hint("shuffle_hash"), rectangle_key
    )
    return pairs_df.groupBy(*by, *[f"point.{name}" for name in POINT_COLUMNS]).agg(
        dominator_count.alias("beaten_by")
    )


def assign_dominance_layers(
    rows: DataFrame, by: Sequence[str], block_size: int = LAYER_BLOCK_SIZE
) -> DataFrame:
    """Add ``layer_no``: 1 for a group's non-dominated rows, otherwise 1 plus the deepest layer that dominates the row.

    In price order, a row can only be dominated by earlier rows. Each group is therefore split into blocks in that
    order, and each pass processes one block per group. Most groups fit in a single block. Later blocks are compared
    only with the *fronts* of the existing layers instead of all earlier rows, and double in size up to a limit.
    """
    order = [col("price"), -col("damage"), col("rof")]
    output_cols = [*rows.columns, "layer_no"]
    rows = materialize(rows).withColumn("beaten_from", lit(0))
    large_groups_df = materialize(
        rows.groupBy(*by).count().where(col("count") > block_size)
    )
    max_group_size = large_groups_df.agg(F.max("count")).first()[0]
    if max_group_size is None:
        return _assign_block_layers(rows, by, order).select(*output_cols)

    results = [
        _assign_block_layers(
            rows.join(large_groups_df, list(by), "left_anti"), by, order
        )
    ]
    pending_df = carry_over(
        with_row_number(
            rows.join(large_groups_df, list(by), "left_semi"), by, order, "place"
        )
    )
    fronts_df = results[0].select(*by, *POINT_COLUMNS, "layer_no").limit(0)
    start = 0
    size = block_size
    while start < max_group_size:
        block = pending_df.where(col("place").between(start + 1, start + size))
        layered_df = _assign_block_layers(
            _update_dominating_layer(fronts_df, block, by), by, order
        ).unionByName(fronts_df, allowMissingColumns=True)
        layered_df = carry_over(layered_df)
        results.append(layered_df.where(col("place").isNotNull()))
        fronts_df = _compute_layer_fronts(layered_df.select(*fronts_df.columns), by)
        start = start + size
        size = min(2 * size, _GROWTH_FACTOR * block_size)
    return reduce(DataFrame.unionByName, [df.select(*output_cols) for df in results])


def _assign_block_layers(
    block: DataFrame, by: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Assign layers to one block per group, given each row's deepest earlier dominating layer in ``beaten_from``."""
    sort_keys = [key.alias(f"_key_{i}") for i, key in enumerate(order)]
    sorted_rows = sort_array(
        collect_list(
            struct(*sort_keys, *[name for name in block.columns if name not in by])
        )
    )

    def append_layer(layers: Column, row: Column) -> Column:
        dominator_layers = F.filter(layers, lambda _, i: dominates(col("rows")[i], row))
        return array_append(
            layers, greatest(array_max(dominator_layers), row["beaten_from"]) + 1
        )

    layers = aggregate("rows", array().cast("array<int>"), append_layer)
    grouped_df = (
        spread(block, *by)
        .groupBy(*by)
        .agg(sorted_rows.alias("rows"))
        .withColumn("layer_no", layers)
    )
    return grouped_df.select(*by, inline(arrays_zip("rows", "layer_no"))).select(
        *by, "rows.*", "layer_no"
    )


def _compute_layer_fronts(settled: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each layer's Pareto front on damage and rof, which dominates every later row that the layer dominates."""
    damage_window = Window.partitionBy(*by, "layer_no").orderBy(desc("damage"), "rof")
    best_rof = F.min("rof").over(
        damage_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        settled.withColumn("best_rof", best_rof)
        .where("best_rof IS NULL OR rof < best_rof")
        .drop("best_rof")
    )


def _update_dominating_layer(
    fronts_df: DataFrame, block: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Set ``beaten_from`` for each row in the block to the deepest layer whose front dominates it."""
    front_points_df = fronts_df.select(
        *by, struct(*POINT_COLUMNS, "layer_no").alias("rival")
    )
    dominating_layer = when(
        dominates(col("rival"), struct(*POINT_COLUMNS)), col("rival.layer_no")
    ).otherwise(0)
    pairs_df = spread(block, *by, "place").join(front_points_df, list(by), "left")
    return pairs_df.groupBy(*block.drop("beaten_from").columns).agg(
        F.max(dominating_layer).alias("beaten_from")
    )
