"""Partition searches into tiles of bounded size, and prune non-viable tiles before any item is replicated.

A search's candidates are split into strips by damage, and each strip into *blocks* by rof. A *tile* is a combination
of k blocks, with repetition, so every set belongs to exactly one tile. A small search has one block and one tile.

The blocks of a large search are the leaves of a quadtree. Each *node* stores the k best damages, rofs and prices in
its subtree. Combinations of k nodes are refined top-down, one level per shuffle, and a combination is pruned if even
its best-case values fail the caller's predicate: a node chosen j times contributes its j best values. No row holds
more than the root's 16 children, or four children for each of k nodes.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    expr,
    factorial,
    flatten,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    row_number,
    shiftleft,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from setsearch.functions.slots import member_sum, slot_cols
from setsearch.operators.ranking import with_row_number, with_group_aggregates
from setsearch.runtime import carry_over, spread

SETS_PER_TILE = 400_000
MAX_BLOCK_SIZE = 512
# Approximate number of full tiles and of candidates per task, small enough to sort in memory.
TILES_PER_TASK = 4
TASK_CANDIDATES = 200_000
# A search with more tiles than this is always split across tasks.
MAX_UNSPLIT_TILES = 160

# A node ID stores the strip index above this bit and the position in the strip below it. Required items use node -1.
_STRIP_SHIFT = 32
# The root's children form a grid of at most 2 ** _ROOT_BITS nodes per side.
_ROOT_BITS = 2


class SearchShape(NamedTuple):
    """The properties that determine a search's expressions: its set sizes and which optional columns are present."""

    width: int
    smallest: int
    has_contracts: bool
    has_masks: bool
    has_prerequisites: bool

    @classmethod
    def of(cls, candidates: DataFrame, sizes: Sequence[int]) -> SearchShape:
        optional_cols = ("contract_id", "mask", "prerequisite")
        return cls(
            max(sizes),
            min(sizes),
            *(name in candidates.columns for name in optional_cols),
        )

    @property
    def price(self) -> str:
        return "contract_price" if self.has_contracts else "price"

    @property
    def ranked_names(self) -> list[str]:
        return [
            f"{field}_{rank}"
            for field in ("damage", "rof")
            for rank in range(1, self.width + 1)
        ]

    def if_filled(self, slot: int, value: Column, otherwise: Column | float) -> Column:
        return (
            value
            if slot <= self.smallest
            else when(col("set_size") >= slot, value).otherwise(otherwise)
        )


def build_tiles(
    candidates: DataFrame,
    by: Sequence[str],
    search_cols: Sequence[str],
    sizes: Sequence[int],
    viable: Column,
    tile_sets: int = SETS_PER_TILE,
    largest: int | None = None,
    cluster: Column | None = None,
    is_placed: bool = False,
    tasks: float = 0,
) -> DataFrame:
    """Return one row per viable tile, with its ``_items`` in member order, each with a bitmask of its block's slots.

    If no search accounts for a large share of the work, each stays in one partition, so its sets can be ranked without
    a shuffle. Otherwise tiles are distributed evenly, except that those with the same ``cluster`` are co-located. Each
    partition is then sorted by search key, so that stored sets can be located using Parquet statistics.
    """
    shape = SearchShape.of(candidates, sizes)
    group_cols = [*search_cols, "_required", "_height"]
    max_free_slots = shape.width
    if largest is None:
        largest, max_free_slots, estimated_tasks, is_balanced = _estimate_workload(
            candidates, by, tile_sets
        )
        tasks = max(tasks, estimated_tasks)
        if is_balanced and not is_placed:
            candidates = spread(candidates, *by, tasks=tasks)
            is_placed = True
    min_block_size = min(
        split_size
        for _, split_size in _compute_block_sizes(shape.width, tile_sets)[
            : max_free_slots + 1
        ]
    )
    height = max(
        (math.ceil(math.sqrt(max(largest, 1) / min_block_size)) - 1).bit_length()
        - _ROOT_BITS,
        0,
    )

    tree_levels = []
    nodes = _blocks(candidates, by, search_cols, shape.width, tile_sets, largest)
    for level in range(height + 1):
        parent_id = when(col("_height") > level, _parent_node_id(col("_node"))).alias(
            "_node"
        )
        children = sort_array(
            collect_list(_aggregate_node(shape, is_block=level == 0))
        ).alias("_items")
        parent_nodes = nodes.groupBy(*group_cols, parent_id).agg(children)
        tree_levels.append(carry_over(parent_nodes) if height else parent_nodes)
        nodes = tree_levels[-1].where(col("_height") > level)

    choices = None
    for level, parent_nodes in reversed(list(enumerate(tree_levels))):
        expanded_nodes = parent_nodes.where(col("_height") == level).drop("_node")
        if choices is not None:
            expanded_nodes = expanded_nodes.unionByName(
                _expand_child_nodes(
                    carry_over(choices.select(*group_cols, "_tile")),
                    parent_nodes,
                    by,
                    shape.width,
                )
            )
        choices = _enumerate_viable_choices(expanded_nodes, shape, viable)

    tiles = choices.select(
        *search_cols,
        "_required",
        "_tile",
        _flatten_tile_items(shape.width).alias("_items"),
    )
    if not is_placed or height:
        tile_hash = xxhash64(*by, "_tile")
        tiles = spread(
            tiles,
            tile_hash if cluster is None else coalesce(cluster, tile_hash),
            tasks=tasks,
        )
    return tiles.sortWithinPartitions(*by)


def _estimate_workload(
    candidates: DataFrame, by: Sequence[str], tile_sets: int
) -> tuple[int, int, float, bool]:
    """Return the maximum candidates and free slots per search, the total tasks needed, and whether each fits one task."""
    required_count = (
        count_if("required") if "required" in candidates.columns else lit(0)
    )
    free_slots = (F.max("set_size") - required_count).cast("int")
    tile_count = (
        F.pow(count("*") - required_count, free_slots)
        / factorial(free_slots)
        / tile_sets
    )
    search_aggs = (
        count("*").alias("_count"),
        tile_count.alias("_tiles"),
        greatest(free_slots, lit(0)).alias("_free"),
    )
    search_stats = candidates.groupBy(*by).agg(*search_aggs)
    # Nearly all tiles of a very large search are pruned, so its tile count is a poor estimate of its workload.
    capped_tiles = least(coalesce("_tiles", lit(0)), lit(MAX_UNSPLIT_TILES))
    summary_aggs = [
        F.max("_count"),
        F.sum("_count"),
        F.max("_tiles"),
        F.sum(capped_tiles),
        F.max("_free"),
    ]
    max_candidates, total_candidates, max_tiles, total_tiles, max_free_slots = (
        value or 0 for value in search_stats.agg(*summary_aggs).first()
    )
    tiles_per_core = (
        total_tiles / candidates.sparkSession.sparkContext.defaultParallelism
    )
    tasks = max(
        total_tiles * min(tile_sets / SETS_PER_TILE, 1) / TILES_PER_TASK,
        total_candidates / TASK_CANDIDATES,
    )
    return (
        max_candidates,
        max_free_slots,
        tasks,
        max_candidates <= MAX_BLOCK_SIZE
        and max_tiles <= min(max(tiles_per_core, 1), MAX_UNSPLIT_TILES),
    )


def kept(rows: DataFrame, viable: Column) -> DataFrame:
    """Return the rows that satisfy ``viable``.

    The predicate is wrapped in a generator. With a plain filter, Catalyst would inline the ranking expressions and then
    infer a constraint for every subset of the ranked columns, which takes minutes for sets of six.
    """
    return rows.select("*", explode(when(viable, lit([True]))).alias("_kept"))


def _blocks(
    candidates: DataFrame,
    by: Sequence[str],
    search_cols: Sequence[str],
    width: int,
    tile_sets: int,
    largest: int,
) -> DataFrame:
    """Return one row per block, with its ``_items`` and the ``_height`` of its search's tree below the root's children."""
    item_cols = [
        name for name in candidates.columns if name not in (*search_cols, "row_id")
    ]
    flags = {"_optional": ~col("required") if "required" in item_cols else lit(True)}
    flags["_ordinary"] = ~col("focus") if "focus" in item_cols else lit(False)
    is_optional = col("_optional")
    required_count = col("_required")
    optional_count = col("_count")
    ranked = with_row_number(
        candidates.withColumns(flags),
        by,
        [*flags, -col("damage"), "row_id"],
        "_place",
        largest,
    )
    with_counts = with_group_aggregates(
        ranked,
        by,
        largest,
        _count=count_if(is_optional),
        _required=count_if(~is_optional),
    )

    free_slots = (col("set_size") - required_count).cast("int")
    unsplit_size, split_size = (
        get(lit(list(limits)), free_slots)
        for limits in zip(*_compute_block_sizes(width, tile_sets))
    )
    block_size = col("_block_size")
    blocks_per_strip = col("_per_strip")
    strip_index = when(
        is_optional,
        floor((col("_place") - required_count - 1) / (block_size * blocks_per_strip)),
    )
    rof_window = Window.partitionBy(*by, "_strip").orderBy("_ordinary", "rof", "row_id")
    block_id = shiftleft("_strip", _STRIP_SHIFT) + floor(
        (row_number().over(rof_window) - 1) / block_size
    )
    height = greatest(length(F.bin(blocks_per_strip - 1)) - _ROOT_BITS, lit(0))

    hash_cols = (
        [F.hash("contract_id").alias("_contract_hash")]
        if "contract_id" in item_cols
        else []
    )
    return (
        with_counts.where(free_slots.between(0, optional_count))
        .withColumn(
            "_block_size",
            when(optional_count <= unsplit_size, unsplit_size).otherwise(split_size),
        )
        .withColumn(
            "_per_strip", greatest(ceil(sqrt(optional_count / block_size)), lit(1))
        )
        .withColumn("_strip", strip_index)
        .withColumns({"_node": coalesce(block_id, lit(-1)), "_height": height})
        .groupBy(*search_cols, "_required", "_height", "_node")
        .agg(
            collect_list(struct(*flags, "row_id", *hash_cols, *item_cols)).alias(
                "_items"
            )
        )
    )


def _compute_block_sizes(width: int, tile_sets: int) -> list[tuple[int, ...]]:
    """For each free slot count k, return the block sizes at which one block or k distinct blocks yield ``tile_sets``."""
    return [
        tuple(
            max(
                1,
                min(
                    MAX_BLOCK_SIZE,
                    int((tile_sets * factor) ** (1 / max(free_slots, 1))),
                ),
            )
            for factor in (permutation_count, 1)
        )
        for free_slots, permutation_count in enumerate(
            map(math.factorial, range(width + 1))
        )
    ]


def _parent_node_id(node_id: Column) -> Column:
    """Compute the parent's ID by halving both the strip index and the position in the strip."""
    return when(node_id < 0, node_id).otherwise(
        shiftright(node_id, 1).bitwiseAND(~(1 << _STRIP_SHIFT - 1))
    )


def _expand_child_nodes(
    choices: DataFrame, parent_nodes: DataFrame, by: Sequence[str], width: int
) -> DataFrame:
    """Collect the children of each combination's nodes into ``_items``, each tagged with its parent's slot mask."""
    chosen_nodes = choices.withColumn("_node", explode(array_distinct("_tile")))
    # Without the hint, Spark may broadcast the combinations: it estimates exploded rows at the size of their source.
    with_children = chosen_nodes.join(
        parent_nodes.select(*by, "_node", "_items").hint("shuffle_hash"), [*by, "_node"]
    )
    children = _with_slot_mask(col("_items"), col("_node"), width)
    sorted_children = sort_array(flatten(collect_list(children))).alias("_items")
    return (
        spread(with_children, *by, "_tile")
        .groupBy(*choices.columns)
        .agg(sorted_children)
        .drop("_tile")
    )


def _enumerate_viable_choices(
    expanded_nodes: DataFrame, shape: SearchShape, viable: Column
) -> DataFrame:
    """Enumerate the viable assignments of the nodes in ``_items`` to slots, as ``member_1``, ... and their ``_tile``."""
    choices = expanded_nodes.select("*", lit(1).alias("_next"), lit(-1).alias("_open"))
    for slot in range(1, shape.width + 1):
        node, is_valid, state_updates = _choose_slot_node(slot, shape)
        choices = choices.select("*", node).where(is_valid).withColumns(state_updates)
    best_case_cols, ranked_cols = _best_case_columns(shape)
    return kept(
        choices.select("*", *best_case_cols).select("*", *ranked_cols),
        col("_is_possible") & viable,
    )


def _with_slot_mask(children: Column, node_id: Column, width: int) -> Column:
    slot_mask = member_sum(
        when(col("_tile")[slot_index] == node_id, 1 << slot_index)
        for slot_index in range(width)
    )
    return transform(children, lambda child: child.withField("_places", slot_mask))


# Each expression takes several JVM calls to build and a search needs hundreds, so they are cached per shape.
@cache
def _aggregate_node(shape: SearchShape, is_block: bool) -> Column:
    """Aggregate items or child nodes into a node struct of their top values, best first. A block also keeps its items."""

    def top_values(field: str, ascending: bool) -> Column:
        values = col(f"_items.{field}") if is_block else flatten(f"_items.{field}")
        return F.slice(sort_array(values, ascending), 1, shape.width).alias(field)

    fields = [
        top_values("damage", False),
        top_values("rof", True),
        top_values(shape.price, True),
    ]
    fields += [
        array_min(f"_items.{flag}").alias(flag) for flag in ("_optional", "_ordinary")
    ]
    if shape.has_masks:
        fields.append(
            expr("aggregate(_items.mask, 0L, (any, mask) -> any | mask) AS mask")
        )
    return struct(
        "_node", *fields, lit(-1).alias("_places"), *(["_items"] if is_block else [])
    )


@cache
def slot_choice(slot: int, shape: SearchShape) -> tuple[Column, Column, Column, Column]:
    """Return a slot's options, whether the chosen ``member`` is valid, its position in ``_items``, and the open-slot mask."""
    member = col(f"member_{slot}")
    options = shape.if_filled(
        slot, expr("slice(_items, _next, size(_items))"), expr("array(NULL)")
    )
    available_slots = col("_open").bitwiseAND(member["_places"])
    is_valid = (available_slots != 0) & (
        member["_optional"] == (col("_required") < slot)
    )
    return (
        options,
        is_valid,
        expr(f"_next + _skipped_{slot}"),
        col("_open") - available_slots.bitwiseAND(-available_slots),
    )


@cache
def _choose_slot_node(
    slot: int, shape: SearchShape
) -> tuple[Column, Column, dict[str, Column]]:
    options, is_valid, position, remaining_slots = slot_choice(slot, shape)
    node = posexplode(options).alias(f"_skipped_{slot}", f"member_{slot}")
    return (
        node,
        shape.if_filled(slot, is_valid, True),
        {"_next": position, "_open": remaining_slots},
    )


@cache
def _best_case_columns(shape: SearchShape) -> tuple[list[Column], list[Column]]:
    """Return two successive projections giving the best-case stats and price of any set drawn from the chosen nodes."""
    nodes = slot_cols("member", shape.width)
    repeat_counts = [
        expr(
            " + ".join(
                [
                    "0",
                    *(
                        f"int(member_{prev_slot}._node = member_{slot}._node)"
                        for prev_slot in range(1, slot)
                    ),
                ]
            )
        )
        for slot in range(1, shape.width + 1)
    ]
    damages, rofs, prices = (
        [
            get(node[field], repeat_count)
            for node, repeat_count in zip(nodes, repeat_counts)
        ]
        for field in ("damage", "rof", shape.price)
    )

    def reduce_slots(
        combine: Callable[..., Column], values: Sequence[Column], identity: bool | int
    ) -> Column:
        return reduce(
            combine,
            (
                shape.if_filled(slot, value, identity)
                for slot, value in enumerate(values, 1)
            ),
        )

    is_possible = reduce_slots(
        operator.and_, [damage.isNotNull() for damage in damages], True
    )
    is_possible &= ~reduce_slots(
        operator.and_, [node["_ordinary"] for node in nodes], True
    )
    if shape.has_masks:
        is_possible &= (
            reduce_slots(
                lambda acc, mask: acc.bitwiseAND(mask),
                [node["mask"] for node in nodes],
                -1,
            )
            != 0
        )
    # Members may share a bundle, so only the highest of their prices is a safe lower bound on the total.
    price_lower_bound = (
        array_max(array(*prices)) if shape.has_contracts else member_sum(prices)
    )
    best_case_cols = {
        "_tile": array(*[node["_node"] for node in nodes]),
        "_is_possible": is_possible,
        "_damage": sort_array(
            array(*[coalesce(damage, lit(-math.inf)) for damage in damages]), False
        ),
        "_rof": sort_array(array(*[coalesce(rof, lit(math.inf)) for rof in rofs])),
        "total_price": price_lower_bound,
    }
    rank_exprs = [
        f"_{field}[{rank}] AS {field}_{rank + 1}"
        for field in ("damage", "rof")
        for rank in range(shape.width)
    ]
    return [value.alias(name) for name, value in best_case_cols.items()], [
        *map(expr, rank_exprs)
    ]


@cache
def _flatten_tile_items(width: int) -> Column:
    blocks = array(*[node["_items"] for node in slot_cols("member", width)])

    def get_block_items(node_id: Column) -> Column:
        return _with_slot_mask(
            element_at(blocks, array_position("_tile", node_id).cast("int")),
            node_id,
            width,
        )

    return sort_array(
        flatten(
            transform(
                array_distinct(F.slice("_tile", 1, col("set_size"))), get_block_items
            )
        )
    )
