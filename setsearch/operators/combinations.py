"""Generate the k-item combinations of many searches at once, in bounded-size tiles with early pruning.

The number of sets grows with the k-th power of a search's candidate count, so the work is skewed towards a few large
searches. ``tiling`` splits them into tiles, which are shuffled independently. Each tile's sets are then built one slot
at a time with nested ``posexplode`` calls. Empty slots are optimistically assumed to have the best available damage and
rof at the lowest cost, and a partial set is pruned as soon as this bound fails the caller's predicate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from setsearch.functions.slots import member_sum, slot_cols
from setsearch.operators.pricing import incremental_cost
from setsearch.operators.tiling import (
    SETS_PER_TILE,
    SearchShape,
    kept,
    slot_choice,
    build_tiles,
)


def generate_combinations(
    candidates: DataFrame,
    by: Sequence[str],
    sizes: Sequence[int],
    terms: Sequence[str] = (),
    viable: Column | None = None,
    tile_sets: int = SETS_PER_TILE,
    largest: int | None = None,
    cluster: Column | None = None,
    is_placed: bool = False,
    tasks: float = 0,
) -> DataFrame:
    """Generate every viable set of ``set_size`` distinct candidates for each search.

    ``candidates`` has one row per search and item, with these columns:

    * ``by``, the non-null key columns of the search;
    * ``set_size`` (one of ``sizes``) and ``terms``, which are constant within a search;
    * ``row_id`` (any orderable type, unique within a search), ``damage`` and ``rof``;
    * either ``contract_id`` and a non-negative ``contract_price``, or a per-item ``price``, which may be negative;
    * optionally ``required`` (every set contains all such items) and ``focus`` (the first member must be such an item);
    * optionally a ``mask`` (all members of a set must have a bit in common);
    * optionally a ``prerequisite`` (the ``row_id`` of an earlier member that must be in any set containing this item);
    * any other columns to pass through to the members.

    The result has one row per set, with the search columns and:

    * ``member_1``, ...: structs of the item columns, with required and focus items first and then by ``row_id``;
    * ``damage_1``, ... in descending order, and ``rof_1``, ... in ascending order;
    * ``total_price``, which counts each contract once, and the bitwise AND of the members' ``mask``.

    ``viable`` is a predicate on the ranked statistics and the price. It is also applied to partial sets, so it must be
    monotonic: higher damage, lower rof or a lower price must never make it false.

    Unless ``largest`` gives an upper bound on the candidates per search, they are counted first and should be
    materialized. Searches with the same non-null ``cluster`` are co-located in one task, out of at least ``tasks``
    tasks. Set ``is_placed`` if the candidates are already partitioned by search, and the sets are then generated within
    the existing partitions.
    """
    shape = SearchShape.of(candidates, sizes)
    search_cols = list(dict.fromkeys([*by, "set_size", *terms]))
    viable = lit(True) if viable is None else viable
    tiles_df = build_tiles(
        candidates,
        by,
        search_cols,
        sizes,
        viable,
        tile_sets,
        largest,
        cluster,
        is_placed,
        tasks,
    )
    sets_df = generate_partial_sets(tiles_df, shape, viable)
    aggregate_cols = ["total_price", "mask"] if shape.has_masks else ["total_price"]
    return sets_df.select(
        *search_cols,
        *slot_cols("member", shape.width),
        *shape.ranked_names,
        *aggregate_cols,
    )


def generate_partial_sets(
    tiles_df: DataFrame, shape: SearchShape, viable: Column, filled: int | None = None
) -> DataFrame:
    """Generate each tile's viable assignments of the first ``filled`` slots (all slots by default)."""
    tile_stats, initial_cols = _initial_set_columns(shape)
    sets_df = tiles_df.select("*", *tile_stats).select("*", *initial_cols)
    for slot in range(1, (filled or shape.width) + 1):
        choices, is_eligible, updated_cols = _build_slot_expansion(slot, shape)
        member = posexplode(when(viable, choices)).alias(
            f"_skipped_{slot}", f"member_{slot}"
        )
        sets_df = (
            sets_df.select("*", member).where(is_eligible).withColumns(updated_cols)
        )
    return kept(sets_df, viable)


def insert_ranked_stats(damage: Column, rof: Column, width: int) -> dict[str, Column]:
    """Return the ranked statistics after adding one item to a set of up to ``width`` members."""
    damages = _replace_best(
        [damage, *slot_cols("damage", width)], damage, greatest, least
    )
    rofs = _replace_best([rof, *slot_cols("rof", width)], rof, least, greatest)
    ranked_stats = {"damage": damages, "rof": rofs}
    return {
        f"{field}_{rank}": value
        for field, values in ranked_stats.items()
        for rank, value in enumerate(values, 1)
    }


# Cache per shape: each expression takes several JVM calls to build, and a search needs hundreds of expressions.
@cache
def _initial_set_columns(shape: SearchShape) -> tuple[list[Column], list[Column]]:
    """Return the columns for a tile's best values and for the initial state of an empty set.

    Ranks beyond the set size are padded with a sentinel that always ranks last.
    """
    tile_stats = [
        "array_max(_items.damage) AS _best_damage",
        "array_min(_items.rof) AS _best_rof",
    ]
    if not shape.has_contracts:
        tile_stats.append(
            f"slice(sort_array(_items.price), 1, {shape.width}) AS _lowest_prices"
        )
    optimistic_stats = [
        shape.if_filled(rank, coalesce(best_col, lit(sentinel)), sentinel)
        for best_col, sentinel in (("_best_damage", -math.inf), ("_best_rof", math.inf))
        for rank in range(1, shape.width + 1)
    ]
    ranked_stats = [
        value.alias(name) for name, value in zip(shape.ranked_names, optimistic_stats)
    ]
    state_cols = map(expr, ["0L AS _paid", "-1L AS mask", "1 AS _next", "-1 AS _open"])
    return [*map(expr, tile_stats)], [
        *ranked_stats,
        *state_cols,
        _price_lower_bound(expr("0L"), 0, shape).alias("total_price"),
    ]


@cache
def _build_slot_expansion(
    slot: int, shape: SearchShape
) -> tuple[Column, Column, dict[str, Column]]:
    """Return a slot's candidate items, their eligibility predicate, and the column updates for filling the slot."""
    choices, is_eligible, position, still_open = slot_choice(slot, shape)
    member = col(f"member_{slot}")
    previous_members = slot_cols("member", slot - 1)
    ranked_stats = [
        *_replace_best(
            slot_cols("damage", shape.width), member["damage"], greatest, least
        ),
        *_replace_best(slot_cols("rof", shape.width), member["rof"], least, greatest),
    ]
    updated_cols = {
        **dict(zip(shape.ranked_names, ranked_stats)),
        "_next": position + 1,
        "_open": still_open,
    }
    if slot == 1:
        is_eligible &= ~member["_ordinary"]
    if shape.has_masks:
        updated_cols["mask"] = col("mask").bitwiseAND(
            shape.if_filled(slot, member["mask"], -1)
        )
        is_eligible &= updated_cols["mask"] != 0
    if shape.has_prerequisites:
        is_eligible &= member["prerequisite"].isNull() | member["prerequisite"].isin(
            *[other["row_id"] for other in previous_members]
        )
    # Compare hashes first to avoid nearly all string comparisons in the innermost loop.
    shares_contract = [
        (member["_contract_hash"] == other["_contract_hash"])
        & (member["contract_id"] == other["contract_id"])
        for other in (previous_members if shape.has_contracts else [])
    ]
    updated_cols["_paid"] = col("_paid") + incremental_cost(
        member[shape.price], shares_contract
    )
    updated_cols["total_price"] = _price_lower_bound(updated_cols["_paid"], slot, shape)
    return choices, shape.if_filled(slot, is_eligible, True), updated_cols


def _price_lower_bound(subtotal: Column, filled: int, shape: SearchShape) -> Column:
    """Return a lower bound on a set's price, given the ``subtotal`` of its first ``filled`` members.

    With contracts, the remaining members may be free. Otherwise they cost at least as much as the same number of the
    tile's cheapest items, which also holds for negative prices.
    """
    if shape.has_contracts or filled == shape.width:
        return subtotal
    open_slots = enumerate(range(filled + 1, shape.width + 1))
    return subtotal + member_sum(
        shape.if_filled(slot, get("_lowest_prices", rank), 0)
        for rank, slot in open_slots
    )


def _replace_best(
    sorted_values: Sequence[Column],
    value: Column,
    best_of: Callable[..., Column],
    worst_of: Callable[..., Column],
) -> list[Column]:
    """Replace the first sorted value with a ``value`` that is no better, preserving the sort order. Null is a no-op."""
    value = coalesce(value, sorted_values[0])
    clamped = [value, *[worst_of(other, value) for other in sorted_values[1:]]]
    return [*map(best_of, clamped, sorted_values[1:]), clamped[-1]]
