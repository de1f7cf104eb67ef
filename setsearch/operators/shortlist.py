"""Prune a search of any size to the few hundred candidates that can appear in its best sets.

A *pack* is the members of a set that come from one contract, and its *role* is the damage ranks and rof ranks that
they occupy. With roles fixed, the log score is a sum of one term per pack, its *worth*, and re-ranking the members can
only increase it. Replacing a pack with one of at least equal worth in the same role therefore never lowers the score.
A pack can be pruned if so many others dominate it that enough of them must lie outside any set that contains it.

Candidates use the schema of :class:`~setsearch.operators.search.Search`, and sets have up to ``width`` members.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lit,
    log,
    sort_array,
    struct,
)

from setsearch.functions.numeric import log_bucket
from setsearch.functions.scoring import (
    DAMAGE_OFFSET,
    ROF_OFFSET,
    weighted_multiplier,
    rank_weight,
)
from setsearch.functions.slots import member_sum, slot_cols
from setsearch.operators.combinations import generate_combinations
from setsearch.operators.ranking import first_per_group, top_per
from setsearch.runtime import join_summary, materialize

# Prices in one band differ by a factor of at most e^(1/32), which is 3.2%.
PRICE_BANDS = 32

# An increase in worth large enough to change the score after rounding.
_MIN_SIGNIFICANT_GAIN = 1e-6

_ROLE_KEY = ["search", "role"]
_CONTRACT_KEY = ["search", "contract_id"]


def needed_for_cheapest(
    candidates: DataFrame, by: Sequence[str], width: int, n: int
) -> DataFrame:
    """Drop candidates that appear only in sets dominated by ``n`` cheaper sets with an equal or higher score.

    A large bundle is evaluated on its top items only, and is kept in full if any of its packs is needed.
    """
    items = _items(candidates, by)
    large_bundles = _find_large_bundles(items, width)
    undominated_packs = _filter_undominated_packs(
        materialize(
            _score_packs_by_role(
                _keep_top_items_per_contract(items, large_bundles, width), width
            )
        ),
        width,
        n,
    )
    bundle_items = items.join(
        large_bundles.join(undominated_packs, _CONTRACT_KEY, "left_semi"), _CONTRACT_KEY
    ).withColumn("row_ids", array("row_id"))
    return _select_pack_members(
        undominated_packs.unionByName(bundle_items, allowMissingColumns=True),
        candidates,
        by,
    )


def prune_dominated_bundle_items(
    candidates: DataFrame, by: Sequence[str], width: int
) -> DataFrame:
    """Drop items of large bundles whose sets can all be improved, at no extra cost, by a swap within the bundle.

    An improvement is a higher score, or identical stats on an earlier row.
    """
    items = _items(candidates, by)
    large_bundles = _find_large_bundles(items, width)
    if large_bundles.isEmpty():
        return candidates
    bundle_items = top_per(
        items.join(large_bundles, _CONTRACT_KEY, "left_semi"),
        [*_CONTRACT_KEY, "damage", "rof"],
        ["row_id"],
        width,
    )
    scored_items = _score_items_by_role(bundle_items.drop("rank"), width)
    contract_role_key = [*_CONTRACT_KEY, "role"]
    thresholds = (
        top_per(scored_items, contract_role_key, [_worth_descending()], width)
        .groupBy(*contract_role_key)
        .agg(F.min("worth").alias("bar"))
    )
    top_items = join_summary(scored_items, thresholds, contract_role_key).where(
        col("worth") >= col("bar") - _MIN_SIGNIFICANT_GAIN
    )
    retained_items = items.join(large_bundles, _CONTRACT_KEY, "left_anti").unionByName(
        top_items.select(*items.columns)
    )
    return materialize(
        _select_pack_members(
            retained_items.withColumn("row_ids", array("row_id")), candidates, by
        )
    )


def needed_for_one_purchase(
    candidates: DataFrame, by: Sequence[str], width: int, n: int
) -> DataFrame:
    """Drop contracts in which every item, in any set, has ``n`` cheaper alternatives that score at least as high."""
    items = _score_items_by_role(_items(candidates, by), width).withColumn(
        "band", log_bucket("contract_price", PRICE_BANDS)
    )
    contracts = (
        _filter_undominated_packs(materialize(items), width, n)
        .select("search.*", "contract_id")
        .distinct()
    )
    return candidates.join(contracts, [*by, "contract_id"], "left_semi")


def needed_for_strongest(
    candidates: DataFrame, by: Sequence[str], width: int, n: int
) -> DataFrame:
    """Drop candidates that appear only in sets outscored by ``n`` others. Each item is treated as its own pack."""
    items = _score_items_by_role(_items(candidates, by), width)
    thresholds = (
        top_per(items, _ROLE_KEY, [_worth_descending()], n + width - 1)
        .groupBy(*_ROLE_KEY)
        .agg(F.min("worth").alias("bar"))
    )
    retained_items = join_summary(items, thresholds, _ROLE_KEY).where(
        col("worth") >= col("bar") - _MIN_SIGNIFICANT_GAIN
    )
    return _select_pack_members(
        retained_items.withColumn("row_ids", array("row_id")), candidates, by
    )


def prune_for_approx_cheapest(
    candidates: DataFrame, by: Sequence[str], width: int
) -> DataFrame:
    """Prune candidates so that the cheapest way to reach any score stays within one price band of the optimum.

    Packs in the same band can dominate each other, so the result is bounded even with many price ties or a huge bundle.
    """
    items = _items(candidates, by)
    packs = _score_packs_by_role(
        _keep_top_items_per_contract(items, _find_large_bundles(items, width), width),
        width,
    )
    top_packs = top_per(
        _get_best_packs(packs),
        [*_ROLE_KEY, "band"],
        [_worth_descending(), "contract_id"],
        width,
    )
    preceding_window = (
        Window.partitionBy(*_ROLE_KEY)
        .orderBy("band", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_alternatives = top_packs.withColumn(
        "rivals", collect_list("worth").over(preceding_window)
    )
    dominating_count = F.size(
        F.filter("rivals", lambda other_worth: other_worth >= col("worth"))
    )
    return _select_pack_members(
        with_alternatives.where(dominating_count <= width - col("set_size")),
        candidates,
        by,
    )


def _items(candidates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the item columns, with the search key as one struct. Downstream, ``set_size`` is the size of a pack."""
    return candidates.select(
        struct(*by).alias("search"),
        "row_id",
        "damage",
        "rof",
        "contract_id",
        "contract_price",
    )


def _filter_undominated_packs(packs: DataFrame, width: int, n: int) -> DataFrame:
    """Keep packs that, in some role, may have fewer than ``n`` cheaper packs of at least equal worth outside their set."""
    top_packs = top_per(
        _get_best_packs(packs),
        [*_ROLE_KEY, "band"],
        [_worth_descending()],
        n + width - 1,
    )
    lower_bands_window = (
        Window.partitionBy(*_ROLE_KEY)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lower_band_worths = sort_array(
        flatten(collect_list("worths").over(lower_bands_window)), asc=False
    )
    thresholds = (
        top_packs.groupBy(*_ROLE_KEY, "band", "set_size")
        .agg(collect_list("worth").alias("worths"))
        .select(
            *_ROLE_KEY,
            "band",
            get(lower_band_worths, n - 1 + width - col("set_size")).alias("bar"),
        )
    )
    return packs.join(thresholds, [*_ROLE_KEY, "band"]).where(
        col("bar").isNull() | (col("worth") > col("bar"))
    )


def _select_pack_members(
    packs: DataFrame, candidates: DataFrame, by: Sequence[str]
) -> DataFrame:
    members = packs.select("search.*", explode("row_ids").alias("row_id")).distinct()
    return candidates.join(members, [*by, "row_id"], "left_semi")


def _worth_descending() -> Column:
    return -col("worth")


def _get_best_packs(packs: DataFrame) -> DataFrame:
    """Return the pack with the highest worth for each contract and role."""
    return first_per_group(packs, [*_CONTRACT_KEY, "role"], [_worth_descending()])


def _enumerate_roles(width: int) -> Column:
    """Build an array, indexed by pack size, of all combinations of damage ranks and rof ranks with their weights."""

    def weight_combinations(size: int, offset: int) -> list[tuple[float, ...]]:
        return list(
            itertools.combinations(
                [rank_weight(rank, offset) for rank in range(1, width + 1)], size
            )
        )

    role_ids = itertools.count()
    roles = [
        [
            {"role": next(role_ids), "damage_weights": damage, "rof_weights": rof}
            for damage, rof in itertools.product(
                weight_combinations(size, DAMAGE_OFFSET),
                weight_combinations(size, ROF_OFFSET),
            )
        ]
        for size in range(width + 1)
    ]
    role_schema = (
        "STRUCT<role: INT, damage_weights: ARRAY<DOUBLE>, rof_weights: ARRAY<DOUBLE>>"
    )
    return from_json(lit(json.dumps(roles)), f"ARRAY<ARRAY<{role_schema}>>")


def _with_role_worth(packs: DataFrame, max_pack_size: int, width: int) -> DataFrame:
    """Explode each pack, of up to ``max_pack_size`` items, into one row per role of its size and add its ``worth``."""
    log_terms = [
        sign * log(weighted_multiplier(value, get(f"{field}_weights", rank)))
        for field, sign in (("damage", 1), ("rof", -1))
        for rank, value in enumerate(slot_cols(field, max_pack_size))
    ]
    scored_packs = packs.select(
        "*", inline(_enumerate_roles(width)[col("set_size")])
    ).withColumn("worth", member_sum(log_terms))
    return scored_packs.drop(
        "damage_weights",
        "rof_weights",
        *slot_cols("damage", max_pack_size),
        *slot_cols("rof", max_pack_size),
    )


def _score_items_by_role(items: DataFrame, width: int) -> DataFrame:
    """Compute each item's worth in every single-item role."""
    single_item_packs = items.withColumns(
        {"set_size": lit(1), "damage_1": col("damage"), "rof_1": col("rof")}
    )
    return _with_role_worth(single_item_packs, 1, width)


def _score_packs_by_role(items: DataFrame, width: int) -> DataFrame:
    """Enumerate each contract's item combinations as ``row_ids``, with their price ``band`` and worth in every role."""
    sizes = list(range(1, width + 1))
    items_by_size = items.withColumn("set_size", explode(lit(sizes))).withColumn(
        "bundle", col("contract_id")
    )
    packs = generate_combinations(
        materialize(items_by_size), ["search", "bundle", "set_size"], sizes
    ).select(
        "search",
        "set_size",
        col("bundle").alias("contract_id"),
        log_bucket("total_price", PRICE_BANDS).alias("band"),
        array(*[member["row_id"] for member in slot_cols("member", width)]).alias(
            "row_ids"
        ),
        *slot_cols("damage", width),
        *slot_cols("rof", width),
    )
    return _with_role_worth(packs, width, width)


def _find_large_bundles(items: DataFrame, width: int) -> DataFrame:
    return materialize(
        items.groupBy(*_CONTRACT_KEY)
        .count()
        .where(col("count") > 2 * width)
        .drop("count")
    )


def _keep_top_items_per_contract(
    items: DataFrame, large_bundles: DataFrame, width: int
) -> DataFrame:
    """Reduce each of ``large_bundles`` to the items that rank in its top ``width`` by worth in some role."""
    scored_items = _score_items_by_role(
        items.join(large_bundles, _CONTRACT_KEY, "left_semi"), width
    )
    top_items = top_per(
        scored_items, [*_CONTRACT_KEY, "role"], [_worth_descending(), "row_id"], width
    )
    return items.join(large_bundles, _CONTRACT_KEY, "left_anti").unionByName(
        top_items.select(*items.columns).distinct()
    )
