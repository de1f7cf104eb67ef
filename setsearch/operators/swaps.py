"""Greedily upgrade a set one purchase at a time, using the cheapest swap that meets a minimum score gain."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from setsearch.functions.numeric import round6
from setsearch.functions.scoring import score_members
from setsearch.operators.pools import KIT_KEY, MARKET_KEY
from setsearch.operators.ranking import first_per_group
from setsearch.operators.search import Search
from setsearch.operators.shortlist import needed_for_one_purchase
from setsearch.operators.tiers import FULL_SET_SIZE
from setsearch.runtime import carry_over, join_summary, materialize, spread

OFFERS_PER_BUCKET = 512
# Number of steps for which a large market's initial shortlist is exact. Few paths are longer.
SHORTLIST_STEPS = 16

# The first four fields define the sort order; the score is negated so that the minimum struct is the best swap.
_SWAP_SCHEMA = (
    "STRUCT<step_price: BIGINT, negated_score: DOUBLE, row_id: BIGINT, item_out: STRING, item_in: STRING,"
    " contract_id: STRING, members: ARRAY<STRUCT<item_id: STRING, damage: DOUBLE, rof: DOUBLE>>>"
)


def build_swap_paths(
    initial_sets: DataFrame,
    owned_items: DataFrame,
    market_offers: DataFrame,
    gain: float,
    shelf_offers: int = OFFERS_PER_BUCKET,
    depth: int = SHORTLIST_STEPS,
) -> DataFrame:
    """Return one row per kit and swap, stopping when no offer in the kit's market raises the score by ``gain``.

    ``initial_sets`` has each kit's full set of ``members`` (structs of item_id, damage and rof), its ``score`` and its
    ``base_score``. Items in ``owned_items`` are never bought, nothing is bought twice, and a contract paid for in an
    earlier step is free.

    Kits in a large market search only its shortlist, which contains the best swap as long as fewer than ``depth``
    offers are excluded for the kit. A path that exceeds this limit is truncated and resumed with a deeper shortlist.
    """
    market_search = Search(
        materialize(market_offers),
        MARKET_KEY,
        [FULL_SET_SIZE],
        shortlist_above=shelf_offers,
    )
    owned_items = owned_items.select(*KIT_KEY, "item_id")
    owned_offer_counts = (
        owned_items.join(
            market_search.candidates, [*MARKET_KEY, "item_id"], "left_semi"
        )
        .groupBy(*KIT_KEY)
        .count()
    )
    null_col = lit(None)
    members = transform("members", _to_member_struct)
    initial_step = struct(
        lit(0), -col("score"), null_col, null_col, null_col, null_col, members
    ).cast(_SWAP_SCHEMA)
    active_paths = initial_sets.select(
        *KIT_KEY, "base_score", array(initial_step).alias("path")
    )
    completed_paths = []
    while True:
        shortlist = market_search.shortlisted(needed_for_one_purchase, depth)
        paths = _extend_paths(
            active_paths, owned_items, shortlist.candidates, gain, shelf_offers
        )
        if shortlist is market_search:
            return _explode_path_steps([*completed_paths, paths])
        paths = paths.join(owned_offer_counts, KIT_KEY, "left")
        max_exact_steps = greatest(depth - coalesce("count", lit(0)), lit(0))
        completed_paths.append(
            paths.where(size("path") <= max_exact_steps).drop("count")
        )
        over_limit_paths = paths.where(size("path") > max_exact_steps)
        active_paths = carry_over(
            over_limit_paths.withColumn(
                "path", F.slice("path", 1, max_exact_steps + 1)
            ).drop("count")
        )
        if active_paths.isEmpty():
            return _explode_path_steps(completed_paths)
        depth *= 4


def _extend_paths(
    active_paths: DataFrame,
    owned_items: DataFrame,
    market_offers: DataFrame,
    gain: float,
    shelf_offers: int,
) -> DataFrame:
    """Extend each kit's ``path`` until the given offers allow no further swap.

    A market's offers are hashed into buckets (the ``shelf`` column) of bounded size. If they fit in one bucket, a kit's
    whole path is computed within its row. Otherwise each iteration picks the best next swap across all buckets.
    """
    bucket_counts = market_offers.groupBy(*MARKET_KEY).agg(
        ceil(count("*") / shelf_offers).alias("shelf_count")
    )
    bucket_id = pmod(xxhash64("row_id"), "shelf_count")
    bucketed_offers = materialize(
        join_summary(market_offers, bucket_counts, MARKET_KEY).withColumn(
            "shelf", bucket_id
        )
    )
    offer = struct(
        "contract_price", "row_id", "item_id", "damage", "rof", "contract_id"
    )
    buckets = bucketed_offers.groupBy(*MARKET_KEY, "shelf", "shelf_count").agg(
        sort_array(collect_list(offer)).alias("offers")
    )
    owned_offers = owned_items.join(bucketed_offers, [*MARKET_KEY, "item_id"])
    excluded_items = owned_offers.groupBy(*KIT_KEY, "shelf").agg(
        collect_list("item_id").alias("barred")
    )

    completed_paths = []
    while True:
        kit_buckets = spread(
            active_paths.join(buckets, MARKET_KEY).join(
                excluded_items, [*KIT_KEY, "shelf"], "left"
            ),
            *KIT_KEY,
            "shelf",
        )
        extended_paths = kit_buckets.select(
            *KIT_KEY,
            "base_score",
            "shelf_count",
            size("path").alias("before"),
            _extend_path_within_bucket(gain).alias("path"),
        )
        best_paths = carry_over(
            first_per_group(
                extended_paths, KIT_KEY, [-size("path"), element_at("path", -1)]
            )
        )
        should_continue = (col("shelf_count") > 1) & (size("path") > col("before"))
        completed_paths.append(
            best_paths.where(~should_continue).select(*active_paths.columns)
        )
        active_paths = best_paths.where(should_continue).select(*active_paths.columns)
        if active_paths.isEmpty():
            return reduce(DataFrame.unionByName, completed_paths)


def _explode_path_steps(completed_paths: list[DataFrame]) -> DataFrame:
    """Union the completed paths and explode them into one row per swap."""
    running_price = aggregate(
        F.slice("path.step_price", 1, col("step") + 1),
        lit(0).cast("long"),
        lambda acc, x: acc + x,
    )
    steps = reduce(DataFrame.unionByName, completed_paths).select(
        *KIT_KEY, "path", posexplode("path").alias("step", "swap")
    )
    return steps.where(col("step") > 0).select(
        *KIT_KEY,
        "step",
        "swap.item_out",
        "swap.item_in",
        "swap.step_price",
        running_price.alias("running_price"),
        (-col("swap.negated_score")).alias("score"),
    )


def _to_member_struct(item: Column) -> Column:
    return struct(*[item[name].alias(name) for name in ("item_id", "damage", "rof")])


def _extend_path_within_bucket(gain: float) -> Column:
    """Extend the row's ``path`` by as many swaps as can be determined from its bucket alone."""
    max_steps = when(col("shelf_count") == 1, size("offers")).otherwise(1)

    def append_next_swap(path: Column, step_index: Column) -> Column:
        is_active = size(path) == size("path") + step_index
        return when(is_active, concat(path, _find_best_swap(path, gain))).otherwise(
            path
        )

    return aggregate(sequence(lit(0), max_steps - 1), col("path"), append_next_swap)


def _find_best_swap(path: Column, gain: float) -> Column:
    """Return the best next swap in the row's bucket as a single-element array, or an empty array if there is none.

    The bucket is sorted by price, so few offers are scored after the first one that meets the minimum gain.
    """
    last_step = element_at(path, -1)

    def null_safe_contains(values: Column, value: Column) -> Column:
        return array_contains(values, value).eqNullSafe(True)

    def is_available(offer: Column) -> Column:
        return ~null_safe_contains(
            col("barred"), offer["item_id"]
        ) & ~null_safe_contains(path["item_in"], offer["item_id"])

    def generate_swaps(offer: Column, price: Column) -> Column:
        new_member = _to_member_struct(offer)

        def replace_member(outgoing_id: Column) -> Column:
            return transform(
                last_step["members"],
                lambda member: when(
                    member["item_id"] == outgoing_id, new_member
                ).otherwise(member),
            )

        def build_swap(outgoing_id: Column, members: Column) -> Column:
            score = score_members(col("base_score"), members)
            fields = (
                price,
                -round6(score),
                offer["row_id"],
                outgoing_id,
                offer["item_id"],
                offer["contract_id"],
                members,
            )
            return struct(*fields).cast(_SWAP_SCHEMA)

        def could_improve(member: Column) -> Column:
            return (offer["damage"] > member["damage"]) | (offer["rof"] < member["rof"])

        outgoing_ids = F.filter(last_step["members"], could_improve)["item_id"]
        return zip_with(
            outgoing_ids, transform(outgoing_ids, replace_member), build_swap
        )

    def update_best_swap(best: Column, offer: Column) -> Column:
        price = when(
            null_safe_contains(path["contract_id"], offer["contract_id"]), 0
        ).otherwise(offer["contract_price"])
        has_cheaper_swap = (get(best, 0)["step_price"] < price).eqNullSafe(True)
        qualifying_swaps = F.filter(
            generate_swaps(offer, price),
            lambda swap: swap["negated_score"] <= last_step["negated_score"] - gain,
        )
        new_best = F.slice(sort_array(concat(best, qualifying_swaps)), 1, 1)
        return when(has_cheaper_swap | ~is_available(offer), best).otherwise(new_best)

    return aggregate("offers", array().cast(f"ARRAY<{_SWAP_SCHEMA}>"), update_best_swap)
