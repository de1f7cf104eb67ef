"""Find the offers that best complete a set for each given item, without joining every item to all offers in its market.

The partial sets with one open slot are the same for all items in a market. They are generated once per salted partition
of its items, and the items are joined to them twice: once to find each item's lowest price, and once to collect its
partners.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    factorial,
    inline,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from setsearch.functions.slots import slot_cols
from setsearch.operators.combinations import generate_combinations, insert_ranked_stats
from setsearch.operators.search import Search, set_score
from setsearch.operators.tiling import MAX_BLOCK_SIZE, kept
from setsearch.runtime import join_summary, materialize

ITEMS_PER_SALT = 256
# Above this many partial sets, it is cheaper to run a separate search per item, bounded by a pilot search.
SHARED_SETS = 200_000

_SEARCH_PARAM_COLUMNS = ["set_size", "base_score", "min_score"]
_OFFER_COLUMNS = [
    "row_id",
    "item_id",
    "damage",
    "rof",
    "cpu",
    "contract_id",
    "contract_price",
]


def find_required_partners(
    items: DataFrame, key: str, market: Sequence[str], offers: Search
) -> DataFrame:
    """Return the candidates from ``offers`` that each item needs for its cheapest set, including price ties.

    ``items`` must have the ``market`` columns, a ``key`` that is unique per market, ``item_id``, ``damage`` and
    ``rof``. They are treated as free. ``offers`` holds one search per market, with a ``min_score``. An item is never
    its own partner.
    """
    query_items = items.select(
        *market,
        key,
        *[col(name).alias(f"_{name}") for name in ("item_id", "damage", "rof")],
    )
    row_count = count("*")
    free_slots = F.max("set_size") - 1
    is_small_market = (row_count <= MAX_BLOCK_SIZE) & (
        F.pow(row_count, free_slots) / factorial(free_slots) <= SHARED_SETS
    )
    shared_flags = offers.candidates.groupBy(*market).agg(
        ((free_slots > 0) & is_small_market).alias("_is_shared")
    )
    markets = materialize(
        query_items.groupBy(*market)
        .agg(ceil(row_count / ITEMS_PER_SALT).alias("_salt"))
        .join(shared_flags, market)
    )

    unshared_candidates = query_items.join(
        join_summary(
            offers.candidates, markets.where("NOT _is_shared"), market, "left_semi"
        ),
        market,
    )
    output_cols = [*market, key, *_SEARCH_PARAM_COLUMNS, *_OFFER_COLUMNS]
    shared_partners = _find_cheapest_set_partners(
        query_items, key, market, offers, markets.where("_is_shared").drop("_is_shared")
    )
    return shared_partners.select(*output_cols).unionByName(
        unshared_candidates.where("item_id != _item_id").select(*output_cols)
    )


def _find_cheapest_set_partners(
    query_items: DataFrame,
    key: str,
    market: Sequence[str],
    offers: Search,
    salt_counts: DataFrame,
) -> DataFrame:
    """Return the partners in each item's cheapest sets. Items are salted to spread large markets across tasks."""
    max_size = max(offers.sizes)
    salted_key = [*market, "_salt"]
    salt_and_id_cols = {
        "_salt": pmod(xxhash64(key), "_salt"),
        "_number": monotonically_increasing_id(),
    }
    query_items = materialize(
        join_summary(query_items, salt_counts, market).withColumns(salt_and_id_cols)
    )
    salted_offers = join_summary(
        offers.candidates.select(*market, *_SEARCH_PARAM_COLUMNS, *_OFFER_COLUMNS),
        salt_counts,
        market,
    )
    salted_offers = salted_offers.withColumn(
        "_salt", expr("explode(sequence(0, _salt - 1))")
    )
    salted_offers = materialize(
        salted_offers.withColumn("set_size", col("set_size") - 1)
    )
    partial_sets = generate_combinations(
        salted_offers,
        salted_key,
        [size - 1 for size in offers.sizes if size > 1],
        _SEARCH_PARAM_COLUMNS,
    )
    partial_sets = partial_sets.withColumn("set_size", col("set_size") + 1)
    members = slot_cols("member", max_size - 1)

    is_valid = set_score(max_size, min(offers.sizes)) >= col("min_score")
    for member in members:
        is_valid &= ~member["item_id"].eqNullSafe(col("_item_id"))
    ranked_stats = insert_ranked_stats(col("_damage"), col("_rof"), max_size - 1)
    valid_sets = kept(
        partial_sets.join(query_items.hint("shuffle_hash"), salted_key).withColumns(
            ranked_stats
        ),
        is_valid,
    )
    min_prices = materialize(
        valid_sets.groupBy("_number").agg(F.min("total_price").alias("_lowest"))
    )
    cheapest_sets = partial_sets.join(
        query_items.join(min_prices, "_number").hint("shuffle_hash"), salted_key
    ).where("total_price <= _lowest")
    partners = kept(cheapest_sets.withColumns(ranked_stats), is_valid).select(
        *salted_key, key, *_SEARCH_PARAM_COLUMNS, inline(array(*members))
    )
    return (
        partners.dropna(subset="item_id")
        .select(*salted_key, key, *_SEARCH_PARAM_COLUMNS, *_OFFER_COLUMNS)
        .distinct()
    )
