"""Price offers and sets. Items are sold in contracts, which may be bundles, so a set pays for each contract once."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    min_by,
    struct,
    try_element_at,
    when,
)

from setsearch.functions.slots import member_array, member_sum, get_slot_column_names
from setsearch.operators.pools import POOL_KEY, try_repartition_by_pool, offers
from setsearch.operators.ranking import get_max_group_size
from setsearch.runtime import join_summary, materialize

# If no group has more contracts than this, each group's prices are collected into one map and joined as a single row.
SHORT_PRICE_LIST = 1_024


def get_contract_prices(listings: DataFrame, by: Sequence[str] = POOL_KEY) -> DataFrame:
    """Return each contract's ``contract_price``, taken from its first row. ``listings`` must be unfiltered."""
    return listings.groupBy(*by, "contract_id").agg(
        min_by("price", "row_id").alias("contract_price")
    )


def get_priced_offers(listings: DataFrame, by: Sequence[str] = POOL_KEY) -> DataFrame:
    """Return the offers with their ``contract_price``, which may differ from the ``price`` on their own row."""
    repartitioned = try_repartition_by_pool(listings, by)
    contract_key = [*by, "contract_id"]
    if repartitioned is None:
        return join_summary(
            offers(listings, by), get_contract_prices(listings, by), contract_key
        )
    contract_price = min_by("price", "row_id").over(Window.partitionBy(*contract_key))
    return offers(
        repartitioned.withColumn("contract_price", contract_price), by
    ).dropna(subset=contract_key)


def incremental_cost(price: Column, shares_contract: Sequence[Column]) -> Column:
    """Return the cost a member adds to its set: 0 if it shares an earlier member's contract or has no price."""
    already_paid = reduce(operator.or_, shares_contract, lit(False))
    return coalesce(when(~already_paid, price), lit(0))


def price_sets(
    sets: DataFrame, listings: DataFrame, by: Sequence[str] = POOL_KEY
) -> DataFrame:
    """Compute each set's ``total_price`` from the contract prices in ``listings``.

    An unknown contract costs 0, and its members are counted in ``unlisted_members``. Searches already price sets as
    they generate them; use this to reprice existing sets after prices change.
    """
    prices = materialize(get_contract_prices(listings, by).dropna(subset="contract_id"))
    contract_cols = get_slot_column_names(sets, "contract")
    if get_max_group_size(prices, by) <= SHORT_PRICE_LIST:
        entries = collect_list(struct("contract_id", "contract_price"))
        price_maps = prices.groupBy(*by).agg(map_from_entries(entries).alias("_prices"))
        price_lookups = {
            f"_{contract_col}": try_element_at("_prices", col(contract_col))
            for contract_col in contract_cols
        }
        sets = (
            sets.join(price_maps.hint("shuffle_hash"), list(by), "left")
            .withColumns(price_lookups)
            .drop("_prices")
        )
    else:
        for contract_col in contract_cols:
            sets = sets.join(
                prices.toDF(*by, contract_col, f"_{contract_col}").hint("shuffle_hash"),
                [*by, contract_col],
                "left",
            )
    costs = []
    for slot, contract_col in enumerate(contract_cols):
        costs.append(
            incremental_cost(
                col(f"_{contract_col}"),
                [col(contract_col) == col(name) for name in contract_cols[:slot]],
            )
        )
    unlisted_flags = [
        (col(name).isNotNull() & col(f"_{name}").isNull()).cast("int")
        for name in contract_cols
    ]
    priced = sets.withColumns(
        {
            "total_price": member_sum(costs),
            "unlisted_members": member_sum(unlisted_flags),
        }
    )
    return priced.drop(*[f"_{name}" for name in contract_cols])


def explode_set_contracts(sets: DataFrame) -> DataFrame:
    """Explode each set into one row per distinct ``contract_id``."""
    return sets.withColumn(
        "contract_id", explode(array_distinct(member_array(sets, "contract")))
    )
