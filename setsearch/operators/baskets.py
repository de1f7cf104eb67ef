"""Select one set from each of several searches at the lowest combined price, when bundles span the searches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_union,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from setsearch.functions.slots import member_array, get_slot_column_names
from setsearch.operators.ranking import first_per_group
from setsearch.operators.search import Search
from setsearch.runtime import carry_over, join_summary, materialize, spread

_NUM_SALTS = 16


def find_cheapest_baskets(search: Search, basket_cols: Sequence[str]) -> DataFrame:
    """For each basket (a small group of searches), find the cheapest way to buy a set from every search that has one.

    A contract must have the same price throughout a basket. Returns ``basket_cols``, ``part_count`` (the number of
    searches that have a set), ``basket_price``, ``separate_price`` (the cost of buying their cheapest sets separately)
    and the ``contracts`` to buy.

    Sets only interact through *shared* contracts, which occur in more than one search. Each search is therefore reduced
    to its cheapest set per combination of shared contracts. These options are merged one search at a time, again
    keeping one per combination and pruning any that would cost more than buying separately.
    """
    options_df = materialize(_build_basket_options(search, basket_cols))
    baskets_df = options_df.where(col("part") == 1).drop("part")
    for part in range(2, (options_df.agg(F.max("part")).first()[0] or 0) + 1):
        baskets_df = carry_over(
            _extend_baskets(
                baskets_df, options_df.where(col("part") == part), basket_cols, part
            )
        )
    priced_df = baskets_df.withColumn(
        "basket_price", col("own_price") + _sum_shared_prices("price")
    )
    cheapest_df = first_per_group(priced_df, basket_cols, ["basket_price", "contracts"])
    return cheapest_df.select(
        *basket_cols, "part_count", "basket_price", "separate_price", "contracts"
    )


def _sum_shared_prices(field: str) -> Column:
    return aggregate(
        col("shared")[field], lit(0).cast("long"), lambda acc, price: acc + price
    )


def _build_basket_options(search: Search, basket_cols: Sequence[str]) -> DataFrame:
    """Return each search's lowest ``own_price`` for every viable combination of ``shared`` contracts.

    Splitting the price of each shared contract evenly across its searches gives a lower bound on the basket price. An
    option's ``excess`` is what it adds to that bound, and ``slack`` is the most that can be added before buying
    separately is cheaper.
    """
    contract_key = [*basket_cols, "contract_id"]
    usage_df = search.candidates.groupBy(*contract_key).agg(
        count_distinct(*search.by).alias("users")
    )
    is_shared = col("users") > 1
    even_share = expr("contract_price div users").alias("share")
    shared_contract = struct(
        "contract_id", col("contract_price").alias("price"), even_share
    )
    # A set can be pruned if its unshared contracts cost more than the search's cheapest set.
    ceilings_df = search.lowest_prices().withColumnRenamed(
        "lowest_price", "price_ceiling"
    )
    candidates_df = materialize(
        join_summary(
            join_summary(search.candidates, usage_df, contract_key),
            ceilings_df,
            search.by,
        )
        .withColumn("shared", when(is_shared, shared_contract))
        .withColumn(
            "contract_price", when(is_shared, 0).otherwise(col("contract_price"))
        )
        .drop("users")
    )
    sets_df = replace(
        search, candidates=candidates_df, terms=["price_ceiling"], carry=["shared"]
    ).sets()
    all_options_df = sets_df.select(
        *search.by,
        col("price_ceiling").alias("alone"),
        sort_array(
            array_distinct(
                array_compact(array(*get_slot_column_names(sets_df, "shared")))
            )
        ).alias("shared"),
        col("total_price").alias("own_price"),
        array_distinct(member_array(sets_df, "contract")).alias("contracts"),
    )
    options_df = first_per_group(all_options_df, [*search.by, "shared"], ["own_price"])
    options_df = materialize(
        options_df.withColumn("bound", col("own_price") + _sum_shared_prices("share"))
    )

    basket_window = Window.partitionBy(*basket_cols)
    parts_df = (
        options_df.groupBy(*search.by, "alone")
        .agg(F.min("bound").alias("least_bound"))
        .select(
            *search.by,
            "least_bound",
            row_number().over(basket_window.orderBy(*search.by)).alias("part"),
            count("*").over(basket_window).cast("int").alias("part_count"),
            F.sum("alone").over(basket_window).alias("separate_price"),
            F.sum(col("alone") - col("least_bound")).over(basket_window).alias("slack"),
        )
    )
    return (
        options_df.join(parts_df, search.by)
        .withColumn("excess", col("bound") - col("least_bound"))
        .where(col("excess") <= col("slack"))
        .select(
            *basket_cols,
            "part",
            "part_count",
            "separate_price",
            "slack",
            "shared",
            "own_price",
            "excess",
            "contracts",
        )
    )


def _extend_baskets(
    baskets_df: DataFrame, options_df: DataFrame, basket_cols: Sequence[str], part: int
) -> DataFrame:
    """Extend the incomplete baskets with the next search's options, using a salted join."""
    option = col("option")
    salted_options_df = options_df.select(
        *basket_cols,
        struct("shared", "own_price", "excess", "contracts").alias("option"),
        explode(sequence(lit(0), lit(_NUM_SALTS - 1))).alias("salt"),
    )
    incomplete_df = baskets_df.where(col("part_count") >= part).withColumn(
        "salt", pmod(F.hash("shared"), lit(_NUM_SALTS))
    )
    merged_cols = {
        "shared": sort_array(array_union("shared", option["shared"])),
        "contracts": array_union("contracts", option["contracts"]),
        **{name: col(name) + option[name] for name in ("own_price", "excess")},
    }
    extended_df = (
        spread(incomplete_df, *basket_cols, "salt")
        .join(salted_options_df, [*basket_cols, "salt"])
        .where(merged_cols["excess"] <= col("slack"))
        .withColumns(merged_cols)
        .where(col("own_price") + _sum_shared_prices("price") <= col("separate_price"))
        .select(*baskets_df.columns)
    )
    cheapest_df = first_per_group(
        extended_df, [*basket_cols, "shared"], ["own_price", "excess"]
    )
    return cheapest_df.unionByName(baskets_df.where(col("part_count") < part))
