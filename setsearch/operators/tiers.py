"""Build searches from pools and *tiers*, the predefined search configurations.

A tier specifies a category, a set size, per-listing limits, a *floor* (the minimum score to store) and a *target*
(the minimum score to report).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from setsearch.functions.numeric import binomial_coefficient
from setsearch.operators.pools import (
    POOL_KEY,
    try_repartition_by_pool,
    is_usable,
    pools,
    within_limits,
)
from setsearch.operators.pricing import get_priced_offers
from setsearch.operators.search import Search

POOL_TIER_KEY = [*POOL_KEY, "tier_name"]
POOL_SIZE_KEY = [*POOL_KEY, "set_size"]

FULL_SET_SIZE = 4


def get_set_sizes(tiers: DataFrame) -> list[int]:
    """Return the set sizes to plan for. The full size is always included, so runs over fewer tiers keep the same schema."""
    return sorted(
        {FULL_SET_SIZE, *(row.set_size for row in tiers.select("set_size").collect())}
    )


def select_tiers(tiers: DataFrame, set_size: int | None) -> DataFrame:
    """Filter tiers by ``set_size``, if given. Raise ``ValueError`` if no tier remains to provide a score floor."""
    selected_tiers = (
        tiers if set_size is None else tiers.where(col("set_size") == set_size)
    )
    if selected_tiers.isEmpty():
        raise ValueError(
            f"no tier gives a score floor for this category and set size ({set_size or 'any'})"
        )
    return selected_tiers


def get_score_floors(tiers: DataFrame) -> DataFrame:
    """Return the lowest ``score_floor`` per category and set size, with the category's ``base_score``."""
    return tiers.groupBy("category", "set_size", "base_score").agg(
        F.min("score_floor").alias("score_floor")
    )


def join_pools_with_tiers(listings: DataFrame, tiers: DataFrame) -> DataFrame:
    """Join each pool to every tier of its category."""
    return pools(listings).join(tiers, "category")


def get_tier_candidates(
    listings: DataFrame, tiers: DataFrame, min_score_col: str = "target_score"
) -> DataFrame:
    """Return the priced offers within each tier's limits. ``min_score_col`` selects the target or floor as ``min_score``."""
    return (
        get_priced_offers(listings)
        .join(tiers, "category")
        .where(within_limits())
        .withColumn("min_score", col(min_score_col))
    )


def build_tier_search(
    listings: DataFrame,
    tiers: DataFrame,
    min_score_col: str = "target_score",
    carry: Sequence[str] = (),
) -> Search:
    """Build one search per pool and tier of its category."""
    return Search.over(
        get_tier_candidates(listings, tiers, min_score_col),
        POOL_TIER_KEY,
        get_set_sizes(tiers),
        carry=carry,
    )


def build_unrestricted_search(listings: DataFrame, tiers: DataFrame) -> Search:
    """Build one search per pool and set size used by its category's tiers, with no listing limits or minimum score."""
    return Search.over(
        get_priced_offers(listings).join(get_score_floors(tiers), "category"),
        POOL_SIZE_KEY,
        get_set_sizes(tiers),
    )


def filter_counts(listings: DataFrame, tiers: DataFrame) -> DataFrame:
    """Count the listing lines, offers, offers left after each successive filter, and candidate sets per pool and tier."""
    lines = listings.select(
        *POOL_KEY, "item_id", "row_id", "dps", "price", is_usable().alias("usable")
    )
    first_usable_offer = F.min(
        when(col("usable"), struct("row_id", "dps", "price"))
    ).alias("offer")
    items = (
        (try_repartition_by_pool(lines) or lines)
        .groupBy(*POOL_KEY, "item_id")
        .agg(count_distinct("row_id").alias("lines"), first_usable_offer)
    )
    return (
        items.select(*POOL_KEY, "lines", "offer.*")
        .join(tiers, "category")
        .groupBy(*POOL_TIER_KEY)
        .agg(
            F.sum("lines").alias("line_count"),
            count("row_id").alias("offer_count"),
            count_if(col("dps") >= col("min_dps")).alias("after_dps"),
            count_if(within_limits()).alias("after_price"),
            F.max("set_size").alias("set_size"),
        )
        .withColumn(
            "candidate_sets", binomial_coefficient(col("after_price"), col("set_size"))
        )
        .drop("set_size")
    )
