"""Approximate queries over all markets combined into one pool, which is far too large to enumerate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, concat_ws, lit

from setsearch.functions.slots import get_slot_column_names, with_display_columns
from setsearch.operators.pools import get_current_listings, offers, within_limits
from setsearch.operators.ranking import first_per_group
from setsearch.operators.sampling import sample_set_scores, compute_search_sizes
from setsearch.operators.search import Search
from setsearch.operators.shortlist import prune_for_approx_cheapest
from setsearch.operators.tiers import get_set_sizes, get_tier_candidates
from setsearch.runtime import materialize
from setsearch.sources.tables import InputTables

TIER_KEY = ["tier_name"]

# A proportion estimated from this many samples has a standard error of at most 0.001.
YIELD_SAMPLE_SIZE = 250_000


def cross_market_cheapest_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tier, find a set across all markets that reaches the target and is within 3.2% of the lowest price.

    Contracts priced at 0 are treated as data errors and excluded.
    """
    tables = InputTables(spark, data_dir)
    candidates = (
        get_tier_candidates(get_current_listings(tables.listings), tables.tiers)
        .where(col("contract_price") > 0)
        .withColumn("contract_id", concat_ws("/", "market_id", "contract_id"))
    )
    search = Search.over(
        _deduplicate_items(candidates),
        TIER_KEY,
        get_set_sizes(tables.tiers),
        carry=["market_id"],
    )
    shortlist = materialize(
        prune_for_approx_cheapest(search.candidates, TIER_KEY, max(search.sizes))
    )
    cheapest_sets = with_display_columns(search.among(shortlist).cheapest(1))
    market_ids = concat_ws(",", *get_slot_column_names(cheapest_sets, "market_id"))
    with_counts = cheapest_sets.join(compute_search_sizes(search), TIER_KEY)
    return with_counts.select(
        "tier_name",
        "offer_count",
        "members",
        market_ids.alias("markets"),
        "score",
        "total_price",
    )


def approx_tier_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, from a deterministic sample, the fraction of cross-market sets that reach each tier's floor and target."""
    tables = InputTables(spark, data_dir)
    eligible_offers = (
        offers(get_current_listings(tables.listings))
        .join(tables.tiers, "category")
        .where(within_limits())
    )
    candidates = _deduplicate_items(eligible_offers).withColumn(
        "contract_price", lit(0)
    )
    search = Search.over(
        candidates,
        TIER_KEY,
        get_set_sizes(tables.tiers),
        ["score_floor", "target_score"],
    )
    shares = (
        sample_set_scores(search, YIELD_SAMPLE_SIZE)
        .groupBy(*TIER_KEY)
        .agg(
            avg((col("score") >= col("score_floor")).cast("int")).alias("floor_share"),
            avg((col("score") >= col("target_score")).cast("int")).alias(
                "target_share"
            ),
        )
    )
    estimates = (
        tables.read("tiers")
        .join(compute_search_sizes(search), TIER_KEY, "left")
        .join(shares, TIER_KEY, "left")
    )
    return estimates.fillna({"offer_count": 0}).select(
        "tier_name", "offer_count", "floor_share", "target_share"
    )


def _deduplicate_items(candidates: DataFrame) -> DataFrame:
    """Keep the first row per tier and item, since an item listed in several markets can be bought only once."""
    return first_per_group(candidates, [*TIER_KEY, "item_id"], ["row_id"])
