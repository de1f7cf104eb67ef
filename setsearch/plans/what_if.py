"""What-if analysis of the current searches: a changed buyer profile, or one additional item listed for sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    explode,
    lit,
    struct,
    when,
)

from setsearch.functions.numeric import round6
from setsearch.functions.scoring import score_members
from setsearch.functions.slots import member_array, format_members, with_display_columns
from setsearch.operators.partners import find_required_partners
from setsearch.operators.pools import MARKET_KEY, get_current_listings, get_kit_items
from setsearch.operators.search import Search, compute_profile_bases
from setsearch.operators.shortlist import needed_for_cheapest
from setsearch.operators.tiers import join_pools_with_tiers, build_tier_search
from setsearch.runtime import broadcast_if_small, join_summary, materialize
from setsearch.sources.tables import InputTables

_REPORT_KEY = [*MARKET_KEY, "tier_name"]
_SCENARIO_KEY = [*_REPORT_KEY, "factor_name"]
_SALE_KEY = ["kit_row_id", "tier_name"]


def profile_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each current report's top set changes for a buyer who lacks one profile factor, such as an implant.

    Returns the number of sets that still reach the target and the top-ranked one, or the closest set if none does.
    Each row also includes the baseline top set and its score under the scenario.
    """
    tables = InputTables(spark, data_dir)
    factors = tables.read("profile_factors")
    listings = get_current_listings(tables.listings)
    factor_pairs = factors.join(
        factors.select("category", col("factor_name").alias("lacking")), "category"
    )
    remaining_factors = factor_pairs.where(col("factor_name") != col("lacking"))
    base_scores = compute_profile_bases(
        remaining_factors, ["category", "lacking"]
    ).withColumnRenamed("lacking", "factor_name")
    base_scores = broadcast_if_small(
        base_scores.select("category", "factor_name", "base_score")
    )

    baseline = build_tier_search(listings, tables.tiers, carry=["damage", "rof"])
    search = Search.over(
        baseline.candidates.drop("base_score").join(base_scores, "category"),
        _SCENARIO_KEY,
        baseline.sizes,
    )
    on_target = materialize(search.counted())
    below_target = materialize(
        search.candidates.join(on_target, _SCENARIO_KEY, "left_anti").drop("min_score")
    )
    top_sets = with_display_columns(
        on_target.unionByName(
            search.among(below_target).strongest(1), allowMissingColumns=True
        )
    )

    cheapest = baseline.cheapest(1)
    member_stats = arrays_zip(
        *[member_array(cheapest, name).alias(name) for name in ("damage", "rof")]
    )
    baseline_top_sets = cheapest.select(
        *_REPORT_KEY,
        format_members(cheapest).alias("usual_members"),
        col("score").alias("usual_score"),
        col("total_price").alias("usual_price"),
        member_stats.alias("usual_items"),
    )
    return (
        join_pools_with_tiers(listings, tables.tiers)
        .select(*_REPORT_KEY)
        .join(base_scores, "category")
        .join(top_sets, _SCENARIO_KEY, "left")
        .join(baseline_top_sets, _REPORT_KEY, "left")
        .fillna({"set_count": 0})
        .select(
            *[
                "market_id",
                "tier_name",
                "factor_name",
                "set_count",
                "members",
                "score",
                "total_price",
            ],
            *["usual_members", "usual_score", "usual_price"],
            round6(score_members(col("base_score"), col("usual_items"))).alias(
                "usual_new_score"
            ),
            (col("total_price") - col("usual_price")).alias("price_change"),
        )
    )


def seller_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owned item's highest asking price at which a tier's target costs no more with it than without it.

    ``partners`` are the offers that form the cheapest qualifying set with the item, and ``break_even`` is the saving
    over the cheapest set of offers alone. An offer for the same item is excluded from both sets.
    """
    tables = InputTables(spark, data_dir)
    # Any single offer may be excluded, so the shortlist keeps a fallback candidate.
    market_search = build_tier_search(
        get_current_listings(tables.listings), tables.tiers
    ).shortlisted(needed_for_cheapest, 2)
    kit_items = get_kit_items(tables.read("owned_items")).join(tables.tiers, "category")
    sales = materialize(
        kit_items.withColumns({"kit_row_id": col("row_id"), "barred": col("item_id")})
    )

    def get_eligible_offers(exclusions: DataFrame) -> DataFrame:
        return exclusions.join(market_search.candidates, _REPORT_KEY).where(
            col("item_id") != col("barred")
        )

    # Excluding an item can only change the lowest price if the item is in the cheapest set.
    cheapest = materialize(market_search.cheapest(1))
    members = cheapest.select(
        *_REPORT_KEY, explode(member_array(cheapest, "item")).alias("barred")
    )
    members = materialize(members.join(sales, members.columns, "left_semi"))
    fallback_prices = Search.over(
        get_eligible_offers(members), members.columns, market_search.sizes
    ).lowest_prices()
    fallback_prices = members.join(fallback_prices, members.columns, "left").withColumn(
        "is_member", lit(True)
    )

    partners = find_required_partners(
        sales, "kit_row_id", _REPORT_KEY, market_search
    ).withColumn("required", lit(False))
    owned_columns = {
        "contract_id": lit("owned"),
        "contract_price": lit(0),
        "required": lit(True),
    }
    owned_candidates = sales.withColumns(
        {**owned_columns, "min_score": col("target_score")}
    )
    candidates = partners.unionByName(owned_candidates, allowMissingColumns=True)
    candidates = candidates.withColumn("row_id", struct("required", "row_id"))
    sets = Search.over(
        candidates, _SALE_KEY, market_search.sizes, ["set_size"]
    ).cheapest(1)
    partner_ids = array_join(
        F.slice(member_array(sets, "item"), 1, col("set_size") - 1), ","
    )
    partner_sets = sets.select(
        *_SALE_KEY,
        partner_ids.alias("partners"),
        "score",
        col("total_price").alias("partner_price"),
    )

    price_without = when(col("is_member"), col("lowest_price")).otherwise(
        col("total_price")
    )
    return (
        join_summary(
            sales, cheapest.select(*_REPORT_KEY, "total_price"), _REPORT_KEY, "left"
        )
        .join(fallback_prices, members.columns, "left")
        .join(partner_sets, _SALE_KEY, "left")
        .select(
            *["row_id", "tier_name", "owner_id"],
            price_without.alias("price_without"),
            *["partners", "score", "partner_price"],
            (price_without - col("partner_price")).alias("break_even"),
        )
    )
