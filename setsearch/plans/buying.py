"""Purchasing queries over current listings that go beyond the three fixed score targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    row_number,
    sort_array,
    when,
)

from setsearch.functions.numeric import round6
from setsearch.functions.slots import with_display_columns
from setsearch.operators.allocation import select_disjoint_sets
from setsearch.operators.baskets import find_cheapest_baskets
from setsearch.operators.frontier import pareto_frontier
from setsearch.operators.pools import MARKET_KEY, get_current_listings
from setsearch.operators.pricing import get_contract_prices
from setsearch.operators.ranking import first_per_group
from setsearch.operators.search import (
    Search,
    get_first_set_with_count,
    report_sort_columns,
)
from setsearch.operators.tiers import (
    FULL_SET_SIZE,
    POOL_SIZE_KEY,
    POOL_TIER_KEY,
    get_score_floors,
    build_unrestricted_search,
    join_pools_with_tiers,
    get_tier_candidates,
    build_tier_search,
)
from setsearch.plans.reports import REPORT_LINE_COLUMNS
from setsearch.runtime import join_summary
from setsearch.sources.tables import InputTables

BUDGETS = [
    500_000_000,
    1_000_000_000,
    2_000_000_000,
    3_000_000_000,
    5_000_000_000,
    10_000_000_000,
]
CPU_LIMITS = [90, 110, 130, 150]
SET_SIZE_OPTIONS = [3, 4, 5]
TOP_STRONGEST_COUNT = 100


def price_score_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's Pareto frontier: the sets, numbered by ``step``, for which any higher score costs more."""
    tables = InputTables(spark, data_dir)
    sets = with_display_columns(
        pareto_frontier(
            build_unrestricted_search(
                get_current_listings(tables.listings), tables.tiers
            )
        )
    )
    step = row_number().over(Window.partitionBy(*POOL_SIZE_KEY).orderBy("total_price"))
    return sets.select(
        *MARKET_KEY, "set_size", step.alias("step"), "members", "score", "total_price"
    )


def best_set_per_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-scoring set within each budget in each market; null where no set is affordable."""
    tables = InputTables(spark, data_dir)
    listings = get_current_listings(tables.listings)
    budget = explode(lit(BUDGETS))
    key = [*POOL_SIZE_KEY, "budget"]
    sets = with_display_columns(
        pareto_frontier(build_unrestricted_search(listings, tables.tiers))
    ).withColumn("budget", budget)
    affordable_sets = sets.where(col("total_price") <= col("budget")).select(
        *key, "members", "score", "total_price"
    )
    pool_budgets = join_pools_with_tiers(
        listings, get_score_floors(tables.tiers)
    ).withColumn("budget", budget)
    best_sets = pool_budgets.join(
        first_per_group(affordable_sets, key, [-col("score")]), key, "left"
    )
    return best_sets.select(
        *MARKET_KEY, "set_size", "budget", "members", "score", "total_price"
    )


def strongest_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each market's 100 highest-scoring sets of each size, regardless of price."""
    tables = InputTables(spark, data_dir)
    sets = build_unrestricted_search(
        get_current_listings(tables.listings), tables.tiers
    ).strongest(TOP_STRONGEST_COUNT)
    return with_display_columns(sets).select(
        *MARKET_KEY, "set_size", "set_rank", *REPORT_LINE_COLUMNS
    )


def cpu_limited_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each total CPU limit, count the sets within it that reach a tier's target, and return the cheapest."""
    tables = InputTables(spark, data_dir)
    listings = get_current_listings(tables.listings)
    tightest_limit = coalesce(
        *[when(round6(col("total_cpu")) <= limit, limit) for limit in CPU_LIMITS]
    )
    sets = (
        build_tier_search(listings, tables.tiers)
        .sets()
        .withColumn("tightest", tightest_limit)
        .dropna(subset="tightest")
    )

    # Count each set once, under the tightest limit it satisfies, then roll up only the aggregates to the looser limits.
    cpu_limit = explode(lit(CPU_LIMITS))
    key = [*POOL_TIER_KEY, "cpu_limit"]
    summaries = get_first_set_with_count(sets, [*POOL_TIER_KEY, "tightest"]).withColumn(
        "cpu_limit", cpu_limit
    )
    cheapest_per_limit = get_first_set_with_count(
        summaries.where(col("tightest") <= col("cpu_limit")), key
    )
    pool_tier_limits = join_pools_with_tiers(listings, tables.tiers).withColumn(
        "cpu_limit", cpu_limit
    )
    results = pool_tier_limits.join(
        with_display_columns(cheapest_per_limit), key, "left"
    ).fillna({"set_count": 0})
    set_cols = ["members", "score", "total_cpu", "total_price"]
    return results.select("market_id", "tier_name", "cpu_limit", "set_count", *set_cols)


def set_size_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare set sizes by finding the cheapest set of three, four and five items that reaches each tier's target."""
    tables = InputTables(spark, data_dir)
    listings = get_current_listings(tables.listings)
    tiers_by_size = tables.tiers.withColumn("set_size", explode(lit(SET_SIZE_OPTIONS)))
    key = [*POOL_TIER_KEY, "set_size"]
    cheapest_sets = Search.over(
        get_tier_candidates(listings, tiers_by_size), key, SET_SIZE_OPTIONS
    ).cheapest(1)
    results = join_pools_with_tiers(listings, tiers_by_size).join(
        with_display_columns(cheapest_sets), key, "left"
    )
    return results.select(
        "market_id", "tier_name", "set_size", "members", "score", "total_price"
    )


def disjoint_set_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select, cheapest first, the disjoint sets of a tier that can all be bought together to equip a group.

    The top sets of a report mostly share contracts, so only one of them could be purchased.
    """
    tables = InputTables(spark, data_dir)
    selected_sets = with_display_columns(
        select_disjoint_sets(
            build_tier_search(get_current_listings(tables.listings), tables.tiers)
        )
    )
    pick_window = Window.partitionBy(*POOL_TIER_KEY).orderBy(
        *report_sort_columns(selected_sets)
    )
    return selected_sets.select(
        "market_id",
        "tier_name",
        row_number().over(pick_window).alias("pick_no"),
        "members",
        "score",
        "total_price",
        F.sum("total_price").over(pick_window).alias("running_price"),
    )


def cross_category_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest way to buy an entry-level set of every category in a market, using cross-category bundles.

    A category's entry tier is its full-size tier with the lowest target. Each contract uses its lowest price across
    the market's current pools. Markets with sets in fewer than two categories are excluded.
    """
    tables = InputTables(spark, data_dir)
    listings = get_current_listings(tables.listings)
    full_size_tiers = tables.tiers.where(col("set_size") == FULL_SET_SIZE)
    entry_tiers = first_per_group(
        full_size_tiers, ["category"], ["target_score", "tier_name"]
    )
    contract_key = ["market_id", "contract_id"]
    min_contract_prices = (
        get_contract_prices(listings)
        .groupBy(*contract_key)
        .agg(F.min("contract_price").alias("contract_price"))
    )
    candidates = join_summary(
        get_tier_candidates(listings, entry_tiers).drop("contract_price"),
        min_contract_prices,
        contract_key,
    )
    baskets = find_cheapest_baskets(
        Search.over(candidates, MARKET_KEY, [FULL_SET_SIZE]), ["market_id"]
    )
    return baskets.where(col("part_count") >= 2).select(
        "market_id",
        col("part_count").alias("category_count"),
        "basket_price",
        "separate_price",
        concat_ws(",", sort_array("contracts")).alias("contract_ids"),
    )
