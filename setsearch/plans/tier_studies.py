"""Analyses for tuning the tiers: the costs and savings of their limits, and score and price distributions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from setsearch.defaults import PLEX_RATE
from setsearch.functions.numeric import binomial_coefficient, round6, round6_half_up
from setsearch.functions.scoring import weighted_rank_sum, stacked_score
from setsearch.functions.slots import (
    get_slot_column_names,
    slot_cols,
    with_display_columns,
)
from setsearch.operators.combinations import generate_combinations
from setsearch.operators.inventory import SET_SIZE
from setsearch.operators.pools import (
    MARKET_KEY,
    POOL_KEY,
    get_current_listings,
    offers,
    within_limits,
)
from setsearch.operators.pricing import get_priced_offers
from setsearch.operators.sampling import sample_set_scores, compute_search_sizes
from setsearch.operators.search import Search, get_first_set_with_count
from setsearch.operators.tiers import (
    POOL_SIZE_KEY,
    POOL_TIER_KEY,
    get_score_floors,
    build_unrestricted_search,
    join_pools_with_tiers,
    get_set_sizes,
    get_tier_candidates,
)
from setsearch.runtime import materialize
from setsearch.sources import feed
from setsearch.sources.tables import InputTables

DPS_INCREMENTS = [0, 1, 2, 3]
PRICE_PERCENTS = [100, 80, 60]
MATCHED_PERCENT = 95
PLEX_RATES = [4_000_000, PLEX_RATE, 6_500_000]

# At this sample size, the probability that a quantile's rank error exceeds 0.019 is about one in a million.
SCORE_SAMPLE_SIZE = 20_000


def tier_filter_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure what each tier's item limits cost buyers by comparing its cheapest set with and without the limits."""
    tables = InputTables(spark, data_dir)
    listings = get_current_listings(tables.listings)
    is_limited = col("limited")
    tier_variants = tables.tiers.withColumn(
        "limited", explode(lit([True, False]))
    ).withColumns(
        {limit: when(is_limited, col(limit)) for limit in ("min_dps", "max_price")}
    )
    search = Search.over(
        get_tier_candidates(listings, tier_variants),
        [*POOL_TIER_KEY, "limited"],
        get_set_sizes(tables.tiers),
    )
    price_comparison = (
        with_display_columns(search.cheapest(1))
        .groupBy(*POOL_TIER_KEY)
        .agg(
            F.max(when(is_limited, col("total_price"))).alias("limited_price"),
            F.max(when(~is_limited, col("total_price"))).alias("open_price"),
            F.max(when(~is_limited, col("members"))).alias("open_members"),
        )
        .withColumn("overpayment", col("limited_price") - col("open_price"))
    )
    results = join_pools_with_tiers(listings, tables.tiers).join(
        price_comparison, POOL_TIER_KEY, "left"
    )
    return results.select(
        "market_id",
        "tier_name",
        "limited_price",
        "open_price",
        "open_members",
        "overpayment",
    )


def tier_limit_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest tighter item limits on all historical pools, and flag the limit pair with the fewest candidate sets.

    The ``chosen`` pair must still find a set at the report's lowest price in 95% of the pools that have a report. A
    single search covers all pairs, because every offer and set is tagged with the tightest limits that it passes.
    """
    tables = InputTables(spark, data_dir)
    dps, price = col("dps"), col("price")
    tightest_offer_limits = {
        "top_raise": greatest(
            *[
                when(dps >= col("min_dps") + increment, increment)
                for increment in DPS_INCREMENTS
            ]
        ),
        "low_percent": least(
            *[
                when(100 * price <= col("max_price") * percent, percent)
                for percent in PRICE_PERCENTS
            ]
        ),
    }
    candidates = get_tier_candidates(tables.listings, tables.tiers).withColumns(
        tightest_offer_limits
    )
    search = Search.over(
        candidates,
        POOL_TIER_KEY,
        get_set_sizes(tables.tiers),
        carry=list(tightest_offer_limits),
    )
    sets = search.for_lowest_price().sets()
    tightest_set_limits = {
        "top_raise": least(*get_slot_column_names(sets, "top_raise")),
        "low_percent": greatest(*get_slot_column_names(sets, "low_percent")),
    }

    limit_pair_key = ["tier_name", "dps_raise", "price_percent"]
    offer_counts = _aggregate_per_limit_pair(
        lambda passes_limits: count_if(passes_limits).alias("offer_count")
    )
    candidate_set_counts = (
        search.candidates.groupBy(*POOL_TIER_KEY, "set_size")
        .agg(offer_counts.alias("tried"))
        .select("tier_name", "set_size", inline("tried"))
        .where(col("offer_count") > 0)
        .groupBy(*limit_pair_key, "set_size", "offer_count")
        .count()
        .groupBy(*limit_pair_key)
        .agg(
            F.sum(
                col("count") * binomial_coefficient(col("offer_count"), col("set_size"))
            ).alias("candidate_sets")
        )
    )
    lowest_prices = (
        sets.withColumns(tightest_set_limits)
        .groupBy(*POOL_TIER_KEY, *tightest_offer_limits)
        .agg(F.min("total_price").alias("total_price"))
    )
    pair_prices = _aggregate_per_limit_pair(
        lambda passes_limits: F.min(when(passes_limits, col("total_price"))).alias(
            "price"
        )
    )
    match_counts = (
        lowest_prices.groupBy(*POOL_TIER_KEY)
        .agg(F.min("total_price").alias("lowest_price"), pair_prices.alias("tried"))
        .select("tier_name", "lowest_price", inline("tried"))
        .groupBy(*limit_pair_key)
        .agg(
            count("*").alias("pools_reported"),
            count_if(price == col("lowest_price")).alias("pools_matched"),
        )
    )
    meets_match_rate = 100 * col("pools_matched") >= MATCHED_PERCENT * col(
        "pools_reported"
    )
    ranking_window = Window.partitionBy("tier_name").orderBy(
        ~meets_match_rate, "candidate_sets", "dps_raise", desc("price_percent")
    )
    limit_pairs = _explode_limit_pairs(tables.read("tiers").select("tier_name"))
    results = limit_pairs.join(candidate_set_counts, limit_pair_key, "left").join(
        match_counts, limit_pair_key, "left"
    )
    return results.fillna(0).withColumn(
        "chosen", row_number().over(ranking_window) == 1
    )


def _aggregate_per_limit_pair(agg_fn: Callable[[Column], Column]) -> Column:
    """Return an array of structs, one per limit pair, each with an aggregate over the rows that pass those limits.

    Conditional aggregation keeps each pool and tier in a single group.
    """

    def build_pair_struct(dps_raise: int, percent: int) -> Column:
        passes_limits = (col("top_raise") >= dps_raise) & (
            col("low_percent") <= percent
        )
        return struct(
            lit(dps_raise).alias("dps_raise"),
            lit(percent).alias("price_percent"),
            agg_fn(passes_limits),
        )

    return array(
        *[
            build_pair_struct(dps_raise, percent)
            for dps_raise in DPS_INCREMENTS
            for percent in PRICE_PERCENTS
        ]
    )


def _explode_limit_pairs(df: DataFrame) -> DataFrame:
    with_dps_raise = df.withColumn("dps_raise", explode(lit(DPS_INCREMENTS)))
    return with_dps_raise.withColumn("price_percent", explode(lit(PRICE_PERCENTS)))


def plex_rate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the set count and cheapest set of each latest refresh across plex exchange rates.

    The rate affects both contract prices and which listings stay within a tier's price limit.
    """
    tables = InputTables(spark, data_dir)
    plex_rate = explode(lit(PLEX_RATES).cast("array<bigint>"))
    scenario_key = [*POOL_KEY, "plex_rate"]
    bodies = materialize(feed.get_latest_bodies(feed.parse_attempts(tables.payloads)))
    elements = feed.flatten(bodies, tables.categories).withColumn(
        "plex_rate", plex_rate
    )
    listings = feed.extract_buyable_listings(
        elements, "plex_rate", plex_rate=col("plex_rate")
    )
    candidates = (
        get_priced_offers(listings, scenario_key)
        .join(tables.tiers, "category")
        .where(within_limits())
    )

    search_key = [*POOL_TIER_KEY, "plex_rate"]
    search = Search.over(
        candidates.withColumn("min_score", col("target_score")),
        search_key,
        get_set_sizes(tables.tiers),
    )
    scenarios = join_pools_with_tiers(bodies, tables.tiers).withColumn(
        "plex_rate", plex_rate
    )
    results = scenarios.join(
        with_display_columns(get_first_set_with_count(search.sets(), search_key)),
        search_key,
        "left",
    ).fillna({"set_count": 0})
    return results.select(
        "market_id",
        "tier_name",
        "plex_rate",
        "set_count",
        "members",
        "score",
        "total_price",
    )


def score_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the additive limits agree with the stacked score floor over all 4-item sets of each current pool.

    Only sets that pass at least one rule are generated; the number that pass neither is derived by subtraction.
    """
    tables = InputTables(spark, data_dir)
    listings = get_current_listings(tables.listings)
    rules = (
        get_score_floors(tables.tiers)
        .where(col("set_size") == SET_SIZE)
        .join(tables.inventory_limits, "category")
    )
    rule_columns = ["base_score", "score_floor", "min_damage", "min_rof"]
    item_columns = ["row_id", "damage", "rof", "contract_id", "contract_price"]
    candidates = materialize(
        get_priced_offers(listings)
        .join(rules, "category")
        .select(*MARKET_KEY, "set_size", *rule_columns, *item_columns)
    )

    damages = slot_cols("damage", SET_SIZE)
    rofs = slot_cols("rof", SET_SIZE)
    passes_stacked = round6(stacked_score(col("base_score"), damages, rofs)) >= col(
        "score_floor"
    )
    rof_bonus = round6_half_up(weighted_rank_sum([100 * (1 - rof) for rof in rofs]))
    passes_additive = (
        round6_half_up(weighted_rank_sum(damages)) >= col("min_damage")
    ) & (rof_bonus >= col("min_rof"))

    def count_where(stacked_result: bool, additive_result: bool) -> Column:
        return F.sum(
            when(
                (col("stacked") == stacked_result)
                & (col("additive") == additive_result),
                col("count"),
            )
        )

    count_exprs = {
        "both_pass": count_where(True, True),
        "stacked_only": count_where(True, False),
        "additive_only": count_where(False, True),
    }
    pass_counts = (
        generate_combinations(
            candidates,
            MARKET_KEY,
            [SET_SIZE],
            rule_columns,
            passes_stacked | passes_additive,
        )
        .groupBy(
            *MARKET_KEY,
            passes_stacked.alias("stacked"),
            passes_additive.alias("additive"),
        )
        .count()
        .groupBy(*MARKET_KEY)
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    neither_pass_count = binomial_coefficient(col("count"), lit(SET_SIZE)) - sum(
        col(name) for name in count_exprs
    )
    return (
        join_pools_with_tiers(listings, rules)
        .join(candidates.groupBy(*MARKET_KEY).count(), MARKET_KEY, "left")
        .join(pass_counts, MARKET_KEY, "left")
        .fillna(0, ["count", *count_exprs])
        .select(*MARKET_KEY, *count_exprs, neither_pass_count.alias("neither_pass"))
    )


def approx_set_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 97th percentiles of all set scores in each current pool, within a rank error of 0.02."""
    tables = InputTables(spark, data_dir)
    search = build_unrestricted_search(
        get_current_listings(tables.listings), tables.tiers
    )
    quantiles = _approx_quantile_columns(
        "score", {"p50": 0.5, "p90": 0.9, "p97": 0.97}, accuracy=1_000
    )
    estimates = (
        sample_set_scores(search, SCORE_SAMPLE_SIZE)
        .groupBy(*POOL_SIZE_KEY)
        .agg(*quantiles)
    )
    return (
        compute_search_sizes(search)
        .join(estimates, POOL_SIZE_KEY)
        .select(*MARKET_KEY, "set_size", "set_count", "p50", "p90", "p97")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate asking price quantiles over the full history for the items that meet each tier's ``min_dps``."""
    tables = InputTables(spark, data_dir)
    return (
        offers(tables.listings)
        .join(tables.tiers, "category")
        .where((col("dps") >= col("min_dps")) & (col("price") > 0))
        .groupBy("tier_name")
        .agg(
            count("*").alias("offer_count"),
            count_if(col("price") <= col("max_price")).alias("within_limit"),
            *_approx_quantile_columns(
                "price",
                {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99},
                accuracy=10_000,
            ),
        )
    )


def _approx_quantile_columns(
    column_name: str, probabilities: dict[str, float], accuracy: int
) -> list[Column]:
    """Return named quantile aggregates that share one sketch.

    Each result is a value present in the data, with a rank error of at most ``1 / accuracy``.
    """
    sketch = percentile_approx(column_name, list(probabilities.values()), accuracy)
    return [sketch[index].alias(name) for index, name in enumerate(probabilities)]
