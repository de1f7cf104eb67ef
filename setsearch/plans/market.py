"""Offer-level analytics across all markets: price indexes, bargains, value for money, substitutes and supply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    first,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sqrt,
    to_date,
    trunc,
    when,
    xxhash64,
)

from setsearch.operators.components import connected_components
from setsearch.operators.dominance import (
    POINT_COLUMNS,
    assign_dominance_layers,
    k_skyband,
)
from setsearch.operators.neighbours import (
    AXIS_SCALES,
    find_nearest_neighbours,
    squared_distance,
)
from setsearch.operators.peers import filter_rarely_undercut
from setsearch.operators.pools import (
    MARKET_KEY,
    POOL_KEY,
    get_daily_closing_listings,
    get_current_listings,
    is_single_item_price,
    offers,
    pools,
)
from setsearch.operators.ranking import median_per_group
from setsearch.operators.tiers import FULL_SET_SIZE
from setsearch.runtime import join_summary, materialize
from setsearch.sources.tables import InputTables

DPS_BANDS = [23, 25, 27, 29, 31]

PEER_RADIUS = 0.5
MIN_PEERS = 5
UNDERCUT_BY_ONE_IN = 20

SUBSTITUTE_TOLERANCE = 0.2

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8%.
_SKETCH_BITS = 14


def price_index_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily index of the median single-item asking price by category and dps band (first day = 100).

    Only each day's last pool is used, so that frequently refreshed markets are not overweighted.
    """
    dps_band = greatest(
        *[when(col("dps") >= lower_bound, lower_bound) for lower_bound in DPS_BANDS],
        lit(0),
    )
    single_offers = materialize(
        offers(get_daily_closing_listings(InputTables(spark, data_dir).listings))
        .where(is_single_item_price())
        .select(
            *MARKET_KEY,
            to_date("taken_at").alias("listed_on"),
            dps_band.alias("dps_band"),
            "price",
        )
    )
    group_cols = ["category", "listed_on", "dps_band"]
    base_price = first("median_price").over(
        Window.partitionBy("category", "dps_band").orderBy("listed_on")
    )
    return (
        single_offers.groupBy(*group_cols)
        .agg(
            count("*").alias("offer_count"),
            count_distinct("market_id").alias("market_count"),
            F.min("price").alias("lowest_price"),
        )
        .join(
            median_per_group(single_offers, group_cols, "price", "median_price"),
            group_cols,
        )
        .withColumn("price_index", 100 * col("median_price") / base_price)
    )


def bargain_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current single-item offers undercut by at most 5% of the offers with similar dps across all markets."""
    single_offers = _get_current_single_item_offers(
        InputTables(spark, data_dir), "dps", "price"
    )
    bargains = filter_rarely_undercut(
        single_offers, ["category"], PEER_RADIUS, UNDERCUT_BY_ONE_IN
    )
    return bargains.where(col("peer_count") >= MIN_PEERS).select(
        *single_offers.columns, "peer_count", "cheaper_peers"
    )


def offer_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single-item offers dominated on damage, rof and price by fewer than four others across all markets.

    Any other single item in a full set could be replaced by one that is at least as good and no more expensive.
    """
    single_offers = _get_current_single_item_offers(
        InputTables(spark, data_dir), *POINT_COLUMNS
    )
    return k_skyband(single_offers, ["category"], FULL_SET_SIZE).select(
        *single_offers.columns, col("beaten_by").cast("int")
    )


def offer_value_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each pool's offers into Pareto layers: layer 1 is non-dominated, layer 2 is once layer 1 is removed, etc."""
    pool_offers = offers(InputTables(spark, data_dir).listings).select(
        "row_id", *POOL_KEY, "item_id", *POINT_COLUMNS
    )
    return assign_dominance_layers(pool_offers, POOL_KEY).drop(*POINT_COLUMNS)


def approx_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each current offer to a different item in another market, within 20% of the nearest-neighbour distance."""
    current_offers = offers(get_current_listings(InputTables(spark, data_dir).listings))
    current_offers = materialize(
        current_offers.select("row_id", *MARKET_KEY, "item_id", *AXIS_SCALES, "price")
    )
    return find_nearest_neighbours(
        current_offers,
        current_offers,
        ["category"],
        ["market_id", "item_id"],
        slack=SUBSTITUTE_TOLERANCE,
    ).select(
        "query.row_id",
        "query.item_id",
        col("point.row_id").alias("substitute_row_id"),
        sqrt(squared_distance(col("query"), col("point"))).alias("distance"),
        (col("point.price") - col("query.price")).alias("price_difference"),
    )


def rebundling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items that have ever shared a contract, directly or transitively, into connected components."""
    contract_items = materialize(
        InputTables(spark, data_dir)
        .listings.select("item_id", "contract_id", "market_id")
        .distinct()
    )
    # Linking each item to one anchor item per contract yields the same components as linking all pairs.
    anchors = contract_items.groupBy("contract_id").agg(
        F.min("item_id").alias("anchor")
    )
    components = connected_components(
        join_summary(contract_items, anchors, ["contract_id"]).select(
            "item_id", "anchor"
        )
    )
    labelled_items = contract_items.join(
        components.withColumnRenamed("node", "item_id"), "item_id", "left"
    )
    item_components = materialize(
        labelled_items.withColumn("component", coalesce("component", "item_id"))
    )
    component_stats = item_components.groupBy("component").agg(
        F.min("item_id").alias("group_id"),
        *[
            count_distinct(f"{entity}_id").alias(f"{entity}_count")
            for entity in ("item", "contract", "market")
        ],
    )
    return join_summary(
        item_components.select("component", "item_id").distinct(),
        component_stats,
        ["component"],
    ).drop("component")


def approx_distinct_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of listed items and contracts by category and week, with subtotals and a grand total.

    HyperLogLog sketches are built once per category and week, and the totals are unions of those sketches.
    """
    listings = InputTables(spark, data_dir).listings
    week_start = trunc(to_date("taken_at"), "week").alias("week_start")
    entities = ("item", "contract")
    sketches = listings.groupBy("category", week_start).agg(
        *[
            hll_sketch_agg(xxhash64(f"{entity}_id"), _SKETCH_BITS).alias(entity)
            for entity in entities
        ]
    )
    return (
        sketches.join(
            pools(listings).groupBy("category", week_start).count(),
            ["category", "week_start"],
        )
        .cube("category", "week_start")
        .agg(
            F.sum("count").alias("pool_count"),
            *[
                hll_sketch_estimate(hll_union_agg(entity)).alias(f"{entity}_count")
                for entity in entities
            ],
        )
    )


def _get_current_single_item_offers(tables: InputTables, *value_cols: str) -> DataFrame:
    single_offers = offers(get_current_listings(tables.listings)).where(
        is_single_item_price()
    )
    return materialize(
        single_offers.select("row_id", *MARKET_KEY, "item_id", *value_cols)
    )
