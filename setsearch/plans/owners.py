"""Jobs that audit and value owned items and plan upgrades for their owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    lit,
    median,
    min_by,
    when,
)

from setsearch.functions.slots import slot_cols, with_display_columns
from setsearch.operators.neighbours import AXIS_SCALES, find_nearest_neighbours
from setsearch.operators.pools import (
    KIT_KEY,
    MARKET_KEY,
    get_current_listings,
    is_single_item_price,
    is_valid_owned,
    get_kit_items,
    offers,
)
from setsearch.operators.pricing import get_contract_prices, get_priced_offers
from setsearch.operators.search import Search
from setsearch.operators.swaps import build_swap_paths
from setsearch.operators.tiers import FULL_SET_SIZE, get_score_floors, get_set_sizes
from setsearch.runtime import join_summary, materialize
from setsearch.sources.tables import InputTables

COMPARABLE_COUNT = 5
MIN_SCORE_GAIN = 10.0

_KIT_SIZE_KEY = [*KIT_KEY, "set_size"]


def owned_item_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each manually entered item against its market's current pool.

    The status is ``invalid``, ``repeat`` (a duplicate), ``charged`` (its contract is on sale, so an upgrade search will
    not treat it as free), ``listed`` (the item itself is on sale) or ``free``.
    """
    tables = InputTables(spark, data_dir)
    owned_items = tables.read("owned_items")
    listings = get_current_listings(tables.listings)
    status = (
        when(~is_valid_owned().eqNullSafe(True), "invalid")
        .when(col("in_kit").isNull(), "repeat")
        .when(col("contract_price").isNotNull(), "charged")
        .when(col("on_sale"), "listed")
        .otherwise("free")
    )
    listed_items = listings.select(
        *MARKET_KEY, "item_id", lit(True).alias("on_sale")
    ).distinct()
    kit_rows = get_kit_items(owned_items).select("row_id", lit(True).alias("in_kit"))
    items = owned_items.dropDuplicates(["row_id"]).join(kit_rows, "row_id", "left")
    priced_items = join_summary(
        items,
        get_contract_prices(listings, MARKET_KEY),
        [*MARKET_KEY, "contract_id"],
        "left",
    )
    return (
        join_summary(priced_items, listed_items, [*MARKET_KEY, "item_id"], "left")
        .select("row_id", "owner_id", status.alias("status"), "contract_price")
        .withColumn(
            "charged_price", when(col("status") == "charged", col("contract_price"))
        )
        .drop("contract_price")
    )


def owner_best_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best set of each size that an owner can already build, and flag whether it reaches the score floor."""
    tables = InputTables(spark, data_dir)
    search = build_kit_search(get_kit_items(tables.read("owned_items")), tables.tiers)
    item_counts = search.candidates.groupBy(*_KIT_SIZE_KEY).agg(
        count("*").cast("int").alias("item_count")
    )
    reaches_floor = (col("score") >= col("score_floor")).eqNullSafe(True)
    best_sets = item_counts.join(
        with_display_columns(search.strongest(1)), _KIT_SIZE_KEY, "left"
    )
    return best_sets.select(
        *_KIT_SIZE_KEY,
        "item_count",
        "members",
        "score",
        reaches_floor.alias("reaches_floor"),
    )


def owned_item_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each owned item at the median price of the five most similar single-item offers now in its market."""
    tables = InputTables(spark, data_dir)
    item_columns = ["row_id", *MARKET_KEY, "item_id", *AXIS_SCALES]
    owned_items = materialize(
        get_kit_items(tables.read("owned_items")).select(*item_columns, "owner_id")
    )
    single_item_offers = (
        offers(get_current_listings(tables.listings))
        .where(is_single_item_price())
        .select(*item_columns, "price")
    )
    valuations = (
        find_nearest_neighbours(
            owned_items,
            single_item_offers,
            MARKET_KEY,
            differ=["item_id"],
            k=COMPARABLE_COUNT,
        )
        .groupBy("query.row_id")
        .agg(
            count("*").cast("int").alias("comparable_count"),
            min_by("point.item_id", "rank").alias("nearest_item_id"),
            median("point.price").alias("market_value"),
        )
    )
    return (
        owned_items.select("row_id", "owner_id")
        .join(valuations, "row_id", "left")
        .fillna({"comparable_count": 0})
    )


def upgrade_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan upgrades from each owner's best full set, greedily taking the cheapest swap that gains ``MIN_SCORE_GAIN``."""
    tables = InputTables(spark, data_dir)
    owned_items = materialize(get_kit_items(tables.read("owned_items")))
    best_sets = build_kit_search(
        owned_items, tables.tiers.where(col("set_size") == FULL_SET_SIZE)
    ).strongest(1)
    slot_fields = {"item_id": "item", "damage": "damage", "rof": "rof"}
    members = arrays_zip(
        *[
            array(*slot_cols(field, FULL_SET_SIZE)).alias(name)
            for name, field in slot_fields.items()
        ]
    )
    initial_sets = best_sets.select(
        *KIT_KEY, "base_score", "score", members.alias("members")
    )
    return build_swap_paths(
        materialize(initial_sets),
        owned_items,
        get_priced_offers(get_current_listings(tables.listings)),
        MIN_SCORE_GAIN,
    )


def build_kit_search(kit_items: DataFrame, tiers: DataFrame) -> Search:
    """Build one search per kit and set size in its category's tiers, using only the kit's items as candidates."""
    candidates = kit_items.join(get_score_floors(tiers), "category").withColumn(
        "contract_price", lit(0)
    )
    return Search.over(
        candidates,
        _KIT_SIZE_KEY,
        get_set_sizes(tiers),
        ["base_score", "score_floor"],
        carry=["damage", "rof"],
    )
