"""Derive history from full-refresh snapshots: a change feed, offer validity periods and an item catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    lit,
    max_by,
    min_by,
    product,
    struct,
    when,
)

from setsearch.functions.times import (
    SECONDS_PER_DAY,
    descending_time_key,
    seconds_between,
)
from setsearch.operators.periods import merge_periods, build_offer_periods
from setsearch.operators.pools import (
    MARKET_KEY,
    POOL_KEY,
    get_current_pools,
    filter_listings_by_pools,
    offers,
    build_pool_timeline,
    pools,
)
from setsearch.runtime import join_summary, materialize
from setsearch.sources import feed
from setsearch.sources.sinks import UpsertTable
from setsearch.sources.tables import InputTables
from setsearch.sources.warehouse import Warehouse

# Exclusive upper bound of each price band. All remaining prices fall in the "high" band.
PRICE_BANDS = {"low": 300_000_000, "middle": 1_000_000_000}


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers that are ``new``, ``gone``, ``relisted``, ``repriced`` or ``corrected`` in each refresh."""
    listings = InputTables(spark, data_dir).listings
    is_later = col("is_later")
    old = col("old")
    new = col("new")
    tracked_fields = struct("contract_id", "price", "damage", "rof", "cpu", "dps")
    change_kind = (
        when(old.isNull(), "new")
        .when(new.isNull(), "gone")
        .when(old["contract_id"] != new["contract_id"], "relisted")
        .when(old["price"] != new["price"], "repriced")
        .when(old != new, "corrected")
    )
    # Emit each offer twice: as the new version in its own pool and as the old version in the next pool.
    return (
        offers(listings)
        .join(build_pool_timeline(listings), POOL_KEY)
        .withColumn("is_later", explode(lit([True, False])))
        .withColumn(
            "taken_at", when(is_later, col("taken_at")).otherwise(col("next_at"))
        )
        .dropna(subset="taken_at")
        .groupBy(*POOL_KEY, "item_id")
        .agg(
            F.max(when(~is_later, tracked_fields)).alias("old"),
            F.max(when(is_later, tracked_fields)).alias("new"),
        )
        .select(
            *POOL_KEY,
            "item_id",
            change_kind.alias("change_kind"),
            old["price"].alias("old_price"),
            new["price"].alias("new_price"),
            old["contract_id"].alias("old_contract_id"),
            new["contract_id"].alias("new_contract_id"),
        )
        .dropna(subset="change_kind")
    )


def offer_history_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update and return the SCD Type 2 offer history, with one row per period in which an offer was unchanged.

    Historical pools are backfilled in one batch, then the current pools are merged in as a second batch.
    """
    listings = InputTables(spark, data_dir).listings
    history = Warehouse(spark, out_dir).offer_history
    merge_into_history(
        listings.join(materialize(get_current_pools(listings)), POOL_KEY, "left_anti"),
        history,
    )
    merge_into_history(listings, history)
    return history.read()


def merge_into_history(listings: DataFrame, history: UpsertTable) -> None:
    """Merge complete pools, including late-arriving ones, into the history. Already processed pools are skipped.

    Only periods that are still open, or that end at or after a market's earliest new pool, are rewritten.
    """
    processed_pools = history.index()
    new_pools = materialize(
        pools(listings).join(processed_pools, POOL_KEY, "left_anti")
    )
    earliest_new = new_pools.groupBy(*MARKET_KEY).agg(
        F.min("taken_at").alias("earliest")
    )
    is_affected = col("valid_to").isNull() | (col("valid_to") >= col("earliest"))
    affected_periods = materialize(
        join_summary(history.read(), earliest_new, MARKET_KEY)
        .where(is_affected)
        .drop("earliest")
    )
    if history.batches():
        periods = merge_periods(
            affected_periods,
            processed_pools,
            new_pools,
            offers(filter_listings_by_pools(listings, new_pools)),
        )
    else:
        periods = build_offer_periods(listings)
    history.supersede(affected_periods, materialize(periods), new_pools)


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival curves: the share of offers still listed unchanged after each number of days.

    Active offers are right-censored, so they count as at risk for as long as they have been observed.
    """
    listings = InputTables(spark, data_dir).listings
    price_band = coalesce(
        *[when(col("price") < bound, name) for name, bound in PRICE_BANDS.items()],
        lit("high"),
    )
    duration_seconds = seconds_between(
        col("valid_from"), coalesce("valid_to", "taken_at")
    )
    band_window = Window.partitionBy("category", "price_band")
    return (
        join_summary(
            build_offer_periods(listings), get_current_pools(listings), MARKET_KEY
        )
        .groupBy(
            "category",
            price_band.alias("price_band"),
            floor(duration_seconds / SECONDS_PER_DAY).cast("int").alias("day_count"),
        )
        .agg(count("*").alias("at_risk"), count("valid_to").alias("ended"))
        .withColumn(
            "at_risk", F.sum("at_risk").over(band_window.orderBy(desc("day_count")))
        )
        .where(col("ended") > 0)
        .withColumn(
            "still_offered",
            product(1 - col("ended") / col("at_risk")).over(
                band_window.orderBy("day_count")
            ),
        )
    )


def item_catalog_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the item catalog (one row per item ever offered) from the listings, then upsert newly landed refreshes."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    landed_listings = feed.extract_buyable_listings(
        feed.flatten(
            feed.get_first_valid_bodies(feed.parse_attempts(tables.payloads)),
            tables.categories,
        )
    )
    upsert_catalog(tables.listings, warehouse)
    upsert_catalog(materialize(landed_listings), warehouse)
    return warehouse.item_catalog.read()


def upsert_catalog(listings: DataFrame, warehouse: Warehouse) -> None:
    """Aggregate the offers of complete pools and upsert them into the catalog. Already processed pools are skipped.

    Totals per item and market are appended in the same batch that marks their pools as processed. The affected catalog
    rows are then recomputed from those totals, so a rerun or a failure between the two writes never double-counts.
    """
    sightings_log = warehouse.item_sightings
    new_pools = materialize(
        pools(listings).join(sightings_log.index(), POOL_KEY, "left_anti")
    )
    totals = (
        offers(filter_listings_by_pools(listings, new_pools))
        .groupBy("item_id", *MARKET_KEY)
        .agg(
            count("*").alias("sightings"),
            F.min("taken_at").alias("first_seen"),
            F.max("taken_at").alias("last_seen"),
            F.min("price").alias("lowest_price"),
            max_by("contract_id", "taken_at").alias("last_contract_id"),
            max_by("price", "taken_at").alias("last_price"),
        )
    )
    sightings_log.append(totals, new_pools)

    last_offer = struct(
        col("market_id").alias("last_market_id"), "last_contract_id", "last_price"
    )
    catalog_updates = (
        sightings_log.read()
        .join(listings.select("item_id").distinct(), "item_id", "left_semi")
        .groupBy("item_id")
        .agg(
            F.sum("sightings").alias("sightings"),
            count_distinct("market_id").alias("market_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("lowest_price").alias("lowest_price"),
            min_by(
                last_offer, struct(descending_time_key("last_seen"), *MARKET_KEY)
            ).alias("last"),
        )
    )
    warehouse.item_catalog.upsert(catalog_updates.select("*", "last.*"))
