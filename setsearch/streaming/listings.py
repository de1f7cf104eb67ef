"""Streaming jobs for flat listings. Rows can arrive days late and must not be dropped, so no watermarks are used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    lit,
    make_dt_interval,
    sequence,
    struct,
    to_date,
    trunc,
    window,
)

from setsearch.functions.times import epoch_hour
from setsearch.operators.pools import (
    MARKET_KEY,
    is_single_item_price,
    is_usable,
    get_time_bounds,
    within_limits,
)
from setsearch.operators.ranking import first_per_group
from setsearch.runtime import materialize
from setsearch.sources.tables import InputTables
from setsearch.sources.warehouse import Warehouse
from setsearch.streaming.runner import catch_up, read_stream

PRICE_DROP_PERCENT = 10
SUPPLY_WINDOW = "24 hours"
SUPPLY_SLIDE = "6 hours"
ALERT_WINDOW_HOURS = 48
_TIME_BUCKET_HOURS = 6


def stream_price_drops(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track single-item asking prices and maintain a table of items currently at least 10% below their peak.

    State is limited to each item's latest and peak price, so duplicate or out-of-order rows do not affect the result.
    An item is deleted from the table when its price recovers.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    latest = F.max(
        struct("taken_at", bitwise_not("row_id").alias("earliness"), "price")
    )
    peak = F.min(struct((-col("price")).alias("negated_price"), "taken_at"))
    item_prices = (
        read_stream(tables, "listings", warehouse)
        .where(is_single_item_price())
        .groupBy(*MARKET_KEY, "item_id")
        .agg(
            latest["taken_at"].alias("latest_at"),
            latest["price"].alias("latest_price"),
            peak["taken_at"].alias("peak_at"),
            (-peak["negated_price"]).alias("peak_price"),
        )
    )

    def process_batch(batch_df: DataFrame) -> None:
        is_recovered = 100 * col("latest_price") > (100 - PRICE_DROP_PERCENT) * col(
            "peak_price"
        )
        warehouse.price_drops.upsert(batch_df.withColumn("deleted", is_recovered))

    catch_up(item_prices, "price_drops", warehouse, process_batch)
    return warehouse.price_drops.read()


def stream_tier_supply(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the distinct items within each tier's limits, over 24-hour windows that slide every six hours.

    Streaming aggregations do not support exact distinct counts, and collecting a set of items per window would grow
    without bound in a busy market. Instead, items and pools are deduplicated separately and then counted per window.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    key = warehouse.tier_supply.key
    eligible_listings = (
        read_stream(tables, "listings", warehouse)
        .join(tables.tiers, "category")
        .where(is_usable() & within_limits())
        .withColumn(
            "window_start", window("taken_at", SUPPLY_WINDOW, SUPPLY_SLIDE)["start"]
        )
    )
    supply = (
        eligible_listings.select(*key, "price", "dps")
        .unionByName(
            eligible_listings.select(*key, "item_id").dropDuplicates(),
            allowMissingColumns=True,
        )
        .unionByName(
            eligible_listings.select(*key, "taken_at").dropDuplicates(),
            allowMissingColumns=True,
        )
        .groupBy(*key)
        .agg(
            count("item_id").alias("item_count"),
            count("taken_at").alias("pool_count"),
            F.min("price").alias("lowest_price"),
            F.max("dps").alias("best_dps"),
        )
    )
    catch_up(supply, "tier_supply", warehouse, warehouse.tier_supply.upsert)
    return warehouse.tier_supply.read()


def stream_request_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one alert per search request and item listed within the request's limits in the following 48 hours.

    Either side may arrive first, so each micro-batch joins new requests to stored listings and new listings to all
    requests. A late-arriving match with an earlier timestamp replaces the existing alert.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    requests = read_stream(tables, "search_requests", warehouse).select(
        struct("*").alias("request")
    )
    listings = (
        read_stream(tables, "listings", warehouse)
        .where(is_usable())
        .select(struct("*").alias("listing"))
    )

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        new_requests = batch_df.dropna(subset="request").select("request.*")
        new_listings = batch_df.dropna(subset="listing").select("listing.*")
        previous_listings = warehouse.watched_listings.read()
        warehouse.watched_requests.append(new_requests)
        warehouse.watched_listings.append(new_listings)
        all_requests = _filter_within_alert_window(
            warehouse.watched_requests.read(), "requested_at", new_listings, "taken_at"
        )
        previous_listings = _filter_within_alert_window(
            previous_listings, "taken_at", new_requests, "requested_at"
        )
        matches = match_requests_to_listings(all_requests, new_listings).unionByName(
            match_requests_to_listings(new_requests, previous_listings)
        )
        warehouse.alerts.upsert(
            first_per_group(matches, warehouse.alerts.key, warehouse.alerts.prefer)
        )

    catch_up(
        requests.unionByName(listings, allowMissingColumns=True),
        "request_alerts",
        warehouse,
        process_batch,
    )
    return warehouse.alerts.read().drop("row_id")


def match_requests_to_listings(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Join requests to the usable listings that could be an item's first match.

    A listing with the same item, dps and price as in an earlier refresh can only be the first match for requests made
    since that refresh. Each listing is therefore joined only to the time buckets of those requests, which keeps the
    join output close to the number of alerts even for frequently refreshed markets.
    """
    offer_key = [*MARKET_KEY, "item_id", "dps", "price"]
    dedup_key = [*offer_key, "taken_at"]
    offer_window = Window.partitionBy(
        *offer_key, trunc(to_date("taken_at"), "week")
    ).orderBy("taken_at")
    bucketed_listings = (
        first_per_group(
            listings.select(*dedup_key, "row_id", "contract_id"), dedup_key, ["row_id"]
        )
        .withColumn(
            "since",
            greatest(
                lag("taken_at").over(offer_window), col("taken_at") - _alert_interval()
            ),
        )
        .withColumn(
            "slot", explode(sequence(_time_bucket("since"), _time_bucket("taken_at")))
        )
    )
    requested_at = col("requested_at")
    return (
        requests.distinct()
        .withColumn("slot", _time_bucket("requested_at"))
        .join(bucketed_listings, [*MARKET_KEY, "slot"])
        .where(
            (requested_at >= col("since"))
            & (requested_at < col("taken_at"))
            & within_limits()
        )
        .select(
            "request_id",
            "item_id",
            col("taken_at").alias("first_seen"),
            "contract_id",
            "price",
            "row_id",
        )
    )


def _alert_interval() -> Column:
    return make_dt_interval(hours=lit(ALERT_WINDOW_HOURS))


def _time_bucket(time_col: str) -> Column:
    return floor(epoch_hour(time_col) / _TIME_BUCKET_HOURS)


def _filter_within_alert_window(
    stored_df: DataFrame, stored_time_col: str, new_df: DataFrame, new_time_col: str
) -> DataFrame:
    """Filter ``stored_df`` to the time range of ``new_df``, extended by the alert window on both sides."""
    min_time, max_time = get_time_bounds(new_df, new_time_col)
    return stored_df.where(
        col(stored_time_col).between(
            min_time - _alert_interval(), max_time + _alert_interval()
        )
    )
