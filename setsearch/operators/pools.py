"""Select pools and their offers, and order pools in time.

A *pool* is a snapshot of the listings in one market and category at one refresh; the latest one is *current*. Its
*offers* are its usable rows, deduplicated by item. A *kit* is the equivalent for an owner: their valid items in a market
and category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date

from setsearch.functions.numeric import is_finite
from setsearch.functions.times import descending_time_key
from setsearch.operators.ranking import (
    first_per_group,
    with_preceding_aggregates,
    top_per,
    with_lag_and_lead,
)
from setsearch.runtime import (
    BROADCAST_ROWS,
    broadcast_if_small,
    bloom_prefilter,
    materialize,
    spread,
)

MARKET_KEY = ["market_id", "category"]
POOL_KEY = [*MARKET_KEY, "taken_at"]
KIT_KEY = ["owner_id", *MARKET_KEY]

# Maximum listings in a pool processed by a single task, and the approximate total listings per task.
GATHERED_POOL = 10_000
MAX_LISTINGS_PER_TASK = 250_000


def is_scorable() -> Column:
    """Check whether a row has the stats needed to compute a set's score and cpu."""
    has_finite_stats = is_finite("damage") & is_finite("rof") & is_finite("cpu")
    return has_finite_stats & (col("damage") > 0) & (col("rof") > 0)


def is_usable() -> Column:
    """Check whether a listing qualifies as an offer. Treat a null result as false."""
    return is_scorable() & is_finite("dps")


def is_valid_owned() -> Column:
    """Check whether an owned item qualifies for a kit. Treat a null result as false."""
    return is_scorable() & (col("item_id") != "")


def is_single_item_price() -> Column:
    """Check whether a row's price is a positive asking price for that item alone."""
    return ~col("multi_item") & (col("price") > 0)


def within_limits() -> Column:
    """Check a listing against the ``min_dps`` and ``max_price`` on its row. Null means no limit; 0 is a real limit."""
    meets_min_dps = col("min_dps").isNull() | (col("dps") >= col("min_dps"))
    return meets_min_dps & (
        col("max_price").isNull() | (col("price") <= col("max_price"))
    )


def offers(listings: DataFrame, by: Sequence[str] = POOL_KEY) -> DataFrame:
    """Return the first usable row for each item in each pool."""
    return first_per_group(listings.where(is_usable()), [*by, "item_id"], ["row_id"])


def try_repartition_by_pool(
    listings: DataFrame, by: Sequence[str] = POOL_KEY
) -> DataFrame | None:
    """Repartition listings by pool so that per-pool steps share one shuffle. Return None if any pool is too large."""
    size_stats = (
        listings.groupBy(*by).count().agg(F.max("count"), F.sum("count")).first()
    )
    max_pool_size, row_count = (size or 0 for size in size_stats)
    return (
        spread(listings, *by, tasks=row_count / MAX_LISTINGS_PER_TASK)
        if max_pool_size <= GATHERED_POOL
        else None
    )


def get_kit_items(owned_items: DataFrame) -> DataFrame:
    """Return the first valid row for each item in each kit."""
    return first_per_group(
        owned_items.where(is_valid_owned()).drop("dps", "price"),
        [*KIT_KEY, "item_id"],
        ["row_id"],
    )


def pools(listings: DataFrame) -> DataFrame:
    """Return the distinct pool keys, including pools with no offers."""
    return listings.select(*POOL_KEY).distinct()


def get_current_pools(listings: DataFrame) -> DataFrame:
    """Return the key of the latest pool for each market and category."""
    return listings.groupBy(*MARKET_KEY).agg(F.max("taken_at").alias("taken_at"))


def get_recent_pools(listings: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` pools for each market and category; ``recency`` is 1 for the current pool."""
    return top_per(
        pools(listings), MARKET_KEY, [descending_time_key("taken_at")], count, "recency"
    )


def get_time_bounds(rows: DataFrame, time_col: str) -> tuple[Column, Column]:
    """Return the minimum and maximum of ``time_col`` as literals, so that filters on them enable file skipping."""
    min_time, max_time = rows.agg(
        F.min(time_col).cast("string"), F.max(time_col).cast("string")
    ).first()
    return lit(min_time).cast("timestamp_ntz"), lit(max_time).cast("timestamp_ntz")


def filter_listings_by_pools(
    listings: DataFrame, selected_pools: DataFrame
) -> DataFrame:
    """Return the listings that belong to ``selected_pools``.

    The scan is pruned to the days of those pools and, within each day, to their ``market_id`` range. If the pool keys
    are small enough to broadcast, the listings are not shuffled; otherwise a Bloom filter drops almost all non-matching
    rows before the shuffle.
    """
    pool_keys = broadcast_if_small(pools(selected_pools))
    time_bounds = [agg_func("taken_at").cast("string") for agg_func in (F.min, F.max)]
    aggregates = (
        *time_bounds,
        F.min("market_id"),
        F.max("market_id"),
        F.count("*").alias("pools"),
    )
    daily_ranges = (
        pool_keys.dropna().groupBy(to_date("taken_at")).agg(*aggregates).collect()
    )
    predicates = [
        f"taken_at BETWEEN TIMESTAMP_NTZ '{min_time}' AND TIMESTAMP_NTZ '{max_time}' AND market_id BETWEEN {min_market_id} AND {max_market_id}"
        for _, min_time, max_time, min_market_id, max_market_id, _ in sorted(
            daily_ranges
        )
    ]
    prefiltered = listings.where(" OR ".join(predicates) or "false")
    if sum(row.pools for row in daily_ranges) > BROADCAST_ROWS:
        prefiltered = bloom_prefilter(prefiltered, pool_keys)
    return prefiltered.join(pool_keys, POOL_KEY, "left_semi")


def get_current_listings(listings: DataFrame) -> DataFrame:
    """Return the listings of the current pools, materialized to avoid rescanning the full history."""
    return materialize(filter_listings_by_pools(listings, get_current_pools(listings)))


def get_daily_closing_listings(listings: DataFrame) -> DataFrame:
    """Return the listings of each day's last pool, so that a market counts once a day regardless of refresh rate."""
    closing_pools = listings.groupBy(*MARKET_KEY, to_date("taken_at")).agg(
        F.max("taken_at").alias("taken_at")
    )
    return filter_listings_by_pools(listings, closing_pools)


def build_pool_timeline(listings: DataFrame) -> DataFrame:
    """Return each pool with ``previous_at`` and ``next_at``, the times of adjacent pools in its market and category."""
    timeline = with_lag_and_lead(
        materialize(pools(listings)), MARKET_KEY, "taken_at", "taken_at"
    )
    return materialize(
        timeline.withColumnsRenamed({"previous": "previous_at", "next": "next_at"})
    )


def with_pool_as_of(rows: DataFrame, time_col: str, listings: DataFrame) -> DataFrame:
    """Add ``taken_at``: the latest pool in the row's market and category at or before ``time_col``, or null.

    This as-of join unions rows and pools into one timeline and forward-fills the pool times, avoiding a range join.
    """
    queries = rows.select(
        *MARKET_KEY, col(time_col).alias("at"), struct(*rows.columns).alias("row")
    )
    refreshes = pools(listings).withColumn("at", col("taken_at"))
    timeline = materialize(queries.unionByName(refreshes, allowMissingColumns=True))
    order_by = ["at", col("row").isNotNull()]
    forward_filled = with_preceding_aggregates(
        timeline, MARKET_KEY, order_by, latest=(F.max, col("taken_at"))
    )
    return forward_filled.where(col("row").isNotNull()).select(
        "row.*", col("latest").alias("taken_at")
    )
