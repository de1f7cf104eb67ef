"""Jobs that report the cheapest sets reaching each tier's target score, either per pool or published per market."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, when, xxhash64

from setsearch.defaults import PLEX_RATE
from setsearch.functions.slots import format_contracts, format_members
from setsearch.functions.text import ITEM_PREFIX, price_text, format_report_title
from setsearch.functions.times import refresh_label
from setsearch.operators.pools import (
    MARKET_KEY,
    POOL_KEY,
    get_current_listings,
    filter_listings_by_pools,
    get_recent_pools,
)
from setsearch.operators.tiers import POOL_TIER_KEY, select_tiers, build_tier_search
from setsearch.plans import refresh, searches
from setsearch.plans.searches import TIER
from setsearch.runtime import run_concurrently, materialize
from setsearch.sources import feed
from setsearch.sources.catalog import LATEST, Catalog, Source
from setsearch.sources.intake import Intake
from setsearch.sources.sinks import GroupTable
from setsearch.sources.tables import InputTables
from setsearch.sources.warehouse import PUBLISHED_KEY, Warehouse

REPORT_SUMMARY_COLUMNS = [
    "stored_sets",
    "set_count",
    "members",
    "score",
    "total_price",
    "highest_price",
]
REPORT_LINE_COLUMNS = ["members", "score", "total_cpu", "contracts", "total_price"]


def cheapest_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    category: str | None = None,
    set_size: int | None = None,
    reuse_sets: bool = False,
    target_score: float | None = None,
) -> DataFrame:
    """Report the 5,000 cheapest sets that reach the target score for every pool and tier. Bundles are charged once.

    Reports are ranked from the sets that ``score_sets`` stores in ``out_dir``: all sets that reach the floor, priced
    from the unfiltered listings. Pools with missing or stale sets are searched first, unless ``reuse_sets`` is set; this
    job never deletes stored sets. Only reports whose sets or target have changed are recomputed. ``target_score``
    overrides the tiers' configured targets.
    """
    tables = InputTables(spark, data_dir, category)
    tiers = select_tiers(tables.tiers, set_size)
    warehouse = tables.warehouse(out_dir)
    if reuse_sets:
        if not warehouse.sets.batches():
            raise ValueError(f"no sets are stored in {warehouse.folder}")
        set_entries = warehouse.sets.entries()
    else:
        catalog = searches.all_pools(tables, warehouse)
        dropped_entries = catalog.dropped(warehouse.sets.index())
        searches.update_sets(catalog, tiers, warehouse.sets)
        set_entries = warehouse.sets.entries().join(
            dropped_entries, POOL_TIER_KEY, "left_anti"
        )
    if target_score is not None:
        tiers = tiers.withColumn("target_score", lit(target_score))
    active_entries = set_entries.join(tables.tiers, TIER, "left_semi")
    orphaned_reports = tables.restrict(warehouse.pool_reports.index()).join(
        active_entries, POOL_TIER_KEY, "left_anti"
    )
    update_reports(
        set_entries, tiers, warehouse, orphaned_reports.select(*POOL_TIER_KEY)
    )
    reports = read_reports(warehouse.pool_reports)
    if category is not None or set_size is not None:
        reports = reports.join(tiers, TIER, "left_semi")
    return reports.select(*POOL_TIER_KEY, "set_rank", *REPORT_LINE_COLUMNS)


def market_refresh_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    category: str | None = None,
    plex_rate: int = PLEX_RATE,
    item_prefix: str = ITEM_PREFIX,
) -> DataFrame:
    """Run the pipeline end to end, from feed responses to each market's published reports, and return the reports.

    For each market and category, the latest valid response is loaded as listings and searched for every tier, and the
    results overwrite its reports. Every step is idempotent, so a run can be repeated or restarted after a failure.
    """
    tables = InputTables(spark, data_dir, category)
    warehouse = tables.warehouse(out_dir)
    intake = Intake.of(tables.payloads, warehouse.attempts)
    listing_store = warehouse.latest_listings
    run_concurrently(
        partial(
            refresh.store_latest,
            intake,
            refresh.Loading(tables.categories, plex_rate, item_prefix),
            listing_store,
        ),
        partial(intake.record, warehouse.attempts),
        partial(refresh.record_failures, intake.attempts, warehouse),
    )
    catalog = Catalog.of(Source.stored(LATEST, listing_store))
    refreshed_pools = catalog.pools.join(
        intake.attempts.where(feed.has_valid_body()), MARKET_KEY, "left_semi"
    )
    latest_pools = materialize(
        refreshed_pools.withColumn("refresh_label", refresh_label("taken_at"))
    )
    published_reports, _ = run_concurrently(
        partial(
            search_and_publish, replace(catalog, pools=latest_pools), tables, warehouse
        ),
        partial(refresh.log_refreshes, intake.attempts, warehouse.refresh_log),
    )
    return published_reports


def search_refreshed_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    item_prefix: str = ITEM_PREFIX,
) -> DataFrame:
    """Run refresh, search and report as separate jobs, and summarise each market and tier.

    The steps share data only through ``out_dir``: the search reads the listings written by ``listing_store_replace``,
    and the reports are ranked from the sets the search stored. A market that the feed did not refresh keeps its input
    listings and has ``from_feed`` set to false. Other pools in the same store are left unchanged.
    """
    tables = InputTables(spark, data_dir)
    warehouse = tables.warehouse(out_dir)
    refresh.listing_store_replace(spark, data_dir, warehouse.folder, item_prefix)
    catalog = Catalog.of(Source.stored(LATEST, warehouse.latest_listings))
    searches.update_sets(catalog, tables.tiers, warehouse.sets)
    set_entries = materialize(
        warehouse.sets.entries(catalog.pools.select(*POOL_KEY)).join(
            tables.tiers, TIER, "left_semi"
        )
    )
    update_reports(set_entries, tables.tiers, warehouse)
    count_columns = [
        col("line_count").alias("listing_count"),
        col("after_price").alias("offer_count"),
    ]
    header_columns = ["market_id", "tier_name", "from_feed", "taken_at"]
    return read_pool_summaries(set_entries, warehouse).select(
        *header_columns, *count_columns, *REPORT_SUMMARY_COLUMNS
    )


def tier_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Search and publish every tier from existing listings, without reading the feed, and return the reports.

    Run this after changing the tiers. The latest pool for each market and category comes from the input listings or
    from those a refresh wrote to ``out_dir``. Its label is the last line of the input refresh log or, for a pool from
    the feed, the pool's timestamp.
    """
    tables = InputTables(spark, data_dir, category)
    warehouse = tables.warehouse(out_dir)
    catalog = searches.all_pools(
        tables, warehouse, Source.given(get_current_listings(tables.listings))
    ).current()
    label = when(col("fetch_id").isNull(), col("refresh_label")).otherwise(
        refresh_label("taken_at")
    )
    log_labels = refresh.last_log_lines(tables.read("refresh_log"))
    latest_pools = materialize(
        tables.restrict(catalog.pools)
        .join(log_labels, MARKET_KEY, "left")
        .withColumn("refresh_label", label)
    )
    return search_and_publish(replace(catalog, pools=latest_pools), tables, warehouse)


def republish_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each market's previous reports, overwrite them with the current ones, and summarise the result.

    Each report is overwritten in full, so no stale rows remain when the new report is shorter or empty.
    """
    tables = InputTables(spark, data_dir)
    published_table = tables.warehouse(out_dir).published
    log_labels = refresh.last_log_lines(tables.read("refresh_log"))
    recent_pools = materialize(
        get_recent_pools(tables.listings, 2).join(log_labels, MARKET_KEY, "left")
    )
    search = replace(
        build_tier_search(
            materialize(filter_listings_by_pools(tables.listings, recent_pools)),
            tables.tiers,
        ),
        carry=["cpu"],
    )
    for recency in (2, 1):
        pools = recent_pools.where(col("recency") == recency).withColumn(
            "fetch_id", lit(None)
        )
        candidates = materialize(filter_listings_by_pools(search.candidates, pools))
        publish_reports(
            search.among(candidates).cheapest(), pools, tables, published_table
        )

    header_columns = [
        "market_id",
        "tier_name",
        "workbook",
        "title",
        "taken_at",
        "set_count",
    ]
    lowest_price = col("total_price").alias("lowest_price")
    return read_report_summaries(published_table).select(
        *header_columns, lowest_price, "highest_price", "refresh_label"
    )


def update_reports(
    set_entries: DataFrame,
    tiers: DataFrame,
    warehouse: Warehouse,
    keys_to_delete: DataFrame | None = None,
    run_no: int | None = None,
) -> None:
    """Recompute the reports that are missing or stale for the given set store entries.

    The stored sets are not modified. Each new report records ``run_no`` (by default its batch number) as ``ranked_in``.
    Only the reports in ``keys_to_delete`` are deleted.
    """
    report_table = warehouse.pool_reports
    target_entries = set_entries.join(
        tiers.select(*TIER, col("target_score").cast("double")), TIER
    )
    stale_entries = report_table.outdated(
        target_entries.withColumn(
            "fingerprint", xxhash64("fingerprint", "target_score")
        )
    )
    if not report_table.is_current(stale_entries, keys_to_delete):
        stored_sets = warehouse.sets.open(
            stale_entries.withColumn(
                "ranked_in", lit(run_no or report_table.next_number())
            )
        )
        write_reports(
            report_table,
            stored_sets.cheapest("target_score"),
            stored_sets.searches,
            keys_to_delete,
        )


def read_pool_summaries(set_entries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return set store entries with ``from_feed``, ``ranked_in`` and ``REPORT_SUMMARY_COLUMNS``, read from storage."""
    set_counts = (
        warehouse.sets.open(set_entries)
        .summarised(stored_sets="count(*)")
        .fillna({"stored_sets": 0})
    )
    summaries = set_counts.join(
        read_report_summaries(warehouse.pool_reports).drop("fingerprint"), POOL_TIER_KEY
    )
    return summaries.withColumn("from_feed", col("fetch_id").isNotNull())


def search_and_publish(
    catalog: Catalog, tables: InputTables, warehouse: Warehouse
) -> DataFrame:
    """Store every tier's sets for one pool per market, publish their reports, and return all published rows."""
    searches.update_sets(catalog, tables.tiers, warehouse.sets)
    set_entries = warehouse.sets.entries(catalog.pools.select(*POOL_KEY)).join(
        tables.tiers.select(*TIER, "target_score"), TIER
    )
    publish_reports(
        warehouse.sets.open(set_entries).cheapest("target_score"),
        catalog.pools,
        tables,
        warehouse.published,
    )
    reports = read_reports(warehouse.published).join(
        tables.restrict(warehouse.published.index()), PUBLISHED_KEY
    )
    header_columns = ["market_id", "tier_name", "set_rank", "workbook", "title"]
    return reports.select(
        *header_columns, *REPORT_LINE_COLUMNS, "price_text", "refresh_label"
    )


def publish_reports(
    ranked_sets: DataFrame,
    pools: DataFrame,
    tables: InputTables,
    published_table: GroupTable,
) -> None:
    """Overwrite all reports for each market and category in ``pools`` with one report per tier, even if it is empty.

    Reports with an old title or for a removed tier are deleted in the same step. ``pools`` holds one pool per market
    and category, with its ``fetch_id`` and ``refresh_label``.
    """
    titles = tables.tiers.select(
        "category",
        "tier_name",
        format_report_title("set_size", "target_score").alias("title"),
    )
    index = pools.join(titles, "category").join(
        get_publish_settings(tables), "category"
    )
    report_rows = ranked_sets.withColumn("price_text", price_text("total_price"))
    write_reports(
        published_table, report_rows, index, clearing=pools.select(*MARKET_KEY)
    )


def get_publish_settings(tables: InputTables) -> DataFrame:
    """Return each category that has tiers, with its ``workbook`` and a hash of all its settings as ``terms``."""
    tiers = tables.tiers.join(
        tables.categories.select("category", "workbook"), "category"
    )
    return tiers.groupBy("category", "workbook").agg(
        bit_xor(xxhash64(*tiers.columns)).alias("terms")
    )


def write_reports(
    table: GroupTable,
    ranked_sets: DataFrame,
    index: DataFrame,
    clearing: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the reports listed in ``index`` and read them back. Each row stores its rank and one column per member."""
    report_rows = table.replace(
        ranked_sets.withColumn("contracts", format_contracts(ranked_sets)),
        index,
        clearing,
    ).read()
    return report_rows.withColumn("members", format_members(report_rows))


def read_reports(table: GroupTable) -> DataFrame:
    """Read the stored reports and add a ``members`` column formatted for display."""
    report_rows = table.read()
    return report_rows.withColumn("members", format_members(report_rows))


def read_report_summaries(table: GroupTable) -> DataFrame:
    """Return each report's index entry with its ``set_count`` and, if not empty, its top row and ``highest_price``."""
    report_rows = read_reports(table)
    key_columns = list(table.key)
    report_stats = report_rows.groupBy(*key_columns).agg(
        count("*").alias("set_count"), F.max("total_price").alias("highest_price")
    )
    summaries = (
        table.index()
        .join(report_stats, key_columns, "left")
        .join(report_rows.where(col("set_rank") == 1), key_columns, "left")
    )
    return summaries.fillna({"set_count": 0})
