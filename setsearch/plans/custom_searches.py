"""Ad hoc searches of all current pools with user-supplied limits, for testing a search before adding it as a tier.

An omitted limit is not applied; 0 is a valid limit. Every set size used by a category's tiers is searched, down to
their lowest score floor. A stored search is keyed by pool, set size and limits, and can be reported at any targets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    greatest,
    lit,
)

from setsearch.functions.slots import with_display_columns
from setsearch.operators.lots import Lots, build_market_items, assign_lots
from setsearch.operators.pools import MARKET_KEY, POOL_KEY, get_current_listings
from setsearch.operators.search import Search
from setsearch.operators.tiers import (
    POOL_SIZE_KEY,
    get_score_floors,
    select_tiers,
    get_set_sizes,
    get_tier_candidates,
)
from setsearch.plans.reports import REPORT_LINE_COLUMNS, write_reports
from setsearch.runtime import broadcast_if_small
from setsearch.sources.tables import InputTables
from setsearch.sources.warehouse import CUSTOM_REPORT_KEY, Warehouse

# Default report targets for a stored search, as offsets from its score floor.
TARGET_OFFSETS = (0, 100)

_SEARCH_CONFIG_KEY = ["category", "set_size", "limits"]


def custom_market_sets(
    spark: SparkSession,
    data_dir: str,
    category: str | None = None,
    set_size: int | None = None,
    min_dps: float | None = None,
    max_price: int | None = None,
    target_score: float | None = None,
    out_dir: str | None = None,
    reuse_sets: bool = False,
) -> DataFrame:
    """Return the 5,000 cheapest sets per current pool and set size, using custom limits and a custom target score.

    Without ``out_dir``, nothing is persisted and only sets that could appear in the report are generated. With it,
    this is equivalent to ``stored_custom_market_sets`` with a single target, which defaults to the score floor.
    """
    tables = InputTables(spark, data_dir, category)
    configs = build_search_configs(tables, set_size, min_dps, max_price)
    target = greatest("score_floor", lit(target_score).cast("double"))
    if out_dir is None and not reuse_sets:
        candidates = get_tier_candidates(
            get_current_listings(tables.listings),
            configs.withColumn("target_score", target),
        )
        sets = with_display_columns(
            Search.over(
                candidates, POOL_SIZE_KEY, get_set_sizes(tables.tiers)
            ).cheapest()
        )
    else:
        warehouse = tables.warehouse(out_dir)
        if not reuse_sets:
            store_market_searches(configs, tables, warehouse)
        sets = write_market_reports(configs, [target], warehouse)
    return sets.select(*MARKET_KEY, "set_size", "set_rank", *REPORT_LINE_COLUMNS)


def store_custom_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    category: str | None = None,
    set_size: int | None = None,
    min_dps: float | None = None,
    max_price: int | None = None,
) -> DataFrame:
    """Search all current pools with custom limits, persist every set, and return a summary to help choose targets.

    The summary has ``stored_sets``, ``best_score`` and ``lowest_price`` per pool and set size. To report on the stored
    sets, call ``stored_custom_market_sets`` with ``reuse_sets``.
    """
    tables = InputTables(spark, data_dir, category)
    configs = build_search_configs(tables, set_size, min_dps, max_price)
    warehouse = tables.warehouse(out_dir)
    store_market_searches(configs, tables, warehouse)
    agg_exprs = {
        "stored_sets": "count(*)",
        "best_score": "max(score)",
        "lowest_price": "min(total_price)",
    }
    stored_sets = warehouse.custom_sets.open(
        warehouse.custom_sets.entries(configs.select(*_SEARCH_CONFIG_KEY))
    )
    return (
        stored_sets.summarised(**agg_exprs)
        .select(*POOL_SIZE_KEY, *agg_exprs)
        .fillna({"stored_sets": 0})
    )


def stored_custom_market_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    category: str | None = None,
    set_size: int | None = None,
    min_dps: float | None = None,
    max_price: int | None = None,
    reuse_sets: bool = False,
    targets: Sequence[float] | None = None,
) -> DataFrame:
    """Persist all sets from an ad hoc search of the current pools, and write a report for each target score.

    ``targets`` defaults to the score floor and the floor plus 100. Reports for other targets and searches with other
    limits are left unchanged. With ``reuse_sets``, the search is skipped and no listings are read.
    """
    tables = InputTables(spark, data_dir, category)
    configs = build_search_configs(tables, set_size, min_dps, max_price)
    warehouse = tables.warehouse(out_dir)
    if not reuse_sets:
        store_market_searches(configs, tables, warehouse)
    target_scores = (
        [col("score_floor") + offset for offset in TARGET_OFFSETS]
        if targets is None
        else [*map(lit, targets)]
    )
    header_cols = [
        *MARKET_KEY,
        "set_size",
        "target",
        "set_rank",
        "taken_at",
        "stored_sets",
    ]
    return write_market_reports(configs, target_scores, warehouse).select(
        *header_cols, *REPORT_LINE_COLUMNS
    )


def build_search_configs(
    tables: InputTables,
    set_size: int | None,
    min_dps: float | None,
    max_price: int | None,
) -> DataFrame:
    """Return one row per category and set size, with its score floor, limits and ``limits`` storage label."""
    limit_cols = {
        "min_dps": lit(min_dps).cast("double"),
        "max_price": lit(max_price).cast("long"),
        "limits": lit(format_limits_label(min_dps, max_price)),
    }
    return broadcast_if_small(
        get_score_floors(select_tiers(tables.tiers, set_size)).withColumns(limit_cols)
    )


def format_limits_label(
    min_dps: float | None = None, max_price: int | None = None
) -> str:
    """Format the limits as a label such as ``dps>=25.0 price<=2000000000``, or ``none`` if no limit is set."""
    parts = [] if min_dps is None else [f"dps>={float(min_dps)}"]
    return (
        " ".join(parts if max_price is None else [*parts, f"price<={int(max_price)}"])
        or "none"
    )


def store_market_searches(
    configs: DataFrame, tables: InputTables, warehouse: Warehouse
) -> None:
    """Overwrite the stored sets for these search configs with the current pools' sets, even if there are none."""
    listings = get_current_listings(tables.listings)
    searches = assign_lots(
        listings.groupBy(*POOL_KEY)
        .agg(count("*").alias("member_count"))
        .join(configs, "category")
    )
    lots = Lots.of(build_market_items(listings, searches), get_set_sizes(tables.tiers))
    entries = searches.selectExpr("*", "lot AS shelf", "NULL AS barred")
    warehouse.custom_sets.stage_searches(
        entries, lots, clearing=configs.select(*_SEARCH_CONFIG_KEY)
    ).commit()


def write_market_reports(
    configs: DataFrame, targets: Sequence[Column], warehouse: Warehouse
) -> DataFrame:
    """Overwrite and return the stored searches' reports for ``targets``, which may reference ``score_floor``."""
    store = warehouse.custom_sets
    reports = warehouse.custom_reports
    if not store.batches():
        raise ValueError(f"no custom search is stored in {warehouse.folder}")
    target = explode(array_distinct(array(*targets).cast("array<double>"))).alias(
        "target"
    )
    set_counts = store.open(
        store.entries(configs.select(*_SEARCH_CONFIG_KEY))
    ).summarised(stored_sets="count(*)")
    sets = store.open(set_counts.fillna({"stored_sets": 0}).select("*", target))
    report_lines = write_reports(
        reports,
        sets.cheapest("target"),
        sets.searches,
        clearing=configs.select(*_SEARCH_CONFIG_KEY, target),
    )
    return report_lines.join(reports.index(), CUSTOM_REPORT_KEY)
