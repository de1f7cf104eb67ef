"""Inventory jobs that search each owner's pasted sheet separately, independently of the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    when,
)

from setsearch.functions.numeric import binomial_coefficient
from setsearch.functions.slots import member_array, get_slot_column_names
from setsearch.operators.inventory import (
    SET_SIZE,
    SHEET_KEYS,
    classify_lines,
    rank_sheet_sets,
    build_sheet_candidates,
    sheet_sets,
    get_usable_lines,
)
from setsearch.operators.pools import get_current_listings, offers
from setsearch.operators.purchases import find_cheapest_plans
from setsearch.operators.ranking import first_per_group
from setsearch.plans.reports import read_reports
from setsearch.runtime import join_summary, materialize
from setsearch.sources.tables import InputTables
from setsearch.sources.warehouse import Warehouse


def inventory_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return each sheet's sets that contain all its required items and meet the additive limits, ranked by price.

    The sets are staged in a CSV log, which is reset first, and then fully overwrite each sheet's report. Reports are
    removed for sheets that no longer have any lines.
    """
    tables = InputTables(spark, data_dir, category)
    warehouse = Warehouse(spark, out_dir)
    lines = tables.read("inventory_lines")
    warehouse.set_log.reset()
    warehouse.set_log.append(sheet_sets(lines, tables.inventory_limits))
    categories_to_clear = (
        tables.restrict(warehouse.sheet_reports.index()).select("category").distinct()
    )
    warehouse.sheet_reports.replace(
        rank_sheet_sets(warehouse.set_log.read()),
        count_sheet_lines(lines),
        clearing=categories_to_clear,
    )
    reports = tables.restrict(read_reports(warehouse.sheet_reports))
    return reports.select(
        *SHEET_KEYS,
        "set_rank",
        "members",
        "weighted_damage",
        "weighted_rof",
        "total_price",
    )


def parse_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pasted inventory text into numeric values and ISK prices, and flag the lines that the search can use."""
    return classify_lines(InputTables(spark, data_dir).read("inventory_lines"))


def inventory_search_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sheet's required, optional and dropped lines and candidate sets, and flag why a search cannot run."""
    tables = InputTables(spark, data_dir)
    lines = tables.read("inventory_lines")
    count_exprs = [
        count_if(col("status") == line_status).alias(f"{line_status}_count")
        for line_status in ("required", "optional")
    ]
    required_count = col("required_count")
    optional_count = col("optional_count")
    status = (
        when(col("min_damage").isNull(), "no_limits")
        .when(required_count > SET_SIZE, "too_many_required")
        .when(col("candidate_sets") == 0, "too_few_items")
        .otherwise("ok")
    )
    return (
        count_sheet_lines(lines)
        .join(
            get_usable_lines(lines).groupBy(*SHEET_KEYS).agg(*count_exprs),
            SHEET_KEYS,
            "left",
        )
        .fillna(0)
        .withColumn(
            "dropped_count", col("line_count") - required_count - optional_count
        )
        .withColumn(
            "candidate_sets",
            binomial_coefficient(optional_count, SET_SIZE - required_count),
        )
        .join(tables.inventory_limits, "category", "left")
        .select(
            *SHEET_KEYS,
            required_count,
            optional_count,
            "dropped_count",
            "candidate_sets",
            status.alias("status"),
        )
    )


def inventory_item_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify inventory items as ``surplus`` (in no set), ``essential`` (in every set) or ``useful`` (in some)."""
    tables = InputTables(spark, data_dir)
    lines = tables.read("inventory_lines")
    sets = sheet_sets(lines, tables.inventory_limits)
    sets = rank_sheet_sets(materialize(sets.drop(*get_slot_column_names(sets, "item"))))
    usage = materialize(
        sets.withColumn("row_id", explode(member_array(sets, "row")))
        .groupBy(*SHEET_KEYS, "row_id")
        .agg(
            count("*").alias("set_count"),
            F.min("set_rank").alias("best_rank"),
            F.max("set_rank").alias("last_rank"),
            F.min("total_price").alias("lowest_price"),
        )
    )
    sheet_totals = usage.groupBy(*SHEET_KEYS).agg(
        F.max("last_rank").alias("sheet_sets")
    )
    usage_label = (
        when(col("sheet_sets").isNull(), "no_sets")
        .when(col("set_count") == 0, "surplus")
        .when(col("set_count") == col("sheet_sets"), "essential")
        .otherwise("useful")
    )
    return (
        join_summary(get_usable_lines(lines), sheet_totals, SHEET_KEYS, "left")
        .join(usage, [*SHEET_KEYS, "row_id"], "left")
        .fillna({"set_count": 0})
        .select(
            "row_id",
            *SHEET_KEYS,
            "item_id",
            "set_count",
            "best_rank",
            "lowest_price",
            usage_label.alias("verdict"),
        )
    )


def inventory_purchase_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest set per sheet that meets the additive limits, combining its lines with offers from any market.

    A plan includes every required line and lists the ``line_ids`` to use and the ``offer_ids`` to buy. Candidates are
    the priced offers in all current pools, deduplicated to the cheapest per item and excluding items already on the
    sheet. Each offer is costed at its own row's price. ``sheet_price`` is the price of the cheapest set that uses only
    the sheet's lines. The corresponding columns are null when no such set exists.
    """
    tables = InputTables(spark, data_dir)
    lines = tables.read("inventory_lines")
    limits = tables.inventory_limits
    priced_offers = (
        offers(get_current_listings(tables.listings))
        .where("price > 0")
        .join(limits, "category", "left_semi")
    )
    offers_with_rof_bonus = priced_offers.withColumn("rof", 100 * (1 - col("rof")))
    cheapest_offers = first_per_group(
        offers_with_rof_bonus, ["category", "item_id"], ["price", "row_id"]
    )
    sheets = lines.select(*SHEET_KEYS).distinct().join(limits, "category")
    sheet_only_prices = (
        sheet_sets(lines, limits)
        .groupBy(*SHEET_KEYS)
        .agg(F.min("total_price").alias("sheet_price"))
    )
    plans = find_cheapest_plans(
        sheets, build_sheet_candidates(lines, limits), cheapest_offers
    ).join(sheet_only_prices, SHEET_KEYS, "left")
    id_cols = [
        array_join(col(name).cast("array<string>"), ",").alias(name)
        for name in ("line_ids", "offer_ids")
    ]
    return plans.select(
        *SHEET_KEYS,
        *id_cols,
        "weighted_damage",
        "weighted_rof",
        "total_price",
        "sheet_price",
    )


def count_sheet_lines(lines: DataFrame) -> DataFrame:
    """Return the ``line_count`` of each sheet, deduplicating redelivered lines by ``row_id``."""
    return lines.groupBy(*SHEET_KEYS).agg(count_distinct("row_id").alias("line_count"))
