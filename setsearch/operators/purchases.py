"""Find the exact cheapest set for each sheet, using its own lines and a shared supply of offers of any size.

An offer in a set can always be replaced by one that *dominates* it (listed in its ``rivals`` column): an offer that is
no weaker and no more expensive, with ties going to the earlier one. Some cheapest set therefore contains all dominators
of its offers, except those that the sheet may not buy. This allows three optimizations:

* only offers with fewer dominators than a set has slots are relevant, which prunes millions down to a few hundred;
* a dominated offer is only added to a set after a dominator, so most choices are among the few non-dominated offers;
* sets that contain no lines are searched once for all sheets that may buy the same offers.

A pilot search over a sample of the non-dominated offers then gives an upper bound on price for the exact search. An
offer is pruned from the exact search if its price plus that of its dominators exceeds the bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    ntile,
    sort_array,
    struct,
    when,
)

from setsearch.functions.slots import slot_cols
from setsearch.operators.combinations import generate_combinations
from setsearch.operators.dominance import POINT_COLUMNS, k_skyband
from setsearch.operators.inventory import (
    LIMIT_COLUMNS,
    SET_SIZE,
    SHEET_KEYS,
    meets_limits,
    weighted_sums,
)
from setsearch.operators.ranking import (
    first_per_group,
    get_max_group_size,
    with_row_number,
    top_per,
)
from setsearch.runtime import broadcast_if_small, join_summary, materialize, spread

PILOT_OFFERS = 16
# If no sheet has more lines than this, each search runs in a single task and its offers are never shuffled.
SMALL_SHEET_THRESHOLD = 256
SEARCHES_PER_TASK = 64

_CATEGORY_KEY = ["category"]
_METRIC_COLUMNS = ["total_price", "weighted_damage", "weighted_rof"]
_PLAN_COLUMNS = [*_METRIC_COLUMNS, "line_ids", "offer_ids"]
# Prerequisites and the price ceiling prune almost all of a tile's sets, so tiles can be much larger than usual.
_SETS_PER_TILE = 3_000_000_000


def find_cheapest_plans(
    sheets: DataFrame, lines: DataFrame, supply: DataFrame
) -> DataFrame:
    """Return the cheapest set within each sheet's limits, as ``line_ids``, ``offer_ids`` and metric columns.

    ``sheets`` holds the limits and ``lines`` holds each sheet's candidates. ``supply`` holds each category's offers,
    one per ``item_id``, with ``row_id``, ``damage``, ``rof`` as a bonus, and a positive ``price``. A sheet may not buy
    an item that it already has. Price ties go to the weakest set. The result columns are null if no set qualifies.
    """
    lines = materialize(
        with_row_number(materialize(lines), SHEET_KEYS, ["row_id"], "place")
    )
    supply = materialize(
        supply.selectExpr(
            "category", "item_id", "row_id", "damage", "-rof AS rof", "price"
        )
    )
    offers = broadcast_if_small(_contenders(supply, lines))

    lines_with_offers = lines.join(
        offers.selectExpr("category", "item_id", "place AS offer"),
        ["category", "item_id"],
        "left",
    )
    sheet_stats = lines_with_offers.groupBy(*SHEET_KEYS).agg(
        sort_array(collect_list("offer")).alias("barred"),
        count_if("required").alias("required_count"),
        F.sum(least("price", lit(0))).alias("rebate"),
    )
    sheets = sheets.join(sheet_stats, SHEET_KEYS, "left").fillna(
        0, ["required_count", "rebate"]
    )
    sheets = sheets.withColumn(
        "barred", coalesce("barred", array().cast("array<long>"))
    )
    own_key, shared_key = (
        struct(
            "category",
            lit(is_own).alias("is_own"),
            owner_id.alias("owner_id"),
            "barred",
        )
        for is_own, owner_id in ((True, col("owner_id")), (False, lit(0).cast("long")))
    )
    search_keys = when(
        col("required_count") == 0, array(own_key, shared_key)
    ).otherwise(array(own_key))
    sheet_searches = materialize(sheets.withColumn("search", explode(search_keys)))

    def find_cheapest_per_sheet(
        requests: DataFrame, candidate_offers: DataFrame
    ) -> DataFrame:
        plans = join_summary(
            sheet_searches.select(*SHEET_KEYS, "search"),
            _find_cheapest_set_per_search(requests, lines, candidate_offers),
            ["search"],
        )
        return first_per_group(plans, SHEET_KEYS, _PLAN_COLUMNS)

    sample_bucket = ntile(PILOT_OFFERS).over(
        Window.partitionBy(*_CATEGORY_KEY).orderBy("place")
    )
    non_dominated = offers.where("size(rivals) = 0").withColumn("sample", sample_bucket)
    pilot_plans = find_cheapest_per_sheet(
        sheet_searches,
        broadcast_if_small(
            first_per_group(
                non_dominated,
                [*_CATEGORY_KEY, "sample"],
                [_strength_sort_key(), "place"],
            )
        ),
    )
    bounded_searches = sheet_searches.join(
        pilot_plans.select(*SHEET_KEYS, "total_price"), SHEET_KEYS, "left"
    )
    exact_plans = find_cheapest_per_sheet(
        bounded_searches.withColumn("max_price", least("max_price", "total_price")),
        offers,
    )
    return (
        sheet_searches.where("search.is_own")
        .select(*SHEET_KEYS)
        .join(exact_plans.drop("search"), SHEET_KEYS, "left")
    )


def _contenders(supply: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the offers that any sheet might need, each ranked by ``place`` after all its dominators (``rivals``)."""
    excluded_counts = (
        lines.join(supply, ["category", "item_id"], "left_semi")
        .groupBy(*SHEET_KEYS)
        .count()
    )
    depth = SET_SIZE + (excluded_counts.agg(F.max("count")).first()[0] or 0)
    skyband = top_per(
        k_skyband(supply, _CATEGORY_KEY, depth),
        [*_CATEGORY_KEY, *POINT_COLUMNS],
        ["row_id"],
        depth,
    )
    order = ["price", -col("damage"), "rof", "row_id"]
    ranked = materialize(
        with_row_number(
            materialize(skyband.select(*supply.columns)), _CATEGORY_KEY, order, "place"
        )
    )
    other_offers = ranked.select(
        "category", struct("place", "damage", "rof", "price").alias("other")
    )
    is_dominator = "other.place < place AND other.damage >= damage AND other.rof <= rof"
    dominators = expr(
        f"collect_list(struct(other.place, other.price)) FILTER (WHERE {is_dominator}) AS rivals"
    )
    return (
        ranked.join(other_offers, "category").groupBy(*ranked.columns).agg(dominators)
    )


def _strength_sort_key() -> Column:
    """Return a key that sorts stronger items first; 0.01 of damage is worth about one point of rof bonus."""
    return col("rof") - 100 * col("damage")


def _find_cheapest_set_per_search(
    sheet_searches: DataFrame, lines: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return the cheapest set for each ``search``, within the highest ``max_price`` of the sheets that use it.

    Row IDs of lines and offers can collide, so candidates are keyed by ``place`` instead: negative for lines and
    positive for offers.
    """
    searches = materialize(
        sheet_searches.groupBy(
            "search", "category", "min_damage", "min_rof", "required_count"
        ).agg(
            when(count("max_price") == count("*"), F.max("max_price")).alias(
                "max_price"
            ),
            F.min(when(col("search.is_own"), col("rebate")).otherwise(0)).alias(
                "rebate"
            ),
        )
    )
    common_columns = [
        "search",
        *LIMIT_COLUMNS,
        f"{SET_SIZE} AS set_size",
        "damage",
        "rof",
        "price",
        "row_id AS source_row",
    ]
    line_candidates = searches.where("search.is_own").withColumn(
        "owner_id", col("search.owner_id")
    )
    line_candidates = line_candidates.join(
        lines.drop(*LIMIT_COLUMNS), SHEET_KEYS
    ).selectExpr(*common_columns, "-place AS row_id", "required", "true AS focus")
    max_line_count = get_max_group_size(lines, SHEET_KEYS)
    num_tasks = searches.count() / SEARCHES_PER_TASK
    offer_candidates = (
        spread(searches, "search", tasks=num_tasks)
        .join(offers, "category")
        .where("NOT array_contains(search.barred, place)")
        .withColumn(
            "rivals",
            expr(
                "filter(rivals, rival -> NOT array_contains(search.barred, rival.place))"
            ),
        )
        .where(f"size(rivals) + required_count < {SET_SIZE}")
        .where(
            "(aggregate(rivals.price, price + rebate, (sum, one) -> sum + one) > max_price) IS NOT TRUE"
        )
        .selectExpr(
            *common_columns,
            "place AS row_id",
            "false AS required",
            "NOT search.is_own AS focus",
            "rivals",
        )
        .withColumn("prerequisite", array_max("rivals.place"))
    )
    offer_candidates = offer_candidates.drop("rivals")
    combination_args = (
        ["search"],
        [SET_SIZE],
        LIMIT_COLUMNS,
        meets_limits(),
        _SETS_PER_TILE,
    )
    if max_line_count <= SMALL_SHEET_THRESHOLD:
        candidates = spread(line_candidates, "search", tasks=num_tasks).unionByName(
            offer_candidates, allowMissingColumns=True
        )
        sets = generate_combinations(
            candidates,
            *combination_args,
            largest=max_line_count + get_max_group_size(offers, _CATEGORY_KEY),
            is_placed=True,
        )
    else:
        sets = generate_combinations(
            materialize(
                line_candidates.unionByName(offer_candidates, allowMissingColumns=True)
            ),
            *combination_args,
        )

    members = array(*slot_cols("member", SET_SIZE)).alias("members")
    cheapest_sets = first_per_group(
        sets.withColumns(weighted_sums()).select("search", *_METRIC_COLUMNS, members),
        ["search"],
        _METRIC_COLUMNS,
    )
    return cheapest_sets.selectExpr(
        "search",
        *_METRIC_COLUMNS,
        "sort_array(filter(members, one -> one.row_id < 0).source_row) AS line_ids",
        "sort_array(filter(members, one -> one.row_id > 0).source_row) AS offer_ids",
    )
