"""Parse inventories pasted by owners and search them for sets using the additive score.

A *sheet* is the group of lines for one owner and category. Here ``rof`` is a bonus, so higher is better, and every item
has its own price, which may be negative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, when

from setsearch.functions.numeric import round6_half_up
from setsearch.functions.prices import convert_unit_price
from setsearch.functions.scoring import ADDITIVE_WEIGHTS, weighted_rank_sum
from setsearch.functions.slots import member_sum, get_slot_column_names, slot_cols
from setsearch.functions.text import parse_leading_number
from setsearch.operators.combinations import generate_combinations
from setsearch.operators.ranking import first_per_group, with_row_number
from setsearch.runtime import materialize

SHEET_KEYS = ["owner_id", "category"]
SET_SIZE = len(ADDITIVE_WEIGHTS)
USABLE_STATUSES = ("required", "optional")
LIMIT_COLUMNS = ["min_damage", "min_rof", "max_price"]


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line's numeric fields and assign a status from row-level validation only."""
    has_required_flag = col("required").isin("TRUE", "FALSE")
    is_complete = (col("item_id") != "") & (
        col("damage") + col("rof") + col("price")
    ).isNotNull()
    status = (
        when(~has_required_flag.eqNullSafe(True), "unflagged")
        .when(~is_complete.eqNullSafe(True), "invalid")
        .when(col("required") == "TRUE", "required")
        .otherwise("optional")
    )
    numeric_cols = {
        name: parse_leading_number(name) for name in ("cpu", "damage", "rof")
    }
    parsed = lines.withColumns(
        {**numeric_cols, "price": convert_unit_price(col("price"), col("unit"))}
    )
    return parsed.select(
        "row_id", *SHEET_KEYS, "item_id", *numeric_cols, "price", status.alias("status")
    )


def get_usable_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines and return the first ``required`` or ``optional`` line for each item on each sheet."""
    return first_per_group(
        _parse_lines(lines).where(col("status").isin(*USABLE_STATUSES)),
        [*SHEET_KEYS, "item_id"],
        ["row_id"],
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return one parsed row per line, labelled ``unflagged``, ``invalid``, ``repeat``, ``required`` or ``optional``."""
    used_row_ids = get_usable_lines(lines).select("row_id", lit(True).alias("used"))
    status = when(
        col("status").isin(*USABLE_STATUSES) & col("used").isNull(), "repeat"
    ).otherwise(col("status"))
    parsed = _parse_lines(lines).dropDuplicates(["row_id"])
    return (
        parsed.join(used_row_ids, "row_id", "left")
        .withColumn("status", status)
        .drop("used")
    )


def weighted_sums() -> dict[str, Column]:
    """Return a set's two additive scores. Candidates store ``rof`` negated so that lower is better."""
    ranked_stats = {
        "weighted_damage": slot_cols("damage", SET_SIZE),
        "weighted_rof": [-rof for rof in slot_cols("rof", SET_SIZE)],
    }
    return {
        name: round6_half_up(weighted_rank_sum(values))
        for name, values in ranked_stats.items()
    }


def meets_limits() -> Column:
    """Check a set against the ``LIMIT_COLUMNS`` on its row. A partial set passes if some completion might."""
    damage, rof = weighted_sums().values()
    is_affordable = col("max_price").isNull() | (col("total_price") <= col("max_price"))
    return is_affordable & (damage >= col("min_damage")) & (rof >= col("min_rof"))


def build_sheet_candidates(lines: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the usable lines of categories that have limits, in the input schema of :func:`generate_combinations`."""
    item_exprs = [
        "row_id",
        "item_id",
        "damage",
        "-rof AS rof",
        "price",
        "status = 'required' AS required",
    ]
    return (
        get_usable_lines(lines)
        .join(limits, "category")
        .selectExpr(*SHEET_KEYS, *LIMIT_COLUMNS, f"{SET_SIZE} AS set_size", *item_exprs)
    )


def sheet_sets(lines: DataFrame, limits: DataFrame) -> DataFrame:
    """Return every set that contains all of its sheet's required items and meets the category's limits.

    Within a set, optional items are listed first.
    """
    sets = generate_combinations(
        materialize(build_sheet_candidates(lines, limits)),
        SHEET_KEYS,
        [SET_SIZE],
        LIMIT_COLUMNS,
        meets_limits(),
    )
    members = slot_cols("member", SET_SIZE)
    required_count = member_sum(member["required"].cast("int") for member in members)
    ordered_members = [
        array(*members)[(index + required_count) % SET_SIZE]
        for index in range(SET_SIZE)
    ]
    return sets.select(
        *SHEET_KEYS,
        *[
            member["row_id"].alias(f"row_{slot}")
            for slot, member in enumerate(ordered_members, 1)
        ],
        *[
            member["item_id"].alias(f"item_{slot}")
            for slot, member in enumerate(ordered_members, 1)
        ],
        *[value.alias(name) for name, value in weighted_sums().items()],
        "total_price",
    )


def rank_sheet_sets(sets: DataFrame) -> DataFrame:
    """Add ``set_rank`` within each sheet, ordering by ascending price and breaking ties by ascending score."""
    order_by = [
        "total_price",
        "weighted_damage",
        "weighted_rof",
        *get_slot_column_names(sets, "row"),
    ]
    return with_row_number(sets, SHEET_KEYS, order_by, "set_rank").withColumn(
        "set_rank", col("set_rank").cast("int")
    )
