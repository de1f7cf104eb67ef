"""Helpers for the wide set schema: one row per set, with columns ``row_1``, ``item_1``, ``contract_1``, ``row_2``, ...

In a table with mixed set sizes, the slots beyond a set's size are null.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat_ws, lit, sort_array, when

from setsearch.functions.text import format_quoted_list


def slot_cols(field: str, num_slots: int) -> list[Column]:
    """Return the columns ``<field>_1`` to ``<field>_<num_slots>``."""
    return [col(f"{field}_{slot}") for slot in range(1, num_slots + 1)]


def get_slot_column_names(sets: DataFrame, field: str) -> list[str]:
    """Return the names of the ``field`` columns in ``sets``, in slot order."""
    num_slots = sum(1 for name in sets.columns if re.fullmatch(rf"{field}_\d+", name))
    return [f"{field}_{slot}" for slot in range(1, num_slots + 1)]


def member_sum(values: Iterable[str | Column]) -> Column:
    """Sum the values across a set's slots, treating nulls as zero."""
    return reduce(operator.add, (coalesce(value, lit(0)) for value in values))


def member_array(sets: DataFrame, field: str) -> Column:
    """Collect ``field`` from the non-null slots into an array, keeping duplicates."""
    names = get_slot_column_names(sets, field)
    return F.slice(
        array(*names),
        1,
        member_sum(col(name).isNotNull().cast("int") for name in names),
    )


def format_members(sets: DataFrame) -> Column:
    """Return the comma-separated item ids in slot order, or null for unmatched rows of an outer join."""
    return when(
        col("item_1").isNotNull(), concat_ws(",", *get_slot_column_names(sets, "item"))
    )


def format_contracts(sets: DataFrame) -> Column:
    """Format the members' contracts in slot order, e.g. ``['7', '7', '9']``."""
    return format_quoted_list(*get_slot_column_names(sets, "contract"))


def canonical_set_key(sets: DataFrame) -> Column:
    """Return the sorted, comma-separated item ids: a key that is independent of member order across refreshes."""
    return concat_ws(",", sort_array(array(*get_slot_column_names(sets, "item"))))


def with_display_columns(sets: DataFrame) -> DataFrame:
    """Add the human-readable ``members`` and ``contracts`` columns."""
    return sets.withColumns(
        {"members": format_members(sets), "contracts": format_contracts(sets)}
    )
