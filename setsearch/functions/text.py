"""Expressions for parsing pasted text and formatting report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_number,
    format_string,
    lit,
    substring_index,
    when,
)

ITEM_PREFIX = "item/"


def item_key(source_id: Column, prefix: str = ITEM_PREFIX) -> Column:
    """Build an item key from the feed's id. If ``prefix`` is a base URL, the key is a link to the item."""
    return concat(lit(prefix), source_id.cast("string"), lit("/"))


def parse_leading_number(text: str | Column) -> Column:
    """Parse the token before the first space, e.g. in ``1.13 x``; null unless it is a plain decimal number."""
    token = substring_index(text, " ", 1)
    return when(token.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), token.try_cast("double"))


def format_report_title(set_size: str | Column, target: str | Column) -> Column:
    """A report's title, as in ``4 Set: DPS 3350``."""
    return format_string("%d Set: DPS %d", set_size, target)


def price_text(price: str | Column) -> Column:
    """Format a price with thousands separators."""
    return format_number(price, 0)


def format_quoted_list(*cols: str | Column) -> Column:
    """Format strings or string arrays as ``['7', '7', '9']``. Nulls are skipped and values are not escaped."""
    return concat(lit("['"), concat_ws("', '", *cols), lit("']"))
