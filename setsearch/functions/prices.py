"""Expressions that normalise prices to whole ISK."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from setsearch.defaults import PLEX_RATE

# Multipliers for the unit keywords in a pasted price, in matching order, and the unit assumed when none is given.
UNIT_SCALES = {"billion": 1_000_000_000, "million": 1_000_000, "plex": PLEX_RATE}
DEFAULT_UNIT = "plex"

MAX_PRICE = 1e15


def combined_price(
    isk: Column, plex: Column, plex_rate: int | Column = PLEX_RATE
) -> Column:
    """Return the total of a contract's ISK and PLEX amounts, truncated to whole ISK."""
    return (isk + plex * plex_rate).try_cast("long")


def convert_unit_price(amount: Column, unit: Column) -> Column:
    """Convert an amount in a unit such as ``million isk`` to truncated ISK; null if NaN or beyond ``MAX_PRICE``.

    Matching is case-sensitive. A null unit means ``DEFAULT_UNIT``; an empty or unknown unit leaves the amount unscaled.
    """
    unit = coalesce(unit, lit(DEFAULT_UNIT))
    scale = coalesce(
        *[
            when(unit.contains(word), float(value))
            for word, value in UNIT_SCALES.items()
        ],
        lit(1.0),
    )
    price = amount * scale
    return when(F.abs(price) <= MAX_PRICE, price).cast("long")
