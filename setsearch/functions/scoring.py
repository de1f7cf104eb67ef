"""The two scoring rules. Both apply diminishing returns: the lower a bonus ranks in its set, the lower its weight.

The *stacked* score, used on the market, multiplies penalised damage bonuses and divides by penalised cycle times.
The *additive* score, used on inventories, is a weighted sum. Damage and rof are always ranked independently.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    element_at,
    lit,
    size,
    sort_array,
    transform,
    when,
)

# Width of the penalty curve, and the positions on it of the top-ranked damage and rof bonuses.
PENALTY_SCALE = 2.67
DAMAGE_OFFSET = 0
ROF_OFFSET = 1

# Converts damage per millisecond to a score: four weapons, a 2x multiplier, 1000 ms per second.
SCORE_SCALE = 4 * 2 * 1000

# Weights of the additive score, in rank order.
ADDITIVE_WEIGHTS = (1.0, 0.869, 0.571, 0.283)


def penalty(position: int | Column) -> float | Column:
    """Return the weight of a bonus at a 0-based ``position`` on the penalty curve: 1, 0.869, 0.571, 0.283, ..."""
    exp = F.exp if isinstance(position, Column) else math.exp
    return exp(-((position / PENALTY_SCALE) ** 2))


def rank_weight(rank: int | Column, offset: int) -> float | Column:
    """Return the weight of the bonus at the 1-based ``rank``."""
    return penalty(rank - 1 + offset)


def weighted_multiplier(multiplier: Column, weight: float | Column) -> Column:
    """Return the multiplier with its bonus (the difference from 1) scaled by ``weight``."""
    return 1 + (multiplier - 1) * weight


def dps_score(damage: Column, cycle_ms: Column) -> Column:
    """Return the score for dealing ``damage`` once per cycle."""
    return SCORE_SCALE * damage / cycle_ms


def stacked_product(
    sorted_multipliers: Sequence[Column], offset: int, min_set_size: int | None = None
) -> Column:
    """Return the product of the rank-weighted multipliers, which must be sorted best first.

    For mixed set sizes, ranks beyond ``min_set_size`` are included only up to the row's ``set_size``.
    """
    factors = []
    for rank, multiplier in enumerate(sorted_multipliers, 1):
        factor = weighted_multiplier(multiplier, rank_weight(rank, offset))
        if min_set_size is not None and rank > min_set_size:
            factor = when(col("set_size") >= rank, factor).otherwise(1.0)
        factors.append(factor)
    return reduce(operator.mul, factors)


def stacked_score(
    base: Column,
    damages: Sequence[Column],
    rofs: Sequence[Column],
    min_set_size: int | None = None,
) -> Column:
    """Compute a set's unrounded score from its damages (sorted descending) and rofs (sorted ascending).

    ``base`` is the score of the empty set. Uses only scalar arithmetic, for the inner loop of a search.
    """
    return (
        base
        * stacked_product(damages, DAMAGE_OFFSET, min_set_size)
        / stacked_product(rofs, ROF_OFFSET, min_set_size)
    )


def score_members(base: Column, members: Column) -> Column:
    """Compute the unrounded score of an array of structs with ``damage`` and ``rof``, of any length and order."""

    def weighted_product(multipliers: Column, offset: int) -> Column:
        factors = transform(
            multipliers,
            lambda multiplier, i: weighted_multiplier(multiplier, penalty(i + offset)),
        )
        return aggregate(factors, lit(1.0), lambda acc, factor: acc * factor)

    damages = sort_array(members["damage"], asc=False)
    rofs = sort_array(members["rof"])
    return (
        base
        * weighted_product(damages, DAMAGE_OFFSET)
        / weighted_product(rofs, ROF_OFFSET)
    )


def rank_in_array(values: Column, slot: Column, descending: bool) -> Column:
    """Return the 1-based rank of the array element at the 1-based ``slot``. Ties are broken by slot order."""
    value = element_at(values, slot)
    precedes = operator.gt if descending else operator.lt
    return 1 + size(
        F.filter(
            values,
            lambda other, i: precedes(other, value)
            | ((other == value) & (i + 1 < slot)),
        )
    )


def weighted_rank_sum(
    sorted_values: Sequence[Column], weights: Sequence[float] = ADDITIVE_WEIGHTS
) -> Column:
    """Compute the unrounded additive score of values sorted best first."""
    return reduce(
        operator.add,
        (value * weight for value, weight in zip(sorted_values, weights, strict=True)),
    )
