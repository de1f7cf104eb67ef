"""Join keys that rewrite an inequality join on ranks as an equi-join.

1-based ranks are grouped into the nodes of a binary indexed tree (Fenwick, 1994). ``a <= b`` if and only if
``nodes_holding(a)`` and ``nodes_up_to(b)`` share a node, and they never share more than one. Each array has at most
``levels`` nodes, where ``levels`` is the bit length of the maximum rank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import getbit, lit, sequence, transform


def nodes_up_to(rank: Column, levels: int) -> Column:
    """Return the disjoint nodes that together cover ranks 1 to ``rank``."""
    return transform(_widths(rank, levels, bit=1), lambda width: rank - rank % width)


def nodes_holding(rank: Column, levels: int) -> Column:
    """Return the nodes whose range contains ``rank``."""
    prev_rank = rank - 1
    return transform(
        _widths(prev_rank, levels, bit=0),
        lambda width: prev_rank - prev_rank % width + width,
    )


def _widths(value: Column, levels: int, bit: int) -> Column:
    """Return the powers of two for the bit positions where ``value`` has the given ``bit``."""
    powers = transform(
        sequence(lit(0), lit(max(levels - 1, 0))),
        lambda level: F.pow(2, level).cast("long"),
    )
    return F.filter(powers, lambda _, level: getbit(value, level) == bit)
