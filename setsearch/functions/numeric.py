"""Numeric column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    floor,
    lit,
    log1p,
    rint,
    sequence,
    signum,
    try_divide,
    try_multiply,
    when,
)


def is_finite(value: str | Column) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def round6(value: Column) -> Column:
    """Round to six decimals in double arithmetic, avoiding the BigDecimal that ``F.round`` builds for every row."""
    return rint(value * 1e6) / 1e6


def round6_half_up(value: Column) -> Column:
    """Like :func:`round6`, but round ties away from zero. Ties are common in sums of short decimals."""
    magnitude = F.abs(value)
    return when(
        magnitude < 1e9, signum(value) * floor(magnitude * 1e6 + 0.5) / 1e6
    ).otherwise(value)


def binomial_coefficient(n: Column, k: Column) -> Column:
    """Compute ``n`` choose ``k`` exactly. Returns 0 if ``k`` is out of range, and null on BIGINT overflow."""
    decimal_type = "decimal(38,0)"
    coefficient = aggregate(
        sequence(lit(1), k.cast("int")),
        lit(1).cast(decimal_type),
        lambda acc, i: try_divide(try_multiply(acc, n - k + i), i).cast(decimal_type),
    )
    return (
        when((k < 0) | (n < k), 0)
        .when(k == 0, 1)
        .otherwise(coefficient.try_cast("long"))
    )


def log_bucket(value: str | Column, buckets_per_log_unit: float = 16) -> Column:
    """Return the bucket index on a log scale. The index is non-decreasing in ``value``, including negative values."""
    return floor(signum(value) * log1p(F.abs(value)) * buckets_per_log_unit)
