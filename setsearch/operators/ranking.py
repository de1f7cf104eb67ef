"""Skew-resistant ranks, running aggregates and medians that never process a large group in a single task.

Top-n rows are reduced map-side. Operations that need a group's full ordering use a plain window if the group is small.
A large group is range-partitioned on the sort order into buckets (the ``_stripe`` column). Windows run within each
bucket, and only one summary row per bucket is combined across the group. Buckets stay balanced even if many rows tie.

Group keys must not be null. Group sizes are counted first, so materialize inputs that are expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from setsearch.functions.numeric import log_bucket
from setsearch.runtime import (
    BROADCAST_ROWS,
    carry_over,
    join_summary,
    materialize,
    get_task_count,
)

# Maximum group size that a single task may sort.
WINDOW_ROWS = 250_000

_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"

_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    F.max: greatest,
    F.min: least,
}


def first_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group in ascending ``order``. Negate a numeric key to sort it descending."""
    value_columns = [name for name in rows.columns if name not in by]
    sort_column_names = [key for key in order if isinstance(key, str)]
    sort_keys = [
        key if isinstance(key, str) else key.alias(f"_key_{index}")
        for index, key in enumerate(order)
    ]
    first_row = F.min(
        struct(
            *sort_keys,
            *[name for name in value_columns if name not in sort_column_names],
        )
    )
    return (
        rows.groupBy(*by)
        .agg(first_row.alias("_first"))
        .select(*by, *[f"_first.{name}" for name in value_columns])
    )


def top_per(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group in ascending ``order``, ranked from 1.

    Spark limits each group to ``n`` rows before the shuffle, but only up to the session's window group limit threshold.
    Above that, groups are salted and each salted subgroup is limited first.
    """
    if n == 1:
        return first_per_group(rows, by, order).withColumn(rank, lit(1))
    if int(rows.sparkSession.conf.get(_GROUP_LIMIT_CONF)) < n:
        salt = pmod(xxhash64(*order), lit(get_task_count(rows.sparkSession)))
        rows = first_n(rows, [*by, salt], order, n, rank).drop(rank)
    return first_n(rows, by, order, n, rank)


def first_n(
    rows: DataFrame,
    by: Sequence[str | Column],
    order: Sequence[str | Column],
    n: int,
    rank: str,
) -> DataFrame:
    """Compute :func:`top_per` with a single unsalted window, for groups whose size is known to be bounded."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(rank, row_number).where(col(rank) <= n)


def estimate_nth_value_bounds(
    rows: DataFrame, by: Sequence[str], value_column: str, n: int
) -> DataFrame:
    """Return an upper ``_bound`` on each group's ``n`` smallest values, and the number of rows ``_within`` it.

    Groups with fewer than ``n`` rows are omitted. The bound comes from a histogram, so no rows are sorted, and is at
    most about 3% above the n-th value. Values must not be null.
    """
    aggregates = F.max(value_column).alias("_bound"), count("*").alias("_within")
    histogram = rows.groupBy(*by, log_bucket(value_column, 32).alias("_band")).agg(
        *aggregates
    )
    cumulative = histogram.withColumn(
        "_within", F.sum("_within").over(Window.partitionBy(*by).orderBy("_band"))
    )
    qualifying_bins = cumulative.where(col("_within") >= n).groupBy(*by)
    return qualifying_bins.agg(
        F.min("_bound").alias("_bound"), F.min("_within").alias("_within")
    )


def with_preceding_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    **aggregates: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add aggregates over all preceding rows of the group, each given as ``name=(F.sum | F.min | F.max, value)``.

    For the first row of a group, a sum is 0 and a minimum or maximum is null.
    """

    def build_running_aggregates(
        partition_keys: Sequence[str], initial_value: Callable[[str], Column]
    ) -> dict[str, Column]:
        window = _preceding_rows_window(partition_keys, order)
        return {
            name: _MERGE_FUNCTIONS[agg_fn](
                initial_value(name), agg_fn(value).over(window)
            )
            for name, (agg_fn, value) in aggregates.items()
        }

    bucketed = _try_assign_range_buckets(rows, by, order)
    if bucketed is None:
        return rows.withColumns(build_running_aggregates(by, lambda _: lit(None)))
    preceding_buckets = _preceding_rows_window(by, ["_stripe"])
    bucket_offsets = (
        bucketed.groupBy(*by, "_stripe")
        .agg(
            *[
                agg_fn(value).alias(f"_{name}")
                for name, (agg_fn, value) in aggregates.items()
            ]
        )
        .withColumns(
            {
                f"_{name}": agg_fn(f"_{name}").over(preceding_buckets)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
    )
    merged_columns = build_running_aggregates(
        [*by, "_stripe"], lambda name: col(f"_{name}")
    )
    return (
        _join_summaries(bucketed, bucket_offsets, by)
        .withColumns(merged_columns)
        .drop("_stripe", *[f"_{name}" for name in merged_columns])
    )


def get_max_group_size(rows: DataFrame, by: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return rows.groupBy(*by).count().agg(F.max("count")).first()[0] or 0


def with_row_number(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    name: str,
    largest: int | None = None,
) -> DataFrame:
    """Number each group's rows from 1. Passing ``largest``, an upper bound on group size, can avoid a count."""
    if largest is not None and largest <= WINDOW_ROWS:
        return rows.withColumn(
            name,
            F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long"),
        )
    return with_preceding_aggregates(
        rows, by, order, **{name: (F.sum, lit(1))}
    ).withColumn(name, col(name) + 1)


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str], largest: int, **aggregates: Column
) -> DataFrame:
    """Add aggregates over each row's entire group. ``largest`` is an upper bound on group size."""
    if largest <= WINDOW_ROWS:
        return rows.withColumns(
            {
                name: agg_expr.over(Window.partitionBy(*by))
                for name, agg_expr in aggregates.items()
            }
        )
    return join_summary(
        rows,
        rows.groupBy(*by).agg(
            *[agg_expr.alias(name) for name, agg_expr in aggregates.items()]
        ),
        by,
    )


def with_lag_and_lead(
    rows: DataFrame, by: Sequence[str], order: str, value_column: str
) -> DataFrame:
    """Add the adjacent rows' values as ``previous`` and ``next``. Requires a unique ``order`` and non-null values."""

    def build_lag_and_lead(partition_keys: Sequence[str]) -> dict[str, Column]:
        window = Window.partitionBy(*partition_keys).orderBy(order)
        return {
            "previous": lag(value_column).over(window),
            "next": lead(value_column).over(window),
        }

    bucketed = _try_assign_range_buckets(rows, by, [order])
    if bucketed is None:
        return rows.withColumns(build_lag_and_lead(by))
    cross_bucket_window = Window.partitionBy(*by).orderBy("_stripe")
    boundaries = (
        bucketed.groupBy(*by, "_stripe")
        .agg(
            min_by(value_column, order).alias("_first"),
            max_by(value_column, order).alias("_last"),
        )
        .withColumns(
            {
                "previous": lag("_last").over(cross_bucket_window),
                "next": lead("_first").over(cross_bucket_window),
            }
        )
    )
    merged_columns = {
        name: coalesce(within_bucket, name)
        for name, within_bucket in build_lag_and_lead([*by, "_stripe"]).items()
    }
    return (
        _join_summaries(bucketed, boundaries, by)
        .withColumns(merged_columns)
        .drop("_stripe", "_first", "_last")
    )


def _preceding_rows_window(
    by: Sequence[str], order: Sequence[str | Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _try_assign_range_buckets(
    rows: DataFrame, by: Sequence[str], order: Sequence[str | Column]
) -> DataFrame | None:
    """Add a ``_stripe`` bucket ID that is non-decreasing in ``order``, or return None if all groups are small.

    Range boundaries are sampled, so the result is written out to keep a retry from assigning different buckets.
    """
    large_groups = rows.groupBy(*by).count().where(col("count") > WINDOW_ROWS)
    if large_groups.isEmpty():
        return None
    large_groups = materialize(large_groups)
    if large_groups.count() <= BROADCAST_ROWS:
        large_groups = broadcast(large_groups)
    total_order = [*by, *order, xxhash64(*rows.columns)]
    large_group_rows = rows.join(
        large_groups, list(by), "left_semi"
    ).repartitionByRange(get_task_count(rows.sparkSession), *total_order)
    small_group_rows = rows.join(large_groups, list(by), "left_anti").withColumn(
        "_stripe", lit(0)
    )
    return carry_over(
        small_group_rows.unionByName(
            large_group_rows.withColumn("_stripe", spark_partition_id())
        )
    )


def _join_summaries(
    rows: DataFrame, summaries: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join per-bucket summaries to ``rows``, reusing the shuffle that the windows already require.

    Without the hint, Spark may broadcast ``rows``: it estimates exploded rows, such as sets, at their source's size.
    """
    return rows.join(summaries.hint("shuffle_hash"), [*by, "_stripe"])


def median_per_group(
    rows: DataFrame, by: Sequence[str], value_column: str, name: str
) -> DataFrame:
    """Return the exact median of each group, averaging the two middle values for an even count.

    A histogram locates the one or two narrow bins that contain the median, and only their distinct values are sorted.
    """
    binned = rows.select(*by, value_column, log_bucket(value_column, 256).alias("band"))
    group_window = Window.partitionBy(*by)
    total_count = F.sum("count").over(group_window)
    cumulative_count = F.sum("count").over(group_window.orderBy("band"))
    contains_median = (col("before") < col("upper")) & (
        col("before") + col("count") >= col("lower")
    )
    median_bins = (
        binned.groupBy(*by, "band")
        .count()
        .withColumns(
            {
                "before": cumulative_count - col("count"),
                "lower": ceil(total_count / 2),
                "upper": floor(total_count / 2) + 1,
            }
        )
        .where(contains_median)
        .drop("count")
    )
    cumulative_count_in_bin = F.sum("count").over(
        Window.partitionBy(*by, "band").orderBy(value_column)
    )
    return (
        binned.join(median_bins, [*by, "band"])
        .groupBy(*median_bins.columns, value_column)
        .count()
        .withColumn("before", col("before") + cumulative_count_in_bin - col("count"))
        .where(contains_median)
        .groupBy(*by)
        .agg(avg(value_column).alias(name))
    )
