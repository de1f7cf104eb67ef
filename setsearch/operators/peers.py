"""Count each offer's *peers* (other offers in its group with similar dps) and how many of them are cheaper.

An offer's peers are a fixed fraction of its group, so a self-join would be quadratic. Both counts are computed from
running sums instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    col,
    count,
    explode,
    lit,
    rint,
    when,
)

from setsearch.functions.numeric import log_bucket
from setsearch.functions.ranges import nodes_holding, nodes_up_to
from setsearch.operators.ranking import with_preceding_aggregates
from setsearch.runtime import join_summary, materialize

_CELLS_PER_RADIUS = 8


def filter_rarely_undercut(
    df: DataFrame, by: Sequence[str], radius: float, min_peer_ratio: int
) -> DataFrame:
    """Keep rows where at most ``1 / min_peer_ratio`` of peers are cheaper, adding ``peer_count`` and ``cheaper_peers``.

    Peers have a dps within ``radius``, inclusive. Both counts are exact.
    """
    points = df.groupBy(*by, "dps", "price").agg(count("*").alias("copies"))
    points = materialize(
        join_summary(points, _compute_peer_ranges(df, by, radius), [*by, "dps"])
    )
    candidates = _with_cheaper_peers_lower_bound(points, by, radius).where(
        col("surely_cheaper") * min_peer_ratio <= col("peer_count")
    )
    qualifying_points = _count_cheaper_peers(points, candidates, by).where(
        col("cheaper_peers") * min_peer_ratio <= col("peer_count")
    )
    return df.join(qualifying_points, [*by, "dps", "price"])


def _compute_peer_ranges(df: DataFrame, by: Sequence[str], radius: float) -> DataFrame:
    """Compute the ``rank``, ``peer_count`` and peer rank range ``(low, high]`` of each distinct dps."""
    side = col("side")
    events = (
        df.groupBy(*by, "dps")
        .count()
        .withColumn("side", explode(lit([-1, 0, 1])))
        .withColumn("at", col("dps") + side * radius)
    )
    running_sums = {
        "values": (F.sum, when(side == 0, 1)),
        "offers": (F.sum, when(side == 0, col("count"))),
    }
    return (
        with_preceding_aggregates(events, by, ["at", "side"], **running_sums)
        .groupBy(*by, "dps")
        .agg(
            F.max(when(side == 0, col("values") + 1)).alias("rank"),
            F.min("values").alias("low"),
            F.max("values").alias("high"),
            (F.max("offers") - F.min("offers") - 1).alias("peer_count"),
        )
    )


def _with_cheaper_peers_lower_bound(
    points: DataFrame, by: Sequence[str], radius: float
) -> DataFrame:
    """Add a lower bound on the number of cheaper peers from a coarse histogram, to prune most points in one pass."""
    bin_key = [*by, "cell", "band"]
    cell = rint(col("dps") * (_CELLS_PER_RADIUS / radius))
    binned = points.withColumns({"cell": cell, "band": log_bucket("price")})
    peer_cells = array(
        *[
            col("cell") + offset
            for offset in range(1 - _CELLS_PER_RADIUS, _CELLS_PER_RADIUS)
        ]
    )
    band_window = Window.partitionBy(*by, "cell").orderBy("band")
    histogram = (
        binned.groupBy(*bin_key)
        .agg(F.sum("copies").alias("copies"))
        .withColumn("cell", explode(array_distinct(peer_cells)))
        .groupBy(*bin_key)
        .agg(F.sum("copies").alias("copies"))
        .select(
            *bin_key,
            (F.sum("copies").over(band_window) - col("copies")).alias("surely_cheaper"),
        )
    )
    return binned.join(histogram, bin_key)


def _count_cheaper_peers(
    points: DataFrame, queries: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute each query's ``cheaper_peers``: the cheaper points up to rank ``high``, minus those up to ``low``."""
    levels = (points.agg(F.max("rank")).first()[0] or 0).bit_length()
    high_nodes = nodes_up_to(col("high"), levels)
    low_nodes = nodes_up_to(col("low"), levels)
    query_key = [*by, "dps", "price", "peer_count"]
    positive_terms = queries.select(
        *query_key,
        lit(1).alias("sign"),
        explode(array_except(high_nodes, low_nodes)).alias("node"),
    )
    negative_terms = queries.select(
        *query_key,
        lit(-1).alias("sign"),
        explode(array_except(low_nodes, high_nodes)).alias("node"),
    )
    node_queries = materialize(positive_terms.unionByName(negative_terms))

    node_key = [*by, "node"]
    node_points = points.select(
        *by,
        "price",
        "copies",
        explode(nodes_holding(col("rank"), levels)).alias("node"),
    )
    price_counts = (
        join_summary(
            node_points,
            node_queries.groupBy(*node_key).agg(F.max("price").alias("dearest_asker")),
            node_key,
        )
        .where(col("price") < col("dearest_asker"))
        .groupBy(*node_key, "price")
        .agg(F.sum("copies").alias("copies"))
    )
    prices = materialize(
        price_counts.unionByName(
            node_queries.select(*node_key, "price").distinct(), allowMissingColumns=True
        )
    )
    # Query rows have null ``copies``, so they sort first on a price tie and count only strictly lower prices.
    running_counts = with_preceding_aggregates(
        prices, node_key, ["price", "copies"], below=(F.sum, col("copies"))
    )
    query_counts = node_queries.join(
        running_counts.where(col("copies").isNull()), [*node_key, "price"]
    )
    return query_counts.groupBy(*query_key).agg(
        F.sum(col("sign") * col("below")).alias("cheaper_peers")
    )
