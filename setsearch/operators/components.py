"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from setsearch.runtime import carry_over, materialize

# Maximum number of edges to process in a single task.
TASK_EDGES = 250_000


def connected_components(
    edges_df: DataFrame, local_solver: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Label each ``node`` that has a neighbour with its ``component``, identified by one of the component's nodes.

    ``edges_df`` is a two-column edge list. Each iteration merges every node into the node with the lowest hash among
    itself and its neighbours. The graph shrinks by a constant factor regardless of its diameter, and a high-degree node
    costs only a map-side minimum.

    An iteration takes about a dozen stages even on a tiny graph, so an optional ``local_solver`` can take over once at
    most ``TASK_EDGES`` edges remain. It receives them as a single partition with columns ``a`` and ``b``, and must
    return labels in the same format as this function.
    """
    edges_df = _deduplicate_edges(edges_df.toDF("a", "b"))
    mappings = []
    while edges_df.count() > (TASK_EDGES if local_solver else 0):
        representative = F.min(
            least(
                _node_priority("a", len(mappings)), _node_priority("b", len(mappings))
            )
        )["node"]
        endpoints_df = edges_df.withColumn("node", explode(array("a", "b")))
        mapping_df = materialize(
            endpoints_df.groupBy("node").agg(representative.alias("leader"))
        )
        mappings.append(mapping_df)
        contracted_df = edges_df.join(mapping_df.toDF("a", "leader_a"), "a").join(
            mapping_df.toDF("b", "leader_b"), "b"
        )
        edges_df = _deduplicate_edges(
            contracted_df.select(col("leader_a").alias("a"), col("leader_b").alias("b"))
        )

    labels_df = (
        local_solver(edges_df.coalesce(1)) if local_solver else edges_df.limit(0)
    ).toDF("node", "component")
    for mapping_df in reversed(mappings):
        joined_df = mapping_df.join(
            labels_df.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels_df = joined_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels_df


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    non_loop_df = edges_df.where(col("a") != col("b"))
    return carry_over(
        non_loop_df.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _node_priority(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("node")
    )
