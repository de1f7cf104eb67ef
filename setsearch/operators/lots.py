"""Batch searches so that the sets they share are generated only once.

Searches with the same pool and set size differ only in their limits, so their results overlap. Up to 63 of them are
batched into a *lot*, in which each is assigned a ``bit``. An offer's ``mask`` is a bitmask of the searches whose limits
it meets, and a set's mask is the bitwise AND of its members' masks. Each lot is enumerated once, and a partial set is
pruned as soon as its mask is zero.

An owner's search also needs the sets that contain an owned item. These are generated in a separate lot for that search,
identified by ``shelf``, while its market-only sets still come from the shared lot.

Items are indexed within a lot by ``place``: offers in ``row_id`` order, then owned items. Sets reference their members
by this index.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    factorial,
    getbit,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
)

from setsearch.operators.combinations import generate_combinations
from setsearch.operators.pools import KIT_KEY, POOL_KEY, within_limits
from setsearch.operators.pricing import get_contract_prices, get_priced_offers
from setsearch.operators.ranking import with_row_number, with_group_aggregates
from setsearch.operators.search import set_score
from setsearch.operators.tiling import SETS_PER_TILE
from setsearch.runtime import (
    join_summary,
    materialize,
    materialize_with_shuffle_cleanup,
    get_task_count,
)

MAX_SEARCHES_PER_LOT = 63

_LOT_COLUMNS = ["lot", "set_size", "base_score", "min_score"]
_ITEM_COLUMNS = [
    "row_id",
    "item_id",
    "damage",
    "rof",
    "cpu",
    "contract_id",
    "contract_price",
]


def assign_lots(searches: DataFrame) -> DataFrame:
    """Assign each search a ``lot`` and a ``bit`` within that lot.

    ``searches`` must have a pool key, a set size, limits and a ``score_floor``. Lot IDs are non-deterministic, so the
    result is materialized. ``min_score`` is the lowest ``score_floor`` among searches with the same pool and set size.
    """
    window = Window.partitionBy(*POOL_KEY, "set_size")
    bit = (
        row_number().over(window.orderBy("min_dps", "max_price")) - 1
    ) % MAX_SEARCHES_PER_LOT
    ranked = searches.withColumn(
        "min_score", F.min("score_floor").over(window)
    ).withColumn("bit", bit)
    # A window emits each group's rows contiguously and in order, so this is the generated ID of the lot's first search.
    return materialize(
        ranked.withColumn("lot", monotonically_increasing_id() - col("bit"))
    )


@dataclass(frozen=True)
class Lots:
    """The ``items`` of ``count`` lots, with the largest lot's item count and the estimated total number of sets."""

    items: DataFrame
    sizes: Sequence[int]
    largest: int
    set_count: int
    count: int

    @classmethod
    def of(cls, items: DataFrame, sizes: Sequence[int]) -> Lots:
        items = materialize_with_shuffle_cleanup(items)
        set_size = col("set_size")
        is_candidate = col("mask") != 0
        tuple_count = F.pow(count_if(is_candidate), set_size) - F.pow(
            count_if(is_candidate & ~col("focus")), set_size
        )
        lot_stats = items.groupBy("lot", set_size).agg(
            F.count("*").alias("items"),
            (tuple_count / factorial(set_size)).alias("sets"),
        )
        summary = lot_stats.agg(F.max("items"), F.sum("sets"), F.count("*")).first()
        max_lot_size, set_count, lot_count = (int(value or 0) for value in summary)
        indexed = with_row_number(
            items, ["lot"], ["owned", "row_id"], "place", max_lot_size
        )
        return cls(
            indexed.withColumn("place", (col("place") - 1).cast("int")),
            sizes,
            max_lot_size,
            set_count,
            lot_count,
        )

    def sets(
        self, partition_key: Column | None = None, min_tasks: float = 0
    ) -> DataFrame:
        """Generate the sets that reach their lot's ``min_score``, using at least ``min_tasks`` tasks.

        The result has ``lot``, ``mask``, ``place_1``, ..., ``score`` and ``total_price``. Lots with the same
        ``partition_key`` are processed by one task, except those large enough to dominate a task's workload.
        """
        max_size = max(self.sizes)
        score = set_score(max(self.sizes), min(self.sizes))
        # Owned items have the highest indices but must be chosen first, so sets are built in reverse index order.
        candidate_cols = [
            (-col("place")).alias("row_id"),
            "damage",
            "rof",
            "contract_id",
            "contract_price",
            "mask",
            "focus",
        ]
        candidates = self.items.where("mask != 0").select(
            *_LOT_COLUMNS, *candidate_cols
        )
        param_cols = _LOT_COLUMNS
        if partition_key is not None:
            candidates = with_group_aggregates(
                candidates, ["lot"], self.largest, offers=F.count("*")
            )
            param_cols = [*_LOT_COLUMNS, "offers"]
            small_lot_threshold = max(
                SETS_PER_TILE,
                self.set_count / (2 * get_task_count(candidates.sparkSession)),
            )
            partition_key = when(
                F.pow("offers", "set_size") / factorial("set_size")
                <= small_lot_threshold,
                partition_key,
            )
        meets_min_score = score >= col("min_score")
        partition_options = {
            "largest": self.largest,
            "cluster": partition_key,
            "tasks": min_tasks,
        }
        sets = generate_combinations(
            candidates,
            ["lot"],
            self.sizes,
            param_cols,
            meets_min_score,
            **partition_options,
        )

        def member_index(slot: int) -> Column:
            cases = (
                f"WHEN {size} THEN -member_{size + 1 - slot}.row_id"
                for size in self.sizes
                if size >= slot
            )
            return expr(f"CASE set_size {' '.join(cases)} END AS place_{slot}")

        return sets.select(
            "lot",
            "mask",
            *map(member_index, range(1, max_size + 1)),
            score.alias("score"),
            "total_price",
        )


def build_market_items(listings: DataFrame, searches: DataFrame) -> DataFrame:
    """Return each lot's offers that meet the limits of any of its searches, priced from the unfiltered ``listings``."""
    limits = searches.select(*POOL_KEY, *_LOT_COLUMNS, "min_dps", "max_price", "bit")
    eligible_offers = (
        get_priced_offers(listings).join(limits, POOL_KEY).where(within_limits())
    )
    # A lot belongs to one pool. Including the pool key lets the aggregation reuse the partitioning from pricing.
    masked = (
        eligible_offers.groupBy(*POOL_KEY, *_LOT_COLUMNS, *_ITEM_COLUMNS)
        .agg(expr("bit_or(shiftleft(1L, bit)) AS mask"))
        .drop(*POOL_KEY)
    )
    return masked.withColumns({"owned": lit(False), "focus": lit(True)})


def build_shelf_items(
    market_items: DataFrame, listings: DataFrame, searches: DataFrame, kits: DataFrame
) -> DataFrame:
    """Build each search's ``shelf`` lot: all of its lot's ``market_items``, at the same indices, followed by its kit.

    Only offers within the search's own limits can join a set. An offer for an item that the owner already has is marked
    ``barred``, so the item counts once, as owned. An owned item costs nothing unless its contract is on sale.
    """
    shelf_searches = searches.withColumnRenamed("lot", "market_lot").withColumnRenamed(
        "shelf", "lot"
    )
    owned = shelf_searches.join(kits.fillna({"contract_id": ""}), KIT_KEY)
    priced = join_summary(
        owned, get_contract_prices(listings), [*POOL_KEY, "contract_id"], "left"
    ).fillna({"contract_price": 0})
    kit_items = priced.selectExpr(
        *_LOT_COLUMNS,
        *_ITEM_COLUMNS,
        "-1L AS mask",
        "true AS owned",
        "true AS focus",
        "false AS barred",
    )

    market_offers = market_items.withColumnRenamed("lot", "market_lot")
    shelf_offers = shelf_searches.select("market_lot", "lot", "bit").join(
        market_offers, "market_lot"
    )
    shelf_offers = shelf_offers.join(
        owned.select("lot", "item_id", lit(True).alias("barred")),
        ["lot", "item_id"],
        "left",
    )
    mask = when(
        (getbit("mask", col("bit")) == 1) & col("barred").isNull(), -1
    ).otherwise(0)
    return (
        shelf_offers.withColumns({"mask": mask, "focus": lit(False)})
        .select(*kit_items.columns)
        .unionByName(kit_items)
    )
