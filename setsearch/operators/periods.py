"""Build offer *periods*: maximal runs of consecutive pools in which an item has the same contract and price.

Each interval of pools is encoded as a +1 event at its start and a -1 event at its exclusive end. When summed, the events
inside a run cancel out and only its two boundaries remain. This is independent of arrival order and leaves few rows to
sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
)

from setsearch.operators.pools import MARKET_KEY, POOL_KEY, offers, build_pool_timeline
from setsearch.operators.ranking import with_row_number
from setsearch.runtime import materialize

OFFER_TERM_COLUMNS = [*MARKET_KEY, "item_id", "contract_id", "price"]
PERIOD_COLUMNS = [
    *MARKET_KEY,
    "item_id",
    "valid_from",
    "valid_to",
    "contract_id",
    "price",
    "pool_count",
]


def build_offer_periods(listings: DataFrame) -> DataFrame:
    """Build periods from all pools. ``valid_to`` is the time of the first pool after the run, or null if still open."""
    return _events_to_periods(
        _to_boundary_events(
            offers(listings).join(_build_pool_intervals(listings), POOL_KEY), 1
        )
    )


def merge_periods(
    periods: DataFrame,
    known_pools: DataFrame,
    new_pools: DataFrame,
    new_offers: DataFrame,
) -> DataFrame:
    """Incrementally merge ``new_pools`` and their offers into the ``periods`` built from ``known_pools``.

    New pools may arrive out of order: each extends the periods that it matches, and closes or splits the others.
    """
    timeline = _build_pool_intervals(known_pools.unionByName(new_pools))
    new_intervals = timeline.join(new_pools, POOL_KEY, "left_semi")
    starts = timeline.select(*MARKET_KEY, col("start.at").alias("valid_from"), "start")
    ends = timeline.select(*MARKET_KEY, struct("end.at").alias("until"), "end")
    existing_periods = materialize(
        periods.withColumn("until", struct(col("valid_to").alias("at")))
        .join(starts, [*MARKET_KEY, "valid_from"])
        .join(ends, [*MARKET_KEY, "until"])
    )
    spanned_pools = existing_periods.where(
        col("end.number") - col("start.number") > col("pool_count")
    ).select(
        *OFFER_TERM_COLUMNS,
        explode(sequence(col("start.number") + 1, col("end.number") - 1)).alias(
            "number"
        ),
    )
    overlaps = spanned_pools.join(
        new_intervals.withColumn("number", col("start.number")), [*MARKET_KEY, "number"]
    )
    return _events_to_periods(
        _to_boundary_events(existing_periods, 1)
        .union(_to_boundary_events(overlaps, -1))
        .union(_to_boundary_events(new_offers.join(new_intervals, POOL_KEY), 1))
    )


def _build_pool_intervals(pools: DataFrame) -> DataFrame:
    """Return one interval per pool, with the ``number`` and time of its ``start`` and of its ``end`` (the next pool)."""
    timeline = with_row_number(
        build_pool_timeline(pools), MARKET_KEY, ["taken_at"], "number"
    )
    start = struct("number", col("taken_at").alias("at"))
    end = struct((col("number") + 1).alias("number"), col("next_at").alias("at"))
    return materialize(
        timeline.select(*POOL_KEY, start.alias("start"), end.alias("end"))
    )


def _to_boundary_events(intervals: DataFrame, sign: int) -> DataFrame:
    events = [
        col(boundary).withField("change", lit(change))
        for boundary, change in (("start", sign), ("end", -sign))
    ]
    return intervals.select(*OFFER_TERM_COLUMNS, inline(array(*events)))


def _events_to_periods(events: DataFrame) -> DataFrame:
    window = Window.partitionBy(*OFFER_TERM_COLUMNS).orderBy("number")
    period_end_cols = {
        "valid_to": lead("at").over(window),
        "pool_count": lead("number").over(window) - col("number"),
    }
    return (
        events.groupBy(*OFFER_TERM_COLUMNS, "number", "at")
        .agg(F.sum("change").alias("change"))
        .where(col("change") != 0)
        .withColumns(period_end_cols)
        .where(col("change") > 0)
        .withColumnRenamed("at", "valid_from")
        .select(*PERIOD_COLUMNS)
    )
