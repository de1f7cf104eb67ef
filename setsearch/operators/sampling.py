"""Score a uniform sample of each search's sets, to produce estimates when there are too many sets to enumerate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from setsearch.functions.numeric import binomial_coefficient, round6
from setsearch.functions.scoring import stacked_score
from setsearch.functions.slots import slot_cols
from setsearch.operators.ranking import with_row_number
from setsearch.operators.search import Search
from setsearch.runtime import materialize, spread

# Searches with at most this many offers collect them into an array column, which avoids shuffling the draws.
ARRAY_OFFERS = 4_096

_DRAWS_PER_ROW = 1_000
_DRAWS_PER_TASK = 1_000_000


def compute_search_sizes(search: Search) -> DataFrame:
    """Return the ``offer_count`` and exact ``set_count`` of each search."""
    search_columns = dict.fromkeys(
        [*search.by, *search.terms, "set_size", "base_score"]
    )
    offer_counts = search.candidates.groupBy(*search_columns).agg(
        count("*").alias("offer_count")
    )
    return offer_counts.withColumn(
        "set_count", binomial_coefficient(col("offer_count"), col("set_size"))
    )


def sample_set_scores(search: Search, draws: int) -> DataFrame:
    """Return the ``score`` of ``draws`` independently sampled sets per search, or of all sets if at most that many exist.

    Sampling is uniform and hash-based, so the same candidates give the same sample regardless of partitioning or task
    retries.
    """
    search_sizes = materialize(compute_search_sizes(search))
    large_searches = search_sizes.where(
        col("set_count").isNull() | (col("set_count") > draws)
    )
    enumerated_sets = search.among(
        materialize(search.candidates.join(large_searches, search.by, "left_anti"))
    ).sets()

    width = max(search.sizes)
    items = with_row_number(
        search.candidates.join(large_searches, search.by, "left_semi"),
        search.by,
        ["row_id"],
        "number",
    )
    items = materialize(items.select(*search.by, "number", "damage", "rof"))
    fits_in_array = col("offer_count") <= ARRAY_OFFERS
    array_search_count, join_search_count = large_searches.agg(
        count_if(fits_in_array), count_if(~fits_in_array)
    ).first()
    search_columns = [
        *search.by,
        *[name for name in large_searches.columns if name not in search.by],
    ]

    sorted_items = sort_array(collect_list(struct("number", "damage", "rof"))).alias(
        "items"
    )
    item_arrays = (
        items.join(large_searches.where(fits_in_array), search.by)
        .groupBy(*search_columns)
        .agg(sorted_items)
    )
    stat_columns = [
        get("items", (offer_index - 1).cast("int"))[field].alias(f"{field}_{slot}")
        for slot, offer_index in enumerate(slot_cols("number", width), 1)
        for field in ("damage", "rof")
    ]
    samples = _sample_offer_indices(
        item_arrays, search.by, width, draws, array_search_count
    ).select(*search_columns, *stat_columns)
    if join_search_count:
        joined_samples = _sample_offer_indices(
            large_searches.where(~fits_in_array),
            search.by,
            width,
            draws,
            join_search_count,
        )
        for slot in range(1, width + 1):
            slot_items = items.toDF(
                *search.by, f"number_{slot}", f"damage_{slot}", f"rof_{slot}"
            )
            joined_samples = joined_samples.join(
                slot_items, [*search.by, f"number_{slot}"], "left"
            )
        samples = samples.unionByName(joined_samples.select(*samples.columns))

    # Sort descending so that nulls from empty slots come last.
    damages = sort_array(array(*slot_cols("damage", width)), asc=False)
    negated_rofs = sort_array(
        array(*[-rof for rof in slot_cols("rof", width)]), asc=False
    )
    ranked_stats = [damages[rank] for rank in range(width)], [
        -negated_rofs[rank] for rank in range(width)
    ]
    score = stacked_score(col("base_score"), *ranked_stats, min(search.sizes))
    output_columns = [*search.by, *search.terms, "score"]
    return enumerated_sets.select(*output_columns).unionByName(
        samples.withColumn("score", round6(score)).select(*output_columns)
    )


def _sample_offer_indices(
    searches: DataFrame, by: list[str], width: int, draws: int, search_count: int
) -> DataFrame:
    """Return ``draws`` rows per search, each with ``set_size`` distinct indices in 1..``offer_count`` (Floyd's algorithm)."""
    batches = searches.withColumn(
        "start", explode(sequence(lit(1), lit(draws), lit(_DRAWS_PER_ROW)))
    )
    batch_end = least(col("start") + _DRAWS_PER_ROW - 1, lit(draws))
    samples = spread(
        batches, *by, "start", tasks=search_count * draws / _DRAWS_PER_TASK
    )
    samples = samples.withColumn("seed", xxhash64(*by)).withColumn(
        "draw", explode(sequence("start", batch_end))
    )
    for slot in range(1, width + 1):
        max_index = col("offer_count") - col("set_size") + slot
        index = pmod(xxhash64("seed", "draw", lit(slot)), max_index) + 1
        unique_index = (
            when(index.isin(*slot_cols("number", slot - 1)), max_index).otherwise(index)
            if slot > 1
            else index
        )
        samples = samples.withColumn(
            f"number_{slot}", when(col("set_size") >= slot, unique_index)
        )
    return samples
