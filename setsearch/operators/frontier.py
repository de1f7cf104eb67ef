"""Compute the Pareto frontier of sets over price and score."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    least,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    transform,
)

from setsearch.functions.numeric import log_bucket
from setsearch.functions.slots import get_slot_column_names
from setsearch.operators.ranking import first_per_group, with_preceding_aggregates
from setsearch.operators.search import Search
from setsearch.operators.shortlist import (
    prune_dominated_bundle_items,
    needed_for_cheapest,
)
from setsearch.runtime import join_summary, materialize

_PILOT_BANDS = 1


def pareto_frontier(search: Search) -> DataFrame:
    """Return each search's non-dominated sets: the first in report order at each price where the best score increases.

    A pilot search over a few strong candidates from each price range gives a lower bound on the best score per price
    bucket. The full search then prunes any complete or partial set that cannot match the bound of a cheaper bucket.
    """
    search = search.among(
        prune_dominated_bundle_items(search.candidates, search.by, max(search.sizes))
    )
    search = search.shortlisted(needed_for_cheapest, 1)
    candidates_df = materialize(
        join_summary(search.candidates, _compute_pilot_bounds(search), search.by)
    )
    bound_index = least(_price_bucket() - col("first_band"), size("stairs")) - 1
    min_score = coalesce(get("stairs", bound_index.cast("int")), lit(0.0))
    sets_df = (
        search.among(candidates_df, "first_band", "stairs")
        .sets(min_score)
        .drop("first_band", "stairs")
    )

    score = col("score")
    best_df = materialize(
        first_per_group(
            sets_df,
            [*search.by, "total_price"],
            [-score, *get_slot_column_names(sets_df, "row")],
        )
    )
    running_max_df = with_preceding_aggregates(
        best_df, search.by, ["total_price"], cheaper_best=(F.max, score)
    )
    return running_max_df.where(score > coalesce("cheaper_best", lit(-math.inf))).drop(
        "cheaper_best"
    )


def _price_bucket() -> Column:
    """Assign ``total_price`` to buckets that are about 8% wide at typical prices.

    Uses square roots because they are much cheaper than a logarithm in the innermost loop.
    """
    return floor(8 * sqrt(sqrt(sqrt("total_price"))))


def _compute_pilot_bounds(search: Search) -> DataFrame:
    """Compute score lower bounds: ``stairs[i]`` is the best pilot score in price buckets up to ``first_band + i``."""
    pilot_df = search.pilot(
        max(search.sizes), log_bucket("contract_price", _PILOT_BANDS)
    )
    bucketed_df = pilot_df.withColumn("band", _price_bucket())
    bucket_scores_df = bucketed_df.groupBy(*search.by, "band").agg(
        F.max("score").alias("best")
    )
    summary_df = bucket_scores_df.groupBy(*search.by).agg(
        F.min("band").alias("first_band"),
        F.max("band").alias("last_band"),
        collect_list(struct("band", "best")).alias("found"),
    )
    score_bounds = transform(
        sequence("first_band", "last_band"),
        lambda bucket: array_max(
            F.filter("found", lambda entry: entry["band"] <= bucket)["best"]
        ),
    )
    return summary_df.select(*search.by, "first_band", score_bounds.alias("stairs"))
