"""Find replacements for missing set members without joining every set to every offer in a large market."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, explode

from setsearch.operators.search import Search
from setsearch.operators.shortlist import needed_for_cheapest
from setsearch.runtime import spread


def build_repair_search(
    incomplete_sets: DataFrame, by: Sequence[str], market_search: Search
) -> Search:
    """Build one search per incomplete set, whose first result in report order is the cheapest repair.

    ``market_search`` holds each market's offers. ``incomplete_sets`` has one row per set, with its key ``by``, its
    market, ``set_size``, ``base_score``, ``min_score``, and the ``kept_items`` and distinct ``kept_contracts`` that are
    still on sale.

    Other items in a kept contract cost nothing extra, so all of them are candidates. New purchases are limited to the
    market's shortlist, which is computed once for all sets: any other offer could be replaced by a cheaper one that is
    no weaker.
    """
    market_keys = list(market_search.by)
    contract_id = col("contract_id")
    shortlist = market_search.shortlisted(needed_for_cheapest, 1).candidates
    kept_contracts = incomplete_sets.withColumn(
        "contract_id", explode("kept_contracts")
    )
    kept_contract_items = kept_contracts.join(
        market_search.candidates, [*market_keys, "contract_id"]
    )
    new_purchases = (
        spread(incomplete_sets, *by)
        .join(shortlist, market_keys)
        .where(~array_contains("kept_contracts", contract_id))
    )
    is_required = array_contains("kept_items", col("item_id"))
    return Search.over(
        kept_contract_items.unionByName(new_purchases).withColumn(
            "required", is_required
        ),
        by,
        market_search.sizes,
    )
