"""Greedily allocate sets in report order so that no contract is used twice.

Each selection depends on the previous ones, but one distributed pass per selection would be slow, and a single task
over all of a pool's sets would not scale. Instead, each pass fetches a bounded number of the cheapest sets per search
and selects from them for as long as the result provably matches selecting from all sets. The next pass excludes the
newly allocated contracts and uses a larger batch, up to a limit on the number of sets that one task scans.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    arrays_overlap,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from setsearch.functions.slots import member_array
from setsearch.operators.pricing import explode_set_contracts
from setsearch.operators.ranking import first_per_group, top_per
from setsearch.operators.search import Search
from setsearch.runtime import carry_over, materialize

SETS_PER_PASS = 4_000
TURNS_PER_PASS = 16
MAX_SCAN_SETS = 256_000


def select_disjoint_sets(search: Search, depth: int = SETS_PER_PASS) -> DataFrame:
    """Within each search, repeatedly select the first set that shares no contract with those already selected."""
    selections = []
    while True:
        selected_df, halted_df = _pick(
            search.cheapest(depth).withColumn("turn", lit(1)),
            search.by,
            depth,
            once=False,
        )
        selections.append(selected_df)
        if halted_df.isEmpty():
            return reduce(DataFrame.unionByName, selections)
        pending_df = search.candidates.join(halted_df, search.by, "left_semi")
        search = search.among(
            _exclude_allocated_contracts(pending_df, selected_df, search.by)
        )
        depth = min(2 * depth, MAX_SCAN_SETS)


def allocate_in_order(
    search: Search,
    queue_cols: Sequence[str],
    order: Sequence[str],
    depth: int = SETS_PER_PASS,
    turns: int = TURNS_PER_PASS,
) -> DataFrame:
    """Process the searches of each queue in ``order``, allocating to each its first set that is still fully available.

    ``queue_cols`` and ``order`` name columns of the search. Returns one row per search that has at least one set, with
    null set columns if none of its sets is available. Allocated contracts are never released, so all searches with no
    remaining set are dequeued together after each pass. The number of passes is therefore bounded by the available
    contracts, regardless of queue length.
    """
    search_cols = list(dict.fromkeys([*search.by, *search.terms]))
    cheapest_df = materialize(search.cheapest(1).drop("set_rank"))
    processed_df = selected_df = materialize(
        first_per_group(cheapest_df, queue_cols, order)
    )
    pending_df = search.candidates.join(cheapest_df, search.by, "left_semi").join(
        processed_df, search.by, "left_anti"
    )
    search = search.among(
        _exclude_allocated_contracts(pending_df, selected_df, queue_cols)
    )
    selections = [selected_df]
    while not search.candidates.isEmpty():
        batch_df = materialize(
            top_per(
                search.candidates.select(*search_cols).distinct(),
                queue_cols,
                order,
                turns,
                "turn",
            )
        )
        batch_candidates_df = materialize(search.candidates.join(batch_df, search_cols))
        selected_df, halted_df = _pick(
            search.among(batch_candidates_df, "turn").cheapest(depth),
            queue_cols,
            depth,
            once=True,
        )
        selections.append(selected_df)
        is_processed = col("halted_at").isNull() | (col("turn") < col("halted_at"))
        processed_df = batch_df.join(halted_df, list(queue_cols), "left").where(
            is_processed
        )
        search = search.among(
            _exclude_allocated_contracts(
                search.candidates.join(processed_df, search.by, "left_anti"),
                selected_df,
                queue_cols,
            )
        )
        if not search.candidates.isEmpty():
            search = search.among(
                carry_over(
                    search.candidates.join(
                        search.lowest_prices(), search.by, "left_semi"
                    )
                )
            )
        turns = max(turns, min(2 * turns, MAX_SCAN_SETS // depth))
    return cheapest_df.select(*search_cols).join(
        reduce(DataFrame.unionByName, selections), search_cols, "left"
    )


def _exclude_allocated_contracts(
    candidates: DataFrame, selected_df: DataFrame, group: Sequence[str]
) -> DataFrame:
    return carry_over(
        candidates.join(
            explode_set_contracts(selected_df), [*group, "contract_id"], "left_anti"
        )
    )


def _pick(
    ranked: DataFrame, group: Sequence[str], depth: int, once: bool
) -> tuple[DataFrame, DataFrame]:
    """Scan each group's sets by ``turn`` and rank, selecting the available ones (at most one per turn if ``once``).

    The scan halts if a turn is still incomplete at rank ``depth``, because it may have sets that were not fetched.
    Returns the selected sets and the halted groups, with the turn at which each stopped in ``halted_at``.
    """
    ranked = materialize(ranked)
    entry = struct(
        "turn", "set_rank", member_array(ranked, "contract").alias("contracts")
    )
    grouped_df = ranked.groupBy(*group).agg(
        sort_array(collect_list(entry)).alias("entries")
    )

    def build_state(
        selections: Column, used_contracts: Column, halted_at: Column
    ) -> Column:
        return struct(
            selections.alias("picks"),
            used_contracts.alias("taken"),
            halted_at.alias("halted_at"),
        )

    def update_state(acc: Column, entry: Column) -> Column:
        is_turn_done = lit(once) & array_contains(acc["picks"]["turn"], entry["turn"])
        has_conflict = arrays_overlap(entry["contracts"], acc["taken"])
        exhausted_turn = when(entry["set_rank"] == depth, entry["turn"])
        skip_state = build_state(acc["picks"], acc["taken"], exhausted_turn)
        select_state = build_state(
            array_append(acc["picks"], entry),
            concat(acc["taken"], entry["contracts"]),
            when(lit(not once), exhausted_turn),
        )
        return (
            when(acc["halted_at"].isNotNull() | is_turn_done, acc)
            .when(has_conflict, skip_state)
            .otherwise(select_state)
        )

    initial_state = build_state(
        F.slice("entries", 1, 0), array().cast("array<string>"), lit(None).cast("int")
    )
    state_df = materialize(
        grouped_df.select(
            *group, aggregate("entries", initial_state, update_state).alias("walk")
        )
    )
    selected_keys_df = state_df.select(*group, inline("walk.picks"))
    selected_df = ranked.join(
        selected_keys_df, [*group, "turn", "set_rank"], "left_semi"
    ).drop("turn", "set_rank")
    return materialize(selected_df), state_df.select(*group, "walk.halted_at").dropna()
