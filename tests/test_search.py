"""Compare the search engine with brute force, using tile, pass and batch sizes small enough to split every search."""

import itertools
import math
import random
from dataclasses import replace
from operator import itemgetter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from setsearch.functions.slots import with_display_columns
from setsearch.operators import allocation
from setsearch.operators.allocation import select_disjoint_sets, allocate_in_order
from setsearch.operators.baskets import find_cheapest_baskets
from setsearch.operators.combinations import (
    generate_combinations,
    generate_partial_sets,
)
from setsearch.operators.frontier import pareto_frontier
from setsearch.operators.pricing import price_sets, explode_set_contracts
from setsearch.operators.repairs import build_repair_search
from setsearch.operators.sampling import sample_set_scores
from setsearch.operators.search import Search
from setsearch.operators.shortlist import (
    prune_for_approx_cheapest,
    prune_dominated_bundle_items,
)
from setsearch.operators.swaps import build_swap_paths
from setsearch.operators.tiling import SearchShape, build_tiles
from setsearch.runtime import materialize
from tests.exhaustive import (
    enumerate_sets,
    min_union_cost,
    column_to_array,
    greedy_swaps,
    group_by,
    lowest_price,
    score_items,
    compute_scores,
)
from tests.made_up import generate_item_stats
from tests.support import make_df, collect_sorted_tuples

BASE_SCORE = 1886.0


def candidates(
    name: int,
    count: int,
    set_size: int,
    min_score: float = 0.0,
    seed: int | None = None,
    **extra_fields,
) -> list[dict]:
    """Generate candidate items for one search, with many shared contracts and tied prices."""
    rng = random.Random(name if seed is None else seed)
    search_fields = {
        "name": name,
        "set_size": set_size,
        "base_score": BASE_SCORE,
        "min_score": min_score,
        **extra_fields,
    }
    contracts = [rng.randrange(2 * count) for _ in range(count)]
    return [
        search_fields
        | generate_item_stats(rng)
        | {
            "row_id": row_id,
            "item_id": f"i{row_id}",
            "contract_id": f"c{contract}",
            "contract_price": contract * 7 % 40,
        }
        for row_id, contract in enumerate(contracts)
    ]


def build_search(spark, rows: list[dict], extra_cols=(), **overrides) -> Search:
    shuffled = random.Random(0).sample(rows, len(rows))
    return replace(
        Search.over(
            make_df(spark, shuffled),
            ["name"],
            sorted({row["set_size"] for row in rows}),
            extra_cols,
        ),
        **overrides,
    )


def compute_expected_sets(rows: list[dict]) -> dict:
    searches = group_by(rows, itemgetter("name"))
    return {
        name: enumerate_sets(
            BASE_SCORE, items, items[0]["set_size"], items[0]["min_score"]
        )
        for name, items in searches.items()
    }


def assert_same_sets(sets_df, expected: dict) -> None:
    expected_rows = sorted(
        (name, item_set.members, item_set.price, item_set.score)
        for name, group in expected.items()
        for item_set in group
    )
    actual_rows = collect_sorted_tuples(
        with_display_columns(sets_df), "name", "members", "total_price", "score"
    )
    assert [row[:3] for row in actual_rows] == [row[:3] for row in expected_rows]
    assert [row[3] for row in actual_rows] == pytest.approx(
        [row[3] for row in expected_rows], abs=2e-6
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    shapes=st.lists(
        st.tuples(
            st.integers(1, 13),
            st.integers(1, 6),
            st.sampled_from([0.0, 3000.0, 3450.0]),
        ),
        min_size=8,
        max_size=12,
    ),
    tile_sets=st.sampled_from([30, 200, 400_000]),
)
def test_each_set_is_generated_once_for_any_tile_size(spark, shapes, tile_sets):
    rows = [
        row
        for name, shape in enumerate([(12, 6, 3500.0), (9, 1, 0.0), *shapes])
        for row in candidates(name, *shape)
    ]
    assert_same_sets(
        build_search(spark, rows, tile_sets=tile_sets).sets(),
        compute_expected_sets(rows),
    )


def test_large_search_is_split_into_small_tiles_balanced_across_partitions(spark):
    tiles = build_tiles(
        make_df(spark, candidates(1, 600, 3)),
        ["name"],
        ["name", "set_size"],
        [3],
        lit(True),
        5_000,
    )
    assert tiles.agg(F.max(F.size("_items"))).first()[0] < 150
    partition_sizes = [
        count
        for _, count in tiles.select(spark_partition_id().alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    assert len(partition_sizes) >= 8 and max(partition_sizes) < 1.5 * min(
        partition_sizes
    )


def test_sets_contain_all_required_items(spark):
    rows = [
        row | {"required": row["row_id"] % 2 == 1 and row["row_id"] < 2 * name}
        for name in range(6)
        for row in candidates(name, 12, 4)
    ]
    expected = {
        name: [
            item_set
            for item_set in group
            if set(range(1, 2 * name, 2)) <= set(item_set.row_ids)
        ]
        for name, group in compute_expected_sets(rows).items()
    }
    assert [len(group) for group in expected.values()] == [495, 165, 45, 9, 1, 0]
    search = build_search(spark, rows, tile_sets=10, pilot_above=-1)
    assert_same_sets(search.sets(), expected)
    assert_same_sets(
        search.cheapest(1), {name: group[:1] for name, group in expected.items()}
    )


def test_sets_contain_at_least_one_focus_item(spark):
    rows = [
        row | {"focus": row["row_id"] >= 12 - 3 * name}
        for name in range(5)
        for row in candidates(name, 12, 3 + name % 2)
    ]
    expected = {
        name: [item_set for item_set in group if item_set.row_ids[-1] >= 12 - 3 * name]
        for name, group in compute_expected_sets(rows).items()
    }
    assert_same_sets(build_search(spark, rows, tile_sets=20).sets(), expected)


@pytest.mark.parametrize("n", [1, 40, 210])
def test_pilot_search_and_shortlist_prune_without_changing_results(spark, n):
    rows = [
        *candidates(1, 34, 4, 3400.0),
        *candidates(2, 50, 3, 3250.0),
        *candidates(3, 30, 4, 9000.0),
        *candidates(4, 5, 4),
    ]
    search = build_search(
        spark, rows, by=["name", "set_size"], pilot_above=0, shortlist_above=-100
    )
    all_sets = compute_expected_sets(rows)
    assert_same_sets(
        search.cheapest(n), {name: group[:n] for name, group in all_sets.items()}
    )
    top_by_score = {
        name: sorted(group, key=lambda item_set: -item_set.score)[:n]
        for name, group in all_sets.items()
    }
    assert_same_sets(search.strongest(n), top_by_score)
    assert (
        search.for_cheapest(n).sets().where("name = 1").count() < len(all_sets[1]) / 10
    )


def test_shortlisted_repairs_match_cheapest_in_full_market(spark):
    market_rows = [
        row | {"contract_price": 2 ** (row["contract_price"] // 2)}
        for row in candidates(1, 44, 4)
    ]
    sets_by_size = {
        size: enumerate_sets(BASE_SCORE, market_rows, size, 0.0) for size in (3, 4)
    }
    rng = random.Random(0)
    broken_sets = []
    expected = {}
    for name in range(40):
        size = rng.choice([3, 4])
        saved_set = rng.choice(sets_by_size[size])
        retained_ids, min_score = set(
            rng.sample(saved_set.row_ids, 2)
        ), saved_set.score + rng.choice([0.5, 40.5, 80.5])
        contracts = sorted(
            {market_rows[row_id]["contract_id"] for row_id in retained_ids}
        )
        search_fields = {
            "name": name,
            "market": 1,
            "set_size": size,
            "base_score": BASE_SCORE,
            "min_score": min_score,
        }
        broken_sets.append(
            search_fields
            | {
                "kept_items": [f"i{row_id}" for row_id in retained_ids],
                "kept_contracts": contracts,
            }
        )
        expected[name] = [
            item_set
            for item_set in sets_by_size[size]
            if item_set.score >= min_score and retained_ids <= {*item_set.row_ids}
        ][:1]
    offers = (
        make_df(spark, market_rows)
        .drop("set_size", "base_score", "min_score")
        .withColumnRenamed("name", "market")
    )
    search = build_repair_search(
        make_df(spark, broken_sets),
        ["name"],
        Search(offers, ["market"], [3, 4], shortlist_above=0),
    )
    assert search.candidates.count() < len(broken_sets) * len(market_rows)
    assert_same_sets(search.cheapest(1), expected)


def test_pareto_frontier_returns_non_dominated_sets(spark):
    rows = [
        row | {"contract_price": 3 ** (row["contract_price"] // 4)}
        for row in candidates(1, 30, 4) + candidates(2, 30, 3)
    ]
    expected = {name: [] for name in (1, 2)}
    for name, group in compute_expected_sets(rows).items():
        for item_set in sorted(
            group, key=lambda item_set: (item_set.price, -item_set.score)
        ):
            if not expected[name] or item_set.score > expected[name][-1].score:
                expected[name].append(item_set)
    assert_same_sets(
        pareto_frontier(
            build_search(
                spark, rows, by=["name", "set_size"], tile_sets=2_000, shortlist_above=0
            )
        ),
        expected,
    )


def test_selects_disjoint_sets_across_multiple_passes(spark):
    rows = [
        *candidates(1, 16, 3, 3150.0),
        *candidates(2, 14, 4, 3300.0),
        *candidates(3, 5, 3),
    ]
    expected = {name: [] for name in (1, 2, 3)}
    for name, group in compute_expected_sets(rows).items():
        for item_set in group:
            if all(
                item_set.contracts.isdisjoint(selected.contracts)
                for selected in expected[name]
            ):
                expected[name].append(item_set)
    assert_same_sets(
        select_disjoint_sets(build_search(spark, rows), depth=10), expected
    )


def test_allocates_in_queue_order_across_multiple_passes(spark):
    min_scores = [3200.0, 9000.0, 3200.0, 3330.0, 0.0, 3200.0, 0.0]
    rows = [
        row
        for name, min_score in enumerate(min_scores)
        for row in candidates(name, 16, 3, min_score, seed=5, pool="p")
    ]
    expected, allocated_contracts = {}, set()
    for name, group in compute_expected_sets(rows).items():
        expected[name] = [
            item_set
            for item_set in group
            if allocated_contracts.isdisjoint(item_set.contracts)
        ][:1]
        allocated_contracts.update(*[item_set.contracts for item_set in expected[name]])
    assert_same_sets(
        allocate_in_order(
            build_search(spark, rows, ["pool"]), ["pool"], ["name"], depth=6, turns=3
        ).dropna(),
        expected,
    )


def test_finds_cheapest_baskets_when_most_contracts_are_shared(spark):
    rows = [
        row
        for name in range(12)
        for row in candidates(name, 9, 3, 3150.0, shop=name % 5)
    ]
    costs = {row["contract_id"]: row["contract_price"] for row in rows}
    sets = compute_expected_sets(rows)
    expected = []
    for shop in range(5):
        choices = [
            [item_set.contracts for item_set in group]
            for name, group in sets.items()
            if name % 5 == shop and group
        ]
        separate_price = sum(min_union_cost([options], costs) for options in choices)
        expected.append(
            (shop, len(choices), min_union_cost(choices, costs), separate_price)
        )
    baskets = find_cheapest_baskets(
        Search.over(make_df(spark, rows), ["shop", "name"], [3]), ["shop"]
    )
    assert (
        collect_sorted_tuples(
            baskets, "shop", "part_count", "basket_price", "separate_price"
        )
        == expected
    )
    assert any(
        basket_price < separate_price for _, _, basket_price, separate_price in expected
    )


def test_approximate_shortlist_prunes_candidates_within_price_tolerance(spark):
    rows = []
    for name, count, size, min_score in (
        (1, 220, 3, 3330.0),
        (2, 220, 3, 3350.0),
        (3, 70, 4, 3480.0),
    ):
        for row in candidates(name, count, size, min_score, market_id=1):
            price = int(
                1e6
                * math.exp(25 * (row["damage"] / row["rof"] - 1.2))
                * (40 + row["contract_price"])
            )
            in_big_bundle = name == 2 and row["row_id"] % 3 == 0
            contract = (
                {"contract_id": "big", "contract_price": 10**9}
                if in_big_bundle
                else {"contract_id": row["item_id"], "contract_price": price}
            )
            if 1 < row["damage"] < 1.2:
                rows.append(row | contract)
    search = build_search(spark, rows)
    shortlist = search.among(
        materialize(prune_for_approx_cheapest(search.candidates, ["name"], 4))
    )
    assert shortlist.candidates.count() < len(rows) * 0.9
    approx_prices = dict(collect_sorted_tuples(shortlist.lowest_prices()))
    for name, items in group_by(rows, itemgetter("name")).items():
        assert (
            1
            <= approx_prices[name]
            / lowest_price(
                BASE_SCORE, items, items[0]["set_size"], items[0]["min_score"]
            )
            <= 1.033
        )


def test_samples_are_uniform_and_deterministic(spark):
    distinct_rows = [
        row | {"damage": 1.1 + 0.0003 * 2 ** row["row_id"], "rof": 0.88}
        for row in candidates(1, 14, 4)
    ]
    rows = distinct_rows + candidates(2, 6, 3)
    search = build_search(spark, rows)
    all_sets = compute_expected_sets(rows)
    sample = collect_sorted_tuples(sample_set_scores(search, draws=1_000))
    assert sample == collect_sorted_tuples(
        sample_set_scores(search.among(search.candidates.repartition(3)), draws=1_000)
    )
    sampled_scores, exhaustive_scores = (
        [score for name, score in sample if name == search_name]
        for search_name in (1, 2)
    )
    assert exhaustive_scores == pytest.approx(
        sorted(item_set.score for item_set in all_sets[2])
    )
    population_scores = sorted(item_set.score for item_set in all_sets[1])
    assert len(sampled_scores) == 1_000
    assert all(
        population_scores[i - 60] <= sampled_scores[i] <= population_scores[i + 60]
        for i in range(100, 1_000, 100)
    )


def test_swap_paths_match_greedy_reference_across_offer_batches(spark):
    owner_key = {"owner_id": 1, "market_id": 1, "category": "HeatSink"}
    market_rows = [
        row | {"market_id": 1, "category": "HeatSink"} for row in candidates(7, 14, 4)
    ]
    members = [
        {"item_id": f"own{slot}", "damage": 1.11, "rof": 0.89} for slot in range(4)
    ]
    initial_sets = make_df(
        spark,
        [
            owner_key
            | {
                "base_score": BASE_SCORE,
                "score": score_items(BASE_SCORE, members),
                "members": members,
            }
        ],
    )
    owned_items = make_df(spark, [owner_key | {"item_id": "i3"}])
    paths = build_swap_paths(
        initial_sets,
        owned_items,
        make_df(spark, market_rows),
        gain=10.0,
        shelf_offers=4,
    )
    expected = [
        (step, *swap[:3])
        for step, swap in enumerate(
            greedy_swaps(BASE_SCORE, members, market_rows, ["i3"]), 1
        )
    ]
    assert len(expected) > 2
    assert (
        collect_sorted_tuples(paths, "step", "item_out", "item_in", "step_price")
        == expected
    )


def test_swap_paths_expand_shortlist_when_exhausted(spark):
    market_key = {"market_id": 1, "category": "HeatSink"}
    rng = random.Random(0)
    market_rows = [
        row | market_key for row in candidates(3, 150, 4) if 1 < row["damage"] < 1.2
    ]
    item_ids_by_price = [
        row["item_id"] for row in sorted(market_rows, key=itemgetter("contract_price"))
    ]
    initial_sets, owned_items, expected = [], [], []
    for owner_id in range(20):
        owner_key, excluded_ids = (
            market_key | {"owner_id": owner_id},
            item_ids_by_price[: rng.choice([0, 0, 0, 3, 60])],
        )
        members = [
            {"item_id": f"own{slot}", "damage": rng.uniform(1.1, 1.155), "rof": 0.87}
            for slot in range(4)
        ]
        initial_sets.append(
            owner_key
            | {
                "base_score": BASE_SCORE,
                "score": score_items(BASE_SCORE, members),
                "members": members,
            }
        )
        owned_items += [owner_key | {"item_id": item_id} for item_id in excluded_ids]
        swaps = greedy_swaps(BASE_SCORE, members, market_rows, excluded_ids)
        expected += [(owner_id, step, *swap[:3]) for step, swap in enumerate(swaps, 1)]
    paths = build_swap_paths(
        *[make_df(spark, rows) for rows in (initial_sets, owned_items, market_rows)],
        10.0,
        shelf_offers=115,
        depth=4,
    )
    assert (
        collect_sorted_tuples(
            paths, "owner_id", "step", "item_out", "item_in", "step_price"
        )
        == expected
    )


def test_stored_sets_can_be_repriced(spark):
    contracts = dict(
        zip(
            itertools.count(),
            [("a", "a", "b"), ("b", "gone", None), ("gone", "gone", None)],
        )
    )
    sets = make_df(
        spark,
        [
            {"pool": 1, "name": name, "contract_1": a, "contract_2": b, "contract_3": c}
            for name, (a, b, c) in contracts.items()
        ],
    )
    rows = [(2, "a", 999), (1, "a", 10), (3, "b", 5)]
    listings = make_df(
        spark,
        [
            {"pool": 1, "row_id": row_id, "contract_id": contract, "price": price}
            for row_id, contract, price in rows
        ],
    )
    assert collect_sorted_tuples(
        price_sets(sets, listings, ["pool"]), "name", "total_price"
    ) == [(0, 15), (1, 5), (2, 0)]
    assert collect_sorted_tuples(
        explode_set_contracts(sets), "name", "contract_id"
    ) == [
        (0, "a"),
        (0, "b"),
        (1, "b"),
        (1, "gone"),
        (2, "gone"),
    ]


def make_graded_items(count: int, min_score: float, **overrides) -> list[dict]:
    """Generate a large search with few tied stats and one contract per item, unless set in ``overrides``."""
    rng = random.Random(count)
    return [
        row
        | {
            "damage": rng.gauss(1.11, 0.012),
            "rof": rng.gauss(0.89, 0.01),
            "contract_id": row["item_id"],
            **overrides,
        }
        for row in candidates(1, count, 4, min_score)
    ]


def filter_rarely_dominated(rows: list[dict]) -> list[dict]:
    """Return the rows dominated on damage and rof by fewer than four others, ordered by row ID."""
    skyband = []
    for row in sorted(rows, key=itemgetter("damage"), reverse=True):
        if sum(other["rof"] < row["rof"] for other in skyband) < 4:
            skyband.append(row)
    return sorted(skyband, key=itemgetter("row_id"))


def test_large_infeasible_search_returns_no_sets(spark):
    assert build_search(spark, make_graded_items(12_000, 4_500.0)).sets().count() == 0


def find_sets_reaching_score(rows: list[dict], min_score: float) -> list[tuple]:
    """Return the sets scoring at least ``min_score``. Three rarely dominated items suffice to bound an item's score."""
    triples = list(itertools.combinations(filter_rarely_dominated(rows), 3))
    damages, rofs = (
        np.array([column_to_array(triple, name) for triple in triples])
        for name in ("damage", "rof")
    )
    viable_rows, rof_cutoff = [], math.inf
    for row in sorted(rows, key=itemgetter("damage"), reverse=True):
        if row["rof"] < rof_cutoff:
            max_score = compute_scores(
                BASE_SCORE,
                np.insert(damages, 0, row["damage"], 1),
                np.insert(rofs, 0, row["rof"], 1),
            ).max()
            viable_rows, rof_cutoff = (
                ([*viable_rows, row], rof_cutoff)
                if max_score >= min_score
                else (viable_rows, row["rof"])
            )
    return sorted(
        item_set.row_ids
        for item_set in enumerate_sets(
            BASE_SCORE, sorted(viable_rows, key=itemgetter("row_id")), 4, min_score
        )
    )


@pytest.mark.parametrize("count, least", [(2_000, 3_515.0), (200_000, 3_666.0)])
def test_large_pool_with_selective_min_score_returns_exact_sets(spark, count, least):
    rows = make_graded_items(count, least)
    actual = collect_sorted_tuples(
        build_search(spark, rows).sets(), "row_1", "row_2", "row_3", "row_4"
    )
    assert actual == find_sets_reaching_score(rows, least) != []


def test_each_set_is_generated_once_with_mixed_tree_heights(spark):
    shapes = [
        (70, 3, 3300.0),
        (40, 4, 3560.0),
        (6, 4, 0.0),
        (90, 2, 0.0),
        (45, 4, 3450.0),
    ]
    rows = [
        row
        | {
            "required": name == 4 and row["row_id"] in (3, 30),
            "focus": name != 0 or row["row_id"] % 9 == 0,
        }
        for name, shape in enumerate(shapes)
        for row in candidates(name, *shape)
    ]
    expected = compute_expected_sets(rows)
    expected[0] = [
        item_set
        for item_set in expected[0]
        if any(row_id % 9 == 0 for row_id in item_set.row_ids)
    ]
    expected[4] = [
        item_set for item_set in expected[4] if {3, 30} <= {*item_set.row_ids}
    ]
    assert all(expected.values())
    assert_same_sets(build_search(spark, rows, tile_sets=8).sets(), expected)


@pytest.mark.parametrize("tile_sets", [16, 400_000])
def test_price_limit_prunes_partial_sets_correctly_with_negative_prices(
    spark, tile_sets
):
    prices = [-90, -40, 0, *range(5, 190, 5)]
    rows = [
        row | {"price": price}
        for row, price in zip(candidates(1, len(prices), 4), prices)
    ]
    items = make_df(spark, rows).drop("contract_id", "contract_price")
    within_budget = col("total_price") <= 30
    sets = generate_combinations(
        items, ["name"], [4], viable=within_budget, tile_sets=tile_sets
    )
    expected = [
        (*combo, sum(combo))
        for combo in itertools.combinations(prices, 4)
        if sum(combo) <= 30
    ]
    assert (
        collect_sorted_tuples(
            sets.selectExpr(
                *[f"member_{slot}.price AS p{slot}" for slot in "1234"], "total_price"
            )
        )
        == expected
    )
    assert (-90, -40, 0, 160, 30) in expected
    if tile_sets > math.comb(len(prices), 4):
        tiles = build_tiles(items, ["name"], ["name", "set_size"], [4], within_budget)
        assert (
            generate_partial_sets(
                tiles, SearchShape.of(items, [4]), within_budget, filled=3
            ).count()
            < math.comb(len(prices), 3) / 4
        )


def test_dominated_items_in_large_bundle_are_pruned_before_enumeration(spark):
    bundle = make_graded_items(210, 0.0, contract_id="all", contract_price=100)
    best_set = max(
        enumerate_sets(BASE_SCORE, filter_rarely_dominated(bundle), 4),
        key=lambda item_set: item_set.score,
    )
    tied_items = [row | {"name": 2, "damage": 1.1, "rof": 0.9} for row in bundle]
    search = build_search(spark, bundle + tied_items, by=["name", "set_size"])
    assert prune_dominated_bundle_items(search.candidates, search.by, 4).count() < 30
    assert_same_sets(
        pareto_frontier(search),
        {1: [best_set], 2: enumerate_sets(BASE_SCORE, tied_items[:4], 4)},
    )


def test_shortlist_keeps_lowest_scoring_qualifying_set_of_large_bundle(spark):
    rows = [
        row | ({"contract_id": "big", "contract_price": 3} if row["row_id"] % 2 else {})
        for row in candidates(1, 36, 4, 3400.0)
    ]
    search = build_search(spark, rows, pilot_above=0, shortlist_above=-100)
    assert_same_sets(search.cheapest(3), {1: compute_expected_sets(rows)[1][:3]})


def test_long_queue_is_allocated_in_single_pass(spark, monkeypatch):
    rows = [
        row
        for name in range(400)
        for row in candidates(name, 14, 3, 3200.0, seed=5, pool="p")
    ]
    passes, original_pick = [], allocation._pick
    monkeypatch.setattr(
        allocation,
        "_pick",
        lambda *args, **kwargs: passes.append(1) or original_pick(*args, **kwargs),
    )
    allocations = allocate_in_order(
        build_search(spark, rows, ["pool"]), ["pool"], ["name"]
    )
    assert (
        allocations.count() == 400
        and 1 < allocations.dropna().count() < 5
        and len(passes) == 1
    )
