"""Plain-Python brute-force checks for queries that SQL cannot express: greedy, approximate and ML-based ones.

Each ``check_<query>`` takes the query's output rows and the input tables, and asserts the query's guarantees.
"""

from __future__ import annotations

import itertools
import json
import math
from collections import defaultdict
from datetime import timedelta
from functools import cached_property
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import run_sql

ITEM_KEY = itemgetter("item_id")
POOL_KEY = itemgetter("market_id", "category", "taken_at")
MARKET_KEY = itemgetter("market_id", "category")
WEIGHTS = np.exp(-((np.arange(8) / 2.67) ** 2))
ADDITIVE_WEIGHTS = (1.0, 0.869, 0.571, 0.283)


class ScoredSet(NamedTuple):
    """An item set with its price and score. Fields are ordered so that instances sort in report order."""

    price: int
    score: float
    row_ids: tuple
    members: str
    contracts: frozenset


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def first_per_group(rows, key, order=itemgetter("row_id")) -> list:
    return [group[0] for group in group_by(sorted(rows, key=order), key).values()]


def is_sound(row, statistics=("damage", "rof", "cpu", "dps")) -> bool:
    all_finite = all(
        row[name] is not None and math.isfinite(row[name]) for name in statistics
    )
    return all_finite and row["damage"] > 0 and row["rof"] > 0


def fits(offer, limits) -> bool:
    meets_min_dps = limits["min_dps"] is None or offer["dps"] >= limits["min_dps"]
    return meets_min_dps and (
        limits["max_price"] is None or offer["price"] <= limits["max_price"]
    )


def compute_scores(base: float, damages, rofs) -> np.ndarray:
    """Return one set score per row of the ``damages`` and ``rofs`` matrices."""
    damages = -np.sort(-np.asarray(damages))
    rofs = np.sort(np.asarray(rofs))
    size = damages.shape[-1]
    gain = np.prod(1 + (damages - 1) * WEIGHTS[:size], axis=-1) / np.prod(
        1 - (1 - rofs) * WEIGHTS[1 : size + 1], axis=-1
    )
    return np.round(base * gain, 6)


def score_items(base: float, items) -> float:
    return float(
        compute_scores(
            base, [item["damage"] for item in items], [item["rof"] for item in items]
        )
    )


def column_to_array(rows, name: str) -> np.ndarray:
    return np.array([row[name] for row in rows], dtype=float)


def score_all_combinations(
    base: float, items, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return every combination of ``size`` items, as indices into ``items``, along with its score."""
    indices = np.fromiter(
        itertools.combinations(range(len(items)), size), dtype=(np.int16, size)
    ).reshape(-1, size)
    return indices, compute_scores(
        base,
        column_to_array(items, "damage")[indices],
        column_to_array(items, "rof")[indices],
    )


def enumerate_sets(
    base: float, items, size: int, min_score: float = 0.0
) -> list[ScoredSet]:
    """Return every set that scores at least ``min_score``, in report order."""
    indices, set_scores = score_all_combinations(base, items, size)
    scored_sets = []
    for combination, score in zip(
        indices[set_scores >= min_score], set_scores[set_scores >= min_score]
    ):
        members = [items[index] for index in combination]
        prices = {member["contract_id"]: member["contract_price"] for member in members}
        row_ids, item_ids = zip(
            *[(member["row_id"], member["item_id"]) for member in members]
        )
        scored_sets.append(
            ScoredSet(
                sum(prices.values()),
                float(score),
                row_ids,
                ",".join(item_ids),
                frozenset(prices),
            )
        )
    return sorted(scored_sets)


def dominates(one, other) -> bool:
    margins = (
        one["damage"] - other["damage"],
        other["rof"] - one["rof"],
        other["price"] - one["price"],
    )
    return min(margins) >= 0 and max(margins) > 0


def compute_pareto_layers(rows) -> dict[int, int]:
    """Map each ``row_id`` to its Pareto layer, where layer 1 holds the non-dominated rows."""
    layers, remaining = {}, list(rows)
    for layer in itertools.count(1):
        layers |= {
            row["row_id"]: layer
            for row in remaining
            if not any(dominates(other, row) for other in remaining)
        }
        remaining = [row for row in remaining if row["row_id"] not in layers]
        if not remaining:
            return layers


def distance(one, other) -> float:
    return math.hypot(
        100 * (one["damage"] - other["damage"]),
        100 * (one["rof"] - other["rof"]),
        (one["cpu"] - other["cpu"]) / 5,
    )


def greedy_swaps(base: float, members, offers, barred):
    """Yield (removed item ID, added item ID, price, score) for each step of a greedy upgrade path."""
    barred, paid_contracts = set(barred), set()
    while True:
        swaps = [
            (
                0 if new["contract_id"] in paid_contracts else new["contract_price"],
                -score,
                new["row_id"],
                old["item_id"],
                new,
            )
            for new in offers
            if new["item_id"] not in barred
            for old in members
            if (
                score := score_items(
                    base, [new if member is old else member for member in members]
                )
            )
            >= score_items(base, members) + 10
        ]
        if not swaps:
            return
        price, negated_score, _, item_out, new = min(swaps, key=lambda swap: swap[:4])
        members = [
            new if member["item_id"] == item_out else member for member in members
        ]
        barred.add(new["item_id"])
        paid_contracts.add(new["contract_id"])
        yield item_out, new["item_id"], price, -negated_score


def assert_rows(rows: list[dict], expected: list[tuple], key_width: int) -> None:
    actual = {tuple(row.values())[:key_width]: tuple(row.values()) for row in rows}
    assert len(rows) == len(expected)
    for row in expected:
        approx_row = tuple(
            pytest.approx(value, abs=2e-6) if isinstance(value, float) else value
            for value in row
        )
        assert actual[row[:key_width]] == approx_row, (actual[row[:key_width]], row)


def assert_quantile(
    values: np.ndarray, estimate: float, share: float, tolerance: float
) -> None:
    assert np.abs(values - estimate).min() < 2e-6
    assert np.mean(values < estimate - 2e-6) <= share + tolerance
    assert np.mean(values <= estimate + 2e-6) >= share - tolerance


class InputData:
    """Loads the Parquet input tables in a directory as lists of dicts."""

    def __init__(self, data_dir: str):
        self.folder = data_dir

    def table(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def listings(self) -> list[dict]:
        return self.table("listings")

    @cached_property
    def tiers(self) -> list[dict]:
        return self.table("tiers")

    @cached_property
    def bases(self) -> dict[str, float]:
        bases = defaultdict(lambda: 8000.0)
        for row in self.table("profile_factors"):
            bases[row["category"]] *= (
                row["factor"] if row["kind"] == "damage" else 1 / row["factor"]
            )
        return bases

    @cached_property
    def prices(self) -> dict[tuple, dict[str, int]]:
        return {
            pool: {
                row["contract_id"]: row["price"]
                for row in first_per_group(rows, itemgetter("contract_id"))
            }
            for pool, rows in group_by(self.listings, POOL_KEY).items()
        }

    @cached_property
    def pools(self) -> dict[tuple, list[dict]]:
        """Valid, deduplicated offers with contract prices, by pool. Each market's pools are in chronological order."""
        return {
            pool: [
                row | {"contract_price": self.prices[pool][row["contract_id"]]}
                for row in first_per_group(
                    filter(is_sound, rows), itemgetter("item_id")
                )
            ]
            for pool, rows in sorted(group_by(self.listings, POOL_KEY).items())
        }

    @cached_property
    def timelines(self) -> dict[tuple, list[tuple]]:
        return dict(group_by(self.pools, itemgetter(0, 1)))

    @cached_property
    def current(self) -> dict[tuple, list[dict]]:
        return {
            market: self.pools[pools[-1]] for market, pools in self.timelines.items()
        }

    @property
    def offers(self) -> list[dict]:
        return [offer for pool in self.pools.values() for offer in pool]

    def tiers_of(self, category: str) -> list[dict]:
        return [tier for tier in self.tiers if tier["category"] == category]

    def tier_sets(self, offers: list[dict], tier: dict) -> list[ScoredSet]:
        eligible_offers = [offer for offer in offers if fits(offer, tier)]
        return enumerate_sets(
            self.bases[tier["category"]],
            eligible_offers,
            tier["set_size"],
            tier["target_score"],
        )

    def across_markets(self, tier: dict, least_price: int = 0) -> list[dict]:
        offers = [
            offer
            for (_, category), pool in self.current.items()
            if category == tier["category"]
            for offer in pool
        ]
        eligible_offers = [
            offer
            for offer in offers
            if fits(offer, tier) and offer["contract_price"] >= least_price
        ]
        return first_per_group(eligible_offers, itemgetter("item_id"))


def check_disjoint_set_allocation(rows, data: InputData) -> None:
    expected = []
    for (market, category), offers in data.current.items():
        for tier in data.tiers_of(category):
            allocated_contracts, prices = set(), []
            for candidate in data.tier_sets(offers, tier):
                if allocated_contracts.isdisjoint(candidate.contracts):
                    allocated_contracts |= candidate.contracts
                    prices.append(candidate.price)
                    key = market, tier["tier_name"], len(prices)
                    expected.append(
                        (
                            *key,
                            candidate.members,
                            candidate.score,
                            candidate.price,
                            sum(prices),
                        )
                    )
    assert_rows(rows, expected, key_width=3)


def check_request_allocation(rows, data: InputData) -> None:
    requests = [
        request
        for request in data.table("search_requests")
        if request["owner_id"] is None
    ]
    expected = []
    allocated_contracts = defaultdict(set)
    for request in first_per_group(
        requests, itemgetter("request_id"), itemgetter("requested_at", "request_id")
    ):
        prior_pools = [
            pool
            for pool in data.timelines.get(MARKET_KEY(request), [])
            if pool[2] <= request["requested_at"]
        ]
        pool = prior_pools[-1] if prior_pools else (None, None, None)
        score_floors = [
            tier["score_floor"]
            for tier in data.tiers_of(request["category"])
            if tier["set_size"] == request["set_size"]
        ]
        candidates = []
        if prior_pools and score_floors:
            candidates = data.tier_sets(
                data.pools[pool],
                request
                | {
                    "target_score": max(min(score_floors), request["target_score"] or 0)
                },
            )
        granted = next(
            (
                candidate
                for candidate in candidates
                if allocated_contracts[pool].isdisjoint(candidate.contracts)
            ),
            None,
        )
        if granted:
            allocated_contracts[pool] |= granted.contracts
            expected.append(
                (
                    request["request_id"],
                    pool[2],
                    "granted",
                    granted.members,
                    granted.score,
                    granted.price,
                )
            )
        else:
            expected.append(
                (
                    request["request_id"],
                    pool[2],
                    "sold_out" if candidates else "no_set",
                    None,
                    None,
                    None,
                )
            )
    assert_rows(rows, expected, key_width=1)


def check_upgrade_path(rows, data: InputData) -> None:
    valid_rows = [
        row
        for row in data.table("owned_items")
        if row["item_id"] and is_sound(row, ("damage", "rof", "cpu"))
    ]
    expected = []
    for key, owned_rows in group_by(
        valid_rows, itemgetter("owner_id", "market_id", "category")
    ).items():
        items, base = (
            first_per_group(owned_rows, itemgetter("item_id")),
            data.bases[key[2]],
        )
        if len(items) >= 4 and any(
            tier["set_size"] == 4 for tier in data.tiers_of(key[2])
        ):
            indices, set_scores = score_all_combinations(base, items, 4)
            best_set = [items[index] for index in indices[np.argmax(set_scores)]]
            swaps = list(
                greedy_swaps(
                    base,
                    best_set,
                    data.current.get(key[1:], []),
                    map(itemgetter("item_id"), items),
                )
            )
            for step, (item_out, item_in, price, score) in enumerate(swaps, 1):
                expected.append(
                    (
                        *key,
                        step,
                        item_out,
                        item_in,
                        price,
                        sum(swap[2] for swap in swaps[:step]),
                        score,
                    )
                )
    assert_rows(rows, expected, key_width=4)


def check_offer_value_layers(rows, data: InputData) -> None:
    layers = {
        row_id: layer
        for offers in data.pools.values()
        for row_id, layer in compute_pareto_layers(offers).items()
    }
    expected = [
        (offer["row_id"], *POOL_KEY(offer), offer["item_id"], layers[offer["row_id"]])
        for offer in data.offers
    ]
    assert_rows(rows, expected, key_width=1)


def check_rebundling_groups(rows, data: InputData) -> None:
    by_item, by_contract = (
        group_by(data.listings, itemgetter(name)) for name in ("item_id", "contract_id")
    )
    expected, unvisited = [], set(by_item)
    while unvisited:
        component = [unvisited.pop()]
        for item in component:
            neighbors = unvisited & {
                other["item_id"]
                for row in by_item[item]
                for other in by_contract[row["contract_id"]]
            }
            unvisited -= neighbors
            component += neighbors
        counts = [
            len({row[name] for item in component for row in by_item[item]})
            for name in ("contract_id", "market_id")
        ]
        expected += [
            (item, min(component), len(component), *counts) for item in component
        ]
    assert_rows(rows, expected, key_width=1)


def min_union_cost(choices: list[list[frozenset]], costs: dict[str, int]) -> int:
    """Return the minimum cost of the union of one option from each list, using branch and bound."""
    prices = np.array(list(costs.values()), dtype=float)

    def search(
        purchased: np.ndarray, remaining: list[np.ndarray], best_cost: float
    ) -> float:
        totals = [
            prices @ purchased + options @ (prices * (1 - purchased))
            for options in remaining
        ]
        if len(remaining) == 1:
            return totals[0].min(initial=best_cost)
        viable_options = [
            options[total < best_cost]
            for options, total in zip(remaining[1:], totals[1:])
        ]
        for index in np.argsort(totals[0]):
            if totals[0][index] < best_cost:
                best_cost = search(
                    np.maximum(purchased, remaining[0][index]),
                    viable_options,
                    best_cost,
                )
        return best_cost

    matrices = [
        np.array(
            [[name in choice for name in costs] for choice in options], dtype=float
        )
        for options in choices
    ]
    return int(
        search(
            np.zeros(len(costs)),
            matrices,
            sum((options @ prices).min() for options in matrices),
        )
    )


def check_cross_category_basket(rows, data: InputData) -> None:
    results = {row["market_id"]: row for row in rows}
    for market, timelines in group_by(
        data.timelines.values(), lambda pools: pools[0][0]
    ).items():
        costs, choices = {}, []
        for pool in (pools[-1] for pools in timelines):
            costs |= {
                contract: min(price, costs.get(contract, price))
                for contract, price in data.prices[pool].items()
            }
            four_item_tiers = [
                tier for tier in data.tiers_of(pool[1]) if tier["set_size"] == 4
            ]
            for tier in sorted(
                four_item_tiers, key=itemgetter("target_score", "tier_name")
            )[:1]:
                choices.append(
                    list(
                        dict.fromkeys(
                            candidate.contracts
                            for candidate in data.tier_sets(data.pools[pool], tier)
                        )
                    )
                )
        choices = sorted(filter(None, choices), key=len)
        if len(choices) >= 2:
            result = results.pop(market)
            purchased = result["contract_ids"].split(",")
            assert result["category_count"] == len(choices)
            assert result["separate_price"] == sum(
                min_union_cost([options], costs) for options in choices
            )
            assert (
                result["basket_price"]
                == sum(costs[contract] for contract in purchased)
                == min_union_cost(choices, costs)
            )
            assert all(
                any(option <= set(purchased) for option in options)
                for options in choices
            )
    assert not results


def lowest_price(base: float, items, size: int, min_score: float) -> float:
    """Return the lowest price of any set scoring at least ``min_score``. Contract IDs are scoped to their market."""
    contract_codes = {}
    contracts = np.array(
        [
            contract_codes.setdefault(
                (item["market_id"], item["contract_id"]), len(contract_codes)
            )
            for item in items
        ],
        dtype=int,
    )
    prices = np.zeros(len(contract_codes))
    prices[contracts] = column_to_array(items, "contract_price")
    indices, set_scores = score_all_combinations(base, items, size)
    set_contracts = np.sort(contracts[indices[set_scores >= min_score]])
    return (
        (prices[set_contracts] * (np.diff(set_contracts, prepend=-1) > 0))
        .sum(axis=1)
        .min(initial=math.inf)
    )


def check_cross_market_cheapest_set(rows, data: InputData) -> None:
    results = {row["tier_name"]: row for row in rows}
    for tier in data.tiers:
        items, base = (
            data.across_markets(tier, least_price=1),
            data.bases[tier["category"]],
        )
        result = results.get(tier["tier_name"])
        candidates = [
            item
            for item in items
            if not result or item["contract_price"] <= result["total_price"]
        ]
        optimal_price = lowest_price(
            base, candidates, tier["set_size"], tier["target_score"]
        )
        assert (result is None) == (optimal_price == math.inf)
        if result:
            members = [
                item
                for item in items
                if item["item_id"] in result["members"].split(",")
            ]
            prices = {
                (item["market_id"], item["contract_id"]): item["contract_price"]
                for item in members
            }
            assert (
                result["offer_count"] == len(items) and len(members) == tier["set_size"]
            )
            assert result["members"] == ",".join(item["item_id"] for item in members)
            assert result["markets"] == ",".join(
                str(item["market_id"]) for item in members
            )
            assert (
                tier["target_score"]
                <= result["score"]
                == pytest.approx(score_items(base, members), abs=2e-6)
            )
            assert (
                sum(prices.values()) == result["total_price"] <= 1.033 * optimal_price
            )


def check_approx_tier_yield(rows, data: InputData) -> None:
    results = {row["tier_name"]: row for row in rows}
    assert len(rows) == len(data.tiers)
    for tier in data.tiers:
        items = data.across_markets(tier)
        result = results[tier["tier_name"]]
        size = tier["set_size"]
        if math.comb(len(items), size) <= 3_000_000:
            _, set_scores = score_all_combinations(
                data.bases[tier["category"]], items, size
            )
        else:
            indices = np.sort(
                np.random.default_rng(0).integers(len(items), size=(3_000_000, size))
            )
            indices = indices[(np.diff(indices) > 0).all(axis=1)]
            set_scores = compute_scores(
                data.bases[tier["category"]],
                column_to_array(items, "damage")[indices],
                column_to_array(items, "rof")[indices],
            )
        assert result["offer_count"] == len(items)
        for share_col, threshold_col in (
            ("floor_share", "score_floor"),
            ("target_share", "target_score"),
        ):
            assert result[share_col] == (
                pytest.approx(np.mean(set_scores >= tier[threshold_col]), abs=0.005)
                if len(set_scores)
                else None
            )


def check_approx_set_score_quantiles(rows, data: InputData) -> None:
    results = {(*MARKET_KEY(row), row["set_size"]): row for row in rows}
    for (market, category), offers in data.current.items():
        for size in {
            tier["set_size"]
            for tier in data.tiers_of(category)
            if tier["set_size"] <= len(offers)
        }:
            result, (_, set_scores) = results.pop(
                (market, category, size)
            ), score_all_combinations(data.bases[category], offers, size)
            assert result["set_count"] == len(set_scores)
            for percentile in (50, 90, 97):
                assert_quantile(
                    set_scores, result[f"p{percentile}"], percentile / 100, 0.02
                )
    assert not results


def check_approx_price_quantiles(rows, data: InputData) -> None:
    results = {row["tier_name"]: row for row in rows}
    by_category = group_by(data.offers, itemgetter("category"))
    for tier in data.tiers:
        eligible_offers = [
            offer
            for offer in by_category[tier["category"]]
            if offer["dps"] >= tier["min_dps"] and offer["price"] > 0
        ]
        if eligible_offers:
            result = results.pop(tier["tier_name"])
            prices = column_to_array(eligible_offers, "price")
            assert (result["offer_count"], result["within_limit"]) == (
                len(prices),
                np.sum(prices <= tier["max_price"]),
            )
            for percentile in (10, 50, 90, 99):
                assert_quantile(
                    prices, result[f"p{percentile}"], percentile / 100, 0.002
                )
    assert not results


def check_approx_distinct_supply(rows, data: InputData) -> None:
    groups = defaultdict(list)
    for row in data.listings:
        week_start = row["taken_at"].date() - timedelta(row["taken_at"].weekday())
        for key in itertools.product((row["category"], None), (week_start, None)):
            groups[key].append(row)
    assert len(rows) == len(groups)
    for result in rows:
        group = groups.pop((result["category"], result["week_start"]))
        assert result["pool_count"] == len(set(map(POOL_KEY, group)))
        for entity in ("item", "contract"):
            assert result[f"{entity}_count"] == pytest.approx(
                len({row[f"{entity}_id"] for row in group}), rel=0.05, abs=3
            )


def check_approx_substitutes(rows, data: InputData) -> None:
    results = {row["row_id"]: row for row in rows}
    assert len(results) == len(rows)
    for offers in group_by(
        itertools.chain(*data.current.values()), itemgetter("category")
    ).values():
        for offer in offers:
            candidates = {
                other["row_id"]: other
                for other in offers
                if other["market_id"] != offer["market_id"]
                and other["item_id"] != offer["item_id"]
            }
            if candidates:
                result = results.pop(offer["row_id"])
                substitute = candidates[result["substitute_row_id"]]
                assert (result["item_id"], result["price_difference"]) == (
                    offer["item_id"],
                    substitute["price"] - offer["price"],
                )
                assert result["distance"] == pytest.approx(distance(offer, substitute))
                assert (
                    result["distance"]
                    <= 1.2
                    * min(distance(offer, other) for other in candidates.values())
                    + 1e-3
                )
    assert not results


def check_fair_price_model(rows, data: InputData) -> None:
    single_item_offers = [
        offer
        for offer in data.offers
        if offer["multi_item"] is False and offer["price"] > 0
    ]
    examples = first_per_group(
        single_item_offers,
        itemgetter("category", "item_id"),
        itemgetter("taken_at", "row_id"),
    )
    max_taken_at = max((row["taken_at"] for row in data.listings), default=None)
    results = {row["row_id"]: row for row in rows}
    training_count = 0
    errors = []
    baseline_errors = []
    for group in group_by(examples, itemgetter("category")).values():
        splits = group_by(
            group, lambda example: example["taken_at"] > max_taken_at - timedelta(7)
        )
        training, held_out = splits[False], splits[True]
        training_count += len(training)
        design_matrix = np.column_stack(
            [column_to_array(training, "dps"), np.ones(len(training))]
        )
        coefficients = np.linalg.lstsq(
            design_matrix, np.log(column_to_array(training, "price"))
        )[0]
        for example in held_out if training else []:
            result = results.pop(example["row_id"])
            assert (
                result["price"] == example["price"]
                and 0 < result["predicted_price"] < math.inf
            )
            errors.append(abs(math.log(result["predicted_price"] / example["price"])))
            baseline_errors.append(
                abs(
                    np.polyval(coefficients, example["dps"])
                    - math.log(example["price"])
                )
            )
    assert not results
    assert training_count < 1000 or np.mean(errors) <= np.mean(baseline_errors)


def check_sell_through_model(rows, data: InputData) -> None:
    training, held_out = defaultdict(list), []
    for pools in data.timelines.values():
        for pool, next_pool in itertools.pairwise(pools):
            days, next_item_ids = min((next_pool[2] - pool[2]).days, 7), {
                offer["item_id"] for offer in data.pools[next_pool]
            }
            for offer in data.pools[pool]:
                is_delisted = offer["item_id"] not in next_item_ids
                if next_pool == pools[-1]:
                    held_out.append((offer["row_id"], is_delisted, days))
                else:
                    training[days].append(is_delisted)
    assert sorted((row["row_id"], row["gone"]) for row in rows) == sorted(
        example[:2] for example in held_out
    )
    assert all(0 <= row["gone_probability"] <= 1 for row in rows)
    training_labels = list(itertools.chain(*training.values()))
    if min(len(training_labels), len(held_out)) >= 1000:
        base_rates = [np.mean(training[days] or training_labels) for days in range(8)]
        baseline_brier = np.mean(
            [(base_rates[days] - is_delisted) ** 2 for _, is_delisted, days in held_out]
        )
        assert (
            np.mean(
                (
                    column_to_array(rows, "gone_probability")
                    - column_to_array(rows, "gone")
                )
                ** 2
            )
            <= baseline_brier
        )


def check_item_archetypes(rows, data: InputData) -> None:
    items = first_per_group(
        data.offers, itemgetter("category", "item_id"), itemgetter("taken_at", "row_id")
    )
    get_item_fields = itemgetter("category", "item_id", "damage", "rof", "cpu")
    assert sorted(map(get_item_fields, rows)) == sorted(map(get_item_fields, items))
    for group in group_by(
        sorted(rows, key=get_item_fields), itemgetter("category")
    ).values():
        labels, features = column_to_array(group, "archetype"), np.column_stack(
            [column_to_array(group, name) for name in ("damage", "rof", "cpu")]
        )
        clusters = [
            np.flatnonzero(labels == label) for label in range(1, int(labels.max()) + 1)
        ]
        assert len(clusters) <= 6 and all(len(cluster) for cluster in clusters)
        assert (
            np.diff([features[cluster, 0].mean() for cluster in clusters]) <= 1e-12
        ).all()
        if len(group) >= 100:
            scaled = (features - features.mean(axis=0)) / np.where(
                features.std(axis=0) > 1e-12, features.std(axis=0), np.inf
            )
            nearest_centroid = np.argmin(
                [
                    ((scaled - scaled[cluster].mean(axis=0)) ** 2).sum(axis=1)
                    for cluster in clusters
                ],
                axis=0,
            )
            assert np.mean(nearest_centroid + 1 == labels) >= 0.95
            halves = map(
                np.sort, np.array_split(np.argsort(features[:, 2], kind="stable"), 2)
            )
            baseline_clusters = [
                third
                for half in halves
                for third in np.array_split(
                    half[np.argsort(features[half, 0], kind="stable")], 3
                )
            ]
            inertias = [
                sum(
                    scaled[cluster].var(axis=0).sum() * len(cluster)
                    for cluster in clustering
                )
                for clustering in (clusters, baseline_clusters)
            ]
            assert inertias[0] <= inertias[1] + 1e-9


def check_set_price_forecast(rows, data: InputData) -> None:
    expected = []
    for (market, category), pools in data.timelines.items():
        for tier in data.tiers_of(category):
            eligible_per_pool = [
                [offer for offer in data.pools[pool] if fits(offer, tier)]
                for pool in pools
            ]
            prices = [
                lowest_price(
                    data.bases[category], items, tier["set_size"], tier["target_score"]
                )
                for items in eligible_per_pool
            ]
            series = [
                (pool[2], int(price))
                for pool, price in zip(pools, prices)
                if 0 < price < math.inf
            ]
            if len(series) >= 4:
                expected.append((market, tier["tier_name"], *series[-1], series[-2][1]))
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    assert all(
        0 < row["low_price"] <= row["predicted_price"] <= row["high_price"] < math.inf
        for row in rows
    )
    if len(rows) >= 150:
        actual = column_to_array(rows, "actual_price")
        model_error, naive_error = (
            np.mean(np.log(column_to_array(rows, name) / actual) ** 2)
            for name in ("predicted_price", "previous_price")
        )
        assert model_error <= naive_error
        assert (
            0.7
            <= np.mean(
                (column_to_array(rows, "low_price") <= actual)
                & (actual <= column_to_array(rows, "high_price"))
            )
            <= 0.9
        )


def check_listing_extra_fields(rows: list[dict], data: InputData) -> None:
    known_fields = "id type_id module_name static price_prediction price_prediction_date attributes contract".split()
    json_types = {
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
        int: "number",
        float: "number",
    }
    bodies = {row["fetch_id"]: row["body"] for row in data.table("payloads")}
    expected = []
    for listing in run_sql("feed_listings", data.folder).to_pylist():
        for field, value in json.loads(bodies[listing["fetch_id"]])[
            listing["pos"] - 1
        ].items():
            if field not in known_fields and value is not None:
                json_type = json_types[type(value)]
                listing_values = itemgetter("item_id", "contract_id", "price")(listing)
                typed_values = (
                    value if json_type == "string" else None,
                    float(value) if json_type == "number" else None,
                    value,
                )
                expected.append(
                    (
                        *POOL_KEY(listing),
                        listing["pos"],
                        field,
                        *listing_values,
                        json_type,
                        *typed_values,
                    )
                )
    assert_rows(
        [row | {"json_value": json.loads(row["json_value"])} for row in rows],
        expected,
        5,
    )


def compute_additive_scores(values) -> np.ndarray:
    """Return the rank-weighted sum of each row of four values, rounded half up to six decimal places."""
    descending = -np.sort(-np.asarray(values))
    return (
        np.floor(
            sum(
                descending[..., rank] * weight
                for rank, weight in enumerate(ADDITIVE_WEIGHTS)
            )
            * 1e6
            + 0.5
        )
        / 1e6
    )


def find_min_additive_price(
    required: list[dict], optional: list[dict], limits: dict
) -> int | None:
    """Return the lowest price of a four-item set that contains ``required`` and meets ``limits``, or None.

    Sets are enumerated in order of their most expensive optional item, stopping once that item's price alone rules
    out a cheaper set.
    """
    items = [*required, *sorted(optional, key=itemgetter("price"))]
    open_slots = 4 - len(required)
    damages, rofs, prices = (
        np.array([item[name] for item in items]) for name in ("damage", "rof", "price")
    )
    candidate_prices, required_indices = [], tuple(range(len(required)))
    for last_index in (
        range(len(required), len(items))
        if open_slots > 0
        else [None] * (open_slots == 0)
    ):
        if last_index is None:
            sets = np.array([required_indices])
        elif candidate_prices and prices[last_index] + prices[prices < 0].sum() > min(
            candidate_prices
        ):
            break
        else:
            optional_combinations = itertools.combinations(
                range(len(required), last_index), open_slots - 1
            )
            sets = np.array(
                [
                    (*required_indices, *indices, last_index)
                    for indices in optional_combinations
                ],
                int,
            ).reshape(-1, 4)
        is_valid = compute_additive_scores(damages[sets]) >= limits["min_damage"]
        is_valid &= compute_additive_scores(rofs[sets]) >= limits["min_rof"]
        candidate_prices += sorted(prices[sets[is_valid]].sum(axis=1).tolist())[:1]
    return min(
        (
            price
            for price in candidate_prices
            if limits["max_price"] is None or price <= limits["max_price"]
        ),
        default=None,
    )


def check_inventory_purchase_plan(rows: list[dict], data: InputData) -> None:
    sheet_key = itemgetter("owner_id", "category")
    limits = {row["category"]: row for row in data.table("inventory_limits")}
    sheets = group_by(run_sql("parse_inventory", data.folder).to_pylist(), sheet_key)
    assert sorted(map(sheet_key, rows)) == sorted(
        key for key in sheets if key[1] in limits
    )
    offers = [
        offer | {"rof": 100 * (1 - offer["rof"])}
        for pool in data.current.values()
        for offer in pool
    ]
    priced_offers = [offer for offer in offers if offer["price"] > 0]
    priced_offers = first_per_group(
        priced_offers, itemgetter("category", "item_id"), itemgetter("price", "row_id")
    )
    cheapest_offers = group_by(priced_offers, itemgetter("category"))
    for row in rows:
        lines, category_limits = (
            group_by(sheets[sheet_key(row)], itemgetter("status")),
            limits[row["category"]],
        )
        usable_lines = lines["required"] + lines["optional"]
        market_offers = [
            offer
            for offer in cheapest_offers[row["category"]]
            if offer["item_id"] not in {*map(ITEM_KEY, usable_lines)}
        ]
        assert row["sheet_price"] == find_min_additive_price(
            lines["required"], lines["optional"], category_limits
        )
        assert row["total_price"] == find_min_additive_price(
            lines["required"], lines["optional"] + market_offers, category_limits
        )
        if row["total_price"] is None:
            assert {
                row[name]
                for name in ("line_ids", "offer_ids", "weighted_damage", "weighted_rof")
            } == {None}
            continue
        members = []
        for name, items in (("line_ids", usable_lines), ("offer_ids", market_offers)):
            selected = [
                item for item in items if str(item["row_id"]) in row[name].split(",")
            ]
            assert row[name] == ",".join(
                map(str, sorted(item["row_id"] for item in selected))
            )
            members += selected
        assert len(members) == 4 and all(line in members for line in lines["required"])
        assert row["total_price"] == sum(member["price"] for member in members)
        for name in ("damage", "rof"):
            assert (
                row[f"weighted_{name}"]
                == compute_additive_scores(column_to_array(members, name))
                >= category_limits[f"min_{name}"]
            )
