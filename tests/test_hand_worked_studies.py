"""Tests for limit, scenario and store jobs on a synthetic four-item market with hand-computed expected values.

The profile's base score is 1000 × 1.25 × 8 / 8 = 1250, and only A has a bonus (50%). The three-item sets are:

    members  score  price  cpu
    B,C,D     1250    800  140
    A,C,D     1875   1200  130
    A,B,D     1875   1500  120
    A,B,C     1875   1600   90
"""

from datetime import timedelta

import pytest

from setsearch.cli import discover_jobs
from tests.made_up import START, element, listing, payload, pool, make_tier
from tests.support import collect_sorted_tuples, write_tables

NEXT_DAY = START + timedelta(1)

# Item ID -> (damage, dps, cpu, price).
ITEMS = {
    "A": (1.5, 10.0, 20.0, 900),
    "B": (1.0, 10.0, 30.0, 500),
    "C": (1.0, 10.0, 40.0, 200),
    "D": (1.0, 1.0, 70.0, 100),
}
LISTINGS = [
    listing(
        row_id,
        item,
        item_id=item,
        damage=damage,
        rof=1.0,
        dps=dps,
        cpu=cpu,
        price=price,
    )
    for row_id, (item, (damage, dps, cpu, price)) in enumerate(ITEMS.items())
]
FACTORS = [
    {"factor_name": name, "category": "HeatSink", "kind": kind, "factor": factor}
    for name, kind, factor in [
        ("cycle", "rof", 8000.0),
        ("gun", "damage", 1000.0),
        ("implant", "damage", 1.25),
    ]
]
TIER = make_tier("t", set_size=3, max_price=1000, score_floor=1200, target_score=1250)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, **table_overrides: list[dict]):
        input_tables = {
            "listings": LISTINGS,
            "profile_factors": FACTORS,
            "tiers": [TIER],
        } | table_overrides
        return discover_jobs()[job_name](spark, write_tables(tmp_path, **input_tables))

    return run_job


def test_cpu_limit_is_inclusive_and_higher_limit_allows_cheaper_sets(run):
    assert collect_sorted_tuples(
        run("cpu_limited_sets"),
        "cpu_limit",
        "set_count",
        "members",
        "total_cpu",
        "total_price",
    ) == [
        (90, 1, "A,B,C", 90, 1600),
        (110, 1, "A,B,C", 90, 1600),
        (130, 3, "A,C,D", 130, 1200),
        (150, 4, "B,C,D", 140, 800),
    ]


def test_dropping_profile_factor_raises_price_or_falls_back_to_closest_set(run):
    scenarios_df = run("profile_scenarios")
    columns = [
        "factor_name",
        "set_count",
        "members",
        "score",
        "usual_members",
        "usual_new_score",
        "price_change",
    ]
    assert collect_sorted_tuples(scenarios_df, *columns) == [
        ("cycle", 4, "B,C,D", 10_000_000, "B,C,D", 10_000_000, 0),
        ("gun", 0, "A,C,D", 1.875, "B,C,D", 1.25, 400),
        ("implant", 3, "A,C,D", 1500, "B,C,D", 1000, 400),
    ]


def test_tuning_selects_loosest_limits_that_keep_only_cheapest_set(run):
    """An 80% or 60% price cap filters out A, which is not in the cheapest set. Raising min dps by 2 filters out D, which is."""
    tuning_df = run("tier_limit_tuning")
    counts_with_d = {60: 1, 80: 1, 100: 4}
    counts_without_d = {60: 0, 80: 0, 100: 1}
    assert collect_sorted_tuples(
        tuning_df,
        "dps_raise",
        "price_percent",
        "candidate_sets",
        "pools_matched",
        "chosen",
    ) == [
        (
            dps_raise,
            percent,
            set_count,
            int(dps_raise < 2),
            (dps_raise, percent) == (0, 80),
        )
        for dps_raise, counts in enumerate(
            [counts_with_d, counts_with_d, counts_without_d, counts_without_d]
        )
        for percent, set_count in counts.items()
    ]


def test_failed_refresh_keeps_previous_pool_and_static_only_refresh_empties_it(run):
    """Stored listings use the feed's ID format, so A to D are items 0 to 3 here."""
    static_item = element(listing(99, 99), static=True)
    payloads = [
        payload(1, None, taken_at=NEXT_DAY),
        payload(
            2,
            [element(row) for row in pool(50, 3, price=100)],
            market_id=2,
            taken_at=NEXT_DAY,
        ),
        payload(3, [static_item], market_id=3, taken_at=NEXT_DAY),
    ]
    listings = [row | {"item_id": f"item/{row['row_id']}/"} for row in LISTINGS]
    listings += pool(10, market_id=2) + pool(20, market_id=3)
    result_df = run("search_refreshed_store", listings=listings, payloads=payloads)
    columns = [
        "market_id",
        "from_feed",
        "taken_at",
        "listing_count",
        "stored_sets",
        "members",
        "highest_price",
    ]
    assert collect_sorted_tuples(result_df, *columns) == [
        (1, False, START, 4, 4, "item/1/,item/2/,item/3/", 1600),
        (2, True, NEXT_DAY, 3, 1, "item/50/,item/51/,item/52/", 300),
        (3, True, NEXT_DAY, 0, 0, None, None),
    ]


def test_frontier_keeps_only_cheapest_set_per_score(run):
    frontier = collect_sorted_tuples(
        run("price_score_frontier"), "step", "members", "score", "total_price"
    )
    assert frontier == [(1, "B,C,D", 1250, 800), (2, "A,C,D", 1875, 1200)]


def test_strongest_sets_break_score_ties_by_price(run):
    ranked = collect_sorted_tuples(run("strongest_sets"), "set_rank", "members")
    assert ranked == [(1, "A,C,D"), (2, "A,B,D"), (3, "A,B,C"), (4, "B,C,D")]


def test_budget_is_inclusive_and_score_ties_prefer_cheaper_set(run):
    expensive_listings = [row | {"price": row["price"] * 2_500_000} for row in LISTINGS]
    actual = collect_sorted_tuples(
        run("best_set_per_budget", listings=expensive_listings),
        "budget",
        "members",
        "total_price",
    )
    assert [row[1:] for row in actual] == [(None, None)] * 2 + [
        ("B,C,D", 2 * 10**9)
    ] + [("A,C,D", 3 * 10**9)] * 3


def test_set_size_four_uses_all_items_and_size_five_returns_nulls(run):
    sets_by_size = collect_sorted_tuples(
        run("set_size_tradeoff"), "set_size", "members", "score", "total_price"
    )
    assert sets_by_size == [
        (3, "B,C,D", 1250, 800),
        (4, "A,B,C,D", 1875, 1700),
        (5, None, None, None),
    ]


def test_dps_limit_excluding_cheapest_item_doubles_price(run):
    loss_df = run("tier_filter_loss", tiers=[TIER | {"min_dps": 5.0}])
    assert collect_sorted_tuples(
        loss_df, "limited_price", "open_price", "open_members", "overpayment"
    ) == [(1600, 800, "B,C,D", 800)]


def test_rising_exchange_rate_drops_item_from_cheapest_set_then_filters_it_out(run):
    prices = [{"isk": 450e6, "plex": 0}] * 3 + [{"isk": 0, "plex": 100}]
    body = [element(row) for row in pool(0)]
    for record, price in zip(body, prices, strict=True):
        record["contract"]["price"] = price
    scenarios_df = run(
        "plex_rate_scenarios",
        payloads=[payload(1, body)],
        tiers=[TIER | {"max_price": 600_000_000}],
    )
    assert collect_sorted_tuples(
        scenarios_df, "plex_rate", "set_count", "total_price"
    ) == [
        (4_000_000, 4, 1_300_000_000),
        (5_100_000, 4, 1_350_000_000),
        (6_500_000, 1, 1_350_000_000),
    ]


def test_score_models_agree_only_on_sets_with_both_key_items(run):
    # Reaching the score floor requires A's damage; meeting the additive limit requires E's rof.
    agreement_df = run(
        "score_model_agreement",
        listings=[*LISTINGS, listing(4, "E", damage=1.0, rof=0.9)],
        tiers=[make_tier("t", score_floor=1800)],
        inventory_limits=[{"category": "HeatSink", "min_damage": 2.7, "min_rof": 10.0}],
    )
    assert collect_sorted_tuples(
        agreement_df, "both_pass", "stacked_only", "additive_only", "neither_pass"
    ) == [(3, 1, 1, 0)]


def test_owner_best_set_breaks_score_ties_by_row_order(run):
    owned_items = [row | {"owner_id": 7} for row in LISTINGS] + [
        LISTINGS[0] | {"owner_id": 8, "row_id": 9}
    ]
    best_sets_df = run("owner_best_sets", owned_items=owned_items)
    actual = collect_sorted_tuples(
        best_sets_df, "owner_id", "item_count", "members", "score", "reaches_floor"
    )
    assert actual == [(7, 4, "A,B,C", 1875, True), (8, 1, None, None, False)]


def test_owned_item_is_charged_only_if_its_contract_is_listed(run):
    item_contract_pairs = [
        ("", "owned"),
        ("X", "owned"),
        ("X", "B"),
        ("Y", "B"),
        ("A", "owned"),
    ]
    owned_items = [
        listing(row_id, contract, item_id=item, owner_id=7)
        for row_id, (item, contract) in enumerate(item_contract_pairs)
    ]
    assert collect_sorted_tuples(
        run("owned_item_audit", owned_items=owned_items),
        "row_id",
        "status",
        "charged_price",
    ) == [
        (0, "invalid", None),
        (1, "free", None),
        (2, "repeat", None),
        (3, "charged", 500),
        (4, "listed", None),
    ]


def test_owned_item_valuation_excludes_own_offer(run):
    item_overrides = [
        {"row_id": 0, "item_id": "X"},
        {"row_id": 1},
        {"row_id": 2, "market_id": 2},
    ]
    valuation_df = run(
        "owned_item_valuation",
        owned_items=[
            LISTINGS[2] | overrides | {"owner_id": 7} for overrides in item_overrides
        ],
    )
    actual = collect_sorted_tuples(
        valuation_df, "row_id", "comparable_count", "nearest_item_id", "market_value"
    )
    assert actual == [(0, 4, "C", 350), (1, 3, "B", 500), (2, 0, None, None)]
