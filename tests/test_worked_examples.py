"""Small test cases with hand-calculated expected results, run with the default settings."""

import pytest

from setsearch.operators.search import compute_profile_bases
from setsearch.plans.inventories import inventory_sets
from setsearch.plans.reports import cheapest_sets
from setsearch.plans.requests import upgrade_sets
from setsearch.sources.tables import InputTables
from tests.made_up import START, listing
from tests.support import collect_sorted_tuples, write_tables

MILLION = 1_000_000
ITEMS = [
    ("A", 1.14, 0.87, 30.0, 31.0, "1", 900 * MILLION),
    ("B", 1.13, 0.88, 25.5, 28.4, "1", 900 * MILLION),
    ("C", 1.13, 0.86, 35.0, 31.4, "2", 1_500 * MILLION),
    ("D", 1.12, 0.87, 28.0, 28.7, "3", 400 * MILLION),
    ("E", 1.10, 0.894, 22.0, 23.0, "4", 100 * MILLION),
    ("F", 1.15, 0.86, 40.0, 33.7, "5", 1_500 * MILLION + 1),
    ("G", 1.09, 0.90, 20.0, 21.1, "6", 50 * MILLION),
]
LISTINGS = [
    listing(
        row_id,
        item[0],
        **dict(
            zip(
                ["item_id", "damage", "rof", "cpu", "dps", "contract_id", "price"], item
            )
        ),
    )
    for row_id, item in enumerate(ITEMS)
]


def test_default_profiles(spark, tmp_path):
    bases_df = compute_profile_bases(
        InputTables(spark, tmp_path).read("profile_factors")
    )
    assert collect_sorted_tuples(bases_df, "category", "base_damage", "base_cycle") == [
        ("GyroStab", pytest.approx(1056.87919404375), pytest.approx(4530.33)),
        ("HeatSink", pytest.approx(1068.02685), pytest.approx(4530.33)),
        ("MagStab", pytest.approx(1308.33289125), pytest.approx(4530.33)),
    ]


def test_report_counts_bundle_price_once_and_breaks_ties_by_lower_score(
    spark, tmp_path
):
    report_df = cheapest_sets(spark, write_tables(tmp_path, listings=LISTINGS)).where(
        "tier_name = 'heat4_a'"
    )
    assert collect_sorted_tuples(
        report_df,
        "set_rank",
        "members",
        "score",
        "total_cpu",
        "contracts",
        "total_price",
    ) == [
        (1, "A,B,D,E", 3351.716429, 105.5, "['1', '1', '3', '4']", 1_400 * MILLION),
        (2, "A,B,C,E", 3402.958306, 112.5, "['1', '1', '2', '4']", 2_500 * MILLION),
        (3, "A,B,C,D", 3436.895611, 118.5, "['1', '1', '2', '3']", 2_800 * MILLION),
        (4, "B,C,D,E", 3355.190444, 110.5, "['1', '2', '3', '4']", 2_900 * MILLION),
        (5, "A,C,D,E", 3394.825856, 115.0, "['1', '2', '3', '4']", 2_900 * MILLION),
    ]


def test_upgrades_must_meet_best_owned_set_score(spark, tmp_path):
    item_attrs = {"damage": 1.13, "rof": 0.875, "cpu": 25.0, "contract_id": "owned"}
    owned_items = [
        listing(10 * owner_id + n, n, item_id=f"O{n}", owner_id=owner_id, **item_attrs)
        for owner_id in (3, 4)
        for n in range(1, owner_id + 1)
    ]
    base_request = {
        "market_id": 1,
        "category": "HeatSink",
        "requested_at": START,
        "set_size": 4,
    }
    limits = {"min_dps": 23.0, "max_price": 1_500 * MILLION}
    requests = [
        {"request_id": owner_id, "owner_id": owner_id, **base_request, **limits}
        for owner_id in (3, 4)
    ]
    input_dir = write_tables(
        tmp_path, listings=LISTINGS, owned_items=owned_items, search_requests=requests
    )
    report_rows = collect_sorted_tuples(
        upgrade_sets(spark, input_dir),
        "owner_id",
        "set_rank",
        "members",
        "score",
        "total_price",
        "baseline",
    )
    assert len(report_rows) == 101
    assert report_rows[:2] == [
        (4, 1, "O1,O2,O3,O4", 3352.645032, 0, 3352.645032),
        (4, 2, "D,O1,O2,O3", 3359.875343, 400 * MILLION, 3352.645032),
    ]


def test_inventory_sets_end_with_required_item(spark, tmp_path):
    inventory_items = [
        ("R", "1.14 x", "12.5 %", 1.25, "billion isk", "TRUE"),
        ("X", "1.13 x", "12.0 %", 200.0, "million isk", "FALSE"),
        ("Y", "1.13 x", "13.0 %", 100.0, "plex", "FALSE"),
        ("Z", "1.10 x", "9.0 %", 10.0, None, "FALSE"),
        ("V", "1.135 x", "12.2 %", 500.9, "", "FALSE"),
        ("W", "1.15 x", "14.0 %", 1.0, "million isk", "maybe"),
    ]
    lines = [
        {"row_id": first_row_id + n, "owner_id": 1, "category": category}
        | dict(zip(["item_id", "damage", "rof", "price", "unit", "required"], item))
        for first_row_id, category in (
            (0, "HeatSink"),
            (10, "MagStab"),
            (20, "GyroStab"),
        )
        for n, item in enumerate(inventory_items)
    ]
    assert collect_sorted_tuples(
        inventory_sets(spark, write_tables(tmp_path, inventory_lines=lines)).drop(
            "owner_id"
        )
    ) == [
        ("HeatSink", 1, "Y,Z,V,R", 3.082845, 33.3757, 1_811_000_500),
        ("HeatSink", 2, "X,Y,V,R", 3.091335, 34.2247, 1_960_000_500),
        ("HeatSink", 3, "X,Y,Z,R", 3.0785, 33.2615, 2_011_000_000),
        ("MagStab", 1, "X,Y,V,R", 3.091335, 34.2247, 1_960_000_500),
    ]
