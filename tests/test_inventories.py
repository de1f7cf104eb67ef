"""Tests for inventory parsing and purchase plans on synthetic data with hand-computed expected values."""

from setsearch.plans import inventories
from tests.made_up import listing
from tests.support import collect_sorted_tuples, write_tables


def line(row_id: int, owner_id: int = 1, **values) -> dict:
    raw_stats = {"cpu": "30 tf", "damage": "1.14 x", "rof": "13 %"}
    defaults = {
        "item_id": f"own/{row_id}",
        "price": 1.0,
        "unit": "",
        "required": "FALSE",
    }
    return {
        "row_id": row_id,
        "owner_id": owner_id,
        "category": "HeatSink",
        **raw_stats,
        **defaults,
        **values,
    }


def test_parse_inventory_derives_numbers_prices_and_statuses(spark, tmp_path):
    cases = [
        (
            {"price": 1.5, "unit": "billion isk", "required": "TRUE"},
            (1.14, 1_500_000_000, "required"),
        ),
        ({"price": 2.0, "unit": "million isk, or plex"}, (1.14, 2_000_000, "optional")),
        ({"price": 10.0, "unit": None}, (1.14, 51_000_000, "optional")),
        ({"price": 500.9, "unit": "Million"}, (1.14, 500, "optional")),
        ({"damage": "1,14 x"}, (None, 1, "invalid")),
        ({"required": "true"}, (1.14, 1, "unflagged")),
        ({"item_id": "own/0"}, (1.14, 1, "repeat")),
    ]
    input_dir = write_tables(
        tmp_path,
        inventory_lines=[line(n, **values) for n, (values, _) in enumerate(cases)] * 2,
    )
    parsed = collect_sorted_tuples(
        inventories.parse_inventory(spark, input_dir),
        "row_id",
        "damage",
        "price",
        "status",
    )
    assert parsed == [(n, *expected) for n, (_, expected) in enumerate(cases)]


def test_purchase_plan_includes_required_lines_and_skips_offers_already_in_inventory(
    spark, tmp_path
):
    listings = [
        listing(row_id, row_id, price=10 * row_id, market_id=row_id % 3)
        for row_id in range(9)
    ]
    listings.append(listing(9, 9, damage=1.3, rof=0.7, price=1_000))
    weak_stats = {"damage": "0.9 x", "rof": "0 %"}
    lines = [
        line(1, 1, required=None),
        line(2, 2, price=-5.0),
        line(3, 2, price=35.0),
        *[
            line(10 + item, 3, item_id=f"item/{item}/", price=999.0)
            for item in (1, 2, 3, 4)
        ],
        line(20, 4, required="TRUE", **weak_stats),
        *[line(30 + n, 5, required="TRUE") for n in range(5)],
    ]
    plans_df = inventories.inventory_purchase_plan(
        spark, write_tables(tmp_path, listings=listings, inventory_lines=lines)
    )
    assert collect_sorted_tuples(
        plans_df, "owner_id", "line_ids", "offer_ids", "total_price", "sheet_price"
    ) == [
        (1, "", "1,2,3,4", 100, None),
        (2, "2", "1,2,3", 55, None),
        (3, "", "5,6,7,8", 260, 3_996),
        (4, "20", "1,2,9", 1_031, None),
        (5, None, None, None, None),
    ]
