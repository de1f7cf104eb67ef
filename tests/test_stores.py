"""Tests for jobs that share a warehouse: persisted results, overwrites on rerun, and minimal reads on lookup."""

from datetime import timedelta

import pytest

from setsearch.operators.pricing import get_priced_offers
from setsearch.plans import (
    custom_searches,
    inventories,
    reports,
    requests,
    stored_searches,
)
from setsearch.sources.tables import InputTables
from setsearch.sources.warehouse import Warehouse
from tests.exhaustive import enumerate_sets
from tests.made_up import (
    START,
    answer,
    generate_dirty_tables,
    make_graded_pool,
    pool,
    make_settings_tables,
    make_tier,
)
from tests.support import collect_sorted_tuples, write_tables

NEXT_DAY = START + timedelta(1)
BASE_REQUEST = {
    "market_id": 1,
    "category": "HeatSink",
    "requested_at": START,
    "set_size": 4,
}


def brute_force_sets(spark, input_dir: str, min_score: float, owned_items=()) -> list:
    tables = InputTables(spark, input_dir, "HeatSink")
    offers = [
        row.asDict()
        for row in get_priced_offers(tables.listings)
        .where("market_id = 1")
        .sort("row_id")
        .collect()
    ]
    return enumerate_sets(
        tables.bases.first().base_score, [*offers, *owned_items], 4, min_score
    )


@pytest.mark.parametrize("other_markets", [0, 3])
def test_stores_all_sets_meeting_min_score_and_reuses_them_for_higher_target(
    spark, tmp_path, other_markets
):
    listings = [
        row
        for market_id in range(1, other_markets + 2)
        for row in make_graded_pool(32, market_id=market_id)
    ]
    input_dir = write_tables(
        tmp_path / "in", listings=listings, tiers=[make_tier("only", target_score=3400)]
    )
    out_dir = tmp_path / "out"
    expected = brute_force_sets(spark, input_dir, 3350)
    assert (
        reports.cheapest_sets(spark, input_dir, out_dir).where("market_id = 1").count()
        == 5_000
        < len(expected) / 2
    )
    store = Warehouse(spark, out_dir).sets
    assert collect_sorted_tuples(
        store.lookup(market_id=1), "row_1", "row_2", "row_3", "row_4"
    ) == sorted(s.row_ids for s in expected)

    higher_target_df = reports.cheapest_sets(
        spark, input_dir, out_dir, reuse_sets=True, target_score=3500.0
    ).where("market_id = 1")
    expected_members = [s.members for s in expected if s.score >= 3500][:5_000]
    assert (
        collect_sorted_tuples(higher_target_df, "set_rank", "members")
        == list(enumerate(expected_members, 1))
        and len(store.batches()) == 1
    )


def test_single_owner_search_stores_all_sets_meeting_min_score(spark, tmp_path):
    owned_items = pool(
        100, owner_id=1, contract_id="owned", contract_price=0, damage=1.13
    )
    search_requests = [
        BASE_REQUEST | {"request_id": owner_id, "owner_id": owner_id}
        for owner_id in (1, 2)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        listings=make_graded_pool(28),
        owned_items=owned_items,
        search_requests=search_requests,
    )
    assert (
        requests.upgrade_sets(
            spark, input_dir, tmp_path / "out", "HeatSink", owner_id=1
        ).count()
        == 5_000
    )
    stored_df = Warehouse(spark, tmp_path / "out").upgrade_sets.read()
    actual = collect_sorted_tuples(
        stored_df.selectExpr(
            "request_id", "concat_ws(',', item_1, item_2, item_3, item_4) AS members"
        )
    )
    assert actual == sorted(
        (1, s.members) for s in brute_force_sets(spark, input_dir, 3350, owned_items)
    )


def test_stored_ad_hoc_searches_are_reused_without_original_listings(spark, tmp_path):
    search_requests = [
        BASE_REQUEST | {"request_id": request_id, "max_price": max_price}
        for request_id, max_price in ((3, None), (1, None), (2, 10**9))
    ]
    tables = {"owned_items": [], "search_requests": search_requests}
    out_dir = tmp_path / "out"
    full_dir, single_listing_dir = (
        write_tables(tmp_path / f"in{n}", listings=pool(0, n), **tables) for n in (5, 1)
    )

    def collect_summary(input_dir: str, **options) -> list:
        report_df = stored_searches.stored_search_reports(
            spark, input_dir, out_dir, **options
        )
        return collect_sorted_tuples(
            report_df, "search_id", "target", "stored_sets", "target_sets"
        )

    assert collect_summary(full_dir) == [
        (search_id, target, 5, 5)
        for search_id in (1, 2)
        for target in (3350, 3400, 3450)
    ]
    assert collect_summary(single_listing_dir, max_price=10**9, targets=[3400.0]) == [
        (2, 3400, 0, 0)
    ]
    assert collect_summary(single_listing_dir, reuse_sets=True, targets=[9000.0]) == [
        (1, 9000, 5, 0),
        (2, 9000, 0, 0),
    ]
    assert custom_searches.custom_market_sets(
        spark, full_dir, target_score=9000.0, out_dir=out_dir
    ).isEmpty()
    reused_df = custom_searches.custom_market_sets(
        spark, single_listing_dir, target_score=3400.0, out_dir=out_dir, reuse_sets=True
    )
    assert reused_df.count() == 5


def test_tier_changes_apply_to_reports_built_from_feed(spark, tmp_path):
    tables = {"listings": pool(0) + pool(4, market_id=2), "refresh_log": []}
    out_dir = tmp_path / "out"
    feed_dir = write_tables(
        tmp_path / "fed",
        payloads=[answer(1, 10, 5, taken_at=NEXT_DAY)],
        tiers=[make_tier("only")],
        **tables,
    )
    assert reports.market_refresh_reports(spark, feed_dir, out_dir).count() == 5
    strict_tier_dir = write_tables(
        tmp_path / "narrowed", tiers=[make_tier("only", min_dps=99.0)], **tables
    )
    assert reports.tier_reports(spark, strict_tier_dir, out_dir).isEmpty()
    assert collect_sorted_tuples(
        reports.tier_reports(spark, feed_dir, out_dir).where("set_rank = 1"),
        "members",
        "refresh_label",
    ) == [
        ("item/10/,item/11/,item/12/,item/13/", "[21.03.24] Time - 02_30_00"),
        ("item/4/,item/5/,item/6/,item/7/", None),
    ]


def test_rerun_drops_report_for_removed_inventory(spark, tmp_path):
    inventory_lines = generate_dirty_tables(seed=2)["inventory_lines"]
    out_dir = tmp_path / "out"
    initial_rows = collect_sorted_tuples(
        inventories.inventory_sets(
            spark,
            write_tables(tmp_path / "all", inventory_lines=inventory_lines),
            out_dir,
        )
    )
    filtered_dir = write_tables(
        tmp_path / "fewer",
        inventory_lines=[
            row for row in inventory_lines if row["owner_id"] != initial_rows[0][0]
        ],
    )
    assert collect_sorted_tuples(
        inventories.inventory_sets(spark, filtered_dir, out_dir)
    ) == [row for row in initial_rows if row[0] != initial_rows[0][0]]
