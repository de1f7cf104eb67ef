"""Test the warehouse state after jobs are rerun, run for a single category, or interrupted."""

import logging
import random
from datetime import timedelta

import pytest
from setsearch.functions.slots import canonical_set_key
from setsearch.plans import custom_searches, history, inventories, reports, requests
from setsearch.sources.warehouse import Warehouse
from tests.exhaustive import POOL_KEY, group_by
from tests.made_up import START, answer, generate_dirty_tables, listing, payload, pool
from tests.support import (
    make_df,
    diff_against_sql,
    inject_commit_failure,
    collect_sorted_tuples,
    write_tables,
)

NEXT_DAY = START + timedelta(1)


def test_report_persists_sets_and_rerun_can_clear_it(spark, tmp_path):
    output_dir = tmp_path / "out"
    assert (
        reports.cheapest_sets(
            spark, write_tables(tmp_path / "full", listings=pool(0, 5)), output_dir
        ).count()
        == 15
    )
    warehouse = Warehouse(spark, output_dir)
    assert warehouse.sets.read().count() == 15
    assert warehouse.pool_reports.read().where("item_1 = 'item/1/'").count() == 3
    other_market_dir = write_tables(tmp_path / "thin", listings=pool(0, 3, market_id=2))
    assert reports.cheapest_sets(spark, other_market_dir, output_dir).isEmpty()


def test_custom_search_applies_all_filters(spark, tmp_path):
    excluded = [
        listing(4, 4, dps=29.9),
        listing(5, 5, price=100_000_001),
        listing(6, 6, damage=1.01, rof=0.99),
    ]
    input_dir = write_tables(tmp_path, listings=pool(0) + excluded)
    filters = {"min_dps": 30.0, "max_price": 100_000_000, "target_score": 3450.0}
    result = custom_searches.custom_market_sets(
        spark, input_dir, "HeatSink", 4, **filters
    )
    assert collect_sorted_tuples(result, "members") == [
        ("item/0/,item/1/,item/2/,item/3/",)
    ]


def test_restart_after_commit_failure_writes_no_duplicates(
    spark, tmp_path, monkeypatch
):
    failed_payloads = [payload(fetch_id, None, market_id=2) for fetch_id in (7, 8, 9)]
    input_dir = write_tables(
        tmp_path / "in",
        payloads=[payload(1, ""), answer(2, 10), answer(3, 20), *failed_payloads],
    )
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, "published")
        reports.market_refresh_reports(spark, input_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    assert warehouse.published.read().isEmpty()

    published = reports.market_refresh_reports(spark, input_dir, output_dir)
    assert collect_sorted_tuples(
        published, "workbook", "title", "members", "price_text"
    ) == [
        (
            "Market HeatSinks",
            f"4 Set: DPS {target}",
            "item/10/,item/11/,item/12/,item/13/",
            "400,000,000",
        )
        for target in (3350, 3400, 3450)
    ]
    output_tables = warehouse.latest_listings, warehouse.refresh_log, warehouse.sets
    assert [table.read().count() for table in output_tables] == [4, 1, 3]
    assert collect_sorted_tuples(
        warehouse.failed_refreshes.read(), "market_id", "outcome"
    ) == [(2, "failed")]


def test_pool_loads_are_idempotent_and_order_independent(spark, tmp_path):
    tables = generate_dirty_tables(seed=3) | {"payloads": []}
    input_dir = write_tables(tmp_path / "in", **tables)
    warehouse = Warehouse(spark, tmp_path / "out")
    pools = list(group_by(tables["listings"], POOL_KEY).values())
    random.Random(0).shuffle(pools)
    for batch in (pools[:30], pools[20:50], pools[50:], pools[:5]):
        listings = make_df(spark, [row for rows in batch for row in rows], "listings")
        history.merge_into_history(listings, warehouse.offer_history)
        history.upsert_catalog(listings, warehouse)
    warehouse.compact()
    assert len(
        warehouse.offer_history.batches()
    ) == 1 and warehouse.item_sightings.index().count() == len(pools)
    assert (
        diff_against_sql(
            "offer_history_merge", warehouse.offer_history.read().toArrow(), input_dir
        )
        is None
    )
    assert (
        diff_against_sql(
            "item_catalog_upsert", warehouse.item_catalog.read().toArrow(), input_dir
        )
        is None
    )


def test_upgrade_report_records_rejection_reasons_and_can_be_cleared(spark, tmp_path):
    output_dir = tmp_path / "out"
    base_request = {
        "owner_id": 1,
        "market_id": 1,
        "category": "HeatSink",
        "requested_at": START,
    }
    variants = [
        {"set_size": 4},
        {"set_size": 40},
        {"set_size": 4, "category": "heatsink"},
    ]
    tables = {
        "listings": [],
        "search_requests": [
            base_request | {"request_id": n} | variant
            for n, variant in enumerate(variants)
        ],
    }
    for item_count, set_count in ((4, 1), (3, 0)):
        input_dir = write_tables(
            tmp_path / str(item_count),
            owned_items=pool(0, item_count, owner_id=1),
            **tables,
        )
        assert requests.upgrade_sets(spark, input_dir, output_dir).count() == set_count
    statuses = collect_sorted_tuples(
        Warehouse(spark, output_dir).upgrade_reports.index(), "request_id", "status"
    )
    assert statuses == [(0, "no_pool"), (1, "no_floor"), (2, "unknown_category")]


def test_single_category_inventory_run_preserves_other_reports(spark, tmp_path):
    tables = generate_dirty_tables(seed=2)
    output_dir = tmp_path / "out"
    before = collect_sorted_tuples(
        inventories.inventory_sets(
            spark, write_tables(tmp_path / "first", **tables), output_dir
        ),
        "category",
        "total_price",
    )
    unflagged_lines = [line | {"required": None} for line in tables["inventory_lines"]]
    assert inventories.inventory_sets(
        spark,
        write_tables(tmp_path / "second", inventory_lines=unflagged_lines),
        output_dir,
        "HeatSink",
    ).isEmpty()
    after = collect_sorted_tuples(
        Warehouse(spark, output_dir).sheet_reports.read(), "category", "total_price"
    )
    assert before != after == [row for row in before if row[0] == "MagStab"] != []
