"""Test storage of shared sets as narrow rows: deduplication, compact size, cheap lookups and lossless reads."""

import math
import random
from pathlib import Path
from urllib.parse import urlparse

from setsearch.functions.slots import with_display_columns
from setsearch.plans import custom_searches, requests
from setsearch.sources.warehouse import Warehouse
from tests.exhaustive import InputData, enumerate_sets, fits
from tests.made_up import (
    START,
    make_graded_pool,
    listing,
    pool,
    generate_item_stats,
    make_settings_tables,
    make_tier,
)
from tests.support import collect_sorted_tuples, write_tables


def make_random_pool(count: int, first_row_id: int = 0, **overrides) -> list[dict]:
    rng = random.Random(count)
    row_ids = range(first_row_id, first_row_id + count)
    return [
        listing(
            row_id,
            10**9 + row_id,
            price=rng.randrange(10**7, 2 * 10**9),
            **generate_item_stats(rng),
            **overrides,
        )
        for row_id in row_ids
    ]


def get_total_file_size(paths) -> int:
    return sum(Path(urlparse(str(path)).path).stat().st_size for path in paths)


def test_market_sets_are_shared_across_owners_before_and_after_compaction(
    spark, tmp_path
):
    def make_owned_items(owner_id: int) -> list[dict]:
        """Return two owned items: one that is not on the market and one that is also listed for sale."""
        owner_fields = {
            "owner_id": owner_id,
            "contract_id": "owned",
            "contract_price": 0,
        }
        return [
            listing(100 + 2 * owner_id, 99, **owner_fields),
            listing(101 + 2 * owner_id, owner_id % 14, damage=1.15, **owner_fields),
        ]

    base_request = {
        "market_id": 1,
        "category": "HeatSink",
        "requested_at": START,
        "set_size": 4,
        "min_dps": None,
    }
    request_rows = [
        base_request
        | {"request_id": n, "owner_id": n, "max_price": 1_100 + 30 * (n % 4)}
        for n in range(100)
    ]
    owned_items = [row for owner_id in range(100) for row in make_owned_items(owner_id)]
    tables = make_settings_tables() | {"tiers": [make_tier("only", score_floor=0)]}
    input_dir = write_tables(
        tmp_path / "in",
        listings=make_graded_pool(14),
        owned_items=owned_items,
        search_requests=request_rows,
        **tables,
    )
    requests.upgrade_sets(spark, input_dir, tmp_path / "out")
    store = Warehouse(spark, tmp_path / "out").upgrade_sets
    data = InputData(input_dir)
    assert store.load("rows", store.batches()).where("lot >= 0").count() == math.comb(
        14, 4
    )

    expected = []
    for request in request_rows:
        offers = [
            offer
            for offer in data.offers
            if fits(offer, request) and offer["row_id"] != request["owner_id"] % 14
        ]
        sets = enumerate_sets(
            data.bases["HeatSink"], offers + make_owned_items(request["owner_id"]), 4
        )
        expected += [
            (request["request_id"], item_set.members, item_set.price)
            for item_set in sets
        ]
    requests.upgrade_sets(spark, input_dir, tmp_path / "out", owner_id=0)
    for batch_count in (2, 1):
        assert len(store.batches()) == batch_count
        assert collect_sorted_tuples(
            with_display_columns(store.read()), "request_id", "members", "total_price"
        ) == sorted(expected)
        store.compact()


def test_custom_searches_and_reports_are_overwritten_independently(spark, tmp_path):
    output_dir = tmp_path / "out"
    large_pool_dir, small_pool_dir = (
        write_tables(tmp_path / f"in{count}", listings=pool(0, count))
        for count in (5, 3)
    )
    for input_dir, max_price in (
        (large_pool_dir, None),
        (large_pool_dir, 10**9),
        (small_pool_dir, 10**9),
    ):
        custom_searches.store_custom_sets(
            spark, input_dir, output_dir, "HeatSink", max_price=max_price
        )

    def run_report(*targets: float, **limits) -> list:
        options = {"reuse_sets": True, "targets": targets, **limits}
        report_df = custom_searches.stored_custom_market_sets(
            spark, tmp_path, output_dir, **options
        )
        return collect_sorted_tuples(report_df.groupBy("target", "stored_sets").count())

    assert (
        run_report(3400, 9000) == [(3400, 5, 5)]
        and run_report(3400, max_price=10**9) == []
    )
    warehouse = Warehouse(spark, output_dir)
    assert collect_sorted_tuples(
        warehouse.custom_reports.index(), "limits", "target", "stored_sets"
    ) == [
        ("none", 3400, 5),
        ("none", 9000, 5),
        ("price<=1000000000", 3400, 0),
    ]
    assert (
        warehouse.custom_reports.read().count() == 5
        and len(warehouse.custom_sets.batches()) == 3
    )
