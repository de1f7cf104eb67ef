"""Tests for streaming jobs restarted between or during micro-batches, with late and duplicate rows."""

import uuid
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from setsearch.streaming import inventories, listings
from tests.made_up import START, listing
from tests.support import make_arrow_table, collect_sorted_tuples


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one Parquet file per non-empty table, then runs a job on all available input."""

    def write_and_run(job, **tables):
        for table_name, rows in tables.items():
            (tmp_path / f"{table_name}.parquet").mkdir(exist_ok=True)
            if rows:
                pq.write_table(
                    make_arrow_table(table_name, rows),
                    tmp_path / f"{table_name}.parquet" / f"{uuid.uuid4()}.parquet",
                )
        return job(spark, tmp_path, tmp_path / "out")

    return write_and_run


def hours_after_start(hours: float):
    return START + timedelta(hours=hours)


def test_late_required_item_retracts_sets_without_it(deliver):
    def run_inventory_report(*lines):
        base_row = {
            "owner_id": 1,
            "category": "HeatSink",
            "damage": "1.14 x",
            "rof": "13 %",
            "price": 1.0,
            "unit": "isk",
        }
        rows = [
            base_row | {"row_id": row_id, "item_id": item_id, "required": required}
            for row_id, item_id, required in lines
        ]
        return collect_sorted_tuples(
            deliver(inventories.stream_inventory_reports, inventory_lines=rows),
            "line_count",
            "set_count",
            "members",
        )

    assert run_inventory_report(
        *[(row_id, item_id, "FALSE") for row_id, item_id in enumerate("abcde", 1)]
    ) == [(5, 5, "a,b,c,d")]
    assert run_inventory_report((0, "b", "TRUE"), (1, "a", "FALSE")) == [
        (6, 4, "a,c,d,b")
    ]


def test_price_drop_is_retracted_on_recovery_and_restored_by_late_peak(deliver):
    def run_price_drops(*prices):
        rows = [
            listing(hour, 1, taken_at=hours_after_start(hour), price=price)
            for hour, price in prices
        ]
        return collect_sorted_tuples(
            deliver(listings.stream_price_drops, listings=rows),
            "latest_price",
            "peak_price",
        )

    assert run_price_drops((1, 100), (2, 90)) == [(90, 100)]
    assert run_price_drops((3, 91), (2, 90)) == []
    assert run_price_drops((0, 200)) == [(91, 200)]


def test_supply_deduplicates_redelivered_item_after_restart(deliver):
    deliver(listings.stream_tier_supply, listings=[listing(1, 1)])
    supply_df = deliver(
        listings.stream_tier_supply,
        listings=[
            listing(1, 1),
            listing(2, 1, taken_at=hours_after_start(3.5), price=5),
        ],
    )
    windows = collect_sorted_tuples(
        supply_df.where("tier_name = 'heat4_a'"),
        "window_start",
        "item_count",
        "pool_count",
        "lowest_price",
    )
    assert windows == [
        (hours_after_start(-20.5), 1, 1, 100_000_000),
        *[(hours_after_start(offset), 1, 2, 5) for offset in (-14.5, -8.5, -2.5)],
        (hours_after_start(3.5), 1, 1, 5),
    ]


def test_alerts_are_independent_of_request_and_listing_arrival_order(deliver):
    def run_alerts(request_rows, listing_rows):
        alerts_df = deliver(
            listings.stream_request_alerts,
            search_requests=request_rows,
            listings=listing_rows,
        )
        return collect_sorted_tuples(alerts_df, "item_id", "first_seen")

    request = {
        "request_id": 1,
        "market_id": 1,
        "category": "HeatSink",
        "requested_at": START,
        "set_size": 4,
    }
    assert (
        run_alerts(
            [],
            [
                listing(1, 1),
                listing(2, 1, taken_at=hours_after_start(48)),
                listing(3, 2, taken_at=hours_after_start(48.001)),
            ],
        )
        == []
    )
    assert run_alerts([request], []) == [("item/1/", hours_after_start(48))]
    assert run_alerts([request], [listing(4, 1, taken_at=hours_after_start(1))]) == [
        ("item/1/", hours_after_start(1))
    ]
