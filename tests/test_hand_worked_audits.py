"""Tests for audit, price statistics and inventory jobs on small synthetic inputs with hand-computed expected values."""

import math
from datetime import timedelta

import pytest

from setsearch.cli import discover_jobs
from tests.made_up import START, element, listing, payload
from tests.support import collect_sorted_tuples, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: discover_jobs()[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def make_hourly_pools(prices_by_hour: dict[int, list[int]]) -> list[dict]:
    """Build one pool per hour offset from ``START``, listing items 0, 1, ... at the given prices."""
    return [
        listing(
            10 * hours + item,
            item,
            price=price,
            taken_at=START + timedelta(hours=hours),
        )
        for hours, prices in prices_by_hour.items()
        for item, price in enumerate(prices)
    ]


def make_sheet_line(row_id: int, price_millions: float, **overrides) -> dict:
    """Build an inventory line. Four default lines score 3.104 (damage) and 35.4 (rof), meeting the limits of 3.078 and 33."""
    raw_fields = {
        "cpu": "30 tf",
        "damage": "1.14 x",
        "rof": "13 %",
        "dps": "31 %",
        "required": "FALSE",
    }
    id_fields = {
        "row_id": row_id,
        "owner_id": 1,
        "category": "HeatSink",
        "item_id": str(row_id),
    }
    return (
        id_fields
        | raw_fields
        | {"price": price_millions, "unit": "million isk"}
        | overrides
    )


SHEET_LINES = [
    make_sheet_line(0, 1, required="TRUE"),
    *[
        make_sheet_line(row_id, price_millions)
        for row_id, price_millions in enumerate([10, 20, 40, 80], 1)
    ],
    make_sheet_line(5, 0, damage="1.0 x"),
    make_sheet_line(6, 5, owner_id=2),
    make_sheet_line(7, 5, owner_id=2, required="maybe"),
]


def test_quality_audit_counts_defects_after_deduplicating_redeliveries(run):
    invalid_rows = [
        listing(0, 1, rof=0.0, price=0),
        listing(1, 2, cpu=math.nan),
        listing(2, 3, dps=None),
    ]
    valid_rows = [listing(3, 1), listing(4, 1, dps=20.0), listing(5, 4, price=0)]
    audit_df = run(
        "listing_quality_audit", listings=invalid_rows + valid_rows + valid_rows[1:] * 2
    )
    count_columns = [
        "line_count",
        "redelivered",
        "unusable",
        "repeated_items",
        "dps_mismatches",
        "zero_prices",
    ]
    assert collect_sorted_tuples(audit_df, *count_columns) == [(6, 4, 3, 1, 1, 2)]


def test_schema_drift_distinguishes_null_missing_and_json_string_fields(run):
    body = [
        {"id": 1, "colour": None},
        {"id": 2, "colour": '{"shade": 1}'},
        {"id": 3, "attributes": {"7": {}}},
    ]
    drift_df = run("payload_schema_drift", payloads=[payload(1, body)] * 2)
    assert collect_sorted_tuples(
        drift_df, "path", "present_count", "null_count", "missing_count", "known"
    ) == [
        ("attributes", 1, 0, 2, True),
        ("attributes.7", 1, 0, 2, False),
        ("colour", 2, 1, 1, False),
        ("id", 3, 0, 0, True),
    ]


def test_prediction_error_is_grouped_by_age_with_sentinel_for_future_dates(run):
    predictions = [
        (400, "2024-03-18"),
        (200, "2024-03-18"),
        (50, "2024-03-21"),
        (0, "2024-03-18"),
    ]
    body = [
        element(
            listing(item, item, price=100),
            price_prediction=prediction,
            price_prediction_date=prediction_date,
        )
        for item, (prediction, prediction_date) in enumerate(predictions)
    ]
    errors_df = run("price_prediction_error", payloads=[payload(1, body)])
    assert collect_sorted_tuples(
        errors_df,
        "guess_age_days",
        "listing_count",
        "mean_abs_log_error",
        "median_ratio",
        "under_half",
    ) == [
        (-1, 1, pytest.approx(math.log(2)), 2, 0),
        (2, 2, pytest.approx(1.5 * math.log(2)), 0.375, 1),
    ]


def test_price_change_ends_offer_and_open_offers_remain_at_risk(run):
    # Item 3 is delisted after one day. Item 2 is repriced after three days, and its new offer is less than a day old.
    survival_df = run(
        "time_on_market",
        listings=make_hourly_pools({0: [5, 5, 5, 5], 30: [5, 5, 5], 72: [5, 5, 6]}),
    )
    assert collect_sorted_tuples(
        survival_df, "day_count", "at_risk", "ended", "still_offered"
    ) == [
        (1, 4, 1, pytest.approx(0.75)),
        (3, 3, 1, pytest.approx(0.5)),
    ]


def test_price_index_uses_latest_pool_per_day(run):
    index_df = run(
        "price_index_daily",
        listings=make_hourly_pools(
            {0: [10, 30, 50, 900], 24: [1, 1], 25: [20, 60, 70]}
        ),
    )
    actual = collect_sorted_tuples(
        index_df,
        "listed_on",
        "dps_band",
        "offer_count",
        "lowest_price",
        "median_price",
        "price_index",
    )
    assert [row[1:] for row in actual] == [(31, 4, 10, 40, 100), (31, 3, 20, 60, 150)]


def test_shortlist_dominance_ignores_equal_and_zero_price_offers(run):
    shortlist_df = run(
        "offer_shortlist", listings=make_hourly_pools({0: [1, 1, 2, 3, 4, 0]})
    )
    assert collect_sorted_tuples(shortlist_df, "price", "beaten_by") == [
        (1, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_inventory_search_size_ignores_limits(run):
    sizes_df = run("inventory_search_sizes", inventory_lines=SHEET_LINES)
    actual = collect_sorted_tuples(
        sizes_df,
        "owner_id",
        "required_count",
        "optional_count",
        "dropped_count",
        "candidate_sets",
        "status",
    )
    assert actual == [(1, 1, 5, 0, 10, "ok"), (2, 0, 1, 1, 0, "too_few_items")]


def test_item_usage_marks_required_lines_essential_and_unused_lines_surplus(run):
    usage_df = run("inventory_item_usage", inventory_lines=SHEET_LINES)
    assert collect_sorted_tuples(
        usage_df, "row_id", "set_count", "best_rank", "lowest_price", "verdict"
    ) == [
        (0, 4, 1, 71_000_000, "essential"),
        *[(row_id, 3, 1, 71_000_000, "useful") for row_id in (1, 2, 3)],
        (4, 3, 2, 111_000_000, "useful"),
        (5, 0, None, None, "surplus"),
        (6, 0, None, None, "no_sets"),
    ]
