"""Tests for report and analysis jobs on one small synthetic market with hand-computed expected values.

All items have identical stats, so any four reach the target score and reports are ordered by price, then by row.
"""

from datetime import timedelta

import pytest

from setsearch.cli import discover_jobs
from tests.made_up import START, answer, listing, payload, pool
from tests.support import collect_sorted_tuples, write_tables

NEXT_DAY = START + timedelta(1)
MARKET_KEY = (1, "HeatSink")
# Expected scores for sets of four, three and zero items.
FOUR, THREE, NONE = (
    pytest.approx(score, abs=0.01) for score in (3470.61, 3292.37, 1886.00)
)


def offers(
    first_row_id: int, taken_at, *offer_specs: tuple[str, str, int]
) -> list[dict]:
    return [
        listing(
            row_id,
            item,
            item_id=item,
            contract_id=contract,
            price=price,
            taken_at=taken_at,
        )
        for row_id, (item, contract, price) in enumerate(offer_specs, first_row_id)
    ]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a job on two daily snapshots and collects the given columns.

    A and B share one contract. On day two, B's row has an inconsistent contract price, C's price rises,
    E is delisted, and F and an invalid listing X are added.
    """
    day1_rows = offers(
        0,
        START,
        ("A", "1", 1000),
        ("B", "1", 1000),
        ("C", "2", 200),
        ("D", "3", 300),
        ("E", "4", 300),
    )
    day2_rows = offers(
        10,
        NEXT_DAY,
        ("A", "1", 1000),
        ("B", "1", 9999),
        ("C", "2", 500),
        ("D", "3", 300),
        ("F", "5", 100),
    )
    invalid_row = listing(
        20, "X", item_id="X", contract_id="6", price=1, taken_at=NEXT_DAY, rof=None
    )
    tier = {
        "tier_name": "t",
        "category": "HeatSink",
        "set_size": 4,
        "min_dps": 0.0,
        "max_price": 10_000,
    }
    base_request = {
        "market_id": 1,
        "category": "HeatSink",
        "requested_at": NEXT_DAY,
        "set_size": 4,
    }
    request_overrides = [
        {"owner_id": 7},
        {"owner_id": 8},
        {"max_price": 1000},
        {"set_size": 9},
        {"market_id": 2},
        {},
    ]
    log_text_by_seq = {9: "[21.03.24] Time - 02_30_00", 2: "[25.03.24] Time - 00_00_00"}
    saved_item_ids = [
        ["D", "C", "B", "A"],
        ["A", "C", "D", "E"],
        ["A", "A"],
        ["A", "F"],
        None,
    ]
    input_dir = write_tables(
        tmp_path_factory.mktemp("market"),
        listings=[*day1_rows, *day2_rows, invalid_row, day2_rows[0]],
        tiers=[tier | {"score_floor": 3350, "target_score": 3400}],
        payloads=[
            payload(1, "["),
            answer(2, 10),
            answer(2, 10),
            payload(3, None, market_id=2),
        ],
        refresh_log=[
            {
                "seq": seq,
                "market_id": 1,
                "category": "HeatSink",
                "log_text": log_text_by_seq[seq],
            }
            for seq in log_text_by_seq
        ],
        owned_items=pool(30, owner_id=7, contract_id=None),
        search_requests=[
            base_request | overrides | {"request_id": request_id}
            for request_id, overrides in enumerate(request_overrides)
        ],
        request_pins=[
            {"request_id": 2, "item_ids": ["B", "A", "B", None]},
            {"request_id": 5, "item_ids": ["X"]},
        ],
        saved_sets=[
            day1_rows[0] | {"set_id": set_id, "item_ids": item_ids}
            for set_id, item_ids in enumerate(saved_item_ids)
        ],
    )
    return lambda job_name, *columns: collect_sorted_tuples(
        discover_jobs()[job_name](spark, input_dir), *columns
    )


def test_tier_reports(run):
    assert run("tier_reports", "set_rank", "members", "contracts", "price_text") == [
        (1, "A,B,D,F", "['1', '1', '3', '5']", "1,400"),
        (2, "A,B,C,F", "['1', '1', '2', '5']", "1,600"),
        (3, "A,B,C,D", "['1', '1', '2', '3']", "1,800"),
        (4, "A,C,D,F", "['1', '2', '3', '5']", "1,900"),
        (5, "B,C,D,F", "['1', '2', '3', '5']", "1,900"),
    ]


def test_request_admission_baseline_and_allocation(run):
    assert run(
        "request_admission", "request_id", "status", "item_count", "candidate_sets"
    ) == [
        (0, "ok", 9, 126),
        (1, "ok", 5, 5),
        (2, "ok", 4, 1),
        (3, "no_floor", None, None),
        (4, "no_pool", None, None),
        (5, "ok", 5, 5),
    ]
    assert run("free_baseline") == [(0, 7, 3350, FOUR), (1, 8, 3350, None)]
    assert run("request_allocation", "request_id", "status", "members") == [
        (2, "granted", "A,C,D,F"),
        (3, "no_set", None),
        (4, "no_set", None),
        (5, "sold_out", None),
    ]


def test_pinned_items_bypass_limits_but_must_be_valid(run):
    assert run(
        "required_item_sets",
        "request_id",
        "set_rank",
        "members",
        "contracts",
        "total_price",
    ) == [
        (2, 1, "D,F,A,B", "['3', '5', '1', '1']", 1400),
        (2, 2, "C,F,A,B", "['2', '5', '1', '1']", 1600),
        (2, 3, "C,D,A,B", "['2', '3', '1', '1']", 1800),
    ]


def test_seller_break_even_equals_buyer_savings(run):
    actual = run(
        "seller_break_even", "price_without", "partners", "partner_price", "break_even"
    )
    assert actual == [(1400, "C,D,F", 900, 500)] * 4


def test_requested_market_sets_exclude_offers_with_row_price_above_limit(run):
    actual = run(
        "requested_market_sets", "request_id", "set_rank", "members", "total_price"
    )
    assert (
        actual[:2] == [(2, 1, "A,C,D,F", 1900), (5, 1, "A,B,D,F", 1400)]
        and len(actual) == 6
    )
