import itertools
import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col

from setsearch.functions import numeric, prices, ranges, scoring, slots, text, times
from setsearch.sources.files import create_literal_df


def evaluate(spark, expression, schema: str, rows) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_literal_df(spark, rows, schema).select(expression).collect()
    ]


def assert_evaluates_to(spark, expression, schema: str, cases: dict) -> None:
    assert evaluate(spark, expression, schema, cases) == list(cases.values())


def test_penalty_curve(spark):
    expected = [
        1,
        0.8691199808003975,
        0.5705831435105602,
        0.28295515402326105,
        0.10599264974270436,
    ]
    assert [scoring.penalty(steps) for steps in range(5)] == pytest.approx(
        expected, abs=1e-15
    )
    assert evaluate(
        spark, scoring.penalty(col("steps")), "steps INT", range(5)
    ) == pytest.approx(expected, abs=1e-15)


def test_rank_in_array_breaks_ties_by_earlier_slot(spark):
    rows = [([1.0, 3.0, 1.0, 3.0], slot) for slot in range(1, 5)]
    for descending, expected_ranks in ((True, [3, 1, 4, 2]), (False, [1, 3, 2, 4])):
        rank = scoring.rank_in_array(col("values"), col("slot"), descending)
        assert (
            evaluate(spark, rank, "values ARRAY<DOUBLE>, slot INT", rows)
            == expected_ranks
        )


def test_binomial_coefficient_is_exact_within_bigint_range(spark):
    cases = {
        (n, k): math.comb(n, k)
        for n, k in [*itertools.product(range(7), repeat=2), (120_000, 4), (66, 33)]
    }
    cases |= {(5, -1): 0, (200_000, 4): None, (10**12, 6): None}
    assert_evaluates_to(
        spark,
        numeric.binomial_coefficient(col("n"), col("k")),
        "n BIGINT, k INT",
        cases,
    )


def test_is_finite(spark):
    cases = {
        1.5: True,
        -1e308: True,
        math.nan: False,
        math.inf: False,
        -math.inf: False,
        None: None,
    }
    assert_evaluates_to(spark, numeric.is_finite("x"), "x DOUBLE", cases)


def test_round6_half_up_rounds_ties_away_from_zero(spark):
    cases = {
        1 / 128: 0.007813,
        -1 / 128: -0.007813,
        3.0779994: 3.077999,
        0.0: 0.0,
        1e300: 1e300,
        None: None,
    }
    assert_evaluates_to(spark, numeric.round6_half_up(col("x")), "x DOUBLE", cases)


def test_log_bucket_is_non_decreasing(spark):
    buckets = evaluate(
        spark,
        numeric.log_bucket("x"),
        "x DOUBLE",
        [-1e300, -7.0, -0.01, 0.0, 0.01, 1.0, 1.1, 9e9, 1e300],
    )
    assert buckets == sorted(buckets)


def test_rank_and_prefix_share_one_node_iff_rank_is_within_prefix(spark):
    node_arrays = array(
        ranges.nodes_holding(col("rank"), 5), ranges.nodes_up_to(col("rank"), 5)
    )
    nodes_by_rank = dict(
        enumerate(evaluate(spark, node_arrays, "rank BIGINT", range(32)))
    )
    for rank, prefix in itertools.product(range(1, 32), range(32)):
        assert len(set(nodes_by_rank[rank][0]) & set(nodes_by_rank[prefix][1])) == (
            rank <= prefix
        )


def test_combined_price_is_truncated(spark):
    cases = {
        (390_000_000.75, 100.0): 900_000_000,
        (0.0, 1e7): 51 * 10**12,
        (None, 1.0): None,
    }
    assert_evaluates_to(
        spark,
        prices.combined_price(col("isk"), col("plex")),
        "isk DOUBLE, plex DOUBLE",
        cases,
    )


def test_convert_unit_price(spark):
    cases = {
        (1.25, "billion isk"): 1_250_000_000,
        (200.0, "plex, or a million"): 200_000_000,
        (10.0, None): 51_000_000,
        (500.9, ""): 500,
        (-7.9, "Million ISK"): -7,
        (2e6, "billion"): None,
        (math.nan, "isk"): None,
    }
    assert_evaluates_to(
        spark,
        prices.convert_unit_price(col("amount"), col("unit")),
        "amount DOUBLE, unit STRING",
        cases,
    )


def test_parse_leading_number(spark):
    # Synthetic malformed numbers, which should parse to null.
    cases = dict.fromkeys(
        [" 1.1 x", "1,1 x", "1.1x", "NaN", "1e3", ".5", "1.", "1.1\n", "", None]
    )
    assert_evaluates_to(
        spark,
        text.parse_leading_number("x"),
        "x STRING",
        cases | {"1.13 x": 1.13, "-2  % extra": -2.0, "+31": 31.0},
    )


def test_report_text_formatting(spark):
    assert_evaluates_to(
        spark,
        text.format_report_title("size", "target"),
        "size INT, target INT",
        {(4, 3350): "4 Set: DPS 3350"},
    )
    assert_evaluates_to(
        spark,
        text.price_text("x"),
        "x BIGINT",
        {0: "0", 399_999_999_999_996: "399,999,999,999,996"},
    )
    assert_evaluates_to(
        spark, text.item_key(col("x"), "shop/"), "x BIGINT", {7: "shop/7/"}
    )


def test_display_columns_skip_null_slots(spark):
    schema = "item_1 STRING, item_2 STRING, item_3 STRING, contract_1 STRING, contract_2 STRING, contract_3 STRING"
    sets_df = create_literal_df(spark, [("b", "a", None, "7", "", None)], schema)
    display_df = slots.with_display_columns(sets_df).select(
        "members",
        "contracts",
        slots.canonical_set_key(sets_df),
        slots.member_array(sets_df, "item"),
    )
    assert tuple(display_df.first()) == ("b,a", "['7', '']", "a,b", ["b", "a"])


def test_refresh_label_round_trips_in_session_time_zone_dst_gap(spark):
    label = "[31.03.24] Time - 02_30_05"
    assert_evaluates_to(
        spark,
        times.refresh_label("x"),
        "x TIMESTAMP_NTZ",
        {datetime(2024, 3, 31, 2, 30, 5, 999_999): label},
    )
    # Synthetic malformed labels, which should parse to null.
    cases = dict.fromkeys(
        [
            f" {label}",
            f"{label}\n",
            label * 2,
            "[30.02.24] Time - 01_00_00",
            "[01.02.24] Time - 01_00_60",
        ]
    )
    assert_evaluates_to(
        spark,
        times.parse_refresh_label(col("x")),
        "x STRING",
        cases | {label: datetime(2024, 3, 31, 2, 30, 5)},
    )


def test_seconds_between_rounds_down(spark):
    start = datetime(2024, 3, 31, 1)
    cases = {
        (start, datetime(2024, 3, 31, 4, 0, 0, 999_999)): 10_800,
        (start, datetime(2024, 3, 31, 0, 59, 59, 999_999)): -1,
    }
    assert_evaluates_to(
        spark,
        times.seconds_between(col("a"), col("b")),
        "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
        cases,
    )


def test_iso_dates_are_parsed_strictly(spark):
    cases = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024-02-09 ", "2024-02-09T00", None]
    )
    assert_evaluates_to(spark, times.parse_iso_date(col("x")), "x STRING", cases)
