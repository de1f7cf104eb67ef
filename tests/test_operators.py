"""Compare operators that split large groups with plain Python, using thresholds low enough to force splitting."""

import itertools
import random
import statistics
from datetime import timedelta
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, lit, sequence, when

from setsearch.operators import dominance, ranking
from setsearch.operators.components import connected_components
from setsearch.operators.dominance import assign_dominance_layers, k_skyband
from setsearch.operators.learning import fit_linear, k_means
from setsearch.operators.neighbours import find_nearest_neighbours
from setsearch.operators.peers import filter_rarely_undercut
from setsearch.operators.pools import (
    get_current_pools,
    filter_listings_by_pools,
    with_pool_as_of,
)
from setsearch.operators.ranking import (
    median_per_group,
    with_row_number,
    with_preceding_aggregates,
    top_per,
    with_lag_and_lead,
)
from setsearch.operators.sharing import compute_once_per_distinct_input
from setsearch.runtime import join_summary
from setsearch.sources.tables import InputTables
from tests.exhaustive import dominates, distance, group_by, compute_pareto_layers
from tests.made_up import START, listing, generate_item_stats
from tests.support import make_df, session_settings, collect_sorted_tuples, write_tables


def offers(count: int, seed: int = 0) -> list[dict]:
    """Generate offers in one large group and two small ones, with many ties."""
    rng = random.Random(seed)
    return [
        {
            "row_id": row_id,
            "group": rng.choice("aaaaaaaabc"),
            "price": rng.choice([1, 7, 1000]) * rng.randrange(1, 30),
            **generate_item_stats(rng),
        }
        for row_id in range(count)
    ]


def get_other_rows_in_group(rows: list[dict], row: dict) -> list[dict]:
    return [
        other for other in rows if other["group"] == row["group"] and other is not row
    ]


@pytest.mark.parametrize("window_rows", [0, 50, 200])
def test_range_bucketed_windows_match_unbucketed_windows(
    spark, monkeypatch, window_rows
):
    monkeypatch.setattr(ranking, "WINDOW_ROWS", window_rows)
    rows = offers(200)
    sparse_price = when(col("price") > 20_000, col("price"))
    result = with_preceding_aggregates(
        make_df(spark, rows),
        ["group"],
        ["row_id"],
        total=(F.sum, col("price")),
        top=(F.max, sparse_price),
    )
    result = with_lag_and_lead(
        with_row_number(result, ["group"], ["row_id"], "place"),
        ["group"],
        "row_id",
        "price",
    )
    expected = []
    for group in group_by(rows, itemgetter("group")).values():
        prices = [row["price"] for row in group]
        for i, (row, lag_price, lead_price) in enumerate(
            zip(group, [None, *prices], [*prices[1:], None])
        ):
            running_max = max(
                (price for price in prices[:i] if price > 20_000), default=None
            )
            expected.append(
                (
                    row["row_id"],
                    i + 1,
                    sum(prices[:i]),
                    running_max,
                    lag_price,
                    lead_price,
                )
            )
    assert collect_sorted_tuples(
        result, "row_id", "place", "total", "top", "previous", "next"
    ) == sorted(expected)


def test_range_buckets_are_balanced_when_all_sort_keys_tie(spark):
    df = spark.range(ranking.WINDOW_ROWS + 1).withColumns(
        {"group": lit("a"), "price": lit(0)}
    )
    sizes = [
        count
        for _, count in ranking._try_assign_range_buckets(df, ["group"], ["price"])
        .groupBy("_stripe")
        .count()
        .collect()
    ]
    assert len(sizes) >= 8 and max(sizes) < 2 * min(sizes)


def test_medians_are_exact(spark):
    small_groups = {
        "one": [5],
        "two": [1, 10**12],
        "close": [10**9, 10**9 + 1, 10**9 + 2, 10**9 + 7],
        "tied": [3, 3, 3, 9],
    }
    groups = small_groups | {
        name: [row["price"] for row in rows]
        for name, rows in group_by(offers(301), itemgetter("group")).items()
    }
    df = make_df(
        spark,
        [
            {"group": name, "price": price}
            for name, prices in groups.items()
            for price in prices
        ],
    )
    assert dict(
        collect_sorted_tuples(median_per_group(df, ["group"], "price", "median"))
    ) == {name: statistics.median(prices) for name, prices in groups.items()}


def test_large_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    top_per(make_df(spark, offers(6_000)), ["group"], ["price"], 5_000).explain()
    assert "row_number(), 5000, Partial" in capsys.readouterr().out


def test_pool_as_of_join_is_inclusive_with_microsecond_precision(spark):
    listings = make_df(
        spark,
        [listing(day, day, taken_at=START + timedelta(day)) for day in (0, 9)],
        "listings",
    )
    offsets = [
        timedelta(microseconds=-1),
        timedelta(0),
        timedelta(9, microseconds=-1),
        timedelta(30),
    ]
    request_rows = [
        {
            "request_id": n,
            "market_id": 1,
            "category": "HeatSink",
            "requested_at": START + offset,
        }
        for n, offset in enumerate(offsets)
    ]
    requests = make_df(
        spark,
        [*request_rows, request_rows[3] | {"request_id": 4, "market_id": 2}],
        "search_requests",
    )
    actual = collect_sorted_tuples(
        with_pool_as_of(requests, "requested_at", listings), "request_id", "taken_at"
    )
    assert actual == list(enumerate([None, START, START, START + timedelta(9), None]))


def test_pool_timestamp_filter_is_pushed_down_to_scan(spark, tmp_path, capsys):
    rows = [
        listing(day, day, taken_at=START + timedelta(day, microseconds=1))
        for day in (0, 11)
    ]
    listings = InputTables(spark, write_tables(tmp_path, listings=rows)).listings
    current_listings = filter_listings_by_pools(listings, get_current_pools(listings))
    current_listings.explain("formatted")
    assert (
        "GreaterThanOrEqual(taken_at,2024-03-31T02:30:00.000001)"
        in capsys.readouterr().out
    )
    assert collect_sorted_tuples(current_listings, "row_id") == [(11,)]


def test_duplicate_inputs_are_computed_once_and_share_results(spark):
    inputs_by_id = {
        request_id: [3, 3, None, request_id][request_id % 4] for request_id in range(40)
    }
    requests = make_df(
        spark,
        [
            {"asker": request_id, "wish": value}
            for request_id, value in inputs_by_id.items()
        ],
    )
    input_counts = []

    def compute(df):
        input_counts.append(df.count())
        return df.select("asker", explode_outer(sequence(lit(1), "wish")).alias("line"))

    result = compute_once_per_distinct_input(
        requests, "asker", ["wish"], compute, askers_per_salt=3
    )
    assert input_counts == [len(set(inputs_by_id.values()))]
    assert collect_sorted_tuples(result) == collect_sorted_tuples(compute(requests))


def test_k_skyband_is_exact_with_prefiltering(spark):
    rows = offers(1_200)
    dominator_counts = [
        (
            row["row_id"],
            sum(dominates(other, row) for other in get_other_rows_in_group(rows, row)),
        )
        for row in rows
    ]
    result = k_skyband(make_df(spark, rows), ["group"], k=4, sieve_above=10)
    assert collect_sorted_tuples(result, "row_id", "beaten_by") == [
        (row_id, count) for row_id, count in dominator_counts if count < 4
    ]


def test_dominance_layers_are_exact_across_multiple_blocks(spark):
    rows = offers(150)
    rows += [row | {"row_id": -i - 1} for i, row in enumerate(rows[:40])]
    expected = [
        pair
        for group in group_by(rows, itemgetter("group")).values()
        for pair in compute_pareto_layers(group).items()
    ]
    layers = assign_dominance_layers(make_df(spark, rows), ["group"], block_size=32)
    assert collect_sorted_tuples(layers, "row_id", "layer_no") == sorted(expected)


@pytest.mark.parametrize("one_in", [1, 20])
def test_peer_counts_are_exact(spark, one_in):
    rows = [
        row | {"dps": round(row["dps"] - 27, row["row_id"] % 3)} for row in offers(900)
    ]
    expected = []
    for row in rows:
        peers = [
            other
            for other in get_other_rows_in_group(rows, row)
            if row["dps"] - 0.5 <= other["dps"] <= row["dps"] + 0.5
        ]
        cheaper_count = sum(peer["price"] < row["price"] for peer in peers)
        if one_in * cheaper_count <= len(peers):
            expected.append((row["row_id"], len(peers), cheaper_count))
    result = filter_rarely_undercut(make_df(spark, rows), ["group"], 0.5, one_in)
    assert (
        collect_sorted_tuples(result, "row_id", "peer_count", "cheaper_peers")
        == expected
    )


def make_skewed_points() -> list[dict]:
    """Generate scattered points, with a third tightly clustered in one shop and one group that has a single shop."""
    rng = random.Random(1)
    rows = [
        row
        | {
            "shop": 0 if row["group"] == "c" else rng.randrange(4),
            "item": row["row_id"] // 2,
        }
        for row in offers(200)
    ]
    hotspot = {"group": "a", "shop": 9, "damage": 1.13, "rof": 0.88}
    rows += [
        rows[0]
        | hotspot
        | {"row_id": row_id, "item": row_id, "cpu": 30 + row_id % 40 * 0.001}
        for row_id in range(200, 300)
    ]
    return list({(row["shop"], row["item"]): row for row in rows}.values())


def test_grid_nearest_neighbours_are_exact(spark):
    rows = make_skewed_points()
    expected = []
    for row in rows:
        ranked = sorted(
            (round(distance(row, other) ** 2, 6), other["row_id"])
            for other in get_other_rows_in_group(rows, row)
        )
        expected += [
            (row["row_id"], rank, row_id)
            for rank, (_, row_id) in enumerate(ranked[:3], 1)
        ]
    result = find_nearest_neighbours(
        make_df(spark, rows),
        make_df(spark, rows),
        ["group"],
        ["row_id"],
        k=3,
        cell_points=30,
    )
    assert collect_sorted_tuples(
        result.select(col("query.row_id").alias("query_id"), "rank", "point.row_id")
    ) == sorted(expected)


def test_approximate_nearest_neighbour_is_within_tolerance(spark):
    rows = make_skewed_points()
    pairs = find_nearest_neighbours(
        make_df(spark, rows),
        make_df(spark, rows),
        ["group"],
        ["shop", "item"],
        slack=0.2,
        cell_points=60,
    ).collect()
    distances = {pair.query.row_id: distance(pair.query, pair.point) for pair in pairs}
    for row in rows:
        eligible = [
            other
            for other in get_other_rows_in_group(rows, row)
            if other["shop"] != row["shop"] and other["item"] != row["item"]
        ]
        if eligible:
            min_distance = min(distance(row, other) for other in eligible)
            assert (
                min_distance
                <= distances.pop(row["row_id"])
                <= 1.2 * min_distance + 1e-3
            )
    assert not distances


def test_connected_components_on_long_chain_and_large_star(spark):
    nodes = random.Random(0).sample(range(30_000), 30_000)
    chain, star = nodes[:20_000], nodes[20_000:-2]
    edges = [
        *itertools.pairwise(chain),
        *[(star[0], leaf) for leaf in star],
        nodes[-2:],
        nodes[-2:],
    ]
    labels = connected_components(
        make_df(spark, [{"a": a, "b": b} for a, b in edges])
    ).collect()
    components = [
        sorted(row.node for row in rows)
        for rows in group_by(labels, itemgetter("component")).values()
    ]
    assert sorted(components) == sorted(map(sorted, [chain, star, nodes[-2:]]))


def test_k_means_clusters_each_group_independently(spark):
    rows = [
        {
            "group": group,
            "x": group * (centre + i / 10),
            "side": side,
            "cluster": side if i < 6 else 1 - side,
        }
        for group in (1, 50)
        for side, centre in enumerate((-5, 5))
        for i in range(10)
    ]
    assert (
        k_means(make_df(spark, rows), ["group"], ["x"], k=3)
        .where("cluster != side")
        .isEmpty()
    )


def test_join_summary_uses_skew_join_for_hot_key(spark, capsys):
    session = spark.newSession()
    aqe_settings = {
        "autoBroadcastJoinThreshold": -1,
        "advisoryPartitionSizeInBytes": "8k",
    }
    for name, value in {
        **aqe_settings,
        "skewJoin.skewedPartitionThresholdInBytes": "16k",
    }.items():
        session.conf.set(f"spark.sql.adaptive.{name}", value)
    df = session.range(0, 90_000, numPartitions=8).withColumn(
        "key", when(col("id") % 9 > 0, 0).otherwise(col("id"))
    )
    joined = join_summary(df, df.groupBy("key").count(), ["key"])
    assert joined.toArrow().num_rows == 90_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_salted_top_n_is_exact_and_preserves_session_config(spark):
    config_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    df = spark.range(500).withColumn("group", col("id") % 2)
    with session_settings(spark, {config_key: "2"}):
        top_df = ranking.top_per(df, ["group"], [-col("id")], 3)
        assert collect_sorted_tuples(top_df, "id", "rank") == [
            (494, 3),
            (495, 3),
            (496, 2),
            (497, 2),
            (498, 1),
            (499, 1),
        ]
        assert spark.conf.get(config_key) == "2"


def test_stale_market_does_not_widen_scan_to_intermediate_days(spark, tmp_path, capsys):
    rows = [listing(day, day, taken_at=START + timedelta(day)) for day in range(9)] + [
        listing(9, 9, market_id=2)
    ]
    listings = InputTables(spark, write_tables(tmp_path, listings=rows)).listings
    filter_listings_by_pools(listings, get_current_pools(listings)).explain("formatted")
    plan = capsys.readouterr().out
    for timestamp in ("2024-03-20T02:30", "2024-03-28T02:30"):
        assert (
            f"And(GreaterThanOrEqual(taken_at,{timestamp}),LessThanOrEqual(taken_at,{timestamp}))"
            in plan
        )


def test_dominance_layer_passes_grow_in_size_for_large_group(spark, monkeypatch):
    rng = random.Random(0)
    writes = []
    original_carry_over = dominance.carry_over
    rows = [
        {
            "pool": 1,
            "row_id": row_id,
            "price": rng.randrange(50),
            **generate_item_stats(rng),
        }
        for row_id in range(150)
    ]
    monkeypatch.setattr(
        dominance, "carry_over", lambda df: writes.append(1) or original_carry_over(df)
    )
    layers = assign_dominance_layers(make_df(spark, rows), ["pool"], block_size=10)
    assert (
        dict(collect_sorted_tuples(layers, "row_id", "layer_no"))
        == compute_pareto_layers(rows)
        and len(writes) == 1 + 4
    )


def test_fit_linear_fits_small_dataset_and_logs_fallback(spark, caplog):
    train_df = spark.range(10)
    x = col("id")
    fallback = lit(-1.0)
    assert train_df.select(fit_linear(train_df, [x], x / 10, fallback)).tail(1)[0][
        0
    ] == pytest.approx(0.9, abs=0.15)
    assert not caplog.messages
    assert (
        fit_linear(train_df, [x], lit(2.0), fallback) is fallback
        and "using a fallback" in caplog.text
    )
