"""Disk and memory footprint tests: jobs should prune rows before sorting, shuffling or persisting them."""

import math
import time
from dataclasses import replace
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, input_file_name, lit, sequence

from setsearch.functions.slots import get_slot_column_names
from setsearch.operators import partners, pools, ranking, search
from setsearch.operators.pricing import get_priced_offers
from setsearch.operators.search import get_top_sets
from setsearch.operators.sharing import compute_once_per_distinct_input
from setsearch.operators.tiers import filter_counts, build_tier_search
from setsearch.plans import custom_searches, reports, requests, tier_studies, what_if
from setsearch.runtime import materialize, materialize_with_shuffle_cleanup, spread
from setsearch.sources import set_store, warehouse
from setsearch.sources.sinks import GroupTable
from setsearch.sources.tables import InputTables
from tests.made_up import START, listing, make_settings_tables, make_tier
from tests.support import collect_sorted_tuples, write_tables
from tests.test_data_movement import shuffled
from tests.test_set_store import get_total_file_size, make_random_pool

NUM_OFFERS = 16
NUM_SETS = math.comb(NUM_OFFERS, 4)


@pytest.fixture
def tables(spark, tmp_path) -> InputTables:
    """Create one pool in which every set qualifies, with requests from a buyer who owns nothing and one who owns two items."""
    request = {
        "market_id": 1,
        "category": "HeatSink",
        "requested_at": START,
        "set_size": 4,
    }
    rows_by_table = make_settings_tables() | {
        "tiers": [
            make_tier(
                "only", min_dps=0.0, max_price=10**10, score_floor=0, target_score=0
            )
        ],
        "listings": make_random_pool(NUM_OFFERS),
        "owned_items": [
            listing(row_id, row_id, owner_id=7, contract_id="owned")
            for row_id in (100, 101)
        ],
        "search_requests": [
            request | {"request_id": 1},
            request | {"request_id": 2, "owner_id": 7},
        ],
    }
    return InputTables(
        spark, write_tables(tmp_path / "in", refresh_log=[], **rows_by_table)
    )


@pytest.fixture
def bucketed(monkeypatch):
    """Force set stores to use multiple buckets and disable broadcasting of their searches."""
    monkeypatch.setattr(warehouse, "BUCKET_SETS", 1)
    monkeypatch.setattr(set_store.buckets, "MOST_BUCKETS", 2)
    monkeypatch.setattr(set_store, "BROADCAST_ROWS", 0)


@pytest.fixture
def short_reports(monkeypatch) -> list:
    """Limit reports to 20 stored sets and return a list that captures the DataFrames ranked for them."""
    monkeypatch.setattr(set_store.StoredSets.cheapest, "__defaults__", (20,))
    return spy_on_rankings(monkeypatch, set_store)


def spy_on_rankings(monkeypatch, module) -> list:
    """Patch ``first_n`` in ``ranking`` and ``module``, and return a list that captures each input DataFrame."""
    ranking_inputs = []
    original_first_n = ranking.first_n
    for target_module in (ranking, module):
        monkeypatch.setattr(
            target_module,
            "first_n",
            lambda df, *args: ranking_inputs.append(df) or original_first_n(df, *args),
            raising=False,
        )
    return ranking_inputs


@pytest.mark.parametrize(
    "step",
    [lambda listings, _: get_priced_offers(listings), filter_counts],
    ids=["price", "count"],
)
def test_per_pool_steps_share_one_shuffle_unless_pool_is_oversized(
    spark, world, capsys, monkeypatch, step
):
    tables = InputTables(spark, world)
    single_shuffle_df = step(tables.listings, tables.tiers)
    assert len(shuffled(single_shuffle_df, capsys)) == 1
    monkeypatch.setattr(pools, "GATHERED_POOL", 3)
    multi_shuffle_df = step(tables.listings, tables.tiers)
    assert (
        len(shuffled(multi_shuffle_df, capsys)) > 1
        and collect_sorted_tuples(single_shuffle_df)
        == collect_sorted_tuples(multi_shuffle_df, *single_shuffle_df.columns)
        != []
    )


def test_skewed_pool_reports_prune_stored_sets_before_sorting(
    tables, bucketed, monkeypatch
):
    store = tables.warehouse(None).upgrade_sets
    requests_df = requests.resolve_requests(tables)
    entries = requests.store_requested_searches(
        requests_df, tables, store, requests_df.select("request_id")
    )
    columns = [
        "request_id",
        "set_rank",
        "item_1",
        "item_2",
        "item_3",
        "item_4",
        "score",
        "total_price",
    ]
    expected = collect_sorted_tuples(
        get_top_sets(store.read(), ["request_id"], 20), *columns
    )
    ranking_inputs = spy_on_rankings(monkeypatch, set_store)
    for searches_per_salt in (64, 1):
        monkeypatch.setattr(set_store, "SEARCHES_PER_SALT", searches_per_salt)
        assert (
            collect_sorted_tuples(
                store.open(entries).cheapest("score_floor", 20), *columns
            )
            == expected
        )
    assert (
        len(expected) == 40 and max(df.count() for df in ranking_inputs) < NUM_SETS / 10
    )


def test_report_rows_are_stored_encoded_and_legacy_format_is_readable(
    spark, tables, tmp_path
):
    reports.cheapest_sets(spark, tables.folder, tmp_path / "packed")
    encoded_table, legacy_table = (
        tables.warehouse(tmp_path / name).pool_reports for name in ("packed", "plain")
    )
    report_df = encoded_table.read().drop(
        *get_slot_column_names(encoded_table.read(), "contract")
    )
    plain_table = GroupTable(
        spark,
        legacy_table.path,
        report_df.schema.toDDL(),
        key=legacy_table.key,
        index_schema=legacy_table.index_schema,
    )
    plain_table.replace(report_df, encoded_table.index())
    encoded_size, plain_size = (
        get_total_file_size(table.read().select(input_file_name()).distinct().first())
        for table in (encoded_table, plain_table)
    )
    assert encoded_size < 0.9 * plain_size
    legacy_table.compact()
    assert (
        collect_sorted_tuples(legacy_table.read(), *report_df.columns)
        == collect_sorted_tuples(report_df)
        and report_df.count() == NUM_SETS
    )


def test_materialize_with_shuffle_cleanup_removes_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    materialized_df = materialize_with_shuffle_cleanup(
        spark.range(100).repartition(3, "id")
    )
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert (
        not list_shuffle_files() - files_before
        and materialized_df.sparkSession is spark
    )
    baseline_df = spark.range(100).repartition(3, "id")
    assert (
        collect_sorted_tuples(materialize(baseline_df))
        == collect_sorted_tuples(materialized_df)
        and list_shuffle_files() - files_before
    )


def test_large_top_n_sorts_only_slightly_more_than_n_sets(tables, monkeypatch):
    full_search = build_tier_search(tables.listings, tables.tiers)
    n = 250
    expected = collect_sorted_tuples(
        get_top_sets(full_search.sets(), full_search.by, n)
    )
    ranking_inputs = spy_on_rankings(monkeypatch, search)
    assert (
        collect_sorted_tuples(replace(full_search, pilot_above=0).cheapest(n))
        == expected
    )
    assert len(expected) == n and [df.count() < 1.3 * n for df in ranking_inputs] == [
        True
    ]


def test_price_ceiling_keeps_all_tied_sets(tables, monkeypatch):
    monkeypatch.setattr(search, "WINDOW_ROWS", 300)
    bundle_search = build_tier_search(
        tables.listings.withColumn("contract_id", lit("1")), tables.tiers
    )
    assert collect_sorted_tuples(
        replace(bundle_search, pilot_above=0).cheapest(250)
    ) == collect_sorted_tuples(
        get_top_sets(bundle_search.sets(), bundle_search.by, 250)
    )


def test_seller_item_candidates_are_pruned_to_partners_in_cheapest_sets(
    spark, tables, monkeypatch
):
    candidate_dfs = []
    original_cheapest = search.Search.cheapest
    monkeypatch.setattr(
        search.Search,
        "cheapest",
        lambda self, n: candidate_dfs.append(self.candidates)
        or original_cheapest(self, n),
    )
    monkeypatch.setattr(partners, "ITEMS_PER_SALT", 1)
    pruned_result = collect_sorted_tuples(
        what_if.seller_break_even(spark, tables.folder)
    )
    assert candidate_dfs[-1].count() == 2 * 4
    monkeypatch.setattr(partners, "SHARED_SETS", 0)
    assert (
        collect_sorted_tuples(what_if.seller_break_even(spark, tables.folder))
        == pruned_result
    )
    assert candidate_dfs[-1].count() == 2 * (NUM_OFFERS + 1)


def test_shared_results_are_not_shuffled_when_joined_to_few_requests(spark, capsys):
    def compute_results(distinct_df):
        return spread(distinct_df, "id").select(
            "id", explode(sequence(lit(0), "wish")).alias("line")
        )

    requests_df = spark.range(12).withColumn("wish", col("id") % 4)
    results_df = compute_once_per_distinct_input(
        requests_df, "id", ["wish"], compute_results
    )
    assert not any("line" in columns for columns in shuffled(results_df, capsys))
    assert collect_sorted_tuples(results_df) == collect_sorted_tuples(
        compute_results(requests_df)
    )


def test_pools_are_not_grouped_per_limit_pair(spark, tables, capsys):
    tuning_df = tier_studies.tier_limit_tuning(spark, tables.folder)
    assert not any(
        "taken_at" in columns and "dps_raise" in columns
        for columns in shuffled(tuning_df, capsys)
    )
    assert (
        collect_sorted_tuples(
            tuning_df, "candidate_sets", "pools_reported", "pools_matched"
        )
        == [(NUM_SETS, 1, 1)] * 12
    )


def test_stored_search_uses_separate_price_ceiling_per_target(
    spark, tables, short_reports
):
    sets = collect_sorted_tuples(
        build_tier_search(tables.listings, tables.tiers).sets(), "total_price", "score"
    )
    targets = [0.0, sorted(score for _, score in sets)[-NUM_SETS // 4]]
    report_df = custom_searches.stored_custom_market_sets(
        spark, tables.folder, targets=targets
    )
    expected = [
        (target, NUM_SETS, *row)
        for target in targets
        for row in [s for s in sets if s[1] >= target][:20]
    ]
    assert (
        collect_sorted_tuples(
            report_df, "target", "stored_sets", "total_price", "score"
        )
        == expected
    )
    assert max(df.count() for df in short_reports) < NUM_SETS / 10


def test_published_rows_omit_contracts_text_on_write(spark, tables, tmp_path):
    assert collect_sorted_tuples(
        reports.republish_reports(spark, tables.folder, tmp_path / "out"), "set_count"
    ) == [(NUM_SETS,)]
    assert (
        spark.read.parquet(f"{tmp_path}/out/published/rows")
        .dropna(subset="contracts")
        .isEmpty()
    )
    rows = collect_sorted_tuples(
        reports.read_reports(tables.warehouse(tmp_path / "out").published),
        "members",
        "contracts",
    )
    assert all(
        contracts == str([item.split("/")[1] for item in members.split(",")])
        for members, contracts in rows
    )


def test_upgrade_report_prunes_sets_above_baseline_before_sorting(
    spark, tables, short_reports
):
    owned_items = [
        listing(row_id, row_id, owner_id=7, contract_id="owned", damage=1.01, rof=0.99)
        for row_id in range(100, 104)
    ]
    write_tables(Path(tables.folder), owned_items=owned_items)
    prices = sorted(
        map(
            sum,
            combinations(
                [row["price"] for row in make_random_pool(NUM_OFFERS)] + [0] * 4, 4
            ),
        )
    )
    upgrades_df = requests.upgrade_sets(spark, tables.folder)
    assert collect_sorted_tuples(upgrades_df, "set_rank", "total_price") == [
        *enumerate(prices[:20], 1)
    ]
    assert max(df.count() for df in short_reports) < NUM_SETS / 10
