"""Shuffle and write volume tests. Sets far outnumber listings, so jobs should avoid shuffling them."""

import math
import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from setsearch.operators import pricing, ranking, sampling, tiling
from setsearch.operators.tiers import build_tier_search
from setsearch.plans import inventories
from setsearch.sources import set_store
from setsearch.sources import warehouse as warehouses
from setsearch.sources.tables import InputTables
from tests.made_up import START, make_settings_tables, make_tier
from tests.support import session_settings, collect_sorted_tuples, write_tables
from tests.test_inventories import line
from tests.test_queries import check
from tests.test_set_store import get_total_file_size, make_random_pool


def shuffled(df, capsys) -> list[str]:
    """Return the input columns of each shuffle exchange in the physical plan."""
    with session_settings(
        df.sparkSession, {"spark.sql.debug.maxToStringFields": "1000"}
    ):
        df.explain("formatted")
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)


@pytest.fixture
def markets(tmp_path) -> str:
    """Write three markets, each with two refreshes of nine offers, and return the input directory."""
    pools = [
        make_random_pool(9, 9 * n, market_id=n % 3, taken_at=START + timedelta(n // 3))
        for n in range(6)
    ]
    tables = make_settings_tables() | {
        "tiers": [make_tier("only", score_floor=0, target_score=0)]
    }
    return write_tables(
        tmp_path / "in", listings=[row for pool in pools for row in pool], **tables
    )


@pytest.fixture
def search(spark, markets):
    tables = InputTables(spark, markets)
    return build_tier_search(tables.listings, tables.tiers)


@pytest.fixture
def large_stores(monkeypatch):
    """Force set stores to use multiple buckets and disable broadcasting of their searches."""
    monkeypatch.setattr(warehouses, "BUCKET_SETS", 1)
    monkeypatch.setattr(set_store.buckets, "MOST_BUCKETS", 8)
    monkeypatch.setattr(set_store, "BROADCAST_ROWS", 0)


def test_score_encoding_round_trips_exactly(spark):
    scores = [(0.0,), (1e-7,), (3350.123457,), (1e13 + 0.5,), (1e300,), (math.inf,)]
    encoded_df = set_store._encode_scores(spark.createDataFrame(scores, "score DOUBLE"))
    assert (
        collect_sorted_tuples(set_store._decode_scores(encoded_df)) == scores
        and encoded_df.where("score IS NULL").count() == 2
    )


def test_large_store_reports_match_reference_for_owners_and_skewed_keys(
    spark, world, large_stores, monkeypatch
):
    monkeypatch.setattr(set_store, "IN_PLACE_SETS", 5_000)
    monkeypatch.setattr(set_store, "SEARCHES_PER_SALT", 4)
    assert check(spark, "stored_search_reports", world) > 0


def test_many_small_searches_are_ranked_without_shuffling_sets(spark, search, capsys):
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}
    ):
        reports_df = search.cheapest(100)
        assert not any(
            "total_price" in columns for columns in shuffled(reports_df, capsys)
        )
        assert reports_df.count() == 600


def test_partition_count_scales_with_candidate_count(search, monkeypatch):
    monkeypatch.setattr(tiling, "TASK_CANDIDATES", 0.25)
    assert search.sets().rdd.getNumPartitions() >= 4 * 54


def test_offers_are_not_shuffled_per_inventory(spark, markets, tmp_path, capsys):
    write_tables(
        tmp_path / "in",
        inventory_lines=[line(owner_id, owner_id) for owner_id in range(3)],
    )
    plans_df = inventories.inventory_purchase_plan(spark, markets)
    assert not any("prerequisite" in columns for columns in shuffled(plans_df, capsys))


def test_samples_are_not_shuffled_and_match_join_fallback(search, capsys, monkeypatch):
    sample_df = sampling.sample_set_scores(search, draws=50)
    assert not any("number_1" in columns for columns in shuffled(sample_df, capsys))
    monkeypatch.setattr(sampling, "ARRAY_OFFERS", 0)
    assert (
        collect_sorted_tuples(sample_df)
        == collect_sorted_tuples(sampling.sample_set_scores(search, draws=50))
        and sample_df.count() == 300
    )


def test_set_log_is_compressed(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", inventory_lines=[line(row_id) for row_id in range(14)]
    )
    assert inventories.inventory_sets(
        spark, input_dir, tmp_path / "out"
    ).count() == math.comb(14, 4)
    assert (
        0
        < get_total_file_size((tmp_path / "out" / "set_log").rglob("part-*"))
        < 20 * math.comb(14, 4)
    )


def test_large_group_detection_does_not_shuffle_rows(spark, capsys, monkeypatch):
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 5)
    monkeypatch.setattr(ranking, "carry_over", lambda df: df)
    bucketed_df = ranking._try_assign_range_buckets(
        spark.range(20).withColumn("group", col("id") < 3), ["group"], ["id"]
    )
    assert len(shuffled(bucketed_df, capsys)) == 1


def test_counting_and_ranking_return_same_cheapest_set(search):
    counted_df = search.counted()
    cheapest_df = search.cheapest(1).drop("set_rank")
    assert collect_sorted_tuples(counted_df, *cheapest_df.columns, "set_count") == [
        (*row, math.comb(9, 4)) for row in collect_sorted_tuples(cheapest_df)
    ]


def test_pricing_shuffles_sets_once(spark, markets, search, capsys, monkeypatch):
    sets_df = search.sets()
    listings_df = InputTables(spark, markets).listings
    priced_df = pricing.price_sets(sets_df, listings_df)
    assert sum("contract_1" in columns for columns in shuffled(priced_df, capsys)) == 1
    monkeypatch.setattr(pricing, "SHORT_PRICE_LIST", 0)
    assert (
        collect_sorted_tuples(priced_df, *sets_df.columns)
        == collect_sorted_tuples(
            pricing.price_sets(sets_df, listings_df), *sets_df.columns
        )
        == collect_sorted_tuples(sets_df)
    )
