"""Disk usage tests for jobs that persist results: output size, shuffle size and shuffle file cleanup."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from setsearch.operators import pools
from setsearch.plans import custom_searches, reports, requests, stored_searches
from setsearch.runtime import materialize, clone_session
from setsearch.sources import buckets, warehouse
from setsearch.sources.tables import InputTables
from tests.made_up import START, listing, make_settings_tables, make_tier
from tests.support import collect_sorted_tuples, write_tables
from tests.test_set_store import make_random_pool

# Maximum leftover shuffles: Spark does not clean up the shuffle behind a limit, and each job runs a few limit queries.
HEADS = 8


@pytest.fixture
def tables(spark, tmp_path) -> InputTables:
    """Create one pool of 8 offers in which all 70 sets qualify, and two buyers, one of whom owns four weak items."""
    request = {
        "market_id": 1,
        "category": "HeatSink",
        "requested_at": START,
        "set_size": 4,
    }
    owned_items = [
        listing(row_id, row_id, owner_id=7, contract_id="owned", damage=1.01, rof=0.99)
        for row_id in range(100, 104)
    ]
    rows_by_table = make_settings_tables() | {
        "tiers": [
            make_tier(
                "only", min_dps=0.0, max_price=10**10, score_floor=0, target_score=0
            )
        ],
        "listings": [
            row | {"cpu": 20 + index / 7}
            for index, row in enumerate(make_random_pool(8))
        ],
        "owned_items": owned_items,
        "search_requests": [
            request | {"request_id": 1},
            request | {"request_id": 2, "owner_id": 7},
        ],
    }
    return InputTables(
        spark, write_tables(tmp_path / "in", refresh_log=[], **rows_by_table)
    )


@pytest.fixture
def many_markets(spark, tables) -> InputTables:
    """Create 1,200 markets, each with one set and one request from an owner who has no items in that market."""
    market_ids = range(2, 1202)
    request = {
        "category": "HeatSink",
        "requested_at": START,
        "set_size": 4,
        "owner_id": 7,
    }
    listings = [
        listing(4 * market_id + item, item, market_id=market_id)
        for market_id in market_ids
        for item in range(4)
    ]
    search_requests = [
        request | {"request_id": market_id, "market_id": market_id}
        for market_id in market_ids
    ]
    return InputTables(
        spark,
        write_tables(
            Path(tables.folder), listings=listings, search_requests=search_requests
        ),
    )


@pytest.fixture
def task_loads(monkeypatch) -> list:
    """Use set stores of 1,024 files and stub the writer to record each task's (file count, set count)."""
    loads = []

    def record_task_loads(
        df, _format, _folder, bucket_keys, num_buckets, is_prepartitioned, _joinable
    ):
        if is_prepartitioned:
            file_id = buckets.compute_bucket_id(
                bucket_keys, 4 * num_buckets, joinable=True
            )
            grouped_by_task = df.withColumn("task", spark_partition_id()).groupBy(
                "task"
            )
            loads.extend(
                row[1:]
                for row in grouped_by_task.agg(
                    count_distinct(file_id), count("*")
                ).collect()
            )

    monkeypatch.setattr(warehouse, "BUCKET_SETS", 1)
    monkeypatch.setattr(buckets, "MOST_BUCKETS", 256)
    monkeypatch.setattr(buckets, "write", record_task_loads)
    return loads


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def count_remaining_shuffles(spark, files_before: set[Path]) -> int:
    """Count the shuffles with new files on disk, after waiting for asynchronous cleanup."""
    time.sleep(1)
    return len(
        {path.name.split("_")[1] for path in list_shuffle_files(spark) - files_before}
    )


def test_stored_searches_clean_up_intermediate_shuffles(spark, tables):
    files_before = list_shuffle_files(spark)
    summary_df = stored_searches.stored_search_reports(
        spark, tables.folder, targets=[0.0]
    )
    assert (
        count_remaining_shuffles(spark, files_before) <= HEADS
        and summary_df.sparkSession is spark
    )
    assert collect_sorted_tuples(
        summary_df, "search_id", "stored_sets", "target_sets"
    ) == [(1, 70, 70), (2, 495, 495)]


def test_report_rows_omit_total_cpu_on_write_and_restore_it_on_read(
    spark, tables, tmp_path
):
    stored_searches.stored_search_reports(
        spark, tables.folder, tmp_path / "out", targets=[0.0]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/search_reports/rows")
        .dropna(subset="total_cpu")
        .isEmpty()
    )
    store = tables.warehouse(tmp_path / "out")
    columns = ["search_id", "item_1", "item_2", "item_3", "item_4", "total_cpu"]
    report_rows, set_rows = (
        sorted(table.read().select(*columns).collect())
        for table in (store.search_reports, store.search_sets)
    )
    assert report_rows == set_rows and len(report_rows) == 70 + 495


def test_files_per_task_stay_below_sort_based_write_threshold(many_markets, task_loads):
    search_configs = custom_searches.build_search_configs(
        many_markets, None, None, None
    )
    custom_searches.store_market_searches(
        search_configs, many_markets, many_markets.warehouse(None)
    )
    file_counts, set_counts = zip(*task_loads)
    assert max(file_counts) < 64 and sum(set_counts) == 1200


def test_non_broadcast_pool_filter_avoids_shuffling_unmatched_listings(
    spark, monkeypatch
):
    monkeypatch.setattr(pools, "broadcast_if_small", materialize)
    monkeypatch.setattr(pools, "BROADCAST_ROWS", 0, raising=False)
    session = clone_session(
        spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    )
    pool_key_exprs = [
        "id % 1000 AS market_id",
        "'HeatSink' AS category",
        f"TIMESTAMP_NTZ '{START}' AS taken_at",
    ]
    listings_df = session.range(50_000).selectExpr(
        *pool_key_exprs, "unhex(sha2(string(id), 256)) AS filler"
    )
    expected_df = listings_df.where("market_id % 50 = 0")
    files_before = list_shuffle_files(spark)
    filtered_df = pools.filter_listings_by_pools(
        listings_df, expected_df.withColumn("market_id", col("market_id").cast("int"))
    )
    assert sorted(filtered_df.collect()) == sorted(expected_df.collect())
    assert (
        sum(
            path.stat().st_size
            for path in list_shuffle_files(spark) - files_before
            if path.exists()
        )
        < 50_000 * 32 / 5
    )


def test_published_rows_omit_total_cpu_on_write(spark, tables, tmp_path):
    reports.republish_reports(spark, tables.folder, tmp_path / "out")
    assert (
        spark.read.parquet(f"{tmp_path}/out/published/rows")
        .dropna(subset="total_cpu")
        .isEmpty()
    )
    cpu_by_item = dict(tables.listings.select("item_id", "cpu").collect())
    rows = reports.read_reports(tables.warehouse(tmp_path / "out").published).collect()
    expected = [sum(map(cpu_by_item.get, row.members.split(","))) for row in rows]
    assert [row.total_cpu for row in rows] == pytest.approx(
        expected, rel=1e-14
    ) and len(rows) == 70


def test_upgrades_clean_up_shuffles_and_omit_total_cpu_on_write(
    spark, tables, tmp_path
):
    files_before = list_shuffle_files(spark)
    upgrades_df = requests.upgrade_sets(spark, tables.folder, tmp_path / "out")
    assert (
        count_remaining_shuffles(spark, files_before) <= HEADS
        and upgrades_df.dropna().count() == 495
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/upgrade_reports/rows")
        .dropna(subset="total_cpu")
        .isEmpty()
    )
