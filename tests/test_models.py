"""Model tests on enough data to train on: each must beat a simple baseline without leaking held-out data."""

import pyarrow.parquet as pq
import pytest

from setsearch.plans import models
from tests import exhaustive
from tests.support import diff_results, get_sample_dir, write_tables


@pytest.mark.parametrize(
    "name",
    ["fair_price_model", "sell_through_model", "item_archetypes", "set_price_forecast"],
)
def test_model_beats_its_baseline(spark, name):
    data_dir = get_sample_dir("sf0.01")
    rows = getattr(models, name)(spark, data_dir).toArrow().to_pylist()
    getattr(exhaustive, f"check_{name}")(rows, exhaustive.InputData(data_dir))


def test_held_out_prices_do_not_leak_into_fair_prices(spark, tmp_path):
    data_dir = get_sample_dir("sf0.001")
    before = models.fair_price_model(spark, data_dir).drop("price").toArrow()
    held_out_ids = set(before["row_id"].to_pylist())
    listings = pq.read_table(f"{data_dir}/listings.parquet").to_pylist()
    repriced = [
        row | {"price": 7 * row["price"]} if row["row_id"] in held_out_ids else row
        for row in listings
    ]
    after = (
        models.fair_price_model(spark, write_tables(tmp_path, listings=repriced))
        .drop("price")
        .toArrow()
    )
    assert diff_results(after, before) is None


def test_current_pools_do_not_leak_into_sale_probabilities(spark, tmp_path):
    data = exhaustive.InputData(get_sample_dir("sf0.001"))
    current_pools = {pools[-1] for pools in data.timelines.values()}
    modified = [
        row | {"rof": 0.0} if exhaustive.POOL_KEY(row) in current_pools else row
        for row in data.listings
    ]
    before, after = (
        dict(
            models.sell_through_model(spark, data_dir)
            .select("row_id", "gone_probability")
            .collect()
        )
        for data_dir in (data.folder, write_tables(tmp_path, listings=modified))
    )
    assert after == pytest.approx(before, abs=1e-6)
