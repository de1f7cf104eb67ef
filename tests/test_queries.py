"""Compare each query with its SQL definition, or with a brute-force reference if it has none."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from setsearch.cli import discover_jobs
from setsearch.definitions import has_sql
from setsearch.operators import ranking
from tests import exhaustive, made_up
from tests.support import diff_against_sql, write_tables


def check(spark, name: str, folder: str) -> int:
    result = discover_jobs()[name](spark, folder).toArrow()
    if has_sql(name):
        assert diff_against_sql(name, result, folder) is None
    else:
        getattr(exhaustive, f"check_{name}")(
            result.to_pylist(), exhaustive.InputData(folder)
        )
    return result.num_rows


@pytest.fixture(scope="module")
def outcomes(request, spark, world):
    """Check the selected queries concurrently, since a single query on small tables leaves most cores idle."""
    selected_tests = [
        test for test in request.session.items if "outcomes" in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(6) as executor:
        return {
            name: executor.submit(check, spark, name, world) for name in query_names
        }


@pytest.mark.parametrize(
    "name", ["inventory_sets", "request_admission", "refresh_gaps"]
)
def test_result_with_range_bucketed_windows(spark, world, monkeypatch, name):
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 5)
    assert check(spark, name, world) > 0


@pytest.mark.parametrize(
    "name",
    [
        "market_refresh_reports",
        "refresh_gaps",
        "bargain_offers",
        "approx_distinct_supply",
        "fair_price_model",
    ],
)
def test_result_on_empty_tables(spark, tmp_path, name):
    empty_tables = (
        dict.fromkeys(made_up.generate_dirty_tables(seed=1), [])
        | made_up.make_settings_tables()
    )
    assert check(spark, name, write_tables(tmp_path, **empty_tables)) == 0
