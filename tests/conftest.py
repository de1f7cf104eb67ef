import pyarrow.parquet as pq
import pytest

from setsearch.runtime import build_session
from tests import made_up
from tests.support import get_sample_dir, write_tables

pytest.register_assert_rewrite("tests.exhaustive")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        # Disable implicit cross joins so that every test also checks for missing join keys.
        "spark.sql.crossJoin.enabled": "false",
        # This time zone has a one-hour DST gap on 31 March 2024, and the synthetic data has refreshes within it.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def world(tmp_path_factory) -> str:
    """Write the smallest sample dataset plus synthetic dirty data (with disjoint IDs) and return the directory."""
    dirty_tables = made_up.generate_dirty_tables(seed=1)
    settings_tables = made_up.make_settings_tables()
    sample_tables = {
        name: pq.read_table(f"{get_sample_dir('sf0.001')}/{name}.parquet").to_pylist()
        for name in dirty_tables
    }
    tables = {
        name: rows if name in settings_tables else rows + dirty_tables[name]
        for name, rows in sample_tables.items()
    }
    return write_tables(tmp_path_factory.mktemp("world"), **tables)
