"""Helpers for writing small tables and for comparing results."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from setsearch.definitions import render_sql
from setsearch.sources.schemas import INPUT_SCHEMAS
from setsearch.sources.sinks import StagedBatch

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def get_sample_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of an input table. Columns missing from a row are null."""
    columns = (column.split() for column in INPUT_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]),
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a SQL definition in DuckDB over the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return pa.table(connection.sql(render_sql(query_name)))


def diff_results(actual: pa.Table, expected: pa.Table) -> str | None:
    """Describe the first mismatch, or return None. Row order and floating-point rounding errors are ignored."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names} instead of {expected.column_names}"
    if actual.schema.types != expected.schema.types:
        return f"types {actual.schema.types} instead of {expected.schema.types}"
    if actual.num_rows != expected.num_rows:
        return f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if actual_col.type == pa.float64():
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            matches = pc.fill_null(pc.equal(actual_col, expected_col), True).to_numpy()
        matches = (
            matches & pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
        )
        if not matches.all():
            row_index = int(np.argmin(matches))
            return f"{name}: {actual.slice(row_index, 1).to_pylist()} instead of {expected.slice(row_index, 1).to_pylist()}"
    return None


def diff_against_sql(query_name: str, actual: pa.Table, data_dir: str) -> str | None:
    return diff_results(actual, run_sql(query_name, data_dir))


def make_df(
    spark: SparkSession, rows: list[dict], table_name: str | None = None
) -> DataFrame:
    """Create a DataFrame with the schema of the given input table, or infer the schema if none is given."""
    if table_name is None:
        return spark.createDataFrame(pa.Table.from_pylist(rows))
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    selected_df = df.select(*columns or df.columns)
    return [
        tuple(row)
        for row in selected_df.coalesce(1)
        .sortWithinPartitions(*selected_df.columns)
        .collect()
    ]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to the actions run inside the block, then restore the previous session config."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def inject_commit_failure(monkeypatch, table_name: str) -> None:
    """Make the job fail after it stages a batch for ``table_name`` but before that batch is committed."""
    original_commit = StagedBatch.commit

    def commit_or_raise(batch: StagedBatch) -> None:
        if batch.table.path.endswith(f"/{table_name}"):
            raise InterruptedError(table_name)
        original_commit(batch)

    monkeypatch.setattr(StagedBatch, "commit", commit_or_raise)
