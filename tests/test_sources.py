"""Tests for input readers and output table guarantees."""

import math
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from setsearch.runtime import (
    broadcast_if_small,
    materialize,
    new_scratch_path,
    get_shared_dir,
)
from setsearch.sources import feed, files
from setsearch.sources.sinks import GroupTable, Table, UpsertTable
from setsearch.sources.tables import InputTables
from tests.made_up import (
    MALFORMED_BODIES,
    EDGE_CASE_IDS,
    START,
    generate_dirty_tables,
    payload,
)
from tests.support import diff_results, make_df, collect_sorted_tuples

KEY_VALUE_SCHEMA = "key STRING, value INT"


def pairs(spark, *rows):
    return files.create_literal_df(spark, rows, KEY_VALUE_SCHEMA)


def make_group_table(spark, path, **options) -> GroupTable:
    return GroupTable(
        spark,
        str(path),
        KEY_VALUE_SCHEMA,
        key=["key"],
        index_schema=KEY_VALUE_SCHEMA,
        **options,
    )


def test_only_well_formed_non_empty_arrays_are_valid_bodies(spark):
    # Synthetic, deliberately malformed JSON.
    invalid_bodies = [
        *MALFORMED_BODIES,
        '{"id": 1}',
        '[{"id": 1},]',
        "[{'id': 1}]",
        '[{"x": NaN}]',
        '[{"id": 1}][{"id": 2}]',
        '[{"id": 1}]}',
        '[{"id":1}],"x":[2]',
        '[{"id":1}],"":[{"id":2}]',
        '[{"id":1}],"whole":true} junk',
        '[{"id":1}],"0":null} junk',
        "null",
    ]
    valid_bodies = ["[{}]", ' \n[{"\\u0069d": 7, "new": {"field": [1]}}]\t']
    attempts_df = feed.parse_attempts(
        make_df(
            spark,
            [payload(n, body) for n, body in enumerate(valid_bodies + invalid_bodies)],
            "payloads",
        )
    )
    assert collect_sorted_tuples(
        attempts_df.where(feed.has_valid_body()), "fetch_id", "elements.id"
    ) == [(0, [None]), (1, [7])]


@pytest.mark.parametrize(
    "suffix, file_format", [("csv", files.CSV), ("json", files.JSON_LINES)]
)
def test_text_formats_distinguish_empty_string_null_and_nan(
    spark, tmp_path, suffix, file_format
):
    for table_name in ("inventory_lines", "listings"):
        df = make_df(
            spark,
            [
                row
                for row in generate_dirty_tables(seed=1)[table_name]
                if row["item_id"] != r"\N"
            ],
            table_name,
        )
        file_format.writer(df).save(f"{tmp_path}/{table_name}.{suffix}")
        assert (
            diff_results(
                InputTables(spark, tmp_path).read(table_name).toArrow(), df.toArrow()
            )
            is None
        )


def test_headerless_csv_round_trips_special_characters(spark, tmp_path):
    schema = "text STRING, number DOUBLE, at TIMESTAMP_NTZ"
    rows = [
        (text, math.pi, START + timedelta(microseconds=1))
        for text in [*filter(None, EDGE_CASE_IDS), "a\r\nb", "\\", '"']
    ]
    log_table = Table(spark, str(tmp_path), schema, files.HEADERLESS_CSV)
    log_table.append(files.create_literal_df(spark, [("stale", 0.0, START)], schema))
    log_table.reset()
    assert log_table.read().isEmpty()
    log_table.append(files.create_literal_df(spark, rows[:3], schema))
    log_table.append(files.create_literal_df(spark, rows[3:], schema))
    assert collect_sorted_tuples(log_table.read()) == sorted(rows)
    assert not any("number" in path.read_text() for path in tmp_path.rglob("*.csv"))


def test_unknown_category_and_missing_table_raise_errors(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown category"):
        InputTables(spark, tmp_path, "heatsink")
    with pytest.raises(FileNotFoundError, match="listings"):
        InputTables(spark, tmp_path).read("listings")


def test_replace_overwrites_entire_groups_even_with_no_new_rows(spark, tmp_path):
    table = make_group_table(spark, tmp_path)
    assert table.read().isEmpty() and table.index().isEmpty()
    table.replace(
        pairs(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4)),
        pairs(spark, ("a", 0), ("b", 0), ("c", 0)),
    )
    table.replace(pairs(spark, ("a", 5)), pairs(spark, ("a", 1), ("b", 1)))
    for _ in range(2):
        assert collect_sorted_tuples(table.read()) == [("a", 5), ("c", 4)]
        assert collect_sorted_tuples(table.index()) == [("a", 1), ("b", 1), ("c", 0)]
        table.compact()
    assert len(table.batches()) == 1


def test_clearing_deletes_matching_groups_that_are_not_replaced(spark, tmp_path):
    table = make_group_table(spark, tmp_path)
    initial_df = pairs(spark, ("a", 1), ("b", 1), ("c", 2))
    table.replace(initial_df, initial_df)
    table.replace(
        pairs(spark, ("a", 7)),
        pairs(spark, ("a", 1)),
        clearing=pairs(spark, ("", 1)).select("value"),
    )
    assert collect_sorted_tuples(table.read()) == [("a", 7), ("c", 2)]
    assert collect_sorted_tuples(table.index(), "key") == [("a",), ("c",)]


def test_precedence_overrides_write_order(spark, tmp_path):
    table = make_group_table(spark, tmp_path, precedence=col("value"))
    for version, value in ((2, 20), (2, 21), (1, 10)):
        table.replace(pairs(spark, ("a", value)), pairs(spark, ("a", version)))
    assert collect_sorted_tuples(table.read()) == [("a", 21)]


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path):
    table = make_group_table(spark, tmp_path, file_format=files.CSV)
    initial_df = pairs(spark, ("a", 1))
    table.replace(initial_df, initial_df)
    table.stage(pairs(spark, ("a", 2)), initial_df)
    with pytest.raises(PySparkException):
        table.replace(
            pairs(spark, ("a", 3)),
            initial_df.repartition(2).withColumn("value", raise_error(lit("stopped"))),
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    unused_dirs = table.unused_folders()
    assert len(unused_dirs) >= 3 and all(
        Path(path).exists() and table.batches()[0] not in path for path in unused_dirs
    )


def test_upsert_updates_deletes_and_reinserts_rows(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), f"{KEY_VALUE_SCHEMA}, deleted BOOLEAN", key=["key"]
    )
    for rows in (
        [("a", 1), ("b", 2), ("c", 3)],
        [("a", 4), ("b", None), ("c", None)],
        [("c", 5)],
    ):
        table.upsert(pairs(spark, *rows).withColumn("deleted", col("value").isNull()))
    assert collect_sorted_tuples(table.read()) == [("a", 4), ("c", 5)]
    table.compact()
    assert collect_sorted_tuples(table.read()) == [("a", 4), ("c", 5)]


def test_broadcast_hint_is_applied_only_within_row_limit(spark, capsys):
    for max_rows, expect_broadcast in ((5, True), (4, False)):
        df = broadcast_if_small(spark.range(5), max_rows)
        df.explain(extended=True)
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_broadcast
        assert df.count() == 5


def test_scratch_paths_and_checkpoints_are_under_shared_dir(spark):
    assert materialize(spark.range(3)).count() == 3
    assert get_shared_dir(spark) in spark.sparkContext.getCheckpointDir()
    assert new_scratch_path(spark).startswith(
        get_shared_dir(spark)
    ) and new_scratch_path(spark) != new_scratch_path(spark)
