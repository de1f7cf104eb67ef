"""Streaming job for inventory lines. A sheet's lines may span any number of micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setsearch.operators.inventory import SHEET_KEYS, rank_sheet_sets, sheet_sets
from setsearch.plans.inventories import count_sheet_lines
from setsearch.plans.reports import read_report_summaries
from setsearch.runtime import materialize
from setsearch.sources.tables import InputTables
from setsearch.sources.warehouse import Warehouse
from setsearch.streaming.runner import catch_up, read_stream


def stream_inventory_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each sheet's report as its lines arrive, and return each report's set count and top-ranked set.

    A late line can remove sets as well as add them, so each micro-batch fully recomputes the affected sheets.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        warehouse.inventory_lines.append(batch_df)
        lines = materialize(
            warehouse.inventory_lines.read_matching(batch_df.select(*SHEET_KEYS))
        )
        sets = materialize(sheet_sets(lines, tables.inventory_limits))
        warehouse.sheet_reports.replace(rank_sheet_sets(sets), count_sheet_lines(lines))

    catch_up(
        read_stream(tables, "inventory_lines", warehouse),
        "inventory_reports",
        warehouse,
        process_batch,
    )
    return read_report_summaries(warehouse.sheet_reports).select(
        *SHEET_KEYS, "line_count", "set_count", "members", "total_price"
    )
