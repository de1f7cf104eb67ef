"""Persist the full results of each distinct requested search, so reports can be rebuilt without searching again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode, when

from setsearch.operators.pools import POOL_KEY
from setsearch.operators.ranking import first_per_group
from setsearch.plans.reports import read_report_summaries, write_reports
from setsearch.plans.requests import (
    resolve_requests,
    store_requested_searches,
    with_baselines,
)
from setsearch.runtime import materialize, releasing_shuffles
from setsearch.sources.tables import InputTables
from setsearch.sources.warehouse import SEARCH_REPORT_KEY, Warehouse

SEARCH_KEY = ["search_id"]

# Default report targets for a market search, as offsets from its score floor.
TARGET_OFFSETS = (0, 50, 100)


@releasing_shuffles
def stored_search_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    category: str | None = None,
    set_size: int | None = None,
    min_dps: float | None = None,
    max_price: int | None = None,
    owner_id: int | None = None,
    reuse_sets: bool = False,
    targets: Sequence[float] | None = None,
) -> DataFrame:
    """Store every set of each distinct requested search, write reports from the store, and summarise each report.

    Requests with the same pool, size, limits and owner are deduplicated into one search, identified by their lowest
    request id. A market search is reported at its floor plus each of ``TARGET_OFFSETS``, or at ``targets`` if given; an
    owner's search at the score of their best zero-cost set. The filter arguments select which searches to run, and
    other stored searches are left unchanged. With ``reuse_sets``, the search step is skipped.
    """
    tables = InputTables(spark, data_dir, category)
    warehouse = tables.warehouse(out_dir)
    filters = {
        "set_size": set_size,
        "min_dps": min_dps,
        "max_price": max_price,
        "owner_id": owner_id,
    }
    predicate = lit(True)
    for name, value in filters.items():
        if value is not None:
            predicate &= col(name) == value

    store = warehouse.search_sets
    if not reuse_sets:
        valid_requests = resolve_requests(tables).where(
            predicate & (col("status") == "ok")
        )
        distinct_searches = first_per_group(
            valid_requests, [*POOL_KEY, *filters], ["request_id"]
        ).withColumnRenamed("request_id", "search_id")
        existing_keys = (
            tables.restrict(store.index()).where(predicate).select(*SEARCH_KEY)
        )
        store_requested_searches(
            materialize(distinct_searches), tables, store, existing_keys
        )
    elif not store.batches():
        raise ValueError(f"no searches are stored in {warehouse.folder}")
    return write_search_reports(
        tables.restrict(store.entries()).where(predicate), warehouse, targets
    )


def write_search_reports(
    search_entries: DataFrame,
    warehouse: Warehouse,
    targets: Sequence[float] | None = None,
) -> DataFrame:
    """Overwrite the reports for the given search index entries, and return a summary of each written report."""
    store = warehouse.search_sets
    market_targets = (
        [col("score_floor") + offset for offset in TARGET_OFFSETS]
        if targets is None
        else map(lit, targets)
    )
    search_targets = when(col("owner_id").isNull(), array(*market_targets)).otherwise(
        array("baseline")
    )
    report_entries = with_baselines(store.open(search_entries)).select(
        "*", posexplode(search_targets).alias("report_no", "target")
    )
    stored_sets = store.open(
        report_entries.withColumn("report_no", col("report_no") + 1)
    )
    write_reports(
        warehouse.search_reports,
        stored_sets.cheapest("target"),
        stored_sets.searches,
        clearing=search_entries.select(*SEARCH_KEY),
    )

    count_exprs = {
        "stored_sets": "count(*)",
        "target_sets": "count_if(score >= target)",
    }
    set_counts = (
        stored_sets.summarised(**count_exprs)
        .select(*SEARCH_REPORT_KEY, *count_exprs)
        .fillna(0)
    )
    summary_columns = [
        "target",
        *count_exprs,
        "members",
        "score",
        "total_price",
        "highest_price",
    ]
    return (
        read_report_summaries(warehouse.search_reports)
        .join(set_counts, SEARCH_REPORT_KEY)
        .select(*SEARCH_REPORT_KEY, *summary_columns)
    )
