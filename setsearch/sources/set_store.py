"""Store sets as narrow rows, and join in their items and contracts only for output.

A batch has three parts, built by ``operators.lots``:

* ``rows``: one numeric-only row per set and lot, with its bitmask, member positions, score and price;
* ``members``: each shelf's items and their contracts, ordered by position and split into pages of bounded size;
* ``index``: one entry per search, with its ``lot``, ``bit``, ``shelf``, minimum score and excluded (``barred``) positions.

A search matches the sets in its lot that have its bit set and no excluded member, plus all sets in its shelf. For a
search without an owner, the shelf equals the lot. Sets are counted and ranked as narrow rows, and only the remaining
ones are joined to their members.

When there are too many searches to broadcast, they are shuffled to their lots' buckets to avoid shuffling the sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    rint,
    when,
)

from setsearch.defaults import REPORT_SIZE
from setsearch.functions.slots import (
    format_contracts,
    member_sum,
    get_slot_column_names,
)
from setsearch.operators.lots import Lots
from setsearch.operators.ranking import first_n, estimate_nth_value_bounds, top_per
from setsearch.runtime import (
    BROADCAST_ROWS,
    broadcast_if_small,
    join_summary,
    materialize,
    spread,
)
from setsearch.sources import buckets, files
from setsearch.sources.sinks import (
    FULL_REFRESH_SUFFIX,
    GroupTable,
    BatchPart,
    StagedBatch,
)

MEMBERS_PER_PAGE = 4_096
MAX_BROADCAST_MEMBERS = 1_000_000
SEARCHES_PER_SALT = 64
# Lots that could produce more sets than this skip the bucketed join, where a single task reads the whole bucket.
IN_PLACE_SETS = 64_000_000
# Searches that could return more than this multiple of the report size are pruned by a price ceiling before sorting.
PRICE_CEILING_THRESHOLD = 4

SEARCH_NO_KEY = ["search_no"]

_DISPLAY_FIELDS = ("row", "item", "contract")
_MEMBER_SCHEMA = "STRUCT<place: INT, row_id: BIGINT, item_id: STRING, contract_id: STRING, cpu: DOUBLE>"
_PAGE_SCHEMA = f"shelf BIGINT, page INT, members ARRAY<{_MEMBER_SCHEMA}>"
_POINTER_SCHEMA = "lot BIGINT, bit INT, shelf BIGINT, member_count BIGINT, barred ARRAY<INT>, score_floor INT"


def build_set_schema(max_set_size: int) -> str:
    place_fields = ", ".join(f"place_{slot} INT" for slot in range(1, max_set_size + 1))
    return f"lot BIGINT, mask BIGINT, {place_fields}, millionths BIGINT, score DOUBLE, total_price BIGINT"


def _encode_scores(sets: DataFrame) -> DataFrame:
    """Encode scores as integer ``millionths`` to halve their size. Scores that would lose precision stay doubles."""
    scaled_score = rint(F.col("score") * 1e6).try_cast("long")
    sets = sets.withColumn(
        "millionths", when(scaled_score / 1e6 == F.col("score"), scaled_score)
    )
    return sets.withColumn("score", when(F.col("millionths").isNull(), F.col("score")))


def _decode_scores(rows: DataFrame) -> DataFrame:
    return rows.withColumn("score", coalesce(F.col("millionths") / 1e6, "score")).drop(
        "millionths"
    )


def _drop_derivable_total_cpu(report_df: DataFrame) -> DataFrame:
    """Set ``total_cpu`` to null where the per-member CPU values are present and sum to exactly that total."""
    cpu_cols = [
        f"cpu_{slot}"
        for slot, _ in enumerate(get_slot_column_names(report_df, "item"), 1)
    ]
    report_df = report_df.withColumns(
        {
            name: lit(None).cast("double")
            for name in cpu_cols
            if name not in report_df.columns
        }
    )
    is_derivable = F.col("cpu_1").isNotNull() & (
        member_sum(cpu_cols) == F.col("total_cpu")
    )
    return report_df.withColumn("total_cpu", when(~is_derivable, F.col("total_cpu")))


def _restore_total_cpu(report_df: DataFrame) -> DataFrame:
    derived_total = when(
        F.col("cpu_1").isNotNull(), member_sum(get_slot_column_names(report_df, "cpu"))
    )
    return report_df.withColumn("total_cpu", coalesce("total_cpu", derived_total))


@dataclass(frozen=True, kw_only=True)
class ReportTable(GroupTable):
    """Ranked sets, stored with encoded scores and per-member contract and CPU columns, which dictionary-encode well.

    Reads return the decoded ``score``, ``total_cpu`` and formatted ``contracts``, including for batches that stored
    those columns directly.
    """

    def load(
        self, part: str, batches: Sequence[str], keys: DataFrame | None = None
    ) -> DataFrame:
        rows = super().load(part, batches, keys)
        if part != "rows":
            return rows
        return _restore_total_cpu(_decode_scores(rows)).withColumn(
            "contracts", coalesce("contracts", format_contracts(rows))
        )

    def _write(
        self, batch: str, part: str, rows: DataFrame, num_buckets: int, is_placed: bool
    ) -> None:
        if part == "rows":
            rows = _drop_derivable_total_cpu(_encode_scores(rows))
            rows = rows.withColumn(
                "contracts", when(F.col("contract_1").isNull(), F.col("contracts"))
            )
        super()._write(batch, part, rows, num_buckets, is_placed)


@dataclass(frozen=True, kw_only=True)
class SetStore(GroupTable):
    """All sets that meet each search's minimum score. Searches are identified by ``key`` and replaced as a whole.

    ``read``, ``read_matching`` and ``lookup`` return one row per search and set, with each member's row, item and contract.
    """

    def stage_searches(
        self, searches: DataFrame, lots: Lots, clearing: DataFrame | None = None
    ) -> StagedBatch:
        """Generate and stage the sets of ``lots``, indexed by ``searches``, whose ``member_count`` may be an overestimate."""
        num_buckets = buckets.required_bucket_count(lots.set_count, self.bucket_rows)
        pages = lots.items.groupBy(
            F.col("lot").alias("shelf"), expr(f"place DIV {MEMBERS_PER_PAGE} AS page")
        ).agg(
            expr(
                "sort_array(collect_list(struct(place, row_id, item_id, contract_id, cpu))) AS members"
            )
        )
        sets = lots.sets(
            buckets.write_clustering_key(self.spark, ["lot"], num_buckets),
            buckets.estimate_write_tasks(num_buckets, lots.count),
        )
        parts = {
            "rows": _encode_scores(sets),
            "members": pages,
            "index": self._changes(searches, clearing),
        }
        return self._stage(parts, placed_in=num_buckets, joinable=True)

    def open(self, searches: DataFrame) -> StoredSets:
        """Load the sets for a subset of :meth:`entries`, which may have extra columns or repeat with different targets.

        The scan is pruned to the batches, buckets and lot range of those entries.
        """
        searches = broadcast_if_small(
            searches.withColumn("search_no", monotonically_increasing_id())
        )
        extent = _ScanExtent.of(searches)
        joinable_batches = [
            batch for batch in extent.batches if self.is_joinable(batch)
        ]
        if extent.is_small or not joinable_batches:
            return StoredSets(searches, [self._share(searches, extent)])

        max_set_size = sum(
            name.startswith("place_") for name in files.column_types(self.schema)
        )
        fits_one_task = coalesce("member_count", lit(0)) <= (
            IN_PLACE_SETS * math.factorial(max_set_size)
        ) ** (1 / max_set_size)
        searches_to_route = searches
        if extent.most_searches_of_a_lot > SEARCHES_PER_SALT:
            searches_per_lot = searches.groupBy("batch", "lot").agg(
                count("*").alias("_crowd")
            )
            searches_to_route = materialize(
                join_summary(searches, searches_per_lot, ["batch", "lot"])
            )
            fits_one_task &= F.col("_crowd") <= SEARCHES_PER_SALT
        bucketed_batch = when(
            fits_one_task & F.col("batch").isin(joinable_batches), F.col("batch")
        )
        join_groups = []
        for batch in [*joinable_batches, None]:
            group_searches = searches_to_route.where(
                bucketed_batch.eqNullSafe(batch)
            ).select(*searches.columns)
            if (extent := _ScanExtent.of(group_searches)).searches:
                join_groups.append(
                    self._share(group_searches, extent, in_place=batch is not None)
                )
        return StoredSets(searches, join_groups)

    def read(self) -> DataFrame:
        return self._rows_of(self.entries())

    def compact(self) -> None:
        """Rewrite the lots still referenced by a search, assigning new IDs because lot IDs are unique only per batch."""
        entries = materialize(self.entries())
        referenced_lots = _explode_lots(entries).select("batch", "lot").distinct()
        id_mapping = materialize(
            referenced_lots.withColumn("number", monotonically_increasing_id())
        )

        def remap_ids(rows: DataFrame, id_col: str) -> DataFrame:
            joined = rows.join(
                id_mapping.withColumnRenamed("lot", id_col), ["batch", id_col]
            )
            return joined.drop(id_col).withColumnRenamed("number", id_col)

        parts = {
            "rows": remap_ids(self.load("rows", self.batches()), "lot"),
            "members": remap_ids(self.load("members", self.batches()), "shelf"),
            "index": self._changes(remap_ids(remap_ids(entries, "lot"), "shelf")),
        }
        self._stage(parts, FULL_REFRESH_SUFFIX, joinable=True).commit()

    def _share(
        self, searches: DataFrame, extent: _ScanExtent, in_place: bool = False
    ) -> _JoinGroup:
        num_buckets = max(map(self.bucket_count, extent.batches), default=1)
        # Skip bucket pruning when there are enough searches to hit every bucket anyway.
        is_selective = extent.searches < 16 * num_buckets
        if in_place:
            rows = buckets.read_bucketed(
                self.spark,
                self.folder_of(extent.batches[0]),
                self.schema,
                ["lot"],
                num_buckets,
            )
        else:
            rows = self.load(
                "rows",
                extent.batches,
                _explode_lots(searches) if is_selective else None,
            )
        rows = rows.where(
            F.col("lot").between(*extent.lots) | F.col("lot").between(*extent.shelves)
        )
        pages = self.load("members", extent.batches, searches if is_selective else None)
        pages = pages.where(F.col("shelf").between(*extent.shelves))
        if len(extent.batches) <= 1:
            rows = rows.drop("batch")
            pages = pages.drop("batch")
        return _JoinGroup(searches, _decode_scores(rows), pages, extent, in_place)

    def _parts(self) -> dict[str, BatchPart]:
        index = super()._parts()["index"]
        return {
            "rows": BatchPart(self.schema, files.SET_PARQUET, ["lot"]),
            "members": BatchPart(_PAGE_SCHEMA, files.PARQUET, ["shelf"]),
            "index": index._replace(schema=f"{index.schema}, {_POINTER_SCHEMA}"),
        }

    def _rows_of(self, entries: DataFrame) -> DataFrame:
        sets = self.open(entries).sets()
        member_cols = [
            name
            for field in _DISPLAY_FIELDS
            for name in get_slot_column_names(sets, field)
        ]
        return sets.select(*self.key, *member_cols, "score", "total_cpu", "total_price")


class _ScanExtent(NamedTuple):
    """The batches and ID ranges to scan for a group of searches, and the statistics used to choose a join strategy."""

    batches: list[str]
    lots: list[int]
    shelves: list[int]
    searches: int
    members: int
    most_searches_of_a_lot: int
    longest_shelf: int
    owners: int

    @property
    def is_small(self) -> bool:
        return self.searches <= BROADCAST_ROWS and self.members <= MAX_BROADCAST_MEMBERS

    @classmethod
    def of(cls, searches: DataFrame) -> _ScanExtent:
        lot_aggs = [
            "count(*) AS n",
            "sum(member_count) AS members",
            "max(member_count) AS longest",
        ]
        lot_aggs += [
            "min(shelf) AS first_shelf",
            "max(shelf) AS last_shelf",
            "count_if(shelf != lot) AS owners",
        ]
        range_exprs = [
            "array(min(lot), max(lot))",
            "array(min(first_shelf), max(last_shelf))",
        ]
        global_aggs = [
            "sum(n)",
            "sum(members)",
            "max(n)",
            "max(longest)",
            "sum(owners)",
        ]
        size_exprs = [f"coalesce({agg}, 0)" for agg in global_aggs]
        lot_stats = searches.groupBy("batch", "lot").agg(*map(expr, lot_aggs))
        return cls(
            *lot_stats.selectExpr(
                "sort_array(collect_set(batch))", *range_exprs, *size_exprs
            ).first()
        )


@dataclass(frozen=True)
class StoredSets:
    """Query interface for the sets of ``searches``, keyed by ``search_no``. Every result includes all search columns."""

    searches: DataFrame
    shares: Sequence[_JoinGroup]

    def where(self, condition: str) -> StoredSets:
        """Filter the narrow set rows by a SQL condition, keeping all searches."""
        return replace(
            self,
            shares=[
                replace(group, rows=group.rows.where(condition))
                for group in self.shares
            ],
        )

    def narrow(self) -> DataFrame:
        """Return one row per search and set, with only its member positions, ``score`` and ``total_price``."""
        return self._of_all(_JoinGroup.narrow)

    def sets(self) -> DataFrame:
        """Return one row per search and set, including member details and ``total_cpu``."""
        return self._of_all(_JoinGroup.sets)

    def cheapest(self, target_col: str, n: int = REPORT_SIZE) -> DataFrame:
        """Return each search's top ``n`` sets scoring at least ``target_col``, with their ``set_rank`` in report order."""
        return self._of_all(lambda group: group.cheapest(target_col, n))

    def summarised(self, **aggregates: str) -> DataFrame:
        """Return the searches with SQL aggregates over their narrow set rows, null for searches without sets."""
        return self._of_all(lambda group: group.summarised(**aggregates))

    def _of_all(self, query_fn: Callable[[_JoinGroup], DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(query_fn, self.shares))


@dataclass(frozen=True)
class _JoinGroup:
    """Searches that share a join strategy: a bucketed join against one batch (``in_place``) or a regular join."""

    searches: DataFrame
    rows: DataFrame
    pages: DataFrame
    extent: _ScanExtent
    in_place: bool

    def narrow(self) -> DataFrame:
        return self._sets_of(self.searches)

    def sets(self) -> DataFrame:
        if self.in_place and not self.extent.owners:
            return self._with_members_of_lot(self.narrow())
        return self._with_members(self._sets_of(self._with_first_pages()))

    def cheapest(self, target_col: str, n: int) -> DataFrame:
        if self.in_place and 0 < self.extent.owners < self.extent.searches:
            # Only searches with an owner span two lots, so the rest can be ranked within their buckets without a shuffle.
            ownerless_group = replace(
                self,
                searches=self.searches.where("shelf = lot"),
                extent=self.extent._replace(owners=0),
            )
            owner_group = replace(self, searches=self.searches.where("shelf != lot"))
            return ownerless_group._ranked(target_col, n).unionByName(
                owner_group._ranked(target_col, n)
            )
        return self._ranked(target_col, n)

    def summarised(self, **aggregates: str) -> DataFrame:
        agg_cols = [
            expr(aggregate).alias(name) for name, aggregate in aggregates.items()
        ]
        return (
            self.narrow()
            .groupBy(*SEARCH_NO_KEY)
            .agg(*agg_cols)
            .join(self.searches, SEARCH_NO_KEY, "right")
        )

    def _ranked(self, target_col: str, n: int) -> DataFrame:
        sort_cols = ["total_price", "score", *get_slot_column_names(self.rows, "place")]
        candidates = self._contenders(target_col, n).drop("mask")
        if self.in_place:
            candidates = first_n(
                candidates, ["lot", *SEARCH_NO_KEY], sort_cols, n, "set_rank"
            )
            if not self.extent.owners:
                return self._with_members_of_lot(candidates)
        top_n_fn = first_n if self.in_place else top_per
        ranked = top_n_fn(
            candidates.select(*SEARCH_NO_KEY, *sort_cols),
            SEARCH_NO_KEY,
            sort_cols,
            n,
            "set_rank",
        )
        return self._with_members(
            ranked.join(self._joinable(self._with_first_pages()), SEARCH_NO_KEY)
        )

    def _contenders(self, target_col: str, n: int) -> DataFrame:
        """Return the narrow set rows scoring at least ``target_col``, pruning those known to cost more than ``n`` others."""
        meets_target = F.col("score") >= F.col(target_col)
        max_set_size = len(get_slot_column_names(self.rows, "place"))
        member_threshold = (
            PRICE_CEILING_THRESHOLD * n * math.factorial(max_set_size)
        ) ** (1 / max_set_size)
        if self.extent.longest_shelf <= member_threshold:
            return self.narrow().where(meets_target)
        large_search_sets = self._sets_of(
            self.searches.where(F.col("member_count") > member_threshold)
        ).where(meets_target)
        # Compute bounds per lot to avoid shuffling the sets. An owner's search spans two lots; either bound holds for both.
        bounds = estimate_nth_value_bounds(
            large_search_sets, ["lot", *SEARCH_NO_KEY], "total_price", n
        )
        price_ceilings = materialize(
            bounds.groupBy(*SEARCH_NO_KEY).agg(F.min("_bound").alias("_bound"))
        )
        sets = self._sets_of(self.searches.join(price_ceilings, SEARCH_NO_KEY, "left"))
        return sets.where(
            meets_target & expr("_bound IS NULL OR total_price <= _bound")
        ).drop("_bound")

    def _sets_of(self, searches: DataFrame) -> DataFrame:
        has_excluded_member = " OR ".join(
            f"array_contains(barred, {col})"
            for col in get_slot_column_names(self.rows, "place")
        )
        matches_search = f"getbit(mask, bit) = 1 AND score >= score_floor AND ({has_excluded_member}) IS NOT TRUE"
        rows, search_lots, join_keys = (
            self.rows,
            _explode_lots(searches),
            self._within_batch("lot"),
        )
        if self.extent.most_searches_of_a_lot > SEARCHES_PER_SALT:
            # Salt the join: shared sets are small in bytes however many searches match them, so AQE would not split them.
            salt_counts = (
                _explode_lots(self.searches)
                .groupBy(*join_keys)
                .agg(ceil(count("*") / SEARCHES_PER_SALT).alias("salt"))
            )
            rows, search_lots = (
                df.join(self._joinable(salt_counts), join_keys)
                for df in (rows, search_lots)
            )
            rows = spread(
                rows.withColumn("salt", expr("explode(sequence(0, salt - 1))")),
                *join_keys,
                "salt",
                "place_1",
            )
            search_lots, join_keys = search_lots.withColumn(
                "salt", expr("pmod(xxhash64(search_no), salt)")
            ), [*join_keys, "salt"]
        return rows.join(self._joinable(search_lots), join_keys).where(matches_search)

    def _with_first_pages(self) -> DataFrame:
        return (
            self.pages.where("page = 0")
            .drop("page")
            .join(self.searches, self._within_batch("shelf"))
        )

    def _with_members_of_lot(self, sets: DataFrame) -> DataFrame:
        """Add member details by joining pages on ``lot``. Valid only without owners, when every shelf equals its lot."""
        pages = self.pages.where("page = 0").selectExpr("shelf AS lot", "members")
        return self._with_members(sets.join(pages.hint("shuffle_hash"), "lot"))

    def _with_members(self, sets: DataFrame) -> DataFrame:
        """Look up members in the first page, already joined to ``sets``. Only multi-page shelves need a join per slot."""
        slot_cols = list(enumerate(get_slot_column_names(sets, "place"), 1))
        enriched_df = sets.selectExpr(
            "*",
            *[
                f"get(members, {place_col}) AS member_{slot}"
                for slot, place_col in slot_cols
            ],
        )
        if self.extent.longest_shelf > MEMBERS_PER_PAGE:
            is_multi_page = F.col("member_count") > MEMBERS_PER_PAGE
            paged_df = sets.where(is_multi_page).drop("members")
            for slot, place_col in slot_cols:
                paged_df = paged_df.withColumn(
                    "page", expr(f"int({place_col} DIV {MEMBERS_PER_PAGE})")
                )
                paged_df = paged_df.join(
                    self.pages, self._within_batch("shelf", "page"), "left"
                )
                paged_df = paged_df.withColumn(
                    f"member_{slot}", expr(f"members[{place_col} % {MEMBERS_PER_PAGE}]")
                )
                paged_df = paged_df.drop("page", "members")
            enriched_df = (
                enriched_df.where(~is_multi_page).drop("members").unionByName(paged_df)
            )
        member_exprs = [
            f"member_{slot}.{name}_id AS {name}_{slot}"
            for name in _DISPLAY_FIELDS
            for slot, _ in slot_cols
        ]
        member_exprs += [f"member_{slot}.cpu AS cpu_{slot}" for slot, _ in slot_cols]
        total_cpu = " + ".join(
            f"coalesce(member_{slot}.cpu, 0)" for slot, _ in slot_cols
        )
        passthrough_cols = [name for name in sets.columns if name != "members"]
        return enriched_df.selectExpr(
            *passthrough_cols, *member_exprs, f"{total_cpu} AS total_cpu"
        )

    def _joinable(self, searches: DataFrame) -> DataFrame:
        """Add a hint: shuffle hash for a bucketed join, broadcast if small, otherwise rebalance so a lot can be split."""
        return searches.hint(
            "shuffle_hash"
            if self.in_place
            else "broadcast" if self.extent.is_small else "rebalance"
        )

    def _within_batch(self, *key_cols: str) -> list[str]:
        return ["batch", *key_cols] if "batch" in self.rows.columns else list(key_cols)


def _explode_lots(searches: DataFrame) -> DataFrame:
    """Return one row per search and ``lot`` that stores its sets."""
    return searches.withColumn("lot", explode(array_distinct(array("lot", "shelf"))))
