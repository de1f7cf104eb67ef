"""Output tables with atomic commits, so a job can be interrupted safely at any point.

Spark's overwrite mode deletes the old files before the new ones are complete, and dynamic partition overwrite keeps a
partition whose new result is empty. Instead, every write here goes to a new ``batch=`` folder and becomes visible only
once its empty commit marker exists. Files are never modified or deleted; :meth:`Table.unused_folders` lists what a
retention policy may expire. Each table supports one writer at a time.
"""

from __future__ import annotations

import operator
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    lit,
    max_by,
    min_by,
    struct,
)

from setsearch.runtime import (
    broadcast_if_small,
    run_concurrently,
    join_summary,
    materialize,
)
from setsearch.sources import buckets, files

FULL_REFRESH_SUFFIX = "-full"
_JOINABLE_SUFFIX = "-joinable"


class BatchPart(NamedTuple):
    """The schema, file format and bucketing of one of the folders that make up a batch."""

    schema: str
    file_format: files.FileFormat
    bucket_by: Sequence[str]


@dataclass(frozen=True)
class StagedBatch:
    """A batch that has been written but is not visible to readers until it is committed."""

    table: Table
    name: str

    def commit(self) -> None:
        files.touch(self.table.spark, f"{self.table.path}/committed/{self.name}")

    def read(self) -> DataFrame:
        """Read only this batch's rows back from its files."""
        return self.table.load("rows", [self.name]).drop("batch")


@dataclass(frozen=True)
class Table:
    """A table made of the committed batches under ``path``, supporting appends and full refreshes.

    With an ``index_schema``, each batch also has an *index* that records what it covers, such as its input pools.
    Rows and index are committed atomically, so a job can rely on the index to skip completed work.

    With ``bucket_by``, a batch is counted and then hash-partitioned into buckets of about ``bucket_rows`` rows.
    """

    spark: SparkSession
    path: str
    schema: str
    file_format: files.FileFormat = files.PARQUET
    index_schema: str | None = None
    bucket_by: Sequence[str] = ()
    bucket_rows: int = 500_000

    def read(self) -> DataFrame:
        return self.load("rows", self.batches()).drop("batch")

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys``, scanning only the buckets that can contain them."""
        rows = self.load("rows", self.batches(), keys).drop("batch")
        return join_summary(rows, keys.distinct(), keys.columns, "left_semi").select(
            *rows.columns
        )

    def index(self) -> DataFrame:
        return self.load("index", self.batches()).drop("batch")

    def append(self, rows: DataFrame, index: DataFrame | None = None) -> None:
        self._stage({"rows": rows, "index": index}).commit()

    def reset(
        self, rows: DataFrame | None = None, index: DataFrame | None = None
    ) -> None:
        """Overwrite the table with ``rows``, or truncate it if none are given."""
        self._stage(
            {"rows": self.load("rows", []) if rows is None else rows, "index": index},
            FULL_REFRESH_SUFFIX,
        ).commit()

    def compact(self) -> None:
        """Rewrite the table as one batch, with a bucket count suited to its current size."""
        self.reset(self.read(), self.index() if self.index_schema else None)

    def batches(self) -> list[str]:
        """Return the active batches, oldest first: those committed from the latest full refresh onwards."""
        names = files.list_dir(self.spark, f"{self.path}/committed")
        return names[
            max(
                (
                    i
                    for i, name in enumerate(names)
                    if name.endswith(FULL_REFRESH_SUFFIX)
                ),
                default=0,
            ) :
        ]

    def next_number(self) -> int:
        """Return the next batch's sequence number, starting from 1."""
        return 1 + max(
            (int(name.partition("-")[0]) for name in self.batches()), default=0
        )

    def bucket_count(self, batch: str) -> int:
        return int(batch.split("-")[2]) if self.bucket_by else 1

    def is_joinable(self, batch: str, part: str = "rows") -> bool:
        """Return whether the part's layout supports bucketed joins."""
        return part == "rows" and _JOINABLE_SUFFIX in batch

    def folder_of(self, batch: str, part: str = "rows") -> str:
        return f"{self.path}/{part}/batch={batch}"

    def unused_folders(self) -> list[str]:
        """List the folders of batches that were never committed or were superseded by a full refresh."""
        active_folders = {f"batch={name}" for name in self.batches()}
        part_paths = [f"{self.path}/{part}" for part in self._parts()]
        return [
            f"{path}/{name}"
            for path in part_paths
            for name in files.list_dir(self.spark, path)
            if name not in active_folders
        ]

    def load(
        self, part: str, batches: Sequence[str], keys: DataFrame | None = None
    ) -> DataFrame:
        """Load one part of ``batches`` with a ``batch`` column, pruned to the buckets of ``keys`` if given."""
        declared_schema, file_format, bucket_by = self._parts()[part]
        bucket_counts = {batch: self.bucket_count(batch) for batch in batches}
        find_buckets = cache(
            partial(
                buckets.holding,
                keys,
                declared_schema,
                bucket_by,
                max(bucket_counts.values(), default=1),
            )
        )
        paths_by_schema = defaultdict(list)
        for batch, num_buckets in bucket_counts.items():
            selected_buckets = find_buckets(self.is_joinable(batch, part))
            for folder in buckets.get_bucket_paths(
                self.spark, self.folder_of(batch, part), num_buckets, selected_buckets
            ):
                paths_by_schema[f"{self._schema_of(batch, part)}, batch STRING"].append(
                    folder
                )
        dfs = [
            file_format.reader(self.spark, schema)
            .load(paths, basePath=f"{self.path}/{part}")
            .drop(buckets.BUCKET_COLUMN)
            for schema, paths in paths_by_schema.items()
        ] or [
            files.create_literal_df(self.spark, [], f"{declared_schema}, batch STRING")
        ]
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def _parts(self) -> dict[str, BatchPart]:
        index = (
            {"index": BatchPart(self.index_schema, files.PARQUET, self.bucket_by)}
            if self.index_schema
            else {}
        )
        return {
            "rows": BatchPart(self.schema, self.file_format, self.bucket_by),
            **index,
        }

    def _schema_of(self, batch: str, part: str) -> str:
        return self._parts()[part].schema

    def _stage(
        self,
        parts: Mapping[str, DataFrame],
        suffix: str = "",
        placed_in: int | None = None,
        joinable: bool = False,
    ) -> StagedBatch:
        """Write all parts concurrently. ``placed_in`` is the bucket count if the caller has already partitioned the rows."""
        num_buckets = placed_in or (
            buckets.required_bucket_count(parts["rows"].count(), self.bucket_rows)
            if self.bucket_by
            else 1
        )
        layout_suffix = (
            _JOINABLE_SUFFIX
            if joinable and buckets.supports_bucketed_join(self.spark, num_buckets)
            else ""
        )
        batch = f"{self.next_number():010d}-{uuid.uuid4().hex[:8]}-{num_buckets}{layout_suffix}{suffix}"
        is_prepartitioned = {
            part: part == "rows" and placed_in is not None for part in self._parts()
        }
        run_concurrently(
            *[
                partial(
                    self._write,
                    batch,
                    part,
                    parts[part],
                    num_buckets,
                    is_prepartitioned[part],
                )
                for part in is_prepartitioned
            ]
        )
        return StagedBatch(self, batch)

    def _write(
        self,
        batch: str,
        part: str,
        rows: DataFrame,
        num_buckets: int,
        is_prepartitioned: bool,
    ) -> None:
        _, file_format, bucket_by = self._parts()[part]
        conformed_df = files.conform_to_schema(rows, self._schema_of(batch, part))
        folder = self.folder_of(batch, part)
        buckets.write(
            conformed_df,
            file_format,
            folder,
            bucket_by,
            num_buckets,
            is_prepartitioned,
            self.is_joinable(batch, part),
        )


@dataclass(frozen=True, kw_only=True)
class UpsertTable(Table):
    """A table deduplicated by ``key``, keeping the latest row, or the one with the lowest ``prefer`` values if given.

    If the schema has a ``deleted`` column, a row with that flag set is a tombstone for its key.
    """

    key: Sequence[str]
    prefer: Sequence[str] = ()

    def upsert(self, rows: DataFrame, index: DataFrame | None = None) -> None:
        """Insert or update ``rows``, which must be unique by key."""
        self.append(rows, index)

    def supersede(
        self, old_df: DataFrame, new_df: DataFrame, index: DataFrame | None = None
    ) -> None:
        """Upsert ``new_df`` and delete the keys found only in ``old_df``, in a single batch."""
        tombstones = (
            old_df.select(*self.key)
            .join(new_df, list(self.key), "left_anti")
            .withColumn("deleted", lit(True))
        )
        self.upsert(
            new_df.withColumn("deleted", lit(False)).unionByName(
                tombstones, allowMissingColumns=True
            ),
            index,
        )

    def read(self) -> DataFrame:
        return self._live().drop("deleted")

    def compact(self) -> None:
        self.reset(self._live(), self.index() if self.index_schema else None)

    def _live(self) -> DataFrame:
        batches = self.batches()
        rows = self.load("rows", batches)
        data_cols = [name for name in rows.columns if name != "batch"]
        if len(batches) > 1:
            values = struct(*[name for name in data_cols if name not in self.key])
            selected_row = (
                min_by(values, struct(*self.prefer))
                if self.prefer
                else max_by(values, "batch")
            )
            rows = (
                rows.groupBy(*self.key)
                .agg(selected_row.alias("row"))
                .select(*self.key, "row.*")
            )
        return (rows.where(~col("deleted")) if "deleted" in data_cols else rows).select(
            *data_cols
        )


@dataclass(frozen=True, kw_only=True)
class GroupTable(Table):
    """A table in which all rows sharing a ``key`` are replaced together, possibly by an empty group.

    A batch's index has one entry, with the group's metadata, for each key it replaces. The current entry for a key is
    the one with the highest ``precedence``, with ties going to the latest batch.
    """

    key: Sequence[str]
    precedence: Column | None = None

    def replace(
        self, rows: DataFrame, index: DataFrame, clearing: DataFrame | None = None
    ) -> StagedBatch:
        """Atomically replace the groups listed in ``index`` with ``rows``. Every key in ``rows`` must be listed.

        Other groups that match ``clearing``, such as all those in a category, are deleted in the same commit.
        """
        batch = self.stage(rows, index, clearing)
        batch.commit()
        return batch

    def stage(
        self, rows: DataFrame, index: DataFrame, clearing: DataFrame | None = None
    ) -> StagedBatch:
        """Write the same batch as :meth:`replace` without committing it."""
        return self._stage({"rows": rows, "index": self._changes(index, clearing)})

    def entries(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current index entry for each key, with its ``batch``, filtered to ``keys`` if given."""
        batches = self.batches()
        entries = self.load("index", batches, keys)
        current_entries = (
            (self._holding(entries) if len(batches) > 1 else entries)
            .where("NOT withdrawn")
            .drop("withdrawn")
        )
        return (
            current_entries
            if keys is None
            else current_entries.join(keys, keys.columns, "left_semi")
        )

    def index(self) -> DataFrame:
        """Return the current index entry for each key, including empty groups."""
        return self.entries().drop("batch")

    def outdated(self, expected_entries: DataFrame) -> DataFrame:
        """Return the ``expected_entries`` that are missing or stored with a different ``fingerprint``."""
        if not self.batches():
            return expected_entries
        return materialize(
            expected_entries.join(self.index(), [*self.key, "fingerprint"], "left_anti")
        )

    def is_current(
        self, to_replace: DataFrame, to_delete: DataFrame | None = None
    ) -> bool:
        """Return whether the table exists and has nothing to replace or delete, so a run can skip it."""
        return (
            bool(self.batches())
            and to_replace.isEmpty()
            and (to_delete is None or to_delete.isEmpty())
        )

    def read(self) -> DataFrame:
        """Read the rows of the current groups, skipping batches that have none and preserving predicate pushdown."""
        batches = self.batches()
        if len(batches) > 1:
            written_counts, current_counts = (
                dict(entries.groupBy("batch").count().collect())
                for entries in (
                    self.load("index", batches).where("NOT withdrawn"),
                    self.entries(),
                )
            )
            if not current_counts.items() <= written_counts.items():
                return self._rows_of(self.entries())
            batches = sorted(current_counts)
        return self.load("rows", batches).drop("batch")

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Read the groups whose index entries match ``keys``, scanning only their batches and buckets."""
        return self._rows_of(self.entries(keys))

    def lookup(self, **key_values: object) -> DataFrame:
        """Read the groups whose key columns have the given values."""
        column_types = files.column_types(self.index_schema)
        literals = {
            name: lit(str(value)).cast(column_types[name])
            for name, value in key_values.items()
        }
        keys = self.spark.range(1, numPartitions=1).select(
            *[value.alias(name) for name, value in literals.items()]
        )
        predicates = [col(name) == value for name, value in literals.items()]
        return self.read_matching(broadcast(keys)).where(
            reduce(operator.and_, predicates)
        )

    def compact(self) -> None:
        self.reset(self.read(), self._changes(self.index()))

    def _parts(self) -> dict[str, BatchPart]:
        index = BatchPart(
            f"{self.index_schema}, withdrawn BOOLEAN", files.PARQUET, self.bucket_by
        )
        return {**super()._parts(), "index": index}

    def _changes(
        self, index: DataFrame, clearing: DataFrame | None = None
    ) -> DataFrame:
        entries = index.withColumn("withdrawn", lit(False))
        if clearing is None or not self.batches():
            return entries
        stale_entries = (
            self.index()
            .join(clearing, clearing.columns, "left_semi")
            .join(index, list(self.key), "left_anti")
        )
        return entries.unionByName(
            stale_entries.withColumn("withdrawn", lit(True)), allowMissingColumns=True
        )

    def _rows_of(self, entries: DataFrame) -> DataFrame:
        join_keys = [*self.key, "batch"]
        current_keys = broadcast_if_small(entries.select(*join_keys))
        rows = self.load(
            "rows",
            sorted(current_keys.agg(collect_set("batch")).first()[0]),
            current_keys,
        )
        return (
            rows.join(current_keys, join_keys, "left_semi")
            .select(*rows.columns)
            .drop("batch")
        )

    def _holding(self, entries: DataFrame) -> DataFrame:
        values = struct(*[name for name in entries.columns if name not in self.key])
        sort_key = (
            col("batch")
            if self.precedence is None
            else struct(self.precedence, "batch")
        )
        current_entries = entries.groupBy(*self.key).agg(
            max_by(values, sort_key).alias("entry")
        )
        return current_entries.select(*self.key, "entry.*").select(*entries.columns)
