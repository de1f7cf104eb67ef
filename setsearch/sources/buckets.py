"""Hash bucketing whose bucket count scales with the data, so that key lookup cost is independent of table size.

Bucket counts are powers of two. A key's bucket ID for a smaller count is therefore its ID for a larger count modulo the
smaller one, so a single hash can be used to search batches of different sizes.

*Joinable* buckets also use Spark's native bucketing (``bucketBy``), with a few Spark buckets per directory. A join or
window on the bucket key then needs no shuffle of the stored rows; only the other side of a join is shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from setsearch.runtime import (
    SHUFFLE_CLEANUP_CONF,
    get_task_count,
    with_session_settings,
)
from setsearch.sources import files

BUCKET_COLUMN = "bucket"
MOST_BUCKETS = 1 << 20

# Approximate limit on the number of buckets that one task writes to.
_MAX_OPEN_BUCKETS = 16
# Number of Spark buckets per joinable bucket directory. The layout of existing files depends on this value.
_SECTIONS = 4
# Write partitions without a sort, which would spill every row, and delete the shuffle files afterwards.
_BULK_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    **SHUFFLE_CLEANUP_CONF,
}


def required_bucket_count(rows: int, bucket_rows: int) -> int:
    """Return the smallest bucket count that holds ``rows`` with at most ``bucket_rows`` per bucket on average."""
    return min(1 << (max(rows - 1, 0) // bucket_rows).bit_length(), MOST_BUCKETS)


def compute_bucket_id(by: Sequence[str], count: int, joinable: bool = False) -> Column:
    return pmod(F.hash(*by) if joinable else xxhash64(*by), lit(count))


def write_clustering_key(
    spark: SparkSession, by: Sequence[str], count: int
) -> Column | None:
    """Return a repartitioning key that limits each task to a few joinable buckets, or None if there are few in total."""
    if count * _SECTIONS <= _MAX_OPEN_BUCKETS:
        return None
    return compute_bucket_id(
        by,
        max(
            count * _SECTIONS,
            required_bucket_count(_MAX_OPEN_BUCKETS * get_task_count(spark), 2),
        ),
        joinable=True,
    )


def estimate_write_tasks(count: int, keys: int) -> float:
    """Estimate the tasks needed to write ``keys`` distinct keys partitioned by :func:`write_clustering_key`.

    A task with too many open files falls back to sorting its rows.
    """
    return min(count * _SECTIONS, keys) / _MAX_OPEN_BUCKETS


def write(
    rows: DataFrame,
    file_format: files.FileFormat,
    folder: str,
    by: Sequence[str],
    count: int,
    is_placed: bool,
    joinable: bool = False,
) -> None:
    """Write ``rows`` to a new directory, with one subdirectory per bucket if there is a bucket key.

    Rows are rebalanced by bucket first, unless ``is_placed`` indicates that they are already suitably partitioned.
    """
    if count == 1:
        file_format.writer(rows).save(f"{folder}/{BUCKET_COLUMN}=0" if by else folder)
        return
    rows = with_session_settings(rows, _BULK_WRITE_CONF).withColumn(
        BUCKET_COLUMN, compute_bucket_id(by, count, joinable)
    )
    partitioned = (
        rows
        if is_placed
        else rows.hint("rebalance", BUCKET_COLUMN).sortWithinPartitions(
            BUCKET_COLUMN, *by
        )
    )
    writer = file_format.writer(partitioned).partitionBy(BUCKET_COLUMN)
    if file_format.source == "csv":
        # Bucket files are bounded in size, so they do not need to be splittable.
        writer = writer.option("compression", "gzip")
    if joinable:
        with _temporary_table_name(rows.sparkSession) as table_name:
            writer.bucketBy(count * _SECTIONS, *by).saveAsTable(
                table_name, path=files.qualify_path(rows.sparkSession, folder)
            )
    else:
        writer.save(folder)


def read_bucketed(
    spark: SparkSession, folder: str, schema: str, by: Sequence[str], count: int
) -> DataFrame:
    """Read a Parquet directory of ``count`` joinable buckets as a bucketed table, so Spark knows its partitioning."""
    bucket_clause = f"CLUSTERED BY ({', '.join(by)}) INTO {count * _SECTIONS} BUCKETS"
    escaped_path = (
        files.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as table_name:
        using_clause = (
            f"USING parquet OPTIONS (path '{escaped_path}', recursiveFileLookup 'true')"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) {using_clause} {bucket_clause}"
        )
        return spark.table(table_name)


def supports_bucketed_join(spark: SparkSession, count: int) -> bool:
    return count > 1 and count * _SECTIONS <= int(
        spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table, since only tables support bucketing. Dropping it on exit keeps its files."""
    table_name = f"setsearch_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def holding(
    keys: DataFrame | None,
    schema: str,
    by: Sequence[str],
    count: int,
    joinable: bool = False,
) -> set[int] | None:
    """Return the bucket IDs of ``keys``, cast to the types in ``schema``, or None if bucket pruning does not apply."""
    if keys is None or count == 1 or not set(by) <= set(keys.columns):
        return None
    return set(
        files.conform_to_schema(keys, schema, by)
        .agg(collect_set(compute_bucket_id(by, count, joinable)))
        .first()[0]
    )


def get_bucket_paths(
    spark: SparkSession, folder: str, count: int, wanted: set[int] | None
) -> list[str]:
    """Return the existing paths of the ``wanted`` buckets, or the whole ``folder`` if over half of them are needed."""
    bucket_ids = (
        range(count)
        if wanted is None
        else sorted({bucket_id % count for bucket_id in wanted})
    )
    if 2 * len(bucket_ids) > count:
        return [folder]
    return [
        path
        for path in (
            f"{folder}/{BUCKET_COLUMN}={bucket_id}" for bucket_id in bucket_ids
        )
        if files.exists(spark, path)
    ]
