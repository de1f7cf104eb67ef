"""Helpers for running vectorized code on executors with bounded memory and deterministic results across task retries."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
)

import setsearch
from setsearch.llm.arrays import slice_by_size
from setsearch.runtime import new_scratch_path, with_session_settings
from setsearch.sources.files import write_bytes

Batches = Iterator[pa.RecordBatch]

# Maximum bytes of text per slice, as vectorized code uses tens of bytes per input byte. A longer text gets its own slice.
SLICE_BYTES = 4 << 20

# Arrow batches are allocated off-heap, so cap them just below the slice size.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES * 15 // 16)
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_shipped_contexts: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(setsearch.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark)}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def make_text_udf(
    work: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``work`` to slices of a text column and any additional columns.

    Null texts are passed to ``work`` as empty strings.
    """

    def apply_in_slices(texts: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        slices = list(
            slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        ) or [slice(0, 0)]
        results = [
            work(texts[row_slice], *(column[row_slice] for column in extra_columns))
            for row_slice in slices
        ]
        _release_memory()
        return pa.concat_arrays(results)

    ship_library(SparkSession.active())
    return arrow_udf(apply_in_slices, return_type)


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    def run_and_release_memory(batches: Batches) -> Batches:
        yield from work(batches)
        _release_memory()

    ship_library(rows.sparkSession)
    return rows.mapInArrow(run_and_release_memory, schema)


def slice_batches(
    batches: Batches, column: str = "text", limit: int = SLICE_BYTES
) -> Batches:
    """Split batches so that each holds at most ``limit`` bytes of ``column``, or a single oversized row."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[row_slice]
            _release_memory()


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort within partitions so that every task attempt sees the same row order, regardless of input order."""
    return texts.sortWithinPartitions("doc_id", "text")


def with_row_key(texts: DataFrame) -> DataFrame:
    """Add a surrogate ``row_key`` that is unique even across duplicate rows."""
    return sort_deterministically(texts).withColumn(
        "row_key", monotonically_increasing_id()
    )


def written(
    rows: DataFrame, folder: str | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet in a new ``folder`` (default: a shared scratch path) and read them back.

    The write uses small Arrow batches and cleans up its shuffle files.
    """
    folder = folder or new_scratch_path(rows.sparkSession)
    with_session_settings(
        rows, _SMALL_BATCH_CONF | _SHUFFLE_CLEANUP_CONF
    ).write.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Cap the Arrow batch size for ``rows`` and any derived DataFrame, regardless of who triggers the action."""
    return with_session_settings(rows, _SMALL_BATCH_CONF)


def find_head_min_count(rows: DataFrame, count_column: str, max_rows: int) -> int:
    """Return the smallest power of two such that at most ``max_rows`` rows have ``count_column`` at or above it.

    Only a histogram of up to 63 rows is collected to the driver.
    """
    histogram = (
        rows.groupBy(length(F.bin(count_column)).alias("bits")).count().collect()
    )
    for bits, num_rows in sorted(histogram, reverse=True):
        max_rows -= num_rows
        if max_rows < 0:
            return 1 << bits
    return 1


def with_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the struct ``result`` to ``docs`` as columns, replacing any with the same name."""
    field_names = docs.select(result).schema[0].dataType.names
    return docs.withColumns({name: result[name] for name in field_names})


def to_struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def _release_memory() -> None:
    """Release unused memory. Workers are reused across tasks and would otherwise retain peak Arrow and NumPy allocations."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
