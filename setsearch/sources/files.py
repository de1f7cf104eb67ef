"""File formats, and Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options used for both reading and writing it."""

    source: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession, schema: str) -> DataFrameReader:
        return spark.read.format(self.source).options(**self.options).schema(schema)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.source).options(**self.options)


# Preserve whitespace, quotes, line breaks and microsecond precision, and fail on malformed records.
_CSV_OPTIONS = {
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "mode": "FAILFAST",
}

# Writing sets dominates the cost of a search. Their metrics have high cardinality, so skip dictionary encoding.
_METRIC_COLUMNS = ("score", "total_cpu", "total_price", "contracts", "set_rank")
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.size.statistics.enabled": "false",
    **{f"parquet.enable.dictionary#{name}": "false" for name in _METRIC_COLUMNS},
}
# Packed scores are close together, so use delta encoding. Prices vary widely but repeat per pool, so use a dictionary.
_SET_ENCODING_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary#millionths": "false",
    "parquet.enable.dictionary#total_price": "true",
}

PARQUET = FileFormat("parquet", _PARQUET_OPTIONS)
# Small row groups let readers skip most of a file, and keep memory usage low when a task writes to many partitions.
SET_PARQUET = FileFormat(
    "parquet",
    {**_PARQUET_OPTIONS, **_SET_ENCODING_OPTIONS, "parquet.block.size": str(8 << 20)},
)
# A report has few distinct items, so small row groups have small dictionaries and need few bits per member.
REPORT_PARQUET = FileFormat(
    "parquet", {**_PARQUET_OPTIONS, "parquet.block.size": str(1 << 20)}
)
JSON_LINES = FileFormat(
    "json",
    {"timestampNTZFormat": _CSV_OPTIONS["timestampNTZFormat"], "mode": "FAILFAST"},
)
# Nulls are written as \N to distinguish them from empty strings.
CSV = FileFormat(
    "csv",
    {**_CSV_OPTIONS, "header": "true", "enforceSchema": "false", "nullValue": r"\N"},
)
# Listings contain no line breaks, so large files can be split across tasks.
SPLITTABLE_CSV = FileFormat("csv", {**CSV.options, "multiLine": "false"})
# Nulls are written as empty fields, which suits tables whose strings are arbitrary but never empty.
HEADERLESS_CSV = FileFormat(
    "csv", {**_CSV_OPTIONS, "header": "false", "lineSep": "\n", "compression": "gzip"}
)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    if not rows:
        return spark.sql(
            f"SELECT typed.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS typed) LIMIT 0"
        )
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@lru_cache(maxsize=256)
def column_types(schema: str) -> dict[str, str]:
    return {
        column.name: column.dataType.simpleString()
        for column in StructType.fromDDL(schema)
    }


def conform_to_schema(
    df: DataFrame, schema: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select ``columns`` (by default, all columns in ``schema``) and cast them to their declared types."""
    types = column_types(schema)
    return df.selectExpr(
        *[f"CAST({name} AS {types[name]})" for name in columns or types]
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. A table would resolve a relative path against its database location."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_version(spark: SparkSession, path: str) -> str:
    """Return a version string of the file's size and modification time, which changes when the file is rewritten."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getLen()}@{status.getModificationTime()}"


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. This is atomic, even on object stores."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. Intended for small files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
