"""Read the input tables from a folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from setsearch import defaults
from setsearch.operators.search import compute_profile_bases
from setsearch.operators.tiers import get_set_sizes
from setsearch.runtime import broadcast_if_small, spread
from setsearch.sources import files
from setsearch.sources.schemas import INPUT_SCHEMAS
from setsearch.sources.warehouse import Warehouse

_FORMATS = {"parquet": files.PARQUET, "csv": files.CSV, "json": files.JSON_LINES}

_DEFAULT_SETTINGS = {
    "categories": defaults.CATEGORIES,
    "profile_factors": defaults.PROFILE_FACTORS,
    "tiers": defaults.TIERS,
    "inventory_limits": defaults.INVENTORY_LIMITS,
}

# Below this many bytes per core, a scan has too few splits to keep the cores busy.
_SMALL_INPUT_BYTES = 16 << 20


class InputTables:
    """The tables in ``folder``, each a file or folder named ``<table>.parquet``, ``<table>.csv`` or ``<table>.json``.

    With ``category``, every table is filtered to that category. Missing settings tables fall back to their defaults.
    """

    def __init__(self, spark: SparkSession, folder: str, category: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.category = category
        if category is not None and self.categories.isEmpty():
            raise ValueError(f"unknown category {category!r}")

    def locate(self, name: str) -> tuple[str, files.FileFormat]:
        """Return the path and file format of a table."""
        for suffix, file_format in _FORMATS.items():
            path = f"{self.folder}/{name}.{suffix}"
            if files.exists(self.spark, path):
                return path, (
                    files.SPLITTABLE_CSV
                    if (name, suffix) == ("listings", "csv")
                    else file_format
                )
        raise FileNotFoundError(f"no table {name!r} in {self.folder}")

    def has(self, name: str) -> bool:
        return any(
            files.exists(self.spark, f"{self.folder}/{name}.{suffix}")
            for suffix in _FORMATS
        )

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        try:
            path, file_format = self.locate(name)
            df = file_format.reader(self.spark, INPUT_SCHEMAS[name]).load(path)
        except FileNotFoundError:
            if name not in _DEFAULT_SETTINGS:
                raise
            df = files.create_literal_df(
                self.spark, _DEFAULT_SETTINGS[name], INPUT_SCHEMAS[name]
            )
        return self.restrict(df)

    def read_on_all_cores(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work such as parsing, repartitioning only if it has too few input splits."""
        size_bytes = files.total_bytes(self.spark, self.locate(name)[0])
        is_small = (
            size_bytes < _SMALL_INPUT_BYTES * self.spark.sparkContext.defaultParallelism
        )
        return spread(self.read(name)) if is_small else self.read(name)

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selected category, if one is set."""
        return (
            df if self.category is None else df.where(col("category") == self.category)
        )

    def warehouse(self, folder: str | None) -> Warehouse:
        """Return the output tables under ``folder``, with schemas that fit the largest set size in the tiers."""
        return Warehouse(self.spark, folder, max(get_set_sizes(self.tiers)))

    @cached_property
    def listings(self) -> DataFrame:
        return self.read("listings")

    @cached_property
    def payloads(self) -> DataFrame:
        return self.read_on_all_cores("payloads")

    @cached_property
    def categories(self) -> DataFrame:
        return broadcast_if_small(self.read("categories"))

    @cached_property
    def inventory_limits(self) -> DataFrame:
        return broadcast_if_small(self.read("inventory_limits"))

    @cached_property
    def bases(self) -> DataFrame:
        """The ``base_score`` of each category."""
        return broadcast_if_small(self._bases())

    @cached_property
    def tiers(self) -> DataFrame:
        """The predefined searches, each with its category's ``base_score``."""
        return broadcast_if_small(
            self.read("tiers").join(self._bases(), "category", "left")
        )

    def _bases(self) -> DataFrame:
        return (
            compute_profile_bases(self.read("profile_factors").coalesce(1))
            .select("category", "base_score")
            .dropna()
        )
