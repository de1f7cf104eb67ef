"""Schema drift handling: new feed fields are carried through the refresh as additional columns of the stored listings.

An *extra* is any top-level key of an element that is not a known feed field. Its value is stored as a JSON string in a
column named after the key. Column names come from the data, so each batch of listings has its own header.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    explode,
    expr,
    from_json,
    lit,
    map_concat,
    map_filter,
    map_keys,
    parse_json,
    posexplode,
    to_json,
    try_element_at,
    variant_get,
    when,
)

from setsearch.runtime import materialize
from setsearch.sources import files
from setsearch.sources.sinks import GroupTable

# Known top-level keys of a feed element.
KNOWN_FIELDS = (
    "id",
    "type_id",
    "module_name",
    "static",
    "price_prediction",
    "price_prediction_date",
    "attributes",
    "contract",
)

# Only a batch's most frequent extras get their own column. The rest go into one overflow column, as a JSON object.
MAX_EXTRA_COLUMNS = 500

_PREFIX, _OTHERS = "extra_", "extras"
_STRING_MAP_TYPE = "MAP<STRING, STRING>"
_UNSAFE_BYTE = re.compile(rb"[^a-z0-9_]|(?<![a-z0-9])_|_(?![a-z0-9])")


@dataclass(frozen=True, kw_only=True)
class ListingTable(GroupTable):
    """A listings table whose declared schema is extended with each batch's extra columns."""

    def _schema_of(self, batch: str, part: str) -> str:
        sidecar_path, base_schema = self._note(batch), super()._schema_of(batch, part)
        has_extras = part == "rows" and files.exists(self.spark, sidecar_path)
        return (
            f"{base_schema}, {files.read_bytes(self.spark, sidecar_path).decode()}"
            if has_extras
            else base_schema
        )

    def _write(
        self, batch: str, part: str, rows: DataFrame, count: int, is_placed: bool
    ) -> None:
        if part == "rows" and (columns := extra_columns(rows)):
            files.write_bytes(
                self.spark,
                self._note(batch),
                ", ".join(f"{name} STRING" for name in columns).encode(),
            )
        super()._write(batch, part, rows, count, is_placed)

    def _note(self, batch: str) -> str:
        return f"{self.path}/extra_columns/{batch}"


def encode_column_name(field: str) -> str:
    """Return the column name for a field, escaping each unsafe byte as ``__`` followed by its hex code.

    Escaping is needed because column names are case-insensitive and the header must fit on one line.
    """
    return (
        _PREFIX
        + _UNSAFE_BYTE.sub(
            lambda match: b"__" + match[0].hex().encode(), field.encode()
        ).decode()
    )


def decode_column_name(column: str) -> str:
    escaped = column.removeprefix(_PREFIX).encode()
    return re.sub(
        rb"__([0-9a-f]{2})", lambda match: bytes.fromhex(match[1].decode()), escaped
    ).decode()


def extra_columns(listings: DataFrame) -> list[str]:
    return [
        name for name in listings.columns if name.startswith(_PREFIX) or name == _OTHERS
    ]


def with_extras(listings: DataFrame, payloads: DataFrame) -> DataFrame:
    """Add extra columns to ``listings`` from the valid ``payloads``, joining on ``fetch_id`` and ``row_id``."""
    is_extra = f"field NOT IN {KNOWN_FIELDS} AND NOT is_variant_null(value) AND value IS NOT NULL"
    extras_sql = f"transform_values(map_filter(element, (field, value) -> {is_extra}), (field, value) -> to_json(value))"
    elements = posexplode(from_json("body", "ARRAY<MAP<STRING, VARIANT>>")).alias(
        "index", "element"
    )
    extras = payloads.select("fetch_id", elements).selectExpr(
        "fetch_id", "index + 1L AS row_id", f"{extras_sql} AS texts"
    )
    extras = extras.where("size(texts) > 0").dropDuplicates(["fetch_id", "row_id"])
    listings = materialize(listings.join(extras, ["fetch_id", "row_id"], "left"))

    field_counts = (
        listings.select(explode(map_keys("texts")).alias("field"))
        .groupBy("field")
        .count()
    )
    top_fields = [
        row.field
        for row in field_counts.orderBy(desc("count"), "field").take(
            MAX_EXTRA_COLUMNS + 1
        )
    ]
    columns = {
        encode_column_name(field): try_element_at("texts", lit(field))
        for field in sorted(top_fields[:MAX_EXTRA_COLUMNS])
    }
    if len(top_fields) > MAX_EXTRA_COLUMNS:
        columns[_OTHERS] = to_json(
            map_filter(
                "texts", lambda field, _: ~field.isin(top_fields[:MAX_EXTRA_COLUMNS])
            )
        )
    return listings.select(
        "*", *[value.alias(name) for name, value in columns.items()]
    ).drop("texts")


def unpivot_extras(listings: DataFrame) -> DataFrame:
    """Unpivot to one row per listing and non-null extra ``field``, with its ``kind`` and JSON, text and number values."""
    columns = extra_columns(listings)
    map_args = [
        arg
        for name in columns
        if name != _OTHERS
        for arg in (lit(decode_column_name(name)), col(name))
    ]
    extras_map = map_filter(
        create_map(*map_args).cast(_STRING_MAP_TYPE), lambda _, value: value.isNotNull()
    )
    if _OTHERS in columns:
        extras_map = map_concat(
            extras_map, from_json(coalesce(_OTHERS, lit("{}")), _STRING_MAP_TYPE)
        )
    kind_sql = """CASE left(json_value, 1) WHEN '"' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""
    typed_values = {
        "text_value": when(
            col("kind") == "string",
            variant_get(parse_json("json_value"), "$", "string"),
        ),
        "number_value": when(col("kind") == "number", col("json_value").cast("double")),
    }
    unpivoted = listings.select(
        "*", explode(extras_map).alias("field", "json_value")
    ).drop(*columns)
    return unpivoted.withColumn("kind", expr(kind_sql)).withColumns(typed_values)
