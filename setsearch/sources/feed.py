"""Parse the feed's raw JSON responses into flat, priced listings.

A *refresh* requests one market and category from the feed, in up to three *attempts*. An attempt's body is *valid* if
it is a complete, non-empty JSON array, and a refresh uses its first valid body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from setsearch.defaults import PLEX_RATE
from setsearch.functions.prices import combined_price
from setsearch.functions.text import ITEM_PREFIX, item_key
from setsearch.functions.times import seconds_between
from setsearch.operators.pools import MARKET_KEY, POOL_KEY

MAX_ATTEMPTS = 3

# Feed attribute IDs of the four item statistics.
ATTRIBUTE_IDS = {"damage": "64", "rof": "204", "cpu": "50", "dps": "100004"}

ELEMENT_SCHEMA = f"""STRUCT<
    id: BIGINT, type_id: BIGINT, static: BOOLEAN, price_prediction: DOUBLE, price_prediction_date: STRING,
    attributes: STRUCT<{", ".join(f"`{code}`: STRUCT<real_value: DOUBLE>" for code in ATTRIBUTE_IDS.values())}>,
    contract: STRUCT<id: BIGINT, price: STRUCT<isk: DOUBLE, plex: DOUBLE>, auction: BOOLEAN, multi_item: BOOLEAN>>"""

# Minimal schema for validating bodies and counting their elements.
ID_ONLY_ELEMENT_SCHEMA = "STRUCT<id: BIGINT>"

# Reject reasons that indicate a data quality problem in the feed, rather than an item that is not buyable.
INCOMPLETE_REASONS = ("no_price", "no_statistic")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_attempts(
    payloads: DataFrame, element_schema: str = ELEMENT_SCHEMA
) -> DataFrame:
    """Replace each ``body`` with its ``digest`` and its parsed ``elements``, which are null if the body is invalid.

    On its own, ``from_json`` accepts a single object as an array and ignores trailing content after an array. The body
    is therefore wrapped in an envelope whose last key is the body's digest, which the body cannot forge. The parsed
    envelope has exactly the two expected keys only if the body is a single JSON value.
    """
    digest = xxhash64("body")
    envelope = concat(lit('{"":'), "body", lit(',"'), digest, lit('":null}'))
    parsed = from_json(
        envelope, f"MAP<STRING, ARRAY<{element_schema}>>", _STRICT_JSON_OPTIONS
    )
    # The generator blocks predicate pushdown; otherwise each downstream filter would parse the body again.
    contents = explode(array(parsed)).alias("contents")
    attempts = payloads.select(
        "fetch_id", *POOL_KEY, "landed_at", digest.alias("digest"), contents
    )
    elements = get(map_values("contents"), 0)
    is_well_formed = map_keys("contents") == array(
        lit(""), col("digest").cast("string")
    )
    return attempts.withColumn(
        "elements", when(is_well_formed & (size(elements) > 0), elements)
    ).drop("contents")


def classify_attempts(attempts: DataFrame) -> DataFrame:
    """Replace each parsed attempt's ``elements`` with their count (null for an invalid body) and deduplicate."""
    return attempts.withColumn(
        "elements", when(has_valid_body(), size("elements"))
    ).distinct()


def has_valid_body() -> Column:
    return col("elements").isNotNull()


def get_first_valid_bodies(attempts: DataFrame) -> DataFrame:
    """Return the ``fetch_id``, ``digest`` and ``elements`` of the first valid body of each successful refresh."""
    aggregations = [
        min_by(name, "fetch_id").alias(name)
        for name in ("fetch_id", "digest", "elements")
    ]
    return attempts.where(has_valid_body()).groupBy(*POOL_KEY).agg(*aggregations)


def freshness_sort_key() -> Column:
    """Return a sort key for a market and category's bodies that is greatest for the latest refresh's earliest attempt."""
    return struct("taken_at", bitwise_not("fetch_id").alias("earliness"))


def get_latest_bodies(attempts: DataFrame) -> DataFrame:
    """Return the first valid body of the latest successful refresh for each market and category."""
    latest = max_by(
        struct("taken_at", "fetch_id", "digest", "elements"), freshness_sort_key()
    )
    return (
        attempts.where(has_valid_body())
        .groupBy(*MARKET_KEY)
        .agg(latest.alias("body"))
        .select(*MARKET_KEY, "body.*")
    )


def flatten(bodies: DataFrame, categories: DataFrame) -> DataFrame:
    """Explode bodies to one row per element, with its 1-based ``pos`` and first reject ``reason`` (null if buyable)."""
    element = col("element")
    contract = col("element.contract")
    exploded = bodies.join(
        categories.select("category", "type_code"), "category", "left"
    ).select(
        "fetch_id",
        *POOL_KEY,
        "type_code",
        posexplode("elements").alias("index", "element"),
    )
    statistics = {
        name: element["attributes"][attribute_id]["real_value"]
        for name, attribute_id in ATTRIBUTE_IDS.items()
    }
    validation_rules = {
        "no_id": element["id"].isNotNull(),
        "wrong_type": element["type_id"] == col("type_code").try_cast("long"),
        "static": ~element["static"],
        "no_contract": contract["id"].isNotNull(),
        "auction": ~contract["auction"],
        "no_price": contract["price"]["isk"].isNotNull()
        & contract["price"]["plex"].isNotNull(),
        "no_statistic": sum(statistics.values()).isNotNull(),
    }
    return exploded.select(
        "fetch_id",
        *POOL_KEY,
        (col("index") + 1).alias("pos"),
        element["id"].alias("source_id"),
        *[value.alias(name) for name, value in statistics.items()],
        contract["id"].cast("string").alias("contract_id"),
        "element.contract.multi_item",
        "element.contract.price.*",
        "element.price_prediction",
        "element.price_prediction_date",
        coalesce(
            *[
                when(~rule.eqNullSafe(True), reason)
                for reason, rule in validation_rules.items()
            ]
        ).alias("reason"),
    )


def extract_buyable_listings(
    elements: DataFrame,
    *passthrough_columns: str,
    plex_rate: int | Column = PLEX_RATE,
    item_prefix: str = ITEM_PREFIX,
) -> DataFrame:
    """Convert buyable elements to listings, using each element's position in its body as the ``row_id``."""
    return elements.where(col("reason").isNull()).select(
        col("pos").cast("long").alias("row_id"),
        *POOL_KEY,
        item_key(col("source_id"), item_prefix).alias("item_id"),
        *ATTRIBUTE_IDS,
        "contract_id",
        "multi_item",
        combined_price(col("isk"), col("plex"), plex_rate).alias("price"),
        *passthrough_columns,
    )


def get_rejected_bodies(attempts: DataFrame) -> DataFrame:
    """Return one reject row, with ``pos`` 0, for each distinct attempt that has an invalid body."""
    invalid_attempts = (
        attempts.where(~has_valid_body()).select("fetch_id", *POOL_KEY).distinct()
    )
    return invalid_attempts.withColumns(
        {"pos": lit(0), "source_id": lit(None).cast("long"), "reason": lit("bad_body")}
    )


def collect_rejects(attempts: DataFrame, elements: DataFrame) -> DataFrame:
    """Union the invalid bodies and rejected elements, with their reject reasons."""
    rejected = elements.where(col("reason").isNotNull()).select(
        "fetch_id", "pos", *POOL_KEY, "source_id", "reason"
    )
    return rejected.unionByName(get_rejected_bodies(attempts))


def classify_refresh_outcomes(attempts: DataFrame) -> DataFrame:
    """Aggregate classified attempts per refresh: ``ok`` on the first try, ``retried`` successfully, ``failed`` or ``open``."""
    valid_fetch_id = when(has_valid_body(), col("fetch_id"))
    outcome = (
        when(F.min(valid_fetch_id) == F.min("fetch_id"), "ok")
        .when(F.min(valid_fetch_id).isNotNull(), "retried")
        .when(count("*") >= MAX_ATTEMPTS, "failed")
        .otherwise("open")
    )
    return attempts.groupBy(*POOL_KEY).agg(
        count("*").cast("int").alias("attempts"),
        count_if(~has_valid_body()).cast("int").alias("bad_attempts"),
        F.min(valid_fetch_id).alias("used_fetch_id"),
        min_by("elements", valid_fetch_id).alias("elements"),
        min_by(
            seconds_between(col("taken_at"), col("landed_at")), valid_fetch_id
        ).alias("delay_seconds"),
        outcome.alias("outcome"),
    )
