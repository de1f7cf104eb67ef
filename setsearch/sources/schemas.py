"""Explicit schemas for the input tables. Schema inference is never used."""

MARKET_SCHEMA = "market_id BIGINT, category STRING"
POOL_SCHEMA = f"{MARKET_SCHEMA}, taken_at TIMESTAMP_NTZ"
STATISTICS_SCHEMA = "damage DOUBLE, rof DOUBLE, cpu DOUBLE, dps DOUBLE"
LISTED_ITEM_SCHEMA = f"item_id STRING, {STATISTICS_SCHEMA}, contract_id STRING, multi_item BOOLEAN, price BIGINT"

INPUT_SCHEMAS = {
    "listings": f"row_id BIGINT, {POOL_SCHEMA}, {LISTED_ITEM_SCHEMA}",
    "payloads": f"fetch_id BIGINT, {POOL_SCHEMA}, landed_at TIMESTAMP_NTZ, http_status INT, body STRING",
    "refresh_log": f"seq BIGINT, {MARKET_SCHEMA}, log_text STRING",
    "owned_items": (
        f"row_id BIGINT, owner_id BIGINT, {MARKET_SCHEMA}, item_id STRING, {STATISTICS_SCHEMA}, contract_id STRING, price BIGINT"
    ),
    "inventory_lines": (
        "row_id BIGINT, owner_id BIGINT, category STRING, item_id STRING, cpu STRING, damage STRING, rof STRING,"
        " dps STRING, price DOUBLE, unit STRING, required STRING"
    ),
    "saved_sets": f"set_id BIGINT, owner_id BIGINT, {POOL_SCHEMA}, item_ids ARRAY<STRING>",
    "search_requests": (
        f"request_id BIGINT, owner_id BIGINT, {MARKET_SCHEMA}, requested_at TIMESTAMP_NTZ, set_size INT, min_dps DOUBLE,"
        " max_price BIGINT, target_score DOUBLE"
    ),
    "request_pins": "request_id BIGINT, item_ids ARRAY<STRING>",
    "categories": "category STRING, type_code STRING, workbook STRING",
    "profile_factors": "factor_name STRING, category STRING, kind STRING, factor DOUBLE",
    "tiers": (
        "tier_name STRING, category STRING, set_size INT, min_dps DOUBLE, max_price BIGINT, score_floor INT,"
        " target_score INT"
    ),
    "inventory_limits": "category STRING, min_damage DOUBLE, min_rof DOUBLE, max_price BIGINT",
}
