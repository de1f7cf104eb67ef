"""A small synthetic market dataset covering the data quality issues and ties that the jobs must handle."""

from __future__ import annotations

import itertools
import json
import math
import random
from datetime import datetime, timedelta

from setsearch import defaults
from setsearch.sources.schemas import INPUT_SCHEMAS

START = datetime(2024, 3, 20, 2, 30)
TYPE_IDS = {category: int(code) for category, code, _ in defaults.CATEGORIES}

# Synthetic feed responses and pasted text, deliberately malformed.
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    " [ ] ",
    '{"detail": "busy"}',
    "<html>resting</html>",
    '[{"id": 1}, {"id"',
    '[{"id": 1}] x',
]
MALFORMED_NUMBERS = [
    None,
    "",
    " 1.13 x",
    "1,13 x",
    "1.13x",
    "NaN",
    "n/a",
    "1.13 x",
    "1. x",
    "١.١ x",
    "1.13\n",
]
EDGE_CASE_IDS = [
    None,
    "",
    " padded ",
    'a, "quoted" id',
    "two\nlines",
    "予備",
    "\\N",
    "#1",
    "ITEM/1/",
]


def make_settings_tables() -> dict[str, list[dict]]:
    rows_by_table = {
        "categories": defaults.CATEGORIES,
        "profile_factors": defaults.PROFILE_FACTORS,
        "tiers": defaults.TIERS,
        "inventory_limits": defaults.INVENTORY_LIMITS,
    }
    column_names = {
        table: [column.split()[0] for column in INPUT_SCHEMAS[table].split(",")]
        for table in rows_by_table
    }
    return {
        table: [dict(zip(column_names[table], row)) for row in rows_by_table[table]]
        for table in rows_by_table
    }


def generate_item_stats(rng: random.Random) -> dict:
    """Generate random item stats, often rounded to produce ties and occasionally worse than having no item."""
    damage = rng.uniform(1.10, 1.155)
    rof = rng.uniform(0.855, 0.90)
    if rng.random() < 0.5:
        damage, rof = round(damage, 2), round(rof, 2)
    if rng.random() < 0.05:
        damage, rof = rng.choice([(0.97, 0.75), (1.35, 1.04)])
    return {
        "damage": damage,
        "rof": rof,
        "cpu": rng.choice([20.0, 22.5, 27.5, 32.5, 40.1]),
        "dps": 100 * (damage / rof - 1),
    }


def listing(row_id: int, item: int | str, **values) -> dict:
    """Build a valid listing in its own contract. ``values`` overrides any column."""
    pool_key = {"market_id": 1, "category": "HeatSink", "taken_at": START}
    contract_fields = {
        "contract_id": str(item),
        "multi_item": False,
        "price": 100_000_000,
    }
    stats = {"damage": 1.14, "rof": 0.87, "cpu": 30.0, "dps": 31.0}
    return {
        "row_id": row_id,
        "item_id": f"item/{item}/",
        **pool_key,
        **contract_fields,
        **stats,
        **values,
    }


def element(row: dict, **values) -> dict:
    """Convert a listing row to an element of the feed's JSON array."""
    attribute_columns = {"64": "damage", "204": "rof", "50": "cpu", "100004": "dps"}
    plex = 20 if row["price"] % 3 == 0 and row["price"] > 102_000_000 else 0
    price = {"isk": row["price"] - plex * defaults.PLEX_RATE + 0.75, "plex": plex}
    return {
        "id": int(row["item_id"].split("/")[1]),
        "type_id": TYPE_IDS.get(row["category"], 1),
        "static": False,
        "attributes": {
            code: {"real_value": row[column]}
            for code, column in attribute_columns.items()
        },
        "contract": {
            "id": int(row["contract_id"]),
            "price": price,
            "auction": False,
            "multi_item": row["multi_item"],
        },
        **values,
    }


def payload(fetch_id: int, body: list[dict] | str | None, **values) -> dict:
    """Build a feed response row. A list of elements is serialised as JSON."""
    metadata = {
        "market_id": 1,
        "category": "HeatSink",
        "taken_at": START,
        "http_status": 200,
        **values,
    }
    body_text = json.dumps(body) if isinstance(body, list) else body
    return {
        "fetch_id": fetch_id,
        "landed_at": metadata["taken_at"] + timedelta(seconds=3),
        "body": body_text,
        **metadata,
    }


def pool(first_row_id: int, count: int = 4, **values) -> list[dict]:
    """Build listings with identical stats and prices, any four of which meet every target of their tiers."""
    return [
        listing(row_id, row_id, **values)
        for row_id in range(first_row_id, first_row_id + count)
    ]


def make_tier(name: str, **overrides) -> dict:
    limits = {
        "min_dps": 0.0,
        "max_price": 10**10,
        "score_floor": 3350,
        "target_score": 3350,
    }
    return {
        "tier_name": name,
        "category": "HeatSink",
        "set_size": 4,
        **limits,
        **overrides,
    }


def make_graded_pool(count: int, **values) -> list[dict]:
    """Build listings with increasing damage and price, so that only some of their sets reach the score floor."""
    return [
        listing(
            row_id,
            row_id,
            damage=1.09 + row_id / 500,
            price=1_000 + row_id**2,
            **values,
        )
        for row_id in range(count)
    ]


def answer(fetch_id: int, first_item_id: int, count: int = 4, **refresh_key) -> dict:
    """Build a valid feed response containing ``count`` listings from ``pool``."""
    return payload(
        fetch_id,
        [element(row) for row in pool(first_item_id, count, **refresh_key)],
        **refresh_key,
    )


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    listings = _generate_listings(rng)
    tables = {
        "listings": listings,
        "payloads": _generate_payloads(rng, listings),
        "owned_items": _generate_owned_items(rng, listings),
        "inventory_lines": _generate_inventory_lines(rng),
        "saved_sets": _generate_saved_sets(rng, listings),
        "search_requests": _generate_requests(rng, listings),
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    return {
        **tables,
        "refresh_log": _generate_refresh_log(rng),
        "request_pins": _generate_pins(rng, tables),
        **make_settings_tables(),
    }


def _generate_stock_item(
    rng: random.Random, market_id: int, id_counter: itertools.count
) -> dict:
    is_bundled = rng.random() < 0.35
    item = rng.randrange(8) if rng.random() < 0.08 else next(id_counter)
    contract_fields = {
        "contract_id": str(
            market_id % 3 * 10 + rng.randrange(4) if is_bundled else next(id_counter)
        ),
        "multi_item": rng.choice([is_bundled] * 9 + [None]),
        "price": rng.choice([0, 1, 1, 1, 2, 2, 3, 3, 4, 6, 8, 10, 15, 20, 30, 3000])
        * 100_000_000,
    }
    return {"item_id": f"item/{item}/", **generate_item_stats(rng), **contract_fields}


def _generate_listings(rng: random.Random) -> list[dict]:
    rows, id_counter = [], itertools.count(100)
    for market_id, category in [
        *itertools.product([1, 2, 3, 4], TYPE_IDS),
        (5, "MagStab"),
        (1, "HullPatch"),
    ]:
        stock = [
            _generate_stock_item(rng, market_id, id_counter)
            for _ in range({1: 22, 4: 3}.get(market_id, 12))
        ]
        taken_at = START
        for _ in range(1 if market_id == 5 else 5):
            stock = [
                (
                    row
                    if rng.random() < 0.85
                    else _generate_stock_item(rng, market_id, id_counter)
                )
                for row in stock
            ]
            for change in (
                {"price": 250_000_000},
                {"contract_id": str(next(id_counter))},
                {"cpu": 21.0},
            ):
                stock[rng.randrange(len(stock))] |= change
            is_corrupt_snapshot = rng.random() < 0.06
            duplicates = [
                rng.choice(stock) | {column: rng.choice(stock)[column]}
                for column in ("price", "contract_id", "dps")
            ]
            for row in rng.sample(stock + duplicates, len(stock) + len(duplicates)):
                invalid_stat = {
                    rng.choice(["damage", "rof", "cpu", "dps"]): rng.choice(
                        [None, math.nan, math.inf, 0.0, -1.0]
                    )
                }
                overrides = (
                    {"rof": 0.0}
                    if is_corrupt_snapshot
                    else invalid_stat if rng.random() < 0.06 else {}
                )
                rows.append(
                    {
                        "market_id": market_id,
                        "category": category,
                        "taken_at": taken_at,
                        **row,
                        **overrides,
                    }
                )
            taken_at += rng.choice(
                [
                    timedelta(hours=3.5),
                    timedelta(days=2),
                    timedelta(days=6, microseconds=999_999),
                ]
            )
    return [row | {"row_id": 70_000 * (index - 50)} for index, row in enumerate(rows)]


def _generate_payloads(rng: random.Random, listings: list[dict]) -> list[dict]:
    dirty_overrides = [
        {"id": None},
        {"type_id": 5},
        {"static": True},
        {"static": None},
        {"contract": None},
        {"contract": {"id": 9, "price": {"isk": 1.0, "plex": 0}}},
        {"contract": {"id": 9, "price": {"isk": 1.0}, "auction": False}},
        {"attributes": {"64": {"real_value": 1.1}, "204": None, "731": {}}},
        {"attributes": None},
        {
            "attributes": {
                code: {"real_value": 0 if code == "204" else 30}
                for code in ("64", "204", "50", "100004")
            }
        },
        {"remark": '{"id": 1, "fake": 2}', "crafter": {"name": "é"}},
    ]
    latest_snapshot_times = {
        (row["market_id"], row["category"]): row["taken_at"] for row in listings
    } | {(6, "HeatSink"): START}
    rows, id_counter = [], itertools.count(90_000)
    for (market_id, category), latest_taken_at in latest_snapshot_times.items():
        for taken_at in rng.sample(
            [
                START - timedelta(1),
                latest_taken_at,
                datetime(2024, 3, 31, 2, 30, 5, 999_999),
                START + timedelta(40),
            ],
            3,
        ):
            for attempt in range(rng.choice([1, 2, 3])):
                stock = [
                    _generate_stock_item(rng, market_id, id_counter)
                    | {"category": category}
                    for _ in range(rng.choice([1, 12, 14]))
                ]
                prediction_dates = [
                    None,
                    "2024-03-19",
                    "2024-03-30",
                    "2024-02-30",
                    "2024-3-9",
                    "2025-01-01",
                    "2024-03-19 ",
                ]
                body = [
                    element(
                        row,
                        price_prediction=rng.choice([None, 0, 2e8, 9e8]),
                        price_prediction_date=rng.choice(prediction_dates),
                    )
                    | (
                        rng.choice(dirty_overrides)
                        if rng.random() < 0.15 or len(stock) == 1
                        else {}
                    )
                    for row in stock + stock[:1]
                ]
                body_text = (
                    rng.choice(MALFORMED_BODIES)
                    if rng.random() < 0.45
                    else f" {json.dumps(body, indent=attempt or None)}\n"
                )
                landed_at = taken_at + timedelta(
                    minutes=10 * attempt, microseconds=rng.choice([0, 0, 1, -1])
                )
                metadata = {
                    "market_id": market_id,
                    "category": category,
                    "taken_at": taken_at,
                    "landed_at": landed_at,
                }
                rows.append(
                    payload(
                        len(rows),
                        body_text,
                        http_status=rng.choice([200, 500, None]),
                        **metadata,
                    )
                )
    return rows


def _generate_owned_items(rng: random.Random, listings: list[dict]) -> list[dict]:
    rows = []
    for owner_id, category in itertools.product(range(1, 9), [*TYPE_IDS, "HullPatch"]):
        owner_key = {
            "owner_id": owner_id,
            "market_id": owner_id % 7,
            "category": category,
        }
        market_listings = [
            row
            for row in listings
            if (row["market_id"], row["category"]) == (owner_key["market_id"], category)
        ] or listings
        for _ in range(rng.choice([2, 5, 7, 9])):
            row = {
                "row_id": len(rows),
                "item_id": f"own/{len(rows)}",
                "contract_id": rng.choice(["owned", "", None]),
                **generate_item_stats(rng),
            }
            listed_item = rng.choice(market_listings[-20:])
            dirty_overrides = [
                {"item_id": rng.choice(EDGE_CASE_IDS)},
                {"item_id": "twice"},
                {"cpu": math.nan},
                {"rof": 0.0},
                {"dps": None},
            ]
            dirty_overrides += [
                {"item_id": listed_item["item_id"]},
                {"contract_id": listed_item["contract_id"]},
            ] * 2
            rows.append(
                owner_key
                | row
                | (rng.choice(dirty_overrides) if rng.random() < 0.4 else {})
            )
    return rows


def _generate_inventory_lines(rng: random.Random) -> list[dict]:
    rows = []
    for owner_id, category in itertools.product(range(12), TYPE_IDS):
        for line_index in range(rng.choice([3, 8, 12])):
            stats = generate_item_stats(rng)
            amount, unit = rng.choice(
                [
                    (0.5, "billion isk"),
                    (200.0, "million"),
                    (100.0, "plex"),
                    (10.0, None),
                    (500.9, ""),
                ]
            )
            row = {
                "item_id": f"inv/{len(rows)}",
                "cpu": f"{stats['cpu']} tf",
                "damage": f"{stats['damage']:+.3f} x",
                "rof": f"{100 * (1 - stats['rof']):.2f}  %",
                "price": amount,
                "unit": unit,
                "required": "TRUE" if 1 <= line_index <= owner_id % 6 else "FALSE",
            }
            dirty_overrides = [
                {column: rng.choice(MALFORMED_NUMBERS)}
                for column in ("cpu", "damage", "rof")
            ] + [{"item_id": "twice"}] * 3
            dirty_overrides += [{"item_id": rng.choice(EDGE_CASE_IDS)}] * 4 + [
                {"required": rng.choice([None, "true", "FALSE "])}
            ]
            dirty_overrides += [
                {"price": rng.choice([None, math.nan, -3.5, 2e15])},
                {"unit": "Million ISK, or plex"},
            ]
            line_key = {"row_id": len(rows), "owner_id": owner_id, "category": category}
            rows.append(
                line_key
                | row
                | (rng.choice(dirty_overrides) if rng.random() < 0.3 else {})
            )
    return rows


def _generate_saved_sets(rng: random.Random, listings: list[dict]) -> list[dict]:
    rows = []
    for set_id in range(150):
        pool_key = {
            column: value
            for column, value in rng.choice(listings).items()
            if column in ("market_id", "category", "taken_at")
        }
        item_ids = sorted(
            {row["item_id"] for row in listings if pool_key.items() <= row.items()}
        )
        sampled_ids = rng.sample(
            item_ids, min(len(item_ids), rng.choice([1, 2, 3, 4, 4, 4, 5, 6]))
        )
        edge_cases = [
            None,
            [],
            [None],
            [*sampled_ids[:3], None],
            [*sampled_ids[:3], "item/0"],
            sampled_ids[:2] + sampled_ids[:1],
        ]
        rows.append(
            {
                "set_id": set_id,
                "owner_id": 1,
                **pool_key,
                "item_ids": (
                    rng.choice(edge_cases) if rng.random() < 0.2 else sampled_ids
                ),
            }
        )
    return rows + [rows[0] | {"set_id": 999, "market_id": 99}]


def _generate_requests(rng: random.Random, listings: list[dict]) -> list[dict]:
    rows = []
    for request_id in range(160):
        base_listing = rng.choice(listings)
        offset = rng.choice(
            [
                timedelta(0),
                timedelta(hours=1),
                timedelta(hours=-48),
                timedelta(microseconds=-1),
            ]
        )
        rows.append(
            {
                "request_id": request_id,
                "owner_id": rng.choice(
                    [
                        None,
                        None,
                        None,
                        base_listing["market_id"],
                        base_listing["market_id"],
                        8,
                    ]
                ),
                "market_id": base_listing["market_id"],
                "category": rng.choice([base_listing["category"]] * 15 + ["heatsink"]),
                "requested_at": base_listing["taken_at"] + offset,
                "set_size": rng.choice([4] * 10 + [3, 3, 3, 0, 40]),
                "min_dps": rng.choice([None, 0.0, 26.0, 28.0]),
                "max_price": rng.choice([None, None, 0, 300_000_000, 1_000_000_000]),
                "target_score": rng.choice([None, None, 0.0, 3400.5, 4150.0]),
            }
        )
    return rows


def _generate_pins(rng: random.Random, tables: dict[str, list[dict]]) -> list[dict]:
    rows = []
    for request in {
        row["request_id"]: row
        for row in tables["search_requests"]
        if row["request_id"] % 4
    }.values():
        market_key = {column: request[column] for column in ("market_id", "category")}
        items = tables["listings"] + tables["owned_items"]
        item_ids = [
            row["item_id"] for row in items if market_key.items() <= row.items()
        ] or ["item/0/"]
        sampled_ids = rng.choices(item_ids, k=rng.choice([1, 1, 1, 2, 2, 3, 4, 6]))
        edge_cases = [
            None,
            [],
            [None],
            [*sampled_ids, None],
            sampled_ids * 3,
            [f" {sampled_ids[0]}"],
        ]
        rows.append(
            {
                "request_id": request["request_id"],
                "item_ids": rng.choice(
                    [sampled_ids, sampled_ids, rng.choice(edge_cases)]
                ),
            }
        )
    return rows + rows[:5]


def _generate_refresh_log(rng: random.Random) -> list[dict]:
    # Synthetic log lines, deliberately malformed.
    malformed_lines = [
        None,
        "",
        "[30.02.24] Time - 10_00_00",
        "[01.03.24] Time - 24_00_00",
        "[01.03.24] Time - 10_00_00\n",
        "[1.3.24]",
    ]
    rows = [{"seq": -5, "market_id": 9, "category": "HeatSink", "log_text": None}]
    for seq in rng.sample(range(10**12), 90):
        timestamp = START + timedelta(days=rng.randrange(14))
        log_text = (
            rng.choice(malformed_lines)
            if rng.random() < 0.25
            else timestamp.strftime("[%d.%m.%y] Time - %H_%M_%S")
        )
        rows.append(
            {
                "seq": seq,
                "market_id": rng.randrange(1, 5),
                "category": rng.choice(list(TYPE_IDS)),
                "log_text": log_text,
            }
        )
    return rows
