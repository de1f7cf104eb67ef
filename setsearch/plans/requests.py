"""Jobs that run user search requests, each against the market snapshot as of the request time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from setsearch.functions.numeric import binomial_coefficient
from setsearch.functions.slots import get_slot_column_names, with_display_columns
from setsearch.operators.allocation import allocate_in_order
from setsearch.operators.lots import (
    Lots,
    build_market_items,
    build_shelf_items,
    assign_lots,
)
from setsearch.operators.pools import (
    KIT_KEY,
    POOL_KEY,
    get_kit_items,
    filter_listings_by_pools,
    offers,
    with_pool_as_of,
    within_limits,
)
from setsearch.operators.pricing import get_contract_prices, get_priced_offers
from setsearch.operators.ranking import first_per_group
from setsearch.operators.search import Search
from setsearch.operators.sharing import compute_once_per_distinct_input
from setsearch.operators.tiers import get_score_floors, get_set_sizes
from setsearch.plans.reports import REPORT_LINE_COLUMNS, read_reports, write_reports
from setsearch.runtime import (
    run_concurrently,
    join_summary,
    materialize,
    releasing_shuffles,
)
from setsearch.sources.set_store import SetStore, StoredSets
from setsearch.sources.tables import InputTables

REQUEST_KEY = ["request_id"]


def requested_market_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the 5,000 cheapest sets for each market-only request, using its set size, limits and target score.

    A request without a floor or a pool gets an empty report, with the reason in its index entry; other requests are
    unaffected. Requests with the same pool and parameters share one search.
    """
    tables = InputTables(spark, data_dir)
    report_table = tables.warehouse(out_dir).request_reports
    requests = resolve_requests(tables, personal=False)
    dedup_key = [*POOL_KEY, "set_size", "min_dps", "max_price", "target_score"]

    def find_cheapest_sets(distinct_requests: DataFrame) -> DataFrame:
        return build_market_search(distinct_requests, tables, ["taken_at"]).cheapest()

    write_reports(
        report_table,
        compute_once_per_distinct_input(
            requests, "request_id", dedup_key, find_cheapest_sets
        ),
        requests,
    )
    return read_reports(report_table).select(
        "request_id", "set_rank", "taken_at", *REPORT_LINE_COLUMNS
    )


@releasing_shuffles
def upgrade_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    category: str | None = None,
    owner_id: int | None = None,
) -> DataFrame:
    """For each owner's request, return the cheapest sets that score at least as high as their best zero-cost set.

    The owner's items are added to the market's offers regardless of the request's limits, and cost nothing unless their
    contract is on sale. Every set that reaches the floor is stored, and the report is built from the store. The best
    stored zero-cost set gives the ``baseline``; without one the report is empty. Owners in a pool share its market sets.
    """
    tables = InputTables(spark, data_dir, category)
    warehouse = tables.warehouse(out_dir)
    requests = resolve_requests(tables, personal=True)
    if owner_id is not None:
        requests = requests.where(col("owner_id") == owner_id)
    store = warehouse.upgrade_sets
    search_entries = store_requested_searches(
        requests, tables, store, requests.select(*REQUEST_KEY)
    )
    upgrades = store.open(with_baselines(store.open(search_entries))).cheapest(
        "baseline"
    )
    reports = write_reports(warehouse.upgrade_reports, upgrades, requests)
    return reports.select(
        "request_id", "set_rank", "owner_id", *REPORT_LINE_COLUMNS, "baseline"
    )


def required_item_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """For each request with pinned items, return the 5,000 cheapest sets that contain them all and reach its target.

    A pin may be an owned item or an offer, even one outside the request's limits; pinned members are listed last. A
    request without a floor, or with unsatisfiable pins, gets an empty report with the reason in its index entry.
    """
    tables = InputTables(spark, data_dir)
    pinned_item_ids = sort_array(
        array_distinct(array_compact(coalesce("item_ids", array())))
    )
    pins = (
        tables.read("request_pins")
        .select("request_id", pinned_item_ids.alias("pins"))
        .distinct()
    )
    requests = materialize(resolve_requests(tables).join(pins, REQUEST_KEY))
    search = build_personal_search(
        requests, tables, reach=greatest("score_floor", "target_score")
    )

    matched_pin_counts = search.candidates.groupBy(*REQUEST_KEY).agg(
        count_if("required").alias("found")
    )
    status = (
        when(col("score_floor").isNull(), col("status"))
        .when(size("pins") > col("set_size"), "too_many_pins")
        .when(size("pins") > coalesce("found", lit(0)), "unknown_pin")
        .otherwise("ok")
    )
    requests = materialize(
        requests.join(matched_pin_counts, REQUEST_KEY, "left").withColumn(
            "status", status
        )
    )
    valid_candidates = materialize(
        search.candidates.join(
            requests.where(col("status") == "ok"), REQUEST_KEY, "left_semi"
        )
    )
    ranked_sets = _move_required_members_last(search.among(valid_candidates).cheapest())
    reports = write_reports(
        tables.warehouse(out_dir).pinned_reports, ranked_sets, requests
    )
    return reports.select("request_id", "set_rank", *REPORT_LINE_COLUMNS)


def free_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's upgrade baseline: the best zero-cost set's score, or null if none reaches the floor."""
    tables = InputTables(spark, data_dir)
    requests = resolve_requests(tables, personal=True)
    baselines = compute_zero_cost_baselines(build_personal_search(requests, tables))
    return requests.join(baselines, REQUEST_KEY, "left").select(
        "request_id", "owner_id", "score_floor", "baseline"
    )


def request_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and, if it is valid, count its items and candidate sets."""
    tables = InputTables(spark, data_dir)
    requests = resolve_requests(tables)
    is_ok = col("status") == "ok"
    valid_requests = requests.where(is_ok)
    pool_offers = materialize(
        offers(
            filter_listings_by_pools(tables.listings, valid_requests).drop(
                "contract_id", "multi_item"
            )
        )
    )

    # Count offers once per distinct pool and limits rather than once per request.
    requests_with_limits = valid_requests.withColumn(
        "limits", struct("min_dps", "max_price")
    )
    eligible_offers = (
        requests_with_limits.select(*POOL_KEY, "limits", "limits.*")
        .distinct()
        .join(pool_offers, POOL_KEY)
        .where(within_limits())
    )
    offer_counts = join_summary(
        requests_with_limits,
        eligible_offers.groupBy(*POOL_KEY, "limits").count(),
        [*POOL_KEY, "limits"],
    )
    owned_only_items = (
        valid_requests.join(
            get_kit_items(tables.read("owned_items")).select(*KIT_KEY, "item_id"),
            KIT_KEY,
        )
        .join(pool_offers, [*POOL_KEY, "item_id"], "left")
        .where(col("row_id").isNull() | ~within_limits())
    )
    partial_counts = offer_counts.select(*REQUEST_KEY, "count").unionByName(
        owned_only_items.select(*REQUEST_KEY, lit(1).alias("count"))
    )
    requests_with_counts = requests.join(
        partial_counts.groupBy(*REQUEST_KEY).agg(F.sum("count").alias("count")),
        REQUEST_KEY,
        "left",
    )
    item_count = coalesce("count", lit(0))
    return requests_with_counts.select(
        "request_id",
        "status",
        when(is_ok, col("taken_at")).alias("taken_at"),
        when(is_ok, item_count).alias("item_count"),
        when(is_ok, binomial_coefficient(item_count, col("set_size"))).alias(
            "candidate_sets"
        ),
    )


def request_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate sets to competing market requests first come, first served, so that no contract is allocated twice.

    The status is ``granted`` (the request gets its cheapest fully available set), ``sold_out`` (none of its sets is
    still available) or ``no_set``.
    """
    tables = InputTables(spark, data_dir)
    requests = resolve_requests(tables, personal=False)
    search = build_market_search(requests, tables, [*POOL_KEY, "requested_at"])
    allocations = with_display_columns(
        allocate_in_order(search, POOL_KEY, ["requested_at", "request_id"])
    )
    allocations = allocations.withColumn(
        "outcome", when(col("members").isNull(), "sold_out").otherwise("granted")
    )
    outcomes = requests.join(allocations.drop("taken_at"), REQUEST_KEY, "left")
    status = coalesce("outcome", lit("no_set"))
    return outcomes.select(
        "request_id",
        "taken_at",
        status.alias("status"),
        "members",
        "score",
        "total_price",
    )


def resolve_requests(tables: InputTables, personal: bool | None = None) -> DataFrame:
    """Deduplicate the requests and add each one's pool ``taken_at``, ``score_floor`` and ``status``.

    ``personal=True`` keeps only requests with an owner, and ``personal=False`` only those without.
    """
    requests = tables.read("search_requests")
    if personal is not None:
        requests = requests.where(
            col("owner_id").isNotNull() if personal else col("owner_id").isNull()
        )
    status = (
        when(col("type_code").isNull(), "unknown_category")
        .when(col("score_floor").isNull(), "no_floor")
        .when(col("taken_at").isNull(), "no_pool")
        .otherwise("ok")
    )
    return materialize(
        with_pool_as_of(requests.distinct(), "requested_at", tables.listings)
        .join(tables.categories.select("category", "type_code"), "category", "left")
        .join(get_score_floors(tables.tiers), ["category", "set_size"], "left")
        .withColumn("status", status)
        .drop("type_code")
    )


def build_market_search(
    requests: DataFrame, tables: InputTables, passthrough_columns: Sequence[str]
) -> Search:
    """Build one search per resolved request over its pool's offers within its limits.

    The minimum score is the greater of the request's target, if any, and its floor.
    """
    runnable_requests = requests.dropna(subset=["score_floor", "taken_at"])
    listings = materialize(filter_listings_by_pools(tables.listings, runnable_requests))
    candidates = runnable_requests.join(get_priced_offers(listings), POOL_KEY).where(
        within_limits()
    )
    candidates_with_min_score = candidates.withColumn(
        "min_score", greatest("score_floor", "target_score")
    )
    return Search.over(
        candidates_with_min_score,
        REQUEST_KEY,
        get_set_sizes(tables.tiers),
        passthrough_columns,
    )


def build_personal_search(
    requests: DataFrame, tables: InputTables, reach: Column | None = None
) -> Search:
    """Build one search per resolved request over the offers within its limits, followed by the owner's kit, if any.

    An item that is both offered and owned is deduplicated in favour of the owned row. A request without a pool still
    searches its kit. ``reach`` is the minimum set score and defaults to the floor. If ``requests`` has a ``pins``
    column, those items are required and exempt from the limits.
    """
    has_pins = "pins" in requests.columns
    is_pinned = array_contains("pins", col("item_id")) if has_pins else lit(False)
    flag_columns = {"required": is_pinned} if has_pins else {}
    min_score = col("score_floor") if reach is None else reach
    runnable_requests = requests.dropna(subset="score_floor").withColumn(
        "min_score", min_score
    )
    listings = materialize(filter_listings_by_pools(tables.listings, runnable_requests))
    listed_items = runnable_requests.join(get_priced_offers(listings), POOL_KEY).where(
        within_limits() | is_pinned
    )
    kit_items = runnable_requests.join(
        get_kit_items(tables.read("owned_items")).fillna({"contract_id": ""}), KIT_KEY
    )
    owned_items = join_summary(
        kit_items, get_contract_prices(listings), [*POOL_KEY, "contract_id"], "left"
    ).fillna({"contract_price": 0})
    columns = [*REQUEST_KEY, "owner_id", "set_size", "base_score", "min_score"]
    columns += ["item_id", "damage", "rof", "cpu", "contract_id", "contract_price"]

    def to_candidates(df: DataFrame, is_owned: bool) -> DataFrame:
        sort_key = struct(lit(is_owned).alias("owned"), "row_id")
        return df.withColumns(flag_columns).select(
            *columns, *flag_columns, sort_key.alias("row_id")
        )

    items = to_candidates(listed_items, False).unionByName(
        to_candidates(owned_items, True)
    )
    candidates = first_per_group(
        items, [*REQUEST_KEY, "item_id"], [~col("row_id.owned")]
    )
    return Search.over(
        candidates,
        REQUEST_KEY,
        get_set_sizes(tables.tiers),
        ["owner_id"],
        carry=list(flag_columns),
    )


def compute_zero_cost_baselines(search: Search) -> DataFrame:
    """Return each search's best zero-cost set score as ``baseline``, omitting searches that have no such set."""
    zero_cost_search = search.among(search.candidates.where(col("contract_price") == 0))
    return (
        zero_cost_search.for_strongest(1)
        .sets()
        .groupBy(*search.by)
        .agg(F.max("score").alias("baseline"))
    )


def store_requested_searches(
    requests: DataFrame, tables: InputTables, store: SetStore, clearing: DataFrame
) -> DataFrame:
    """Store every set of :func:`build_personal_search` for resolved requests with a floor; return their index entries.

    The sets are stored in factorised form. A pool's market sets are generated once and shared by all requests on that
    pool, regardless of their limits and kits, and each owner adds only the sets that contain one of their items.
    """
    search_params = struct(
        *POOL_KEY, "set_size", "min_dps", "max_price", "base_score", "score_floor"
    )
    runnable_requests = requests.dropna(subset="score_floor").withColumn(
        "asked", search_params
    )
    lot_assignments, listings = run_concurrently(
        lambda: assign_lots(
            runnable_requests.select("asked").distinct().select("asked", "asked.*")
        ),
        lambda: materialize(
            filter_listings_by_pools(tables.listings, runnable_requests)
        ),
    )
    has_owner = col("owner_id").isNotNull()
    shelf_id = when(has_owner, bitwise_not(monotonically_increasing_id())).otherwise(
        col("lot")
    )
    searches = join_summary(
        runnable_requests,
        lot_assignments.select("asked", "lot", "bit", "min_score"),
        ["asked"],
    )
    searches, market_items = run_concurrently(
        lambda: materialize(searches.withColumn("shelf", shelf_id)),
        lambda: materialize(build_market_items(listings, lot_assignments)),
    )
    shelf_items = build_shelf_items(
        market_items,
        listings,
        searches.where(has_owner),
        get_kit_items(tables.read("owned_items")),
    )
    lots = Lots.of(
        market_items.unionByName(shelf_items, allowMissingColumns=True),
        get_set_sizes(tables.tiers),
    )

    excluded_positions = collect_list(when(col("barred"), col("place"))).alias("barred")
    shelf_summaries = lots.items.groupBy(col("lot").alias("shelf")).agg(
        count("*").alias("member_count"), excluded_positions
    )
    batch = store.stage_searches(
        searches.join(shelf_summaries, "shelf", "left"), lots, clearing
    )
    batch.commit()
    return store.load("index", [batch.name]).where("NOT withdrawn")


def with_baselines(stored_sets: StoredSets) -> DataFrame:
    """Return the stored searches with ``baseline``: the best score among their stored zero-cost sets, or null if none."""
    return stored_sets.where("total_price = 0").summarised(baseline="max(score)")


def _move_required_members_last(sets: DataFrame) -> DataFrame:
    """Move each set's required members after the others, keeping empty slots at the end."""
    slots = range(1, len(get_slot_column_names(sets, "item")) + 1)

    def build_member_struct(slot: int) -> Column:
        is_required = col(f"required_{slot}")
        sort_fields = {
            "empty": is_required.isNull(),
            "required": is_required,
            "slot": lit(slot),
        }
        value_fields = {field: col(f"{field}_{slot}") for field in ("item", "contract")}
        return struct(
            *[
                value.alias(name)
                for name, value in {**sort_fields, **value_fields}.items()
            ]
        )

    reordered_columns = {
        f"{field}_{slot}": col("ordered")[slot - 1][field]
        for field in ("item", "contract")
        for slot in slots
    }
    return sets.withColumn(
        "ordered", sort_array(array(*map(build_member_struct, slots)))
    ).withColumns(reordered_columns)
