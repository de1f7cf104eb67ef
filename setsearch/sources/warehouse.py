"""Output table definitions: schemas, file formats and keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from setsearch.operators.inventory import SET_SIZE, SHEET_KEYS
from setsearch.operators.pools import MARKET_KEY, POOL_KEY
from setsearch.operators.tiers import FULL_SET_SIZE, POOL_SIZE_KEY, POOL_TIER_KEY
from setsearch.runtime import new_scratch_path
from setsearch.sources import files, schemas
from setsearch.sources.extras import ListingTable
from setsearch.sources.feed import freshness_sort_key
from setsearch.sources.set_store import ReportTable, SetStore, build_set_schema
from setsearch.sources.sinks import GroupTable, Table, UpsertTable

PUBLISHED_KEY = [*MARKET_KEY, "tier_name"]
SEARCH_REPORT_KEY = ["search_id", "report_no"]
CUSTOM_REPORT_KEY = [*MARKET_KEY, "set_size", "limits", "target"]

# Approximate bucket sizes: rows for listing and inventory tables, candidate sets evaluated for set stores.
LINES_PER_BUCKET = 500_000
BUCKET_SETS = 16_000_000

_POOL_TIER_SCHEMA = f"{schemas.POOL_SCHEMA}, tier_name STRING"
_PUBLISHED_SCHEMA = f"{schemas.MARKET_SCHEMA}, tier_name STRING"
_LISTING_SCHEMA = f"{schemas.POOL_SCHEMA}, pos BIGINT, {schemas.LISTED_ITEM_SCHEMA}"
_SHEET_SCHEMA = "owner_id BIGINT, category STRING"
_REQUEST_INDEX_SCHEMA = (
    "request_id BIGINT, owner_id BIGINT, taken_at TIMESTAMP_NTZ, status STRING"
)
_SEEN_STATS_SCHEMA = (
    "first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, lowest_price BIGINT"
)
_LAST_TERMS_SCHEMA = "last_contract_id STRING, last_price BIGINT"
_LOADED_POOL_SCHEMA = f"{schemas.POOL_SCHEMA}, fetch_id BIGINT, fingerprint BIGINT"


def _build_slot_schema(width: int, **field_types: str) -> str:
    return ", ".join(
        f"{field}_{slot} {data_type}"
        for field, data_type in field_types.items()
        for slot in range(1, width + 1)
    )


_SHEET_SET_SCHEMA = (
    f"{_SHEET_SCHEMA}, {_build_slot_schema(SET_SIZE, row='BIGINT', item='STRING')}, weighted_damage DOUBLE, weighted_rof DOUBLE,"
    " total_price BIGINT"
)


class Warehouse:
    """Output tables stored under ``folder`` (default: a new scratch directory). Sets have up to ``width`` members."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, width: int = FULL_SET_SIZE
    ):
        self.spark = spark
        self.folder = (
            new_scratch_path(spark) if folder is None else str(folder).rstrip("/")
        )
        self.width = width

    def compact(
        self, most_batches: int = 1, names: Sequence[str] | None = None
    ) -> None:
        """Compact each table in ``names`` (default: all) into one batch if it has more than ``most_batches`` batches."""
        for name in files.list_dir(self.spark, self.folder) if names is None else names:
            table = getattr(self, name, None)
            if isinstance(table, Table) and len(table.batches()) > most_batches:
                table.compact()

    @property
    def attempts(self) -> Table:
        """Log of parsed feed responses. ``elements`` is the element count of a valid body, otherwise null."""
        schema = f"fetch_id BIGINT, {schemas.POOL_SCHEMA}, landed_at TIMESTAMP_NTZ, digest BIGINT, elements INT"
        return self._log("attempts", schema)

    @property
    def listings(self) -> ListingTable:
        """Listings from all loaded refreshes, as CSV. The index tracks each refresh's source response and settings."""
        return self._listing_table("listings", POOL_KEY)

    @property
    def given_listings(self) -> ListingTable:
        """Input listings in the same format as ``listings``. The index stores a fingerprint of each pool's rows."""
        return self._listing_table("given_listings", POOL_KEY)

    @property
    def latest_listings(self) -> ListingTable:
        """Latest listings per market and category, as CSV. An older refresh never overwrites a newer one."""
        return self._listing_table(
            "latest_listings", MARKET_KEY, precedence=freshness_sort_key()
        )

    @property
    def streamed_listings(self) -> GroupTable:
        """Listings for each streamed refresh, taken from its earliest successful attempt so far."""
        index_schema = f"{schemas.POOL_SCHEMA}, fetch_id BIGINT"
        return self._groups(
            "streamed_listings",
            f"{_LISTING_SCHEMA}, fetch_id BIGINT",
            POOL_KEY,
            index_schema,
            precedence=freshness_sort_key(),
        )

    @property
    def quarantine(self) -> GroupTable:
        """Invalid response bodies and rejected elements, overwritten per fetch attempt."""
        schema = f"fetch_id BIGINT, pos INT, {schemas.POOL_SCHEMA}, source_id BIGINT, reason STRING"
        return self._groups("quarantine", schema, ["fetch_id"], "fetch_id BIGINT")

    @property
    def failed_refreshes(self) -> UpsertTable:
        """Refreshes for which every attempt so far has failed."""
        schema = f"{schemas.POOL_SCHEMA}, attempts INT, outcome STRING, deleted BOOLEAN"
        return self._keyed("failed_refreshes", schema, POOL_KEY)

    @property
    def refresh_log(self) -> Table:
        """One row per successful refresh. Rows imported from an earlier log have a null ``taken_at``."""
        return self._log(
            "refresh_log", f"seq BIGINT, {schemas.POOL_SCHEMA}, log_text STRING"
        )

    @property
    def sets(self) -> SetStore:
        """All sets that meet the minimum score, per pool and tier.

        The index stores the pool's ``source``, the offer count after each filter, and a fingerprint of the pool's
        rows and the tier's settings.
        """
        count_fields = "line_count BIGINT, offer_count BIGINT, after_dps BIGINT, after_price BIGINT, candidate_sets BIGINT"
        index_schema = f"{_POOL_TIER_SCHEMA}, source STRING, fetch_id BIGINT, {count_fields}, fingerprint BIGINT"
        return self._set_store("sets", POOL_TIER_KEY, index_schema, POOL_KEY)

    @property
    def custom_sets(self) -> SetStore:
        """All sets that meet the minimum score in ad hoc market searches, keyed by pool, set size and ``limits``."""
        index_schema = f"{schemas.POOL_SCHEMA}, set_size INT, limits STRING"
        return self._set_store(
            "custom_sets", [*POOL_SIZE_KEY, "limits"], index_schema, POOL_KEY
        )

    @property
    def custom_reports(self) -> ReportTable:
        """Reports built from ``custom_sets``, one per market, search and target."""
        key_fields = (
            f"{schemas.MARKET_SCHEMA}, set_size INT, limits STRING, target DOUBLE"
        )
        index_schema = f"{key_fields}, taken_at TIMESTAMP_NTZ, stored_sets BIGINT"
        return self._reports(
            "custom_reports",
            f"{key_fields}, {self._report_line()}",
            CUSTOM_REPORT_KEY,
            index_schema,
        )

    @property
    def live_sets(self) -> UpsertTable:
        """Sets per market and tier, keyed by their sorted items. The index tracks which pools have been merged."""
        search_fields = "market_id BIGINT, tier_name STRING"
        member_fields = _build_slot_schema(self.width, item="STRING", contract="STRING")
        schema = f"{search_fields}, item_key STRING, {member_fields}, score DOUBLE, total_cpu DOUBLE, deleted BOOLEAN"
        return self._keyed(
            "live_sets",
            schema,
            ["market_id", "tier_name", "item_key"],
            index_schema=_POOL_TIER_SCHEMA,
        )

    @property
    def pool_reports(self) -> ReportTable:
        """One report per pool and tier. The index records the run that wrote it, its source sets and its target score."""
        index_schema = f"{_POOL_TIER_SCHEMA}, ranked_in INT, target_score DOUBLE, fingerprint BIGINT"
        return self._reports(
            "pool_reports",
            f"{_POOL_TIER_SCHEMA}, {self._report_line()}",
            POOL_TIER_KEY,
            index_schema,
        )

    @property
    def published(self) -> ReportTable:
        """Latest reports per market. The index lists every report, even if empty, with its workbook, title and label.

        The ``terms`` index column is a fingerprint of the settings used to build the report.
        """
        header_fields = "workbook STRING, title STRING, refresh_label STRING"
        index_schema = f"{_PUBLISHED_SCHEMA}, {header_fields}, taken_at TIMESTAMP_NTZ, fetch_id BIGINT, terms BIGINT"
        schema = f"{_PUBLISHED_SCHEMA}, {self._report_line()}, price_text STRING"
        return self._reports(
            "published",
            schema,
            PUBLISHED_KEY,
            index_schema,
            precedence=freshness_sort_key(),
        )

    @property
    def request_reports(self) -> ReportTable:
        """One report per market request. The index records which requests were rejected."""
        schema = f"request_id BIGINT, taken_at TIMESTAMP_NTZ, {self._report_line()}"
        return self._reports(
            "request_reports", schema, ["request_id"], _REQUEST_INDEX_SCHEMA
        )

    @property
    def upgrade_sets(self) -> SetStore:
        """All sets that meet the minimum score, per owner request. Market-only sets are stored once."""
        return self._set_store(
            "upgrade_sets", ["request_id"], _REQUEST_INDEX_SCHEMA, ["request_id"]
        )

    @property
    def upgrade_reports(self) -> ReportTable:
        """One report per owner request. The index records which requests were rejected."""
        schema = f"request_id BIGINT, owner_id BIGINT, baseline DOUBLE, {self._report_line()}"
        return self._reports(
            "upgrade_reports", schema, ["request_id"], _REQUEST_INDEX_SCHEMA
        )

    @property
    def pinned_reports(self) -> ReportTable:
        """One report per request with pinned items. The index records which requests were rejected."""
        schema = f"request_id BIGINT, {self._report_line()}"
        return self._reports(
            "pinned_reports", schema, ["request_id"], _REQUEST_INDEX_SCHEMA
        )

    @property
    def search_sets(self) -> SetStore:
        """All sets that meet the minimum score, per distinct requested search. The index stores the search parameters."""
        index_schema = f"search_id BIGINT, {schemas.POOL_SCHEMA}, set_size INT, min_dps DOUBLE, max_price BIGINT, owner_id BIGINT"
        return self._set_store(
            "search_sets", ["search_id"], index_schema, ["search_id"]
        )

    @property
    def search_reports(self) -> ReportTable:
        """Reports built from ``search_sets``. The index stores each report's target."""
        key_fields = "search_id BIGINT, report_no INT"
        return self._reports(
            "search_reports",
            f"{key_fields}, {self._report_line()}",
            SEARCH_REPORT_KEY,
            f"{key_fields}, target DOUBLE",
        )

    @property
    def inventory_lines(self) -> Table:
        """Inventory lines ingested by the stream, bucketed by owner."""
        schema = schemas.INPUT_SCHEMAS["inventory_lines"]
        return self._log(
            "inventory_lines",
            schema,
            bucket_by=["owner_id"],
            bucket_rows=LINES_PER_BUCKET,
        )

    @property
    def set_log(self) -> Table:
        """Sets retained by the latest inventory search, as headerless CSV."""
        return self._log("set_log", _SHEET_SET_SCHEMA, file_format=files.HEADERLESS_CSV)

    @property
    def sheet_reports(self) -> GroupTable:
        """One report per inventory sheet."""
        return self._groups(
            "sheet_reports",
            f"{_SHEET_SET_SCHEMA}, set_rank INT",
            SHEET_KEYS,
            f"{_SHEET_SCHEMA}, line_count BIGINT",
        )

    @property
    def offer_history(self) -> UpsertTable:
        """Validity periods of each item's offers. The index tracks which pools have been merged."""
        period_fields = "valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, contract_id STRING, price BIGINT, pool_count BIGINT"
        schema = (
            f"{schemas.MARKET_SCHEMA}, item_id STRING, {period_fields}, deleted BOOLEAN"
        )
        return self._keyed(
            "offer_history",
            schema,
            [*MARKET_KEY, "item_id", "valid_from"],
            index_schema=schemas.POOL_SCHEMA,
        )

    @property
    def item_sightings(self) -> Table:
        """Per-load aggregates by item and market. The index tracks which pools have been counted."""
        schema = f"item_id STRING, {schemas.MARKET_SCHEMA}, sightings BIGINT, {_SEEN_STATS_SCHEMA}, {_LAST_TERMS_SCHEMA}"
        return self._log("item_sightings", schema, index_schema=schemas.POOL_SCHEMA)

    @property
    def item_catalog(self) -> UpsertTable:
        """One row per item ever offered."""
        schema = f"item_id STRING, sightings BIGINT, market_count BIGINT, {_SEEN_STATS_SCHEMA}, last_market_id BIGINT, {_LAST_TERMS_SCHEMA}"
        return self._keyed("item_catalog", schema, ["item_id"])

    @property
    def price_drops(self) -> UpsertTable:
        """Items whose latest price is below their peak by at least the price drop threshold."""
        price_fields = "latest_at TIMESTAMP_NTZ, latest_price BIGINT, peak_at TIMESTAMP_NTZ, peak_price BIGINT"
        schema = (
            f"{schemas.MARKET_SCHEMA}, item_id STRING, {price_fields}, deleted BOOLEAN"
        )
        return self._keyed("price_drops", schema, [*MARKET_KEY, "item_id"])

    @property
    def tier_supply(self) -> UpsertTable:
        """Supply metrics per market and tier, over 24-hour sliding windows."""
        key_fields = "market_id BIGINT, tier_name STRING, window_start TIMESTAMP_NTZ"
        schema = f"{key_fields}, item_count BIGINT, pool_count BIGINT, lowest_price BIGINT, best_dps DOUBLE"
        return self._keyed(
            "tier_supply", schema, ["market_id", "tier_name", "window_start"]
        )

    @property
    def fetch_failures(self) -> Table:
        """Failed fetch attempts ingested by the stream."""
        schema = f"fetch_id BIGINT, {schemas.POOL_SCHEMA}, landed_at TIMESTAMP_NTZ"
        return self._log("fetch_failures", schema)

    @property
    def outages(self) -> UpsertTable:
        """Periods of repeated fetch failures, per market."""
        outage_fields = "started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, failure_count BIGINT, refresh_count BIGINT"
        return self._keyed(
            "outages",
            f"market_id BIGINT, {outage_fields}, deleted BOOLEAN",
            ["market_id", "started_at"],
        )

    @property
    def watched_requests(self) -> Table:
        """Search requests ingested by the alert stream."""
        return self._log("watched_requests", schemas.INPUT_SCHEMAS["search_requests"])

    @property
    def watched_listings(self) -> Table:
        """Usable listings ingested by the alert stream."""
        return self._log("watched_listings", schemas.INPUT_SCHEMAS["listings"])

    @property
    def alerts(self) -> UpsertTable:
        """One alert per request and item, based on the earliest matching listing."""
        match_fields = (
            "first_seen TIMESTAMP_NTZ, contract_id STRING, price BIGINT, row_id BIGINT"
        )
        schema = f"request_id BIGINT, item_id STRING, {match_fields}"
        return self._keyed(
            "alerts", schema, ["request_id", "item_id"], prefer=["first_seen", "row_id"]
        )

    def _report_line(self) -> str:
        member_fields = _build_slot_schema(
            self.width, item="STRING", contract="STRING", cpu="DOUBLE"
        )
        score_fields = "millionths BIGINT, score DOUBLE"
        return f"set_rank INT, {member_fields}, {score_fields}, total_cpu DOUBLE, contracts STRING, total_price BIGINT"

    def _reports(
        self, name: str, schema: str, key: Sequence[str], index_schema: str, **options
    ) -> ReportTable:
        path = f"{self.folder}/{name}"
        return ReportTable(
            self.spark,
            path,
            schema,
            files.REPORT_PARQUET,
            index_schema,
            key=key,
            **options,
        )

    def _log(self, name: str, schema: str, **options) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, **options)

    def _keyed(
        self, name: str, schema: str, key: Sequence[str], **options
    ) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/{name}", schema, key=key, **options
        )

    def _listing_table(self, name: str, key: Sequence[str], **options) -> ListingTable:
        path = f"{self.folder}/{name}"
        layout = {"key": key, "bucket_by": key, "bucket_rows": LINES_PER_BUCKET}
        return ListingTable(
            self.spark,
            path,
            _LISTING_SCHEMA,
            files.SPLITTABLE_CSV,
            _LOADED_POOL_SCHEMA,
            **layout,
            **options,
        )

    def _set_store(
        self, name: str, key: Sequence[str], index: str, bucket_by: Sequence[str]
    ) -> SetStore:
        layout = {"key": key, "bucket_by": bucket_by, "bucket_rows": BUCKET_SETS}
        return SetStore(
            self.spark,
            f"{self.folder}/{name}",
            build_set_schema(self.width),
            index_schema=index,
            **layout,
        )

    def _groups(
        self, name: str, schema: str, key: Sequence[str], index_schema: str, **options
    ) -> GroupTable:
        return GroupTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            key=key,
            index_schema=index_schema,
            **options,
        )
