"""Data quality checks for the raw feed and the tables loaded from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_diff,
    exists,
    explode,
    from_json,
    greatest,
    lit,
    log,
    map_entries,
    struct,
    to_date,
    transform,
    try_divide,
    when,
)

from setsearch.functions.times import (
    parse_iso_date,
    parse_refresh_label,
    seconds_between,
)
from setsearch.operators.pools import (
    MARKET_KEY,
    POOL_KEY,
    is_single_item_price,
    is_usable,
)
from setsearch.operators.ranking import median_per_group, with_lag_and_lead
from setsearch.runtime import materialize
from setsearch.sources import feed
from setsearch.sources.tables import InputTables

# The fields and attributes that the feed is expected to send.
KNOWN_PATHS = (
    *(
        "id",
        "type_id",
        "module_name",
        "static",
        "price_prediction",
        "price_prediction_date",
        "attributes",
        "contract",
    ),
    *(f"attributes.{code}" for code in feed.ATTRIBUTE_IDS.values()),
)

DPS_TOLERANCE = 0.1


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each refresh as successful, retried, failed after all three attempts, or still retryable."""
    attempts = feed.parse_attempts(
        InputTables(spark, data_dir).payloads, feed.ID_ONLY_ELEMENT_SCHEMA
    )
    return feed.classify_refresh_outcomes(feed.classify_attempts(attempts))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, by category and day, the elements in which each field or attribute is present, null or missing.

    Paths are inferred from the data, so a new field appears with ``known`` false on the day the feed first sends it.
    """
    group_cols = ["category", "fetch_date"]
    valid_bodies = feed.parse_attempts(
        InputTables(spark, data_dir).payloads, "MAP<STRING, STRING>"
    ).where(feed.has_valid_body())
    shape_counts = materialize(
        valid_bodies.select(
            "fetch_id",
            "category",
            to_date("taken_at").alias("fetch_date"),
            _element_shapes().alias("shapes"),
        )
        .dropDuplicates(["fetch_id"])
        .select(*group_cols, explode("shapes").alias("shape"))
        .groupBy(*group_cols, "shape")
        .count()
    )
    is_null = exists(
        "shape", lambda field: (field["path"] == col("path")) & field["is_null"]
    )
    path_counts = (
        shape_counts.withColumn("path", explode(array_distinct("shape.path")))
        .groupBy(*group_cols, "path")
        .agg(
            F.sum("count").alias("present_count"),
            F.sum(col("count") * is_null.cast("int")).alias("null_count"),
        )
    )
    return path_counts.join(
        shape_counts.groupBy(*group_cols).agg(F.sum("count").alias("elements")),
        group_cols,
    ).select(
        *path_counts.columns,
        (col("elements") - col("present_count")).alias("missing_count"),
        col("path").isin(*KNOWN_PATHS).alias("known"),
    )


def _element_shapes() -> Column:
    """Map each element to its field paths and null flags. These shapes have low cardinality, so they aggregate well."""

    def extract_fields(map_col: Column, prefix: str) -> Column:
        def to_field_struct(entry: Column) -> Column:
            path = concat(lit(prefix), entry["key"])
            return struct(path.alias("path"), entry["value"].isNull().alias("is_null"))

        return coalesce(transform(map_entries(map_col), to_field_struct), array())

    def extract_shape(element: Column) -> Column:
        attributes = from_json(element["attributes"], "MAP<STRING, STRING>")
        return concat(
            extract_fields(element, ""), extract_fields(attributes, "attributes.")
        )

    return transform("elements", extract_shape)


def listing_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each type of data quality issue in the stored listings, per market, category and day.

    A ``dps`` that is inconsistent with the row's damage and rof suggests that the stats came from a different row.
    """
    implied_dps = 100 * (try_divide("damage", "rof") - 1)
    grouped_listings = InputTables(spark, data_dir).listings.groupBy(
        *POOL_KEY,
        "item_id",
        "row_id",
        is_usable().eqNullSafe(True).alias("usable"),
        (F.abs(col("dps") - implied_dps) > DPS_TOLERANCE).alias("mismatch"),
        (col("price") == 0).alias("unpriced"),
    )
    usable = col("usable")
    offer_count = count_distinct("taken_at", when(usable, col("item_id")))
    return (
        grouped_listings.count()
        .groupBy(*MARKET_KEY, to_date("taken_at").alias("listed_on"))
        .agg(
            count("*").alias("line_count"),
            F.sum(col("count") - 1).alias("redelivered"),
            count_if(~usable).alias("unusable"),
            (count_if(usable) - offer_count).alias("repeated_items"),
            count_if(usable & col("mismatch")).alias("dps_mismatches"),
            count_if("unpriced").alias("zero_prices"),
        )
    )


def refresh_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect markets with stale reports, using the timestamps in the refresh log.

    For each market and category, returns the counts of unparseable and out-of-order lines, the longest gap between
    refreshes, and the lag behind the latest refresh across all markets.
    """
    refresh_log = InputTables(spark, data_dir).read("refresh_log")
    lines = materialize(
        refresh_log.select(
            *MARKET_KEY, "seq", parse_refresh_label(col("log_text")).alias("at")
        )
    )
    valid_lines = lines.dropna(subset="at")
    refreshed_at = col("at")

    by_seq = with_lag_and_lead(valid_lines, MARKET_KEY, "seq", "at")
    by_time = with_lag_and_lead(
        valid_lines.drop("seq").distinct(), MARKET_KEY, "at", "at"
    )
    out_of_order_counts = by_seq.groupBy(*MARKET_KEY).agg(
        count_if(refreshed_at < col("previous")).alias("out_of_order")
    )
    max_gaps = by_time.groupBy(*MARKET_KEY).agg(
        F.max(seconds_between(col("previous"), refreshed_at)).alias(
            "longest_gap_seconds"
        )
    )
    return (
        lines.groupBy(*MARKET_KEY)
        .agg(
            count("*").alias("line_count"),
            count_if(refreshed_at.isNull()).alias("unreadable"),
            F.max(refreshed_at).alias("latest_at"),
        )
        .join(out_of_order_counts, MARKET_KEY, "left")
        .join(max_gaps, MARKET_KEY, "left")
        .fillna({"out_of_order": 0})
        .withColumn(
            "stale_seconds",
            seconds_between(col("latest_at"), lines.agg(F.max(refreshed_at)).scalar()),
        )
    )


def price_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the feed's price predictions against the asking prices of single items.

    Results are grouped by category, day and prediction age in days. A missing, invalid or future date gives age -1.
    """
    tables = InputTables(spark, data_dir)
    elements = feed.flatten(
        feed.get_first_valid_bodies(feed.parse_attempts(tables.payloads)),
        tables.categories,
    )
    predicted_price = col("price_prediction")
    age_days = date_diff(
        to_date("taken_at"), parse_iso_date(col("price_prediction_date"))
    )
    predictions = materialize(
        feed.extract_buyable_listings(
            elements, "price_prediction", "price_prediction_date"
        )
        .where(is_single_item_price() & (predicted_price > 0))
        .select(
            "category",
            to_date("taken_at").alias("fetch_date"),
            greatest(age_days, lit(-1)).alias("guess_age_days"),
            (col("price") / predicted_price).alias("ratio"),
            (col("price") < predicted_price / 2).alias("under_half"),
        )
    )
    group_cols = ["category", "fetch_date", "guess_age_days"]
    errors = predictions.groupBy(*group_cols).agg(
        count("*").alias("listing_count"),
        avg(F.abs(log("ratio"))).alias("mean_abs_log_error"),
        count_if("under_half").alias("under_half"),
    )
    metrics = errors.join(
        median_per_group(predictions, group_cols, "ratio", "median_ratio"), group_cols
    )
    return metrics.select(
        *group_cols, "listing_count", "mean_abs_log_error", "median_ratio", "under_half"
    )
