"""Pricing, sell-through and item clustering models. Predictive models are evaluated on a time-based holdout set."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    make_dt_interval,
    percentile_approx,
    regr_slope,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
)

from setsearch.functions.times import SECONDS_PER_DAY, seconds_between
from setsearch.operators.learning import fit_linear, fit_logistic, k_means
from setsearch.operators.pools import (
    MARKET_KEY,
    POOL_KEY,
    get_current_pools,
    is_single_item_price,
    offers,
    build_pool_timeline,
)
from setsearch.operators.ranking import (
    first_per_group,
    with_row_number,
    with_preceding_aggregates,
)
from setsearch.operators.tiers import build_tier_search
from setsearch.runtime import broadcast_if_small, join_summary, materialize, spread
from setsearch.sources.tables import InputTables

logger = logging.getLogger(__name__)

HOLDOUT_DAYS = 7
MAX_WAIT_DAYS = 7
FORECAST_QUANTILES = (0.1, 0.9)
MIN_SERIES_POINTS = 4

# Prices at least this far from their category's trend, in natural log units, are treated as data entry errors.
_OUTLIER_THRESHOLD = 3.0
# Smoothing pseudo-count: a group with this many examples has its mean weighted at 50%.
_PRIOR_WEIGHT = 10


def fair_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a price model on item stats, and predict prices for single items first listed in the last week.

    Log price is modelled as a per-category linear trend in dps, plus a regression on the other stats and time, plus a
    per-market offset. Outliers (likely data entry errors) are excluded when fitting the last two terms.
    """
    listings = InputTables(spark, data_dir).listings
    cutoff = listings.agg(
        F.max("taken_at") - make_dt_interval(lit(HOLDOUT_DAYS))
    ).scalar()
    examples = materialize(
        first_per_group(
            offers(listings).where(is_single_item_price()),
            ["category", "item_id"],
            ["taken_at", "row_id"],
        )
        .withColumn("cutoff", cutoff)
        .withColumns(
            {"held_out": col("taken_at") > col("cutoff"), "log_price": log("price")}
        )
    )
    held_out = col("held_out")
    log_price = col("log_price")
    category_trends = (
        examples.where(~held_out)
        .groupBy("category")
        .agg(
            coalesce(regr_slope(log_price, "dps"), lit(0.0)).alias("slope"),
            avg(log_price).alias("mean_log_price"),
            F.min(log_price).alias("least"),
            F.max(log_price).alias("most"),
            *[avg(name).alias(f"mean_{name}") for name in ("dps", "damage", "cpu")],
        )
    )
    examples = examples.join(broadcast_if_small(category_trends), "category")
    dps, damage, cpu = (
        col(name) - col(f"mean_{name}") for name in ("dps", "damage", "cpu")
    )
    trend = col("mean_log_price") + col("slope") * dps

    inliers = examples.where(
        ~held_out & (F.abs(log_price - trend) < _OUTLIER_THRESHOLD)
    )
    days_from_cutoff = _days_between("cutoff", "taken_at")
    base_log_price = trend + fit_linear(
        inliers,
        [dps, dps * dps, damage, cpu, days_from_cutoff],
        log_price - trend,
        fallback=lit(0.0),
    )
    market_offsets = inliers.groupBy("market_id").agg(
        _smoothed_mean(log_price - base_log_price).alias("market_level")
    )

    predicted_log_price = greatest(
        "least", least("most", base_log_price + coalesce("market_level", lit(0.0)))
    )
    holdout = join_summary(
        examples.where(held_out), market_offsets, ["market_id"], "left"
    )
    predictions = holdout.select(
        "category",
        "item_id",
        "row_id",
        "price",
        exp(predicted_log_price).alias("predicted_price"),
    )
    return _log_holdout_error(
        predictions,
        mean_abs_log_error=avg(F.abs(log(col("predicted_price") / col("price")))),
    )


def sell_through_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each offer in a market's second-latest pool is gone by the next refresh.

    The baseline is the sell-through rate for refresh intervals of the same length. A logistic regression adjusts it
    for the offer's price relative to its dps and for whether it is bundled. Training uses only the earlier pools.
    """
    listings = InputTables(spark, data_dir).listings
    all_offers = materialize(offers(listings))
    timeline = build_pool_timeline(listings)
    current_pools = get_current_pools(timeline).withColumnRenamed(
        "taken_at", "current_at"
    )
    next_offers = all_offers.select(
        *MARKET_KEY,
        col("taken_at").alias("next_at"),
        "item_id",
        lit(False).alias("gone"),
    )
    interval_days = _days_between("taken_at", "next_at")
    examples = materialize(
        all_offers.join(
            join_summary(timeline.dropna(subset="next_at"), current_pools, MARKET_KEY),
            POOL_KEY,
        )
        .join(next_offers, [*MARKET_KEY, "next_at", "item_id"], "left")
        .fillna({"gone": True, "multi_item": False})
        .select(
            *("row_id", "item_id", "gone", "price", "dps", "multi_item"),
            interval_days.alias("wait"),
            least(floor(interval_days), lit(MAX_WAIT_DAYS)).alias("whole_days"),
            (col("next_at") == col("current_at")).alias("held_out"),
        )
    )
    held_out, gone = col("held_out"), col("gone")
    training = examples.where(~held_out)
    overall_rate = training.agg((count_if(gone) + 1) / (count("*") + 2)).first()[0]
    lift_by_interval = training.groupBy("whole_days").agg(
        _smoothed_mean(gone.cast("int") - overall_rate).alias("lift")
    )
    examples = examples.join(broadcast_if_small(lift_by_interval), "whole_days", "left")

    baseline_rate = overall_rate + coalesce("lift", lit(0.0))
    is_single_item = (~col("multi_item") & (col("price") > 0)).cast("int")
    clipped_dps = greatest(least("dps", lit(100.0)), lit(-100.0))
    features = [log(baseline_rate / (1 - baseline_rate)), log(col("wait") + 0.01)]
    features += [
        is_single_item,
        is_single_item * log1p("price"),
        is_single_item * clipped_dps,
    ]
    probability = fit_logistic(
        examples.where(~held_out), features, gone, fallback=baseline_rate
    )
    predictions = examples.where(held_out).select(
        "row_id", "item_id", gone, probability.alias("gone_probability")
    )
    return _log_holdout_error(
        predictions,
        mean_squared_error=avg((col("gone_probability") - gone.cast("int")) ** 2),
    )


def item_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each category's items into at most six archetypes, numbered by descending mean damage.

    K-means runs on the standardised stats and is initialised from quantile buckets (cpu halves, each split into damage
    terciles), so the result is deterministic and never worse than that initial assignment.
    """
    feature_cols = ["damage", "rof", "cpu"]
    all_offers = offers(InputTables(spark, data_dir).listings).select(
        "category", "item_id", "taken_at", "row_id", *feature_cols
    )
    items = materialize(
        first_per_group(
            all_offers, ["category", "item_id"], ["taken_at", "row_id"]
        ).drop("taken_at", "row_id")
    )
    feature_stats = items.groupBy("category").agg(
        *[avg(name).alias(f"mean_{name}") for name in feature_cols],
        *[stddev_pop(name).alias(f"spread_{name}") for name in feature_cols],
    )
    z_scores = {
        f"z_{name}": coalesce(
            try_divide(col(name) - col(f"mean_{name}"), f"spread_{name}"), lit(0.0)
        )
        for name in feature_cols
    }
    cpu_buckets = _with_quantile_bucket(items, ["category"], "cpu", 2, "half")
    cpu_damage_buckets = _with_quantile_bucket(
        cpu_buckets, ["category", "half"], "damage", 3, "third"
    )
    initial_clusters = cpu_damage_buckets.withColumn(
        "cluster", 3 * col("half") + col("third")
    )
    points = materialize(
        spread(
            initial_clusters.join(
                broadcast_if_small(feature_stats), "category"
            ).withColumns(z_scores)
        )
    )
    clustered = materialize(k_means(points, ["category"], list(z_scores), k=2 * 3))

    damage_rank_window = Window.partitionBy("category").orderBy(
        desc("mean_damage"), "cluster"
    )
    clusters = clustered.groupBy("category", "cluster").agg(
        avg("damage").alias("mean_damage")
    )
    archetypes = clusters.withColumn("archetype", row_number().over(damage_rank_window))
    return clustered.join(archetypes, ["category", "cluster"]).select(
        *items.columns, "archetype"
    )


def set_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest cheapest-set price per market and tier from earlier prices, with an 80% prediction interval.

    Prices tend to revert to their series mean and tier mean, more strongly after longer gaps. One pooled regression
    estimates the mean reversion across all series. Its residuals, scaled by gap length, give the interval.
    """
    tables = InputTables(spark, data_dir)
    series_key = ["market_id", "tier_name"]
    prices = (
        build_tier_search(tables.listings, tables.tiers)
        .lowest_prices()
        .where(col("lowest_price") > 0)
    )
    prices = materialize(
        prices.select(
            *series_key, "taken_at", col("lowest_price").alias("actual_price")
        )
    )
    log_price = log("actual_price")
    log_previous = log("previous.actual_price")
    preceding_aggs = {
        "earlier_points": (F.sum, lit(1)),
        "earlier_total": (F.sum, log_price),
        "previous": (F.max, struct("taken_at", "actual_price")),
    }
    last_timestamps = prices.groupBy(*series_key).agg(
        F.max("taken_at").alias("last_at")
    )
    points = join_summary(
        with_preceding_aggregates(prices, series_key, ["taken_at"], **preceding_aggs),
        last_timestamps,
        series_key,
    )
    points = materialize(
        points.withColumn("wait", log1p(_days_between("previous.taken_at", "taken_at")))
    )
    held_out = col("taken_at") == col("last_at")
    tier_means = (
        points.where(~held_out)
        .groupBy("tier_name")
        .agg(avg(log_price).alias("tier_mean"))
    )
    examples = points.dropna(subset="wait").join(
        broadcast_if_small(tier_means), "tier_name"
    )

    series_mean_diff = col("earlier_total") / col("earlier_points") - log_previous
    tier_mean_diff = col("tier_mean") - log_previous
    log_gap = col("wait")
    features = [
        series_mean_diff,
        series_mean_diff * log_gap,
        tier_mean_diff,
        tier_mean_diff * log_gap,
    ]
    log_forecast = log_previous + fit_linear(
        examples.where(~held_out), features, log_price - log_previous, fallback=lit(0.0)
    )

    noise_scale = sqrt(log_gap + 0.1)
    residual_quantiles = examples.where(~held_out).agg(
        percentile_approx(
            (log_price - log_forecast) / noise_scale, list(FORECAST_QUANTILES)
        )
    )
    low, high = residual_quantiles.first()[0] or (0.0, 0.0)
    predictions = examples.where(
        held_out & (col("earlier_points") >= MIN_SERIES_POINTS - 1)
    ).select(
        *series_key,
        "taken_at",
        "actual_price",
        col("previous.actual_price").alias("previous_price"),
        exp(log_forecast).alias("predicted_price"),
        exp(log_forecast + min(low, 0.0) * noise_scale).alias("low_price"),
        exp(log_forecast + max(high, 0.0) * noise_scale).alias("high_price"),
    )
    return _log_holdout_error(
        predictions,
        root_mean_square_log_error=sqrt(
            avg(log(col("predicted_price") / col("actual_price")) ** 2)
        ),
        share_in_range=avg(
            col("actual_price").between(col("low_price"), col("high_price")).cast("int")
        ),
    )


def _days_between(start: str, end: str) -> Column:
    return seconds_between(col(start), col(end)) / SECONDS_PER_DAY


def _smoothed_mean(value: Column) -> Column:
    """Return the group mean shrunk towards 0, with stronger shrinkage for smaller groups."""
    return F.sum(value) / (count("*") + _PRIOR_WEIGHT)


def _with_quantile_bucket(
    items: DataFrame, by: list[str], value_col: str, num_buckets: int, name: str
) -> DataFrame:
    """Add a zero-based bucket per group by ascending ``value_col``. Like ``ntile``, earlier buckets get extra rows."""
    ranked = with_row_number(items, by, [value_col, "item_id"], "place")
    base_size = floor(col("count") / num_buckets)
    remainder = col("count") % num_buckets
    bucket = sum(
        (col("place") > i * base_size + least(lit(i), remainder)).cast("int")
        for i in range(1, num_buckets)
    )
    return materialize(
        join_summary(ranked, items.groupBy(*by).count(), by).select(
            *items.columns, bucket.alias(name)
        )
    )


def _log_holdout_error(predictions: DataFrame, **metrics: Column) -> DataFrame:
    """Log the evaluation metrics for the holdout predictions, and return the materialized predictions."""
    predictions = materialize(predictions)
    summary = predictions.agg(
        count("*").alias("rows"),
        *[metric.alias(name) for name, metric in metrics.items()],
    )
    logger.info("held out: %s", summary.first().asDict())
    return predictions
