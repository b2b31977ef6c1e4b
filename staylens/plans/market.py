"""Supply, price and demand reports by location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staylens.operators.cleaning import strip_commas
from staylens.operators.joins import HotKeys, join_null_safe
from staylens.operators.nights import HAS_NIGHT_KEYS
from staylens.operators.ordering import compute_cumulative_counts
from staylens.operators.statistics import exact_quantiles
from staylens.plans.signals import count_booked_days, join_signal
from staylens.plans.tables import Tables
from staylens.workspace import checkpoint, checkpoint_with_metrics

LOCATION_COLUMNS = ("city", "neighbourhood", "street")
GRAINS = ("all", *LOCATION_COLUMNS)
OUTLIER_IQR_MULTIPLIER = 1.5
PRICE_PERCENTILES = (10, 50, 90, 99)

# Sketches of 2^14 registers have a standard error below 1%.
SKETCH_BITS = 14


def get_listing_cities(raw_listings: DataFrame) -> DataFrame:
    """Return the ``city`` of each ``listing_id``, including incomplete listings."""
    return raw_listings.selectExpr("id AS listing_id", "city").dropDuplicates(
        ["listing_id"]
    )


def build_market_rollup(listings: DataFrame, booked_days: DataFrame) -> DataFrame:
    """Roll up listings, hosts, exact median price, bookings and turnover at all :data:`GRAINS`."""
    unique_listings = strip_commas(
        listings.select("id", *LOCATION_COLUMNS, "host_id", "price")
    ).dropDuplicates(["id"])
    stack_args = ", ".join(
        ", ".join(
            [
                f"'{grain}'",
                *LOCATION_COLUMNS[:depth],
                *["NULL"] * (len(LOCATION_COLUMNS) - depth),
            ]
        )
        for depth, grain in enumerate(GRAINS)
    )
    group_cols = ["grain", *LOCATION_COLUMNS]
    listings_by_grain = checkpoint(
        join_signal(unique_listings, booked_days, "left")
    ).selectExpr(
        f"stack({len(GRAINS)}, {stack_args}) AS ({', '.join(group_cols)})",
        "host_id",
        "price",
        "booked_days",
    )
    totals = listings_by_grain.groupBy(*group_cols).agg(
        expr("count(*) AS listing_count"),
        expr("count(DISTINCT host_id) AS host_count"),
        expr("coalesce(sum(booked_days), 0) AS booked_days"),
        expr("coalesce(sum(price * booked_days), 0) AS total_turnover"),
    )
    medians = exact_quantiles(listings_by_grain, group_cols, "price", median_price=0.5)
    return join_null_safe(totals, medians, group_cols, "left").select(
        *group_cols,
        "listing_count",
        "host_count",
        "median_price",
        "booked_days",
        "total_turnover",
    )


def find_price_outliers(
    listings: DataFrame, iqr_multiplier: float = OUTLIER_IQR_MULTIPLIER
) -> DataFrame:
    """Return listings priced more than ``iqr_multiplier`` times the IQR below Q1 or above Q3.

    Quartiles are computed per city and room type.
    """
    group_cols = ["city", "room_type"]
    priced_listings, metrics = checkpoint_with_metrics(
        listings.select("id", *group_cols, "price")
        .filter("price IS NOT NULL")
        .distinct(),
        rows="count(*)",
    )
    quartiles = exact_quantiles(priced_listings, group_cols, "price", q1=0.25, q3=0.75)
    return (
        HotKeys.find(priced_listings, group_cols, metrics["rows"])
        .join(priced_listings, quartiles)
        .selectExpr(
            "*",
            f"CASE WHEN price < q1 - {iqr_multiplier}D * (q3 - q1) THEN 'low' "
            f"WHEN price > q3 + {iqr_multiplier}D * (q3 - q1) THEN 'high' END AS side",
        )
        .filter("side IS NOT NULL")
    )


def compute_asking_price_percentiles(
    raw_listings: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute price percentiles over available calendar rows, per city and month.

    A listing has only a few distinct prices per month. Pre-aggregating them before the join
    reduces the calendar more than a post-join sketch would, removes skew, and gives exact results.
    """
    price_counts = (
        calendar.filter(f"available AND {HAS_NIGHT_KEYS}")
        .groupBy("listing_id", expr("trunc(stay_date, 'month') AS stay_month"), "price")
        .agg(expr("count(price) AS times"))
        .filter("times > 0")
        .join(get_listing_cities(raw_listings), "listing_id")
    )
    group_cols = ["city", "stay_month"]
    percentiles = (
        expr(f"max(price) FILTER (WHERE 100 * below < {percent} * total) AS p{percent}")
        for percent in PRICE_PERCENTILES
    )
    return (
        compute_cumulative_counts(price_counts, group_cols, "price", weight="times")
        .groupBy(*group_cols)
        .agg(expr("max(total) AS price_count"), *percentiles)
    )


def estimate_monthly_distinct_guests(
    raw_listings: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Estimate monthly and cumulative distinct guest counts per city.

    Reviews are pre-aggregated into one HyperLogLog sketch per listing and month before the join,
    which removes skew in a single scan. The sketches are then merged per city.
    """
    cumulative_sketch = (
        "hll_union_agg(guests) OVER (PARTITION BY city ORDER BY review_month)"
    )
    return (
        reviews.filter("reviewer_id IS NOT NULL AND review_date IS NOT NULL")
        .groupBy("listing_id", expr("trunc(review_date, 'month') AS review_month"))
        .agg(
            expr("count(*) AS review_rows"),
            expr(f"hll_sketch_agg(reviewer_id, {SKETCH_BITS}) AS guests"),
        )
        .join(get_listing_cities(raw_listings), "listing_id")
        .groupBy("city", "review_month")
        .agg(
            expr("sum(review_rows) AS review_rows"),
            expr("hll_union_agg(guests) AS guests"),
        )
        .selectExpr(
            "* EXCEPT (guests)",
            "hll_sketch_estimate(guests) AS month_guests",
            f"hll_sketch_estimate({cumulative_sketch}) AS guests_to_date",
        )
    )


def street_market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report supply, prices, bookings and turnover by street, neighbourhood, city and overall."""
    tables = Tables(spark, data_dir)
    return build_market_rollup(tables.listings, count_booked_days(tables.calendar))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price outliers, which widen the scaling range and compress all other scores."""
    return find_price_outliers(Tables(spark, data_dir).listings)


def approx_nightly_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nightly asking price percentiles per city and month."""
    tables = Tables(spark, data_dir)
    return compute_asking_price_percentiles(tables.raw_listings, tables.calendar)


def approx_distinct_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate distinct reviewer counts per city, monthly and cumulative."""
    tables = Tables(spark, data_dir)
    return estimate_monthly_distinct_guests(tables.raw_listings, tables.reviews)
