"""Occupancy and pricing reports based on calendar dates and prices.

These reports deduplicate the calendar to one row per listing and night. A night is available only
if all its source rows are available, and its price is the minimum across those rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staylens.operators.cleaning import strip_commas
from staylens.operators.nights import partition_nights_by_listing
from staylens.plans.signals import join_signal
from staylens.plans.tables import Tables

_LISTING_DATE_WINDOW = "PARTITION BY listing_id ORDER BY stay_date"


def compute_monthly_occupancy(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the occupancy rate and mean asking price per city, neighbourhood and month."""
    listing_months = (
        partition_nights_by_listing(calendar)
        .groupBy("listing_id", expr("trunc(stay_date, 'month') AS stay_month"))
        .agg(
            expr("count(*) AS nights"),
            expr("count_if(booked) AS booked_nights"),
            expr("sum(price) FILTER (WHERE NOT booked) AS asked"),
            expr("count(price) FILTER (WHERE NOT booked) AS priced_nights"),
        )
    )
    locations = listings.select("id", "city", "neighbourhood").dropDuplicates(["id"])
    return (
        join_signal(locations, listing_months)
        .groupBy("city", "neighbourhood", "stay_month")
        .agg(
            expr("count(*) AS listing_count"),
            expr("sum(nights) AS night_count"),
            expr("sum(booked_nights) AS booked_count"),
            expr("sum(booked_nights) / sum(nights) AS occupancy"),
            expr("try_divide(sum(asked), sum(priced_nights)) AS mean_open_price"),
        )
    )


def find_consecutive_booked_nights(calendar: DataFrame) -> DataFrame:
    """Return one row per run of consecutive booked nights.

    An available night or a missing date ends a run. ``between_open_nights`` marks runs with an
    available night on both sides, whose length is fully observed and so reflects actual stays.
    """
    # Gaps and islands: the date minus the running count of booked nights is constant within a run.
    return (
        partition_nights_by_listing(calendar)
        .selectExpr(
            "listing_id",
            "stay_date",
            "booked",
            f"unix_date(stay_date) - sum(int(booked)) OVER ({_LISTING_DATE_WINDOW} ROWS UNBOUNDED PRECEDING) "
            "AS run",
            f"datediff(lead(stay_date) OVER ({_LISTING_DATE_WINDOW}), lag(stay_date) OVER ({_LISTING_DATE_WINDOW})) <=> 2 "
            "AS has_both_neighbours",
        )
        .filter("booked")
        .groupBy("listing_id", "run")
        .agg(
            expr("min(stay_date) AS first_night"),
            expr("max(stay_date) AS last_night"),
            expr("int(count(*)) AS night_count"),
            expr("bool_and(has_both_neighbours) AS between_open_nights"),
        )
        .drop("run")
    )


def compute_turnover_at_asking_prices(
    listings: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute each listing's turnover from booked nights at calendar prices and at list price.

    Booked nights rarely have a price, so missing prices are forward-filled, then backfilled, and
    finally default to the list price.
    """
    # Nights still null after the forward fill all precede the listing's first priced night.
    listing_totals = (
        partition_nights_by_listing(calendar)
        .selectExpr(
            "*",
            f"last(price) IGNORE NULLS OVER ({_LISTING_DATE_WINDOW} ROWS UNBOUNDED PRECEDING) AS carried",
        )
        .groupBy("listing_id")
        .agg(
            expr("count_if(booked) AS booked_nights"),
            expr("coalesce(sum(carried) FILTER (WHERE booked), 0) AS carried_value"),
            expr("count_if(booked AND carried IS NULL) AS early_nights"),
            expr(
                "min_by(price, stay_date) FILTER (WHERE price IS NOT NULL) AS first_price"
            ),
        )
    )
    return join_signal(
        listings.select("id", "price").dropDuplicates(["id"]), listing_totals
    ).selectExpr(
        "id",
        "booked_nights",
        "carried_value + early_nights * coalesce(first_price, price, 0) AS calendar_turnover",
        "price * booked_nights AS list_turnover",
    )


def find_cheapest_stays(
    listings: DataFrame, calendar: DataFrame, num_nights: int = 7
) -> DataFrame:
    """Find the cheapest available stay of ``num_nights`` nights per street and check-in date."""
    stay_window = f"{_LISTING_DATE_WINDOW} ROWS BETWEEN CURRENT ROW AND {num_nights - 1} FOLLOWING"
    offers = (
        partition_nights_by_listing(calendar)
        .filter("NOT booked AND price IS NOT NULL")
        .selectExpr(
            "listing_id",
            "stay_date AS check_in",
            f"lead(stay_date, {num_nights - 1}) OVER ({_LISTING_DATE_WINDOW}) AS last_night",
            f"sum(price) OVER ({stay_window}) AS total_price",
        )
        .filter(f"datediff(last_night, check_in) = {num_nights - 1}")
    )
    streets = strip_commas(listings.select("id", "street")).dropDuplicates(["id"])
    return (
        join_signal(streets, offers)
        .groupBy("street", "check_in")
        .agg(
            expr("count(*) AS offer_count"),
            expr("min(struct(total_price, id)) AS best"),
        )
        .selectExpr("street", "check_in", "offer_count", "best.id", "best.total_price")
    )


def monthly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the occupancy rate and mean asking price by neighbourhood and month."""
    tables = Tables(spark, data_dir)
    return compute_monthly_occupancy(tables.listings, tables.calendar)


def booked_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consecutive booked nights, to distinguish short stays from blocked calendars."""
    return find_consecutive_booked_nights(Tables(spark, data_dir).calendar)


def calendar_priced_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report turnover at calendar asking prices alongside turnover at the list price."""
    tables = Tables(spark, data_dir)
    return compute_turnover_at_asking_prices(tables.listings, tables.calendar)


def cheapest_week_per_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cheapest listing available for seven nights, per street and check-in date."""
    tables = Tables(spark, data_dir)
    return find_cheapest_stays(tables.listings, tables.calendar)
