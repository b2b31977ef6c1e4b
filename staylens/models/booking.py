"""Forecast the booking probability of each future night.

A listing's historical booking rate is noisy, because one long stay books many nights. The forecast
shrinks it towards the rate of its market (same city and room type) and adds a weekday effect. The
weight of the listing's own history is estimated from the agreement between its odd-month and
even-month rates (Bühlmann credibility).
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staylens.functions.sql_text import double
from staylens.operators.joins import HotKeys
from staylens.operators.nights import partition_nights_by_listing
from staylens.plans.tables import Tables
from staylens.workspace import checkpoint_with_metrics

FORECAST_FROM = datetime.date(2024, 3, 1)

# Prior weight of the market rate, in nights, when there is too little history to estimate it.
DEFAULT_PRIOR_NIGHTS = 20.0

# Prior weight of the overall rate, in nights, when smoothing market and weekday rates.
OVERALL_PRIOR_NIGHTS = 2000

_WEEKDAYS = range(7)


def forecast_bookings(
    raw_listings: DataFrame, calendar: DataFrame, start: datetime.date
) -> DataFrame:
    """Fit on nights before ``start``; return the rest with actual status and booking probability."""
    is_past = f"stay_date < DATE '{start.isoformat()}'"
    markets = raw_listings.selectExpr(
        "id AS listing_id", "lower(city) AS city", "room_type"
    )
    null_unless_both_halves = "if(odd + even IS NULL, NULL, {})".format
    history, metrics = checkpoint_with_metrics(
        _aggregate_booking_history(calendar.filter(is_past)).join(
            markets.dropDuplicates(["listing_id"]), "listing_id", "full"
        ),
        rows="count(*)",
        lasting="covar_pop(odd, even)",
        noise=f"var_pop(odd - even) * avg({null_unless_both_halves('nights')}) / 4",
        **{f"nights_{day}": f"coalesce(sum(nights_{day}), 0)" for day in _WEEKDAYS},
        **{f"booked_{day}": f"coalesce(sum(booked_{day}), 0)" for day in _WEEKDAYS},
    )
    overall_rate, weekday_effects = _estimate_weekday_effects(metrics)
    prior_nights = DEFAULT_PRIOR_NIGHTS
    if metrics["lasting"] and metrics["lasting"] > 0:
        prior_nights = max(1.0, metrics["noise"] / metrics["lasting"])
    market_rate = _smoothed_rate_sql(
        "market_booked", "market_nights", double(overall_rate), OVERALL_PRIOR_NIGHTS
    )
    listing_rates = (
        HotKeys.find(history, ["city", "room_type"], metrics["rows"])
        .with_totals(history, market_nights="sum(nights)", market_booked="sum(booked)")
        .selectExpr(
            "listing_id",
            f"{_smoothed_rate_sql('booked', 'nights', market_rate, prior_nights)} AS level",
        )
    )
    weekday_effect = (
        f"array({', '.join(map(double, weekday_effects))})[weekday(stay_date)]"
    )
    probability = f"coalesce(level, {double(overall_rate)}) + {weekday_effect}"
    return (
        partition_nights_by_listing(calendar.filter(f"NOT {is_past}"))
        .join(listing_rates, "listing_id", "left")
        .selectExpr(
            "listing_id",
            "stay_date",
            "booked",
            f"greatest(0D, least(1D, {probability})) AS probability",
        )
    )


def _aggregate_booking_history(calendar: DataFrame) -> DataFrame:
    """Count each listing's total and booked nights, overall and by weekday.

    Also computes its booking rates in odd and even months.
    """
    return (
        partition_nights_by_listing(calendar)
        .selectExpr("*", "weekday(stay_date) AS day", "month(stay_date) % 2 AS half")
        .groupBy("listing_id")
        .agg(
            expr("count(*) AS nights"),
            expr("count_if(booked) AS booked"),
            expr("avg(int(booked)) FILTER (WHERE half = 1) AS odd"),
            expr("avg(int(booked)) FILTER (WHERE half = 0) AS even"),
            *(expr(f"count_if(day = {day}) AS nights_{day}") for day in _WEEKDAYS),
            *(
                expr(f"count_if(day = {day} AND booked) AS booked_{day}")
                for day in _WEEKDAYS
            ),
        )
    )


def _estimate_weekday_effects(totals: dict[str, int]) -> tuple[float, list[float]]:
    """Return the overall booking rate and each weekday's smoothed offset from it."""
    nights = [totals[f"nights_{day}"] for day in _WEEKDAYS]
    booked = [totals[f"booked_{day}"] for day in _WEEKDAYS]
    overall_rate = (sum(booked) + 1) / (sum(nights) + 2)
    return overall_rate, [
        (b - n * overall_rate) / (n + OVERALL_PRIOR_NIGHTS)
        for n, b in zip(nights, booked)
    ]


def _smoothed_rate_sql(
    booked_col: str, nights_col: str, prior_rate: str, prior_nights: float
) -> str:
    weight = f"{prior_nights:.3f}D"
    return f"((coalesce({booked_col}, 0) + {weight} * {prior_rate}) / (coalesce({nights_col}, 0) + {weight}))"


def booking_probability_model(
    spark: SparkSession, data_dir: str, start: datetime.date = FORECAST_FROM
) -> DataFrame:
    """Forecast nightly booking probabilities from ``start`` onwards using earlier calendar data."""
    tables = Tables(spark, data_dir)
    return forecast_bookings(tables.raw_listings, tables.calendar, start)
