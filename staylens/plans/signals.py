"""The three ranking signals: reviews, bookings and price.

The calendar and reviews tables are aggregated to one row per listing before any join, so
listings with many calendar rows or reviews do not cause join skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staylens.operators.cleaning import strip_commas
from staylens.operators.sentiment import Lexicon, score_reviews
from staylens.operators.statistics import min_max_scale
from staylens.plans.tables import Tables


def join_signal(
    listings: DataFrame, signal: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join listings keyed by ``id`` to a signal table with one row per ``listing_id``."""
    return listings.join(signal.withColumnRenamed("listing_id", "id"), "id", how)


def count_reviews(reviews: DataFrame, lexicon: Lexicon | None = None) -> DataFrame:
    """Count total and commented reviews per listing, plus positive ones if given a lexicon."""
    reviews = reviews.filter("listing_id IS NOT NULL")
    agg_exprs = ["count(*) AS review_count", "count(comments) AS commented_count"]
    if lexicon is not None:
        reviews = score_reviews(reviews, lexicon)
        agg_exprs.append("count_if(score > 0) AS positive_count")
    return reviews.groupBy("listing_id").agg(*map(expr, agg_exprs))


def with_review_rates(counts: DataFrame) -> DataFrame:
    """Add ``commented_rate`` and ``positive_rate`` to review counts."""
    return counts.selectExpr(
        "*",
        "commented_count / review_count AS commented_rate",
        "positive_count / review_count AS positive_rate",
    )


def compute_review_rates(
    reviews: DataFrame, lexicon: Lexicon | None = None
) -> DataFrame:
    """Compute each listing's ``Review_rate`` using one of two definitions.

    Without a lexicon, it is the share of reviews that have a comment. The existing result tables
    use this definition, although it ignores sentiment. With a lexicon, it is the share of reviews
    that are positive.
    """
    numerator_col = "commented_count" if lexicon is None else "positive_count"
    return count_reviews(reviews, lexicon).selectExpr(
        "listing_id", f"{numerator_col} / review_count AS Review_rate"
    )


def count_booked_days(calendar: DataFrame) -> DataFrame:
    """Count each listing's unavailable calendar rows as ``booked_days``, including duplicates."""
    return (
        calendar.filter("listing_id IS NOT NULL")
        .groupBy("listing_id")
        .agg(expr("count_if(NOT available) AS booked_days"))
    )


def score_bookings(booked_counts: DataFrame) -> DataFrame:
    """Add ``booked_score``, from 0 for the least booked listing to 1 for the most booked."""
    return min_max_scale(booked_counts, booked_score="booked_days")


def score_prices(listings: DataFrame) -> DataFrame:
    """Compute ``lux_price`` (1 for the most expensive listing) and its complement ``bud_price``."""
    listing_details = strip_commas(
        listings.select("id", "name", "street", "property_type", "price")
    )
    return min_max_scale(listing_details, lux_price="price").selectExpr(
        "*", "1 - lux_price AS bud_price"
    )


def review_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review counts, commented rate and positive rate of each reviewed listing."""
    tables = Tables(spark, data_dir)
    return with_review_rates(count_reviews(tables.reviews, tables.lexicon))


def booking_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked days and booking score for every listing in the calendar, ranked or not."""
    return score_bookings(count_booked_days(Tables(spark, data_dir).calendar))


def price_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return luxury and budget price scores for every complete listing, ranked or not."""
    return score_prices(Tables(spark, data_dir).listings)
