"""Reports relating guest satisfaction to host response, cleanliness, price and amenities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, explode, expr

from staylens.functions.hosts import response_grade, response_score
from staylens.functions.text import amenity_list
from staylens.operators.regression import fit_least_squares
from staylens.operators.sentiment import Lexicon, score_distinct_reviews
from staylens.operators.statistics import pearson, with_global_aggregates
from staylens.plans.signals import join_signal, compute_review_rates
from staylens.plans.tables import Tables
from staylens.workspace import checkpoint

FACTORS = ("response", "cleanliness", "price", "amenities")


def count_distinct_reviews(
    reviews: DataFrame, lexicon: Lexicon, *group_cols: str
) -> DataFrame:
    """Count distinct total and positive reviews by listing and ``group_cols``; skip null keys."""
    keys = ["listing_id", *group_cols]
    valid_reviews = reviews.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return (
        score_distinct_reviews(valid_reviews, lexicon, *keys, "score")
        .groupBy(*keys)
        .agg(
            expr("count(*) AS review_count"),
            expr("count_if(score > 0) AS positive_count"),
        )
    )


def build_satisfaction_cube(
    listings: DataFrame, reviews: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Cube positive rate and mean rating by response grade and superhost; nulls mark subtotals."""
    hosts = listings.select(
        "id",
        response_grade().alias("response_grade"),
        expr("host_is_superhost AS superhost"),
        "review_scores_rating",
    )
    return (
        join_signal(
            hosts.dropDuplicates(["id"]), count_distinct_reviews(reviews, lexicon)
        )
        .cube("response_grade", "superhost")
        .agg(
            expr("count(*) AS listing_count"),
            expr("sum(review_count) AS review_count"),
            expr("sum(positive_count) / sum(review_count) AS positive_rate"),
            expr("avg(review_scores_rating) AS mean_rating"),
        )
    )


def build_listing_factors(listings: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each reviewed listing's city, review rate and explanatory :data:`FACTORS`."""
    factors = listings.select(
        "id",
        "city",
        response_score().alias("response"),
        expr("review_scores_cleanliness AS cleanliness"),
        "price",
        array_size(amenity_list("amenities")).alias("amenities"),
    )
    return join_signal(factors.dropDuplicates(["id"]), rates)


def correlate_factors(factors: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between each factor and the review rate, per city."""
    return (
        factors.unpivot(["city", "Review_rate"], list(FACTORS), "factor", "level")
        .groupBy("city", "factor")
        .agg(
            expr("count(level) AS pair_count"),
            pearson("level", "Review_rate").alias("correlation"),
        )
    )


def compare_amenities(
    listings: DataFrame, reviews: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Compute the mean positive rate of listings with and without each amenity.

    ``rate_without`` subtracts the amenity's totals from the global totals, which avoids a cross
    join of listings and amenities. Rates are summed as decimals to keep the subtraction exact.
    """
    listing_amenities = listings.filter("amenities IS NOT NULL").select(
        "id", "amenities"
    )
    listing_rates = checkpoint(
        join_signal(
            listing_amenities.dropDuplicates(["id"]),
            count_distinct_reviews(reviews, lexicon),
        ).selectExpr(
            "amenities", "CAST(positive_count / review_count AS decimal(19,18)) AS rate"
        )
    )
    return (
        with_global_aggregates(listing_rates, listings="count(*)", rates="sum(rate)")
        .withColumn("amenity", explode(amenity_list("amenities")))
        .groupBy("amenity")
        .agg(
            expr("count(*) AS listing_count"),
            expr("double(sum(rate)) / count(*) AS rate_with"),
            expr(
                "try_divide(double(max(overall.rates) - sum(rate)), "
                "max(overall.listings) - count(*)) AS rate_without"
            ),
        )
    )


def aggregate_sentiment_by_as_of_grade(
    raw_listings: DataFrame, updates: DataFrame, reviews: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Aggregate review sentiment by the listing's response grade as of each review date.

    A scrape takes effect the following day. Reviews and scrapes are pre-aggregated to one row per
    listing and day, so the window partitions used to forward-fill grades stay small even for
    high-volume listings.
    """
    commented_reviews = reviews.filter("comments IS NOT NULL")
    daily_counts = count_distinct_reviews(commented_reviews, lexicon, "review_date")
    daily_grades = (
        updates.filter("listing_id IS NOT NULL AND NOT delisted")
        .withColumn("grade", response_grade())
        .groupBy("listing_id", expr("date_add(to_date(scraped_at), 1) AS review_date"))
        .agg(expr("max_by(grade, struct(scraped_at, update_id)) AS scraped_grade"))
    )
    initial_grades = raw_listings.select(
        expr("id AS listing_id"), response_grade().alias("first_grade")
    ).distinct()
    # Nulls sort first: undated initial grades lead, and scrapes (null count) precede same-day reviews.
    fill_window = (
        "IGNORE NULLS OVER (PARTITION BY listing_id ORDER BY review_date, review_count)"
    )
    return (
        daily_counts.unionByName(daily_grades, allowMissingColumns=True)
        .unionByName(initial_grades, allowMissingColumns=True)
        .selectExpr(
            "listing_id",
            "review_count",
            "positive_count",
            f"last(scraped_grade) {fill_window} AS scraped_grade",
            f"last(first_grade) {fill_window} AS first_grade",
        )
        .selectExpr("*", "coalesce(scraped_grade, first_grade) AS response_grade")
        .filter("review_count IS NOT NULL AND response_grade IS NOT NULL")
        .groupBy("response_grade")
        .agg(
            expr("sum(review_count) AS review_count"),
            expr("count(DISTINCT listing_id) AS listing_count"),
            expr("sum(if(scraped_grade IS NULL, 0, review_count)) AS updated_count"),
            expr("sum(positive_count) / sum(review_count) AS positive_rate"),
        )
    )


def _load_factors(tables: Tables) -> DataFrame:
    return build_listing_factors(
        tables.listings, compute_review_rates(tables.reviews, tables.lexicon)
    )


def satisfaction_by_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report guest satisfaction by response time and superhost status, with subtotals."""
    tables = Tables(spark, data_dir)
    return build_satisfaction_cube(tables.listings, tables.reviews, tables.lexicon)


def satisfaction_factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate response, cleanliness, price and amenities with the positive rate, per city."""
    return correlate_factors(_load_factors(Tables(spark, data_dir)))


def satisfaction_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple linear regression of the positive review rate on the four factors."""
    fit = fit_least_squares(
        _load_factors(Tables(spark, data_dir)), FACTORS, "Review_rate"
    )
    return fit.withColumnRenamed("row_count", "listing_count")


def amenity_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positive review rate of listings with and without each amenity."""
    tables = Tables(spark, data_dir)
    return compare_amenities(tables.listings, tables.reviews, tables.lexicon)


def sentiment_by_response_at_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review sentiment by the host's response time as of each review date."""
    tables = Tables(spark, data_dir)
    return aggregate_sentiment_by_as_of_grade(
        tables.raw_listings,
        tables.raw("listing_updates"),
        tables.reviews,
        tables.lexicon,
    )
