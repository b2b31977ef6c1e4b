"""Streaming jobs for review rates, weekly sentiment, street rankings and complaint alerts."""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staylens.operators.joins import HotKeys
from staylens.operators.rows import cached
from staylens.operators.sentiment import SENTIMENTS, Lexicon, score_reviews, score_texts
from staylens.plans.market import get_listing_cities
from staylens.plans.rankings import bookable_listings, street_leaders
from staylens.plans.signals import (
    count_booked_days,
    count_reviews,
    join_signal,
    with_review_rates,
)
from staylens.sources.keyed_table import DEFAULT_BUCKETS, add_up
from staylens.streaming.job import StreamJob, deduplicate_stream

TOP_LISTINGS_PER_STREET = 3
BURST_GAP_DAYS = 14
BURST_MIN_REVIEWS = 3

_REVIEW_COUNTS_SCHEMA = "listing_id bigint, review_count bigint, commented_count bigint, positive_count bigint"
_BOOKABLE_LISTINGS_SCHEMA = (
    "id bigint, street string, bud_price double, lux_price double, booked_score double"
)


class _DistinctReviewsJob(StreamJob):
    """Base job that deduplicates reviews by id, regardless of how late a duplicate arrives.

    The streaming state holds only review ids, and scoring runs per micro-batch. A job can therefore
    restart with a different lexicon of any size; already processed reviews are not rescored.
    """

    source = "reviews"

    # SQL predicate selecting the reviews to process and track in the deduplication state.
    wanted: ClassVar[str]

    def __init__(
        self, spark: SparkSession, folder: str, lexicon: Lexicon, buckets: int
    ):
        super().__init__(spark, folder, buckets)
        self._lexicon = lexicon

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        reviews_df = stream_df.filter(self.wanted).select(
            "id", "listing_id", "review_date", "comments"
        )
        return deduplicate_stream(reviews_df, "id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._add(score_texts(batch_df, "comments", self._lexicon), batch_id)

    @abstractmethod
    def _add(self, scored_df: DataFrame, batch_id: int) -> None:
        """Persist a micro-batch of deduplicated, scored reviews."""


class ReviewRatesStream(_DistinctReviewsJob):
    """Maintains review counts and rates per listing, ignoring duplicate reviews."""

    wanted = "listing_id IS NOT NULL"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lexicon: Lexicon,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, folder, lexicon, buckets)
        self._counts = self._table(
            "counts", _REVIEW_COUNTS_SCHEMA, ["listing_id"], add_up
        )

    def _add(self, scored_df: DataFrame, batch_id: int) -> None:
        counts_df = scored_df.groupBy("listing_id").agg(
            expr("count(*) AS review_count"),
            expr("count(score) AS commented_count"),
            expr("count_if(score > 0) AS positive_count"),
        )
        self._counts.upsert(counts_df, batch_id)

    def current(self) -> DataFrame:
        return with_review_rates(self._counts.read())


class WeeklySentimentStream(StreamJob):
    """Counts positive, neutral and negative review rows per city and week (starting Monday).

    The listing-to-city lookup is snapshotted the first time the job folder is used.
    """

    source = "reviews"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        raw_listings: DataFrame,
        lexicon: Lexicon,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, folder, buckets)
        self._cities = self._table(
            "cities", "listing_id bigint, city string", ["listing_id"]
        )
        if not self._cities.exists():
            self._cities.upsert(get_listing_cities(raw_listings))
        self._lexicon = lexicon
        counts_schema = ", ".join(
            f"{prefix}_count bigint" for prefix in ("review", *SENTIMENTS)
        )
        self._weeks = self._table(
            "weeks",
            f"city string, week_start date, {counts_schema}",
            ["week_start", "city"],
            add_up,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(
            "listing_id IS NOT NULL AND review_date IS NOT NULL"
        ).selectExpr(
            "listing_id",
            "date_sub(review_date, weekday(review_date)) AS week_start",
            "comments",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate per listing so heavily reviewed listings don't skew the join. The upsert
        # then does a map-side aggregation by city and week before shuffling on those keys.
        weekly_counts_df = (
            score_reviews(batch_df, self._lexicon)
            .groupBy("listing_id", "week_start")
            .agg(
                expr("count(*) AS review_count"),
                *(
                    expr(f"count_if(sentiment = '{label}') AS {label}_count")
                    for label in SENTIMENTS
                ),
            )
        )
        cities_df = self._cities.read(near=batch_df)
        self._weeks.upsert(cities_df.join(weekly_counts_df, "listing_id"), batch_id)

    def current(self) -> DataFrame:
        return self._weeks.read()


class StreetLeadersStream(StreamJob):
    """Maintains the top budget and luxury listings per street, rated by positive review rate.

    Each micro-batch re-ranks the affected streets using the counts of all their listings, so a
    listing with no new reviews can replace one whose score drops. Counts are bucketed by street.
    The listings and calendar are snapshotted the first time the job folder is used.
    """

    source = "reviews"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        listings: DataFrame,
        calendar: DataFrame,
        lexicon: Lexicon,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, folder, buckets)
        self._bookable = self._table("bookable", _BOOKABLE_LISTINGS_SCHEMA, ["id"])
        if not self._bookable.exists():
            self._bookable.upsert(
                bookable_listings(listings, count_booked_days(calendar))
            )
        self._long_streets = HotKeys.find(self._bookable.read(), ["street"])
        self._lexicon = lexicon
        self._counts = self._table(
            "counts",
            f"{_BOOKABLE_LISTINGS_SCHEMA}, review_count bigint, positive_count bigint",
            ["street", "id", "bud_price", "lux_price", "booked_score"],
            add_up,
        )
        self._leaders = self._table(
            "leaders",
            "audience string, street string, position int, id bigint, Overal_score double",
            ["street"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("listing_id", "comments")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        bookable_df = self._bookable.read(near=batch_df.selectExpr("listing_id AS id"))
        with cached(
            join_signal(bookable_df, count_reviews(batch_df, self._lexicon))
        ) as reviewed_df:
            self._counts.upsert(reviewed_df, batch_id)
            streets_df = reviewed_df.select("street").distinct()
            candidates_df = self._long_streets.join(
                self._counts.read(near=streets_df), streets_df
            )
            rated_df = candidates_df.selectExpr(
                "*", "positive_count / review_count AS Review_rate"
            )
            self._leaders.upsert(street_leaders(rated_df, TOP_LISTINGS_PER_STREET))

    def current(self) -> DataFrame:
        return self._leaders.read()


class ComplaintBurstsStream(_DistinctReviewsJob):
    """Detects bursts of negative reviews per listing, with at most two weeks between reviews.

    Intervals below the alert threshold are also stored, as late reviews may extend or merge them.
    """

    wanted = "listing_id IS NOT NULL AND review_date IS NOT NULL"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lexicon: Lexicon,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, folder, lexicon, buckets)
        self._runs = self._table(
            "runs",
            "listing_id bigint, first_date date, last_date date, "
            "review_count bigint, worst_score bigint",
            ["listing_id"],
            _merge_complaint_intervals,
        )

    def _add(self, scored_df: DataFrame, batch_id: int) -> None:
        daily_intervals_df = (
            scored_df.filter("score < 0")
            .groupBy("listing_id", expr("review_date AS first_date"))
            .agg(expr("count(*) AS review_count"), expr("min(score) AS worst_score"))
            .selectExpr("*", "first_date AS last_date")
        )
        self._runs.upsert(daily_intervals_df, batch_id)

    def current(self) -> DataFrame:
        return self._runs.read().filter(f"review_count >= {BURST_MIN_REVIEWS}")


def _merge_complaint_intervals(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each listing's overlapping or nearby intervals. Expects at most a few per day."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY first_date"
    prev_max_end = f"max(last_date) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        runs.selectExpr(
            "*", f"datediff(first_date, {prev_max_end}) > {BURST_GAP_DAYS} AS after_gap"
        )
        .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS run")
        .groupBy(*keys, "run")
        .agg(
            expr("min(first_date) AS first_date"),
            expr("max(last_date) AS last_date"),
            expr("sum(review_count) AS review_count"),
            expr("min(worst_score) AS worst_score"),
        )
        .drop("run")
    )
