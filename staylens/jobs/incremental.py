"""Incremental refresh of the four result tables from batches of updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staylens.jobs.concurrency import run_together
from staylens.jobs.results import (
    BUDGET_TABLE,
    LUXURY_TABLE,
    RESPONSE_TABLE,
    TURNOVER_TABLE,
    publish_from_signals,
)
from staylens.jobs.upserts import CalendarTable, ListingsTable
from staylens.operators.cleaning import parse_listings
from staylens.operators.joins import apply_bloom_filter
from staylens.operators.rows import cached
from staylens.sources.keyed_table import DEFAULT_BUCKETS, KeyedTable, hash_buckets
from staylens.sources.stores import TableStore
from staylens.workspace import stored


class IncrementalRefresh:
    """Incrementally updates ``results`` using state persisted in ``state_dir``.

    Each batch is merged into the stored listings, nights and review IDs, and aggregates are
    recomputed for the affected listings. No step increments a running total, so batches can be
    split, reordered or replayed, and a failed run is recovered by rerunning it. A single price or
    booking can rescale every score, so rankings are fully rebuilt from one stored row per listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        results: TableStore,
        buckets: int = DEFAULT_BUCKETS,
    ):
        def create_state_table(name: str, columns: str, *keys: str) -> KeyedTable:
            schema = f"listing_id bigint, {columns}"
            bucketing = hash_buckets("listing_id", buckets)
            return KeyedTable(
                spark, f"{state_dir}/{name}", schema, ["listing_id", *keys], bucketing
            )

        self._spark = spark
        self._results = results
        self._listings = ListingsTable(spark, f"{state_dir}/listings", buckets)
        self._nights = CalendarTable(spark, f"{state_dir}/nights", buckets)
        self._reviews = create_state_table(
            "reviews", "id bigint, commented boolean", "id"
        )
        self._booked = create_state_table("booked", "booked_days bigint")
        self._rates = create_state_table("rates", "Review_rate double")

    def start(
        self, raw_listings: DataFrame, calendar: DataFrame, reviews: DataFrame
    ) -> None:
        """Load the initial state and publish the result tables."""

        def load_calendar() -> None:
            self._nights.fill(calendar)
            self._recount_nights(None)

        run_together(
            self._spark,
            lambda: self._listings.fill(raw_listings),
            load_calendar,
            lambda: self._add_reviews(reviews),
        )
        self._publish()

    def apply(
        self,
        listing_updates: DataFrame,
        calendar_updates: DataFrame,
        reviews: DataFrame,
    ) -> None:
        """Merge one batch from all three feeds and overwrite the result tables."""

        def merge_calendar() -> None:
            self._nights.merge(calendar_updates)
            processed_revision = max(self._booked.last_batch_id(), 0)
            if processed_revision < self._nights.revision():
                changed_ids = _get_affected_listing_ids(
                    self._nights.scraped_since(processed_revision)
                )
                self._recount_nights(changed_ids, self._nights.revision())

        run_together(
            self._spark,
            lambda: self._listings.merge(listing_updates),
            merge_calendar,
            lambda: self._add_reviews(reviews),
        )
        self._publish()

    def _recount_nights(
        self, listing_ids: DataFrame | None, revision: int | None = None
    ) -> None:
        """Recompute and upsert booked days, recording the calendar ``revision`` they reflect."""
        counts = self._nights.count_nights(listing_ids)
        self._booked.upsert(
            counts.withColumnRenamed("booked_nights", "booked_days"), revision
        )

    def _add_reviews(self, reviews: DataFrame) -> None:
        reviews = reviews.filter("listing_id IS NOT NULL")
        comment_flags = reviews.selectExpr(
            "listing_id", "id", "comments IS NOT NULL AS commented"
        )
        rate = expr("count_if(commented) / count(*) AS Review_rate")
        with cached(comment_flags.distinct()) as incoming:
            # A false-positive listing passes the Bloom filter with all its reviews, so its
            # recomputed rate is unchanged.
            existing = apply_bloom_filter(
                self._reviews.versions(near=incoming), incoming, "listing_id"
            )
            self._reviews.upsert(incoming)
            # Deduplicate by review ID first to avoid skew from listings with many reviews.
            deduplicated = existing.unionByName(incoming).dropDuplicates(["id"])
            self._rates.upsert(deduplicated.groupBy("listing_id").agg(rate))

    def _publish(self) -> None:
        listings, booked_days, review_rates = run_together(
            self._spark,
            lambda: stored(parse_listings(self._listings.read_brief()), "listings"),
            lambda: stored(self._booked.read(), "booked"),
            lambda: stored(self._rates.read(), "rates"),
        )
        publish_from_signals(listings, booked_days, review_rates, self._results)


def _get_affected_listing_ids(updates: DataFrame) -> DataFrame:
    return stored(updates.select("listing_id").distinct(), "named-listings")


def get_listing_metrics(results: TableStore) -> DataFrame:
    """Join the result tables into one row per reviewed listing. Assumes unique listing IDs."""
    budget, luxury = (
        results.read(name, "id").selectExpr(
            "id",
            "street",
            f"Overal_score AS {segment}_score",
            f"position AS {segment}_position",
        )
        for segment, name in (("budget", BUDGET_TABLE), ("luxury", LUXURY_TABLE))
    )
    return (
        results.read(RESPONSE_TABLE, "id")
        .join(budget, "id", "left")
        .join(luxury.drop("street"), "id", "left")
        .join(results.read(TURNOVER_TABLE, "id").drop("response_score"), "id", "left")
    )
