"""Change tracking reports built from listing and calendar updates.

Scrapes can arrive late, duplicated or out of order. They are always ordered by event time rather
than arrival time, and every scrape is newer than the base table it updates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staylens.operators.cleaning import clean_calendar, parse_listings
from staylens.operators.joins import join_null_safe
from staylens.operators.nights import HAS_NIGHT_KEYS, NIGHT_KEYS, with_calendar_state
from staylens.operators.ordering import (
    lead_value,
    lag_value,
    apply_window_scans,
    sum_preceding,
)
from staylens.operators.rows import last_per_group
from staylens.plans.rankings import ranking_candidates, street_winners
from staylens.plans.signals import count_booked_days, compute_review_rates
from staylens.plans.tables import Tables

SCRAPE_ORDER = ("scraped_at", "update_id")

# Base table rows get null ordering columns so that they sort before every scrape.
NULL_SCRAPE_COLUMNS = (
    "CAST(NULL AS timestamp_ntz) AS scraped_at",
    "bigint(NULL) AS update_id",
)

# Columns included in every listing update.
SCRAPED_COLUMNS = (
    "name",
    "space",
    "host_id",
    "host_response_time",
    "host_response_rate",
    "host_is_superhost",
    "street",
    "property_type",
    "price",
)

# A change in any of these starts a new version of a listing.
TRACKED_COLUMNS = ("delisted", "price", "host_response_time", "host_response_rate")


def build_initial_states(raw_listings: DataFrame) -> DataFrame:
    """Return the state of each listing before any updates."""
    return raw_listings.selectExpr(
        "id", *SCRAPED_COLUMNS, *NULL_SCRAPE_COLUMNS, "false AS delisted"
    )


def build_update_states(updates: DataFrame) -> DataFrame:
    """Project listing updates to the schema of :func:`build_initial_states`."""
    return updates.filter("listing_id IS NOT NULL").selectExpr(
        "listing_id AS id", *SCRAPED_COLUMNS, *SCRAPE_ORDER, "delisted"
    )


def filter_active_listings(latest_states: DataFrame) -> DataFrame:
    """Return the listings that are not delisted, each with its latest ``update_id``."""
    return latest_states.filter("NOT delisted").selectExpr(
        "id", *SCRAPED_COLUMNS, "update_id"
    )


def apply_updates(raw_listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the updates into the raw listings and drop delisted listings."""
    states = build_initial_states(raw_listings).unionByName(
        build_update_states(updates)
    )
    return filter_active_listings(last_per_group(states, ["id"], SCRAPE_ORDER))


def build_listing_versions(raw_listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listing's :data:`TRACKED_COLUMNS`.

    Among scrapes with the same timestamp, the highest ``update_id`` is used. ``valid_from`` is
    null for the initial state from the listings table, and ``valid_to`` is null for the current
    version.
    """
    states = (
        build_initial_states(raw_listings)
        .unionByName(build_update_states(updates))
        .groupBy("id", "scraped_at")
        .agg(
            expr(
                f"max_by(struct({', '.join(TRACKED_COLUMNS)}), struct(update_id)) AS state"
            )
        )
    )
    state_changes = (
        apply_window_scans(states, ["id"], ["scraped_at"], earlier=lag_value("state"))
        .filter("NOT state <=> earlier")
        .drop("earlier")
    )
    versions = apply_window_scans(
        state_changes,
        ["id"],
        ["scraped_at"],
        earlier=sum_preceding("1"),
        valid_to=lead_value("scraped_at"),
    )
    return versions.selectExpr(
        "id AS listing_id",
        "int(earlier + 1) AS version",
        "state.*",
        "scraped_at AS valid_from",
        "valid_to",
    )


def compare_top_listings(
    raw_listings: DataFrame,
    updates: DataFrame,
    booked_days: DataFrame,
    review_rates: DataFrame,
) -> DataFrame:
    """Compare the top listing per audience and street before and after the updates.

    The ``outcome`` is ``kept``, ``replaced``, ``added`` or ``removed``.
    """

    def get_top_listings(listings: DataFrame, prefix: str) -> DataFrame:
        candidates = ranking_candidates(
            parse_listings(listings), booked_days, review_rates
        )
        return street_winners(candidates).selectExpr(
            "audience",
            "street",
            f"id AS {prefix}_id",
            f"Overal_score AS {prefix}_score",
        )

    old = get_top_listings(raw_listings, "old")
    new = get_top_listings(apply_updates(raw_listings, updates), "new")
    return join_null_safe(old, new, ["audience", "street"], "full").selectExpr(
        "audience",
        "street",
        "old_id",
        "new_id",
        "old_score",
        "new_score",
        "CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'removed' "
        "WHEN old_id = new_id THEN 'kept' ELSE 'replaced' END AS outcome",
    )


def infer_bookings(calendar: DataFrame, calendar_updates: DataFrame) -> DataFrame:
    """Infer bookings, cancellations and mean lead time per listing from availability changes.

    A night's first update is compared with the base calendar. If the night is missing from the
    calendar, that update counts as neither a booking nor a cancellation.
    """
    distinct_updates = (
        clean_calendar(calendar_updates)
        .filter(HAS_NIGHT_KEYS)
        .select(*NIGHT_KEYS, *SCRAPE_ORDER, "available")
        .distinct()
    )
    lead_days = "datediff(stay_date, to_date(scraped_at))"
    transitions = (
        apply_window_scans(
            distinct_updates, NIGHT_KEYS, SCRAPE_ORDER, was_open=lag_value("available")
        )
        .groupBy(*NIGHT_KEYS, "was_open", "available")
        .agg(expr("count(*) AS sightings"), expr(f"sum({lead_days}) AS lead_days"))
    )
    nights = with_calendar_state(transitions, calendar).withColumn(
        "was_open", expr("coalesce(was_open, NOT booked)")
    )
    booking_filter = "FILTER (WHERE was_open AND NOT available)"
    cancellation_filter = "FILTER (WHERE available AND NOT was_open)"
    return nights.groupBy("listing_id").agg(
        expr("sum(sightings) AS update_count"),
        expr(f"coalesce(sum(sightings) {booking_filter}, 0) AS booking_count"),
        expr(
            f"coalesce(sum(sightings) {cancellation_filter}, 0) AS cancellation_count"
        ),
        expr(
            f"sum(lead_days) {booking_filter} / sum(sightings) {booking_filter} AS mean_lead_days"
        ),
    )


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the version history of each listing's price, host responsiveness and delisting."""
    tables = Tables(spark, data_dir)
    return build_listing_versions(tables.raw_listings, tables.raw("listing_updates"))


def street_winner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how listing updates affect each street's top budget and luxury listings."""
    tables = Tables(spark, data_dir)
    return compare_top_listings(
        tables.raw_listings,
        tables.raw("listing_updates"),
        count_booked_days(tables.calendar),
        compute_review_rates(tables.reviews),
    )


def booking_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bookings and cancellations between scrapes, with mean booking lead times."""
    tables = Tables(spark, data_dir)
    return infer_bookings(tables.calendar, tables.raw("calendar_updates"))
