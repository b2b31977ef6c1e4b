"""Plain SQL definitions of the review, booking and price signals."""

from staylens.plans.tables_sql import with_ctes, scaled


def build_review_rates_query(scored_table: str) -> str:
    """Build SQL for per-listing review counts and rates from a table of scored reviews."""
    return with_ctes(f"""
        SELECT listing_id, count(*) AS review_count, count(comments) AS commented_count,
               count(*) FILTER (score > 0) AS positive_count,
               commented_count / review_count AS commented_rate,
               positive_count / review_count AS positive_rate
        FROM {scored_table} WHERE listing_id IS NOT NULL GROUP BY listing_id""")


REVIEW_RATES = build_review_rates_query("scored_reviews")

BOOKING_SCORES = with_ctes(
    f"SELECT listing_id, booked_days, {scaled('booked_days')} AS booked_score FROM booked_counts"
)

PRICE_SCORES = with_ctes(f"""
    SELECT id, replace(name, ',', '') AS name, replace(street, ',', '') AS street,
           replace(property_type, ',', '') AS property_type, price,
           {scaled("price")} AS lux_price, 1 - lux_price AS bud_price
    FROM typed_listings""")
