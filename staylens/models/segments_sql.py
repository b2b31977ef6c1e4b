"""Plain SQL definition of the scaled listing features."""

from staylens.plans.tables_sql import with_ctes, scaled

LISTING_FEATURE_VECTORS = with_ctes(f"""
    SELECT id, {scaled("price")} AS price_scaled, {scaled("booked_days")} AS booked_scaled,
           {scaled("Review_rate")} AS review_scaled, {scaled("response_score")} AS response_scaled
    FROM unique_listings JOIN booked_counts AS b ON b.listing_id = id
    JOIN commented_rates AS r ON r.listing_id = id
    WHERE price IS NOT NULL AND response_score IS NOT NULL""")
