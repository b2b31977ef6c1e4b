"""Plain SQL definition of the control totals of a database load."""

from staylens.plans.tables_sql import with_ctes

LISTING_CONTROL_TOTALS = with_ctes("""
    SELECT listing_id, count(is_listing) AS listing_rows, min(price) AS price,
           count(is_booked) AS calendar_rows, count(*) FILTER (is_booked) AS booked_days,
           count(is_review) AS review_rows,
           coalesce(sum(length(comments)), 0)::BIGINT AS comment_chars
    FROM (SELECT id AS listing_id, true AS is_listing, price FROM typed_listings
          UNION ALL BY NAME
          SELECT listing_id, available IS DISTINCT FROM 't' AS is_booked FROM calendar
          UNION ALL BY NAME
          SELECT listing_id, true AS is_review, comments FROM reviews)
    GROUP BY listing_id""")
