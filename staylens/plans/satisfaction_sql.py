"""Plain SQL definitions of the guest satisfaction reports."""

from staylens.plans.tables_sql import RESPONSE_GRADE, correlation, with_ctes

_REVIEWED_LISTINGS = """
    unique_listings
    JOIN (SELECT listing_id, count(*) AS written, count(*) FILTER (score > 0) AS praise
          FROM unique_reviews GROUP BY listing_id) ON listing_id = id"""

SATISFACTION_BY_RESPONSE_TIME = with_ctes(f"""
    SELECT response_grade, superhost, count(*) AS listing_count,
           sum(written)::BIGINT AS review_count, sum(praise) / sum(written) AS positive_rate,
           avg(review_scores_rating) AS mean_rating
    FROM (SELECT *, host_is_superhost IS NOT DISTINCT FROM 't' AS superhost
          FROM {_REVIEWED_LISTINGS})
    GROUP BY CUBE (response_grade, superhost) HAVING count(*) > 0""")

LISTING_FACTORS = with_ctes("""
    SELECT city, response_score AS response, review_scores_cleanliness AS cleanliness, price,
           len(amenity_names)::INTEGER AS amenities, Review_rate
    FROM unique_listings JOIN positive_rates ON listing_id = id""")

SATISFACTION_FACTOR_CORRELATIONS = f"""
    SELECT city, factor, count(amount) AS pair_count,
           {correlation("amount", "Review_rate")} AS correlation
    FROM (SELECT city, Review_rate, unnest([response, cleanliness, price, amenities]) AS amount,
                 unnest(['response', 'cleanliness', 'price', 'amenities']) AS factor
          FROM ({LISTING_FACTORS}))
    GROUP BY city, factor"""

AMENITY_SATISFACTION = with_ctes(f"""
    WITH rated AS (
        SELECT amenity_names, praise / written AS rate
        FROM {_REVIEWED_LISTINGS} WHERE amenities IS NOT NULL)
    SELECT amenity, count(*) AS listing_count, avg(rate) AS rate_with,
           (SELECT avg(other.rate) FROM rated AS other
            WHERE NOT list_contains(other.amenity_names, amenity)) AS rate_without
    FROM (SELECT unnest(amenity_names) AS amenity, rate FROM rated) GROUP BY amenity""")

SENTIMENT_BY_RESPONSE_AT_REVIEW = with_ctes(f"""
    SELECT coalesce(updated, original) AS response_grade, count(*) AS review_count,
           count(DISTINCT listing_id) AS listing_count, count(updated) AS updated_count,
           count(*) FILTER (score > 0) / count(*) AS positive_rate
    FROM (SELECT listing_id, score,
                 (SELECT {RESPONSE_GRADE} FROM listing_updates AS u
                  WHERE u.listing_id = r.listing_id AND NOT delisted AND scraped_at < r.review_date
                  ORDER BY scraped_at DESC, update_id DESC LIMIT 1) AS updated,
                 (SELECT min({RESPONSE_GRADE}) FROM listings AS l WHERE l.id = r.listing_id) AS original
          FROM unique_reviews AS r WHERE review_date IS NOT NULL AND comments IS NOT NULL)
    WHERE response_grade IS NOT NULL GROUP BY response_grade""")
