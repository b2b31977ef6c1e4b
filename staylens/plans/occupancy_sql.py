"""Plain SQL definitions of the occupancy reports."""

from staylens.plans.tables_sql import with_ctes

MONTHLY_OCCUPANCY = with_ctes("""
    SELECT city, neighbourhood, date_trunc('month', stay_date)::DATE AS stay_month,
           count(DISTINCT id) AS listing_count, count(*) AS night_count,
           count(*) FILTER (NOT is_open) AS booked_count, booked_count / night_count AS occupancy,
           avg(night_price) FILTER (is_open) AS mean_open_price
    FROM all_nights JOIN unique_listings ON id = listing_id
    GROUP BY city, neighbourhood, stay_month""")

BOOKED_STRETCHES = with_ctes("""
    SELECT s.*, coalesce(eve.is_open AND morrow.is_open, false) AS between_open_nights
    FROM (SELECT listing_id, min(stay_date) AS first_night, max(stay_date) AS last_night,
                 count(*)::INTEGER AS night_count
          FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY stay_date) AS place
                FROM all_nights WHERE NOT is_open)
          GROUP BY listing_id, stay_date - place::INTEGER) AS s
    LEFT JOIN all_nights AS eve
        ON eve.listing_id = s.listing_id AND eve.stay_date = first_night - 1
    LEFT JOIN all_nights AS morrow
        ON morrow.listing_id = s.listing_id AND morrow.stay_date = last_night + 1""")

CALENDAR_PRICED_TURNOVER = with_ctes("""
    WITH priced AS (SELECT * FROM all_nights WHERE night_price IS NOT NULL)
    SELECT id, count(*) FILTER (NOT n.is_open) AS booked_nights,
           sum(CASE WHEN n.is_open THEN 0
                    ELSE coalesce(n.night_price, earlier.night_price, later.night_price, price, 0)
               END)::BIGINT AS calendar_turnover,
           price * booked_nights AS list_turnover
    FROM all_nights AS n
    ASOF LEFT JOIN priced AS earlier
        ON earlier.listing_id = n.listing_id AND n.stay_date > earlier.stay_date
    ASOF LEFT JOIN priced AS later
        ON later.listing_id = n.listing_id AND n.stay_date < later.stay_date
    JOIN unique_listings ON id = n.listing_id GROUP BY id, price""")

CHEAPEST_WEEK_PER_STREET = with_ctes("""
    SELECT street, check_in, count(*) OVER same_day AS offer_count, id, total_price
    FROM (SELECT listing_id AS id, stay_date - back::INTEGER AS check_in,
                 sum(night_price)::BIGINT AS total_price
          FROM (SELECT *, unnest(range(7)) AS back FROM all_nights WHERE is_open)
          GROUP BY id, check_in HAVING count(night_price) = 7)
    JOIN (SELECT id, replace(street, ',', '') AS street FROM unique_listings) USING (id)
    WINDOW same_day AS (PARTITION BY street, check_in)
    QUALIFY row_number() OVER (same_day ORDER BY total_price, id) = 1""")
