"""Plain SQL definitions of the exact (non-approximate) market reports."""

from staylens.plans.tables_sql import with_ctes

STREET_MARKET_ROLLUP = with_ctes("""
    SELECT CASE grouping(city, neighbourhood, street) WHEN 0 THEN 'street'
                WHEN 1 THEN 'neighbourhood' WHEN 3 THEN 'city' ELSE 'all' END AS grain,
           city, neighbourhood, street, count(*) AS listing_count,
           count(DISTINCT host_id) AS host_count, median(price::DOUBLE) AS median_price,
           coalesce(sum(days), 0)::BIGINT AS booked_days,
           coalesce(sum(price * days), 0)::BIGINT AS total_turnover
    FROM (SELECT replace(city, ',', '') AS city, replace(neighbourhood, ',', '') AS neighbourhood,
                 replace(street, ',', '') AS street, host_id, price, booked_days AS days
          FROM unique_listings LEFT JOIN booked_counts ON listing_id = id)
    GROUP BY ROLLUP (city, neighbourhood, street) HAVING count(*) > 0""")

PRICE_OUTLIERS = with_ctes("""
    SELECT *, CASE WHEN price < q1 THEN 'low' ELSE 'high' END AS side
    FROM (SELECT id, city, room_type, price, quantile_cont(price::DOUBLE, 0.25) OVER peers AS q1,
                 quantile_cont(price::DOUBLE, 0.75) OVER peers AS q3
          FROM unique_listings WHERE price IS NOT NULL
          WINDOW peers AS (PARTITION BY city, room_type))
    WHERE price NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)""")
