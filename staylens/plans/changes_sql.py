"""Plain SQL definitions of the change tracking reports."""

from staylens.plans.rankings_sql import build_combined_ranking_query
from staylens.plans.tables_sql import with_ctes

_SCRAPED_COLUMNS = """name, space, host_id, host_response_time, host_response_rate, host_is_superhost,
             street, property_type, price"""

UPDATED_LISTINGS = f"""
    SELECT listing_id AS id, {_SCRAPED_COLUMNS}, update_id
    FROM (SELECT DISTINCT ON (listing_id) * FROM listing_updates WHERE listing_id IS NOT NULL
          ORDER BY listing_id, scraped_at DESC, update_id DESC)
    WHERE NOT delisted
    UNION
    SELECT id, {_SCRAPED_COLUMNS}, NULL FROM listings ANTI JOIN listing_updates ON listing_id = id"""

LISTING_HISTORY = """
    WITH states AS (
        SELECT DISTINCT id AS listing_id, false AS delisted, price, host_response_time,
               host_response_rate, NULL::TIMESTAMP AS valid_from
        FROM listings
        UNION ALL
        (SELECT DISTINCT ON (listing_id, scraped_at) listing_id, delisted, price,
                host_response_time, host_response_rate, scraped_at
         FROM listing_updates WHERE listing_id IS NOT NULL
         ORDER BY listing_id, scraped_at, update_id DESC)),
    starts AS (
        SELECT * FROM states WINDOW w AS (PARTITION BY listing_id ORDER BY valid_from NULLS FIRST)
        QUALIFY delisted IS DISTINCT FROM lag(delisted) OVER w
             OR price IS DISTINCT FROM lag(price) OVER w
             OR host_response_time IS DISTINCT FROM lag(host_response_time) OVER w
             OR host_response_rate IS DISTINCT FROM lag(host_response_rate) OVER w)
    SELECT listing_id, (row_number() OVER in_time)::INTEGER AS version, * EXCLUDE (listing_id),
           lead(valid_from) OVER in_time AS valid_to
    FROM starts WINDOW in_time AS (PARTITION BY listing_id ORDER BY valid_from NULLS FIRST)"""

STREET_WINNER_CHANGES = f"""
    SELECT audience, street, max(id) FILTER (is_old) AS old_id,
           max(id) FILTER (NOT is_old) AS new_id, max(Overal_score) FILTER (is_old) AS old_score,
           max(Overal_score) FILTER (NOT is_old) AS new_score,
           CASE WHEN old_id = new_id THEN 'kept' WHEN old_id <> new_id THEN 'replaced'
                WHEN old_id IS NULL THEN 'added' ELSE 'removed' END AS outcome
    FROM (SELECT true AS is_old, * FROM ({build_combined_ranking_query()})
          UNION ALL
          SELECT false, * FROM ({build_combined_ranking_query(raw_listings=f"({UPDATED_LISTINGS})")}))
    WHERE position = 1 GROUP BY audience, street"""

BOOKING_LEAD_TIMES = with_ctes("""
    SELECT listing_id, count(*) AS update_count,
           count(*) FILTER (was_open AND NOT now_open) AS booking_count,
           count(*) FILTER (now_open AND NOT was_open) AS cancellation_count,
           avg(stay_date - scraped_at::DATE) FILTER (was_open AND NOT now_open) AS mean_lead_days
    FROM (SELECT *, coalesce(lag(now_open) OVER (PARTITION BY listing_id, stay_date
                                                 ORDER BY scraped_at, update_id),
                             is_open) AS was_open
          FROM (SELECT DISTINCT *, available IS NOT DISTINCT FROM 't' AS now_open
                FROM calendar_updates WHERE listing_id IS NOT NULL AND stay_date IS NOT NULL)
          LEFT JOIN all_nights USING (listing_id, stay_date))
    GROUP BY listing_id""")
