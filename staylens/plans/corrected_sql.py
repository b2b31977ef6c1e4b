"""Plain SQL definition of the corrected top listings per street."""

from staylens.plans.quality_sql import RELISTED_HOME_GROUPS, STREET_KEY
from staylens.plans.tables_sql import with_ctes, scaled
from staylens.plans.turnover_sql import TURNOVER_IN_CURRENCY

_ORDER_BY_SCORE_DESC = "ORDER BY round(Overal_score, 9) DESC, id"

CORRECTED_STREET_LEADERS = with_ctes(f"""
    WITH candidates AS (
        SELECT id, home_id, street_key, amount, unnest(['budget', 'luxury']) AS audience,
               unnest([10 * (1 - dearness), dearness]) + praise + occupancy AS Overal_score
        FROM (SELECT id, amount, {STREET_KEY} AS street_key, {scaled("amount")} AS dearness
              FROM unique_listings JOIN ({TURNOVER_IN_CURRENCY}) USING (id)
              WHERE street_key <> '' AND amount > 0)
        JOIN ({RELISTED_HOME_GROUPS}) USING (id)
        JOIN (SELECT listing_id AS id, count(*) FILTER (NOT is_open) / count(*) AS occupancy
              FROM all_nights GROUP BY listing_id) USING (id)
        JOIN (SELECT listing_id AS id, count(*) FILTER (score > 0) / count(*) AS praise
              FROM unique_reviews GROUP BY listing_id) USING (id))
    SELECT audience, street_key,
           (row_number() OVER (PARTITION BY audience, street_key {_ORDER_BY_SCORE_DESC}))::INT AS position,
           id, home_id, amount, Overal_score
    FROM (SELECT * FROM candidates
          QUALIFY row_number() OVER (PARTITION BY audience, street_key, home_id {_ORDER_BY_SCORE_DESC}) = 1)
    QUALIFY position <= 3""")
