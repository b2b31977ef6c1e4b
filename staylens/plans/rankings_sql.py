"""Plain SQL definitions of the street rankings."""

from staylens.plans.signals_sql import BOOKING_SCORES, PRICE_SCORES
from staylens.plans.tables_sql import PRICE, with_ctes, scaled

BUDGET_PRICE_TERM = "10 * (1 - scaled_price)"
LUXURY_PRICE_TERM = "scaled_price"


def build_ranking_query(
    price_term: str,
    rates_table: str = "commented_rates",
    raw_listings: str = "listings",
) -> str:
    """Build SQL that ranks listings per street by price term + review rate + booking score."""
    return with_ctes(f"""
        SELECT id, name, street, property_type, price,
               {price_term} + Review_rate + booked_score AS Overal_score,
               (row_number() OVER (PARTITION BY street
                    ORDER BY round(Overal_score, 9) DESC NULLS LAST, id))::INTEGER AS position
        FROM (SELECT *, {scaled("price")} AS scaled_price
              FROM (SELECT id, replace(name, ',', '') AS name, replace(street, ',', '') AS street,
                           replace(property_type, ',', '') AS property_type, {PRICE} AS price
                    FROM {raw_listings} WHERE space IS NOT NULL AND property_type IS NOT NULL))
        JOIN {rates_table} AS r ON r.listing_id = id
        JOIN ({BOOKING_SCORES}) AS b ON b.listing_id = id""")


def build_combined_ranking_query(
    rates_table: str = "commented_rates", raw_listings: str = "listings"
) -> str:
    """Build SQL that unions the budget and luxury rankings, labelled by ``audience``."""
    return f"""
        SELECT 'budget' AS audience, * FROM ({build_ranking_query(BUDGET_PRICE_TERM, rates_table, raw_listings)})
        UNION ALL SELECT 'luxury', * FROM ({build_ranking_query(LUXURY_PRICE_TERM, rates_table, raw_listings)})"""


BUDGET_RANKING_POSITIVE = build_ranking_query(BUDGET_PRICE_TERM, "positive_rates")

LUXURY_RANKING_POSITIVE = build_ranking_query(LUXURY_PRICE_TERM, "positive_rates")

BEST_LISTING_PER_STREET = f"""
    SELECT audience, street, id, name, price, Overal_score
    FROM ({build_combined_ranking_query()}) WHERE position = 1"""

RANKING_SCORE_BREAKDOWN = with_ctes(f"""
    SELECT DISTINCT id, street, price, lux_price, bud_price, Review_rate, booked_days, booked_score,
           10 * bud_price + Review_rate + booked_score AS budget_score,
           lux_price + Review_rate + booked_score AS luxury_score
    FROM ({PRICE_SCORES}) JOIN commented_rates AS r ON r.listing_id = id
    JOIN ({BOOKING_SCORES}) AS b ON b.listing_id = id""")

_RANKINGS_BY_WEIGHT = " UNION ALL ".join(
    f"SELECT {weight} AS price_weight, * FROM ({build_ranking_query(f'{weight} * (1 - scaled_price)')})"
    for weight in (1, 2, 5, 10, 20, 50)
)

BUDGET_WEIGHT_SENSITIVITY = f"""
    SELECT street, price_weight, id, price, Overal_score,
           id = max(id) FILTER (price_weight = 10) OVER (PARTITION BY street) AS same_as_default
    FROM ({_RANKINGS_BY_WEIGHT}) WHERE position = 1"""

STREET_UNBEATEN_LISTINGS = with_ctes("""
    WITH candidates AS (
        SELECT id, replace(street, ',', '') AS street, price, Review_rate AS positive_rate,
               booked_days
        FROM unique_listings JOIN positive_rates AS r ON r.listing_id = id
        JOIN booked_counts AS b ON b.listing_id = id WHERE price IS NOT NULL)
    SELECT * FROM candidates AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM candidates AS rival
        WHERE rival.street IS NOT DISTINCT FROM own.street AND rival.price <= own.price
          AND rival.positive_rate >= own.positive_rate AND rival.booked_days >= own.booked_days
          AND (rival.price < own.price OR rival.positive_rate > own.positive_rate
               OR rival.booked_days > own.booked_days))""")
