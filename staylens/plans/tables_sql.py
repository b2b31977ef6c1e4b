"""Shared SQL expressions and CTEs for the reference report queries.

Each ``*_sql`` module is a DuckDB reference implementation of its sibling module. The queries run
on the raw tables and favour simplicity over scalability. Tests check that the two agree.
"""

import re

PRICE = "TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER)"

RESPONSE_RATE = """TRY_CAST(regexp_extract(trim(replace(host_response_rate, '%', ''), ' '),
                                  '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER)"""

RESPONSE_GRADE = """CASE replace(host_response_time, ',', '')
           WHEN 'within an hour' THEN 4 WHEN 'within a few hours' THEN 3
           WHEN 'within a day' THEN 2 WHEN 'a few days or more' THEN 1 ELSE 0 END"""

RESPONSE_SCORE = f"TRY_CAST({RESPONSE_RATE}::BIGINT * {RESPONSE_GRADE} AS INTEGER)"

SIGNED_WEIGHT = """CASE WHEN before IN ('not', 'no', 'never') OR before LIKE '%n''t'
                   THEN -weight ELSE weight END"""

# CTEs in dependency order: each may reference those above it.
_CTES = {
    "typed_listings": f"""
        SELECT * REPLACE ({PRICE} AS price), price AS raw_price, {RESPONSE_GRADE} AS response_grade,
               {RESPONSE_SCORE} AS response_score,
               list_distinct([trim(piece, ' ') FOR piece IN
                              string_split(regexp_replace(amenities, '[{{}}"]', '', 'g'), ',')
                              IF trim(piece, ' ') <> '']) AS amenity_names
        FROM listings WHERE space IS NOT NULL AND property_type IS NOT NULL""",
    "unique_listings": "SELECT DISTINCT ON (id) * FROM typed_listings",
    "booked_counts": """
        SELECT listing_id, count(*) AS row_count,
               count(*) FILTER (available IS DISTINCT FROM 't') AS booked_days
        FROM calendar WHERE listing_id IS NOT NULL GROUP BY listing_id""",
    "all_nights": f"""
        SELECT listing_id, stay_date, bool_and(available IS NOT DISTINCT FROM 't') AS is_open,
               min({PRICE}) AS night_price
        FROM calendar WHERE listing_id IS NOT NULL AND stay_date IS NOT NULL
        GROUP BY listing_id, stay_date""",
    "review_words": """
        SELECT id, place, word, lag(word) OVER (PARTITION BY id ORDER BY place) AS before
        FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM (SELECT DISTINCT id, regexp_extract_all(lower(comments), '[a-z'']+') AS words
                    FROM reviews))""",
    "scored_reviews": f"""
        SELECT reviews.*, CASE WHEN comments IS NOT NULL THEN coalesce(total, 0) END AS score,
               score / (100 * coalesce(hits, 1)) AS polarity,
               CASE WHEN score > 0 THEN 'positive' WHEN score = 0 THEN 'neutral'
                    WHEN score < 0 THEN 'negative' END AS label
        FROM reviews
        LEFT JOIN (SELECT id, sum({SIGNED_WEIGHT})::BIGINT AS total, count(*) AS hits
                   FROM review_words JOIN lexicon USING (word) GROUP BY id) USING (id)""",
    "unique_reviews": "SELECT DISTINCT * FROM scored_reviews",
    "commented_rates": """
        SELECT listing_id, count(comments) / count(*) AS Review_rate
        FROM reviews WHERE listing_id IS NOT NULL GROUP BY listing_id""",
    "positive_rates": """
        SELECT listing_id, count(*) FILTER (score > 0) / count(*) AS Review_rate
        FROM scored_reviews WHERE listing_id IS NOT NULL GROUP BY listing_id""",
}


def with_ctes(query: str) -> str:
    """Build a complete SQL statement by prepending the CTEs that the query depends on."""
    required_ctes: list[str] = []
    for name, cte_sql in reversed(_CTES.items()):
        if re.search(rf"\b{name}\b", " ".join([query, *required_ctes])):
            required_ctes.insert(0, f"{name} AS ({cte_sql})")
    return (
        f"WITH {', '.join(required_ctes)} SELECT * FROM ({query})"
        if required_ctes
        else query
    )


def scaled(expr: str) -> str:
    """Return SQL that min-max scales an expression to [0, 1] over all rows of the query."""
    low = f"min({expr}::DOUBLE) OVER ()"
    high = f"max({expr}::DOUBLE) OVER ()"
    return f"""CASE WHEN {expr} IS NULL THEN NULL WHEN {low} = {high} THEN 0.5
               ELSE ({expr} - {low}) / ({high} - {low}) END"""


def grid_bin(expr: str) -> str:
    """Return SQL that assigns an expression to one of 20 equal-width bins over its full range."""
    low = f"min({expr}::DOUBLE) OVER ()"
    high = f"max({expr}::DOUBLE) OVER ()"
    return f"""CASE WHEN {low} = {high} THEN 0
               ELSE least(floor(({expr} - {low}) * 20 / ({high} - {low})), 19)::INTEGER END"""


def correlation(x: str, y: str) -> str:
    """Return SQL for Pearson correlation; null if either input is constant over non-null pairs."""
    not_null = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"""CASE WHEN count(DISTINCT {x}) {not_null} > 1 AND count(DISTINCT {y}) {not_null} > 1
               THEN corr({x}, {y}) END"""
