"""Plain SQL definitions of the data quality reports."""

_MALFORMED_PRICE_COUNT = (
    "count(*) FILTER (NOT regexp_full_match(price, '[$][0-9][0-9,]*[.][0-9]{2}'))"
)
_ORPHAN_ROW_COUNT = """
    count(*) FILTER (listing_id IS NOT NULL AND listing_id NOT IN (SELECT id FROM listings))"""
_NON_NULL_KEY_FILTER = "FILTER (listing_id IS NOT NULL AND stay_date IS NOT NULL)"

_FAILED_ROW_COUNTS = {
    "listings": {
        "repeated_key": "count(*) - count(DISTINCT id)",
        "missing_required": "count(*) FILTER (space IS NULL OR property_type IS NULL)",
        "odd_flag": "count(*) FILTER (coalesce(host_is_superhost, '') NOT IN ('t', 'f'))",
        "odd_price": _MALFORMED_PRICE_COUNT,
    },
    "calendar": {
        "null_key": f"count(*) - count(*) {_NON_NULL_KEY_FILTER}",
        "repeated_key": f"count(*) {_NON_NULL_KEY_FILTER} - count(DISTINCT (listing_id, stay_date)) {_NON_NULL_KEY_FILTER}",
        "unknown_listing": _ORPHAN_ROW_COUNT,
        "odd_flag": "count(*) FILTER (coalesce(available, '') NOT IN ('t', 'f'))",
        "odd_price": _MALFORMED_PRICE_COUNT,
    },
    "reviews": {
        "null_key": "count(*) - count(listing_id)",
        "repeated_key": "count(*) - count(DISTINCT id)",
        "unknown_listing": _ORPHAN_ROW_COUNT,
        "null_comment": "count(*) - count(comments)",
    },
}

INPUT_QUALITY_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS row_count,
               {failed_count_sql} AS failed_rows FROM {table}"""
    for table, checks in _FAILED_ROW_COUNTS.items()
    for check, failed_count_sql in checks.items()
)

RANKING_EXCLUSIONS = """
    SELECT listing_id,
           CASE WHEN id IS NULL THEN 'not_listed' WHEN space IS NULL THEN 'no_space'
                WHEN property_type IS NULL THEN 'no_property_type'
                WHEN written IS NULL THEN 'no_reviews' WHEN days IS NULL THEN 'no_calendar'
           END AS reason,
           coalesce(days, 0) AS calendar_rows, coalesce(written, 0) AS review_rows
    FROM (SELECT id AS listing_id FROM listings UNION SELECT listing_id FROM calendar
          UNION SELECT listing_id FROM reviews)
    LEFT JOIN (SELECT listing_id, count(*) AS days FROM calendar GROUP BY ALL) USING (listing_id)
    LEFT JOIN (SELECT listing_id, count(*) AS written FROM reviews GROUP BY ALL) USING (listing_id)
    LEFT JOIN (SELECT DISTINCT id, space, property_type FROM listings) ON id = listing_id
    WHERE listing_id IS NOT NULL AND reason IS NOT NULL"""

CALENDAR_COVERAGE = """
    SELECT listing_id, sum(sent)::BIGINT AS row_count,
           coalesce(sum(sent) FILTER (stay_date IS NULL), 0)::BIGINT AS undated_rows,
           count(stay_date) AS night_count, min(stay_date) AS first_night,
           max(stay_date) AS last_night,
           coalesce(last_night - first_night + 1 - night_count, 0) AS missing_nights,
           coalesce(max(next_date - stay_date - 1), 0) AS longest_gap,
           count(stay_date) FILTER (sent > 1) AS repeated_nights,
           count(stay_date) FILTER (sent_open BETWEEN 1 AND sent - 1) AS conflicting_nights
    FROM (SELECT listing_id, stay_date, count(*) AS sent,
                 count(*) FILTER (available = 't') AS sent_open,
                 lead(stay_date) OVER (PARTITION BY listing_id ORDER BY stay_date) AS next_date
          FROM calendar WHERE listing_id IS NOT NULL GROUP BY listing_id, stay_date)
    GROUP BY listing_id"""

STREET_KEY = r"""
    array_to_string([CASE word WHEN 'st' THEN 'street' WHEN 'ave' THEN 'avenue'
                               WHEN 'rd' THEN 'road' ELSE word END
                     FOR word IN regexp_split_to_array(lower(street), '[ \t\r\n,.]')
                     IF word <> ''], ' ')"""

STREET_SPELLINGS = f"""
    SELECT street_key, (sum(count(*)) OVER same)::BIGINT AS listing_count,
           count(*) OVER same AS spelling_count, spelling AS usual_spelling,
           count(*) AS usual_count
    FROM (SELECT DISTINCT id, replace(street, ',', '') AS spelling, {STREET_KEY} AS street_key
          FROM listings)
    WHERE street_key <> '' GROUP BY street_key, spelling
    WINDOW same AS (PARTITION BY street_key)
    QUALIFY row_number() OVER (same ORDER BY count(*) DESC, spelling) = 1"""

RELISTED_HOME_GROUPS = """
    WITH RECURSIVE links AS (
        SELECT a.id, b.id AS other FROM listings AS a JOIN listings AS b USING (picture_url)
        WHERE picture_url <> ''
        UNION
        SELECT a.id, b.id FROM listings AS a JOIN listings AS b USING (license)
        WHERE regexp_matches(license, '[0-9]')),
    reached AS (
        SELECT id, id AS other FROM listings
        UNION
        SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other)
    SELECT id, min(other) AS home_id, count(DISTINCT other) AS listing_count
    FROM reached GROUP BY id"""
