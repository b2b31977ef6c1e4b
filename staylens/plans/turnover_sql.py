"""Reference SQL queries for the turnover reports."""

from staylens.plans.tables_sql import correlation, with_ctes, grid_bin

TURNOVER_ROWS = with_ctes(
    """
    SELECT id, priced.price * booked_days AS total_turnover, answering.response_score
    FROM typed_listings AS priced JOIN typed_listings AS answering USING (id)
    JOIN commented_rates AS r ON r.listing_id = id JOIN booked_counts AS b ON b.listing_id = id"""
)

TURNOVER_ORDER = "total_turnover DESC NULLS LAST, response_score DESC NULLS LAST, id"

TOP_TURNOVER_LISTINGS = f"""
    SELECT (row_number() OVER (ORDER BY {TURNOVER_ORDER}))::INTEGER AS position, *
    FROM ({TURNOVER_ROWS}) QUALIFY position <= 20"""

_NON_NULL_PAIRS = (
    f"({TURNOVER_ROWS}) WHERE total_turnover IS NOT NULL AND response_score IS NOT NULL"
)

TURNOVER_RESPONSE_CORR = f"""
    SELECT count(*) AS pair_count, {correlation("total_turnover", "response_score")} AS correlation
    FROM {_NON_NULL_PAIRS}"""

TURNOVER_RESPONSE_DENSITY = f"""
    SELECT x_bin, y_bin, count(*) AS point_count
    FROM (SELECT {grid_bin("total_turnover")} AS x_bin, {grid_bin("response_score")} AS y_bin
          FROM {_NON_NULL_PAIRS})
    GROUP BY x_bin, y_bin"""

TURNOVER_IN_CURRENCY = with_ctes("""
    SELECT id, amount, price AS price_digits, price <> 100 * amount::DECIMAL(30, 2) AS misread,
           days AS booked_days, amount::DECIMAL(38, 2) * days AS turnover
    FROM (SELECT id, price, coalesce(booked_days, 0) AS days,
                 regexp_replace(raw_price, '[^0-9.-]', '', 'g') AS number,
                 CASE WHEN regexp_full_match(number, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                      THEN TRY_CAST(number AS DECIMAL(18, 2)) END AS amount
          FROM unique_listings LEFT JOIN booked_counts ON listing_id = id)""")

HOST_TURNOVER = with_ctes("""
    SELECT host_id, count(*) AS listing_count,
           sum(coalesce(price * booked_days, 0))::BIGINT AS total_turnover,
           sum(response_score) / count(response_score) AS mean_response_score,
           rank() OVER (ORDER BY total_turnover DESC) AS turnover_rank
    FROM unique_listings LEFT JOIN booked_counts ON listing_id = id
    WHERE host_id IS NOT NULL GROUP BY host_id""")

_SCORED_HOSTS = f"({HOST_TURNOVER}) WHERE mean_response_score IS NOT NULL"

HOST_TURNOVER_DECILES = f"""
    SELECT (10 * place // hosts + 1)::INTEGER AS decile, count(*) AS host_count,
           min(total_turnover) AS min_turnover, max(total_turnover) AS max_turnover,
           avg(mean_response_score) AS mean_response,
           median(mean_response_score) AS median_response,
           stddev_pop(mean_response_score) AS stddev_response
    FROM (SELECT *, row_number() OVER (ORDER BY total_turnover DESC, host_id) - 1 AS place,
                 count(*) OVER () AS hosts
          FROM {_SCORED_HOSTS})
    GROUP BY decile"""

HOST_TURNOVER_RANK_CORR = f"""
    SELECT count(*) AS host_count, {correlation("x_rank", "y_rank")} AS spearman,
           {correlation("x", "y")} AS pearson
    FROM (SELECT x, y, avg(x_place) OVER (PARTITION BY x) AS x_rank,
                 avg(y_place) OVER (PARTITION BY y) AS y_rank
          FROM (SELECT total_turnover AS x, mean_response_score AS y,
                       row_number() OVER (ORDER BY total_turnover) AS x_place,
                       row_number() OVER (ORDER BY mean_response_score) AS y_place
                FROM {_SCORED_HOSTS}))"""
