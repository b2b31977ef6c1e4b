"""Plain SQL definitions of the reports on host response and reviews."""

from staylens.plans.tables_sql import correlation, with_ctes, grid_bin


def build_response_review_query(review_metric: str) -> str:
    """Build SQL that joins response scores to the ``commented`` or ``positive`` review rate."""
    return with_ctes(f"""
        SELECT id, response_score, Review_rate
        FROM typed_listings JOIN {review_metric}_rates ON listing_id = id""")


def build_response_correlation_query(review_metric: str) -> str:
    return f"""
        SELECT count(response_score) AS pair_count,
               {correlation("response_score", "Review_rate")} AS correlation
        FROM ({build_response_review_query(review_metric)})"""


def build_response_density_query(review_metric: str) -> str:
    return f"""
        SELECT '{review_metric}' AS review_metric, x_bin, y_bin, count(*) AS point_count
        FROM (SELECT {grid_bin("response_score")} AS x_bin, {grid_bin("Review_rate")} AS y_bin
              FROM ({build_response_review_query(review_metric)}) WHERE response_score IS NOT NULL)
        GROUP BY x_bin, y_bin"""


RESPONSE_REVIEW_POSITIVE = build_response_review_query("positive")

RESPONSE_REVIEW_CORR = build_response_correlation_query("commented")

RESPONSE_REVIEW_CORR_POSITIVE = build_response_correlation_query("positive")

RESPONSE_REVIEW_DENSITY = f"{build_response_density_query('commented')} UNION ALL {build_response_density_query('positive')}"
