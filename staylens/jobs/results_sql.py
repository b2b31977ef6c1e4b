"""Plain SQL definitions of the four persisted result tables."""

from staylens.plans.rankings_sql import (
    BUDGET_PRICE_TERM,
    LUXURY_PRICE_TERM,
    build_ranking_query,
)
from staylens.plans.responsiveness_sql import build_response_review_query
from staylens.plans.turnover_sql import TURNOVER_ORDER, TURNOVER_ROWS

BUDGET_RANKING = build_ranking_query(BUDGET_PRICE_TERM)

LUXURY_RANKING = build_ranking_query(LUXURY_PRICE_TERM)

RESPONSE_REVIEW = build_response_review_query("commented")

TURNOVER_RANKING = f"{TURNOVER_ROWS} ORDER BY {TURNOVER_ORDER}"
