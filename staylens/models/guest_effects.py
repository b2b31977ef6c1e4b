"""Listing sentiment adjusted for reviewer bias and small sample sizes.

Polarity is modelled as the overall mean plus a listing effect plus a guest effect, with a ridge
penalty on all effects. Given the listing effects, each guest effect has a closed form, which
reduces the problem to one linear system in the listing effects. It is solved by preconditioned
conjugate gradients. All vectors stay distributed, and each iteration is one Spark job that returns
a few scalar aggregates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staylens.functions.sql_text import double
from staylens.operators.joins import HotKeys
from staylens.operators.sentiment import score_distinct_reviews
from staylens.plans.tables import Tables
from staylens.workspace import IterationState, checkpoint, checkpoint_with_metrics

RIDGE_PENALTY = 5.0
TOLERANCE = 2e-7
MAX_ITERATIONS = 1000


def adjust_for_guest_bias(
    ratings: DataFrame, penalty: float = RIDGE_PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each listing's raw and adjusted mean polarity, the latter accurate to ``tolerance``.

    ``ratings`` has one row per review, with ``listing_id``, ``reviewer_id`` and ``polarity``.
    """
    pair_stats, metrics = checkpoint_with_metrics(
        ratings.groupBy("listing_id", "reviewer_id").agg(
            expr("count(*) AS n"), expr("sum(polarity) AS total")
        ),
        rows="count(*)",
        mean="coalesce(sum(total) / sum(n), 0D)",
    )
    mean = double(metrics["mean"])
    hot_listings = HotKeys.find(pair_stats, ["listing_id"], metrics["rows"])
    hot_guests = HotKeys.find(pair_stats, ["reviewer_id"], metrics["rows"])
    pair_stats = checkpoint(
        hot_guests.with_totals(
            pair_stats, guest_n="sum(n)", guest_total="sum(total)"
        ).selectExpr("*", f"n / (guest_n + {penalty}D) AS pull")
    )
    # Guests who reviewed only one listing add no off-diagonal terms, so iterations can skip them.
    edges = pair_stats.filter("n < guest_n").select(
        "listing_id", "reviewer_id", "n", "pull"
    )
    system = pair_stats.groupBy("listing_id").agg(
        expr("sum(n) AS review_count"),
        expr("sum(total) / sum(n) AS mean_polarity"),
        expr(f"{penalty}D + sum(n - if(n < guest_n, 0, pull * n)) AS own"),
        expr(f"{penalty}D + sum(n - pull * n) AS diagonal"),
        expr(f"{penalty}D + sum(n - pull * guest_n) AS row_sum"),
        expr(
            f"sum(total - {mean} * n - pull * (guest_total - {mean} * guest_n)) AS residual"
        ),
    )
    solution = _solve_listing_effects(
        system, edges, hot_listings, hot_guests, tolerance
    )
    return solution.selectExpr(
        "listing_id",
        "review_count",
        "mean_polarity",
        f"{mean} + effect AS adjusted_polarity",
    )


def _solve_listing_effects(
    system: DataFrame,
    edges: DataFrame,
    hot_listings: HotKeys,
    hot_guests: HotKeys,
    tolerance: float,
) -> DataFrame:
    state_store = IterationState(system.sparkSession, "guest-effects")
    # Off-diagonal entries are non-positive, so this ratio bounds the error of every effect.
    error_bound = "coalesce(max(abs(residual) / row_sum), 0D)"
    initial_state = system.selectExpr(
        "*", "0D AS effect", "residual / diagonal AS direction"
    )
    state, _ = state_store.save(initial_state, error=error_bound)
    for _ in range(MAX_ITERATIONS):
        state, metrics = state_store.save(
            _with_matrix_vector_product(state, edges, hot_listings, hot_guests),
            error=error_bound,
            curvature="sum(direction * product)",
            rr="sum(residual * residual / diagonal)",
            rp="sum(residual * product / diagonal)",
            pp="sum(product * product / diagonal)",
        )
        if metrics["error"] <= tolerance:
            return state
        step_size = metrics["rr"] / metrics["curvature"]
        # Derive the next residual norm from this iteration's aggregates to avoid a second pass.
        beta = max(
            0.0,
            1
            - (2 * step_size * metrics["rp"] - step_size**2 * metrics["pp"])
            / metrics["rr"],
        )
        residual = f"(residual - {double(step_size)} * product)"
        state = state.selectExpr(
            "* EXCEPT (effect, residual, direction, product)",
            f"effect + {double(step_size)} * direction AS effect",
            f"{residual} AS residual",
            f"{residual} / diagonal + {double(beta)} * direction AS direction",
        )
    raise RuntimeError(f"listing effects did not settle within {MAX_ITERATIONS} steps")


def _with_matrix_vector_product(
    state: DataFrame, edges: DataFrame, hot_listings: HotKeys, hot_guests: HotKeys
) -> DataFrame:
    """Add ``product``, the system matrix times ``direction``, without materialising the matrix."""
    edges_with_direction = hot_listings.join(
        edges, state.select("listing_id", "direction")
    )
    coupling_terms = (
        hot_guests.with_totals(edges_with_direction, felt="sum(n * direction)")
        .groupBy("listing_id")
        .agg(expr("sum(pull * felt) AS echo"))
    )
    return state.join(coupling_terms, "listing_id", "left").selectExpr(
        "* EXCEPT (echo)", "own * direction - coalesce(echo, 0) AS product"
    )


def guest_adjusted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's review sentiment, adjusted for reviewer bias and low review counts."""
    tables = Tables(spark, data_dir)
    valid_reviews = tables.reviews.filter(
        "listing_id IS NOT NULL AND reviewer_id IS NOT NULL AND comments IS NOT NULL"
    )
    return adjust_for_guest_bias(
        score_distinct_reviews(
            valid_reviews, tables.lexicon, "listing_id", "reviewer_id", "polarity"
        )
    )
