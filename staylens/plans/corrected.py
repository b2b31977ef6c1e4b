"""Top listings per street, corrected for known data quality issues in the existing rankings.

The existing rankings treat spelling variants as separate streets, misparse prices without two
decimals, count duplicate calendar rows and reviews, ignore review sentiment, and let one relisted
home hold several ranks. This report fixes those issues and uses the same scoring formulas.
"""

from pyspark.sql import DataFrame, SparkSession

from staylens.functions.parsing import price_amount
from staylens.functions.text import street_key
from staylens.operators.cleaning import IS_COMPLETE_LISTING
from staylens.operators.nights import count_nights, pack_states
from staylens.operators.ordering import top_k_per_group
from staylens.operators.rows import first_per_group
from staylens.operators.sentiment import Lexicon
from staylens.operators.statistics import min_max_scale
from staylens.plans.quality import cluster_listings_by_home
from staylens.plans.rankings import BEST_FIRST, score_audiences
from staylens.plans.satisfaction import count_distinct_reviews
from staylens.plans.signals import join_signal
from staylens.plans.tables import Tables


def compute_corrected_top_listings(
    raw_listings: DataFrame,
    calendar: DataFrame,
    reviews: DataFrame,
    lexicon: Lexicon,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` homes per audience and normalized street.

    Each home is represented by its highest-scoring listing. Listings must have a street and a
    positive price. The booking score is the listing's occupancy rate, and the review rate is the
    fraction of its distinct reviews that are positive.
    """
    valid_listings = (
        raw_listings.filter(IS_COMPLETE_LISTING)
        .withColumns(
            {"street_key": street_key("street"), "amount": price_amount("price")}
        )
        .select("id", "street_key", "amount")
        .dropDuplicates(["id"])
        .filter("street_key <> '' AND amount > 0")
    )
    scaled = min_max_scale(valid_listings, lux_price="amount").join(
        cluster_listings_by_home(raw_listings), "id"
    )
    with_night_counts = join_signal(scaled, count_nights(pack_states(calendar)))
    candidates = join_signal(
        with_night_counts, count_distinct_reviews(reviews, lexicon)
    ).selectExpr(
        "*",
        "1 - lux_price AS bud_price",
        "booked_nights / night_count AS booked_score",
        "positive_count / review_count AS Review_rate",
    )
    group_cols = ["audience", "street_key"]
    detail_cols = ["id", "home_id", "amount", "Overal_score"]
    scored = score_audiences(candidates).select(*group_cols, *detail_cols, "standing")
    best_per_home = first_per_group(scored, [*group_cols, "home_id"], BEST_FIRST)
    return top_k_per_group(best_per_home, group_cols, BEST_FIRST, k).select(
        *group_cols, "position", *detail_cols
    )


def corrected_street_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each normalized street's top three homes, fixing prices, duplicates and relistings."""
    tables = Tables(spark, data_dir)
    return compute_corrected_top_listings(
        tables.raw_listings, tables.calendar, tables.reviews, tables.lexicon
    )
