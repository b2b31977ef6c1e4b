"""Recommend listings that a returning guest has not yet reviewed.

A guest belongs to several cohorts: one per listing they stayed at, one per market (city and room
type) they use, and a global cohort. Each cohort ranks listings by its members' sentiment-weighted
votes. A listing's cohort only votes for the stays immediately before and after it, so the number
of votes is linear in the number of stays rather than quadratic.

Within a cohort, a candidate scores its vote share times the guest's affinity to that cohort. A
listing's final score is the maximum over the guest's cohorts. For a guest who has seen s listings,
reading the top k + s of each cohort therefore gives the exact top k. Those k + s entries contain
at least k unseen listings, so the score at that depth in any one cohort is a valid cutoff for all
of the guest's cohorts: candidates below it are pruned before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staylens.operators.joins import HotKeys
from staylens.operators.ordering import (
    lag_value,
    apply_window_scans,
    sum_over_group,
    sum_preceding,
    top_k_per_group,
)
from staylens.operators.sentiment import Lexicon, score_distinct_reviews
from staylens.plans.tables import Tables
from staylens.workspace import checkpoint, checkpoint_with_metrics, store_with_metrics

RECOMMENDATIONS_PER_GUEST = 10

# Recommendation reasons, indexed by cohort type.
REASONS = ("guests of the same listing", "guests of the same market", "all guests")
_LISTING, _MARKET, _EVERYONE = range(len(REASONS))

# Pseudo-count added to each cohort's vote total, so tiny cohorts do not outweigh large ones.
PRIOR_VOTES = 30
GLOBAL_COHORT_WEIGHT = 0.05

_COHORT_KEYS = ("kind", "circle")
_PAGE_SIZE = 16
_DENSE_SAMPLE_POINTS = 8
_STAYS_PER_SALT_BUCKET = 64


def aggregate_guest_stays(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute ``reviews``, ``first_date`` and a 0-2 ``liking`` score per guest and listing."""
    valid_reviews = reviews.filter("listing_id IS NOT NULL AND reviewer_id IS NOT NULL")
    columns = ["reviewer_id", "listing_id", "review_date", "polarity"]
    return (
        score_distinct_reviews(valid_reviews, lexicon, *columns)
        .groupBy("reviewer_id", "listing_id")
        .agg(
            expr("count(*) AS reviews"),
            expr("min(review_date) AS first_date"),
            expr("1 + coalesce(avg(polarity), 0) AS liking"),
        )
    )


def recommend(
    stays: DataFrame, raw_listings: DataFrame, k: int = RECOMMENDATIONS_PER_GUEST
) -> DataFrame:
    """Return the top ``k`` unseen listings for each guest with at least two reviews.

    The result has one row per ``reviewer_id`` and ``position``, with the ``listing_id``, its
    ``score`` and the source cohort type as ``reason``. Only listings that are still listed and
    have a non-negative average sentiment are eligible.
    """
    markets = raw_listings.selectExpr(
        "id AS listing_id", "xxhash64(lower(city), '/', room_type) AS market"
    ).distinct()
    stays, metrics = checkpoint_with_metrics(stays, rows="count(*)")
    eligibility = stays.groupBy("listing_id").agg(
        expr("round(avg(liking), 9) >= 1 AS on_offer")
    )
    hot_listings = HotKeys.find(stays, ["listing_id"], metrics["rows"])
    enriched_stays = hot_listings.join(
        stays, markets.join(eligibility, "listing_id"), "left"
    )
    stay_history = checkpoint(
        apply_window_scans(
            enriched_stays,
            ["reviewer_id"],
            ["first_date", "listing_id"],
            before=lag_value("struct(listing_id, on_offer, liking)"),
            seen=sum_over_group("1"),
            guest_reviews=sum_over_group("reviews"),
        )
    )
    returning_guest_stays = stay_history.filter("guest_reviews > 1")
    return _select_top_unseen(
        _generate_candidates(
            _build_cohort_memberships(returning_guest_stays),
            _build_cohort_rankings(stay_history),
            k,
        ),
        returning_guest_stays,
        k,
    )


def _select_top_unseen(
    candidates: DataFrame, stay_history: DataFrame, k: int
) -> DataFrame:
    """Select each guest's top ``k`` candidates, excluding listings they have stayed at.

    Candidates are partitioned by guest and salt (``lane``), and each bucket emits only its top
    ``k``. Guests with many stays get more salt buckets, split by listing, to avoid task skew.
    """
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    visited = stay_history.select("reviewer_id", "seen", "listing_id")
    salt = f"pmod(xxhash64(listing_id), 1 + seen DIV {_STAYS_PER_SALT_BUCKET}) AS lane"
    reasons = ", ".join(f"'{reason}'" for reason in REASONS)
    scores_by_kind = ", ".join(
        f"max(score) FILTER (WHERE kind = {kind})" for kind in range(len(REASONS))
    )
    unseen = (
        candidates.unionByName(visited, allowMissingColumns=True)
        .selectExpr("* EXCEPT (seen)", salt)
        .repartition(num_partitions, "reviewer_id", "lane")
        .groupBy("reviewer_id", "lane", "listing_id")
        .agg(
            expr(f"array({scores_by_kind}) AS scores"),
            expr("count_if(kind IS NULL) AS stays"),
        )
        .filter("stays = 0")
        .selectExpr("*", "array_max(scores) AS score")
        .selectExpr("* EXCEPT (scores)", "int(array_position(scores, score)) AS reason")
    )
    return top_k_per_group(
        unseen, ["reviewer_id"], ["score DESC", "listing_id"], k
    ).selectExpr(
        "reviewer_id",
        "position",
        "listing_id",
        "double(score) AS score",
        f"element_at(array({reasons}), reason) AS reason",
    )


def _build_cohort_rankings(stay_history: DataFrame) -> DataFrame:
    """Rank each cohort's listings by votes and paginate, with the total ``length`` on each page."""
    votes = (
        stay_history.selectExpr(f"""stack(4,
                {_LISTING}, before.listing_id, listing_id, on_offer, before.liking * liking,
                {_LISTING}, listing_id, before.listing_id, before.on_offer, before.liking * liking,
                {_MARKET}, market, listing_id, on_offer, liking,
                {_EVERYONE}, 0L, listing_id, on_offer, liking
            ) AS (kind, circle, listing_id, on_offer, vote)""")
        .filter("on_offer AND vote > 0")
        .groupBy(*_COHORT_KEYS, "listing_id")
        .agg(expr("round(sum(vote), 9) AS votes"))
        .selectExpr("*", "-votes AS most_first")
    )
    ranked = apply_window_scans(
        votes,
        _COHORT_KEYS,
        ["most_first", "listing_id"],
        place=sum_preceding("1"),
        length=sum_over_group("1"),
        all_votes=sum_over_group("votes"),
    )
    entry = f"struct(place, listing_id, votes / (all_votes + {PRIOR_VOTES}) AS share)"
    return checkpoint(
        ranked.groupBy(
            *_COHORT_KEYS, "length", expr(f"place DIV {_PAGE_SIZE} AS page")
        ).agg(expr(f"collect_list({entry}) AS entries"))
    )


def _build_cohort_memberships(stay_history: DataFrame) -> DataFrame:
    """Return one row per guest and cohort, with the guest's affinity to it as ``tie``."""
    return (
        stay_history.selectExpr(
            "reviewer_id",
            "seen",
            f"""stack(3,
                {_LISTING}, listing_id, liking,
                {_MARKET}, market, liking / seen,
                {_EVERYONE}, 0L, {GLOBAL_COHORT_WEIGHT}D / seen
            ) AS (kind, circle, tie)""",
        )
        .filter("circle IS NOT NULL AND tie > 0")
        .groupBy("reviewer_id", "seen", *_COHORT_KEYS)
        .agg(expr("round(sum(tie), 12) AS tie"))
    )


def _score(vote_share: str) -> str:
    # Cast to single precision so that floating-point summation order does not affect tie-breaking.
    return f"float(tie * {vote_share})"


def _summarise_rankings(rankings: DataFrame, k: int) -> DataFrame:
    """Summarise each cohort's ranking as ``length``, ``top_share`` and sampled shares (``marks``).

    Each sample guarantees ``k`` unseen listings with at least its vote share to a member who has
    seen at most ``spare`` listings. After the first few samples the spacing doubles each time,
    which keeps the summary of a long ranking small.
    """
    sample_point = "struct(spare, share)"
    return (
        rankings.selectExpr(*_COHORT_KEYS, "length", "inline(entries)")
        .selectExpr("*", f"place + 1 - {k} AS spare")
        .filter(
            f"place = 0 OR spare BETWEEN 1 AND {_DENSE_SAMPLE_POINTS} OR bit_count(spare) = 1"
        )
        .groupBy(*_COHORT_KEYS, "length")
        .agg(
            expr("max(share) AS top_share"),
            expr(
                f"sort_array(collect_list({sample_point}) FILTER (WHERE spare > 0)) AS marks"
            ),
        )
    )


def _prune_memberships(
    memberships: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Keep memberships whose best score reaches the guest's ``cutoff``; add their scan ``depth``."""
    memberships, metrics = store_with_metrics(
        memberships, "memberships", rows="count(*)"
    )
    share_lower_bound = "get(filter(marks, mark -> mark.spare >= seen), 0).share"
    score_bounds = (
        HotKeys.find(memberships, _COHORT_KEYS, metrics["rows"])
        .join(memberships, _summarise_rankings(rankings, k))
        .selectExpr(
            *memberships.columns,
            f"least(length, seen + {k}) AS depth",
            f"{_score('top_share')} AS best",
            f"{_score(f'coalesce({share_lower_bound}, 0)')} AS assured",
        )
    )
    score_bounds, metrics = store_with_metrics(score_bounds, "bounds", rows="count(*)")
    return (
        HotKeys.find(score_bounds, ["reviewer_id"], metrics["rows"])
        .with_totals(score_bounds, cutoff="max(assured)")
        .filter("best >= cutoff")
        .drop("best", "assured")
    )


def _generate_candidates(
    memberships: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Generate scored candidates for each membership, limited by scan depth and score cutoff."""
    pages = f"explode(sequence(0, (depth - 1) DIV {_PAGE_SIZE})) AS page"
    required_pages = _prune_memberships(memberships, rankings, k).selectExpr("*", pages)
    required_pages, metrics = store_with_metrics(
        required_pages, "wanted-pages", rows="count(*)"
    )
    return (
        HotKeys.find(required_pages, [*_COHORT_KEYS, "page"], metrics["rows"])
        .join(required_pages, rankings)
        .selectExpr(
            "reviewer_id", "seen", "kind", "tie", "depth", "cutoff", "inline(entries)"
        )
        .selectExpr("*", f"{_score('share')} AS score")
        .filter("place < depth AND score >= cutoff")
        .select("reviewer_id", "seen", "listing_id", "kind", "score")
    )


def guest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen listings per returning guest from their and similar guests' reviews."""
    tables = Tables(spark, data_dir)
    return recommend(
        aggregate_guest_stays(tables.reviews, tables.lexicon), tables.raw_listings
    )
