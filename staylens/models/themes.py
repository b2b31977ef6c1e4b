"""Unsupervised discovery of recurring themes in review text, with sentiment per theme.

A theme is a cluster of words that appear in similar contexts: "mattress" and "duvet" rarely
co-occur, but both co-occur with "soft" or "lumpy". Each word is represented by a vector of positive
pointwise mutual information (PPMI) with its context words in the same sentence, and k-means
clusters these vectors by cosine distance (Turney and Pantel, "From Frequency to Meaning", JAIR 37,
2010). Counts cover the full corpus, without sampling.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    from_json,
    lit,
    lower,
    regexp_extract_all,
)
from pyspark.sql.types import StructType

from staylens.functions.sql_text import sql_string_list
from staylens.functions.text import NEGATORS
from staylens.operators.graded_sentiment import DEGREE_MODIFIERS
from staylens.operators.ordering import top_k_per_group
from staylens.operators.rows import (
    with_column_evaluated_once,
    repartition_deterministically,
    create_empty_df,
)
from staylens.operators.sentiment import Lexicon, score_texts
from staylens.operators.statistics import with_global_aggregates
from staylens.operators.words import WordLookupTable
from staylens.plans.tables import Tables
from staylens.workspace import checkpoint, store_with_metrics, stored

NUM_THEMES = 16
TERMS_PER_THEME = 8
NUM_KMEANS_RUNS = 3
NO_THEME = "(no theme)"

# Context words are content words within this distance in a sentence. They are hashed into a fixed
# number of buckets so that the feature dimension does not grow with the vocabulary.
CONTEXT_WINDOW = 3
CONTEXT_HASH_BUCKETS = 1 << 14

# A co-occurrence count is significant if it is this many standard deviations above chance.
MIN_SURPRISE = 2

# A word capitalised in more than this fraction of its occurrences is treated as a proper noun.
PROPER_NOUN_THRESHOLD = 0.8

# Time and frequency words, which carry no topic information.
CALENDAR_WORDS = """
    monday tuesday wednesday thursday friday saturday sunday january february march april may june
    july august september october november december spring summer autumn winter minute minutes hour
    hours day days night nights week weeks weekend month months year years morning afternoon evening
    yesterday today tomorrow time times every first last next one two three four five six seven
""".split()

_SENTENCE_PATTERN = r"[^.!?\n。！？]+"

# Matches one Han character, or three or more letters outside the Chinese and Japanese ranges,
# excluding negative contractions such as "wasn't".
_TERM_PATTERN = r"[\p{L}&&[^\x{3040}-\x{9fff}]]{3,}+(?!['’]t)|\p{IsHan}"


def discover_themes(
    reviews: DataFrame, lexicon: Lexicon, themes: int = NUM_THEMES, seed: int = 0
) -> DataFrame:
    """Return one row per theme with its top terms, review count and sentiment metrics.

    Proper nouns, calendar words and opinion words are excluded from themes; opinion words would
    leak the sentiment that the themes are compared on. Each distinct review with a comment is
    assigned to the one theme with the most term matches, or to theme 0 if no term matches.
    ``polarity_lift`` is a theme's mean polarity minus the mean over all these reviews.
    """
    texts = stored(reviews.select("id", "comments").dropna().distinct(), "texts")
    terms = _cluster_terms(_build_term_features(texts, lexicon), themes, seed)
    other_hit_counts_sql = f"transform(sequence(1, {themes}), theme -> size(array_remove(hits.value, theme)))"
    dominant_theme_sql = f"transform(array({other_hit_counts_sql}), others -> array_position(others, array_min(others)))[0]"
    labelled_reviews = WordLookupTable(terms, "term", "theme").evaluate(
        score_texts(texts, "comments", lexicon),
        "theme",
        _extract_terms(lower("comments")),
        f"if(size(hits) = 0, 0, int({dominant_theme_sql}))",
    )
    theme_stats = labelled_reviews.groupBy("theme").agg(
        expr("count(*) AS review_count"),
        expr("avg(polarity) AS mean_polarity"),
        expr("avg(int(polarity > 0)) AS positive_rate"),
        expr("avg(int(polarity < 0)) AS negative_rate"),
    )
    named_themes = stored(
        theme_stats.join(_name_themes(terms), "theme", "left"), "themes"
    )
    totals = {
        "reviews": "sum(review_count)",
        "polarity": "sum(review_count * mean_polarity)",
    }
    return with_global_aggregates(named_themes, **totals).selectExpr(
        "theme",
        f"coalesce(top_terms, '{NO_THEME}') AS top_terms",
        "review_count",
        "review_count / overall.reviews AS review_share",
        "mean_polarity",
        "positive_rate",
        "negative_rate",
        "mean_polarity - overall.polarity / overall.reviews AS polarity_lift",
    )


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TERM_PATTERN), 0)


def _count_cooccurrences(texts: DataFrame) -> DataFrame:
    """Count total (``n``) and ``capitalised`` co-occurrences per ``term`` and context ``bucket``."""
    degree_words = [word for words in DEGREE_MODIFIERS.values() for word in words]
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    excluded_words = sql_string_list(
        [*stop_words, *degree_words, *NEGATORS, *CALENDAR_WORDS]
    )
    offsets = [
        offset for offset in range(-CONTEXT_WINDOW, CONTEXT_WINDOW + 1) if offset
    ]
    sentences = texts.select(
        explode(regexp_extract_all("comments", lit(_SENTENCE_PATTERN), 0))
    )
    sentences = sentences.select(_extract_terms(col("col")).alias("all"))
    return (
        with_column_evaluated_once(
            sentences,
            "words",
            expr(f"filter(all, w -> lower(w) NOT IN {excluded_words})"),
        )
        .selectExpr("words", "posexplode(words) AS (place, word)")
        .withColumn("step", explode(lit(offsets)))
        .filter("place + step BETWEEN 0 AND size(words) - 1")
        .groupBy(
            expr("lower(word) AS term"),
            expr(
                f"pmod(hash(lower(words[place + step])), {CONTEXT_HASH_BUCKETS}) AS bucket"
            ),
        )
        .agg(
            expr("count(*) AS n"), expr("count_if(word <> lower(word)) AS capitalised")
        )
    )


def _build_term_features(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each candidate ``term`` with its PPMI ``features`` and association ``strength``."""
    cooccurrences, metrics = store_with_metrics(
        _count_cooccurrences(texts), "pairs", n="coalesce(sum(n), 1)"
    )
    bucket_shares = cooccurrences.groupBy("bucket").agg(
        expr(f"sum(n) / {metrics['n']} AS share")
    )
    term_associations = (
        cooccurrences.join(broadcast(bucket_shares), "bucket")
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY term) AS all_n",
            "sum(capitalised) OVER (PARTITION BY term) AS all_capitalised",
        )
        .selectExpr(
            "*", "all_n * share AS by_chance", "ln((n + 1) / (by_chance + 1)) AS tie"
        )
        .filter(f"all_capitalised <= {PROPER_NOUN_THRESHOLD} * all_n")
        .filter(f"n - by_chance > {MIN_SURPRISE} * sqrt(by_chance + 1)")
        .groupBy("term")
        .agg(
            expr("sort_array(collect_list(struct(bucket, tie))) AS ties"),
            expr("round(sum(sqrt(n) * tie), 6) AS strength"),
        )
    )
    # A JSON round trip is the only way to build a sparse vector without leaving the JVM.
    sparse_vector_sql = f"struct(0 AS type, {CONTEXT_HASH_BUCKETS} AS size, ties.bucket indices, ties.tie values)"
    vector_json = expr(f"to_json(struct({sparse_vector_sql} AS v))")
    parsed = from_json(vector_json, StructType().add("v", VectorUDT()))
    return (
        lexicon.evaluate(
            term_associations, "is_opinion", array("term"), "size(hits) > 0"
        )
        .filter("NOT is_opinion AND strength > 0")
        .select("term", "strength", parsed["v"].alias("features"))
    )


def _cluster_terms(terms: DataFrame, themes: int, seed: int) -> DataFrame:
    """Return ``term``, ``strength`` and a 1-based ``theme`` from the lowest-cost k-means run."""
    terms, metrics = store_with_metrics(terms, "terms", rows="count(*)")
    if not metrics["rows"]:
        return create_empty_df(
            terms.sparkSession, "term string, strength double, theme int"
        )
    training_df = checkpoint(
        repartition_deterministically(terms, ["term"], metrics["rows"])
    )
    kmeans = KMeans(
        k=themes, distanceMeasure="cosine", weightCol="strength", initSteps=3
    )
    models = (
        kmeans.setSeed(seed + run).fit(training_df) for run in range(NUM_KMEANS_RUNS)
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    clustered = best_model.transform(terms).selectExpr(
        "term", "strength", "prediction + 1 AS theme"
    )
    return stored(clustered, "theme-terms")


def _name_themes(terms: DataFrame) -> DataFrame:
    top_terms = top_k_per_group(
        terms, ["theme"], ["strength DESC", "term"], TERMS_PER_THEME
    )
    label_sql = "array_join(sort_array(collect_list(struct(position, term))).term, ', ') AS top_terms"
    return top_terms.groupBy("theme").agg(expr(label_sql))


def review_themes(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the recurring review themes and the guest sentiment for each."""
    tables = Tables(spark, data_dir)
    return discover_themes(tables.reviews, tables.lexicon, seed=seed)
