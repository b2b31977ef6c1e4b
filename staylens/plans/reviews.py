"""Review sentiment analysis: per review, per topic and over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode

from staylens.functions.text import split_sentences, tokenize
from staylens.operators.graded_sentiment import score_text_sentiment
from staylens.operators.joins import apply_bloom_filter
from staylens.operators.rows import repartition_if_small
from staylens.operators.sentiment import (
    Lexicon,
    score_distinct_reviews,
    score_formula,
    score_reviews,
    score_texts,
)
from staylens.operators.words import MAX_INLINE_WORDS, WordLookupTable
from staylens.plans.tables import Tables
from staylens.workspace import checkpoint_with_metrics

MIN_PHRASE_SHARE = 0.0015


def build_sentiment_topic_lookup(
    lexicon: DataFrame, topic_terms: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
) -> WordLookupTable:
    """Merge the lexicon and topic terms into one table so each token is looked up only once."""
    words = lexicon.join(topic_terms.withColumnRenamed("term", "word"), "word", "full")
    value_sql = "struct(coalesce(weight, 0) AS weight, topic)"
    return WordLookupTable(words, "word", value_sql, max_inline_words)


def aggregate_sentiment_by_topic(
    reviews: DataFrame, word_lookup: WordLookupTable
) -> DataFrame:
    """Count total, positive and negative sentence mentions per listing and topic.

    Each sentence is scored independently and counted once for every topic it matches.
    ``word_lookup`` comes from :func:`build_sentiment_topic_lookup`.
    """
    sentences = repartition_if_small(reviews.filter("listing_id IS NOT NULL")).select(
        "id",
        "listing_id",
        posexplode(split_sentences("comments")).alias("number", "sentence"),
    )
    topics_sql = "array_distinct(array_compact(hits.value.topic))"
    result_sql = f"named_struct('score', {score_formula('hit.value.weight')}, 'topics', {topics_sql})"
    return (
        word_lookup.evaluate(sentences, "said", tokenize("sentence"), result_sql)
        .selectExpr(
            "id", "listing_id", "number", "said.score", "explode(said.topics) AS topic"
        )
        .groupBy("id", "listing_id", "topic")
        .agg(expr("collect_set(struct(number, score)).score AS scores"))
        .groupBy("listing_id", "topic")
        .agg(
            expr("sum(size(scores)) AS mention_count"),
            expr("sum(size(filter(scores, score -> score > 0))) AS positive_count"),
            expr("sum(size(filter(scores, score -> score < 0))) AS negative_count"),
            expr("count(*) AS review_count"),
        )
    )


def compute_sentiment_trend(
    reviews: DataFrame, lexicon: Lexicon, months: int = 12
) -> DataFrame:
    """Compute positive rates per listing and month over the trailing and prior ``months``."""

    def rolling_rate_sql(start_offset: int, end_offset: int) -> str:
        window = (
            "OVER (PARTITION BY listing_id ORDER BY 12 * year(review_month) + month(review_month) "
            f"RANGE BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING)"
        )
        return f"sum(positive_count) {window} / sum(review_count) {window}"

    dated_reviews = reviews.filter("listing_id IS NOT NULL AND review_date IS NOT NULL")
    month_sql = "trunc(review_date, 'month') AS review_month"
    return (
        score_distinct_reviews(dated_reviews, lexicon, "listing_id", month_sql, "score")
        .groupBy("listing_id", "review_month")
        .agg(
            expr("count(*) AS review_count"),
            expr("count_if(score > 0) AS positive_count"),
        )
        .selectExpr(
            "*",
            f"{rolling_rate_sql(months - 1, 0)} AS trailing_rate",
            f"{rolling_rate_sql(2 * months - 1, months)} AS previous_rate",
        )
    )


def join_review_labels(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``id``, ``comments`` and ``hand_label`` for distinct labelled reviews with a comment.

    A fixed-size Bloom filter on the labelled ids drops most other reviews before the shuffle.
    """
    hand_labels = labels.selectExpr("review_id AS id", "sentiment AS hand_label")
    texts = reviews.filter("comments IS NOT NULL").select("id", "comments")
    return (
        apply_bloom_filter(texts, hand_labels, "id")
        .dropDuplicates(["id"])
        .join(hand_labels, "id")
    )


def build_label_confusion_matrix(
    reviews: DataFrame, labels: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Build the confusion matrix of hand labels vs. lexicon labels, with row and column shares."""
    return (
        score_texts(join_review_labels(reviews, labels), "comments", lexicon)
        .groupBy("hand_label", expr("sentiment AS lexicon_label"))
        .agg(expr("count(*) AS review_count"))
        .selectExpr(
            "*",
            *(
                f"review_count / sum(review_count) OVER (PARTITION BY {label_source}_label) "
                f"AS share_of_{label_source}"
                for label_source in ("hand", "lexicon")
            ),
        )
    )


def find_complaint_phrases(
    reviews: DataFrame, lexicon: Lexicon, min_share: float = MIN_PHRASE_SHARE
) -> DataFrame:
    """Find the most frequent trigrams containing a lexicon word in negative reviews.

    A trigram is reported if it accounts for at least ``min_share`` of all such trigrams. Counts are
    exact: negative reviews are deduplicated in one shuffle, then each task counts its own trigrams.
    """
    starts_sql = (
        "array_distinct(flatten(transform(hits.position, p -> array(p - 2, p - 1, p))))"
    )
    valid_starts_sql = (
        f"filter({starts_sql}, start -> start BETWEEN 0 AND size(tokens) - 3)"
    )
    trigram_sql = "concat_ws(' ', tokens[start], tokens[start + 1], tokens[start + 2])"
    phrases_sql = f"CASE WHEN {score_formula()} < 0 THEN transform({valid_starts_sql}, start -> {trigram_sql}) END"
    counts, metrics = checkpoint_with_metrics(
        lexicon.evaluate(
            repartition_if_small(reviews), "phrases", tokenize("comments"), phrases_sql
        )
        .filter("size(phrases) > 0")
        .select("id", "phrases")
        .dropDuplicates(["id"])
        .selectExpr("explode(phrases) AS phrase")
        .groupBy("phrase")
        .agg(expr("count(*) AS phrase_count")),
        total="coalesce(sum(phrase_count), 0)",
    )
    frequent_phrases = counts.filter(
        col("phrase_count") >= min_share * metrics["total"]
    )
    return frequent_phrases.selectExpr("*", f"{metrics['total']}L AS total_phrases")


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's polarity (-1 to 1) and label (positive, neutral or negative)."""
    tables = Tables(spark, data_dir)
    scored = score_reviews(tables.reviews, tables.lexicon)
    return scored.select("id", "listing_id", "polarity", "sentiment")


def sentiment_without_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review with the built-in lexicon and join its hand label, if any."""
    tables = Tables(spark, data_dir)
    scored = score_reviews(tables.reviews, Lexicon.default(spark))
    labels = tables.optional("review_labels").toDF("id", "hand_label")
    return scored.select("id", "listing_id", "polarity", "sentiment").join(
        labels, "id", "left"
    )


def review_polarity_graded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score review polarity, handling intensifiers, long-range negation, emphasis and emoticons."""
    tables = Tables(spark, data_dir)
    scored = score_text_sentiment(
        repartition_if_small(tables.reviews), "comments", tables.lexicon
    )
    return scored.select("id", "listing_id", "polarity", "sentiment", "opinion_count")


def topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report positive and negative mentions per listing and topic."""
    tables = Tables(spark, data_dir)
    word_lookup = build_sentiment_topic_lookup(
        tables.opinion_words, tables.raw("topic_terms")
    )
    return aggregate_sentiment_by_topic(tables.reviews, word_lookup)


def listing_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listing's positive rate over the trailing 12 months and the prior 12."""
    tables = Tables(spark, data_dir)
    return compute_sentiment_trend(tables.reviews, tables.lexicon)


def sentiment_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lexicon labels with hand labels to validate them before use in the rankings."""
    tables = Tables(spark, data_dir)
    return build_label_confusion_matrix(
        tables.reviews, tables.raw("review_labels"), tables.lexicon
    )


def approx_complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent trigrams in negative reviews."""
    tables = Tables(spark, data_dir)
    return find_complaint_phrases(tables.reviews, tables.lexicon)
