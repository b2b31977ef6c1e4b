"""Lexicon-based sentiment scoring using only built-in Spark expressions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from staylens.functions.opinion_words import OPINION_WORDS
from staylens.functions.text import is_negator, tokenize
from staylens.operators.rows import repartition_if_small
from staylens.operators.words import MAX_INLINE_WORDS, WordLookupTable

SENTIMENTS = ("positive", "neutral", "negative")


class Lexicon(WordLookupTable):
    """Sentiment lexicon mapping a lowercase ``word`` to an integer ``weight`` in [-100, 100]."""

    def __init__(self, table: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        super().__init__(table, "word", "weight", max_inline_words)

    @classmethod
    def default(cls, spark: SparkSession) -> "Lexicon":
        """Return the built-in general-purpose English lexicon."""
        return cls(load_default_lexicon_table(spark))


def load_default_lexicon_table(spark: SparkSession) -> DataFrame:
    """Load the ``word`` and ``weight`` table used by :meth:`Lexicon.default`."""
    rows = [
        (word, weight)
        for weight, words in OPINION_WORDS.items()
        for word in words.split()
    ]
    return spark.sql(f"FROM VALUES {', '.join(map(str, rows))} AS words(word, weight)")


def negation_sign_sql(position: str) -> str:
    """Return SQL that yields -1 if ``tokens[position]`` directly follows a negator, else 1."""
    return f"if({is_negator(f'get(tokens, {position} - 1)')}, -1, 1)"


def score_formula(weight: str = "hit.value") -> str:
    """Return a :meth:`WordLookupTable.evaluate` formula summing matched words' signed weights."""
    return f"aggregate(hits, 0L, (total, hit) -> total + {negation_sign_sql('hit.position')} * {weight})"


def sentiment_label(score_col: str) -> Column:
    """Label a score ``positive``, ``neutral`` or ``negative`` by its sign, preserving nulls."""
    return expr(
        f"CASE WHEN {score_col} > 0 THEN 'positive' WHEN {score_col} = 0 THEN 'neutral' "
        f"WHEN {score_col} < 0 THEN 'negative' END"
    )


def score_texts(df: DataFrame, text_col: str, lexicon: Lexicon) -> DataFrame:
    """Add ``score``, ``polarity`` and ``sentiment`` columns, all null where the text is null.

    The score is the sum of the weights of matched lexicon words, with a weight negated if its
    word directly follows a negator. Weights are integers, so the comparison with zero is exact.
    Polarity is the mean weight scaled to [-1, 1], or 0 if no words match.
    """
    totals_sql = f"named_struct('score', {score_formula()}, 'hits', array_size(hits))"
    return (
        lexicon.evaluate(df, "_totals", tokenize(text_col), totals_sql)
        .selectExpr(
            "* EXCEPT (_totals)",
            "_totals.score",
            "_totals.score / (100L * greatest(_totals.hits, 1)) AS polarity",
        )
        .withColumn("sentiment", sentiment_label("score"))
    )


def score_reviews(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Apply :func:`score_texts` to the ``comments`` column."""
    return score_texts(repartition_if_small(reviews), "comments", lexicon)


def score_distinct_reviews(
    reviews: DataFrame, lexicon: Lexicon, *columns: str
) -> DataFrame:
    """Score reviews and return ``id`` plus the given columns, deduplicated by ``id``.

    Scoring runs before deduplication to avoid shuffling the review text.
    """
    return (
        score_reviews(reviews, lexicon)
        .selectExpr("id", *columns)
        .dropDuplicates(["id"])
    )
