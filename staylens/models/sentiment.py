"""Train a sentiment classifier and a rental-specific lexicon on hand-labelled reviews."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from staylens.functions.sql_text import double, sql_string_list
from staylens.functions.text import NEGATORS, tokenize
from staylens.models.hashing import build_hashing_pipeline
from staylens.models.holdout import IS_HELD_OUT, train_test_split_sql
from staylens.operators.rows import with_column_evaluated_once, repartition_if_small
from staylens.operators.sentiment import SENTIMENTS, negation_sign_sql
from staylens.plans.reviews import join_review_labels
from staylens.plans.tables import Tables
from staylens.sources.stores import ParquetStore, TableStore
from staylens.workspace import checkpoint, new_unique_path, checkpoint_with_metrics

MIN_REVIEWS_PER_WORD = 5

# Classifier ridge penalty, expressed as a pseudo-count of reviews in which no term has an effect.
RIDGE_PRIOR_REVIEWS = 2

# Pseudo-count of neutral reviews per word, which shrinks lexicon weights towards zero.
WEIGHT_SHRINKAGE = 10

_LABELS_SQL = f"array{sql_string_list(SENTIMENTS)}"

# Matches words, single Chinese and Japanese characters, emoji and emoticons.
_TERM_PATTERN = (
    r"[\p{L}&&[^\x{3040}-\x{9fff}]]++(?:\x27\p{L}++)?|[\p{L}\p{So}]|[:;]-?[()]"
)

# Group 1 captures up to three words after a negator, which become separate negated terms.
_NEGATION_PATTERN = (
    rf"(?=n)(?:\b(?:{'|'.join(NEGATORS)})|n\x27t)((?:\h++\p{{L}}++){{1,3}})"
)

# Add an empty-string term to every text, so even empty text has a non-zero feature vector.
_TERMS_SQL = f"""
    SELECT * EXCEPT (plain, negated), concat(
        array(''),
        regexp_extract_all(
            if(negated = '', plain, regexp_replace(plain, r'{_NEGATION_PATTERN}', ' not ')), r'{_TERM_PATTERN}', 0),
        transform(regexp_extract_all(negated, r'{_TERM_PATTERN}', 0), term -> 'not ' || term)) AS terms
    FROM (SELECT *, array_join(regexp_extract_all(plain, r'{_NEGATION_PATTERN}', 1), ' ') AS negated
          FROM (SELECT *, lower(replace(comments, '’', char(39))) AS plain FROM __THIS__))
"""


def fit_classifier(train_df: DataFrame) -> PipelineModel:
    """Fit preprocessing and a logistic regression to predict ``hand_label`` from ``comments``.

    Likelihood-based fitting keeps the probabilities roughly calibrated. Reviews are weighted by the
    inverse square root of their class frequency; otherwise minority classes would seldom be
    predicted. One empty text per class is added as a prior, so no class has zero probability.
    """
    priors = train_df.sparkSession.sql(
        f"SELECT '' AS comments, explode({_LABELS_SQL}) AS hand_label"
    )
    examples = (
        train_df.select(priors.columns)
        .unionByName(priors)
        .selectExpr(
            "comments",
            f"double(array_position({_LABELS_SQL}, hand_label) - 1) AS label",
        )
    )
    tokenizer = SQLTransformer(statement=_TERMS_SQL)
    tokenized, class_counts = checkpoint_with_metrics(
        tokenizer.transform(examples).drop("comments"),
        **{name: f"count_if(label = {label})" for label, name in enumerate(SENTIMENTS)},
    )
    num_rows = sum(class_counts.values())
    class_weight = lit([(num_rows / class_counts[name]) ** 0.5 for name in SENTIMENTS])[
        expr("int(label)")
    ]
    regression = LogisticRegression(
        regParam=RIDGE_PRIOR_REVIEWS / num_rows,
        standardization=False,
        tol=1e-2,
        weightCol="weight",
    )
    stages = [*build_hashing_pipeline("terms", "features").getStages(), regression]
    model = Pipeline(stages=stages).fit(tokenized.withColumn("weight", class_weight))
    return PipelineModel([tokenizer, *model.stages])


def classify(texts: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``predicted`` label and its probability, ``confidence``, for non-null ``comments``."""
    argmax_position = "int(array_position(chances, array_max(chances)))"
    scored = with_column_evaluated_once(
        model.transform(texts), "chances", vector_to_array("probability")
    )
    return scored.selectExpr(
        *texts.columns,
        f"element_at({_LABELS_SQL}, {argmax_position}) AS predicted",
        "array_max(chances) AS confidence",
    )


def learn_lexicon(
    train_df: DataFrame, min_reviews: int = MIN_REVIEWS_PER_WORD
) -> DataFrame:
    """Learn a ``weight`` from -100 to 100 for each ``word`` in at least ``min_reviews`` reviews.

    The weight is the difference between the word's frequency in positive and negative reviews,
    relative to its frequency across all three classes. Negated occurrences count with the opposite
    sign, as they do at scoring time. Classes are balanced to equal total weight; otherwise common
    words would get positive weights, since most reviews are positive.
    """
    train_df, class_counts = checkpoint_with_metrics(
        train_df, **{label: f"count_if(hand_label = '{label}')" for label in SENTIMENTS}
    )
    mean_class_count = sum(class_counts.values()) / len(SENTIMENTS)
    class_weight_cases = " ".join(
        f"WHEN '{label}' THEN {double(mean_class_count / max(count, 1))}"
        for label, count in class_counts.items()
    )
    # Per review, emit each word once with sign 0 (for document frequency) and once per sign it has.
    non_negated_tokens, negated_tokens = (
        f"filter(tokens, (token, i) -> {negation_sign_sql('i')} = {sign})"
        for sign in (1, -1)
    )
    return (
        with_column_evaluated_once(train_df, "tokens", tokenize("comments"))
        .selectExpr(
            "hand_label",
            f"stack(3, 0, tokens, 1, {non_negated_tokens}, -1, {negated_tokens}) AS (sign, uses)",
        )
        .selectExpr("hand_label", "sign", "explode(array_distinct(uses)) AS word")
        .groupBy("word", "hand_label")
        .agg(expr("count_if(sign = 0) AS reviews"), expr("sum(sign) AS stance"))
        .selectExpr(
            "*",
            f"CASE hand_label {class_weight_cases} ELSE 0D END AS balance",
            "CASE hand_label WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS side",
        )
        .groupBy("word")
        .agg(
            expr("sum(reviews) AS review_count"),
            expr(
                "int(round(100 * sum(balance * side * stance) "
                f"/ (sum(balance * reviews) + {WEIGHT_SHRINKAGE}))) AS weight"
            ),
        )
        .filter(f"review_count >= {min_reviews}")
    )


def sentiment_classifier(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save a sentiment classifier, then classify every review with non-null comments.

    Use ``PipelineModel.load(model_path)`` and :func:`classify` on new reviews without retraining.
    """
    tables = Tables(spark, data_dir)
    labels = tables.raw("review_labels").filter(
        f"sentiment IN {sql_string_list(SENTIMENTS)}"
    )
    model = fit_classifier(
        join_review_labels(tables.reviews, labels).filter(f"NOT {IS_HELD_OUT}")
    )
    model.write().overwrite().save(
        model_path or new_unique_path(spark, "sentiment-model")
    )
    texts = repartition_if_small(
        tables.reviews.filter("comments IS NOT NULL").select("id", "comments")
    )
    split = train_test_split_sql("review_id IS NOT NULL", otherwise="unlabelled")
    return (
        classify(texts, model)
        .dropDuplicates(["id"])
        .join(labels, expr("id = review_id"), "left")
        .selectExpr("id", split, "predicted", "confidence")
    )


def learned_lexicon(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Learn a sentiment lexicon from hand-labelled reviews and store it as a table."""
    tables = Tables(spark, data_dir)
    labelled = join_review_labels(tables.reviews, tables.raw("review_labels"))
    lexicon = checkpoint(learn_lexicon(labelled.filter(f"NOT {IS_HELD_OUT}")))
    store = store or ParquetStore.scratch(spark, "lexicon")
    store.replace("learned_lexicon", lexicon.select("word", "weight"))
    return lexicon
