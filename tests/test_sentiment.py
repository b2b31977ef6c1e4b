"""Tests for basic and graded lexicon-based sentiment scoring, using synthetic review text."""

import pytest

from staylens.operators.graded_sentiment import score_text_sentiment
from staylens.operators.sentiment import Lexicon, score_reviews, score_texts
from staylens.plans import reviews, reviews_sql
from staylens.plans.tables import Tables
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    fetch_duckdb_rows,
)
from tests.support.tables import LEXICON, create_df, write_table


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon(create_df(spark, "word string, weight int", LEXICON.items()))


@pytest.fixture
def grade(spark, lexicon):
    def compute_polarities(*texts):
        graded_df = score_text_sentiment(
            create_df(spark, "text string", zip(texts)), "text", lexicon
        )
        return [row.polarity for row in graded_df.collect()]

    return compute_polarities


def test_score_texts_returns_score_polarity_and_label(spark, lexicon):
    expected = [
        (None, None, None, None),
        ("", 0, 0.0, "neutral"),
        ("Good view, bad shower.", 0, 0.0, "neutral"),
        ("GREAT but average", 80, 0.4, "positive"),
        ("wasn't clean", -40, -0.4, "negative"),
        ("wasn’t clean", 40, 0.4, "positive"),
        ("No. Bad", 60, 0.6, "positive"),
        ("knot good", 60, 0.6, "positive"),
    ]
    texts_df = create_df(spark, "text string", [row[:1] for row in expected])
    scored_df = score_texts(texts_df, "text", lexicon)
    assert_same_rows(
        scored_df.select("text", "score", "polarity", "sentiment"), expected
    )


def test_long_text_is_fully_scored_when_result_is_filtered(spark, lexicon):
    texts_df = create_df(spark, "text string", [("good not good " * 50_000 + "dirty",)])
    negative_df = score_texts(texts_df, "text", lexicon).filter("score < 0")
    assert_same_rows(negative_df.select("score"), [(-70,)])
    graded_df = score_text_sentiment(texts_df, "text", lexicon).filter("polarity < 0")
    assert_same_rows(graded_df.select("opinion_count"), [(100_001,)])


def test_lookup_tables_too_large_to_inline_give_same_results(
    spark, odd_dir, as_if_large
):
    tables = Tables(spark, odd_dir)
    joined_lexicon = Lexicon(tables.raw("lexicon"), max_inline_words=2)
    lookup = reviews.build_sentiment_topic_lookup(
        tables.raw("lexicon"), tables.raw("topic_terms"), 2
    )
    scored_df = score_reviews(tables.reviews, joined_lexicon)
    labelled_df = scored_df.select("id", "listing_id", "polarity", "sentiment")
    assert_matches_sql(labelled_df, odd_dir, reviews_sql.REVIEW_SENTIMENT)
    by_topic_df = reviews.aggregate_sentiment_by_topic(tables.reviews, lookup)
    assert_matches_sql(by_topic_df, odd_dir, reviews_sql.TOPIC_SENTIMENT)
    assert_same_rows(
        score_text_sentiment(tables.reviews, "comments", joined_lexicon),
        score_text_sentiment(tables.reviews, "comments", tables.lexicon).collect(),
    )


def test_degree_modifiers_scale_polarity_up_to_cap(grade):
    texts = [
        "a bit good",
        "good",
        "very good",
        "extremely good",
        "really very good",
        "very bad",
    ]
    assert grade(*texts) == pytest.approx([0.3, 0.6, 0.78, 0.9, 1.0, -0.78])


def test_negation_scope_spans_words_but_not_clauses(grade):
    assert grade("not good", "not at all good", "wasn’t that good") == pytest.approx(
        [-0.45] * 3
    )
    assert grade("no, good", "not cheap but good", "not only good") == pytest.approx(
        [0.6] * 3
    )
    weak_negative, strong_negative = grade("not very good", "not good")
    assert strong_negative < weak_negative < 0


def test_exclamation_mark_boosts_only_its_own_sentence(grade):
    texts = [
        "good bed!",
        "bad bed!",
        "good bed. See you!",
        "Hi! good",
        f"Hi. good{' bed' * 100}!",
    ]
    assert grade(*texts) == pytest.approx([0.75, -0.75, 0.6, 0.6, 0.75])


def test_emoticons_are_scored_as_sentiment_tokens(grade):
    texts = [
        "we left :(",
        "😊",
        "good :)",
        "note:door",
        "this kind of flat",
        "'good'",
        "",
        None,
    ]
    assert grade(*texts) == [-0.6, 0.5, 0.55, 0.0, 0.0, 0.6, 0.0, None]


def test_graded_scoring_matches_more_manual_labels_than_basic_scoring(
    spark, medium_dir
):
    labels = dict(
        fetch_duckdb_rows(medium_dir, "SELECT review_id, sentiment FROM review_labels")
    )

    def count_label_matches(report):
        rows = report(spark, medium_dir).collect()
        return sum(labels.get(row.id, "") == row.sentiment for row in rows)

    assert count_label_matches(reviews.review_polarity_graded) > count_label_matches(
        reviews.review_sentiment
    )


def test_default_lexicon_meets_recall_thresholds(spark, medium_dir):
    labelled_df = reviews.sentiment_without_lexicon(spark, medium_dir)
    assert labelled_df.count() == Tables(spark, medium_dir).reviews.count()
    hits_df = labelled_df.distinct().selectExpr(
        "hand_label", "int(sentiment = hand_label) AS hit"
    )
    recall = dict(hits_df.dropna().groupBy("hand_label").avg("hit").collect())
    assert (
        recall["positive"] >= 0.65
        and recall["negative"] >= 0.5
        and recall["neutral"] >= 0.5
    )


def test_uses_default_lexicon_when_lexicon_and_labels_are_missing(spark, tmp_path):
    expected_labels = {
        "GOOD": "positive",
        "bad": "negative",
        "not good": "negative",
        " ": "neutral",
        None: None,
    }
    rows = [{"id": n, "comments": text} for n, text in enumerate(expected_labels)]
    write_table(tmp_path / "reviews.parquet", "reviews", rows)
    for report in (reviews.sentiment_without_lexicon, reviews.review_sentiment):
        labels_df = report(spark, str(tmp_path)).select("id", "sentiment")
        assert_same_rows(labels_df, enumerate(expected_labels.values()))
