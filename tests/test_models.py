"""Test models against exact solutions, brute force and held-out data. Review texts are synthetic."""

import random
import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import desc, expr

from staylens.models import (
    booking,
    fair_price,
    guest_effects,
    recommendations,
    segments,
    sentiment,
    themes,
)
from staylens.models.segments_sql import LISTING_FEATURE_VECTORS
from staylens.operators.sentiment import SENTIMENTS, Lexicon, score_reviews
from staylens.plans import satisfaction
from staylens.plans.satisfaction_sql import LISTING_FACTORS
from staylens.plans.tables import Tables
from staylens.plans.tables_sql import with_ctes
from staylens.sources.schemas import get_schema_ddl
from staylens.sources.stores import ParquetStore
from tests.support.compare import assert_same_rows, fetch_duckdb_rows
from tests.support.session import session_settings, count_shuffled_rows
from tests.support.tables import create_df, lexicon_rows

_LABELLED_REVIEWS_QUERY = """
    SELECT DISTINCT id, comments, sentiment FROM reviews LEFT JOIN review_labels ON review_id = id
    WHERE comments IS NOT NULL"""


def mean_recall(pairs, labels):
    return np.mean(
        [
            np.mean([pred == actual for actual, pred in pairs if actual == label])
            for label in labels
        ]
    )


def test_satisfaction_regression_matches_numpy(spark, medium_dir):
    data = np.array(
        [
            row
            for _, *row in fetch_duckdb_rows(medium_dir, LISTING_FACTORS)
            if None not in row
        ]
    )
    coefficients, *_ = np.linalg.lstsq(
        np.column_stack([np.ones(len(data)), data[:, :4]]), data[:, 4]
    )
    fit_df = satisfaction.satisfaction_regression(spark, medium_dir)
    assert_same_rows(
        fit_df.select("term", "coefficient", "listing_count"),
        zip(
            ["intercept", *satisfaction.FACTORS], coefficients.tolist(), [len(data)] * 5
        ),
    )


def test_guest_effects_match_closed_form_solution(spark, any_dir):
    query = with_ctes("SELECT listing_id, reviewer_id, polarity FROM unique_reviews")
    ratings = [row for row in fetch_duckdb_rows(any_dir, query) if None not in row]
    global_mean = sum(row[2] for row in ratings) / max(len(ratings), 1)
    effect_index, polarities = {}, defaultdict(list)
    index_pairs = [
        [effect_index.setdefault(key, len(effect_index)) for key in enumerate(row[:2])]
        for row in ratings
    ]
    matrix = 5 * np.eye(len(effect_index))
    target = np.zeros(len(effect_index))
    for indices, (listing_id, _, polarity) in zip(index_pairs, ratings):
        matrix[np.ix_(indices, indices)] += 1
        target[indices] += polarity - global_mean
        polarities[listing_id].append(polarity)
    effects = np.linalg.solve(matrix, target)
    rows = guest_effects.guest_adjusted_sentiment(spark, any_dir).collect()
    assert len(rows) == len(polarities)
    for listing_id, *actual in rows:
        scores = polarities[listing_id]
        expected = [
            len(scores),
            np.mean(scores),
            global_mean + effects[effect_index[0, listing_id]],
        ]
        assert actual == pytest.approx(expected, abs=guest_effects.TOLERANCE)


class TestSegments:
    SCHEMA = ", ".join(["id bigint", *(f"{name} double" for name in segments.FEATURES)])

    def test_segments_converge_and_are_numbered_by_min_id(self, spark, any_dir):
        rows = sorted(segments.listing_segments(spark, any_dir).collect())
        assert_same_rows(
            [row[:5] for row in rows],
            fetch_duckdb_rows(any_dir, LISTING_FEATURE_VECTORS),
        )
        if not rows:
            return
        points = np.array([row[1:5] for row in rows])
        labels = np.array([row.segment for row in rows])
        assert list(dict.fromkeys(labels)) == [1, 2, 3, 4, 5]
        centroids = np.array(
            [points[labels == segment].mean(axis=0) for segment in range(1, 6)]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(rows)), labels - 1]
        assert [row.distance for row in rows] == pytest.approx(assigned_distances)
        assert (assigned_distances - distances.min(axis=1)).max() <= 0.01
        assert (assigned_distances**2).sum() <= 0.6 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()

    def test_segments_do_not_depend_on_partitioning(self, spark):
        rng = np.random.default_rng(0)
        points_df = create_df(
            spark, self.SCHEMA, [(n, *rng.random(4).tolist()) for n in range(300)]
        )
        assert_same_rows(
            segments.segment_listings(points_df.repartition(2)),
            segments.segment_listings(points_df.repartition(7)).collect(),
        )

    @pytest.mark.parametrize("distinct", [1, 3, 6])
    def test_equal_points_share_a_segment(self, spark, distinct):
        rows = [(n, 0.1 ** (n % distinct), 0.0, 0.0, 0.5) for n in range(60)]
        actual = segments.segment_listings(
            create_df(spark, self.SCHEMA, rows)
        ).collect()
        assert len({(row.price_scaled, row.segment) for row in actual}) == distinct
        assert {row.segment for row in actual} == set(range(1, min(distinct, 5) + 1))


class TestClassifier:
    def test_labels_every_review_with_comments(self, spark, any_dir):
        rows = sentiment.sentiment_classifier(spark, any_dir).collect()
        expected_splits = [
            (
                key,
                (
                    "unlabelled"
                    if label not in SENTIMENTS
                    else "train" if key % 5 else "test"
                ),
            )
            for key, _, label in fetch_duckdb_rows(any_dir, _LABELLED_REVIEWS_QUERY)
        ]
        assert_same_rows([row[:2] for row in rows], expected_splits)
        assert all(
            row.predicted in SENTIMENTS and 0.33 < row.confidence <= 1 for row in rows
        )

    def test_held_out_accuracy_and_saved_model_reuse(self, spark, medium_dir, tmp_path):
        rows = sentiment.sentiment_classifier(
            spark, medium_dir, f"{tmp_path}/model"
        ).collect()
        true_labels = {
            key: label
            for key, _, label in fetch_duckdb_rows(medium_dir, _LABELLED_REVIEWS_QUERY)
        }
        pairs = [
            (true_labels[row.id], row.predicted) for row in rows if row.split == "test"
        ]
        assert np.mean([pred == actual for actual, pred in pairs]) >= 0.75
        assert mean_recall(pairs, SENTIMENTS) >= 0.6

        mixed_case_df = Tables(spark, medium_dir).reviews.selectExpr(
            "id", "translate(comments, 'aeiont', 'AEIONT') AS comments"
        )
        saved_model = PipelineModel.load(f"{tmp_path}/model")
        predictions_df = sentiment.classify(
            mixed_case_df.dropna().distinct(), saved_model
        )
        assert_same_rows(
            predictions_df.drop("comments"), [(row.id, *row[2:]) for row in rows]
        )

    @pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
    def test_confidence_is_close_to_held_out_accuracy(
        self, spark, request, folder, tmp_path_factory
    ):
        data_dir = request.getfixturevalue(folder)
        shared_path = tmp_path_factory.getbasetemp()
        predictions_df = sentiment.sentiment_classifier(
            spark, data_dir, f"{shared_path}/one-model"
        )
        rows = predictions_df.filter("split = 'test'").collect()
        true_labels = {
            key: label
            for key, _, label in fetch_duckdb_rows(data_dir, _LABELLED_REVIEWS_QUERY)
        }
        accuracy = np.mean([row.predicted == true_labels[row.id] for row in rows])
        assert np.mean([row.confidence for row in rows]) == pytest.approx(
            accuracy, abs=0.05
        )

    def test_learns_negation_and_non_latin_scripts(self, spark):
        labels_by_text = {
            "clean room": "positive",
            "wasn’t a clean room": "negative",
            "房间很好": "positive",
            "房间很脏": "negative",
            "a room": "neutral",
        }
        train_df = create_df(
            spark, "comments string, hand_label string", [*labels_by_text.items()] * 10
        )
        predictions_df = sentiment.classify(
            train_df.distinct(), sentiment.fit_classifier(train_df)
        )
        assert_same_rows(
            predictions_df.select("comments", "predicted"), labels_by_text.items()
        )


class TestLearnedLexicon:
    def test_words_are_counted_over_training_reviews(self, spark, any_dir):
        doc_counts = Counter(
            word
            for key, text, label in fetch_duckdb_rows(any_dir, _LABELLED_REVIEWS_QUERY)
            if label is not None and key % 5
            for word in set(re.findall("[a-z']+", text.lower()))
        )
        rows = sentiment.learned_lexicon(spark, any_dir).collect()
        frequent_words = [
            (word, count) for word, count in doc_counts.items() if count >= 5
        ]
        assert_same_rows([row[:2] for row in rows], frequent_words)
        assert all(-100 <= row.weight <= 100 for row in rows)

    def test_stored_table_is_usable_as_lexicon(self, spark, medium_dir, tmp_path):
        store = ParquetStore(spark, str(tmp_path))
        tables = Tables(spark, medium_dir)
        sentiment.learned_lexicon(spark, medium_dir, store)
        stored_df = store.read("learned_lexicon")
        assert stored_df.dtypes == tables.raw("lexicon").dtypes
        labelled_df = sentiment.join_review_labels(
            tables.reviews, tables.raw("review_labels")
        )
        scored_df = score_reviews(labelled_df.filter("id % 5 = 0"), Lexicon(stored_df))
        pairs = scored_df.select("hand_label", "sentiment").collect()
        assert mean_recall(pairs, ["positive", "negative"]) >= 0.7


class TestFairPrice:
    def test_every_listing_gets_a_positive_estimate(self, spark, any_dir):
        query = with_ctes("""
            SELECT id, CASE WHEN coalesce(price, 0) = 0 THEN 'unpriced'
                            WHEN id % 5 = 0 THEN 'test' ELSE 'train' END, price
            FROM unique_listings""")
        rows = fair_price.fair_price_model(spark, any_dir).collect()
        assert_same_rows([row[:3] for row in rows], fetch_duckdb_rows(any_dir, query))
        assert all(0 < row.fair_price < 2**31 for row in rows)

    @pytest.mark.parametrize(
        "folder, bound", [("medium_dir", 0.75), ("large_dir", 0.6)]
    )
    def test_outperforms_median_baseline_without_target_leakage(
        self, spark, request, folder, bound
    ):
        listings_df = Tables(spark, request.getfixturevalue(folder)).listings
        rows = fair_price.estimate_fair_prices(listings_df).collect()
        median = np.median([row.price for row in rows if row.split == "train"])
        prices, estimates = np.array([row[2:] for row in rows if row.split == "test"]).T
        assert (
            abs(np.log(estimates / prices)).mean()
            <= bound * abs(np.log(median / prices)).mean()
        )
        masked_df = listings_df.withColumn("price", expr("if(id % 5 = 0, 1, price)"))
        assert_same_rows(
            fair_price.estimate_fair_prices(masked_df).select("id", "fair_price"),
            [(row.id, row.fair_price) for row in rows],
        )

    @pytest.mark.parametrize("ids, expected", [([5], None), ([1, 5], 900.0)])
    def test_handles_zero_or_one_training_row(self, spark, ids, expected):
        schema = get_schema_ddl("listings").replace("price string", "price int")
        listings_df = create_df(
            spark, schema, [{"id": key, "price": 900} for key in ids]
        )
        estimates_df = fair_price.estimate_fair_prices(listings_df).select("fair_price")
        assert_same_rows(estimates_df, [(expected,)] * len(ids))


class TestBookingForecast:
    def test_predicts_probability_for_every_night_from_cutoff(self, spark, any_dir):
        query = with_ctes("""SELECT listing_id, stay_date, NOT is_open FROM all_nights
                          WHERE stay_date >= '2024-03-01'""")
        rows = booking.booking_probability_model(spark, any_dir).collect()
        assert_same_rows([row[:3] for row in rows], fetch_duckdb_rows(any_dir, query))
        assert all(0 <= row.probability <= 1 for row in rows)

    def test_outperforms_base_rate_without_temporal_leakage(self, spark, medium_dir):
        query = "SELECT 1 - avg(is_open::INT) FROM all_nights WHERE stay_date < '2024-03-01'"
        ((base_rate,),) = fetch_duckdb_rows(medium_dir, with_ctes(query))
        rows = booking.booking_probability_model(spark, medium_dir).collect()
        booked, probabilities = np.array([row[2:] for row in rows], dtype=float).T
        assert np.mean((probabilities - booked) ** 2) <= 0.9 * np.mean(
            (base_rate - booked) ** 2
        )
        tables = Tables(spark, medium_dir)
        masked_available = expr("available OR stay_date >= DATE '2024-03-01'")
        masked_forecast_df = booking.forecast_bookings(
            tables.raw_listings,
            tables.calendar.withColumn("available", masked_available),
            date(2024, 3, 1),
        )
        assert_same_rows(
            masked_forecast_df.drop("booked"),
            [(*row[:2], row.probability) for row in rows],
        )


class TestRecommendations:
    def test_matches_brute_force_scoring(self, spark, odd_dir, as_if_large):
        tables = Tables(spark, odd_dir)
        query = "SELECT id, lower(city), room_type FROM listings"
        markets = {
            key: tuple(market) for key, *market in fetch_duckdb_rows(odd_dir, query)
        }
        histories = defaultdict(list)
        votes = defaultdict(Counter)
        affinities = defaultdict(Counter)
        stays_df = recommendations.aggregate_guest_stays(tables.reviews, tables.lexicon)
        net_sentiment = Counter()
        for stay in stays_df.orderBy("first_date", "listing_id").collect():
            histories[stay.reviewer_id].append(stay)
            net_sentiment[stay.listing_id] += stay.liking - 1
        eligible_ids = [key for key in markets if net_sentiment[key] > -1e-9]
        for guest, history in histories.items():
            for src, dst in [*zip(history, history[1:]), *zip(history[1:], history)]:
                votes[src.listing_id][dst.listing_id] += src.liking * dst.liking
            for stay in history:
                votes["all"][stay.listing_id] += stay.liking
                votes[markets.get(stay.listing_id)][stay.listing_id] += stay.liking
                affinities[guest][markets.get(stay.listing_id)] += stay.liking / len(
                    history
                )
                affinities[guest][stay.listing_id] = stay.liking
            affinities[guest]["all"] = recommendations.GLOBAL_COHORT_WEIGHT
        expected = []
        for guest, history in histories.items():
            scores = Counter()
            for cohort, affinity in affinities[guest].items():
                total = (
                    sum(votes[cohort][key] for key in eligible_ids)
                    + recommendations.PRIOR_VOTES
                )
                cohort_scores = np.float32(
                    [affinity * votes[cohort][key] / total for key in eligible_ids]
                )
                scores |= dict(zip(eligible_ids, cohort_scores.tolist()))
            unseen_ids = scores.keys() - {stay.listing_id for stay in history}
            top_ids = sorted(unseen_ids, key=lambda key: (-scores[key], key))[:10]
            if sum(stay.reviews for stay in history) > 1:
                expected += [
                    (guest, rank, key, scores[key])
                    for rank, key in enumerate(top_ids, 1)
                ]
        assert len(expected) > 500
        actual_df = recommendations.guest_recommendations(spark, odd_dir)
        assert_same_rows(actual_df.drop("reason"), expected)

    def test_outperforms_popularity_baseline_on_held_out_stays(self, spark, medium_dir):
        tables = Tables(spark, medium_dir)
        by_guest = "PARTITION BY reviewer_id"
        stays_df = recommendations.aggregate_guest_stays(
            tables.reviews, tables.lexicon
        ).selectExpr(
            "*",
            f"row_number() OVER ({by_guest} ORDER BY first_date DESC, listing_id) = 1 "
            f"AND count(*) OVER ({by_guest}) > 2 AS held_out",
        )
        recommended = recommendations.recommend(
            stays_df.filter("NOT held_out"), tables.raw_listings
        )
        recommended = set(recommended.select("reviewer_id", "listing_id").collect())
        rows = stays_df.collect()
        train_pairs = {row[:2] for row in rows if not row.held_out}
        held_out_pairs = {row[:2] for row in rows if row.held_out}
        popular_ids = [
            key for key, _ in Counter(key for _, key in train_pairs).most_common()
        ]
        baseline_hits = sum(
            key
            in [
                candidate
                for candidate in popular_ids
                if (guest, candidate) not in train_pairs
            ][:10]
            for guest, key in held_out_pairs
        )
        assert not recommended & train_pairs
        assert len(recommended & held_out_pairs) > 2 * baseline_hits

    @staticmethod
    def random_stays(spark, stays_per_guest):
        rng = random.Random(0)
        stays = [
            (guest, listing, 1, day, rng.uniform(0.5, 2))
            for guest, count in enumerate(stays_per_guest)
            for day, listing in enumerate(rng.sample(range(400), count))
        ]
        schema = "reviewer_id long, listing_id long, reviews long, first_date long, liking double"
        listings = [{"id": key, "city": f"Town {key % 20}"} for key in range(400)]
        return spark.createDataFrame(stays, schema), create_df(
            spark, get_schema_ddl("listings"), listings
        )

    def test_prunes_candidates_before_shuffle(self, spark):
        num_guests = 1_000
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            recommended_df = recommendations.recommend(
                *self.random_stays(spark, [6] * num_guests)
            )
            assert count_shuffled_rows(recommended_df, "reviewer_id") < 120 * num_guests

    def test_top_k_is_prefix_of_full_ranking_even_with_many_stays(self, spark):
        inputs = self.random_stays(spark, [2, 5, 9, 17] * 40 + [130, 398])
        expected = (
            recommendations.recommend(*inputs, k=400).filter("position <= 3").collect()
        )
        assert len(expected) > 480
        assert_same_rows(recommendations.recommend(*inputs, k=3), expected)

    def test_returns_no_recommendations_without_reviews(self, spark, empty_dir):
        assert recommendations.guest_recommendations(spark, empty_dir).count() == 0


class TestThemes:
    def test_recovers_synthetic_themes_and_their_sentiment(self, spark):
        rng = random.Random(0)
        theme_terms = {
            "dirty": [
                "shower",
                "towel",
                "drain",
                "mirror",
                "tiles",
                "soap",
                "sink",
                "mould",
            ],
            "great": [
                "beach",
                "harbour",
                "sunset",
                "ferry",
                "dunes",
                "pier",
                "coast",
                "waves",
            ],
        }
        filler = [
            "On Monday, Anna and",
            "Every Friday Boris and",
            "Clara and, on sunday,",
        ]
        texts = [
            f"{rng.choice(filler)} the {' and the '.join(rng.sample(words, 4))} were {opinion}."
            for opinion, words in theme_terms.items()
            for _ in range(300)
        ]
        rows = [
            {"id": n, "comments": text}
            for n, text in enumerate([*texts, None, "", "the"])
        ]
        lexicon = Lexicon(create_df(spark, get_schema_ddl("lexicon"), lexicon_rows()))
        reviews_df = create_df(spark, get_schema_ddl("reviews"), rows + rows[:50])
        themes_df = themes.discover_themes(reviews_df, lexicon, themes=2)
        assert_same_rows(themes_df.filter("theme = 0").select("review_count"), [(2,)])
        actual = themes_df.filter("theme > 0").sort("mean_polarity").collect()
        assert [set(row.top_terms.split(", ")) for row in actual] == list(
            map(set, theme_terms.values())
        )
        assert [(row.review_count, row.positive_rate) for row in actual] == [
            (300, 0.0),
            (300, 1.0),
        ]
        assert [row.polarity_lift for row in actual] == pytest.approx(
            [-0.7 - 30 / 602, 0.8 - 30 / 602]
        )

    def test_themes_do_not_depend_on_row_order(self, spark, odd_dir):
        tables = Tables(spark, odd_dir)
        repartitioned_df = tables.reviews.repartition(2)
        sorted_df = tables.reviews.sort(desc("id"))
        assert_same_rows(
            themes.discover_themes(repartitioned_df, tables.lexicon, themes=3),
            themes.discover_themes(sorted_df, tables.lexicon, themes=3).collect(),
        )

    def test_theme_metrics_are_consistent(self, spark, any_dir):
        rows = themes.review_themes(spark, any_dir).collect()
        assert bool(rows) == bool(
            fetch_duckdb_rows(any_dir, "SELECT 1 FROM reviews LIMIT 1")
        )
        assert all(
            row.top_terms and row.positive_rate + row.negative_rate <= 1 for row in rows
        )
        assert len({row.theme for row in rows}) == len(rows) <= themes.NUM_THEMES + 1
        assert sum(row.review_count for row in rows) == len(
            fetch_duckdb_rows(any_dir, _LABELLED_REVIEWS_QUERY)
        )
