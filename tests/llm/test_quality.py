"""Tests for quality score accuracy on held-out labels and the effect of site priors."""

import numpy as np
import pytest

from staylens.llm import queries
from staylens.llm.corpus import bounded_sample, read_table
from staylens.llm.logistic import fit_logistic, softmax
from tests.llm.support import BLANK_TEXTS, documents, generate_prose, table


def generate_corrupted_text(seed):
    """Generate synthetic, deliberately corrupted text."""
    return generate_prose(seed, 60).upper().replace(" ", "!! ")


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((20_000, 2))
    true_weights = np.array([[0, 1.5], [0, -0.5]])
    classes = (rng.random(20_000) < softmax(features @ true_weights)[:, 1]).astype(int)
    fitted_weights = fit_logistic(features, classes, 1e-6)
    assert np.diff(fitted_weights) == pytest.approx(np.diff(true_weights), abs=0.06)


def test_predicts_held_out_labels(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    scores = queries.score_quality_by_source(
        docs, labels.filter("doc_id % 2 = 0")
    ).drop("quality")
    assert scores.count() == docs.count()
    held_out = scores.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out.selectExpr("quality", "int(kept) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.03


def test_large_sites_learn_own_prior_and_sparse_sites_shrink_to_parent(spark):
    good_rates = {
        ("good", "a"): 1,
        ("good", "b"): 1,
        ("farm", "a"): 0.05,
        ("farm", "b"): 0.05,
    }
    good_rates |= {(None, "blog"): 0.95, (None, None): 0.3}
    sites = [
        (*site, n < 60 * rate) for site, rate in good_rates.items() for n in range(60)
    ]
    sites += [("new", "a", False), ("new", "a", False), ("farm", "rare", True)]
    rows = [
        (
            n,
            generate_prose(n, 60) if is_good else generate_corrupted_text(n),
            path,
            host,
        )
        for n, (host, path, is_good) in enumerate(sites)
    ]
    labels = [(n, int(site[2])) for n, site in enumerate(sites) if n % 3 == 0]
    scores = queries.score_quality_by_source(
        spark.createDataFrame(table("documents", rows)),
        spark.createDataFrame(table("labels", [*labels, (1, None), (2, 7), (None, 1)])),
    ).collect()
    by_site = {sites[row.doc_id]: row for row in scores}
    assert by_site["good", "a", True].host_prior > 0.95
    assert (
        by_site["farm", "a", False].host_prior
        < 0.1
        < by_site["new", "a", False].host_prior
    )
    assert by_site[None, None, True].path_prior < 0.4
    assert by_site[None, "blog", True].path_prior > 0.85
    singleton = by_site["farm", "rare", True]
    assert singleton.path_prior == pytest.approx(singleton.host_prior)
    odds = (
        np.exp(singleton.evidence) * singleton.path_prior / (1 - singleton.path_prior)
    )
    assert singleton.quality == pytest.approx(odds / (1 + odds))
    assert all(row.kept == sites[row.doc_id][2] for row in scores)


@pytest.mark.parametrize("labels", [[], [(0, 0), (0, 1), (3, 0)]])
def test_edge_case_documents_score_at_threshold_and_are_kept_without_both_classes(
    spark, labels
):
    docs = documents(spark, [*BLANK_TEXTS, generate_prose(0, 100_000)])
    scores = queries.score_quality_by_source(
        docs, spark.createDataFrame(table("labels", labels))
    )
    assert sorted(scores.select("doc_id", "quality", "kept").collect()) == [
        (doc_id, 0.5, True) for doc_id in range(4)
    ]


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 9_000, 1, n), "id", 40).collect() for n in (1, 7)
    )
    assert first == second and len(first) == 40
