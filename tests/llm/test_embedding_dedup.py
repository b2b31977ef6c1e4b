"""Test multi-index embedding deduplication against a brute-force search."""

import numpy as np
import pytest

from staylens.llm import embedding_dedup, queries
from staylens.llm.embedding_dedup import (
    VectorSearchConfig,
    measure_recall,
    find_near_duplicate_vectors,
)
from staylens.llm.multi_index import MultiIndex, normalize_rows
from tests.llm.support import components, write_corpus_tables, table, with_edge_case_ids
from tests.support.compare import assert_same_rows


def embeddings(spark, vectors):
    return spark.createDataFrame(
        table("embeddings", with_edge_case_ids(vectors.tolist()))
    )


def exact_adjacency_matrix(vectors):
    unit_vectors = normalize_rows(vectors.astype(np.float32))
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_cells_are_visited_in_order_of_distance():
    unit_vectors = normalize_rows(np.random.default_rng(0).standard_normal((200, 7)))
    index = MultiIndex.fit(unit_vectors, 5)
    centroids = np.array(
        [np.r_[first, second] for first in index.first for second in index.second]
    )
    expected_order = np.linalg.norm(unit_vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    assert np.array_equal(
        np.stack(list(index.traverse(unit_vectors)), axis=1), expected_order
    )


def test_meets_target_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((1_500, 64))
    vectors = np.r_[
        base_vectors, base_vectors + 0.32 * rng.standard_normal(base_vectors.shape)
    ]
    input_df = embeddings(spark, vectors)
    expected = exact_adjacency_matrix(vectors).sum(axis=1)
    result_df = find_near_duplicate_vectors(input_df, VectorSearchConfig(cell_rows=8))
    actual = np.array([row.n_links for row in result_df.orderBy("vec_id").collect()])
    assert 1_000 < expected.sum() < 2_800 and (actual <= expected).all()
    assert actual.sum() >= 0.95 * expected.sum()
    recall = measure_recall(input_df, result_df, query_step=2)
    assert recall == pytest.approx(actual[::2].sum() / expected[::2].sum())


def test_skewed_cells_count_each_edge_once(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_RESIDENTS", 20)
    monkeypatch.setattr(embedding_dedup, "TILE_VISITORS", 50)
    rng = np.random.default_rng(2)
    cluster = 1 + 0.25 * rng.standard_normal((150, 12))
    vectors = np.r_[
        rng.standard_normal((100, 12)), cluster, cluster[:3].repeat(20, axis=0)
    ]
    adjacency = exact_adjacency_matrix(vectors)
    roots = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    result_df = find_near_duplicate_vectors(
        embeddings(spark, vectors), VectorSearchConfig(recall=1, cell_rows=20)
    )
    assert_same_rows(
        result_df,
        [(n, int(adjacency[n].sum()), roots[n], roots[n] == n) for n in roots],
    )


def test_invalid_vectors_and_mismatched_dimensions_produce_no_matches(spark, tmp_path):
    invalid = [
        None,
        [],
        [0, -0.0, 0],
        [1, None, 1],
        [1, float("nan"), 1],
        [-float("inf"), 1, 1],
    ]
    valid = [
        [1, 1, 1],
        [1e30, 1e30, 1e30],
        [1, 1, 1, 0],
        [5],
        [7],
        [-1],
        [1] * 9_000,
        [1, 1, 1],
    ]
    data_dir = write_corpus_tables(
        tmp_path, embeddings=with_edge_case_ids(invalid * 2 + valid)
    )
    duplicates = {12: (2, 12), 13: (2, 12), 19: (2, 12), 15: (1, 15), 16: (1, 15)}
    expected = [(n, *duplicates.get(n, (0, n))) for n in range(20)]
    assert_same_rows(
        queries.embedding_duplicates(spark, data_dir).drop("kept"), expected
    )
