"""Test the tiled Jaccard similarity join against an all-pairs comparison of shingle sets."""

import random

import pytest

from staylens.llm import jaccard, queries
from tests.llm.support import (
    BLANK_TEXTS,
    find_all_similar_pairs,
    components,
    documents,
    replace_random_words,
    generate_prose,
    load_sample_texts,
    shingles,
)
from tests.support.compare import assert_same_rows


def expected_groups(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts}
    roots = components(shingle_sets, find_all_similar_pairs(shingle_sets))
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    ]


def families():
    """Generate near-duplicates above and below the threshold, some mostly boilerplate."""
    rng = random.Random(0)
    footer = generate_prose("footer", 40)
    texts = [f"{generate_prose(n, rng.randrange(25))} {footer}" for n in range(120)]
    for group_id, num_words in enumerate([8, 30, 60, 110, 300]):
        base = generate_prose(("family", group_id), num_words)
        texts += [
            replace_random_words(base, n, rng.randint(0, 1 + num_words // 30))
            for n in range(60)
        ]
        texts += [
            f"{base} {generate_prose(group_id, extra)}"
            for extra in range(1, 2 * num_words, num_words // 4)
        ]
    return texts


def test_sample_documents_match_brute_force(spark, medium_dir):
    expected = expected_groups(load_sample_texts(medium_dir).items())
    assert_same_rows(queries.near_duplicates(spark, medium_dir), expected)


def test_groups_blank_short_long_and_borderline_texts(spark):
    long_text = generate_prose(0, 80_000)
    texts = [
        *BLANK_TEXTS * 2,
        *("Two\x0bWORDS", " two words ", "words two", "two\xa0words", "É", "é"),
        *("a b c d e f g", "a b c d e f g h", "q r s t u v", "q r s t u v w"),
        *(
            long_text,
            replace_random_words(long_text, 0, 500),
            long_text[: len(long_text) // 2],
        ),
    ]
    groups_df = jaccard.find_near_duplicate_groups(documents(spark, texts))
    assert_same_rows(groups_df, expected := expected_groups(enumerate(texts)))
    assert [(doc_id, root) for doc_id, _, root in expected if doc_id != root] == [
        (7, 6),
        (13, 12),
        (17, 16),
    ]


def test_skewed_blocks_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard, "CHUNK_DOCUMENTS", 5)
    groups_df = jaccard.find_near_duplicate_groups(documents(spark, families()))
    assert_same_rows(groups_df, expected_groups(enumerate(families())))


@pytest.mark.parametrize(
    "words, percent, common_shingles", [(5, 75, 1 << 20), (2, 50, 3)]
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, monkeypatch, words, percent, common_shingles
):
    monkeypatch.setattr(jaccard, "CHUNK_DOCUMENTS", 30)
    monkeypatch.setattr(jaccard, "MAX_COMMON_SHINGLES", common_shingles)
    shingle_sets = [frozenset(shingles(text, words)) for text in families()]
    pairs_df, members_df = jaccard.find_similar_pairs(
        documents(spark, families()), jaccard.JaccardSimilarity(words, percent)
    )
    assert_same_rows(
        members_df,
        [(n, len(s), shingle_sets.index(s)) for n, s in enumerate(shingle_sets)],
    )
    assert_same_rows(
        pairs_df,
        find_all_similar_pairs(
            {shingle_sets.index(s): s for s in shingle_sets}, percent
        ),
    )
