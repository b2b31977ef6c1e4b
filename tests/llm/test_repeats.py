"""Tests for induced suffix sorting and repeat removal against brute-force references."""

import os
import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm import queries, repeats
from staylens.llm.induced_sort import sort_suffixes
from staylens.llm.repeats import RepeatSearchConfig, remove_repeats
from staylens.llm.spill import SpillArea, SpillQueue
from tests.llm.support import (
    BLANK_TEXTS,
    write_corpus_tables,
    documents,
    replace_random_words,
    hex_digest,
    generate_prose,
    load_sample_texts,
    count_shared_ngrams,
    remove_repeated_spans,
)
from tests.support.compare import assert_same_rows
from tests.support.session import session_settings


def assert_sorts_suffixes(data, max_lcp, spill_area):
    blocks = list(sort_suffixes(np.frombuffer(data, np.uint8), max_lcp, spill_area))
    expected = sorted(range(len(data)), key=lambda start: data[start:], reverse=True)
    prefixes = [b"", *(data[start : start + max_lcp] for start in expected)]
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert [pair for block in blocks for pair in zip(*block)] == list(
        zip(expected, lcp_lengths)
    )


@settings(max_examples=150, deadline=None)
@given(
    parts=st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"aab", b"\0", b"\xff" * 9]), max_size=60
    ),
    times=st.integers(1, 3),
    cap=st.sampled_from([1, 7, 400]),
    memory_rows=st.sampled_from([32, 256, 1 << 20]),
)
def test_induced_sort_matches_naive_sort(
    tmp_path_factory, parts, times, cap, memory_rows
):
    with SpillArea(str(tmp_path_factory.getbasetemp()), memory_rows) as spill_area:
        assert_sorts_suffixes(b"".join(parts) * times, cap, spill_area)


def test_sorts_shard_larger_than_memory_and_cleans_up_spill_files(tmp_path):
    with SpillArea(tmp_path.as_uri(), memory_rows=512) as spill_area:
        assert_sorts_suffixes((generate_prose(0, 1_500) * 2).encode(), 400, spill_area)
        assert spill_area.files_written > 50
    assert not list(tmp_path.iterdir())


def test_spill_queue_is_fifo_for_equal_priorities(tmp_path):
    priorities = np.sort(np.random.default_rng(0).integers(20, size=(30, 10)))
    entries = np.stack([priorities.ravel(), np.arange(300)])
    with SpillArea(str(tmp_path), memory_rows=32) as spill_area:
        queue = SpillQueue(spill_area, np.array([5, 6, 12]))
        for block in np.split(entries, 30, axis=1):
            queue.push(block)
        popped = np.concatenate([block for block, _ in iter(queue.pop, None)], axis=1)
    assert popped.T.tolist() == sorted(entries.T.tolist())


def assert_removes_repeats(spark, texts, config):
    expected = remove_repeated_spans(dict(enumerate(texts)), config.min_bytes)
    actual = remove_repeats(documents(spark, texts), config).collect()
    assert (
        len(actual) == len(texts)
        and {row.doc_id: row[1:] for row in actual} == expected
    )


def test_sample_documents_match_brute_force(spark, medium_dir):
    expected = [
        (doc_id, size, size - len(deduplicated), len(spans), hex_digest(deduplicated))
        for doc_id, (size, spans, deduplicated) in remove_repeated_spans(
            load_sample_texts(medium_dir), 400
        ).items()
    ]
    shared_counts = count_shared_ngrams(load_sample_texts(medium_dir), 51)
    expected = [
        (key, *rest, shared_counts[key], shared_counts[key] > 0)
        for key, *rest in expected
    ]
    assert_same_rows(queries.repeated_passages(spark, medium_dir), expected)


def test_remove_repeats_handles_boundaries_overlaps_and_long_texts(spark):
    letters = "".join(random.Random(0).choices("abcdefgh", k=1_600))
    at_threshold = letters[:400]
    below_threshold = letters[400:799]
    split_text = letters[800:1_400]
    texts = [
        *BLANK_TEXTS,
        *(
            f"{marker}{at_threshold}{marker}{below_threshold}{marker}"
            for marker in "12"
        ),
        *(split_text[:300], split_text[300:], split_text),
        *("x" * 400, "y" * 401, "to " * 30_000, "é" * 199 + "ä", "é" * 199 + "äö"),
        generate_prose(1, 40_000)
        + generate_prose(2, 100)
        + generate_prose(3, 9_000)
        + generate_prose(2, 100),
        at_threshold,
    ]
    assert_removes_repeats(spark, texts, RepeatSearchConfig())


@pytest.mark.parametrize("crowded", [False, True])
def test_low_memory_and_skewed_anchors_do_not_change_results(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(repeats, "_search_crowd", Mock(wraps=repeats._search_crowd))
    rng = random.Random(2)
    noise = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(600)]
    texts = [
        f"{prefix}a common passage{suffix}"
        for prefix, suffix in zip(noise[::2], noise[1::2])
    ]
    shard_bytes = 240 if crowded else 8_000
    config = RepeatSearchConfig(
        min_bytes=24, anchor_bytes=8, shard_bytes=shard_bytes, memory_rows=2_048
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert_removes_repeats(spark, texts + texts[:9] + noise[:50], config)
    assert repeats._search_crowd.called == crowded


def test_searches_skewed_group_that_no_anchor_can_split(spark):
    texts = ["a" * size for size in range(395, 700)]
    assert_removes_repeats(spark, texts, RepeatSearchConfig(shard_bytes=40_000))


def test_shared_passage_below_removal_threshold_is_reported_and_kept(spark, tmp_path):
    def make_passage(letter, num_words):
        return " ".join(f"{letter}{i}" for i in range(num_words))

    texts = [
        *(f"{marker} {make_passage('a', 51)} {marker}" for marker in "12"),
        *(f"{marker} {make_passage('b', 50)} {marker}" for marker in "34"),
        f"{make_passage('c', 51)} 5 {make_passage('c', 51)}",
        None,
    ]
    data_dir = write_corpus_tables(tmp_path, documents=list(enumerate(texts)))
    expected = [
        (
            doc_id,
            len(text or ""),
            0,
            0,
            hex_digest(text or ""),
            int(doc_id < 2),
            doc_id < 2,
        )
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


@pytest.mark.parametrize("min_words", [2, 9, 51])
def test_shared_window_counts_match_brute_force(spark, as_if_large, min_words):
    rng = random.Random(3)
    common = generate_prose("common", 70)
    texts = [
        *BLANK_TEXTS,
        *(
            f"{generate_prose(seed, seed)} {common} {generate_prose(-seed, 30)}"
            for seed in range(40)
        ),
        *(
            replace_random_words(generate_prose("copied", 400), seed, seed // 2)
            for seed in range(12)
        ),
        *(" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(40)),
        *(common.replace(" ", "\t\r\n"), common.replace(" ", "\xa0"), common.upper()),
        *("to " * 3_000, "to " * 51, "so " * 3_000),
        *(generate_prose("long", 70_000), f"{common} {generate_prose('long', 66_000)}"),
    ]
    expected = count_shared_ngrams(dict(enumerate(texts)), min_words)
    actual = repeats.count_shared_windows(documents(spark, texts), min_words)
    assert_same_rows(
        actual, [(doc_id, count) for doc_id, count in expected.items() if count]
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*"abé\0\b\t\r\x0e ", "a" * 7])).map("".join)))
def test_word_hashes_match_iff_words_are_equal(texts):
    rows = [text.encode().split() for text in texts]
    words = [word for row in rows for word in row]
    hashes, offsets = repeats._hash_words(pa.array(texts, pa.string()))
    assert offsets.tolist() == np.cumsum([0, *map(len, rows)]).tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )
