"""Test the prefix-filtered decontamination join against a brute-force n-gram search."""

import random
import re
from collections import defaultdict

import pytest

from staylens.llm import decontamination, queries
from staylens.workspace import stored
from tests.llm.support import (
    BLANK_TEXTS,
    ascii_lower,
    write_corpus_tables,
    documents,
    hex_digest,
    generate_prose,
    load_sample_texts,
    table,
    with_edge_case_ids,
)
from tests.support.compare import assert_same_rows
from tests.support.session import count_shuffled_rows


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def expected_rows(docs, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]].add(item_id)
    for doc_id, text in docs:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if (ngram := words[start : start + size]) in ngram_index:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[ngram] - {None}
        ids_csv = ",".join(sorted(map(str, matched_ids)))
        yield doc_id, len(words), len(hit_positions), len(matched_ids), hex_digest(
            ids_csv
        ), bool(hit_positions)


def test_sample_documents_match_brute_force(spark, medium_dir):
    docs, items = (
        load_sample_texts(medium_dir, name).items()
        for name in ("documents", "benchmark")
    )
    assert_same_rows(
        queries.benchmark_overlap(spark, medium_dir), expected_rows(docs, items)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_edge_case_items_and_repetitive_texts_match_brute_force(
    spark, tmp_path, as_if_large, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)

    def generate_text(num_words):
        return " ".join(
            rng.choices(["a", "A,", "b", "É", "é"], [4, 4, 6, 1, 1], k=num_words)
        )

    items = [(n, generate_text(rng.choice([3, 5, 7, 10, 14]))) for n in range(5, 35)]
    items += [
        (1, None),
        (2, "?!"),
        (3, "Solo"),
        (None, "no id"),
        (9, generate_prose(0, 12)),
        items[0],
    ]
    texts = [
        *BLANK_TEXTS,
        "solo",
        "NO_ID",
        generate_prose(1, 60_000) + " " + generate_prose(0, 12),
    ]
    texts += [generate_text(rng.randrange(40)) for _ in range(150)]
    data_dir = write_corpus_tables(
        tmp_path, documents=with_edge_case_ids(texts), benchmark=items
    )
    assert_same_rows(
        queries.benchmark_overlap(spark, data_dir),
        expected_rows(enumerate(texts), items),
    )


def test_non_broadcast_join_does_not_shuffle_unmatched_shingles(
    spark, as_if_large, monkeypatch
):
    shuffled_row_counts = []

    def measure_and_store(df, name):
        shuffled_row_counts.append(count_shuffled_rows(df, "found"))
        return stored(df, name)

    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(decontamination, "stored", measure_and_store)
    docs_df = documents(
        spark,
        [
            generate_prose(1, 5_000),
            f"{generate_prose(2, 5_000)} {generate_prose(0, 12)}",
        ],
    )
    benchmark_df = spark.createDataFrame(
        table("benchmark", [(7, generate_prose(0, 12))])
    )
    result_df = decontamination.find_contamination(docs_df, benchmark_df)
    assert_same_rows(result_df.select("n_words", "n_hit"), [(5_000, 0), (5_012, 12)])
    assert 8 <= sum(shuffled_row_counts) < 50


def test_reports_spans_and_items_and_ignores_nine_word_overlap(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs_df = documents(spark, [f"x y {item} z", item.removesuffix(" ten eleven")])
    benchmark_df = spark.createDataFrame(table("benchmark", [(7, item)]))
    assert_same_rows(
        decontamination.find_contamination(docs_df, benchmark_df),
        [(0, 14, 11, [(2, 13)], [7]), (1, 9, 0, [], [])],
    )
    no_benchmark_result_df = decontamination.find_contamination(
        docs_df, benchmark_df.limit(0)
    )
    assert no_benchmark_result_df.filter("n_hit = 0").count() == 2
