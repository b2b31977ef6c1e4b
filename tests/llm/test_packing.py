"""Test tokenization against the reference tokenizer, and packing against best-fit decreasing."""

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staylens.llm import packing, queries, tokens
from tests.llm.support import (
    BLANK_TEXTS,
    write_corpus_tables,
    generate_prose,
    load_sample_texts,
    with_edge_case_ids,
)
from tests.support.compare import assert_same_rows

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "\x85",
    "a",
    "it",
    "'s",
    "é",
    "😀",
    "42",
    "!",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_bytes()
    return tokens.CachingTokenizer(tokenizer_json), Tokenizer.from_buffer(
        tokenizer_json
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text()).map(
            "".join
        )
    )
)
def test_caching_tokenizer_matches_reference(both_encoders, texts):
    caching_tokenizer, reference_tokenizer = both_encoders
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    encoded = caching_tokenizer.encode(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


def expected_pieces(texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end])


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(rows, capacity):
    seq_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= capacity
    assert (
        len(seq_lengths)
        <= 1.01 * sequential_best_fit([row.length for row in rows], capacity) + 1
    )


def test_splits_and_packs_sample_documents(spark, medium_dir):
    rows = queries.packed_sequences(spark, medium_dir).collect()
    assert_same_rows(
        [row[:5] for row in rows],
        expected_pieces(load_sample_texts(medium_dir).items()),
    )
    assert_well_packed(rows, 1024)


def test_packs_blank_long_and_exact_fit_documents(spark, tmp_path):
    texts = [
        *BLANK_TEXTS,
        " a" * 1023,
        " a" * 1024,
        " a" * 2047,
        "é" * 5_000,
        generate_prose(0, 90_000),
    ]
    data_dir = write_corpus_tables(tmp_path, documents=with_edge_case_ids(texts))
    rows = queries.packed_sequences(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in rows], expected_pieces(enumerate(texts)))
    assert_well_packed(rows, 1024)


@pytest.mark.parametrize("low, high", [(1, 100), (1, 12), (20, 50), (33, 33)])
def test_packing_efficiency_is_close_to_sequential_best_fit(
    spark, as_if_large, low, high
):
    rng = random.Random(0)
    input_rows = [
        (doc_id, rng.randint(low, high), "extra", "old") for doc_id in range(1_500)
    ]
    pieces_df = spark.createDataFrame(
        input_rows, "doc_id long, length long, id string, offset string"
    )
    rows = packing.pack_pieces(pieces_df, 100).collect()
    assert_same_rows([row[:3] for row in rows], [row[:3] for row in input_rows])
    assert_well_packed(rows, 100)


@pytest.mark.parametrize("length", ["0", "101", "int(NULL)"])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="length"):
        packing.pack_pieces(spark.sql(f"SELECT 1L AS doc_id, {length} AS length"), 100)


def test_concatenates_pieces_in_offset_order(spark):
    rows = [(0, 1, 7, b"\xff\0\0\0"), (0, 0, 9, b"\2\0\0\0"), (-1, 0, 7, b"\1\0\0\0")]
    packed_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, doc_id long, ids binary"
    )
    assert sorted(packing.assemble_sequences(packed_df).collect()) == [
        (-1, b"\1\0\0\0", [7], [0]),
        (0, b"\2\0\0\0\xff\0\0\0", [9, 7], [0, 1]),
    ]
