"""Tokenize documents and split the token ids into pieces that fit the sequence length."""

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from staylens.llm.corpus import select_doc_texts
from staylens.llm.workers import (
    split_batches_by_text_size,
    from_raw_bytes,
    raw_bytes,
    distribute_library,
)

ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 2 << 20
MAX_CACHE_BYTES = 2 << 20
WORDS_PER_CALL = 256

# UTF-8 lead bytes of control characters and all whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes(range(33)) + b"\xc2\xe1\xe2\xe3"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded without special tokens and terminated with ``end_id``, so a null or
    empty text yields only that id. Documents longer than ``capacity`` are split so that only the
    first piece can be shorter than ``capacity``. ``ids`` holds little-endian unsigned 32-bit
    integers. The tokenizer file is read on the driver and broadcast to the executors.

    Rows with a null id are dropped, and duplicate ids resolve to the text that sorts last. Other
    columns are ignored regardless of name, and empty input returns no rows.
    """
    distribute_library(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_doc_texts(docs).mapInArrow(
        partial(_tokenize_batches, definition, capacity, end_id), schema
    )


def _tokenize_batches(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = _get_tokenizer(definition.value)
    bytes_per_id = ID_TYPE.itemsize
    for batch in split_batches_by_text_size(batches, BATCH_BYTES):
        packed, offsets = raw_bytes(tokenizer.encode(batch["text"]))
        ids = np.insert(packed.view(ID_TYPE), offsets[1:] // bytes_per_id, end_id)
        token_counts = np.diff(offsets) // bytes_per_id + 1
        piece_counts = -(-token_counts // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = (
            np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
        )
        ends = token_counts[doc_idx] - capacity * (
            piece_counts[doc_idx] - 1 - piece_idx
        )
        lengths = np.minimum(ends, capacity)
        piece_offsets = np.append(0, np.cumsum(lengths)) * bytes_per_id
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": from_raw_bytes(ids, piece_offsets).cast(pa.binary()),
            }
        )


class CachingTokenizer:
    """A tokenizer with a bounded cache of token ids per word.

    A plain byte-level tokenizer splits at every space followed by a visible character, so each word
    can be encoded independently with its leading space. Other tokenizers bypass the cache and
    encode whole texts.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and not any(
                " " in t.content or t.lstrip or t.rstrip for t in added_tokens.values()
            )
        )
        excluded_bytes = _WHITESPACE_LEAD_BYTES + bytes(
            t.content.encode()[0] for t in added_tokens.values()
        )
        self._starts_word = ~np.isin(np.arange(256), list(excluded_bytes))
        sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
            np.int64
        )
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text."""
        if not self._by_word:
            encoded_texts = map(self._plain, texts.to_pylist())
            return pa.array([ids.tobytes() for ids in encoded_texts], pa.binary())
        data, offsets = raw_bytes(texts)
        is_boundary = self._word_gaps(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_array = pa.concat_arrays(
            [self._words, from_raw_bytes(data, boundaries)]
        ).dictionary_encode()
        cached_count = len(self._words)
        words = dict_array.dictionary
        ids = pa.concat_arrays([self._ids, self._encode_words(words[cached_count:])])
        cache_size = np.searchsorted(raw_bytes(words)[1][1:], MAX_CACHE_BYTES)
        self._words, self._ids = words[:cache_size], ids[:cache_size]
        packed, word_offsets = raw_bytes(ids.take(dict_array.indices[cached_count:]))
        return from_raw_bytes(
            packed, word_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _word_gaps(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Flag spaces followed by a word in the same text. The mask includes the end position."""
        is_gap = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_gap[spaces] = self._starts_word[data[spaces + 1]]
        is_gap[offsets - 1] = False
        return is_gap

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated batches, then split the ids by word using token sizes."""
        data, offsets = raw_bytes(words)
        is_batch_start = ~self._word_gaps(data, offsets)[offsets]
        is_batch_start[::WORDS_PER_CALL] = True
        texts = (
            from_raw_bytes(data, offsets[is_batch_start])
            .cast(pa.large_string())
            .to_pylist()
        )
        ids = np.concatenate([np.empty(0, ID_TYPE), *map(self._plain, texts)])
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, "right"
        )
        return from_raw_bytes(ids, token_offsets * ID_TYPE.itemsize)

    def _plain(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


@lru_cache(maxsize=1)
def _get_tokenizer(definition: bytes) -> CachingTokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingTokenizer(definition)
