"""Exact substring deduplication of long passages using suffix arrays.

A *window* is any ``min_bytes`` consecutive bytes of a text. To shard the search without missing a
match, each window is keyed by its *anchor*, or minimizer: the minimum hash of its fixed-length
substrings. Identical windows have the same anchor, and adjacent windows usually do, so consecutive
windows with the same anchor are grouped into a *segment*. Spark drops segments whose anchor occurs
only once, deduplicates the rest, and partitions them by anchor. Each shard's suffix array is then
built in external memory, and adjacent suffixes with a long common prefix identify the repeats.

Overlap between documents can also be counted in words, to detect passages too short to remove.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    expr,
    length,
    octet_length,
    substring,
    transform,
)
from xxhash import xxh3_64_intdigest

from staylens.llm.corpus import select_doc_texts
from staylens.llm.induced_sort import sort_suffixes
from staylens.llm.spans import complement_spans, merge_spans
from staylens.llm.spill import SpillArea, SpillQueue
from staylens.llm.workers import (
    split_batches_by_text_size,
    is_run_start,
    raw_bytes,
    distribute_library,
)
from staylens.operators.joins import HotKeys
from staylens.workspace import new_unique_path, store_with_metrics, stored

BATCH_BYTES = 1 << 20
STRIDE_WINDOWS = 1 << 16
SEGMENT_WINDOWS = 1 << 10
SEPARATOR = 0xFF
HASH_BASE = 0x9E3779B97F4A7C15
_SEGMENT_SCHEMA = (
    "doc_id long, start long, length long, anchor long, digest long, recurs boolean"
)
_REPEAT_RUN_SCHEMA = "variant long, first long, last long"


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Search settings. ``min_bytes`` is the minimum repeat length; the rest only tune performance.

    Longer anchors generate more segments but leave fewer to sort. A shard ends at the first new
    anchor after ``shard_bytes``, and each of its queues keeps ``memory_rows`` tuples in memory.
    """

    min_bytes: int = 400
    anchor_bytes: int = 100
    shard_bytes: int = 4 << 20
    memory_rows: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 < self.anchor_bytes <= self.min_bytes:
            raise ValueError("anchor_bytes must lie between 1 and min_bytes")


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove repeated passages from each document.

    Returns one row per document: ``doc_id``, ``n_bytes``, the removed ``spans`` and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a window that also occurs at another position
    in any document, even if the two overlap. All occurrences are removed, so no tie-breaking is
    needed, and duplicate texts at least one window long are emptied. ``spans`` are maximal ranges
    of byte offsets. ``kept`` is binary because a span boundary may fall inside a character.

    Null and empty texts have empty ``kept`` and ``spans``. Long texts are not truncated.

    Rows with a null id are dropped, and duplicate ids resolve to the text that sorts last. Other
    columns are ignored regardless of name, and empty input returns no rows.
    """
    distribute_library(docs.sparkSession)
    texts = select_doc_texts(docs)

    def remove_spans(data: Column) -> Column:
        gaps = complement_spans(col("spans"), length(data))
        parts = transform(
            gaps, lambda g: substring(data, g.first, g.length).cast("string")
        )
        return array_join(parts, "").cast("binary")

    return (
        texts.join(merge_spans(_find_repeated_spans(texts, search)), "doc_id", "left")
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "doc_id",
            octet_length("text").cast("long").alias("n_bytes"),
            "spans",
            transform(array(col("text").cast("binary")), remove_spans)[0].alias("kept"),
        )
    )


def count_shared_windows(docs: DataFrame, min_words: int = 51) -> DataFrame:
    """Count the windows of ``min_words`` consecutive words that each document shares with another.

    Returns ``doc_id`` and ``n_shared_windows``, the number of start positions of such windows, for
    documents that have any. Words are split on ASCII whitespace and compared case-sensitively by
    64-bit hash. Repeats within a single document do not count. Nulls and duplicate ids are handled
    as in :func:`remove_repeats`.

    Windows are compared individually only for anchors whose segments differ. Those unique to one
    document are subtracted from its total, which avoids joining the shared windows back.
    """
    distribute_library(docs.sparkSession)
    texts = select_doc_texts(docs)
    segments = texts.mapInArrow(
        partial(_split_word_segments, min_words), _SEGMENT_SCHEMA
    ).selectExpr(
        "doc_id", "start", f"length - {min_words - 1} AS windows", "anchor", "digest"
    )
    segments = stored(segments, "word-segments")
    is_shared = expr("min(doc_id) < max(doc_id) AS shared")
    digests_differ = expr("min(digest) < max(digest) AS differ")
    anchors = (
        segments.groupBy("anchor")
        .agg(is_shared, digests_differ)
        .filter("shared")
        .drop("shared")
    )
    candidates = segments.join(stored(anchors, "shared-word-anchors"), "anchor")
    candidates = stored(candidates.drop("anchor", "digest"), "word-suspects")
    ranges_agg = expr("collect_list(struct(start, windows)) AS wanted")
    starts = "flatten(transform(wanted, w -> sequence(w.start, w.start + w.windows - 1))) AS starts"
    unshared = (
        texts.join(
            candidates.filter("differ").groupBy("doc_id").agg(ranges_agg), "doc_id"
        )
        .selectExpr("doc_id", "text", starts)
        .mapInArrow(partial(_hash_word_windows, min_words), "doc_id long, digest long")
        .groupBy("digest")
        .agg(is_shared, expr("min(doc_id) AS owner"), expr("count(*) AS windows"))
        .filter("NOT shared")
    )
    return (
        candidates.select("doc_id", "windows")
        .union(unshared.selectExpr("owner", "-windows"))
        .groupBy("doc_id")
        .agg(expr("sum(windows) AS n_shared_windows"))
        .filter("n_shared_windows > 0")
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each row's offsets into it.

    Hashing is vectorized for words of up to 16 bytes, using their size and first and last 8 bytes.
    """
    data, offsets = raw_bytes(texts)
    # Separate texts with spaces, and pad the end so an 8-byte read of the last word is in bounds.
    data = np.insert(data, np.append(offsets, [len(data)] * 8), ord(" "))
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    starts, ends = (np.flatnonzero(np.diff(is_space)) + 1).reshape(-1, 2).T
    sizes = (ends - starts).view(np.uint64)
    u64_view = np.ndarray(len(data) - 7, "<u8", data, 0, 1)
    hashes = _mix_bits(u64_view[starts] << 64 - 8 * np.minimum(sizes, 8)) + sizes
    over_8_bytes = np.flatnonzero(sizes > 8)
    hashes[over_8_bytes] = _mix_bits(
        _mix_bits(hashes[over_8_bytes]) + u64_view[ends[over_8_bytes] - 8]
    )
    over_16_bytes = over_8_bytes[sizes[over_8_bytes] > 16]
    view = memoryview(data)
    ranges = zip(starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist())
    hashes[over_16_bytes] = np.array(
        [xxh3_64_intdigest(view[a:b]) for a, b in ranges], np.uint64
    )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 32) * np.uint64(HASH_BASE)
    return values ^ values >> 29


def _split_word_segments(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments measured in words instead of bytes."""
    search = RepeatSearchConfig(min_words, max(min_words // 3, 1))
    return _split_segments(
        search, split_batches_by_text_size(batches, BATCH_BYTES), _hash_words
    )


def _hash_word_windows(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the ``digest`` of the word window at each position in a text's ``starts``."""
    for batch in split_batches_by_text_size(batches, BATCH_BYTES):
        word_hashes, offsets = _hash_words(batch["text"])
        doc_idx = np.repeat(
            np.arange(len(batch)), batch["starts"].value_lengths().to_numpy()
        )
        starts, view = offsets[doc_idx] + batch[
            "starts"
        ].flatten().to_numpy(), memoryview(word_hashes)
        digests = [
            xxh3_64_intdigest(view[start : start + min_words])
            for start in starts.tolist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].to_numpy()[doc_idx],
                "digest": np.array(digests, np.uint64).view(np.int64),
            }
        )


def _find_repeated_spans(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return spans (``doc_id``, ``start``, ``end``) that together cover all repeated windows."""
    segments = stored(
        texts.mapInArrow(partial(_split_segments, search), _SEGMENT_SCHEMA), "segments"
    )
    is_shared = expr("count(*) > 1 OR bool_or(recurs) AS shared")
    anchors = (
        segments.groupBy("anchor").agg(is_shared).filter("shared").select("anchor")
    )
    candidates = segments.join(stored(anchors, "shared-anchors"), "anchor", "left_semi")
    candidates = stored(candidates, "suspects")
    variants, metrics = store_with_metrics(
        candidates.groupBy("anchor", "digest", "length")
        .agg(
            expr("min(struct(doc_id, start)) AS sample"), expr("count(*) > 1 AS copied")
        )
        .selectExpr(
            "* EXCEPT (sample)", "sample.*", "monotonically_increasing_id() AS variant"
        ),
        "variants",
        rows="count(*)",
    )
    hot_keys = HotKeys(["anchor"])
    if search.anchor_bytes < search.min_bytes:
        rows_per_shard = search.shard_bytes // search.min_bytes
        hot_keys = HotKeys.find(variants, ["anchor"], metrics["rows"], rows_per_shard)
    search_shards = partial(
        _search_shards, search, new_unique_path(texts.sparkSession, "spill")
    )
    # An anchor's only segment can go to any shard. Co-locate adjacent ones so they can share bytes.
    is_singleton = "count(*) OVER (PARTITION BY anchor) = 1"
    partition_key = (
        f"if({is_singleton}, xxhash64(doc_id, start DIV {8 * SEGMENT_WINDOWS}), anchor)"
    )
    regular_variants = variants.filter(f"NOT {hot_keys.is_hot}").withColumn(
        "anchor", expr(partition_key)
    )
    repeat_runs = (
        _with_segment_text(regular_variants, texts)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(search_shards, _REPEAT_RUN_SCHEMA)
    )
    if hot_keys.hashes:
        hot_variants = stored(
            _with_segment_text(variants.filter(hot_keys.is_hot), texts),
            "crowded-variants",
        )
        repeat_runs = repeat_runs.unionByName(_search_crowd(hot_variants, search))
    repeat_runs = repeat_runs.join(
        variants.select("variant", "anchor", "digest", "length"), "variant"
    )
    return candidates.join(repeat_runs, ["anchor", "digest", "length"]).selectExpr(
        "doc_id", "start + first AS start", f"start + last + {search.min_bytes} AS end"
    )


def _search_crowd(variants: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Reduce skew by recursively searching the segments of hot anchors with longer anchors.

    Recursion stops at the latest when an anchor spans a whole window. Its segments are then either
    duplicates, which are merged, or single-byte runs, which number at most :data:`SEGMENT_WINDOWS`.
    """
    slack = (search.min_bytes - search.anchor_bytes) // 8
    texts = variants.selectExpr("variant AS doc_id", "text")
    refined_search = replace(search, anchor_bytes=search.min_bytes - slack)
    repeated_spans = _find_repeated_spans(texts, refined_search)
    duplicate_spans = variants.filter("copied").selectExpr(
        "variant", "0L", "bigint(length(text))"
    )
    return (
        merge_spans(repeated_spans.union(duplicate_spans))
        .selectExpr("doc_id AS variant", "inline(spans)")
        .selectExpr("variant", "start AS first", f"end - {search.min_bytes} AS last")
    )


def _with_segment_text(variants: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the ``text`` of each distinct segment from one document that contains it."""
    segments_agg = expr(
        "collect_list(struct(variant, anchor, copied, start, length)) AS wanted"
    )
    text_sql = "substring(data, w.start + 1, w.length) AS text"
    struct_sql = f"struct(w.variant, w.anchor, w.copied, w.start, {text_sql})"
    array_sql = f"transform(array(binary(text)), data -> transform(wanted, w -> {struct_sql}))[0]"
    joined = texts.join(variants.groupBy("doc_id").agg(segments_agg), "doc_id")
    return joined.selectExpr("doc_id", f"inline({array_sql})")


def _split_segments(
    search: RepeatSearchConfig,
    batches: Iterable[pa.RecordBatch],
    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]] = raw_bytes,
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments. ``recurs`` flags an anchor that repeats within its segment."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        data, offsets = symbols(batch["text"])
        window_ends = np.maximum(offsets[1:] - search.min_bytes + 1, offsets[:-1])
        boundaries = np.union1d(offsets, window_ends)
        for chunk_start in range(0, len(data) - search.min_bytes + 1, STRIDE_WINDOWS):
            chunk = data[
                chunk_start : chunk_start + STRIDE_WINDOWS + search.min_bytes - 1
            ]
            hashes, minimizer_idx = _find_minimizers(chunk, search)
            low, high = np.searchsorted(
                boundaries, [chunk_start, chunk_start + len(minimizer_idx)]
            )
            starts, ends = _compute_segment_bounds(
                hashes, minimizer_idx, boundaries[low:high] - chunk_start
            )
            doc_idx = np.searchsorted(offsets, starts + chunk_start, "right") - 1
            in_bounds = starts + chunk_start < window_ends[doc_idx]
            starts = starts[in_bounds]
            ends = ends[in_bounds]
            doc_idx = doc_idx[in_bounds]
            stops, view = ends + search.min_bytes - 1, memoryview(chunk)
            ranges = zip(starts.tolist(), stops.tolist())
            digests = [xxh3_64_intdigest(view[start:stop]) for start, stop in ranges]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_idx],
                    "start": starts + chunk_start - offsets[doc_idx],
                    "length": stops - starts,
                    "anchor": hashes[minimizer_idx[starts]].view(np.int64),
                    "digest": np.array(digests, np.uint64).view(np.int64),
                    "recurs": minimizer_idx[starts] != minimizer_idx[ends - 1],
                }
            )


def _find_minimizers(
    data: np.ndarray, search: RepeatSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling hash at each position and the index of each window's minimum hash."""
    powers, inverse_powers = _compute_hash_powers(STRIDE_WINDOWS + search.min_bytes)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(powers[: len(data)] * data, out=prefix_sums[1:])
    hashes = prefix_sums[search.anchor_bytes :] - prefix_sums[: -search.anchor_bytes]
    hashes *= inverse_powers[: len(hashes)]
    min_keys = hashes * np.uint64(HASH_BASE) & np.uint64(0xFFFFFFFF00000000)
    min_keys |= np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    width = search.min_bytes - search.anchor_bytes + 1
    while step := min(covered, width - covered):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    return hashes, min_keys.astype(np.uint32)


@lru_cache(maxsize=4)
def _compute_hash_powers(count: int) -> list[np.ndarray]:
    bases = HASH_BASE, pow(HASH_BASE, -1, 1 << 64)
    return [np.cumprod(np.full(count, base, np.uint64)) for base in bases]


def _compute_segment_bounds(
    hashes: np.ndarray, least: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return window ranges, split at anchor changes, ``boundaries`` and the segment size limit."""
    run_starts = np.flatnonzero(is_run_start(least))
    starts = np.union1d(run_starts[is_run_start(hashes[least[run_starts]])], boundaries)
    ends = np.append(starts[1:], len(least))
    too_long = np.flatnonzero(ends - starts > SEGMENT_WINDOWS)
    split_points = [
        np.arange(starts[i], ends[i], SEGMENT_WINDOWS)[1:] for i in too_long
    ]
    starts = np.sort(np.concatenate([starts, *split_points]))
    return starts, np.append(starts[1:], len(least))


def _search_shards(
    search: RepeatSearchConfig, spill_folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, parts in groupby(
        _assign_shard_ids(batches, search.shard_bytes), itemgetter(0)
    ):
        with SpillArea(spill_folder, search.memory_rows) as spill_area:
            yield from _search_shard(
                map(itemgetter(1), parts), search.min_bytes, spill_area
            )


def _assign_shard_ids(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches sorted by anchor into ``(shard_id, slice)`` pairs."""
    shard_id = 0
    remaining_bytes = shard_bytes
    last_anchor = None
    for batch in filter(len, batches):
        anchors = batch["anchor"].to_numpy()
        offsets = raw_bytes(batch["text"])[1]
        is_new_anchor = is_run_start(anchors)
        is_new_anchor[0], last_anchor, start = anchors[0] != last_anchor, anchors[-1], 0
        for row in np.flatnonzero(is_new_anchor).tolist():
            if offsets[row] - offsets[start] >= remaining_bytes:
                yield shard_id, batch.slice(start, row - start)
                shard_id = shard_id + 1
                remaining_bytes = shard_bytes
                start = row
        yield shard_id, batch.slice(start)
        remaining_bytes -= offsets[-1] - offsets[start]


def _search_shard(
    batches: Iterable[pa.RecordBatch], min_bytes: int, spill_area: SpillArea
) -> Iterator[pa.RecordBatch]:
    """Yield the ``first`` and ``last`` window of each run of repeated windows in each segment."""
    metadata = []

    def iter_segment_bytes() -> Iterator[np.ndarray]:
        for batch in batches:
            data, window_counts, lengths = _concatenate_segments(batch, min_bytes)
            metadata.append(
                np.stack([batch["variant"], batch["copied"], window_counts, lengths])
            )
            yield data

    data = spill_area.column(iter_segment_bytes(), np.uint8)
    variants, has_duplicates, window_counts, lengths = np.concatenate(metadata, axis=1)
    starts = np.cumsum(lengths) - lengths
    # Weight per position: 1 in a unique segment, 2 in a duplicated one, 0 past its last window.
    counts = np.stack(
        [has_duplicates + 1, np.zeros_like(has_duplicates)], axis=1
    ).astype(np.uint8)
    run_lengths = np.stack([window_counts, lengths - window_counts], axis=1)
    weights = spill_area.column(map(np.repeat, counts, run_lengths), np.uint8)
    queue = SpillQueue(
        spill_area, np.arange(spill_area.block_rows, len(data), spill_area.block_rows)
    )
    for positions in _find_repeated_windows(data, weights, min_bytes, spill_area):
        queue.push(np.sort(positions)[None])
    for (positions,), _ in iter(queue.pop, None):
        segment_idx = np.searchsorted(starts, positions, "right") - 1
        is_first = is_run_start(positions - np.arange(len(positions))) | is_run_start(
            segment_idx
        )
        positions = positions - starts[segment_idx]
        is_last = np.roll(is_first, -1)
        yield pa.record_batch(
            {
                "variant": variants[segment_idx[is_first]],
                "first": positions[is_first],
                "last": positions[is_last],
            }
        )


def _concatenate_segments(
    batch: pa.RecordBatch, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated segments, with each one's window count and length in the result.

    If a segment is continued by the next, their overlap is trimmed from its end. Otherwise a
    separator is appended. This limits single-byte runs to the length of a few segments, since
    induced sorting processes them one position at a time.
    """
    data, offsets = raw_bytes(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    starts = batch["start"].to_numpy()
    sizes = np.diff(offsets)
    window_counts = sizes - min_bytes + 1
    is_last = np.append(
        (np.diff(doc_ids) != 0) | (np.diff(starts) != window_counts[:-1]), True
    )
    lengths = np.where(is_last, sizes, window_counts)
    run_lengths = np.stack([lengths, sizes - lengths], axis=1).ravel()
    trimmed = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    return (
        np.insert(trimmed, np.cumsum(lengths)[is_last], SEPARATOR),
        window_counts,
        lengths + is_last,
    )


def _find_repeated_windows(
    data: np.ndarray, weights: np.ndarray, min_bytes: int, spill_area: SpillArea
) -> Iterator[np.ndarray]:
    """Yield positions of windows in duplicated segments or equal to a suffix array neighbour."""
    group_count = 0
    last_group_id = -1
    last_position = 0
    for positions, lcp in sort_suffixes(data, min_bytes, spill_area):
        group_ids = group_count + np.cumsum(lcp < min_bytes)
        group_count = group_ids[-1]
        counts = weights[positions]
        positions = np.append(last_position, positions[counts > 0])
        group_ids = np.append(last_group_id, group_ids[counts > 0])
        is_equal = group_ids[1:] == group_ids[:-1]
        yield positions[
            np.append(is_equal, False)
            | np.append(False, is_equal | (counts[counts > 0] > 1))
        ]
        last_group_id = group_ids[-1]
        last_position = positions[-1]
