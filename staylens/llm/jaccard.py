"""Exact Jaccard similarity self-join on word shingles, using prefix, length and bitmap filters.

1. Documents with identical shingle sets are deduplicated to a single representative.
2. Prefix filtering: similar sets must share one of their rarest shingles. Documents that do are
   grouped into a *block*, keyed by one of their ids so that a cluster of near-duplicates produces
   a few blocks rather than one per shingle. Without blocking, the number of tiles would be
   quadratic in the corpus size.
3. Length filtering: each block is partitioned into bands by set size, so that only sets in the
   same or adjacent bands can match. Large bands are split into chunks. A *tile* is a pair of
   chunks and is the unit of work.
4. Bitmap filtering: within a tile, each set is hashed into a bitmap. The Hamming distance gives an
   upper bound on the overlap (Sandes et al., "Bitmap Filter", Information Systems 88, 2020), and
   the remaining candidate pairs are verified by intersecting their sorted arrays.

No step introduces false negatives. Shingles are compared as 64-bit hashes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from staylens.llm.corpus import prepare_lookup_table, select_doc_texts
from staylens.llm.workers import (
    split_batches_by_text_size,
    is_run_start,
    distribute_library,
    stable_argsort,
)
from staylens.operators.components import connected_components
from staylens.workspace import store_with_metrics, stored

BATCH_BYTES = 4 << 20
MAX_COMMON_SHINGLES = 1 << 20
BUCKET_SHINGLES = 1 << 21
CHUNK_SHINGLES = 1 << 19
CHUNK_DOCUMENTS = 1 << 11
BITS_PER_SHINGLE = 8
WORD_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LINK_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("doc_id", "other_id", "overlap", "union")}
)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match criterion: Jaccard similarity of at least ``percent`` on ``words``-word shingles."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent between 1 and 100")

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text.

        A non-blank text with fewer than ``words`` words produces a single shingle.
        """
        weights = np.cumprod(np.full(self.words, WORD_HASH_MULTIPLIER, np.uint64))
        for text in texts.cast(pa.large_binary()).to_pylist():
            words = text.lower().split()
            hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
            if words:
                hashes = np.correlate(hashes, weights[: len(words)], "valid")
            shingles = np.sort(hashes.view(np.int64))
            yield shingles[is_run_start(shingles)]

    def is_reached(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return whether two sets with this overlap and combined size meet the threshold."""
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def prefix_length(self, size: int) -> int:
        """Return the number of rarest shingles to index, with a margin to prune chance matches."""
        return size - self._least_overlap(size) + 1 + self._surplus(size)

    def shared_in_prefix(self, size: int) -> int:
        """Return the minimum overlap between a set's prefix and the prefix of any matching set."""
        min_overlap = self._least_overlap(size)
        return min(min_overlap, self._surplus(min_overlap) + 1)

    def _least_overlap(self, size: int) -> int:
        return -(-size * self.percent // 100)

    @staticmethod
    def _surplus(size: int) -> int:
        return 4 + size // 16


def find_near_duplicate_groups(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the minimum id in the document's connected component, including its own.
    Text is tokenized on ASCII whitespace, with A-Z lowercased. The threshold is inclusive. Null,
    empty and blank texts have no shingles and never match; long texts are not truncated.

    Pairs already known to be connected are skipped. In a large block, the first pass compares only
    adjacent chunks. The second pass skips comparisons within the largest resulting component, so
    runtime is linear in the size of a very large near-duplicate cluster.

    Rows with a null id are dropped, and duplicate ids are resolved by keeping the maximum text.
    Other columns are ignored regardless of name. Empty input returns no rows.
    """
    join = _SimilarityJoin(docs, similarity)
    initial_edges = join.links(
        join.members, "abs(chunk - other_chunk) <= 1", spanning=True
    )
    components = connected_components(initial_edges, "doc_id", "other_id")
    large_blocks = stored(
        _compute_band_sizes(join.members).filter("chunks > 2").select("block"),
        "crowded-blocks",
    )
    if not large_blocks.isEmpty():
        members = _mark_settled(
            join.members.join(large_blocks, "block", "left_semi"), components
        )
        remaining_edges = join.links(
            members, "NOT (settled AND other.settled)", spanning=True
        )
        components = connected_components(
            components.union(remaining_edges.select("doc_id", "other_id")),
            "node",
            "root",
        )
    return join.documents.join(
        components, expr("representative = node"), "left"
    ).selectExpr(
        "doc_id", "n_shingles", "coalesce(root, representative) AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a document membership table.

    Pairs have ``doc_id`` < ``other_id``, ``overlap`` and ``union``. Both ids refer to the
    ``representative`` column of the membership table, which has one row per document.
    """
    join = _SimilarityJoin(docs, similarity)
    pairs = join.links(join.members, "true", spanning=False).distinct()
    return pairs, join.documents.select("doc_id", "n_shingles", "representative")


class _SimilarityJoin:
    """Materialized intermediate tables used to build the tiles of the self-join."""

    def __init__(self, docs: DataFrame, similarity: JaccardSimilarity):
        distribute_library(docs.sparkSession)
        texts = select_doc_texts(docs)
        self._similarity = similarity
        schema = "doc_id long, n_shingles long, needed long, digest binary, shingle long, n long"
        shingle_stats, metrics = store_with_metrics(
            texts.mapInArrow(partial(_compute_shingle_stats, similarity), schema),
            "census",
            shingles="coalesce(sum(n_shingles), 0)",
        )
        self.documents = stored(
            _with_representatives(shingle_stats.filter("shingle IS NULL")), "sets"
        )
        postings = _find_shared_prefixes(
            texts,
            similarity,
            _broadcast_frequent_shingles(shingle_stats),
            metrics["shingles"],
        )
        self.members = _select_block_members(postings, self.documents, similarity)
        member_ids = prepare_lookup_table(
            self.members.select("doc_id").distinct(), "member-ids"
        )
        member_texts = texts.join(member_ids, "doc_id", "left_semi")
        sets = member_texts.mapInArrow(
            partial(_serialize_shingle_sets, similarity), "doc_id long, shingles binary"
        )
        self._sets = stored(sets, "shingles")

    def links(self, members: DataFrame, tile_filter: str, spanning: bool) -> DataFrame:
        """Return matching pairs from the tiles whose two chunks satisfy ``tile_filter``."""
        similarity = self._similarity
        chunk_key = "struct(band, settled, chunk)"
        other_chunk_key = "struct(other.band, other.settled, other_chunk AS chunk)"
        tile_assignments = (
            _with_chunks(members)
            .filter(tile_filter)
            .selectExpr(
                "doc_id",
                "block",
                f"{chunk_key} AS own",
                f"{other_chunk_key} AS facing",
                "other.documents",
            )
            .filter("own <> facing OR documents > 1")
            .selectExpr(
                "doc_id",
                "to_json(struct(block, least(own, facing), greatest(own, facing))) AS tile",
                "own <= facing AS is_row",
                "own >= facing AS is_column",
            )
        )
        return (
            tile_assignments.join(self._sets, "doc_id")
            .groupBy("tile")
            .applyInArrow(
                lambda tile: _find_tile_links(tile, similarity, spanning),
                ", ".join(f"`{name}` long" for name in _LINK_SCHEMA.names),
            )
        )


def _compute_shingle_stats(
    similarity: JaccardSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a row per document, and a row per ``shingle`` in ``n`` > 2 distinct sets of a batch."""
    schema = pa.schema(
        {
            name: pa.int64()
            for name in ("doc_id", "n_shingles", "needed", "digest", "shingle", "n")
        }
        | {"digest": pa.binary()}
    )

    def make_batch(**columns) -> pa.RecordBatch:
        nulls = pa.nulls(len(columns["doc_id"]))
        return pa.record_batch(
            [columns.get(name, nulls) for name in schema.names], schema
        )

    for batch in split_batches_by_text_size(batches, BATCH_BYTES):
        doc_ids, sets = batch["doc_id"].to_numpy(), list(
            similarity.shingle_sets(batch["text"])
        )
        sizes = list(map(len, sets))
        digests = list(map(xxh3_128_digest, sets))
        min_prefix_overlaps = list(map(similarity.shared_in_prefix, sizes))
        yield make_batch(
            doc_id=doc_ids, n_shingles=sizes, needed=min_prefix_overlaps, digest=digests
        )
        distinct_indices = list(dict(zip(digests, range(len(sets)))).values())
        shingles = np.concatenate([sets[i] for i in distinct_indices])
        owners = np.repeat(doc_ids[distinct_indices], np.take(sizes, distinct_indices))
        shingles, _, counts, min_doc_ids = _group_postings(shingles, owners)
        yield make_batch(
            doc_id=min_doc_ids[counts > 2],
            shingle=shingles[counts > 2],
            n=counts[counts > 2],
        )


def _group_postings(shingles: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group postings by shingle, where ``owners`` holds each posting's document id.

    Return the distinct shingles, the document ids ordered by shingle, and the count and minimum
    document id for each shingle.
    """
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    starts = np.flatnonzero(is_run_start(shingles))
    counts = np.diff(starts, append=len(shingles))
    return shingles[starts], owners, counts, np.minimum.reduceat(owners, starts)


def _with_representatives(doc_stats: DataFrame) -> DataFrame:
    duplicate_sets = (
        doc_stats.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(expr("min(doc_id) AS least"), expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    return doc_stats.join(
        prepare_lookup_table(duplicate_sets, "copied-sets"), "digest", "left"
    ).selectExpr(
        "doc_id", "n_shingles", "needed", "coalesce(least, doc_id) AS representative"
    )


def _broadcast_frequent_shingles(shingle_stats: DataFrame) -> Broadcast:
    """Broadcast the most frequent shingles, sorted by hash, with counts and minimum document ids.

    All other shingles are treated as equally rare. Any consistent global ordering yields the same
    matches, so the size limit only affects how well boilerplate is excluded from the prefixes.
    """
    frequent_shingles = (
        shingle_stats.filter("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(expr("sum(n) AS n"), expr("min(doc_id) AS block"))
        .orderBy(desc("n"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
    )
    table = stored(frequent_shingles, "common-shingles").toArrow().sort_by("shingle")
    sentinels = np.iinfo(np.int64).max, 0, 0
    columns = [
        np.append(column, sentinel)
        for column, sentinel in zip(table.columns, sentinels)
    ]
    return shingle_stats.sparkSession.sparkContext.broadcast(columns)


def _find_shared_prefixes(
    texts: DataFrame, similarity: JaccardSimilarity, common: Broadcast, shingles: int
) -> DataFrame:
    """Return ``doc_id`` and ``block`` for each prefix shingle that another prefix may contain."""
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(4 * n_partitions, shingles // BUCKET_SHINGLES)
    schema = "bucket long, keys array<long>, owners array<long>"
    return (
        texts.mapInArrow(
            partial(_emit_prefix_postings, similarity, common, n_buckets), schema
        )
        .groupBy("bucket")
        .applyInArrow(_assign_block_ids, "doc_id long, block long")
    )


def _emit_prefix_postings(
    similarity: JaccardSimilarity,
    common: Broadcast,
    buckets: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield prefix postings, packed into arrays by bucket.

    Rare shingles go to even buckets, partitioned by shingle. Frequent shingles already have a
    block id, so they go to odd buckets, partitioned by document id to avoid skew from hot keys.
    """
    frequent_shingles, counts, block_ids = common.value
    for batch in split_batches_by_text_size(batches, BATCH_BYTES):
        prefixes = []
        for shingles in similarity.shingle_sets(batch["text"]):
            indices = np.searchsorted(frequent_shingles, shingles)
            rarest_first = np.argsort(
                counts[indices] * (frequent_shingles[indices] == shingles),
                kind="stable",
            )
            prefixes.append(
                shingles[rarest_first[: similarity.prefix_length(len(shingles))]]
            )
        keys = np.concatenate(prefixes)
        owners = np.repeat(batch["doc_id"].to_numpy(), list(map(len, prefixes)))
        indices = np.searchsorted(frequent_shingles, keys)
        is_frequent = frequent_shingles[indices] == keys
        bucket_ids = 2 * (np.where(is_frequent, owners, keys) % buckets) + is_frequent
        keys = np.where(is_frequent, block_ids[indices], keys)
        order = stable_argsort(bucket_ids)
        offsets = np.append(np.flatnonzero(is_run_start(bucket_ids[order])), len(order))
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[offsets[:-1]]],
                "keys": pa.ListArray.from_arrays(offsets, keys[order]),
                "owners": pa.ListArray.from_arrays(offsets, owners[order]),
            }
        )


def _assign_block_ids(bucket: pa.Table) -> pa.Table:
    keys, owners = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("keys", "owners")
    )
    if bucket["bucket"][0].as_py() % 2:
        return pa.table({"doc_id": owners, "block": keys})
    _, owners, counts, min_doc_ids = _group_postings(keys, owners)
    is_shared = counts > 1
    block_ids = np.repeat(min_doc_ids[is_shared], counts[is_shared])
    return pa.table(
        {"doc_id": owners[np.repeat(is_shared, counts)], "block": block_ids}
    )


def _select_block_members(
    postings: DataFrame, documents: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Select representatives with enough shared prefix shingles, dropping singleton blocks.

    To prune chance matches, each document is removed from the blocks where it has the fewest
    postings, as long as those total less than half of its required prefix overlap. Any two
    matching sets are therefore still guaranteed to share a block.
    """
    band_width = math.log(100 / similarity.percent) + 1e-6
    members = (
        postings.groupBy("doc_id", "block")
        .count()
        .join(
            documents.filter("doc_id = representative").drop("representative"), "doc_id"
        )
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY doc_id ORDER BY count, block) AS so_far",
            "sum(count) OVER (PARTITION BY doc_id) AS shared",
        )
        .filter("shared >= needed AND 2 * so_far >= needed")
        .selectExpr(
            "block",
            "doc_id",
            "n_shingles",
            f"floor(ln(n_shingles) / {band_width}) AS band",
            "false AS settled",
        )
    )
    members = stored(members, "block-members")
    shared_blocks = prepare_lookup_table(
        members.groupBy("block").count().filter("count > 1"), "shared-blocks"
    )
    return stored(members.join(shared_blocks, "block", "left_semi"), "block-members")


def _serialize_shingle_sets(
    similarity: JaccardSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches, BATCH_BYTES):
        serialized_sets = [
            shingles.tobytes() for shingles in similarity.shingle_sets(batch["text"])
        ]
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": serialized_sets})


def _compute_band_sizes(members: DataFrame) -> DataFrame:
    """Count the ``documents`` and required ``chunks`` for each band of each block."""
    n_chunks_expr = (
        f"greatest(sum(n_shingles) / {CHUNK_SHINGLES}, count(*) / {CHUNK_DOCUMENTS})"
    )
    return members.groupBy("block", "band", "settled").agg(
        expr("count(*) AS documents"),
        expr(f"least(ceil({n_chunks_expr}), count(*)) AS chunks"),
    )


def _with_chunks(members: DataFrame) -> DataFrame:
    """Assign each member a ``chunk`` and pair it with every chunk of its own or adjacent bands."""
    band_sizes = expr("collect_list(struct(band, settled, documents, chunks)) AS cells")
    own_band_expr = (
        "filter(cells, cell -> cell.band = band AND cell.settled = settled)[0]"
    )
    return (
        members.join(
            stored(
                _compute_band_sizes(members).groupBy("block").agg(band_sizes), "cells"
            ),
            "block",
        )
        .selectExpr(
            "* EXCEPT (cells)",
            f"pmod(xxhash64(doc_id), {own_band_expr}.chunks) AS chunk",
            "explode(filter(cells, cell -> abs(cell.band - band) <= 1)) AS other",
        )
        .selectExpr("*", "explode(sequence(0, other.chunks - 1)) AS other_chunk")
    )


def _mark_settled(members: DataFrame, components: DataFrame) -> DataFrame:
    """Set ``settled`` for the members of the largest known component in each block."""
    with_roots = members.join(components, expr("doc_id = node"), "left").selectExpr(
        "* EXCEPT (node, root, settled)", "coalesce(root, doc_id) AS root"
    )
    component_sizes = with_roots.groupBy("block", "root").count()
    largest_components = component_sizes.groupBy("block").agg(
        expr("max(struct(count, root)).root AS largest")
    )
    joined = with_roots.join(stored(largest_components, "largest-groups"), "block")
    return stored(joined.selectExpr("*", "root = largest AS settled"), "block-members")


def _find_tile_links(
    tile: pa.Table, similarity: JaccardSimilarity, spanning: bool
) -> pa.Table:
    """Return matches between a tile's rows and columns; if ``spanning``, only a spanning forest."""
    # Sort so that a retried task picks the same spanning edges regardless of input row order.
    tile = tile.sort_by("doc_id")
    doc_ids, is_row, is_column = (
        tile[name].to_numpy() for name in ("doc_id", "is_row", "is_column")
    )
    sets = [
        np.frombuffer(serialized, np.int64)
        for serialized in tile["shingles"].to_pylist()
    ]
    sizes = np.array(list(map(len, sets)))
    bitmaps = _build_bitmaps(sets)
    component_ids = np.arange(len(sets))
    is_pending = is_column.copy()
    edges = []
    for row in np.flatnonzero(is_row):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (component_ids != component_ids[row]))
        size_sums = sizes[candidates] + sizes[row]
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        max_overlaps = np.minimum(
            (size_sums - hamming_distances) // 2,
            np.minimum(sizes[candidates], sizes[row]),
        )
        closest_first = np.argsort(hamming_distances)
        candidates = candidates[
            closest_first[similarity.is_reached(max_overlaps, size_sums)[closest_first]]
        ]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            overlap = _intersection_size(sets[row], sets[candidate])
            size_sum = sizes[row] + sizes[candidate]
            if similarity.is_reached(overlap, size_sum):
                edges.append(
                    [*sorted(doc_ids[[row, candidate]]), overlap, size_sum - overlap]
                )
                if spanning:
                    component_ids[component_ids == component_ids[candidate]] = (
                        component_ids[row]
                    )
                    candidates = candidates[
                        component_ids[candidates] != component_ids[row]
                    ]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 4).T), _LINK_SCHEMA)


def _build_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap of 64-bit words per set, sized so that even the largest set stays sparse."""
    n_words = -(-max(map(len, sets)) * BITS_PER_SHINGLE // 64)
    bits = np.zeros((len(sets), 64 * n_words), bool)
    for row, shingles in zip(bits, sets):
        row[shingles % len(row)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(
        left.take(np.searchsorted(left, right), mode="clip") == right
    )
