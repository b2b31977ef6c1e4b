"""Near-duplicate vector detection using an inverted multi-index.

Each distinct vector is indexed in its nearest cell and probes as many additional cells as the
target recall requires. Within a cell, query vectors (visitors) are verified against indexed vectors
(residents) by exact cosine similarity. Oversized cells are split into tiles, and each tile emits
link counts and a spanning forest instead of individual pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, mode, size

from staylens.llm.corpus import bounded_sample, deduplicate_by_key
from staylens.llm.multi_index import (
    BLOCK_ROWS,
    MultiIndex,
    rescale_rows,
    normalize_rows,
)
from staylens.llm.workers import as_lists, as_matrix, distribute_library
from staylens.operators.components import connected_components
from staylens.workspace import store_with_metrics, stored

TILE_RESIDENTS = 1_024
TILE_VISITORS = 8_192
_TILE_RESULT_SCHEMA = "vec_id long, links long, root long"


@dataclass(frozen=True)
class VectorSearchConfig:
    """Settings for the near-duplicate vector search.

    Vectors are linked if their cosine similarity is at least ``min_cosine``. ``recall`` is the
    target recall for even the weakest links.

    The index is sized for about ``cell_rows`` vectors per cell. Its codebooks are fitted on at most
    ``sample_rows`` vectors, but every vector is indexed.
    """

    min_cosine: float = 0.95
    recall: float = 0.98
    cell_rows: int = 128
    sample_rows: int = 50_000


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    ``n_links`` counts the other directly linked vectors, including exact duplicates.
    ``component_id`` is the minimum id in the connected component, and only that vector is ``kept``.
    Cosine similarity is computed in double precision, and the threshold is an inclusive minimum.

    An ``embedding`` that is null, empty or all zeros, or has a null or non-finite element, has no
    links. Vectors of different dimensions are never linked.

    Rows with a null id are dropped, and duplicate ids keep the greatest vector. Other columns are
    ignored regardless of name, and empty input produces no rows.
    """
    distribute_library(embeddings.sparkSession)
    vectors = _with_fingerprints(embeddings)
    distinct_vectors, metrics = store_with_metrics(
        vectors.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            *map(
                expr,
                ("min(vec_id) vec_id", "count(*) copies", "first(embedding) embedding"),
            )
        ),
        "distinct-vectors",
        rows="count(*)",
    )
    indexed = _assign_cells(distinct_vectors, metrics["rows"], config)
    tile_results = stored(_verify_cells(indexed, config), "links")
    link_counts = tile_results.groupBy("vec_id").agg(expr("sum(links) AS links"))
    linked = (
        distinct_vectors.join(link_counts, "vec_id", "left")
        .join(
            connected_components(tile_results, "vec_id", "root"),
            expr("vec_id = node"),
            "left",
        )
        .selectExpr(
            "fingerprint",
            "coalesce(links, 0) + copies - 1 AS links",
            "coalesce(root, vec_id) AS root",
        )
        .filter("links > 0")
    )
    return vectors.join(
        stored(linked, "linked-vectors"), "fingerprint", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root, vec_id) = vec_id AS kept",
    )


def measure_recall(
    embeddings: DataFrame,
    result: DataFrame,
    min_cosine: float = 0.95,
    query_step: int = 50,
) -> float:
    """Return the recall of ``result`` against a brute-force search, or 1 if no true links exist.

    The queries are the vectors whose id is divisible by ``query_step``. They are compared with all
    vectors, block by block. ``result`` has no false positives, so comparing counts is enough.
    """
    distribute_library(embeddings.sparkSession)
    vectors = _with_fingerprints(embeddings).filter("fingerprint IS NOT NULL")
    is_query = f"vec_id % {query_step} = 0"
    num_vectors, num_queries = vectors.selectExpr(
        "count(*)", f"count_if({is_query})"
    ).first()

    def count_links(tile: pa.Table) -> pa.Table:
        blocks = _iter_adjacency_blocks(*_split_indexed_and_queries(tile), min_cosine)
        return pa.table(
            {"links": [sum(int(adjacency.sum()) for _, adjacency in blocks)]}
        )

    assignments = vectors.selectExpr(
        "vec_id",
        "embedding",
        "0 AS cell",
        f"explode(if({is_query}, array(true, false), array(true))) AS resides",
        f"{num_vectors // TILE_RESIDENTS + 1} AS resident_chunks",
        f"{num_queries // TILE_VISITORS + 1} AS visitor_chunks",
    )
    true_links = (
        _group_into_tiles(assignments)
        .applyInArrow(count_links, "links long")
        .selectExpr("sum(links)")
        .first()[0]
    )
    found_links = result.filter(is_query).selectExpr("sum(n_links)").first()[0]
    return found_links / true_links if true_links else 1.0


def _with_fingerprints(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id and add a 128-bit ``fingerprint``, which is null for invalid vectors."""
    max_abs = "greatest(array_max(embedding), -array_min(embedding))"
    no_null_or_nan = "array_contains(embedding, double('NaN')) IS FALSE"
    is_valid = f"{no_null_or_nan} AND {max_abs} > 0 AND {max_abs} < double('Infinity')"
    vectors = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return deduplicate_by_key(vectors, "vec_id", "embedding").selectExpr(
        "*",
        f"if({is_valid}, struct(xxhash64(embedding), xxhash64(1, embedding)), NULL) AS fingerprint",
    )


def _assign_cells(
    vectors: DataFrame, rows: int, config: VectorSearchConfig
) -> DataFrame:
    """Fit the index on vectors of the most common dimension and add every vector's ``cells``."""
    vectors = vectors.select("vec_id", "copies", "embedding")
    with_cells = vectors.selectExpr("*", "array(0L) AS cells")
    if not rows:
        return with_cells
    modal_dim = vectors.select(mode(size("embedding"), deterministic=True)).first()[0]
    modal_dim_vectors = vectors.filter(size("embedding") == modal_dim)
    sample = bounded_sample(modal_dim_vectors, "vec_id", config.sample_rows)
    unit_vectors = normalize_rows(as_matrix(sample.toArrow()["embedding"]))
    index = MultiIndex.fit(unit_vectors, math.ceil(math.sqrt(rows / config.cell_rows)))
    probes = index.probes_for(unit_vectors, config.min_cosine, config.recall)
    probe_fn = partial(
        _probe_index, vectors.sparkSession.sparkContext.broadcast(index), probes
    )
    return stored(
        vectors.mapInArrow(probe_fn, with_cells.schema.toNullable()), "indexed-vectors"
    )


def _probe_index(
    index: Broadcast, probes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"])
        for dim in pc.unique(dims):
            same_dim_batch = batch.filter(pc.equal(dims, dim))
            for start in range(0, len(same_dim_batch), BLOCK_ROWS):
                block = same_dim_batch.slice(start, BLOCK_ROWS)
                nearest_cells = index.value.traverse(
                    normalize_rows(as_matrix(block["embedding"]))
                )
                cells = np.stack(list(islice(nearest_cells, probes)), axis=1)
                yield block.append_column("cells", as_lists(cells))


def _verify_cells(vectors: DataFrame, config: VectorSearchConfig) -> DataFrame:
    """Return each linked vector's ``links`` count and component ``root`` (minimum id) per tile."""
    indexed = vectors.selectExpr("*", "cells[0] AS cell", "true AS resides")
    queries = vectors.selectExpr("*", "explode(cells) AS cell", "false AS resides")
    assignments = indexed.union(queries.withColumn("cells", F.slice("cells", 1, 1)))
    chunk_counts = (
        assignments.groupBy("cell")
        .agg(
            expr(f"ceil(count_if(resides) / {TILE_RESIDENTS}) AS resident_chunks"),
            expr(f"ceil(count_if(NOT resides) / {TILE_VISITORS}) AS visitor_chunks"),
        )
        .filter("greatest(resident_chunks, visitor_chunks) > 1 OR resident_chunks = 0")
    )
    assignments = assignments.join(
        stored(chunk_counts, "crowded-cells"), "cell", "left"
    )
    assignments = assignments.fillna(1, ["resident_chunks", "visitor_chunks"]).filter(
        "resident_chunks > 0"
    )
    return _group_into_tiles(assignments).applyInArrow(
        lambda tile: _verify_tile(tile, config.min_cosine), _TILE_RESULT_SCHEMA
    )


def _group_into_tiles(assignments: DataFrame) -> GroupedData:
    """Group each cell into tiles, one for every pair of an indexed chunk and a query chunk."""
    replicated = assignments.selectExpr(
        "* EXCEPT (resident_chunks, visitor_chunks)",
        "pmod(xxhash64(vec_id), if(resides, resident_chunks, visitor_chunks)) AS own",
        "explode(sequence(0, if(resides, visitor_chunks, resident_chunks) - 1)) AS facing",
    )
    return replicated.selectExpr(
        "* EXCEPT (own, facing)",
        "size(embedding) AS length",
        "if(resides, own, facing) AS resident_chunk",
        "if(resides, facing, own) AS visitor_chunk",
    ).groupBy("cell", "length", "resident_chunk", "visitor_chunk")


def _split_indexed_and_queries(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    return tile.filter(tile["resides"]), tile.filter(pc.invert(tile["resides"]))


def _iter_adjacency_blocks(
    indexed: pa.Table, queries: pa.Table, min_cosine: float
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield each query block and its adjacency matrix against ``indexed``, without self-links."""
    if not len(indexed):
        return
    indexed_matrix = rescale_rows(as_matrix(indexed["embedding"]))
    for start in range(0, len(queries), TILE_RESIDENTS):
        block = queries.slice(start, TILE_RESIDENTS)
        query_matrix = rescale_rows(as_matrix(block["embedding"]))
        norms = np.outer(
            np.linalg.norm(query_matrix, axis=1), np.linalg.norm(indexed_matrix, axis=1)
        )
        not_self = block["vec_id"].to_numpy()[:, None] != indexed["vec_id"].to_numpy()
        yield block, (query_matrix @ indexed_matrix.T / norms >= min_cosine) & not_self


def _verify_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    indexed, queries = _split_indexed_and_queries(tile)
    ids, first_rows = np.unique(tile["vec_id"].to_numpy(), return_index=True)
    copies = tile["copies"].to_numpy()[first_rows]
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for block, adjacency in _iter_adjacency_blocks(indexed, queries, min_cosine):
        rows, columns = np.nonzero(adjacency)
        src = np.searchsorted(ids, block["vec_id"].to_numpy())[rows]
        dst = np.searchsorted(ids, indexed["vec_id"].to_numpy())[columns]
        _union_components(roots, src, dst)
        # Vectors that probe each other's cells match twice; count only the lower id's query.
        primary_cells = as_matrix(block["cells"])[rows, 0]
        should_count = np.ones(len(rows), bool)
        for probed_cells in as_matrix(indexed["cells"]).T:
            should_count &= (src < dst) | (probed_cells[columns] != primary_cells)
        np.add.at(link_counts, src[should_count], copies[dst[should_count]])
        np.add.at(link_counts, dst[should_count], copies[src[should_count]])
    is_linked = (link_counts > 0) | (ids[roots] != ids)
    return pa.table(
        {
            "vec_id": ids[is_linked],
            "links": link_counts[is_linked],
            "root": ids[roots][is_linked],
        }
    )


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge new edges into ``roots`` in place. Each node maps to its component's minimum node."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
