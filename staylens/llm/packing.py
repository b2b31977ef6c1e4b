"""Best-fit bin packing of document pieces into sequences, in bulk-synchronous iterations.

Each iteration range-sorts the pending pieces together with the gaps (remaining capacity) of the
open sequences, by descending size. Each piece is assigned to the nearest preceding free gap, which
is the smallest that fits it. As in parallel bracket matching, no sequential scan is needed: a
prefix sum of gaps minus pieces gives every row a nesting *level*, and within a level each gap is
followed by its matching piece. Pieces competing for the same gap are therefore resolved by rank.
The gap sizes are then updated for the next iteration.

New sequences are opened only when a lower bound proves that the open ones are insufficient.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    expr,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from staylens.functions.sql_text import quoted
from staylens.operators.rows import create_empty_df
from staylens.workspace import IterationState, store_with_metrics, stored

# Number of low bits ``monotonically_increasing_id`` uses for the row index within a partition.
ROW_BITS = 33

# Sequences are opened one size class at a time, where a class is the number of pieces that fit in
# a sequence. To save iterations, that number is capped at SMALL_PIECES_PER_SEQUENCE, and all
# remaining classes are merged once they need at most FINAL_SHARE of the sequences already open.
SMALL_PIECES_PER_SEQUENCE = 8
FINAL_SHARE = 0.02


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    ``pieces`` is the output of :func:`staylens.llm.tokens.tokenize_into_pieces`: it has ``doc_id``
    and a ``length`` from 1 to ``capacity``, with at most one piece per document below capacity.
    Existing ``sequence_id`` and ``offset`` columns are replaced; other columns pass through. Each
    full-length piece gets its own sequence with a negative id. Ties are broken by id, and empty
    input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    indexed_pieces, metrics = store_with_metrics(
        pieces.select(
            struct(*map(quoted, pieces.columns)).alias("given"),
            (-1 - monotonically_increasing_id()).alias("own_id"),
        ),
        "pieces",
        misfits=f"count_if((given.length BETWEEN 1 AND {capacity}) IS NOT TRUE)",
    )
    if metrics["misfits"]:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    short_pieces = indexed_pieces.filter(f"given.length < {capacity}")
    assignments = _pack_best_fit(
        short_pieces.selectExpr("given.doc_id AS id", "given.length AS size"), capacity
    )
    packed_pieces = short_pieces.join(assignments, expr("given.doc_id = id"))
    full_pieces = indexed_pieces.filter(f"given.length = {capacity}").selectExpr(
        "given.*", "own_id", "0L"
    )
    return packed_pieces.select("given.*", "sequence_id", "offset").union(full_pieces)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its ordered ``doc_ids`` and ``offsets``."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, X'', (joined, piece) -> concat(joined, piece.ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


@dataclass(frozen=True)
class _Census:
    """Histograms of pending pieces and open gaps, indexed by size from 0 to the capacity."""

    pieces: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, state: DataFrame, capacity: int) -> "_Census":
        counts = np.zeros((2, capacity + 1), np.int64)
        for is_gap, size, count in state.groupBy("is_gap", "size").count().collect():
            counts[int(is_gap), size] = count
        return cls(*counts)

    @property
    def sizes(self) -> np.ndarray:
        """Distinct sizes of the pending pieces, in ascending order."""
        return np.flatnonzero(self.pieces)

    def sequences_to_open(self, num_open: int) -> int:
        """Return how many sequences to open for the largest size class, or all if few are needed.

        Smaller pieces are deferred so they can fill the gaps left by the largest ones.
        """
        size_classes = np.minimum(
            (len(self.gaps) - 1) // self.sizes, SMALL_PIECES_PER_SEQUENCE
        )
        lower_bounds = np.array([self._lacking(size) for size in self.sizes])
        if lower_bounds.max() > FINAL_SHARE * num_open:
            lower_bounds = lower_bounds[size_classes == size_classes[-1]]
        return int(lower_bounds.max())

    def _lacking(self, min_size: int) -> int:
        """Return a lower bound on new sequences for pieces >= ``min_size``, by slots and space."""
        all_sizes = np.arange(len(self.gaps))
        capacity = all_sizes[-1]
        excess_pieces = self.pieces[min_size:].sum() - self.gaps @ (
            all_sizes // min_size
        )
        excess_tokens = (self.pieces[min_size:] - self.gaps[min_size:]) @ all_sizes[
            min_size:
        ]
        return max(
            0,
            -(-excess_pieces // (capacity // min_size)),
            -(-excess_tokens // capacity),
        )


def _pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each (``id``, ``size``) row."""
    spark = pieces.sparkSession
    state = pieces.selectExpr(
        "false AS is_gap", "bigint(id) AS id", "bigint(size) AS size"
    )
    sort_state = IterationState(spark, "packing-order")
    num_open = 0
    assignments = [
        create_empty_df(spark, "sequence_id long, step int, id long, size long")
    ]
    while (histogram := _Census.of(state, capacity)).pieces.any():
        num_new, (min_size, max_size) = (
            histogram.sequences_to_open(num_open),
            histogram.sizes[[0, -1]],
        )
        new_gaps = spark.range(num_open, num_open + num_new).selectExpr(
            "true", "id", f"{capacity}L"
        )
        num_open += num_new
        # Replicate a gap once per largest piece it can hold, provided enough pieces are pending.
        pieces_per_gap = -(
            -histogram.pieces.sum() // (histogram.gaps[max_size:].sum() + num_new)
        )
        replicas_sql = (
            f"if(is_gap, greatest(least(size DIV {max_size}, {pieces_per_gap}), 1), 1)"
        )
        candidates = (
            state.select("is_gap", "id", "size")
            .filter(f"size >= {min_size}")
            .union(new_gaps)
        )
        candidates = candidates.selectExpr(
            "*", f"explode(sequence(1, {replicas_sql})) AS turn"
        ).drop("turn")
        state = stored(
            _match_pieces_to_gaps(_with_levels(candidates, sort_state)), "packing-step"
        )
        assignments.append(
            state.selectExpr(
                "id AS sequence_id", f"{len(assignments)}", "inline(taken)"
            )
        )
    offset_window = "PARTITION BY sequence_id ORDER BY step, size DESC, id"
    return reduce(DataFrame.union, assignments).selectExpr(
        "id", "sequence_id", f"sum(size) OVER ({offset_window}) - size AS offset"
    )


def _with_levels(df: DataFrame, sort_state: IterationState) -> DataFrame:
    """Add each row's sort position (``place``) and nesting ``level``.

    Levels are derived from runs of rows with equal ``size`` and ``is_gap`` in the sorted
    partitions. There are at most two runs per size plus one per partition, regardless of row count.
    """
    sort_keys = desc("size"), desc("is_gap"), "id"
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    df, _ = sort_state.save(
        sorted_df.withColumn("place", monotonically_increasing_id()), rows="count(*)"
    )
    df = df.withColumn("part", shiftright("place", ROW_BITS))
    run_keys = ["part", "size", "is_gap"]
    runs = df.groupBy(*run_keys).agg(
        expr("min(place) AS first"), expr("count(*) AS rows")
    )
    runs = runs.toArrow().sort_by("first")
    depth_deltas = np.where(runs["is_gap"], 1, -1) * runs["rows"].to_numpy()
    runs = runs.append_column("depth", pa.array(np.cumsum(depth_deltas) - depth_deltas))
    level_sql = "depth + if(is_gap, place - first + 1, first - place) AS level"
    joined = df.join(broadcast(df.sparkSession.createDataFrame(runs)), run_keys)
    return joined.selectExpr("is_gap", "id", "size", "place", level_sql)


def _match_pieces_to_gaps(df: DataFrame) -> DataFrame:
    """Return unmatched pieces, and each gap's remaining size and assigned pieces (``taken``)."""
    level_window = "OVER (PARTITION BY level ORDER BY place)"
    return (
        df.selectExpr(
            "*",
            f"if(is_gap, lead(struct(id, size)) {level_window}, NULL) AS piece",
            f"lag(is_gap) {level_window} AS has_gap",
        )
        .filter("is_gap OR has_gap IS NULL")
        .groupBy("is_gap", "id")
        .agg(
            expr("max(size) - coalesce(sum(piece.size), 0) AS size"),
            expr("collect_list(piece) AS taken"),
        )
    )
