"""Suffix and longest common prefix (LCP) arrays of one shard, by external-memory induced sorting.

A suffix is *L-type* if it is greater than the next one and *S-type* otherwise. An S-type suffix
after an L-type one is *leftmost S-type* (LMS). Given the sorted LMS suffixes, an ascending pass
induces the order of all L-type suffixes, and a descending pass that of all S-type ones. The LMS
suffixes are sorted by recursing on a text of at most half the length, with one symbol for each.

A pass pops tuples of (priority, position, LCP) from a disk-backed priority queue and
pushes their predecessors, a block at a time. See Bingmann, Fischer and Osipov, "Inducing Suffix
and LCP Arrays in External Memory", ALENEX 2013.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np

from staylens.llm.spill import SpillArea, SpillQueue
from staylens.llm.workers import is_run_start, stable_argsort

UNKNOWN_LCP = -1

# Positions of sorted suffixes, and the LCP of each with the previous one.
Block = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _RecursionLevel:
    """The text at one recursion level. LCPs are always in bytes of ``data``, up to ``cap``."""

    symbols: np.ndarray
    alphabet: int
    byte_offsets: np.ndarray | None
    data: np.ndarray
    cap: int
    area: SpillArea

    def in_bytes(self, positions: np.ndarray) -> np.ndarray:
        return positions if self.byte_offsets is None else self.byte_offsets[positions]

    def priorities(self, positions: np.ndarray, ascending: bool) -> np.ndarray:
        """Return even priorities for induced suffixes. Seeds use odd ones to sort after them."""
        symbols = self.symbols[positions].astype(np.int64)
        return 2 * (symbols if ascending else self.alphabet - symbols)


def sort_suffixes(
    data: np.ndarray, max_lcp: int, spill_area: SpillArea
) -> Iterator[Block]:
    """Yield all suffixes of the bytes ``data`` in descending order, with LCPs up to ``max_lcp``."""
    return _sort_level(_RecursionLevel(data, 256, None, data, max_lcp, spill_area))


def _sort_level(level: _RecursionLevel) -> Iterator[Block]:
    if len(level.symbols):
        lms_positions = level.area.column(_find_lms_positions(level), np.int64)
        seeds = (
            (lms_positions[index], lcps)
            for index, lcps in _sort_level(_build_reduced_level(level, lms_positions))
        )
        for _, positions, lcps in _run_induction_passes(level, seeds):
            yield positions, lcps


def _find_lms_positions(level: _RecursionLevel) -> Iterator[np.ndarray]:
    """Yield LMS positions: the starts of equal-symbol runs that are less than both neighbours."""
    symbols = level.symbols
    run_starts = np.zeros(1, np.int64)
    for offset in range(0, len(symbols), level.area.block_rows):
        block = symbols[offset : offset + level.area.block_rows + 1]
        run_starts = np.concatenate(
            [run_starts[-2:], np.flatnonzero(block[1:] != block[:-1]) + offset + 1]
        )
        run_symbols = symbols[run_starts]
        yield run_starts[1:-1][
            (run_symbols[1:-1] < run_symbols[:-2])
            & (run_symbols[1:-1] < run_symbols[2:])
        ]


def _build_reduced_level(
    level: _RecursionLevel, lms_positions: np.ndarray
) -> _RecursionLevel:
    """Build the reduced text by replacing each LMS substring with its lexicographic name."""
    spill_area = level.area
    num_lms = len(lms_positions)
    block_starts = np.arange(0, num_lms, spill_area.block_rows)
    blocks = [
        lms_positions[start : start + spill_area.block_rows] for start in block_starts
    ]
    name_queue = SpillQueue(spill_area, block_starts[1:])
    prev_name, prev_index = num_lms, num_lms - 1
    unsorted_seeds = ((block, np.zeros_like(block)) for block in blocks)
    for priorities, positions, _ in _run_induction_passes(
        replace(level, cap=0), unsorted_seeds
    ):
        s_positions = positions[(priorities & 1 == 0) & (positions > 0)]
        block_lms = s_positions[
            level.symbols[s_positions - 1] > level.symbols[s_positions]
        ]
        if len(block_lms):
            text_order = stable_argsort(block_lms)
            indexes = np.empty_like(block_lms)
            indexes[text_order] = np.searchsorted(lms_positions, block_lms[text_order])
            names = prev_name - np.cumsum(
                _lms_substrings_differ(
                    level.symbols, lms_positions, np.r_[prev_index, indexes]
                )
            )
            name_queue.push(np.stack([indexes[text_order], names[text_order]]))
            prev_name, prev_index = names[-1], indexes[-1]
    symbols = spill_area.column(
        (t[1] for t, _ in iter(name_queue.pop, None)), np.min_scalar_type(num_lms)
    )
    offsets = spill_area.column(map(level.in_bytes, blocks), np.int64)
    return replace(level, symbols=symbols, alphabet=num_lms, byte_offsets=offsets)


def _lms_substrings_differ(
    symbols: np.ndarray, lms_positions: np.ndarray, indexes: np.ndarray
) -> np.ndarray:
    """Return whether the LMS substrings differ for each consecutive pair of ``indexes``."""
    starts = lms_positions[indexes]
    ends = lms_positions.take(indexes + 1, mode="clip")
    ends[indexes + 1 == len(lms_positions)] = len(symbols)
    lengths = ends - starts + 1
    compare_lengths = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
    return (
        _compute_lcps(symbols, starts[1:], starts[:-1], compare_lengths) < lengths[1:]
    )


def _run_induction_passes(
    level: _RecursionLevel, lms_blocks: Iterable[Block]
) -> Iterator[np.ndarray]:
    l_type_blocks = (
        block[1:].compress(block[0] & 1 == 0, 1)
        for block in _run_induction_pass(level, lms_blocks, True)
    )
    return _run_induction_pass(level, l_type_blocks, False)


def _run_induction_pass(
    level: _RecursionLevel, seeds: Iterable[Block], ascending: bool
) -> Iterator[np.ndarray]:
    """Yield tuples for the seeds and all induced suffixes. ``seeds`` must be in reverse order."""
    queue = SpillQueue(level.area, _compute_bucket_bounds(level, ascending))
    for positions, lcps in seeds:
        positions = positions[::-1]
        lcps = np.roll(lcps[::-1], 1)
        lcps[:1] = UNKNOWN_LCP
        tuples = np.stack([level.priorities(positions, ascending) + 1, positions, lcps])
        queue.push(tuples.take(stable_argsort(tuples[0]), axis=1), ahead=True)
    if ascending:
        last_position = np.array([len(level.symbols) - 1])
        queue.push(
            np.stack(
                [
                    level.priorities(last_position, ascending),
                    last_position,
                    [UNKNOWN_LCP],
                ]
            )
        )
    prev_byte_offset = len(level.data)
    for block, priority_bound in iter(queue.pop, None):
        sources, priorities = _find_predecessors(level, block, ascending)
        if (priorities < priority_bound).any():
            block = _induce_within_block(level, block, priority_bound, ascending)
            sources, priorities = _find_predecessors(level, block, ascending)
            sources = sources[priorities >= priority_bound]
            priorities = priorities[priorities >= priority_bound]
        if level.cap:
            prev_byte_offset = _fill_unknown_lcps(level, block, prev_byte_offset)
        if len(sources):
            queue.push(_induce_suffixes(level, block, sources, priorities))
        yield block


def _compute_bucket_bounds(level: _RecursionLevel, ascending: bool) -> np.ndarray:
    """Sample bucket boundaries about one block apart. Frequent symbols get dedicated buckets."""
    length, oversampling = len(level.symbols), 16
    sample_size = oversampling * length // level.area.block_rows
    sample_positions = np.random.default_rng(0).integers(length, size=sample_size)
    splitters = np.sort(level.priorities(sample_positions, ascending))[
        oversampling::oversampling
    ]
    return np.unique(np.concatenate([splitters, splitters + 1, splitters + 2]))


def _find_predecessors(
    level: _RecursionLevel, block: np.ndarray, ascending: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return indexes of tuples that induce their predecessor, and the predecessors' priorities."""
    priorities = level.priorities(block[1] - 1, ascending)
    sources = np.flatnonzero((priorities >= block[0]) & (block[1] > 0))
    return sources, priorities[sources]


def _induce_suffixes(
    level: _RecursionLevel,
    block: np.ndarray,
    sources: np.ndarray,
    priorities: np.ndarray,
) -> np.ndarray:
    """Build the tuples for the suffixes induced by ``sources``.

    The LCP of two suffixes with the same first symbol is that symbol's byte width plus the minimum
    LCP between their sources.
    """
    order = stable_argsort(priorities)
    sources = sources[order]
    priorities = priorities[order]
    positions = block[1][sources] - 1
    lcps = np.full(len(sources), UNKNOWN_LCP)
    if level.cap and len(tied := np.flatnonzero(~is_run_start(priorities))):
        min_lcps = _range_minima(
            block[2], sources[tied - 1] + 1, sources[tied] + 1, level.cap
        )
        widths = level.in_bytes(positions[tied] + 1) - level.in_bytes(positions[tied])
        lcps[tied] = np.minimum(min_lcps + widths, level.cap)
    return np.stack([priorities, positions, lcps])


def _induce_within_block(
    level: _RecursionLevel, block: np.ndarray, priority_bound: int, ascending: bool
) -> np.ndarray:
    """Merge into a block the suffixes that it induces within its own priority range.

    Induced suffixes sort after queued tuples of the same priority, in the order of their sources.
    Remaining ties are resolved by pointer doubling along the chain of sources.
    """
    num_queued = block.shape[1]
    parts = [block]
    source_parts = [np.arange(num_queued)]
    offset = 0
    while (frontier := parts[-1]).shape[1]:
        sources, priorities = _find_predecessors(level, frontier, ascending)
        sources = sources[priorities < priority_bound]
        priorities = priorities[priorities < priority_bound]
        parts.append(
            np.array(
                [
                    priorities,
                    frontier[1][sources] - 1,
                    np.full(len(sources), UNKNOWN_LCP),
                ]
            )
        )
        source_parts.append(sources + offset)
        offset += frontier.shape[1]
    block = np.concatenate(parts, axis=1)
    ancestors = np.concatenate(source_parts)
    order = stable_argsort(block[0])
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    slots = np.flatnonzero(order >= num_queued)
    tied = order[slots]
    keys = block[0][tied]
    next_ancestors = ancestors[tied]
    while len(tied):
        is_group_start = is_run_start(keys)
        rank[tied] = np.maximum.accumulate(np.where(is_group_start, slots, 0))
        ancestors[tied] = next_ancestors
        still_tied = ~(is_group_start & np.r_[is_group_start[1:], True])
        tied, slots = tied[still_tied], slots[still_tied]
        keys = rank[tied] * len(rank) + rank[ancestors[tied]]
        key_order = np.argsort(keys)
        tied, keys = tied[key_order], keys[key_order]
        order[slots] = tied
        next_ancestors = ancestors[ancestors[tied]]
    return block.take(order, axis=1)


def _fill_unknown_lcps(
    level: _RecursionLevel, block: np.ndarray, prev_byte_offset: int
) -> int:
    """Fill in the LCPs that were not induced and return the last suffix's byte offset."""
    unknown = np.flatnonzero((block[2] == UNKNOWN_LCP) | is_run_start(block[0]))
    offsets = level.in_bytes(block[1][unknown])
    prev_offsets = level.in_bytes(block[1][unknown - 1])
    last_byte_offset, prev_offsets[0] = prev_offsets[0], prev_byte_offset
    block[2][unknown] = _compute_lcps(level.data, offsets, prev_offsets, level.cap)
    return last_byte_offset


def _compute_lcps(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, max_lcp: np.ndarray | int
) -> np.ndarray:
    max_lengths = len(text) - np.maximum(left, right)
    lcps = np.minimum(max_lcp, max_lengths)
    active, offset = np.flatnonzero(lcps), 0
    while len(active):
        width = min(
            8 if offset == 0 else 4 * offset, 256, max_lengths[active].min() - offset
        )
        # View each window as a single element so that it is gathered with one copy.
        window_dtype = np.dtype((np.void, width * text.itemsize))
        windows = np.ndarray(
            len(text) - width + 1, window_dtype, text, strides=text.strides
        )
        left_symbols, right_symbols = (
            windows[side[active] + offset].view(text.dtype) for side in (left, right)
        )
        mismatches = (left_symbols != right_symbols).reshape(-1, width)
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
        lcps[active[has_mismatch]] = np.minimum(
            lcps[active[has_mismatch]], offset + first_mismatch[has_mismatch]
        )
        offset += width
        active = active[lcps[active] > offset]
    return lcps


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_value: int
) -> np.ndarray:
    """Return the minimum of each non-empty range using a sparse table of power-of-two ranges."""
    powers = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.empty((powers.max() + 1, len(values)), np.min_scalar_type(max_value))
    table[0] = values
    for power in range(1, len(table)):
        half = 1 << (power - 1)
        np.minimum(
            table[power - 1, :-half], table[power - 1, half:], out=table[power, :-half]
        )
    row_offsets = powers * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << powers))
    )
