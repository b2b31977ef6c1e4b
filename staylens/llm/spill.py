"""Disk-backed priority queues and columns for a single task.

Spill files are written to a per-task subfolder of the shared folder and deleted as soon as they
have been read. They are private to the task, so a retry starts from a clean state.
"""

import uuid
import weakref
from collections import deque
from collections.abc import Callable, Iterable
from functools import partial
from itertools import accumulate, chain

import numpy as np
from pyarrow import fs

from staylens.llm.workers import stable_argsort

BLOCKS_IN_MEMORY = 16


class SpillArea:
    """Per-task spill storage for queues and columns that exceed ``memory_rows`` rows."""

    def __init__(self, folder: str, memory_rows: int):
        self.memory_rows = memory_rows
        self.block_rows = max(memory_rows // BLOCKS_IN_MEMORY, 2)
        self._uri = f"{folder}/{uuid.uuid4().hex}"
        self._removals: list[weakref.finalize] = []

    @property
    def files_written(self) -> int:
        """The number of spill files written."""
        return len(self._removals)

    def __enter__(self) -> "SpillArea":
        return self

    def __exit__(self, *error: object) -> None:
        for finalizer in self._removals:
            finalizer()
        if self._removals:
            self._files.delete_dir(self._folder)

    def column(self, blocks: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
        """Concatenate blocks into one array, memory-mapped if it exceeds ``memory_rows``.

        Memory mapping requires a mounted folder. On other storage, the whole file is read back.
        """
        blocks = (block.astype(dtype, copy=False) for block in blocks)
        buffered, row_count = [np.empty(0, dtype)], 0
        for block in blocks:
            buffered.append(block)
            row_count += len(block)
            if row_count > self.memory_rows:
                return np.frombuffer(
                    self._write(chain(buffered, blocks)).whole(), dtype
                )
        return np.concatenate(buffered)

    def park(self, blocks: list[np.ndarray]) -> list[Callable[[], np.ndarray]]:
        """Spill integer blocks to one file and return a reader function for each block."""
        dtype = np.min_scalar_type(-1 - max(np.abs(block).max() for block in blocks))
        file = self._write(block.astype(dtype, order="C") for block in blocks)
        offsets = accumulate(
            (block.size * dtype.itemsize for block in blocks), initial=0
        )
        return [
            partial(file.block, offset, block.shape, dtype)
            for offset, block in zip(offsets, blocks)
        ]

    def _write(self, blocks: Iterable[np.ndarray]) -> "_SpillFile":
        if not self._removals:
            self._files, self._folder = fs.FileSystem.from_uri(self._uri)
            if isinstance(self._files, fs.LocalFileSystem):
                self._files = fs.LocalFileSystem(use_mmap=True)
            self._files.create_dir(self._folder)
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with self._files.open_output_stream(path) as stream:
            for block in blocks:
                stream.write(block.tobytes())
        file = _SpillFile(self._files.open_input_file(path))
        self._removals.append(weakref.finalize(file, self._files.delete_file, path))
        return file


class _SpillFile:
    def __init__(self, reader):
        self._reader = reader

    def whole(self):
        return self._reader.read_buffer()

    def block(self, offset: int, shape: tuple[int, int], dtype: np.dtype) -> np.ndarray:
        content = self._reader.read_at(shape[0] * shape[1] * dtype.itemsize, offset)
        return np.frombuffer(content, dtype).reshape(shape).astype(np.int64)


class SpillQueue:
    """A monotone priority queue of integer tuples, with FIFO order for equal priorities.

    Tuples are pushed and popped in blocks: arrays with one column per tuple and the priorities in
    row 0. They are range-partitioned into buckets by the ascending ``bounds``. A single-priority
    bucket can be any size; a bucket that spans several priorities must fit in memory.
    """

    def __init__(self, spill_area: SpillArea, bounds: np.ndarray):
        self._area = spill_area
        self._edges = np.r_[0, bounds, np.iinfo(np.int64).max]
        self._buckets: list[deque] = [deque() for _ in range(len(bounds) + 1)]
        self._current = 0
        self._rows_in_memory = 0

    def push(self, tuples: np.ndarray, ahead: bool = False) -> None:
        """Add a priority-sorted block after tuples of equal priority, or before if ``ahead``."""
        split_points = np.searchsorted(tuples[0], self._edges)
        for bucket_idx in np.flatnonzero(np.diff(split_points)).tolist():
            bucket = self._buckets[bucket_idx]
            enqueue = bucket.appendleft if ahead else bucket.append
            enqueue(
                tuples[
                    :, split_points[bucket_idx] : split_points[bucket_idx + 1]
                ].copy()
            )
        self._rows_in_memory += tuples.shape[1]
        if self._rows_in_memory > self._area.memory_rows:
            self._spill()

    def pop(self) -> tuple[np.ndarray, int] | None:
        """Return the next block and the minimum priority that can be pushed, or None if empty."""
        while not self._buckets[self._current]:
            if self._current + 1 == len(self._buckets):
                return None
            self._current += 1
        bucket = self._buckets[self._current]
        low, high = self._edges[self._current : self._current + 2]
        needs_sort = high - low > 1
        parts, row_count = [], 0
        while bucket and (needs_sort or row_count < self._area.block_rows):
            run = bucket.popleft()
            if callable(run):
                run = run()
            else:
                self._rows_in_memory -= run.shape[1]
            parts.append(run)
            row_count += run.shape[1]
        block = np.concatenate(parts, axis=1)
        return (
            (block.take(stable_argsort(block[0]), axis=1), high)
            if needs_sort
            else (block, low)
        )

    def _spill(self) -> None:
        buffered = [
            run for bucket in self._buckets for run in bucket if not callable(run)
        ]
        readers = iter(self._area.park(buffered))
        self._buckets = [
            deque(run if callable(run) else next(readers) for run in bucket)
            for bucket in self._buckets
        ]
        self._rows_in_memory = 0
