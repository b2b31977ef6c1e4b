"""Crash-safe upserts into partitioned Parquet, with cost proportional to the rows changed."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit, when

from staylens.operators.rows import cached, last_per_group, create_empty_df
from staylens.sources import files

DEFAULT_BUCKETS = 8
MIN_RUNS_PER_MERGE = 4

# Observations do not support grouping, but a histogram with enough bins gives exact counts.
_ROWS_PER_PART = f"histogram_numeric(part, {2**31 - 1}) AS bins"

# Aggregates or deduplicates rows by key. Must be safe to reapply to its own output.
CombineFn = Callable[[DataFrame, list[str]], DataFrame]


def hash_buckets(column: str, buckets: int) -> str:
    """Return a partition expression that hashes a key column evenly into buckets."""
    return f"pmod(xxhash64({column}), {buckets})"


def add_up(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Group by ``keys`` and sum all non-key columns."""
    sum_exprs = (
        expr(f"sum({name}) AS {name}") for name in rows.columns if name not in keys
    )
    return rows.groupBy(*keys).agg(*sum_exprs)


def keep_latest(*order: str) -> CombineFn:
    """Return a combiner that keeps the latest row per key by ``order``, not by arrival time."""
    return lambda rows, keys: last_per_group(rows, keys, order)


@dataclass(frozen=True)
class _Commit:
    """Commit metadata. ``runs`` lists live (slot, row count) pairs per partition, oldest first."""

    partition_by: str
    number: int = 0
    batch_id: int = -1
    runs: dict[str, list[tuple[int, int]]] = field(default_factory=dict)


class KeyedTable:
    """A merge-on-read Parquet table: upserts append runs of files, and reads combine the runs.

    Without ``combine``, upserted rows replace all existing rows with the same key. A run is
    compacted with newer runs only once their total size reaches its own, so a row is rewritten
    about log n times and a partition has about log n runs. Every write goes to an unused slot
    directory and is published by a small commit file; until then, readers and restarted jobs
    see the previous snapshot.

    ``partition_by`` is a SQL expression that evaluates to the same non-null integer for all rows
    with a given key. It is fixed by the first write. Concurrent writers are not supported, and a
    DataFrame from :meth:`read` stays valid through one subsequent upsert.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: str,
        combine: CombineFn | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._partition_by = partition_by
        self._combine = combine
        self._empty = create_empty_df(spark, f"{schema}, _commit int")
        self._columns = self._empty.columns[:-1]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.revision() > 0

    def revision(self) -> int:
        """Return the number of committed writes."""
        return self._last_commit().number

    def last_batch_id(self) -> int:
        """Return the ``batch_id`` of the last committed batch, or -1 if there is none."""
        return self._last_commit().batch_id

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, pruned to the partitions of the rows in ``near`` if given."""
        runs = self._runs_near(near)
        rows = self._read_runs(runs)
        is_combined = all(len(part_runs) == 1 for part_runs in runs.values())
        return rows.select(self._columns) if is_combined else self._combined(rows)

    def versions(self, near: DataFrame | None = None) -> DataFrame:
        """Like :meth:`read`, but avoids a shuffle and may include superseded rows."""
        return self._read_runs(self._runs_near(near)).select(self._columns)

    def written_since(self, revision: int) -> DataFrame:
        """Return the :meth:`versions` written after ``revision``, including compacted old rows."""
        rows = self._read_runs(self._last_commit().runs)
        return rows.filter(f"_commit > {revision}").select(self._columns)

    def upsert(
        self, changes: DataFrame, batch_id: int | None = None, is_combined: bool = False
    ) -> None:
        """Upsert ``changes``, reading existing data only when compaction is due.

        An additive ``combine`` would double-count replayed changes: pass an increasing
        ``batch_id`` to skip batches that are already committed. Set ``is_combined`` to skip
        applying ``combine`` to the changes when it would be a no-op.

        Changes are normally written directly. They are cached and counted first only when
        compaction is due, so that it can be limited to the affected partitions.
        """
        last = self._last_commit()
        # The union moves a micro-batch out of its streaming session, where AQE may be disabled.
        changes = self._empty.select(self._columns).union(changes.select(self._columns))
        if self._combine and not is_combined:
            changes = self._combine(changes, self.keys)
        is_new_batch = batch_id is None or batch_id > last.batch_id
        batch_id = last.batch_id if batch_id is None else batch_id
        should_compact = any(
            _split_for_merge(part_runs, 0)[1] for part_runs in last.runs.values()
        )
        if is_new_batch and not should_compact:
            self._append(last, changes, {}, batch_id)
            return
        with cached(changes) as changes:
            # This fully consumes even a skipped batch, which stateful streaming queries require.
            counts = dict(
                changes.groupBy(expr(f"string({last.partition_by})")).count().collect()
            )
            if counts and is_new_batch:
                self._append(last, changes, counts, batch_id)

    def _append(
        self, last: _Commit, rows: DataFrame, counts: dict[str, int], batch_id: int
    ) -> None:
        """Commit ``rows``, if any, compacting eligible runs in the partitions in ``counts``."""
        revision = last.number + 1
        runs = dict(last.runs)
        runs_to_compact = {}
        for part, row_count in counts.items():
            runs[part], runs_to_compact[part] = _split_for_merge(
                runs.get(part, []), row_count
            )
        if any(runs_to_compact.values()):
            rows = rows.withColumn("_commit", lit(revision))
            rows = self._combined(self._read_runs(runs_to_compact).unionByName(rows))
        free_slots = {
            part: _next_free_slot(part_runs) for part, part_runs in last.runs.items()
        }
        rows = rows.selectExpr("*", f"{revision} _commit", f"{last.partition_by} part")
        written_counts = self._write(rows.withColumn("slot", _slot_column(free_slots)))
        for part, row_count in written_counts.items():
            runs[part] = [*runs.get(part, []), (free_slots.get(part, 0), row_count)]
        if written_counts:
            commit = _Commit(last.partition_by, revision, batch_id, runs)
            files.write_text(
                self.spark, self._commit_path(revision), json.dumps(asdict(commit))
            )

    def _write(self, rows: DataFrame) -> dict[str, int]:
        """Write rows partitioned by ``part`` and ``slot``; return observed row counts per part."""
        observation = Observation()
        (
            rows.hint("rebalance", "part")
            .observe(observation, expr(_ROWS_PER_PART))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                f"{self.path}/data", mode="overwrite", partitionBy=["part", "slot"]
            )
        )
        counts = Counter()
        for part, row_count in observation.get["bins"] or []:
            counts[str(part)] += int(row_count)
        return counts

    def _combined(self, rows: DataFrame) -> DataFrame:
        if self._combine:
            return self._combine(rows.drop("_commit"), self.keys).select(self._columns)
        is_latest = f"_commit = max(_commit) OVER (PARTITION BY {', '.join(self.keys)}) AS _newest"
        return rows.selectExpr("*", is_latest).filter("_newest").select(self._columns)

    def _runs_near(self, near: DataFrame | None) -> dict[str, list]:
        last = self._last_commit()
        if near is None or not last.runs:
            return last.runs
        parts = near.selectExpr(f"string({last.partition_by})").distinct().collect()
        return {part: last.runs[part] for (part,) in parts if part in last.runs}

    def _read_runs(self, runs: dict[str, list]) -> DataFrame:
        paths = [
            f"{self.path}/data/part={part}/slot={slot}"
            for part in runs
            for slot, _ in runs[part]
        ]
        reader = self.spark.read.schema(self._empty.schema)
        return reader.parquet(*paths) if paths else self._empty

    def _commit_path(self, revision: int) -> str:
        return f"{self.path}/commit-{revision % 2}.json"

    def _last_commit(self) -> _Commit:
        contents = [
            files.read_text(self.spark, self._commit_path(index)) for index in (0, 1)
        ]
        commits = [_Commit(**json.loads(text)) for text in contents if text]
        return max(
            commits,
            key=lambda commit: commit.number,
            default=_Commit(self._partition_by),
        )


def _next_free_slot(runs: list) -> int:
    used_slots = {slot for slot, _ in runs}
    return next(slot for slot in count() if slot not in used_slots)


def _slot_column(slots: dict[str, int]) -> Column:
    """Build a column that maps each row's ``part`` to its slot, defaulting to 0."""
    column = lit(0)
    for slot in set(slots.values()) - {0}:
        parts = ", ".join(part for part in slots if slots[part] == slot)
        column = when(expr(f"part IN ({parts})"), slot).otherwise(column)
    return column


def _split_for_merge(runs: list, new_row_count: int) -> tuple[list, list]:
    """Split ``runs`` into those to keep and those to compact.

    Compaction starts at the oldest run that is no larger than all newer runs plus the incoming
    rows, and requires at least ``MIN_RUNS_PER_MERGE`` runs, including the incoming one.
    """
    for start in range(len(runs) + 2 - MIN_RUNS_PER_MERGE):
        if runs[start][1] <= _total_row_count(runs[start + 1 :]) + new_row_count:
            return runs[:start], runs[start:]
    return runs, []


def _total_row_count(runs: Iterable[tuple[int, int]]) -> int:
    return sum(row_count for _, row_count in runs)
