"""Joins and per-group aggregates that handle key skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, lit

MIN_HOT_ROWS = 2_000
MAX_BLOOM_FILTER_WORDS = 1 << 20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, spared: str = "false"
) -> DataFrame:
    """Prefilter ``df`` to rows whose ``key`` may be in ``keys_df``, without shuffling ``df``.

    Uses a blocked Bloom filter of at most :data:`MAX_BLOOM_FILTER_WORDS` 64-bit words. The false
    positive rate rises as the filter saturates, so follow it with an exact join. Rows matching
    the SQL predicate ``spared`` bypass the filter.
    """
    word_index_sql = f"pmod(xxhash64({key}), {MAX_BLOOM_FILTER_WORDS}) AS _word"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, hash({key}, {probe}))" for probe in range(3)
    )
    bloom_filter = keys_df.groupBy(expr(word_index_sql)).agg(
        expr(f"bit_or({bitmask_sql}) AS _bits")
    )
    joined = df.selectExpr("*", word_index_sql).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return joined.filter(f"(({bitmask_sql}) & ~_bits) = 0 OR ({spared})").select(
        df.columns
    )


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys whose rows would overload a single task if shuffled.

    Rows with hot keys use a broadcast join; all other rows are shuffled as usual. The split
    affects only execution, never the result. Inputs are read more than once, so pass stored or
    checkpointed DataFrames.
    """

    keys: Sequence[str]
    hashes: Sequence[int] = ()

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        rows: int | None = None,
        least: int | None = None,
    ) -> "HotKeys":
        """Find the keys with more rows than half an average shuffle partition.

        Pass the total row count as ``rows`` if it is known. There are at most twice as many hot
        keys as partitions, which bounds both the collected list and the broadcasts. A hot key must
        also have more than ``least`` rows, which defaults to :data:`MIN_HOT_ROWS`.
        """
        least = least or MIN_HOT_ROWS
        if rows is not None and rows <= least:
            return cls(keys)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        key_counts = df.groupBy(
            expr(f"xxhash64({', '.join(keys)}) AS key_hash")
        ).count()
        total_rows = (
            key_counts.selectExpr("sum(count)").scalar() if rows is None else lit(rows)
        )
        hot_keys = key_counts.withColumn("total", total_rows).filter(
            f"count > greatest(total / {2 * num_partitions}, {least})"
        )
        return cls(keys, [row.key_hash for row in hot_keys.collect()])

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run an inner, left, semi or anti join against a ``lookup`` with one row per key."""
        if any(
            facts.schema[key].dataType != lookup.schema[key].dataType
            for key in self.keys
        ):
            raise TypeError(
                f"{self.keys} must have the same types on both sides, to hash alike"
            )
        if not self.hashes:
            return join_null_safe(facts, lookup, self.keys, how)
        hot_lookup = broadcast(lookup.filter(self.is_hot))
        hot_df = join_null_safe(facts.filter(self.is_hot), hot_lookup, self.keys, how)
        cold_df = join_null_safe(
            facts.filter(f"NOT {self.is_hot}"), lookup, self.keys, how
        )
        return cold_df.unionByName(hot_df)

    def with_totals(self, df: DataFrame, **aggregates: str) -> DataFrame:
        """Add the named SQL aggregates, computed per key, to every row."""
        over_clause = f"OVER (PARTITION BY {', '.join(self.keys)})"
        window_exprs = [
            f"{sql} {over_clause} AS {name}" for name, sql in aggregates.items()
        ]
        if not self.hashes:
            return df.selectExpr("*", *window_exprs)
        hot_df = df.filter(self.is_hot)
        hot_aggregates = hot_df.groupBy(*self.keys).agg(
            *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        )
        cold_df = df.filter(f"NOT {self.is_hot}").selectExpr("*", *window_exprs)
        return cold_df.unionByName(
            join_null_safe(hot_df, broadcast(hot_aggregates), self.keys)
        )

    @property
    def is_hot(self) -> str:
        """SQL predicate that matches rows with a hot key."""
        if not self.hashes:
            return "false"
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.hashes)
        return f"(xxhash64({', '.join(self.keys)}) IN ({hashes}))"
