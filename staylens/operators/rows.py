"""Helpers for deduplicating, replicating and repartitioning rows."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr

from staylens.functions.sql_text import quoted

COPIES_PER_CHUNK = 1_000
SMALL_INPUT_BYTES_PER_CORE = 8 << 20
ROWS_PER_TRAINING_PARTITION = 500_000
MIN_TRAINING_PARTITIONS = 8


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def deduplicate_with_counts(df: DataFrame, key: str = "id") -> DataFrame:
    """Deduplicate by ``key`` and add a ``copies`` count. Rows that share a key must be identical.

    Duplicates are combined map-side, so heavily duplicated rows cause no downstream skew.
    """
    value_exprs = [
        expr(f"first({quoted(c)}) AS {quoted(c)}") for c in df.columns if c != key
    ]
    return df.groupBy(key).agg(*value_exprs, expr("count(*) AS copies"))


def repeat_rows(df: DataFrame, times: str = "copies", key: str = "id") -> DataFrame:
    """Replicate each row by its positive ``times`` column, adding a 0-based ``copy`` index.

    Rows are replicated without a shuffle unless they exceed :data:`COPIES_PER_CHUNK`. Those are
    split into chunks and repartitioned first, so no single task writes all copies. The partition
    count is explicit because chunks are small until exploded, and AQE would coalesce them.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split_chunks = (
        df.filter(f"{times} > {COPIES_PER_CHUNK}")
        .selectExpr(
            "*", f"explode(sequence(0L, {times} - 1, {COPIES_PER_CHUNK})) AS _first"
        )
        .repartition(num_partitions, key, "_first")
    )
    all_chunks = (
        df.filter(f"{times} <= {COPIES_PER_CHUNK}")
        .selectExpr("*", "0L AS _first")
        .union(split_chunks)
    )
    last_index_sql = f"least(_first + {COPIES_PER_CHUNK}, {times}) - 1"
    return all_chunks.selectExpr(
        "* EXCEPT (_first)", f"explode(sequence(_first, {last_index_sql})) AS copy"
    )


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per group by ``order``, aggregating map-side to reduce the shuffle."""
    return _select_row_per_group(df, group_cols, order, "min_by")


def last_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per group by ``order``; nulls sort first."""
    return _select_row_per_group(df, group_cols, order, "max_by")


def _select_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], agg_function: str
) -> DataFrame:
    value_cols = ", ".join(
        quoted(name) for name in df.columns if name not in group_cols
    )
    selected_row = expr(
        f"{agg_function}(struct({value_cols}), struct({', '.join(order)})) AS _picked"
    )
    return (
        df.groupBy(*group_cols).agg(selected_row).selectExpr(*group_cols, "_picked.*")
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, forcing Spark to evaluate it only once per row.

    The optimizer inlines a regular column's expression into every filter that references it, even
    inside a lambda body. It cannot inline the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input so that expensive per-row work runs on every core.

    Larger inputs are returned unchanged, so the shuffle is always small.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        df.repartition(num_cores)
        if estimated_bytes < num_cores * SMALL_INPUT_BYTES_PER_CORE
        else df
    )


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], rows: int
) -> DataFrame:
    """Repartition and sort by unique keys so that the layout depends only on the data.

    MLlib generates random numbers per partition, so a seeded model is only reproducible with a
    deterministic layout.
    """
    num_partitions = max(MIN_TRAINING_PARTITIONS, rows // ROWS_PER_TRAINING_PARTITION)
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
