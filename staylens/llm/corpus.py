"""Helpers for reading corpus tables and normalizing operator inputs."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from staylens.functions.sql_text import ColumnOrName, quoted
from staylens.workspace import store_with_metrics

MAX_BROADCAST_ROWS = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_cols`` per key.

    The duplicate check shuffles only the keys, so full rows are never shuffled when the keys are
    already unique.
    """
    valid_df = df.filter(col(key).isNotNull())
    if (
        valid_df.groupBy(key)
        .agg(expr("count(*) > 1 AS repeated"))
        .filter("repeated")
        .isEmpty()
    ):
        return valid_df
    row_struct = struct(*map(quoted, df.columns))
    max_row = max_by(row_struct, struct(key, *order_cols)).alias("chosen")
    return valid_df.groupBy(key).agg(max_row).select("chosen.*")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, deduplicated by ``doc_id``."""
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    return deduplicate_by_key(texts, "doc_id", "text")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(translated)


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows for model fitting, deterministically for any partitioning.

    Rows are prefiltered by key hash before the sort, so each task emits only a few.
    """
    hash_score = F.abs(xxhash64(key) / 2.0**63)
    fraction = 2 * (size + 50) / max(df.count(), 1)
    return df.filter(hash_score <= fraction).orderBy(hash_score, key).limit(size)


def prepare_lookup_table(df: DataFrame, label: str, entries: str = "1") -> DataFrame:
    """Materialize a few fixed-width columns as the right side of a potentially skewed join.

    The table is broadcast if its row count allows. Otherwise both sides get a new shuffle, which
    lets AQE split a hot key; AQE cannot do that in a join that follows an aggregation.
    For rows with arrays, ``entries`` is a SQL expression for each row's weight in the row count.
    """
    table, metrics = store_with_metrics(df, label, rows=f"coalesce(sum({entries}), 0)")
    return broadcast(table) if metrics["rows"] <= MAX_BROADCAST_ROWS else table
