"""Storage backends for named tables: a directory of Parquet datasets or a SQL database."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import DateType, IntegralType

from staylens.sources.files import exists, require_replaceable
from staylens.workspace import (
    checkpoint,
    new_unique_path,
    is_single_process,
    scratch_space,
    stored,
)

_MAX_LOAD_ATTEMPTS = 3


class TableStore(Protocol):
    """Interface for the storage backends that jobs publish to."""

    def replace(self, name: str, df: DataFrame) -> None:
        """Create or overwrite the table with ``df``."""

    def read(self, name: str, partition_column: str | None = None) -> DataFrame:
        """Read the table. ``partition_column`` is an evenly distributed integer or date column."""


def write_parquet(df: DataFrame, path: str, max_files: int | None = None) -> None:
    """Overwrite a Snappy Parquet dataset, optionally limited to ``max_files`` files.

    The limit is enforced by assigning whole partitions to write tasks. Unlike ``coalesce``, this
    keeps upstream parsing at full parallelism, and unlike ``repartition`` it keeps adjacent rows
    together, which is needed for good compression.
    """
    require_replaceable(df.sparkSession, path)
    if max_files is not None:
        df = df.repartitionById(max_files, spark_partition_id())
    df.write.parquet(path, mode="overwrite", compression="snappy")


@dataclass(frozen=True)
class ParquetStore:
    """A table store backed by Parquet datasets, with one subdirectory per table."""

    spark: SparkSession
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "ParquetStore":
        """Create an empty store in the application's shared directory."""
        return cls(spark, new_unique_path(spark, purpose))

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table, checkpointing ``df`` first if the table already exists.

        A failed computation leaves the table intact; it is unavailable only during the final copy.
        """
        path = f"{self.folder}/{name}"
        write_parquet(checkpoint(df) if exists(self.spark, path) else df, path)

    def read(self, name: str, partition_column: str | None = None) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


@dataclass(frozen=True)
class Database:
    """A table store backed by a SQL database, accessed over JDBC.

    ``properties`` holds the credentials and any other JDBC options. ``writers`` and ``readers``
    limit the number of concurrent connections per table.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    writers: int = 8
    readers: int = 7

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database for local testing without a database server.

        Other processes cannot open it, so it does not work on a cluster. It uses one writer per
        table because concurrent inserts only slow it down.
        """
        if not is_single_process(spark):
            raise RuntimeError(
                "executors need a real database; set spark.staylens.databases"
            )
        path = urlparse(new_unique_path(spark, "database")).path
        spark._jvm.System.setProperty("derby.stream.error.file", f"{path}.log")
        return cls(spark, f"jdbc:derby:{path};create=true", writers=1)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table, retrying the load on a row count mismatch.

        Losing an executor just after it commits causes duplicate inserts. Unless ``df`` is a plain
        scan, it is materialized first to avoid recomputation.
        """
        with scratch_space(self.spark) as scratch:
            is_scan = df._jdf.queryExecution().optimizedPlan().children().isEmpty()
            source_df = df if is_scan else stored(df, "rows", scratch)
            expected_count = source_df.count()
            for _ in range(_MAX_LOAD_ATTEMPTS):
                self._write(name, source_df)
                (row_count,) = self._read(
                    f"(SELECT COUNT(*) AS total FROM {name}) counted"
                ).first()
                if row_count == expected_count:
                    return
        raise RuntimeError(
            f"{name} never held {expected_count} rows after {_MAX_LOAD_ATTEMPTS} loads"
        )

    def read(self, name: str, partition_column: str | None = None) -> DataFrame:
        """Read the table in parallel, partitioned by date range or integer modulo.

        IDs form widely spaced clusters, so equal-width ranges would skew the read towards one
        connection. Other column types fall back to an unpartitioned read.
        """
        df = self._read(name)
        data_type = partition_column and df.schema[partition_column].dataType
        if not isinstance(data_type, IntegralType | DateType):
            return df
        column = f'"{partition_column}"'
        if isinstance(data_type, IntegralType):
            mod_expr = f"COALESCE(ABS(MOD({column}, {self.readers})), 0)"
            return self._read(
                name, predicates=[f"{mod_expr} = {i}" for i in range(self.readers)]
            )
        bounds_query = (
            f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {name}) extremes"
        )
        lower_bound, upper_bound = self._read(bounds_query).first()
        if lower_bound is None:
            return df
        partition_options = {
            "partitionColumn": partition_column,
            "lowerBound": lower_bound.isoformat(),
            "upperBound": upper_bound.isoformat(),
            "numPartitions": str(self.readers),
        }
        return self._read(name, **partition_options)

    def _write(self, name: str, df: DataFrame) -> None:
        output_df = df.repartition(self.writers) if self.writers > 1 else df
        writer = output_df.write.options(numPartitions=self.writers, batchsize=5000)
        writer.jdbc(self.url, name, mode="overwrite", properties=dict(self.properties))

    def _read(
        self, table: str, predicates: list[str] | None = None, **options: str
    ) -> DataFrame:
        properties = {"preferTimestampNTZ": "true", "fetchsize": "5000"}
        properties |= {**self.properties, **options}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )


def publish(
    df: DataFrame,
    name: str,
    store: TableStore | None,
    partition_column: str | None = "id",
) -> DataFrame:
    """Overwrite a table and read it back, using a scratch store if ``store`` is None."""
    store = store or ParquetStore.scratch(df.sparkSession, "results")
    store.replace(name, df)
    return store.read(name, partition_column)
