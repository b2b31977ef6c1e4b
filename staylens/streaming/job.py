"""Base class and helpers for streaming jobs: file sources, checkpoints and output tables.

No job sets a watermark. Rows can arrive months late and must still be processed, so state is
retained indefinitely. On a cluster, use the RocksDB state store, which keeps state on disk.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staylens.sources.keyed_table import (
    DEFAULT_BUCKETS,
    CombineFn,
    KeyedTable,
    hash_buckets,
)
from staylens.sources.schemas import get_schema_ddl

DEDUPLICATION_SALT_BUCKETS = 256


def read_input_stream(
    spark: SparkSession, table: str, input_dir: str, **options: str | int
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the table's declared schema.

    Limit the micro-batch size with ``maxBytesPerTrigger`` or ``maxFilesPerTrigger``.
    """
    reader = spark.readStream.schema(get_schema_ddl(table)).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(input_dir)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, emitting each key's row on first arrival. State holds only keys.

    Rows are first deduplicated within salt buckets to spread a hot key across many tasks, so at
    most one copy per bucket reaches the final deduplication.
    """
    salted = stream.withColumn(
        "lane", spark_partition_id() % DEDUPLICATION_SALT_BUCKETS
    )
    return salted.dropDuplicates([key, "lane"]).drop("lane").dropDuplicates([key])


class StreamJob(ABC):
    """Base class for jobs that maintain a result from a stream of the :attr:`source` table.

    ``folder`` holds the job's tables and checkpoint, which must be kept together. A new job on the
    same folder resumes where the last one stopped. ``buckets`` is the number of partitions per
    table; each micro-batch appends its changes and reads only the affected partitions.
    """

    source: ClassVar[str]

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        self.spark = spark
        self.folder = folder
        self._buckets = buckets

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch. The last batch may be replayed after a restart."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the streaming queries, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        return [
            (writer.trigger(**trigger) if trigger else writer)
            .option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .start()
            for name, writer in self._writers(stream).items()
        ]

    def run(self, stream: DataFrame, interval: str | None = None) -> None:
        """Process all available data and return, or trigger every ``interval`` until a failure."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        queries = self.start(stream, **trigger)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        writer = self.prepare(stream).writeStream.outputMode("update")
        return {"result": writer.foreachBatch(self.apply)}

    def _table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        combine: CombineFn | None = None,
    ) -> KeyedTable:
        partition_by = hash_buckets(keys[0], self._buckets)
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, partition_by, combine
        )
