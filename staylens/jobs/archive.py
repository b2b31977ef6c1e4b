"""Append-only review archive, loaded incrementally in batches."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from staylens.operators.rows import create_empty_df
from staylens.sources import files
from staylens.sources.schemas import get_schema_ddl

_SCHEMA = f"{get_schema_ddl('reviews')}, review_month date, load string"


@dataclass(frozen=True)
class ReviewArchive:
    """Deduplicated reviews, partitioned by review month."""

    spark: SparkSession
    path: str

    def add(self, batch_df: DataFrame) -> None:
        """Insert reviews that are not yet archived, without modifying existing files.

        Reads only the IDs from the month partitions present in the batch. Each load writes to its
        own subpartitions, because a plain append would commit files left over from a failed load.
        """
        with_month = batch_df.selectExpr(
            "*", "trunc(review_date, 'month') AS review_month"
        )
        months = [
            month for (month,) in with_month.select("review_month").distinct().collect()
        ]
        month_filter = col("review_month").isin(
            [month for month in months if month is not None]
        )
        if None in months:
            month_filter |= isnull("review_month")
        (
            with_month.dropDuplicates(["id"])
            .join(self.read().filter(month_filter), "id", "left_anti")
            .hint("rebalance", "review_month")
            .withColumn("load", lit(uuid.uuid4().hex))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite", partitionBy=["review_month", "load"])
        )

    def read(self) -> DataFrame:
        """Return all archived reviews with their ``review_month``."""
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, _SCHEMA).drop("load")
        return self.spark.read.schema(_SCHEMA).parquet(self.path).drop("load")

    def monthly_summary(self) -> DataFrame:
        """Summarise reviews by month, including late arrivals received after the month ended."""
        return (
            self.read()
            .groupBy("review_month")
            .agg(
                expr("count(*) AS review_count"),
                expr("count(comments) AS comment_count"),
                expr("count(DISTINCT listing_id) AS listing_count"),
                expr(
                    "count_if(to_date(received_at) > last_day(review_month)) AS late_count"
                ),
                expr("max(received_at) AS last_received_at"),
            )
        )
