"""Streaming job that updates host response scores from out-of-order scrapes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from staylens.functions.hosts import response_score
from staylens.functions.parsing import parse_percent
from staylens.sources.keyed_table import DEFAULT_BUCKETS
from staylens.streaming.job import StreamJob


class ResponseScoresStream(StreamJob):
    """Maintains each listing's latest, minimum and maximum response score.

    All three are min/max aggregates, so they are unaffected by arrival order or duplicates.
    """

    source = "listing_updates"

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, folder, buckets)
        self._scores = self._table(
            "scores",
            "listing_id bigint, update_id bigint, scraped_at timestamp_ntz, delisted boolean, "
            "response_score int, lowest_score int, highest_score int",
            ["listing_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        score = response_score(response_rate=parse_percent("host_response_rate"))
        return (
            stream.filter("listing_id IS NOT NULL")
            .withColumn("response_score", when(expr("NOT delisted"), score))
            .groupBy("listing_id")
            .agg(
                expr(
                    "max(struct(scraped_at, update_id, delisted, response_score)) AS latest"
                ),
                expr("min(response_score) AS lowest_score"),
                expr("max(response_score) AS highest_score"),
            )
            .selectExpr("* EXCEPT (latest)", "latest.*")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._scores.upsert(batch)

    def current(self) -> DataFrame:
        return self._scores.read().filter("NOT delisted").drop("delisted")
