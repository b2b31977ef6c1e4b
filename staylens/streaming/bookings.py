"""Streaming jobs that update bookings and turnover as calendar rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from staylens.jobs.upserts import CalendarTable
from staylens.operators.cleaning import clean_calendar
from staylens.operators.nights import HAS_NIGHT_KEYS
from staylens.operators.rows import cached
from staylens.plans.signals import score_bookings
from staylens.sources.keyed_table import DEFAULT_BUCKETS
from staylens.streaming.job import StreamJob


class BookedDaysStream(StreamJob):
    """Maintains each listing's booked days and booking score.

    Each cleaned calendar row is also appended exactly once to ``cleaned_folder`` as Parquet.
    """

    source = "calendar"

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, folder, buckets)
        self.cleaned_folder = f"{folder}/cleaned"
        self._counts = self._table(
            "counts",
            "listing_id bigint, row_count bigint, booked_days bigint",
            ["listing_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            clean_calendar(stream)
            .filter("listing_id IS NOT NULL")
            .groupBy("listing_id")
            .agg(
                expr("count(*) AS row_count"),
                expr("count_if(NOT available) AS booked_days"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._counts.upsert(batch)

    def current(self) -> DataFrame:
        # One listing can rescale every score, so scores are computed on read rather than stored.
        return score_bookings(self._counts.read())

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        writer = clean_calendar(stream).writeStream.format("parquet")
        return {
            **super()._writers(stream),
            "cleaned": writer.option("path", self.cleaned_folder),
        }


class TurnoverStream(StreamJob):
    """Maintains each listing's night count, booked nights and turnover as availability changes.

    The input calendar and prices are loaded only on the first run in ``folder``. Each batch
    upserts its nights and recomputes totals for the affected listings, reading only their buckets,
    so applying a batch is idempotent.
    """

    source = "calendar_updates"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        listings: DataFrame,
        calendar: DataFrame,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, folder, buckets)
        self._nights = CalendarTable(spark, f"{folder}/nights", buckets)
        self._totals = self._table(
            "totals",
            "id bigint, night_count bigint, booked_nights bigint, total_turnover bigint",
            ["id"],
        )
        self._prices = self._table(
            "prices", "listing_id bigint, price int", ["listing_id"]
        )
        if not self._totals.exists():
            self._prices.upsert(
                listings.selectExpr("id AS listing_id", "price").distinct()
            )
            self._nights.fill(calendar)
            self._recount(None)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(HAS_NIGHT_KEYS).drop("received_at")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._nights.merge(batch)
        with cached(batch.select("listing_id").distinct()) as listing_ids:
            self._recount(listing_ids)

    def current(self) -> DataFrame:
        return self._totals.read()

    def _recount(self, listing_ids: DataFrame | None) -> None:
        counts = self._nights.count_nights(listing_ids)
        prices = self._prices.read(listing_ids)
        totals = counts.join(prices, "listing_id").withColumnRenamed("listing_id", "id")
        self._totals.upsert(
            totals.selectExpr("*", "price * booked_nights AS total_turnover")
        )
