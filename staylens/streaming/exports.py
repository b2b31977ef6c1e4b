"""Streaming ingestion of raw export files into the three cleaned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staylens.functions.hosts import response_score
from staylens.jobs.concurrency import run_together
from staylens.jobs.exports import FEED_COLUMNS, parse_typed_records
from staylens.jobs.upserts import CalendarTable
from staylens.operators.cleaning import IS_COMPLETE_LISTING, clean_listings
from staylens.operators.nights import NIGHT_KEYS
from staylens.operators.rows import last_per_group
from staylens.plans.signals import count_reviews, join_signal
from staylens.sources.keyed_table import DEFAULT_BUCKETS, KeyedTable, keep_latest
from staylens.streaming.job import StreamJob
from staylens.workspace import scratch_space, stored

_KEYS = {"listings": ("id",), "calendar": NIGHT_KEYS, "reviews": ("id",)}
_FILE_ORDER = ("received_at", "file_id")
_RECORD_ORDER = (*_FILE_ORDER, "record_number")
_NULL_DELIVERY_COLUMNS = (
    "CAST(NULL AS timestamp_ntz) AS received_at",
    "bigint(NULL) AS file_id",
)


class ExportMergeStream(StreamJob):
    """Upserts valid records from export files into the listings, nights and reviews tables.

    The input tables are loaded on the first run in ``folder``. Each row tracks its source file and
    is replaced only by a later file, so upserts are idempotent and independent of arrival order.
    Every rejected or skipped record is written to :attr:`quarantine` with its reason.
    """

    source = "export_files"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        raw_listings: DataFrame,
        calendar: DataFrame,
        reviews: DataFrame,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, folder, buckets)
        self.nights = CalendarTable(spark, f"{folder}/nights", buckets)
        self.quarantine = self._table(
            "quarantine",
            "file_id bigint, feed string, record_number int, reason string, record string",
            ["file_id", "record_number"],
        )
        raw_listings = raw_listings.selectExpr(
            *FEED_COLUMNS["listings"], *_NULL_DELIVERY_COLUMNS
        )
        reviews = reviews.selectExpr(*FEED_COLUMNS["reviews"], *_NULL_DELIVERY_COLUMNS)
        self._listings, self.reviews, _ = run_together(
            spark,
            lambda: self._starting_from(
                "listings", _clean_listings_with_tombstones(raw_listings)
            ),
            lambda: self._starting_from("reviews", reviews),
            lambda: self.nights.fill(calendar),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        has_complete_key = " OR ".join(
            " AND ".join(f"{feed}.{key} IS NOT NULL" for key in keys)
            for feed, keys in _KEYS.items()
        )
        reason_expr = (
            f"coalesce(reason, if({has_complete_key}, NULL, 'incomplete_key'))"
        )
        return (
            parse_typed_records(stream)
            .withColumn("reason", expr(reason_expr))
            .withColumn("record", expr("if(reason IS NULL, NULL, record)"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_space(self.spark) as scratch:
            records = stored(batch, "records", scratch)

            def get_latest_records(feed: str) -> DataFrame:
                valid_records = records.filter(f"reason IS NULL AND feed = '{feed}'")
                feed_records = valid_records.select(f"{feed}.*", *_RECORD_ORDER)
                return last_per_group(feed_records, _KEYS[feed], _RECORD_ORDER)

            column_mapping = {"received_at": "scraped_at", "file_id": "update_id"}
            run_together(
                self.spark,
                lambda: self._listings.upsert(
                    _clean_listings_with_tombstones(get_latest_records("listings")),
                    is_combined=True,
                ),
                lambda: self.nights.merge(
                    get_latest_records("calendar").withColumnsRenamed(column_mapping)
                ),
                lambda: self.reviews.upsert(
                    get_latest_records("reviews"), is_combined=True
                ),
                lambda: self.quarantine.upsert(records.filter("reason IS NOT NULL")),
            )

    def listings(self) -> DataFrame:
        """Return the current cleaned listings, each with the ``file_id`` that last updated it."""
        return self._listings.read().filter(IS_COMPLETE_LISTING).drop("received_at")

    def current(self) -> DataFrame:
        listings = self.listings().select(
            "id", "street", "price", response_score().alias("response_score"), "file_id"
        )
        joined = join_signal(listings, self.nights.count_nights(), "left")
        joined = join_signal(joined, count_reviews(self._review_marks()), "left")
        return joined.fillna(0, joined.columns[len(listings.columns) :])

    def _review_marks(self) -> DataFrame:
        """Return the current reviews with non-null ``comments`` emptied to avoid shuffling text."""
        reviews = self.reviews.versions().selectExpr(
            "id", "listing_id", "left(comments, 0) AS comments", *_FILE_ORDER
        )
        needs_deduplication = self.reviews.revision() > 1
        return (
            last_per_group(reviews, ["id"], _FILE_ORDER)
            if needs_deduplication
            else reviews
        )

    def _starting_from(self, name: str, initial_df: DataFrame) -> KeyedTable:
        schema = ", ".join(
            f"{column} {data_type}" for column, data_type in initial_df.dtypes
        )
        table = self._table(name, schema, ["id"], keep_latest(*_FILE_ORDER))
        if not table.exists():
            table.upsert(initial_df)
        return table


def _clean_listings_with_tombstones(raw_listings: DataFrame) -> DataFrame:
    """Clean listings, turning incomplete ones into tombstones that supersede earlier records."""
    # Fill nulls so that incomplete rows survive cleaning and ``raw_listings`` is scanned only once.
    flagged = raw_listings.withColumn("is_complete", expr(IS_COMPLETE_LISTING))
    cleaned = clean_listings(flagged.fillna("", ["space", "property_type"]))
    value_columns = [
        name for name in cleaned.columns if name not in ("id", *_FILE_ORDER)
    ]
    tombstone_exprs = {
        name: expr(f"if(is_complete, {name}, NULL)") for name in value_columns
    }
    return cleaned.withColumns(tombstone_exprs).drop("is_complete")
