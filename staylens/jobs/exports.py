"""Validate and load incoming, possibly malformed export files for the three feeds."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from staylens.functions.parsing import parse_as, parse_day, parse_key
from staylens.jobs.concurrency import run_together
from staylens.operators.inference import narrowest_type
from staylens.operators.rows import with_column_evaluated_once, last_per_group
from staylens.plans.tables import Tables
from staylens.sources.deliveries import get_field, split_records
from staylens.sources.schemas import SCHEMAS
from staylens.sources.stores import ParquetStore, TableStore, publish
from staylens.workspace import checkpoint

# Expected columns in each feed's files.
FEED_COLUMNS = {
    "listings": (
        "id name summary space description host_about host_response_time host_response_rate "
        "host_is_superhost street market country property_type price"
    ).split(),
    "calendar": "listing_id stay_date available price".split(),
    "reviews": "id listing_id review_date reviewer_id comments".split(),
}
KEY_COLUMNS = ("id", "listing_id")
DATE_COLUMNS = ("stay_date", "review_date")
VALIDATION_STATUSES = (
    "repeated_header",
    "wrong_width",
    "bad_key",
    "bad_date",
    "accepted",
)

_IS_DATA = "fields <> header AND size(fields) = size(header)"


def _typed_columns(feed: str) -> list[Column]:
    """Build typed columns resolved against each file's header. Bad IDs and dates become null."""
    types = SCHEMAS[feed]
    return [
        parse_as(get_field(name), types[name]).alias(name)
        for name in FEED_COLUMNS[feed]
    ]


def validate_records(export_files: DataFrame) -> DataFrame:
    """Tag each record after the header with its first match in :data:`VALIDATION_STATUSES`."""
    bad_keys = [
        array_contains("header", name) & isnull(parse_key(get_field(name)))
        for name in KEY_COLUMNS
    ]
    bad_dates = [
        isnotnull(get_field(name)) & isnull(parse_day(get_field(name)))
        for name in DATE_COLUMNS
    ]
    status = (
        when(expr("fields = header"), "repeated_header")
        .when(expr("size(fields) <> size(header)"), "wrong_width")
        .when(reduce(or_, bad_keys), "bad_key")
        .when(reduce(or_, bad_dates), "bad_date")
        .otherwise("accepted")
    )
    return with_column_evaluated_once(
        split_records(export_files).filter("record_number > 0"), "verdict", status
    )


def parse_typed_records(export_files: DataFrame) -> DataFrame:
    """Validate records and parse accepted ones into a typed struct named after their feed.

    Rejected records get a ``reason`` instead: their validation status, or ``unknown_feed``.
    """
    feed_structs = [
        when(
            expr(f"feed = '{feed}' AND verdict = 'accepted'"),
            struct(*_typed_columns(feed)),
        ).alias(feed)
        for feed in FEED_COLUMNS
    ]
    reason = when(expr("verdict <> 'accepted'"), col("verdict")).when(
        ~col("feed").isin(*FEED_COLUMNS), "unknown_feed"
    )
    lineage_columns = ["file_id", "feed", "received_at", "record_number"]
    return validate_records(export_files).select(
        *lineage_columns, "verdict", reason.alias("reason"), "record", *feed_structs
    )


def load_valid_records(export_files: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the typed feed tables and the quarantine table; return status counts per file.

    The quarantine table holds each rejected record's raw text, source location and rejection
    reason. Valid records from an unrecognised feed are also quarantined, as ``unknown_feed``.
    """
    rejected_record = expr("if(reason IS NULL, NULL, record)")
    records = checkpoint(
        parse_typed_records(export_files).withColumn("record", rejected_record)
    )
    outputs = {
        f"delivered_{feed}": records.filter(f"{feed} IS NOT NULL").selectExpr(
            f"{feed}.*", "file_id"
        )
        for feed in FEED_COLUMNS
    }
    outputs["quarantine"] = records.filter("reason IS NOT NULL").select(
        "file_id", "feed", "record_number", "reason", "record"
    )
    run_together(
        records.sparkSession,
        *(partial(store.replace, *item) for item in outputs.items()),
    )
    return (
        records.select("file_id", "feed", "verdict")
        .unionByName(export_files.select("file_id", "feed"), allowMissingColumns=True)
        .groupBy("file_id", "feed")
        .agg(
            expr("count(verdict) AS record_count"),
            *(
                expr(f"count_if(verdict = '{status}') AS {status}")
                for status in VALIDATION_STATUSES
            ),
        )
    )


def get_latest_reviews(export_files: DataFrame) -> DataFrame:
    """Deduplicate reviews by ID, keeping the last record in the latest file containing each."""
    records = split_records(export_files.filter("feed = 'reviews'")).filter(_IS_DATA)
    order_by = ["received_at", "file_id", "record_number"]
    reviews = records.select(*_typed_columns("reviews"), *order_by).filter(
        "id IS NOT NULL"
    )
    return last_per_group(reviews, ["id"], order_by).drop(
        "received_at", "record_number"
    )


def infer_column_types(export_files: DataFrame) -> DataFrame:
    """Count files and non-null values by feed, column and inferred type.

    Types are inferred per file, using the narrowest type that fits all of a column's values.
    """
    # Include the header row with null values so that header-only files still report columns.
    cells = (
        split_records(export_files)
        .filter(f"record_number = 0 OR {_IS_DATA}")
        .selectExpr("*", "posexplode(header) AS (place, column_name)")
        .selectExpr("*", "CASE WHEN record_number > 0 THEN fields[place] END AS value")
    )
    return (
        cells.groupBy("feed", "file_id", "place", "column_name")
        .agg(
            expr("count(value) AS value_count"),
            narrowest_type(col("value")).alias("kind"),
        )
        .groupBy("feed", "column_name", expr("kind AS inferred_type"))
        .agg(
            expr("count(DISTINCT file_id) AS file_count"),
            expr("sum(value_count) AS value_count"),
        )
    )


def export_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the export files to detect schema drift."""
    return infer_column_types(Tables(spark, data_dir).raw("export_files"))


def export_validation(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Load valid records from the export files, quarantine the rest and count both."""
    export_files = Tables(spark, data_dir).raw("export_files")
    return load_valid_records(
        export_files, store or ParquetStore.scratch(spark, "exports")
    )


def export_reviews_load(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Overwrite the table of deduplicated, typed reviews from the review export files."""
    reviews = get_latest_reviews(Tables(spark, data_dir).raw("export_files"))
    return publish(reviews, "latest_reviews", store)
