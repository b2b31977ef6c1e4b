"""Run the refresh, a report, a merge or a stream from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import wraps

from pyspark.sql import SparkSession

from staylens.catalog import find_reports
from staylens.jobs.archive import ReviewArchive
from staylens.jobs.incremental import IncrementalRefresh
from staylens.jobs.ingest import DEFAULT_MAX_FILES
from staylens.jobs.refresh import refresh
from staylens.jobs.reports import build_summary_reports
from staylens.jobs.results import REVIEW_METRICS, MetricTables
from staylens.jobs.upserts import CalendarTable, ListingsTable
from staylens.operators.sentiment import Lexicon
from staylens.plans.tables import Tables
from staylens.sources.keyed_table import DEFAULT_BUCKETS
from staylens.sources.schemas import get_schema_ddl
from staylens.sources.settings import DATABASES_CONFIG_KEY, load_databases
from staylens.sources.stores import ParquetStore, TableStore
from staylens.streaming.bookings import BookedDaysStream, TurnoverStream
from staylens.streaming.exports import ExportMergeStream
from staylens.streaming.hosts import ResponseScoresStream
from staylens.streaming.job import read_input_stream
from staylens.streaming.reviews import (
    ComplaintBurstsStream,
    ReviewRatesStream,
    StreetLeadersStream,
    WeeklySentimentStream,
)
from staylens.workspace import released_afterwards

# Feed name -> (target table class, initial load table, updates table).
MERGE_TARGETS = {
    "listings": (ListingsTable, "raw_listings", "listing_updates"),
    "calendar": (CalendarTable, "calendar", "calendar_updates"),
}

# Stream name -> (job class, static tables passed to its constructor).
STREAMS = {
    "booked_days": (BookedDaysStream, ()),
    "turnover": (TurnoverStream, ("listings", "calendar")),
    "response_scores": (ResponseScoresStream, ()),
    "review_rates": (ReviewRatesStream, ("lexicon",)),
    "weekly_sentiment": (WeeklySentimentStream, ("raw_listings", "lexicon")),
    "street_leaders": (StreetLeadersStream, ("listings", "calendar", "lexicon")),
    "complaint_bursts": (ComplaintBurstsStream, ("lexicon",)),
    "export_merge": (ExportMergeStream, ("raw_listings", "calendar", "reviews")),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command. Spark settings come from ``spark-submit``."""
    args = _build_parser().parse_args(argv)
    args.run(args)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("staylens").getOrCreate()


def _batch_job(run: Callable[[SparkSession, argparse.Namespace], None]) -> Callable:
    """Wrap a command to inject a Spark session and release intermediate results on exit."""

    @wraps(run)
    def wrapper(args: argparse.Namespace) -> None:
        with released_afterwards(spark := _get_spark_session()):
            run(spark, args)

    return wrapper


def _get_layer_store(
    spark: SparkSession, args: argparse.Namespace, layer: str
) -> TableStore:
    """Return the layer's configured database, falling back to Parquet in the output directory."""
    config_path = args.databases or spark.conf.get(DATABASES_CONFIG_KEY, None)
    parquet_store = ParquetStore(spark, f"{args.output}/{layer}")
    return load_databases(spark, config_path)[layer] if config_path else parquet_store


def _list_reports(args: argparse.Namespace) -> None:
    """List the reports."""
    for name, report in sorted(find_reports().items()):
        print(f"{name:34}{inspect.getdoc(report).splitlines()[0]}")


@_batch_job
def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the cleaned datasets, staging tables and result tables from the raw files."""
    metrics = refresh(
        spark,
        args.raw,
        args.output,
        _get_layer_store(spark, args, "staging"),
        _get_layer_store(spark, args, "results"),
        max_files=args.max_files or None,
        infer_types=args.infer_types,
        review_metric=args.review_metric,
        lexicon=args.lexicon and Lexicon(spark.read.parquet(args.lexicon)),
    )
    metrics.show(truncate=False)


@_batch_job
def _run_update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the result tables from one incremental batch, or initialise them from full tables."""
    tables = Tables(spark, args.data)
    results = _get_layer_store(spark, args, "results")
    job = IncrementalRefresh(spark, f"{args.output}/state", results, args.buckets)
    if args.start:
        job.start(tables.raw_listings, tables.calendar, tables.reviews)
    else:
        job.apply(
            *map(tables.optional, ("listing_updates", "calendar_updates", "reviews"))
        )


@_batch_job
def _run_summarise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save and show correlations, histograms, top turnover and top listings from stored results."""
    results = MetricTables(_get_layer_store(spark, args, "results"), args.review_metric)
    reports = MetricTables(
        ParquetStore(spark, f"{args.output}/reports"), args.review_metric
    )
    for name, report in build_summary_reports(results).items():
        reports.replace(name, report)
        print(name)
        reports.read(name).show()


@_batch_job
def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one report, store it under its name and show its first rows."""
    report = find_reports()[args.name]
    store = ParquetStore(spark, args.output)
    options = {
        "store": ParquetStore(spark, f"{args.output}/tables"),
        "model_path": f"{args.output}/models/{args.name}-{datetime.now(UTC):%Y%m%dT%H%M%S}",
    }
    if args.databases:
        options["database"] = load_databases(spark, args.databases)["staging"]
    supported = options.keys() & inspect.signature(report).parameters.keys()
    store.replace(
        args.name, report(spark, args.data, **{key: options[key] for key in supported})
    )
    store.read(args.name).show()


def _run_merge(args: argparse.Namespace) -> None:
    """Merge a batch of scraped updates into the listings or calendar table."""
    spark, (table_class, base_table, updates) = (
        _get_spark_session(),
        MERGE_TARGETS[args.feed],
    )
    target = table_class(spark, args.table, args.buckets)
    if args.data:
        target.fill(getattr(Tables(spark, args.data), base_table))
    target.merge(spark.read.schema(get_schema_ddl(updates)).parquet(args.delivery))


def _run_archive(args: argparse.Namespace) -> None:
    """Add a batch of reviews to the monthly archive."""
    spark = _get_spark_session()
    ReviewArchive(spark, args.archive).add(
        spark.read.schema(get_schema_ddl("reviews")).parquet(args.delivery)
    )


def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the available input, or keep it running at a trigger interval."""
    spark, (job_class, static_tables) = _get_spark_session(), STREAMS[args.name]
    if static_tables and not args.data:
        raise SystemExit(f"{args.name} needs --data")
    tables = Tables(spark, args.data)
    static_inputs = {name: getattr(tables, name) for name in static_tables}
    job = job_class(spark, args.folder, buckets=args.buckets, **static_inputs)
    stream = read_input_stream(
        spark, job.source, args.inbox, maxBytesPerTrigger=args.batch_gb << 30
    )
    job.run(stream, args.interval)
    job.current().show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staylens", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, run) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    add_command("list", _list_reports)

    add = add_command("refresh", _run_refresh).add_argument
    add("raw", help="folder with listings.tsv, calendar.tsv and reviews.tsv")
    add("output", help="folder for the cleaned tables")
    add(
        "--databases",
        help="YAML file with 'staging' and 'results'; default: Parquet in output",
    )
    add(
        "--max-files",
        type=int,
        default=DEFAULT_MAX_FILES,
        help="per cleaned table; 0 for any",
    )
    add("--infer-types", action="store_true", help="infer the types of unknown columns")
    add("--review-metric", choices=REVIEW_METRICS, default=REVIEW_METRICS[0])
    add("--lexicon", help="Parquet table of opinion words; default: the library's own")

    add = add_command("update", _run_update).add_argument
    add(
        "data",
        help="folder with listing_updates, calendar_updates or reviews as <name>.parquet",
    )
    add("output", help="folder for the job's state")
    add(
        "--start",
        action="store_true",
        help="data holds the starting listings, calendar, reviews",
    )
    add("--databases", help="YAML file with 'results'; default: Parquet in output")
    add("--buckets", type=int, default=DEFAULT_BUCKETS, help="parts of each new table")

    add = add_command("summarise", _run_summarise).add_argument
    add("output", help="output folder of an earlier refresh or update")
    add("--databases", help="YAML file with 'results'; default: Parquet in output")
    add("--review-metric", choices=REVIEW_METRICS, default=REVIEW_METRICS[0])

    add = add_command("report", _run_report).add_argument
    add(
        "name",
        choices=sorted(find_reports()),
        metavar="name",
        help="see 'staylens list'",
    )
    add("data", help="folder with the input tables as <name>.parquet")
    add("output", help="folder for the result")
    add("--databases", help="YAML file with 'staging', for stage_database")

    add = add_command("merge", _run_merge).add_argument
    add("feed", choices=MERGE_TARGETS)
    add("table", help="folder of the stored table")
    add("delivery", help="Parquet file or folder of updates")
    add("--data", help="folder with the table to start from, for the first merge")
    add("--buckets", type=int, default=DEFAULT_BUCKETS, help="parts of a new table")

    add = add_command("archive", _run_archive).add_argument
    add("archive", help="folder of the archive")
    add("delivery", help="Parquet file or folder of reviews")

    add = add_command("stream", _run_stream).add_argument
    add("name", choices=STREAMS)
    add("inbox", help="folder in which Parquet files arrive")
    add("folder", help="folder for the job's tables and checkpoint")
    add("--data", help="folder with the static tables as <name>.parquet")
    add(
        "--interval",
        help="keep running, with a batch every so often, such as '1 minute'",
    )
    add("--batch-gb", type=int, default=64, help="most input per batch")
    add("--buckets", type=int, default=DEFAULT_BUCKETS, help="parts of each new table")
    return parser
