"""Load feed exports using schema inference.

Inferred types apply only to columns with no declared type. Otherwise, one malformed key would
widen all IDs to doubles, and a price such as ``85.00`` would lose its trailing zeros.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staylens.functions.parsing import parse_as
from staylens.functions.sql_text import sql_string_list, quoted
from staylens.jobs.concurrency import run_together
from staylens.jobs.exports import FEED_COLUMNS
from staylens.jobs.ingest import clean_feed
from staylens.operators.inference import infer_types
from staylens.operators.rows import create_empty_df
from staylens.plans.tables import Tables
from staylens.sources.deliveries import get_field, split_records
from staylens.sources.schemas import FEEDS, SCHEMAS
from staylens.sources.stores import ParquetStore, TableStore
from staylens.workspace import stored

# SQL expression summed for a column's control total, by data type. Doubles have no control total.
_MEASURE_SQL_BY_TYPE = {
    "int": "{}",
    "bigint": "{}",
    "boolean": "int({})",
    "string": "length({})",
    "date": "unix_date({})",
    "timestamp_ntz": "unix_date(date({}))",
}
_PROFILE_SCHEMA = (
    "feed string, column_name string, inferred_type string, stored_type string, "
    "row_count bigint, value_count bigint, total decimal(38,0)"
)


def load_inferred(export_files: DataFrame, feed: str, store: TableStore) -> DataFrame:
    """Overwrite a feed's cleaned table and profile each source column as stored.

    Short records are padded and long ones truncated. Invalid IDs and dates become null, and their
    rows are retained.
    """
    records = split_records(export_files.filter(col("feed") == feed)).select(
        "header", "fields"
    )
    records = stored(records, "records")
    headers = (
        records.select("header")
        .distinct()
        .selectExpr("explode(header)")
        .dropna()
        .distinct()
    )
    header_names = sorted(name for (name,) in headers.collect())
    column_mapping = _disambiguate_column_names([*FEED_COLUMNS[feed], *header_names])
    raw_df = records.filter("fields <> header").select(
        [get_field(name).alias(column) for name, column in column_mapping.items()]
    )
    inferred_types = infer_types(raw_df, raw_df.columns)
    declared_types = SCHEMAS[feed]
    typed_columns = {
        column: (
            parse_as(quoted(column), declared_types[name])
            if name in declared_types
            else col(quoted(column)).try_cast(inferred_types[column])
        )
        for name, column in column_mapping.items()
    }
    store.replace(feed, clean_feed(feed, raw_df.withColumns(typed_columns)))
    table = store.read(feed)
    profile_exprs = [
        _column_profile_sql(
            feed, name, inferred_types[column], column, dict(table.dtypes)[column]
        )
        for name in header_names
        if (column := column_mapping[name]) in table.columns
    ]
    empty_df = create_empty_df(table.sparkSession, _PROFILE_SCHEMA)
    if not profile_exprs:
        return empty_df
    profiles_df = table.selectExpr(f"array({', '.join(profile_exprs)}) AS profiles")
    return empty_df.union(profiles_df.selectExpr("inline(profiles)"))


def _disambiguate_column_names(header_names: list[str]) -> dict[str, str]:
    """Map headers to column names, appending underscores to avoid case collisions in Spark."""
    column_mapping: dict[str, str] = {}
    for name in dict.fromkeys(header_names):
        column = name
        while column.lower() in map(str.lower, column_mapping.values()):
            column += "_"
        column_mapping[name] = column
    return column_mapping


def _column_profile_sql(
    feed: str, name: str, inferred_type: str, column: str, stored_type: str
) -> str:
    total = "NULL"
    if stored_type in _MEASURE_SQL_BY_TYPE:
        measure = _MEASURE_SQL_BY_TYPE[stored_type].format(quoted(column))
        total = f"coalesce(sum(CAST({measure} AS decimal(38,0))), 0)"
    labels = sql_string_list([feed, name, inferred_type, stored_type])[1:-1]
    aggregates = f"count(*), count({quoted(column)}), CAST({total} AS decimal(38,0))"
    return f"struct({labels}, {aggregates})"


def ingest_inferred_types(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Load the three feeds with inferred types and profile every stored column."""
    export_files = Tables(spark, data_dir).raw("export_files")
    store = store or ParquetStore.scratch(spark, "inferred")
    load_tasks = (partial(load_inferred, export_files, feed, store) for feed in FEEDS)
    return reduce(DataFrame.union, run_together(spark, *load_tasks))
