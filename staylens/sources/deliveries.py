"""Parse records from delivered TSV files stored as text, one file per row.

Spark's CSV reader requires the same header in all files and does not expose a record's field
count. Headers and field counts can vary here, so the files are split with regular expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, transform, when

from staylens.functions.sql_text import sql_string_list
from staylens.functions.tab_separated import fields_of, records_of
from staylens.operators.rows import with_column_evaluated_once

RECORDS_PER_CHUNK = 1000


def split_records(export_files: DataFrame) -> DataFrame:
    """Explode each file's ``file_text`` into one row per record, keeping the other columns.

    Adds ``record_number`` (0 for the header), the raw ``record``, its ``fields`` and the file's
    ``header``, using the parsing rules in :mod:`staylens.functions.tab_separated`.
    """
    # Parsing costs far more than shuffling, so split large files into chunks and rebalance first.
    chunk = (
        f"named_struct('start', i, 'chunk', slice(records, i + 1, {RECORDS_PER_CHUNK}))"
    )
    chunks = f"transform(sequence(0, array_size(records), {RECORDS_PER_CHUNK}), i -> {chunk})"
    exploded = (
        with_column_evaluated_once(
            export_files, "records", records_of(col("file_text"))
        )
        .withColumn("header", _parse_fields(get("records", 0)))
        .selectExpr("* EXCEPT (file_text, records)", f"inline({chunks})")
        .hint("rebalance", "file_id", "start")
        .selectExpr("* EXCEPT (chunk)", "posexplode(chunk) AS (offset, record)")
        .selectExpr("* EXCEPT (start, offset)", "start + offset AS record_number")
    )
    return with_column_evaluated_once(exploded, "fields", _parse_fields(col("record")))


def get_field(name: str) -> Column:
    """Look up a record's field by header name; null if its file has no such column."""
    return expr(
        f"get(fields, int(array_position(header, {sql_string_list([name])})) - 1)"
    )


def _parse_fields(record: Column) -> Column:
    return transform(fields_of(record), lambda value: when(value != "", value))
