"""Parse scraped text into typed values. Malformed input never raises, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    equal_null,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
)

from staylens.functions.sql_text import ColumnOrName


def parse_flag(text: ColumnOrName) -> Column:
    """Return true for exactly ``t`` and false for anything else, including null."""
    return equal_null(text, lit("t"))


def price_digits(text: ColumnOrName) -> Column:
    """Extract a price's digits as a 32-bit integer (cents, if it has two decimal places).

    ``$1,250.00`` gives 125000 but ``$85`` gives 85, and any minus sign is dropped. Use
    :func:`price_amount` where currency units matter.
    """
    return regexp_replace(text, "[^0-9]+", "").try_cast("int")


def price_amount(text: ColumnOrName) -> Column:
    """Parse a price as a signed amount in currency units, with two decimal places."""
    return regexp_replace(text, "[^0-9.-]+", "").try_cast("decimal(18,2)")


def parse_int_lenient(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer, trimming spaces and truncating any fractional part."""
    return _extract_and_cast(trim(text), r"([+-]?[0-9]+)(?:\.[0-9]*)?", "int")


def parse_percent(text: ColumnOrName) -> Column:
    """Parse an integer percentage: ``93%`` gives 93, ``99.5%`` gives 99, ``N/A`` gives null."""
    return parse_int_lenient(replace(text, lit("%")))


def parse_key(text: ColumnOrName) -> Column:
    """Parse a digits-only ID as a bigint, returning null if it is malformed or overflows."""
    return _extract_and_cast(text, "([0-9]+)", "bigint")


def parse_day(text: ColumnOrName) -> Column:
    """Parse a yyyy-mm-dd date, returning null if it is invalid."""
    return _extract_and_cast(text, "(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})", "date")


def parse_as(text: ColumnOrName, dtype: str) -> Column:
    """Parse text as ``dtype``. Bigints are parsed as IDs, as every bigint in the feeds is one."""
    parse = {"bigint": parse_key, "date": parse_day}.get(dtype)
    return (
        parse(text)
        if parse
        else (col(text) if isinstance(text, str) else text).try_cast(dtype)
    )


def _extract_and_cast(text: ColumnOrName, pattern: str, dtype: str) -> Column:
    """Match ``pattern`` against the entire text and cast its first capture group to ``dtype``."""
    # Spark throws and catches an exception for each failed cast, so null out mismatches first.
    matches = regexp_extract_all(text, lit(rf"\A{pattern}\z"), 1)
    return get(matches, 0).try_cast(dtype)
