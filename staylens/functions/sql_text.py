"""Helpers for formatting SQL identifiers and literals."""

from collections.abc import Iterable

from pyspark.sql import Column

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote and escape a column name so that arbitrary header names are safe to use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_list(values: Iterable[str]) -> str:
    """Format a parenthesised list of string literals for use after ``IN`` or ``array``."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return "(" + ", ".join(f"'{value}'" for value in escaped) + ")"


def double(number: float) -> str:
    """Format a number as a full-precision SQL double literal."""
    return f"({float(number)!r}D)"
