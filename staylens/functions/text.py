"""Splitting and normalising free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    create_map,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    transform,
    translate,
    trim,
)

from staylens.functions.sql_text import ColumnOrName, sql_string_list

# Words that invert the polarity of the following opinion word. Words ending in "n't" also do.
NEGATORS = ("not", "no", "never")

# Maps street suffix abbreviations to their full forms.
STREET_ABBREVIATIONS = {"st": "street", "ave": "avenue", "rd": "road"}


def remove_commas(text: ColumnOrName) -> Column:
    """Remove commas, preserving case and whitespace."""
    return replace(text, lit(","))


def tokenize(text: ColumnOrName) -> Column:
    """Lowercase the text and extract tokens consisting of a-z and apostrophes."""
    return regexp_extract_all(lower(text), lit("[a-z']+"), 0)


def is_negator(token: str) -> str:
    """Build a SQL predicate that checks whether a lowercase token is a negation word."""
    return rf"({token} IN {sql_string_list(NEGATORS)} OR endswith({token}, 'n\'t'))"


def split_sentences(text: ColumnOrName) -> Column:
    """Split text on ``.``, ``!``, ``?`` and line feeds, dropping empty segments."""
    return regexp_extract_all(text, lit(r"[^.!?\n]+"), 0)


def amenity_list(text: ColumnOrName) -> Column:
    """The distinct entries of a list such as ``{Wifi,"Free parking"}``; null for null."""
    entries = split(translate(text, '{}"', ""), ",")
    return array_remove(
        array_distinct(transform(entries, lambda entry: trim(entry))), ""
    )


def street_key(street: ColumnOrName) -> Column:
    """Normalise a street for matching: lowercase, strip commas and dots, expand abbreviations."""
    expansions = create_map(
        *(lit(word) for pair in STREET_ABBREVIATIONS.items() for word in pair)
    )
    words = regexp_extract_all(lower(street), lit(r"[^ \t\r\n,.]+"), 0)
    return array_join(
        transform(words, lambda word: coalesce(expansions[word], word)), " "
    )
