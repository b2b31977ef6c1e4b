"""Input tables for the reports."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.cleaning import clean_calendar, parse_listings
from staylens.operators.rows import create_empty_df
from staylens.operators.sentiment import Lexicon, load_default_lexicon_table
from staylens.sources import files
from staylens.sources.schemas import get_schema_ddl


@dataclass
class Tables:
    """Reader for a folder of scraped tables, each a ``<name>.parquet`` file or dataset.

    Throughout the library, parameters named ``listings`` and ``calendar`` expect the typed
    DataFrames provided here, and parameters named ``raw_...`` expect unprocessed scraped tables.
    """

    spark: SparkSession
    folder: str

    def raw(self, name: str) -> DataFrame:
        """Read a raw table using its declared schema."""
        return self.spark.read.schema(get_schema_ddl(name)).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists in the folder."""
        return files.exists(self.spark, f"{self.folder}/{name}.parquet")

    def optional(self, name: str) -> DataFrame:
        """Read a raw table, or return an empty DataFrame with its schema if it is missing."""
        return (
            self.raw(name)
            if self.has(name)
            else create_empty_df(self.spark, get_schema_ddl(name))
        )

    @cached_property
    def raw_listings(self) -> DataFrame:
        return self.raw("listings")

    @cached_property
    def listings(self) -> DataFrame:
        return parse_listings(self.raw_listings)

    @cached_property
    def calendar(self) -> DataFrame:
        return clean_calendar(self.raw("calendar"))

    @cached_property
    def reviews(self) -> DataFrame:
        return self.raw("reviews")

    @cached_property
    def opinion_words(self) -> DataFrame:
        """The folder's ``lexicon`` table, falling back to the built-in lexicon if it is missing."""
        return (
            self.raw("lexicon")
            if self.has("lexicon")
            else load_default_lexicon_table(self.spark)
        )

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(self.opinion_words)
