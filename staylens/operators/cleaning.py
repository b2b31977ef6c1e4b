"""Parse raw scraped tables into typed tables. Columns not named here pass through."""

from pyspark.sql import DataFrame

from staylens.functions.parsing import parse_flag, parse_percent, price_digits
from staylens.functions.sql_text import quoted
from staylens.functions.text import remove_commas

# Listing columns that no analysis reads.
UNUSED_LISTING_COLUMNS = ("summary", "description", "host_about", "country", "market")

# Listings with a null in either column are excluded from the rankings.
IS_COMPLETE_LISTING = "space IS NOT NULL AND property_type IS NOT NULL"


def strip_commas(df: DataFrame, *columns: str) -> DataFrame:
    """Remove commas from the given columns, or from all string columns if none are given."""
    target_cols = columns or [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: remove_commas(quoted(name)) for name in target_cols})


def parse_listings(raw_df: DataFrame) -> DataFrame:
    """Filter to complete listings and parse the superhost flag, price and response rate.

    Text columns and duplicate rows are left unchanged. Reports use this form as their input.
    """
    parsed_cols = {
        "host_is_superhost": parse_flag("host_is_superhost"),
        "price": price_digits("price"),
        "host_response_rate": parse_percent("host_response_rate"),
    }
    return raw_df.filter(IS_COMPLETE_LISTING).withColumns(parsed_cols)


def clean_listings(raw_df: DataFrame, all_text: bool = False) -> DataFrame:
    """Prepare listings for storage: parse them, drop unused columns and strip commas.

    ``all_text`` casts every column to string after parsing, for consumers that expect only strings.
    """
    parsed_df = parse_listings(raw_df).drop(*UNUSED_LISTING_COLUMNS)
    if all_text:
        parsed_df = parsed_df.selectExpr(
            *(f"string({c}) AS {c}" for c in map(quoted, parsed_df.columns))
        )
    return strip_commas(parsed_df)


def clean_calendar(raw_df: DataFrame) -> DataFrame:
    """Parse availability and price, keeping all rows. Unknown availability counts as booked."""
    return raw_df.withColumns(
        {"available": parse_flag("available"), "price": price_digits("price")}
    )
