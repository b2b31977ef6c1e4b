"""Builders for small input tables. All names, texts and data quality issues are synthetic."""

import csv
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from staylens.sources.schemas import FEEDS, SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

LEXICON = {
    "great": 80,
    "good": 60,
    "kind": 50,
    "clean": 40,
    "average": 0,
    "noisy": -30,
    "bad": -60,
    "dirty": -70,
}
TOPIC_TERMS = {"bed": "sleep", "noisy": "sleep", "host": "host", "view": "location"}

HOT_LISTING = 5_000_000_007

_PRICES = [
    *(f"${amount}.00" for amount in (40, 40, 55, 55, 60, 75, 80, 90, 120, 950)),
    *(
        None,
        "",
        "$1,250.00",
        "$85",
        "-$5.005",
        "€95,00",
        "free",
        "99999999999",
        "$0.00",
    ),
    *(" $70.00 ", "$1.2.3", "$60.00\n", "$.5", "7-", "$000000000012"),
]
_TIMES = [
    *("within an hour", "within a few hours", "within a day", "a few days or more"),
    *(
        "within an hour",
        "within, a day",
        "Within an hour",
        "within a day ",
        "N/A",
        "",
        None,
    ),
]
_RATES = [
    *("100%", "90%", "90%", "75%", "50%", "10%", "99.5%", " 93 % ", "+7", "-3%"),
    *("N/A", "", None, "1,0%", "80%\n", "1000000000", "4294967296"),
]
_FLAGS = ["t", "t", "t", "f", "f", "T", "true", "", None]
_STREETS = [
    *["Elm St, Aston"] * 5,
    *(
        "Elm St Aston",
        "elm  street,aston",
        "ELM ST.\tASTON",
        "Église Rd",
        "ÉGLISE Road",
    ),
    *("Stone Ave.", ", .", "", None),
]
_TEXTS = [
    "Bright, quiet",
    'The "best"\tflat\r\nin town\\',
    " ",
    ",",
    "",
    "plain",
    "plain",
    None,
]
_AMENITIES = [
    '{Wifi,"Free parking"}',
    "{Wifi, TV,Wifi}",
    "{wifi}",
    "{TV,,}",
    "{}",
    "",
    None,
]
_WORDS = [
    *LEXICON,
    *TOPIC_TERMS,
    *(
        "bad",
        "dirty",
        "GREAT",
        "not",
        "no",
        "never",
        "wasn't",
        "wasn’t",
        "'good'",
        "égood",
    ),
    *("the", "very", "😊", "房间"),
]
_SEPARATORS = [
    " ",
    " ",
    " ",
    " ",
    ". ",
    "! ",
    ", ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    '"',
    "\\",
    "?",
]


def _to_arrow_table(column_types: dict[str, str], rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in column_types.items()]
    )
    return pa.Table.from_pylist(rows, schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    column_types = dict(column.split() for column in schema.split(","))
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(_to_arrow_table(column_types, records), schema)


def write_table(path: Path, name: str, rows: list[dict]) -> str:
    """Write rows to Parquet using the named input table's schema. Missing keys become nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[name], rows), path)
    return str(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir``. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_raw_files(raw_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each of the three feeds to a single TSV file."""
    raw_dir.mkdir()
    for feed in FEEDS:
        with open(raw_dir / f"{feed}.tsv", "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(
                file, SCHEMAS[feed], delimiter="\t", lineterminator="\n"
            )
            writer.writeheader()
            writer.writerows(tables[feed])
    return str(raw_dir)


def lexicon_rows() -> list[dict]:
    return [{"word": word, "weight": weight} for word, weight in LEXICON.items()]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate input tables with nulls, ties, duplicates and malformed text.

    The data is skewed: one hot listing accounts for about a third of the rows.
    """
    rng = random.Random(seed)
    choice = rng.choice
    ids = [HOT_LISTING, 0, -4, *range(1, 60)]

    def sample_listing_id() -> int | None:
        return (
            HOT_LISTING if rng.random() < 0.33 else choice([*ids[:52], 900, 901, None])
        )

    def sample_date(start_date: date, num_days: int) -> date | None:
        return (
            None
            if rng.random() < 0.03
            else start_date + timedelta(rng.randrange(num_days))
        )

    def sample_timestamp() -> datetime:
        return datetime(2024, 2, 20) + timedelta(hours=12 * rng.randrange(90))

    def make_scraped_values() -> dict:
        return {
            "name": choice(_TEXTS),
            "space": choice(_TEXTS),
            "host_id": choice([*[7] * 12, *range(30), None]),
            "host_response_time": choice(_TIMES),
            "host_response_rate": choice(_RATES),
            "host_is_superhost": choice(_FLAGS),
            "street": choice(_STREETS),
            "property_type": choice([*["Flat"] * 6, "House, big", "", None]),
            "price": choice(_PRICES),
        }

    def make_listing(key: int) -> dict:
        return make_scraped_values() | {
            "id": key,
            "summary": choice(_TEXTS),
            "picture_url": choice([None, "", *(f"photo-{n}" for n in range(60))]),
            "neighbourhood": choice(["Old Town", "Old, Town", "Docks", None]),
            "city": choice(["Aston", "Aston", "Aston", "ASTON", "Bree, Upper", None]),
            "room_type": choice(["Whole home", "Whole home", None]),
            "accommodates": choice([0, 1, 2, 4, None]),
            "amenities": choice(_AMENITIES),
            "review_scores_rating": choice([60, 95, 100, None]),
            "review_scores_cleanliness": choice([6, 8, 9, 10, None]),
            "license": choice(
                [None, "pending", "pending", *(f"P-{n}" for n in range(60))]
            ),
            "last_scraped": sample_date(date(2023, 12, 28), 3),
        }

    def make_calendar_row() -> dict:
        return {
            "listing_id": sample_listing_id(),
            "stay_date": sample_date(date(2024, 2, 20), 20),
            "available": choice(_FLAGS),
            "price": choice([*_PRICES, *[None] * 20]),
        }

    def make_review(key: int) -> dict:
        text = "".join(
            choice(_WORDS) + choice(_SEPARATORS) for _ in range(rng.randrange(9))
        )
        return {
            "id": key,
            "listing_id": choice([sample_listing_id()] * 30 + ids[52:56]),
            "review_date": choice(
                [sample_date(date(2022, 1, 1), 900), sample_date(date(2024, 2, 15), 60)]
            ),
            "reviewer_id": choice([*[1] * 40, *range(80), None]),
            "comments": choice([text] * 9 + [None]),
            "received_at": sample_timestamp(),
        }

    def make_update_metadata(key: int) -> dict:
        return {
            "update_id": key,
            "scraped_at": sample_timestamp(),
            "received_at": sample_timestamp(),
        }

    recurring_values = [make_scraped_values() for _ in range(2)]

    def make_listing_update(key: int) -> dict:
        values = choice(
            [{}, make_scraped_values(), make_scraped_values(), *recurring_values]
        )
        return (
            make_update_metadata(key)
            | values
            | {"listing_id": sample_listing_id(), "delisted": not values}
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 6
        return rng.sample(rows, len(rows))

    listings = [make_listing(key) for key in ids]
    listings[0] |= {"space": "Rooms", "property_type": "Hotel", "price": "$55.00"}
    available_nights = [
        {
            "listing_id": key,
            "stay_date": date(2024, 4, day),
            "available": "t",
            "price": price,
        }
        for key in ids[30:54]
        for day in range(1, 20)
        for price in [choice([*_PRICES[:4] * 6, None])]
        if rng.random() < 0.96
    ]
    null_date_rows = [{"listing_id": ids[58]}, {}]
    return {
        "listings": add_duplicates(listings),
        "calendar": add_duplicates(
            [make_calendar_row() for _ in range(1200)]
            + available_nights
            + null_date_rows
        ),
        "reviews": add_duplicates([make_review(key) for key in range(500)]),
        "listing_updates": add_duplicates(
            [make_listing_update(key) for key in range(120)]
        ),
        "calendar_updates": add_duplicates(
            [make_update_metadata(key) | make_calendar_row() for key in range(400)]
        ),
        "review_labels": [
            {
                "review_id": key,
                "sentiment": choice(["positive", "neutral", "negative", "Mixed"]),
            }
            for key in range(0, 560, 2)
        ],
        "lexicon": lexicon_rows(),
        "topic_terms": [
            {"term": term, "topic": topic} for term, topic in TOPIC_TERMS.items()
        ],
    }
