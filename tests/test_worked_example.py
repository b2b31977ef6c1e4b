"""Tests for the core reports on a synthetic dataset small enough to verify by hand."""

from datetime import date

import pytest
from staylens.plans import corrected, market, quality
from staylens.plans.tables import Tables
from tests.support.compare import assert_same_rows
from tests.support.tables import lexicon_rows, write_tables

COLUMNS = "id name street property_type space host_response_time host_response_rate price".split()
LISTINGS = [
    (
        1,
        "Loft, sunny",
        "Elm St, Aston",
        "Flat",
        "x",
        "within an hour",
        "100%",
        "$100.00",
    ),
    (2, "Suite", "Elm St, Aston", "House", "x", "within a day", "50%", "$1,100.00"),
    (3, "Room", "Oak St", "Flat", "x", "N/A", "N/A", "$350.00"),
    (4, "Twin", "Oak St", "Flat", "x", "within a few hours", "90%", "$350.00"),
    (5, "Palace", "Oak St", "House", "x", "a few days or more", "20%", "$2,100.00"),
    (6, "No space", "Oak St", "House", None, "within a day", "10%", "$9,000.00"),
    (7, "No type", "Oak St", None, "x", "within a day", "10%", "$10.00"),
]
HOSTS = {1: 10, 2: 20, 3: 10, 4: 10, 5: 30}
AVAILABILITY = {1: "fftt", 2: [*"fff", None], 3: "fttt", 4: "fttt", 5: "tttt"}
COMMENTS = [
    (1, "great stay"),
    (1, "dirty room"),
    (2, "great"),
    (2, None),
    (2, "we arrived"),
    (2, "not clean"),
    (3, "clean"),
    (4, "not bad"),
    (99, "great"),
]


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("town"),
        listings=[
            dict(
                zip(COLUMNS, row),
                host_id=HOSTS.get(row[0]),
                city="Aston",
                neighbourhood="Mill",
            )
            for row in LISTINGS
        ],
        calendar=[
            {
                "listing_id": listing_id,
                "stay_date": date(2024, 1, day),
                "available": flag,
            }
            for listing_id, flags in AVAILABILITY.items()
            for day, flag in enumerate(flags, 1)
        ],
        reviews=[
            {"id": review_id, "listing_id": listing_id, "comments": text}
            for review_id, (listing_id, text) in enumerate(COMMENTS)
        ],
        lexicon=lexicon_rows(),
    )


def test_every_unranked_listing_has_exclusion_reason(spark, town):
    assert_same_rows(
        quality.ranking_exclusions(spark, town),
        [
            (5, "no_reviews", 4, 0),
            (6, "no_space", 0, 0),
            (7, "no_property_type", 0, 0),
            (99, "not_listed", 0, 1),
        ],
    )


def test_rollup_counts_distinct_hosts_across_streets(spark, town):
    grand_totals = 5, 3, 35000.0, 8, 530000
    assert_same_rows(
        market.street_market_rollup(spark, town),
        [
            ("all", None, None, None, *grand_totals),
            ("city", "Aston", None, None, *grand_totals),
            ("neighbourhood", "Aston", "Mill", None, *grand_totals),
            ("street", "Aston", "Mill", "Elm St Aston", 2, 2, 60000.0, 6, 460000),
            ("street", "Aston", "Mill", "Oak St", 3, 2, 35000.0, 2, 70000),
        ],
    )


def test_corrected_top_listings_deduplicate_relisted_properties(spark, town):
    tables = Tables(spark, town)
    listings_with_duplicates_df = tables.raw_listings.selectExpr(
        "* EXCEPT (picture_url)", "if(id IN (3, 4), 'twin.jpg', NULL) AS picture_url"
    )
    top_listings_df = corrected.compute_corrected_top_listings(
        listings_with_duplicates_df, tables.calendar, tables.reviews, tables.lexicon
    )
    assert_same_rows(
        top_listings_df.select(
            "audience", "street_key", "position", "id", "Overal_score"
        ),
        [
            ("budget", "elm street aston", 1, 1, 11.0),
            ("budget", "elm street aston", 2, 2, 6.25),
            ("budget", "oak street", 1, 3, 10.0),
            ("luxury", "elm street aston", 1, 2, 1.75),
            ("luxury", "elm street aston", 2, 1, 1.0),
            ("luxury", "oak street", 1, 3, 1.375),
        ],
    )
