"""Tests for ingestion and the scheduled incremental refresh."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest
from staylens.jobs.incremental import IncrementalRefresh, get_listing_metrics
from staylens.jobs.upserts import CalendarTable
from staylens.operators.cleaning import clean_listings
from staylens.plans.tables import Tables
from staylens.sources.schemas import get_schema_ddl
from staylens.sources.stores import ParquetStore
from tests.support.compare import assert_same_rows
from tests.support.session import with_read_counter
from tests.support.tables import create_df, write_tables


def test_clean_listings_all_text_casts_columns_to_strings(spark):
    row = {"id": 7, "space": "a, b", "property_type": "Flat", "price": "$1,250.00"}
    cleaned_df = clean_listings(
        create_df(spark, get_schema_ddl("listings"), [row]), all_text=True
    )
    assert_same_rows(
        cleaned_df.select("id", "space", "host_is_superhost", "price", "host_id"),
        [("7", "a b", "false", "125000", None)],
    )


def test_incremental_batch_updates_all_metrics_and_rescales_scores(spark, tmp_path):
    base_listing = {"street": "Elm", "space": "x", "property_type": "Flat"}
    first_date = date(2024, 1, 1)
    second_date = date(2024, 1, 2)
    scraped_at = datetime(2024, 2, 1)
    initial_dir = write_tables(
        tmp_path / "start",
        listings=[
            base_listing | {"id": key, "price": str(100 * key)}
            for key in (1, 2, 2, 3, 5)
        ],
        calendar=[{"listing_id": key, "stay_date": first_date} for key in (1, 1, 2, 5)],
        reviews=[{"id": key, "listing_id": key, "comments": ""} for key in (1, 2, 5)],
    )
    updates_dir = write_tables(
        tmp_path / "later",
        listing_updates=[
            {
                "update_id": 1,
                "listing_id": 5,
                "delisted": True,
                "scraped_at": scraped_at,
            }
        ],
        calendar_updates=[
            {
                "update_id": 1,
                "listing_id": 1,
                "stay_date": first_date,
                "available": "t",
                "scraped_at": scraped_at,
            },
            {
                "update_id": 2,
                "listing_id": 2,
                "stay_date": second_date,
                "scraped_at": scraped_at,
            },
        ],
        reviews=[{"id": 6, "listing_id": 1}, {"id": 7, "listing_id": 3}] * 2,
    )
    store = ParquetStore(spark, f"{tmp_path}/results")
    tables = Tables(spark, initial_dir)
    job = IncrementalRefresh(spark, f"{tmp_path}/state", store, buckets=2)
    job.start(tables.raw_listings, tables.calendar, tables.reviews)
    luxury_scores_df = get_listing_metrics(store).select("id", "luxury_score")
    assert_same_rows(luxury_scores_df, [(1, 1.5), (2, 1.75), (5, 2.5)])
    for _ in range(2):
        job.apply(
            *map(
                Tables(spark, updates_dir).raw,
                ("listing_updates", "calendar_updates", "reviews"),
            )
        )
        assert_same_rows(
            get_listing_metrics(store),
            [
                (1, None, 0.5, "Elm", 10.5, 1, 0.5, 2, 0),
                (2, None, 1.0, "Elm", 7.0, 2, 2.5, 1, 400),
                (3, None, 0.0, None, None, None, None, None, None),
            ],
        )


def test_nights_are_recounted_after_failure_but_not_on_replay(
    spark, tmp_path, monkeypatch
):
    calendar_row = {"listing_id": 1, "stay_date": date(2024, 1, 1)}
    input_dir = write_tables(
        tmp_path / "in",
        listings=[{"id": 1, "space": "", "property_type": "Flat", "price": "100"}],
        calendar=[calendar_row | {"available": "t"}],
        reviews=[{"id": 1, "listing_id": 1}],
        calendar_updates=[
            calendar_row | {"update_id": 1, "scraped_at": datetime(2024, 2, 1)}
        ],
    )
    store = ParquetStore(spark, f"{tmp_path}/results")
    tables = Tables(spark, input_dir)
    batch_dfs = [
        tables.raw(name) for name in ("listing_updates", "calendar_updates", "reviews")
    ]
    job = IncrementalRefresh(spark, f"{tmp_path}/state", store, buckets=2)
    job.start(tables.raw_listings, tables.calendar, tables.reviews)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CalendarTable, "count_nights", lambda *_: 1 / 0)
        job.apply(*batch_dfs)
    for _ in range(2):
        job.apply(*batch_dfs)
        assert_same_rows(
            get_listing_metrics(store).select("id", "total_turnover"), [(1, 100)]
        )
        monkeypatch.setattr(CalendarTable, "count_nights", lambda *_: 1 / 0)


def test_batch_with_null_keys_duplicates_and_empty_strings_is_read_once(
    spark, tmp_path
):
    listing = {"space": "", "property_type": "Flat", "price": "100", "delisted": False}
    calendar_row = {"listing_id": 1, "stay_date": date(2024, 1, 1)}
    updates = [
        listing
        | calendar_row
        | {"update_id": day, "listing_id": key, "scraped_at": datetime(2024, 2, day)}
        for day, key in ((1, 1), (1, 1), (2, None))
    ]
    feeds = {
        "listing_updates": [update | {"price": "300"} for update in updates],
        "calendar_updates": [
            *updates,
            updates[0] | {"update_id": 3, "stay_date": None},
        ],
        "reviews": [
            {"id": 1, "listing_id": 1, "comments": ""},
            {"id": 2, "listing_id": 1},
        ]
        * 2
        + [{"id": 3, "comments": ""}],
    }
    initial = {
        "listings": [listing | {"id": 1}],
        "calendar": [calendar_row | {"available": "t"}],
    }
    tables = Tables(spark, write_tables(tmp_path / "in", **initial, **feeds))
    store = ParquetStore(spark, f"{tmp_path}/results")
    job = IncrementalRefresh(spark, f"{tmp_path}/state", store, buckets=2)
    job.start(tables.raw_listings, tables.calendar, tables.reviews.filter("id = 1"))
    job.apply(*(tables.raw(name).limit(0) for name in feeds))
    # The third batch also triggers compaction of the reviews table.
    for _ in range(3):
        batch_dfs, counters = zip(
            *(with_read_counter(tables.raw(name)) for name in feeds)
        )
        job.apply(*batch_dfs)
        metrics_df = get_listing_metrics(store).select(
            "id", "Review_rate", "total_turnover"
        )
        assert_same_rows(metrics_df, [(1, 0.5, 300)])
        assert [counter.value for counter in counters] == [
            len(rows) for rows in feeds.values()
        ]
