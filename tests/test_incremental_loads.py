"""Test upserts and the review archive with out-of-order, replayed and interrupted batches."""

from collections import Counter
from datetime import date, datetime

from staylens.jobs.archive import ReviewArchive
from staylens.jobs.upserts import CalendarTable, ListingsTable
from staylens.operators.cleaning import clean_calendar
from staylens.plans.changes_sql import UPDATED_LISTINGS
from staylens.sources.schemas import get_schema_ddl
from tests.support import by_hand
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.session import get_physical_plan
from tests.support.tables import (
    create_df,
    generate_edge_case_rows,
    write_table,
    write_tables,
)

ROWS = generate_edge_case_rows(seed=4)


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def merge_out_of_order(spark, table, source_name):
    batches = [
        create_df(spark, get_schema_ddl(source_name), ROWS[source_name][i::3])
        for i in range(3)
    ]
    for i in (2, 0, 2, 1, 0):
        table.merge(batches[i])


def test_listings_merge_is_order_independent(spark, as_if_large, tmp_path):
    table = ListingsTable(spark, f"{tmp_path}/table", buckets=3)
    table.fill(create_df(spark, get_schema_ddl("listings"), ROWS["listings"]))
    merge_out_of_order(spark, table, "listing_updates")
    assert_matches_sql(
        table.read(), write_tables(tmp_path / "in", **ROWS), UPDATED_LISTINGS
    )


def test_calendar_merge_is_order_independent(spark, as_if_large, tmp_path):
    table = CalendarTable(spark, str(tmp_path))
    calendar_df = clean_calendar(
        create_df(spark, get_schema_ddl("calendar"), ROWS["calendar"])
    )
    assert table.read().count() == 0
    table.fill(calendar_df)
    merge_out_of_order(spark, table, "calendar_updates")
    table.fill(calendar_df.limit(1))
    expected = by_hand.get_latest_nights(ROWS["calendar"], ROWS["calendar_updates"])
    assert_same_rows(table.read(), expected)


def test_count_nights_scans_stored_rows_once(spark, as_if_large, tmp_path):
    table = CalendarTable(spark, str(tmp_path), buckets=2)
    table.fill(
        clean_calendar(create_df(spark, get_schema_ddl("calendar"), ROWS["calendar"]))
    )
    merge_out_of_order(spark, table, "calendar_updates")
    nights = list(by_hand.get_latest_nights(ROWS["calendar"], ROWS["calendar_updates"]))
    totals = Counter(night[0] for night in nights)
    booked = Counter(night[0] for night in nights if not night[2])
    assert_same_rows(
        table.count_nights(), [(key, totals[key], booked[key]) for key in totals]
    )
    assert get_physical_plan(table.count_nights()).count("FileScan") == 2


def test_only_newer_scrape_restores_delisted_listing(spark, tmp_path):
    table = ListingsTable(spark, str(tmp_path))

    def merge_update(day, delisted):
        row = {"update_id": day, "listing_id": 1, "scraped_at": datetime(2024, 1, day)}
        table.merge(
            create_df(
                spark, get_schema_ddl("listing_updates"), [row | {"delisted": delisted}]
            )
        )

    table.fill(create_df(spark, get_schema_ddl("listings"), [{"id": 1}]))
    merge_update(5, delisted=True)
    mtimes_before = get_parquet_mtimes(tmp_path)
    merge_update(3, delisted=False)
    merge_update(5, delisted=True)
    assert table.read().count() == 0 and get_parquet_mtimes(tmp_path) == mtimes_before
    merge_update(7, delisted=False)
    table.fill(create_df(spark, get_schema_ddl("listings"), [{"id": 1}, {"id": 2}]))
    assert_same_rows(table.read().select("id", "update_id"), [(1, 7), (2, None)])


def test_archive_deduplicates_and_partitions_by_review_month(
    spark, as_if_large, tmp_path
):
    archive = ReviewArchive(spark, f"{tmp_path}/archive")
    reviews = ROWS["reviews"]
    for batch in ([], reviews[:200], reviews[200:250], reviews[200:400], reviews[400:]):
        archive.add(create_df(spark, get_schema_ddl("reviews"), batch))
    expected = [
        (*row.values(), row["review_date"] and row["review_date"].replace(day=1))
        for row in by_hand.distinct(reviews)
    ]
    assert_same_rows(archive.read(), expected)


def test_late_review_is_append_only_and_interrupted_load_adds_no_duplicates(
    spark, tmp_path
):
    def make_review(review_id, review_date, received_at):
        return {
            "id": review_id,
            "listing_id": 1,
            "review_date": review_date,
            "received_at": received_at,
        }

    end_of_january = datetime(2024, 1, 31, 23, 59)
    april = datetime(2024, 4, 1)
    initial_batch = [
        make_review(1, date(2024, 1, 9), end_of_january),
        make_review(2, None, end_of_january),
    ]
    late_batch = [make_review(3, date(2024, 1, 31), april)]
    archive = ReviewArchive(spark, str(tmp_path))
    archive.add(create_df(spark, get_schema_ddl("reviews"), initial_batch))
    uncommitted_path = (
        "_temporary/0/task_1_m_0/review_month=2024-01-01/load=stopped/part-0.parquet"
    )
    write_table(tmp_path / uncommitted_path, "reviews", late_batch)
    mtimes_before = get_parquet_mtimes(tmp_path)
    archive.add(create_df(spark, get_schema_ddl("reviews"), late_batch + initial_batch))
    mtimes_after = get_parquet_mtimes(tmp_path)
    (new_file,) = mtimes_after.keys() - mtimes_before.keys()
    assert (
        "review_month=2024-01-01" in new_file.parts
        and mtimes_before.items() <= mtimes_after.items()
    )
    assert_same_rows(
        archive.monthly_summary(),
        [(date(2024, 1, 1), 2, 0, 1, 1, april), (None, 1, 0, 1, 0, end_of_january)],
    )
