"""Tests that streaming results are independent of batching, arrival order and job failures."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from staylens.functions.hosts import RESPONSE_GRADES
from staylens.operators.sentiment import Lexicon
from staylens.plans import rankings_sql, signals_sql
from staylens.plans.tables import Tables
from staylens.sources.schemas import get_schema_ddl
from staylens.streaming.bookings import BookedDaysStream, TurnoverStream
from staylens.streaming.exports import ExportMergeStream
from staylens.streaming.hosts import ResponseScoresStream
from staylens.streaming.job import read_input_stream
from staylens.streaming.reviews import (
    ComplaintBurstsStream,
    ReviewRatesStream,
    StreetLeadersStream,
    WeeklySentimentStream,
)
from tests.support import by_hand
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.session import with_read_counter, get_physical_plan, session_settings
from tests.support.tables import (
    create_df,
    lexicon_rows,
    generate_edge_case_rows,
    write_table,
    write_tables,
)

ROWS = generate_edge_case_rows(seed=5)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Tables(spark, write_tables(tmp_path_factory.mktemp("static"), **ROWS))


def run_stream_batches(job, input_dir, *batches):
    for rows in batches:
        write_table(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", job.source, rows
        )
    job.run(
        read_input_stream(job.spark, job.source, str(input_dir), maxFilesPerTrigger=1)
    )


@pytest.fixture
def interrupted(spark, tmp_path, as_if_large):
    """Run a job on out-of-order rows, fail it after it writes its second batch, then restart it."""

    def run_with_restart(job_class, **static_inputs):
        make_job = partial(
            job_class, spark, f"{tmp_path}/job", buckets=2, **static_inputs
        )
        job, rows = make_job(), ROWS[job_class.source]
        original_apply = job.apply

        def apply_and_fail(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            if batch_id == 1:
                raise ConnectionError("stopped before the batch was acknowledged")

        job.apply = apply_and_fail
        with pytest.raises(StreamingQueryException, match="acknowledged"):
            run_stream_batches(job, tmp_path / "inbox", rows[0::3], rows[1::3])
        resumed_job = make_job()
        run_stream_batches(resumed_job, tmp_path / "inbox", [], rows[2::3])
        return resumed_job

    return run_with_restart


def test_booked_days(spark, tables, interrupted):
    job = interrupted(BookedDaysStream)
    assert_matches_sql(
        job.current().drop("row_count"), tables.folder, signals_sql.BOOKING_SCORES
    )
    row_counts = Counter(row.get("listing_id") for row in ROWS["calendar"])
    del row_counts[None]
    assert_same_rows(
        job.current().select("listing_id", "row_count"), row_counts.items()
    )
    assert_same_rows(spark.read.parquet(job.cleaned_folder), tables.calendar.collect())


@pytest.mark.parametrize("max_inline_words", [100, 2])
def test_review_rates(tables, interrupted, max_inline_words):
    job = interrupted(
        ReviewRatesStream, lexicon=Lexicon(tables.raw("lexicon"), max_inline_words)
    )
    assert_matches_sql(
        job.current(),
        tables.folder,
        signals_sql.build_review_rates_query("unique_reviews"),
    )


def test_batch_that_fails_before_write_is_reprocessed_on_restart(
    spark, tables, tmp_path
):
    def read_and_fail(batch_df, batch_id):
        batch_df.collect()
        raise ConnectionError("stopped before the batch was stored")

    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    job, resumed_job = (
        ReviewRatesStream(spark, f"{tmp_path}/job", tables.lexicon) for _ in range(2)
    )
    job.apply = read_and_fail
    with session_settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": provider}
    ):
        with pytest.raises(StreamingQueryException, match="stored"):
            run_stream_batches(job, tmp_path / "inbox", ROWS["reviews"][:400])
        run_stream_batches(resumed_job, tmp_path / "inbox", ROWS["reviews"][300:])
    expected_sql = signals_sql.build_review_rates_query("unique_reviews")
    assert_matches_sql(resumed_job.current(), tables.folder, expected_sql)


def test_weekly_sentiment(tables, interrupted):
    static_inputs = {"raw_listings": tables.raw_listings, "lexicon": tables.lexicon}
    job = interrupted(WeeklySentimentStream, **static_inputs)
    cities = {row["id"]: row["city"] for row in ROWS["listings"]}
    weekly_signs = defaultdict(list)
    for row in ROWS["reviews"]:
        if (day := row["review_date"]) and row["listing_id"] in cities:
            score = by_hand.score(row["comments"])
            sign = None if row["comments"] is None else (score > 0) - (score < 0)
            weekly_signs[
                cities[row["listing_id"]], day - timedelta(day.weekday())
            ].append(sign)
    expected = [
        (*key, len(signs), *map(signs.count, (1, 0, -1)))
        for key, signs in weekly_signs.items()
    ]
    assert_same_rows(job.current(), expected)


def test_response_scores(interrupted):
    def compute_score(row):
        rate_text = (row.get("host_response_rate") or "").replace("%", "").strip(" ")
        grade = RESPONSE_GRADES.get(
            (row.get("host_response_time") or "").replace(",", ""), 0
        )
        rate = (
            int(float(rate_text))
            if re.fullmatch(r"[+-]?\d+(\.\d*)?", rate_text)
            else 2**31
        )
        return rate * grade if max(rate, rate * grade) < 2**31 else None

    updates_by_listing = defaultdict(list)
    expected = []
    for row in by_hand.sort_by_scrape_order(ROWS["listing_updates"]):
        updates_by_listing[row["listing_id"]].append(row)
    for listing_id, (*earlier, latest) in updates_by_listing.items():
        scores = [
            s for s in map(compute_score, [*earlier, latest]) if s is not None
        ] or [None]
        if listing_id is not None and not latest["delisted"]:
            latest_values = (
                latest["update_id"],
                latest["scraped_at"],
                compute_score(latest),
            )
            expected.append((listing_id, *latest_values, min(scores), max(scores)))
    assert_same_rows(interrupted(ResponseScoresStream).current(), expected)


def test_turnover(tables, interrupted):
    job = interrupted(
        TurnoverStream, listings=tables.listings, calendar=tables.calendar
    )
    nights = by_hand.get_latest_nights(ROWS["calendar"], ROWS["calendar_updates"])
    total = Counter(key for key, *_ in nights)
    booked = Counter(key for key, _, is_available, *_ in nights if not is_available)
    prices = {
        row["id"]: by_hand.price(row["price"])
        for row in ROWS["listings"]
        if None not in (row["space"], row["property_type"]) and row["id"] in total
    }
    expected = [
        (key, total[key], booked[key], p and p * booked[key])
        for key, p in prices.items()
    ]
    assert_same_rows(job.current(), expected)


def test_top_listings_per_street(tables, interrupted):
    inputs = {
        "listings": tables.listings,
        "calendar": tables.calendar,
        "lexicon": tables.lexicon,
    }
    ranking_sql = rankings_sql.build_combined_ranking_query(
        "positive_rates", "(SELECT DISTINCT * FROM listings)"
    )
    expected_sql = f"""SELECT audience, street, position, id, Overal_score
                  FROM ({ranking_sql}) WHERE position <= 3"""
    assert_matches_sql(
        interrupted(StreetLeadersStream, **inputs).current(),
        tables.folder,
        expected_sql,
    )


def test_listing_without_new_reviews_is_promoted_when_top_score_drops(spark, tmp_path):
    base_listing = {
        "street": "Elm",
        "space": "x",
        "property_type": "Flat",
        "price": "$50.00",
    }
    static_dir = write_tables(
        tmp_path / "static",
        listings=[base_listing | {"id": key} for key in range(4)],
        calendar=[{"listing_id": key} for key in range(4)],
        lexicon=lexicon_rows(),
    )
    inputs = Tables(spark, static_dir)
    job = StreetLeadersStream(
        spark, f"{tmp_path}/job", inputs.listings, inputs.calendar, inputs.lexicon
    )
    positive_reviews = [{"listing_id": key, "comments": "good"} for key in range(4)]
    run_stream_batches(
        job,
        tmp_path / "inbox",
        positive_reviews,
        [{"listing_id": 0, "comments": "bad"}],
    )
    top_listings_df = (
        job.current().filter("audience = 'budget'").select("position", "id")
    )
    assert_same_rows(top_listings_df, [(1, 1), (2, 2), (3, 3)])


def test_complaint_bursts(tables, interrupted):
    complaints = sorted(
        (row["listing_id"], row["review_date"], score)
        for row in by_hand.distinct(ROWS["reviews"])
        if (score := by_hand.score(row["comments"])) < 0
        and None not in (row["listing_id"], row["review_date"])
    )
    sessions = []
    for listing_id, day, score in complaints:
        if (
            sessions
            and sessions[-1][0] == listing_id
            and (day - sessions[-1][2]).days <= 14
        ):
            _, start_date, _, count, min_score = sessions.pop()
            sessions.append(
                (listing_id, start_date, day, count + 1, min(min_score, score))
            )
        else:
            sessions.append((listing_id, day, day, 1, score))
    bursts = [session for session in sessions if session[3] >= 3]
    assert bursts
    assert_same_rows(
        interrupted(ComplaintBurstsStream, lexicon=tables.lexicon).current(), bursts
    )


def test_late_complaint_merges_two_session_windows(spark, tables, tmp_path):
    def make_complaints(*days):
        return [
            {
                "id": day,
                "listing_id": 1,
                "review_date": date(2024, 1, day),
                "comments": "bad",
            }
            for day in days
        ]

    job = ComplaintBurstsStream(spark, f"{tmp_path}/job", tables.lexicon)
    run_stream_batches(job, tmp_path / "inbox", make_complaints(1, 29, 30, 31))
    assert_same_rows(job.current(), [(1, date(2024, 1, 29), date(2024, 1, 31), 3, -60)])
    run_stream_batches(job, tmp_path / "inbox", make_complaints(15, 30))
    assert_same_rows(job.current(), [(1, date(2024, 1, 1), date(2024, 1, 31), 5, -60)])


@pytest.mark.parametrize(
    "job_class, expected",
    [
        (ReviewRatesStream, (1, 3, 3, 0, 1.0, 0.0)),
        (ComplaintBurstsStream, (1, date(2024, 1, 1), date(2024, 1, 3), 3, -60)),
    ],
)
def test_review_streams_resume_with_larger_lexicon(
    spark, tables, tmp_path, job_class, expected
):
    rows = [
        {
            "id": day,
            "listing_id": 1,
            "review_date": date(2024, 1, day),
            "comments": "bad",
        }
        for day in (1, 2, 3)
    ]
    padding_df = spark.range(25_000).selectExpr("'unused' || id", "0")
    run_stream_batches(
        job_class(spark, f"{tmp_path}/job", tables.lexicon),
        tmp_path / "inbox",
        rows[:2],
    )
    resumed_job = job_class(
        spark, f"{tmp_path}/job", Lexicon(tables.raw("lexicon").union(padding_df))
    )
    run_stream_batches(resumed_job, tmp_path / "inbox", rows[1:])
    assert_same_rows(resumed_job.current(), [expected])


def test_export_merge_handles_out_of_order_files(
    spark, tmp_path, interrupted, monkeypatch
):
    base_listing = {
        "street": "Elm, A",
        "space": "x",
        "property_type": "Flat",
        "price": "$50.00",
    }
    calendar_row = {"listing_id": 1, "stay_date": date(2024, 1, 1), "available": "f"}
    static_dir = write_tables(
        tmp_path / "static",
        listings=[base_listing | {"id": key} for key in (1, 1, 2, 3)],
        calendar=[calendar_row, calendar_row | {"stay_date": date(2024, 1, 2)}],
        reviews=[
            {"id": 7, "listing_id": 1, "comments": "ok"},
            {"id": 8, "listing_id": 1},
        ]
        * 2,
    )
    listings_header = (
        "id\tspace\tproperty_type\tprice\thost_response_time\thost_response_rate\n"
    )
    calendar_header = "listing_id\tstay_date\tavailable\n"
    exports = [
        (
            9,
            "listings",
            f"{listings_header}2\tx\tFlat\t$1\t\t\n2\tx\tFlat\t$2\twithin a day\t50%\n",
        ),
        (8, "listings", f"{listings_header}3\t\tFlat\t$3\t\t\nx\tx\tFlat\t$4\t\t\n"),
        (
            1,
            "listings",
            f"{listings_header}2\tx\tFlat\t$5\t\t\n3\tx\tFlat\t$6\t\t\n4\tx\tFlat\t\t\t\n",
        ),
        (
            5,
            "calendar",
            f"{calendar_header}1\t2024-01-01\tf\n1\t\tt\n4\t2024-05-05\tT\n",
        ),
        (5, "calendar", f"{calendar_header}1\t2024-01-01\tf\n1\t2024-01-01\tt\n"),
        (5, "reviews", "listing_id\tid\tcomments\n2\t7\t\n2\t9\tfine\n2\t10\n"),
        (5, "other", "id\n1\n"),
    ]
    file_rows = [
        {
            "file_id": n,
            "received_at": datetime(2024, 7, day),
            "feed": feed,
            "file_text": text,
        }
        for n, (day, feed, text) in enumerate(exports)
    ]
    monkeypatch.setitem(ROWS, "export_files", file_rows)
    inputs = Tables(spark, static_dir)
    initial_dfs = {
        name: getattr(inputs, name) for name in ("raw_listings", "calendar", "reviews")
    }
    job = interrupted(ExportMergeStream, **initial_dfs)
    assert_same_rows(
        job.current(),
        [
            (1, "Elm A", 5000, None, None, 2, 1, 1, 0),
            (2, None, 2, 100, 0, 0, 0, 2, 1),
            (4, None, None, None, 2, 1, 1, 0, 0),
        ],
    )
    assert_same_rows(
        job.quarantine.read().select("file_id", "record_number", "reason"),
        [
            (1, 2, "bad_key"),
            (3, 2, "incomplete_key"),
            (5, 3, "wrong_width"),
            (6, 1, "unknown_feed"),
        ],
    )


def test_export_merge_reads_listings_once_and_counts_reviews_without_text(
    spark, tmp_path
):
    # The synthetic files cover duplicate keys, missing keys, missing values and an empty file.
    listing = {"space": "", "property_type": "Flat", "price": "$5"}
    static_dir = write_tables(
        tmp_path / "static",
        listings=[
            listing | {"id": 1},
            listing | {"id": 1},
            listing | {"id": 2},
            {"id": 3, "space": "x"},
        ],
        reviews=[{"id": key, "listing_id": 1, "comments": ""} for key in (7, 7, 8)]
        + [{"id": 9}],
    )
    inputs = Tables(spark, static_dir)
    reviews_header = "id\tlisting_id\tcomments\n"
    listings_df, read_counter = with_read_counter(inputs.raw_listings)
    job = ExportMergeStream(
        spark, f"{tmp_path}/job", listings_df, inputs.calendar, inputs.reviews, 2
    )
    assert read_counter.value == 4
    counts_df = job.current().select("id", "review_count", "commented_count")
    assert_same_rows(counts_df, [(1, 2, 2), (2, 0, 0)])

    calendar_header = "listing_id\tstay_date\tavailable\n"
    exports = [
        (2, "reviews", f"{reviews_header}8\t1\tfine\n8\t1\t\n"),
        (1, "reviews", f"{reviews_header}\t1\tx\n8\t2\tx\n8\t2\tx\n"),
        (1, "calendar", f"{calendar_header}1\t\tt\n1\t2024-01-01\tt\n"),
        (1, "calendar", f"{calendar_header}1\t2024-01-01\t\n"),
        (1, "listings", "id\tspace\tproperty_type\n2\tx\tFlat\n2\tx\t\n"),
        (1, "listings", None),
    ]
    file_rows = [
        {
            "file_id": n,
            "received_at": datetime(2024, 7, day),
            "feed": feed,
            "file_text": text,
        }
        for n, (day, feed, text) in enumerate(exports)
    ]
    job.apply(
        job.prepare(create_df(spark, get_schema_ddl("export_files"), file_rows)), 0
    )
    assert_same_rows(job.current(), [(1, None, 5, None, None, 1, 1, 2, 1)])
    rejected_df = job.quarantine.read().select("file_id", "reason")
    assert_same_rows(rejected_df, [(1, "bad_key"), (2, "incomplete_key")])
    assert re.search(
        r"substring\(comments#\d+, 1, 0\)", get_physical_plan(job.current())
    )
