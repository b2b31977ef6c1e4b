"""Test export file ingestion against a reference parser. The malformed files are synthetic."""

import random
import re
from collections import Counter
from datetime import date, datetime

import pytest

from staylens.jobs import exports, inferred
from staylens.sources.deliveries import split_records
from staylens.sources.stores import ParquetStore
from tests.support.by_hand import read_records
from tests.support.compare import assert_same_rows, fetch_duckdb_rows
from tests.support.tables import create_df, write_tables

_HEADER = "id\tlisting_id\treview_date\treviewer_id\tcomments"
MALFORMED_FILES = [
    ("reviews", None),
    ("reviews", ""),
    ("reviews", "\ufeff\r\n\n"),
    ("reviews", _HEADER),
    (
        "reviews",
        f'\ufeff{_HEADER}\r\n1\t2\t2024-02-29\t3\t"a\t""b""\r\nc\\"\r\n\r\n{_HEADER}\r\n',
    ),
    (
        "reviews",
        f'{_HEADER}\n2\t2\t\t\told\n2\tx\t2023-02-29\t-3\tsay "hi"\n3\t1\t2024-1-1\t1\t""',
    ),
    (
        "reviews",
        f'{_HEADER}\n4\t2\n4\t2\t\t\t\t\n{2**63}\t1\t\t\t\n\t\t\t\t\n5\t5\t\t\t"open\n6\t',
    ),
    ("reviews", "\ncomments\tversion\tid\n moved \t1.5e3\t1\nsecond\t-2\t007\n"),
    ("reviews", f'{_HEADER}\n8\t8\t\t\t"' + 'long ""quote""\n' * 30_000 + '"\n'),
    ("Reviews", f"{_HEADER}\n9\t9\t\t\tanother feed\n"),
    (
        "calendar",
        "stay_date\tlisting_id\tprice\n2024-07-01\t2147483648\t+85\n2024-13-01\t1\t\n",
    ),
    ("listings", "id\tname\n1\tLoft\n 2\tPadded\n"),
]


def as_key(text):
    return (
        int(text) if re.fullmatch("[0-9]+", text or "") and int(text) < 2**63 else None
    )


def as_day(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def verdict(header, record):
    values = dict(zip(header, record))
    if record == header:
        return "repeated_header"
    if len(record) != len(header):
        return "wrong_width"
    if any(
        as_key(values[key]) is None for key in ("id", "listing_id") if key in values
    ):
        return "bad_key"
    if any(
        values.get(col) and not as_day(values[col])
        for col in ("stay_date", "review_date")
    ):
        return "bad_date"
    return "accepted"


def infer_narrowest_type(values):
    def make_int_validator(bits):
        return (
            lambda v: re.fullmatch("[+-]?[0-9]+", v) and -(2**bits) <= int(v) < 2**bits
        )

    is_numeric = re.compile(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?").fullmatch
    validators = {
        "int": make_int_validator(31),
        "bigint": make_int_validator(63),
        "double": is_numeric,
        "date": as_day,
    }
    matching_types = (
        dtype
        for dtype, is_valid in validators.items()
        if values and all(map(is_valid, values))
    )
    return next(matching_types, "string")


@pytest.fixture(params=["damaged", "sample", "none"])
def data_dir(request, tmp_path, medium_dir, empty_dir):
    arrival_times = [datetime(2024, 7, 9)] * 6 + [datetime(2024, 7, 8)] * 6
    rows = [
        {"file_id": n, "feed": feed, "received_at": arrival_times[n], "file_text": text}
        for n, (feed, text) in enumerate(MALFORMED_FILES)
    ]
    malformed_dir = write_tables(tmp_path / "in", export_files=rows)
    return {"damaged": malformed_dir, "sample": medium_dir, "none": empty_dir}[
        request.param
    ]


def iter_delivered_files(data_dir):
    query = "SELECT file_id, feed, file_text FROM export_files ORDER BY received_at, file_id"
    for file_id, feed, text in fetch_duckdb_rows(data_dir, query):
        header, *records = read_records(text) or [[]]
        yield file_id, feed, header, records


def test_split_records_matches_reference_parser_on_random_input(spark):
    rng = random.Random(0)
    tokens = [
        '"',
        '"',
        '""',
        "\t",
        "\t",
        "\n",
        "\r\n",
        "\r",
        "a",
        " ",
        "\\",
        "\ufeff",
        "😊",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(5000)]
    records_df = split_records(
        create_df(spark, "file_id bigint, file_text string", enumerate(texts))
    )
    assert_same_rows(
        records_df.select("file_id", "record_number", "fields"),
        [
            (n, *record)
            for n, text in enumerate(texts)
            for record in enumerate(read_records(text))
        ],
    )


def test_large_file_spans_partitions_and_preserves_record_numbers(spark, as_if_large):
    text = "\n".join(map(str, range(20_000)))
    records_df = split_records(
        create_df(spark, "file_id bigint, file_text string", [(1, text)])
    )
    rows = records_df.selectExpr(
        "record_number", "fields", "spark_partition_id()"
    ).collect()
    assert_same_rows([row[:2] for row in rows], [(n, [str(n)]) for n in range(20_000)])
    assert len({row[2] for row in rows}) > 1


def test_every_record_is_loaded_or_quarantined_once(spark, data_dir, tmp_path):
    store = ParquetStore(spark, f"{tmp_path}/out")
    exports.export_validation(spark, data_dir, store)
    counts_df = exports.export_validation(spark, data_dir, store)
    expected_counts = []
    quarantined = []
    loaded = {feed: [] for feed in exports.FEED_COLUMNS}
    parsers = dict.fromkeys(["id", "listing_id", "reviewer_id"], as_key)
    parsers |= dict.fromkeys(["stay_date", "review_date"], as_day)
    for file_id, feed, header, records in iter_delivered_files(data_dir):
        statuses = [verdict(header, record) for record in records]
        expected_counts.append(
            (
                file_id,
                feed,
                len(records),
                *map(statuses.count, exports.VALIDATION_STATUSES),
            )
        )
        for record_number, (record, status) in enumerate(zip(records, statuses), 1):
            if status == "accepted" and feed in loaded:
                values = {
                    k: parsers[k](v) if k in parsers else v
                    for k, v in zip(header, record)
                }
                loaded[feed].append(
                    (*map(values.get, exports.FEED_COLUMNS[feed]), file_id)
                )
            else:
                quarantined.append(
                    (file_id, record_number, status.replace("accepted", "unknown_feed"))
                )
    assert_same_rows(counts_df, expected_counts)
    quarantine_df = store.read("quarantine").select(
        "file_id", "record_number", "reason"
    )
    assert_same_rows(quarantine_df, quarantined)
    for feed, rows in loaded.items():
        assert_same_rows(store.read(f"delivered_{feed}"), rows)


def test_reviews_load_keeps_last_record_from_latest_file(spark, data_dir):
    latest_by_id = {}
    for file_id, feed, header, records in iter_delivered_files(data_dir):
        for record in records:
            get_field = dict(zip(header, record)).get
            if (
                feed == "reviews"
                and len(record) == len(header)
                and as_key(get_field("id")) is not None
            ):
                latest_by_id[as_key(get_field("id"))] = (
                    as_key(get_field("listing_id")),
                    as_day(get_field("review_date")),
                    as_key(get_field("reviewer_id")),
                    get_field("comments"),
                    file_id,
                )
    loaded_df = exports.export_reviews_load(spark, data_dir)
    assert_same_rows(
        loaded_df, [(key, *values) for key, values in latest_by_id.items()]
    )


def test_types_are_inferred_per_file(spark, data_dir):
    file_counts, value_counts = Counter(), Counter()
    for _, feed, header, records in iter_delivered_files(data_dir):
        well_formed = [
            record
            for record in records
            if record != header and len(record) == len(header)
        ]
        for index, name in enumerate(header):
            values = [
                record[index] for record in well_formed if record[index] is not None
            ]
            column = (feed, name, infer_narrowest_type(values))
            file_counts[column] += 1
            value_counts[column] += len(values)
    assert_same_rows(
        exports.export_schema_inference(spark, data_dir),
        [
            (*column, count, value_counts[column])
            for column, count in file_counts.items()
        ],
    )


def test_type_inference_does_not_corrupt_keys_dates_or_prices(spark, tmp_path):
    header = "listing_id\tstay_date\tavailable\tprice"
    texts = [
        (
            "calendar",
            f"{header}\n17.5\t1970-01-03\tt\t85.00\n{2**53 + 1}\tsoon\tf\t1250.00\textra\n",
        ),
        (
            "calendar",
            "PRICE\tlisting_id\tfloor\n0.5\t1.0E10\t-2\nPRICE\tlisting_id\tfloor\n7\n",
        ),
        (
            "listings",
            "id\tspace\tproperty_type\tsummary\tnote\n1\ta, b\tFlat\tx\n2\t\tFlat\n",
        ),
        ("Reviews", "id\n1\n"),
    ]
    files = [
        {"file_id": n, "feed": feed, "file_text": text}
        for n, (feed, text) in enumerate(texts)
    ]
    input_dir = write_tables(tmp_path / "in", export_files=files)
    for _ in range(2):
        profile_df = inferred.ingest_inferred_types(
            spark, input_dir, ParquetStore(spark, str(tmp_path))
        )
    assert_same_rows(
        profile_df.withColumn("total", profile_df.total.cast("bigint")),
        [
            ("calendar", "listing_id", "double", "bigint", 4, 1, 2**53 + 1),
            ("calendar", "stay_date", "string", "date", 4, 1, 2),
            ("calendar", "available", "string", "boolean", 4, 4, 1),
            ("calendar", "price", "double", "int", 4, 2, 133_500),
            ("calendar", "PRICE", "double", "double", 4, 2, None),
            ("calendar", "floor", "int", "int", 4, 1, -2),
            ("listings", "id", "int", "bigint", 1, 1, 1),
            ("listings", "space", "string", "string", 1, 1, 3),
            ("listings", "property_type", "string", "string", 1, 1, 4),
            ("listings", "note", "string", "string", 1, 0, 0),
        ],
    )


def test_empty_input_infers_no_columns(spark, empty_dir):
    assert inferred.ingest_inferred_types(spark, empty_dir).collect() == []
