"""End-to-end tests for each CLI command."""

import pytest

from staylens.cli import main
from staylens.jobs.archive import ReviewArchive
from staylens.jobs.upserts import ListingsTable
from staylens.plans import rankings_sql, responsiveness_sql, turnover_sql
from staylens.plans.changes_sql import UPDATED_LISTINGS
from tests.support.compare import assert_matches_sql
from tests.support.tables import (
    generate_edge_case_rows,
    write_raw_files,
    write_table,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_refresh_builds_results_and_reports_from_raw_files_without_database(
    spark, tmp_path, capsys
):
    rows = generate_edge_case_rows(seed=6)
    output_dir = f"{tmp_path}/out"
    normalized_rows = {
        table: [
            {name: value for name, value in row.items() if value != ""}
            for row in rows[table]
        ]
        for table in rows
    }
    data_dir = write_tables(tmp_path / "tables", **normalized_rows)
    metric_args = [
        "--review-metric",
        "positive",
    ]
    options = [
        "--max-files",
        "0",
        "--infer-types",
        "--lexicon",
        f"{data_dir}/lexicon.parquet",
    ]
    main(
        [
            "refresh",
            write_raw_files(tmp_path / "raw", rows),
            output_dir,
            *options,
            *metric_args,
        ]
    )
    assert "vis_rr_turnover_positive" in capsys.readouterr().out
    main(["summarise", output_dir, *metric_args])
    density_sql = responsiveness_sql.build_response_density_query("positive")
    for name, sql in {
        "results/luxury_results": rankings_sql.LUXURY_RANKING_POSITIVE,
        "reports/response_review_corr": responsiveness_sql.RESPONSE_REVIEW_CORR_POSITIVE,
        "reports/response_review_density": f"SELECT * EXCLUDE review_metric FROM ({density_sql})",
        "reports/turnover_response_corr": turnover_sql.TURNOVER_RESPONSE_CORR,
        "reports/turnover_response_density": turnover_sql.TURNOVER_RESPONSE_DENSITY,
        "reports/top_turnover_listings": turnover_sql.TOP_TURNOVER_LISTINGS,
    }.items():
        assert_matches_sql(
            spark.read.parquet(f"{output_dir}/{name}_positive"), data_dir, sql
        )


def test_update_initializes_from_full_tables_and_applies_single_feed_batch(
    spark, tmp_path
):
    listing = {"id": 1, "space": "x", "property_type": "Flat"}
    main(
        [
            "update",
            write_tables(tmp_path / "start", listings=[listing]),
            f"{tmp_path}/out",
            "--start",
        ]
    )
    write_table(
        tmp_path / "later" / "reviews.parquet", "reviews", [{"id": 1, "listing_id": 1}]
    )
    main(["update", f"{tmp_path}/later", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out/results/response_review").collect() == [
        (1, None, 0)
    ]


def test_merge_is_idempotent(spark, odd_dir, tmp_path):
    updates_path = f"{odd_dir}/listing_updates.parquet"
    for _ in range(2):
        main(["merge", "listings", str(tmp_path), updates_path, "--data", odd_dir])
    assert_matches_sql(
        ListingsTable(spark, str(tmp_path)).read(), odd_dir, UPDATED_LISTINGS
    )


def test_archive_ingests_review_batch(spark, odd_dir, tmp_path):
    main(["archive", str(tmp_path), f"{odd_dir}/reviews.parquet"])
    assert ReviewArchive(spark, str(tmp_path)).read().count() == 500


def test_stream_processes_backlog_and_prints_result(odd_dir, tmp_path, capsys):
    write_table(
        tmp_path / "inbox" / "first.parquet",
        "reviews",
        generate_edge_case_rows(seed=1)["reviews"],
    )
    command = ["stream", "weekly_sentiment", f"{tmp_path}/inbox", f"{tmp_path}/job"]
    with pytest.raises(SystemExit, match="needs --data"):
        main(command)
    main([*command, "--data", odd_dir])
    assert "Aston" in capsys.readouterr().out
