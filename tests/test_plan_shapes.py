"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from staylens.operators.rows import repeat_rows
from staylens.plans import market, reviews, signals
from staylens.plans.tables import Tables
from staylens.sources.deliveries import split_records
from tests.support.session import get_physical_plan, session_settings


def get_final_plan(df):
    """Execute the query and return its physical plan without the AQE initial plan sections."""
    df.collect()
    plan_lines, initial_plan_depth = [], None
    for line in get_physical_plan(df).splitlines():
        depth = len(re.match("[ :]*", line)[0])
        if initial_plan_depth is None or depth <= initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


def get_scanned_columns(plan):
    """Return the set of columns read by each Parquet scan in the plan."""
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


@pytest.mark.parametrize(
    "report",
    [
        signals.booking_scores,
        reviews.topic_sentiment,
    ],
)
def test_fact_tables_are_scanned_once_without_python_udfs_or_cross_joins(
    spark, small_dir, report
):
    plan = get_final_plan(report(spark, small_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)
    fact_scans = [
        columns for columns in get_scanned_columns(plan) if "listing_id" in columns
    ]
    num_calendar_scans = sum("available" in columns for columns in fact_scans)
    assert (
        fact_scans
        and num_calendar_scans <= 1
        and len(fact_scans) - num_calendar_scans <= 1
    )


def test_guests_are_counted_in_one_scan_even_with_a_hot_key(
    spark, odd_dir, as_if_large
):
    scans = get_scanned_columns(
        get_final_plan(market.approx_distinct_guests(spark, odd_dir))
    )
    assert sum("reviewer_id" in columns for columns in scans) == 1


def test_repeat_rows_shuffles_only_high_counts_using_configured_partitions(spark):
    def get_shuffle_partition_counts(copies_expr):
        repeated_df = repeat_rows(
            spark.range(9).selectExpr("id", f"{copies_expr} AS copies")
        )
        return re.findall(
            r"Exchange hashpartitioning\(.*?(\d+)\)", get_final_plan(repeated_df)
        )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        assert get_shuffle_partition_counts("id + 1") == []
        assert get_shuffle_partition_counts("if(id = 0, 5000, 1)") == ["50"]


def test_export_files_are_rebalanced_by_size(spark, small_dir):
    plan = get_final_plan(split_records(Tables(spark, small_dir).raw("export_files")))
    assert "REBALANCE" in plan and "REPARTITION_BY_NUM" not in plan
