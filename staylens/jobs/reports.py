"""Summary reports built solely from the result tables written by a refresh."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from staylens.jobs.results import (
    BUDGET_TABLE,
    LUXURY_TABLE,
    RESPONSE_TABLE,
    TURNOVER_TABLE,
    MetricTables,
)
from staylens.operators.rows import create_empty_df
from staylens.operators.statistics import equal_width_bins, weighted_pearson
from staylens.plans.responsiveness import GRID_BINS, correlate_response
from staylens.plans.turnover import top_turnover
from staylens.sources.stores import TableStore

_REPORT_SCHEMA = (
    "review_metric string, report string, street string, position int, x_bin int, y_bin int, "
    "id bigint, Overal_score double, total_turnover bigint, response_score int, "
    "point_count bigint, pair_count bigint, correlation double"
)


def build_summary_reports(tables: TableStore) -> dict[str, DataFrame]:
    """Return the correlation, histogram, top turnover and best-per-street reports by name."""
    response, turnover = (
        tables.read(name, "id").selectExpr("*", "1L AS copies")
        for name in (RESPONSE_TABLE, TURNOVER_TABLE)
    )
    ranking_columns = "street", "position", "id", "Overal_score"
    budget_best, luxury_best = (
        tables.read(name, "id").filter("position = 1").select(*ranking_columns)
        for name in (BUDGET_TABLE, LUXURY_TABLE)
    )
    turnover_axes = "total_turnover", "response_score"
    return {
        "response_review_corr": correlate_response(response),
        "turnover_response_corr": weighted_pearson(turnover, *turnover_axes, "copies"),
        "response_review_density": _build_2d_histogram(
            response, "response_score", "Review_rate"
        ),
        "turnover_response_density": _build_2d_histogram(turnover, *turnover_axes),
        "top_turnover_listings": top_turnover(turnover),
        "budget_best": budget_best,
        "luxury_best": luxury_best,
    }


def build_report_table(results: TableStore, review_metrics: Sequence[str]) -> DataFrame:
    """Union the :func:`build_summary_reports` output for each metric; missing columns are null."""
    report_dfs = [
        report.withColumns({"review_metric": lit(metric), "report": lit(name)})
        for metric in review_metrics
        for name, report in build_summary_reports(MetricTables(results, metric)).items()
    ]
    empty_df = create_empty_df(report_dfs[0].sparkSession, _REPORT_SCHEMA)
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs, empty_df
    )


def _build_2d_histogram(df: DataFrame, x: str, y: str) -> DataFrame:
    # Use the same points as the correlation so that Spark computes the correlation's means and
    # the histogram's bounds in a single scan.
    points = df.selectExpr(f"double({x}) AS x", f"double({y}) AS y", "copies").dropna()
    binned = equal_width_bins(points, GRID_BINS, x_bin="x", y_bin="y")
    return binned.groupBy("x_bin", "y_bin").agg(expr("count(*) AS point_count"))
