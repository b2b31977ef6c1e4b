"""Skew-tolerant window functions, sorting and ranking.

A standard window processes each group in a single task, and one street or listing may account for
a third of a table. :func:`apply_window_scans` instead splits the table into equal-sized range
partitions (slices), evaluates the window within each slice, and uses per-slice aggregates to
correct the few groups that span a partition boundary.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from staylens.operators.joins import HotKeys
from staylens.workspace import checkpoint_with_metrics

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be evaluated per slice and then merged. All fields are SQL.

    ``window`` is evaluated twice: over the rows of a slice to produce ``inside``, and over a
    group's per-slice ``summary`` values to produce ``across``. ``merge`` combines the two.
    """

    value: str
    window: str
    summary: str
    merge: str


def sum_preceding(value: str) -> WindowScan:
    """Sum a group's preceding rows, or 0 for its first row. ``sum_preceding("1")`` numbers rows."""
    window = f"sum({{value}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME})"
    return WindowScan(
        value, window, "sum({value})", "coalesce({inside}, 0) + coalesce({across}, 0)"
    )


def sum_over_group(value: str) -> WindowScan:
    """Sum ``value`` over the whole group."""
    window = f"sum({{value}}) OVER ({{window}} {_FULL_PARTITION_FRAME})"
    return WindowScan(value, window, "sum({value})", "coalesce({across}, {inside})")


def max_preceding(value: str) -> WindowScan:
    """Get the maximum non-null value from the group's preceding rows."""
    window = f"max({{value}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME})"
    return WindowScan(value, window, "max({value})", "greatest({inside}, {across})")


def lag_value(value: str) -> WindowScan:
    """Get the value from the previous row, or null for the group's first row."""
    return _build_offset_scan(value, "lag", "max_by")


def lead_value(value: str) -> WindowScan:
    """Get the value from the next row, or null for the group's last row."""
    return _build_offset_scan(value, "lead", "min_by")


def _build_offset_scan(
    value: str, offset_function: str, boundary_function: str
) -> WindowScan:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in this slice.
    return WindowScan(
        value,
        f"{offset_function}(struct({{value}} AS value)) OVER ({{window}})",
        f"{boundary_function}({{value}}, struct({{order}}))",
        "coalesce({inside}, {across}).value",
    )


def apply_window_scans(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    **scans: WindowScan,
) -> DataFrame:
    """Add one column per named scan, evaluated per group by ascending ``order_by``, nulls first.

    ``order_by`` must be unique within each group. Empty ``group_cols`` scans the whole table. The
    input is evaluated eagerly: range boundaries are sampled, so a checkpoint keeps them stable.
    """
    partitioned_df, metrics = checkpoint_with_metrics(
        df.repartitionByRange(*group_cols, *order_by).selectExpr(
            "*", "spark_partition_id() AS _slice"
        ),
        slices="coalesce(max(_slice), 0) + 1",
    )
    slice_window = f"PARTITION BY {', '.join(['_slice', *group_cols])} ORDER BY {', '.join(order_by)}"
    has_multiple_slices = metrics["slices"] > 1
    result_df = (
        partitioned_df.repartitionById(metrics["slices"], "_slice")
        if has_multiple_slices
        else partitioned_df
    )
    result_df = result_df.selectExpr(
        "*",
        f"{_group_struct(group_cols)} AS _group",
        *(
            f"{scan.window.format(value=scan.value, window=slice_window)} AS _inside_{name}"
            for name, scan in scans.items()
        ),
    )
    carryover_exprs = dict.fromkeys(scans, "NULL")
    if has_multiple_slices:
        carryover_df = broadcast(
            _compute_slice_carryover(partitioned_df, group_cols, order_by, scans)
        )
        result_df = result_df.join(carryover_df, ["_slice", "_group"], "left")
        carryover_exprs = {name: f"_across_{name}" for name in scans}
    return result_df.selectExpr(
        *df.columns,
        *(
            f"{scan.merge.format(inside=f'_inside_{name}', across=carryover_exprs[name])} AS {name}"
            for name, scan in scans.items()
        ),
    )


def _compute_slice_carryover(
    partitioned_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    scans: dict[str, WindowScan],
) -> DataFrame:
    """Compute the carryover for each slice's first and last group (at most two rows per slice)."""
    keyed_df = partitioned_df.selectExpr("*", f"{_group_struct(group_cols)} AS _group")
    boundary_groups = (
        keyed_df.groupBy("_slice")
        .agg(expr("array(min(_group), max(_group)) AS _ends"))
        .selectExpr("_slice", "explode(_ends) AS _group")
    )
    summary_exprs = [
        expr(
            f"{scan.summary.format(value=scan.value, order=', '.join(order_by))} AS {name}"
        )
        for name, scan in scans.items()
    ]
    group_window = "PARTITION BY _group ORDER BY _slice"
    carryover_exprs = [
        f"{scan.window.format(value=name, window=group_window)} AS _across_{name}"
        for name, scan in scans.items()
    ]
    return (
        keyed_df.join(broadcast(boundary_groups), ["_slice", "_group"], "left_semi")
        .groupBy("_slice", "_group")
        .agg(*summary_exprs)
        .selectExpr("_slice", "_group", *carryover_exprs)
    )


def _group_struct(group_cols: Sequence[str]) -> str:
    # Structs compare null fields as equal, so groups with null keys still join.
    return f"struct({', '.join(group_cols) or '_slice IS NULL AS whole'})"


def sort_with_salting(stored_df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort a stored table, salting by partition ID to spread duplicate rows across tasks."""
    salted_df = stored_df.withColumn("_split", spark_partition_id())
    return salted_df.orderBy(*order_by, "_split").drop("_split")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    For ``k`` below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the
    limit in every task before the shuffle, so large groups do not cause skew.
    """
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order_by)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS position").filter(
        f"position <= {k}"
    )


def compute_cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], column: str, weight: str = "1"
) -> DataFrame:
    """Return each distinct value's ``count``, the count ``below`` it and the ``total`` per group."""
    counts = df.groupBy(*group_cols, column).agg(expr(f"sum({weight}) AS count"))
    return apply_window_scans(
        counts,
        group_cols,
        [column],
        below=sum_preceding("count"),
        total=sum_over_group("count"),
    )


def with_rank_counts(
    df: DataFrame, column: str, prefix: str, rows: int | None = None
) -> DataFrame:
    """Add table-wide counts of the rows with a smaller, equal and greater value of ``column``.

    The new columns are ``<prefix>_below``, ``<prefix>_level`` (ties, including the row itself) and
    ``<prefix>_above``, from which any rank can be derived. ``df`` is read several times.
    """
    rank_counts = compute_cumulative_counts(df, [], column).selectExpr(
        column,
        f"below AS {prefix}_below",
        f"count AS {prefix}_level",
        f"total - below - count AS {prefix}_above",
    )
    return HotKeys.find(df, [column], rows).join(df, rank_counts)
