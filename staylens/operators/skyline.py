"""Per-group skyline (Pareto frontier) over three criteria."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staylens.operators.joins import HotKeys
from staylens.operators.ordering import max_preceding, apply_window_scans
from staylens.workspace import checkpoint_with_metrics


def compute_skyline(
    df: DataFrame,
    group_cols: Sequence[str],
    cost_col: str,
    score_col: str,
    count_col: str,
) -> DataFrame:
    """Return the rows that are not dominated by any other row in their group.

    A row dominates another if it is at least as good on all three criteria and better on one.
    Lower is better for ``cost_col``; higher is better for ``score_col`` and ``count_col``. All
    three must be non-null, and ``count_col`` must be a non-negative integer.

    The algorithm avoids pairwise comparisons. Any two distinct counts have a most significant
    differing bit. So for each bit, rows are partitioned by their higher bits, and a running
    maximum of the score, ordered by cost, finds the rows with the bit unset that are dominated by
    a row with it set. One extra pass handles equal counts. The work is proportional to the number
    of rows times the number of bits (based on Kung, Luccio and Preparata, JACM 22(4), 1975).
    """
    df, metrics = checkpoint_with_metrics(
        df, rows="count(*)", bits=f"coalesce(bit_or({count_col}), 0)"
    )
    bits = [
        bit for bit in range(metrics["bits"].bit_length()) if metrics["bits"] >> bit & 1
    ]
    points_by_bit = (
        df.groupBy(*group_cols, cost_col, count_col)
        .agg(expr(f"max({score_col}) AS {score_col}"))
        .selectExpr("*", f"explode(array({', '.join(map(str, [-1, *bits]))})) AS _bit")
        .selectExpr(
            "*",
            f"shiftright({count_col}, _bit + 1) AS _higher_bits",
            f"-{count_col} AS _highest_first",
            f"CASE WHEN _bit >= 0 THEN getbit({count_col}, _bit) = 1 END AS _has_bit",
        )
    )
    with_running_max = apply_window_scans(
        points_by_bit,
        [*group_cols, "_bit", "_higher_bits"],
        [cost_col, "_highest_first"],
        challenge=max_preceding(
            f"CASE WHEN _has_bit IS NOT FALSE THEN {score_col} END"
        ),
    )
    point_keys = [*group_cols, cost_col, count_col, score_col]
    non_dominated = (
        with_running_max.groupBy(*point_keys)
        .agg(
            expr(
                f"count_if(_has_bit IS NOT TRUE AND challenge >= {score_col}) AS _defeats"
            )
        )
        .filter("_defeats = 0")
    )
    return HotKeys.find(df, point_keys, metrics["rows"]).join(
        df, non_dominated, "left_semi"
    )
