"""Scaling, binning, correlation and exact quantiles.

Global aggregates such as a minimum are added to rows through scalar subqueries, which avoids
cross joins and unpartitioned windows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from staylens.operators.ordering import compute_cumulative_counts


def with_global_aggregates(df: DataFrame, **aggregates: str) -> DataFrame:
    """Add an ``overall`` struct column holding the named SQL aggregates over all of ``df``."""
    fields = ", ".join(f"{sql} AS {name}" for name, sql in aggregates.items())
    return df.withColumn("overall", df.selectExpr(f"struct({fields})").scalar())


def min_max_scale(df: DataFrame, **sources: str) -> DataFrame:
    """For each ``name=source`` pair, add ``name`` as ``source`` min-max scaled to [0, 1].

    The range is computed over the whole table. A constant column scales to 0.5. Nulls stay null
    and do not affect the range.
    """
    return _with_range_scaled_columns(
        df, sources, "({value} - {low}) / ({high} - {low})", if_constant="0.5D"
    )


def equal_width_bins(df: DataFrame, num_bins: int, **sources: str) -> DataFrame:
    """For each ``name=source`` pair, add ``name`` as the zero-based bin index of ``source``.

    The bins evenly divide the source column's range over the whole table.
    """
    bin_index = f"floor(({{value}} - {{low}}) * {num_bins} / ({{high}} - {{low}}))"
    return _with_range_scaled_columns(
        df, sources, f"int(least({bin_index}, {num_bins - 1}))", if_constant="0"
    )


def _with_range_scaled_columns(
    df: DataFrame, sources: dict[str, str], formula: str, if_constant: str
) -> DataFrame:
    min_max_aggs, output_exprs = {}, []
    for name, source in sources.items():
        value = f"double({source})"
        low = f"overall.{name}_low"
        high = f"overall.{name}_high"
        min_max_aggs |= {
            f"{name}_low": f"min({value})",
            f"{name}_high": f"max({value})",
        }
        output_exprs.append(
            f"CASE WHEN {value} IS NULL THEN NULL WHEN {low} = {high} THEN {if_constant} "
            f"ELSE {formula.format(value=value, low=low, high=high)} END AS {name}"
        )
    return with_global_aggregates(df, **min_max_aggs).selectExpr(
        "* EXCEPT (overall)", *output_exprs
    )


def pearson(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate over rows where both values are non-null.

    The result is null if either column is constant, whereas ``corr`` fails in ANSI mode.
    """
    x, y = f"if({y} IS NULL, NULL, {x})", f"if({x} IS NULL, NULL, {y})"
    return _safe_correlation(
        x, y, f"covar_pop({x}, {y})", f"var_pop({x})", f"var_pop({y})"
    )


def weighted_pearson(df: DataFrame, x: str, y: str, weight: str) -> DataFrame:
    """Return one row of ``pair_count`` and ``correlation``, frequency-weighted by ``weight``."""
    pairs = df.selectExpr(
        f"double({x}) AS x", f"double({y}) AS y", f"{weight} AS w"
    ).dropna()
    with_means = with_global_aggregates(
        pairs, x="sum(w * x) / sum(w)", y="sum(w * y) / sum(w)"
    )
    dx, dy = "(x - overall.x)", "(y - overall.y)"
    moments = f"sum(w * {dx} * {dy})", f"sum(w * {dx} * {dx})", f"sum(w * {dy} * {dy})"
    return with_means.agg(
        expr("coalesce(sum(w), 0) AS pair_count"),
        _safe_correlation("x", "y", *moments).alias("correlation"),
    )


def _safe_correlation(
    x: str, y: str, covariance: str, x_variance: str, y_variance: str
) -> Column:
    # Detect constant columns with min/max, since floating-point error can make variance nonzero.
    ratio = f"try_divide({covariance}, sqrt({x_variance} * {y_variance}))"
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return expr(f"CASE WHEN {both_vary} THEN greatest(-1D, least(1D, {ratio})) END")


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], column: str, **probabilities: float
) -> DataFrame:
    """Compute the named quantiles per group with linear interpolation, ignoring nulls.

    Unlike ``percentile``, this never holds all of a group's values in one task: it counts each
    distinct value and looks up the target ranks in the cumulative counts.
    """
    cumulative_counts = compute_cumulative_counts(
        df.filter(f"{column} IS NOT NULL"), group_cols, column
    )
    quantiles = []
    for name, probability in probabilities.items():
        rank = f"(total - 1) * {probability}D"
        low = f"double(max({column}) FILTER (WHERE below <= floor({rank})))"
        high = f"double(max({column}) FILTER (WHERE below <= ceil({rank})))"
        quantiles.append(expr(f"{low} + ({high} - {low}) * max({rank} % 1) AS {name}"))
    return cumulative_counts.groupBy(*group_cols).agg(*quantiles)
