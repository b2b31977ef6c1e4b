"""Single-pass ordinary least squares for a small number of features."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, inline, lit, struct

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-11


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Regress ``target_col`` on ``feature_cols`` with an intercept, skipping rows where any is null.

    Returns one row per ``term`` with its ``coefficient`` and ``standardized`` coefficient, plus the
    model's ``row_count`` and ``r_squared``. Estimates are null if the target is constant or the
    solution is not unique; MLlib would silently return one of the many solutions.
    """
    columns = [*feature_cols, target_col]
    covariances_sql = ", ".join(
        f"covar_pop({a}, {b})" for a in columns for b in columns
    )
    moments = (
        df.dropna(subset=columns)
        .selectExpr(
            "count(*) AS rows",
            " AND ".join(f"min({column}) < max({column})" for column in columns)
            + " AS all_vary",
            f"array({', '.join(f'avg({column})' for column in columns)}) AS means",
            f"array({covariances_sql}) AS covariances",
        )
        .first()
    )
    null_estimates = [None] * len(columns)
    coefficients, standardized, r_squared = _solve_normal_equations(moments) or (
        null_estimates,
        null_estimates,
        None,
    )
    terms = [
        struct(
            lit(term).alias("term"),
            lit(coefficient).cast("double").alias("coefficient"),
            lit(beta).cast("double").alias("standardized"),
        )
        for term, coefficient, beta in zip(
            ["intercept", *feature_cols], coefficients, standardized
        )
    ]
    return df.sparkSession.range(1, numPartitions=1).select(
        inline(array(*terms)),
        lit(moments.rows).cast("bigint").alias("row_count"),
        lit(r_squared).cast("double").alias("r_squared"),
    )


def _solve_normal_equations(moments: Row) -> tuple[list, list, float] | None:
    """Solve the normal equations on standardized variables, so column scales are comparable."""
    num_cols = len(moments.means)
    if not moments.all_vary or moments.rows < num_cols:
        return None
    means = np.array(moments.means)
    covariance = np.reshape(moments.covariances, (num_cols, num_cols))
    stddevs = np.sqrt(np.diag(covariance))
    correlation = covariance / np.outer(stddevs, stddevs)
    feature_corr = correlation[:-1, :-1]
    target_corr = correlation[:-1, -1]
    if np.linalg.eigvalsh(feature_corr).min() < COLLINEARITY_TOLERANCE:
        return None
    betas = np.linalg.solve(feature_corr, target_corr)
    slopes = betas * stddevs[-1] / stddevs[:-1]
    intercept = float(means[-1] - slopes @ means[:-1])
    return (
        [intercept, *slopes.tolist()],
        [None, *betas.tolist()],
        float(betas @ target_corr),
    )
