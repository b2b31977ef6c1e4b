"""Stratified sampling and bootstrap confidence intervals.

Randomness comes from hashing keys with a seed, so results are deterministic regardless of row
order, partitioning or task retries.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staylens.functions.sql_text import double
from staylens.operators.joins import join_null_safe
from staylens.operators.ordering import top_k_per_group
from staylens.workspace import checkpoint, checkpoint_with_metrics

BOOTSTRAP_BLOCKS = 2048


def sample_per_stratum(
    df: DataFrame, stratum_col: str, key: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample exactly ``sample_size`` rows per stratum (all if fewer) and add ``stratum_size``."""
    df = checkpoint(df)
    sampled_df = top_k_per_group(
        df, [stratum_col], [f"xxhash64({key}, {seed})", key], sample_size
    ).drop("position")
    stratum_sizes = df.groupBy(stratum_col).agg(expr("count(*) AS stratum_size"))
    return join_null_safe(sampled_df, stratum_sizes, [stratum_col])


def bootstrap_correlations(
    df: DataFrame,
    key: str,
    x_col: str,
    series: Mapping[str, str],
    num_resamples: int = 1000,
    confidence_level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Correlate ``x_col`` with each series column and compute a percentile bootstrap interval.

    Returns one row per ``series``, ignoring rows with a null in any of the input columns. Rows are
    hashed into a fixed number of blocks and pre-aggregated, then the blocks are resampled with
    Poisson weights. Sums over random blocks have the same variance as sums over rows, so the
    interval matches the ordinary bootstrap, while the resampling cost is independent of data size.
    """
    columns = [x_col, *series.values()]
    complete_df, means = checkpoint_with_metrics(
        df.select(key, *columns).dropna(),
        **{c: f"coalesce(avg({c}), 0D)" for c in columns},
    )
    stack_args = ", ".join(
        f"'{name}', {y_col} - {double(means[y_col])}" for name, y_col in series.items()
    )
    sum_terms = {
        "n": "1",
        "x": "x",
        "y": "y",
        "xx": "x * x",
        "yy": "y * y",
        "xy": "x * y",
    }
    min_max_aggs = [(agg, axis) for agg in ("min", "max") for axis in "xy"]
    blocks = (
        complete_df.selectExpr(
            f"pmod(xxhash64({key}, {seed}), {BOOTSTRAP_BLOCKS}) AS block",
            f"{x_col} - {double(means[x_col])} AS x",
            f"stack({len(series)}, {stack_args}) AS (series, y)",
        )
        .groupBy("series", "block")
        .agg(
            *(expr(f"sum({term}) AS sum_{name}") for name, term in sum_terms.items()),
            *(expr(f"{agg}({axis}) AS {agg}_{axis}") for agg, axis in min_max_aggs),
        )
    )
    # Resample 0 gives every block a weight of 1, which yields the full-sample estimate.
    weight_sql = _poisson_sample_sql(f"xxhash64(block, resample, {seed})")
    variance_product_sql = (
        "(sum_n * sum_xx - sum_x * sum_x) * (sum_n * sum_yy - sum_y * sum_y)"
    )
    pearson_sql = f"(sum_n * sum_xy - sum_x * sum_y) / sqrt({variance_product_sql})"
    correlations = (
        blocks.repartition(df.sparkSession.sparkContext.defaultParallelism)
        .selectExpr("*", f"explode(sequence(0, {num_resamples})) AS resample")
        .selectExpr("*", f"if(resample = 0, 1, {weight_sql}) AS draws")
        .filter("draws > 0")
        .groupBy("series", "resample")
        .agg(
            *(expr(f"sum(draws * sum_{name}) AS sum_{name}") for name in sum_terms),
            *(
                expr(f"{agg}({agg}_{axis}) AS {agg}_{axis}")
                for agg, axis in min_max_aggs
            ),
        )
        .selectExpr(
            "series",
            "resample",
            "sum_n",
            f"CASE WHEN min_x < max_x AND min_y < max_y AND {variance_product_sql} > 0 "
            f"THEN round(greatest(-1D, least(1D, {pearson_sql})), 12) END AS r",
        )
    )
    series_names = ", ".join(f"'{name}'" for name in series)
    all_series_df = df.sparkSession.sql(
        f"SELECT explode(array({series_names})) AS series"
    )
    tail_prob = (1 - confidence_level) / 2
    return (
        correlations.unionByName(all_series_df, allowMissingColumns=True)
        .groupBy("series")
        .agg(
            expr("coalesce(max(sum_n) FILTER (WHERE resample = 0), 0) AS pair_count"),
            expr("max(r) FILTER (WHERE resample = 0) AS correlation"),
            expr(
                f"percentile(r, {tail_prob}) FILTER (WHERE resample > 0) AS lower_bound"
            ),
            expr(
                f"percentile(r, {1 - tail_prob}) FILTER (WHERE resample > 0) AS upper_bound"
            ),
        )
    )


def _poisson_sample_sql(hash_sql: str) -> str:
    """Build SQL that maps a hash to a Poisson(1) sample using the inverse CDF."""
    scale, max_value = 1 << 32, 12
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(max_value))
    uniform_sql = f"({hash_sql} & {scale - 1})"
    cases = " ".join(
        f"WHEN {uniform_sql} < {int(p * scale)} THEN {k}" for k, p in enumerate(cdf)
    )
    return f"CASE {cases} ELSE {max_value} END"
