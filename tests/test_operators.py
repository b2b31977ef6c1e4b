"""Test the skew-safe operators against brute-force results on random data with a hot key."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.sql.functions import desc, spark_partition_id

from staylens.operators import ordering, statistics
from staylens.operators.components import connected_components
from staylens.operators.joins import HotKeys
from staylens.operators.regression import fit_least_squares
from staylens.operators.rows import deduplicate_with_counts, repeat_rows
from staylens.operators.skyline import compute_skyline
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df

SCHEMA = "street string, id bigint, value bigint"


@pytest.fixture
def skewed():
    rng = random.Random(0)
    streets = [*["long"] * 30, *[None] * 12, *"abcdefghijkl"]
    return [
        (rng.choice(streets), key, rng.choice([None, *range(9)])) for key in range(600)
    ]


def group_by_street(rows):
    groups = defaultdict(list)
    for street, *rest in rows:
        groups[street].append(rest)
    return groups


def max_partition_size(df):
    return max(Counter(df.select(spark_partition_id()).collect()).values())


def test_window_scans_are_correct_across_partition_boundaries(
    spark, as_if_large, skewed
):
    actual_df = ordering.apply_window_scans(
        create_df(spark, SCHEMA, skewed),
        ["street"],
        ["id"],
        so_far=ordering.sum_preceding("value"),
        total=ordering.sum_over_group("value"),
        record=ordering.max_preceding("id % 97 + value"),
        last=ordering.lag_value("value"),
        next=ordering.lead_value("value"),
    )
    expected = []
    for street, rows in group_by_street(skewed).items():
        padded = [None, *(value for _, value in rows), None]
        total = sum(filter(None, padded))
        for index, (key, value) in enumerate(rows):
            preceding = [(k, v) for k, v in rows[:index] if v is not None]
            running_sum = sum(v for _, v in preceding)
            running_max = max((k % 97 + v for k, v in preceding), default=None)
            lag_and_lead = padded[index], padded[index + 2]
            expected.append(
                (street, key, value, running_sum, total, running_max, *lag_and_lead)
            )
    assert_same_rows(actual_df, expected)


def test_global_row_numbering_avoids_single_partition(spark, as_if_large, skewed):
    df = create_df(spark, SCHEMA, skewed)
    numbered_df = ordering.apply_window_scans(
        df, [], ["id"], place=ordering.sum_preceding("1")
    )
    assert_same_rows(
        numbered_df.select("id", "place"), [(key, key) for key in range(600)]
    )
    assert max_partition_size(numbered_df) <= 600 / 6


def test_salted_sort_spreads_duplicates_across_partitions(spark, as_if_large):
    df = spark.range(800, numPartitions=8).selectExpr(
        "if(id % 100 = 0, id, 350) AS value"
    )
    sorted_df = ordering.sort_with_salting(df, [desc("value")])
    assert sorted_df.collect() == sorted(df.collect(), reverse=True)
    assert max_partition_size(sorted_df) < 250


def test_rank_counts_handle_ties(spark, as_if_large, skewed):
    values = [value for *_, value in skewed if value is not None]
    ranked_df = ordering.with_rank_counts(
        create_df(spark, "value bigint", zip(values)), "value", "value"
    )
    expected = [
        (
            value,
            sum(v < value for v in values),
            values.count(value),
            sum(v > value for v in values),
        )
        for value in values
    ]
    assert_same_rows(ranked_df, expected)


def test_hot_keys_are_detected_and_stay_distributed(spark, as_if_large, skewed):
    df = create_df(spark, SCHEMA, skewed).repartition(8)
    group_sizes = Counter(street for street, *_ in skewed)
    hot_keys = HotKeys.find(df, ["street"])
    assert len(hot_keys.hashes) == 2
    lookup_df = create_df(spark, "street string, size bigint", group_sizes.items())
    for actual_df in (
        hot_keys.join(df, lookup_df),
        hot_keys.with_totals(df, size="count(*)"),
    ):
        assert_same_rows(actual_df, [(*row, group_sizes[row[0]]) for row in skewed])
        assert (
            max_partition_size(actual_df.filter("size > 0")) < group_sizes["long"] / 3
        )
    with pytest.raises(TypeError, match="same types"):
        hot_keys.join(df, spark.range(1).toDF("street"))


def test_repeat_rows_restores_duplicates_across_partitions(spark, as_if_large):
    rows = [(1, "often")] * 200 + [(2, None)] * 3 + [(3, "once")]
    repeated_df = repeat_rows(
        deduplicate_with_counts(create_df(spark, "id bigint, name string", rows))
    )
    expected = [
        (*row, n, copy_index)
        for row, n in Counter(rows).items()
        for copy_index in range(n)
    ]
    assert_same_rows(repeated_df, expected)
    assert max_partition_size(repeated_df) < 70


def test_exact_quantiles_match_numpy(spark, as_if_large, skewed):
    rows = [
        (street, key, key % 41 * value if value else None)
        for street, key, value in skewed
    ]
    quantiles = {"least": 0.0, "q1": 0.25, "q2": 0.5, "q9": 0.9, "most": 1.0}
    actual_df = statistics.exact_quantiles(
        create_df(spark, SCHEMA, rows), ["street"], "value", **quantiles
    )
    groups = group_by_street(row for row in rows if row[2] is not None)
    expected = [
        (
            street,
            *np.quantile(
                [value for _, value in group], list(quantiles.values())
            ).tolist(),
        )
        for street, group in groups.items()
    ]
    assert_same_rows(actual_df, expected)


def test_scaling_matches_mllib(spark):
    rng = random.Random(1)
    df = create_df(
        spark,
        "x int, flat int",
        [(rng.randrange(-(2**31), 2**31), 5) for _ in range(50)],
    )
    vectors_df = VectorAssembler(inputCols=["x", "flat"], outputCol="raw").transform(df)
    mllib_df = (
        MinMaxScaler(inputCol="raw", outputCol="scaled")
        .fit(vectors_df)
        .transform(vectors_df)
    )
    assert_same_rows(
        statistics.min_max_scale(df, a="x", b="flat"),
        [
            (row.x, row.flat, *row.scaled.toArray().tolist())
            for row in mllib_df.collect()
        ],
    )


def test_scaling_preserves_nulls(spark):
    scaled_df = statistics.min_max_scale(
        create_df(spark, "x int", [(0,), (None,), (2,)]), scaled="x"
    )
    assert_same_rows(scaled_df, [(0, 0.0), (None, None), (2, 1.0)])


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(1, 1), (2, 3), (None, 9), (3, 2)], 0.5),
        ([(1e12 + 1, 1), (1e12 + 2, 3), (1e12 + 3, 2)], 0.5),
        ([(1, 0.1), (2, 0.1), (3, 0.1), (None, 7)], None),
        ([(1, 1)], None),
        ([], None),
    ],
)
def test_correlation_is_null_where_undefined(spark, pairs, expected):
    df = create_df(spark, "x double, y double", pairs)
    assert_same_rows(df.agg(statistics.pearson("x", "y")), [(expected,)])
    weighted_df = statistics.weighted_pearson(df, "x", "y", "3")
    assert_same_rows(weighted_df.select("correlation"), [(expected,)])


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal([0, 1e6], [1, 1e4], (200, 2))
    y = x @ [0.5, 1e-4] + rng.normal(size=200)
    rows = [*np.column_stack([x, y]).tolist(), (None, 1.0, 1.0)]
    fit_df = fit_least_squares(
        create_df(spark, "a double, b double, y double", rows), ["a", "b"], "y"
    )
    coefficients, (rss,), *_ = np.linalg.lstsq(np.column_stack([np.ones(200), x]), y)
    betas = [None, *(coefficients[1:] * x.std(axis=0) / y.std()).tolist()]
    fit_stats = (200, float(1 - rss / 200 / y.var()))
    expected = zip(["intercept", "a", "b"], coefficients.tolist(), betas)
    assert_same_rows(fit_df, [(*row, *fit_stats) for row in expected])


@pytest.mark.parametrize(
    "rows",
    [
        [(n, 3 * n + 1, n % 3) for n in range(9)],
        [(n, 4, n % 3) for n in range(9)],
        [(n, n * n, 7) for n in range(9)],
        [(1, 5, 1), (2, 3, 4)],
        [],
    ],
    ids=["collinear", "constant factor", "constant target", "too few rows", "no rows"],
)
def test_least_squares_returns_null_estimates_for_degenerate_input(spark, rows):
    fit_df = fit_least_squares(
        create_df(spark, "a int, b int, y int", rows), ["a", "b"], "y"
    )
    assert_same_rows(
        fit_df,
        [(term, None, None, len(rows), None) for term in ("intercept", "a", "b")],
    )


@pytest.mark.parametrize("tallies", [[0], range(6), [*range(0, 300, 7), 2**40]])
def test_skyline_matches_pairwise_dominance_check(spark, as_if_large, tallies):
    rng = random.Random(2)
    streets = ["long", "long", "short", None]
    rows = [
        (rng.choice(streets), cost, rng.randint(0, cost), rng.choice(tallies))
        for cost in rng.choices(range(25), k=500)
    ]

    def dominates(a, b):
        return (
            a != b and a[0] == b[0] and a[1] <= b[1] and a[2] >= b[2] and a[3] >= b[3]
        )

    df = create_df(spark, "street string, cost int, merit int, tally bigint", rows)
    assert_same_rows(
        compute_skyline(df, ["street"], "cost", "merit", "tally"),
        [row for row in rows if not any(dominates(other, row) for other in rows)],
    )


def test_connected_components_on_path_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(3)
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((n, n + 1) for n in range(400, 500)),
        *((1400, n) for n in range(1000, 1401)),
        *((rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(130)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    assert_same_rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges), "a", "b"),
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )
