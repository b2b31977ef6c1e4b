"""Accuracy tests for sketches, sampling and bootstrap confidence intervals."""

import numpy as np
import pytest

from staylens.operators.resampling import bootstrap_correlations, sample_per_stratum
from staylens.plans import market
from staylens.plans.tables_sql import PRICE
from tests.support.compare import assert_same_rows, fetch_duckdb_rows
from tests.support.tables import create_df

_CITIES = "(SELECT DISTINCT id AS listing_id, city FROM listings) USING (listing_id)"


def test_approx_price_quantiles_are_within_rank_tolerance(spark, any_dir):
    query = f"""
        SELECT city, date_trunc('month', stay_date)::DATE, list_sort(list({PRICE}))
        FROM calendar JOIN {_CITIES}
        WHERE available = 't' AND stay_date IS NOT NULL AND {PRICE} IS NOT NULL GROUP BY ALL"""
    groups = {
        (city, month): prices
        for city, month, prices in fetch_duckdb_rows(any_dir, query)
    }
    rows = market.approx_nightly_price_quantiles(spark, any_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(p)) for key, p in groups.items()]
    )
    for city, month, count, *estimates in rows:
        prices, rank_tolerance = groups[city, month], 0.005 * count + 1
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            min_rank = prices.index(estimate) + 1
            max_rank = min_rank + prices.count(estimate) - 1
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def test_approx_distinct_guests_are_within_five_percent(spark, any_dir):
    query = f"""
        SELECT city, date_trunc('month', review_date)::DATE AS month, list(reviewer_id)
        FROM reviews JOIN {_CITIES}
        WHERE reviewer_id IS NOT NULL AND review_date IS NOT NULL GROUP BY ALL ORDER BY month"""
    actual = {
        row[:2]: row[2:]
        for row in market.approx_distinct_guests(spark, any_dir).collect()
    }
    cumulative_guests = {}
    for city, month, guests in fetch_duckdb_rows(any_dir, query):
        cumulative_guests[city] = cumulative_guests.get(city, set()) | set(guests)
        row_count, *estimates = actual.pop((city, month))
        assert row_count == len(guests)
        assert estimates == pytest.approx(
            [len(set(guests)), len(cumulative_guests[city])], rel=0.05, abs=2
        )
    assert not actual


def test_stratified_sample_is_uniform_and_depends_only_on_seed(spark):
    def sample_ids(partitions, seed):
        df = (
            spark.range(10_000).repartition(partitions).selectExpr("id", "0 AS stratum")
        )
        return {
            row.id
            for row in sample_per_stratum(df, "stratum", "id", 400, seed).collect()
        }

    sample = sample_ids(partitions=2, seed=1)
    assert (
        sample == sample_ids(partitions=7, seed=1) != sample_ids(partitions=2, seed=2)
    )
    assert np.mean(list(sample)) == pytest.approx(5000, abs=450)


def assert_close_to_reference_bootstrap(row, pairs):
    pairs, rng = np.array(pairs, dtype=float), np.random.default_rng(0)
    replicates = [
        np.corrcoef(rng.choice(pairs, len(pairs)).T)[0, 1] for _ in range(3000)
    ]
    low, high = np.quantile(replicates, [0.025, 0.975])
    assert row[1:3] == (len(pairs), pytest.approx(np.corrcoef(pairs.T)[0, 1], abs=1e-9))
    assert row[3:] == pytest.approx((low, high), abs=0.1 * (high - low))


def test_block_bootstrap_interval_matches_row_level_bootstrap(spark):
    rng = np.random.default_rng(1)
    x = rng.exponential(size=20_000)
    pairs = np.column_stack([x, x + x * rng.normal(size=len(x))]).tolist()
    df = create_df(
        spark,
        "id bigint, x double, y double",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    (row,) = bootstrap_correlations(df, "id", "x", {"only": "y"}).collect()
    assert_close_to_reference_bootstrap(row, pairs)
    assert_same_rows(
        bootstrap_correlations(df.repartition(3), "id", "x", {"only": "y"}), [row]
    )


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], None),
        ([(1, 1.0, 0.1), (2, 2.0, 0.1)], None),
        ([(1, 1.0, 0.3), (2, 2.0, 0.1)], -1.0),
    ],
)
def test_bootstrap_intervals_for_empty_and_two_row_tables(spark, rows, expected):
    df = create_df(spark, "id bigint, x double, y double", rows)
    intervals = bootstrap_correlations(df, "id", "x", {"only": "y"})
    assert_same_rows(intervals, [("only", len(rows), expected, expected, expected)])
