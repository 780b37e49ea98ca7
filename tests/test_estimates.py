"""Test sketch error bounds and check recursive computations against reference loops."""

from fractions import Fraction
from random import Random
from statistics import mean, stdev, variance

import numpy as np
import pytest
from pyspark.sql.functions import year

from barloom.operators.features import SCALE_FREE_FEATURES, silver_bars
from barloom.operators.market import rolling_beta
from barloom.operators.quote_log import estimate_distinct_tickers
from barloom.operators.trends import clipped_volume_baseline, rsi_wilder
from barloom.queries import audits, features, quotes
from barloom.queries.quotes_sql import EXACT_QUOTED_TICKERS
from tests.builders import (
    bars,
    collect_column,
    day,
    make_bar_series,
    collect_sorted_tuples,
)
from tests.compare import assert_close, assert_same_rows, run_sql


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, tables):
    gold_pdf = tables.gold().withColumn("year", year("dt")).toPandas()
    groups = (
        gold_pdf.melt("year", SCALE_FREE_FEATURES)
        .dropna()
        .groupby(["year", "variable"])
        .value
    )
    rows = audits.feature_quantiles_approx(spark, tables.folder).collect()
    assert len(rows) == 7 * groups.ngroups
    for row in rows:
        values = groups.get_group((row.dt_year, row.feature))
        rank = len(values) * row.pct / 100
        tolerance = len(values) / 1000 + 1
        assert row.value_count == len(values)
        assert (values < row.estimate).sum() <= rank + tolerance
        assert (values <= row.estimate).sum() >= rank - tolerance


def test_distinct_ticker_estimates_are_exact_at_low_cardinality(spark, tables):
    estimates_df = quotes.quoted_tickers_approx(spark, tables.folder)
    assert_same_rows(estimates_df, run_sql(EXACT_QUOTED_TICKERS, tables.folder))


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    quotes_df = spark.range(400_000).selectExpr(
        "string(id - id div 100000 * 50000) AS ticker",
        "TIMESTAMP_NTZ'2024-01-01' + make_dt_interval(int(id div 100000 * 3)) AS ts",
        "1 AS price",
    )
    estimates = collect_sorted_tuples(
        estimate_distinct_tickers(quotes_df), "dt", "tickers_day", "tickers_7d"
    )
    expected = [
        (100_000, weekly_count) for weekly_count in (100_000, 150_000, 200_000, 200_000)
    ]
    assert np.array([row[1:] for row in estimates]) == pytest.approx(
        np.array(expected), rel=0.03
    )
    estimates_with_duplicates_df = estimate_distinct_tickers(
        quotes_df.union(quotes_df).repartition(5)
    )
    assert (
        collect_sorted_tuples(
            estimates_with_duplicates_df, "dt", "tickers_day", "tickers_7d"
        )
        == estimates
    )


def _sigma_clip(volumes):
    retained, iterations = list(map(Fraction, volumes)), 0
    while len(retained) > 1:
        mean_volume, max_squared_deviation = mean(retained), 9 * variance(retained)
        inliers = [
            volume
            for volume in retained
            if (volume - mean_volume) ** 2 <= max_squared_deviation
        ]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    stddev = stdev(retained) if len(retained) > 1 else None
    return (
        len(volumes),
        len(retained),
        iterations,
        float(mean(retained)),
        stddev,
        max(retained),
    )


def test_clipped_volume_baseline_matches_reference_implementation(spark, tables):
    volumes = tables.silver().toPandas().groupby("ticker").volume.agg(list)
    rows = features.volume_baseline_clipped(spark, tables.folder).collect()
    assert len(rows) == len(volumes)
    for row in rows:
        assert_close(row[1:], _sigma_clip(volumes[row.ticker]), 1e-12)


def test_sigma_clipping_keeps_volume_at_exactly_three_sigma(spark):
    boundary_volumes = [2**31 - 4] * 17 + [2**31 - 7, 2**31 - 1]
    rows = make_bar_series("ON", [1] * 19, boundary_volumes) + make_bar_series(
        "OVER", [1] * 20, [2**31 - 4, *boundary_volumes]
    )
    baselines_df = clipped_volume_baseline(silver_bars(bars(spark, *rows)))
    assert collect_sorted_tuples(baselines_df, "ticker", "kept_count", "rounds") == [
        ("ON", 19, 0),
        ("OVER", 18, 1),
    ]


def test_wilder_rsi_stays_constant_over_long_flat_period(spark):
    closes = [10] * 20 + [13, 12] + [12] * 12_000
    rsi_values = collect_column(
        rsi_wilder(silver_bars(bars(spark, *make_bar_series("A", closes)))),
        "rsi_wilder",
    )
    assert rsi_values[:21] == [None] * 20 + [100]
    assert rsi_values[21:] == pytest.approx([100 * 39 / 53] * 12_001)


def test_beta_is_null_when_market_return_is_always_zero(spark):
    rng = Random(8)
    pct_returns = [(rng.randrange(1, 20), rng.randrange(1, 20)) for _ in range(70)] + [
        (0, 0)
    ]
    rows = [
        (ticker, day(n), pct / 100)
        for n, (pct_a, pct_b) in enumerate(pct_returns)
        for ticker, pct in zip("ABC", (pct_a, pct_b, -pct_a - pct_b))
    ]
    betas_df = rolling_beta(spark.createDataFrame(rows, ["ticker", "dt", "ret"]))
    assert set(collect_column(betas_df, "beta")) == {None}
