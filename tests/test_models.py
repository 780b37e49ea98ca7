"""Test the models against brute-force reference fits and on held-out days."""

from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, dayofmonth, lit, when

from barloom.models.clusters import PROFILE_COLUMNS, cluster_tickers
from barloom.models.forecasts import (
    next_bar_direction,
    mean_scaled_abs_return,
    volatility_forecast,
)
from barloom.models.outliers import feature_outliers
from barloom.models.regimes import market_regimes
from barloom.operators.features import SCALE_FREE_FEATURES, gold_features, silver_bars
from barloom.queries import models
from barloom.queries.defaults import MODEL_CUTOFF
from tests.builders import (
    bars,
    collect_column,
    day,
    make_bar_series,
    collect_sorted_tuples,
)
from tests.compare import assert_close, assert_same_rows


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toPandas().sort_values(["ticker", "dt"], ignore_index=True)


def compute_roc_auc(labels, scores) -> float:
    ranks = pd.Series(np.asarray(scores)).rank()
    positives = labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_direction_auc_is_comparable_to_logistic_regression(spark, tables):
    gold = to_sorted_pandas(tables.gold())
    next_bars = gold.groupby("ticker")[["dt", "close"]].shift(-1)
    went_up = next_bars.close.astype(float) > gold.close.astype(float)
    gold = gold.assign(next_dt=next_bars.dt, up=went_up)
    examples = gold.dropna(subset=[*SCALE_FREE_FEATURES, "next_dt"]).assign(one=1.0)
    training = examples[examples.next_dt < MODEL_CUTOFF]
    holdout = examples[examples.dt >= MODEL_CUTOFF]
    feature_cols = ["one", *SCALE_FREE_FEATURES]
    x = training[feature_cols].to_numpy()
    weights = np.zeros(len(feature_cols))
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            x.T * (p * (1 - p)) @ x, x.T @ (training.up.to_numpy() - p)
        )

    actual = to_sorted_pandas(models.next_bar_direction(spark, tables.folder))
    assert np.array_equal(
        actual[["ticker", "dt", "went_up"]], holdout[["ticker", "dt", "up"]]
    )
    assert actual.p_up.between(0, 1).all()
    labels = holdout.up.to_numpy()
    reference_auc = compute_roc_auc(labels, holdout[feature_cols] @ weights)
    assert compute_roc_auc(labels, actual.p_up) > reference_auc - 0.005


def test_baseline_volatility_forecast_matches_least_squares_fit(spark, tables):
    gold = to_sorted_pandas(tables.gold())
    future = gold.groupby("ticker")[["dt", "vol_20d"]].shift(-20)
    gold = gold.assign(later_dt=future.dt, target=future.vol_20d)
    examples = gold.query("vol_20d > 0 and target > 0")
    training = examples[examples.later_dt < MODEL_CUTOFF]
    holdout = examples[examples.dt >= MODEL_CUTOFF]
    coeffs = np.polyfit(np.log(training.vol_20d), np.log(training.target), 1)

    actual = to_sorted_pandas(models.volatility_forecast(spark, tables.folder))
    assert actual.actual_vol.tolist() == holdout.target.tolist()
    assert_close(
        actual.predicted_vol, np.exp(np.polyval(coeffs, np.log(holdout.vol_20d))), 1e-8
    )


def compute_median_absolute_error(forecast) -> float:
    pdf = forecast.toPandas()
    assert np.isfinite(pdf.predicted_vol).all() and (pdf.predicted_vol > 0).all()
    return (pdf.predicted_vol - pdf.actual_vol).abs().median()


def test_anchoring_reduces_error_on_realistic_data(spark, sample):
    baseline_error = compute_median_absolute_error(
        models.volatility_forecast(spark, sample.folder)
    )
    assert (
        compute_median_absolute_error(
            models.volatility_forecast_anchored(spark, sample.folder)
        )
        < 0.9 * baseline_error
    )


def test_anchoring_captures_per_ticker_volatility_despite_outliers(spark):
    rng = np.random.default_rng(6)
    rows = make_bar_series("FLAT", [5] * 400) + make_bar_series(
        "SPLIT", [90, 91] * 150 + [9, 9.1] * 50
    )
    for i in range(20):
        log_returns = rng.normal(0, 0.005 + i / 1000, 400)
        rows += make_bar_series(f"T{i}", 100 * np.exp(log_returns.cumsum()))
    gold = gold_features(silver_bars(bars(spark, *rows)))
    baseline_error = compute_median_absolute_error(volatility_forecast(gold, day(250)))
    assert (
        compute_median_absolute_error(
            volatility_forecast(gold, day(250), anchored=True)
        )
        < 0.9 * baseline_error
    )


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (next_bar_direction, "p_up"),
        (partial(volatility_forecast, anchored=True), "predicted_vol"),
        (feature_outliers, "score"),
    ],
)
def test_predictions_have_no_lookahead_bias(sample, model, prediction):
    is_past = col("dt") <= lit(date(2024, 8, 30))
    perturbed_close = when(is_past, col("close")).otherwise(
        col("close") + dayofmonth("dt")
    )
    silver = sample.silver()
    original_df, perturbed_df = (
        model(gold_features(df), MODEL_CUTOFF)
        .where(is_past)
        .select("ticker", "dt", prediction)
        for df in (
            silver,
            silver.withColumn("close", perturbed_close.cast("decimal(12,4)")),
        )
    )
    merged = to_sorted_pandas(original_df).merge(
        to_sorted_pandas(perturbed_df), on=["ticker", "dt"]
    )
    assert len(merged) == original_df.count() > 0
    assert merged.iloc[:, 2].to_numpy() == pytest.approx(
        merged.iloc[:, 3].to_numpy(), rel=1e-4
    )


def test_forecasts_fall_back_with_insufficient_training_data(spark):
    gold = gold_features(
        silver_bars(bars(spark, *make_bar_series("A", [5, 7, 6] * 20, range(60))))
    )
    assert set(collect_column(next_bar_direction(gold, day(0)), "p_up")) == {0.5}
    forecast = volatility_forecast(gold, day(0)).join(gold, ["ticker", "dt"])
    assert collect_column(forecast, "predicted_vol") == pytest.approx(
        collect_column(forecast, "vol_20d")
    )
    for cutoff in (day(0), day(21), day(25)):
        scores = feature_outliers(gold, cutoff).select("score", "flagged")
        assert set(scores.collect()) == {(None, None)}


def test_outlier_scores_are_squared_mahalanobis_distances(spark, tables):
    gold = to_sorted_pandas(tables.gold()).dropna(subset=SCALE_FREE_FEATURES)
    is_training = gold.dt < MODEL_CUTOFF
    training = gold.loc[is_training, SCALE_FREE_FEATURES]
    centered = (
        gold.loc[~is_training, SCALE_FREE_FEATURES] - training.mean()
    ).to_numpy()
    squared_distances = np.vecdot(centered @ np.linalg.inv(training.cov()), centered)
    actual = to_sorted_pandas(models.feature_outliers(spark, tables.folder))
    assert actual.score.to_numpy() == pytest.approx(squared_distances, rel=1e-8)
    assert actual.flagged.tolist() == (squared_distances > 25).tolist()


def test_constant_feature_yields_null_outlier_scores(sample):
    gold = sample.gold().withColumn("vol_zscore", lit(1.6058)).repartition(37, "ticker")
    scores = feature_outliers(gold, MODEL_CUTOFF).select("score", "flagged")
    assert set(scores.collect()) == {(None, None)}


def _garch(returns, alpha, beta):
    squared_residuals = (returns - returns.mean()) ** 2
    base_var = variance = squared_residuals.mean()
    loss = 0
    for squared_residual in squared_residuals:
        loss += (np.log(variance) + squared_residual / variance) / len(
            squared_residuals
        )
        variance = (
            (1 - alpha - beta) * base_var + alpha * squared_residual + beta * variance
        )
    return base_var, loss, np.sqrt(variance)


def test_garch_is_consistent_and_no_worse_than_grid_search(spark, tables):
    by_ticker = to_sorted_pandas(tables.returns()).groupby("ticker").ret
    returns = {
        ticker: x.to_numpy()
        for ticker, x in by_ticker
        if len(x) >= 250 and x.nunique() > 1
    }
    grid = np.array([(a, b) for a in range(20) for b in range(20) if a + b < 20]).T / 20
    rows = models.ticker_garch(spark, tables.folder).collect()
    assert {row.ticker: row.return_count for row in rows} == {
        x: len(returns[x]) for x in returns
    }
    for row in rows:
        assert min(row.alpha, row.beta) >= 0 and row.alpha + row.beta < 1
        expected = _garch(returns[row.ticker], row.alpha, row.beta)
        assert (row.base_var, row.loss, row.next_vol) == pytest.approx(
            expected, rel=1e-9
        )
        assert row.loss <= _garch(returns[row.ticker], *grid)[1].min() + 1e-9


def _scatter(points, labels):
    return ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()


def _k_means(points, seed):
    rng = np.random.default_rng(seed)
    values = points.to_numpy()

    def compute_squared_distances(centroids):
        return ((values[:, None] - np.asarray(centroids)) ** 2).sum(axis=2)

    centroids = [rng.choice(values)]
    while len(centroids) < 8:
        min_distances = compute_squared_distances(centroids).min(axis=1)
        centroids.append(rng.choice(values, p=min_distances / min_distances.sum()))
    for _ in range(30):
        labels = compute_squared_distances(centroids).argmin(axis=1)
        centroids = points.groupby(labels).mean()
    return _scatter(points, labels)


def test_cluster_inertia_is_close_to_best_of_ten_k_means_runs(spark, tables):
    actual = (
        models.ticker_clusters(spark, tables.folder)
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )
    gold = (
        tables.gold()
        .toPandas()
        .groupby("ticker")
        .filter(lambda x: x.ret_1d.count() >= 60)
    )
    profiles = gold.groupby("ticker").agg(
        mean_ret=("ret_1d", "mean"),
        stddev_ret=("ret_1d", "std"),
        log_volume=("volume", lambda volumes: np.log1p(volumes.mean())),
        overbought_share=("rsi_14", lambda values: (values > 70).mean()),
    )
    pd.testing.assert_frame_equal(actual[PROFILE_COLUMNS], profiles)
    points = (profiles - profiles.mean()) / profiles.std()
    assert set(actual.cluster_id) <= set(range(8))
    assert _scatter(points, actual.cluster_id) <= 1.2 * min(
        _k_means(points, n) for n in range(10)
    )


def test_few_distinct_profiles_each_get_their_own_cluster(spark):
    rows = [(str(i), float(i % 5), 1.0, 1.0, 0.0) for i in range(20)]
    clustered = cluster_tickers(
        spark.createDataFrame(rows, ["ticker", *PROFILE_COLUMNS])
    )
    assert sorted(set(collect_sorted_tuples(clustered, "mean_ret", "cluster_id"))) == [
        (n, n) for n in range(5)
    ]


def test_regimes_detect_synthetic_turbulent_period(spark):
    rng = np.random.default_rng(2)
    days = np.arange(300)
    is_turbulent = (days >= 120) & (days < 200)
    rows = []
    for i in range(12):
        log_returns = rng.normal(0, np.where(is_turbulent, 0.03, 0.01))
        log_returns[40] += i == 0
        rows += make_bar_series(f"T{i}", 100 * np.exp(log_returns.cumsum()))
    regimes = market_regimes(gold_features(silver_bars(bars(spark, *rows)))).toPandas()
    regimes = regimes.sort_values("dt")
    assert regimes.dt.tolist() == [day(i) for i in range(300)]
    assert ((regimes.regime == "turbulent") == is_turbulent).mean() > 0.92
    assert regimes.regime_start.nunique() == 3


def test_regimes_are_persistent_and_distinct_on_realistic_data(spark, sample):
    result = models.market_regimes(spark, sample.folder)
    regimes = result.toPandas()
    mean_moves = regimes.groupby("regime").median_move.mean()
    assert mean_moves["turbulent"] > 1.2 * mean_moves["calm"]
    assert len(regimes) / regimes.regime_start.nunique() > 15
    assert_same_rows(result.select("dt"), sample.silver().select("dt").distinct())


def test_mean_scaled_abs_return_handles_flat_initial_prices(spark):
    observations = [(None, None), (0.0, None), (0.0, None), (0.5, 0.0), (-9.0, 0.0)]
    df = spark.createDataFrame(
        [("A", day(n), *observation) for n, observation in enumerate(observations)],
        "ticker string, dt date, ret_1d double, level double",
    )
    result = df.withColumns(
        {
            "limited": mean_scaled_abs_return(20),
            "whole": mean_scaled_abs_return(20, np.inf),
        }
    )
    assert collect_column(result, "limited") == [None, None, None, 0.5, 2.25]
    assert collect_column(result, "whole")[-1] == 4.75
