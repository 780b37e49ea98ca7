"""Detect calm and turbulent market regimes with a hidden Markov model of daily statistics."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, percentile_approx, signum

_MEDIAN_ACCURACY = 1000
# Self-transition pseudocount (in days) added to each state to favour persistent regimes.
_STICKINESS = 50
# Volatility barely changes day to day. A variance floor stops it dominating the other statistics.
_MIN_VARIANCE = 0.5
_MAX_ITERATIONS = 5_000
_TOLERANCE = 1e-6

_STATES = np.array(["calm", "turbulent"])
_LABEL_SCHEMA = (
    "regime string, p_turbulent double, regime_start date, converged boolean"
)


def daily_market_state(gold: DataFrame) -> DataFrame:
    """Compute daily market breadth and the median return, absolute return and volatility.

    Medians prevent a few spurious price jumps from making a day look turbulent. They are
    approximate: each is one of the day's values, with a relative rank error of at most 0.1%.
    """

    def approx_median(column: Column | str) -> Column:
        return percentile_approx(column, 0.5, _MEDIAN_ACCURACY)

    return gold.groupBy("dt").agg(
        count("*").alias("ticker_count"),
        avg(signum("ret_1d")).alias("breadth"),
        approx_median("ret_1d").alias("median_ret"),
        approx_median(F.abs("ret_1d")).alias("median_move"),
        approx_median("vol_20d").alias("median_vol"),
    )


def market_regimes(gold: DataFrame) -> DataFrame:
    """Label each trading day ``calm`` or ``turbulent`` and add the regime's start date.

    Spark aggregates the market to one row per day, so the model's input size is bounded by the date
    range. Labels use look-ahead data: they describe history and are not forecasts.
    ``converged`` is false if the fit reached the iteration limit without converging.
    """
    days = daily_market_state(gold)
    return days.groupBy().applyInPandas(
        _label_days, f"{days.schema.toDDL()}, {_LABEL_SCHEMA}"
    )


def _label_days(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("dt", ignore_index=True)
    magnitudes = days[["median_move", "median_vol"]]
    features = np.log1p(10 * magnitudes / magnitudes.mean()).join(
        days[["breadth", "median_ret"]]
    )
    stddevs = features.std()
    # Missing or constant statistics are imputed with the mean (a z-score of 0).
    standardised = (
        (features - features.mean()) / stddevs.where(stddevs > 1e-12)
    ).fillna(0)
    *model, converged = _fit_hmm(standardised.to_numpy())
    regime = pd.Series(_STATES[_viterbi_path(*model)])
    segment_id = (regime != regime.shift()).cumsum()
    return days.assign(
        regime=regime,
        p_turbulent=_forward_backward(*model)[0][:, 1].clip(0, 1),
        regime_start=days.dt.groupby(segment_id).transform("first"),
        converged=converged,
    )


def _fit_hmm(features: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
    """Fit a two-state Gaussian HMM with the Baum-Welch algorithm.

    Returns the daily emission likelihoods, the transition matrix and whether the fit converged.
    States are sorted in ascending order by the sum of their means for the first two features.
    """
    p_turbulent = np.where(features[:, :2].sum(axis=1) > 0, 0.9, 0.1)
    posteriors = np.column_stack([1 - p_turbulent, p_turbulent])
    counts = np.zeros((2, 2))
    for _ in range(_MAX_ITERATIONS):
        weights = (posteriors + 1e-12) / (posteriors + 1e-12).sum(axis=0)
        means = weights.T @ features
        variances = np.maximum(weights.T @ features**2 - means**2, _MIN_VARIANCE)
        transitions = counts + 1 + _STICKINESS * np.eye(2)
        transitions /= transitions.sum(axis=1, keepdims=True)
        # The features are highly correlated, so average over them to count as one observation.
        deviance = (
            (features[:, None] - means) ** 2 / variances + np.log(variances)
        ).mean(axis=2)
        likelihoods = np.exp((deviance.min(axis=1, keepdims=True) - deviance) / 2)
        previous, (posteriors, counts) = posteriors, _forward_backward(
            likelihoods, transitions
        )
        if converged := bool(np.abs(posteriors - previous).max() < _TOLERANCE):
            break
    order = np.argsort(means[:, :2].sum(axis=1), kind="stable")
    return likelihoods[:, order], transitions[np.ix_(order, order)], converged


def _forward_backward(
    likelihoods: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the daily posterior state probabilities and the expected transition counts."""
    forward = np.empty(likelihoods.shape)
    backward = np.ones(likelihoods.shape)
    scaled = likelihoods.copy()
    prior = np.full(2, 0.5)
    for day in range(len(scaled)):
        scaled[day] /= prior @ scaled[day]
        forward[day] = prior * scaled[day]
        prior = forward[day] @ transitions
    for day in reversed(range(1, len(scaled))):
        backward[day - 1] = transitions @ (scaled[day] * backward[day])
    return forward * backward, transitions * (forward[:-1].T @ (scaled * backward)[1:])


def _viterbi_path(likelihoods: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Return the most likely state sequence, which is more stable than a per-day argmax."""
    scores, backpointers = likelihoods[0], []
    for likelihood in likelihoods[1:]:
        candidate_scores = scores[:, None] / scores.max() * transitions
        backpointers.append(candidate_scores.argmax(axis=0))
        scores = candidate_scores.max(axis=0) * likelihood
    path = [scores.argmax()]
    for prev_states in reversed(backpointers):
        path.append(prev_states[path[-1]])
    return path[::-1]
