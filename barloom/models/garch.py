"""Per-ticker GARCH(1, 1) model of volatility clustering."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, size

from barloom.functions.series import collect_return_series, row_slices

_RESULT_COLUMNS = ["base_var", "alpha", "beta", "loss", "next_vol"]
_GRID_STEPS = 20
_REFINEMENTS = 6
_MAX_PERSISTENCE = 0.999


def fit_garch(returns: DataFrame, min_returns: int = 250) -> DataFrame:
    """Fit ``alpha`` and ``beta`` by Gaussian likelihood and forecast the next bar's volatility.

    Uses variance targeting: the long-run variance is fixed at the ticker's return variance,
    ``base_var``. The likelihood can have several local optima, so an exhaustive coarse grid search
    runs before the best point is refined.
    """

    @pandas_udf(", ".join(f"{name} double" for name in _RESULT_COLUMNS))
    def fit_udf(series: pd.Series) -> pd.DataFrame:
        length_order = np.argsort(-series.map(len).to_numpy())
        results = np.empty((len(series), len(_RESULT_COLUMNS)))
        for batch in row_slices(len(series), height=64):
            results[length_order[batch]] = _fit(
                series.iloc[length_order[batch]].tolist()
            )
        return pd.DataFrame(results, columns=_RESULT_COLUMNS)

    return (
        collect_return_series(returns, min_returns)
        .withColumn("fit", fit_udf("ret"))
        .select("ticker", size("ret").cast("long").alias("return_count"), "fit.*")
    )


def _fit(series: list[np.ndarray]) -> np.ndarray:
    """Run a vectorised fit over a batch of series sorted by descending length.

    Variances are normalised by ``base_var`` during the fit.
    """
    lengths = np.array([len(values) for values in series])
    base_var = np.array([values.var() for values in series])
    shocks = np.zeros((lengths[0], len(series), 1))
    for series_idx, values in enumerate(series):
        shocks[: len(values), series_idx, 0] = (values - values.mean()) ** 2 / base_var[
            series_idx
        ]

    grid = [(a, b) for a in range(_GRID_STEPS) for b in range(_GRID_STEPS - a)]
    neighbours = np.array([(a, b) for a in (0, -1, 1) for b in (0, -1, 1)])
    stages = [
        np.array(grid),
        *(neighbours / 2**level for level in range(1, _REFINEMENTS + 1)),
    ]
    best_params = np.zeros((len(series), 2))
    rows = np.arange(len(series))
    for offsets in stages:
        candidates = best_params[:, None] + offsets / _GRID_STEPS
        is_feasible = (candidates.min(axis=2) >= 0) & (
            candidates.sum(axis=2) <= _MAX_PERSISTENCE
        )
        candidates = np.where(is_feasible[..., None], candidates, best_params[:, None])
        losses, last_variances = _losses(
            shocks, lengths, *np.moveaxis(candidates, 2, 0).copy()
        )
        best_idx = rows, losses.argmin(axis=1)
        best_params = candidates[best_idx]
    next_vol = np.sqrt(last_variances[best_idx] * base_var)
    return np.column_stack(
        [base_var, best_params, losses[best_idx] + np.log(base_var), next_vol]
    )


def _losses(
    shocks: np.ndarray, lengths: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean loss and final variance for each series and (alpha, beta) candidate."""
    omega = 1 - alpha - beta
    variance = np.ones(alpha.shape)
    total_loss = np.zeros(alpha.shape)
    active_counts = np.searchsorted(-lengths, -np.arange(len(shocks)))
    for shock, n_active in zip(shocks, active_counts):
        active_var = variance[:n_active]
        shock = shock[:n_active]
        total_loss[:n_active] += np.log(active_var) + shock / active_var
        active_var *= beta[:n_active]
        active_var += omega[:n_active] + alpha[:n_active] * shock
    return total_loss / lengths[:, None], variance
