"""Covariance and correlation matrices for watchlists."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barloom.functions.series import (
    build_calendar,
    align_to_calendar,
    collect_return_series,
)
from barloom.functions.skew import salted_join, split_into_tiles
from barloom.operators.features import daily_returns
from barloom.operators.selection import keep_tickers
from barloom.schemas import DOUBLE, INT, LONG, TEXT, build_schema

CORRELATIONS_SCHEMA = build_schema(
    list_id=LONG,
    ticker_a=TEXT,
    ticker_b=TEXT,
    common_days=INT,
    covariance=DOUBLE,
    correlation=DOUBLE,
)

# Each joined row holds an entire series, so use far fewer rows per task than the default.
_SERIES_PER_TASK = 10_000


def watchlist_correlations(
    silver: DataFrame, watchlists: DataFrame, min_days: int = 60, part_size: int = 256
) -> DataFrame:
    """Compute pairwise covariance and correlation within each watchlist over common trading days.

    Only the bars of watchlist tickers are shuffled. Each series is shuffled once per list rather
    than once per pair, and large lists are split into tiles.
    """
    entries = (
        watchlists.where("ticker IS NOT NULL").select("list_id", "ticker").distinct()
    )
    tiles = split_into_tiles(entries, ["list_id"], "ticker", part_size)
    returns = daily_returns(keep_tickers(silver, watchlists))
    series = collect_return_series(returns, min_days, varying=False)
    tiled_series = salted_join(
        tiles, series, ["ticker"], rows_per_task=_SERIES_PER_TASK
    )

    def correlate(tile: pd.DataFrame) -> pd.DataFrame:
        return _correlate_tile(tile.sort_values("ticker", ignore_index=True), min_days)

    by_tile = tiled_series.groupBy("list_id", "low_part", "high_part")
    return by_tile.applyInPandas(correlate, CORRELATIONS_SCHEMA)


def _correlate_tile(tile: pd.DataFrame, min_days: int) -> pd.DataFrame:
    """Correlate each ticker pair assigned to a sorted tile, with ``ticker_a < ticker_b``."""
    matrix = align_to_calendar(
        tile.day, tile.ret, build_calendar(tile.day), fill=np.nan
    )
    tickers = tile.ticker.to_numpy()
    parts = tile.part.to_numpy()
    is_diagonal = tile.low_part[0] == tile.high_part[0]
    results = []
    for i, ticker in enumerate(tickers):
        other_idx = i + 1 + np.flatnonzero(is_diagonal | (parts[i + 1 :] != parts[i]))
        has_return = ~np.isnan(matrix[i])
        target = matrix[i, has_return]
        others = matrix[np.ix_(other_idx, has_return)]
        has_min_days, *statistics = _correlate(target, others, min_days)
        tickers_b = tickers[other_idx[has_min_days]]
        results.append(
            (np.full(len(tickers_b), ticker, dtype=object), tickers_b, *statistics)
        )
    columns = [tile.list_id[0], *map(np.concatenate, zip(*results))]
    return pd.DataFrame(dict(zip(CORRELATIONS_SCHEMA.names, columns)))


def _correlate(
    target: np.ndarray, others: np.ndarray, min_days: int
) -> tuple[np.ndarray, ...]:
    """Correlate ``target`` with each row of ``others`` that shares at least ``min_days`` days.

    Returns a mask of those rows, followed by their common day counts, covariances and correlations.
    """
    common_mask = ~np.isnan(others)
    has_min_days = common_mask.sum(axis=1) >= min_days
    others, common_mask = others[has_min_days], common_mask[has_min_days]
    n_days = common_mask.sum(axis=1)

    def demean(values: np.ndarray) -> np.ndarray:
        # Subtract the first value before the mean so that constant rows become exactly zero.
        first = values[np.arange(len(values)), common_mask.argmax(axis=1)]
        shifted = np.where(common_mask, values - first[:, None], 0)
        return (shifted - (shifted.sum(axis=1) / n_days)[:, None]) * common_mask

    left = demean(np.broadcast_to(target, others.shape))
    right = demean(others)
    dot_product = np.vecdot(left, right)
    with np.errstate(invalid="ignore"):
        correlation = dot_product / np.sqrt(
            np.vecdot(left, left) * np.vecdot(right, right)
        )
    return has_min_days, n_days, dot_product / (n_days - 1), correlation.clip(-1, 1)
