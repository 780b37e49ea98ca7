"""Each ticker's history as arrays in one row, for recurrences and linear algebra.

Bars are unique on ticker and date, so the date range bounds the length of every array. NumPy then
processes one Arrow batch of tickers at a time.
"""

from collections.abc import Sequence
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    pandas_udf,
    size,
    sort_array,
    struct,
    unix_date,
)

from barloom.sources.scratch import materialize

_MIN_BLOCK_SERIES = 512
_MAX_BLOCK_CELLS = 6_000_000


def collect_series(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ticker, with ``dt`` and each of ``columns`` as an array sorted by date."""
    history = sort_array(collect_list(struct("dt", *columns))).alias("history")
    return (
        df.groupBy("ticker")
        .agg(history)
        .select("ticker", *(col(f"history.{name}") for name in ("dt", *columns)))
    )


def collect_return_series(
    returns: DataFrame, min_returns: int, varying: bool = True
) -> DataFrame:
    """Collect ``ret`` and epoch ``day`` arrays for tickers with at least ``min_returns`` returns.

    If ``varying`` is true, tickers with constant returns are excluded.
    """
    series = collect_series(
        returns.withColumn("day", unix_date("dt")), "day", "ret"
    ).drop("dt")
    series = series.where(size("ret") >= min_returns)
    return series.where(array_min("ret") < array_max("ret")) if varying else series


def unit_series(returns: DataFrame, min_returns: int = 60) -> DataFrame:
    """Mean-centre and L2-normalize `collect_return_series` output, and materialize it for reuse."""

    @pandas_udf("array<double>")
    def normalize(series: pd.Series) -> pd.Series:
        centred = (values - values.mean() for values in series)
        return pd.Series([values / np.linalg.norm(values) for values in centred])

    series = collect_return_series(returns, min_returns)
    return materialize(series.withColumn("ret", normalize("ret")), "unit-series")


def exponential_moving_average(
    values: np.ndarray, lengths: np.ndarray, alpha: float
) -> np.ndarray:
    """Compute the EMA of multiple concatenated series, seeding each with its first value."""
    longest_first = np.argsort(-lengths)
    starts = (np.cumsum(lengths) - lengths)[longest_first]
    steps = np.arange(1, lengths.max(initial=0))
    active_counts = np.searchsorted(-lengths[longest_first], -steps)
    averages = values.astype(float)
    for step, num_active in zip(steps, active_counts):
        indices = starts[:num_active] + step
        previous = averages[indices - 1]
        averages[indices] = previous + alpha * (averages[indices] - previous)
    return averages


def series_per_block(spark: SparkSession, num_tickers: int, num_days: int) -> int:
    """Choose the number of series per block, given that each task loads two blocks as matrices.

    Series are replicated once per block, so blocks are as large as memory and parallelism allow.
    """
    size_for_parallelism = ceil(
        num_tickers / sqrt(2 * spark.sparkContext.defaultParallelism)
    )
    return min(
        max(size_for_parallelism, _MIN_BLOCK_SERIES), ceil(_MAX_BLOCK_CELLS / num_days)
    )


def row_slices(num_rows: int, height: int = 512) -> list[slice]:
    """Split ``num_rows`` into slices of ``height`` rows to keep intermediate matrices small."""
    return [slice(start, start + height) for start in range(0, num_rows, height)]


def build_calendar(days: Sequence[np.ndarray]) -> np.ndarray:
    """Return the sorted distinct epoch days across all series."""
    all_days = np.concatenate(list(days))
    return np.flatnonzero(np.bincount(all_days - all_days.min())) + all_days.min()


def align_to_calendar(
    days: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    calendar: np.ndarray,
    fill: float = 0,
) -> np.ndarray:
    """Build a matrix with one row per series and one column per day of the sorted ``calendar``."""
    matrix = np.full((len(days), len(calendar)), fill, dtype=float)
    row_idx = np.repeat(
        np.arange(len(days)), [len(series_days) for series_days in days]
    )
    all_days = np.concatenate(list(days))
    col_idx = np.searchsorted(calendar, all_days).clip(max=len(calendar) - 1)
    in_calendar = calendar[col_idx] == all_days
    matrix[row_idx[in_calendar], col_idx[in_calendar]] = np.concatenate(list(values))[
        in_calendar
    ]
    return matrix
