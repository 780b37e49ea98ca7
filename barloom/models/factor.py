"""Estimate the market factor as the first principal component of all tickers' returns."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit, pandas_udf

from barloom.functions.series import (
    build_calendar,
    align_to_calendar,
    row_slices,
    unit_series,
)

# Up to this many trading days, the full day-by-day Gram matrix is computed in a single pass.
ONE_PASS_DAYS = 1500

_NEW_DIRECTIONS = 16
_RETAINED_DIRECTIONS = 96
_TOLERANCE = 1e-10


def market_factor(returns: DataFrame, one_pass_days: int = ONE_PASS_DAYS) -> DataFrame:
    """Compute each ticker's market factor ``loading`` and the factor's explained variance ratio.

    The series stay on the executors. Only matrices with one row per trading day are collected, so
    their size does not depend on the number of tickers.
    """
    series = unit_series(returns)
    days = series.select(explode("day").alias("day")).distinct()
    calendar = np.sort(days.toArrow()["day"].to_numpy())
    factor = _leading_eigenvector(
        lambda directions: _gram_product(series, calendar, directions),
        len(calendar),
        one_pass_days,
    )

    @pandas_udf("double")
    def compute_loading(day: pd.Series, ret: pd.Series) -> pd.Series:
        weights = (
            factor[np.searchsorted(calendar, ticker_days)] for ticker_days in day
        )
        products = list(map(np.dot, ret, weights))
        return pd.Series(products).clip(-1, 1)

    loadings = series.select(
        "ticker",
        F.size("ret").cast("long").alias("return_count"),
        compute_loading("day", "ret").alias("loading"),
    )
    loading_sum, explained_share = loadings.agg(
        F.sum("loading"), avg(col("loading") ** 2)
    ).first()
    sign = -1 if (loading_sum or 0) < 0 else 1
    return loadings.withColumns(
        {
            "loading": sign * col("loading"),
            "explained_share": lit(explained_share).cast("double"),
        }
    )


def _gram_product(
    series: DataFrame, calendar: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ directions``, where ``A`` has a row per series and a column per day."""

    def compute_partial_products(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        total = np.zeros(directions.shape)
        for batch in batches:
            for row_slice in row_slices(len(batch), height=256):
                slice_calendar = build_calendar(batch.day[row_slice])
                matrix = align_to_calendar(
                    batch.day[row_slice], batch.ret[row_slice], slice_calendar
                )
                day_indices = np.searchsorted(calendar, slice_calendar)
                total[day_indices] += matrix.T @ (matrix @ directions[day_indices])
        blocks = [total[days].ravel() for days in row_slices(len(calendar), height=64)]
        yield pd.DataFrame({"piece": range(len(blocks)), "product": blocks})

    total = vector_to_array(Summarizer.sum(array_to_vector(col("product"))))
    block_sums = (
        series.select("day", "ret")
        .mapInPandas(compute_partial_products, "piece long, product array<double>")
        .groupBy("piece")
        .agg(total.alias("product"))
        .toArrow()
        .sort_by("piece")
    )
    return np.concatenate(block_sums["product"].to_numpy()).reshape(directions.shape)


def _leading_eigenvector(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, one_pass_size: int
) -> np.ndarray:
    """Compute the leading eigenvector of a symmetric matrix using only matrix products.

    Small matrices are materialized in full. Larger ones use restarted block Lanczos iteration,
    expanding the subspace with the residuals of the top Ritz vectors until the leading one
    converges.
    """
    if not size:
        return np.empty(0)
    if size <= one_pass_size:
        return np.linalg.eigh(multiply(np.eye(size)))[1][:, -1]
    basis = products = np.empty((size, 0))
    residuals = np.random.default_rng(0).standard_normal((size, _NEW_DIRECTIONS))
    while True:
        new_directions = np.linalg.qr(np.hstack([basis, residuals]))[0][
            :, basis.shape[1] :
        ]
        basis = np.hstack([basis, new_directions])
        products = np.hstack([products, multiply(new_directions)])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ products)
        eigvals = eigvals[-_RETAINED_DIRECTIONS:]
        eigvecs = eigvecs[:, -_RETAINED_DIRECTIONS:]
        basis = basis @ eigvecs
        products = products @ eigvecs
        residuals = (products - basis * eigvals)[:, -_NEW_DIRECTIONS:]
        if np.linalg.norm(residuals[:, -1]) <= _TOLERANCE * eigvals[-1]:
            return basis[:, -1]
