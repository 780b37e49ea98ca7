"""Cluster tickers with similar behaviour into peer groups."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    log1p,
    sqrt,
    stddev_samp,
)

from barloom.concurrency import run_concurrently
from barloom.functions.moments import variance_or_null
from barloom.operators.screens import is_overbought
from barloom.sources.scratch import cached, materialize

PROFILE_COLUMNS = ["mean_ret", "stddev_ret", "log_volume", "overbought_share"]

# K-means cost decreases on every iteration, so it converges to tolerance without an iteration cap.
_MAX_ITERATIONS = 2**31 - 1


def ticker_profiles(gold: DataFrame, min_returns: int = 60) -> DataFrame:
    """Compute each ticker's mean return, volatility, liquidity and fraction of overbought days."""
    return (
        gold.groupBy("ticker")
        .agg(
            count("ret_1d").alias("returns"),
            avg("ret_1d").alias("mean_ret"),
            stddev_samp("ret_1d").alias("stddev_ret"),
            log1p(avg("volume")).alias("log_volume"),
            avg(is_overbought().cast("double")).alias("overbought_share"),
        )
        .filter(col("returns") >= min_returns)
        .drop("returns")
    )


def cluster_tickers(profiles: DataFrame, k: int = 8, restarts: int = 8) -> DataFrame:
    """Add a ``cluster_id`` from k-means on the standardised profiles.

    A few outliers can lead a single run to a poor local optimum, so the best restart is used.
    """
    profiles = materialize(profiles, "profiles")
    means, stddevs = profiles.agg(
        array(*map(avg, PROFILE_COLUMNS)),
        array(*(sqrt(variance_or_null(x)) for x in PROFILE_COLUMNS)),
    ).first()
    standardised = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(PROFILE_COLUMNS, means, stddevs)
    ]
    points = profiles.withColumn("point", array(*standardised))
    centres = [row.point for row in points.select("point").distinct().take(k + 1)]
    if len(centres) > k:
        centres = _best_centres(points, k, restarts)
    return points.withColumn("cluster_id", _nearest_centre(sorted(centres))).drop(
        "point"
    )


def _best_centres(points: DataFrame, k: int, restarts: int) -> list[list[float]]:
    with cached(
        points.select(array_to_vector(col("point")).alias("features"))
    ) as vectors:

        def fit(seed: int) -> tuple[float, list[list[float]]]:
            model = KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-2).fit(
                vectors
            )
            centres = [centre.tolist() for centre in model.clusterCenters()]
            return model.summary.trainingCost, centres

        results = run_concurrently(
            points.sparkSession, *(partial(fit, seed) for seed in range(restarts))
        )
    return min(results)[1]


def _nearest_centre(centres: Sequence[Sequence[float]]) -> Column:
    distances = [
        expr(
            " + ".join(
                f"pow(point[{axis}] - ({coord!r}D), 2)"
                for axis, coord in enumerate(centre)
            )
        )
        for centre in centres
    ]
    distances = array(*distances).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")
