"""Multivariate outlier detection on daily features."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, covar_samp, lit

from barloom.functions.moments import variance_or_null
from barloom.operators.features import SCALE_FREE_FEATURES
from barloom.sources.scratch import materialize

# A correlation matrix with an eigenvalue below this is numerically singular.
_SINGULARITY_TOLERANCE = 1e-13


def feature_outliers(gold: DataFrame, cutoff: date, threshold: float = 25) -> DataFrame:
    """Score days on or after ``cutoff`` by their squared Mahalanobis distance from earlier days."""
    df = materialize(
        gold.select("ticker", "dt", *SCALE_FREE_FEATURES).dropna(), "complete-rows"
    )
    score = _squared_mahalanobis_distance(df.filter(col("dt") < lit(cutoff)))
    return (
        df.filter(col("dt") >= lit(cutoff))
        .select("ticker", "dt", score.alias("score"))
        .withColumn("flagged", col("score") > threshold)
    )


def _squared_mahalanobis_distance(training: DataFrame) -> Column:
    """Return the squared distance as a sum of squares, or null if the covariance is singular."""
    features = SCALE_FREE_FEATURES
    tril_idx = np.tril_indices(len(features))
    means, variances, covariances = training.agg(
        array(*map(avg, features)),
        array(*map(variance_or_null, features)),
        array(
            *(
                covar_samp(features[row], features[column])
                for row, column in zip(*tril_idx)
            )
        ),
    ).first()
    null_score = lit(None).cast("double")
    if not all(variances):
        return null_score
    covariance = np.zeros((len(features), len(features)))
    covariance[tril_idx] = covariances
    stddevs = np.sqrt(covariance.diagonal())
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance / np.outer(stddevs, stddevs), UPLO="L"
    )
    if eigenvalues[0] < _SINGULARITY_TOLERANCE:
        return null_score
    centred = [col(name) - mean for name, mean in zip(features, means)]
    whitening = (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
    whitened = (
        sum(x * weight for x, weight in zip(centred, row)) for row in whitening.tolist()
    )
    return sum(component**2 for component in whitened)
