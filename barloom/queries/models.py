"""Models fitted to the snapshot's stored bars."""

from pyspark.sql import DataFrame, SparkSession

from barloom.models import clusters, factor, forecasts, garch, outliers, regimes
from barloom.queries.defaults import MODEL_CUTOFF
from barloom.queries.snapshot import Snapshot


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's loading on the dominant common factor in daily returns.

    ``explained_share`` is the fraction of total variance explained by that factor.
    """
    return factor.market_factor(Snapshot(spark, data_dir).returns())


def next_bar_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher next close on out-of-sample days."""
    return forecasts.next_bar_direction(Snapshot(spark, data_dir).gold(), MODEL_CUTOFF)


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast volatility over the next 20 bars on out-of-sample days."""
    return forecasts.volatility_forecast(Snapshot(spark, data_dir).gold(), MODEL_CUTOFF)


def volatility_forecast_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast as in `volatility_forecast`, with mean reversion to each ticker's own baseline."""
    gold_df = Snapshot(spark, data_dir).gold()
    return forecasts.volatility_forecast(gold_df, MODEL_CUTOFF, anchored=True)


def ticker_garch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per ticker and forecast volatility for the next bar."""
    return garch.fit_garch(Snapshot(spark, data_dir).returns())


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into eight groups by return, volatility, liquidity and overbought rate."""
    return clusters.cluster_tickers(
        clusters.ticker_profiles(Snapshot(spark, data_dir).gold())
    )


def feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate outlier score for each out-of-sample day's features.

    ``score`` is the squared Mahalanobis distance from the training data. Rows scoring above 25 are
    ``flagged``.
    """
    return outliers.feature_outliers(Snapshot(spark, data_dir).gold(), MODEL_CUTOFF)


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trading day with its market regime, calm or turbulent."""
    return regimes.market_regimes(Snapshot(spark, data_dir).gold())
