"""Stock screens over features computed from the snapshot's stored bars."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import screens
from barloom.queries.snapshot import Snapshot


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest feature rows across all tickers.

    The limit is global; use `latest_per_ticker` for the latest row of each ticker.
    """
    return screens.latest_features(Snapshot(spark, data_dir).silver())


def latest_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close, RSI and volatility of the six latest bars."""
    return screens.latest_sample(Snapshot(spark, data_dir).silver())


def rsi_overbought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a ticker's RSI was above 70, newest first.

    A ticker whose price only rises has a null RSI, so it never appears.
    """
    return screens.overbought(Snapshot(spark, data_dir).gold())


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with a volume z-score above 2, highest first."""
    return screens.volume_anomalies(Snapshot(spark, data_dir).gold())


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which the 50-bar and 200-bar moving averages crossed."""
    return screens.ma_crossovers(Snapshot(spark, data_dir).gold())


def overbought_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive overbought days into episodes.

    Each episode reports its length, peak RSI, return and volume anomaly count, and is ``ongoing``
    if it includes the ticker's latest bar.
    """
    return screens.overbought_episodes(Snapshot(spark, data_dir).gold())


def overbought_after_volume_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the ticker was overbought within two weeks after each volume anomaly."""
    return screens.overbought_after_volume_spike(Snapshot(spark, data_dir).gold())


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize 1-, 5- and 20-bar forward returns per signal, with all days as a baseline.

    A screen is only informative if its results differ from the baseline signal ``all``.
    """
    return screens.signal_forward_returns(Snapshot(spark, data_dir).gold())
