"""Silver and gold layers and additional per-ticker metrics, from the snapshot's stored bars."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import features, trends
from barloom.plans.export import export_features, read_export
from barloom.queries.defaults import LOAD_END, LOAD_START
from barloom.queries.snapshot import Snapshot
from barloom.sources.scratch import make_scratch_folder


def silver_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver layer: the usable bars from which all features are computed."""
    return Snapshot(spark, data_dir).silver()


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all nine features for each silver bar."""
    return Snapshot(spark, data_dir).gold()


def gold_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the features sorted by ticker and date, and read them back with row numbers."""
    path = f"{make_scratch_folder(spark, 'export')}/features"
    export_features(Snapshot(spark, data_dir).silver(), path)
    return read_export(spark, path)


def ret_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 1-bar return."""
    return _select_feature(spark, data_dir, "ret_1d")


def ret_5d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-bar return."""
    return _select_feature(spark, data_dir, "ret_5d")


def ret_20d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar return."""
    return _select_feature(spark, data_dir, "ret_20d")


def vol_20d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility as the sample standard deviation of the last 20 one-bar returns."""
    return _select_feature(spark, data_dir, "vol_20d")


def ma_50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50-bar simple moving average of the close."""
    return _select_feature(spark, data_dir, "ma_50")


def ma_200(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 200-bar simple moving average of the close."""
    return _select_feature(spark, data_dir, "ma_200")


def vwap_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-bar volume-weighted average closing price (VWAP)."""
    return _select_feature(spark, data_dir, "vwap_10")


def vol_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume z-score over a rolling 20-bar window."""
    return _select_feature(spark, data_dir, "vol_zscore")


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI)."""
    return _select_feature(spark, data_dir, "rsi_14")


def rsi_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average gain and average loss used in each bar's RSI."""
    return features.gain_loss_means(Snapshot(spark, data_dir).silver())


def latest_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feature row for each ticker."""
    return features.latest_per_ticker(Snapshot(spark, data_dir).silver())


def watchlist_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for the watchlist tickers within the default date range."""
    snapshot = Snapshot(spark, data_dir)
    return features.features_between(
        snapshot.silver(), snapshot.watchlists(), LOAD_START, LOAD_END
    )


def live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute provisional features for the date of each ticker's latest quote.

    The quote is a proxy for that day's close, so values can change until the actual bar is loaded.
    """
    snapshot = Snapshot(spark, data_dir)
    return features.live_features(snapshot.silver(), snapshot.quotes())


def features_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six feature families over windows of one trading week, month and year."""
    return features.features_by_length(Snapshot(spark, data_dir).silver())


def high_low_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features based on high and low: true range, typical price and 52-week range."""
    return features.high_low_features(Snapshot(spark, data_dir).silver())


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar exponential moving averages, MACD and its signal line."""
    return trends.ema_macd(Snapshot(spark, data_dir).silver())


def rsi_wilder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wilder's smoothed RSI alongside the published ``rsi_14``."""
    return trends.rsi_wilder(Snapshot(spark, data_dir).silver())


def bars_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to weekly and monthly bars and compute their returns."""
    return trends.resample(Snapshot(spark, data_dir).silver())


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates."""
    return trends.max_drawdown(Snapshot(spark, data_dir).silver())


def volume_baseline_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's baseline volume, clipping the spikes it is used to measure."""
    return trends.clipped_volume_baseline(Snapshot(spark, data_dir).silver())


def _select_feature(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Select one feature. Column pruning leaves only its windows in the query plan."""
    return gold_features(spark, data_dir).select("ticker", "dt", name)
