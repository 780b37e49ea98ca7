"""Cross-sectional market analytics over the snapshot's stored bars."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import (
    comovement,
    correlations,
    market,
    portfolios,
    similar_pairs,
)
from barloom.queries.snapshot import Snapshot


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth: advancers, decliners, trend, screen matches and volume.

    ``advance_line`` is the cumulative sum of advancers minus decliners.
    """
    return market.market_breadth(Snapshot(spark, data_dir).gold())


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market.top_movers(Snapshot(spark, data_dir).silver())


def daily_feature_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and standardise momentum, volatility and RSI across tickers for each day."""
    return market.feature_ranks(Snapshot(spark, data_dir).silver())


def feature_predictive_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's daily rank correlation with next-bar returns across tickers.

    ``rank_corr`` is Spearman's correlation. A useful feature keeps the same sign from day to day.
    """
    return market.feature_predictive_power(Snapshot(spark, data_dir).silver())


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's market beta over a rolling window of 60 returns."""
    return market.rolling_beta(Snapshot(spark, data_dir).returns())


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's covariance and correlation matrices, one row per ticker pair."""
    snapshot = Snapshot(spark, data_dir)
    return correlations.watchlist_correlations(snapshot.silver(), snapshot.watchlists())


def watchlist_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily value at risk and expected shortfall per watchlist from its prior 250 days."""
    snapshot = Snapshot(spark, data_dir)
    return portfolios.watchlist_value_at_risk(snapshot.silver(), snapshot.watchlists())


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest quintile portfolios sorted by 20-bar return, rebalanced monthly and valued daily.

    Portfolio 1 holds the bottom quintile of tickers and portfolio 5 the top.
    """
    return portfolios.momentum_backtest(Snapshot(spark, data_dir).silver())


def comoving_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers with highly correlated returns, such as share classes or symbol aliases."""
    return comovement.comoving_groups(Snapshot(spark, data_dir).returns())


def comoving_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated ticker pairs by hashing, which may miss a few pairs."""
    return similar_pairs.comoving_pairs(Snapshot(spark, data_dir).returns())
