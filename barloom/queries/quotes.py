"""Reports on the snapshot's quote log and on the calls made to the quote feed."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import quote_log
from barloom.plans.catalog import publish_clean_quotes
from barloom.queries.snapshot import Snapshot
from barloom.sources.warehouse import trial_warehouse


def silver_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean quotes and return each deduplicated quote with its ``verdict``.

    A quote is ``unusable`` if it has a non-positive price or negative volume, a ``spike`` if its
    price is over twice or under half the median of neighbouring quotes, and otherwise ``clean``.
    """
    with trial_warehouse(spark, quotes=Snapshot(spark, data_dir).quotes()) as warehouse:
        return publish_clean_quotes(warehouse)


def quotes_bars_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily prices from the quote feed with bars from the history feed.

    A large ``close_gap``, or quotes outside the bar's range, mean that one of the feeds is wrong.
    """
    snapshot = Snapshot(spark, data_dir)
    return quote_log.reconcile_with_bars(snapshot.quotes(), snapshot.silver())


def quotes_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each quote to the features of the most recent prior trading day.

    The same-day bar is excluded to avoid look-ahead bias.
    """
    snapshot = Snapshot(spark, data_dir)
    return quote_log.quotes_with_features(snapshot.quotes(), snapshot.silver())


def quotes_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quote-to-quote returns, rolling volatility and a moving average."""
    return quote_log.rolling_quote_features(Snapshot(spark, data_dir).quotes())


def quoted_tickers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tickers quoted per day and per trailing week."""
    return quote_log.estimate_distinct_tickers(Snapshot(spark, data_dir).quotes())


def heavy_tickers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: tickers that account for at least 1% of calls to the quote feed."""
    return quote_log.find_heavy_hitters(Snapshot(spark, data_dir).quote_payloads())
