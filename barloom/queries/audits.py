"""Audits of the snapshot's stored data and of the impact of loading the landed bars."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import corporate_actions as actions
from barloom.operators import quality, revisions
from barloom.operators.bar_feed import check_bars
from barloom.queries.snapshot import Snapshot


def bars_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's corrections to stored bars, which a regular load ignores.

    ``blocks_repair`` flags an unusable stored bar that prevents a usable correction from loading.
    """
    snapshot = Snapshot(spark, data_dir)
    return revisions.conflict_audit(
        check_bars(snapshot.bar_history()).valid, snapshot.bars()
    )


def backfill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published feature rows that loading the late-arriving bars would restate.

    Run this before a load to warn downstream consumers that have already used these rows.
    """
    snapshot = Snapshot(spark, data_dir)
    return revisions.backfill_impact(
        check_bars(snapshot.bar_history()).valid, snapshot.bars()
    )


def features_as_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features as of each bar's load time, for backtests without look-ahead bias."""
    return revisions.features_as_loaded(Snapshot(spark, data_dir).bars())


def price_scale_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spurious returns likely caused by a stock split between two loads."""
    return quality.price_scale_breaks(Snapshot(spark, data_dir).bars())


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer splits and dividends by ticker and date from the feed's raw and adjusted closes.

    Multiply prices before ``ex_dt`` by ``ratio`` to adjust them for the action.
    """
    return actions.corporate_actions(Snapshot(spark, data_dir).bar_history())


def layer_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the bronze and silver layers for each ticker."""
    return quality.layer_quality_report(Snapshot(spark, data_dir).bars())


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing trading days that feature windows silently span.

    ``blocked_days`` counts the days that have an unusable bar and need a correction rather than a
    backfill.
    """
    return quality.bar_gaps(Snapshot(spark, data_dir).bars())


def watchlist_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness of stored bars and quotes for each watchlist ticker.

    ``days_behind`` is relative to the latest silver bar across all tickers. Tickers that were never
    loaded have nulls.
    """
    snapshot = Snapshot(spark, data_dir)
    return quality.watchlist_freshness(
        snapshot.watchlists(), snapshot.silver(), snapshot.quotes()
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly statistics for each feature to detect drift and bad loads."""
    return quality.feature_profile(Snapshot(spark, data_dir).gold())


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate yearly feature quantiles for calibrating screen thresholds."""
    return quality.feature_quantiles(Snapshot(spark, data_dir).gold())
