"""Loads and corrections, run against a temporary copy of the snapshot's bronze tables."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barloom.operators.bar_feed import check_bars, validate_history_files
from barloom.operators.corporate_actions import corporate_actions
from barloom.operators.quote_feed import check_quotes
from barloom.operators.selection import keep_tickers
from barloom.plans.corrections import (
    rebuild_histories,
    rescale_bars,
    upsert_latest_bars,
)
from barloom.plans.loads import Load, load_bars, load_quotes, load_whole_downloads
from barloom.plans.refresh import refresh_features, store_features
from barloom.queries import feeds
from barloom.queries.defaults import LOAD_END
from barloom.queries.snapshot import Snapshot
from barloom.schemas import BAR_COLUMNS, BAR_KEY
from barloom.sources.landing import Landing
from barloom.sources.scratch import make_scratch_folder
from barloom.sources.warehouse import trial_warehouse


def quotes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all quote payloads from landed JSON files and return the full quote log.

    Invalid payloads are quarantined. Duplicates are kept because each records a call to the feed.
    """
    snapshot = Snapshot(spark, data_dir)
    landing = Landing.quotes(make_scratch_folder(spark, "landing"))
    landing.land(snapshot.quote_payloads())
    with trial_warehouse(spark, quotes=snapshot.quotes()) as warehouse:
        load_quotes(warehouse, check_quotes(landing.read(spark)))
        return warehouse.quotes().drop("loaded_at")


def quotes_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payloads for watchlist tickers only and return the full quote log."""
    snapshot = Snapshot(spark, data_dir)
    watchlist_payloads_df = keep_tickers(
        snapshot.quote_payloads(), snapshot.watchlists()
    )
    with trial_warehouse(spark, quotes=snapshot.quotes()) as warehouse:
        load_quotes(warehouse, check_quotes(watchlist_payloads_df))
        return warehouse.quotes().drop("loaded_at")


def bars_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the watchlist tickers' bars for the date range and return the full bars table.

    Prices are adjusted first. Existing bars are never updated, so overlapping downloads are safe.
    """
    return _bars_after_loading(
        Snapshot(spark, data_dir), feeds.bars_range_scan(spark, data_dir)
    )


def bars_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the new landed bars for all tickers and dates and return the full bars table."""
    snapshot = Snapshot(spark, data_dir)
    return _bars_after_loading(snapshot, snapshot.bar_history())


def load_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows a load would insert, with the load timestamp fixed at ``LOAD_END``."""
    return Load(datetime.combine(LOAD_END, time())).stamped(
        feeds.bars_new_keys(spark, data_dir)
    )


def bars_load_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only fully valid downloads and return a summary of every download.

    One invalid bar makes the whole download suspect, so it is skipped and a later download can
    fill its dates.
    """
    snapshot = Snapshot(spark, data_dir)
    with trial_warehouse(spark, bars=snapshot.bars()) as warehouse:
        return load_whole_downloads(warehouse, check_bars(snapshot.bar_history()))


def history_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved CSV downloads and return the inserted bars.

    Each file is parsed using its own header, and invalid rows are quarantined.
    """
    snapshot = Snapshot(spark, data_dir)
    with trial_warehouse(spark, bars=snapshot.bars()) as warehouse:
        summary = load_bars(warehouse, validate_history_files(snapshot.history_files()))
        bars_df = warehouse.bar_table.read_files()
        return bars_df.filter(summary.load.wrote_row()).select(*BAR_COLUMNS)


def bars_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's latest corrections and return every bar with its ``outcome``.

    The outcome is ``inserted``, ``updated`` or ``kept``. Only inserted and updated rows get a new
    load timestamp.
    """
    snapshot = Snapshot(spark, data_dir)
    load = Load.now(spark)
    with trial_warehouse(spark, bars=snapshot.bars()) as warehouse:
        changes_df = upsert_latest_bars(
            warehouse, check_bars(snapshot.bar_history()), load
        )
        bars_df = warehouse.bar_table.read_files()
    unchanged_df = bars_df.filter(~load.wrote_row()).withColumn("outcome", lit("kept"))
    upserted_df = bars_df.filter(load.wrote_row()).join(
        changes_df.select(*BAR_KEY, "outcome"), BAR_KEY
    )
    return unchanged_df.unionByName(upserted_df).select(*BAR_COLUMNS, "outcome")


def ticker_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite fully re-downloaded ticker histories and return every bar with a ``rebuilt`` flag.

    Prices within a download share one adjustment basis, so this removes the artificial price jump
    caused by a split.
    """
    snapshot = Snapshot(spark, data_dir)
    load = Load.now(spark)
    with trial_warehouse(spark, bars=snapshot.bars()) as warehouse:
        rebuild_histories(warehouse, check_bars(snapshot.bar_history()), load)
        bars_df = warehouse.bar_table.read_files()
        return bars_df.select(*BAR_COLUMNS, load.wrote_row().alias("rebuilt"))


def bars_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending split and dividend adjustments and return every stored bar with its factor.

    Unlike a rebuild, this only needs a download spanning each action's date, not the full history.
    """
    snapshot = Snapshot(spark, data_dir)
    with trial_warehouse(spark, bars=snapshot.bars()) as warehouse:
        adjustments_df = rescale_bars(
            warehouse, corporate_actions(snapshot.bar_history())
        )
        bars_df = warehouse.bar_table.read_files().select(*BAR_COLUMNS)
    defaults = {"action_count": 0, "factor": 1.0, "rescaled": False}
    return bars_df.join(
        adjustments_df.select(*BAR_KEY, *defaults), BAR_KEY, "left"
    ).fillna(defaults)


def features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the features, load all landed bars and return the incrementally refreshed table.

    Only rows with a new bar in a window frame are recomputed; the result matches a full recompute.
    """
    snapshot = Snapshot(spark, data_dir)
    with trial_warehouse(spark, bars=snapshot.bars()) as warehouse:
        store_features(warehouse)
        load_bars(warehouse, check_bars(snapshot.bar_history()))
        refresh_features(warehouse)
        return warehouse.stored_features.read()


def features_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the features, upsert the latest bar corrections and return the updated features."""
    snapshot = Snapshot(spark, data_dir)
    with trial_warehouse(spark, bars=snapshot.bars()) as warehouse:
        store_features(warehouse)
        upsert_latest_bars(warehouse, check_bars(snapshot.bar_history()))
        return warehouse.stored_features.read()


def _bars_after_loading(snapshot: Snapshot, history: DataFrame) -> DataFrame:
    with trial_warehouse(snapshot.spark, bars=snapshot.bars()) as warehouse:
        load_bars(warehouse, check_bars(history))
        return warehouse.bar_table.read_files().select(*BAR_COLUMNS)
