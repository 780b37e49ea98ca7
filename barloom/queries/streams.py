"""Queries that run each streaming job against a replay of a snapshot table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barloom.operators.quote_rollups import flag_frozen_sessions
from barloom.plans.refresh import signal_table, store_features
from barloom.queries.snapshot import Snapshot
from barloom.schemas import BAR_COLUMNS
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.landing import Landing
from barloom.sources.scratch import make_scratch_folder
from barloom.sources.warehouse import Warehouse, trial_warehouse
from barloom.streaming import ingest, quotes, signals
from barloom.streaming.replay import replay


def quotes_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quote payloads from landed JSON files into an empty quote log, and return the log."""
    payloads = Snapshot(spark, data_dir).quote_payloads()
    with trial_warehouse(spark) as warehouse:
        replay(
            payloads,
            "received_at",
            _make_stream_starter(warehouse, ingest.stream_quotes),
            "json",
        )
        return warehouse.quotes().drop("loaded_at")


def bars_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed bars into a copy of the bars table, and return the table."""
    snapshot = Snapshot(spark, data_dir)
    with trial_warehouse(spark, bars=snapshot.bars()) as warehouse:
        replay(
            snapshot.bar_history(),
            "arrival_seq",
            _make_stream_starter(warehouse, ingest.stream_bars),
        )
        return warehouse.bar_table.read_files().select(*BAR_COLUMNS)


def features_stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored features as landed bars stream in, and return the features."""
    snapshot = Snapshot(spark, data_dir)
    with trial_warehouse(spark, bars=snapshot.bars()) as warehouse:
        store_features(warehouse)
        start_stream = _make_stream_starter(warehouse, ingest.stream_bars_and_features)
        replay(snapshot.bar_history(), "arrival_seq", start_stream)
        return warehouse.stored_features.read()


def screens_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the screen signals while replaying the bars in load order.

    A late-arriving bar changes the window frames of subsequent bars, so it can add, rescore or
    retract their signals.
    """
    table = signal_table(spark, make_scratch_folder(spark, "signals"))
    replay(
        Snapshot(spark, data_dir).bars(),
        "loaded_at",
        lambda landing, checkpoint: signals.stream_signals(landing, table, checkpoint),
    )
    return table.read()


def quotes_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid quote for each ticker.

    A late-arriving quote is counted but never overwrites a newer one.
    """
    table = quotes.board_table(spark, make_scratch_folder(spark, "board"))
    return _replay_quote_log(Snapshot(spark, data_dir), table, quotes.stream_board)


def quotes_stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quotes into five-minute price candles.

    A late-arriving quote updates its candle regardless of the candle's age.
    """
    table = quotes.candle_table(spark, make_scratch_folder(spark, "candles"))
    candles = _replay_quote_log(Snapshot(spark, data_dir), table, quotes.stream_candles)
    return candles.drop("dt", "open_ts", "close_ts")


def quotes_stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each ticker's quotes to detect polling outages and stale prices.

    A gap of over 30 minutes ends a session. A session is ``frozen`` if it has ten or more quotes,
    all at the same price.
    """
    table = quotes.session_table(spark, make_scratch_folder(spark, "sessions"))
    return flag_frozen_sessions(
        _replay_quote_log(Snapshot(spark, data_dir), table, quotes.stream_sessions)
    )


def quotes_stream_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per ticker and day with a large price move.

    A quote triggers an alert if its move from the prior close exceeds three times the volatility.
    """
    snapshot = Snapshot(spark, data_dir)
    table = quotes.alert_table(spark, make_scratch_folder(spark, "alerts"))
    baseline = quotes.alert_basis(snapshot.silver())
    stream_fn = partial(quotes.stream_move_alerts, basis=lambda batch: baseline)
    return _replay_quote_log(snapshot, table, stream_fn)


def _make_stream_starter(
    target: Warehouse | KeyedTable, stream_fn: Callable[..., StreamingQuery]
) -> Callable[[Landing, str], StreamingQuery]:
    return lambda landing, checkpoint: stream_fn(
        landing.stream(target.spark), target, checkpoint
    )


def _replay_quote_log(
    snapshot: Snapshot, table: KeyedTable, stream_fn: Callable[..., StreamingQuery]
) -> DataFrame:
    """Replay the quote log in load order, including late-arriving quotes, and return the table."""
    replay(snapshot.quotes(), "loaded_at", _make_stream_starter(table, stream_fn))
    return table.read()
