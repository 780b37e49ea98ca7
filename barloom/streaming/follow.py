"""Run the summary streams over a warehouse's bronze tables.

Each call returns its table once the stream has caught up. With ``every`` it runs until stopped.
"""

from functools import partial

from pyspark.sql import DataFrame

from barloom.functions.periods import collect_periods
from barloom.operators.features import GOLD_INDICATORS
from barloom.operators.quote_log import quote_day, features_with_validity
from barloom.plans.history import History, lifespan_table
from barloom.plans.loads import Load
from barloom.plans.refresh import refresh_signals, signal_table
from barloom.schemas import BRONZE_QUOTES
from barloom.sources.bar_table import BarChanges
from barloom.sources.files import SEAL
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.landing import Landing
from barloom.sources.warehouse import Warehouse
from barloom.streaming import quotes
from barloom.streaming.batches import start_stream

QUOTE_SUMMARIES = {
    "board": (quotes.board_table, quotes.stream_board),
    "candles": (quotes.candle_table, quotes.stream_candles),
    "sessions": (quotes.session_table, quotes.stream_sessions),
    "alerts": (quotes.alert_table, quotes.stream_move_alerts),
}

_POLL_SECONDS = 5


def follow_quotes(
    warehouse: Warehouse, summary: str, every: str | None = None
) -> KeyedTable:
    """Incrementally update one of the `QUOTE_SUMMARIES`. Alerts pick up bars as they are loaded.

    A file stream treats compacted files as new data. Each generation of the log therefore has its
    own summary table, and the stream restarts on the new generation when one appears.
    """
    while True:
        open_table, start_query = QUOTE_SUMMARIES[summary]
        generation = warehouse.quotes_generation()
        table = open_table(
            warehouse.spark, f"{warehouse.root}/gold/{summary}/{generation}"
        )
        if summary == "alerts":
            start_query = partial(
                start_query, basis=partial(_read_alert_baselines, warehouse, table)
            )
        quote_stream = Landing(warehouse.quotes_folder, BRONZE_QUOTES).stream(
            warehouse.spark
        )
        query = start_query(
            quote_stream,
            table,
            f"{warehouse.root}/checkpoints/{summary}/{generation}",
            every,
        )
        while warehouse.quotes_generation() == generation:
            if query.awaitTermination(_POLL_SECONDS):
                return table
        query.stop()


def follow_signals(warehouse: Warehouse, every: str | None = None) -> KeyedTable:
    """Refresh the signals whenever a load or correction appears in the bar table's commit log."""
    table = signal_table(warehouse.spark, f"{warehouse.root}/gold/signals")
    commit_stream = warehouse.spark.readStream.text(
        f"{warehouse.bar_table.commits.path}/*/{SEAL}"
    )

    def process_batch(batch: DataFrame, load: Load) -> None:
        refresh_signals(warehouse, table)

    start_stream(
        commit_stream, f"{warehouse.root}/checkpoints/signals", process_batch, every
    ).awaitTermination()
    return table


def _read_alert_baselines(
    warehouse: Warehouse, alerts: KeyedTable, batch: DataFrame
) -> DataFrame:
    """Return closes and volatilities for only the tickers and days that a quote batch needs."""
    ticker_days = batch.select("ticker", quote_day()).distinct()
    history = History.of(warehouse.bar_table, lifespan_table(alerts))
    lookback_rows = GOLD_INDICATORS["vol_20d"].lookback + 1
    return features_with_validity(
        history.around(
            BarChanges(ticker_days, collect_periods(ticker_days)), lookback_rows
        ),
        ["vol_20d"],
    )
