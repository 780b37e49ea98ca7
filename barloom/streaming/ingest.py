"""Ingest landing files as they arrive, using the same rules as the batch loads."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barloom.operators.bar_feed import check_bars
from barloom.operators.quote_feed import QUOTE_SOURCE, check_quotes
from barloom.plans.loads import Load, load_bars, load_quotes
from barloom.plans.refresh import refresh_features
from barloom.sources.warehouse import Warehouse
from barloom.streaming.batches import start_stream


def stream_quotes(
    payloads: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = None,
    source: str = QUOTE_SOURCE,
) -> StreamingQuery:
    """Append each feed response exactly once, to either the quote log or the quarantine.

    A replayed batch reuses its load timestamp and appends only rows not yet stored with it. The log
    therefore remains a regular table that batch loads can also append to.
    """

    def process_batch(batch: DataFrame, load: Load) -> None:
        load_quotes(warehouse, check_quotes(batch, source), load)

    return start_stream(payloads, checkpoint, process_batch, every)


def stream_bars(
    history: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Insert incoming bars whose keys are not yet stored, regardless of how late they arrive."""

    def process_batch(batch: DataFrame, load: Load) -> None:
        load_bars(warehouse, check_bars(batch), load)

    return start_stream(history, checkpoint, process_batch, every)


def stream_bars_and_features(
    history: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Ingest bars like `stream_bars`, and refresh the materialized features after each batch.

    If an attempt fails between writing the bars and refreshing the features, the retry catches up.
    """

    def process_batch(batch: DataFrame, load: Load) -> None:
        load_bars(warehouse, check_bars(batch), load)
        refresh_features(warehouse)

    return start_stream(history, checkpoint, process_batch, every)
