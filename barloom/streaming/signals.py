"""Incrementally update a table of screen signals as bars arrive in a directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barloom.functions.periods import date_range_filter, collect_periods
from barloom.operators.features import silver_bars
from barloom.plans.history import History, lifespan_table, extend_lifespans
from barloom.plans.loads import Load
from barloom.plans.refresh import restate_signals
from barloom.schemas import BAR_KEY
from barloom.sources.bar_table import BarChanges
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.landing import Landing
from barloom.streaming.batches import start_table_stream


def stream_signals(
    landing: Landing, table: KeyedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Stream bronze bars from a directory, inserting, rescoring and deleting the affected signals.

    History for the window frames is read from the same directory, so no copy is stored. Files
    with no dates near those of the batch are skipped.
    """
    lifespans = lifespan_table(table)

    def read_bars(periods: Collection[int]) -> DataFrame:
        return landing.read(table.spark).filter(date_range_filter(periods))

    def process_batch(batch: DataFrame, load: Load) -> None:
        changed_keys = silver_bars(batch).select(*BAR_KEY)
        if periods := collect_periods(changed_keys):
            extend_lifespans(lifespans, changed_keys, load.tag)
            first_period, last_period = (
                lifespans.read()
                .agg(F.min("first_period"), F.max("last_period"))
                .first()
            )
            history = History(
                read_bars, range(first_period, last_period + 1), lifespans.read
            )
            restate_signals(table, history, BarChanges(changed_keys, periods), load.tag)

    return start_table_stream(
        landing.stream(table.spark), table, checkpoint, process_batch, every
    )
