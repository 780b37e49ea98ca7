"""Incrementally update summaries of the quote log, accepting arbitrarily late quotes.

Each batch is aggregated, merged with only the affected stored rows, and written back in a single
commit. The tables are partitioned by day, and unaffected partitions are neither read nor written.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from barloom.functions.periods import collect_periods
from barloom.operators import quote_rollups as rollups
from barloom.operators.quote_log import features_with_validity, is_current_on_or_after
from barloom.operators.selection import day_bounds
from barloom.plans.loads import Load
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.scratch import materialize
from barloom.streaming.batches import start_table_stream

_MAX_EPOCH_DAY = 2**31 - 1


def board_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table of `stream_board`. It compacts often, as most rows change per batch."""
    return KeyedTable(
        spark, path, rollups.LATEST_QUOTES_SCHEMA, ["ticker"], compact_after=5
    )


def candle_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table of `stream_candles`."""
    return KeyedTable(
        spark,
        path,
        rollups.CANDLES_SCHEMA,
        ["dt", "ticker", "window_start"],
        period_days=1,
    )


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table of `stream_sessions`."""
    return KeyedTable(
        spark,
        path,
        rollups.SESSIONS_SCHEMA,
        ["dt", "ticker", "first_ts"],
        period_days=1,
    )


def alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table of `stream_move_alerts`."""
    return KeyedTable(
        spark, path, rollups.ALERTS_SCHEMA, ["dt", "ticker"], period_days=1
    )


def stream_board(
    quotes: DataFrame, table: KeyedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest valid quote for each ticker."""

    def process_batch(batch: DataFrame, load: Load) -> None:
        _merge_into(
            table, table.read(), rollups.board(batch), rollups.merge_board, load
        )

    return start_table_stream(quotes, table, checkpoint, process_batch, every)


def stream_candles(
    quotes: DataFrame, table: KeyedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain five-minute candles, including those whose window is still open."""

    def process_batch(batch: DataFrame, load: Load) -> None:
        existing_df = table.read(_get_day_partitions(batch))
        _merge_into(
            table, existing_df, rollups.candles(batch), rollups.merge_candles, load
        )

    return start_table_stream(quotes, table, checkpoint, process_batch, every)


def stream_sessions(
    quotes: DataFrame, table: KeyedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each ticker's polling sessions. A late quote can extend a session or merge two."""

    def process_batch(batch: DataFrame, load: Load) -> None:
        candidates_df = table.read(
            range(
                min(_get_day_partitions(batch), default=_MAX_EPOCH_DAY) - 1,
                _MAX_EPOCH_DAY,
            )
        )
        existing_df = candidates_df.join(
            batch.select("ticker").distinct(), "ticker", "left_semi"
        )
        partial_sessions = rollups.build_partial_sessions(batch)
        table.replace(
            existing_df,
            rollups.merge_sessions(
                existing_df.drop("dt").unionByName(partial_sessions)
            ),
            load.tag,
        )

    return start_table_stream(quotes, table, checkpoint, process_batch, every)


def alert_basis(silver_df: DataFrame) -> DataFrame:
    """Return the baseline closes and volatilities for `stream_move_alerts`.

    They are materialized once, sorted by date so that each batch can skip older data.
    """
    baselines_df = features_with_validity(silver_df, ["vol_20d"]).drop("volume")
    return materialize(baselines_df.sortWithinPartitions("next_dt"), "alert-basis")


def stream_move_alerts(
    quotes: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    every: str | None = None,
    *,
    basis: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Maintain one alert per ticker and day on which quotes deviate sharply from the previous close.

    ``basis`` is called with each batch and returns the `alert_basis`, or the subset the batch needs.
    """

    def process_batch(batch: DataFrame, load: Load) -> None:
        days = _get_day_partitions(batch)
        first_day, last_day = day_bounds(
            min(days, default=None), max(days, default=None)
        )
        baselines_df = basis(batch).filter(
            is_current_on_or_after(first_day) & (col("dt") < last_day)
        )
        existing_df = table.read(days)
        _merge_into(
            table,
            existing_df,
            rollups.move_alerts(batch, baselines_df),
            rollups.merge_alerts,
            load,
        )

    return start_table_stream(quotes, table, checkpoint, process_batch, every)


def _get_day_partitions(quotes: DataFrame) -> list[int]:
    return collect_periods(quotes, "ts", days=1)


def _merge_into(
    table: KeyedTable,
    existing_df: DataFrame,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    load: Load,
) -> None:
    matched_df = existing_df.join(updates_df, list(table.keys), "left_semi")
    table.upsert(merge_fn(matched_df.unionByName(updates_df)), load.tag)
