"""Filter rows by ticker list and date range."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_from_unix_date,
    explode,
    lit,
    octet_length,
    trunc,
    when,
    year,
)

from barloom.functions.skew import salted_join

Tickers = DataFrame | Collection[str]

MAX_FILTER_TICKERS = 200
MAX_BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 32


def ticker_table(spark: SparkSession, tickers: Tickers) -> DataFrame:
    """Return distinct, non-null tickers from a collection or a DataFrame's ``ticker`` column."""
    if not isinstance(tickers, DataFrame):
        symbols = lit(_to_ticker_list(tickers)).cast("array<string>")
        tickers = spark.range(1).select(explode(symbols).alias("ticker"))
    return tickers.select("ticker").filter("ticker IS NOT NULL").distinct()


def _to_ticker_list(tickers: Collection[str]) -> list[str]:
    if isinstance(tickers, str):
        raise TypeError("pass a collection of tickers, not one string")
    return list(tickers)


@dataclass(frozen=True)
class SizedTickers:
    """A `ticker_table` with its estimated broadcast ``size`` in bytes."""

    rows: DataFrame
    size: int


def with_broadcast_size(
    tickers: Tickers | SizedTickers,
) -> Collection[str] | SizedTickers:
    """Eagerly estimate a ticker DataFrame's broadcast size for reuse across selections."""
    if not isinstance(tickers, DataFrame):
        return tickers
    tickers_df = ticker_table(tickers.sparkSession, tickers)
    size = (
        tickers_df.agg(F.sum(octet_length("ticker") + _ROW_OVERHEAD_BYTES)).first()[0]
        or 0
    )
    return SizedTickers(tickers_df, size)


def keep_tickers(
    rows: DataFrame,
    tickers: Tickers | SizedTickers,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    also: Column | None = None,
) -> DataFrame:
    """Return the rows that exactly match one of ``tickers`` or satisfy the ``also`` predicate.

    A Python collection becomes a filter that is pushed down to the scan. A DataFrame is sized
    first: it is broadcast if small enough, and otherwise joined with skewed tickers salted.
    """
    requested = with_broadcast_size(tickers)
    if not isinstance(requested, SizedTickers):
        return rows.filter(
            _or_optional(col("ticker").isin(_to_ticker_list(requested)), also)
        )
    if requested.size > max_broadcast_bytes:
        filtered = salted_join(rows, requested.rows, ["ticker"], "left_semi")
        if also is not None:
            # An outer join would avoid this scan, but shuffle all null-ticker rows to one task.
            filtered = filtered.filter(~also.eqNullSafe(True)).unionByName(
                rows.filter(also)
            )
    elif also is None:
        filtered = rows.join(broadcast(requested.rows), "ticker", "left_semi")
    else:
        symbols = broadcast(requested.rows.toDF("_listed"))
        joined = rows.join(symbols, col("ticker") == col("_listed"), "left")
        filtered = joined.filter(col("_listed").isNotNull() | also)
    return filtered.select(*rows.columns)


def _or_optional(condition: Column, also: Column | None) -> Column:
    return condition if also is None else condition | also


def filter_to_batch_tickers(bars: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter bars to the tickers in ``batch``. With one bar per ticker per day, skew is bounded.

    A short ticker list becomes a filter to enable bucket pruning; a long one would prune nothing.
    """
    ticker_rows = ticker_table(batch.sparkSession, batch).take(MAX_FILTER_TICKERS + 1)
    if len(ticker_rows) > MAX_FILTER_TICKERS:
        return bars.join(batch.select("ticker").distinct(), "ticker", "left_semi")
    return bars.filter(col("ticker").isin([row.ticker for row in ticker_rows]))


def day_bounds(first_day: int | None, last_day: int | None) -> tuple[Column, Column]:
    """Return date literals that enclose two ``unix_date`` values, for Parquet file skipping.

    A mistyped year can produce a date that does not round-trip through Python's ``date``, or one of
    the ten days missing from 1582, which Spark shifts forward during predicate pushdown.
    """
    start, end = (
        date_from_unix_date(lit(day).cast("int")) for day in (first_day, last_day)
    )
    return when(year(start) == 1582, trunc(start, "year")).otherwise(start), end


def in_range(day: Column, start: date, end: date) -> Column:
    """Return whether ``day`` is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (day >= lit(start)) & (day < lit(end))


def select_history(
    history: DataFrame,
    tickers: Tickers | SizedTickers,
    start: date,
    end: date,
    also: Column | None = None,
) -> DataFrame:
    """Return the landed bars for ``tickers`` from ``start`` (inclusive) to ``end`` (exclusive).

    Rows that satisfy ``also`` are kept regardless of ticker and date.
    """
    date_filtered = history.filter(
        _or_optional(in_range(col("bar_ts").cast("date"), start, end), also)
    )
    return keep_tickers(date_filtered, tickers, also=also)
