"""Build small test tables from plain Python values."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom import schemas

FIRST_DAY = date(2024, 1, 1)
MARKET_OPEN = datetime(2024, 6, 3, 9, 30)
LOADED_AT = datetime(2024, 6, 1)

SNAPSHOT_SCHEMAS = {
    "quote_payloads": schemas.QUOTE_PAYLOADS,
    "bar_history": schemas.BAR_HISTORY,
    "history_files": schemas.HISTORY_FILES,
    "watchlists": schemas.WATCHLISTS,
    "bronze_ohlcv": schemas.BRONZE_BARS,
    "bronze_quotes": schemas.BRONZE_QUOTES,
}


def day(number: int) -> date:
    """Return the date ``number`` days after ``FIRST_DAY``."""
    return FIRST_DAY + timedelta(days=number)


def price(value: float | str) -> Decimal:
    """Convert a value to a price with four decimal places."""
    return Decimal(str(value)).quantize(Decimal("0.0001"))


def make_bar(
    ticker: str, number: int, close: float | str, volume: int = 100, **overrides
) -> dict:
    """Build a bronze bar for ``day(number)``. Prices default to ``close``."""
    prices = {name: price(overrides.pop(name, close)) for name in schemas.BAR_PRICES}
    fields = {
        "ticker": ticker,
        "dt": day(number),
        "volume": volume,
        "loaded_at": LOADED_AT,
    }
    return {**fields, **prices, **overrides}


def make_bar_series(
    ticker: str, closes: Sequence, volumes: Sequence[int] | None = None, start: int = 0
) -> list[dict]:
    """Build bronze bars for consecutive days."""
    volumes = [100] * len(closes) if volumes is None else volumes
    pairs = enumerate(zip(closes, volumes, strict=True), start)
    return [
        make_bar(ticker, number, close, int(volume))
        for number, (close, volume) in pairs
    ]


def landed(
    seq: int, ticker: str | None, number: int, close: float | None, **overrides
) -> dict:
    """Build a raw bar history record for ``day(number)``. Prices default to ``close``."""
    return {
        "arrival_seq": seq,
        "fetch_id": 1,
        "ticker": ticker,
        "bar_ts": datetime.combine(day(number), time()),
        "volume": 100.0,
        "fetched_at": LOADED_AT,
        **dict.fromkeys(schemas.BAR_PRICES, close),
        **overrides,
    }


def make_quote(
    ticker: str, seconds: float, value: float | str, volume: int = 10, **overrides
) -> dict:
    """Build a bronze quote timestamped ``seconds`` after market open."""
    fields = {
        "ticker": ticker,
        "price": price(value),
        "volume": volume,
        "source": "poll",
    }
    return {
        **fields,
        "ts": MARKET_OPEN + timedelta(seconds=seconds),
        "loaded_at": LOADED_AT,
        **overrides,
    }


def reply(ticker: str | None, payload: str | None, seconds: float = 0) -> dict:
    """Build a raw quote payload record received ``seconds`` after market open."""
    received_at = MARKET_OPEN + timedelta(seconds=seconds)
    return {"ticker": ticker, "payload": payload, "received_at": received_at}


def make_history_file(file_id: int, ticker: str | None, body: str | None) -> dict:
    """Build a record for a downloaded CSV history file."""
    return {"file_id": file_id, "ticker": ticker, "fetched_at": LOADED_AT, "body": body}


def frame(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing fields with null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def bars(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Create a DataFrame of bronze bars."""
    return frame(spark, schemas.BRONZE_BARS, rows)


def history(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Create a DataFrame of raw bar history records."""
    return frame(spark, schemas.BAR_HISTORY, rows)


def quotes(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Create a DataFrame of bronze quotes."""
    return frame(spark, schemas.BRONZE_QUOTES, rows)


def replies(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Create a DataFrame of raw quote payloads."""
    return frame(spark, schemas.QUOTE_PAYLOADS, rows)


def write_snapshot(folder: Path, **tables: Iterable[Mapping]) -> None:
    """Write the snapshot tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SNAPSHOT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )


def collect_column(rows: DataFrame, column: str, order_by: str = "dt") -> list:
    """Collect the values of ``column``, sorted by the ``order_by`` column."""
    return [
        row[column] for row in sorted(rows.collect(), key=lambda row: row[order_by])
    ]


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, rows.select(*columns or rows.columns).collect()))


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
