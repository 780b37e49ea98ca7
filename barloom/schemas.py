"""Schema definitions for all landed feeds and stored layers."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(12, 4)
MEAN_PRICE = DecimalType(13, 4)

# Holds the raw text of any line in a landed text file that does not match the feed's schema.
CORRUPT_RECORD_COLUMN = "damaged_line"

BAR_KEY = ["ticker", "dt"]
BAR_PRICES = ["open", "high", "low", "close"]
BAR_VALUES = [*BAR_PRICES, "volume"]
BAR_COLUMNS = [*BAR_KEY, *BAR_VALUES]


def build_schema(**fields: DataType) -> StructType:
    """Build a schema from keyword arguments, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


QUOTE_PAYLOADS = build_schema(ticker=TEXT, payload=TEXT, received_at=TIMESTAMP)

BAR_HISTORY = build_schema(
    arrival_seq=LONG,
    fetch_id=LONG,
    ticker=TEXT,
    bar_ts=TIMESTAMP,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    adj_close=DOUBLE,
    volume=DOUBLE,
    fetched_at=TIMESTAMP,
)

HISTORY_FILES = build_schema(file_id=LONG, ticker=TEXT, fetched_at=TIMESTAMP, body=TEXT)

WATCHLISTS = build_schema(list_id=LONG, ticker=TEXT)

LOADED_FILES = build_schema(feed=TEXT, path=TEXT)

BRONZE_QUOTES = build_schema(
    ticker=TEXT, price=PRICE, volume=INT, ts=TIMESTAMP, source=TEXT, loaded_at=TIMESTAMP
)

BRONZE_BARS = build_schema(
    ticker=TEXT,
    open=PRICE,
    high=PRICE,
    low=PRICE,
    close=PRICE,
    volume=INT,
    dt=DATE,
    loaded_at=TIMESTAMP,
)

GOLD_FEATURES = build_schema(
    ticker=TEXT,
    dt=DATE,
    close=PRICE,
    volume=INT,
    ret_1d=DOUBLE,
    ret_5d=DOUBLE,
    ret_20d=DOUBLE,
    vol_20d=DOUBLE,
    ma_50=MEAN_PRICE,
    ma_200=MEAN_PRICE,
    vwap_10=MEAN_PRICE,
    vol_zscore=DOUBLE,
    rsi_14=DOUBLE,
)
