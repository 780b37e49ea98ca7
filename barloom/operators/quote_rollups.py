"""Quote log rollups that support incremental aggregation.

Each rollup is a pair of functions: one aggregates quotes, and the other merges partial aggregates
into rows of the same schema. Merging is associative and commutative, so batch and streaming give
the same result regardless of micro-batch boundaries or late-arriving quotes.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from barloom.operators.quote_log import (
    daily_counts,
    join_previous_day,
    quote_day,
    time_bucket,
)
from barloom.schemas import DATE, INT, LONG, PRICE, TEXT, TIMESTAMP, build_schema

CANDLE_MINUTES = 5
SESSION_GAP_MINUTES = 30
SESSION_GAP = timedelta(minutes=SESSION_GAP_MINUTES)
FROZEN_MIN_QUOTES = 10
ALERT_DEVIATIONS = 3

LATEST_QUOTES_SCHEMA = build_schema(
    ticker=TEXT, ts=TIMESTAMP, price=PRICE, volume=INT, source=TEXT, quote_count=LONG
)

CANDLES_SCHEMA = build_schema(
    dt=DATE,
    ticker=TEXT,
    window_start=TIMESTAMP,
    open_ts=TIMESTAMP,
    open=PRICE,
    high=PRICE,
    low=PRICE,
    close_ts=TIMESTAMP,
    close=PRICE,
    quote_count=LONG,
)

SESSIONS_SCHEMA = build_schema(
    dt=DATE,
    ticker=TEXT,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    low=PRICE,
    high=PRICE,
    quote_count=LONG,
)

ALERTS_SCHEMA = build_schema(
    ticker=TEXT,
    dt=DATE,
    first_ts=TIMESTAMP,
    price=PRICE,
    basis_close=PRICE,
    breach_count=LONG,
)


def board(quotes: DataFrame) -> DataFrame:
    """Return the latest quote and the quote count per ticker, using only positive prices."""
    return merge_board(quotes.filter("price > 0").withColumn("quote_count", lit(1)))


def merge_board(rows: DataFrame) -> DataFrame:
    """Keep the newest row per ticker. Ties go to the greatest price, volume and source."""
    return (
        rows.groupBy("ticker")
        .agg(
            F.max(struct("ts", "price", "volume", "source")).alias("newest"),
            F.sum("quote_count").alias("quote_count"),
        )
        .select("ticker", "newest.*", "quote_count")
    )


def candles(quotes: DataFrame, minutes: int = CANDLE_MINUTES) -> DataFrame:
    """Aggregate quotes with positive prices into hour-aligned OHLC candles."""
    single_quote_candles = quotes.filter("price > 0").withColumns(
        {
            "dt": quote_day(),
            "window_start": time_bucket("ts", minutes),
            "quote_count": lit(1),
            **dict.fromkeys(["open_ts", "close_ts"], col("ts")),
            **dict.fromkeys(["open", "high", "low", "close"], col("price")),
        }
    )
    return merge_candles(single_quote_candles)


def merge_candles(rows: DataFrame) -> DataFrame:
    """Merge candles of the same window, choosing open and close by timestamp and then price."""
    return (
        rows.groupBy("dt", "ticker", "window_start")
        .agg(
            F.min(struct("open_ts", "open")).alias("first"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max(struct("close_ts", "close")).alias("last"),
            F.sum("quote_count").alias("quote_count"),
        )
        .select(
            "dt",
            "ticker",
            "window_start",
            "first.*",
            "high",
            "low",
            "last.*",
            "quote_count",
        )
    )


def sessions(quotes: DataFrame) -> DataFrame:
    """Sessionize each ticker's quotes by inactivity gap. ``dt`` is the session's end date."""
    return merge_sessions(build_partial_sessions(quotes))


def build_partial_sessions(quotes: DataFrame) -> DataFrame:
    """Pre-aggregate quotes into buckets as long as the session gap, so none spans two sessions.

    This leaves at most 48 rows per ticker and day to sort, even for hot tickers.
    """
    bucket = time_bucket("ts", SESSION_GAP_MINUTES).alias("bucket")
    partial_sessions = quotes.groupBy("ticker", bucket).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        count("*").alias("quote_count"),
    )
    return partial_sessions.drop("bucket")


def merge_sessions(rows: DataFrame) -> DataFrame:
    """Merge a ticker's sessions that overlap or are at most `SESSION_GAP` apart."""
    window = Window.partitionBy("ticker").orderBy("first_ts")
    prev_end_ts = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.withColumn(
            "after_outage", col("first_ts") > prev_end_ts + lit(SESSION_GAP)
        )
        .withColumn("session", count_if("after_outage").over(window))
        .groupBy("ticker", "session")
        .agg(
            F.max("last_ts").cast("date").alias("dt"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("quote_count").alias("quote_count"),
        )
        .select(*SESSIONS_SCHEMA.names)
    )


def flag_frozen_sessions(rows: DataFrame) -> DataFrame:
    """Flag sessions as ``frozen`` if they have at least `FROZEN_MIN_QUOTES` quotes and one price."""
    is_frozen = (col("quote_count") >= FROZEN_MIN_QUOTES) & (col("low") == col("high"))
    return rows.select(
        "ticker", "first_ts", "last_ts", "quote_count", is_frozen.alias("frozen")
    )


def move_alerts(
    quotes: DataFrame, gold: DataFrame, deviations: int = ALERT_DEVIATIONS
) -> DataFrame:
    """Emit one alert per ticker and day when quotes breach the previous close's volatility band."""
    volatility = col("vol_20d").cast("decimal(19,6)")
    bands = gold.withColumn("band", volatility * col("close") * deviations)
    valid_quotes = quotes.filter("price > 0").select("ticker", "ts", "price")
    breaches = (
        join_previous_day(
            valid_quotes, bands, ["close", "band"], daily_counts(valid_quotes)
        )
        .filter("band > 0 AND abs(price - close) > band")
        .withColumnsRenamed({"ts": "first_ts", "close": "basis_close"})
        .withColumn("breach_count", lit(1))
    )
    return merge_alerts(breaches)


def merge_alerts(rows: DataFrame) -> DataFrame:
    """Merge alerts of the same ticker and day, keeping the earliest breach."""
    return (
        rows.groupBy("ticker", "dt")
        .agg(
            F.min(struct("first_ts", "price")).alias("first"),
            F.max("basis_close").alias("basis_close"),
            F.sum("breach_count").alias("breach_count"),
        )
        .select("ticker", "dt", "first.*", "basis_close", "breach_count")
    )
