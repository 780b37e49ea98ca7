"""The silver and gold layers: usable bars and their rolling features.

Bars are unique by ticker and date, so a ticker has at most 366 rows per year regardless of table
size. Window partitions by ticker are therefore bounded and cannot overload a task.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lag, lead, lit, row_number, struct

from barloom.functions import indicators
from barloom.functions.windows import compute_filtered_indicators, with_indicators
from barloom.operators.selection import Tickers, keep_tickers
from barloom.schemas import BAR_COLUMNS, GOLD_FEATURES

# High and low are intentionally not validated because no gold feature uses them.
USABLE_BAR = "open > 0 AND close > 0 AND volume >= 0"

GOLD_INPUTS = ["ticker", "dt", "close", "volume"]

# The published features, with their window lengths and decimal places.
GOLD_INDICATORS = {
    "ret_1d": indicators.simple_return(1),
    "ret_5d": indicators.simple_return(5),
    "ret_20d": indicators.simple_return(20),
    "vol_20d": indicators.volatility(20).rounded(6),
    "ma_50": indicators.moving_average(50),
    "ma_200": indicators.moving_average(200),
    "vwap_10": indicators.vwap(10),
    "vol_zscore": indicators.volume_zscore(20).rounded(4),
    "rsi_14": indicators.relative_strength(14).rounded(2),
}

# Features that are independent of the price level and therefore comparable across tickers.
SCALE_FREE_FEATURES = ["ret_1d", "ret_5d", "ret_20d", "vol_20d", "vol_zscore", "rsi_14"]

FEATURE_FAMILIES = {
    "ret": indicators.simple_return,
    "volatility": indicators.volatility,
    "ma": indicators.moving_average,
    "vwap": indicators.vwap,
    "vol_zscore": indicators.volume_zscore,
    "rsi": indicators.relative_strength,
}


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("dt")


def is_last_bar() -> Column:
    """Return a condition that is true for each ticker's latest row."""
    return lead("dt").over(ticker_window()).isNull()


def silver_bars(bronze: DataFrame) -> DataFrame:
    """Return the bars with a positive open and close and a non-negative volume."""
    return bronze.filter(USABLE_BAR).select(*BAR_COLUMNS)


def gold_features(silver: DataFrame) -> DataFrame:
    """Compute all nine features for every silver bar, using one shuffle and no joins."""
    return with_indicators(silver.select(*GOLD_INPUTS), GOLD_INDICATORS)


def daily_returns(silver: DataFrame) -> DataFrame:
    """Compute the one-bar return ``ret`` by ``ticker`` and ``dt``, omitting each first bar."""
    returns = with_indicators(silver, {"ret": indicators.simple_return(1)})
    return returns.select("ticker", "dt", "ret").filter("ret IS NOT NULL")


def gain_loss_means(silver: DataFrame, n: int = 14) -> DataFrame:
    """Compute the average gain and loss used by RSI. RSI is null where either is 0."""
    means = {"avg_gain": indicators.mean_gain(n), "avg_loss": indicators.mean_loss(n)}
    return with_indicators(silver, means).select("ticker", "dt", *means)


def features_by_length(
    silver: DataFrame, lengths: Sequence[int] = (5, 20, 250)
) -> DataFrame:
    """Compute every feature family for each window length ``n``, one row per bar and length."""
    wide_features = {
        f"{name}_{n}": factory(n).compiled_apart()
        for n in lengths
        for name, factory in FEATURE_FAMILIES.items()
    }
    structs = [
        struct(lit(n).alias("n"), *(col(f"{x}_{n}").alias(x) for x in FEATURE_FAMILIES))
        for n in lengths
    ]
    return with_indicators(silver, wide_features).select(
        "ticker", "dt", inline(array(*structs))
    )


def high_low_features(silver: DataFrame) -> DataFrame:
    """Compute true range, ATR, typical-price VWAP and the 52-week high and low.

    High and low prices are used as stored, without validation.
    """
    features = {
        "true_range": indicators.true_range(),
        "atr_14": indicators.average_true_range(14),
        "typical_vwap_10": indicators.typical_vwap(10),
        "high_252": indicators.highest_high(252),
        "low_252": indicators.lowest_low(252),
    }
    return with_indicators(silver, features).select("ticker", "dt", *features)


def features_between(
    silver: DataFrame, tickers: Tickers, start: date, end: date
) -> DataFrame:
    """Compute gold rows for ``tickers`` in ``[start, end)``, using earlier bars for warm-up."""
    bars = keep_tickers(
        silver.select(*GOLD_INPUTS).filter(col("dt") < lit(end)), tickers
    )
    return compute_filtered_indicators(bars, GOLD_INDICATORS, col("dt") >= lit(start))


def latest_per_ticker(silver: DataFrame) -> DataFrame:
    """Return each ticker's latest gold row. ``history_rows`` shows whether its windows are full."""
    numbered = silver.select(
        *GOLD_INPUTS,
        row_number().over(ticker_window()).cast("long").alias("history_rows"),
    )
    latest = compute_filtered_indicators(numbered, GOLD_INDICATORS, is_last_bar())
    return latest.select(*GOLD_FEATURES.names, "history_rows")


def live_features(silver: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute provisional gold rows using each ticker's latest quote as that day's close.

    Tickers that already have a bar on or after that day are excluded.
    """
    provisional = (
        quotes.filter("price > 0 AND volume >= 0")
        .groupBy("ticker")
        .agg(F.max(struct("ts", "price", "volume")).alias("newest"))
        .selectExpr(
            "ticker",
            "CAST(newest.ts AS DATE) AS dt",
            "newest.price AS close",
            "newest.volume AS volume",
            "true AS provisional",
        )
    )
    bars = silver.select(*GOLD_INPUTS, lit(False).alias("provisional")).unionByName(
        provisional
    )
    is_new_day = ~lag("dt").over(ticker_window()).eqNullSafe(col("dt"))
    is_live_bar = col("provisional") & is_last_bar() & is_new_day
    return compute_filtered_indicators(bars, GOLD_INDICATORS, is_live_bar).drop(
        "provisional"
    )
