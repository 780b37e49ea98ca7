"""Full-history metrics per ticker: smoothed indicators, resampled bars, drawdowns and baselines."""

from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline_outer,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pandas_udf,
    row_number,
    size,
    struct,
    when,
)

from barloom.functions.exact import change_tiebreak, relative_change, to_ticks
from barloom.functions.series import collect_series, exponential_moving_average
from barloom.functions.windows import with_indicators
from barloom.operators.features import GOLD_INDICATORS, ticker_window

_BASELINE_SCHEMA = "kept_count long, rounds int, mean_volume double, stddev_volume double, max_kept int"


def ema_macd(
    silver: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and its signal line."""
    names = [f"ema_{fast}", f"ema_{slow}", "macd", "macd_signal"]

    @pandas_udf(", ".join(f"{name} array<double>" for name in names))
    def compute_macd(closes: pd.Series) -> pd.DataFrame:
        lengths = closes.map(len).to_numpy()
        values = np.concatenate(closes.tolist())
        fast_ema, slow_ema = (
            exponential_moving_average(values, lengths, 2 / (span + 1))
            for span in (fast, slow)
        )
        lines = [
            fast_ema,
            slow_ema,
            fast_ema - slow_ema,
            exponential_moving_average(fast_ema - slow_ema, lengths, 2 / (signal + 1)),
        ]
        offsets = np.cumsum(lengths)[:-1]
        return pd.DataFrame(
            {name: np.split(line, offsets) for name, line in zip(names, lines)}
        )

    series = collect_series(
        silver.withColumn("close", col("close").cast("double")), "close"
    )
    return (
        series.select("ticker", "dt", compute_macd("close").alias("lines"))
        .select("ticker", "dt", "lines.*")
        .select("ticker", inline_outer(arrays_zip("dt", *names)))
    )


def _wilder_rsi(closes: pd.Series, n: int) -> pd.Series:
    """Compute Wilder's RSI per series from row ``n + 1`` on; NaN until the close first changes."""
    changes = [np.diff(series) for series in closes]
    lengths = np.array([max(len(deltas) - n + 1, 0) for deltas in changes])

    def build_seeded_moves(sign: int) -> np.ndarray:
        magnitudes = (
            np.maximum(sign * deltas, 0) for deltas in changes if len(deltas) >= n
        )
        return np.concatenate(
            [[], *(np.append(moves[:n].mean(), moves[n:]) for moves in magnitudes)]
        )

    gains = build_seeded_moves(1)
    losses = build_seeded_moves(-1)
    avg_gains = exponential_moving_average(gains, lengths, 1 / n)
    avg_losses = exponential_moving_average(losses, lengths, 1 / n)
    # An unchanged close leaves RSI unchanged. Forward-fill so this holds when both means underflow.
    has_moved = (gains > 0) | (losses > 0)
    has_moved[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    last_move_index = np.maximum.accumulate(
        np.where(has_moved, np.arange(len(has_moved)), 0)
    )
    with np.errstate(invalid="ignore"):
        rsi = 100 * (avg_gains / (avg_gains + avg_losses))[last_move_index]
    return pd.Series(np.split(rsi, np.cumsum(lengths)[:-1]))


def rsi_wilder(silver: DataFrame, n: int = 14) -> DataFrame:
    """Compute Wilder's RSI, as shown by charting tools, alongside the published ``rsi_14``."""

    @pandas_udf("array<double>")
    def compute_rsi(closes: pd.Series) -> pd.Series:
        return _wilder_rsi(closes, n)

    bars = with_indicators(silver, {"rsi_14": GOLD_INDICATORS["rsi_14"]})
    series = collect_series(
        bars.withColumn("close", expr(to_ticks("close"))), "close", "rsi_14"
    )
    warmup_nulls = array_repeat(lit(None).cast("double"), least(size("dt"), lit(n)))
    return series.withColumn(
        "rsi_wilder", concat(warmup_nulls, compute_rsi("close"))
    ).select("ticker", inline_outer(arrays_zip("dt", "rsi_wilder", "rsi_14")))


def resample(
    silver: DataFrame, grains: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Roll daily bars up to weeks, months, quarters or years, with the return of each period."""
    periods = (
        silver.repartition("ticker")
        .withColumn("grain", explode(lit(list(grains))))
        .groupBy("ticker", "grain", expr("trunc(dt, grain)").alias("period_start"))
        .agg(
            min_by("open", "dt").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "dt").alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").cast("int").alias("bar_count"),
        )
    )
    period_window = Window.partitionBy("ticker", "grain").orderBy("period_start")
    return (
        periods.withColumn("previous", lag(expr(to_ticks("close"))).over(period_window))
        .withColumn("ret", expr(relative_change(to_ticks("close"), "previous")))
        .drop("previous")
    )


def max_drawdown(silver: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates.

    The history is split into periods that each start on a day at the running peak, so a period's
    recovery date is the start of the next period.
    """
    running_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    by_ticker = Window.partitionBy("ticker")
    periods = (
        silver.select("ticker", "dt", expr(to_ticks("close")).alias("price"))
        .withColumn("peak", F.max("price").over(running_window))
        .withColumn(
            "peak_dt", F.max(expr("IF(price = peak, dt, NULL)")).over(running_window)
        )
        .groupBy("ticker", "peak_dt", "peak")
        .agg(F.min(struct("price", "dt")).alias("trough"))
        .withColumn("recovery_dt", lead("peak_dt").over(by_ticker.orderBy("peak_dt")))
        .withColumn("trough_dt", col("trough.dt"))
    )
    drawdown = expr(relative_change("trough.price", "peak"))
    tiebreak = expr(change_tiebreak("trough.price", "peak"))
    date_columns = ["peak_dt", "trough_dt", "recovery_dt"]
    return (
        periods.withColumn(
            "place", row_number().over(by_ticker.orderBy(drawdown, tiebreak, "peak_dt"))
        )
        .where("place = 1")
        .select(
            "ticker",
            F.abs(drawdown).alias("max_drawdown"),
            *(when(drawdown < 0, col(name)).alias(name) for name in date_columns),
        )
    )


def _sigma_clip(volumes: np.ndarray, num_stddevs: int) -> tuple:
    """Remove outliers from both tails until none remain. Python ints keep the comparison exact."""
    values = np.sort(volumes).tolist()
    low, high, iterations = 0, len(values), 0
    total = sum(values)
    sum_squares = sum(volume * volume for volume in values)
    while True:
        count, prev_low, prev_high = high - low, low, high
        scaled_variance = count * sum_squares - total * total
        threshold = num_stddevs**2 * count * scaled_variance
        while (count * values[low] - total) ** 2 * (count - 1) > threshold:
            low += 1
        while (count * values[high - 1] - total) ** 2 * (count - 1) > threshold:
            high -= 1
        outliers = values[prev_low:low] + values[high:prev_high]
        if not outliers:
            stddev = (
                sqrt(scaled_variance / (count * (count - 1))) if count > 1 else None
            )
            return count, iterations, total / count, stddev, values[high - 1]
        total -= sum(outliers)
        sum_squares -= sum(volume * volume for volume in outliers)
        iterations += 1


def clipped_volume_baseline(silver: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Compute each ticker's baseline volume after removing outliers by iterative sigma clipping."""
    if num_stddevs < 1:
        raise ValueError("clipping within one deviation could discard every volume")

    @pandas_udf(_BASELINE_SCHEMA)
    def compute_baseline(volumes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_sigma_clip(series, num_stddevs) for series in volumes])

    return (
        silver.groupBy("ticker")
        .agg(
            F.count("*").alias("bar_count"),
            compute_baseline(collect_list("volume")).alias("baseline"),
        )
        .select("ticker", "bar_count", "baseline.*")
    )
