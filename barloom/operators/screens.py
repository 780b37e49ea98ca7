"""Stock screens on the gold features, and event studies of their signals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    inline,
    lag,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from barloom.functions.exact import relative_change, to_ticks
from barloom.functions.medians import exact_medians
from barloom.operators.features import ticker_window, gold_features, is_last_bar
from barloom.schemas import DATE, DOUBLE, PRICE, TEXT, build_schema
from barloom.sources.scratch import materialize

# A screen triggers when the rounded feature is strictly greater than its threshold.
OVERBOUGHT_RSI = 70
ANOMALY_ZSCORE = 2

SAMPLE_SIZE = 6
SAMPLE_COLUMNS = ["ticker", "dt", "close", "rsi_14", "vol_20d"]

SIGNALS_SCHEMA = build_schema(
    ticker=TEXT, dt=DATE, signal=TEXT, score=DOUBLE, close=PRICE
)


def is_overbought(threshold: float = OVERBOUGHT_RSI) -> Column:
    """Return whether RSI exceeds the threshold, treating null as false."""
    return coalesce(col("rsi_14") > threshold, lit(False))


def is_volume_anomaly(threshold: float = ANOMALY_ZSCORE) -> Column:
    """Return whether the volume z-score exceeds the threshold, treating null as false."""
    return coalesce(col("vol_zscore") > threshold, lit(False))


def newest(df: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` latest rows overall, breaking ties by ascending ticker."""
    return df.orderBy(desc("dt"), "ticker").limit(n)


def latest_features(silver: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` latest gold rows, shuffling and computing at most ``n`` tickers."""
    tickers = broadcast(newest(silver, n).select("ticker"))
    return newest(gold_features(silver.join(tickers, "ticker", "left_semi")), n)


def latest_sample(silver: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """Preview the latest rows to check that a load is reflected in the features."""
    return latest_features(silver, n).select(*SAMPLE_COLUMNS)


def overbought(gold: DataFrame, threshold: float = OVERBOUGHT_RSI) -> DataFrame:
    """Return the days on which a ticker was overbought, latest first."""
    matches = gold.filter(is_overbought(threshold)).select(
        "ticker", "dt", "close", "rsi_14"
    )
    return _repartition_and_sort(matches, desc("dt"), "ticker")


def volume_anomalies(gold: DataFrame, threshold: float = ANOMALY_ZSCORE) -> DataFrame:
    """Return the days with unusually high volume, sorted by descending z-score."""
    matches = gold.filter(is_volume_anomaly(threshold))
    matches = matches.select("ticker", "dt", "close", "volume", "vol_zscore")
    return _repartition_and_sort(matches, desc("vol_zscore"), "ticker", "dt")


def _repartition_and_sort(matches: DataFrame, *sort_columns: Column | str) -> DataFrame:
    """Shuffle the few matches first so windows run only once, as a sort reads its input twice."""
    return matches.hint("rebalance", "ticker").orderBy(*sort_columns)


def signals(gold: DataFrame) -> DataFrame:
    """Combine the matches of both screens, using the triggering feature as the score."""
    scores = gold.select(
        "ticker",
        "dt",
        "close",
        when(is_overbought(), col("rsi_14")).alias("overbought"),
        when(is_volume_anomaly(), col("vol_zscore")).alias("volume_anomaly"),
    )
    unpivoted = scores.unpivot(["ticker", "dt", "close"], None, "signal", "score")
    return unpivoted.filter("score IS NOT NULL").select(*SIGNALS_SCHEMA.names)


def ma_crossovers(gold: DataFrame) -> DataFrame:
    """Return the days on which ``ma_50`` crosses ``ma_200``, ignoring days when they are equal."""
    direction = when(col("ma_50") > col("ma_200"), "up").otherwise("down")
    return (
        gold.filter("ma_50 != ma_200")
        .withColumn("direction", direction)
        .withColumn("previous", lag("direction").over(ticker_window()))
        .filter("direction != previous")
        .select("ticker", "dt", "direction", "close", "ma_50", "ma_200")
    )


def overbought_episodes(gold: DataFrame) -> DataFrame:
    """Return one row per run of consecutive overbought bars."""
    running_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    episode_id = count_if(~is_overbought()).over(running_window)
    episode_return = relative_change(
        to_ticks("max_by(close, dt)"), to_ticks("min_by(close, dt)")
    )
    return (
        gold.withColumns({"episode": episode_id, "is_last": is_last_bar()})
        .filter(is_overbought())
        .groupBy("ticker", "episode")
        .agg(
            F.min("dt").alias("start_dt"),
            F.max("dt").alias("end_dt"),
            count("*").cast("int").alias("bar_count"),
            F.max("rsi_14").alias("peak_rsi"),
            count_if(is_volume_anomaly()).cast("int").alias("anomaly_count"),
            expr(episode_return).alias("ret"),
            bool_or("is_last").alias("ongoing"),
        )
        .drop("episode")
    )


def overbought_after_volume_spike(gold: DataFrame, days: int = 14) -> DataFrame:
    """Summarize the overbought days from each volume anomaly to ``days`` calendar days later."""
    forward_window = (
        Window.partitionBy("ticker").orderBy(unix_date("dt")).rangeBetween(0, days)
    )

    def get_first_match(name: str) -> Column:
        return first(when(is_overbought(), col(name)), ignorenulls=True).over(
            forward_window
        )

    return (
        gold.filter(is_overbought() | is_volume_anomaly())
        .select(
            "ticker",
            "dt",
            "vol_zscore",
            count_if(is_overbought())
            .over(forward_window)
            .cast("int")
            .alias("match_count"),
            get_first_match("dt").alias("overbought_dt"),
            get_first_match("rsi_14").alias("rsi_14"),
        )
        .filter(is_volume_anomaly())
    )


def signal_forward_returns(
    gold: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Summarize forward returns by signal and horizon (in rows), with all days as a baseline."""
    signal_names = array(
        lit("all"),
        when(col("overbought"), "overbought"),
        when(col("anomaly"), "volume_anomaly"),
        when(col("overbought") & col("anomaly"), "both"),
    )
    forward_prices = gold.withColumn("now", expr(to_ticks("close"))).select(
        "now",
        is_overbought().alias("overbought"),
        is_volume_anomaly().alias("anomaly"),
        *(lead("now", n).over(ticker_window()).alias(f"after_{n}") for n in horizons),
    )
    returns = [
        struct(
            lit(n).alias("horizon"),
            expr(relative_change(f"after_{n}", "now")).alias("ret"),
        )
        for n in horizons
    ]
    events = (
        materialize(forward_prices, "forward-returns")
        .withColumn("signal", explode(signal_names))
        .select("signal", inline(array(*returns)))
        .filter("signal IS NOT NULL AND ret IS NOT NULL")
    )
    group_keys = ["signal", "horizon"]
    return (
        events.groupBy(*group_keys)
        .agg(
            count("*").alias("event_count"),
            avg("ret").alias("mean_ret"),
            (count_if(col("ret") > 0) / count("*")).alias("up_share"),
        )
        .join(
            exact_medians(events, group_keys, "ret").withColumnRenamed(
                "median", "median_ret"
            ),
            group_keys,
        )
        .select(*group_keys, "event_count", "mean_ret", "median_ret", "up_share")
    )
