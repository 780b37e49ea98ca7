"""Cross-sectional analytics: daily aggregates, ticker rankings and comparisons with the market.

Each day has one row per ticker, so its size grows with the data. A full day is only sorted in a
single task after a size check. Tables with one row per day are bounded by the calendar.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    get,
    inline,
    lead,
    lit,
    row_number,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from barloom.functions import indicators
from barloom.functions.moments import variance_or_null
from barloom.functions.ranking import with_ranks
from barloom.functions.skew import ROWS_PER_TASK
from barloom.functions.windows import with_indicators
from barloom.operators.features import (
    GOLD_INDICATORS,
    GOLD_INPUTS,
    SCALE_FREE_FEATURES,
    ticker_window,
)
from barloom.operators.screens import is_overbought, is_volume_anomaly
from barloom.sources.scratch import materialize

# Returns are unrounded, so these tiebreak keys are needed to compare them as exact fractions.
_TIEBREAKS = {f"ret_{n}d": indicators.return_tiebreak(n) for n in (1, 5, 20)}

# Differences between means up to this fraction of the averaged values are floating-point error.
_NOISE_TOLERANCE = 1e-14


def market_breadth(gold: DataFrame) -> DataFrame:
    """Aggregate daily advancers, decliners, tickers above ``ma_200``, screen hits and volume."""
    daily_stats = gold.groupBy("dt").agg(
        count("*").alias("ticker_count"),
        count_if(col("ret_1d") > 0).alias("advancers"),
        count_if(col("ret_1d") < 0).alias("decliners"),
        count_if(col("close") > col("ma_200")).alias("above_ma_200"),
        count_if(is_overbought()).alias("overbought"),
        count_if(is_volume_anomaly()).alias("anomalies"),
        F.sum("volume").alias("total_volume"),
        avg("ret_1d").alias("mean_ret"),
    )
    net_advances = col("advancers") - col("decliners")
    return daily_stats.withColumn(
        "advance_line", F.sum(net_advances).over(Window.orderBy("dt"))
    )


def top_movers(silver: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` gainers and losers per day. Tasks shuffle only their local top ``n``."""
    return_indicators = {
        "ret_1d": GOLD_INDICATORS["ret_1d"],
        "tiebreak": _TIEBREAKS["ret_1d"],
    }
    is_gainer = col("ret_1d") > 0
    sign = when(is_gainer, -1).otherwise(1)
    rank_window = Window.partitionBy("dt", "side").orderBy(
        sign * col("ret_1d"), sign * col("tiebreak"), "ticker"
    )
    return (
        with_indicators(silver, return_indicators)
        .filter("ret_1d != 0")
        .withColumn("side", when(is_gainer, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= n)
        .select("dt", "side", "place", "ticker", "ret_1d", "close", "volume")
    )


def _slices_per_day(silver: DataFrame, rows_per_task: int) -> int:
    max_daily_rows = silver.groupBy("dt").count().agg(F.max("count")).first()[0]
    return ceil((max_daily_rows or 1) / rows_per_task)


def _rankable_features(silver: DataFrame, features: Sequence[str]) -> DataFrame:
    selected = {name: GOLD_INDICATORS[name] for name in features}
    selected |= {
        f"{name}_tiebreak": key for name, key in _TIEBREAKS.items() if name in features
    }
    return with_indicators(silver.select(*GOLD_INPUTS), selected).select(
        "ticker", "dt", *selected
    )


def _prepare_for_ranking(df: DataFrame, num_slices: int) -> DataFrame:
    """Repartition by date if each day fits in one task, else materialize for multiple passes."""
    return df.repartition("dt") if num_slices == 1 else materialize(df, "ranking")


def _unpivot_features(features: Sequence[str]) -> Column:
    """Unpivot features into ``slot`` (the index in ``features``), ``value`` and ``tiebreak``."""
    structs = []
    for slot, name in enumerate(features):
        tiebreak = f"{name}_tiebreak" if name in _TIEBREAKS else "0L"
        structs.append(
            f"named_struct('slot', {slot}, 'value', {name}, 'tiebreak', {tiebreak})"
        )
    return inline(expr(f"array({', '.join(structs)})"))


def _feature_name(features: Sequence[str]) -> Column:
    return get(lit(list(features)), "slot").alias("feature")


def feature_ranks(
    silver: DataFrame,
    features: Sequence[str] = ("ret_20d", "vol_20d", "rsi_14"),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute each gold feature's daily percent rank and z-score across all tickers."""
    num_slices = _slices_per_day(silver, rows_per_task)
    values = (
        _prepare_for_ranking(_rankable_features(silver, features), num_slices)
        .select("dt", "ticker", _unpivot_features(features))
        .filter("value IS NOT NULL")
    )
    moments = {"mean": avg("value"), "deviation": stddev_samp("value")}
    return with_ranks(
        values, ["dt", "slot"], "value", "tiebreak", num_slices, moments
    ).select(
        "dt",
        "ticker",
        _feature_name(features),
        col("value").alias("feature_value"),
        expr("below / greatest(peers - 1, 1)").alias("pct_rank"),
        expr("IF(tied < peers, try_divide(value - mean, deviation), NULL)").alias(
            "zscore"
        ),
    )


def feature_predictive_power(
    silver: DataFrame,
    features: Sequence[str] = tuple(SCALE_FREE_FEATURES),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute each feature's daily cross-sectional Spearman correlation with next-bar returns."""
    num_slices = _slices_per_day(silver, rows_per_task)
    wide_df = _rankable_features(silver, ["ret_1d", *features]).withColumns(
        {
            "next_ret": lead("ret_1d").over(ticker_window()),
            "next_tiebreak": lead("ret_1d_tiebreak").over(ticker_window()),
        }
    )
    pairs = (
        _prepare_for_ranking(
            wide_df.drop("ticker").filter("next_ret IS NOT NULL"), num_slices
        )
        .select("dt", "next_ret", "next_tiebreak", _unpivot_features(features))
        .filter("value IS NOT NULL")
    )

    def with_average_rank(
        df: DataFrame, value_col: str, tiebreak_col: str
    ) -> DataFrame:
        return (
            with_ranks(df, ["dt", "slot"], value_col, tiebreak_col, num_slices)
            .withColumn(f"{value_col}_rank", col("below") + (col("tied") + 1) / 2)
            .drop(value_col, tiebreak_col, "below", "tied", "peers")
        )

    pairs = with_average_rank(pairs, "value", "tiebreak")
    if num_slices > 1:
        pairs = materialize(pairs, "ranking")
    std_product = sqrt(
        variance_or_null("value_rank") * variance_or_null("next_ret_rank")
    )
    return (
        with_average_rank(pairs, "next_ret", "next_tiebreak")
        .groupBy("dt", "slot")
        .agg(
            count("*").alias("ticker_count"),
            try_divide(covar_pop("value_rank", "next_ret_rank"), std_product).alias(
                "rank_corr"
            ),
        )
        .filter("ticker_count >= 3")
        .select("dt", _feature_name(features), "ticker_count", "rank_corr")
    )


def rolling_beta(returns: DataFrame, n: int = 60, min_pairs: int = 20) -> DataFrame:
    """Compute each ticker's beta to the equal-weighted market over its last ``n`` returns."""
    market = returns.groupBy("dt").agg(
        avg("ret").alias("market_ret"),
        (_NOISE_TOLERANCE * avg(F.abs("ret"))).alias("noise"),
    )
    moments = {
        "pair_count": indicators.frame_size(n),
        "covariance": indicators.covariance("ret", "market_ret", n),
        "variance": indicators.covariance("market_ret", "market_ret", n),
        "frame_noise": indicators.rolling_max("noise", n),
    }
    rolling_stats = with_indicators(returns.join(broadcast(market), "dt"), moments)
    has_market_variance = sqrt("variance") > col("frame_noise")
    beta = when(
        (col("pair_count") >= min_pairs) & has_market_variance,
        col("covariance") / col("variance"),
    )
    return rolling_stats.select(
        "ticker", "dt", "market_ret", "pair_count", beta.alias("beta")
    )
