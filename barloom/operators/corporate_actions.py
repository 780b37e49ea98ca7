"""Infer splits and dividends from the history feed's unadjusted and adjusted closes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    element_at,
    expr,
    lag,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from barloom.operators.bar_feed import deduplicate_keep_first, normalize_bars
from barloom.operators.contracts import BAR_CONTRACT
from barloom.operators.features import ticker_window
from barloom.schemas import BAR_KEY, BAR_PRICES, PRICE

# Smaller changes in the adjustment factor are treated as rounding noise in the feed.
MIN_CHANGE = 0.001
MAX_DIVIDEND = 0.1


def corporate_actions(history: DataFrame) -> DataFrame:
    """Return one row per ticker and ``ex_dt`` on which the price adjustment factor changes.

    The change is measured within the latest download containing both that date and the previous
    one, since downloads may be adjusted as of different days. A 2-for-1 split has ``ratio`` 0.5.
    """
    with_adj_close = history.filter("close > 0 AND adj_close > 0")
    bars = normalize_bars(
        with_adj_close.withColumn("scale", col("adj_close") / col("close"))
    )
    valid_bars = bars.filter(
        ~array_contains(array(*BAR_CONTRACT.failures().values()), True)
    )
    download_key = ["ticker", "fetch_id"]
    factors = valid_bars.select(*download_key, "dt", "arrival_seq", "scale")
    factors = deduplicate_keep_first(factors, [*download_key, "dt"])
    download_window = Window.partitionBy(*download_key).orderBy("dt")
    factor_change = struct(
        lag("dt").over(download_window).alias("prev_dt"),
        "fetch_id",
        try_divide(lag("scale").over(download_window), "scale").alias("ratio"),
    )
    is_dividend = (col("ratio") > 1 - MAX_DIVIDEND) & (col("ratio") < 1)
    return (
        factors.withColumn("step", factor_change)
        .groupBy(*BAR_KEY)
        .agg(F.max("step").alias("step"))
        .select(
            "ticker",
            "dt",
            "step.*",
            lag("dt").over(ticker_window()).alias("day_before"),
        )
        .filter(expr("prev_dt = day_before") & (F.abs(col("ratio") - 1) > MIN_CHANGE))
        .withColumn("kind", when(is_dividend, "dividend").otherwise("split"))
        .withColumnRenamed("dt", "ex_dt")
        .drop("day_before")
    )


def pending_rescales(bronze: DataFrame, actions: DataFrame) -> DataFrame:
    """Return stored bars with unapplied ``actions``, adding the ``factor`` and ``new`` prices.

    A bar is adjusted as of its load date, or its own date if that is later or the load date is
    null. New prices are null on overflow. ``last_ex_dt`` is the latest unapplied action's ex-date.
    """
    # Each ticker has at most one action per day, and joining on ticker alone can use the bucketing.
    action_list = sort_array(collect_list(struct("ex_dt", "ratio"))).alias("actions")
    pending_actions = expr(
        "filter(actions, action -> action.ex_dt > greatest(dt, date(loaded_at)))"
    )
    cumulative_factor = expr(
        "aggregate(actions, 1D, (so_far, action) -> so_far * action.ratio)"
    )
    decimal_factor = col("factor").try_cast("decimal(25,8)")
    adjusted_prices = (
        when(col(name) == 0, 0)
        .otherwise(col(name) * decimal_factor)
        .try_cast(PRICE)
        .alias(name)
        for name in BAR_PRICES
    )
    return (
        bronze.join(actions.groupBy("ticker").agg(action_list), "ticker")
        .withColumn("actions", pending_actions)
        .filter("size(actions) > 0")
        .select(
            *bronze.columns,
            size("actions").alias("action_count"),
            element_at("actions", -1)["ex_dt"].alias("last_ex_dt"),
            F.round(cumulative_factor, 8).alias("factor"),
        )
        .withColumn("new", struct(*adjusted_prices))
    )
