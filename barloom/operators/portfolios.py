"""Portfolio analytics: momentum backtesting and watchlist value at risk."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lit,
    product,
    sequence,
    size,
    trunc,
    try_divide,
    when,
)

from barloom.functions import indicators
from barloom.functions.ranking import with_positions
from barloom.functions.series import collect_series
from barloom.functions.skew import ROWS_PER_TASK, salted_join, split_into_parts
from barloom.functions.windows import with_indicators
from barloom.operators.features import GOLD_INPUTS, ticker_window, daily_returns
from barloom.operators.selection import keep_tickers
from barloom.schemas import BAR_KEY
from barloom.sources.scratch import materialize

# Each joined row contains a full time series, so a task fits far fewer rows than usual.
_SERIES_PER_TASK = 10_000


def momentum_backtest(
    silver: DataFrame,
    num_portfolios: int = 5,
    n: int = 20,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute the daily value of quantile portfolios formed at month end by ``n``-bar return.

    Holdings are equally weighted at purchase, held for a month and valued at their latest close.
    Only price changes are summed, so a halted ticker needs no forward-filled rows.
    """
    calendar = _rebalancing_calendar(silver)
    signal = {
        "signal": indicators.simple_return(n),
        "tiebreak": indicators.return_tiebreak(n),
    }
    bars = with_indicators(silver.select(*GOLD_INPUTS), signal)
    bars = bars.withColumn("change", col("close") - lag("close").over(ticker_window()))
    bars = bars.join(broadcast(calendar), "dt")
    ranked = with_positions(
        bars.filter("rebalances AND signal IS NOT NULL").select(
            *BAR_KEY, "close", *signal
        ),
        ["dt"],
        [*signal, "ticker"],
        rows_per_task,
    )
    members = ranked.selectExpr(
        "ticker",
        "dt AS formed_dt",
        "close AS cost",
        f"int({num_portfolios} * position DIV peers + 1) AS portfolio",
    )
    members = materialize(members, "portfolio-members")
    member_counts = members.groupBy("portfolio", "formed_dt").agg(
        count("*").alias("member_count")
    )
    gains = bars.join(members, ["ticker", "formed_dt"]).groupBy("portfolio", "dt")
    gains = gains.agg(expr("sum(double(change) / double(cost)) AS gain"))

    cumulative_window = Window.partitionBy("portfolio").orderBy("dt")
    holding_window = Window.partitionBy("portfolio", "formed_dt").orderBy("dt")
    growth = 1 + F.sum("gain").over(holding_window) / greatest("member_count", lit(1))
    return (
        calendar.filter("formed_dt IS NOT NULL")
        .withColumn("portfolio", explode(sequence(lit(1), lit(num_portfolios))))
        .join(member_counts, ["portfolio", "formed_dt"], "left")
        .join(gains, ["portfolio", "dt"], "left")
        .fillna(0, ["member_count", "gain"])
        .withColumn("growth", growth)
        .withColumn(
            "step", try_divide("growth", lag("growth", 1, 1.0).over(holding_window))
        )
        .withColumns(
            {"worth": product("step").over(cumulative_window), "ret": col("step") - 1}
        )
        .select("portfolio", "dt", "formed_dt", "member_count", "worth", "ret")
    )


def _rebalancing_calendar(silver: DataFrame) -> DataFrame:
    """Return each trading day with a ``rebalances`` flag and the previous rebalance date."""
    month_end = F.max("dt").over(Window.partitionBy(trunc("dt", "month")))
    preceding_window = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        silver.select("dt").distinct().withColumn("rebalances", col("dt") == month_end)
    )
    prev_rebalance_dt = F.max(when(col("rebalances"), col("dt"))).over(preceding_window)
    return materialize(days.withColumn("formed_dt", prev_rebalance_dt), "trading-days")


def watchlist_value_at_risk(
    silver: DataFrame,
    watchlists: DataFrame,
    lookback_days: int = 250,
    min_days: int = 20,
    part_size: int = 1000,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute the historical 95% value at risk and expected shortfall per watchlist and day.

    Each watchlist is an equal-weighted portfolio. The window ends on the previous day, so
    ``breached`` has no look-ahead bias.

    The partition count scales with the number of (watchlist, bar) pairs, so more watchlists or
    bars produce more tasks rather than larger ones.
    """
    bars = keep_tickers(silver, watchlists)
    members = watchlists.select("list_id", "ticker").distinct()
    default_parallelism = silver.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        _count_member_bars(bars, members) // rows_per_task + 1, default_parallelism
    )
    series = collect_series(
        daily_returns(bars.repartition(num_partitions, "ticker")), "ret"
    )
    lookback_window = (
        Window.partitionBy("list_id").orderBy("dt").rowsBetween(-lookback_days, -1)
    )
    return (
        _watchlist_returns(members, series, part_size, num_partitions)
        .withColumn("frame", collect_list("ret").over(lookback_window))
        .withColumn("frame_days", size("frame"))
        .filter(col("frame_days") >= min_days)
        .withColumn(
            "worst", expr("slice(sort_array(frame), 1, int(ceil(frame_days / 20)))")
        )
        .withColumn("var_95", -array_max("worst"))
        .withColumn(
            "shortfall_95", expr("-aggregate(worst, 0D, (a, b) -> a + b) / size(worst)")
        )
        .withColumn("breached", expr("ret + var_95 < -1e-9"))
        .drop("frame", "worst")
    )


def _count_member_bars(bars: DataFrame, members: DataFrame) -> int:
    """Count each bar once for every watchlist that contains its ticker."""
    list_counts = members.groupBy("ticker").agg(count("*").alias("lists"))
    ticker_counts = bars.groupBy("ticker").count().join(list_counts, "ticker")
    return ticker_counts.agg(F.sum(col("count") * col("lists"))).first()[0] or 0


def _watchlist_returns(
    members: DataFrame, series: DataFrame, part_size: int, num_partitions: int
) -> DataFrame:
    """Compute each watchlist's daily ``member_count`` and mean ``ret``, partitioned by watchlist.

    Series are colocated by watchlist before being exploded, so each task holds aggregation state
    for only a few watchlists. Large ones are pre-aggregated in parts of about ``part_size`` tickers.
    """
    parts = split_into_parts(members, ["list_id"], "ticker", part_size).drop("_parts")
    # The join salts by partition, so a hot ticker's rows must be spread across many partitions.
    parts = parts.repartition(num_partitions, "list_id", "part")
    member_count = F.sum("count")
    return (
        salted_join(
            parts,
            series,
            ["ticker"],
            rows_per_task=_SERIES_PER_TASK,
            tasks=num_partitions,
        )
        .repartition(num_partitions, "list_id", "part")
        .select("list_id", "part", inline(arrays_zip("dt", "ret")))
        .groupBy("list_id", "part", "dt")
        .agg(count("*").alias("count"), F.sum("ret").alias("total"))
        .repartition(num_partitions, "list_id")
        .groupBy("list_id", "dt")
        .agg(
            member_count.cast("int").alias("member_count"),
            (F.sum("total") / member_count).alias("ret"),
        )
    )
