"""Forecasting models trained on all tickers before a cutoff date and scored from that date onward.

A training example's outcome must also precede the cutoff, to prevent data leakage from the test
period.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    lead,
    least,
    lit,
    log,
    when,
)

from barloom.operators.features import SCALE_FREE_FEATURES, ticker_window
from barloom.sources.scratch import materialize

# Volatility is published to six decimal places, and returns between stored prices stay below 10^12.
_MIN_VOLATILITY = 1e-6
_MAX_VOLATILITY = 1e12

MAX_MOVE = 4.0


def next_bar_direction(gold: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability ``p_up`` of a higher next close using logistic regression."""
    examples = gold.select(
        "ticker",
        "dt",
        *SCALE_FREE_FEATURES,
        lead("dt").over(ticker_window()).alias("outcome_dt"),
        (lead("close").over(ticker_window()) > col("close")).alias("went_up"),
    )
    train_df, test_df = _train_test_split(
        examples.dropna(), col("went_up").cast("double"), cutoff
    )
    total_count, up_count = train_df.agg(count("*"), count_if("went_up")).first()
    if 0 < up_count < total_count:
        model = LogisticRegression(family="binomial").fit(
            _assemble_features(train_df, SCALE_FREE_FEATURES)
        )
        p_up = 1 / (1 + exp(-_linear_predictor(model, SCALE_FREE_FEATURES)))
    else:
        p_up = lit((up_count + 1) / (total_count + 2))
    return test_df.select("ticker", "dt", "went_up", p_up.alias("p_up"))


def volatility_forecast(
    gold: DataFrame,
    cutoff: date,
    horizon: int = 20,
    anchored: bool = False,
    max_move: float = MAX_MOVE,
) -> DataFrame:
    """Forecast ``vol_20d`` ``horizon`` rows ahead using linear regression in log space.

    The default model uses only the current value, so it adapts immediately to a regime change. The
    ``anchored`` model adds the ticker's long-run level and recent absolute returns. It is more
    accurate when trained on dozens of tickers whose volatility is mean-reverting.
    ``max_move`` is passed to `mean_scaled_abs_return`.
    """
    expanding_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    mean_log_vol = avg(log("vol_20d")).over(expanding_window)
    feature_columns = (
        ["current", "level", "moves_5", "moves_20"] if anchored else ["current"]
    )
    examples = (
        gold.withColumns({"current": log("vol_20d"), "level": mean_log_vol})
        .withColumns(
            {
                "moves_5": mean_scaled_abs_return(5, max_move),
                "moves_20": mean_scaled_abs_return(20, max_move),
                "outcome_dt": lead("dt", horizon).over(ticker_window()),
                "actual_vol": lead("vol_20d", horizon).over(ticker_window()),
            }
        )
        .filter("vol_20d > 0 AND actual_vol > 0")
        .select("ticker", "dt", *feature_columns, "outcome_dt", "actual_vol")
    )
    train_df, test_df = _train_test_split(examples, log("actual_vol"), cutoff)
    if train_df.isEmpty():
        log_forecast = col("current")
    else:
        log_forecast = _linear_predictor(
            LinearRegression().fit(_assemble_features(train_df, feature_columns)),
            feature_columns,
        )
    predicted = least(
        greatest(exp(log_forecast), lit(_MIN_VOLATILITY)), lit(_MAX_VOLATILITY)
    )
    return test_df.select(
        "ticker", "dt", "actual_vol", predicted.alias("predicted_vol")
    )


def mean_scaled_abs_return(n: int, max_move: float = MAX_MOVE) -> Column:
    """Compute the mean absolute return over the last ``n`` rows, scaled by long-run volatility.

    Long-run volatility is ``exp(level)``. Rows with a null return or level are ignored. Scaled
    returns are capped at ``max_move`` so that one erroneous return is not mistaken for a period of
    high volatility; pass infinity to disable the cap.
    """
    scaled_return = F.abs("ret_1d") / exp("level")
    capped_return = when(scaled_return > max_move, max_move).otherwise(scaled_return)
    return avg(capped_return).over(
        ticker_window().rowsBetween(1 - n, Window.currentRow)
    )


def _train_test_split(
    examples: DataFrame, label: Column, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    examples = materialize(examples, "examples")
    train_df = examples.filter(col("outcome_dt") < lit(cutoff)).withColumn(
        "label", label
    )
    return train_df, examples.filter(col("dt") >= lit(cutoff))


def _assemble_features(
    train_df: DataFrame, feature_columns: Sequence[str]
) -> DataFrame:
    return VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform(train_df)


def _linear_predictor(model, feature_columns: Sequence[str]) -> Column:
    """Convert a fitted linear model to a column expression so scoring needs no feature vectors."""
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_columns, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
