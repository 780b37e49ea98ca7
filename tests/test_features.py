"""Test the gold features against hand-calculated values and an exact-arithmetic reference."""

from decimal import Decimal
from fractions import Fraction
from math import floor
from random import Random
from statistics import stdev

import pytest
from pyspark.sql.functions import col, lit

from barloom.functions import indicators
from barloom.functions.windows import compute_filtered_indicators, with_indicators
from barloom.operators import features, screens
from barloom.operators.features import GOLD_INDICATORS, gold_features, silver_bars
from tests.builders import (
    make_bar,
    bars,
    collect_column,
    day,
    price,
    make_quote,
    quotes,
    make_bar_series,
    collect_sorted_tuples,
)
from tests.compare import assert_close, assert_same_rows


def gold(spark, *rows):
    return gold_features(silver_bars(bars(spark, *rows)))


def test_features_match_hand_calculated_values(spark):
    df = gold(
        spark,
        *make_bar_series(
            "A", [100, 110, 99, 99, 108.9, 120], [100, 200, 300, 0, 400, 1000]
        ),
    )
    actual = df.toArrow().sort_by("dt").to_pydict()
    assert actual["ret_1d"] == pytest.approx([None, 0.1, -0.1, 0, 0.1, 0.1019283747])
    assert actual["ret_5d"] == [None] * 5 + [0.2]
    assert actual["ret_20d"] == [None] * 6
    assert actual["vol_20d"] == [None, None, 0.141421, 0.1, 0.095743, 0.08977]
    assert (
        actual["ma_50"]
        == actual["ma_200"]
        == list(map(price, [100, 105, 103, 102, 103.38, 106.15]))
    )
    assert actual["vwap_10"] == list(
        map(price, [100, 106.6667, 102.8333, 102.8333, 105.26, 112.63])
    )
    assert actual["vol_zscore"] == [None, 0.7071, 1, -1.1619, 1.2649, 1.8732]
    assert actual["rsi_14"] == [None, None, 50, 50, 66.67, 75.12]


def test_feature_values_at_window_size_boundaries(spark):
    day_numbers = range(1, 206)
    closes = [100 + 7 * n % 13 + n for n in day_numbers]
    volumes = [1000 + n % 7 * 100 for n in day_numbers]
    df = gold(spark, *make_bar_series("A", closes, volumes, start=1))
    expected = {
        10: (0.062444, 111.5, 111.5, 111.3543, 0.1589, 57.57),
        11: (0.061938, 112.5455, 112.5455, 112.8923, 0.6444, 62.6),
        14: (0.060387, 113.5714, 113.5714, 115.9167, -1.4454, 59.16),
        15: (0.059644, 113.7333, 113.7333, 116.1484, -0.9037, 56.03),
        20: (0.058294, 116.4, 116.4, 121.3897, 1.4388, 62.8),
        21: (0.057824, 116.8095, 116.8095, 121.4924, -1.5126, 55.85),
        22: (0.057542, 117.5455, 117.5455, 122.8906, -0.9811, 62.69),
        50: (0.046184, 131.62, 131.62, 151.8906, -0.9811, 62.41),
        51: (0.045568, 132.6, 132.1176, 153.6613, -0.4756, 55.53),
        200: (0.02256, 281.48, 206.485, 301.4923, 0.5367, 62.07),
        201: (0.022516, 282.46, 207.465, 301.7293, 1.0854, 55.08),
    }
    actual = {
        row.dt: tuple(map(float, row[-6:]))
        for row in df.dropna(subset="ret_5d").collect()
    }
    assert {day_number: actual[day(day_number)] for day_number in expected} == expected


def test_monotonic_and_flat_series_have_null_features(spark):
    flat_bars = make_bar_series("FLAT", [10, 10, 10], [0, 0, 0])
    df = gold(
        spark,
        *make_bar_series("UP", [10, 11, 12]),
        *make_bar_series("DOWN", [12, 11, 10]),
        *flat_bars,
    )
    latest_by_ticker = {row.ticker: row for row in df.collect() if row.dt == day(2)}
    assert [(row.rsi_14, row.vol_zscore) for row in latest_by_ticker.values()] == [
        (None, None)
    ] * 3
    assert (latest_by_ticker["FLAT"].vwap_10, latest_by_ticker["FLAT"].vol_20d) == (
        None,
        0,
    )


def test_averages_round_half_up(spark):
    df = gold(spark, *make_bar_series("A", ["1.0000", "1.0001"], [1, 1]))
    assert (
        collect_sorted_tuples(df, "ma_50", "ma_200", "vwap_10")[1]
        == (price("1.0001"),) * 3
    )


def test_windows_count_valid_rows_not_calendar_days(spark):
    df = gold(
        spark,
        make_bar("A", 0, 100),
        make_bar("A", 1, 0),
        make_bar("A", 400, 110),
        make_bar("a", 2, 5),
    )
    assert collect_column(df.filter("ticker = 'A'"), "ret_1d") == [None, 0.1]


def _round_half_up(value: Fraction) -> Decimal:
    return Decimal(floor(value * 10_000 + Fraction(1, 2))).scaleb(-4)


def test_feature_families_match_exact_arithmetic_across_window_sizes(spark):
    rng = Random(1)
    window_sizes = (1, 2, 7, 36, 61, 200, 250)
    upper_bounds = rng.choices([10**5, 10**12], k=270)
    closes = [Fraction(rng.randrange(1, bound), 10_000) for bound in upper_bounds]
    volumes = [rng.choice([0, 1, 2**31 - 1, rng.randrange(10**6)]) for _ in closes]
    volumes[100:170] = [2**31 - 1 - rng.randrange(2) for _ in range(70)]
    closes[180:250], volumes[180:250] = [closes[179]] * 70, [12345] * 70
    returns = [None] + [curr / prev - 1 for prev, curr in zip(closes, closes[1:])]
    silver_df = silver_bars(
        bars(spark, *make_bar_series("A", list(map(_round_half_up, closes)), volumes))
    )

    rows = features.features_by_length(silver_df, window_sizes).collect()
    assert len(rows) == len(closes) * len(window_sizes)
    for row in rows:
        i = (row.dt - day(0)).days
        window = slice(max(i + 1 - row.n, 0), i + 1)
        window_returns, window_volumes = [
            x for x in returns[window] if x is not None
        ], volumes[window]
        gains, losses = (
            sum(float(max(sign * x, 0)) for x in window_returns) for sign in (1, -1)
        )
        turnover = sum(
            close * volume for close, volume in zip(closes[window], window_volumes)
        )
        volume_deviation = volumes[i] - Fraction(
            sum(window_volumes), len(window_volumes)
        )
        assert row.ma == _round_half_up(sum(closes[window]) / len(window_volumes))
        assert row.vwap == (
            _round_half_up(turnover / sum(window_volumes))
            if sum(window_volumes)
            else None
        )
        assert_close(
            (row.ret, row.volatility, row.vol_zscore, row.rsi),
            (
                float(closes[i] / closes[i - row.n] - 1) if i >= row.n else None,
                stdev(map(float, window_returns)) if len(window_returns) > 1 else None,
                (
                    volume_deviation / stdev(window_volumes)
                    if len(set(window_volumes)) > 1
                    else None
                ),
                100 * gains / (gains + losses) if gains and losses else None,
            ),
            1e-9,
        )


@pytest.mark.parametrize("n", [1, 2, 3, 10, 16])
def test_rolling_high_and_low_respect_window_bounds(spark, n):
    values = Random(n).sample(range(-50, 50), 40)
    df = bars(
        spark, *(make_bar("A", i, 1, high=x, low=x) for i, x in enumerate(values))
    )
    range_indicators = {
        "top": indicators.highest_high(n),
        "bottom": indicators.lowest_low(n),
    }
    windows = [values[max(i + 1 - n, 0) : i + 1] for i in range(len(values))]
    expected = [(day(i), max(window), min(window)) for i, window in enumerate(windows)]
    assert (
        collect_sorted_tuples(
            with_indicators(df, range_indicators), "dt", "top", "bottom"
        )
        == expected
    )


def test_zero_window_size_raises():
    for family in features.FEATURE_FAMILIES.values():
        with pytest.raises(ValueError, match="at least one row"):
            family(0)


@pytest.mark.parametrize("name", GOLD_INDICATORS)
def test_bounded_lookback_matches_full_history(sample, name):
    silver_df = sample.silver()
    single_indicator = {name: GOLD_INDICATORS[name]}
    date_filter = col("dt").between(day(300), day(305))
    expected_df = with_indicators(silver_df, single_indicator).filter(date_filter)
    assert_same_rows(
        compute_filtered_indicators(silver_df, single_indicator, date_filter),
        expected_df,
    )


def test_features_have_no_lookahead_bias(sample):
    before_cutoff = col("dt") < lit(day(100))
    assert_same_rows(
        gold_features(sample.silver().filter(before_cutoff)),
        sample.gold().filter(before_cutoff),
    )


def test_live_features_require_quote_newer_than_latest_bar(spark):
    today = (make_quote("A", 0, 1)["ts"].date() - day(0)).days
    bars_df = bars(
        spark,
        make_bar("OLD", 0, 10),
        make_bar("SAME", today, 10),
        make_bar("AHEAD", today + 1, 10),
    )
    quote_rows = [
        make_quote(ticker, 0, 11) for ticker in ("OLD", "SAME", "AHEAD", "NEW")
    ]
    live_df = features.live_features(
        silver_bars(bars_df), quotes(spark, *quote_rows, make_quote("OLD", 5, 0))
    )
    assert collect_sorted_tuples(live_df, "ticker", "ret_1d", "ma_50") == [
        ("NEW", None, 11),
        ("OLD", 0.1, 10.5),
    ]


def test_screen_thresholds_are_exclusive(spark):
    scores = [
        ("A", 70.0, 2.0),
        ("B", 70.01, 2.0001),
        ("C", None, None),
        ("D", 10.0, -4.0),
    ]
    df = spark.createDataFrame(
        scores, "ticker string, rsi_14 double, vol_zscore double"
    )
    df = df.withColumns({"dt": lit(day(0)), "close": lit(1), "volume": lit(1)})
    assert collect_sorted_tuples(screens.overbought(df), "ticker") == [("B",)]
    assert collect_sorted_tuples(screens.volume_anomalies(df), "ticker") == [("B",)]


def test_volume_anomaly_requires_at_least_six_bars(spark):
    five_bars, six_bars = (
        make_bar_series(str(n), [1] * n, [100] * (n - 1) + [1000]) for n in (5, 6)
    )
    anomalies_df = screens.volume_anomalies(gold(spark, *five_bars, *six_bars))
    assert collect_sorted_tuples(anomalies_df, "ticker", "vol_zscore") == [
        ("6", 2.0412)
    ]


def test_screen_results_are_sorted(sample, awkward):
    dates = [row.dt for row in screens.overbought(sample.gold()).collect()]
    scores = [
        row.vol_zscore for row in screens.volume_anomalies(sample.gold()).collect()
    ]
    sort_keys = [
        (-row.dt.toordinal(), row.ticker) for row in awkward.silver().collect()
    ]
    latest_rows = screens.latest_features(awkward.silver(), 150).collect()
    assert dates == sorted(dates, reverse=True)
    assert scores == sorted(scores, reverse=True)
    assert [(-row.dt.toordinal(), row.ticker) for row in latest_rows] == sorted(
        sort_keys
    )[:150]
