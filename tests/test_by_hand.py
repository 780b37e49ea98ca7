"""Small test cases with hand-computed results, covering ties, nulls and boundary conditions."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import nan, sqrt

import pytest

from barloom.cli import get_named_queries
from barloom.operators import market, quality, screens
from barloom.schemas import GOLD_FEATURES
from tests.builders import (
    MARKET_OPEN,
    make_bar,
    day,
    frame,
    landed,
    price,
    make_quote,
    reply,
    make_bar_series,
    write_snapshot,
)

# The offset for which `day` returns the date of `MARKET_OPEN`.
QUOTE_DAY = 154


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a named query on a snapshot of the given tables."""

    def run_query(name, bars=(), **tables):
        write_snapshot(tmp_path, bronze_ohlcv=bars, **tables)
        return get_named_queries()[name](spark, str(tmp_path))

    return run_query


def assert_rows_close(df, *expected):
    """Assert that the sorted rows of `df` match `expected` within floating-point tolerance."""

    def decimal_to_float(value):
        return float(value) if isinstance(value, Decimal) else value

    def approx_if_float(value):
        return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value

    actual = sorted(tuple(map(decimal_to_float, row)) for row in df.collect())
    assert actual == [tuple(map(approx_if_float, row)) for row in expected]


def gold(spark, *rows):
    """Build a gold DataFrame from (ticker, day offset, close, feature overrides) tuples."""
    records = (
        {
            "ticker": ticker,
            "dt": day(n),
            "close": price(close),
            "volume": 2 * 10**9,
            **features,
        }
        for ticker, n, close, features in rows
    )
    return frame(spark, GOLD_FEATURES, records)


def listed(*entries):
    return [{"list_id": list_id, "ticker": ticker} for list_id, ticker in entries]


def stamp(day_of_month):
    return datetime(2024, 7, day_of_month)


def test_rsi_gain_loss_counts_first_bar_and_uses_14_row_window(query):
    bars = make_bar_series("A", [10, 0, 12, 9, *[9] * 14])
    assert_rows_close(
        query("rsi_gain_loss", bars).filter("day(dt) IN (1, 2, 3, 4, 16, 17, 18)"),
        ("A", day(0), 0, 0),
        ("A", day(2), 0.2 / 2, 0),
        ("A", day(3), 0.2 / 3, 0.25 / 3),
        ("A", day(15), 0.2 / 14, 0.25 / 14),
        ("A", day(16), 0, 0.25 / 14),
        ("A", day(17), 0, 0),
    )


def test_preview_keeps_first_valid_record_for_first_five_dates_in_range(query):
    rows = [("A", -1, 1.0), ("A", 0, nan), ("A", 0, -2.0), ("A", 0, 3.0), ("C", 0, 1.0)]
    rows += [("A", n, float(n)) for n in (9, 7, 5, 3, 1)] + [
        ("B", 364, 4.0),
        ("B", 365, 5.0),
    ]
    downloads = [landed(seq, *row) for seq, row in enumerate(rows)] * 2
    watchlists = listed((1, "A"), (2, "A"), (2, "B"), (2, None))
    preview_df = query("bars_preview", bar_history=downloads, watchlists=watchlists)
    assert_rows_close(
        preview_df["ticker", "dt", "close", "bar_no"],
        *(
            ("A", day(n), n or -2, bar_no)
            for bar_no, n in enumerate([0, 1, 3, 5, 7], 1)
        ),
        ("B", day(364), 4, 1),
    )


def test_ema_is_seeded_with_first_close(query):
    assert_rows_close(
        query(
            "ema_macd",
            [
                make_bar("A", 0, 100),
                make_bar("A", 1, 0),
                make_bar("A", 9, 451),
                make_bar("A", 10, 154),
            ],
        ),
        ("A", day(0), 100, 100, 0, 0),
        ("A", day(9), 154.0, 126.0, 28.0, 5.6),
        ("A", day(10), 154.0, 126 + 56 / 27, 700 / 27, 4.48 + 140 / 27),
    )


def test_max_drawdown_uses_latest_peak_and_earliest_trough(query):
    bars = [
        *make_bar_series("A", [3, 3, 2, 3, 9, 6]),
        *make_bar_series("B", [4, 1, 3]),
        *make_bar_series("C", [1, 1, 2]),
    ]
    assert_rows_close(
        query("max_drawdown", bars),
        ("A", 1 / 3, day(1), day(2), day(3)),
        ("B", 0.75, day(0), day(1), None),
        ("C", 0, None, None, None),
    )


def test_resampled_weeks_start_on_monday_and_returns_span_empty_periods(query):
    large_volume = 2 * 10**9
    bars = [
        make_bar("A", 1, 4, large_volume, open=3, low=9),
        make_bar("A", 6, 5, large_volume, high=1),
        make_bar("A", 31, 10, 1),
    ]
    assert_rows_close(
        query("bars_resample", bars),
        ("A", "month", date(2024, 1, 1), 3, 4, 5, 5, 2 * large_volume, 2, None),
        ("A", "month", date(2024, 2, 1), 10, 10, 10, 10, 1, 1, 1.0),
        ("A", "week", date(2024, 1, 1), 3, 4, 5, 5, 2 * large_volume, 2, None),
        ("A", "week", date(2024, 1, 29), 10, 10, 10, 10, 1, 1, 1.0),
    )


def test_latest_per_ticker_returns_latest_valid_row_and_preserves_nulls(query):
    bars = [
        *make_bar_series("A", [2, 3, 0]),
        make_bar("B", -900, 5),
        make_bar("C", 0, 0),
    ]
    latest_df = query("latest_per_ticker", bars)
    assert_rows_close(
        latest_df["ticker", "dt", "ret_1d", "ret_5d", "ma_50", "history_rows"],
        ("A", day(1), 0.5, None, 2.5, 2),
        ("B", day(-900), None, None, 5, 1),
    )


def test_watchlist_features_use_lookback_bars_before_date_range(query):
    bars = [
        make_bar("A", -700, 2),
        make_bar("A", 0, 4),
        make_bar("A", 364, 3),
        make_bar("A", 365, 9),
        make_bar("a", 0, 1),
    ]
    features_df = query(
        "watchlist_features", bars, watchlists=listed((1, "A"), (2, "A"), (2, None))
    )
    assert_rows_close(
        features_df["dt", "ret_1d", "ma_200"], (day(0), 1.0, 3), (day(364), -0.25, 3)
    )


def test_true_range_and_typical_price_use_high_and_low_as_stored(query):
    bars = [
        make_bar("A", 0, 10, 0, high=9, low=12),
        make_bar("A", 1, 14, 1, high=15, low=14),
        make_bar("A", 2, 8, 2, high=9, low=7),
    ]
    assert_rows_close(
        query("high_low_features", bars),
        ("A", day(0), 3, 3, None, 9, 12),
        ("A", day(1), 5, 4, 14.3333, 15, 12),
        ("A", day(2), 7, 5, 10.1111, 15, 7),
    )


def test_touching_long_moving_average_is_not_a_crossover(spark):
    short_mas = [5, 6, 5, 6, 5, 4, 4, 7]
    rows = (
        ("A", n, 1, {"ma_50": price(x), "ma_200": price(5)})
        for n, x in enumerate(short_mas)
    )
    assert_rows_close(
        screens.ma_crossovers(gold(spark, *rows)),
        ("A", day(5), "down", 1, 4, 5),
        ("A", day(7), "up", 1, 7, 5),
    )


def test_overbought_episode_ends_at_rsi_70_or_null_but_spans_date_gaps(spark):
    gold_df = gold(
        spark,
        ("A", 0, 4, {"rsi_14": 80.0, "vol_zscore": 2.0}),
        ("A", 50, 5, {"rsi_14": 70.01, "vol_zscore": 2.1}),
        ("A", 51, 5, {"rsi_14": 70.0}),
        ("A", 52, 5, {"rsi_14": 90.0}),
        ("A", 53, 5, {}),
        ("A", 54, 5, {"rsi_14": 75.0}),
    )
    assert_rows_close(
        screens.overbought_episodes(gold_df),
        ("A", day(0), day(50), 2, 80, 1, 0.25, False),
        ("A", day(52), day(52), 1, 90, 0, 0, False),
        ("A", day(54), day(54), 1, 75, 0, 0, True),
    )


def test_volume_spike_matches_overbought_rows_0_to_14_days_later(spark):
    gold_df = gold(
        spark,
        ("A", 0, 1, {"vol_zscore": 3.0, "rsi_14": 70.0}),
        ("A", 14, 1, {"vol_zscore": 2.5, "rsi_14": 71.0}),
        ("A", 15, 1, {"vol_zscore": 2.0, "rsi_14": 72.0}),
        ("B", 10, 1, {"vol_zscore": 4.0}),
    )
    assert_rows_close(
        screens.overbought_after_volume_spike(gold_df),
        ("A", day(0), 3, 1, day(14), 71),
        ("A", day(14), 2.5, 2, day(14), 71),
        ("B", day(10), 4, 0, None, None),
    )


def test_forward_returns_are_counted_for_every_matching_signal(spark):
    overbought = {"rsi_14": 71.0}
    both_signals = {"rsi_14": 71.0, "vol_zscore": 3.0}
    rows = [
        (4, both_signals),
        (8, overbought),
        (4, {}),
        (4, {}),
        (5, {}),
        (15, both_signals),
    ]
    gold_df = gold(spark, *(("A", n, *row) for n, row in enumerate(rows)))
    first_row_stats = [(1, 1, 1.0, 1.0, 1.0), (5, 1, 2.75, 2.75, 1.0)]
    assert_rows_close(
        screens.signal_forward_returns(gold_df),
        ("all", 1, 5, 0.55, 0.25, 0.6),
        ("all", *first_row_stats[1]),
        *(("both", *stats) for stats in first_row_stats),
        ("overbought", 1, 2, 0.25, 0.25, 0.5),
        ("overbought", *first_row_stats[1]),
        *(("volume_anomaly", *stats) for stats in first_row_stats),
    )


def test_conflict_audit_compares_latest_valid_record(query):
    downloads = [
        *[landed(1, "A", 0, 9.0), landed(2, "A", 0, 1.0, high=2.0, volume=7.0)] * 2,
        landed(3, "A", 0, nan),
        landed(4, "A", 1, 5.0),
        landed(5, "A", 2, 9.0),
        landed(6, "A", 2, 3.0),
        landed(7, "A", 3, 4.0),
    ]
    assert_rows_close(
        query(
            "bars_conflict_audit",
            make_bar_series("A", [1, 0, 3]),
            bar_history=downloads,
        ),
        ("A", day(0), "high,volume", 1, 1, 2, False),
        ("A", day(1), "open,high,low,close", 0, 5, 1, True),
    )


def test_backfill_restates_next_199_stored_rows(query):
    bars = [
        make_bar("A", 0, 10),
        make_bar("A", 1, 0),
        *make_bar_series("A", [10] * 201, start=3),
    ]
    incoming_rows = [(1, 7.0), (2, 40.0), (2, 9.0), (300, 1.0), (-1, 0.0)]
    downloads = [landed(seq, "A", *row) for seq, row in enumerate(incoming_rows)]
    impact_df = query("backfill_impact", bars, bar_history=downloads)
    assert_rows_close(
        impact_df.filter(f"dt NOT BETWEEN '{day(5)}' AND '{day(200)}'"),
        ("A", day(3), 1, 0, -0.75, 10, 20),
        ("A", day(4), 1, 0, 0, 10, 17.5),
        ("A", day(201), 1, 0, 0, 10, 10.15),
    )


def test_features_use_only_bars_available_as_of_load_time(query):
    loads = [(2, None), (8, stamp(2)), (4, stamp(1)), (6, stamp(2))]
    bars = [
        make_bar("A", n, close, loaded_at=loaded_at)
        for n, (close, loaded_at) in enumerate(loads)
    ]
    assert_rows_close(
        query("features_as_loaded", bars)["dt", "ret_1d", "ma_50", "loaded_at"],
        (day(1), 3.0, 5, stamp(2)),
        (day(2), 1.0, 3, stamp(1)),
        (day(3), 0.5, 5, stamp(2)),
    )


def test_scale_break_requires_distinct_known_load_times_and_50_percent_gap(query):
    loads = [(2, 1), (6, 1), (0, 2), (4, 2), ("5.9999", 3), (1, None), (9, 4)]
    bars = [
        make_bar("A", n, close, loaded_at=load_day and stamp(load_day))
        for n, (close, load_day) in enumerate(loads)
    ]
    assert_rows_close(
        query("price_scale_breaks", bars), ("A", day(3), day(1), 4, 6, 2 / 3, 2)
    )


def test_quality_report_counts_every_violation_per_row(query):
    bars = [
        make_bar("A", 0, 0, -1),
        make_bar("A", 1, 5, 0),
        make_bar("A", 2, 5, high=4, low=6),
    ]
    bars += [make_bar("A", 3, 5, low=0), make_bar("B", 0, 5, open=-1)]
    assert_rows_close(
        query("layer_quality_report", bars),
        ("A", 4, 3, 1, 1, 1, 1, 2, day(1), day(3)),
        ("B", 1, 0, 1, 0, 0, 0, 0, None, None),
    )


def test_bar_gaps_count_days_on_which_any_ticker_has_a_bar(query):
    bars = [
        make_bar("A", 0, 1),
        make_bar("A", 1, 0),
        make_bar("A", 5, 1),
        make_bar("A", 9, 1),
    ]
    bars += [make_bar("B", 2, 0), make_bar("B", 10, 1)]
    assert_rows_close(query("bar_gaps", bars), ("A", day(0), day(5), 2, 1))


def test_freshness_includes_watchlist_tickers_never_loaded(query):
    assert_rows_close(
        query(
            "watchlist_freshness",
            [make_bar("A", 1, 1), make_bar("A", 20, 0), make_bar("UNLISTED", 8, 1)],
            watchlists=listed((1, "A"), (1, "A"), (2, "A"), (2, ""), (2, None)),
            bronze_quotes=[
                make_quote("A", 0, 1),
                make_quote("A", 5, -1),
                make_quote("A", 5, -1),
            ],
        ),
        ("", 1, None, None, None, 0),
        ("A", 2, day(1), 7, MARKET_OPEN + timedelta(seconds=5), 3),
    )


def test_feature_profile_excludes_nulls_from_statistics(spark):
    values = [(0, 10.0), (1, None), (30, 30.0), (31, 50.0), (60, None)]
    gold_df = gold(spark, *(("A", n, 1, {"rsi_14": value}) for n, value in values))
    assert_rows_close(
        quality.feature_profile(gold_df).filter("feature = 'rsi_14'").drop("feature"),
        (date(2024, 1, 1), 3, 1, 10, 30, 20, sqrt(200)),
        (date(2024, 2, 1), 1, 0, 50, 50, 50, None),
        (date(2024, 3, 1), 1, 1, None, None, None, None),
    )


def test_market_breadth_uses_strict_thresholds_and_accumulates_net_advances(spark):
    gold_df = gold(
        spark,
        ("A", 0, 5, {}),
        (
            "A",
            1,
            5,
            {"ret_1d": 0.3, "ma_200": price(4), "rsi_14": 71.0, "vol_zscore": 2.0},
        ),
        (
            "B",
            1,
            5,
            {"ret_1d": 0.0, "ma_200": price(5), "rsi_14": 70.0, "vol_zscore": 2.1},
        ),
        ("A", 2, 5, {"ret_1d": -0.1}),
    )
    assert_rows_close(
        market.market_breadth(gold_df),
        (day(0), 1, 0, 0, 0, 0, 0, 2 * 10**9, None, 0),
        (day(1), 2, 1, 0, 1, 1, 1, 4 * 10**9, 0.15, 1),
        (day(2), 1, 0, 1, 0, 0, 0, 2 * 10**9, -0.1, 0),
    )


def test_top_movers_break_ties_by_ticker_and_keep_top_ten(query):
    closes_by_ticker = {
        ticker: [3 * n, 4 * n] for n, ticker in enumerate("aJIHGFEDCB", 1)
    }
    closes_by_ticker |= {"z": [1, 2], "FLAT": [1, 1], "DOWN": [2, 1]}
    bars = [
        row
        for ticker, closes in closes_by_ticker.items()
        for row in make_bar_series(ticker, closes)
    ]
    assert_rows_close(
        query("daily_top_movers", bars)["side", "place", "ticker", "ret_1d"],
        ("gainer", 1, "z", 1.0),
        *(
            ("gainer", rank, ticker, 1 / 3)
            for rank, ticker in enumerate("BCDEFGHIJ", 2)
        ),
        ("loser", 1, "DOWN", -0.5),
    )


def test_reconciliation_breaks_timestamp_ties_by_price_and_uses_inclusive_range(query):
    prices = [(0, 6), (0, 4), (1, 0), (2, 7), (2, 7), (2, 3), (86_400, 5)]
    quotes = [make_quote("A", *pair) for pair in prices]
    bars = [make_bar("A", QUOTE_DAY, 5, low=4, high=6), make_bar("A", QUOTE_DAY + 1, 0)]
    assert_rows_close(
        query("quotes_bars_reconcile", bars, bronze_quotes=quotes),
        ("A", day(QUOTE_DAY), 5, 4, 7, 3, 7, 5, 2, 3),
        ("A", day(QUOTE_DAY + 1), 1, 5, 5, 5, 5, None, None, None),
    )


def test_quote_asof_join_uses_latest_completed_day_regardless_of_age(query):
    quotes = [
        make_quote("A", 0, -1),
        make_quote("A", 0, -1),
        make_quote("A", 86_400, 9),
        make_quote("B", 0, 9),
    ]
    bars = [
        make_bar("A", -900, 2, 0),
        make_bar("A", QUOTE_DAY, 4),
        make_bar("B", QUOTE_DAY, 1),
    ]
    joined_df = query("quotes_with_features", bars, bronze_quotes=quotes)
    assert_rows_close(
        joined_df["ticker", "price", "feature_dt", "close", "ma_50", "vwap_10"],
        *[("A", -1, day(-900), 2, 2, None)] * 2,
        ("A", 9, day(QUOTE_DAY), 4, 3, 4),
        ("B", 9, None, None, None, None),
    )


def test_heavy_hitter_threshold_is_one_percent_of_calls_with_non_null_ticker(query):
    payloads = [
        reply(ticker, None) for ticker in ["A"] * 197 + ["", "", "a"] + [None] * 50
    ]
    assert_rows_close(
        query("heavy_tickers_approx", quote_payloads=payloads),
        ("", 2, 200),
        ("A", 197, 200),
    )


def make_bar_history(fetch_id, *adj_closes):
    """Build one ticker's bars with a raw close of 100 from (day offset, adjusted close) pairs."""
    return [
        landed(
            100 * fetch_id + n, "A", n, 100.0, adj_close=adj_close, fetch_id=fetch_id
        )
        for n, adj_close in adj_closes
    ]


def test_corporate_action_uses_latest_download_containing_both_dates(query):
    downloads = [
        *make_bar_history(1, (0, 30.0), (1, 49.0), (2, 50.0), (3, 50.04)),
        *make_bar_history(2, (0, 10.0), (1, 20.0), (3, 90.0)),
        *make_bar_history(3, (3, None), (4, 100.0)),
    ]
    assert_rows_close(
        query("corporate_actions", bar_history=downloads * 2),
        ("A", day(1), day(0), 2, 0.5, "split"),
        ("A", day(2), day(1), 1, 0.98, "dividend"),
    )


def test_rescale_applies_corporate_actions_after_bar_date_and_load_time(query):
    loads = [
        ("0.0005", None),
        (8, datetime(2024, 1, 6, 23)),
        (9e7, None),
        (8, stamp(1)),
    ]
    bars = [
        make_bar("A", n, close, loaded_at=loaded_at)
        for n, (close, loaded_at) in enumerate(loads)
    ]
    rescaled_df = query(
        "bars_rescale",
        bars,
        bar_history=make_bar_history(1, (4, 30.0), (5, 10.0), (6, 20.0)),
    )
    assert_rows_close(
        rescaled_df["dt", "close", "action_count", "factor", "rescaled"],
        (day(0), 0.0008, 2, 1.5, True),
        (day(1), 4, 1, 0.5, True),
        (day(2), 9e7, 2, 1.5, False),
        (day(3), 8, 0, 1, False),
    )


def test_price_spike_requires_two_neighbours_and_more_than_twice_local_median(query):
    quotes = [
        make_quote("A", n, value) for n, value in enumerate([10, 20, 0, 10, 21, 5])
    ]
    quotes += [
        make_quote("A", 0, 10, loaded_at=None),
        make_quote("A", 86_400, 1),
        make_quote("A", 86_401, 9),
    ]
    assert_rows_close(
        query("silver_quotes", bronze_quotes=quotes)[
            "price", "copies", "local_median", "verdict"
        ],
        (0, 1, None, "unusable"),
        (1, 1, 1, "clean"),
        (5, 1, 10, "clean"),
        (9, 1, 1, "clean"),
        (10, 1, 10, "clean"),
        (10, 2, 10, "clean"),
        (20, 1, 10, "clean"),
        (21, 1, 10, "spike"),
    )


def test_backtest_forward_fills_halted_ticker_price_and_empty_portfolio_value(query):
    bars = [
        *make_bar_series("A", [10] * 21, start=10),
        make_bar("A", 31, 12),
        make_bar("A", 60, 99),
    ]
    bars += [
        *make_bar_series("B", [5] * 20 + [10], start=10),
        make_bar("B", 32, 5),
        make_bar("B", 60, 10),
    ]
    assert_rows_close(
        query("momentum_backtest", bars).filter("portfolio IN (1, 3)"),
        (1, day(31), day(30), 1, 1.2, 0.2),
        (1, day(32), day(30), 1, 1.2, 0),
        (1, day(60), day(32), 1, 2.4, 1.0),
        (3, day(31), day(30), 1, 1, 0),
        (3, day(32), day(30), 1, 0.5, -0.5),
        (3, day(60), day(32), 0, 0.5, 0),
    )


def test_value_at_risk_uses_only_prior_days(query):
    bars = make_bar_series("A", [100, 50] + [50] * 19 + [40, 30])
    assert_rows_close(
        query(
            "watchlist_value_at_risk",
            bars,
            watchlists=listed((1, "A"), (1, "A"), (1, None)),
        ),
        (1, day(21), 1, -0.2, 20, 0.5, 0.5, False),
        (1, day(22), 1, -0.25, 21, 0.2, 0.35, True),
    )
