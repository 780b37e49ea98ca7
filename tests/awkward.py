"""A synthetic test snapshot of edge cases: boundary values, ties and malformed rows."""

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

from tests.builders import (
    MARKET_OPEN,
    LOADED_AT,
    make_bar,
    landed,
    make_quote,
    reply,
    make_history_file,
    make_bar_series,
    write_snapshot,
)

MAX_PRICE = "99999999.9999"
MAX_VOLUME = 2**31 - 1

# The last two would sort in the opposite order in UTF-16.
EDGE_CASE_TICKERS = [
    "",
    " ",
    "AB",
    "ab",
    "AB ",
    "A'B\\",
    "ÅÖÜÅÖÜÅÖÜÅ",
    "Ａ",
    "\U0001f600" * 10,
]


def write_edge_case_snapshot(output_dir: Path) -> None:
    """Write all six tables with their rows shuffled."""
    rng = Random(7)
    watchlist_tickers = [
        *EDGE_CASE_TICKERS,
        "TWIN",
        "FLAT",
        "LATE",
        "NEW",
        "UNKNOWN",
        "MUCH.TOO.LONG",
        None,
        "AB",
    ]
    tables = {
        "bronze_ohlcv": _generate_bronze_bars(rng),
        "bronze_quotes": _generate_bronze_quotes(rng),
        "bar_history": _generate_bar_history(rng),
        "quote_payloads": _generate_quote_payloads(),
        "history_files": _generate_history_files(),
        "watchlists": [
            *({"list_id": 1, "ticker": ticker} for ticker in watchlist_tickers),
            *({"list_id": 2, "ticker": ticker} for ticker in ("AB", "TWIN", "HUGE")),
            {"list_id": 3, "ticker": None},
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    write_snapshot(output_dir, **tables)


def _generate_random_walk(rng: Random, length: int) -> list[float]:
    closes = [50.0]
    while len(closes) < length:
        closes.append(round(closes[-1] * (1 + rng.gauss(0, 0.02)), 2))
    return closes


def _generate_bronze_bars(rng: Random) -> list[dict]:
    rows = []
    for ticker in EDGE_CASE_TICKERS:
        volumes = [rng.choice([0, 100, 150, 200, 5000]) for _ in range(90)]
        rows += make_bar_series(
            ticker, _generate_random_walk(rng, 90), volumes, start=100
        )
    rows += [{**row, "ticker": "TWIN"} for row in rows if row["ticker"] == "AB"]
    rows += make_bar_series("FLAT", [10] * 70, [0] * 70, start=100)
    rows += make_bar_series("UP", range(1, 40), start=100) + make_bar_series(
        "DOWN", range(40, 1, -1), start=100
    )
    rows += make_bar_series("TIE", ["1.0000", "1.0001"] * 30, [1] * 60, start=100)
    rows += make_bar_series(
        "SEESAW", [8, 4, 8, 8, 4, 16, 8, 12], start=100
    ) + make_bar_series("ONE", [3])
    # These returns are equal as doubles but differ as exact fractions.
    rows += make_bar_series(
        "HUGE", ["49999999.9999", MAX_PRICE] * 6, [MAX_VOLUME] * 12, start=100
    )
    rows += make_bar_series(
        "HUGER", ["49999999.9998", "99999999.9997"] * 6, [MAX_VOLUME] * 12, start=100
    )
    rows += make_bar_series("TINY", ["0.0001", "0.0002", "0.0001", "0.0003"], start=100)
    rows += [
        make_bar("BAD", 100, 0),
        make_bar("BAD", 101, 5, open=-1),
        make_bar("BAD", 500, 5, volume=-1),
    ]
    rows += [
        make_bar("SWAPPED", 100 + n, 5 + n, high=-9 - n, low=n - 7, volume=n)
        for n in range(15)
    ]
    for day_offset, close in enumerate(_generate_random_walk(rng, 460), start=-150):
        delay_days = rng.choice([0] * 20 + [3, 40, 400])
        loaded_at = rng.choice(
            [LOADED_AT + timedelta(days=day_offset + delay_days)] * 30 + [None]
        )
        close = rng.choice([close] * 40 + [0, close * 2])
        if day_offset % 17:
            rows.append(
                make_bar(
                    "LATE", day_offset, close, rng.randrange(1000), loaded_at=loaded_at
                )
            )
    return rows


def _generate_bronze_quotes(rng: Random) -> list[dict]:
    rows = []
    for ticker in [
        *EDGE_CASE_TICKERS,
        "FLAT",
        "ONE",
        "UP",
        "BAD",
        "LATE",
        "NOBARS",
        "HUGE",
    ]:
        seconds = -2 * 86400
        for _ in range(400 if ticker == "AB" else 30):
            seconds += rng.choice([0, 0.000001, 1, 59, 300, 1800, 1800.000001, 40000])
            loaded_at = MARKET_OPEN + timedelta(
                seconds=seconds + rng.choice([0, 0, 0, 9e5])
            )
            rows.append(
                make_quote(
                    ticker,
                    seconds,
                    rng.choice([0, -1, 45, 50, 50, "50.0001", 55, 500]),
                    rng.choice([-1, 0, 7, MAX_VOLUME]),
                    source=rng.choice(["a", "B", ""]),
                    loaded_at=rng.choice([loaded_at] * 9 + [None]),
                )
            )
    rows += [make_quote("FROZEN", second, 7) for second in range(10)]
    # These timestamps fall in the daylight saving time gap of the test time zone.
    rows += [
        make_quote("GAP", 0, 9, ts=datetime(2024, 3, 10, 2, minute))
        for minute in (0, 4, 5, 59)
    ]
    return rows + rows[::9]


def _generate_bar_history(rng: Random) -> list[dict]:
    edge_case_prices = [
        None,
        nan,
        inf,
        -inf,
        0.0,
        -3.5,
        1e8,
        99999999.99994,
        99999999.99995,
        1.00005,
        1e-9,
    ]
    volumes = [None, nan, inf, -0.9, 10.9, 2147483647.9, 2147483648.0, -2147483648.9]
    rows = [
        landed(0, "NEW", 0, 10.0, bar_ts=None),
        landed(0, "ONE", 0, 3.0),
        landed(0, "BAD", 100, 4.0),
    ]
    for field in ("open", "high", "low", "adj_close"):
        indexed_prices = enumerate(edge_case_prices, start=len(rows))
        rows += [
            landed(0, "NEW", day_offset, 10.0, **{field: price})
            for day_offset, price in indexed_prices
        ]
    rows += [
        landed(0, "NEW", 60, price, open=2.0, adj_close=3.0)
        for price in edge_case_prices
    ]
    rows += [
        landed(0, "NEW", 70 + n, 10.0, volume=volume)
        for n, volume in enumerate(volumes)
    ]
    rows += [
        landed(0, ticker, 190, 8.0)
        for ticker in [*EDGE_CASE_TICKERS, None, "MUCH.TOO.LONG"]
    ]
    rows += [
        landed(0, "TWIN", 0, 9.0, bar_ts=timestamp)
        for timestamp in (
            datetime(2023, 12, 31, 23, 59, 59, 999999),
            datetime(2024, 1, 1),
            datetime(2024, 12, 30, 23, 59, 59, 999999),
            datetime(2024, 12, 31),
        )
    ]
    fetch_ranges = [
        ("LATE", -160, 0),
        ("UP", 99, 145),
        ("UP", 100, 139),
        ("UP", 101, 150),
        ("AB", 90, 195),
    ]
    for fetch_id, (ticker, start_day, end_day) in enumerate(fetch_ranges, start=2):
        day_offsets = [start_day, start_day, *range(start_day + 2, end_day)]
        closes = _generate_random_walk(rng, len(day_offsets))
        rows += [
            landed(0, ticker, day_offset, close, fetch_id=fetch_id, adj_close=close / 3)
            for day_offset, close in zip(day_offsets, closes)
        ]
    rows = [{**row, "arrival_seq": 3 * seq - 50} for seq, row in enumerate(rows)]
    return rows + rows[::7]


def _generate_quote_payloads() -> list[dict]:
    payloads = [
        '{"c":1.00005,"v":3}',
        '{"c":-1.00005}',
        '{"c":99999999.99994,"v":-2147483648}',
        '{"c":99999999.99995,"v":2147483648}',
        '{"c":1,"c":2,"v":null,"v":4}',
        ' {\n"v": 0, "note": "\\"c\\":9", "c": 2.5e-1} ',
        '{"pc":3,"meta":{"c":1,"v":1}}',
        '{"c":"7","v":5.0}',
        '{"c":true,"v":null}',
        '{"c":1} and more',
        '{"c":1},{"c":2}',
        '[{"c":1}]',
        '{"c":1',
        "{}",
        "null",
        "",
        None,
    ]
    tickers = [*EDGE_CASE_TICKERS, None, "MUCH.TOO.LONG", "UNLISTED"]
    pairs = [(ticker, payload) for ticker in tickers for payload in payloads]
    rows = [reply(*pair, seconds=index * 1.000001) for index, pair in enumerate(pairs)]
    return rows + rows[::5]


def _generate_history_files() -> list[dict]:
    flat_header = "Date,Open,High,Low,Close,Volume"
    lines = [
        "2025-01-02,1,2,0.5,1.00005,10.9",
        "2025-01-02,9,9,9,9,9",
        "2025-01-03 23:00:00-05:00,1e1,+2,.5,-3.,0",
        "2025-02-30,1,1,1,1,1",
        "2025-1-7,1,1,1,1,1",
        "2025-01-08,1,nan,1,1,1",
        "2025-01-09,1,1,1,1d,1",
        "2025-01-10,1,1,1,1e8,1",
        "2025-01-11,1,1,1,1,2147483648",
        "2025-01-12,1,1,1,1",
        "2025-01-13,1,1,1,1,1,",
        "2024-04-10,1,1,1,1,1",
        "",
        flat_header,
    ]
    multi_index_header = (
        "Price,Close,High,Low,Open,Volume\r\nTicker,A,A,A,A,A\r\nDate,,,,,\r\n"
    )
    bodies = [
        "\n".join([flat_header, *lines]),
        multi_index_header + "\r\n".join(lines).replace("2025-01-03", "2025-01-04"),
        "Close,Volume,Extra,Open,High,Low,Close\n2025-03-01,5,,1,2,3,4\n",
        "Date,open,High,Low,Close,Volume\n2025-03-02,1,1,1,1,1",
        flat_header,
        "Too many calls",
        "",
        None,
    ]
    tickers = ["AB", "", None, "MUCH.TOO.LONG"]
    pairs = [(ticker, body) for ticker in tickers for body in bodies]
    rows = [make_history_file(index - 3, *pair) for index, pair in enumerate(pairs)]
    return rows + rows[:2]
