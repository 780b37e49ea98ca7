"""Fuzz the feed parsers with mutated synthetic input, using Python's parsers as the reference."""

import json
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from random import Random

from barloom.operators.bar_feed import CSV_LABELS, validate_history_files
from barloom.operators.quote_feed import check_quotes
from barloom.schemas import BAR_COLUMNS, HISTORY_FILES
from tests.builders import (
    frame,
    replies,
    reply,
    make_history_file,
    collect_sorted_tuples,
)


def mutate_text(rng: Random, text: str, tokens: list[str]) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(tokens) + text[pos + rng.randrange(3) :]
    return text


def stored_price(value: Decimal) -> Decimal | None:
    in_range = value.copy_abs() < Decimal("99999999.99995")
    return value.quantize(Decimal("0.0001"), ROUND_HALF_UP) if in_range else None


def refuse(constant: str):
    raise ValueError(constant)


def parse_expected_quote(payload: str) -> tuple:
    try:
        fields = json.loads(payload, parse_float=Decimal, parse_constant=refuse)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return None, None, "payload"
    price, volume = fields.get("c"), fields.get("v", 0)
    price = stored_price(Decimal(price)) if type(price) in (int, Decimal) else None
    volume = volume if type(volume) is int and -(2**31) <= volume < 2**31 else None
    invalid_fields = [
        name for name, value in [("price", price), ("volume", volume)] if value is None
    ]
    return price, volume, ",".join(invalid_fields) or None


def test_quote_parser_matches_strict_json_reference(spark):
    rng = Random(1)
    seed_payloads = [
        '{"c":12.34565,"v":300}',
        '{"o":-1,"c":99999999.9999,"pc":0.5,"v":214748364}',
        '{"v": 7, "c": 2.5e1, "m": {"c": [1, null], "v": "x"}}',
        '{"c":7,"v":[1,{"v":2}],"c":{"a":1,"a":[]},"v":3}',
        '{"c":{"c":1,"c":[2,"]"]},"v":4,"\\u0063":5,"v":{"a":{},"a":"\\""}}',
    ]
    tokens = [
        *'{}[]",:.-+e059cv \n\t\\/é',
        "",
        "null",
        '"c":',
        '"v":',
        ',"c":1',
        ',"v":2',
        "NaN",
    ]
    payloads = {
        mutate_text(rng, rng.choice(seed_payloads), tokens) for _ in range(30_000)
    }
    validated = check_quotes(
        replies(spark, *(reply(str(i), payload) for i, payload in enumerate(payloads)))
    )
    actual = {
        int(row.ticker): (row.price, row.volume, row.reasons)
        for row in validated.rows.collect()
    }
    mismatches = {
        payload: actual[i]
        for i, payload in enumerate(payloads)
        if actual[i] != parse_expected_quote(payload)
    }
    assert not mismatches


def parse_expected_bars(ticker: str, body: str) -> list[tuple]:
    header, *lines = (line.split(",") for line in re.split("\r?\n", body))
    bars = []
    for fields in lines:
        try:
            bar_date = date.fromisoformat(
                re.match(r"[0-9]+-[0-9]+-[0-9]+", fields[0])[0]
            )
            raw_values = [
                Decimal(fields[header.index(label, 1)]) for label in CSV_LABELS.values()
            ]
            values = [*map(stored_price, raw_values[:4]), int(raw_values[4])]
        except (IndexError, InvalidOperation, OverflowError, TypeError, ValueError):
            continue
        if (
            len(fields) == len(header)
            and None not in values
            and -(2**31) <= values[4] < 2**31
        ):
            bars.append((ticker, bar_date, *values))
    return bars


def test_history_file_parser_matches_line_by_line_reference(spark):
    rng = Random(2)
    seed_csv = (
        "Price,Close,High,Low,Open,Volume\r\n"
        "2024-02-29,1.00005,9999.5,-0.25,3,214.9\n"
        "2023-12-31 00:00:00-05:00,1e2,7.,.5,0,0\n"
    )
    tokens = [*",.-+e0139 \n\rdT", "", "nan", "inf", "Close", "\r\n"]
    bodies = [mutate_text(rng, seed_csv, tokens) for _ in range(20_000)]
    files_df = frame(
        spark,
        HISTORY_FILES,
        (make_history_file(i, str(i), x) for i, x in enumerate(bodies)),
    )
    expected = {
        bar
        for i, body in enumerate(bodies)
        for bar in parse_expected_bars(str(i), body)
    }
    actual = set(
        collect_sorted_tuples(validate_history_files(files_df).valid, *BAR_COLUMNS)
    )
    assert not {bodies[int(bar[0])] for bar in actual ^ expected}
