"""Test parsing and validation of landed feeds. The malformed payloads and files are synthetic."""

from dataclasses import replace
from math import inf, nan

import pytest

from barloom.operators.bar_feed import (
    check_bars,
    validate_history_files,
    deduplicate_keep_first,
    deduplicate_keep_last,
    normalize_bars,
)
from barloom.operators.contracts import ContractViolation
from barloom.operators.quote_feed import check_quotes
from barloom.plans.loads import write_checked
from barloom.schemas import HISTORY_FILES
from barloom.sources.landing import FILE_FORMATS, Landing
from tests.builders import (
    collect_column,
    day,
    frame,
    history,
    landed,
    price,
    replies,
    reply,
    make_history_file,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows

FLAT_HEADER = "Date,Open,High,Low,Close,Volume"

VALID_PAYLOADS = {
    '{"c":12.5,"v":300}': ("12.5", 300),
    '{"c":12}': ("12", 0),
    '{"c":-1.00005,"v":-0}': ("-1.0001", 0),
    '{"c":1.00004999999999999999}': ("1", 0),
    '{"c":99999999.99994,"v":2147483647}': ("99999999.9999", 2147483647),
    '{"pc":9,"c":1,"cv":8,"av":7}': ("1", 0),
    '{"c":1,"v":1.5,"c":2,"v":3}': ("2", 3),
    '{"c":null,"c":1.25E+1}': ("12.5", 0),
    '{"\\u0063":3}': ("3", 0),
    '{"c":4,"C":5,"V":null}': ("4", 0),
    '{"c":4,"meta":{"c":5,"v":6,"v":7},"note":"\\"v\\":8}"}': ("4", 0),
    '{"c":{"a":1,"a":2},"c":3}': ("3", 0),
    '{"c":5' + ',"x":1' * 20_000 + "}": ("5", 0),
    '{"c":6,"x":' + "7" * 1_200 + "}": ("6", 0),
    '{"c":7,"x":' + '[{"v":' * 550 + "1" + "}]" * 550 + "}": ("7", 0),
    '{"c":0.00004' + "9" * 40 + "}": ("0", 0),
    '{"c":0e99}': ("0", 0),
    '{"c":1e-99999999999999}': ("0", 0),
    '{"c":0.' + "0" * 60 + "125e62}": ("12.5", 0),
}

REJECTED_PAYLOADS = {
    "payload": [
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[]",
        '[{"c":1}]',
        '{"c":1',
        '{"c":1,}',
        '{"c":01}',
        '{"c":1.}',
        '{"c":+1}',
        '{"c":NaN}',
        "{'c':1}",
        "{c:1}",
        '{"c":1}}',
        '{"c":1} x',
        '{"c":1}{"c":2}',
        '{"c":1},{"c":2}',
        '{"c":1},{"c":2}]}',
        '{"c":1}],"items":[{"c":1}',
        '{"c":1,"note":"a\tb"}',
        '{"c":1,"v":[x]}',
        '{"c":1,"x":[[1]2]}',
        '{"c":1,"x":-[]}',
    ],
    "price": [
        "{}",
        '{"C":1}',
        '{"c":null}',
        '{"c":"1"}',
        '{"c":true}',
        '{"c":[1]}',
        '{"c":{"a":1,"a":2}}',
        '{"c":1e400}',
        '{"c":-99999999.99995}',
        '{"c":1,"c":null}',
        '{"c":7,"c":{"a":1,"a":2}}',
        '{"c":1e99999999999999}',
    ],
    "volume": [
        '{"c":1,"v":null}',
        '{"c":1,"v":5.0}',
        '{"c":1,"v":5e0}',
        '{"c":1,"v":"5"}',
        '{"c":1,"v":false}',
        '{"c":2,"v":{"a":1,"a":2}}',
        '{"c":1,"v":2147483648}',
        '{"c":1,"v":' + "9" * 50 + "}",
    ],
    "price,volume": ['{"v":0.5}'],
}


@pytest.mark.parametrize("padding", ["", " \n"], ids=["compact", "padded"])
def test_parses_valid_quote_payloads(spark, padding):
    rows = [
        reply(str(i), padding + payload + padding)
        for i, payload in enumerate(VALID_PAYLOADS)
    ]
    expected = [
        (str(i), price(c), v) for i, (c, v) in enumerate(VALID_PAYLOADS.values())
    ]
    valid_df = check_quotes(replies(spark, *rows)).valid
    assert collect_sorted_tuples(valid_df, "ticker", "price", "volume") == sorted(
        expected
    )


@pytest.mark.parametrize("padding", ["", " \n"], ids=["compact", "padded"])
def test_rejects_invalid_quote_payloads(spark, padding):
    expected = [
        (payload + padding, reason)
        for reason, payloads in REJECTED_PAYLOADS.items()
        for payload in payloads
    ]
    validated = check_quotes(
        replies(spark, *(reply("A", payload) for payload, _ in expected))
    )
    assert collect_sorted_tuples(validated.rejected, "payload", "reasons") == sorted(
        expected
    )


def test_validates_quote_metadata(spark):
    df = replies(
        spark,
        reply(None, None),
        reply("ELEVEN.CHRS", '{"c":1}'),
        reply("\U0001f600" * 10, '{"c":1}'),
        {**reply("", '{"c":1}'), "received_at": None},
    )
    reasons = collect_sorted_tuples(check_quotes(df).rejected, "reasons")
    assert reasons == [("ticker",), ("ticker,payload",), ("ts",)]
    assert check_quotes(df, source="x" * 21).valid.isEmpty()


def test_adjusts_prices_but_not_volume(spark):
    df = history(
        spark,
        landed(1, "A", 0, 10.0, open=8.0, adj_close=2.5, volume=10.9),
        landed(2, "A", 0, 1.00005, open=-1.00005, volume=-0.9),
        landed(3, "A", 0, 0.0, open=8.0, adj_close=2.5),
    )
    assert collect_sorted_tuples(
        normalize_bars(df), "arrival_seq", "open", "close", "volume"
    ) == [
        (1, 2, 2.5, 10),
        (2, price("-1.0001"), price("1.0001"), 0),
        (3, None, 2.5, 100),
    ]


def test_rejected_bars_list_all_invalid_fields_and_preserve_raw_values(spark):
    invalid_bar = landed(
        2, None, 0, None, open=nan, high=inf, low=1e8, volume=2.0**31, bar_ts=None
    )
    validated = check_bars(history(spark, landed(1, "", 0, -1.0), invalid_bar))
    (rejected,) = validated.rejected.collect()
    assert rejected.reasons == "ticker,open,high,low,close,volume,dt"
    assert (rejected.high, rejected.low) == (inf, 1e8)
    assert collect_sorted_tuples(validated.valid, "arrival_seq") == [(1,)]


def test_deduplication_ignores_exact_duplicates_and_invalid_rows(spark):
    closes = [(1, nan), (2, 20.0), (2, 20.0), (5, 50.0), (9, None)]
    valid_df = check_bars(
        history(spark, *(landed(seq, "A", 0, x) for seq, x in closes))
    ).valid
    assert collect_sorted_tuples(deduplicate_keep_first(valid_df), "close") == [(20,)]
    assert collect_sorted_tuples(
        deduplicate_keep_last(valid_df), "close", "deliveries"
    ) == [(50, 2)]


def test_each_file_is_parsed_using_its_own_header(spark):
    multilevel_header = (
        "Price,Close,High,Low,Open,Volume\r\nTicker,A,A,A,A,A\r\nDate,,,,,\r\n"
    )
    files = [
        make_history_file(
            1,
            "A",
            "Date,Open,High,Low,Close,Volume,Dividends\n2024-01-01,1,2,3,4,5.9,x\n",
        ),
        make_history_file(
            2, "A", multilevel_header + "2024-01-02 00:00:00+09:00,4,2,3,1,5\r\n\r\n"
        ),
        make_history_file(
            3, "A", "Open,Volume,Close,Low,High,Open\n2024-01-03T23:00Z,5,4,3,2,1"
        ),
    ]
    validated = validate_history_files(frame(spark, HISTORY_FILES, files))
    expected = [("A", day(n), 1, 2, 3, 4, 5) for n in range(3)]
    assert collect_sorted_tuples(validated.valid.drop("arrival_seq")) == expected
    assert validated.rejected.isEmpty()


def test_parses_finite_numbers_with_extreme_exponents(spark):
    body = (
        f"{FLAT_HEADER}\n2024-01-01,1e-10000,0e99,25e-00000001,-1e-99999999999,0e99999"
    )
    valid_df = validate_history_files(
        frame(spark, HISTORY_FILES, [make_history_file(1, "A", body)])
    ).valid
    assert collect_sorted_tuples(valid_df.drop("arrival_seq")) == [
        ("A", day(0), 0, 0, 2.5, 0, 0)
    ]


def test_invalid_lines_and_unparseable_files_are_rejected_with_reasons(spark):
    lines = [FLAT_HEADER, "2024-02-30,1,1,1,1,1", "2024-01-01,1,nan,1,0x1p3,", "1"]
    bodies = ["\n".join(lines), "Too many calls\nwait", None]
    files_df = frame(
        spark,
        HISTORY_FILES,
        (make_history_file(i, "A", body) for i, body in enumerate(bodies)),
    )
    assert collect_sorted_tuples(
        validate_history_files(files_df).rejected,
        "file_id",
        "line_no",
        "line",
        "reasons",
    ) == [
        (0, 2, lines[1], "dt"),
        (0, 3, lines[2], "high,close,volume"),
        (0, 4, lines[3], "fields"),
        (1, None, bodies[1], "header"),
        (2, None, None, "header"),
    ]


def test_deduplication_keeps_first_valid_line_of_earliest_file(spark):
    def make_csv(*closes):
        return FLAT_HEADER + "".join(f"\n2024-01-01,1,1,1,{x},1" for x in closes)

    files = [
        make_history_file(2**63 - 1, "A", make_csv(1)),
        make_history_file(-(2**63), "A", make_csv("", 2, 3)),
    ]
    valid_df = validate_history_files(frame(spark, HISTORY_FILES, files)).valid
    assert collect_column(deduplicate_keep_first(valid_df), "close") == [2]


def test_rejects_rows_with_null_ordering_key(spark):
    file = make_history_file(None, "A", f"{FLAT_HEADER}\n2024-01-01,1,1,1,1,1")
    validated_lines = validate_history_files(frame(spark, HISTORY_FILES, [file]))
    validated_bars = check_bars(history(spark, landed(None, "A", 0, 1.0)))
    assert collect_sorted_tuples(validated_lines.rejected, "reasons") == [("file_id",)]
    assert collect_sorted_tuples(validated_bars.rejected, "reasons") == [
        ("arrival_seq",)
    ]


def test_valid_and_rejected_counts_sum_to_input_count(spark, awkward, tmp_path):
    payloads_df = awkward.quote_payloads()
    write_checked(
        check_quotes(payloads_df), f"{tmp_path}/valid", f"{tmp_path}/rejected"
    )
    counts = [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("valid", "rejected")
    ]
    assert all(counts) and sum(counts) == payloads_df.count()


def test_strict_validation_failure_writes_nothing(awkward, tmp_path):
    with pytest.raises(ContractViolation, match="bars"):
        write_checked(
            check_bars(awkward.bar_history()), f"{tmp_path}/a", f"{tmp_path}/b", True
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("file_format", FILE_FORMATS)
@pytest.mark.parametrize("table", ["quote_payloads", "bar_history", "history_files"])
def test_landed_rows_round_trip_in_each_format(
    spark, awkward, tmp_path, table, file_format
):
    df = getattr(awkward, table)()
    landing = Landing(str(tmp_path), df.schema, file_format)
    landing.land(df)
    assert_same_rows(landing.read(spark), df)


def test_landed_csv_supports_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"ticker,payload,received_at\r\nA,{},2024-06-03 09:30:00\r\n"
    )
    landing = Landing.quotes(str(tmp_path), "csv")
    assert_same_rows(
        landing.read(spark).drop("damaged_line"), replies(spark, reply("A", "{}"))
    )


def test_corrupt_landed_record_is_not_silently_dropped(spark, tmp_path):
    (tmp_path / "cut-off.json").write_text('{"ticker":"A","payl')
    landing = Landing.quotes(str(tmp_path))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        replace(landing, lenient=False).read(spark).collect()
    rejected_df = check_quotes(landing.read(spark)).rejected
    assert collect_sorted_tuples(rejected_df) == [
        (None, None, None, '{"ticker":"A","payl', "line")
    ]
