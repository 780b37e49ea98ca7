"""Parse raw quote feed responses into quotes.

Spark's JSON functions tolerate trailing text and malformed fields, round long numbers, and fail on
deeply nested or long values. Responses are therefore validated against the RFC 8259 grammar with
regular expressions, which have no such limits, and price and volume are extracted as strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from barloom.operators.contracts import (
    QUOTE_CONTRACT,
    Checked,
    with_pushdown_barrier,
    parse_price,
)
from barloom.schemas import INT

# The source label stored with this feed's quotes, and the single-letter JSON keys to extract.
QUOTE_SOURCE = "finnhub"
PRICE_FIELD = "c"
VOLUME_FIELD = "v"

_WHITESPACE = r"[ \t\n\r]*+"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_CHARACTERS = r'(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'

# Fast path for the typical response: a compact object of numbers, such as {"c":12.5,"v":300}.
_PLAIN_MEMBER = rf'"[a-z]++":{_NUMBER}'
_PLAIN_REPLY = rf"\A\{{{_PLAIN_MEMBER}(?:,{_PLAIN_MEMBER})*+\}}\z"

# Match non-nested arrays and objects, after all strings except the two field names are emptied.
_STRING = f'"[{PRICE_FIELD}{VOLUME_FIELD}]?"'
_VALUE = f"{_WHITESPACE}(?:{_STRING}|{_NUMBER}|true|false|null){_WHITESPACE}"
_MEMBER = f"{_WHITESPACE}{_STRING}{_WHITESPACE}:{_VALUE}"
_FLAT_ARRAY = rf"\[(?:{_VALUE}(?:,{_VALUE})*+|{_WHITESPACE})\]"
_FLAT_OBJECT = rf"\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_WHITESPACE})\}}"
_INNERMOST = rf"(?<=[\[:,]){_WHITESPACE}(?:{_FLAT_ARRAY}|{_FLAT_OBJECT})"


def _flatten_payload(payload: Column) -> Column:
    """Minify a payload and null out nested values. Return null unless it is one JSON object."""
    escapes = {field: rf"\\u{ord(field):04x}" for field in (PRICE_FIELD, VOLUME_FIELD)}
    field_pattern = "|".join([*escapes, *escapes.values()])
    text = regexp_replace(payload, f'"(?:({field_pattern})|{_CHARACTERS})"', '"$1"')
    for field, escape in escapes.items():
        text = regexp_replace(text, f'"{escape}"', f'"{field}"')

    def collapse_innermost(state: Column, _: Column) -> Column:
        """Replace the innermost arrays and objects with null, until the text stops changing."""
        current, previous = state[0], state[1]
        next_state = array(regexp_replace(current, _INNERMOST, "null "), current)
        return when(current == previous, state).otherwise(next_state)

    def minify_if_valid(state: Column) -> Column:
        is_valid = state[0].rlike(rf"\A{_WHITESPACE}{_FLAT_OBJECT}{_WHITESPACE}\z")
        return when(is_valid, regexp_replace(state[0], r"[ \t\n\r]++", ""))

    iterations = array_repeat(lit(0), regexp_count(payload, lit(r"[\[{]")) - 1)
    return aggregate(
        iterations, array(text, lit("")), collapse_innermost, minify_if_valid
    )


def _extract_last_value(response: Column, field: str) -> Column:
    key_prefix = f'"{field}":'
    remainder = substring_index(response, key_prefix, -1)
    value = substring_index(substring_index(remainder, ",", 1), "}", 1)
    return when(response.contains(key_prefix), value)


def check_quotes(payloads: DataFrame, source: str = QUOTE_SOURCE) -> Checked:
    """Parse raw responses and validate them against the quote contract.

    A response must be one complete JSON object with a numeric price. Volume must be an integer and
    defaults to 0 if absent; an explicit null is invalid. For duplicate keys, the last value is
    used. Quotes are timestamped with ``received_at``, so reloading a file produces the same rows.
    """
    payload = col("payload")
    response = col("reply")
    flattened = when(payload.rlike(_PLAIN_REPLY), payload).otherwise(
        _flatten_payload(payload)
    )
    responses = payloads.withColumns(
        {"raw": struct(*payloads.columns), "reply": flattened}
    )
    extracted = with_pushdown_barrier(responses, ["reply"]).select(
        "ticker",
        _extract_last_value(response, PRICE_FIELD).alias("price"),
        _extract_last_value(response, VOLUME_FIELD)
        .when(response.isNotNull(), "0")
        .try_cast(INT)
        .alias("volume"),
        col("received_at").alias("ts"),
        lit(source).cast("string").alias("source"),
        response.isNotNull().alias("readable"),
        "raw",
    )
    quotes = extracted.withColumn("price", parse_price(col("price")))
    quotes = with_pushdown_barrier(quotes, ["price", "volume"])
    contract_failures = QUOTE_CONTRACT.failures()
    is_parseable = col("readable")
    failures = {
        "ticker": contract_failures.pop("ticker"),
        "payload": ~is_parseable,
        "price": is_parseable & contract_failures.pop("price"),
        "volume": is_parseable & contract_failures.pop("volume"),
        **contract_failures,
    }
    return Checked.of("quotes", quotes, QUOTE_CONTRACT.fields, failures)
