"""Exact fixed-point price arithmetic as Spark SQL expressions.

A tick is 0.0001 of a currency unit, so every stored price is an integer number of ticks below
10^12. Mean prices often fall exactly on a rounding tie, which doubles can round incorrectly.
Integer ticks round correctly, and 64-bit integers are several times faster than wide decimals.
"""

from collections.abc import Iterable


def to_ticks(price: str) -> str:
    """Convert a price with four decimal places to integer ticks."""
    return f"CAST({price} * 10000 AS BIGINT)"


def from_ticks(ticks: str, precision: int = 13) -> str:
    """Convert integer ticks to a price with four decimal places."""
    return f"CAST(CAST({ticks} AS DECIMAL(13, 0)) * 0.0001 AS DECIMAL({precision}, 4))"


def split_digit_groups(ticks: str) -> list[str]:
    """Split ticks into three base-10,000 digits to avoid overflow when multiplying by a volume."""
    return [
        f"({ticks} div 100000000)",
        f"({ticks} div 10000 % 10000)",
        f"({ticks} % 10000)",
    ]


def mean_price(total: str, count: str) -> str:
    """Divide a non-negative tick ``total`` by a positive ``count``, rounding the price half up."""
    return from_ticks(f"(2 * {total} + {count}) div (2 * {count})")


def weighted_mean_price(totals: Iterable[str], weight: str) -> str:
    """Divide a total by ``weight``, rounding half away from zero; null if the weight is 0.

    The total may overflow 64 bits, so it is passed as per-digit ``totals`` (see
    `split_digit_groups`), and long division carries the remainder from each digit to the next.
    """
    divisor = f"nullif({weight}, 0)"
    quotient = "0L"
    remainder = "0L"
    for total in totals:
        dividend = f"({remainder} * 10000 + {total})"
        quotient = f"({quotient} * 10000 + {dividend} div {divisor})"
        remainder = f"({dividend} % {divisor})"
    # Borrow one from the quotient so the remainder has the result's sign and rounds correctly.
    sign = f"IF({quotient} + {remainder} / {divisor} < 0, -1, 1)"
    rounded_remainder = (
        f"(2 * {remainder} + 3 * {sign} * {divisor}) div (2 * {divisor})"
    )
    return from_ticks(f"{quotient} - {sign} + {rounded_remainder}")


def relative_change(new: str, old: str) -> str:
    """Compute ``new / old - 1`` on ticks, rounding once so that equal ratios give equal doubles."""
    return f"({new} - {old}) / {old}"


def change_tiebreak(new: str, old: str) -> str:
    """Build an exact integer sort key for `relative_change` values that are equal as doubles.

    Distinct ratios of positive tick counts differ within 24 decimal places. The key is the change
    to that precision, computed by long division, minus the millionths the double already captures.
    """
    digits, remainder = [], new
    for _ in range(4):
        digits.append(f"({remainder} * 1000000 div {old})")
        remainder = f"({remainder} * 1000000 % {old})"
    approx_millionths = f"floor({relative_change(new, old)} * 1000000) + 1000000"
    # Clamping is safe: only billionfold changes exceed these bounds, and they never tie as doubles.
    residual = f"greatest(least({digits[0]} - ({approx_millionths}), 8), -8)"
    for digit in digits[1:]:
        residual = f"({residual} * 1000000 + {digit})"
    return residual
