"""Rolling indicators as SQL window expressions, applied by `barloom.functions.windows`.

A frame is the last ``n`` rows of a series, including the current row. It is shorter at the start
of the series and ignores gaps between dates.

Spark recomputes a sliding frame for every row. Integer sums are therefore computed as the
difference of two running totals, which costs the same for any ``n``. Doubles would accumulate
rounding errors that way, so their long frames are combined from short block aggregates instead.
"""

from math import isqrt

from barloom.functions.exact import (
    change_tiebreak,
    split_digit_groups,
    from_ticks,
    mean_price,
    relative_change,
    to_ticks,
    weighted_mean_price,
)
from barloom.functions.windows import (
    SHORT_FRAME,
    Indicator,
    Step,
    lag,
    running_sum,
    rolling_aggregate,
)

_CLOSE = {"_close": to_ticks("close")}
_PRICES = {**_CLOSE, "_high": to_ticks("high"), "_low": to_ticks("low")}
_ROWS = {"_rows": "row_number() OVER ({series})"}
_RETURN = {"_return": relative_change("_close", lag("_close", 1))}
_TRUE_RANGE = {
    "_true_range": "greatest(abs(_high - _low),"
    f" abs(_high - {lag('_close', 1)}), abs(_low - {lag('_close', 1)}))"
}


def _rolling_sums(n: int, totals: Step) -> Step:
    """Convert running totals to sums over the last ``n`` rows, named ``<total>_<n>``."""
    return {f"{total}_{n}": f"{total} - {lag(total, n, '0')}" for total in totals}


def _block_aggregates(
    n: int, aggregates: Step, neutral: str = "0"
) -> tuple[list[Step], list[str]]:
    """Split the frame into equal blocks, reducing the cost per row from n to about 2 * sqrt(n).

    Returns the steps that aggregate the blocks, and the column name suffix of each block.
    Empty blocks default to ``neutral``.
    """
    block_size = (
        n if n <= SHORT_FRAME else next(x for x in range(isqrt(n), n + 1) if n % x == 0)
    )
    current = {
        f"{name}_{block_size}": f"coalesce({rolling_aggregate(aggregate, block_size)}, {neutral})"
        for name, aggregate in aggregates.items()
    }
    offsets = range(block_size, n, block_size)
    lagged = {
        f"{name}_{offset}": lag(name, offset, neutral)
        for name in current
        for offset in offsets
    }
    return [current, lagged], [
        f"_{block_size}",
        *(f"_{block_size}_{offset}" for offset in offsets),
    ]


def _covariance(x: str, y: str, n: int) -> tuple[list[Step], str]:
    """Build the sample covariance steps and formula. Both columns must be null in the same rows.

    Blocks are merged using within- and between-block covariance (Chan, Golub and LeVeque, 1979).
    """
    statistic, arguments, pair = (
        ("var", x, x) if x == y else ("covar", f"{x}, {y}", f"{x}_{y}")
    )
    if n <= SHORT_FRAME:
        return [
            {f"_cov_{pair}_{n}": rolling_aggregate(f"{statistic}_samp({arguments})", n)}
        ], f"_cov_{pair}_{n}"
    means = {f"_mean_{name}": f"avg({name})" for name in (x, y)}
    block_stats = {
        f"_count_{y}": f"count({y})",
        f"_within_{pair}": f"{statistic}_pop({arguments})",
    }
    steps, suffixes = _block_aggregates(n, {**means, **block_stats})
    dx, dy = (f"(_mean_{name}{{block}} - _mean_{name}{suffixes[0]})" for name in (x, y))

    def weighted_sum(term: str) -> str:
        terms = (
            f"_count_{y}{suffix} * {term.format(block=suffix)}" for suffix in suffixes
        )
        return f"({' + '.join(terms)})"

    count = weighted_sum("1")
    products = weighted_sum(f"(_within_{pair}{{block}} + {dx} * {dy})")
    comoment = f"{products} - {weighted_sum(dx)} * {weighted_sum(dy)} / {count}"
    return steps, f"IF({count} > 1, ({comoment}) / ({count} - 1), NULL)"


def simple_return(n: int) -> Indicator:
    """Compute the relative change in close over ``n`` rows; null for the first ``n`` rows."""
    lagged_close = {f"_close_{n}_ago": lag("_close", n)}
    return Indicator(
        relative_change("_close", f"_close_{n}_ago"), n, [_CLOSE, lagged_close]
    )


def return_tiebreak(n: int) -> Indicator:
    """Build a sort key that breaks ties between ``n``-row returns that are equal as doubles."""
    return Indicator(
        change_tiebreak("_close", f"_close_{n}_ago"), n, simple_return(n).steps
    )


def volatility(n: int) -> Indicator:
    """Compute the rolling sample standard deviation of one-row returns; null if fewer than two."""
    steps, variance = _covariance("_return", "_return", n)
    return Indicator(f"sqrt({variance})", n, [_CLOSE, _RETURN, *steps])


def covariance(x: str, y: str, n: int) -> Indicator:
    """Compute the rolling sample covariance of two double columns; null if fewer than two rows."""
    steps, formula = _covariance(x, y, n)
    return Indicator(formula, n - 1, [{}, *steps])


def frame_size(n: int) -> Indicator:
    """Count the rows in the frame."""
    return Indicator(f"least(_rows, {n})", n - 1, [{}, _ROWS])


def rolling_flag_count(flag: str, n: int) -> Indicator:
    """Count the rows in the frame where the boolean column ``flag`` is true."""
    totals = {f"_{flag}": running_sum(f"CAST({flag} AS INT)")}
    return Indicator(
        f"CAST(_{flag}_{n} AS INT)", n - 1, [{}, totals, _rolling_sums(n, totals)]
    )


def moving_average(n: int) -> Indicator:
    """Compute the simple moving average of the close, rounded to four decimal places."""
    totals = {**_ROWS, "_closes": running_sum("_close")}
    formula = mean_price(f"_closes_{n}", f"_rows_{n}")
    return Indicator(formula, n - 1, [_CLOSE, totals, _rolling_sums(n, totals)])


def _volume_weighted_mean(prices: Step, n: int) -> Indicator:
    """Compute the volume-weighted mean of the per-row average of ``prices``."""
    factors = [*split_digit_groups(f"({' + '.join(prices)})"), f"{len(prices)}L"]
    totals = {
        f"_weighted{''.join(prices)}_{index}": running_sum(f"{factor} * volume")
        for index, factor in enumerate(factors)
    }
    sums = _rolling_sums(n, totals)
    *turnover, weight = sums
    return Indicator(
        weighted_mean_price(turnover, weight), n - 1, [prices, totals, sums]
    )


def vwap(n: int) -> Indicator:
    """Compute the volume-weighted mean close to four decimal places; null if total volume is 0."""
    return _volume_weighted_mean(_CLOSE, n)


def typical_vwap(n: int) -> Indicator:
    """Compute `vwap` using the typical price, (high + low + close) / 3."""
    return _volume_weighted_mean(_PRICES, n)


def volume_zscore(n: int) -> Indicator:
    """Compute the rolling volume z-score (sample standard deviation); null if volume is constant."""
    # With volume = 65536 * a + b, the sums of squares fit in 64 bits and the variance is exact.
    a, b = "(volume div 65536)", "(volume % 65536L)"
    terms = {
        "_a": a,
        "_b": b,
        "_aa": f"{a} * {a}",
        "_ab": f"{a} * {b}",
        "_bb": f"{b} * {b}",
    }
    totals = {**_ROWS, **{name: running_sum(term) for name, term in terms.items()}}
    sums = _rolling_sums(n, totals)
    count, a, b, aa, ab, bb = sums
    scaled_variance = (
        f"({count} * {aa} - {a} * {a}) * 65536D * 65536"
        f" + ({count} * {ab} - {a} * {b}) * 65536D * 2 + ({count} * {bb} - {b} * {b})"
    )
    scaled_deviation = f"{count} * CAST(volume AS BIGINT) - 65536 * {a} - {b}"
    formula = f"({scaled_deviation}) * sqrt(try_divide({count} - 1, {count} * ({scaled_variance})))"
    return Indicator(formula, n - 1, [{}, totals, sums])


def _gain_loss_indicator(formula: str, n: int) -> Indicator:
    aggregates = {
        "_gains": "sum(greatest(_return, 0))",
        "_losses": "sum(greatest(-_return, 0))",
    }
    steps, suffixes = _block_aggregates(n, aggregates)
    gains, losses = (
        " + ".join(name + suffix for suffix in suffixes) for name in aggregates
    )
    formula = formula.format(gains=f"({gains})", losses=f"({losses})")
    return Indicator(formula, n, [_CLOSE, {**_ROWS, **_RETURN}, *steps])


def mean_gain(n: int) -> Indicator:
    """Compute the mean positive one-row return, counting all other rows in the frame as 0."""
    return _gain_loss_indicator(f"{{gains}} / least(_rows, {n})", n)


def mean_loss(n: int) -> Indicator:
    """Compute the mean magnitude of negative one-row returns, counting all other rows as 0."""
    return _gain_loss_indicator(f"{{losses}} / least(_rows, {n})", n)


def relative_strength(n: int) -> Indicator:
    """Compute RSI as 100 * gains / (gains + losses); null unless the frame has gains and losses.

    Unlike Wilder's RSI, this uses returns rather than price changes and does not smooth them.
    """
    formula = (
        "IF({gains} > 0 AND {losses} > 0, 100 * {gains} / ({gains} + {losses}), NULL)"
    )
    return _gain_loss_indicator(formula, n)


def true_range() -> Indicator:
    """Compute the bar's high-low range, extended to include the previous close."""
    return Indicator(from_ticks("_true_range"), 1, [_PRICES, _TRUE_RANGE])


def average_true_range(n: int) -> Indicator:
    """Compute the simple moving average of the true range, rounded to four decimal places."""
    sums = {f"_true_range_{n}": rolling_aggregate("sum(_true_range)", n)}
    formula = mean_price(f"_true_range_{n}", f"least(_rows, {n})")
    return Indicator(formula, n, [_PRICES, {**_ROWS, **_TRUE_RANGE}, sums])


def _rolling_extremum(
    column: str, aggregate: str, merge_func: str, n: int
) -> tuple[list[Step], str]:
    name = f"_{aggregate}_{column}"
    steps, suffixes = _block_aggregates(
        n, {name: f"{aggregate}({column})"}, neutral=column
    )
    return (
        steps,
        f"{merge_func}({column}, {', '.join(name + suffix for suffix in suffixes)})",
    )


def rolling_max(column: str, n: int) -> Indicator:
    """Compute the maximum of a column over the frame."""
    steps, formula = _rolling_extremum(column, "max", "greatest", n)
    return Indicator(formula, n - 1, [{}, *steps])


def highest_high(n: int) -> Indicator:
    """Compute the maximum high over the frame."""
    steps, formula = _rolling_extremum("_high", "max", "greatest", n)
    return Indicator(from_ticks(formula, precision=12), n - 1, [_PRICES, *steps])


def lowest_low(n: int) -> Indicator:
    """Compute the minimum low over the frame."""
    steps, formula = _rolling_extremum("_low", "min", "least", n)
    return Indicator(from_ticks(formula, precision=12), n - 1, [_PRICES, *steps])
