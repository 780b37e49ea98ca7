"""Apply rolling indicators to a DataFrame, or generate the equivalent SQL for a view.

All windows share the same partitioning and ordering, so any set of indicators needs one shuffle,
one sort and no joins.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

Step = Mapping[str, str]

# Frames up to this length are cheap enough for Spark to aggregate row by row.
SHORT_FRAME = 32


@dataclass(frozen=True)
class Indicator:
    """A SQL formula over helper columns.

    ``steps`` map helper column names to SQL expressions. Each step may reference earlier steps, and
    ``{series}`` is a placeholder for the window spec. Indicators share helpers of the same name.
    ``lookback`` is the number of preceding rows that a value depends on.
    """

    formula: str
    lookback: int
    steps: Sequence[Step]

    def rounded(self, places: int) -> "Indicator":
        """Return a copy rounded half away from zero, avoiding ``round``'s string conversion."""
        scaled = f"CAST(({self.formula}) * 1e{places} + signum({self.formula}) / 2 AS BIGINT)"
        return replace(self, formula=f"{scaled} / 1e{places}")

    def compiled_apart(self) -> "Indicator":
        """Return an equivalent indicator that Spark compiles into a separate method.

        Use this when computing more than about a dozen indicators. The JVM does not JIT-compile
        methods over 8 KB, and Spark's codegen puts all formulas into one method, splitting out only
        common subexpressions.
        """
        return replace(self, formula=f"greatest({self.formula}, {self.formula})")


def lag(value: str, n: int, default: str = "NULL") -> str:
    """Return a window expression for ``value`` lagged by ``n`` rows."""
    return f"lag({value}, {_validate_frame_length(n)}, {default}) OVER ({{series}})"


def rolling_aggregate(aggregate: str, n: int) -> str:
    """Return a window expression for ``aggregate`` over the last ``n`` rows."""
    return (
        f"{aggregate} OVER ({{series}} ROWS {_validate_frame_length(n) - 1} PRECEDING)"
    )


def running_sum(value: str) -> str:
    """Return a window expression for the cumulative sum of ``value``."""
    return f"sum({value}) OVER ({{series}} ROWS UNBOUNDED PRECEDING)"


def lookback(indicators: Mapping[str, Indicator]) -> int:
    """Return the maximum number of preceding rows that any of the indicators needs."""
    return max(indicator.lookback for indicator in indicators.values())


def with_indicators(
    bars: DataFrame,
    indicators: Mapping[str, Indicator],
    keys: Sequence[str] = ("ticker",),
    order: str = "dt",
) -> DataFrame:
    """Add one column per indicator. Closes must be positive and ``order`` unique in a series."""
    for select_list in _build_select_lists(
        bars.columns, indicators, _window_spec(keys, order)
    ):
        bars = bars.selectExpr(*select_list)
    return bars


def compute_filtered_indicators(
    bars: DataFrame,
    indicators: Mapping[str, Indicator],
    condition: Column,
    keys: Sequence[str] = ("ticker",),
) -> DataFrame:
    """Return the rows of `with_indicators` that match ``condition``, pruning unneeded history.

    Long frames are computed first, so the more expensive short frames run over even fewer rows.
    """
    spec = _window_spec(keys, "dt")
    match_pos = "IF(_wanted, _position, NULL)"
    next_match_pos = expr(
        f"coalesce({match_pos}, lead({match_pos}) IGNORE NULLS OVER ({spec}))"
    )
    position = expr(f"row_number() OVER ({spec})")
    df = bars.withColumns({"_wanted": condition, "_position": position})
    df = df.select(
        *bars.columns, (next_match_pos - col("_position")).alias("_distance")
    )
    long = {name: ind for name, ind in indicators.items() if ind.lookback > SHORT_FRAME}
    short = {name: ind for name, ind in indicators.items() if name not in long}
    for group in filter(None, [long, short]):
        df = with_indicators(
            df.filter(col("_distance") <= lookback(group)), group, keys
        )
    return df.filter("_distance = 0").select(*bars.columns, *indicators)


def build_indicator_query(
    source: str, columns: Sequence[str], indicators: Mapping[str, Indicator]
) -> str:
    """Build the SQL equivalent of `with_indicators` over the table or view ``source``."""
    query = f"SELECT * FROM {source}"
    for select_list in _build_select_lists(
        columns, indicators, _window_spec(["ticker"], "dt")
    ):
        query = f"SELECT {', '.join(select_list)}\nFROM ({query})"
    return query


def _validate_frame_length(n: int) -> int:
    if n < 1:
        raise ValueError(f"a frame needs at least one row, got {n}")
    return n


def _window_spec(keys: Sequence[str], order: str) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {order}"


def _build_select_lists(
    columns: Sequence[str], indicators: Mapping[str, Indicator], spec: str
) -> list[list[str]]:
    select_lists = []
    for steps in zip_longest(*(ind.steps for ind in indicators.values()), fillvalue={}):
        helpers = {
            name: sql.format(series=spec)
            for step in steps
            for name, sql in step.items()
        }
        if helpers:
            select_lists.append(
                ["*", *(f"{sql} AS {name}" for name, sql in helpers.items())]
            )
    formulas = [f"{ind.formula} AS `{name}`" for name, ind in indicators.items()]
    return [*select_lists, [*(f"`{name}`" for name in columns), *formulas]]
