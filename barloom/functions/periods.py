"""Periods: fixed-length date ranges used for table partitioning and partition pruning.

A period is the epoch day divided by the period length, so adjacent periods differ by one.
"""

from collections.abc import Collection
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr

PERIOD_DAYS = 128


def period_of(date_col: str = "dt", days: int = PERIOD_DAYS) -> Column:
    """Return the ``period`` of a date or timestamp column."""
    return expr(f"int(floor(unix_date(date({date_col})) / {days})) AS period")


def collect_periods(
    df: DataFrame, date_col: str = "dt", days: int = PERIOD_DAYS
) -> list[int]:
    """Collect the sorted distinct periods in ``df``. The date range bounds the result size."""
    return sorted(df.agg(collect_set(period_of(date_col, days))).first()[0])


def contiguous_ranges(periods: Collection[int]) -> list[range]:
    """Group periods into contiguous ranges."""
    if isinstance(periods, range):
        return [periods] if periods else []
    runs = groupby(enumerate(sorted(set(periods))), lambda pair: pair[1] - pair[0])
    return [
        range(run[0][1], run[-1][1] + 1) for run in (list(pairs) for _, pairs in runs)
    ]


def period_filter(periods: Collection[int]) -> Column:
    """Build a predicate that matches rows whose ``period`` is in ``periods``."""
    predicates = [
        f"period BETWEEN {run[0]} AND {run[-1]}" for run in contiguous_ranges(periods)
    ]
    return expr(" OR ".join(predicates) or "false")


def date_range_filter(periods: Collection[int]) -> Column:
    """Build a ``dt`` range predicate for ``periods`` that allows Parquet data skipping."""
    start_date = f"date_from_unix_date({{}} * {PERIOD_DAYS})".format
    predicates = [
        f"dt >= {start_date(run.start)} AND dt < {start_date(run.stop)}"
        for run in contiguous_ranges(periods)
    ]
    return expr(" OR ".join(predicates) or "false")
