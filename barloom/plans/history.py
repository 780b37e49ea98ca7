"""Read only the history that a batch needs, regardless of table size.

Window frames are row-based, so no fixed date range is guaranteed to fill them. The periods near a
batch are read for all its tickers. A ticker's full history is read only if it has too few bars
there and is known to have more elsewhere, as with a halted ticker but not a newly listed one.
"""

from collections.abc import Callable, Collection
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from barloom.functions.periods import PERIOD_DAYS, period_of, contiguous_ranges
from barloom.operators.features import GOLD_INPUTS, silver_bars
from barloom.operators.selection import filter_to_batch_tickers
from barloom.schemas import INT, TEXT, build_schema
from barloom.sources.bar_table import BarTable, BarChanges
from barloom.sources.keyed_table import KeyedTable, Tag
from barloom.sources.scratch import materialize

LIFESPANS = build_schema(ticker=TEXT, first_period=INT, last_period=INT)

_DAYS_PER_BAR = 1.6


class History(NamedTuple):
    """A reader for ``bars`` by period, the stored ``periods``, and a `LIFESPANS` reader."""

    bars: Callable[[Collection[int]], DataFrame]
    periods: Collection[int]
    lifespans: Callable[[], DataFrame]

    @classmethod
    def of(cls, table: BarTable, lifespans: KeyedTable) -> "History":
        """Build a history from warehouse tables. Lifespans are synced on every access."""
        return cls(
            table.read,
            table.folders().keys(),
            lambda: sync_lifespans(lifespans, table).read(),
        )

    def around(self, changes: BarChanges, n_bars: int) -> DataFrame:
        """Return changed tickers' silver bars, covering ``n_bars`` before and after each key."""
        margin = ceil(n_bars * _DAYS_PER_BAR / PERIOD_DAYS)
        near_periods = {
            p + step for p in changes.periods for step in range(-margin, margin + 1)
        }
        near_bars = filter_to_batch_tickers(
            silver_bars(self.bars(near_periods)).select(*GOLD_INPUTS), changes.keys
        )
        other_periods = set(self.periods) - near_periods
        if not (near_periods and other_periods):
            return near_bars
        incomplete_tickers = _find_tickers_with_insufficient_bars(
            near_bars,
            changes.keys,
            contiguous_ranges(near_periods),
            self.lifespans(),
            n_bars,
        )
        other_bars = silver_bars(self.bars(other_periods)).select(*GOLD_INPUTS)
        return near_bars.union(
            filter_to_batch_tickers(
                other_bars, materialize(incomplete_tickers, "short-of-bars")
            )
        )


def lifespan_table(derived_table: KeyedTable) -> KeyedTable:
    """Return the table of ticker period bounds, maintained by ``derived_table``'s single writer."""
    path = f"{derived_table.path}/lifespans"
    return KeyedTable(derived_table.spark, path, LIFESPANS, ["ticker"], compact_after=5)


def extend_lifespans(lifespans: KeyedTable, bars: DataFrame, tag: Tag) -> None:
    """Extend the lifespans to cover ``bars``. This is idempotent."""
    existing = lifespans.read().toDF("ticker", "known_first", "known_last")
    updates = (
        _compute_lifespans(bars)
        .join(existing, "ticker", "left")
        .filter(
            "(first_period >= known_first AND last_period <= known_last) IS NOT TRUE"
        )
        .withColumn("first_period", least("first_period", "known_first"))
        .withColumn("last_period", greatest("last_period", "known_last"))
    )
    lifespans.upsert(updates, tag)


def sync_lifespans(lifespans: KeyedTable, table: BarTable) -> KeyedTable:
    """Extend the lifespans to cover the current version of ``table``."""
    version = table.version()
    synced_version = lifespans.last_tag()
    if synced_version != version:
        changes = (
            None if synced_version is None else table.changes_since(synced_version)
        )
        extend_lifespans(lifespans, changes.keys if changes else table.read(), version)
    return lifespans


def _compute_lifespans(bars: DataFrame) -> DataFrame:
    first = F.min("period").alias("first_period")
    last = F.max("period").alias("last_period")
    return bars.select("ticker", period_of()).groupBy("ticker").agg(first, last)


def _find_tickers_with_insufficient_bars(
    near_bars: DataFrame,
    keys: DataFrame,
    ranges: list[range],
    lifespans: DataFrame,
    n_bars: int,
) -> DataFrame:
    """Find tickers that extend past a period range and have under ``n_bars`` on that side."""
    bounds = ", ".join(f"named_struct('low', {r[0]}, 'high', {r[-1]})" for r in ranges)
    enclosing_range = expr(
        f"filter(array({bounds}), run -> period <= run.high)[0]"
    ).alias("run")
    grouped_keys = keys.select("*", period_of()).groupBy("ticker", enclosing_range)
    return (
        grouped_keys.agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
        .join(lifespans, "ticker")
        .withColumns(
            {
                "older": expr("first_period < run.low"),
                "newer": expr("last_period > run.high"),
            }
        )
        .filter("older OR newer")
        .join(near_bars.select("ticker", "dt", period_of()), "ticker", "left")
        .withColumn("dt", expr("IF(period BETWEEN run.low AND run.high, dt, NULL)"))
        .groupBy("ticker", "run", "older", "newer")
        .agg(
            expr("count_if(dt < first_dt) AS before"),
            expr("count_if(dt > last_dt) AS after"),
        )
        .filter(f"older AND before < {n_bars} OR newer AND after < {n_bars}")
        .select("ticker")
    )
