"""Scheduled runs that load both feeds for a list of tickers, then publish the features."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from barloom.concurrency import run_concurrently
from barloom.operators.bar_feed import check_bars
from barloom.operators.contracts import Checked
from barloom.operators.features import silver_bars
from barloom.operators.quote_feed import QUOTE_SOURCE, check_quotes
from barloom.operators.screens import SAMPLE_COLUMNS, SAMPLE_SIZE, newest
from barloom.operators.selection import (
    Tickers,
    keep_tickers,
    with_broadcast_size,
    select_history,
    ticker_table,
)
from barloom.plans.catalog import publish_views
from barloom.plans.loads import (
    Load,
    LoadSummary,
    ProgressCallback,
    load_bars,
    load_quotes,
)
from barloom.plans.refresh import refresh_features
from barloom.schemas import BAR_KEY, CORRUPT_RECORD_COLUMN
from barloom.sources.landing import Landing
from barloom.sources.scratch import cached, materialize
from barloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunRequest:
    """A request to load the given tickers' quotes, and their bars from ``start`` up to ``end``.

    With ``strict``, an invalid row in either feed fails the run before any row is written. A long
    backfill can split its tickers across ``bar_commits``; completed commits survive a failed run.
    With ``new_files_only``, a run skips landed files already processed by a completed run in that
    mode, so growing folders can be ingested incrementally.
    """

    tickers: Tickers
    start: date
    end: date
    quotes: Landing
    history: Landing
    source: str = QUOTE_SOURCE
    strict: bool = False
    bar_commits: int = 1
    new_files_only: bool = False

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"the date range ends on {self.end}, before it starts")
        if self.bar_commits < 1:
            raise ValueError("a run needs at least one commit for its bars")


class _LoadedFeeds(NamedTuple):
    quotes: Checked
    bars: Checked
    bar_load: LoadSummary


@contextmanager
def _load_feeds(
    warehouse: Warehouse, request: RunRequest, progress: ProgressCallback | None
) -> Iterator[_LoadedFeeds]:
    """Load both feeds, yield their cached checked rows, and mark new files as loaded on success."""
    spark = warehouse.spark
    landings = {"quotes": request.quotes, "bars": request.history}
    new_files = {
        feed: (
            _list_new_files(warehouse, feed, landing)
            if request.new_files_only
            else None
        )
        for feed, landing in landings.items()
    }
    no_new_files = request.new_files_only and not any(new_files.values())
    tickers = [] if no_new_files else with_broadcast_size(request.tickers)
    payloads, history = (
        landing.read(spark, new_files[feed]) for feed, landing in landings.items()
    )
    payloads = _select_with_corrupt_records(keep_tickers, payloads, tickers)
    history = _select_with_corrupt_records(
        select_history, history, tickers, request.start, request.end
    )
    quotes = check_quotes(payloads, request.source)
    bars = check_bars(history)
    with cached(quotes.rows), cached(bars.rows):
        if request.strict:
            quotes.require_valid()
            bars.require_valid()
        warehouse.create()
        load = Load.now(spark)
        commits = request.bar_commits
        _, bar_load = run_concurrently(
            spark,
            lambda: load_quotes(warehouse, quotes, load),
            lambda: load_bars(
                warehouse, bars, load, commits=commits, progress=progress
            ),
        )
        yield _LoadedFeeds(quotes, bars, bar_load)
    if processed := [
        {"feed": feed, "path": path}
        for feed in new_files
        for path in new_files[feed] or ()
    ]:
        warehouse.loaded_files.upsert(
            spark.createDataFrame(pa.Table.from_pylist(processed)), load.tag
        )


def _list_new_files(warehouse: Warehouse, feed: str, landing: Landing) -> list[str]:
    """List paths that no completed run has loaded. Collects no more than Spark lists for a read."""
    loaded_files = warehouse.loaded_files.read().filter(col("feed") == feed)
    new_files = landing.files(warehouse.spark).join(loaded_files, "path", "left_anti")
    return sorted(row.path for row in new_files.collect())


def _select_with_corrupt_records(
    select_fn: Callable[..., DataFrame], df: DataFrame, *criteria
) -> DataFrame:
    """Apply ``select_fn``, keeping corrupt records: they have no ticker but must be quarantined."""
    is_corrupt = (
        col(CORRUPT_RECORD_COLUMN).isNotNull()
        if CORRUPT_RECORD_COLUMN in df.columns
        else None
    )
    return select_fn(df, *criteria, also=is_corrupt)


def run_ingest(
    warehouse: Warehouse, request: RunRequest, progress: ProgressCallback | None = None
) -> DataFrame:
    """Load both feeds without publishing the views, and return row counts per requested ticker.

    ``progress`` is called after each bar commit with the completed and total commit counts.
    """
    with _load_feeds(warehouse, request, progress) as feeds:
        total, rejected = count("*"), count("reasons")
        quote_counts = feeds.quotes.rows.groupBy("ticker").agg(
            (total - rejected).alias("quotes_added"), rejected.alias("quotes_rejected")
        )
        bar_counts = feeds.bars.rows.groupBy("ticker").agg(
            total.alias("bars_fetched"), rejected.alias("bars_rejected")
        )
        inserted = feeds.bar_load.inserted_bars(warehouse)
        report = (
            ticker_table(warehouse.spark, request.tickers)
            .join(quote_counts, "ticker", "left")
            .join(bar_counts, "ticker", "left")
            .join(
                inserted.groupBy("ticker").agg(total.alias("bars_inserted")),
                "ticker",
                "left",
            )
            .fillna(0)
            .withColumn(
                "bars_skipped", expr("bars_fetched - bars_rejected - bars_inserted")
            )
        )
        return materialize(report, "ingest-account")


def run_market(
    warehouse: Warehouse, request: RunRequest, progress: ProgressCallback | None = None
) -> DataFrame:
    """Load both feeds, publish the views and return the latest rows of the gold view.

    An interrupted run can be retried without duplicating bars. The quote log has no key, so it
    keeps the quotes from both attempts. Stored features, if any, are refreshed.
    """
    with _load_feeds(warehouse, request, progress):
        publish_views(warehouse)
    if warehouse.stored_features.exists():
        refresh_features(warehouse)
    return read_latest_gold_rows(warehouse, SAMPLE_SIZE).select(*SAMPLE_COLUMNS)


def read_latest_gold_rows(warehouse: Warehouse, n: int) -> DataFrame:
    """Return the latest ``n`` rows of the gold view.

    Their tickers (at most ``n``) are looked up first because, unlike a limit, a ticker filter is
    pushed down through the view's windows and enables bucket pruning.
    """
    tickers = _find_latest_tickers(warehouse, n)
    return newest(keep_tickers(warehouse.spark.table(warehouse.gold_view), tickers), n)


def _find_latest_tickers(warehouse: Warehouse, n: int) -> set[str]:
    """Find the tickers of the latest ``n`` silver bars, scanning older periods only if needed."""
    periods, batch_size, latest_keys = (
        sorted(warehouse.bar_table.folders(), reverse=True),
        1,
        [],
    )
    while periods and len(latest_keys) < n:
        keys = silver_bars(warehouse.bars(periods[:batch_size])).select(*BAR_KEY)
        latest_keys += newest(keys, n - len(latest_keys)).collect()
        periods = periods[batch_size:]
        batch_size = 2 * batch_size
    return {row.ticker for row in latest_keys}
