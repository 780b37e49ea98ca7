"""End-to-end runs and catalog maintenance on a temporary copy of the snapshot's bronze tables."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from barloom.concurrency import run_concurrently
from barloom.operators.selection import in_range
from barloom.plans import catalog
from barloom.plans.compaction import compact_bronze
from barloom.plans.runs import RunRequest, run_ingest, run_market
from barloom.queries.defaults import DELIVERY_DAYS, LOAD_END, LOAD_START
from barloom.queries.snapshot import Snapshot
from barloom.sources.landing import Landing
from barloom.sources.scratch import materialize, make_scratch_folder
from barloom.sources.warehouse import trial_warehouse


def market_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds for the watchlist tickers, publish the views and sample the latest features.

    The six-row sample is a quick check that the load propagated to the features.
    """
    snapshot = Snapshot(spark, data_dir)
    with trial_warehouse(spark, snapshot.quotes(), snapshot.bars()) as warehouse:
        return materialize(
            run_market(warehouse, _build_run_request(snapshot)), "sample"
        )


def ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds for the watchlist tickers and return ingestion row counts per ticker.

    Each fetched bar is rejected, inserted, or skipped because its ticker and date were already
    stored or delivered. Watchlist tickers with no landed rows have zero counts.
    """
    snapshot = Snapshot(spark, data_dir)
    with trial_warehouse(spark, snapshot.quotes(), snapshot.bars()) as warehouse:
        return run_ingest(warehouse, _build_run_request(snapshot))


def market_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between bar commits, rerun and return the row counts for each layer.

    The counts show that each bar is stored exactly once, while the quote log holds both attempts.
    """
    snapshot = Snapshot(spark, data_dir)
    request = _build_run_request(snapshot, bar_commits=2)

    def interrupt_run(completed_commits: int, total_commits: int) -> None:
        raise InterruptedError(
            f"stopped after {completed_commits} of {total_commits} commits"
        )

    with trial_warehouse(spark, snapshot.quotes(), snapshot.bars()) as warehouse:
        with suppress(InterruptedError):
            run_market(warehouse, request, progress=interrupt_run)
        run_market(warehouse, request)
        return materialize(catalog.layer_counts(warehouse), "layer-counts")


def market_run_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both feeds in three batches and run after each, then once more with no new files.

    This is the incremental job to schedule: each run reads only files that no completed run has
    loaded. The result shows each watchlist ticker's stored rows and latest features after each run.
    """
    snapshot = Snapshot(spark, data_dir)
    landing_dir = make_scratch_folder(spark, "landing")
    quote_landing = Landing.quotes(f"{landing_dir}/quotes")
    bar_landing = Landing.history(f"{landing_dir}/bars")
    request = replace(
        _build_run_request(snapshot),
        quotes=quote_landing,
        history=bar_landing,
        new_files_only=True,
    )

    def assign_batch(ts_col: str) -> Column:
        return 1 + sum((col(ts_col) >= lit(day)).cast("int") for day in DELIVERY_DAYS)

    state_dfs = []
    with trial_warehouse(spark, snapshot.quotes(), snapshot.bars()) as warehouse:
        for run_no in range(1, len(DELIVERY_DAYS) + 3):
            if run_no <= len(DELIVERY_DAYS) + 1:
                quote_landing.land(
                    snapshot.quote_payloads().filter(
                        assign_batch("received_at") == run_no
                    )
                )
                bar_landing.land(
                    snapshot.bar_history().filter(assign_batch("fetched_at") == run_no)
                )
            run_market(warehouse, request)
            state_df = catalog.ticker_states(warehouse, request.tickers)
            state_dfs.append(
                materialize(state_df.select(lit(run_no).alias("run_no"), "*"), "state")
            )
    return reduce(DataFrame.union, state_dfs)


def bronze_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both bronze tables in small appends, compact them and return totals per ticker.

    ``files_before`` and ``files_after`` count each table's data files.
    """
    snapshot = Snapshot(spark, data_dir)
    num_batches = 10

    def append_in_batches(
        append_fn: Callable[[DataFrame], None], df: DataFrame
    ) -> None:
        for batch_id in range(num_batches):
            append_fn(
                df.filter(pmod(F.hash(*df.columns), lit(num_batches)) == batch_id)
            )

    with trial_warehouse(spark) as warehouse:
        run_concurrently(
            spark,
            lambda: append_in_batches(warehouse.append_quotes, snapshot.quotes()),
            lambda: append_in_batches(warehouse.append_bars, snapshot.bars()),
        )
        return compact_bronze(warehouse)


def layer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and seed the layers, create them again and describe the bronze tables.

    Unchanged counts show that layer creation is idempotent, so it is safe at the start of each run.
    """
    snapshot = Snapshot(spark, data_dir)
    with trial_warehouse(spark, snapshot.quotes(), snapshot.bars()) as warehouse:
        return materialize(catalog.describe_bronze(warehouse.create()), "columns")


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views over the older bars, append the rest, and query the gold view by name.

    The result shows that SQL users see later loads without the views being republished.
    """
    bars_df = Snapshot(spark, data_dir).bars()
    date_col = col("dt")
    midpoint = LOAD_START + (LOAD_END - LOAD_START) / 2
    with trial_warehouse(
        spark, bars=bars_df.filter(date_col < lit(LOAD_START))
    ) as warehouse:
        catalog.publish_views(warehouse)
        spark.sql(f"SELECT * FROM {warehouse.gold_view}").write.save(
            format="noop", mode="append"
        )
        warehouse.append_bars(bars_df.filter(in_range(date_col, LOAD_START, midpoint)))
        warehouse.append_bars(bars_df.filter(date_col >= lit(midpoint)))
        return materialize(spark.sql(f"SELECT * FROM {warehouse.gold_view}"), "gold")


def _build_run_request(snapshot: Snapshot, bar_commits: int = 1) -> RunRequest:
    return RunRequest(
        tickers=snapshot.watchlists(),
        start=LOAD_START,
        end=LOAD_END,
        quotes=Landing.quotes(snapshot.path("quote_payloads"), "parquet"),
        history=Landing.history(snapshot.path("bar_history")),
        bar_commits=bar_commits,
    )
