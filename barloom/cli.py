"""Command-line interface to create, load, update and query a warehouse."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.bar_feed import check_bars, validate_history_files
from barloom.operators.contracts import ContractViolation
from barloom.operators.corporate_actions import corporate_actions
from barloom.operators.features import silver_bars
from barloom.operators.quote_feed import QUOTE_SOURCE
from barloom.plans.catalog import describe_bronze, publish_clean_quotes, publish_views
from barloom.plans.compaction import compact_bronze
from barloom.plans.corrections import (
    rebuild_histories,
    rescale_bars,
    upsert_latest_bars,
)
from barloom.plans.export import export_features
from barloom.plans.loads import load_bars, load_whole_downloads
from barloom.plans.refresh import refresh_features
from barloom.plans.runs import RunRequest, run_ingest, run_market
from barloom.queries import (
    audits,
    features,
    feeds,
    loads,
    market,
    models,
    quotes,
    runs,
    screens,
)
from barloom.queries import streams as replays
from barloom.queries.snapshot import Snapshot
from barloom.schemas import WATCHLISTS
from barloom.session import build_session
from barloom.sources.landing import FILE_FORMATS, Landing, read_saved_downloads
from barloom.sources.warehouse import Warehouse
from barloom.streaming import ingest
from barloom.streaming.follow import QUOTE_SUMMARIES, follow_quotes, follow_signals

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    runs,
    loads,
    feeds,
    features,
    screens,
    audits,
    market,
    quotes,
    replays,
    models,
)

_BAR_JOBS = {
    "whole-downloads": load_whole_downloads,
    "latest-wins": upsert_latest_bars,
    "rebuild": rebuild_histories,
}

_INGEST_STREAMS = {
    "quotes": (Landing.quotes, ingest.stream_quotes),
    "bars": (Landing.history, ingest.stream_bars),
    "features": (Landing.history, ingest.stream_bars_and_features),
}


def get_named_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show its result or write it to a new directory."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.command(build_session(args.master), args)
    except ContractViolation as violation:
        raise SystemExit(f"nothing was loaded; {violation}") from violation
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.prefix).create(args.buckets)


def _init(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create the namespaces, tables and views, optionally seeding bronze from a snapshot."""
    warehouse = _create_warehouse(spark, args)
    if args.snapshot:
        snapshot = Snapshot(spark, args.snapshot)
        pairs = [
            (warehouse.quotes(), snapshot.quotes()),
            (warehouse.bars(), snapshot.bars()),
        ]
        if not all(
            target.isEmpty() or target.exceptAll(source).isEmpty()
            for target, source in pairs
        ):
            raise SystemExit(
                "the warehouse already holds rows that are not from this snapshot"
            )
        warehouse.take_over(snapshot.quotes(), snapshot.bars())
    publish_views(warehouse)
    return describe_bronze(warehouse)


def _build_run_request(spark: SparkSession, args: argparse.Namespace) -> RunRequest:
    return RunRequest(
        tickers=args.tickers or spark.read.schema(WATCHLISTS).parquet(args.watchlists),
        start=args.start,
        end=args.end,
        quotes=Landing.quotes(args.quotes, args.quotes_format),
        history=Landing.history(args.history, args.history_format),
        source=args.source,
        strict=args.strict,
        bar_commits=args.bar_commits,
        new_files_only=not args.all_files,
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load both feeds, publish the views and show the latest features."""
    return run_market(_create_warehouse(spark, args), _build_run_request(spark, args))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load both feeds and report row counts per ticker."""
    return run_ingest(_create_warehouse(spark, args), _build_run_request(spark, args))


def _load_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load saved CSV downloads and show the inserted bars."""
    warehouse = _create_warehouse(spark, args)
    if args.table:
        files = Landing.history_files(args.path).read(spark)
    else:
        files = read_saved_downloads(spark, args.path)
    if files.isEmpty():
        raise SystemExit(
            f"no saved download lies at {args.path}; a Parquet table needs --table"
        )
    return load_bars(warehouse, validate_history_files(files)).inserted_bars(warehouse)


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load landed bars with a merge strategy other than keeping the first valid delivery."""
    history = Landing.history(args.history, args.history_format).read(spark)
    return _BAR_JOBS[args.rule](_create_warehouse(spark, args), check_bars(history))


def _rescale(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply splits and dividends detected in landed bars to unadjusted stored bars."""
    history = Landing.history(args.history, args.history_format).read(spark)
    return rescale_bars(_create_warehouse(spark, args), corporate_actions(history))


def _clean_quotes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish silver.quotes and show the rejected quotes."""
    return publish_clean_quotes(_create_warehouse(spark, args)).filter(
        "verdict != 'clean'"
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create or refresh the stored features."""
    refresh_features(_create_warehouse(spark, args))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files that incremental loads leave in bronze and the stored features."""
    warehouse = _create_warehouse(spark, args)
    compact_bronze(warehouse, args.buckets)
    if warehouse.stored_features.exists():
        warehouse.stored_features.compact()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all features to a new directory, sorted by ticker and date."""
    export_features(silver_bars(_create_warehouse(spark, args).bars()), args.folder)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load landed files as they arrive."""
    warehouse, (make_landing, start_stream) = (
        _create_warehouse(spark, args),
        _INGEST_STREAMS[args.job],
    )
    landing = (
        make_landing(args.landing, args.format)
        if args.format
        else make_landing(args.landing)
    )
    stream_df = landing.stream(spark, args.batch_bytes)
    checkpoint = f"{warehouse.root}/checkpoints/{args.job}"
    start_stream(stream_df, warehouse, checkpoint, args.every).awaitTermination()


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a table under gold/ from a bronze table, then show it."""
    warehouse = _create_warehouse(spark, args)
    if args.table == "signals":
        return follow_signals(warehouse, args.every).read()
    return follow_quotes(warehouse, args.table, args.every).read()


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the tables and views of the bronze, silver and gold namespaces."""
    publish_views(_create_warehouse(spark, args))
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query against a snapshot directory."""
    return get_named_queries()[args.name](spark, args.snapshot)


def _build_parser() -> argparse.ArgumentParser:
    common_opts = argparse.ArgumentParser(add_help=False)
    common_opts.add_argument(
        "--master", help="the Spark master, if spark-submit does not set one"
    )
    common_opts.add_argument(
        "--output", help="write the result to this new folder as Parquet"
    )
    common_opts.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )

    warehouse_opts = argparse.ArgumentParser(add_help=False)
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    warehouse_opts.add_argument(
        "--prefix", default="", help="goes before the name of each namespace"
    )
    warehouse_opts.add_argument(
        "--buckets", type=int, help="ticker buckets for new or compacted bars"
    )

    history_opts = argparse.ArgumentParser(add_help=False)
    history_opts.add_argument("--history", required=True, help="the landed daily bars")
    history_opts.add_argument(
        "--history-format", choices=FILE_FORMATS, default="parquet"
    )

    request_opts = argparse.ArgumentParser(add_help=False, parents=[history_opts])
    ticker_group = request_opts.add_mutually_exclusive_group(required=True)
    ticker_group.add_argument("--tickers", nargs="+", help="the symbols to load")
    ticker_group.add_argument("--watchlists", help="a Parquet table that lists them")
    request_opts.add_argument(
        "--start", required=True, type=date.fromisoformat, help="first day"
    )
    request_opts.add_argument(
        "--end", required=True, type=date.fromisoformat, help="day after the last"
    )
    request_opts.add_argument(
        "--quotes", required=True, help="the landed quote replies"
    )
    request_opts.add_argument("--quotes-format", choices=FILE_FORMATS, default="json")
    request_opts.add_argument(
        "--source", default=QUOTE_SOURCE, help="the label stored with the quotes"
    )
    request_opts.add_argument(
        "--strict", action="store_true", help="fail on any invalid row"
    )
    request_opts.add_argument(
        "--bar-commits", type=int, default=1, help="commit the bars in parts"
    )
    request_opts.add_argument(
        "--all-files", action="store_true", help="also those loaded before"
    )

    trigger_opts = argparse.ArgumentParser(add_help=False)
    trigger_opts.add_argument(
        "--every", help='such as "1 minute"; without it, catch up and stop'
    )

    parser = argparse.ArgumentParser(prog="barloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name,
            parents=[common_opts, *parents],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("init", _init, warehouse_opts).add_argument(
        "--snapshot", help="a folder of Parquet tables"
    )
    add_command("run", _run, warehouse_opts, request_opts)
    add_command("ingest", _ingest, warehouse_opts, request_opts)
    files_parser = add_command("load-files", _load_files, warehouse_opts)
    files_parser.add_argument("path", help="a folder of files named <ticker>.csv")
    files_parser.add_argument(
        "--table", action="store_true", help="it is a Parquet table of their texts"
    )
    add_command("merge", _merge, warehouse_opts, history_opts).add_argument(
        "rule", choices=_BAR_JOBS
    )
    add_command("rescale", _rescale, warehouse_opts, history_opts)
    add_command("clean-quotes", _clean_quotes, warehouse_opts)
    add_command("refresh", _refresh, warehouse_opts)
    add_command("compact", _compact, warehouse_opts)
    add_command("export", _export, warehouse_opts).add_argument("folder")
    stream_parser = add_command("stream", _stream, warehouse_opts, trigger_opts)
    stream_parser.add_argument("job", choices=_INGEST_STREAMS)
    stream_parser.add_argument("--landing", required=True, help="the folder to watch")
    stream_parser.add_argument(
        "--format", choices=FILE_FORMATS, help="by default JSON only for quotes"
    )
    stream_parser.add_argument(
        "--batch-bytes", type=int, help="how much input to take in one batch"
    )
    follow_parser = add_command("follow", _follow, warehouse_opts, trigger_opts)
    follow_parser.add_argument("table", choices=["signals", *QUOTE_SUMMARIES])
    add_command("sql", _sql, warehouse_opts).add_argument("statement")
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument(
        "--snapshot", required=True, help="a folder of Parquet tables"
    )
    return parser
