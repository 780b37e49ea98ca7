"""Test end-to-end pipeline runs, published views and the feature export."""

from dataclasses import replace
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from barloom.operators.contracts import ContractViolation
from barloom.operators.features import gold_features, silver_bars
from barloom.operators.selection import MAX_BROADCAST_BYTES, keep_tickers
from barloom.plans import runs
from barloom.plans.catalog import publish_clean_quotes, publish_views
from barloom.plans.export import export_features, read_export
from barloom.plans.refresh import store_features
from barloom.plans.runs import RunRequest, run_ingest, run_market
from barloom.queries.runs import bronze_compact
from barloom.queries.runs_sql import BRONZE_TOTALS
from barloom.sources.landing import Landing
from tests.builders import (
    bars,
    day,
    history,
    landed,
    make_quote,
    quotes,
    replies,
    reply,
    make_bar_series,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows, get_physical_plan, run_sql

TICKERS = list("ABCDEFGH")


@pytest.fixture(scope="module")
def run_request(spark, tmp_path_factory):
    """Land four days of data for nine tickers and return a request for two days of eight of them."""
    folder = tmp_path_factory.mktemp("landing")
    quote_landing = Landing.quotes(f"{folder}/quotes")
    bar_landing = Landing.history(f"{folder}/bars", "csv")
    symbols = [*TICKERS, "OTHER"]
    quote_landing.land(
        replies(spark, *(reply(ticker, '{"c":2}') for ticker in symbols))
    )
    rows = [(ticker, n, 10.0 + n) for ticker in symbols for n in range(4)]
    rows += [("A", 1, 99.0), ("A", 2, None)]
    bar_landing.land(
        history(spark, *(landed(seq, *row) for seq, row in enumerate(rows)))
    )
    return RunRequest(
        [*TICKERS, "A", "UNKNOWN"], day(1), day(3), quote_landing, bar_landing
    )


def test_ingest_reports_row_counts_without_publishing_views(
    spark, warehouse, run_request
):
    counts_by_ticker = {
        row.ticker: row[1:] for row in run_ingest(warehouse, run_request).collect()
    }
    assert counts_by_ticker == {
        **dict.fromkeys(TICKERS, (1, 0, 2, 0, 2, 0)),
        "A": (1, 0, 4, 1, 2, 1),
        "UNKNOWN": (0,) * 6,
    }
    assert (warehouse.quotes().count(), warehouse.bars().count()) == (8, 16)
    assert not spark.catalog.tableExists(warehouse.gold_view)


def test_interrupted_run_keeps_commits_and_can_be_retried(warehouse, run_request):
    def interrupt(done, total):
        raise InterruptedError

    store_features(warehouse)
    request = replace(run_request, bar_commits=2)
    with pytest.raises(InterruptedError):
        run_market(warehouse, request, interrupt)
    assert 0 < warehouse.bars().count() < 16

    sample_rows = run_market(warehouse, request).collect()
    assert [row[:3] for row in sample_rows] == [
        (ticker, day(2), 12) for ticker in TICKERS[:6]
    ]
    assert (warehouse.quotes().count(), warehouse.bars().count()) == (16, 16)
    assert_same_rows(
        warehouse.stored_features.read(), gold_features(silver_bars(warehouse.bars()))
    )


def test_incremental_run_ingests_each_file_and_corrupt_record_once(
    spark, warehouse, tmp_path
):
    def interrupt(done, total):
        raise InterruptedError

    quote_landing = Landing.quotes(f"{tmp_path}/quotes")
    bar_landing = Landing.history(f"{tmp_path}/bars")
    request = RunRequest(
        ["A"], day(0), day(9), quote_landing, bar_landing, new_files_only=True
    )
    for i in range(3):
        quote_landing.land(replies(spark, reply("A", '{"c":2}')))
        bar_landing.land(history(spark, landed(i, "A", i, 1.0)))
        (tmp_path / "quotes" / "cut {off} [1%].json").write_text('{"ticker":"A","payl')
        run_market(warehouse, request)
        assert warehouse.quotes().count() == warehouse.bars().count() == i + 1

    bar_landing.land(history(spark, landed(3, "A", 3, 1.0)))
    with pytest.raises(InterruptedError):
        run_market(warehouse, request, interrupt)
    assert collect_sorted_tuples(
        run_ingest(warehouse, request), "quotes_added", "bars_fetched"
    ) == [(0, 1)]
    assert collect_sorted_tuples(
        run_ingest(warehouse, request), "quotes_added", "bars_fetched"
    ) == [(0, 0)]
    corrupt_records = collect_sorted_tuples(
        warehouse.quarantined("quotes"), "damaged_line", "reasons"
    )
    assert corrupt_records == [('{"ticker":"A","payl', "line")]


def make_tickers_df(spark, *tickers):
    return spark.createDataFrame(pa.table({"ticker": tickers}))


def test_text_feed_is_scanned_once_for_requested_rows_and_corrupt_records(
    spark, warehouse, tmp_path, monkeypatch
):
    quote_landing = Landing.quotes(f"{tmp_path}/quotes")
    bar_landing = Landing.history(f"{tmp_path}/bars", "json")
    quote_landing.land(
        replies(
            spark, *(reply(ticker, '{"c":2}') for ticker in ["A", "A", "B", "", None])
        )
    )
    keys = [("A", 0), ("A", 0), ("A", 9), ("B", 0), (None, 0)]
    bar_landing.land(
        history(spark, *(landed(seq, *key, 1.0) for seq, key in enumerate(keys)))
    )
    for feed in ("quotes", "bars"):
        # These corrupt records are synthetic test data.
        (tmp_path / feed / "cut.json").write_text('{"ticker":"A","bar\n' * 2)
    spies = {
        name: Mock(wraps=getattr(runs, name)) for name in ("check_quotes", "check_bars")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(runs, name, spy)

    tickers = make_tickers_df(spark, "A", "A", "", None)
    run_market(
        warehouse, RunRequest(tickers, day(0), day(9), quote_landing, bar_landing)
    )
    assert collect_sorted_tuples(warehouse.quotes(), "ticker") == [
        ("",),
        ("A",),
        ("A",),
    ]
    assert collect_sorted_tuples(warehouse.bars(), "ticker", "dt") == [("A", day(0))]
    for feed in ("quotes", "bars"):
        assert (
            collect_sorted_tuples(warehouse.quarantined(feed), "reasons")
            == [("line",)] * 2
        )
    for spy in spies.values():
        assert get_physical_plan(spy.call_args.args[0]).count("FileScan json") == 1


@pytest.mark.parametrize("limit", [None, MAX_BROADCAST_BYTES, 0])
def test_row_matching_both_ticker_list_and_predicate_is_not_duplicated(spark, limit):
    expected_rows = [
        ("A", "yes"),
        ("A", "no"),
        ("A", None),
        ("A", None),
        ("B", "yes"),
        (None, "yes"),
    ]
    excluded_rows = [("B", "no"), ("B", None), (None, None)]
    df = replies(spark, *(reply(*row) for row in expected_rows + excluded_rows))
    tickers = ["A"] if limit is None else make_tickers_df(spark, "A", "A", None)
    selected = keep_tickers(df, tickers, limit, also=col("payload") == "yes")
    assert_same_rows(selected, replies(spark, *(reply(*row) for row in expected_rows)))


def test_run_without_new_files_does_not_read_ticker_list(spark, warehouse, run_request):
    request = replace(run_request, new_files_only=True)
    sample_rows = run_market(warehouse, request).collect()
    unreadable_df = make_tickers_df(spark, "A").filter(raise_error("read").isNull())
    assert (
        run_market(warehouse, replace(request, tickers=unreadable_df)).collect()
        == sample_rows
    )


def test_strict_run_validates_bars_before_writing_quotes(warehouse, run_request):
    with pytest.raises(ContractViolation):
        run_market(warehouse, replace(run_request, strict=True))
    assert warehouse.quotes().isEmpty()


@pytest.mark.parametrize("mistake", [{"end": day(0)}, {"bar_commits": 0}])
def test_request_rejects_invalid_date_range_or_commit_count(run_request, mistake):
    with pytest.raises(ValueError):
        replace(run_request, **mistake)


def test_views_reflect_bronze_changes_without_republishing(spark, warehouse):
    publish_views(warehouse)
    publish_views(warehouse)
    table = warehouse.bar_table
    writes = [
        (table.append, 3),
        (table.revise, 4),
        (table.append, 0),
        (table.replace, 9),
    ]
    views = [warehouse.silver_view, warehouse.gold_view]
    for write, start in writes:
        write(bars(spark, *make_bar_series("A", [start + 2, 0, 1], start=start)))
        view_dfs = [spark.sql(f"SELECT * FROM {view}") for view in views]
        silver = silver_bars(table.read_files())
        assert_same_rows(view_dfs[0], silver)
        assert_same_rows(view_dfs[1], gold_features(silver))
    assert collect_sorted_tuples(warehouse.bars(), "dt") == [
        (day(9),),
        (day(10),),
        (day(11),),
    ]


def test_export_is_globally_sorted_across_files(spark, awkward, tmp_path):
    export_features(awkward.silver(), f"{tmp_path}/out", file_count=5)
    files = sorted(tmp_path.glob("out/*.parquet"))
    rows = pa.concat_tables(map(pq.read_table, files)).to_pylist()
    keys = [(row["ticker"], row["dt"]) for row in rows]
    assert len(files) > 1
    assert keys == collect_sorted_tuples(awkward.silver(), "ticker", "dt")
    numbered_keys = [(row_no, *key) for row_no, key in enumerate(keys, start=1)]
    assert (
        collect_sorted_tuples(
            read_export(spark, f"{tmp_path}/out"), "row_no", "ticker", "dt"
        )
        == numbered_keys
    )
    with pytest.raises(ValueError, match="sort by name"):
        export_features(awkward.silver(), f"{tmp_path}/more", file_count=100_001)


def test_compaction_preserves_rows_and_reduces_file_count(spark, awkward):
    totals = bronze_compact(spark, awkward.folder)
    assert totals.filter("files_after >= files_before").isEmpty()
    expected = run_sql(BRONZE_TOTALS, awkward.folder)
    assert_same_rows(totals.drop("files_before", "files_after"), expected)


def test_quote_log_recovers_from_interrupted_compaction_and_publishes_to_silver(
    spark, warehouse
):
    def interrupt(*args):
        raise InterruptedError

    for price in (5, 5, 0):
        warehouse.append_quotes(quotes(spark, make_quote("A", 0, price)))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("barloom.sources.files.seal", interrupt)
        warehouse.compact_quotes()
    for _ in range(2):
        warehouse.compact_quotes()
        assert len(warehouse.quotes().inputFiles()) == 1
    warehouse.append_quotes(quotes(spark, make_quote("A", 1, 6)))
    publish_clean_quotes(warehouse)
    assert collect_sorted_tuples(
        spark.table(warehouse.clean_quotes_table), "price", "copies"
    ) == [(5, 2), (6, 1)]
