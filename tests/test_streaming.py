"""Test that streaming results match batch results regardless of micro-batching and failures."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import xxhash64

from barloom.operators import quote_rollups as rollups
from barloom.operators.bar_feed import check_bars
from barloom.operators.features import gold_features, silver_bars
from barloom.operators.quote_feed import check_quotes
from barloom.operators.screens import signals
from barloom.plans.catalog import publish_views
from barloom.plans.loads import load_quotes
from barloom.plans.refresh import signal_table, store_features
from barloom.schemas import BRONZE_BARS, BRONZE_QUOTES
from barloom.sources import files
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.landing import Landing
from barloom.sources.warehouse import Warehouse
from barloom.streaming import ingest
from barloom.streaming import quotes as streams
from barloom.streaming.batches import start_stream
from barloom.streaming.follow import follow_quotes, follow_signals
from barloom.streaming.replay import replay
from barloom.streaming.signals import stream_signals
from tests.builders import (
    make_bar,
    bars,
    history,
    landed,
    make_quote,
    quotes,
    replies,
    reply,
    make_bar_series,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows


def run_with_injected_failure(start_query, target, method_name, after):
    """Run a stream that fails on its first call to ``method_name`` on ``target``.

    If ``after`` is true, the original method runs before the error is raised.
    """
    original = getattr(target, method_name)

    def failing_method(*args):
        if after:
            original(*args)
        raise OSError("connection lost")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, method_name, failing_method)
        with pytest.raises(StreamingQueryException, match="connection lost"):
            start_query().awaitTermination()


@pytest.mark.parametrize("after", [False, True], ids=["before-append", "after-append"])
def test_quotes_are_stored_exactly_once_across_a_failure(
    spark, warehouse, tmp_path, after
):
    responses_df = replies(
        spark, reply("A", '{"c":1}'), reply("A", '{"c":1}'), reply("A", "{}")
    )
    landing = Landing.quotes(f"{tmp_path}/landing")
    landing.land(responses_df)
    start_query = partial(
        ingest.stream_quotes, landing.stream(spark), warehouse, f"{tmp_path}/state"
    )

    run_with_injected_failure(start_query, Warehouse, "append_quotes", after)
    load_quotes(warehouse, check_quotes(responses_df))
    landing.land(responses_df)
    start_query().awaitTermination()
    start_query().awaitTermination()
    assert (warehouse.quotes().count(), warehouse.quarantined("quotes").count()) == (
        6,
        3,
    )


def test_stream_quarantines_truncated_json_line(spark, warehouse, tmp_path):
    landing = Landing.quotes(f"{tmp_path}/landing")
    landing.land(replies(spark, reply("A", '{"c":1}')))
    (tmp_path / "landing" / "cut-off.json").write_text('{"ticker":"A","payl')
    start_query = partial(
        ingest.stream_quotes, landing.stream(spark), warehouse, f"{tmp_path}/state"
    )
    run_with_injected_failure(start_query, Warehouse, "append_quotes", after=False)
    start_query().awaitTermination()
    assert warehouse.quotes().count() == 1
    assert collect_sorted_tuples(warehouse.quarantined("quotes"), "damaged_line") == [
        ('{"ticker":"A","payl',)
    ]


def test_views_reflect_writes_from_running_stream(spark, warehouse, tmp_path):
    publish_views(warehouse)
    landing = Landing.history(f"{tmp_path}/landing")
    landing.land(history(spark, landed(1, "A", 5, 2.0)))
    query = ingest.stream_bars(
        landing.stream(spark), warehouse, f"{tmp_path}/state", "0 seconds"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_tuples(
            spark.table(warehouse.gold_view), "close", "ret_1d"
        ) == [(2, None)]
        landing.land(history(spark, landed(2, "A", -9000, 1.0), landed(3, "A", 5, 7.0)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(
        spark.table(warehouse.gold_view), "close", "ret_1d"
    ) == [(1, None), (2, 1)]


def test_stream_loads_file_with_old_modification_time(spark, warehouse, tmp_path):
    landing, archive = (
        Landing.history(f"{tmp_path}/{name}") for name in ("landing", "archive")
    )
    landing.land(history(spark, landed(1, "A", 0, 1.0)))
    archive.land(history(spark, landed(2, "A", 1, 1.0)))
    start_query = partial(
        ingest.stream_bars, landing.stream(spark), warehouse, f"{tmp_path}/state"
    )
    start_query().awaitTermination()
    for file in tmp_path.glob("archive/*.parquet"):
        os.utime(shutil.copy(file, landing.path), (1e9, 1e9))
    start_query().awaitTermination()
    assert warehouse.bars().count() == 2


def test_restart_refreshes_stale_features_after_failed_upsert(
    spark, awkward, warehouse, tmp_path
):
    warehouse.append_bars(awkward.bars())
    store_features(warehouse)
    landing = Landing.history(f"{tmp_path}/landing")
    landing.land(awkward.bar_history())
    stream_df = landing.stream(spark)
    start_query = partial(
        ingest.stream_bars_and_features, stream_df, warehouse, f"{tmp_path}/state"
    )

    run_with_injected_failure(start_query, KeyedTable, "upsert", after=False)
    assert (
        warehouse.stored_features.read().count() < silver_bars(warehouse.bars()).count()
    )
    start_query().awaitTermination()
    assert_same_rows(
        warehouse.stored_features.read(), gold_features(silver_bars(warehouse.bars()))
    )
    rejected_df = check_bars(awkward.bar_history()).rejected
    assert_same_rows(warehouse.quarantined("bars").drop("loaded_at"), rejected_df)


def test_late_bar_retracts_signal(spark, tmp_path):
    landing = Landing(f"{tmp_path}/bars", BRONZE_BARS)
    table = signal_table(spark, f"{tmp_path}/out")
    landing.land(
        bars(spark, *make_bar_series("A", [1] * 6, [100] * 5 + [1000], start=1))
    )
    stream_signals(landing, table, f"{tmp_path}/state").awaitTermination()
    assert collect_sorted_tuples(table.read(), "signal", "score") == [
        ("volume_anomaly", 2.0412)
    ]
    landing.land(bars(spark, make_bar("A", 0, 1, volume=1000)))
    stream_signals(landing, table, f"{tmp_path}/state").awaitTermination()
    assert table.read().isEmpty()


def test_replay_splits_rows_with_same_arrival_time_into_batches(spark):
    bars_df = bars(spark, *make_bar_series("A", [1] * 30))
    batch_sizes = []

    def start_query(landing, checkpoint):
        return start_stream(
            landing.stream(spark),
            checkpoint,
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
        )

    replay(bars_df, "loaded_at", start_query)
    assert len(batch_sizes) == 3 and all(batch_sizes) and sum(batch_sizes) == 30


def add_hashed_arrival_order(df):
    return df.withColumn("arrival", xxhash64(*df.columns))


def test_signals_are_independent_of_arrival_order(spark, awkward, tmp_path):
    table = signal_table(spark, str(tmp_path))
    arrivals_df = add_hashed_arrival_order(awkward.bars())
    replay(
        arrivals_df,
        "arrival",
        lambda landing, checkpoint: stream_signals(landing, table, checkpoint),
    )
    assert_same_rows(table.read(), signals(awkward.gold()))


@pytest.mark.parametrize("name", ["board", "candles", "sessions", "alerts"])
def test_rollups_match_batch_results_with_out_of_order_data_and_failures(
    spark, awkward, tmp_path, name
):
    basis_df = streams.alert_basis(awkward.silver())
    stream_alerts = partial(streams.stream_move_alerts, basis=lambda batch_df: basis_df)
    batch_alerts = partial(rollups.move_alerts, gold=awkward.gold())
    open_table, stream_rollup, batch_rollup = {
        "board": (streams.board_table, streams.stream_board, rollups.board),
        "candles": (streams.candle_table, streams.stream_candles, rollups.candles),
        "sessions": (streams.session_table, streams.stream_sessions, rollups.sessions),
        "alerts": (streams.alert_table, stream_alerts, batch_alerts),
    }[name]
    table = open_table(spark, str(tmp_path))
    fail_after_commit = iter([True, False, True])

    def fail_and_restart(landing, checkpoint):
        start_query = partial(stream_rollup, landing.stream(spark), table, checkpoint)
        run_with_injected_failure(start_query, files, "seal", next(fail_after_commit))
        return start_query()

    replay(add_hashed_arrival_order(awkward.quotes()), "arrival", fail_and_restart)
    assert_same_rows(table.read(), batch_rollup(awkward.quotes()))


def test_late_quote_merges_two_sessions(spark, tmp_path):
    landing = Landing(f"{tmp_path}/quotes", BRONZE_QUOTES)
    table = streams.session_table(spark, f"{tmp_path}/out")
    for offsets_seconds, expected_counts in [
        ([0, 3600, 5400.000001], [(1,)] * 3),
        ([1800], [(1,), (3,)]),
    ]:
        landing.land(
            quotes(spark, *(make_quote("A", offset, 1) for offset in offsets_seconds))
        )
        query = streams.stream_sessions(
            landing.stream(spark), table, f"{tmp_path}/state"
        )
        query.awaitTermination()
        assert collect_sorted_tuples(table.read(), "quote_count") == expected_counts


def wait_until(condition):
    deadline = time.monotonic() + 90
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_downstream_streams_detect_new_and_updated_bars(spark, warehouse):
    alert_table = streams.alert_table(spark, f"{warehouse.root}/gold/alerts/0")
    warehouse.append_bars(bars(spark, *make_bar_series("A", [10, 11, 10])))
    warehouse.append_quotes(quotes(spark, make_quote("A", 0, 99)))
    with ThreadPoolExecutor() as pool:
        pool.submit(follow_quotes, warehouse, "alerts", "1 second")
        pool.submit(follow_signals, warehouse, "1 second")
        try:
            wait_until(
                lambda: collect_sorted_tuples(alert_table.read(), "basis_close")
                == [(10,)]
            )
            warehouse.bar_table.revise(bars(spark, *make_bar_series("A", [20, 30, 29])))
            warehouse.append_quotes(quotes(spark, make_quote("A", 86400, 99)))
            wait_until(
                lambda: collect_sorted_tuples(alert_table.read(), "basis_close")
                == [(10,), (29,)]
            )
            signals_path = f"{warehouse.root}/gold/signals"
            wait_until(
                lambda: collect_sorted_tuples(
                    signal_table(spark, signals_path).read(), "close"
                )
                == [(29,)]
            )
        finally:
            for query in spark.streams.active:
                query.stop()
