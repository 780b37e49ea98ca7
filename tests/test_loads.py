"""Test loads, corrections and refreshes of the stored features."""

import shutil
from datetime import datetime
from math import nan
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from barloom.operators.bar_feed import check_bars
from barloom.operators.contracts import ContractViolation
from barloom.operators.features import gold_features, silver_bars
from barloom.operators.quote_feed import check_quotes
from barloom.operators.revisions import restated_features
from barloom.plans.corrections import (
    rebuild_histories,
    rescale_bars,
    upsert_latest_bars,
)
from barloom.plans.loads import Load, load_bars, load_quotes, load_whole_downloads
from barloom.plans.refresh import refresh_features, store_features
from barloom.sources.warehouse import trial_warehouse
from tests.builders import (
    LOADED_AT,
    make_bar,
    bars,
    collect_column,
    day,
    history,
    landed,
    replies,
    reply,
    make_bar_series,
    collect_sorted_tuples,
)
from tests.compare import assert_features_are_current, assert_same_rows

LOAD = Load(datetime(2025, 1, 2, 3, 4, 5, 678901))


def test_quote_load_adds_timestamp_quarantines_invalid_rows_and_keeps_duplicates(
    spark, warehouse
):
    df = replies(spark, reply("A", '{"c":1}'), reply("A", '{"c":1}'), reply("A", "{}"))
    summary = load_quotes(warehouse, check_quotes(df), LOAD)
    assert (summary.landed, summary.rejected) == (3, 1)
    assert (
        collect_sorted_tuples(warehouse.quotes(), "price", "loaded_at")
        == [(1, LOAD.stamp)] * 2
    )
    assert collect_sorted_tuples(
        warehouse.quarantined("quotes"), "payload", "reasons", "loaded_at"
    ) == [("{}", "price", LOAD.stamp)]
    load_quotes(warehouse, check_quotes(df))
    assert warehouse.quotes().count() == 4


def test_resumed_load_writes_only_missing_rows(spark, warehouse):
    valid = reply("A", '{"c":1}')
    invalid = reply("A", None)
    load_quotes(warehouse, check_quotes(replies(spark, valid, invalid)))
    load_quotes(warehouse, check_quotes(replies(spark, valid, invalid)), LOAD)
    full_batch = check_quotes(replies(spark, valid, valid, valid, invalid, invalid))
    load_quotes(warehouse, full_batch, Load(LOAD.stamp, resumed=True))
    assert (warehouse.quotes().count(), warehouse.quarantined("quotes").count()) == (
        1 + 3,
        1 + 2,
    )


def test_uncommitted_files_from_killed_load_do_not_create_duplicates(spark, warehouse):
    validated_quotes = check_quotes(
        replies(spark, reply("A", '{"c":1}'), reply("A", None))
    )
    validated_bars = check_bars(history(spark, landed(1, "A", 0, 5.0)))
    with trial_warehouse(spark) as temp_warehouse:
        load_quotes(temp_warehouse, validated_quotes, LOAD)
        load_bars(temp_warehouse, validated_bars, LOAD)
    # Simulate the files left by a job that is killed after its tasks finish but before job commit.
    source, target = (
        Path(x.root.removeprefix("file:")) for x in (temp_warehouse, warehouse)
    )
    for file in source.rglob("*.parquet"):
        table, partition_prefix, period = str(
            file.parent.relative_to(source)
        ).partition("period=")
        task_dir = (
            target
            / table
            / "_temporary/0/task_1_0001_m_000000"
            / (partition_prefix + period)
        )
        task_dir.mkdir(parents=True, exist_ok=True)
        shutil.copy(file, task_dir)

    refresh_features(warehouse)
    load_quotes(warehouse, validated_quotes, Load(LOAD.stamp, resumed=True))
    load_bars(warehouse, validated_bars)
    refresh_features(warehouse)
    tables = [warehouse.quotes(), warehouse.quarantined("quotes"), warehouse.bars()]
    assert [table.count() for table in tables] == [1, 1, 1]
    assert_features_are_current(warehouse)


def test_first_write_wins_even_with_zero_close(spark, warehouse):
    warehouse.append_bars(bars(spark, make_bar("A", 0, 0)))
    df = history(
        spark,
        landed(1, "A", 0, 5.0),
        landed(2, "A", 1, nan),
        landed(3, "A", 1, 6.0),
        landed(4, "A", 1, 7.0),
    )
    summary = load_bars(warehouse, check_bars(df), LOAD)
    assert collect_sorted_tuples(warehouse.bars(), "close", "loaded_at") == [
        (0, LOADED_AT),
        (6, LOAD.stamp),
    ]
    assert collect_column(summary.inserted_bars(warehouse), "close") == [6]
    assert collect_sorted_tuples(warehouse.quarantined("bars"), "arrival_seq") == [(2,)]
    assert load_bars(warehouse, check_bars(df)).inserted_bars(warehouse).isEmpty()
    assert warehouse.bars().count() == 2


@pytest.mark.parametrize("moment", [datetime.min, datetime(1582, 10, 10), datetime.max])
def test_bar_load_is_idempotent_for_edge_case_dates(spark, warehouse, moment):
    for _ in range(2):
        load_bars(
            warehouse, check_bars(history(spark, landed(1, "A", 0, 5.0, bar_ts=moment)))
        )
    assert collect_column(warehouse.bars(), "dt") == [moment.date()]


def test_strict_load_writes_nothing_on_contract_violation(spark, warehouse):
    validated = check_bars(
        history(spark, landed(1, "A", 0, 5.0), landed(2, "A", 1, None))
    )
    with pytest.raises(ContractViolation):
        load_bars(warehouse, validated, strict=True)
    assert warehouse.bars().isEmpty()
    assert warehouse.quarantined("bars", validated.rejected.schema).isEmpty()
    assert not validated.rows.is_cached


def test_failed_download_is_skipped_without_blocking_later_downloads(spark, warehouse):
    failed_rows = [
        landed(1, "A", 0, 1.0),
        landed(2, "A", 1, None),
        landed(2, "A", 1, None),
    ]
    later_rows = [
        landed(3, "A", 0, 2.0, fetch_id=2),
        landed(4, "A", 0, 3.0, fetch_id=3),
    ]
    report_df = load_whole_downloads(
        warehouse, check_bars(history(spark, *failed_rows, *later_rows))
    )
    assert collect_sorted_tuples(report_df) == [
        (1, 2, 1, False, 0),
        (2, 1, 0, True, 1),
        (3, 1, 0, True, 0),
    ]
    assert collect_column(warehouse.bars(), "close") == [2]


def test_bar_with_null_fetch_id_is_quarantined(spark, warehouse):
    df = history(spark, landed(1, "A", 0, 1.0, fetch_id=None), landed(2, "A", 1, 2.0))
    assert collect_sorted_tuples(load_whole_downloads(warehouse, check_bars(df))) == [
        (1, 1, 0, True, 1)
    ]
    assert collect_sorted_tuples(warehouse.quarantined("bars"), "reasons") == [
        ("fetch_id",)
    ]
    assert collect_column(warehouse.bars(), "close") == [2]


def test_upsert_updates_loaded_at_only_for_changed_rows(spark, warehouse):
    warehouse.append_bars(bars(spark, *make_bar_series("A", [1, 2, 3])))
    store_features(warehouse)
    closes = [(0, 1.0), (1, 9.0), (1, 0.0), (2, nan), (3, 4.0)]
    df = history(spark, *(landed(seq, "A", *pair) for seq, pair in enumerate(closes)))

    changes_df = upsert_latest_bars(warehouse, check_bars(df), LOAD)
    assert collect_column(changes_df, "outcome") == ["updated", "inserted"]
    assert collect_column(warehouse.bars(), "close") == [1, 0, 3, 4]
    assert collect_column(warehouse.bars(), "loaded_at") == [LOADED_AT, LOAD.stamp] * 2
    assert_features_are_current(warehouse)

    version = warehouse.bar_table.version()
    assert upsert_latest_bars(warehouse, check_bars(df)).isEmpty()
    assert warehouse.bar_table.version() == version


def test_rebuild_uses_latest_complete_download(spark, warehouse):
    warehouse.append_bars(
        bars(spark, *make_bar_series("A", [1, 1, 1]), make_bar("B", 9, 7))
    )
    downloads = {
        1: ("A", [0, 1, 2]),
        2: ("A", [0, 2, 3]),
        3: ("A", [1, 2, 3]),
        4: ("C", [0]),
    }
    rows = [
        landed(10 * fetch_id + n, ticker, n, float(fetch_id), fetch_id=fetch_id)
        for fetch_id, (ticker, day_numbers) in downloads.items()
        for n in day_numbers
    ]
    rebuild_histories(warehouse, check_bars(history(spark, *rows)), LOAD)
    assert collect_sorted_tuples(
        warehouse.bars(), "ticker", "dt", "close", "loaded_at"
    ) == [
        *(("A", day(n), 2, LOAD.stamp) for n in (0, 2, 3)),
        ("B", day(9), 7, LOADED_AT),
    ]


def test_backfill_recomputes_backfilled_row_and_next_199_rows(spark):
    silver_df = silver_bars(
        bars(
            spark,
            *make_bar_series("A", range(1, 601)),
            *make_bar_series("B", range(1, 601)),
        )
    )
    restated_df = restated_features(silver_df, bars(spark, make_bar("A", 300, 301)))
    is_affected = (col("ticker") == "A") & col("dt").between(day(300), day(499))
    assert_same_rows(restated_df, gold_features(silver_df).filter(is_affected))


def test_incremental_refresh_is_idempotent_and_matches_full_recompute(
    awkward, warehouse
):
    warehouse.append_bars(awkward.bars())
    store_features(warehouse)
    load_bars(warehouse, check_bars(awkward.bar_history()))
    for _ in range(2):
        refresh_features(warehouse)
        assert_features_are_current(warehouse)


def test_refresh_covers_all_loads_since_last_refresh(spark, warehouse):
    existing_bars = [
        row
        for i, row in enumerate(make_bar_series("A", range(1, 501)))
        if i not in (10, 150)
    ]
    warehouse.append_bars(bars(spark, *existing_bars))
    refresh_features(warehouse)
    load_bars(warehouse, check_bars(history(spark, landed(1, "A", 150, 9.0))))
    load_bars(warehouse, check_bars(history(spark, landed(2, "A", 10, 9.0))))
    refresh_features(warehouse)
    assert_features_are_current(warehouse)


def test_corporate_action_is_applied_once_even_with_future_ex_date(spark, warehouse):
    warehouse.append_bars(bars(spark, *make_bar_series("A", [4, 9e7])))
    store_features(warehouse)
    actions_df = spark.createDataFrame(
        [("A", day(90_000), 2.0)], ["ticker", "ex_dt", "ratio"]
    )
    for _ in range(2):
        rescale_bars(warehouse, actions_df)
        assert collect_column(warehouse.bars(), "close") == [8, 9e7]
    assert set(collect_column(warehouse.quarantined("rescales"), "reasons")) == {
        "open,high,low,close"
    }
    assert_features_are_current(warehouse)
