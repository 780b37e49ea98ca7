"""Test that batches and corrections process only affected data and tolerate failure at any write."""

from contextlib import ExitStack, contextmanager
from itertools import count
from pathlib import Path

import pytest

from barloom.functions.periods import collect_periods
from barloom.operators.bar_feed import check_bars
from barloom.operators.features import gold_features, silver_bars
from barloom.operators.screens import newest, signals
from barloom.plans.catalog import publish_views
from barloom.plans.corrections import rebuild_histories, upsert_latest_bars
from barloom.plans.loads import load_bars
from barloom.plans.refresh import (
    refresh_features,
    refresh_signals,
    signal_table,
    store_features,
)
from barloom.plans.runs import read_latest_gold_rows
from barloom.schemas import DATE, INT, build_schema
from barloom.sources import bar_table, files
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.warehouse import Warehouse
from tests.builders import (
    make_bar,
    bars,
    day,
    frame,
    history,
    landed,
    make_bar_series,
    collect_sorted_tuples,
)
from tests.compare import (
    assert_features_are_current,
    assert_same_rows,
    get_physical_plan,
)


def make_weekday_bars(spark, num_tickers, num_days):
    """Build weekday bars for the ``num_days`` days before ``day(0)``, with a gap at ``day(-1820)``."""
    df = spark.range(num_tickers * num_days).selectExpr(
        f"string(id % {num_tickers}) AS ticker",
        *(
            f"CAST(50 + hash(id) % 9 AS DECIMAL(12, 4)) AS {x}"
            for x in ("open", "high", "low")
        ),
        "CAST(50 + hash(id) % 9 AS DECIMAL(12, 4)) AS close",
        "pmod(hash(id), 1000) AS volume",
        f"DATE '{day(-1)}' - int(id DIV {num_tickers}) AS dt",
        "timestamp_ntz '2024-01-01' AS loaded_at",
    )
    return df.filter(f"weekday(dt) < 5 AND dt != DATE '{day(-1820)}'")


def list_parquet_files(*folders):
    return {
        file
        for folder in folders
        for file in Path(folder.removeprefix("file:")).rglob("*.parquet")
    }


def get_total_size(paths):
    return sum(path.stat().st_size for path in paths)


def unreadable_folders(*folders):
    return unreadable_files(list_parquet_files(*folders))


@contextmanager
def unreadable_files(paths):
    """Temporarily corrupt the given test files so that any job that reads them fails."""
    original_contents = {file: file.read_bytes() for file in paths}
    assert original_contents
    for file, data in original_contents.items():
        file.write_bytes(bytes(len(data)))
    yield
    for file, data in original_contents.items():
        file.write_bytes(data)


def test_daily_load_and_backfill_read_only_nearby_partitions(spark, warehouse):
    short_history_df = bars(spark, *make_bar_series("YOUNG", [1, 2, 3], start=-3))
    warehouse.take_over(
        bars=make_weekday_bars(spark, 210, 2_600).unionByName(short_history_df)
    )
    store_features(warehouse)
    new_keys = [(ticker, 0) for ticker in [*map(str, range(210)), "YOUNG", "NEW"]] + [
        ("7", -1820)
    ]
    batch = check_bars(
        history(spark, *(landed(seq, *key, 60.0) for seq, key in enumerate(new_keys)))
    )
    affected_periods = collect_periods(batch.valid)
    folders = warehouse.bar_table.folders()
    pruned_folders = [
        path
        for period, path in folders.items()
        if min(abs(period - x) for x in affected_periods) > 3
    ]

    with unreadable_folders(
        *pruned_folders, f"{warehouse.stored_features.path}/{0:010d}"
    ):
        load_bars(warehouse, batch)
        refresh_features(warehouse)
    assert len(pruned_folders) > 8
    assert_features_are_current(warehouse)


def test_latest_ticker_lookup_reads_only_recent_partitions(spark, warehouse):
    publish_views(warehouse)
    assert read_latest_gold_rows(warehouse, 6).isEmpty()
    future_bars_df = bars(
        spark,
        make_bar("UNUSABLE", 9000, 0),
        make_bar("Z", 5000, 1),
        make_bar("Z", 4000, 2),
    )
    warehouse.take_over(
        bars=make_weekday_bars(spark, 9, 900).unionByName(future_bars_df)
    )
    folders = [folder for _, folder in sorted(warehouse.bar_table.folders().items())]

    with unreadable_folders(*folders[:3]):
        latest_df = read_latest_gold_rows(warehouse, 6)
    assert [row.ticker for row in latest_df.collect()] == ["Z", "Z", "0", "1", "2", "3"]
    gold_df = spark.table(warehouse.gold_view)
    assert_same_rows(latest_df, newest(gold_df, 6))
    assert_same_rows(read_latest_gold_rows(warehouse, 10_000), gold_df)


def test_changed_keys_are_read_only_from_newly_loaded_files(spark, warehouse):
    table = warehouse.bar_table
    warehouse.take_over(bars=make_weekday_bars(spark, 3, 300))
    table.revise(bars(spark, make_bar("0", -3, 7)))
    store_features(warehouse)
    version = table.version()
    existing_files = list_parquet_files(table.commits.path)
    duplicates = [("0", 0, 1.0), ("0", 0, 2.0), ("0", -3, 1.0)]
    edge_cases = [(None, 0, 1.0), ("1", 0, None), ("", -200, 1.0), ("2", 400, 0.0)]
    for rows in (duplicates, [], edge_cases, duplicates):
        batch_df = history(spark, *(landed(seq, *row) for seq, row in enumerate(rows)))
        load_bars(warehouse, check_bars(batch_df))

    with unreadable_files(existing_files):
        keys = collect_sorted_tuples(table.changes_since(version).keys)
    assert keys == [("", day(-200)), ("0", day(0)), ("2", day(400))]
    refresh_features(warehouse)
    assert_features_are_current(warehouse)


@pytest.mark.parametrize("then", ["compact", "revise", "stop"])
def test_new_bars_are_detected_when_no_manifest_lists_their_files(
    spark, warehouse, then
):
    table = warehouse.bar_table
    original_insert = bar_table._insert

    def fail_after_insert(*args):
        original_insert(*args)
        raise InterruptedError

    version = table.version()
    table.append(bars(spark, make_bar("A", 0, 1)))
    last_batch_df = bars(spark, make_bar("B", 1, 1), make_bar("B", 500, 1))
    if then == "compact":
        table.append(last_batch_df)
        table.compact()
    elif then == "revise":
        table.revise(last_batch_df)
    else:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(bar_table, "_insert", fail_after_insert)
            table.append(last_batch_df)
    keys = collect_sorted_tuples(table.changes_since(version).keys)
    assert keys == [("A", day(0)), ("B", day(1)), ("B", day(500))]


def test_refresh_covers_windows_spanning_long_trading_halts(spark, warehouse, tmp_path):
    closes = [10 + n % 7 + n // 5 for n in range(150)]
    warehouse.append_bars(
        bars(
            spark,
            *make_bar_series("OLD", closes, start=-5000),
            *make_bar_series("LATE", closes),
        )
    )
    stored_signals = signal_table(spark, str(tmp_path))
    store_features(warehouse)
    refresh_signals(warehouse, stored_signals)
    df = history(spark, landed(1, "OLD", 4000, 99.0), landed(2, "LATE", -9000, 1.0))
    load_bars(warehouse, check_bars(df))
    refresh_features(warehouse)
    assert_features_are_current(warehouse)

    warehouse.bar_table.revise(
        bars(spark, make_bar("LATE", 8, 0)), bars(spark, make_bar("LATE", 10, 0))
    )
    refresh_signals(warehouse, stored_signals)
    assert_same_rows(
        stored_signals.read(), signals(gold_features(silver_bars(warehouse.bars())))
    )


@pytest.mark.parametrize("job", [upsert_latest_bars, rebuild_histories])
def test_refresh_recovers_from_correction_interrupted_at_any_write(
    spark, warehouse, job
):
    warehouse.append_bars(bars(spark, *make_bar_series("A", range(1, 9))))
    store_features(warehouse)
    original_seal = files.seal
    for attempt, (fail_at, after_write) in enumerate(
        [(0, False), (0, True), (1, False), (1, True)]
    ):
        write_counter = count()

        def inject_failure(
            *args, write_counter=write_counter, fail_at=fail_at, after_write=after_write
        ):
            should_fail = next(write_counter) == fail_at
            if after_write or not should_fail:
                original_seal(*args)
            if should_fail:
                raise InterruptedError

        closes = [(0, 20.0 + attempt), (1 + attempt, 0.0), (9 + attempt, 7.0)]
        df = history(
            spark, *(landed(seq, "A", *pair) for seq, pair in enumerate(closes))
        )
        with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "seal", inject_failure)
            job(warehouse, check_bars(df))
        refresh_features(warehouse)
        assert_features_are_current(warehouse)


def test_correction_rewrites_one_partition_and_compaction_changes_bucket_count(
    spark, warehouse
):
    table = warehouse.bar_table
    warehouse.take_over(bars=make_weekday_bars(spark, 30, 2_600))
    publish_views(warehouse)
    existing_files = list_parquet_files(table.commits.path)
    upsert_latest_bars(
        warehouse, check_bars(history(spark, landed(1, "7", -700, 99.0)))
    )
    assert get_total_size(
        list_parquet_files(table.commits.path) - existing_files
    ) < 0.07 * get_total_size(existing_files)

    expected_df = table.read_files()
    version = table.version()
    other_warehouse = Warehouse(spark, warehouse.root, "incremental_").create()
    assert other_warehouse.bars().filter("close = 99").count() == 1
    table.compact(buckets=3)
    assert_same_rows(other_warehouse.bars(), expected_df)
    assert "3 out of 3" in get_physical_plan(spark.table(warehouse.gold_view))
    assert len(list_parquet_files(*table.folders().values())) == 3 * len(
        table.folders()
    )
    assert not table.changes_since(version).periods


def test_compaction_verifies_new_files_without_rereading_old_files(
    spark, warehouse, monkeypatch
):
    table = warehouse.bar_table
    original_insert = bar_table._insert
    bars_df = bars(
        spark, *make_bar_series("A", [1, 0, 3]), make_bar("B", 400, 2, loaded_at=None)
    )
    table.append(bars_df)
    old_folders = table.folders()

    monkeypatch.setattr(
        bar_table, "_insert", lambda df, *args: original_insert(df.limit(3), *args)
    )
    with pytest.raises(OSError, match="differ"):
        table.compact()
    assert table.folders() == old_folders

    with ExitStack() as stack:

        def insert_and_corrupt_old_files(*args):
            original_insert(*args)
            stack.enter_context(unreadable_folders(*old_folders.values()))

        monkeypatch.setattr(bar_table, "_insert", insert_and_corrupt_old_files)
        table.compact()
        assert_same_rows(table.read(), bars_df)


def test_bucket_count_scales_with_bar_count(spark, warehouse, monkeypatch):
    monkeypatch.setattr(bar_table, "BARS_PER_BUCKET", 1)
    parallelism = spark.sparkContext.defaultParallelism
    warehouse.take_over(
        bars=bars(spark, *make_bar_series("A", [1] * (parallelism + 5)))
    )
    assert warehouse.bar_table.buckets() == parallelism + 5


def test_stored_features_can_be_queried_in_sql(spark, warehouse):
    publish_views(warehouse)
    refresh_features(warehouse)
    assert spark.table(warehouse.stored_features_view).isEmpty()
    warehouse.append_bars(bars(spark, *make_bar_series("A", range(1, 300))))
    store_features(warehouse)
    for close in (5.0, 0.0):
        upsert_latest_bars(
            warehouse, check_bars(history(spark, landed(1, "A", 280, close)))
        )
    stored_df = spark.sql(f"SELECT * FROM {warehouse.stored_features_view}")
    assert_same_rows(stored_df, spark.table(warehouse.gold_view))


def test_repeated_upserts_do_not_read_or_rewrite_other_partitions(spark, tmp_path):
    schema = build_schema(dt=DATE, key=INT, value=INT)
    table = KeyedTable(
        spark, str(tmp_path), schema, ["dt", "key"], period_days=1, compact_after=2
    )

    def make_df(*rows):
        return frame(spark, schema, (dict(zip(schema.names, row)) for row in rows))

    table.replace_all(make_df((day(0), 0, 0), (day(1), 0, 0)))
    (period,) = collect_periods(make_df((day(1), 0, 0)), days=1)
    with unreadable_folders(*map(str, tmp_path.glob(f"*/rows/period={period - 1}"))):
        for batch_number in range(1, 6):
            table.upsert(make_df((day(1), batch_number % 2, batch_number)))
        assert collect_sorted_tuples(table.read([period]), "key", "value") == [
            (0, 4),
            (1, 5),
        ]
    assert [
        len(list(tmp_path.glob(f"*/rows/period={n}"))) for n in (period - 1, period)
    ] == [1, 3]
    assert table.read().count() == 3
